"""Train a maximum-entropy language model on a full corpus and score documents with it.

Tokens are the ASCII-lowercased words of a text, plus an end token. All tokens are counted exactly,
and each keeps its identity as a context feature through a hash of all its bytes. The most frequent
tokens are predicted directly. The rest are predicted through hash classes, whose probability is
split according to the exact token counts. A bounded vocabulary of counts is shipped to the tasks,
while counts for rare, out-of-vocabulary tokens stay in a table and are joined.

Texts are hash-partitioned into slices that act as mini-batches. For each slice, all tasks compute
gradients at the same weights, and their sum is applied in one synchronous step. The model is
therefore independent of how the input is partitioned.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    floor,
    lit,
    log,
    log10,
    monotonically_increasing_id,
    size,
)

from adweave.llm.batches import (
    Words,
    binary_array,
    limit_batch_bytes,
    list_array,
    lengths_to_offsets,
    flatten_strings,
    batches_to_rows,
    sum_runs,
)
from adweave.llm.counts import select_most_frequent
from adweave.llm.documents import sanitized_text
from adweave.llm.maxent import (
    BRANCHING_FACTOR,
    ClassTree,
    MaxentModel,
    pack_integers,
    unpack_integers,
)
from adweave.runtime import scratch_table, temporary_folder, temporary_tables

SMOOTHING = 0.5
# Longer words are replaced by their digest to bound the size of the vocabulary and the join keys.
SPELT_WORD_BYTES = 64

_BATCH_BYTES = 2 << 20
_UPDATE_SHARDS = 16
_GRADIENT_UNIT = 1 / 128
_TOKENS_PER_TASK = 1 << 20
# Size ratio between consecutive slices. Early training steps need less data.
_SLICE_GROWTH = 1.3
_TASKS_PER_MERGE = 256
_UPDATES = "shard int, task bigint, observed binary, gradient binary"
_SUMS = ("observed", "gradient")


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. These alone determine the model's memory footprint.

    Tokens beyond ``modelled_tokens`` get one hash class per sixteen tokens, up to ``hash_classes``.
    """

    vocabulary_size: int = 1 << 18
    modelled_tokens: int = 1 << 14
    hash_classes: int = 1 << 16
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    hash_bits: int = 16
    slices: int = 8
    epochs: int = 1
    learning_rate: float = 0.7


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``masses`` holds the smoothed count of each ``vocabulary`` token, plus one entry for all
    out-of-vocabulary tokens. ``place_masses`` holds the mass of each leaf in the class tree: first
    the directly predicted tokens, then the hash classes.
    """

    counts: DataFrame
    train_tokens: int
    vocabulary: pa.Array
    masses: np.ndarray
    place_masses: np.ndarray
    maxent: MaxentModel


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens and per-text offsets. The end token is empty, so it never equals a word."""
    words = Words.of(texts, lower=True)
    ends = words.offsets[1:]
    bounds = np.insert(words.bounds, ends, words.bounds[ends])
    tokens, is_long = (
        binary_array(words.data, bounds),
        np.diff(bounds) > SPELT_WORD_BYTES,
    )
    if is_long.any():
        # Words never contain spaces, so the prefix keeps digests from colliding with them.
        digests = [
            b" " + hashlib.sha256(w).digest()
            for w in tokens.filter(is_long).to_pylist()
        ]
        tokens = pc.replace_with_mask(tokens, is_long, pa.array(digests, tokens.type))
    return tokens, words.offsets + np.arange(len(words.offsets))


def _tokens_to_ids(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, vocabulary).fill_null(len(vocabulary)).to_numpy()


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    return Words(*flatten_strings(tokens), np.array([0, len(tokens)])).hashes()


def _to_hash_classes(hashes: np.ndarray, num_classes: int) -> np.ndarray:
    return (hashes % num_classes).view(np.int64)


def _to_leaf_ids(
    token_ids: np.ndarray, hashes: np.ndarray, tree: ClassTree, num_classes: int
) -> np.ndarray:
    """Map each token to its own leaf in the tree, or to the leaf of its hash class."""
    num_head = tree.tokens - 1
    return np.where(
        token_ids < num_head,
        token_ids,
        num_head + _to_hash_classes(hashes, num_classes),
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, budget=2 * _BATCH_BYTES):
            tokens, counts = _tokens(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch({"token": tokens.cast(pa.binary()), "count": counts})

    partial_counts = texts.mapInArrow(count_batches, "token binary, count bigint")
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _compute_class_masses(
    counts: DataFrame, head_tokens: pa.Array, num_classes: int
) -> np.ndarray:
    """Sum the mass of non-head tokens per hash class, plus an equal share of the unseen mass."""

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                _tokens_to_ids(batch["token"], head_tokens) == len(head_tokens)
            )
            class_ids = _to_hash_classes(_hash_tokens(batch["token"]), num_classes)
            yield pa.record_batch(
                {"class": class_ids, "mass": batch["count"].to_numpy() + SMOOTHING}
            )

    by_class = counts.mapInArrow(assign_classes, "class bigint, mass double").groupBy(
        "class"
    )
    sums = by_class.agg(F.sum("mass").alias("mass")).toArrow()
    masses = np.full(num_classes, SMOOTHING / num_classes)
    masses[sums["class"].to_numpy()] += sums["mass"].to_numpy()
    return masses


def _build_shard_update(
    shard: int, task: int, sums: Iterable[np.ndarray]
) -> pa.RecordBatch:
    columns = {name: [pack_integers(values)] for name, values in zip(_SUMS, sums)}
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "task": [task], **columns}
    )


def _aggregate_counts_and_gradients(
    texts: DataFrame, head_tokens: pa.Array, num_classes: int, model: MaxentModel
) -> np.ndarray:
    """Return the observed and expected counts over all texts at the current weights.

    Tasks emit observed counts and gradients as integers. These are summed per shard in a two-stage
    aggregation, so the driver collects one model-sized result regardless of the number of tasks.
    """
    shape = (model.weights.size // _UPDATE_SHARDS,)

    def compute_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats = model.empty_tally()
        task = TaskContext.get().partitionId()
        for batch in limit_batch_bytes(batches, budget=_BATCH_BYTES):
            tokens, offsets = _tokens(batch["text"])
            hashes = _hash_tokens(tokens)
            leaf_ids = _to_leaf_ids(
                _tokens_to_ids(tokens, head_tokens), hashes, model.tree, num_classes
            )
            model.count(stats, leaf_ids, offsets, hashes)
        # Use stochastic rounding so that many small expected counts do not all round to zero.
        rng = np.random.default_rng(task)
        for shard, (observed, expected) in enumerate(
            zip(*stats.reshape(2, _UPDATE_SHARDS, -1))
        ):
            gradient = np.floor(
                (observed - expected) / _GRADIENT_UNIT + rng.random(shape)
            )
            yield _build_shard_update(
                shard, task // _TASKS_PER_MERGE, [observed, gradient]
            )

    def unpack_update(update: dict) -> np.ndarray:
        return np.array([unpack_integers(update[name], shape) for name in _SUMS])

    def merge_updates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_shard_update(
            key[0].as_py(), 0, sum(map(unpack_update, batches_to_rows(batches)))
        )

    merged = (
        texts.mapInArrow(compute_updates, _UPDATES)
        .groupBy("shard", "task")
        .applyInArrow(merge_updates, _UPDATES)
        .groupBy("shard")
        .applyInArrow(merge_updates, _UPDATES)
    )
    stats = model.empty_tally()
    for update in merged.toArrow().to_pylist():
        observed, gradient = unpack_update(update)
        expected = np.maximum(observed - gradient * _GRADIENT_UNIT, 0)
        stats.reshape(2, _UPDATE_SHARDS, -1)[:, update["shard"]] = observed, expected
    return stats


def _text_slice_id(slices: int) -> Column:
    """Assign each ``text`` to a 0-based training slice by hash."""
    unit_hash = crc32(col("text").cast("binary")) / 2.0**32
    return floor(
        log(_SLICE_GROWTH, 1 + unit_hash * (_SLICE_GROWTH**slices - 1))
    ).alias("slice")


def _partition_into_slices(
    texts: DataFrame, num_tokens: int, slices: int, path: str
) -> list[DataFrame]:
    """Write texts partitioned by slice and return each slice, coalesced by estimated token count."""
    sliced = texts.select("text", _text_slice_id(slices))
    sliced.write.parquet(path, partitionBy="slice")
    sliced = texts.sparkSession.read.schema(sliced.schema).parquet(path)
    weights = _SLICE_GROWTH ** np.arange(slices)
    task_counts = (
        int(num_tokens * weight / weights.sum() / _TOKENS_PER_TASK) + 1
        for weight in weights
    )
    return [
        sliced.filter(col("slice") == n).coalesce(count)
        for n, count in enumerate(task_counts)
    ]


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count tokens and train on the full ``text`` of every row. A null text is just the end token.

    Rows are not deduplicated. Apart from rounding, the model depends only on the texts.
    """
    texts = docs.select(sanitized_text())
    counts = scratch_table(_count_tokens(texts))
    total, num_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    frequent = select_most_frequent(counts, settings.vocabulary_size).toArrow()
    frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
    vocabulary = frequent["token"].combine_chunks().cast(pa.large_binary())
    masses = frequent["count"].to_numpy() + SMOOTHING
    masses = np.append(masses, total + SMOOTHING * (num_distinct + 1) - masses.sum())
    head_tokens = vocabulary.take(
        np.arange(min(len(vocabulary), settings.modelled_tokens))
    )
    num_classes = min(
        (num_distinct - len(head_tokens)) // BRANCHING_FACTOR + 1, settings.hash_classes
    )
    head = masses[: len(head_tokens)]
    tail = _compute_class_masses(counts, head_tokens, num_classes)
    tree = ClassTree(np.append(head, tail.sum()), tail)
    maxent = MaxentModel(tree, settings.features, settings.hash_bits)
    optimiser_state = np.zeros_like(maxent.weights)
    with temporary_folder(docs.sparkSession) as folder:
        for slice_df in (
            _partition_into_slices(texts, total, settings.slices, f"{folder}/slices")
            * settings.epochs
        ):
            stats = _aggregate_counts_and_gradients(
                slice_df, head_tokens, num_classes, maxent
            )
            maxent.step(stats, optimiser_state, settings.learning_rate)
    return LanguageModel(
        counts, total, vocabulary, masses, np.append(head, tail), maxent
    )


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts with all out-of-vocabulary tokens pooled, and list those tokens in ``rare``."""
    vocabulary = model.vocabulary
    maxent = model.maxent
    num_classes = len(model.place_masses) - (maxent.tree.tokens - 1)
    unigram_log_probs = np.log10(model.masses / model.masses.sum())
    leaf_log_probs = np.log10(model.place_masses / model.masses.sum())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, budget=_BATCH_BYTES):
            tokens, offsets = _tokens(batch["text"])
            token_ids = _tokens_to_ids(tokens, vocabulary)
            hashes = _hash_tokens(tokens)
            is_rare = token_ids == len(vocabulary)
            rare_tokens = tokens.filter(is_rare).cast(pa.binary())
            leaf_ids = _to_leaf_ids(token_ids, hashes, maxent.tree, num_classes)
            in_leaf_log_probs = unigram_log_probs[token_ids] - leaf_log_probs[leaf_ids]
            log_probs = (
                maxent.log10_probabilities(leaf_ids, offsets, hashes)
                + in_leaf_log_probs
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "base_score": sum_runs(unigram_log_probs[token_ids], offsets),
                    "score": sum_runs(log_probs, offsets),
                    "rare": list_array(
                        rare_tokens, lengths_to_offsets(sum_runs(is_rare, offsets))
                    ),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, base_score double, score double, rare array<binary>"
    return docs.select(docs["doc_id"].cast("bigint"), sanitized_text()).mapInArrow(
        score_batches, schema
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's full text.

    Returns per row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a unigram baseline with additive ``SMOOTHING`` and a single
    bucket for unseen tokens), the model's ``score``, and its per-token ``perplexity``.

    A null or empty text is just the end token. Rows with null or duplicate ids are kept, and empty
    input gives an empty result. A model trained on an empty corpus scores everything 0. Each text
    is held in full by a single task, so task memory grows with the longest text.
    """
    with temporary_tables(docs.sparkSession) as materialise:
        scores = materialise(
            _compute_partial_scores(docs, model).withColumns(
                {"row": monotonically_increasing_id(), "n_rare": size("rare")}
            )
        )
        known_rare = (
            scores.select("row", explode("rare").alias("token"))
            .join(model.counts.hint("shuffle_hash"), "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(log10(col("count") / SMOOTHING + 1)).alias("above_unseen"),
            )
        )
        unseen_log_prob = float(np.log10(SMOOTHING / model.masses[-1]))
        rare_adjustment = col("n_rare") * unseen_log_prob + coalesce(
            "above_unseen", lit(0.0)
        )
        n_known = col("n_tokens") - col("n_rare") + coalesce("n_found", lit(0))
        result = scores.join(known_rare, "row", "left").select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            lit(model.train_tokens).cast("bigint").alias("train_tokens"),
            (col("base_score") + rare_adjustment).alias("base_score"),
            (col("score") + rare_adjustment).alias("score"),
        )
        perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
        return scratch_table(result).withColumn("perplexity", perplexity)
