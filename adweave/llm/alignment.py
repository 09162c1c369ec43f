"""Cross-tokenizer alignment: map the tokens of one vocabulary to those of another.

Two tokenizations of a text are split into groups at their shared token boundaries. Tokens in the
same group are linked, and the more documents link a pair of ids, the more reliable it is. The
resulting tables are used to transfer embeddings or teacher predictions to another vocabulary.

Texts are never shuffled. They are aligned once to count the pairs and again to score the documents,
which is cheaper than materializing their tokens in between.
"""

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from adweave.llm.batches import (
    binary_array,
    limit_batch_bytes,
    list_array,
    lengths_to_offsets,
    flatten_strings,
    sum_runs,
    split_by_weight,
)
from adweave.llm.bpe import ENCODE_BYTES, Codec
from adweave.llm.counts import select_most_frequent
from adweave.llm.documents import sanitized_text
from adweave.llm.encoders import EncodedBatch, SentencePieceEncoder
from adweave.llm.shared_cuts import ID_BITS, Alignment, find_shared_cuts
from adweave.runtime import scratch_table, temporary_tables

# Number of most frequent pairs whose counts are shipped in the task closure. The rest are joined.
CARRIED_PAIRS = 1 << 20

_TOKENS_AT_ONCE = 1 << 17
# Manual cache: a ``functools.cache`` function cannot be shipped to executors without this package.
_NUMERALS: dict[int, pa.Array] = {}


class GroupFormat(NamedTuple):
    """Output format of a text's groups: the SQL type and a function that builds a batch's column."""

    sql_type: str
    column: Callable[[Alignment], pa.Array]


def _groups_to_structs(found: Alignment) -> pa.Array:
    text_starts = np.repeat(found.byte_cuts[found.offsets[:-1]], np.diff(found.offsets))
    fields = {
        "start": found.byte_cuts[:-1] - text_starts,
        "end": found.byte_cuts[1:] - text_starts,
        "a_ids": list_array(found.a_ids, found.a_cuts),
        "b_ids": list_array(found.b_ids, found.b_cuts),
    }
    return list_array(
        pa.StructArray.from_arrays(fields.values(), list(fields)), found.offsets
    )


def _build_id_strings(count: int) -> pa.Array:
    """Return each id below ``count`` with each possible trailing delimiter, cached per task."""
    if count not in _NUMERALS:
        _NUMERALS[count] = pa.array(
            [f"{n}{delimiter}" for n in range(count) for delimiter in (*",|;", "")]
        )
    return _NUMERALS[count]


def _groups_to_text(found: Alignment) -> pa.Array:
    a_sizes = np.diff(found.a_cuts)
    b_sizes = np.diff(found.b_cuts)
    is_b = np.repeat(
        np.tile([False, True], len(a_sizes)), np.c_[a_sizes, b_sizes].ravel()
    )
    ids = np.empty(len(is_b), np.int32)
    ids[~is_b], ids[is_b] = found.a_ids, found.b_ids
    group_bounds = found.a_cuts + found.b_cuts
    lookup_indices = 4 * ids
    text_bounds = group_bounds[found.offsets]
    lookup_indices[group_bounds[:-1] + a_sizes - 1] += 1
    lookup_indices[group_bounds[1:] - 1] += 2
    lookup_indices[text_bounds[text_bounds > 0] - 1] |= 3
    data, bounds = flatten_strings(
        _build_id_strings(1 << int(ids.max(initial=0)).bit_length()).take(
            lookup_indices
        )
    )
    return binary_array(data, bounds[text_bounds]).cast(pa.string())


# ``start`` and ``end`` are byte offsets into the text, including its leading space.
AS_STRUCTS = GroupFormat(
    "array<struct<start: bigint, end: bigint, a_ids: array<int>, b_ids: array<int>>>",
    _groups_to_structs,
)
# Delimited decimal ids, e.g. ``a1,a2|b1;a3|b2,b3``.
AS_TEXT = GroupFormat("string", _groups_to_text)


class _Tokens(NamedTuple):
    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray
    is_faithful: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray, labels: pa.Array
    ):
        data, ends = flatten_strings(labels.take(ids))
        round_trips = pc.equal(binary_array(data, ends[offsets]), texts)
        return cls(ids, offsets, ends, round_trips.to_numpy(zero_copy_only=False))

    def only(self, texts: np.ndarray) -> "_Tokens":
        if texts.all():
            return self
        counts = np.diff(self.offsets)
        token_mask = np.repeat(texts, counts)
        ends = lengths_to_offsets(np.diff(self.ends)[token_mask])
        return _Tokens(
            self.ids[token_mask], lengths_to_offsets(counts * texts), ends, texts
        )


class Aligner:
    """Aligns a byte-level tokenizer A with a SentencePiece model B.

    B prepends a space to each text, so A's input gets one too. A text that is empty, or that does
    not round-trip byte for byte through both tokenizers, has no tokens.
    """

    def __init__(self, tokenizer_a: Codec, tokenizer_b: SentencePieceEncoder):
        if max(len(tokenizer_a.labels), len(tokenizer_b.labels)) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids.")
        self._a, self._b = tokenizer_a, tokenizer_b

    def align(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        """Yield slices of a batch, each with the alignment of its ``text`` column."""
        data, bounds = flatten_strings(batch["text"])
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], ord(" "))
        prefixed_texts = binary_array(data, bounds + lengths_to_offsets(non_empty))
        encoded_a = self._a.encode(prefixed_texts)
        encoded_b = self._b.encode(batch["text"])
        for start, end in split_by_weight(np.diff(encoded_a[1]), _TOKENS_AT_ONCE):
            yield batch[start:end], self._aligned(
                prefixed_texts, encoded_a, encoded_b, start, end
            )

    def _aligned(
        self,
        texts: pa.Array,
        encoded_a: EncodedBatch,
        encoded_b: EncodedBatch,
        start: int,
        end: int,
    ) -> Alignment:
        def slice_tokens(
            ids: np.ndarray, offsets: np.ndarray, labels: pa.Array
        ) -> _Tokens:
            bounds = offsets[start : end + 1]
            return _Tokens.of(
                texts[start:end],
                ids[bounds[0] : bounds[-1]],
                bounds - bounds[0],
                labels,
            )

        a = slice_tokens(*encoded_a, self._a.labels)
        b = slice_tokens(*encoded_b, self._b.labels)
        round_trips = a.is_faithful & b.is_faithful
        a, b = a.only(round_trips), b.only(round_trips)
        a_cuts, b_cuts = find_shared_cuts(a.ends, b.ends, a.offsets, b.offsets)
        offsets = a_cuts.searchsorted(a.offsets)
        return Alignment(a.ids, b.ids, a_cuts, b_cuts, a.ends[a_cuts], offsets)


def count_linked_pairs(docs_df: DataFrame, aligner: Aligner) -> DataFrame:
    """Count the documents whose full ``text`` links each id pair, and materialize the result.

    Returns ``a_id``, ``b_id``, ``count`` and ``is_best``, which flags the highest count per
    ``a_id``, including ties. Duplicate rows are counted separately. Empty input gives no pairs.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, budget=ENCODE_BYTES):
            pairs = np.concatenate(
                [alignment.links()[0] for _, alignment in aligner.align(batch)]
            )
            yield pa.record_batch(
                list(np.unique(pairs, return_counts=True)), ["pair", "count"]
            )

    # Each window partition is bounded: it has at most one row per id in B's vocabulary.
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    return scratch_table(
        docs_df.select(sanitized_text())
        .mapInArrow(count_pairs, "pair bigint, count bigint")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .select(
            shiftright("pair", ID_BITS).cast("int").alias("a_id"),
            (col("pair") % (1 << ID_BITS)).cast("int").alias("b_id"),
            "count",
        )
        .withColumn("is_best", col("count") == max_count)
    )


def _compute_partial_scores(
    docs_df: DataFrame, aligner: Aligner, frequent_pairs: pa.Table, groups: GroupFormat
) -> DataFrame:
    """Score texts against ``frequent_pairs``, and return their remaining pairs in ``rare``."""
    pair_keys = frequent_pairs["pair"].to_numpy()
    # A lookup miss returns index -1, so append a zero there that adds nothing to the sums.
    counts, is_best = (
        np.append(frequent_pairs[name].to_numpy(), 0) for name in ("count", "is_best")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(pair_keys)
        text_batches = limit_batch_bytes(batches, budget=ENCODE_BYTES)
        for batch, alignment in chain.from_iterable(map(aligner.align, text_batches)):
            pairs, link_counts, offsets = alignment.links()
            positions = pair_index.get_indexer(pairs)
            is_rare = positions < 0
            rare_pairs = pa.StructArray.from_arrays(
                [pairs[is_rare], link_counts[is_rare]], ["pair", "times"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_a": np.diff(alignment.a_cuts[alignment.offsets]),
                    "n_b": np.diff(alignment.b_cuts[alignment.offsets]),
                    "n_groups": np.diff(alignment.offsets),
                    "n_links": sum_runs(link_counts, offsets),
                    "n_best": sum_runs(link_counts * is_best[positions], offsets),
                    "count_sum": sum_runs(link_counts * counts[positions], offsets),
                    "groups": groups.column(alignment),
                    "rare": list_array(
                        rare_pairs, lengths_to_offsets(is_rare)[offsets]
                    ),
                }
            )

    schema = f"""
        doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,
        count_sum bigint, groups {groups.sql_type}, rare array<struct<pair: bigint, times: bigint>>
    """
    return docs_df.select(
        docs_df["doc_id"].cast("bigint"), sanitized_text()
    ).mapInArrow(score_batches, schema)


def align_documents(
    docs_df: DataFrame,
    aligner: Aligner,
    pairs_df: DataFrame,
    groups: GroupFormat = AS_STRUCTS,
    max_frequent_pairs: int = CARRIED_PAIRS,
) -> DataFrame:
    """Align each full ``text`` and score its links using ``pairs_df`` from ``count_linked_pairs``.

    Returns per row: ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair has ``is_best``), ``count_sum`` (over its links) and ``groups``.

    A text that is null, empty or does not round-trip gets zeros and no groups. Every input row
    produces an output row, even with a null or duplicate id, and empty input gives an empty result.
    Pairs missing from ``pairs_df`` contribute nothing. Each text must fit in one task, but links are
    counted by distinct ids, so even a single group with billions of links is cheap.
    ``max_frequent_pairs`` only affects performance, not the result.
    """
    pair_key = shiftleft(col("a_id").cast("bigint"), ID_BITS) + col("b_id")
    pairs_df = pairs_df.select(
        pair_key.alias("pair"), "count", col("is_best").cast("tinyint")
    )
    scores_df = _compute_partial_scores(
        docs_df,
        aligner,
        select_most_frequent(pairs_df, max_frequent_pairs).toArrow(),
        groups,
    )
    metric_sources = {"n_best": "is_best", "count_sum": "count"}
    with temporary_tables(docs_df.sparkSession) as materialize:
        scores_df = materialize(
            scores_df.withColumn("row", monotonically_increasing_id())
        )
        rare_scores_df = (
            scores_df.select("row", inline("rare"))
            .join(pairs_df.hint("shuffle_hash"), "pair")
            .groupBy("row")
            .agg(
                *(
                    F.sum(col("times") * col(name)).alias(name)
                    for name in metric_sources.values()
                )
            )
        )
        totals = {
            metric: col(metric) + coalesce(name, lit(0))
            for metric, name in metric_sources.items()
        }
        merged_df = scores_df.join(rare_scores_df, "row", "left").withColumns(totals)
        return scratch_table(merged_df.select(scores_df.drop("row", "rare").columns))
