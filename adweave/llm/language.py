"""Compression-based language identification.

A sample of each language is used as a zstandard raw-content dictionary. A text compresses best with
the dictionary of its own language. Labels with indistinguishable dictionaries, such as a language
and its regional variant, form a *family* and are not compared when computing the margin.

The dictionaries are stored in a table and sent to tasks in bounded batches, one batch per pass, so
any number of languages is supported.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from adweave.llm.documents import sanitized_text
from adweave.operators.components import connected_components
from adweave.operators.joins import broadcast_if_small
from adweave.operators.ranking import top_n_per_group
from adweave.runtime import scratch_table

UNDETERMINED = "und"
DICTIONARIES_PER_PASS = 128
# Compress in short chunks, since a long text would mostly match itself rather than the dictionary.
CHUNK_BYTES = 1024

# A text's best dictionary so far, followed by the runner-up from a different family.
_RANKING_TYPE = pa.list_(
    pa.struct({"size": pa.int64(), "lang": pa.string(), "family": pa.string()})
)
_PASSAGE_CHARS = 384
# Every Nth sampled text is held out to test which labels are distinguishable.
_PROBE_INTERVAL = 8
# zstd stores barely compressible input raw. Padding makes savings measurable for very short texts.
_PADDING = bytes(32)
_LETTER = regex.compile(r"\p{L}")
_LINE_BREAKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_IGNORED_BYTES = (string.digits + string.punctuation).encode()


def _normalise_text(text: str) -> bytes:
    """Lowercase and remove digits and punctuation, as these reflect style rather than language."""
    return b" " + text.lower().encode().translate(_LINE_BREAKS, _IGNORED_BYTES) + b" "


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_LAZY,
        search_log=3,
        min_match=4,
        hash_log=16,
        chain_log=16,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    text: str, compressors: Sequence[zstandard.ZstdCompressor]
) -> list[int]:
    data = _normalise_text(text)
    starts = range(0, len(data), CHUNK_BYTES)
    chunks = [data[start : start + CHUNK_BYTES] + _PADDING for start in starts]
    return [
        sum(map(len, map(compressor.compress, chunks))) for compressor in compressors
    ]


def _update_ranking(dictionaries: Sequence[Row], against_none: bool) -> Column:
    """Score ``text`` against these dictionaries and merge the results into its ``standing``."""

    def rank_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        contents = [_normalise_text(row.content) for row in dictionaries] + [
            b""
        ] * against_none
        compressors = [*map(_build_compressor, contents)]

        def rank_text(text: str, previous: list[dict] | None) -> list[tuple] | None:
            if not _LETTER.search(text):
                return None
            sizes = _compressed_sizes(text, compressors)
            entries = [
                (size, row.lang, row.family) for size, row in zip(sizes, dictionaries)
            ]
            entries += (
                tuple(old.values()) for old in previous or [] if old["lang"] is not None
            )
            best, *others = sorted(entries)
            runners_up = [entry for entry in others if entry[2] != best[2]]
            return (
                [best, (sizes[-1], None, None)]
                if against_none
                else [best, *runners_up[:1]]
            )

        for texts, rankings in batches:
            pairs = zip((text.as_py() for text in texts), rankings.to_pylist())
            yield pa.array([rank_text(*pair) for pair in pairs], _RANKING_TYPE)

    return arrow_udf(rank_batches, from_arrow_type(_RANKING_TYPE))("text", "standing")


def _rank_dictionaries(texts: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add each ``text``'s ``best`` language, the runner-up (``rival``) and their ``margin``."""
    count, num_families = dictionaries.agg(
        F.count("*"), count_distinct("family")
    ).first()
    num_passes = math.ceil(count / DICTIONARIES_PER_PASS)
    texts = texts.withColumn("standing", lit(None).cast(from_arrow_type(_RANKING_TYPE)))
    for pass_id in range(num_passes):
        if batch := dictionaries.where(
            pmod(xxhash64("lang"), num_passes) == pass_id
        ).collect():
            texts = scratch_table(texts) if pass_id else texts
            texts = texts.withColumn(
                "standing", _update_ranking(batch, against_none=num_families == 1)
            )
    best, runner_up = (get("standing", i) for i in (0, 1))
    margin = greatest(1 - best["size"] / runner_up["size"], lit(0.0))
    return texts.withColumns(
        {"best": best["lang"], "rival": runner_up["lang"], "margin": margin}
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: each ``lang``'s ``content`` and ``family``, and the acceptance threshold."""

    dictionaries: DataFrame
    min_margin: float = 0.02

    def predict(self, docs: DataFrame, passthrough: Column) -> DataFrame:
        """Predict the language of each row.

        Returns ``carried`` (the ``passthrough`` column), ``lang_pred``, ``score`` and ``accepted``.

        The score, from 0 to 1, is the fraction of bytes the best dictionary saves over the best
        from another family, across the full ``text``. Predictions below ``min_margin`` are returned
        but not accepted. Ties are broken by language name. If there is only one family, the
        baseline is compression without a dictionary.

        Texts that are null or contain no letters get ``und`` with score 0 and are not accepted, as
        do all texts if the model has no languages. Each text is held in full by a single task.
        """
        texts = docs.select(passthrough.alias("carried"), sanitized_text())
        lang, margin = col("best"), col("margin")
        return _rank_dictionaries(texts, self.dictionaries).select(
            "carried",
            coalesce(lang, lit(UNDETERMINED)).alias("lang_pred"),
            margin.alias("score"),
            (lang.isNotNull() & (margin >= self.min_margin)).alias("accepted"),
        )


def _sample_per_language(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """Sample distinct, untruncated texts per ``lang`` by lowest hash, and add their ``rank``."""
    text_hash = xxhash64("text")
    valid_df = labelled.select(labelled["lang"].cast("string"), sanitized_text()).where(
        col("lang").isNotNull() & col("text").rlike(_LETTER.pattern)
    )
    # Downsample each language to a few times the sample size before shuffling any text.
    modulus = (1 + floor(approx_count_distinct(text_hash) / (4 * sample_rows))).alias(
        "one_in"
    )
    sampling_rates = broadcast_if_small(
        scratch_table(valid_df.groupBy("lang").agg(modulus))
    )
    downsampled = valid_df.join(sampling_rates, "lang").where(
        pmod(text_hash, "one_in") == 0
    )
    deduplicated = downsampled.select(
        make_valid_utf8("lang").alias("lang"), "text"
    ).distinct()
    return top_n_per_group(deduplicated, ["lang"], [text_hash, "text"], sample_rows)


def _build_dictionary_contents(sample: DataFrame, dictionary_chars: int) -> DataFrame:
    """Select dictionary passages per ``lang``, split into a held-out ``probe`` and the ``rest``.

    Texts are split into consecutive passages, each scored by the document frequency of its words
    within the language. The top passages are taken round-robin across texts, up to the size limit.
    """
    chunks = array_distinct(
        regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    )
    passages = sample.select("lang", "rank", posexplode(chunks))
    passages = scratch_table(passages.toDF("lang", "text_no", "place", "passage"))
    keys = passages.columns[:3]
    distinct_words = array_distinct(
        regexp_extract_all(lower("passage"), lit(r"\p{L}+"), 0)
    )
    words = passages.select(*keys, explode(distinct_words).alias("word"))
    doc_freq = words.groupBy("lang", "word").agg(
        F.size(collect_set("text_no")).alias("texts")
    )
    score = F.sum(length("word") * floor(log2("texts"))).alias("worth")
    rank = row_number().over(
        Window.partitionBy(keys[:2]).orderBy(desc("worth"), "place")
    )
    candidates = passages.join(
        words.join(doc_freq, ["lang", "word"]).groupBy(keys).agg(score), keys, "left"
    ).withColumn("turn", rank)

    def concat_passages(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("passage")))), " ")

    limit = dictionary_chars // _PASSAGE_CHARS or 1
    is_probe = col("text_no") % _PROBE_INTERVAL == 0
    by_language = top_n_per_group(
        candidates, ["lang"], ["turn", "text_no"], limit
    ).groupBy("lang")
    return by_language.agg(
        concat_passages(is_probe).alias("probe"),
        concat_passages(~is_probe).alias("rest"),
    )


def _assign_language_families(contents: DataFrame, min_margin: float) -> DataFrame:
    """Group a ``lang`` into a ``family`` with another that compresses its probe almost as well."""
    lang = col("lang")
    dictionaries = contents.select("lang", "lang", "rest")
    probes = contents.select("lang", col("probe").alias("text"))
    ranked = _rank_dictionaries(probes, dictionaries.toDF("lang", "family", "content"))
    similar_lang = when(col("margin") < 2 * min_margin, col("rival"))
    edges = ranked.select(
        lang, when(col("best") != lang, col("best")).otherwise(similar_lang)
    )
    edges = scratch_table(edges.toDF("lang", "family")).dropna()
    if edges.isEmpty():
        return edges
    return connected_components(edges).drop("size").toDF("lang", "family")


def fit_language_identifier(
    labelled: DataFrame,
    sample_rows: int = 256,
    dictionary_chars: int = 96 * 1024,
    min_margin: float = 0.02,
) -> LanguageIdentifier:
    """Build a dictionary for each ``lang`` from the full ``text`` of up to ``sample_rows`` rows.

    Rows are sampled by hash, so the result is independent of partitioning. If the sample exceeds
    ``dictionary_chars``, the most representative passages from across its texts are kept. Rows with
    a null ``lang`` or no letters are ignored, and texts are deduplicated.
    """
    contents = scratch_table(
        _build_dictionary_contents(
            _sample_per_language(labelled, sample_rows), dictionary_chars
        )
    )
    dictionaries = contents.join(
        _assign_language_families(contents, min_margin), "lang", "left"
    ).select(
        "lang",
        coalesce("family", "lang").alias("family"),
        concat_ws(" ", "probe", "rest").alias("content"),
    )
    return LanguageIdentifier(scratch_table(dictionaries), min_margin)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the ``doc_id`` and language prediction for each row of ``docs``.

    Rows with null or duplicate ids are kept. Empty input gives an empty result.
    """
    return identifier.predict(docs, docs["doc_id"]).withColumnRenamed(
        "carried", "doc_id"
    )
