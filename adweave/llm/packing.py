"""Pack tokenized documents into context windows with online sum-of-squares bin packing.

The algorithm is from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It
keeps roughly the same number of open windows at every fill level, so most chunks find a window
that they fill exactly.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    struct,
    when,
)

from adweave.llm.batches import (
    limit_batch_bytes,
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_in_runs,
)
from adweave.llm.bpe import LIST_ID_FORMAT, ENCODE_BYTES, Codec, IdFormat
from adweave.llm.documents import sanitized_text

_PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, ids {ids}, doc_tokens bigint,
    sequence_id bigint, offset bigint
"""
_SEQUENCES_PER_TASK = 1 << 32


class SumOfSquaresPacker:
    """Online bin packer that tracks only the ids of open windows, not their tokens."""

    def __init__(self, window: int):
        self.window = window
        self.windows_used = 0
        self.levels = np.zeros(
            window + 1, np.int64
        )  # Number of open windows at each fill level
        self._open_at: dict[int, list[int]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level that minimises the sum of squared counts, or 0 for a new window.

        Ties go to the highest fill level.
        """
        source = self.levels[: self.window + 1 - length]
        target = self.levels[length:]
        increase = 2 * target + 1
        decrease = 2 * source - 1
        increase[-1] = decrease[0] = 0  # Full and empty windows are not counted
        cost_delta = increase - decrease
        cost_delta[1:][source[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a window and return the window id and the chunk's offset in it."""
        level = self.best_level(length)
        if level == 0:
            window_id, self.windows_used = self.windows_used, self.windows_used + 1
        else:
            window_id = self._open_at[level].pop()
            self.levels[level] -= 1
        if level + length < self.window:
            self._open_at[level + length].append(window_id)
            self.levels[level + length] += 1
        return window_id, level


def pack_documents(
    docs: DataFrame,
    codec: Codec,
    window: int,
    end_id: int,
    id_format: IdFormat = LIST_ID_FORMAT,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack their chunks into sequences.

    Returns one row per chunk with ``doc_id``, its ``start`` in the document's tokens, its
    ``length`` and ``ids``, the document's ``doc_tokens``, and its ``sequence_id`` and ``offset``.
    Chunks in a sequence are contiguous. Only documents longer than ``window`` are split, into full
    windows and one remainder.

    Each partition is packed independently, without a shuffle. Documents are sorted by descending
    length and then by id, so task retries produce the same placement.

    A null or empty text encodes to just ``end_id``. Every row is packed, including those with null
    or duplicate ids. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(window)
        base_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for batch in limit_batch_bytes(batches, budget=ENCODE_BYTES):
            ids, offsets = codec.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets).astype(np.int64) + 1
            chunk_offsets = lengths_to_offsets(-(-doc_tokens // window))
            doc_idx = offsets_to_run_ids(chunk_offsets)
            start = positions_in_runs(chunk_offsets) * window
            length = np.minimum(doc_tokens[doc_idx] - start, window)
            window_id, offset = np.array(
                [packer.place(size) for size in length.tolist()]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "ids": id_format.column(terminated_ids, lengths_to_offsets(length)),
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": base_sequence_id + window_id,
                    "offset": offset,
                }
            )

    return (
        docs.select(docs["doc_id"].cast("bigint"), sanitized_text())
        .sortWithinPartitions(octet_length("text").desc(), "doc_id", "text")
        .mapInArrow(pack_partition, _PIECES_SCHEMA.format(ids=id_format.sql_type))
    )


def build_padded_sequences(chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate chunks into training rows with ``sequence_id``, ``ids`` and chunk ``offsets``.

    Sequences are padded to ``window`` unless their length is a power of two, since those can be
    batched without padding.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    token_count = col("filled")
    pad_length = (
        when(bit_count(token_count) == 1, 0).otherwise(window - token_count).cast("int")
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("filled"))
        .select(
            "sequence_id",
            concat(flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length)).alias(
                "ids"
            ),
            col("pieces.offset").alias("offsets"),
        )
    )
