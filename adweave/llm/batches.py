"""Executor-side array helpers: size-bounded batches, ragged arrays, word splitting and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20
BATCH_ROWS = 256

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_runs(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each run. Empty runs sum to zero."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def split_by_weight(weights: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split a sequence into ranges weighing at most ``budget``, excluding their last element."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // budget, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(weights)])


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by a column's byte size, so that memory usage is independent of row size."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes, budget):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so no group spans batches, yielding each with group offsets.

    The caller must ensure that group sizes are bounded.
    """
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        keys = buffered[key].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        if len(starts) > 1:
            yield buffered.slice(0, starts[-1]), starts
            buffered = buffered.slice(starts[-1])
    if buffered:
        yield buffered, np.array([0, len(buffered)])


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, BATCH_ROWS)
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_strings``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. The inverse of ``list_array``.

    Null lists are treated as empty, and null elements become -1.
    """
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    return mix64(left * _GOLDEN_GAMMA + right)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace."""

    data: np.ndarray  # concatenated bytes of all words
    bounds: np.ndarray  # byte offset of each word in ``data``
    offsets: np.ndarray  # word offset of each text

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words. A null has no words. ``lower`` lowercases ASCII letters only."""
        data, text_bounds = flatten_strings(pc.ascii_lower(texts) if lower else texts)
        non_space = ~is_space(data)
        mid_word = np.zeros(len(data) + 1, bool)
        mid_word[1:-1] = non_space[1:] & non_space[:-1]
        mid_word[text_bounds] = False
        starts = np.flatnonzero(non_space & ~mid_word[:-1])
        ends = np.flatnonzero(non_space & ~mid_word[1:])
        return cls(
            data[non_space],
            lengths_to_offsets(ends + 1 - starts),
            starts.searchsorted(text_bounds),
        )

    def strings(self) -> pa.Array:
        return binary_array(self.data, self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        head = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine_hashes(lengths.view(np.uint64), head)

        long_words = np.flatnonzero(lengths > 8)
        chunk_offsets = lengths_to_offsets((lengths[long_words] - 1) // 8)
        word_idx = long_words[offsets_to_run_ids(chunk_offsets)]
        byte_offsets = 8 * (positions_in_runs(chunk_offsets) + 1)
        chunk_lengths = np.minimum(lengths[word_idx] - byte_offsets, 8)
        tail = (
            uint64_view[starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[chunk_lengths]
        )
        hashes[long_words] = sum_runs(
            combine_hashes(hashes[word_idx] + byte_offsets.view(np.uint64), tail),
            chunk_offsets,
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, and each text's offset into them.

        A text with fewer words gives one shingle of all its words. A text with no words gives none.
        """
        word_counts = np.diff(self.offsets)
        padded_offsets = lengths_to_offsets(word_counts + width - 1)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[
            np.repeat(padded_offsets[:-1], word_counts)
            + positions_in_runs(self.offsets)
        ] = self.hashes()
        window_hashes = padded[:-width]
        for step in range(1, width):
            window_hashes = combine_hashes(window_hashes, padded[step : step - width])
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        offsets = lengths_to_offsets(shingle_counts)
        return (
            window_hashes[
                np.repeat(padded_offsets[:-1], shingle_counts)
                + positions_in_runs(offsets)
            ],
            offsets,
        )
