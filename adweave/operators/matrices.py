"""Vectors in Arrow columns as NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A feature that links more than this share of all pairs is cheaper in a dense product.
_DENSITY_THRESHOLD = 1 / 256
_FEATURE_BATCH_SIZE = 256


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as the rows of a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every position in every range: the number of its range, and the position itself."""
    owners = np.repeat(np.arange(len(starts)), ends - starts)
    return owners, np.arange(len(owners)) + (ends - np.cumsum(ends - starts))[owners]


def _entries_by_feature(
    vectors: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features, weights = (
        vectors[name].flatten().to_numpy() for name in ("features", "weights")
    )
    rows = np.repeat(np.arange(len(vectors)), vectors["features"].value_lengths())
    order = np.argsort(features)
    return features[order], rows[order], weights[order]


def _matching_index_pairs(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a position in ``wanted`` and one in the sorted array that hold equal values."""
    return expand_ranges(
        *(np.searchsorted(ordered, wanted, side) for side in ("left", "right"))
    )


def sparse_dot_products(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Every left vector times every right one, for vectors of ``features`` and ``weights``."""
    ours = _entries_by_feature(left)
    theirs = _entries_by_feature(right)
    features, in_left = np.unique(ours[0], return_counts=True)
    pairs = in_left * np.bincount(
        _matching_index_pairs(theirs[0], features)[0], minlength=len(features)
    )
    products = np.zeros((len(left), len(right)))
    is_common = pairs > products.size * _DENSITY_THRESHOLD

    def in_chunks(chosen: np.ndarray) -> list[np.ndarray]:
        return np.split(
            chosen, range(_FEATURE_BATCH_SIZE, len(chosen), _FEATURE_BATCH_SIZE)
        )

    def laid_out(entries: tuple, height: int, chunk: np.ndarray) -> np.ndarray:
        all_features, rows, weights = entries
        columns, at = _matching_index_pairs(all_features, chunk)
        matrix = np.zeros((height, len(chunk)))
        matrix[rows[at], columns] = weights[at]
        return matrix

    for chunk in in_chunks(features[is_common]):
        products += (
            laid_out(ours, len(left), chunk) @ laid_out(theirs, len(right), chunk).T
        )

    (our_features, rows, our_weights), (their_features, columns, their_weights) = (
        ours,
        theirs,
    )
    for chunk in in_chunks(features[(pairs > 0) & ~is_common]):
        _, here = _matching_index_pairs(our_features, chunk)
        owners, there = _matching_index_pairs(their_features, our_features[here])
        cells = rows[here][owners] * len(right) + columns[there]
        np.add.at(
            products.ravel(), cells, our_weights[here][owners] * their_weights[there]
        )
    return products
