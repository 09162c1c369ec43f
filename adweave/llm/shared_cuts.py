"""Divide-and-conquer alignment of two tokenizations of the same bytes at shared token boundaries."""

from dataclasses import dataclass

import numpy as np

from adweave.llm.batches import lengths_to_offsets, offsets_to_run_ids

# A pair of ids is packed into one integer, with the second id in the lowest ID_BITS bits.
ID_BITS = 20

# Groups with more links than this have their ids deduplicated before the cross product is taken.
_LINKS_LISTED = 256
# Approximate total probes per iteration. When few intervals remain, each probes several boundaries.
_PROBES_AT_ONCE = 2048


def find_shared_cuts(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray, b_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token counts before each boundary shared by both tokenizations.

    ``a_ends[n]`` is the byte offset after ``n`` tokens of A, and ``a_offsets`` holds the token count
    before each text; likewise for B. Each text starts as one interval. Its A boundaries are probed
    from the middle outwards and looked up in the B boundaries by binary search. The interval is
    split at the first match and both halves are processed the same way. An interval with no match
    is an alignment group. Each iteration is vectorised across all intervals.
    """
    a_to_b = np.full(len(a_ends), -1, np.int32)
    a_to_b[a_offsets] = b_offsets
    low, high = a_offsets[:-1].astype(np.int32), a_offsets[1:].astype(np.int32)
    n_probed = np.zeros_like(low)
    while len(active := np.flatnonzero(n_probed < high - low - 1)):
        low, high, n_probed = low[active], high[active], n_probed[active]
        attempts = (
            n_probed
            + np.arange(max(_PROBES_AT_ONCE // len(low), 1), dtype=np.int32)[:, None]
        )
        mid_offsets = ((attempts + 1) >> 1) * (2 * (attempts & 1) - 1)
        probes = (((low + high) >> 1) + mid_offsets).clip(low + 1, high - 1)
        probe_ends = a_ends[probes]
        b_indices = b_ends.searchsorted(probe_ends)
        hits = b_ends[b_indices] == probe_ends

        to_split = np.flatnonzero(hits.any(axis=0))
        first_hit = hits[:, to_split].argmax(axis=0) if len(attempts) > 1 else 0
        cuts = probes[first_hit, to_split]
        a_to_b[cuts] = b_indices[first_hit, to_split]
        n_probed += len(attempts)
        n_probed[to_split] = 0
        repeats = np.ones(len(low), np.int64)
        repeats[to_split] = 2
        low, high, n_probed = (
            np.repeat(values, repeats) for values in (low, high, n_probed)
        )
        left_halves = to_split + np.arange(len(to_split))
        high[left_halves] = low[left_halves + 1] = cuts
    a_cuts = np.flatnonzero(a_to_b >= 0)
    return a_cuts, a_to_b[a_cuts].astype(np.int64)


@dataclass(frozen=True)
class Alignment:
    """Alignment groups for a batch of texts. Group ``g`` spans ``a_ids[a_cuts[g]:a_cuts[g + 1]]``."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray
    byte_cuts: np.ndarray
    offsets: np.ndarray  # Per-text offsets into the groups

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's distinct linked id pairs, their link counts and the per-text offsets.

        A group's links are the cross product of its A tokens and its B tokens.
        """
        a_sizes = np.diff(self.a_cuts)
        b_sizes = np.diff(self.b_cuts)
        text_keys = offsets_to_run_ids(self.offsets) << 2 * ID_BITS
        a_keys = np.repeat(text_keys, a_sizes) | self.a_ids.astype(np.int64) << ID_BITS
        is_large = a_sizes * b_sizes > _LINKS_LISTED

        fanout = np.repeat(b_sizes * ~is_large, a_sizes)
        shifts = np.repeat(self.b_cuts[:-1], a_sizes) - lengths_to_offsets(fanout)[:-1]
        keys = np.repeat(a_keys, fanout)
        keys |= self.b_ids[np.repeat(shifts, fanout) + np.arange(len(keys))]
        keys, counts = np.unique(keys, return_counts=True)
        if is_large.any():
            partials = [
                (keys, counts),
                *(self._counted(a_keys, g) for g in np.flatnonzero(is_large)),
            ]
            keys, inverse = np.unique(
                np.concatenate([k for k, _ in partials]), return_inverse=True
            )
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, inverse, np.concatenate([c for _, c in partials]))
        offsets = keys.searchsorted(np.arange(len(self.offsets)) << 2 * ID_BITS)
        return keys & (1 << 2 * ID_BITS) - 1, counts, offsets

    def _counted(self, a_keys: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
        (a, a_counts), (b, b_counts) = (
            np.unique(values[cuts[group] : cuts[group + 1]], return_counts=True)
            for values, cuts in ((a_keys, self.a_cuts), (self.b_ids, self.b_cuts))
        )
        return (a[:, None] | b).ravel(), np.outer(a_counts, b_counts).ravel()
