"""Compile BPE merge rules to a DFA that accepts exactly the canonical tokenizations.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). Arcs are labelled with tokens. It starts from one state with a self-loop for every
byte and applies each rule (u, v) in order: wherever u can be followed by v, a new arc uv goes
directly to v's target state, and u is redirected to a copy of its target state with no arc for v.

Every string then matches exactly one path, so encoding reduces to finding that path.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from adweave.llm.batches import lengths_to_offsets

NO_TOKEN = -1
MIN_VECTORISED_WORDS = 16


def _renumber_tokens(
    byte_ids: Sequence[int], rules: Sequence[tuple[int, int, int]]
) -> tuple[dict[int, int], dict[int, int]]:
    """Number tokens in preorder, with each merged token a child of its left token, newest first.

    A new arc uv has the same source states as u, so a state with no arc for v also has none for
    any later descendant of v. In this order, those descendants form one contiguous interval.
    Returns each token's preorder index and the exclusive end index of its subtree.
    """
    subtree_size = dict.fromkeys([*byte_ids, *(merged for _, _, merged in rules)], 1)
    for left, _, merged in reversed(rules):
        subtree_size[left] += subtree_size[merged]
    preorder = dict(
        zip(
            byte_ids,
            lengths_to_offsets([subtree_size[token] for token in byte_ids]).tolist(),
        )
    )
    free_end = {token: preorder[token] + subtree_size[token] for token in byte_ids}
    for left, _, merged in rules:
        free_end[merged] = free_end[left]
        preorder[merged] = free_end[left] = free_end[left] - subtree_size[merged]
    return preorder, {
        token: preorder[token] + size for token, size in subtree_size.items()
    }


def _add_interval(bounds: array, start: int, end: int) -> array:
    """Return the union of ``[start, end)`` and an interval set stored as sorted endpoints."""
    low = bisect_left(bounds, start)
    high = bisect_right(bounds, end)
    new_bounds = [
        bound for bound, index in ((start, low), (end, high)) if index % 2 == 0
    ]
    return bounds[:low] + array("i", new_bounds) + bounds[high:]


def _validate_merges(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> list[tuple[int, int, int]]:
    defined = {bytes([byte]) for byte in range(256)}
    if not defined <= vocabulary.keys():
        raise ValueError("The vocabulary must hold a token for every byte.")
    for left, right in merges:
        if (
            not {left, right} <= defined
            or left + right in defined
            or left + right not in vocabulary
        ):
            raise ValueError(
                f"Merge {left!r} {right!r} must join two earlier tokens to a new one."
            )
        defined.add(left + right)
    return [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]


class _Trie:
    """Table-based byte trie over arc labels. Nodes with the same outgoing bytes share one row."""

    def __init__(self, tokens: Mapping[bytes, int]):
        prefixes = {label[:end] for label in tokens for end in range(1, len(label) + 1)}
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(nodes)}
        next_bytes = [b""] * len(nodes)
        first_child = [0] * len(nodes)
        for node in reversed(range(256, len(nodes))):
            parent = node_ids[nodes[node][:-1]]
            next_bytes[parent], first_child[parent] = (
                nodes[node][-1:] + next_bytes[parent],
                node,
            )
        row_ids = {row: row_id for row_id, row in enumerate(dict.fromkeys(next_bytes))}
        child_offsets = np.full((len(row_ids), 256), -1, np.int16)
        for row, row_id in row_ids.items():
            child_offsets[row_id, list(row)] = range(len(row))
        self._steps = child_offsets.ravel()
        self._row = np.array([256 * row_ids[row] for row in next_bytes])
        self._first_child = np.array(first_child)
        self._token = np.array([tokens.get(prefix, NO_TOKEN) for prefix in nodes])
        for node in np.flatnonzero(self._token == NO_TOKEN):
            self._token[node] = self._token[node_ids[nodes[node][:-1]]]

    def longest(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte that does not cross a word boundary."""
        within_word = np.ones(len(data) + 1, bool)
        within_word[word_offsets] = False
        node = data.astype(np.int64)
        pos = np.arange(1, len(data) + 1)
        padded = np.append(data, np.uint8(0))
        matches = self._token[node]
        depth = 1
        while len(pos):
            child_offset = self._steps[self._row[node] + padded[pos]]
            active = np.flatnonzero((child_offset >= 0) & within_word[pos])
            node = self._first_child[node[active]] + child_offset[active]
            pos = pos[active] + 1
            depth = depth + 1
            matches[pos - depth] = self._token[node]
        return matches


class TokenAutomaton:
    """Tokenization DFA for a byte-level vocabulary and its merges, given highest priority first.

    All arcs with the same label lead to the same state, so transitions are stored as two tables:
    the target state of each token, and the intervals of tokens that each state has no arc for.
    """

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ):
        rules = _validate_merges(vocabulary, merges)
        byte_ids = [vocabulary[bytes([byte])] for byte in range(256)]
        preorder, pending_end = _renumber_tokens(byte_ids, rules)
        target = dict.fromkeys(byte_ids, 0)
        gaps_by_state = [array("i")]
        for left, right, merged in rules:
            if left in target and right in target:
                gaps = gaps_by_state[target[left]]
                if bisect_right(gaps, preorder[right]) % 2 == 0:
                    target[merged] = target[right]
                    target[left] = len(gaps_by_state)
                    gaps_by_state.append(
                        _add_interval(gaps, preorder[right], pending_end[right])
                    )
            pending_end[left] = preorder[merged]

        # Each state is identified by the base offset of its value range in ``_gaps``. The last
        # entry of each table is for NO_TOKEN, whose target is the start state.
        size = max(vocabulary.values()) + 2
        reachable = sorted({*target.values()})
        self._gaps = np.concatenate(
            [np.array(gaps_by_state[s], np.int64) + s * size for s in reachable]
        )
        self._target, self._number, self._length = np.zeros((3, size), np.int64)
        self._shorter = np.full(size, NO_TOKEN)
        labels = {
            label: token for label, token in vocabulary.items() if token in target
        }
        for label, token in labels.items():
            prefixes = (label[:end] for end in range(len(label) - 1, 0, -1))
            self._shorter[token] = next(
                (labels[p] for p in prefixes if p in labels), NO_TOKEN
            )
            self._target[token], self._number[token] = (
                target[token] * size,
                preorder[token],
            )
            self._length[token] = len(label)
        self._trie = _Trie(labels)

    def has_arc(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return whether the target state of ``previous`` has an outgoing arc for ``token``."""
        # Most transitions repeat across words, so deduplicate them before the lookup.
        keys = self._target[previous] + self._number[token]
        encoded = pa.array(keys.ravel()).dictionary_encode()
        is_allowed = (
            self._gaps.searchsorted(encoded.dictionary.to_numpy(), "right") % 2 == 0
        )
        return is_allowed[encoded.indices.to_numpy()].reshape(keys.shape)

    def paths(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return the token that ends at each byte, or ``NO_TOKEN``. Words must be non-empty.

        The search follows the longest matching arc and backtracks at dead ends. At most one path
        reaches any position, so it runs in linear time. Each step is vectorised across words.
        """
        longest_match = self._trie.longest(data, word_offsets)
        path = np.full(len(data), NO_TOKEN)
        start, end = word_offsets[:-1], word_offsets[1:]
        pos, token = start, longest_match[start]
        while len(pos) >= MIN_VECTORISED_WORDS:
            previous = np.where(pos > start, path[pos - 1], NO_TOKEN)
            exhausted = token == NO_TOKEN
            backtrack = np.flatnonzero(exhausted)
            advance = np.flatnonzero(self.has_arc(previous, token) & ~exhausted)
            path[pos[backtrack] - 1] = NO_TOKEN
            pos, token[backtrack] = pos.copy(), previous[backtrack]
            pos[backtrack] -= self._length[token[backtrack]]
            pos[advance] += self._length[token[advance]]
            path[pos[advance] - 1] = token[advance]
            token = self._shorter[token]
            token[advance] = longest_match.take(pos[advance], mode="clip")
            active = np.flatnonzero(pos < end)
            start = start[active]
            end = end[active]
            pos = pos[active]
            token = token[active]
        for search_state in zip(
            start.tolist(), end.tolist(), pos.tolist(), token.tolist()
        ):
            self._walk_alone(longest_match.data, path.data, *search_state)
        return path

    def _walk_alone(
        self,
        longest_match: memoryview,
        path: memoryview,
        start: int,
        end: int,
        pos: int,
        token: int,
    ) -> None:
        """Finish one word's search with a scalar loop, for the few words much longer than the rest."""
        gaps = self._gaps.data
        target = self._target.data
        preorder = self._number.data
        length = self._length.data
        longest_prefix = self._shorter.data
        while pos < end:
            previous = path[pos - 1] if pos > start else NO_TOKEN
            if token == NO_TOKEN:
                path[pos - 1] = NO_TOKEN
                pos = pos - length[previous]
                token = longest_prefix[previous]
            elif bisect_right(gaps, target[previous] + preorder[token]) % 2:
                token = longest_prefix[token]
            else:
                pos += length[token]
                path[pos - 1] = token
                token = longest_match[min(pos, end - 1)]
