"""Lattices for summing over all segmentations of words into vocabulary pieces."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tripyard.llm.arrays import flatten_bytes


class PieceTrie:
    """A vocabulary trie with vectorized lookup. The vocabulary must include all single bytes."""

    def __init__(self, pieces: Sequence[bytes]):
        self.n_pieces = len(pieces)
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(np.fromiter(children, np.int64))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return piece ids: ``[i, k]`` matches bytes ``i - k`` to ``i`` of one word, or is -1."""
        has_next = np.ones(len(data), bool)
        has_next[offsets[1:] - 1] = False
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        columns = []
        while len(positions):
            nodes = self._branches.get_indexer(nodes << 8 | data[positions]) + 1
            columns.append(np.full(len(data), -1, np.int32))
            columns[-1][positions] = self._piece_at[nodes]
            active = np.flatnonzero((nodes > 0) & has_next[positions])
            positions = positions[active] + 1
            nodes = nodes[active]
        return np.stack(columns, axis=1)


class Lattice:
    """A segmentation lattice for a batch of non-empty words.

    Words are split into spans at boundaries that no piece crosses, since a word's probability is
    exactly the product of its span probabilities. A span of n bytes has n + 1 nodes and one edge
    per piece occurrence. All spans are processed together, one byte at a time, which keeps the
    computation vectorized even for scripts written without spaces.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, word_offsets = flatten_bytes(words)
        self._matches = trie.matches(data, word_offsets)
        self._offsets = _span_offsets(self._matches)
        self._first_spans = np.searchsorted(self._offsets, word_offsets)
        lengths = np.diff(self._offsets)
        self._last_nodes = self._offsets[1:] + np.arange(len(lengths))
        self._shortest_first = np.argsort(lengths, kind="stable")
        self._sorted_lengths = lengths[self._shortest_first]
        self._depths = range(1, self._sorted_lengths[-1] + 1)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return log likelihoods of shape (words, models), given the piece log probabilities."""
        span_scores = self._forward(log_probabilities)[self._last_nodes]
        return np.add.reduceat(span_scores, self._first_spans[:-1])

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, weighted by ``word_counts``."""
        forward = self._forward(log_probabilities)
        node_counts = np.zeros(len(forward))
        node_counts[self._last_nodes] = np.repeat(
            word_counts, np.diff(self._first_spans)
        )
        piece_counts = np.zeros(len(log_probabilities))
        for sources, targets, pieces in self._edges(reversed(self._depths)):
            edge_weights = np.exp(
                forward[sources] + log_probabilities[pieces] - forward[targets]
            )
            edge_counts = node_counts[targets] * edge_weights
            node_counts[sources] += edge_counts
            np.add.at(piece_counts, pieces, edge_counts)
        return piece_counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log of the total probability of all paths leading to each node."""
        forward = np.zeros((self._last_nodes[-1] + 1, *log_probabilities.shape[1:]))
        for sources, targets, pieces in self._edges(self._depths):
            scores = forward.take(sources, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            single_byte_edges = np.flatnonzero(targets - sources == 1)
            forward[targets[single_byte_edges]] = np.logaddexp.reduceat(
                scores, single_byte_edges
            )
        return forward

    def _edges(
        self, depths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the edges ending at each byte depth in a span, ordered by target, then length."""
        for depth in depths:
            spans = self._shortest_first[np.searchsorted(self._sorted_lengths, depth) :]
            ends = self._offsets[spans] + depth
            matches = self._matches.take(ends - 1, axis=0)[:, :depth]
            row, extra_bytes = np.nonzero(matches >= 0)
            targets = (ends + spans)[row]
            yield targets - extra_bytes - 1, targets, matches[row, extra_bytes]


def _span_offsets(matches: np.ndarray) -> np.ndarray:
    """Return span start offsets (boundaries no piece crosses), followed by the total byte count."""
    positions = np.arange(len(matches))
    extra_bytes = matches.shape[1] - 1 - (matches[:, ::-1] >= 0).argmax(axis=1)
    earliest_start = np.minimum.accumulate((positions - extra_bytes)[::-1])[::-1]
    return np.append(np.flatnonzero(earliest_start == positions), len(matches))
