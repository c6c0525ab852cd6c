"""Compressed FM-index (Ferragina and Manzini, 2000) over one shard's passages, with vectorized batch queries.

A text is an array of symbols in which each passage is terminated by `SEPARATOR`. The index stores neither the text
nor its suffix array, only the Burrows-Wheeler transform, in a wavelet tree compressed to about the text's entropy.
"""

import numpy as np

from barmill.llm.arrays import sizes_to_offsets, flag_run_starts

SEPARATOR = 0
LOW_BIT_MASKS = np.array([(1 << n_bits) - 1 for n_bits in range(64)], np.uint64)
LEAF = -1


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self.ones_before = sizes_to_offsets(np.bitwise_count(self.words)).astype(
            np.min_scalar_type(-len(bits) - 1)
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word = positions >> 6
        return self.ones_before.take(word) + np.bitwise_count(
            self.words.take(word) & LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """Frequency-balanced wavelet tree for rank queries over a sequence of symbols.

    Each node splits a symbol range into two parts of about equal frequency and stores one bit per occurrence.
    Frequent symbols are therefore near the root and use fewer bits. All nodes share one bit vector.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = sizes_to_offsets(np.bincount(sequence, minlength=2))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, n_nodes = [], 0
        while len(low):
            split = np.searchsorted(
                self.smaller, (self.smaller[low] + self.smaller[high]) // 2
            ).clip(low + 1, high - 1)
            sizes = self.smaller[high] - self.smaller[low]
            goes_right = sequence >= np.repeat(split.astype(sequence.dtype), sizes)
            n_nodes += len(low)

            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = (
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, LEAF)
                .reshape(2, -1)
                .T.reshape(-1)
            )
            sequence = sequence.take(
                np.concatenate(
                    [np.flatnonzero(~goes_right), np.flatnonzero(goes_right)]
                )
            )
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]
            levels.append((split, sizes, children, goes_right))

        self.splits, sizes, self.children, bits = map(np.concatenate, zip(*levels))
        self.bits = BitVector(bits)
        self.starts = sizes_to_offsets(sizes)[:-1]
        self.ones_before = self.bits.rank(self.starts).astype(np.int64)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each query symbol before its `positions`, of shape (n_positions, n_queries)."""
        ranks = np.empty_like(positions)
        queries = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(queries):
            ones = self.bits.rank(
                positions + self.starts.take(node)
            ) - self.ones_before.take(node)
            goes_right = symbols >= self.splits.take(node)
            zeros = positions - ones
            positions = zeros + goes_right * (ones - zeros)
            node = self.children.take(2 * node + goes_right)
            if len(done := np.flatnonzero(node == LEAF)):
                ranks[:, queries[done]] = positions[:, done]
                active = np.flatnonzero(node != LEAF)
                queries = queries[active]
                node = node[active]
                symbols = symbols[active]
                positions = positions.take(active, 1)
        return ranks


class FmIndex:
    """Index for finding the spans of streamed text that occur at least twice in the indexed passages.

    A passage flagged in `has_duplicates` is stored once but counts as two occurrences.
    """

    def __init__(self, text: np.ndarray, has_duplicates: np.ndarray):
        suffixes = suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffixes - 1])
        lengths = np.diff(np.flatnonzero(text == SEPARATOR), prepend=-1)
        self.copied = BitVector(np.repeat(has_duplicates, lengths)[suffixes])

    def match_starts(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute matching statistics by backward search: the start of the longest repeated span for each end."""
        starts = ends.copy()
        queries = np.arange(len(ends))
        intervals = np.repeat([[0], [self.size]], len(ends), axis=1)
        while len(queries):
            symbols = text[starts[queries] - 1]
            valid = np.flatnonzero(
                (symbols != SEPARATOR) & (symbols < len(self.transform.smaller) - 1)
            )
            queries, symbols = queries[valid], symbols[valid]
            intervals = self.transform.smaller[symbols] + self.transform.rank(
                symbols, intervals.take(valid, 1)
            )
            weighted_intervals = intervals + self.copied.rank(intervals)
            repeated = np.flatnonzero(weighted_intervals[1] - weighted_intervals[0] > 1)
            queries = queries[repeated]
            intervals = intervals.take(repeated, 1)
            starts[queries] -= 1
        return starts

    def long_matches(
        self, text: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return repeated spans, sorted by start, that together cover every repeat of at least `min_length` symbols.

        Match starts are non-decreasing in the end offset, so each passage's end offsets are searched by bisection.
        An interval is pruned if both bounds share a start, or if its ends are too close to the lower bound's start.
        """
        passage_ends = np.flatnonzero(text == SEPARATOR)
        offsets = np.append(0, passage_ends[:-1] + 1)
        # Track each interval's two end offsets and their match starts. The initial lower bound is too early to match.
        low, low_start, high, high_start = (
            offsets + min_length - 1,
            offsets,
            passage_ends,
            self.match_starts(text, passage_ends),
        )
        starts, ends = [high_start], [high]
        while len(low):
            is_active = (low_start < high_start) & (
                np.maximum(low, low_start + min_length - 1) + 1 < high
            )
            low, low_start, high, high_start = (
                array[is_active] for array in (low, low_start, high, high_start)
            )
            middle = (np.maximum(low, low_start + min_length - 1) + high) // 2
            middle_start = self.match_starts(text, middle)
            starts.append(middle_start)
            ends.append(middle)
            low, low_start = np.append(low, middle), np.append(low_start, middle_start)
            high, high_start = np.append(middle, high), np.append(
                middle_start, high_start
            )

        starts = np.concatenate(starts)
        ends = np.concatenate(ends)
        match_idx = np.flatnonzero(ends - starts >= min_length)
        match_idx = match_idx[np.argsort(starts[match_idx])]
        return starts[match_idx], ends[match_idx]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Separators are ranked by position, so comparisons stop at a separator and short passages need only a few rounds.
    """
    separators = np.flatnonzero(text == SEPARATOR)
    ranks = text.astype(np.int64) + len(separators)
    ranks[separators] = np.arange(len(separators))
    prefix_length = 1
    while True:
        keys = ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        is_run_start = flag_run_starts(keys[order])
        if is_run_start.all():
            return order
        ranks[order] = np.cumsum(is_run_start)
        prefix_length *= 2
