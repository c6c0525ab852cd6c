"""Detect benchmark contamination in documents, tolerating word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle at least one piece is unchanged,
so filtering on exact piece matches has no false negatives. Candidates are verified with Myers' bit-parallel edit
distance ("A fast bit-vector algorithm for approximate string matching based on dynamic programming", 1999).

Edit distance is measured in words: runs of letters and digits, after Unicode compatibility normalization and
lowercasing. Case, punctuation and spacing are therefore ignored. The documents are never shuffled: they are
scanned once per block of items, and a benchmark suite usually fits into one block.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    size,
)

from barmill.llm.arrays import (
    list_array,
    merge_spans,
    owners,
    concat_ranges,
    struct_array,
)
from barmill.llm.sharing import broadcast_object
from barmill.llm.words import TokenizedTexts, make_text_udf
from barmill.llm.workspace import stored
from barmill.operators.ranking import with_running_totals

ERROR_RATE = 0.2
# Target bytes of item text per broadcast index. The index is about twice as large as its text.
BLOCK_BYTES = 32 << 20
# Hash prefix length for the bitmap prefilter, which rejects most windows before the binary search.
PREFILTER_BITS = 22


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document row and benchmark item in `items` (`item_id`, `text`).

    A document matches an item of m words if any of its spans is within `floor(error_rate * m)` edits of the item.
    The output columns are `doc_id`, `item_id`, `item_words`, the minimum edit `distance`, and `end_word`: the
    exclusive end offset, in words, of the document's first span at that distance.

    Null texts and texts without words never match, on either side. Items are deduplicated, null ids are
    preserved, and texts are never truncated. Very short items match wherever their words occur, so exclude
    items that are common phrases.
    """
    leak_dfs = [
        docs.select("doc_id", inline(leaks))
        for leaks in _leaks_by_block(items, error_rate, block_bytes)
    ]
    return reduce(DataFrame.unionByName, leak_dfs)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag and return the rest unchanged."""
    for block_idx, leaks in enumerate(_leaks_by_block(items, error_rate, block_bytes)):
        # Materialize between blocks so that a task never holds more than one index.
        docs = (stored(docs) if block_idx else docs).filter(size(leaks) == 0)
    return docs


def _leaks_by_block(
    items: DataFrame, error_rate: float, block_bytes: int
) -> Iterator[Column]:
    """Yield one array column per block of items, listing the items found in each document's text."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    items = items.select(
        col("item_id").cast("long"), make_valid_utf8("text").alias("text")
    ).distinct()
    for block_df in _split_into_blocks(items.filter(col("text") != ""), block_bytes):
        table = block_df.toArrow()
        index = PieceIndex(
            table["item_id"].combine_chunks(),
            table["text"].combine_chunks(),
            error_rate,
        )
        yield _leaks_column(broadcast_object(items.sparkSession, index))


def _split_into_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the items into blocks that exceed `block_bytes` by at most one item."""
    text_bytes = octet_length("text")
    total_bytes = items.agg(F.sum(text_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items]
    totals_df = with_running_totals(
        items.withColumn("all", lit(0)), ["all"], ["item_id", "text"], bytes=text_bytes
    )
    block_idx = floor((col("running_bytes") - 1) / block_bytes)
    return [
        totals_df.filter(block_idx == i) for i in range(-(-total_bytes // block_bytes))
    ]


def _leaks_column(index: Broadcast) -> Column:
    return_type = (
        "array<struct<item_id long, item_words long, distance long, end_word long>>"
    )
    return make_text_udf(lambda texts: index.value.search(texts), return_type)(
        make_valid_utf8("text")
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.utf8_lower(pc.utf8_normalize(texts, "NFKD"))
    return TokenizedTexts(
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN ]+", " ")
    )


class PieceIndex:
    """Approximate-match index of tokenized benchmark items, with their pieces sorted by hash."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, error_rate: float):
        words = _normalize_words(texts)
        rate = Fraction(error_rate).limit_denominator(10_000)
        self.item_ids = item_ids
        self.hashes = words.hashes
        self.bounds = words.bounds
        self.lengths = words.counts
        self.budgets = self.lengths * rate.numerator // rate.denominator

        n_pieces = np.minimum(self.budgets + 1, self.lengths)
        item_idx = owners(n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        starts, ends = (
            i * self.lengths[item_idx] // n_pieces[item_idx]
            for i in (piece_idx, piece_idx + 1)
        )
        hashes = words.hash_words(
            self.bounds[item_idx] + starts, self.bounds[item_idx] + ends
        )
        order = np.argsort(hashes)
        self.piece_hashes = hashes[order]
        self.piece_items = item_idx[order]
        self.piece_offsets = starts[order]
        self.piece_widths = np.unique(ends - starts).tolist()
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[hashes >> (64 - PREFILTER_BITS)] = True

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the best match of every item it contains."""
        words = _normalize_words(texts)
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for item_idx, start, end in self._regions(words):
            pattern = self.hashes[self.bounds[item_idx] : self.bounds[item_idx + 1]]
            distance, end_word = find_closest_match(
                pattern.tolist(), words.hashes[start:end].tolist()
            )
            if distance <= self.budgets[item_idx]:
                text_idx = words.text_of[start]
                match = (distance, start + end_word - words.bounds[text_idx])
                best_matches[text_idx, item_idx] = min(
                    match, best_matches.get((text_idx, item_idx), match)
                )

        rows = sorted((*pair, *match) for pair, match in best_matches.items())
        text_idx, item_idx, distance, end_word = (
            np.array(rows, np.int64).reshape(-1, 4).T
        )
        leaks = struct_array(
            item_id=self.item_ids.take(item_idx),
            item_words=self.lengths[item_idx],
            distance=distance,
            end_word=end_word,
        )
        return list_array(leaks, np.searchsorted(text_idx, np.arange(len(texts) + 1)))

    def _regions(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Return the candidate word ranges around exact piece matches as (item index, start, end)."""
        hit_positions = [np.empty(0, np.int64)]
        hit_pieces = [np.empty(0, np.int64)]
        for width in self.piece_widths:
            hashes = words.hash_windows(width)
            candidates = np.flatnonzero(
                self.sieve[(hashes >> (64 - PREFILTER_BITS)).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self.piece_hashes, hashes[candidates], side)
                for side in ("left", "right")
            )
            hit_positions.append(np.repeat(candidates, high - low))
            hit_pieces.append(concat_ranges(low, high - low))
        pos = np.concatenate(hit_positions)
        pieces = np.concatenate(hit_pieces)

        item_idx = self.piece_items[pieces]
        text_idx = words.text_of[pos]
        anchors = pos - self.piece_offsets[pieces]
        starts = np.maximum(anchors - self.budgets[item_idx], words.bounds[text_idx])
        ends = np.minimum(
            anchors + self.lengths[item_idx] + self.budgets[item_idx],
            words.bounds[text_idx + 1],
        )
        # Offset each item into a disjoint range so that one call merges the overlapping regions of every item.
        stride = len(words) + 1
        order = np.lexsort((starts, item_idx))
        starts, ends = merge_spans(
            (item_idx * stride + starts)[order], (item_idx * stride + ends)[order]
        )
        return zip(
            (starts // stride).tolist(),
            (starts % stride).tolist(),
            (ends % stride).tolist(),
        )


def find_closest_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first such match's end.

    Each column of the dynamic programming table is encoded as two bit vectors: its positive and its negative
    vertical deltas. Python integers have arbitrary precision, so the pattern may have any length.
    """
    match_masks: dict[Hashable, int] = defaultdict(int)
    for row, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = full_mask ^ (full_mask >> 1)

    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = match_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return best
