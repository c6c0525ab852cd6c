"""Repetition quality filters, based on the fraction of a text covered by duplicate n-grams and lines.

Each text is evaluated independently, in one pass without a shuffle. N-grams and lines are compared by 64-bit hashes.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from barmill.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    merge_spans,
    struct_array,
    segment_sums,
)
from barmill.llm.words import TokenizedTexts, mix64, make_text_udf

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to pass the repetition filter.

    The base rules require at least `min_words` words, of which at most `max_repeat_percent` are in windows of
    `repeat_window` words that occur more than once. Shares are fractions of a text's word characters, and count
    only the second and later occurrences of a line or of an n-gram of the given length. Short n-grams repeat in
    any long text, so their thresholds are higher.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_share: float = 0.3
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 4: 0.45, 5: 0.3, 10: 0.25}
    )


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return `doc_id`, repetition metrics and filter results for every input row, including duplicate rows.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `#*$%&|<>`).
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words in windows that occur more than once, including the first occurrence.
    - `dup_line_share` and `dup_<n>gram_share`: see `RepetitionRules`.
    - `base_failed`: the text fails a base rule. `kept`: the text passes every rule.

    A null or empty text scores 0 on all metrics, so it fails the minimum length. Long texts are never truncated.
    """
    return docs.select(
        "doc_id", _repetition_metrics_column(rules).alias("judged")
    ).select("doc_id", "judged.*")


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that `measure_repetition` flags as `kept`, unchanged."""
    return docs.filter(_repetition_metrics_column(rules)["kept"])


def _repetition_metrics_column(rules: RepetitionRules) -> Column:
    fields = [f"{name} long" for name in COUNTS]
    fields += [
        "dup_line_share double",
        *[f"dup_{n}gram_share double" for n in sorted(rules.max_ngram_shares)],
    ]
    fields += ["base_failed boolean", "kept boolean"]
    return make_text_udf(partial(_evaluate_rules, rules), ", ".join(fields))(
        col("text")
    )


def _evaluate_rules(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    continuation_bytes = np.flatnonzero((words.data & 0xC0) == 0x80)
    continuation_counts = np.bincount(
        np.searchsorted(words.ends, continuation_bytes), minlength=len(words)
    )
    char_offsets = sizes_to_offsets(words.ends - words.starts - continuation_counts)
    word_chars = np.diff(char_offsets[words.bounds])

    def compute_coverage(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of words and the fraction of word characters that the spans cover in each text."""
        starts, ends = merge_spans(starts, ends)
        span_bounds = np.searchsorted(starts, words.bounds)
        covered_chars = segment_sums(
            char_offsets[ends] - char_offsets[starts], span_bounds
        )
        return segment_sums(ends - starts, span_bounds), covered_chars / np.maximum(
            word_chars, 1
        )

    dup_line_starts, dup_line_ends = _find_duplicate_lines(words)
    shares = {"dup_line_share": compute_coverage(dup_line_starts, dup_line_ends)[1]}
    within_limits = shares["dup_line_share"] <= rules.max_line_share

    # An n-gram can only repeat if its prefix does, so each length prunes the candidate positions for the next.
    positions = np.arange(len(words))
    for n in sorted({rules.repeat_window, *rules.max_ngram_shares}):
        positions = positions[
            positions + n <= words.bounds[words.text_of[positions] + 1]
        ]
        is_duplicate, seen_before = _flag_duplicate_hashes(
            words.hash_words(positions, positions + n), words.text_of[positions]
        )
        positions, repeat_positions = positions[is_duplicate], positions[seen_before]
        if n == rules.repeat_window:
            n_repeat_words = compute_coverage(positions, positions + n)[0]
        if n in rules.max_ngram_shares:
            shares[f"dup_{n}gram_share"] = share = compute_coverage(
                repeat_positions, repeat_positions + n
            )[1]
            within_limits &= share <= rules.max_ngram_shares[n]

    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(IS_SYMBOL[words.data]), words.text_starts)
        ),
        n_dup_lines=np.diff(np.searchsorted(dup_line_starts, words.bounds)),
        n_repeat_words=n_repeat_words,
        **shares,
        base_failed=base_failed,
        kept=~base_failed & within_limits,
    )


def _find_duplicate_lines(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word spans of lines that duplicate an earlier line in the same text."""
    line_breaks = np.sort(
        np.concatenate([np.flatnonzero(words.data == ord("\n")), words.text_starts - 1])
    )
    word_bounds = np.searchsorted(words.starts, line_breaks)
    lines = np.flatnonzero(np.diff(word_bounds))
    hashes = words.hash_bytes(line_breaks[lines] + 1, line_breaks[lines + 1])
    dup_lines = lines[
        _flag_duplicate_hashes(hashes, words.text_of[word_bounds[lines]])[1]
    ]
    return word_bounds[dup_lines], word_bounds[dup_lines + 1]


def _flag_duplicate_hashes(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the hashes duplicated within a text: all occurrences, and all but the first."""
    keys = hashes + mix64(text_idx.view(np.uint64))
    order = np.argsort(keys)
    is_run_start = flag_run_starts(keys[order])
    in_duplicate_run = ~(is_run_start & np.roll(is_run_start, -1))
    order = order[in_duplicate_run]
    is_run_start = is_run_start[in_duplicate_run]

    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order] = True
    seen_before = is_duplicate.copy()
    seen_before[np.minimum.reduceat(order, np.flatnonzero(is_run_start))] = False
    return is_duplicate, seen_before
