"""Words of whole batches of texts, found and hashed without a Python step per word.

A word is a run of anything but ASCII white space. A null text has no words.
"""

import string
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count, translate

from barmill.llm.arrays import sizes_to_offsets, owners, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Texts are worked on in slices of this many bytes, which bounds memory and keeps the arrays in the CPU's cache.
SLICE_BYTES = 1 << 19
# Any odd number can be the base of a polynomial hash modulo 2**64; this one is 2**64 over the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def count_words(text: Column) -> Column:
    """The number of words, counted in the JVM."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z, and nothing else."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows that hold about `size` bytes together. A text is never cut."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(first, last) for first, last in pairwise([0, *cuts.tolist(), len(texts)])
    )


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of `compute`, which gets a slice of the texts and of any further columns."""

    def by_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(*(column[rows] for column in columns))
                for rows in slice_by_bytes(columns[0], size)
            ]
        )

    return arrow_udf(by_slices, result_type)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread each bit of 64-bit values over all bits, one to one: the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class TokenizedTexts:
    """The words of some texts, numbered through all of them.

    `data` holds the UTF-8 bytes with a space around each text, which starts at `text_starts`. Word `i` is
    `data[starts[i]:ends[i]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(self, texts: pa.Array):
        blank, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        spaced = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), blank, space, null_handling="replace"
        )
        self.text_starts = sizes_to_offsets(pc.binary_length(spaced).to_numpy()) + 1
        # The spaces at the end let eight bytes be read from any place in a text.
        self.data = np.full(self.text_starts[-1] + 8, ord(" "), np.uint8)
        self.data[1:-8] = np.frombuffer(
            spaced.buffers()[2] or b"", np.uint8, len(self.data) - 9
        )

        in_word = (self.data != ord(" ")) & (
            self.data - ord("\t") > ord("\r") - ord("\t")
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def split(self, words: np.ndarray, cuts: np.ndarray) -> None:
        """Cut some words in two, each at a place in `data`. Call this before asking for anything else."""
        self.starts, self.ends = np.insert(self.starts, words + 1, cuts), np.insert(
            self.ends, words, cuts
        )
        self.bounds = self.bounds + np.searchsorted(words, self.bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return owners(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.ends)

    def strings(self) -> pa.Array:
        """The words themselves."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), 2 * len(self), buffers
        )
        return words_and_gaps.take(np.arange(0, 2 * len(self), 2)).cast(pa.string())

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which `width` consecutive words of one text begin."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def hash_windows(self, width: int) -> np.ndarray:
        """The rolling hash of `width` words from each word on. The windows run across the ends of texts."""
        count = max(len(self) - width + 1, 0)
        return self.hash_words(slice(0, count), slice(width, width + count))

    def hash_words(
        self, first: np.ndarray | slice, last: np.ndarray | slice
    ) -> np.ndarray:
        """The rolling hash of the words from each `first` up to `last`, at a cost that ignores their number."""
        running, unshift = self._polynomial
        return (running[last] - running[first]) * unshift[first]

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of `data`, which is read eight bytes at a time."""
        eight_bytes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = ends - starts
        hashes = mix64(eight_bytes[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])

        long = np.flatnonzero(sizes > 8)
        more = (sizes[long] - 1) // 8
        owner = np.repeat(long, more)
        offset = 8 * concat_ranges(1, more)
        chunks = (
            eight_bytes[starts[owner] + offset]
            & LOW_BYTE_MASKS[np.minimum(sizes[owner] - offset, 8)]
        )
        np.add.at(hashes, owner, mix64(mix64(chunks) + offset.view(np.uint64)))
        return mix64(hashes + sizes.view(np.uint64))

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        shift, unshift = (
            np.cumprod(np.full(len(self) + 1, base, np.uint64))
            for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
        )
        running = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * shift[:-1], out=running[1:])
        return running, unshift
