"""Compute token IDs with the `tokenizers` library, caching them per word to avoid repeated encoding."""

from array import array
from collections.abc import Callable, Iterable
from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barmill.llm.arrays import binary_array, from_binary
from barmill.llm.words import TokenizedTexts

TOKEN_ID_DTYPE = np.dtype("<u4")
# Word count and word length limits keep the cache at roughly 50 MB per Python worker.
CACHED_WORDS = 1_000_000
CACHED_BYTES = 40
SLOT_BITS = 22
PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xDF, 0x100)])
    if letter.islower()
)
IS_PUNCTUATION = np.isin(np.arange(256), list(punctuation.encode()))
PROBE_TEXT = " It's A\tTest,  of\nwhite\r\nSPACE \x0b\x0c in 20 22 ~ ~ été?! "
PROBE_TEXT += "".join(f"so{mark} " for mark in punctuation)


class Encoder:
    """Encode texts exactly as `tokenizers` does with `add_special_tokens=False`, without truncation or padding.

    If the tokenizer discards whitespace, a text's IDs are the concatenated IDs of its words, so each word is
    encoded once and cached. If it is also case-insensitive and splits on punctuation, `Word,` and `word.` share
    a cache entry. A probe text detects these properties; if neither holds, texts are encoded whole.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.definition = tokenizer.to_str()
        self.added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

        def encode_texts(*texts: str) -> list[int]:
            return [
                token_id
                for text in texts
                for token_id in tokenizer.encode(text, add_special_tokens=False).ids
            ]

        self.spelling = _build_letter_mapping(tokenizer)
        self.by_word = encode_texts(PROBE_TEXT) == encode_texts(*PROBE_TEXT.split())
        self.by_stem = encode_texts(PROBE_TEXT) == encode_texts(
            *_extract_stems(pa.array([PROBE_TEXT])).strings().to_pylist()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets. Null texts produce no tokens."""
        texts = texts.fill_null("")
        if not self.by_word:
            return self._encode_whole(texts.to_pylist())
        ids = binary_array(*self._encode_by_word(texts))
        # Added tokens can have arbitrary content and matching rules, so texts that may contain one are encoded whole.
        if self.added_tokens:
            pattern = "|".join(f"\\Q{token}\\E" for token in self.added_tokens)
            has_added_token = pc.match_substring_regex(texts, pattern, ignore_case=True)
            if has_added_token.true_count:
                full_text_ids = binary_array(
                    *self._encode_whole(texts.filter(has_added_token).to_pylist())
                )
                ids = pc.replace_with_mask(ids, has_added_token, full_text_ids)
        return from_binary(ids, TOKEN_ID_DTYPE)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = _extract_stems(texts) if self.by_stem else TokenizedTexts(texts)
        dict_encoded = words.strings().dictionary_encode()
        distinct_word_ids = self._cache.look_up(
            dict_encoded.dictionary, self._encode_words
        )
        ids, word_offsets = from_binary(
            distinct_word_ids.take(dict_encoded.indices), TOKEN_ID_DTYPE
        )
        return ids, word_offsets[words.bounds]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache()

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time so the library uses only this task's core.
        return _flatten_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. Words made of `PLAIN_LETTERS` go directly to the tokenizer model, which is 3x as fast."""
        is_plain = pc.and_(
            pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$"),
            bool(self.spelling),
        )
        normalized_words = (
            " ".join(words.filter(is_plain).to_numpy(zero_copy_only=False))
            .translate(self.spelling)
            .split()
        )
        tokenize = self._tokenizer.model.tokenize
        plain_ids = _flatten_ids(
            [token.id for token in tokenize(word)] for word in normalized_words
        )
        fallback_ids = self._encode_whole(words.filter(pc.invert(is_plain)).to_pylist())
        ids = pc.replace_with_mask(
            pa.nulls(len(words), pa.binary()), is_plain, binary_array(*plain_ids)
        )
        return pc.replace_with_mask(
            ids, pc.invert(is_plain), binary_array(*fallback_ids)
        )


def _extract_stems(texts: pa.Array) -> TokenizedTexts:
    """Split texts into ASCII-lowercased words, separating short runs of trailing punctuation after a plain letter."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    punctuated_indices = np.flatnonzero(
        IS_PUNCTUATION.take(words.data.take(words.ends - 1))
    )
    split_offsets = words.ends[punctuated_indices] - 1
    for _ in range(3):
        split_offsets -= IS_PUNCTUATION[words.data[split_offsets - 1]]
    last_byte = words.data[split_offsets - 1].astype(np.int64)
    last_codepoint = np.where(
        words.data[split_offsets - 2] == 0xC3,
        last_byte + 0x40,
        last_byte * (last_byte < 0x80),
    )
    follows_letter = np.isin(last_codepoint, list(map(ord, PLAIN_LETTERS)))
    words.split(punctuated_indices[follows_letter], split_offsets[follows_letter])
    return words


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), [0]
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain letter to the form the tokenizer model receives.

    The mapping is empty unless a run of letters stays a single pre-token and is normalized letter by letter.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in PLAIN_LETTERS}
    return (
        mapping
        if pre_tokenize(3 * PLAIN_LETTERS) == [3 * PLAIN_LETTERS.translate(mapping)]
        else {}
    )


class _WordCache:
    """Cache of token IDs by word, backed by two flat arrays that use a third of the memory of a dict.

    A word's hash selects a slot that holds its entry index. The first word in a slot is never evicted, which works
    because frequent words tend to appear early. Entry 0 is an empty-string sentinel that matches no word.
    """

    def __init__(self):
        self.entries = np.zeros(1 << SLOT_BITS, np.int32)
        self.words = pa.array([""])
        self.ids = pa.array([b""])

    def look_up(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token IDs for distinct words. Cache misses are passed to `encode` and cached if there is room."""
        slots = (TokenizedTexts(words).hashes >> 64 - SLOT_BITS).view(np.int64)
        entries = self.entries[slots]
        is_miss = pc.not_equal(self.words.take(entries), words)
        miss_indices = pc.indices_nonzero(is_miss).to_numpy()
        new_words = words.take(miss_indices)
        new_ids = encode(new_words)

        is_cacheable = (entries[miss_indices] == 0) & (
            pc.binary_length(new_words).to_numpy() <= CACHED_BYTES
        )
        if len(
            insert_indices := np.flatnonzero(is_cacheable)[
                : CACHED_WORDS - len(self.words)
            ]
        ):
            self.entries[slots[miss_indices[insert_indices]]] = len(
                self.words
            ) + np.arange(len(insert_indices))
            self.words = pa.concat_arrays([self.words, new_words.take(insert_indices)])
            self.ids = pa.concat_arrays([self.ids, new_ids.take(insert_indices)])
        return pc.replace_with_mask(self.ids.take(entries), is_miss, new_ids)
