"""Encode batches of texts as token ids using a ``tokenizers`` tokenizer file."""

import json
import re
import string
from collections.abc import Iterable
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scoremill.llm.tasks import lengths_to_offsets, pack, unpack
from scoremill.llm.token_ids import ID_DTYPE
from scoremill.llm.word_cache import WordCache

_WORDS_PER_CALL = 64
# Latin, Greek and Cyrillic letters. No two of them compose into one character.
_LETTERS = [
    letter for letter in map(chr, range(0x500)) if category(letter) in ("Ll", "Lu")
]


class TextEncoder:
    """Encodes texts with the ``tokenizers`` library, without adding special tokens or truncating."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        rows = [np.array(self._ids(text.as_py()), ID_DTYPE) for text in texts]
        return np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordwiseEncoder(TextEncoder):
    """Encodes word by word, calling the tokenizer only for words not in this worker's cache."""

    def __init__(self, tokenizer_path: str):
        super().__init__(tokenizer_path)
        added_tokens = json.loads(self._definition)["added_tokens"]
        self._added = [token["content"] for token in added_tokens]
        self._special_tokens = "|".join(map(re.escape, self._added))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(self._respelled(texts))
        ids, word_offsets = unpack(
            self._cache.ids_of(words.flatten().cast(pa.binary())), ID_DTYPE
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _respelled(self, texts: pa.Array) -> pa.Array:
        """Normalise texts, except those containing special tokens, which are case-sensitive."""
        normalised = _normalise_texts(texts, self._is_letter, self._is_stop)
        if self._special_tokens:
            has_special = pc.match_substring_regex(normalised, self._special_tokens)
            if has_special.true_count:
                return pc.if_else(has_special, texts, normalised)
        return normalised

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_new_words)

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word."""
        text = words.view(pa.string())
        is_ascii_lower = pc.and_(pc.ascii_is_alpha(text), pc.ascii_is_lower(text))
        is_normalised = is_alphabetic = pc.and_(is_ascii_lower, self._keeps_a_to_z)
        if letters := "".join(map(chr, self._spellings)):
            is_alphabetic = pc.or_(
                is_normalised, pc.match_substring_regex(text, f"^[{letters}]+$")
            )
        packed_ids = pa.nulls(len(words), pa.binary())
        for mask, encode in (
            (is_normalised, self._encode_bare_words),
            (pc.and_not(is_alphabetic, is_normalised), self._encode_letter_words),
            (pc.invert(is_alphabetic), self._encode_words),
        ):
            new_words = text.filter(mask).to_numpy(zero_copy_only=False)
            packed_ids = pc.replace_with_mask(packed_ids, mask, encode(new_words))
        return packed_ids

    def _encode_bare_words(self, words: Iterable[str]) -> pa.Array:
        """Encode words that need no preprocessing by calling the tokenizer's model directly."""
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, words):
            for token in tokens:
                ids.append(token.id)
            offsets.append(len(ids))
        return pack(np.array(ids, ID_DTYPE), np.array(offsets))

    @cached_property
    def _keeps_a_to_z(self) -> bool:
        """Whether preprocessing leaves a run of lowercase ASCII letters unchanged."""
        model_tokens = self._tokenizer.model.tokenize(string.ascii_lowercase)
        return [token.id for token in model_tokens] == self._ids(string.ascii_lowercase)

    def _encode_letter_words(self, words: np.ndarray) -> pa.Array:
        """Normalise alphabetic words with the translation table, then encode them directly."""
        translation_table = self._spellings
        return self._encode_bare_words(
            word.translate(translation_table) for word in words
        )

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """The normalised form, by code point, of each letter that does not split a word."""
        if any(map(str.isalpha, self._added)) or not self._keeps_a_to_z:
            return {}
        normalised_letters = {
            letter: "".join(self._pieces(letter)) for letter in _LETTERS
        }
        return {
            ord(letter): normalised
            for letter, normalised in normalised_letters.items()
            if self._pieces("a".join(3 * [letter])) == ["a".join(3 * [normalised])]
        }

    @cached_property
    def _is_letter(self) -> np.ndarray:
        """A lookup table marking the known letters among one- and two-byte UTF-8 characters."""
        return np.isin(
            np.arange(0x800), [*map(ord, string.ascii_lowercase), *self._spellings]
        )

    @cached_property
    def _is_stop(self) -> np.ndarray:
        """A lookup table of ASCII delimiters that can safely be split from a preceding letter."""
        delimiters = [
            char
            for char in string.punctuation + string.digits
            if not any(char in token for token in self._added)
            and all(
                self._pieces(f"a{char}{suffix}") == self._pieces(f"a {char}{suffix}")
                for suffix in ("", char, "a", "s", "1")
            )
        ]
        return np.isin(np.arange(128), [ord(char) for char in (".", ",", *delimiters)])

    def _pieces(self, text: str) -> list[str]:
        """Apply the normalizer and pre-tokenizer, returning the pieces the model would receive."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode_words(self, words: np.ndarray) -> pa.Array:
        """Encode words in newline-delimited batches to amortise the per-call overhead."""
        batch_texts = (
            "\n".join([*batch, ""]) for batch in batched(words, _WORDS_PER_CALL)
        )
        separator_id = self._mark_id
        ids = np.fromiter(chain.from_iterable(map(self._ids, batch_texts)), ID_DTYPE)
        ends = np.flatnonzero(ids == separator_id) - np.arange(len(words))
        return pack(ids[ids != separator_id], np.append(0, ends))

    @cached_property
    def _mark_id(self) -> int:
        """The id of a newline separator added to this tokenizer copy. No word contains one."""
        self._tokenizer.add_special_tokens(["\n"])
        return self._tokenizer.token_to_id("\n")


def _normalise_texts(
    texts: pa.Array, is_letter: np.ndarray, is_delimiter: np.ndarray
) -> pa.Array:
    """Lowercase ASCII letters and insert a space between a letter and a following delimiter.

    An uppercase letter before a non-ASCII character is left unchanged, since its case could affect
    Unicode composition.
    """
    data, offsets = unpack(texts)
    (positions,) = ((data - ord("!") < 94) & (data - ord("a") >= 26)).nonzero()
    chars = data[positions]
    upper_positions = positions[chars - ord("A") < 26]
    delimiter_positions = positions[is_delimiter[chars]]
    lowered = data.copy()
    lowered[upper_positions[data.take(upper_positions + 1, mode="clip") < 128]] += ord(
        "a"
    ) - ord("A")
    lead_byte, last_byte = (
        lowered.take(delimiter_positions - lag, mode="clip").astype(np.intp)
        for lag in (2, 1)
    )
    two_byte_chars = np.where(
        lead_byte >> 5 == 0b110, (lead_byte & 31) << 6 | last_byte & 63, 0
    )
    space_positions = delimiter_positions[
        is_letter[np.where(last_byte < 128, last_byte, two_byte_chars)]
    ]
    normalised = pack(
        np.insert(lowered, space_positions, ord(" ")),
        offsets + space_positions.searchsorted(offsets),
    )
    return normalised.view(pa.string())
