"""Encode batches of texts into flat token IDs and per-text offsets with the ``tokenizers`` library."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playmart.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    take_sequences,
)

# Number of words cached per task. Once the cache is full, uncached words are re-encoded in each batch.
WORD_CACHE_SIZE = 1_500_000

_WORDS_PER_CALL = 512

# Rare word appended to each word in a tokenizer call, so the token IDs can be split by word.
_WORD_SEPARATOR = "^"

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def _byte_set(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_LETTER = _byte_set(string.ascii_letters)
_IS_STOP = _byte_set(".,;:!?")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and before punctuation that follows a letter. Return words and per-text offsets."""
    split_texts = pc.ascii_split_whitespace(texts)
    data, offsets = flat_bytes(split_texts.flatten())
    is_boundary = np.zeros(len(data) + 1, bool)
    punctuation_offsets = np.flatnonzero(_IS_STOP[data])
    is_boundary[punctuation_offsets] = _IS_LETTER[data[punctuation_offsets - 1]]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return binary_array(data, starts), np.searchsorted(
        starts, offsets[split_texts.offsets.to_numpy()]
    )


class TextEncoder:
    """Encodes each text individually. Works with any tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _each(self, texts: list[str]) -> pa.Array:
        return pa.array(map(self._ids, texts), pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._each(texts.to_pylist())
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()


class WordEncoder(TextEncoder):
    """Encodes each distinct word once. The tokenizer must drop whitespace and split words from punctuation."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._divider_ids = self._ids(_WORD_SEPARATOR)
        self._known_words, self._known_ids = pa.array(
            [], pa.large_binary()
        ), self._each([])
        self._spelling = {
            ord(letter): "".join(self._prepared(letter)) for letter in _LATIN_LETTERS
        }
        self._spells_by_letter = self._prepared(_LATIN_LETTERS) == [
            _LATIN_LETTERS.translate(self._spelling)
        ]
        if any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            self._spells_by_letter = False

    def _prepared(self, word: str) -> list[str]:
        """Normalize and pre-tokenize a word into the inputs of the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(word) if normalizer is not None else word
        return [text for text, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    def _by_model(self, words: list[str]) -> pa.Array:
        """Encode words containing only Latin letters. Normalizing by lookup table halves the preprocessing cost."""
        tokens = list(
            map(
                self._tokenizer.model.tokenize,
                " ".join(words).translate(self._spelling).split(" "),
            )
        )
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], np.uint32
        )
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.fromiter(map(len, tokens), np.int64)), ids
        )

    def _together(self, words: list[str]) -> pa.Array:
        """Encode words in one tokenizer call, falling back to one call per word if the separator is ambiguous."""
        ids = np.array(self._ids(f" {_WORD_SEPARATOR} ".join([*words, ""])), np.uint32)
        ends = (
            np.flatnonzero(ids == self._divider_ids[0])
            if len(self._divider_ids) == 1
            else []
        )
        if len(ends) != len(words):
            return self._each(words)
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._known_words, dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        lookup_indices = np.full(len(dict_encoded.dictionary), -1)
        lookup_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        cache_misses = np.flatnonzero(lookup_indices < 0)
        new_words = dict_encoded.dictionary.take(cache_misses).cast(pa.large_string())
        use_fast_path = (
            np.array(pc.match_substring_regex(new_words, f"^[{_LATIN_LETTERS}]+$"))
            & self._spells_by_letter
        )
        all_words = [self._known_words]
        all_ids = [self._known_ids]
        for mask, encode in (
            (use_fast_path, self._by_model),
            (~use_fast_path, self._together),
        ):
            lookup_indices[cache_misses[mask]] = sum(map(len, all_words)) + np.arange(
                mask.sum()
            )
            all_words.append(dict_encoded.dictionary.take(cache_misses[mask]))
            to_encode = new_words.filter(mask).to_numpy(zero_copy_only=False).tolist()
            all_ids += (
                encode(to_encode[i : i + _WORDS_PER_CALL])
                for i in range(0, len(to_encode), _WORDS_PER_CALL)
            )
        lookup_table = pa.concat_arrays(all_ids)
        if len(self._known_words) < WORD_CACHE_SIZE:
            self._known_words, self._known_ids = (
                pa.concat_arrays(all_words),
                lookup_table,
            )
        ids, offsets = take_sequences(
            lookup_table, lookup_indices[dict_encoded.indices.to_numpy()]
        )
        return ids, offsets[text_offsets]
