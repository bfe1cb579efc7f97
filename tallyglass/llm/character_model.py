"""A character n-gram language model of word spellings in a corpus.

It predicts each letter, and the end of the word, from the previous four letters. N-grams are
counted in a fixed-size hash table, so the model size is independent of the corpus size.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglass.llm.arrays import Tokens, lengths_to_offsets, offsets_to_segment_ids

NGRAM_SLOTS = 2**22
# The symbol for any non-letter. A state is a word's most recent symbols, bit-packed in an integer.
BOUNDARY = 0

_ORDER = 5
_SYMBOL_BITS = 12
_SMOOTHING = 5.0
_UNSEEN_LETTER_PROBABILITY = 0.01


@dataclass(frozen=True)
class CharacterBatch:
    """Strings as a flat array of code points, with a space appended to each string."""

    codes: np.ndarray
    offsets: np.ndarray
    is_letter: np.ndarray
    is_digit: np.ndarray

    @classmethod
    def of(cls, strings: pa.StringArray) -> CharacterBatch:
        """Build a batch from strings, treating combining marks as letters."""
        string_list = pa.ListArray.from_arrays([0, len(strings)], strings)
        offsets = lengths_to_offsets(pc.utf8_length(strings).to_numpy() + 1)
        joined = pc.binary_join(string_list, " ")[0].as_py() + " "
        codes = np.frombuffer(joined.encode("utf-32-le"), np.int32, offsets[-1])
        code_counts = np.bincount(codes, minlength=1)
        categories = np.zeros(len(code_counts), np.int8)
        for code in np.flatnonzero(code_counts):
            categories[code] = "NLM".find(unicodedata.category(chr(code))[0])
        categories = categories[codes]
        return cls(codes, offsets, categories > 0, categories == 0)

    def symbols(self) -> np.ndarray:
        """Encode each character as a model symbol, mapping non-letters to ``BOUNDARY``."""
        return encode_symbols(self.codes) * self.is_letter

    def echoes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: repeats of the previous character, and repeats in runs of 3 or more."""
        is_repeat = np.diff(self.codes, prepend=-1) == 0
        return is_repeat, is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))

    def any_per_string(self, mask: np.ndarray) -> np.ndarray:
        """Return, for each string, whether ``mask`` is true for any of its characters."""
        return np.logical_or.reduceat(mask, self.offsets[:-1])


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points into the model's fixed-size alphabet."""
    return code_points % (2**_SYMBOL_BITS - 1) + 1


def advance_states(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Advance each state by one symbol. A boundary resets the state."""
    return _ngram_suffix(states << _SYMBOL_BITS | symbols, _ORDER - 1) * (
        symbols != BOUNDARY
    )


def tally_ngrams(texts: pa.StringArray, table: np.ndarray) -> None:
    """Add letter n-gram counts to ``table``, skipping words with 3+ identical letters in a row."""
    words = Tokens.words(texts)
    characters = CharacterBatch.of(pc.utf8_lower(words.vocabulary))
    is_elongated = characters.any_per_string(
        characters.echoes()[1] & characters.is_letter
    )
    weights = (np.bincount(words.ids) * ~is_elongated)[
        offsets_to_segment_ids(characters.offsets)
    ]
    symbols = characters.symbols().astype(np.int64)
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        in_word &= np.roll(characters.is_letter, lag)
        ngrams |= np.roll(symbols, lag) * in_word << lag * _SYMBOL_BITS
    encoded = pa.array(ngrams).dictionary_encode()
    ngrams = encoded.dictionary.to_numpy()
    counts = np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64) * (
        ngrams != 0
    )
    for length in range(_ORDER + 1):
        np.add.at(table, _hash_to_slots(ngrams, length), counts)


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated character n-gram model. ``counts`` come from ``tally_ngrams``."""

    counts: np.ndarray

    def surprise(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each symbol's negative log-probability given its state; 0 for repeat boundaries."""
        ngrams = states << _SYMBOL_BITS | symbols
        num_words = self.counts[_hash_to_slots(np.array([BOUNDARY]), 1)]
        probability = np.full(len(ngrams), _UNSEEN_LETTER_PROBABILITY)
        for length in range(_ORDER):
            context_counts = self.counts[_hash_to_slots(states, length)]
            context_counts = (
                np.where(states == BOUNDARY, num_words, context_counts)
                if length
                else context_counts
            )
            ngram_counts = np.minimum(
                self.counts[_hash_to_slots(ngrams, length + 1)], context_counts
            )
            probability = (ngram_counts + _SMOOTHING * probability) / (
                context_counts + _SMOOTHING
            )
        return -np.log(probability) * (ngrams != 0)


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << length * _SYMBOL_BITS) - 1


def _hash_to_slots(ngrams: np.ndarray, length: int) -> np.ndarray:
    """Map the last ``length`` symbols of each n-gram to a table slot using Fibonacci hashing."""
    keys = (_ngram_suffix(ngrams, length) << 3 | length).view(np.uint64)
    hashes = (keys ^ keys >> 29) * np.uint64(0x9E3779B97F4A7C15)
    return (hashes // np.uint64(2**64 // NGRAM_SLOTS)).view(np.int64)
