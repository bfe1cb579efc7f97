"""Restore obfuscated words such as ``1d10t``, ``i d i o t`` and ``idioooot``.

Obfuscation is modelled as a noisy channel. Each observed character has up to four candidates:
itself, two letters it may represent, or a deletion if it is a repeat or a separator. The Viterbi
algorithm finds the lowest-cost path through this lattice under the channel model combined with a
character language model. Decoding is vectorized over the *segments* of a batch, which are single
words or runs of three or more isolated characters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglass.llm.arrays import (
    Tokens,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_lists,
)
from tallyglass.llm.character_model import (
    CharacterModel,
    CharacterBatch,
    advance_states,
    encode_symbols,
)

# Leetspeak digits and symbols, mapped to the letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}

_HOMOGLYPH_CHARS = re.escape("".join(HOMOGLYPHS))
_SINGLE_CHAR_PATTERN = rf"^(?:[^\pL\pN]*[\pL\pN]|[{_HOMOGLYPH_CHARS}])[^\pL\pN]*$"
# Lattice symbol for a deleted character.
_NO_OUTPUT = -1
# Long segments are decoded in chunks: maximum characters per chunk, and chunks per batch.
_PIECE_LENGTH = 128
_PIECES_PER_BATCH = 2048


@dataclass(frozen=True)
class NoisyChannel:
    """Candidate costs as negative log-probabilities. An unchanged letter has zero cost."""

    look_alike: float = 4.0
    digit_in_word: float = 6.0
    punctuation: float = 2.0
    doubled_letter: float = 9.0
    drawn_out_letter: float = 0.1
    gap_between_lone_letters: float = 0.5
    gap_in_word: float = 6.0


@dataclass(frozen=True)
class _Lattice:
    """One row per character and one column per candidate. Invalid candidates have infinite cost."""

    written: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


@dataclass(frozen=True)
class Deobfuscator:
    """Decoder that combines a character language model with a noisy channel model."""

    model: CharacterModel
    channel: NoisyChannel = NoisyChannel()

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        """Return the most likely words of each text, lowercased and joined by single spaces."""
        segments = _split_segments(texts)
        restored = self._restore_stretches(pc.utf8_lower(segments.vocabulary))
        non_empty = (pc.binary_length(restored).to_numpy() > 0)[segments.ids]
        words = restored.take(segments.ids[non_empty])
        return pc.binary_join(
            to_lists(words, lengths_to_offsets(non_empty)[segments.offsets]), " "
        )

    def _restore_stretches(self, segments: pa.StringArray) -> pa.StringArray:
        chars = CharacterBatch.of(segments)
        decoded = _decode_literally(chars)
        is_ambiguous = _is_ambiguous(chars)
        if is_ambiguous.any():
            ambiguous_chars = CharacterBatch.of(segments.filter(is_ambiguous))
            positions = concat_ranges(
                chars.offsets[:-1][is_ambiguous], chars.offsets[1:][is_ambiguous]
            )
            decoded[positions] = self._decode(
                self._lattice(ambiguous_chars), ambiguous_chars.offsets
            )
        return _to_strings(decoded, chars.offsets)

    def _lattice(self, chars: CharacterBatch) -> _Lattice:
        channel = self.channel
        letters = _lookup_homoglyphs(chars.codes)
        is_word_char = chars.is_letter | chars.is_digit | (letters[:, 0] > 0)
        is_isolated = (
            is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
        )
        positions = np.arange(len(is_word_char))
        segment_ids = offsets_to_segment_ids(chars.offsets)
        prev_pos = np.maximum.accumulate(np.where(is_word_char, positions, -1))
        next_pos = np.minimum.accumulate(
            np.where(is_word_char, positions, len(is_word_char))[::-1]
        )[::-1]
        is_gap = (
            ~is_word_char
            & (prev_pos >= chars.offsets[segment_ids])
            & (next_pos < chars.offsets[segment_ids + 1])
        )
        is_doubled, is_elongated = chars.echoes()
        deletion_rules = [
            (
                is_gap
                & is_isolated[prev_pos]
                & is_isolated.take(next_pos, mode="clip"),
                channel.gap_between_lone_letters,
            ),
            (is_gap, channel.gap_in_word),
            (is_word_char & is_elongated, channel.drawn_out_letter),
            (is_word_char & is_doubled, channel.doubled_letter),
        ]
        is_letter_or_space = chars.is_letter | (chars.codes == ord(" "))
        costs = [
            np.select(
                [is_letter_or_space, chars.is_digit],
                [0.0, channel.digit_in_word],
                channel.punctuation,
            ),
            np.where(letters > 0, channel.look_alike, np.inf),
            np.select(*zip(*deletion_rules), np.inf),
        ]
        deletions = np.full(len(is_word_char), _NO_OUTPUT)
        return _Lattice(
            np.column_stack([_decode_literally(chars), letters, deletions]),
            np.column_stack([chars.symbols(), encode_symbols(letters), deletions]),
            np.column_stack(costs),
        )

    def _decode(self, lattice: _Lattice, offsets: np.ndarray) -> np.ndarray:
        """Return the output code point for each character on its segment's best path."""
        relative_pos = np.arange(offsets[-1]) - offsets[offsets_to_segment_ids(offsets)]
        bounds = np.append(
            np.flatnonzero(relative_pos % _PIECE_LENGTH == 0), offsets[-1]
        )
        batch_starts = range(0, len(bounds) - 1, _PIECES_PER_BATCH)
        paths = [
            self._viterbi(lattice, bounds[i : i + _PIECES_PER_BATCH + 1])
            for i in batch_starts
        ]
        return lattice.written[np.arange(offsets[-1]), np.concatenate(paths)]

    def _viterbi(self, lattice: _Lattice, bounds: np.ndarray) -> np.ndarray:
        """Return each character's candidate index on the best path between consecutive bounds."""
        pos, end = bounds[:-1], bounds[1:]
        state = np.zeros(len(pos), np.int64)
        cost = np.zeros(len(pos))
        backpointer = pos * 0
        history = []
        while len(pos):
            path, candidate = np.nonzero(np.isfinite(lattice.costs[pos]))
            pos = pos[path]
            end = end[path]
            state = state[path]
            symbol = lattice.symbols[pos, candidate]
            cost = cost[path] + lattice.costs[pos, candidate]
            emitting = np.flatnonzero(symbol != _NO_OUTPUT)
            cost[emitting] += self.model.surprise(state[emitting], symbol[emitting])
            state[emitting] = advance_states(state[emitting], symbol[emitting])
            # Keep the lowest-cost path per position and state, and only one at the end of a chunk.
            state[pos + 1 == end] = 0
            order = np.lexsort((cost, state, pos))
            is_new_group = (np.diff(pos[order]) != 0) | (np.diff(state[order]) != 0)
            best = order[np.append(True, is_new_group)]
            has_next = pos[best] + 1 < end[best]
            history.append(
                (
                    pos[best],
                    candidate[best],
                    backpointer[path[best]],
                    np.flatnonzero(~has_next),
                )
            )
            backpointer = np.flatnonzero(has_next)
            active = best[has_next]
            pos = pos[active] + 1
            end = end[active]
            state = state[active]
            cost = cost[active]

        selected = np.zeros(bounds[-1] - bounds[0], np.int64)
        path_indices = np.zeros(0, np.int64)
        for positions, candidates, backpointers, finished in reversed(history):
            path_indices = np.append(path_indices, finished)
            selected[positions[path_indices] - bounds[0]] = candidates[path_indices]
            path_indices = backpointers[path_indices]
        return selected


def _split_segments(texts: pa.StringArray) -> Tokens:
    """Split texts into words, merging runs of three or more isolated characters into one token."""
    words = Tokens.words(texts)
    vocab_matches = pc.match_substring_regex(words.vocabulary, _SINGLE_CHAR_PATTERN)
    is_isolated = np.append(
        vocab_matches.to_numpy(zero_copy_only=False)[words.ids], False
    )
    extends_run = is_isolated & np.roll(is_isolated, 1)
    extends_run[words.offsets] = False
    bounds = np.flatnonzero(
        ~(extends_run & (np.roll(extends_run, 1) | np.roll(extends_run, -1)))
    )
    runs = np.flatnonzero(np.diff(bounds) > 1)
    run_tokens = words.vocabulary.take(
        words.ids[concat_ranges(bounds[runs], bounds[runs + 1])]
    )
    joined = pc.binary_join(
        to_lists(run_tokens, lengths_to_offsets(np.diff(bounds)[runs])), " "
    )
    ids = words.ids[bounds[:-1]]
    ids[runs] = len(words.vocabulary) + np.arange(len(runs))
    vocabulary = pa.concat_arrays([words.vocabulary, joined])
    return Tokens(vocabulary, ids, np.searchsorted(bounds, words.offsets))


def _is_ambiguous(chars: CharacterBatch) -> np.ndarray:
    """Flag segments with a letter and more than one lattice path. Numbers are left unchanged."""
    is_alnum = chars.is_letter | chars.is_digit
    follows_gap = is_alnum & ~np.roll(is_alnum, 1)
    follows_gap[chars.offsets[:-1]] = False
    is_homoglyph = np.isin(
        chars.codes, [ord(glyph) for glyph in HOMOGLYPHS], kind="table"
    )
    has_alternatives = is_homoglyph | follows_gap | is_alnum & chars.echoes()[0]
    return chars.any_per_string(has_alternatives) & chars.any_per_string(
        chars.is_letter
    )


def _lookup_homoglyphs(codes: np.ndarray) -> np.ndarray:
    """Return up to two candidate letters for each character, padded with 0."""
    table = np.zeros((128, 2), np.int32)
    for glyph, letters in HOMOGLYPHS.items():
        table[ord(glyph), : len(letters)] = [ord(letter) for letter in letters]
    return table.take(codes, axis=0, mode="clip")


def _decode_literally(chars: CharacterBatch) -> np.ndarray:
    return np.where(chars.is_letter | chars.is_digit, chars.codes, ord(" "))


def _to_strings(codes: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build one string per segment. Newline is a safe delimiter because no segment contains it."""
    codes[offsets[1:] - 1] = ord("\n")
    lines = codes[codes != _NO_OUTPUT].tobytes().decode("utf-32-le")
    segments = pc.ascii_trim_whitespace(pc.split_pattern([lines], "\n").values[:-1])
    return pc.binary_join(pc.ascii_split_whitespace(segments), " ")
