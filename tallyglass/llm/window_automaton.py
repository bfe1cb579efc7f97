"""A word-level Aho-Corasick automaton that finds all n-gram windows of a set of items in one scan.

Any 13-word window fully contains one of its item's consecutive 7-word blocks, so only these
*anchors* are indexed; an item shorter than a window is its own anchor. Each word is encoded as one
symbol, giving at most one state per item word. Symbols can collide, so each candidate match is
verified against every *context* of its anchor (the item's words in and around it) to check that
the exact match spans a full window. Contexts are stored in ``_settings``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglass.llm.arrays import (
    Tokens,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    hash_integers,
)

# The automaton scans a state's transitions linearly, so a small alphabet is faster.
_SYMBOLS = 32
_MATCHES_PER_STEP = 2**15
# Sentinel word IDs. They must differ so that nothing matches the padding outside an item.
_UNKNOWN, _BEYOND_ITEM = -1, -2


class WindowAutomaton:
    """An index of all ``window``-word windows in ``items``. Items are identified by position."""

    def __init__(self, items: Tokens, window: int) -> None:
        self._vocabulary = items.vocabulary
        self._window = window
        self._reach = window // 2
        lengths = np.diff(items.offsets)
        block_size = window - self._reach
        anchor_offsets = lengths_to_offsets(
            np.where(lengths < window, lengths > 0, lengths // block_size)
        )
        item_ids = offsets_to_segment_ids(anchor_offsets)
        starts = (
            items.offsets[item_ids]
            + (np.arange(len(item_ids)) - anchor_offsets[item_ids]) * block_size
        )
        sizes = np.where(lengths < window, lengths, block_size)[item_ids]
        self._list_settings(
            self._around(items, item_ids, starts, _BEYOND_ITEM), sizes, item_ids
        )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        encoded = _encode_word_ids(items.ids)
        for start, end in zip(starts, starts + sizes):
            self._automaton.add_word(encoded[start:end])
        self._automaton.make_automaton()

    def search(self, texts: Tokens) -> Iterator[list[int]]:
        """Yield the text index, start and end word offsets, and context ID of each matched span."""
        if not len(self._automaton):
            return
        word_id_map = (
            pc.index_in(texts.vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        words = Tokens(self._vocabulary, word_id_map[texts.ids], texts.offsets)
        matches = self._automaton.iter(_encode_word_ids(words.ids))
        while batch := list(islice(matches, _MATCHES_PER_STEP)):
            last_indices, sizes = np.array(batch).T
            yield from self._confirmed(words, last_indices + 1 - sizes, sizes)

    def items_of(self, context_ids: Iterable[int]) -> np.ndarray:
        """Return the indices of the items containing the given contexts."""
        ids = np.fromiter(context_ids, np.int64)
        return self._items[
            concat_ranges(self._item_offsets[ids], self._item_offsets[ids + 1])
        ]

    def _list_settings(
        self, contexts: np.ndarray, sizes: np.ndarray, item_ids: np.ndarray
    ) -> None:
        """Deduplicate contexts across items and store them sorted by anchor key."""
        keys = self._anchor_keys(contexts, sizes)
        order = np.argsort(keys)
        contexts, row_type = contexts[order], pa.binary(
            contexts.itemsize * contexts.shape[1]
        )
        packed = pa.Array.from_buffers(
            row_type, len(contexts), [None, pa.py_buffer(contexts.ravel())]
        )
        context_ids = packed.dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            context_ids, return_index=True, return_counts=True
        )
        self._settings, self._keys = contexts[first_indices], keys[order][first_indices]
        self._needed = (
            (self._settings != _BEYOND_ITEM).sum(axis=1).clip(max=self._window)
        )
        self._items, self._item_offsets = item_ids[order][
            np.argsort(context_ids)
        ], lengths_to_offsets(counts)

    def _confirmed(
        self, words: Tokens, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[list[int]]:
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        contexts = self._around(words, text_ids, starts, _UNKNOWN)
        keys = self._anchor_keys(contexts, sizes)
        positions = starts - words.offsets[text_ids]
        first_context_ids = np.searchsorted(self._keys, keys)
        pair_offsets = lengths_to_offsets(
            np.searchsorted(self._keys, keys, "right") - first_context_ids
        )
        # Thousands of contexts can share one anchor, so the comparisons are also batched.
        for batch_start in range(0, pair_offsets[-1], _MATCHES_PER_STEP):
            pair_ids = np.arange(
                batch_start, min(batch_start + _MATCHES_PER_STEP, pair_offsets[-1])
            )
            match_ids = np.searchsorted(pair_offsets, pair_ids, "right") - 1
            context_ids = (
                first_context_ids[match_ids] + pair_ids - pair_offsets[match_ids]
            )
            left_equal, right_equal = np.hsplit(
                self._settings[context_ids] == contexts[match_ids], [self._reach]
            )
            span_starts = positions[match_ids] - _count_leading_true(
                left_equal[:, ::-1]
            )
            span_ends = positions[match_ids] + _count_leading_true(right_equal)
            spans = np.column_stack(
                [text_ids[match_ids], span_starts, span_ends, context_ids]
            )
            yield from spans[
                span_ends - span_starts >= self._needed[context_ids]
            ].tolist()

    def _around(
        self, words: Tokens, text: np.ndarray, starts: np.ndarray, fill_value: int
    ) -> np.ndarray:
        """Return one row of word IDs per anchor, covering every window that could contain it."""
        text_starts = words.offsets[text]
        text_ends = words.offsets[text + 1]
        contexts = np.full(
            (len(starts), self._reach + self._window), fill_value, np.int32
        )
        for offset, column in enumerate(contexts.T, -self._reach):
            in_bounds = (text_starts <= starts + offset) & (starts + offset < text_ends)
            column[in_bounds] = words.ids[starts[in_bounds] + offset]
        return contexts

    def _anchor_keys(self, contexts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(contexts), np.uint64)
        for position, column in enumerate(contexts.T[self._reach :]):
            keys = np.where(
                position < sizes, hash_integers(keys + column.astype(np.uint64)), keys
            )
        return keys


def _encode_word_ids(ids: np.ndarray) -> str:
    """Encode each word as one character. Out-of-vocabulary words get one that no anchor uses."""
    return (
        (np.where(ids == _UNKNOWN, _SYMBOLS, ids % _SYMBOLS) + 1)
        .astype("u1")
        .tobytes()
        .decode()
    )


def _count_leading_true(flags: np.ndarray) -> np.ndarray:
    """Count the consecutive true values at the start of each row."""
    return np.logical_and.accumulate(flags, axis=1).sum(axis=1)
