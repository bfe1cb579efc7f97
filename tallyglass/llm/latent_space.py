"""Latent semantic analysis: embed texts as low-dimensional vectors for cosine similarity.

Each word produces four terms: the word itself, its character classes, its length, and the distance
to its previous occurrence. The last three are style features. They generalize to unseen words and
distinguish prose from navigation menus, all-caps text and repetitive text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglass.llm.arrays import (
    Tokens,
    hash_strings,
    offsets_to_segment_ids,
    hash_integers,
    to_bytes,
    to_lists,
)

# Terms are hashed to slots. The first slots are reserved for style features, the rest for words.
TERM_SLOTS = 2**18
_STYLE_SLOTS = 2**14
_MAX_WORD_LENGTH = 31
_POWER_ITERATIONS = 3
_ROWS_PER_BLOCK = 256

SPARSE_ROW_TYPE = "struct<columns: array<int>, weights: array<float>>"


def tally_document_frequencies(texts: pa.StringArray, table: np.ndarray) -> None:
    """Add each term's document frequency to ``table`` in place. Slot 0 holds the document count."""
    np.add.at(table, _count_terms(texts)[1], 1)
    table[0] += len(texts)


@dataclass(frozen=True)
class TermWeights:
    """Column indices and inverse document frequencies for the most frequent terms in a corpus."""

    column_of_slot: np.ndarray
    rarity: np.ndarray

    @classmethod
    def from_frequencies(cls, table: np.ndarray, max_terms: int) -> TermWeights:
        """Select the top ``max_terms`` terms from a ``tally_document_frequencies`` table."""
        top_slots = 1 + np.argsort(-table[1:], kind="stable")[:max_terms]
        column_of_slot = np.full(TERM_SLOTS, -1, np.int32)
        column_of_slot[top_slots] = np.arange(len(top_slots))
        return cls(column_of_slot, 1 + np.log((1 + table[0]) / (1 + table[top_slots])))

    def weigh(self, texts: pa.StringArray) -> pa.StructArray:
        """Return a ``SPARSE_ROW_TYPE`` row of TF-IDF weights for each text.

        Word and style features are L2-normalized separately so that they contribute equally.
        """
        text_ids, slots, counts = _count_terms(texts)
        in_vocab = np.flatnonzero(self.column_of_slot[slots] >= 0)
        in_vocab = in_vocab[np.argsort(text_ids[in_vocab], kind="stable")]
        text_ids = text_ids[in_vocab]
        slots = slots[in_vocab]
        counts = counts[in_vocab]
        columns = self.column_of_slot[slots]
        weights = np.sqrt(counts) * self.rarity[columns]
        norm_groups = 2 * text_ids + (slots < _STYLE_SLOTS)
        weights /= np.sqrt(np.bincount(norm_groups, weights**2))[norm_groups]
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        fields = [
            to_lists(columns, offsets),
            to_lists(weights.astype(np.float32), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["columns", "weights"])


def fit_truncated_svd(
    rows: pa.StructArray, num_features: int, dimensions: int
) -> np.ndarray:
    """Return the top right singular vectors of ``rows`` as columns, using subspace iteration."""

    def apply_gram_matrix(basis: np.ndarray) -> np.ndarray:
        products = (
            block.T @ (block @ basis)
            for block in _iter_dense_blocks(rows, num_features)
        )
        return sum(products, np.zeros_like(basis))

    basis = np.random.default_rng(0).standard_normal((num_features, dimensions + 16))
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(apply_gram_matrix(basis)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ apply_gram_matrix(basis))
    significant_vectors = eigenvectors[:, eigenvalues > 1e-9 * eigenvalues.max()]
    return basis @ significant_vectors[:, -dimensions:]


def project(rows: pa.StructArray, basis: np.ndarray) -> np.ndarray:
    """Project sparse rows onto ``basis`` and L2-normalize them. Zero projections remain zero."""
    blocks = [block @ basis for block in _iter_dense_blocks(rows, len(basis))]
    vectors = np.concatenate([basis[:0], *blocks])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)


def _iter_dense_blocks(rows: pa.StructArray, num_features: int) -> Iterator[np.ndarray]:
    for start in range(0, len(rows), _ROWS_PER_BLOCK):
        columns, weights = rows[start : start + _ROWS_PER_BLOCK].flatten()
        block = np.zeros((len(columns), num_features))
        indices = (
            offsets_to_segment_ids(columns.offsets.to_numpy()),
            columns.flatten().to_numpy(),
        )
        block[indices] = weights.flatten().to_numpy()
        yield block


def _count_terms(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as parallel arrays of text ids, slots and counts.

    The four feature types are concatenated in slot order, so each text's slots are ascending.
    """
    words = Tokens.words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    data, offsets = to_bytes(words.vocabulary)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary)) % (
        TERM_SLOTS - _STYLE_SLOTS
    )
    shapes = hash_integers(
        np.bitwise_or.reduceat(_build_character_classes()[data], offsets[:-1])
    )
    recency = _recency(words.ids, text_ids)
    feature_counts = [
        _count_slots(text_ids, words.ids, np.diff(offsets).clip(max=_MAX_WORD_LENGTH)),
        _count_slots(
            text_ids,
            recency,
            _MAX_WORD_LENGTH + 1 + np.arange(recency.max(initial=0) + 1),
        ),
        _count_slots(
            text_ids, words.ids, (128 + shapes % (_STYLE_SLOTS - 128)).astype(np.int64)
        ),
        _count_slots(
            text_ids, words.ids, (_STYLE_SLOTS + word_hashes).astype(np.int64)
        ),
    ]
    return tuple(map(np.concatenate, zip(*feature_counts)))


def _count_slots(
    text_ids: np.ndarray, ids: np.ndarray, id_to_slot: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text id, slot) pairs and their counts.

    Uses a dense text-by-slot count matrix to avoid a sort when that matrix has no more entries
    than there are words.
    """
    is_used = np.zeros(id_to_slot.max(initial=0) + 1, bool)
    is_used[id_to_slot] = True
    num_slots = np.count_nonzero(is_used)
    if not 0 < num_slots * (text_ids.max(initial=0) + 1) <= len(text_ids):
        keys, counts = np.unique(
            text_ids * TERM_SLOTS + id_to_slot.take(ids), return_counts=True
        )
        return *np.divmod(keys, TERM_SLOTS), counts
    id_to_column = np.cumsum(is_used)[id_to_slot] - 1
    dense_counts = np.bincount(text_ids * num_slots + id_to_column.take(ids))
    keys = np.flatnonzero(dense_counts)
    rows, columns = np.divmod(keys, num_slots)
    return rows, np.flatnonzero(is_used)[columns], dense_counts[keys]


def _build_character_classes() -> np.ndarray:
    """Map each byte to a class bit: lowercase, uppercase, digit, each punctuation mark or other."""
    class_bits = np.ones(256, np.uint64)
    for bit, chars in enumerate(
        [ascii_lowercase, ascii_uppercase, digits, *punctuation], 1
    ):
        class_bits[list(chars.encode())] = 1 << bit
    return class_bits


def _recency(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each word's previous occurrence in the same text.

    First occurrences get 0.
    """
    occurrences = np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids)))
    words = occurrences >> 32
    positions = occurrences & (2**32 - 1)
    texts = text_ids[positions]
    repeats = np.flatnonzero((words[1:] == words[:-1]) & (texts[1:] == texts[:-1]))
    previous = positions[repeats]
    current = positions[repeats + 1]
    recency = np.zeros(len(word_ids), np.int64)
    recency[current] = np.frexp(current - previous)[1]
    return recency
