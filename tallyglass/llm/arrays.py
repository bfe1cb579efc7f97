"""Vectorized string operations on flat NumPy arrays, avoiding per-word Python loops in tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the SplitMix64 output function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def to_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, offsets_buffer, data = strings.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int32, 1, 4 * strings.offset)[0]
    return np.frombuffer(data, np.uint8, offsets[-1], start_offset), offsets


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment of values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    data, offsets = to_bytes(strings)
    lengths = np.diff(offsets)
    byte_keys = (np.arange(len(data)) - np.repeat(offsets[:-1], lengths)) << 8 | data
    key_space_size = 256 * lengths.max(initial=0)
    # Short strings repeat (position, byte) pairs, so hash each pair once into a lookup table.
    if key_space_size < len(data):
        byte_hashes = hash_integers(np.arange(key_space_size))[byte_keys]
    else:
        byte_hashes = hash_integers(byte_keys)
    sums = np.zeros(len(strings), np.uint64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(byte_hashes, offsets[:-1][non_empty])
    return hash_integers(sums)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts, stored as ``ids`` into ``vocabulary``.

    The tokens of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``. Anything that depends only on
    the token string is computed once per vocabulary entry.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, tokens: pa.StringArray, offsets: np.ndarray) -> Tokens:
        """Dictionary-encode pre-tokenized text."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def words(cls, texts: pa.StringArray) -> Tokens:
        """Tokenize texts on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(parts.values).to_numpy() > 0
        return cls.encode(
            parts.values.filter(non_empty),
            lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
        )
