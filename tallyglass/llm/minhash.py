"""Per-task near-duplicate detection: shingling, MinHash signatures and three filtering stages.

Two documents are a *candidate* pair if their signatures match on an entire LSH band. The signatures
are then compared in batches, and the pair is pruned as soon as its posterior probability of meeting
the threshold falls below a set bound (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search", 2012). Remaining pairs are verified on their full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyglass.llm import arrays

SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, signature: binary>"

_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection with a configurable similarity threshold and recall.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``threshold_percent``. A pair exactly at the default threshold
    shares no band with a probability of 4 in a million, and ``miss_probability`` bounds the
    posterior probability that a pruned pair was a true match. There are no false positives.
    """

    threshold_percent: int = 75
    shingle_words: int = 5
    bands: int = 64
    band_size: int = 6
    batch_size: int = 32
    miss_probability: float = 1e-6

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per hash function; each permutes the 32-bit integers."""
        return (
            arrays.hash_integers(np.arange(self.bands * self.band_size)).astype(
                np.uint32
            )
            | 1
        )

    @cached_property
    def batches(self) -> list[tuple[slice, int]]:
        """Signature slices, each with the minimum cumulative match count to avoid pruning."""
        num_hashes = len(self.multipliers)
        bounds = pairwise([*range(0, num_hashes, self.batch_size), num_hashes])
        return [(slice(start, end), self._fewest_matches(end)) for start, end in bounds]

    def _fewest_matches(self, compared: int) -> int:
        # With a uniform prior, P(similarity >= t | m of n match) = P(Binomial(n + 1, t) <= m).
        n, percent = compared + 1, self.threshold_percent
        terms = (
            math.comb(n, m) * percent**m * (100 - percent) ** (n - m)
            for m in range(compared)
        )
        return sum(tail / 100**n < self.miss_probability for tail in accumulate(terms))

    def sketch(self, texts: pa.StringArray) -> pa.StructArray:
        """Return a ``SKETCH_TYPE`` per text: the shingle set size, 128-bit digest and signature."""
        hash_sets = Shingles.of(texts, self.shingle_words).hash_sets()
        fields = {
            "n_shingles": pa.array(map(len, hash_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, hash_sets), pa.binary()),
            "signature": pa.array(map(bytes, self.signatures(hash_sets)), pa.binary()),
        }
        return pa.StructArray.from_arrays(fields.values(), fields)

    def shingle_hashes(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the 64-bit hashes of each text's distinct shingles."""
        hash_sets = Shingles.of(texts, self.shingle_words).hash_sets()
        return pa.array(
            [hashes.view(np.int64) for hashes in hash_sets], pa.list_(pa.int64())
        )

    def signatures(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature, keeping one byte of the minimum per hash function.

        Different minima collide with probability 1/256, which only makes pruning more conservative.
        """
        minima = np.full((len(hash_sets), len(self.multipliers)), 2**32 - 1, np.uint32)
        for row_minima, hashes in zip(minima, hash_sets):
            odd_hashes = hashes.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_BATCH):
                permuted = (
                    odd_hashes[start : start + _SHINGLES_PER_BATCH] * self.multipliers
                )
                np.minimum(row_minima, permuted.min(axis=0), out=row_minima)
        return (minima >> 1).astype(np.uint8)

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune ``candidates`` unlikely to match ``row`` and return the rest, best match first."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self.batches:
            if not len(candidates):
                break
            matches += (signatures[candidates, batch] == signatures[row, batch]).sum(
                axis=1
            )
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates[np.argsort(-matches, kind="stable")]

    def merge_groups(self, texts: pa.StringArray, groups: np.ndarray) -> np.ndarray:
        """Merge groups linked by near duplicates and return each text's minimum connected group id.

        Pairs that are already connected are skipped, so a cluster of near duplicates costs about
        one verification per member.
        """
        shingles = Shingles.of(texts, self.shingle_words)
        groups = groups.copy()
        signatures = self.signatures(shingles.hash_sets())
        buckets = _LshBuckets(signatures, self.bands)
        shingle_sets = _ShingleSets(shingles)
        for row in range(1, len(groups)):
            candidates = buckets.earlier_members(row)
            pending = self.survivors(
                signatures, row, candidates[groups[candidates] != groups[row]]
            )
            chunk_size = 1
            while len(pending):
                chunk = pending[:chunk_size]
                pending = pending[chunk_size:]
                duplicates = chunk[
                    shingle_sets.are_similar(row, chunk, self.threshold_percent)
                ]
                if len(duplicates):
                    groups_to_merge = groups[[row, *duplicates]]
                    groups[np.isin(groups, groups_to_merge, kind="sort")] = (
                        groups_to_merge.min()
                    )
                    pending = pending[groups[pending] != groups[row]]
                chunk_size *= 8
        return groups


@dataclass(frozen=True)
class Shingles:
    """The shingles of a batch of texts, stored as one row of word ids per shingle.

    A text shorter than the shingle size has one shingle, padded with -1. A blank text has none.
    """

    vocabulary: pa.StringArray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, size: int) -> Shingles:
        """Build shingles of ``size`` consecutive words, ignoring ASCII case and whitespace."""
        words = arrays.Tokens.words(pc.ascii_lower(texts))
        starts = words.offsets[:-1]
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - size + 1, lengths > 0)
        positions = arrays.concat_ranges(starts, starts + counts)
        ends = np.repeat(starts + lengths, counts)
        columns = [
            np.where(
                positions + offset < ends,
                words.ids.take(positions + offset, mode="clip"),
                -1,
            )
            for offset in range(size)
        ]
        return cls(
            words.vocabulary,
            np.stack(columns, axis=1),
            arrays.lengths_to_offsets(counts),
        )

    def hash_sets(self) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        word_hashes = np.append(arrays.hash_strings(self.vocabulary), np.uint64(0))
        hashes = np.zeros(len(self.rows), np.uint64)
        for column in self.rows.T:
            word_hashes = arrays.hash_integers(word_hashes)
            hashes += word_hashes[column]
        return self._distinct_per_text(hashes)

    def exact_sets(self) -> list[np.ndarray]:
        """Return each text's distinct shingles as collision-free, dictionary-encoded ids."""
        row_type = pa.binary(self.rows.itemsize * self.rows.shape[1])
        packed = pa.Array.from_buffers(
            row_type, len(self.rows), [None, pa.py_buffer(self.rows)]
        )
        return self._distinct_per_text(packed.dictionary_encode().indices.to_numpy())

    def _distinct_per_text(self, values: np.ndarray) -> list[np.ndarray]:
        sorted_runs = (
            np.sort(values[start:end]) for start, end in pairwise(self.offsets)
        )
        return [
            np.concatenate([run[:1], run[1:][run[1:] != run[:-1]]])
            for run in sorted_runs
        ]


class _LshBuckets:
    """An LSH index that buckets the rows of a signature matrix by band."""

    def __init__(self, signatures: np.ndarray, bands: int) -> None:
        keys = np.arange(bands, dtype=np.uint64)
        for column in np.moveaxis(signatures.reshape(len(signatures), bands, -1), 2, 0):
            keys = keys * 257 + column
        order = np.argsort(keys, axis=None, kind="stable")
        self._members = order // bands
        self._starts = np.searchsorted(keys.ravel()[order], keys)
        self._places = np.argsort(order).reshape(keys.shape)

    def earlier_members(self, row: int) -> np.ndarray:
        """Return the indices of earlier rows that share a band with ``row``."""
        is_candidate = np.zeros(row, bool)
        is_candidate[
            self._members[arrays.concat_ranges(self._starts[row], self._places[row])]
        ] = True
        return np.flatnonzero(is_candidate)


class _ShingleSets:
    """Exact shingle sets, with a reusable marker array for computing intersections."""

    def __init__(self, shingles: Shingles) -> None:
        self._sets = shingles.exact_sets()
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._marked_by = np.full(len(shingles.rows), -1, np.int32)

    def are_similar(
        self, row: int, candidates: np.ndarray, threshold_percent: int
    ) -> np.ndarray:
        """Check whether each candidate's Jaccard similarity to ``row`` meets the threshold."""
        self._marked_by[self._sets[row]] = row
        is_shared = (
            self._marked_by[np.concatenate([self._sets[i] for i in candidates])] == row
        )
        overlap = arrays.segment_sums(
            is_shared, arrays.lengths_to_offsets(self._sizes[candidates])
        )
        union = self._sizes[row] + self._sizes[candidates] - overlap
        return (overlap > 0) & (100 * overlap >= threshold_percent * union)
