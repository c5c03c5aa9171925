"""Word n-gram shingle sets, MinHash LSH banding, and exact set intersections."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from dimwright.llm.batches import find_run_starts
from dimwright.llm.words import Words, mix64

_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding within ``max_hashes`` that reaches ``recall`` at the Jaccard threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        min_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(f"that recall takes at least {min_hashes} hashes")

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class ShingleSets:
    """The distinct n-grams of a batch of texts, stored as concatenated sets of 64-bit hashes, each sorted ascending."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> Self:
        """Shingle each text. A text with fewer than ``n`` words is a single shingle; a text with no words has none."""
        words = Words.of(texts)
        is_complete = words.remaining >= np.minimum(words.counts, n)[words.owners]
        shingles = words.ngram_hashes(n)[is_complete]
        text_indices = words.owners[is_complete]
        for start, end in pairwise([*find_run_starts(text_indices), len(text_indices)]):
            shingles[start:end].sort()
        unique_indices = find_run_starts(text_indices, shingles)
        return cls(
            shingles[unique_indices],
            np.searchsorted(text_indices[unique_indices], np.arange(len(texts) + 1)),
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxh3_128_digest(self.shingles[start:end])
            for start, end in pairwise(self.bounds)
        ]

    def band_hashes(self, banding: LshBanding) -> np.ndarray:
        """Return a (sets, bands) hash matrix. Each band is seeded differently; rows for empty sets are meaningless."""
        non_empty = self.sizes > 0
        values = (self.shingles >> 32).astype(np.uint32)
        starts = self.bounds[:-1][non_empty]
        seeds = mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
        signatures = np.zeros((len(seeds), len(non_empty)), np.uint64)
        permuted = np.empty_like(values)
        for signature, (multiplier, xor_mask) in zip(
            signatures, seeds.view(np.uint32).reshape(-1, 2), strict=True
        ):
            np.multiply(
                np.bitwise_xor(values, xor_mask, out=permuted),
                multiplier | 1,
                out=permuted,
            )
            signature[non_empty] = np.minimum.reduceat(permuted, starts)
        return (
            mix64(signatures + seeds[:, None])
            .reshape(banding.bands, banding.rows, -1)
            .sum(axis=1)
            .T.view(np.int64)
        )

    def similarities(self, other: Self, other_indices: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each set i to set ``other_indices[i]`` of ``other``. No set may be empty."""
        left_sets, right_sets = (
            np.split(sets.shingles, sets.bounds[1:-1]) for sets in (self, other)
        )
        pairs = zip(left_sets, other_indices, strict=True)
        intersections = np.array(
            [
                len(np.intersect1d(left, right_sets[i], assume_unique=True))
                for left, i in pairs
            ]
        )
        return intersections / (self.sizes + other.sizes[other_indices] - intersections)

    def overlaps(self, left: slice, right: slice) -> np.ndarray:
        """Return pairwise intersection sizes between two ranges of sets. Entries for self-pairs are not meaningful.

        Computed as a chunked product of incidence matrices, restricted to shingles that occur more than once.
        """
        codes = pa.array(self.shingles).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        shared_indices = np.flatnonzero(is_shared[codes])
        rows = np.searchsorted(self.bounds, shared_indices, side="right") - 1
        columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
        intersections = np.zeros((len(self.sizes[left]), len(self.sizes[right])))
        for start in range(0, is_shared.sum(), _COLUMNS_PER_PRODUCT):
            in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
            incidence = np.zeros(
                (len(self.sizes), columns[in_chunk].max() + 1 - start), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections
