"""Scan inverted lists one block of dimensions at a time, pruning unlikely candidates early.

After a random rotation, the first *d* of *D* dimensions hold a random fraction of the squared distance between two unit
vectors, with mean *d / D* and known variance. If a candidate's partial distance is too large, the hypothesis that it
can enter the query's top k is rejected and its remaining dimensions are never read. The approach follows
Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient Distance Comparison
Operations" (2023). Candidates that pass every test are scored exactly, using the original vectors.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from dimwright.llm.batches import concat_ranges, find_run_starts

_CANDIDATES_PER_STEP = 256
_QUERIES_PER_STEP = 256
_VALUES_PER_GATHER = 1 << 18

# Allows for single-precision rounding error in distances between nearly identical vectors.
_ROUNDING_TOLERANCE = 1e-5


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalize non-zero vectors, returning single-precision unit vectors and the original L2 norms."""
    scale = np.abs(vectors).max(axis=1, initial=0, keepdims=True).astype(float)
    scaled_norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return (vectors / scale / scaled_norms).astype(np.float32), (
        scaled_norms * scale
    ).ravel()


def _pairwise_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute inner products of the given row pairs. Doubles are summed sequentially, so equal vectors tie exactly."""
    products = np.empty(len(left_idx), left.dtype)
    chunk_size = max(1, _VALUES_PER_GATHER // left.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        lhs = left.take(left_idx[chunk], axis=0)
        rhs = right.take(right_idx[chunk], axis=0)
        products[chunk] = (
            np.cumsum(lhs * rhs, axis=1)[:, -1]
            if left.dtype == float
            else np.einsum("ij,ij->i", lhs, rhs)
        )
    return products


@dataclass(frozen=True)
class ColumnBlocks:
    """Normalized, rotated vectors stored in blocks of dimensions, so that each block can be read independently.

    Attributes:
        ids: The ID of each vector.
        originals: The original vectors, in double precision.
        lengths: The L2 norm of each original vector.
        blocks: One matrix per block of dimensions, with one row per vector.
        squares: The squared norm of each vector within each block.
    """

    ids: np.ndarray
    originals: np.ndarray
    lengths: np.ndarray
    blocks: list[np.ndarray]
    squares: list[np.ndarray]

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        rotation: np.ndarray,
        block_width: int,
    ) -> Self:
        """Normalize and rotate vectors, then split them into blocks of dimensions."""
        unit_vectors, norms = normalize_vectors(vectors)
        split_points = range(block_width, len(rotation), block_width)
        blocks = [
            np.ascontiguousarray(block)
            for block in np.split(unit_vectors @ rotation, split_points, axis=1)
        ]
        return cls(
            ids,
            vectors.astype(float),
            norms,
            blocks,
            [np.square(block).sum(axis=1) for block in blocks],
        )


class TopKScan:
    """Searches for each query's top ``k`` candidates by inner product, breaking ties by lower ID.

    ``significance`` is the pruning margin for partial distances, in standard deviations. ``bars`` are score thresholds
    that each query has already met with ``k`` results elsewhere; candidates below them are pruned from the start.
    """

    def __init__(
        self,
        queries: ColumnBlocks,
        candidates: ColumnBlocks,
        k: int,
        significance: float,
        bars: np.ndarray | float = -np.inf,
    ) -> None:
        self._queries = queries
        self._candidates = candidates
        self._k = k
        self._bars = np.broadcast_to(bars, len(queries.ids))
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.blocks_read = 0
        num_dims = queries.originals.shape[1]
        dim_fractions = (
            np.cumsum([block.shape[1] for block in queries.blocks]) / num_dims
        )
        stddev = np.sqrt(2 * dim_fractions * (1 - dim_fractions) / (num_dims + 2))
        self._allowed_shares = np.minimum(
            1, dim_fractions + significance * stddev
        ).astype(np.float32)

    def visit(self, query_idx: np.ndarray, start: int, end: int) -> None:
        """Scan the candidates in ``[start, end)`` in bounded chunks, updating the top k of the given queries."""
        for chunk_start in range(start, end, _CANDIDATES_PER_STEP):
            for query_start in range(0, len(query_idx), _QUERIES_PER_STEP):
                candidate_slice = slice(
                    chunk_start, min(end, chunk_start + _CANDIDATES_PER_STEP)
                )
                self._admit(
                    *self._survivors(
                        query_idx[query_start : query_start + _QUERIES_PER_STEP],
                        candidate_slice,
                    )
                )

    def _survivors(
        self, query_idx: np.ndarray, candidate_slice: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = self._queries
        candidates = self._candidates
        score_thresholds = np.maximum(self.scores[query_idx, -1], self._bars[query_idx])
        # A candidate exceeds score s iff the squared distance between the unit vectors is below 2 - 2 s / (|q| |x|).
        min_cosines = (score_thresholds / queries.lengths[query_idx])[
            :, None
        ] / candidates.lengths[candidate_slice]
        radii = (2 - 2 * np.clip(min_cosines, -1e6, 2)).astype(np.float32)
        distances = (
            queries.squares[0][query_idx, None] + candidates.squares[0][candidate_slice]
        )
        distances -= (
            2 * queries.blocks[0][query_idx] @ candidates.blocks[0][candidate_slice].T
        )
        self.blocks_read += distances.size

        active = distances <= radii * self._allowed_shares[0] + _ROUNDING_TOLERANCE
        rows, cols = np.nonzero(active)
        rows = query_idx[rows]
        cols = cols + candidate_slice.start
        distances = distances[active]
        radii = radii[active]
        for block in range(1, len(queries.blocks)):
            self.blocks_read += len(rows)
            products = _pairwise_products(
                queries.blocks[block], candidates.blocks[block], rows, cols
            )
            distances += (
                queries.squares[block][rows]
                + candidates.squares[block][cols]
                - 2 * products
            )
            active = np.flatnonzero(
                distances <= radii * self._allowed_shares[block] + _ROUNDING_TOLERANCE
            )
            rows = rows[active]
            cols = cols[active]
            distances = distances[active]
            radii = radii[active]
        not_self_match = queries.ids[rows] != candidates.ids[cols]
        return rows[not_self_match], cols[not_self_match]

    def _admit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        unique_idx = query_idx[find_run_starts(query_idx)]
        exact_scores = _pairwise_products(
            self._queries.originals,
            self._candidates.originals,
            query_idx,
            candidate_idx,
        )
        rows = np.concatenate([np.repeat(unique_idx, self._k), query_idx])
        scores = np.concatenate([self.scores[unique_idx].ravel(), exact_scores])
        ids = np.concatenate(
            [self.ids[unique_idx].ravel(), self._candidates.ids[candidate_idx]]
        )
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            concat_ranges(
                find_run_starts(rows[order]), np.full(len(unique_idx), self._k)
            )
        ].reshape(-1, self._k)
        self.scores[rows[top_k[:, 0]]], self.ids[rows[top_k[:, 0]]] = (
            scores[top_k],
            ids[top_k],
        )
