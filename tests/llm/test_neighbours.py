"""Tests for nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from dimwright.llm.dimension_scan import ColumnBlocks, TopKScan
from dimwright.llm.neighbours import VectorIndex
from tests.helpers import create_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def exact_nearest_neighbours(vectors, query_ids, k):
    scores = vectors[query_ids].astype(float) @ vectors.T.astype(float)
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return {
        (query_id, vec_id)
        for query_id, neighbour_ids in zip(query_ids, top_k_ids, strict=True)
        for vec_id in neighbour_ids
    }


def test_scan_prunes_most_candidates_with_high_recall():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((40, 128))[
        rng.integers(40, size=6000)
    ] + rng.standard_normal((6000, 128))
    rotation = np.linalg.qr(rng.standard_normal((128, 128)))[0].astype(np.float32)
    ids = np.arange(6000)
    queries, candidates = (
        ColumnBlocks.of(ids[:count], vectors[:count], rotation, 32)
        for count in (50, 6000)
    )
    scan = TopKScan(queries, candidates, 10, 2.5)
    scan.visit(ids[:50], 0, 6000)
    actual_pairs = {
        (query_id, vec_id)
        for query_id, neighbour_ids in enumerate(scan.ids)
        for vec_id in neighbour_ids
    }
    assert (
        len(actual_pairs & exact_nearest_neighbours(vectors, ids[:50], 10))
        >= 0.98 * 500
    )
    assert scan.blocks_read < 0.5 * 4 * 50 * 6000


def test_initial_score_threshold_reduces_reads_and_retains_qualifying_candidates():
    vectors = np.random.default_rng(2).standard_normal((250, 128))
    ids = np.arange(250)
    vectors[200:] = vectors[:50]
    rotation = np.eye(128, dtype=np.float32)
    queries, candidates = (
        ColumnBlocks.of(ids[row_slice], vectors[row_slice], rotation, 32)
        for row_slice in (slice(50), slice(50, None))
    )
    scan = TopKScan(
        queries, candidates, 10, 2.5, bars=np.square(vectors[:50]).sum(axis=1)
    )
    scan.visit(ids[:50], 0, 200)
    assert scan.ids[:, 0].tolist() == list(range(200, 250))
    assert scan.blocks_read < 0.3 * 4 * 50 * 200


def test_recall_with_varying_norms_skewed_lists_and_many_shards(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((2400, 40)) * rng.lognormal(0, 0.3, (2400, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    vectors_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = VectorIndex.build(vectors_df, max_training_vectors=800)
    queries = vectors_df.where("vec_id % 20 = 0")
    result = index.search(
        queries, 10, shard_rows=500, queries_per_block=50, block_width=16
    )
    neighbours = sorted(result.collect())
    ground_truth = exact_nearest_neighbours(vectors, np.arange(0, 2400, 20), 10)
    recall = len(
        {(row.query_id, row.vec_id) for row in neighbours} & ground_truth
    ) / len(ground_truth)
    assert recall >= 0.93 and index.measure_recall(
        queries, result, 10
    ) == pytest.approx(recall)
    assert (
        index.vectors.count() == 2400
        and [row.rank for row in neighbours] == [*range(1, 11)] * 120
    )
    for row in neighbours:
        assert row.score == pytest.approx(
            vectors[row.query_id].astype(float) @ vectors[row.vec_id], rel=1e-12
        )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [2.0, -7.0]),
        (9, [-3e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
            SCHEMA,
        )
    )
    neighbours = sorted(
        VectorIndex.build(vectors_df, lists=3)
        .search(vectors_df, 20, probes=1)
        .collect()
    )
    assert [row.vec_id for row in neighbours if row.query_id == 0] == [3, 4, 5, 9]
    assert [row.query_id for row in neighbours] == sorted([0, 3, 4, 5, 9] * 4)


def test_breaks_ties_by_lowest_id_across_passes_with_empty_blocks(spark):
    vectors = np.array(
        [[1, 0, 0], *([2, y, z] for y in range(-9, 10, 3) for z in (-8, 0, 8))],
        np.float32,
    )
    vectors_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbours = (
        VectorIndex.build(vectors_df, lists=6)
        .search(vectors_df, 3, probes=6, shard_rows=8, queries_per_block=1)
        .collect()
    )
    assert {
        (row.query_id, row.vec_id) for row in neighbours
    } == exact_nearest_neighbours(vectors, np.arange(len(vectors)), 3)


def test_empty_index_returns_no_neighbours(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert VectorIndex.build(empty_df).search(empty_df, 5).isEmpty()
