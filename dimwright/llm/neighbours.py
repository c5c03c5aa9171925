"""Approximate nearest neighbour search by inner product, using an IVF index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. The lists are concatenated and partitioned into
*shards* of about equal size, which splits large lists and combines small ones. A query is routed only to the shards
that hold a list it probes. Blocks of queries run :class:`dimwright.llm.dimension_scan.TopKScan` on each shard, and the
per-shard top-k results are merged.

A search has two passes. The first probes each query's few nearest lists, and the k-th best score becomes its pruning
*threshold* (the ``bar`` column). The second applies that threshold to the remaining lists, so no shard has to recompute
it: each prunes candidates from the start and returns only those that meet the threshold.

Rows have a ``vec_id`` and an ``embedding``. A row is dropped if its id or vector is null, or if the vector is zero or
has a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    from_json,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from dimwright.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    map_batches,
    list_array_to_matrix,
    concat_ranges,
    find_run_starts,
)
from dimwright.llm.dimension_scan import ColumnBlocks, TopKScan, normalize_vectors
from dimwright.llm.frames import sample_by_hash
from dimwright.operators.skew import lookup_join, shuffle_partitions
from dimwright.sources.scratch import materialize, materializes_result, release

SIGNIFICANCE = 2.5
BLOCK_WIDTH = 32
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 512, 8192
QUERIES_PER_BLOCK = 2048

_KMEANS_ROUNDS = 8
_TRAINING_VECTORS_PER_LIST = 16
_SCORES_PER_STEP = 1 << 21


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the valid rows, deduplicated by id."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_df = df.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _slice_for_scoring(batches: Batches, scores_per_row: int) -> Batches:
    """Slice batches so that the score matrix for each slice fits in a fixed memory budget."""
    step = max(1, _SCORES_PER_STEP // scores_per_row)
    return (
        batch.slice(start, step)
        for batch in batches
        for start in range(0, len(batch), step)
    )


def _centroid_similarities(embeddings: pa.Array, centroids: np.ndarray) -> np.ndarray:
    return (
        normalize_vectors(list_array_to_matrix(embeddings, centroids.shape[1]))[0]
        @ centroids.T
    )


def _fit_spherical_kmeans(unit_vectors: np.ndarray, lists: int) -> np.ndarray:
    centroids = unit_vectors[:lists].copy()
    step = max(1, _SCORES_PER_STEP // lists)
    for _ in range(_KMEANS_ROUNDS):
        chunks = np.split(unit_vectors, range(step, len(unit_vectors), step))
        nearest = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.column_stack(
            [np.bincount(nearest, column, lists) for column in unit_vectors.T]
        )
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])[0]
    return centroids


def _assign_inverted_lists(batches: Batches, centroids: Broadcast) -> Batches:
    for batch in _slice_for_scoring(batches, len(centroids.value)):
        nearest = _centroid_similarities(batch["embedding"], centroids.value).argmax(
            axis=1
        )
        yield batch.append_column("list", pa.array(nearest, pa.int32()))


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per query. Spark applies the limit in each task before shuffling for the window."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(col("rank") <= k)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index over the valid vectors of a table.

    Attributes:
        vectors: The materialized rows: ``vec_id``, ``embedding`` and ``list``.
        centroids: One unit vector per list. The training sample size bounds their count, and so their broadcast size.
        list_bounds: The start offset of each list when all are concatenated, followed by the end offset of the last.
    """

    vectors: DataFrame
    centroids: np.ndarray
    list_bounds: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        *,
        lists: int | None = None,
        max_training_vectors: int = 65_536,
    ) -> Self:
        """Fit centroids on a hash-based sample of at most ``max_training_vectors``, then assign every vector to a list.

        ``lists`` defaults to the square root of the row count, capped by what the sample can support. If vectors differ
        in dimension, only those with the most common dimension are indexed. Empty input produces an empty index.
        """
        valid_df = materialize(filter_valid_vectors(df))
        width_counts = valid_df.groupBy(size("embedding").alias("width")).count()
        width, num_vectors = width_counts.orderBy(desc("count"), "width").first() or (
            1,
            0,
        )
        vectors = valid_df.where(size("embedding") == width)
        sample = (
            sample_by_hash(vectors, max_training_vectors, "vec_id")
            .toArrow()["embedding"]
            .combine_chunks()
        )
        lists = min(
            lists
            or min(math.isqrt(num_vectors), len(sample) // _TRAINING_VECTORS_PER_LIST),
            len(sample),
        )
        unit_vectors = normalize_vectors(
            list_array_to_matrix(sample, width) if num_vectors else np.ones((1, width))
        )[0]
        centroids = _fit_spherical_kmeans(unit_vectors, max(1, lists))

        assign_lists = partial(
            _assign_inverted_lists,
            centroids=df.sparkSession.sparkContext.broadcast(centroids),
        )
        indexed_df = materialize(
            map_batches(vectors, assign_lists, f"{vectors.schema.toDDL()}, list int")
        )
        release(valid_df)
        sizes = dict(indexed_df.groupBy("list").count().collect())
        return cls(
            indexed_df,
            centroids,
            lengths_to_offsets(
                np.array([sizes.get(i, 0) for i in range(len(centroids))])
            ),
        )

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        return filter_valid_vectors(queries).where(
            size("embedding") == self.centroids.shape[1]
        )

    def exact_neighbours(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> DataFrame:
        """Find the exact ``k`` nearest neighbours by brute force, for a hash-based sample of at most ``max_queries``.

        Returns the columns of :meth:`search` plus ``probes``, the number of lists to probe to reach that neighbour.
        """
        sample = sample_by_hash(
            self._usable_queries(queries), max_queries, "vec_id"
        ).toArrow()
        embeddings = sample["embedding"].combine_chunks()
        width = self.centroids.shape[1]
        list_ranks = np.argsort(
            np.argsort(
                -_centroid_similarities(embeddings, self.centroids),
                axis=1,
                kind="stable",
            ),
            axis=1,
        )
        query_data = (
            sample["vec_id"].to_numpy(),
            list_array_to_matrix(embeddings, width).astype(float),
            list_ranks.astype(np.int32),
        )
        query_broadcast = self.vectors.sparkSession.sparkContext.broadcast(query_data)

        def score_all(batches: Batches) -> Batches:
            query_ids, query_vectors, ranks = query_broadcast.value
            for batch in _slice_for_scoring(batches, max_queries):
                batch = batch.sort_by("vec_id")
                scores = query_vectors @ list_array_to_matrix(
                    batch["embedding"], width
                ).T.astype(float)
                columns = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                rows = np.repeat(np.arange(len(columns)), columns.shape[1])
                columns = columns.ravel()
                probes = ranks[rows, batch["list"].to_numpy()[columns]] + 1
                arrays = [
                    query_ids[rows],
                    batch["vec_id"].take(columns),
                    scores[rows, columns],
                    probes,
                ]
                yield pa.record_batch(arrays, ["query_id", "vec_id", "score", "probes"])

        candidates = map_batches(
            self.vectors,
            score_all,
            "query_id long, vec_id long, score double, probes int",
        )
        return _top_k_per_query(candidates.where("query_id != vec_id"), k).select(
            "query_id", "rank", "vec_id", "score", "probes"
        )

    def probes_for(self, queries: DataFrame, k: int, recall: float = 0.97) -> int:
        """Estimate the minimum number of lists to probe for the target ``recall``, using brute-force ground truth."""
        required_probes = [
            row.probes
            for row in self.exact_neighbours(queries, k).select("probes").collect()
        ]
        return int(np.quantile(required_probes or [1], recall, method="higher"))

    @materializes_result
    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        probes: int | None = None,
        significance: float = SIGNIFICANCE,
        block_width: int = BLOCK_WIDTH,
        shard_rows: int | None = None,
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Ties go to the lower id, and the vector with the query's own id is excluded. The default for ``probes``
        comes from :meth:`probes_for`. A query probes additional lists until it has ``k`` candidates, so it gets fewer
        rows only if the index has no more. A task holds about ``shard_rows`` vectors and ``queries_per_block`` queries.
        The default is one shard per shuffle partition, subject to the shard size limits.
        Other columns are ignored. The result is empty if there are no queries or the index is empty.
        """
        if shard_rows is None:
            rows_per_partition = math.ceil(
                self.list_bounds[-1] / shuffle_partitions(queries)
            )
            shard_rows = min(max(rows_per_partition, MIN_SHARD_ROWS), MAX_SHARD_ROWS)
        if min(k, block_width, shard_rows, queries_per_block) < 1:
            raise ValueError(
                "k, block_width, shard_rows and queries_per_block must be positive"
            )
        spark = queries.sparkSession
        queries = materialize(self._usable_queries(queries))
        routes = _RoutingTable(
            self.centroids,
            self.list_bounds,
            shard_rows,
            probes or self.probes_for(queries, k),
            k,
        )
        route = partial(_route_queries, routes=spark.sparkContext.broadcast(routes))
        sharded_vectors = self._in_shards(shard_rows)
        width = self.centroids.shape[1]

        def scan(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
            return _scan_shard(
                query_table, shard_table, width, k, significance, block_width
            )

        def probe(queries_df: DataFrame, leading: bool) -> DataFrame:
            schema = f"{queries_df.schema.toDDL()}, shard long, lists array<int>"
            routed_queries = materialize(
                map_batches(queries_df, partial(route, leading=leading), schema)
            )
            return _scan_in_blocks(
                routed_queries, sharded_vectors, scan, queries_per_block
            )

        first_pass = materialize(
            _top_k_per_query(
                probe(
                    queries.withColumn("bar", lit(None).cast("double")), leading=True
                ),
                k,
            )
        )
        thresholds = first_pass.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS bar"
        )
        second_pass = probe(queries.join(thresholds, "vec_id", "left"), leading=False)
        return _top_k_per_query(
            first_pass.drop("rank").unionByName(second_pass), k
        ).select("query_id", "rank", "vec_id", "score")

    def _in_shards(self, shard_rows: int) -> DataFrame:
        bounds = from_json(lit(str(self.list_bounds.tolist())), "array<long>")
        start = bounds[col("list")]
        end = bounds[col("list") + 1]
        position = start + pmod(xxhash64("vec_id"), end - start)
        return self.vectors.withColumn("shard", floor(position / shard_rows))

    def measure_recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Return the recall of ``results`` against :meth:`exact_neighbours`, or 1 if there are no true neighbours."""
        ground_truth = materialize(
            self.exact_neighbours(queries, k).select("query_id", "vec_id")
        )
        hits = results.join(
            broadcast(ground_truth), ground_truth.columns, "left_semi"
        ).count()
        total = ground_truth.count()
        release(ground_truth)
        return hits / total if total else 1.0


@dataclass(frozen=True)
class _RoutingTable:
    centroids: np.ndarray
    list_bounds: np.ndarray
    shard_rows: int
    probes: int
    k: int


def _route_queries(batches: Batches, routes: Broadcast, leading: bool) -> Batches:
    """Yield one row per query and shard, with either the leading or the remaining lists to probe there, nearest first.

    The leading lists are the nearest ``isqrt(probes)``, plus as many more as are needed to reach ``k`` candidates.
    """
    routing: _RoutingTable = routes.value
    sizes = np.diff(routing.list_bounds)
    first_shards = routing.list_bounds[:-1] // routing.shard_rows
    shard_counts = np.where(
        sizes > 0,
        (routing.list_bounds[1:] - 1) // routing.shard_rows - first_shards + 1,
        0,
    )
    for batch in _slice_for_scoring(batches, (len(sizes) + shard_counts.sum()) * 4):
        ranked_lists = np.argsort(
            -_centroid_similarities(batch["embedding"], routing.centroids),
            axis=1,
            kind="stable",
        )
        prior_candidates = np.cumsum(sizes[ranked_lists], axis=1) - sizes[ranked_lists]
        is_leading = (np.arange(len(sizes)) < math.isqrt(routing.probes)) | (
            prior_candidates <= routing.k
        )
        queries, ranks = np.nonzero(
            is_leading
            if leading
            else (np.arange(len(sizes)) < routing.probes) & ~is_leading
        )
        lists = ranked_lists[queries, ranks]
        shards = concat_ranges(first_shards[lists], shard_counts[lists])
        queries = np.repeat(queries, shard_counts[lists])
        lists = np.repeat(lists, shard_counts[lists])
        order = np.lexsort((shards, queries))
        starts = find_run_starts(queries[order], shards[order])
        routed = batch.take(queries[order[starts]]).append_column(
            "shard", pa.array(shards[order[starts]])
        )
        yield routed.append_column(
            "lists",
            to_list_array(lists[order].astype(np.int32), np.append(starts, len(order))),
        )


def _scan_in_blocks(
    queries: DataFrame, vectors: DataFrame, scan: Callable, queries_per_block: int
) -> DataFrame:
    """Split the queries routed to each shard into blocks, and scan a replica of the shard for each block."""
    block_counts = materialize(
        queries.groupBy("shard").agg(
            ceil(count("*") / queries_per_block).alias("blocks")
        )
    )
    salted_queries = lookup_join(queries, block_counts, "shard", "inner").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    block_ids = explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    replicas = lookup_join(vectors, block_counts, "shard", "inner").withColumn(
        "block", block_ids
    )
    cogrouped = (
        salted_queries.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(replicas.drop("blocks").groupBy("shard", "block"))
    )
    return cogrouped.applyInArrow(scan, "query_id long, vec_id long, score double")


@cache
def _random_rotation(width: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).standard_normal((width, width)))[
        0
    ].astype(np.float32)


def _scan_shard(
    query_table: pa.Table,
    shard_table: pa.Table,
    width: int,
    k: int,
    significance: float,
    block_width: int,
) -> pa.Table:
    """Find each query's top ``k`` in a shard, scanning its nearest list first to set a high pruning threshold."""
    shard_table = shard_table.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    thresholds = query_table["bar"].fill_null(-np.inf).to_numpy()

    def to_column_blocks(table: pa.Table) -> ColumnBlocks:
        vectors = list_array_to_matrix(table["embedding"].combine_chunks(), width)
        return ColumnBlocks.of(
            table["vec_id"].to_numpy(), vectors, _random_rotation(width), block_width
        )

    queries = to_column_blocks(query_table)
    probe_lists = query_table["lists"].combine_chunks()
    scan = TopKScan(queries, to_column_blocks(shard_table), k, significance, thresholds)
    shard_lists = shard_table["list"].to_numpy()
    counts = probe_lists.value_lengths().to_numpy()
    lists = probe_lists.flatten().to_numpy()
    query_indices = np.repeat(np.arange(len(counts)), counts)
    is_later_probe = concat_ranges(np.zeros_like(counts), counts) > 0
    order = np.lexsort((lists, is_later_probe))
    for start, end in pairwise(
        [*find_run_starts(is_later_probe[order], lists[order]), len(order)]
    ):
        list_id = lists[order[start]]
        scan.visit(
            query_indices[order[start:end]],
            *np.searchsorted(shard_lists, [list_id, list_id + 1]),
        )
    rows, columns = np.nonzero(
        (scan.scores > -np.inf) & (scan.scores >= thresholds[:, None])
    )
    arrays = [queries.ids[rows], scan.ids[rows, columns], scan.scores[rows, columns]]
    return pa.table(arrays, ["query_id", "vec_id", "score"])
