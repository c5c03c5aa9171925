"""Graph algorithms for finding roots and connected components of linked entities.

Both algorithms take a number of iterations roughly logarithmic in the longest path. Each iteration is materialized,
so a lost executor costs at most one iteration, and is released once the next is written. All joins use
``lookup_join`` so that skew from a high-degree node does not overload a task. The first iteration reads the input
several times, so pass in a materialized DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)

from dimwright.functions.rows import all_not_null, is_true
from dimwright.operators.skew import lookup_join, materialize_if_large
from dimwright.sources.scratch import materializes_result, release


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given one (``node``, ``parent``) edge per node.

    A root is a node with no outgoing edge. Root and depth are null for nodes in or leading into a cycle.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor, doubling the
    distance covered. Every unresolved path that has a root contains a node that the next iteration resolves, so once
    an iteration resolves none, only cycles remain.
    """
    ancestors = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS finished"
    )
    prev_unresolved_count = None
    while True:
        prev_ancestors = ancestors
        ancestors = _pointer_jump(ancestors)
        release(prev_ancestors)
        unresolved_count = ancestors.where("NOT finished").count()
        if unresolved_count in (0, prev_unresolved_count):
            return ancestors.selectExpr(
                "node",
                "if(finished, root, NULL) AS root",
                "if(finished, depth, NULL) AS depth",
            )
        prev_unresolved_count = unresolved_count


@materializes_result
def _pointer_jump(known: DataFrame) -> DataFrame:
    ancestor_lookup = known.select(
        col("node").alias("root"), struct("root", "depth", "finished").alias("onward")
    )
    updated_df = lookup_join(
        known.where("NOT finished"), ancestor_lookup, "root"
    ).select(
        "node",
        coalesce("onward.root", "root").alias("root"),
        (col("depth") + coalesce("onward.depth", lit(0))).alias("depth"),
        (~all_not_null("onward") | is_true("onward.finished")).alias("finished"),
    )
    return known.where("finished").unionByName(updated_df)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the ``smallest`` node in its connected component, given (``node``, ``other``) edges.

    The smallest node of each component gets no row of its own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until neither changes an edge. The number of edges never grows.
    """
    edges = edges.where(col("node") != col("other")).select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    while True:
        prev_edges, edges = edges, _run_star_round(edges)
        release(prev_edges)
        if edges.where("moved").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("smallest"))


@materializes_result
def _run_star_round(edges: DataFrame) -> DataFrame:
    return _small_star(materialize_if_large(_large_star(edges)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_if_large(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    joined_df = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined_df.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        all_not_null("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    is_min_neighbour = col("low") == col("lowest")
    return (
        lookup_join(edges, _min_neighbours(edges), "high")
        .select(
            when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
