"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    pmod,
    regexp_replace,
    xxhash64,
)

from dimwright.operators.skew import fits_broadcast, shuffle_partitions

Aggregate = Callable[[Column | str], Column]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and replace null with an empty string.

    The pattern skips single spaces, which account for nearly all runs, making it several times faster.
    """
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def sample_by_hash(rows: DataFrame, sample_size: int, *hash_cols: str) -> DataFrame:
    """Sample up to ``sample_size`` rows with the lowest hashes of ``hash_cols``, independent of partitioning.

    Expects materialized input. Rows are counted first so that a pre-filter can limit the total output of all tasks to
    about twice the sample size.
    """
    row_hash = xxhash64(*hash_cols)
    row_count = max(1, rows.count())
    max_hash = (2**64 - 1) * min(row_count, 2 * sample_size + 100) // row_count - 2**63
    return (
        rows.where(row_hash <= max_hash)
        .orderBy(row_hash, *hash_cols)
        .limit(sample_size)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough. Otherwise its join will shuffle."""
    return broadcast(df) if fits_broadcast(df) else df


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in the materialized ``excluded_docs``, preserving all columns."""
    ids = broadcast_if_small(excluded_docs.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggs: tuple[Aggregate, Column | str]
) -> DataFrame:
    """Add per-group aggregates to a materialized DataFrame, salting to avoid sending a whole group to one task.

    Each aggregate is a ``(function, column)`` pair whose function can merge its own partial results, such as ``min`` or
    ``sum``. Groups are salted by a hash of ``salt_cols``, and only the partial aggregates are combined. Keys must not
    be null.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), lit(shuffle_partitions(rows)))
    )
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(merged, [*keys, "_salt"]).drop("_salt")
