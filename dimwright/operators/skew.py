"""Hot key detection and skew-aware joins.

These functions inspect their input to choose a plan, so they read it more than once. Pass them materialized data;
call :func:`materialize_if_large` first on the result of a shuffle.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from dimwright.functions.rows import any_of, quote_identifier
from dimwright.sources.filesystem import count_parquet_rows
from dimwright.sources.scratch import materialize

# Session settings: the maximum rows per key for a single task, and the maximum rows to broadcast.
HOT_KEY_ROWS_SETTING = "spark.dimwright.hotKeyRows"
BROADCAST_ROWS_SETTING = "spark.dimwright.broadcastRows"
_DEFAULTS = {HOT_KEY_ROWS_SETTING: 250_000, BROADCAST_ROWS_SETTING: 500_000}

_STORED_BYTES_PER_ROW = 64
_BROADCAST_BYTES_PER_ROW = 128
_SAMPLED_ROWS_PER_HOT_KEY = 100
_TASKS_PER_HOT_KEY = 4


def _get_int_setting(df: DataFrame, name: str) -> int:
    return max(1, int(df.sparkSession.conf.get(name, str(_DEFAULTS[name]))))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    conf = df.sparkSession.conf
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))


def is_small_in_bytes(df: DataFrame) -> bool:
    """Check whether the total input size is below the threshold (16 MB by default). Unknown sizes count as large."""
    input_bytes = sum(int(leaf.stats().sizeInBytes()) for leaf in _plan_leaves(df))
    return (
        input_bytes < _get_int_setting(df, HOT_KEY_ROWS_SETTING) * _STORED_BYTES_PER_ROW
    )


def is_small(df: DataFrame) -> bool:
    """Check whether every input has fewer rows than the hot key threshold, so skew detection can be skipped.

    Inputs that fail the byte size check are treated as large without counting. Millions of duplicates can compress
    to very few bytes, so smaller inputs are still counted, using the footers for Parquet files.
    """
    row_limit = _get_int_setting(df, HOT_KEY_ROWS_SETTING)
    return is_small_in_bytes(df) and all(
        _count_input_rows(df.sparkSession, leaf) < row_limit
        for leaf in _plan_leaves(df)
    )


def _plan_leaves(df: DataFrame) -> list[Any]:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _count_input_rows(spark: SparkSession, leaf: Any) -> int:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    df = DataFrame(dataset_class.ofRows(spark._jsparkSession, leaf), spark)
    files = df.inputFiles()
    return (
        count_parquet_rows(spark, files)
        if files and all(file.endswith(".parquet") for file in files)
        else df.count()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame for reuse. Small ones are faster to recompute than to store."""
    return df if is_small(df) else materialize(df)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and check its row count and size against the broadcast limits (64 MB by default)."""
    row_limit = _get_int_setting(df, BROADCAST_ROWS_SETTING)
    row_count, size_bytes = df.agg(
        F.count("*"), F.sum(_estimate_bytes(struct("*"), df.schema))
    ).first()
    return (
        row_count <= row_limit
        and (size_bytes or 0) <= row_limit * _BROADCAST_BYTES_PER_ROW
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as one 8-byte word plus any variable-length data."""
    word_size = lit(8).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return word_size + coalesce(octet_length(value), lit(0))
        case StructType():
            return sum(
                (
                    _estimate_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                word_size,
            )
        case ArrayType():
            return coalesce(
                aggregate(
                    value,
                    word_size,
                    lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
                ),
                word_size,
            )
        case MapType():
            return _estimate_bytes(to_json(value), StringType())
        case _:
            return word_size


def estimate_task_count(df: DataFrame, row_count: int | None = None) -> int:
    """Estimate the number of tasks from the row count. Large inputs are counted unless ``row_count`` is given.

    Spark sizes tasks by compressed bytes, so by default one task can receive an unbounded number of duplicate rows.
    """
    if row_count is None:
        row_count = 0 if is_small(df) else df.count()
    return min(
        shuffle_partitions(df),
        row_count * _TASKS_PER_HOT_KEY // _get_int_setting(df, HOT_KEY_ROWS_SETTING)
        + 1,
    )


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or ``None`` if there are none.

    A key, including null, is hot if its row count exceeds both ``spark.dimwright.hotKeyRows`` and the average
    shuffle partition size, so there are fewer hot keys than shuffle partitions. Hot keys are detected by sampling,
    which only affects how the work is distributed, never the result.
    """
    num_partitions = shuffle_partitions(df)
    row_threshold = _get_int_setting(df, HOT_KEY_ROWS_SETTING)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    key_hash = xxhash64(*map(quote_identifier, keys))
    leading_key = col(quote_identifier(keys[0]))
    sample_df = df.select(key_hash.alias("key_hash"), leading_key.alias("lead")).sample(
        fraction, seed=0
    )
    counts_df = sample_df.rollup(struct("key_hash", "lead").alias("key")).count()
    candidates_df = counts_df.where(col("count") > row_threshold * fraction)
    top_counts = candidates_df.orderBy(desc("count")).take(num_partitions + 1)
    hot_keys = [
        key
        for key, count in top_counts
        if key is not None and count > top_counts[0]["count"] / num_partitions
    ]
    if not hot_keys:
        return None
    is_hot = key_hash.isin([key.key_hash for key in hot_keys])
    if not isinstance(sample_df.schema["lead"].dataType, StringType | IntegralType):
        return is_hot
    # Also filter on the literal key values to enable file skipping and partition pruning.
    return (
        any_of(
            [leading_key.eqNullSafe(value) for value in {key.lead for key in hot_keys}]
        )
        & is_hot
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with at most one row per key.

    The lookup table is broadcast if it passes the size check; otherwise :func:`shuffle_lookup_join` is used.
    """
    if is_small(df):
        return df.join(lookup_df, join_key, how)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key, how)
    return shuffle_lookup_join(df, lookup_df, join_key, how)


def shuffle_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Perform a :func:`lookup_join` against a table that is too large to broadcast.

    Rows with hot keys avoid the shuffle by joining to a broadcast of just their lookup rows, one per hot key.
    The remaining rows use a shuffle join.
    """
    if (
        df.schema[join_key].dataType.simpleString()
        != lookup_df.schema[join_key].dataType.simpleString()
    ):
        raise ValueError(
            f"{join_key} must have the same type on both sides of a lookup"
        )
    is_hot = hot_key_condition(df, [join_key])
    if is_hot is None:
        return df.join(lookup_df, join_key, how)
    hot_joined_df = df.where(is_hot).join(
        broadcast(lookup_df.where(is_hot)), join_key, how
    )
    return df.where(~is_hot).join(lookup_df, join_key, how).unionByName(hot_joined_df)


def find_unmatched_rows(
    aggregated_df: DataFrame, lookup_df: DataFrame, on: str | list[Column]
) -> DataFrame:
    """Return the aggregated rows that have no match in a lookup table with at most one row per key.

    This avoids an anti join, which the optimizer may push below the aggregate, where the keys are still skewed.
    """
    joined_df = aggregated_df.join(
        lookup_df.withColumn("_matched", lit(True)), on, "left"
    )
    return joined_df.where(isnull("_matched")).select(
        *(aggregated_df[name] for name in aggregated_df.columns)
    )
