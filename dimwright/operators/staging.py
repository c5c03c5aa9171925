"""Convert change log rows to staging rows by adding a partition value and ids that define the change order."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, isnull, lit, struct, when

from dimwright.functions.casts import get_column_types, cast_columns
from dimwright.functions.rows import (
    arrival_order,
    all_not_null,
    get_max_per_key,
    is_true,
    is_change_kind,
    quote_identifier,
    deduplicate_names,
)
from dimwright.functions.times import (
    format_day_partition,
    timestamp_literal,
    format_month_partition,
)
from dimwright.operators.sequences import add_row_numbers, add_sorted_ids
from dimwright.operators.skew import (
    lookup_join,
    materialize_if_large,
    estimate_task_count,
)
from dimwright.specs import (
    ARRIVED_AT,
    INSERT,
    KIND,
    PARTITION,
    ROW_ID,
    UPDATE,
    DimensionSpec,
)


def with_partition_column(
    df: DataFrame, partition_col: str, partition: str
) -> DataFrame:
    """Add the partition column, or replace it if it already exists."""
    if not partition:
        raise ValueError("a partition value must not be empty")
    return df.withColumn(partition_col, lit(partition))


def add_surrogate_ids(
    df: DataFrame, order_by: Sequence[str], id_col: str, *, gapless: bool = False
) -> DataFrame:
    """Add unique, non-negative ids that increase in the given sort order.

    By default the ids require one sort, have gaps, and may differ between runs. Gapless ids start at 0 and break
    ties on the remaining columns, which makes them deterministic at the cost of an extra pass.
    """
    if not gapless:
        return add_sorted_ids(df, order_by, id_col, estimate_task_count(df))
    return add_row_numbers(
        df, [], deduplicate_names([*order_by, *df.columns]), id_col, first=0
    )


def stage_by_day(log_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Assign each log row a partition by arrival date and a gapless, deterministic id within that partition."""
    dated_df = log_df.where(all_not_null(ARRIVED_AT)).withColumn(
        PARTITION, format_day_partition(ARRIVED_AT)
    )
    return add_row_numbers(dated_df, [PARTITION], arrival_order(spec), ROW_ID, first=0)


def consolidate_by_month(stage_df: DataFrame) -> DataFrame:
    """Restage rows by arrival month, removing duplicates caused by overlapping staging windows."""
    deduplicated_df = stage_df.drop(PARTITION, ROW_ID).distinct()
    return add_sorted_ids(
        deduplicated_df.withColumn(PARTITION, format_month_partition(ARRIVED_AT)),
        [PARTITION, ARRIVED_AT],
        ROW_ID,
    )


def remove_staged_rows(
    log_df: DataFrame, stage_df: DataFrame, arrived_before: datetime
) -> DataFrame:
    """Remove log rows that arrived before the cutoff and match a staged row on every log column (null-safe)."""
    is_old = is_true(col(ARRIVED_AT) < timestamp_literal(arrived_before))
    row_struct = struct(*map(quote_identifier, log_df.columns)).alias("row")
    staged_keys_df = (
        cast_columns(stage_df, get_column_types(log_df.schema))
        .where(is_old)
        .select(row_struct, lit(True).alias("staged"))
    )
    joined_df = lookup_join(
        log_df.where(is_old).select(row_struct),
        materialize_if_large(staged_keys_df.distinct()),
        "row",
    )
    return log_df.where(~is_old).unionByName(
        joined_df.where(isnull("staged")).select("row.*")
    )


def last_change_per_day(log_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the latest insert or update per key and day, with the number of rows merged into it.

    The result is an update if any merged row is an update, so that it still closes the previous day's version.
    """
    changes_df = log_df.where(
        is_change_kind(INSERT, UPDATE) & all_not_null(spec.key, ARRIVED_AT)
    )
    latest_df = get_max_per_key(
        changes_df.withColumn(PARTITION, format_day_partition(ARRIVED_AT)),
        [spec.key, PARTITION],
        arrival_order(spec),
        any_update=bool_or(is_change_kind(UPDATE)),
        merged_rows=count("*"),
    )
    change_kind = when(col("any_update"), UPDATE).otherwise(INSERT)
    return latest_df.select(
        *spec.columns, ARRIVED_AT, change_kind.alias(KIND), PARTITION, "merged_rows"
    )
