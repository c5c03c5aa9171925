"""Filters that select the slice of a change table to process in a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, lit, replace, timestamp_micros, unix_date
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from dimwright.functions.indexes import Bound, IndexColumn
from dimwright.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    from_epoch_micros,
    parse_day_partition,
)
from dimwright.operators.sequences import add_row_numbers
from dimwright.specs import DimensionSpec

PREVIEW_ROWS = 20
APPLY_ORDER = "apply_order"

# Approximate timestamp range in seconds from the epoch; bounds beyond it are treated as unbounded.
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def time_slice(
    df: DataFrame, timestamp_col: str, ts_from: int, ts_to: int
) -> DataFrame:
    """Return the rows between the epoch seconds ``ts_from`` and ``ts_to``, inclusive.

    The column may be a timestamp with or without a time zone, a date, or numeric epoch seconds. The bounds are
    converted to the column's type rather than the reverse, so Parquet statistics can skip files for zoned timestamps
    and numbers. Spark does not skip files on ``timestamp_ntz``; partition such logs and use :func:`prune_day_partitions`.
    """
    timestamp = col(timestamp_col)
    start_micros = _seconds_to_micros(ts_from)
    end_micros = _seconds_to_micros(ts_to + 1)
    match df.select(timestamp).schema[0].dataType:
        case TimestampType():
            return df.where(
                (timestamp >= timestamp_micros(start_micros))
                & (timestamp < timestamp_micros(end_micros))
            )
        case TimestampNTZType() | DateType():
            return df.where(
                (timestamp >= from_epoch_micros(start_micros))
                & (timestamp < from_epoch_micros(end_micros))
            )
        case IntegralType():
            return df.where(timestamp.between(ts_from, ts_to))
        case _:
            return df.where(
                floor(timestamp.try_cast("decimal(38,9)")).between(ts_from, ts_to)
            )


def prune_day_partitions(
    df: DataFrame, day_col: str, ts_from: int, ts_to: int
) -> DataFrame:
    """Filter to the daily partitions that may overlap the given range of epoch seconds.

    Partition values are UTC days: dates, yyyyMMdd or yyyy-MM-dd. Partitions without a valid date are always read.
    """
    day = parse_day_partition(replace(col(day_col).cast("string"), lit("-")))
    return df.where(
        unix_date(day).between(ts_from // SECONDS_PER_DAY, ts_to // SECONDS_PER_DAY)
        | day.isNull()
    )


def _seconds_to_micros(seconds: int) -> Column:
    return lit(
        max(-_MAX_EPOCH_SECONDS, min(seconds, _MAX_EPOCH_SECONDS)) * MICROS_PER_SECOND
    )


def partition_slice(
    df: DataFrame, partition_col: str | None, partition: str | None
) -> DataFrame:
    """Return the rows of one partition, or all rows if no partition is given."""
    if (partition_col is None) != (partition is None):
        raise ValueError("give a partition and its column together, or neither")
    return df if partition_col is None else df.where(col(partition_col) == partition)


def index_slice(
    df: DataFrame, index_col: str, start: Bound | None = None, end: Bound | None = None
) -> DataFrame:
    """Return the rows with ``start <= index < end``, so adjacent ranges do not overlap. Both bounds are optional."""
    return df.where(IndexColumn.of(df, index_col).from_until(start, end))


def change_slice(
    df: DataFrame,
    index_col: str,
    *,
    partition_col: str | None = None,
    partition: str | None = None,
    start: Bound | None = None,
    end: Bound | None = None,
) -> DataFrame:
    """Return the changes in one partition and index range. The result is unsorted because loads sort per key."""
    return index_slice(
        partition_slice(df, partition_col, partition), index_col, start, end
    )


def create_slice_view(
    changes_df: DataFrame, index_col: str, view_name: str
) -> DataFrame:
    """Register the changes as a temporary view with a 1-based ``apply_order`` column, and return the view."""
    numbered_df = add_row_numbers(changes_df, [], [index_col], APPLY_ORDER)
    numbered_df.select(
        index_col, APPLY_ORDER, *changes_df.drop(index_col).columns
    ).createOrReplaceTempView(view_name)
    return changes_df.sparkSession.table(view_name)


def preview_changes(
    changes_df: DataFrame, index_col: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first changes that a load would apply."""
    return changes_df.orderBy(index_col).limit(limit)


def preview_dimension(
    dimension_df: DataFrame, spec: DimensionSpec, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the business columns of up to ``limit`` dimension rows."""
    return dimension_df.select(*spec.columns).limit(limit)
