"""Jobs that load and reorganise staging tables. Each overwrites only the partitions it writes, so reruns are safe."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from dimwright.functions.rows import rebalance_by_partition
from dimwright.operators import quality, staging
from dimwright.operators.load_windows import build_backfill_rows
from dimwright.operators.quality import ACCEPTED, BAD_COLUMNS, VERDICT
from dimwright.operators.skew import materialize_if_large
from dimwright.operators.slices import prune_day_partitions, partition_slice, time_slice
from dimwright.sources.scratch import scratch_scope
from dimwright.sources.tables import (
    open_table,
    overwrite_partitions,
    read_table,
    replace_table,
)
from dimwright.specs import PARTITION, dimension_spec


@scratch_scope()
def historic_load(
    spark: SparkSession,
    *,
    src_table: str,
    dst_table: str,
    partition: str,
    partition_col: str,
    timestamp_col: str,
    ts_from: int,
    ts_to: int,
    surrogate_col: str | None = None,
    tie_break: Sequence[str] = (),
    gapless: bool = False,
    log_day_col: str | None = None,
) -> None:
    """Extract a time slice from a change log and write it as one partition of a staging table.

    The log may have any schema and is scanned once. An empty slice overwrites nothing. If the staging table has
    additional partition columns, only the value combinations present in the slice are overwritten.

    Args:
        src_table: The change log.
        dst_table: The staging table; created if it does not exist.
        partition: The partition to overwrite, usually the run date as yyyyMMdd.
        partition_col: The staging table's partition column.
        timestamp_col: The column to filter and sort by: a timestamp or epoch seconds.
        ts_from: The start of the slice in epoch seconds, inclusive.
        ts_to: The end of the slice in epoch seconds, inclusive of that entire second.
        surrogate_col: Add time-ordered surrogate IDs in a column with this name.
        tie_break: Columns used to order changes with equal timestamps.
        gapless: Assign consecutive IDs from 0, so that restaging the same rows produces the same IDs.
    """
    log_df = read_table(spark, src_table)
    if log_day_col:
        log_df = prune_day_partitions(log_df, log_day_col, ts_from, ts_to)
    staged_df = staging.with_partition_column(
        time_slice(log_df, timestamp_col, ts_from, ts_to), partition_col, partition
    )
    if surrogate_col:
        # Materialize large slices; otherwise counting, sampling and sorting would each scan the log.
        staged_df = staging.add_surrogate_ids(
            materialize_if_large(staged_df),
            [timestamp_col, *tie_break],
            surrogate_col,
            gapless=gapless,
        )
    else:
        # Without IDs, readers cannot observe ordering across files, so a local sort is enough and avoids a shuffle.
        staged_df = staged_df.sortWithinPartitions(
            partition_col, timestamp_col, *tie_break
        )
    overwrite_partitions(staged_df, dst_table, partition_col)


@scratch_scope()
def backfill(
    spark: SparkSession, *, src_table: str, runs_table: str, dst_table: str
) -> None:
    """Execute multiple staging runs in one batch, with the same result as running them sequentially.

    Args:
        src_table: The change log.
        runs_table: The table of runs, with columns run_id, ds, ts_from and ts_to.
        dst_table: The staging table.
    """
    staged_df = build_backfill_rows(
        read_table(spark, src_table), read_table(spark, runs_table)
    )
    overwrite_partitions(staged_df, dst_table, PARTITION)


@scratch_scope()
def stage_all_days(
    spark: SparkSession, dimension: str, *, src_table: str, dst_table: str
) -> None:
    """Stage the full change log by day with gapless IDs, so that saved ID ranges remain valid after restaging.

    Args:
        src_table: The change log.
        dst_table: The staging table.
    """
    staged_df = staging.stage_by_day(
        read_table(spark, src_table), dimension_spec(dimension)
    )
    overwrite_partitions(staged_df, dst_table, PARTITION)


def consolidate(spark: SparkSession, *, src_table: str, dst_table: str) -> None:
    """Consolidate daily partitions into monthly ones, removing duplicates caused by overlapping load windows.

    Args:
        src_table: The staging table with daily partitions.
        dst_table: A separate staging table for the monthly partitions.
    """
    if src_table == dst_table:
        raise ValueError("monthly partitions need a table of their own")
    overwrite_partitions(
        staging.consolidate_by_month(read_table(spark, src_table)), dst_table, PARTITION
    )


def compact_log(
    spark: SparkSession, dimension: str, *, src_table: str, dst_table: str
) -> None:
    """Compact a change log to the latest change per key and day, for a dimension with daily grain.

    Args:
        src_table: The change log.
        dst_table: The output table for the compacted changes, partitioned by day.
    """
    compacted_df = staging.last_change_per_day(
        read_table(spark, src_table), dimension_spec(dimension)
    )
    overwrite_partitions(
        rebalance_by_partition(compacted_df, col(PARTITION)), dst_table, PARTITION
    )


@scratch_scope()
def purge_log(
    spark: SparkSession,
    *,
    log_table: str,
    stage_table: str,
    arrived_before: datetime,
    dst_table: str | None = None,
) -> None:
    """Purge old, already staged rows from a change log to limit its size. Unstaged rows are always retained.

    Args:
        arrived_before: Purge only rows that arrived in the log before this time, in UTC.
        dst_table: Write the retained rows here instead of in place; required if the log is plain Parquet files.
    """
    retained_df = staging.remove_staged_rows(
        read_table(spark, log_table), read_table(spark, stage_table), arrived_before
    )
    replace_table(retained_df, dst_table or log_table)


def quality_filter(
    spark: SparkSession,
    *,
    src_table: str,
    dst_table: str,
    quarantine_table: str,
    partition: str | None = None,
) -> None:
    """Validate staged account changes and split them into accepted and quarantined rows.

    The validated partitions are overwritten in both outputs, so corrected rows are removed from quarantine.

    Args:
        src_table: The staging table.
        dst_table: The output table for accepted rows, with all staging columns.
        quarantine_table: The output table for rejected rows, with their validation result.
        partition: Validate only this partition, preserving earlier results for the others.
    """
    staged_df = partition_slice(
        read_table(spark, src_table), PARTITION if partition else None, partition
    )
    validated_df = quality.validate_account_changes(staged_df)
    is_accepted = col(VERDICT) == ACCEPTED
    partitions_to_replace = [partition] if partition else None
    open_table(spark, quarantine_table, col(PARTITION)).write(
        validated_df.where(~is_accepted), replace=partitions_to_replace
    )
    open_table(spark, dst_table, col(PARTITION)).write(
        validated_df.where(is_accepted).drop(VERDICT), replace=partitions_to_replace
    )


def import_text(
    spark: SparkSession,
    dimension: str,
    *,
    src_table: str,
    dst_table: str,
    quarantine_table: str,
) -> None:
    """Cast string columns to a dimension's column types. Malformed values never fail the job.

    Args:
        src_table: The source table, with business columns as strings; any other columns pass through.
        dst_table: The output table for rows whose values all cast successfully.
        quarantine_table: The output table for rejected rows, with their raw values and the failed column names.
    """
    spec = dimension_spec(dimension)
    raw_df = read_table(spark, src_table)
    failed_columns = quality.failed_cast_columns(spec)
    replace_table(
        raw_df.where(failed_columns.isNotNull()).withColumn(
            BAD_COLUMNS, failed_columns
        ),
        quarantine_table,
    )
    replace_table(
        quality.cast_text_columns(raw_df.where(failed_columns.isNull()), spec),
        dst_table,
    )
