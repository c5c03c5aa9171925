"""Streaming jobs that process new files as they arrive in Parquet folders.

Each job resumes from its ``checkpoint`` folder on restart. ``every`` sets the trigger interval (such as '5 minutes');
without it, a job processes the available data and exits. ``max_files`` limits the files per micro-batch.
"""

from pyspark.sql import SparkSession

from dimwright.specs import ACCOUNTS, ORDERS_SCHEMA, dimension_spec
from dimwright.streaming import dimensions, ingest, monitoring, orders
from dimwright.streaming.runner import read_stream, run_stream


def stream_to_staging(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    dst_table: str,
    quarantine_table: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Stream a change log into daily staging partitions, writing each row exactly once.

    Args:
        dst_table: The staging table.
        quarantine_table: The table for rows with no arrival time.
    """
    spec = dimension_spec(dimension)
    log_df = read_stream(spark, log_table, spec.log_schema, max_files)
    run_stream(
        ingest.staging_writer(log_df, spec, dst_table, quarantine_table, checkpoint),
        checkpoint,
        every,
    )


def stream_deduplicated(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    dst_folder: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Deduplicate a change log from a source with at-least-once delivery."""
    spec = dimension_spec(dimension)
    log_df = read_stream(spark, log_table, spec.log_schema, max_files)
    run_stream(ingest.deduplicating_writer(log_df, spec, dst_folder), checkpoint, every)


def stream_to_dimension(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    dst_folder: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Maintain an SCD Type 2 dimension continuously from a change log."""
    spec = dimension_spec(dimension)
    log_df = read_stream(spark, log_table, spec.log_schema, max_files)
    run_stream(dimensions.dimension_writer(log_df, spec, dst_folder), checkpoint, every)


def stream_latest_state(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    dst_folder: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Maintain each entity's latest state from a change log, using soft deletes."""
    spec = dimension_spec(dimension)
    log_df = read_stream(spark, log_table, spec.log_schema, max_files)
    run_stream(
        dimensions.latest_state_writer(log_df, spec, dst_folder), checkpoint, every
    )


def stream_hourly_counts(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    dst_folder: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Maintain hourly counts of changes by type and of late-arriving changes."""
    log_df = read_stream(
        spark, log_table, dimension_spec(dimension).log_schema, max_files
    )
    run_stream(monitoring.hourly_counts_writer(log_df, dst_folder), checkpoint, every)


def stream_edit_sessions(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    dst_folder: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Sessionize each entity's updates to identify entities that generate excessive dimension versions."""
    spec = dimension_spec(dimension)
    log_df = read_stream(spark, log_table, spec.log_schema, max_files)
    run_stream(
        monitoring.edit_sessions_writer(log_df, spec, dst_folder), checkpoint, every
    )


def stream_enriched_orders(
    spark: SparkSession,
    *,
    orders_table: str,
    log_table: str,
    dst_folder: str,
    states_folder: str,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Enrich each order with its account's state as of the order time, without waiting for the daily load.

    Args:
        orders_table: The source orders table.
        states_folder: The folder where the job stores account state history.
    """
    orders_df = read_stream(spark, orders_table, ORDERS_SCHEMA, max_files)
    log_df = read_stream(spark, log_table, ACCOUNTS.log_schema, max_files)
    run_stream(
        orders.enriched_orders_writer(orders_df, log_df, dst_folder, states_folder),
        checkpoint,
        every,
    )
