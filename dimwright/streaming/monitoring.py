"""Stream writers that monitor change log activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from dimwright.functions.rows import all_not_null, change_kind_counts, is_change_kind
from dimwright.operators.sessions import sessionize_updates, merge_sessions
from dimwright.sources.stored import month_section
from dimwright.sources.upserts import upsert
from dimwright.sources.versioned import VersionedTable
from dimwright.specs import ARRIVED_AT, CHANGED_AT, UPDATE, DimensionSpec
from dimwright.streaming.runner import for_each_batch, build_progress_metadata

LATE_THRESHOLD = timedelta(hours=1)


def hourly_counts_writer(log_df: DataFrame, folder: str) -> DataStreamWriter:
    """Count changes by type for each arrival hour, along with those that arrived more than an hour late.

    The state store holds one row per hour. Counts never decrease, so the row with the highest counts is the latest.
    """
    table = VersionedTable(log_df.sparkSession, folder)
    is_late = col(ARRIVED_AT) > col(CHANGED_AT) + LATE_THRESHOLD
    count_cols = ["inserts", "updates", "ignored", "late_rows"]
    hourly_df = (
        log_df.where(all_not_null(ARRIVED_AT))
        .groupBy(window(ARRIVED_AT, "1 hour"))
        .agg(*change_kind_counts(), count_if(is_late).alias("late_rows"))
        .select(col("window.start").alias("hour_start"), *count_cols)
    )
    return for_each_batch(
        hourly_df,
        lambda batch_df, _: upsert(table, batch_df, ["hour_start"], count_cols),
        "update",
    )


def edit_sessions_writer(
    log_df: DataFrame, spec: DimensionSpec, folder: str
) -> DataStreamWriter:
    """Sessionize each key's updates; read the result with :func:`read_edit_sessions`.

    Sessions can be merged in any order, so each micro-batch only appends its own. If a late row bridges two stored
    sessions, they are merged on read or during compaction. ``session_window`` without a watermark would instead
    re-emit every session in every batch, and process all sessions of a hot key in a single task.
    """
    table = VersionedTable(log_df.sparkSession, folder, month_section("first_change"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if progress := build_progress_metadata(batch_df, batch_id, table.notes):
            sessions_df = sessionize_updates(batch_df, spec.key).repartitionByRange(
                "first_change", spec.key
            )
            table.write(sessions_df, replace=(), notes=progress)
            table.compact(lambda df: merge_sessions(df, spec.key))

    updates_df = log_df.where(
        is_change_kind(UPDATE) & all_not_null(spec.key, CHANGED_AT)
    )
    return for_each_batch(updates_df.select(spec.key, CHANGED_AT), process_batch)


def read_edit_sessions(
    spark: SparkSession, spec: DimensionSpec, folder: str
) -> DataFrame:
    """Read all edit sessions, including those that are still open."""
    table = VersionedTable(spark, folder)
    return (
        table.read()
        if table.is_single_write
        else merge_sessions(table.read(), spec.key)
    )
