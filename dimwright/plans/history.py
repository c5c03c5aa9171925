"""Jobs for dimensions that are versioned by source change time rather than load time."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from dimwright.functions.times import timestamp_literal
from dimwright.operators.history import (
    build_history,
    build_candidate_versions,
    get_changed_versions,
    merge_history,
)
from dimwright.operators.skew import materialize_if_large
from dimwright.plans.revision import HistoryRevision
from dimwright.sources.dimension import DimensionTable, applied_ranges_metadata
from dimwright.sources.scratch import scratch_scope
from dimwright.sources.tables import read_table, replace_table
from dimwright.specs import ARRIVED_AT, dimension_spec


@scratch_scope()
def rebuild_history(
    spark: SparkSession,
    dimension: str,
    *,
    src_table: str,
    dst_table: str,
    arrived_before: datetime | None = None
) -> None:
    """Rebuild a dimension from the full change log in change-time order, overwriting any existing data.

    Args:
        src_table: The change log.
        dst_table: The dimension table.
        arrived_before: Include only changes that arrived in the log before this time.
    """
    spec = dimension_spec(dimension)
    log_df = read_table(spark, src_table)
    if arrived_before:
        log_df = log_df.where(col(ARRIVED_AT) < timestamp_literal(arrived_before))
    target = DimensionTable(spark, dst_table, spec, closed_by_day=True)
    versions_df = target.widened(build_history(log_df, spec))
    target.write(
        target.clustered(versions_df), replace=None, notes=applied_ranges_metadata([])
    )


@scratch_scope()
def merge_arrivals(
    spark: SparkSession,
    dimension: str,
    *,
    src_table: str,
    dst_table: str,
    arrived_since: datetime,
    report_table: str
) -> None:
    """Merge new changes, including late-arriving ones, into an existing history. The merge is idempotent.

    Args:
        src_table: The change log.
        dst_table: The dimension table, as written by rebuild-history.
        arrived_since: Include changes that arrived in the log at or after this time.
        report_table: The output table for the versions that this run adds or shortens.
    """
    spec = dimension_spec(dimension)
    log_df = read_table(spark, src_table)
    target = DimensionTable(spark, dst_table, spec, closed_by_day=True)
    new_versions_df = build_candidate_versions(
        log_df.where(col(ARRIVED_AT) >= timestamp_literal(arrived_since)), spec
    )
    revision = HistoryRevision.by(new_versions_df, target)
    merged_df = materialize_if_large(
        merge_history(revision.affected, new_versions_df, spec)
    )
    replace_table(get_changed_versions(merged_df, spec), report_table)
    revision.commit(merged_df.select(*revision.affected.columns))
