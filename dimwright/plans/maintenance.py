"""Maintenance jobs that rewrite a dimension table. Each is safe to rerun after an interruption."""

import uuid
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dimwright.functions.times import to_naive_utc, format_month_partition
from dimwright.operators import maintenance
from dimwright.operators.progress import ChangeTable
from dimwright.sources.cells import period_of
from dimwright.sources.dimension import DimensionTable, applied_ranges_metadata
from dimwright.sources.scratch import materialize, scratch_scope
from dimwright.sources.stored import CURRENT
from dimwright.sources.tables import (
    open_table,
    overwrite_partitions,
    read_table,
    replace_table,
    table_identity,
)
from dimwright.specs import EXPIRATION, KIND, PARTITION, ROW_ID, dimension_spec

ARCHIVE_MONTH = "archive_month"
ARCHIVE_RUN = "archive_run"

_UNFINISHED_RUN = "unfinished_archive_run"


def rollback(
    spark: SparkSession, dimension: str, *, dim_table: str, before: datetime
) -> None:
    """Roll a dimension back to its state just before a given time. Reverted loads can then be applied again.

    Rollback relies on version timestamps, which do not capture the effects of loads in 'overwrite' or 'change-time'
    mode. A rollback that would include such a load, or any version timestamped by it, is rejected.

    Args:
        dim_table: The dimension table.
        before: The load time of the first load to revert, in UTC.
    """
    target = DimensionTable(spark, dim_table, dimension_spec(dimension))
    retained_loads = [
        load
        for load in target.applied
        if datetime.fromisoformat(load.dated_until) < to_naive_utc(before)
    ]
    for load in target.applied:
        if load.mode in ("overwrite", "change-time") and load not in retained_loads:
            raise ValueError(
                f"the load of {load.load_time} in mode '{load.mode}' cannot be rolled back"
            )
    target.write(
        maintenance.roll_back(target.read_existing(), before),
        replace=None,
        notes=applied_ranges_metadata(retained_loads),
    )


@scratch_scope()
def repair(spark: SparkSession, dimension: str, *, dim_table: str) -> None:
    """Repair a dimension so that each key has contiguous validity intervals and exactly one current row.

    Args:
        dim_table: The dimension table.
    """
    target = DimensionTable(spark, dim_table, dimension_spec(dimension))
    target.write(
        maintenance.repair_intervals(target.read_existing(), target.spec), replace=None
    )


@scratch_scope()
def remove_replays(
    spark: SparkSession, dimension: str, *, dim_table: str, dst_table: str | None = None
) -> None:
    """Remove duplicate versions created by reruns and redelivered changes.

    Args:
        dim_table: The dimension table.
        dst_table: Write the result here instead of in place, with a count of the replays removed after each version.
    """
    target = DimensionTable(spark, dim_table, dimension_spec(dimension))
    deduplicated_df = maintenance.remove_replays(target.read_existing(), target.spec)
    if dst_table:
        DimensionTable(spark, dst_table, target.spec).write(
            deduplicated_df, replace=None, notes=target.table.notes
        )
    else:
        target.write(deduplicated_df.drop(maintenance.REPLAYS_REMOVED), replace=None)


@scratch_scope()
def fill_placeholders(spark: SparkSession, dimension: str, *, dim_table: str) -> None:
    """Populate the placeholder rows (inferred members) of keys that have since been loaded into the dimension.

    Until this runs, their facts have no dimension attributes, and a key that arrived as an INSERT has two current rows.

    Args:
        dim_table: The dimension table.
    """
    target = DimensionTable(spark, dim_table, dimension_spec(dimension))
    target.write(
        maintenance.fill_placeholders(target.read_existing(), target.spec), replace=None
    )


def archive(
    spark: SparkSession,
    dimension: str,
    *,
    dim_table: str,
    archive_table: str,
    closed_before: datetime,
) -> None:
    """Move old closed versions from a dimension to an archive table partitioned by expiration month.

    The two tables cannot be updated atomically, so a run first records its ID and cutoff in the table metadata, then
    writes archive partitions tagged with that ID, and finally deletes the rows from the dimension. An interrupted run
    is retried with the same ID, which overwrites any partial output.

    Args:
        dim_table: The dimension table.
        archive_table: The archive table.
        closed_before: Archive versions that were closed before this time, in UTC.
    """
    target = DimensionTable(spark, dim_table, dimension_spec(dimension))
    if unfinished_run := target.table.notes.get(_UNFINISHED_RUN):
        _move_to_archive(target, archive_table, **unfinished_run)
    _move_to_archive(
        target,
        archive_table,
        name=uuid.uuid4().hex,
        cutoff=to_naive_utc(closed_before).isoformat(),
    )


def _move_to_archive(
    target: DimensionTable, archive_table: str, *, name: str, cutoff: str
) -> None:
    closed_partitions = [
        partition
        for partition in target.table.sections()
        if period_of(partition) != CURRENT
    ]
    closed_df = target.read_existing(closed_partitions)
    should_archive = maintenance.closed_before(datetime.fromisoformat(cutoff))
    target.table.note({_UNFINISHED_RUN: {"name": name, "cutoff": cutoff}})
    archive_df = closed_df.where(should_archive).withColumns(
        {ARCHIVE_MONTH: format_month_partition(EXPIRATION), ARCHIVE_RUN: lit(name)}
    )
    overwrite_partitions(archive_df, archive_table, ARCHIVE_MONTH, ARCHIVE_RUN)
    target.write(
        closed_df.where(~should_archive),
        replace=closed_partitions,
        notes={_UNFINISHED_RUN: None},
    )


def read_with_archive(
    spark: SparkSession, dimension: str, *, dim_table: str, archive_table: str
) -> DataFrame:
    """Return each live and archived version exactly once, even if an archive run is in progress or was interrupted."""
    target = DimensionTable(spark, dim_table, dimension_spec(dimension))
    archive_df = read_table(spark, archive_table)
    if unfinished_run := target.table.notes.get(_UNFINISHED_RUN):
        archive_df = archive_df.where(col(ARCHIVE_RUN) != unfinished_run["name"])
    return target.read_existing().unionByName(
        archive_df.drop(ARCHIVE_RUN), allowMissingColumns=True
    )


@scratch_scope()
def erase_deleted(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    stage_table: str,
    dim_table: str,
    dst_log_table: str,
    dst_stage_table: str,
    dst_dim_table: str,
    archive_table: str | None = None,
    dst_archive_table: str | None = None,
) -> None:
    """Copy the change log, staging table and dimension, redacting the personal data of deleted entities.

    No rows are dropped, and the dimension's 'erased' column flags the redacted ones. Load progress is preserved, so
    loads can resume against the copies. The table owner is responsible for decommissioning the originals.

    Args:
        log_table: The change log, also used to identify deleted entities.
        stage_table: The staging table.
        dim_table: The dimension table.
        dst_log_table: The redacted copy of the change log.
        dst_stage_table: The redacted copy of the staging table.
        dst_dim_table: The redacted copy of the dimension.
        archive_table: The dimension's archive table, if it has one.
        dst_archive_table: The redacted copy of the archive table.
    """
    if (archive_table is None) != (dst_archive_table is None):
        raise ValueError("give an archive and its copy together, or neither")
    spec = dimension_spec(dimension)
    log_df = read_table(spark, log_table)
    staged_df = read_table(spark, stage_table)
    src_dim = DimensionTable(spark, dim_table, spec)
    deleted_keys_df = materialize(maintenance.deleted_keys(log_df, spec))
    redacted_dim_df = maintenance.erase_personal_data(
        src_dim.read_existing(), deleted_keys_df, spec
    )

    def redact(df: DataFrame) -> DataFrame:
        return maintenance.erase_personal_data(df, deleted_keys_df, spec).select(
            *df.columns
        )

    replace_table(redact(log_df), dst_log_table)
    overwrite_partitions(redact(staged_df), dst_stage_table, PARTITION)
    if archive_table:
        redacted_archive_df = maintenance.erase_personal_data(
            read_table(spark, archive_table), deleted_keys_df, spec
        )
        overwrite_partitions(
            redacted_archive_df, dst_archive_table, ARCHIVE_MONTH, ARCHIVE_RUN
        )

    src_stage_id = table_identity(spark, stage_table)
    dst_stage_id = table_identity(spark, dst_stage_table)
    loads = [load for load in src_dim.applied if load.source == src_stage_id]
    partition_expr = (
        col(PARTITION) if any(load.partition for load in loads) else lit(None)
    )
    migrated_loads = ChangeTable(
        staged_df, spec, ROW_ID, KIND, partition_expr
    ).carried_over(loads, read_table(spark, dst_stage_table))
    load_mapping = {
        old: replace(new, source=dst_stage_id)
        for old, new in zip(loads, migrated_loads, strict=True)
    }
    metadata = {
        **src_dim.table.notes,
        **applied_ranges_metadata(
            [load_mapping.get(load, load) for load in src_dim.applied]
        ),
    }
    DimensionTable(spark, dst_dim_table, spec).write(
        redacted_dim_df, replace=None, notes=metadata
    )


def print_unused_folders(spark: SparkSession, *, folder: str) -> None:
    """Print the subfolders that a table no longer needs. They are safe to delete while no job is using the table.

    Args:
        folder: The folder of a versioned table, or the name of a catalog table.
    """
    for path in open_table(spark, folder).unused_folders():
        print(path)
