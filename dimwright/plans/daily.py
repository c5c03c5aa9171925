"""The daily job: stage a slice of the change log, then apply that partition to the dimension."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from dimwright.functions.rows import arrival_order, is_true
from dimwright.functions.times import day_bounds, midnight_after
from dimwright.operators import scd2
from dimwright.operators.maintenance import (
    matches_any_timestamp,
    diff_rows,
    rollback_loads,
)
from dimwright.operators.progress import ChangeTable, RestagedError
from dimwright.plans.dimension import incremental_load
from dimwright.plans.staging import historic_load
from dimwright.sources.dimension import (
    AppliedRange,
    DimensionTable,
    applied_ranges_metadata,
)
from dimwright.sources.scratch import materialize, scratch_scope
from dimwright.sources.tables import read_table, replace_table, table_identity
from dimwright.specs import (
    ARRIVED_AT,
    EFFECTIVE,
    EXPIRATION,
    IS_CURRENT,
    KIND,
    PARTITION,
    ROW_ID,
    dimension_spec,
)

_LOGGER = logging.getLogger(__name__)


def stage_day(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    stage_table: str,
    run_date: date,
    ts_from: int | None = None,
    ts_to: int | None = None,
    log_day_col: str | None = None,
) -> None:
    """Overwrite the staging partition for the run date. This is the first step of :func:`daily_load`."""
    day_from, day_to = day_bounds(run_date)
    historic_load(
        spark,
        src_table=log_table,
        dst_table=stage_table,
        partition=f"{run_date:%Y%m%d}",
        partition_col=PARTITION,
        timestamp_col=ARRIVED_AT,
        ts_from=day_from if ts_from is None else ts_from,
        ts_to=day_to if ts_to is None else ts_to,
        surrogate_col=ROW_ID,
        tie_break=arrival_order(dimension_spec(dimension))[1:],
        log_day_col=log_day_col,
    )


def daily_load(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    stage_table: str,
    dim_table: str,
    run_date: date,
    ts_from: int | None = None,
    ts_to: int | None = None,
    load_time: datetime | None = None,
    log_day_col: str | None = None,
) -> None:
    """Stage the changes for one run date and apply them to the dimension.

    Safe to rerun after a failure in either step. A date that is already fully or partly applied is not restaged,
    because that would renumber changes recorded as applied; use reprocess-day to correct it.

    Args:
        log_table: The change log.
        stage_table: The staging table.
        dim_table: The dimension table.
        run_date: The date of the staging partition.
        ts_from: The first epoch second to stage; defaults to the start of the run date in UTC.
        ts_to: The last epoch second to stage; defaults to the end of the run date in UTC.
        load_time: The effective time of new versions, in UTC; defaults to midnight at the end of the run date.
    """
    partition = f"{run_date:%Y%m%d}"
    applied_loads = DimensionTable(spark, dim_table, dimension_spec(dimension)).applied
    if any(
        load.partition == partition
        and load.source == table_identity(spark, stage_table)
        for load in applied_loads
    ):
        _LOGGER.info(
            "%s has reached %s already and stays as it was staged", run_date, dim_table
        )
    else:
        window_kwargs = {
            "run_date": run_date,
            "ts_from": ts_from,
            "ts_to": ts_to,
            "log_day_col": log_day_col,
        }
        stage_day(
            spark,
            dimension,
            log_table=log_table,
            stage_table=stage_table,
            **window_kwargs,
        )
    incremental_load(
        spark,
        dimension,
        src_table=stage_table,
        dst_table=dim_table,
        row_kind_col=KIND,
        index_col=ROW_ID,
        partition_col=PARTITION,
        partition=partition,
        load_time=load_time or midnight_after(run_date),
        preview=False,
    )


def load_days(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    stage_table: str,
    dim_table: str,
    first_date: date,
    last_date: date,
    log_day_col: str | None = None,
) -> None:
    """Run the daily job for a range of dates. If interrupted, rerun with the same arguments to resume.

    Args:
        log_table: The change log.
        stage_table: The staging table.
        dim_table: The dimension table.
        first_date: The first run date.
        last_date: The last run date.
    """
    table_kwargs = {
        "log_table": log_table,
        "stage_table": stage_table,
        "dim_table": dim_table,
    }
    for offset in range((last_date - first_date).days + 1):
        daily_load(
            spark,
            dimension,
            **table_kwargs,
            run_date=first_date + timedelta(days=offset),
            log_day_col=log_day_col,
        )


@scratch_scope()
def reprocess_day(
    spark: SparkSession,
    dimension: str,
    *,
    log_table: str,
    stage_table: str,
    dim_table: str,
    report_table: str,
    run_date: date,
    log_day_col: str | None = None,
) -> None:
    """Correct a day loaded from the wrong slice: restage the full day, then replay its load and all later loads.

    Later loads are replayed from the staging table and keep their load times, which identify their versions.
    Fails if a job other than a load has since rewritten the dimension. The dimension is updated in a single commit
    and the update is idempotent, so the job is safe to rerun after a failure.

    Args:
        report_table: The output table for the diff of rows added to or removed from the dimension.
        run_date: The day to correct.
    """
    spec = dimension_spec(dimension)
    partition = f"{run_date:%Y%m%d}"
    target = DimensionTable(spark, dim_table, spec)
    source = table_identity(spark, stage_table)
    incorrect_loads = [
        load
        for load in target.applied
        if (load.source, load.partition) == (source, partition)
    ]
    rollback_time = min(
        (datetime.fromisoformat(load.load_time) for load in incorrect_loads),
        default=midnight_after(run_date),
    )
    reverted_loads = [
        load
        for load in target.applied
        if datetime.fromisoformat(load.dated_until) >= rollback_time
    ]
    if any(
        (load.source, load.mode) != (source, "versions") or load.partition is None
        for load in reverted_loads
    ):
        raise ValueError(
            f"only plain loads of partitions of {stage_table} can be redone"
        )
    if set(reverted_loads) & set(target.settled):
        raise ValueError(
            f"another job has rewritten {dim_table} since {run_date} was loaded; roll back and load again"
        )

    window_kwargs = {"run_date": run_date, "log_day_col": log_day_col}
    stage_day(
        spark, dimension, log_table=log_table, stage_table=stage_table, **window_kwargs
    )
    later_loads = [load for load in reverted_loads if load not in incorrect_loads]
    staged_df = read_table(spark, stage_table).where(
        col(PARTITION).isin(partition, *(load.partition for load in later_loads))
    )
    change_table = ChangeTable(staged_df, spec, ROW_ID, KIND, col(PARTITION))
    progress = change_table.progress(later_loads)
    if progress.altered or progress.cleared:
        raise RestagedError.about(progress.altered or progress.cleared)
    corrected_loads = [
        AppliedRange.of(span, source, rollback_time)
        for span in progress.pending
        if span.partition == partition
    ]
    replayed_loads = sorted(
        [*corrected_loads, *later_loads],
        key=lambda load: datetime.fromisoformat(load.load_time),
    )

    existing_df = target.read_existing()
    load_times = {datetime.fromisoformat(load.load_time) for load in reverted_loads}
    may_change = (
        is_true(IS_CURRENT)
        | matches_any_timestamp(EFFECTIVE, load_times)
        | matches_any_timestamp(EXPIRATION, load_times)
    )
    rebuilt_df = materialize(
        scd2.apply_changes(
            rollback_loads(existing_df.where(may_change), load_times),
            _combine_load_changes(replayed_loads, change_table),
            spec,
        )
    )
    replace_table(diff_rows(existing_df.where(may_change), rebuilt_df), report_table)
    metadata = applied_ranges_metadata(
        [
            *(load for load in target.applied if load not in reverted_loads),
            *replayed_loads,
        ]
    )
    target.write(
        existing_df.where(~may_change).unionByName(rebuilt_df),
        replace=None,
        notes=metadata,
    )


def _combine_load_changes(
    loads: list[AppliedRange], change_table: ChangeTable
) -> DataFrame:
    """Combine the changes of successive loads into one batch, each effective at its own load time."""
    load_number = col("_load")
    load_times = lit([load.load_time for load in loads]).cast("array<timestamp_ntz>")
    changes_df = change_table.rows.withColumn(
        "_load", change_table.load_number(loads)
    ).where(load_number.isNotNull())
    return scd2.to_change_batch(
        changes_df,
        change_table.spec,
        kind_col=KIND,
        sequence=struct(load_number, ROW_ID),
        effective=load_times[load_number],
    )
