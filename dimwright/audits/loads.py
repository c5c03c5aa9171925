"""Load audit records, dry runs and cross-table reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    to_date,
    when,
)

from dimwright.functions.rows import all_not_null, change_kind_counts, is_change_kind
from dimwright.functions.times import MICROS_PER_SECOND, from_epoch_micros
from dimwright.operators.load_windows import ArrivalHistogram
from dimwright.operators.sequences import KeyedSequences, add_row_numbers, sum_before
from dimwright.operators.skew import lookup_join, materialize_if_large
from dimwright.specs import (
    ACCOUNTS,
    ARRIVED_AT,
    INSERT,
    IS_CURRENT,
    KIND,
    PARTITION,
    ROW_ID,
    UPDATE,
    DimensionSpec,
)

LOG_DAY = "log_day"


def summarize_staged_partitions(stage: DataFrame) -> DataFrame:
    """Summarize each staged partition of account changes: row count, counts by change kind, id range and time range."""
    return stage.groupBy(PARTITION).agg(
        count("*").alias("staged_rows"),
        *change_kind_counts(),
        count_if(~all_not_null(ACCOUNTS.key)).alias("null_ids"),
        count_distinct(ACCOUNTS.key).alias("accounts"),
        F.min(ROW_ID).alias("min_row_id"),
        F.max(ROW_ID).alias("max_row_id"),
        F.min(ARRIVED_AT).alias("first_inserted_at"),
        F.max(ARRIVED_AT).alias("last_inserted_at"),
    )


def compute_index_ranges(stage: DataFrame, ranges: int = 4) -> DataFrame:
    """Split each staged partition into row id ranges with balanced row counts, for loading in batches.

    Row ids are sparse, so equal-width ranges would be skewed. Ranges are half-open: [start, end).
    """
    row_ids = stage.select(PARTITION, ROW_ID)
    partition_sizes = materialize_if_large(
        row_ids.groupBy(PARTITION).agg(count("*").alias("_size"))
    )
    numbered_rows = add_row_numbers(
        lookup_join(row_ids, partition_sizes, PARTITION),
        [PARTITION],
        [ROW_ID],
        "_place",
        first=0,
    )
    range_no = expr(f"CAST(_place * {ranges:d} DIV _size + 1 AS INT)")
    return numbered_rows.groupBy(PARTITION, range_no.alias("range_no")).agg(
        F.min(ROW_ID).alias("start_index"),
        (F.max(ROW_ID) + 1).alias("end_index"),
        count("*").alias("change_count"),
    )


def dry_run_load(
    stage: DataFrame, dimension: DataFrame, spec: DimensionSpec, partition: str
) -> DataFrame:
    """Count the rows per key that loading a staged partition would insert, expire and ignore."""
    changes = stage.where(
        (col(PARTITION) == partition) & all_not_null(spec.key)
    ).select(spec.key, KIND, ROW_ID)
    last_updates = (
        changes.where(is_change_kind(UPDATE))
        .groupBy(spec.key)
        .agg(F.max(ROW_ID).alias("_last_update"))
    )
    remains_current = is_change_kind(INSERT) & (col(ROW_ID) > col("_last_update"))
    with_last_update = lookup_join(
        changes, materialize_if_large(last_updates), spec.key
    )
    change_counts = with_last_update.groupBy(spec.key).agg(
        *change_kind_counts(), count_if(remains_current).alias("_open")
    )
    current_counts = (
        dimension.where(col(IS_CURRENT))
        .groupBy(spec.key)
        .agg(count("*").alias("_stored"))
    )

    current_before = coalesce("_stored", lit(0))
    inserts = col("inserts")
    updates = col("updates")
    current_after = when(updates == 0, current_before + inserts).otherwise(
        col("_open") + 1
    )
    return change_counts.join(current_counts, spec.key, "left").select(
        spec.key,
        inserts,
        updates,
        "ignored",
        current_before.alias("current_before"),
        current_after.alias("current_after"),
        (current_before + inserts + updates - current_after).alias("rows_closed"),
    )


def reconcile_log_with_stage(log: DataFrame, stage: DataFrame) -> DataFrame:
    """Count missing and surplus staged rows relative to the change log, per arrival date."""
    record_counts = (
        log.withColumn("_is_logged", lit(True))
        .unionByName(stage.select(*log.columns, lit(False).alias("_is_logged")))
        .where(all_not_null(ARRIVED_AT))
        .groupBy(*log.columns)
        .agg(
            count_if("_is_logged").alias("_logged"),
            count_if(~col("_is_logged")).alias("_staged"),
        )
    )
    count_diff = col("_logged") - col("_staged")
    return record_counts.groupBy(to_date(ARRIVED_AT).alias(LOG_DAY)).agg(
        F.sum("_logged").alias("log_rows"),
        F.sum("_staged").alias("staged_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(-count_diff, lit(0))).alias("surplus_rows"),
    )


def reconcile_stage_with_dimension(
    stage: DataFrame, dimension: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Report how much of each staged partition has been applied to a dimension, based only on table contents.

    Each version matches one staged change with the same business values, oldest first. Versions sort first and
    add 1 to a running sum; each change subtracts 1 and counts as applied if the sum before it is positive.
    """
    versions = dimension.select(*spec.columns, lit(1).alias("_credit"))
    changes = stage.where(is_change_kind(INSERT, UPDATE)).select(
        *spec.columns, PARTITION, ROW_ID, lit(-1).alias("_credit")
    )
    combined = versions.unionByName(changes, allowMissingColumns=True)
    with_running_sum = (
        KeyedSequences.of(combined, spec.columns, [PARTITION, ROW_ID])
        .scan(_balance=sum_before("_credit"))
        .rows()
    )
    is_applied = col("_balance") > 0
    return (
        with_running_sum.where(col("_credit") < 0)
        .groupBy(PARTITION)
        .agg(
            count_if(is_applied).alias("applied_rows"),
            count_if(~is_applied).alias("missing_rows"),
            F.max(when(is_applied, col(ROW_ID))).alias("last_applied_row_id"),
            F.min(when(~is_applied, col(ROW_ID))).alias("first_missing_row_id"),
        )
    )


def audit_window_coverage(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the changes that the planned runs would load into zero, one or multiple partitions, per arrival date."""
    coverage_by_second = (
        ArrivalHistogram.of(log)
        .with_runs(runs, "left")
        .groupBy("second", "log_rows")
        .agg(F.min(PARTITION).alias("_first"), F.max(PARTITION).alias("_last"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("log_rows")).otherwise(0))

    return coverage_by_second.groupBy(
        to_date(from_epoch_micros(col("second") * MICROS_PER_SECOND)).alias(LOG_DAY)
    ).agg(
        F.sum("log_rows").alias("log_rows"),
        count_rows_where(~all_not_null("_first")).alias("uncovered_rows"),
        count_rows_where(col("_first") == col("_last")).alias("single_rows"),
        count_rows_where(col("_first") != col("_last")).alias("multiple_rows"),
    )
