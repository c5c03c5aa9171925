"""Match log rows to load runs (``run_id``, ``ds``, and a ``ts_from`` to ``ts_to`` range in epoch seconds).

A plain range join would compare every row with every run. Instead, each run is exploded to one row per day it
overlaps, so log rows can be matched to runs with an equi-join on the day.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from dimwright.functions.rows import all_not_null, get_max_per_key
from dimwright.functions.times import SECONDS_PER_DAY, epoch_second
from dimwright.operators.sequences import add_sorted_ids
from dimwright.operators.skew import fits_broadcast, estimate_task_count
from dimwright.operators.slices import time_slice
from dimwright.sources.scratch import materialize_with_metrics
from dimwright.specs import ARRIVED_AT, PARTITION, ROW_ID


@dataclass(frozen=True)
class ArrivalHistogram:
    """Log row counts per arrival second. Its size scales with the log's time span rather than its row count."""

    per_second: DataFrame
    first: int
    last: int

    @classmethod
    def of(cls, log: DataFrame) -> Self:
        """Build the histogram from a log, reading only its arrival time column."""
        seconds = log.where(all_not_null(ARRIVED_AT)).select(
            epoch_second(ARRIVED_AT).alias("second")
        )
        counts = seconds.groupBy("second").agg(count("*").alias("log_rows"))
        counts, metrics = materialize_with_metrics(
            counts, first=F.min("second"), last=F.max("second")
        )
        return cls(counts, metrics["first"] or 0, metrics["last"] or 0)

    def with_runs(self, runs: DataFrame, how: str) -> DataFrame:
        """Join each second's count to the runs whose time range contains that second."""
        return _join_runs(self.per_second, runs, self.first, self.last, how)


def _join_runs(
    df: DataFrame, runs: DataFrame, min_second: int, max_second: int, how: str
) -> DataFrame:
    """Range-join ``df`` to runs on ``second``, exploding only the days from ``min_second`` to ``max_second``."""
    start = greatest("ts_from", lit(min_second))
    end = least("ts_to", lit(max_second))
    days = sequence(floor(start / SECONDS_PER_DAY), floor(end / SECONDS_PER_DAY))
    runs_by_day = runs.where(start <= end).withColumn("run_day", explode(days))
    second = col("second")
    join_condition = (
        floor(second / SECONDS_PER_DAY) == col("run_day")
    ) & second.between(col("ts_from"), col("ts_to"))
    return df.join(
        broadcast(runs_by_day) if fits_broadcast(runs_by_day) else runs_by_day,
        join_condition,
        how,
    ).drop("run_day")


def build_backfill_rows(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the staging rows that would remain after executing all runs in ``run_id`` order.

    A run overwrites its partition unless it selects no rows, so only the last non-empty run of each partition
    matters. Those runs are identified from the arrival histogram and staged together to avoid one scan per run.
    """
    # Narrow each run's bounds to the first and last second it selects, to limit how much of the log is scanned.
    non_empty_runs = (
        ArrivalHistogram.of(log)
        .with_runs(runs, "inner")
        .groupBy(PARTITION, "run_id")
        .agg(
            F.min("second").alias("ts_from"),
            F.max("second").alias("ts_to"),
            F.sum("log_rows").alias("run_rows"),
        )
    )
    latest_runs = get_max_per_key(
        non_empty_runs, [PARTITION], ["run_id", "ts_from", "ts_to", "run_rows"]
    )
    latest_runs, metrics = materialize_with_metrics(
        latest_runs, first=F.min("ts_from"), last=F.max("ts_to"), size=F.sum("run_rows")
    )
    min_second = metrics["first"] or 0
    max_second = metrics["last"] or 0
    in_range_df = time_slice(log, ARRIVED_AT, min_second, max_second).withColumn(
        "second", epoch_second(ARRIVED_AT)
    )
    staged_df = _join_runs(
        in_range_df, latest_runs, min_second, max_second, "inner"
    ).select(*log.columns, PARTITION)
    return add_sorted_ids(
        staged_df,
        [PARTITION, ARRIVED_AT],
        ROW_ID,
        estimate_task_count(staged_df, metrics["size"] or 0),
    )
