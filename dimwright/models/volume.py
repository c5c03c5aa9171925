"""Forecast hourly change volume for load capacity planning."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_diff,
    floor,
    lit,
    pmod,
    timestamp_add,
    to_date,
    try_divide,
    when,
)

from dimwright.functions.times import timestamp_literal
from dimwright.specs import ARRIVED_AT

_HOURS_PER_DAY = 24
_HOURS_PER_WEEK = 168


def forecast_week(
    log: DataFrame, week_start: date, training_weeks: int = 3
) -> DataFrame:
    """Forecast a week's hourly arrival counts from the preceding weeks, alongside the actual counts so far.

    The forecast is the weekday's average volume times the hour's share of daily volume. Shares use a trimmed mean
    over all training days, dropping each hour's highest and lowest count so that an outage and its catch-up spike
    are not forecast to recur. A single scan computes the hourly counts; later steps process only a few hundred rows.
    """
    start = datetime.combine(week_start, time.min)
    arrived_at = col(ARRIVED_AT)
    training_start = timestamp_literal(start - timedelta(weeks=training_weeks))
    forecast_end = timestamp_literal(start + timedelta(weeks=1))
    hour_offset = date_diff(
        to_date(arrived_at), lit(start.date())
    ) * _HOURS_PER_DAY + F.hour(arrived_at)
    in_range_df = log.where(
        (arrived_at >= training_start) & (arrived_at < forecast_end)
    )
    arrivals = in_range_df.select(hour_offset.alias("hour"), lit(1).alias("rows"))
    hour_spine = log.sparkSession.range(
        -training_weeks * _HOURS_PER_WEEK, _HOURS_PER_WEEK, numPartitions=1
    )
    zero_filled_df = arrivals.union(hour_spine.withColumn("rows", lit(0)))
    hourly_counts = zero_filled_df.groupBy("hour").agg(
        F.sum("rows").alias("actual_rows")
    )

    hour = col("hour")
    day = floor(hour / _HOURS_PER_DAY)
    training_count = when(hour < 0, col("actual_rows"))
    hour_window = Window.partitionBy(pmod(hour, _HOURS_PER_DAY))
    trimmed_total = (
        F.sum(training_count).over(hour_window)
        - F.max(training_count).over(hour_window)
        - F.min(training_count).over(hour_window)
    )
    hourly_share = coalesce(
        try_divide("usual", F.sum("usual").over(Window.partitionBy(day))),
        lit(1 / _HOURS_PER_DAY),
    )
    weekday_volume = (
        avg(training_count).over(Window.partitionBy(pmod(day, 7))) * _HOURS_PER_DAY
    )
    return (
        hourly_counts.withColumn("usual", trimmed_total)
        .withColumn("forecast_rows", weekday_volume * hourly_share)
        .where(hour >= 0)
        .select(
            timestamp_add("HOUR", hour, timestamp_literal(start)).alias("hour_start"),
            "actual_rows",
            "forecast_rows",
        )
    )
