"""Membership ranks over time."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from dimwright.functions.rows import all_not_null
from dimwright.operators.sequences import KeyedSequences, previous_non_null, sum_before
from dimwright.operators.temporal import valid_at
from dimwright.operators.timeline import VALID_FROM, VALID_TO, VERSION, build_timeline
from dimwright.specs import ACCOUNTS, CHANGED_AT, EFFECTIVE, EXPIRATION

UNKNOWN = "UNKNOWN"
ABSENT = "ABSENT"


def rank_label(rank: Column | str) -> Column:
    """Return the reporting label for a rank, mapping null to 'UNKNOWN'."""
    return coalesce(rank, lit(UNKNOWN))


def build_rank_periods(accounts: DataFrame) -> DataFrame:
    """Merge consecutive account versions with the same rank into periods. Time gaps do not end a period."""
    sort_columns = [EFFECTIVE, EXPIRATION, CHANGED_AT, "rank"]
    valid_versions = accounts.where(
        all_not_null(ACCOUNTS.key) & (col(EFFECTIVE) < col(EXPIRATION))
    )
    is_period_start = (~col("_rank_before").eqNullSafe(struct("rank"))).cast("long")
    return (
        KeyedSequences.of(
            valid_versions.select(ACCOUNTS.key, *sort_columns),
            [ACCOUNTS.key],
            sort_columns,
        )
        .scan(_rank_before=previous_non_null(struct("rank")))
        .scan(_periods_before=sum_before(is_period_start))
        .rows()
        .groupBy(
            ACCOUNTS.key,
            (col("_periods_before") + is_period_start).alias("period_no"),
            "rank",
        )
        .agg(
            F.min(EFFECTIVE).alias(VALID_FROM),
            F.max(EXPIRATION).alias(VALID_TO),
            count("*").alias("versions"),
        )
    )


def count_rank_transitions(
    accounts: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Count accounts by their ranks at two timestamps, using 'ABSENT' where no version was valid."""

    def get_rank_at(as_of: datetime) -> Column:
        version = F.max(when(valid_at(as_of), struct(EFFECTIVE, CHANGED_AT, "rank")))
        return when(version.isNull(), ABSENT).otherwise(rank_label(version["rank"]))

    return (
        accounts.where(
            all_not_null(ACCOUNTS.key) & (valid_at(earlier) | valid_at(later))
        )
        .groupBy(ACCOUNTS.key)
        .agg(
            get_rank_at(earlier).alias("from_rank"), get_rank_at(later).alias("to_rank")
        )
        .groupBy("from_rank", "to_rank")
        .agg(count("*").alias("accounts"))
    )


def compute_daily_rank_totals(
    accounts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute account counts and total points per rank as of the start of each day (midnight).

    To avoid exploding versions into daily rows, each emits a positive delta on its first day and a negative delta
    on the day after its last. Totals are running sums over one row per rank and day.
    """
    day_after_last = date_add(lit(last_day), 1)

    def ceil_to_snapshot_day(time_column: str) -> Column:
        day = date_add(to_date(col(time_column) - expr("INTERVAL 1 MICROSECOND")), 1)
        return least(greatest(day, lit(first_day)), day_after_last)

    def build_delta(time_column: str, sign: int) -> Column:
        return struct(
            ceil_to_snapshot_day(time_column).alias("day"), lit(sign).alias("sign")
        )

    snapshot_versions = accounts.where(
        ceil_to_snapshot_day(EFFECTIVE) < ceil_to_snapshot_day(EXPIRATION)
    )
    points = coalesce(col(VERSION)["points"], lit(0))
    daily_deltas = (
        build_timeline(snapshot_versions, ACCOUNTS.key, [CHANGED_AT, "rank", "points"])
        .select(
            VERSION,
            inline(array(build_delta(VALID_FROM, 1), build_delta(VALID_TO, -1))),
        )
        .groupBy(rank_label(col(VERSION)["rank"]).alias("rank"), "day")
        .agg(
            F.sum("sign").alias("accounts"), F.sum(col("sign") * points).alias("points")
        )
    )
    rank_window = Window.partitionBy("rank").orderBy("day")
    running_totals = daily_deltas.select(
        "rank",
        "day",
        lead("day").over(rank_window).alias("next_step"),
        F.sum("accounts").over(rank_window).alias("accounts"),
        F.sum("points").over(rank_window).alias("points_total"),
    )
    days = explode(sequence("day", date_sub("next_step", 1)))
    return running_totals.where(col("accounts") > 0).select(
        days.alias("snapshot_day"), "rank", "accounts", "points_total"
    )
