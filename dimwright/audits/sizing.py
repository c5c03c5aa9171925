"""Estimates for sizing and scheduling loads. Each uses a single scan and shuffles only bounded-size sketches.

Each scan task builds its own sketches. They are merged in a two-stage aggregation, first within a few hundred
salt buckets, so that no single task has to merge the sketches from every other task.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    to_date,
    when,
    xxhash64,
)

from dimwright.audits.loads import LOG_DAY
from dimwright.functions.rows import all_not_null, is_change_kind
from dimwright.functions.times import epoch_second, micros_between
from dimwright.specs import ACCOUNTS, ARRIVED_AT, CHANGED_AT, INSERT, UPDATE

# 2**16 HyperLogLog registers give distinct counts a standard error of 0.4%.
_DISTINCT_SKETCH_BITS = 16
# A KLL quantile sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_LAG_QUANTILES = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
_SALT_BUCKETS = 256
_DAYS_PER_WEEK = 7


def _log_day() -> Column:
    return to_date(ARRIVED_AT).alias(LOG_DAY)


def _group_by_with_salt(df: DataFrame, *keys: Column) -> GroupedData:
    return df.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS).groupBy(
        *keys, "_lane"
    )


def _quantile(sketch: str, share: float) -> Column:
    return kll_sketch_get_quantile_bigint(sketch, lit(share))


def estimate_changed_accounts(log: DataFrame) -> DataFrame:
    """Estimate the number of distinct accounts changed per day and over a trailing seven-day window.

    Weekly counts use the union of the daily sketches. Ids are hashed first because the sketch ignores empty strings.
    """
    changes = log.where(
        is_change_kind(INSERT, UPDATE) & all_not_null(ACCOUNTS.key, ARRIVED_AT)
    )
    id_sketch = hll_sketch_agg(xxhash64(ACCOUNTS.key), _DISTINCT_SKETCH_BITS)
    daily_sketches = (
        _group_by_with_salt(changes, _log_day())
        .agg(count("*").alias("changes"), id_sketch.alias("ids"))
        .groupBy(LOG_DAY)
        .agg(F.sum("changes").alias("changes"), hll_union_agg("ids").alias("ids"))
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy(date_add(LOG_DAY, "days_later").alias(LOG_DAY))
        .agg(
            F.max(when(is_same_day, col("changes"))).alias("change_count"),
            F.max(when(is_same_day, hll_sketch_estimate("ids"))).alias("accounts_day"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("accounts_week"),
        )
        .where(all_not_null("change_count"))
    )


def estimate_arrival_lag(log: DataFrame) -> DataFrame:
    """Estimate daily percentiles of change-to-arrival lag in microseconds, for choosing load cutoffs.

    The sketch stores integers, so every percentile is an observed lag, with no precision loss for large values.
    """
    changes = log.where(all_not_null(ARRIVED_AT, CHANGED_AT)).withColumn(
        "lag", micros_between(CHANGED_AT, ARRIVED_AT)
    )
    partial_sketches = _group_by_with_salt(changes, _log_day()).agg(
        count("*").alias("changes"),
        F.max("lag").alias("max_lag"),
        kll_sketch_agg_bigint("lag", _QUANTILE_SKETCH_SIZE).alias("lags"),
    )
    daily_sketches = partial_sketches.groupBy(LOG_DAY).agg(
        F.sum("changes").alias("change_count"),
        F.max("max_lag").alias("max_lag"),
        kll_merge_agg_bigint("lags", _QUANTILE_SKETCH_SIZE).alias("lags"),
    )
    percentiles = [
        _quantile("lags", quantile).alias(name)
        for name, quantile in _LAG_QUANTILES.items()
    ]
    return daily_sketches.select(LOG_DAY, "change_count", *percentiles, "max_lag")


def find_hot_accounts(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Find accounts with at least ``share`` of a day's changes. Accounts below ``share / 2`` are never returned.

    A frequent-items sketch tracking ``40 / share`` ids has an error below ``share / 10``, so a threshold of
    ``0.75 * share`` satisfies both bounds.
    """
    max_items_tracked = lit(int(40 / share))
    top_k = lit(int(2 / share))
    id_sketch = call_function(
        "approx_top_k_accumulate", col(ACCOUNTS.key), max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", col("ids"), max_items_tracked)
    most_frequent = call_function("approx_top_k_estimate", col("ids"), top_k)
    return (
        _group_by_with_salt(
            log.where(all_not_null(ACCOUNTS.key, ARRIVED_AT)), _log_day()
        )
        .agg(count("*").alias("rows"), id_sketch.alias("ids"))
        .groupBy(LOG_DAY)
        .agg(F.sum("rows").alias("day_rows"), merged_sketch.alias("ids"))
        .select(
            LOG_DAY,
            inline(most_frequent).alias(ACCOUNTS.key, "estimated_rows"),
            "day_rows",
        )
        .where(col("estimated_rows") >= col("day_rows") * share * 0.75)
    )


def plan_balanced_windows(log: DataFrame, windows: int = 16) -> DataFrame:
    """Split the log's time range into contiguous load windows with roughly equal change counts, to plan a backfill."""
    partial_sketches = _group_by_with_salt(
        log.where(all_not_null(ARRIVED_AT)).select(
            epoch_second(ARRIVED_AT).alias("second")
        )
    ).agg(
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        kll_sketch_agg_bigint("second", _QUANTILE_SKETCH_SIZE).alias("seconds"),
    )
    arrival_stats = partial_sketches.agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        kll_merge_agg_bigint("seconds", _QUANTILE_SKETCH_SIZE).alias("seconds"),
    )
    window_ends = array(
        *(_quantile("seconds", window_no / windows) for window_no in range(1, windows)),
        "last"
    )
    window_index = col("place")
    window_start = coalesce(get("ends", window_index - 1) + 1, "first")
    return (
        arrival_stats.where(all_not_null("first"))
        .select("first", window_ends.alias("ends"))
        .select("*", posexplode("ends").alias("place", "ts_to"))
        .select(
            (window_index + 1).alias("window_no"),
            window_start.alias("ts_from"),
            "ts_to",
        )
    )
