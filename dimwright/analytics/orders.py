"""Order analytics against account and store history. Duplicate order records are counted once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    lit,
    to_date,
    trunc,
    when,
)

from dimwright.analytics.ranks import rank_label
from dimwright.functions.rows import all_not_null, get_max_per_key
from dimwright.functions.times import timestamp_literal
from dimwright.operators.sequences import (
    KeyedSequences,
    next_non_null,
    max_before,
    previous_non_null,
)
from dimwright.operators.skew import (
    lookup_join,
    materialize_if_large,
    find_unmatched_rows,
)
from dimwright.operators.timeline import (
    join_valid_version,
    join_valid_version_adaptive,
    build_timeline,
)
from dimwright.specs import (
    ACCOUNTS,
    CHANGED_AT,
    EFFECTIVE,
    EXPIRATION,
    IS_CURRENT,
    OPEN_EXPIRATION,
    STORES,
)


def _join_account_version(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    periods = build_timeline(accounts, ACCOUNTS.key, [CHANGED_AT, "rank"])
    return join_valid_version(
        orders,
        periods,
        key="account_id",
        time="ordered_at",
        name="account",
        once_per="order_id",
    )


def join_orders_to_dimensions(
    orders: DataFrame, accounts: DataFrame, stores: DataFrame
) -> DataFrame:
    """Left join each order to the account and store versions valid at order time (a point-in-time join)."""
    store_periods = build_timeline(stores, STORES.key, ["category"])
    orders_with_store = join_valid_version_adaptive(
        orders, store_periods, key="store_id", time="ordered_at", name="store"
    )
    return _join_account_version(orders_with_store, accounts).select(
        *orders.columns,
        col("account")[EFFECTIVE].alias("account_effective"),
        col("account.rank").alias("account_rank"),
        col("store")[EFFECTIVE].alias("store_effective"),
        col("store.category").alias("store_category"),
    )


def compute_revenue_by_rank(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly revenue from delivered orders by the account's rank at order time and its current rank."""
    delivered_orders = orders.where(
        (col("status") == "DELIVERED") & all_not_null("ordered_at")
    )
    # Pre-aggregate to a few rows per account so that hot keys do not skew the join below.
    account_revenue = (
        _join_account_version(
            delivered_orders.select("order_id", "account_id", "ordered_at", "amount"),
            accounts,
        )
        .groupBy(
            "account_id",
            trunc(to_date("ordered_at"), "month").alias("order_month"),
            rank_label("account.rank").alias("rank_then"),
        )
        .agg(
            count("*").alias("order_count"),
            F.sum(coalesce("amount", lit(0))).alias("revenue"),
        )
    )
    current_accounts = get_max_per_key(
        accounts.where(col(IS_CURRENT)), [ACCOUNTS.key], [EFFECTIVE, CHANGED_AT, "rank"]
    )
    return (
        account_revenue.join(
            current_accounts.select(col(ACCOUNTS.key).alias("account_id"), "rank"),
            "account_id",
            "left",
        )
        .groupBy("order_month", "rank_then", rank_label("rank").alias("rank_now"))
        .agg(
            F.sum("order_count").alias("order_count"), F.sum("revenue").alias("revenue")
        )
    )


def build_inferred_accounts(
    orders: DataFrame, accounts: DataFrame, load_time: datetime
) -> DataFrame:
    """Build an inferred member for each account with orders but no dimension row, effective from its first order."""
    key = ACCOUNTS.key
    keyed_orders = orders.where(all_not_null("account_id")).withColumnRenamed(
        "account_id", key
    )
    missing_keys = materialize_if_large(
        find_unmatched_rows(
            keyed_orders.select(key).distinct(), accounts.select(key).distinct(), key
        )
    )
    unmatched_orders = lookup_join(keyed_orders, missing_keys, key, "left_semi")
    return unmatched_orders.groupBy(key).agg(
        coalesce(F.min("ordered_at"), timestamp_literal(load_time)).alias(EFFECTIVE),
        timestamp_literal(OPEN_EXPIRATION).alias(EXPIRATION),
        lit(True).alias(IS_CURRENT),
        count_distinct("order_id").alias("waiting_orders"),
    )


def summarize_join_outcomes(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize monthly order counts and amounts by outcome: matched to an account version, or the reason for no match.

    Orders and version start times are sorted together per account. An order matches if a version that started
    before it expires after it, so a running maximum of expiration times is sufficient even when versions overlap.
    """
    valid_versions = accounts.where(
        all_not_null(ACCOUNTS.key) & (col(EFFECTIVE) < col(EXPIRATION))
    )
    version_starts = valid_versions.select(
        col(ACCOUNTS.key).alias("account_id"),
        col(EFFECTIVE).alias("ordered_at"),
        EXPIRATION,
    )
    order_events = orders.select("order_id", "account_id", "ordered_at", "amount")
    outcome = (
        when(~all_not_null("account_id"), "no_account")
        .when(~all_not_null("ordered_at"), "no_time")
        .when(col("ordered_at") < col("_reach"), "linked")
        .when(all_not_null("_reach", "_later_version"), "in_gap")
        .when(all_not_null("_reach"), "after_last_version")
        .when(all_not_null("_later_version"), "before_first_version")
        .otherwise("no_version")
    )
    return (
        KeyedSequences.of(
            order_events.unionByName(version_starts, allowMissingColumns=True),
            ["account_id"],
            ["ordered_at", "order_id"],
        )
        .scan(
            _reach=max_before(EXPIRATION),
            _later_version=next_non_null(EXPIRATION),
            _order_before=previous_non_null("order_id"),
        )
        .rows()
        .where(all_not_null("order_id") & ~equal_null("_order_before", "order_id"))
        .groupBy(
            trunc(to_date("ordered_at"), "month").alias("order_month"),
            outcome.alias("outcome"),
        )
        .agg(
            count("*").alias("order_count"),
            F.sum(coalesce("amount", lit(0))).alias("amount"),
        )
    )
