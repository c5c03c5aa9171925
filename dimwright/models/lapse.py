"""Predict account lapse (churn) from point-in-time features."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    when,
)

from dimwright.functions.rows import all_not_null, get_max_per_key
from dimwright.functions.times import days_between, timestamp_literal
from dimwright.operators.skew import materialize_if_large
from dimwright.sources.scratch import materialize_with_metrics, scratch_scope
from dimwright.specs import ACCOUNTS, CHANGED_AT, EFFECTIVE

LAPSE_AFTER = timedelta(days=28)

_RECENT_DAYS = (14, 28, 56, 84)


def _build_order_features(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Build order history features and the lapse label for each account with an order before the cutoff."""
    ordered_at = col("ordered_at")
    cutoff_ts = timestamp_literal(cutoff)
    before_cutoff = ordered_at < cutoff_ts
    recent_counts = [
        count_if(
            before_cutoff
            & (ordered_at >= timestamp_literal(cutoff - timedelta(days=days)))
        )
        for days in _RECENT_DAYS
    ]
    recency_days = days_between(F.max(when(before_cutoff, ordered_at)), cutoff_ts)
    # Cap at the longest lookback window so the feature stays comparable at later cutoffs with more history.
    tenure_days = least(
        days_between(F.min(when(before_cutoff, ordered_at)), cutoff_ts),
        lit(max(_RECENT_DAYS)),
    )
    undelivered_rate = avg(
        when(before_cutoff, (~col("status").eqNullSafe("DELIVERED")).cast("double"))
    )
    return (
        orders.groupBy("account_id")
        .agg(
            count_if(before_cutoff).alias("prior_orders"),
            (
                count_if(
                    ~before_cutoff
                    & (ordered_at < timestamp_literal(cutoff + LAPSE_AFTER))
                )
                == 0
            ).alias("lapsed"),
            array(
                *map(_log_scale, [*recent_counts, recency_days, tenure_days]),
                undelivered_rate
            ).alias("order_inputs"),
        )
        .where(col("prior_orders") > 0)
    )


def _log_scale(amount: Column | str) -> Column:
    return log1p(greatest(amount, lit(0)))


def build_lapse_examples(
    orders: DataFrame, accounts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build each account's features and label for a cutoff. Expects deduplicated orders.

    Only dimension versions that took effect before the cutoff are used. Their expiration times and flags are ignored
    because later loads set them, so they would leak future information.
    """
    cutoff_ts = timestamp_literal(cutoff)
    prior_versions = accounts.where(col(EFFECTIVE) < cutoff_ts).withColumnRenamed(
        ACCOUNTS.key, "account_id"
    )
    recent_version_count = count_if(
        col(EFFECTIVE) >= timestamp_literal(cutoff - LAPSE_AFTER)
    )
    history_df = get_max_per_key(
        prior_versions,
        ["account_id"],
        [EFFECTIVE, CHANGED_AT, "points"],
        versions=recent_version_count,
    )
    history_features = array(
        isnull(EFFECTIVE).cast("double"),
        _log_scale("versions"),
        _log_scale(days_between(EFFECTIVE, cutoff_ts)),
        _log_scale("points"),
    )
    features = concat("order_inputs", history_features)
    joined_df = _build_order_features(orders, cutoff).join(
        history_df, "account_id", "left"
    )
    return joined_df.select(
        "account_id", "prior_orders", "lapsed", features.alias("inputs")
    )


@scratch_scope()
def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as a scoring expression over ``inputs``."""
    examples, counts = materialize_with_metrics(
        examples, accounts=count("*"), lapsed=count_if("lapsed")
    )
    if counts["lapsed"] in (0, counts["accounts"]):
        return lit((counts["lapsed"] + 1) / (counts["accounts"] + 2))
    training_df = examples.select(
        array_to_vector(col("inputs")).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_df)
    weighted_sum = sum(
        col("inputs")[i] * float(weight) for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-(weighted_sum + model.intercept)))


def score_lapse_risk(
    orders: DataFrame, accounts: DataFrame, learn_at: datetime, score_at: datetime
) -> DataFrame:
    """Train at the ``learn_at`` cutoff and predict each account's lapse probability at ``score_at``.

    An account has lapsed if it places no order in the 28 days starting at the cutoff. If the training set is empty
    or has only one class, every account gets the same smoothed base rate.
    """
    if learn_at + LAPSE_AFTER > score_at:
        raise ValueError(
            "the outcomes to learn from must be known by the time of scoring"
        )
    valid_orders = orders.where(all_not_null("account_id", "ordered_at")).select(
        "order_id", "account_id", "ordered_at", "status"
    )
    distinct_orders = materialize_if_large(valid_orders.distinct())
    score = _fit_score_expression(
        build_lapse_examples(distinct_orders, accounts, learn_at).select(
            "inputs", "lapsed"
        )
    )
    return (
        build_lapse_examples(distinct_orders, accounts, score_at)
        .withColumn("lapse_score", score)
        .drop("inputs")
    )
