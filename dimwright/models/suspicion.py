"""Compute anomaly scores for account changes so that likely account takeovers can be reviewed before loading.

Scoring is unsupervised, with the log itself as the baseline. Each change is compared with the account's previous
states to detect risk signals. A signal is weighted by its surprisal: -log2 of the fraction of changes that trigger it.
The score is the sum of those weights, so rare signals and combinations of signals score highest.
"""

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    struct,
    upper,
    when,
)

from dimwright.functions.contacts import normalize_email, normalize_phone
from dimwright.functions.rows import all_not_null, is_true, is_change_kind
from dimwright.operators.sequences import KeyedSequences, previous_non_null
from dimwright.operators.skew import materialize_if_large
from dimwright.sources.scratch import materialize_with_metrics
from dimwright.specs import (
    ACCOUNTS,
    ARRIVED_AT,
    CHANGED_AT,
    DELETE,
    INSERT,
    KIND,
    UPDATE,
)

TAKEOVER_WINDOW = timedelta(hours=24)
DRAINED_SHARE = 0.9
DRAINED_POINTS = 1000

_STATE_COLUMNS = ["email", "phone_number", "payment", "role", "points", KIND]


def _value_changed(col_name: str) -> Column:
    """Check whether a column differs from its previous value. False if either value is null."""
    return is_true(col(col_name) != col("_before")[col_name])


def _contact_replaced(col_name: str, normalize: Callable[[Column], Column]) -> Column:
    """Like :func:`_value_changed`, but the values must also differ after normalization."""
    return is_true(
        when(
            _value_changed(col_name),
            normalize(col(col_name)) != normalize(col("_before")[col_name]),
        )
    )


def _risk_signals() -> dict[str, Column]:
    prev_points = col("_before.points").cast("double")
    is_drained = is_true(
        prev_points - col("points")
        >= greatest(prev_points * DRAINED_SHARE, lit(DRAINED_POINTS))
    )
    in_takeover_window = is_true(
        col(CHANGED_AT) <= col("_contact_changed") + TAKEOVER_WINDOW
    )
    has_new_contact = col("new_email") | col("new_phone") | in_takeover_window
    return {
        "new_email": col("new_email"),
        "new_phone": col("new_phone"),
        "new_role": _value_changed("role"),
        "points_drained": is_drained,
        "payment_after_new_contact": _value_changed("payment") & has_new_contact,
        "drained_after_new_contact": is_drained & has_new_contact,
        "update_after_delete": is_true(
            is_change_kind(UPDATE) & (col("_before")[KIND] == DELETE)
        ),
    }


def score_changes(log: DataFrame) -> DataFrame:
    """Score each distinct change and list the signals it triggered. An ordinary change scores 0.

    Redelivered changes are deduplicated, keeping the first arrival. Ties on change time are broken by arrival time.
    A change with a null id, a null change time or an unknown kind cannot be compared and scores 0.
    """
    deduplicated_df = log.groupBy(*ACCOUNTS.columns, KIND).agg(
        F.min(ARRIVED_AT).alias(ARRIVED_AT)
    )
    changes = deduplicated_df.select(
        "id", CHANGED_AT, ARRIVED_AT, *_STATE_COLUMNS
    ).withColumn("payment", upper("payment"))
    is_valid = is_change_kind(INSERT, UPDATE, DELETE) & all_not_null("id", CHANGED_AT)
    contact_flags = {
        "new_email": _contact_replaced("email", normalize_email),
        "new_phone": _contact_replaced("phone_number", normalize_phone),
    }
    signals = _risk_signals()
    signals_df = (
        KeyedSequences.of(
            materialize_if_large(changes),
            ["id"],
            [CHANGED_AT, ARRIVED_AT, *_STATE_COLUMNS],
        )
        .scan(_before=previous_non_null(when(is_valid, struct(*_STATE_COLUMNS))))
        .with_columns({"_before": when(is_valid, col("_before"))})
        .with_columns(contact_flags)
        .scan(
            _contact_changed=previous_non_null(
                when(col("new_email") | col("new_phone"), col(CHANGED_AT))
            )
        )
        .rows()
        .select(
            "id",
            CHANGED_AT,
            ARRIVED_AT,
            KIND,
            *(signal.alias(name) for name, signal in signals.items())
        )
    )
    flagged_df, counts = materialize_with_metrics(
        signals_df, changes=count("*"), **{name: count_if(name) for name in signals}
    )

    weights = {
        name: math.log2((counts["changes"] + 2) / (counts[name] + 1))
        for name in signals
    }
    score = sum(
        when(col(name), weight).otherwise(0.0) for name, weight in weights.items()
    )
    triggered_signals = nullif(
        concat_ws(",", *(when(col(name), name) for name in signals)), lit("")
    )
    return flagged_df.select(
        "id",
        CHANGED_AT,
        ARRIVED_AT,
        KIND,
        score.alias("score"),
        triggered_signals.alias("signals"),
    )
