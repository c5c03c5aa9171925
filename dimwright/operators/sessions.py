"""Sessionization: group each key's changes into sessions, splitting on inactivity longer than the session gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from dimwright.functions.rows import is_true
from dimwright.operators.sequences import KeyedSequences, max_before, sum_before
from dimwright.operators.skew import materialize_if_large
from dimwright.specs import CHANGED_AT

SESSION_GAP = timedelta(minutes=30)


def sessionize_updates(updates: DataFrame, key: str) -> DataFrame:
    """Return one row per key and session, with its ``first_change``, ``last_change`` and number of ``updates``.

    Changes in one gap-sized tumbling window always share a session, so they are pre-aggregated to shrink the shuffle.
    """
    partial_sessions = updates.groupBy(
        key, window(CHANGED_AT, f"{SESSION_GAP.seconds} seconds")
    ).agg(
        F.min(CHANGED_AT).alias("first_change"),
        F.max(CHANGED_AT).alias("last_change"),
        count("*").alias("updates"),
    )
    return merge_sessions(materialize_if_large(partial_sessions.drop("window")), key)


def merge_sessions(sessions: DataFrame, key: str) -> DataFrame:
    """Merge sessions of the same key that overlap or are at most the session gap apart."""
    starts_session = (
        ~is_true(col("first_change") <= col("_reach") + SESSION_GAP)
    ).cast("long")
    return (
        KeyedSequences.of(sessions, [key], ["first_change"])
        .scan(_reach=max_before("last_change"))
        .scan(_sessions_before=sum_before(starts_session))
        .rows()
        .groupBy(key, (col("_sessions_before") + starts_session).alias("_session"))
        .agg(
            F.min("first_change").alias("first_change"),
            F.max("last_change").alias("last_change"),
            F.sum("updates").alias("updates"),
        )
        .drop("_session")
    )
