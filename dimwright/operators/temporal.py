"""Point-in-time queries and as-of joins on a dimension.

A range join on key and validity interval pairs every fact with every version of its key before filtering, which is
quadratic for a hot key. This module instead unions facts and versions into one sorted sequence per key and
forward-fills the latest version onto each fact.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from dimwright.functions.rows import all_not_null, is_true
from dimwright.functions.times import timestamp_literal
from dimwright.operators.sequences import KeyedSequences, previous_non_null
from dimwright.specs import EFFECTIVE, EXPIRATION


def valid_at(moment: datetime) -> Column:
    """Return a predicate matching the versions valid at ``moment``, ignoring the current-row flag."""
    return (col(EFFECTIVE) <= timestamp_literal(moment)) & (
        timestamp_literal(moment) < col(EXPIRATION)
    )


def as_of(dimension: DataFrame, moment: datetime) -> DataFrame:
    """Return a snapshot of the dimension at ``moment``. Overlapping and duplicate versions are kept."""
    return dimension.where(valid_at(moment))


def join_latest_state(
    df: DataFrame,
    states_df: DataFrame,
    *,
    key: str,
    time: str,
    state: str,
    once_per: str | None = None
) -> DataFrame:
    """As-of join each row to the latest ``state`` of its key at or before its time, or null if there is none.

    ``states_df`` has the three columns ``key``, ``time`` and ``state``. Ties on time go to the greatest state.
    If the column ``once_per`` identifies duplicate rows, they are deduplicated as part of the same sort.
    """
    state_events_df = states_df.where(all_not_null(key, time)).select(
        key, time, state, lit(False).alias("_asks")
    )
    events_df = df.withColumn("_asks", lit(True)).unionByName(
        state_events_df, allowMissingColumns=True
    )
    order_by = [time, "_asks", state]
    scans = {"_latest": previous_non_null(state)}
    output_filter = col("_asks")
    if once_per:
        order_by.append(once_per)
        scans["_one_before"] = previous_non_null(once_per)
        output_filter &= ~is_true(col("_one_before") == col(once_per))
    scanned_df = KeyedSequences.of(events_df, [key], order_by).scan(**scans).rows()
    return scanned_df.where(output_filter).select(
        *df.columns, col("_latest").alias(state)
    )
