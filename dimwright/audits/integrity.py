"""Integrity checks for change ordering and version validity intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, struct, when

from dimwright.functions.rows import all_not_null, is_true, is_change_kind
from dimwright.functions.times import timestamp_literal, micros_between
from dimwright.operators.sequences import KeyedSequences, max_before, previous_non_null
from dimwright.specs import (
    ARRIVED_AT,
    CHANGED_AT,
    DELETE,
    EFFECTIVE,
    EXPIRATION,
    INSERT,
    IS_CURRENT,
    KIND,
    OPEN_EXPIRATION,
    UPDATE,
    DimensionSpec,
)


def audit_dimension_integrity(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Count versions, current rows, inconsistent current flags, inverted intervals, overlaps and gaps per key.

    Overlap and gap checks use only positive-duration versions, comparing each with the maximum preceding end time.
    """
    start = col(EFFECTIVE)
    end = col(EXPIRATION)
    previous_max_end = col("_reach")
    has_duration = start < end
    versions = dimension.where(all_not_null(spec.key)).select(
        spec.key, EFFECTIVE, EXPIRATION, IS_CURRENT
    )
    scanned = KeyedSequences.of(versions, [spec.key], [EFFECTIVE, EXPIRATION]).scan(
        _reach=max_before(when(has_duration, end))
    )
    is_after_gap = has_duration & (start > previous_max_end)
    return (
        scanned.rows()
        .groupBy(spec.key)
        .agg(
            count("*").alias("versions"),
            count_if(IS_CURRENT).alias("current_rows"),
            count_if(
                ~col(IS_CURRENT).eqNullSafe(end == timestamp_literal(OPEN_EXPIRATION))
            ).alias("flag_faults"),
            count_if(end < start).alias("inverted_rows"),
            count_if(has_duration & (start < previous_max_end)).alias("overlap_count"),
            count_if(is_after_gap).alias("gap_count"),
            F.sum(
                when(is_after_gap, micros_between(previous_max_end, start)).otherwise(0)
            ).alias("gap_micros"),
        )
    )


def audit_change_sequence(log: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Find keys with out-of-order changes that would produce incorrect current rows.

    Counts changes older than one that arrived earlier, INSERTs that are not a key's first arrival, and UPDATEs
    to a key that is still deleted. Changes with the same arrival timestamp are treated as simultaneous, so all
    are evaluated against the state before that timestamp.
    """
    arrived_at = col(ARRIVED_AT)
    changes = log.where(
        is_change_kind(INSERT, UPDATE, DELETE) & all_not_null(spec.key, ARRIVED_AT)
    )
    prior_state = {
        "arrival": max_before(arrived_at),
        "change": max_before(CHANGED_AT),
        "insertion": max_before(when(is_change_kind(INSERT), arrived_at)),
        "deletion": max_before(when(is_change_kind(DELETE), arrived_at)),
    }
    state_before_arrival = when(
        ~col("arrival").eqNullSafe(arrived_at), struct(*prior_state)
    )
    changes_with_state = (
        KeyedSequences.of(
            changes.select(spec.key, KIND, ARRIVED_AT, CHANGED_AT),
            [spec.key],
            [ARRIVED_AT],
        )
        .scan(**prior_state)
        .scan(_known_to_first=previous_non_null(state_before_arrival))
        .rows()
        .withColumn("latest", coalesce(state_before_arrival, "_known_to_first"))
    )
    last_deleted_at = col("latest.deletion")
    is_deleted = last_deleted_at.isNotNull() & ~is_true(
        col("latest.insertion") >= last_deleted_at
    )
    return (
        changes_with_state.groupBy(spec.key)
        .agg(
            count("*").alias("change_count"),
            count_if(col(CHANGED_AT) < col("latest.change")).alias("stale_changes"),
            count_if(is_change_kind(INSERT) & col("latest.arrival").isNotNull()).alias(
                "late_inserts"
            ),
            count_if(is_change_kind(UPDATE) & is_deleted).alias("updates_after_delete"),
        )
        .where(greatest("stale_changes", "late_inserts", "updates_after_delete") > 0)
    )
