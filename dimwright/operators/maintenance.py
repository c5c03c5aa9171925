"""Dimension maintenance: rolling back loads, repairing history, numbering versions and erasing personal data."""

from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from dimwright.functions.rows import (
    any_of,
    all_not_null,
    is_true,
    is_change_kind,
    update_where,
    version_order,
)
from dimwright.functions.times import timestamp_literal
from dimwright.operators.sequences import (
    KeyedSequences,
    next_non_null,
    add_row_numbers,
    previous_non_null,
    count_before,
)
from dimwright.operators.skew import lookup_join, materialize_if_large
from dimwright.specs import (
    ARRIVED_AT,
    DELETE,
    EFFECTIVE,
    EXPIRATION,
    INSERT,
    IS_CURRENT,
    OPEN_EXPIRATION,
    UPDATE,
    DimensionSpec,
)

COPIES_ADDED = "copies_added"
ERASED = "erased"
REPLAYS_REMOVED = "replays_removed"
VERSION_KEY = "version_key"
VERSION_NO = "version_no"


def roll_back(dimension: DataFrame, before: datetime) -> DataFrame:
    """Restore the dimension to just before a timestamp: drop versions added since and reopen those closed since."""
    cutoff = timestamp_literal(before)
    open_end = timestamp_literal(OPEN_EXPIRATION)
    closed_since_cutoff = (col(EXPIRATION) >= cutoff) & (col(EXPIRATION) < open_end)
    earlier_versions = dimension.where(col(EFFECTIVE) < cutoff)
    return update_where(
        earlier_versions,
        closed_since_cutoff,
        {EXPIRATION: open_end, IS_CURRENT: lit(True)},
    )


def matches_any_timestamp(column: str, timestamps: Iterable[datetime]) -> Column:
    """Return whether a column exactly equals any of the given timestamps. Never null."""
    return is_true(
        any_of(
            [col(column) == timestamp_literal(timestamp) for timestamp in timestamps]
        )
    )


def rollback_loads(dimension: DataFrame, load_times: Collection[datetime]) -> DataFrame:
    """Remove the versions added by the loads at exactly these times, and reopen the versions they closed."""
    closed_by_loads = matches_any_timestamp(EXPIRATION, load_times) & ~col(IS_CURRENT)
    remaining = dimension.where(~matches_any_timestamp(EFFECTIVE, load_times))
    return update_where(
        remaining,
        closed_by_loads,
        {EXPIRATION: timestamp_literal(OPEN_EXPIRATION), IS_CURRENT: lit(True)},
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with the signed difference in ``copies_added``."""
    signed = after.withColumn("_sign", lit(1)).unionByName(
        before.withColumn("_sign", lit(-1))
    )
    return (
        signed.groupBy(*after.columns)
        .agg(F.sum("_sign").alias(COPIES_ADDED))
        .where(col(COPIES_ADDED) != 0)
    )


def repair_intervals(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Expire each version at the start of its key's next version, and mark the latest one as current."""
    df = (
        KeyedSequences.of(dimension, [spec.key], version_order(spec))
        .scan(_next_start=next_non_null(EFFECTIVE))
        .rows()
    )
    next_start = col("_next_start")
    repairs = {
        EXPIRATION: coalesce(next_start, timestamp_literal(OPEN_EXPIRATION)),
        IS_CURRENT: next_start.isNull(),
    }
    return update_where(df, all_not_null(spec.key), repairs).drop("_next_start")


def remove_replays(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Drop versions that duplicate all business values of an earlier version, as happens when a load runs twice.

    The version preceding a run of replays inherits the run's end and records its length in ``replays_removed``.
    """
    values = struct(*spec.columns)
    is_replay = col("_is_replay")
    in_time_order = (
        KeyedSequences.of(
            dimension, [spec.key], [*spec.columns, EFFECTIVE, EXPIRATION, IS_CURRENT]
        )
        .scan(_values_before=previous_non_null(values))
        .with_columns(
            {
                "_is_replay": all_not_null(spec.key)
                & is_true(col("_values_before") == values)
            }
        )
        .reordered([*version_order(spec), "_is_replay"])
        .scan(_place=count_before(), _next_is_replay=next_non_null(is_replay))
    )
    run_end_marker = when(
        ~is_true("_next_is_replay"), struct("_place", EXPIRATION, IS_CURRENT)
    )
    run_end = coalesce(run_end_marker, "_next_run_end")
    inherited = {
        EXPIRATION: run_end[EXPIRATION],
        IS_CURRENT: run_end[IS_CURRENT],
        REPLAYS_REMOVED: run_end["_place"] - col("_place"),
    }
    deduplicated = (
        in_time_order.scan(_next_run_end=next_non_null(run_end_marker))
        .rows()
        .where(~is_replay)
    )
    return deduplicated.withColumns(inherited).select(
        *dimension.drop(REPLAYS_REMOVED).columns, REPLAYS_REMOVED
    )


def fill_placeholders(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Backfill each placeholder from its key's first real version, and expire it where that version starts.

    A placeholder (inferred member) has a key but only null attributes. Its effective time is preserved because facts
    reference it. Placeholders already closed by a load get the same expiration, to avoid gaps and overlaps.
    """
    key = spec.key
    attributes = [name for name in spec.columns if name != spec.key]
    is_placeholder = all_not_null(key) & ~any_of(
        [all_not_null(name) for name in attributes]
    )
    placeholders = dimension.where(is_placeholder)
    real_versions = dimension.where(~is_placeholder)

    candidates = lookup_join(
        real_versions,
        materialize_if_large(placeholders.select(key).distinct()),
        key,
        "left_semi",
    )
    first_versions = materialize_if_large(
        candidates.groupBy(key).agg(F.min(struct(*version_order(spec))).alias("_first"))
    )
    first = col("_first")
    backfilled = lookup_join(placeholders, first_versions, key).withColumns(
        {name: first[name] for name in attributes}
    )
    closing_values = {
        EXPIRATION: greatest(first[EFFECTIVE], EFFECTIVE),
        IS_CURRENT: lit(False),
    }
    return real_versions.unionByName(
        update_where(backfilled, first.isNotNull(), closing_values).drop("_first")
    )


def with_version_keys(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Number versions in time order, both globally (``version_key``) and within each key (``version_no``)."""
    keyed = add_row_numbers(dimension, [], version_order(spec), VERSION_KEY)
    numbered = add_row_numbers(keyed, [spec.key], [VERSION_KEY], VERSION_NO)
    version_no = when(all_not_null(spec.key), col(VERSION_NO))
    return numbered.select(
        VERSION_KEY, version_no.alias(VERSION_NO), *spec.schema.names
    )


def closed_before(cutoff: datetime) -> Column:
    """Return whether a version was closed before ``cutoff``. Never null."""
    return is_true(~col(IS_CURRENT) & (col(EXPIRATION) < timestamp_literal(cutoff)))


def deleted_keys(change_log: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the keys whose last DELETE was not followed by a strictly later INSERT or UPDATE."""
    last_delete = F.max(when(is_change_kind(DELETE), col(ARRIVED_AT)))
    return (
        change_log.where(
            is_change_kind(INSERT, UPDATE, DELETE) & all_not_null(spec.key, ARRIVED_AT)
        )
        .groupBy(spec.key)
        .agg((last_delete == F.max(ARRIVED_AT)).alias("_ends_deleted"))
        .where("_ends_deleted")
        .select(spec.key)
    )


def erase_personal_data(
    df: DataFrame, keys: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Null out the personal columns in all rows of the given distinct keys, and flag those rows as ``erased``."""
    flagged = lookup_join(df, keys.withColumn("_listed", lit(True)), spec.key)
    should_erase = is_true("_listed")
    is_erased = should_erase | is_true(ERASED) if ERASED in df.columns else should_erase
    redacted = update_where(
        flagged, should_erase, dict.fromkeys(spec.personal, lit(None))
    )
    return redacted.select(*df.drop(ERASED).columns, is_erased.alias(ERASED))
