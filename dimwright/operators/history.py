"""Event-time SCD2 history: versions are ordered by source change time, however late they arrive in the log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from dimwright.functions.rows import all_not_null, is_change_kind
from dimwright.operators.scd2 import close_versions, open_versions
from dimwright.operators.sequences import (
    KeyedSequences,
    next_non_null,
    previous_non_null,
)
from dimwright.specs import (
    ARRIVED_AT,
    CHANGED_AT,
    EFFECTIVE,
    EXPIRATION,
    INSERT,
    UPDATE,
    DimensionSpec,
)

OLD_EXPIRATION = "old_expiration"
BACKDATED = "backdated"


def build_candidate_versions(log: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Convert a log's inserts and updates to versions effective from their change time, keeping the arrival time."""
    valid_changes = log.where(
        is_change_kind(INSERT, UPDATE) & all_not_null(spec.key, CHANGED_AT)
    )
    return open_versions(valid_changes, spec, col(CHANGED_AT), ARRIVED_AT)


def build_history(log: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build one version per key and change time, without gaps or overlaps. The latest arrival wins ties."""
    sequences = KeyedSequences.of(
        build_candidate_versions(log, spec),
        [spec.key],
        [EFFECTIVE, ARRIVED_AT, *spec.columns],
    )
    return _deduplicate_by_effective_time(
        sequences.scan(_next_start=next_non_null(EFFECTIVE))
    ).select(*spec.schema.names)


def merge_history(
    existing_df: DataFrame, candidates: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Merge new versions into existing history. A new version replaces an existing one with the same effective time.

    ``existing_df`` may omit rows that expired before their key's earliest new version. The result has two additional
    columns: ``old_expiration``, which is null for a newly added version, and ``backdated``, which is true for a newly
    added version that starts before an existing one.
    """
    combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
        candidates.withColumn("_is_new", lit(True)), allowMissingColumns=True
    )
    existing_interval = when(~col("_is_new"), struct(EFFECTIVE, EXPIRATION))
    sequences = KeyedSequences.of(
        combined_df, [spec.key], [EFFECTIVE, "_is_new", ARRIVED_AT, *spec.columns]
    ).scan(
        _next_start=next_non_null(EFFECTIVE),
        _stored_before=previous_non_null(existing_interval),
        _stored_after=next_non_null(existing_interval),
    )
    latest_existing = coalesce(existing_interval, "_stored_before")
    old_expiration = when(
        latest_existing[EFFECTIVE] == col(EFFECTIVE), latest_existing[EXPIRATION]
    )
    return _deduplicate_by_effective_time(
        sequences.with_columns({OLD_EXPIRATION: old_expiration})
    ).select(
        *existing_df.columns,
        OLD_EXPIRATION,
        (~all_not_null(OLD_EXPIRATION) & all_not_null("_stored_after")).alias(BACKDATED)
    )


def get_changed_versions(merged_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the versions that :func:`merge_history` added or shortened."""
    changed_df = merged_df.where(~col(OLD_EXPIRATION).eqNullSafe(col(EXPIRATION)))
    return changed_df.select(spec.key, EFFECTIVE, EXPIRATION, OLD_EXPIRATION, BACKDATED)


def _deduplicate_by_effective_time(sequences: KeyedSequences) -> DataFrame:
    """Keep the last row per key and effective time, and expire it at the key's next effective time."""
    next_start = col("_next_start")
    return close_versions(
        sequences.rows().where(~next_start.eqNullSafe(col(EFFECTIVE))), next_start
    )
