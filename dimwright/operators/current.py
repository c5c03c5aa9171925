"""Build, upsert and diff current-state tables (one row per entity) using change logs and dimensions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from dimwright.functions.rows import (
    all_not_null,
    get_max_per_key,
    is_true,
    is_change_kind,
    source_order,
    deduplicate_names,
)
from dimwright.operators.temporal import valid_at
from dimwright.specs import (
    CHANGED_AT,
    DELETE,
    EFFECTIVE,
    INSERT,
    IS_CURRENT,
    KIND,
    UPDATE,
    DimensionSpec,
)

CURRENT_ROWS = "current_rows"


def _recency_order(spec: DimensionSpec) -> list[str]:
    """Return the sort columns used to select the latest version of a key."""
    return deduplicate_names(
        name
        for name in (EFFECTIVE, CHANGED_AT, *spec.columns)
        if name in spec.schema.names
    )


def get_current_versions(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each key's latest current row and its current row count, which exceeds one after repeated INSERTs."""
    current_df = dimension.where(col(IS_CURRENT) & all_not_null(spec.key))
    latest_df = get_max_per_key(
        current_df, [spec.key], _recency_order(spec), **{CURRENT_ROWS: count("*")}
    )
    return latest_df.select(*spec.columns, EFFECTIVE, CURRENT_ROWS)


def upsert_current(
    existing_df: DataFrame, log: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Merge a change log into a current-state table, applying only changes newer than the existing row.

    Existing rows and changes are deduplicated in a single aggregation. Existing rows win ties on change time.
    """
    changes = log.where(
        is_change_kind(INSERT, UPDATE, DELETE) & all_not_null(spec.key, CHANGED_AT)
    )
    combined_df = existing_df.withColumn("_is_stored", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    latest_df = get_max_per_key(
        combined_df, [spec.key], [CHANGED_AT, "_is_stored", *source_order(spec)]
    )
    return latest_df.where(~is_true(is_change_kind(DELETE))).select(*spec.columns)


def derive_changes_from_snapshot(
    snapshot: DataFrame, dimension: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Return the changes needed to sync a dimension with a full snapshot that has one row per key.

    A key with multiple current rows gets an UPDATE even if they match the snapshot, so that only one stays current.
    """
    row_struct = struct(*spec.columns)
    existing_df = get_current_versions(dimension, spec).select(
        spec.key, row_struct.alias("_stored"), CURRENT_ROWS
    )
    joined_df = snapshot.withColumn("_exported", lit(True)).join(
        existing_df, spec.key, "full"
    )
    change_kind = (
        when(~all_not_null("_exported"), DELETE)
        .when(~all_not_null(CURRENT_ROWS), INSERT)
        .when((col(CURRENT_ROWS) > 1) | (col("_stored") != row_struct), UPDATE)
    )
    return joined_df.select(*spec.columns, change_kind.alias(KIND)).where(
        all_not_null(KIND)
    )


def get_net_changes(
    dimension: DataFrame, spec: DimensionSpec, earlier: datetime, later: datetime
) -> DataFrame:
    """Return the net changes between two timestamps, at most one per key, for syncing a current-state replica.

    A DELETE carries the key's values as of ``earlier``; an INSERT or UPDATE carries its values as of ``later``.
    """

    def get_version_at(as_of: datetime) -> Column:
        return F.max(when(valid_at(as_of), struct(*_recency_order(spec)))).dropFields(
            EFFECTIVE
        )

    version_pairs = (
        dimension.where(all_not_null(spec.key) & (valid_at(earlier) | valid_at(later)))
        .groupBy(spec.key)
        .agg(get_version_at(earlier).alias("_old"), get_version_at(later).alias("_new"))
    )
    old, new = col("_old"), col("_new")
    change_kind = (
        when(new.isNull(), DELETE).when(old.isNull(), INSERT).when(old != new, UPDATE)
    )
    value_cols = [coalesce(new, old)[name].alias(name) for name in spec.columns]
    return version_pairs.select(*value_cols, change_kind.alias(KIND)).where(
        all_not_null(KIND)
    )
