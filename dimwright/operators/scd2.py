"""Apply a batch of changes to an SCD Type 2 dimension.

The result is equivalent to applying the changes sequentially:

* an UPDATE closes every current row of its key, including rows added earlier in the batch, and adds a version;
* an INSERT only adds a version, so a key may end up with several current rows;
* a change with a null key closes nothing, and other change kinds are ignored.

In other words, a row is closed by the next UPDATE of its key, which a single window function finds.
Changes are ordered by sequence, with ties broken by change time, kind and then the business columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from dimwright.functions.casts import cast_columns
from dimwright.functions.rows import (
    change_order,
    all_not_null,
    is_true,
    is_change_kind,
    update_where,
)
from dimwright.functions.times import timestamp_literal
from dimwright.operators.sequences import KeyedSequences, next_non_null
from dimwright.operators.skew import fits_broadcast, is_small
from dimwright.sources.scratch import materialize
from dimwright.specs import (
    EFFECTIVE,
    EXPIRATION,
    INSERT,
    IS_CURRENT,
    KIND,
    OPEN_EXPIRATION,
    UPDATE,
    DimensionSpec,
)

SEQUENCE = "_sequence"


def open_versions(
    rows: DataFrame, spec: DimensionSpec, effective: Column, *extra_cols: Column | str
) -> DataFrame:
    """Convert rows to current versions starting at ``effective``, casting business columns to their declared types."""
    return cast_columns(rows, spec.types).select(
        *spec.columns,
        effective.alias(EFFECTIVE),
        timestamp_literal(OPEN_EXPIRATION).alias(EXPIRATION),
        lit(True).alias(IS_CURRENT),
        *extra_cols,
    )


def close_versions(rows: DataFrame, closed_at: Column) -> DataFrame:
    """Close each row at ``closed_at`` unless it is null. A closed row's expiration can only move earlier."""
    should_close = closed_at.isNotNull() & (
        col(IS_CURRENT) | (closed_at < col(EXPIRATION))
    )
    return update_where(
        rows, should_close, {EXPIRATION: closed_at, IS_CURRENT: lit(False)}
    )


def to_change_batch(
    rows: DataFrame,
    spec: DimensionSpec,
    *,
    kind_col: str,
    sequence: Column,
    effective: Column
) -> DataFrame:
    """Convert rows to the change batch schema: the version each would add, its change kind and its sequence."""
    return open_versions(
        rows,
        spec,
        effective,
        col(kind_col).cast("string").alias(KIND),
        sequence.alias(SEQUENCE),
    )


def inserted_versions(changes: DataFrame) -> DataFrame:
    """Return the versions added by the INSERTs in a batch."""
    return changes.where(is_change_kind(INSERT)).drop(KIND, SEQUENCE)


def apply_changes(
    dimension: DataFrame,
    changes: DataFrame,
    spec: DimensionSpec,
    closing: Sequence[str] = (UPDATE,),
) -> DataFrame:
    """Apply each change to the dimension at its own effective time. Only change kinds in ``closing`` close rows."""
    sequences, unaffected = build_key_sequences(
        dimension, changes.where(is_change_kind(INSERT, UPDATE, *closing)), spec
    )
    rows = close_at_next_change(sequences, is_change_kind(*closing))
    return union_with_unaffected(
        unaffected, rows.where(col(KIND).isNull() | is_change_kind(INSERT, UPDATE))
    )


def build_key_sequences(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> tuple[KeyedSequences, DataFrame]:
    """Return per-key sequences of current rows followed by changes and, separately, the unaffected rows.

    Existing rows have a null kind and sequence. If the batch's keys are few enough to broadcast, the current rows of
    all other keys also count as unaffected, which avoids shuffling a large dimension for a few changes.
    """
    existing, is_affected = dimension, is_true(IS_CURRENT) & all_not_null(spec.key)
    if not is_small(dimension):
        batch_keys = materialize(
            changes.select(spec.key, lit(True).alias("_mentioned")).distinct()
        )
        if fits_broadcast(batch_keys):
            existing, is_affected = dimension.join(
                broadcast(batch_keys), spec.key, "left"
            ), is_affected & all_not_null("_mentioned")
    current, unaffected = (
        existing.where(condition).select(*dimension.columns)
        for condition in (is_affected, ~is_affected)
    )
    rows = current.unionByName(changes, allowMissingColumns=True)
    return KeyedSequences.of(rows, [spec.key], change_order(spec, SEQUENCE)), unaffected


def close_at_next_change(sequences: KeyedSequences, is_closing: Column) -> DataFrame:
    """Close each row at the effective time of the next row of its key that satisfies ``is_closing``."""
    closing_time = when(is_closing & all_not_null(*sequences.keys), col(EFFECTIVE))
    rows = sequences.scan(_closed_at=next_non_null(closing_time)).rows()
    return close_versions(rows, col("_closed_at")).drop("_closed_at")


def union_with_unaffected(unaffected: DataFrame, versions: DataFrame) -> DataFrame:
    """Union the unaffected rows with the processed versions, keeping only the dimension's columns."""
    return unaffected.unionByName(versions.select(*unaffected.columns))
