"""SCD Type 2 loads in which the effect of a change depends on the current state of its key.

Although these rules are defined sequentially, each reduces to window functions over neighbouring rows, so they need
the same single shuffle as the standard load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from dimwright.functions.rows import all_not_null, is_true, is_change_kind
from dimwright.operators.scd2 import (
    SEQUENCE,
    close_at_next_change,
    build_key_sequences,
    union_with_unaffected,
)
from dimwright.operators.sequences import (
    next_non_null,
    max_before,
    previous_non_null,
    count_before,
)
from dimwright.sources.scratch import materialize
from dimwright.specs import CHANGED_AT, EFFECTIVE, INSERT, KIND, UPDATE, DimensionSpec

REJECTION_REASON = "refusal"


def _business_struct_except(spec: DimensionSpec, *excluded_cols: str) -> Column:
    """Pack the business columns, except ``excluded_cols``, into a struct for null-safe comparison."""
    return struct(*(name for name in spec.columns if name not in excluded_cols))


def apply_skipping_unchanged(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Apply a batch, skipping no-op UPDATEs that modify nothing but the change time.

    An UPDATE is compared with its key's preceding change in the batch. The first change of a key is compared with
    each of the key's current rows.
    """
    sequences, unaffected = build_key_sequences(
        dimension, changes.where(is_change_kind(INSERT, UPDATE)), spec
    )
    values = _business_struct_except(spec, CHANGED_AT)
    is_existing = col(KIND).isNull()

    # Compare each row with the next change, then propagate the result forward to that change.
    same_as_next = is_true(col("_next_values") == values)
    compared = sequences.scan(
        _next_values=next_non_null(when(~is_existing, values))
    ).scan(
        _repeats_change=previous_non_null(when(~is_existing, same_as_next)),
        _repeats_stored=max_before(when(is_existing, same_as_next)),
    )
    is_noop = is_true(
        is_change_kind(UPDATE)
        & all_not_null(spec.key)
        & coalesce("_repeats_change", "_repeats_stored")
    )
    return union_with_unaffected(
        unaffected,
        close_at_next_change(compared, is_change_kind(UPDATE) & ~is_noop).where(
            ~is_noop
        ),
    )


def apply_with_overwrites(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Apply a batch, treating the spec's ``overwritten`` columns as Type 1 (in place) and the rest as Type 2.

    An UPDATE is applied in place if its key has exactly one current row, and the two differ only in Type 1 columns and
    the change time. A key has exactly one current row immediately after an UPDATE or after its first row.
    """
    sequences, unaffected = build_key_sequences(
        dimension, changes.where(is_change_kind(INSERT, UPDATE)), spec
    )
    type1_cols = [
        name for name in spec.columns if name in (*spec.overwritten, CHANGED_AT)
    ]
    type2_values = _business_struct_except(spec, *type1_cols)

    with_next = sequences.scan(
        _rows_before=count_before(),
        _next=next_non_null(struct(KIND, type2_values.alias("tracked"))),
    )
    is_only_current = (col("_rows_before") == 0) | is_change_kind(UPDATE)
    next_is_in_place = is_true(
        all_not_null(spec.key)
        & is_only_current
        & (col("_next")[KIND] == UPDATE)
        & (col("_next.tracked") == type2_values)
    )
    runs = with_next.scan(
        _in_place=previous_non_null(next_is_in_place),
        _run_end=next_non_null(when(~next_is_in_place, struct(SEQUENCE, *type1_cols))),
    )
    is_in_place = is_true("_in_place")
    versions = close_at_next_change(runs, is_change_kind(UPDATE) & ~is_in_place).where(
        ~is_in_place
    )
    overwrites = {
        name: when(next_is_in_place, col("_run_end")[name]).otherwise(col(name))
        for name in type1_cols
    }
    return union_with_unaffected(unaffected, versions.withColumns(overwrites))


def apply_forward_only(
    dimension: DataFrame, changes: DataFrame, spec: DimensionSpec
) -> tuple[DataFrame, DataFrame]:
    """Apply changes that have their own effective times, and return the dimension and the rejected changes.

    A change is rejected if its key or effective time is null, or if it predates a row that is current at that point,
    since closing that row would invert its interval. A running maximum is enough to check this: the latest current
    row is the latest of all preceding rows, existing or incoming, and rejected changes never raise that maximum.
    """
    sequences, unaffected = build_key_sequences(
        dimension, changes.where(is_change_kind(INSERT, UPDATE)), spec
    )
    rejection_reason = (
        when(col(KIND).isNull(), None)
        .when(~all_not_null(spec.key), "missing_key")
        .when(~all_not_null(EFFECTIVE), "missing_time")
        .when(col(EFFECTIVE) < col("_newest"), "before_current_version")
    )
    versions = close_at_next_change(
        sequences.scan(_newest=max_before(EFFECTIVE)),
        is_change_kind(UPDATE) & rejection_reason.isNull(),
    )
    validated = materialize(
        versions.withColumn(REJECTION_REASON, rejection_reason).drop("_newest")
    )
    rejected = validated.where(all_not_null(REJECTION_REASON)).select(
        *spec.columns, KIND, SEQUENCE, REJECTION_REASON
    )
    return (
        union_with_unaffected(
            unaffected, validated.where(~all_not_null(REJECTION_REASON))
        ),
        rejected,
    )
