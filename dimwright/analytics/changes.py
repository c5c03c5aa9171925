"""Changes between consecutive account versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    equal_null,
    greatest,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from dimwright.functions.rows import all_not_null, is_change_kind, version_order
from dimwright.operators.maintenance import VERSION_NO
from dimwright.operators.sequences import (
    KeyedSequences,
    next_non_null,
    previous_non_null,
    count_before,
)
from dimwright.specs import (
    ACCOUNTS,
    CHANGED_AT,
    EFFECTIVE,
    INSERT,
    UPDATE,
    DimensionSpec,
)


def get_column_changes(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return an audit trail of old and new values for each attribute that changed between consecutive versions."""
    attributes = [
        name
        for name in spec.columns
        if name not in (spec.key, "created_on", CHANGED_AT)
    ]

    def build_diff_struct(name: str) -> Column:
        old = col("_before")[name].cast("string")
        new = col(name).cast("string")
        return struct(
            lit(name).alias("column_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    return (
        KeyedSequences.of(
            dimension.where(all_not_null(spec.key)), [spec.key], version_order(spec)
        )
        .scan(
            _versions_before=count_before(),
            _before=previous_non_null(struct(*attributes)),
        )
        .rows()
        .where(all_not_null("_before"))
        .withColumn(VERSION_NO, col("_versions_before") + 1)
        .select(
            spec.key,
            VERSION_NO,
            EFFECTIVE,
            inline(array(*map(build_diff_struct, attributes))),
        )
        .where(~equal_null("old_value", "new_value"))
        .select(
            spec.key, VERSION_NO, "column_name", EFFECTIVE, "old_value", "new_value"
        )
    )


def with_previous_and_latest_values(
    dimension: DataFrame, spec: DimensionSpec, column: str
) -> DataFrame:
    """Add SCD Type 6 columns to each version: the value of ``column`` before its last change, and its latest value.

    A single fact-to-dimension join can then report on the point-in-time, previous and current values.
    Both added columns are null for rows with a null key.
    """
    value = struct(column)
    has_key = all_not_null(spec.key)
    replaced_value = when(col("_before") != value, col("_before"))
    latest_value = when(~all_not_null("_has_next"), value)
    versions = (
        KeyedSequences.of(dimension, [spec.key], version_order(spec))
        .scan(_before=previous_non_null(value), _has_next=next_non_null(lit(True)))
        .scan(
            _replaced_earlier=previous_non_null(replaced_value),
            _final=next_non_null(latest_value),
        )
        .rows()
    )
    return versions.select(
        *dimension.columns,
        when(has_key, coalesce(replaced_value, "_replaced_earlier")[column]).alias(
            f"previous_{column}"
        ),
        when(has_key, coalesce(latest_value, "_final")[column]).alias(
            f"latest_{column}"
        ),
    )


def compute_daily_points_movement(log: DataFrame) -> DataFrame:
    """Compute daily points earned and spent from each account's consecutive balances, ordered by change time.

    Timestamp ties resolve to the highest balance, so duplicates and arrival order do not affect the result.
    """
    required_columns = [ACCOUNTS.key, CHANGED_AT, "points"]
    balances = log.where(
        is_change_kind(INSERT, UPDATE) & all_not_null(*required_columns)
    ).select(*required_columns)
    points_delta = col("points") - col("_points_before")
    return (
        KeyedSequences.of(balances, [ACCOUNTS.key], [CHANGED_AT, "points"])
        .scan(_next_time=next_non_null(CHANGED_AT))
        .where(~equal_null("_next_time", CHANGED_AT))
        .scan(_points_before=previous_non_null("points"))
        .rows()
        .where(points_delta != 0)
        .groupBy(to_date(CHANGED_AT).alias("change_day"))
        .agg(
            F.sum(greatest(points_delta, lit(0))).alias("points_earned"),
            F.sum(greatest(-points_delta, lit(0))).alias("points_spent"),
            count_distinct(ACCOUNTS.key).alias("accounts"),
        )
    )
