"""Expressions on whole rows: their kind, their standard orders, and picking the greatest of a group.

Every order is ascending, with nulls first, false before true and text by code point. The standard orders end
in all remaining columns, so only exact copies tie and no result depends on how the input was split.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    expr,
    lit,
    struct,
    trim,
    when,
)

from dimwright.specs import (
    ARRIVED_AT,
    CHANGED_AT,
    EFFECTIVE,
    EXPIRATION,
    INSERT,
    IS_CURRENT,
    KIND,
    UPDATE,
    DimensionSpec,
)


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """The names in their order, each only where it first occurs."""
    return list(dict.fromkeys(names))


def quote_identifier(name: str) -> str:
    """A column name as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def change_order(spec: DimensionSpec, index: str) -> list[str]:
    """The order in which changes are applied, going by an index column in which values may repeat."""
    return deduplicate_names([index, *_change_time_columns(spec), KIND, *spec.columns])


def arrival_order(spec: DimensionSpec) -> list[str]:
    """The order in which logged changes are staged and applied."""
    return change_order(spec, ARRIVED_AT)


def source_order(spec: DimensionSpec) -> list[str]:
    """The order in which the source made the changes, however late they arrived."""
    return deduplicate_names([CHANGED_AT, *arrival_order(spec)])


def version_order(spec: DimensionSpec) -> list[str]:
    """The order of the rows of a dimension."""
    return deduplicate_names(
        [EFFECTIVE, EXPIRATION, *_change_time_columns(spec), *spec.columns, IS_CURRENT]
    )


def _change_time_columns(spec: DimensionSpec) -> list[str]:
    return [CHANGED_AT] if CHANGED_AT in spec.types else []


def all_not_null(*names: str) -> Column:
    """True where none of the columns is null."""
    return expr(" AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in names))


def is_true(condition: Column | str) -> Column:
    """A condition with null read as false, so that it can be negated without losing rows."""
    return equal_null(condition, lit(True))


def any_of(conditions: Sequence[Column]) -> Column:
    """True where any of the conditions is. They form a balanced tree, since a long chain overflows the stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def is_blank(text: Column | str) -> Column:
    """True for text that is empty or only spaces; null for null."""
    return trim(text) == ""


def is_change_kind(*kinds: str) -> Column:
    """True for a change of one of the given kinds; null for a change without a kind."""
    return col(KIND).isin(*kinds)


def change_kind_counts() -> list[Column]:
    """Aggregates that count a group's inserts, its updates and the changes that a load ignores."""
    return [
        count_if(is_change_kind(INSERT)).alias("inserts"),
        count_if(is_change_kind(UPDATE)).alias("updates"),
        count_if(~is_true(is_change_kind(INSERT, UPDATE))).alias("ignored"),
    ]


def update_where(
    rows: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Give columns new values in the rows for which a condition holds, as SQL's UPDATE does."""
    return rows.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def rebalance_by_partition(rows: DataFrame, partition: Column) -> DataFrame:
    """Bring the rows of each partition together, so that a write makes few files. Large ones are still split."""
    return (
        rows.withColumn("_partition", partition)
        .hint("rebalance", "_partition")
        .drop("_partition")
    )


def get_max_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """One row per key: the ``order`` columns of its greatest row, and any further aggregates of the group.

    This is an aggregate rather than a window, so each task sends on one row per key, however hot the key is.
    """
    compared = [name for name in deduplicate_names(order) if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(
            F.max(struct(*compared)).alias("_greatest"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .select(*keys, "_greatest.*", *totals)
    )
