"""Exact column-level data profiling."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, length, lit, when
from pyspark.sql.types import DataType, StringType

from dimwright.functions.rows import is_blank, quote_identifier


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts per column, plus blank count and maximum length for string columns.

    Each column is read once. Counts are partially aggregated by column and value before the shuffle, so
    low-cardinality columns are cheap to profile.
    """
    names_by_type = defaultdict(list)
    for field in table.schema:
        names_by_type[field.dataType].append(field.name)
    profiles = (
        _profile_columns_of_type(table, names, data_type)
        for data_type, names in names_by_type.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_columns_of_type(
    table: DataFrame, names: list[str], data_type: DataType
) -> DataFrame:
    """Profile columns of the same data type, which can be unpivoted without a cast."""
    unpivoted = table.unpivot(
        [], [quote_identifier(name) for name in names], "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Add a zero-count row per column so that every column is reported even when the table is empty.
    placeholder_rows = table.sparkSession.range(1).select(
        explode(lit(names)).alias("column_name"), lit(0).alias("count")
    )

    row_count = col("count")
    blank_count = max_length = lit(None)
    if isinstance(data_type, StringType):
        blank_count = F.sum(when(is_blank("value"), row_count).otherwise(0))
        max_length = F.max(length("value"))
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("value"), row_count)).alias("null_count"),
            count("value").alias("distinct_count"),
            blank_count.cast("long").alias("blank_count"),
            max_length.cast("long").alias("max_length"),
        )
    )
