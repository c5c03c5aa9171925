"""Data quality checks that keep invalid rows out of the dimension. All are row-level, so none requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when
from pyspark.sql.types import StringType

from dimwright.functions.casts import parse_strictly
from dimwright.functions.rows import all_not_null, is_blank, is_true, is_change_kind
from dimwright.specs import CHANGED_AT, INSERT, UPDATE, DimensionSpec

VERDICT = "verdict"
ACCEPTED = "ok"
BAD_COLUMNS = "bad_columns"


def validate_account_changes(changes: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule that each account change fails, or 'ok'."""
    verdict = (
        when(~all_not_null("id") | is_blank("id"), "missing_id")
        .when(~is_true(is_change_kind(INSERT, UPDATE)), "unhandled_kind")
        .when(~all_not_null("created_on", CHANGED_AT), "missing_time")
        .when(col(CHANGED_AT) < col("created_on"), "time_order")
        .when(col("points") < 0, "negative_points")
        .otherwise(ACCEPTED)
    )
    return changes.withColumn(VERDICT, verdict)


def _parsed_columns(spec: DimensionSpec) -> dict[str, Column]:
    return {
        name: parse_strictly(col(name), data_type)
        for name, data_type in spec.types.items()
        if not isinstance(data_type, StringType)
    }


def cast_text_columns(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Cast string columns to their declared types. Values that fail to cast become null."""
    return df.withColumns(_parsed_columns(spec))


def failed_cast_columns(spec: DimensionSpec) -> Column:
    """Return the comma-separated names of a row's string columns that fail to cast, or null if there are none."""
    failures = [
        when(all_not_null(name) & parsed.isNull(), name)
        for name, parsed in _parsed_columns(spec).items()
    ]
    return nullif(concat_ws(",", *failures), lit(""))
