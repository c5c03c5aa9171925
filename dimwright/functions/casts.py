"""Type casting, schema alignment and strict string parsing."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dimwright.functions.rows import quote_identifier
from dimwright.functions.times import epoch_micros, from_epoch_micros

# Formats accepted by strict parsing. Spark's own casts also trim, truncate fractions and accept partial dates.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value, preserving nulls. Casts between ``timestamp`` and ``timestamp_ntz`` always use UTC."""
    match source_type, target_type:
        case TimestampType(), TimestampNTZType():
            return from_epoch_micros(unix_micros(value))
        case TimestampNTZType(), TimestampType():
            return timestamp_micros(epoch_micros(value))
        case _:
            return value.cast(target_type)


def cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast the named columns and leave the rest unchanged. Column names are case-insensitive, as in Spark."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    missing_cols = [name for name in target_types if name.lower() not in source_types]
    if missing_cols:
        raise ValueError(f"missing columns: {', '.join(missing_cols)}")
    casts = {
        name: cast_value(
            col(quote_identifier(name)), source_types[name.lower()], target_type
        )
        for name, target_type in target_types.items()
        if source_types[name.lower()].simpleString() != target_type.simpleString()
    }
    return df.withColumns(casts) if casts else df


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and reorder columns to match a schema. Raise ``ValueError`` on missing or extra columns."""
    expected_cols = {name.lower() for name in schema.names}
    extra_cols = [name for name in df.columns if name.lower() not in expected_cols]
    if extra_cols:
        raise ValueError(f"the table has no column {', '.join(extra_cols)}")
    return cast_columns(df, get_column_types(schema)).selectExpr(
        *map(quote_identifier, schema.names)
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping from column name to data type."""
    return {field.name: field.dataType for field in schema}


def parse_strictly(text: Column, target_type: DataType) -> Column:
    """Parse a string as the target type, returning null if that would require trimming, truncating or guessing."""
    match target_type:
        case IntegralType():
            pattern = _INTEGER_PATTERN
        case DecimalType(scale=scale):
            pattern = rf"{_INTEGER_PATTERN}(\.[0-9]{{0,{scale}}})?"
        case BooleanType():
            pattern = "true|false"
        case DateType():
            pattern = _DATE_PATTERN
        case TimestampNTZType():
            pattern = f"{_DATE_PATTERN}({_TIME_OF_DAY_PATTERN})?"
        case _:
            return text.try_cast(target_type)
    return when(text.rlike(rf"^({pattern})\z"), text.try_cast(target_type))
