"""Index columns that order a change table: sequence numbers, decimal or binary log positions, times or strings."""

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from dimwright.functions.casts import cast_value
from dimwright.functions.times import to_naive_utc, timestamp_literal

# An index value or its string form. Naive datetimes are treated as UTC, and binary values are hex-encoded.
Bound = int | float | Decimal | date | datetime | str

_TIMES = DateType | TimestampNTZType | TimestampType


@dataclass(frozen=True)
class IndexColumn:
    """An index column and its data type. Bounds are compared exactly and never rounded to that type."""

    name: str
    kind: DataType

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Self:
        """Create an index from the named column. Raise ``ValueError`` if its type is unsupported."""
        data_type = df.select(name).schema[0].dataType
        if not isinstance(data_type, NumericType | _TIMES | StringType | BinaryType):
            raise ValueError(
                f"the index column {name} must hold numbers, times, text or bytes"
            )
        return cls(name, data_type)

    def value(self, bound: Bound) -> Decimal | datetime | str:
        """Convert a bound to a Python value that sorts the same way as the Spark column."""
        if isinstance(self.kind, NumericType):
            return Decimal(str(bound))
        if isinstance(self.kind, _TIMES):
            return to_naive_utc(datetime.fromisoformat(str(bound)))
        return str(bound).upper() if isinstance(self.kind, BinaryType) else str(bound)

    def as_text(self, value: Column) -> Column:
        """Format an index value as a string bound, independent of the session time zone."""
        if isinstance(self.kind, TimestampType):
            value = cast_value(value, self.kind, TimestampNTZType())
        return (
            F.hex(value) if isinstance(self.kind, BinaryType) else value.cast("string")
        )

    def from_until(self, start: Bound | None, end: Bound | None) -> Column:
        """Return the predicate ``start <= index < end``. ``None`` means unbounded; a null index never matches."""
        index_col = col(self.name)
        start_condition = (
            index_col.isNotNull()
            if start is None
            else index_col >= self._literal(start)
        )
        return (
            start_condition
            if end is None
            else start_condition & (index_col < self._literal(end))
        )

    def between(self, lower_bound: Bound, upper_bound: Bound) -> Column:
        """Return the predicate ``lower_bound <= index <= upper_bound``."""
        return col(self.name).between(
            self._literal(lower_bound), self._literal(upper_bound)
        )

    def _literal(self, bound: Bound) -> Column:
        value = self.value(bound)
        match self.kind:
            case IntegralType() if value == int(value) and abs(value) < 2**63:
                return lit(int(value))
            case IntegralType() | DecimalType():
                return expr(f"{value:f}BD")
            case TimestampType():
                return cast_value(
                    timestamp_literal(value), TimestampNTZType(), self.kind
                )
            case DateType() | TimestampNTZType():
                return timestamp_literal(value)
            case BinaryType():
                return lit(bytes.fromhex(value))
            case _:
                return lit(str(value)).cast(self.kind)
