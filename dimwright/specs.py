"""Dimension specifications and the registry that jobs use to look them up by name."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# CDC change types. Matching is exact, so 'insert' and 'UPDATE ' are not recognized.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Change log columns: event time at the source, arrival time in the log, and change type.
CHANGED_AT = "last_updated_on"
ARRIVED_AT = "inserted_at"
KIND = "rowkind"

# Columns added by staging: the partition, and the order of the changes within it.
PARTITION = "ds"
ROW_ID = "row_id"

# Validity columns of a version (the end is exclusive), and the sentinel expiration for open versions.
EFFECTIVE = "row_effective"
EXPIRATION = "row_expiration"
IS_CURRENT = "row_indicator"
OPEN_EXPIRATION = datetime(9999, 12, 31)


@dataclass(frozen=True)
class DimensionSpec:
    """Specification of a slowly changing dimension (SCD).

    Attributes:
        name: The name that jobs use to look up the dimension.
        key: The business key column.
        types: The business columns, in table order, with their types.
        overwritten: SCD Type 1 columns, which mixed-history loads update in place instead of versioning.
        personal: PII columns that are cleared when an entity is erased.
    """

    name: str
    key: str
    types: Mapping[str, DataType]
    overwritten: tuple[str, ...] = ()
    personal: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        unknown_cols = {self.key, *self.overwritten, *self.personal} - set(self.types)
        if unknown_cols:
            raise ValueError(
                f"dimension {self.name!r} has no column {', '.join(sorted(unknown_cols))}"
            )
        reserved_cols = {KIND, EFFECTIVE, EXPIRATION, IS_CURRENT} & set(self.types)
        if reserved_cols:
            raise ValueError(
                f"dimension {self.name!r} uses the reserved name {', '.join(sorted(reserved_cols))}"
            )

    @property
    def columns(self) -> list[str]:
        """Business column names, in table order."""
        return list(self.types)

    @property
    def schema(self) -> StructType:
        """Schema of the dimension table."""
        validity_types = {
            EFFECTIVE: TimestampNTZType(),
            EXPIRATION: TimestampNTZType(),
            IS_CURRENT: BooleanType(),
        }
        return self._extended(validity_types)

    @property
    def log_schema(self) -> StructType:
        """Schema of a change log that uses the standard column names."""
        return self._extended({ARRIVED_AT: TimestampNTZType(), KIND: StringType()})

    def _extended(self, extra: Mapping[str, DataType]) -> StructType:
        return StructType(
            [
                StructField(name, data_type)
                for name, data_type in {**self.types, **extra}.items()
            ]
        )


_REGISTRY: dict[str, DimensionSpec] = {}


def register_dimension(spec: DimensionSpec) -> DimensionSpec:
    """Register a dimension so that jobs can look it up by name."""
    if _REGISTRY.setdefault(spec.name, spec) != spec:
        raise ValueError(
            f"a different dimension is already registered as {spec.name!r}"
        )
    return spec


def dimension_spec(name: str) -> DimensionSpec:
    """Return the dimension spec registered under ``name``."""
    if name not in _REGISTRY:
        raise ValueError(
            f"unknown dimension {name!r}; registered are: {', '.join(sorted(_REGISTRY))}"
        )
    return _REGISTRY[name]


ACCOUNTS = register_dimension(
    DimensionSpec(
        name="accounts",
        key="id",
        types={
            "id": StringType(),
            "email": StringType(),
            "nickname": StringType(),
            "phone_number": StringType(),
            "virtual_number": StringType(),
            "payment": StringType(),
            "family_account_id": StringType(),
            "points": LongType(),
            "rank": StringType(),
            "role": StringType(),
            "created_on": TimestampNTZType(),
            "last_updated_on": TimestampNTZType(),
        },
        overwritten=("points",),
        personal=("email", "nickname", "phone_number", "virtual_number"),
    )
)

STORES = register_dimension(
    DimensionSpec(
        name="stores",
        key="store_id",
        types={
            "store_id": LongType(),
            "store_name": StringType(),
            "category": StringType(),
            "min_order": DecimalType(10, 2),
            "is_open": BooleanType(),
        },
    )
)

ORDERS_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("account_id", StringType()),
        StructField("store_id", LongType()),
        StructField("ordered_at", TimestampNTZType()),
        StructField("amount", LongType()),
        StructField("status", StringType()),
    ]
)
