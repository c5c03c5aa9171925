"""Build staging tables and Type 2 slowly changing dimensions (SCD) from change logs on Spark."""

from dimwright.specs import (
    ACCOUNTS,
    STORES,
    DimensionSpec,
    dimension_spec,
    register_dimension,
)

__all__ = [
    "ACCOUNTS",
    "STORES",
    "DimensionSpec",
    "dimension_spec",
    "register_dimension",
]
