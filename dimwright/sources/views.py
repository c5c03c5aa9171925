"""Catalog views that expose versioned tables to plain SQL and let jobs resolve a table's path by name."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from dimwright.functions.rows import quote_identifier

_FOLDER_PROPERTY = "dimwright.folder"


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a catalog table or view, or an empty dict if it does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}).collect()
    )


def get_versioned_table_path(spark: SparkSession, name: str) -> str | None:
    """Return the path of the versioned table behind a catalog name, or ``None`` if there is none."""
    return table_properties(spark, name).get(_FOLDER_PROPERTY)


def point_view_at(
    spark: SparkSession,
    name: str,
    table_path: str,
    paths: Sequence[str],
    schema: StructType,
) -> None:
    """Create or atomically update a view over the given Parquet paths."""
    columns = ", ".join(map(quote_identifier, schema.names))
    query = " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{quote_identifier(path)}" for path in paths
    )
    if not paths:
        nulls = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            for field in schema
        )
        query = f"SELECT {', '.join(nulls)} LIMIT 0"
    if spark.catalog.tableExists(name):
        # CREATE OR REPLACE would drop the view first, so a crash at that point would lose the catalog entry.
        spark.sql(f"ALTER VIEW IDENTIFIER(:name) AS {query}", {"name": name})
    else:
        statement = f"CREATE VIEW IDENTIFIER(:name) TBLPROPERTIES ('{_FOLDER_PROPERTY}' = :folder) AS {query}"
        spark.sql(statement, {"name": name, "folder": table_path})
