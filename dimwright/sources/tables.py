"""Table reads and writes. An identifier with a slash is a Parquet path; any other is a catalog table or view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimwright.functions.casts import align_to_schema
from dimwright.functions.rows import quote_identifier
from dimwright.session import session_setting
from dimwright.sources.catalog import CatalogTable, insert, partition_columns
from dimwright.sources.filesystem import Folder
from dimwright.sources.stored import StoredTable
from dimwright.sources.upserts import read_upserted
from dimwright.sources.versioned import SectionRule, VersionedTable, is_versioned
from dimwright.sources.views import get_versioned_table_path

_LAYOUT_FILE = "_layout.json"
_INFER_PARTITION_TYPES_SETTING = (
    "spark.sql.sources.partitionColumnTypeInference.enabled"
)


def is_path(table: str) -> bool:
    """Return whether a table identifier is a path rather than a catalog name."""
    return "/" in table


def is_plain_parquet(spark: SparkSession, table: str) -> bool:
    """Return whether a table is unversioned Parquet data that any tool can read by path."""
    return is_path(table) and not is_versioned(Folder(spark, table))


def table_identity(spark: SparkSession, table: str) -> str:
    """Return a table's canonical identifier: its full URI or its lowercase, fully qualified name."""
    if is_path(table):
        return Folder(spark, table).uri
    entry = spark.catalog.getTable(table)
    return ".".join(
        filter(None, [entry.catalog, *(entry.namespace or ()), entry.name])
    ).lower()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table by path or name. Partition types are not inferred, so '20240620' stays a string."""
    if not is_path(table):
        return spark.table(table)
    folder = Folder(spark, table)
    if is_versioned(folder):
        return read_upserted(VersionedTable(spark, table))
    if folder.holds(_LAYOUT_FILE):
        schema = StructType.fromJson(folder.read_json(_LAYOUT_FILE)["schema"])
        return (
            spark.read.schema(schema)
            .parquet(table)
            .selectExpr(*map(quote_identifier, schema.names))
        )
    with session_setting(spark, _INFER_PARTITION_TYPES_SETTING, "false"):
        return spark.read.parquet(table)


def open_table(
    spark: SparkSession, table: str, section: SectionRule | None = None
) -> StoredTable:
    """Open a table for restartable writes, first completing any work left by an interrupted job."""
    path = table if is_path(table) else get_versioned_table_path(spark, table)
    if path is None:
        return CatalogTable(spark, table, section)
    versioned_table = VersionedTable(spark, path, section)
    versioned_table.refresh_view()
    return versioned_table


def replace_table(df: DataFrame, table: str) -> None:
    """Overwrite the whole table with ``df``, which may be derived from that same table."""
    open_table(df.sparkSession, table).write(df, replace=None)


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether a table exists in the catalog or as a non-empty path."""
    return (
        bool(Folder(spark, table).names())
        if is_path(table)
        else spark.catalog.tableExists(table)
    )


def overwrite_partitions(df: DataFrame, table: str, *partition_cols: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, creating the table if needed.

    Columns are matched by name. An empty DataFrame overwrites nothing. If the table has additional partition
    columns, only the value combinations present in ``df`` are overwritten. A table that is not partitioned by all
    of ``partition_cols`` is rejected, because overwriting it would drop rows of other partitions.
    """
    _write_partitions(df, table, list(partition_cols), "overwrite")


def append_to_partitions(df: DataFrame, table: str, *partition_cols: str) -> None:
    """Append rows to a partitioned table, using the same layout as :func:`overwrite_partitions`."""
    _write_partitions(df, table, list(partition_cols), "append")


def _write_partitions(
    df: DataFrame, table: str, partition_cols: list[str], mode: str
) -> None:
    spark = df.sparkSession
    if is_path(table):
        schema, actual_cols = _folder_layout(Folder(spark, table), df, partition_cols)
        writer = (
            align_to_schema(df, schema)
            .write.partitionBy(actual_cols)
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.mode(mode).parquet(table)
    elif not spark.catalog.tableExists(table):
        df.write.partitionBy(*partition_cols).saveAsTable(table)
    else:
        _require_partitioning(table, partition_columns(spark, table), partition_cols)
        insert(
            align_to_schema(df, spark.table(table).schema),
            table,
            "dynamic" if mode == "overwrite" else None,
        )


def _folder_layout(
    folder: Folder, df: DataFrame, partition_cols: list[str]
) -> tuple[StructType, list[str]]:
    """Return a folder's schema and partition columns, persisting them on the first write."""
    if not folder.holds(_LAYOUT_FILE):
        schema = df.schema
        actual_cols = _partition_cols_on_disk(folder)
        if actual_cols is not None:
            _require_partitioning(folder.path, actual_cols, partition_cols)
            schema = read_table(df.sparkSession, folder.path).schema
        folder.create_json(
            _LAYOUT_FILE,
            {
                "schema": schema.jsonValue(),
                "partitioned_by": actual_cols or partition_cols,
            },
        )
    layout = folder.read_json(_LAYOUT_FILE)
    _require_partitioning(folder.path, layout["partitioned_by"], partition_cols)
    return StructType.fromJson(layout["schema"]), layout["partitioned_by"]


def _partition_cols_on_disk(folder: Folder) -> list[str] | None:
    """Discover the partition columns of a folder written by another tool, or return ``None`` if it has no data."""
    entries = [name for name in folder.names() if not name.startswith(("_", "."))]
    if not entries:
        return None
    if not all("=" in name for name in entries):
        return []
    subpartition_cols = _partition_cols_on_disk(folder.subfolder(entries[0]))
    return [entries[0].partition("=")[0], *(subpartition_cols or [])]


def _require_partitioning(table: str, actual: list[str], required: list[str]) -> None:
    if not {name.lower() for name in actual} >= {name.lower() for name in required}:
        raise ValueError(
            f"{table} is partitioned by {', '.join(actual) or 'nothing'}, not by {', '.join(required)}"
        )
