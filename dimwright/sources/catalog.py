"""Fault-tolerant writes to regular Spark catalog tables, where a failed write leaves the table unchanged.

Overwriting a file-based table in place truncates it first. To avoid that, new rows are written to a sibling folder and
recorded as pending in a table property, then committed with one of these methods:

* ``switch``, for an unpartitioned file-based table: point the table location at the new files.
* ``replace-current``, for a file-based dimension partitioned only by its current-row flag, like those created here:
  append the newly closed rows, then point the current partition at the new files. Existing closed rows are untouched.
* ``overwrite``, for any other table: swap partitions once all tasks have succeeded, or make a single commit if the
  table format is transactional.
* ``append``, if nothing is replaced.

Each method runs at most one Spark job that modifies the table, and no task runs after it. The next job to open the
table completes any pending write. Files orphaned by a location change remain until the table owner deletes them.
"""

import json
import uuid
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dimwright.functions.casts import align_to_schema
from dimwright.functions.rows import is_true, quote_identifier
from dimwright.session import session_setting
from dimwright.sources.filesystem import Folder, UniqueFolder
from dimwright.sources.scratch import materialize, scratch_scope
from dimwright.sources.stored import (
    CURRENT,
    Commit,
    ConcurrentWriteError,
    TableMetadata,
    Sections,
    StoredTable,
    empty_frame,
)
from dimwright.sources.views import table_properties
from dimwright.specs import IS_CURRENT

_WriteMethod = Literal["switch", "replace-current", "overwrite", "append"]

_STATE_PROPERTY = "dimwright.state"

# Providers that store tables as plain folders of files.
_FILE_PROVIDERS = {"parquet", "orc", "avro", "json", "csv", "hive"}


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Return the partition columns of a catalog table."""
    return [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ]


def insert(
    rows: DataFrame, name: str, overwrite: Literal["static", "dynamic"] | None = None
) -> None:
    """Append rows, or overwrite the table (static) or affected partitions (dynamic). Columns resolve by position."""
    with session_setting(
        rows.sparkSession,
        "spark.sql.sources.partitionOverwriteMode",
        overwrite or "static",
    ):
        rows.write.insertInto(name, overwrite=overwrite is not None)


def _sql_literal(value: str | None) -> str:
    """Format a value as an escaped SQL literal, for statements that do not support parameters."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


class CatalogTable(StoredTable):
    """A catalog table. ``section`` is a column expression that gives each row's section name."""

    def __init__(
        self, spark: SparkSession, name: str, section: Column | None = None
    ) -> None:
        self.spark = spark
        self._name = name
        self._section = section
        if self.exists:
            # Avoid stale reads: another session may have changed the table location, and the old files still exist.
            spark.catalog.refreshTable(name)
        self._state = self._stored_state()
        if "pending" in self._state:
            self._finish_pending(**self._state["pending"])

    @property
    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self._name)

    @property
    def notes(self) -> TableMetadata:
        return self._state["notes"]

    def sections(self) -> list[str]:
        if not self.exists:
            return []
        return sorted(
            name for (name,) in self.read().select(self._section).distinct().collect()
        )

    def read(self, sections: Sections = None) -> DataFrame:
        df = self.spark.table(self._name)
        return df if sections is None else df.where(self._section.isin(list(sections)))

    @scratch_scope()
    def prepare(
        self, rows: DataFrame, *, replace: Sections, notes: TableMetadata | None = None
    ) -> Commit:
        method = self._method_for(replace)
        insert_folder = self.side_folder("pending")
        switch_folder = self.side_folder("write")
        if self.exists:
            rows = align_to_schema(rows, self.read().schema)
        if replace and method in ("switch", "overwrite"):
            rows = rows.unionByName(
                self.read().where(~self._section.isin(list(replace)))
            )
        if method == "switch":
            self._write_like_table(rows, switch_folder.uri)
        elif method == "replace-current":
            materialized_df = materialize(rows)
            self._write_like_table(materialized_df.where(IS_CURRENT), switch_folder.uri)
            switch_folder.subfolder(f"{IS_CURRENT}=true").create_file("_SUCCESS", b"")
            materialized_df.where(_retained_rows_condition(method)).write.parquet(
                insert_folder.path
            )
        else:
            rows.write.parquet(insert_folder.path)
        appends_to_existing = self.exists and method in ("append", "replace-current")
        retained_count = (
            self.read().where(_retained_rows_condition(method)).count()
            if appends_to_existing
            else 0
        )
        pending = {
            "method": method,
            "inserted": insert_folder.uri,
            "switched": switch_folder.uri,
            "kept_rows": retained_count,
        }

        def commit() -> None:
            if self._stored_state() != self._state:
                raise ConcurrentWriteError(f"{self._name} was changed by another job")
            if not self.exists:
                partition_cols = [IS_CURRENT] if IS_CURRENT in rows.columns else None
                empty_frame(self.spark, rows.schema).write.saveAsTable(
                    self._name, partitionBy=partition_cols
                )
            location_update = (
                {"moved_to": switch_folder.uri}
                if method in ("switch", "replace-current")
                else {}
            )
            self._store_state(
                {**self._next_state(notes), **location_update, "pending": pending}
            )
            self._finish_pending(**pending)
            insert_folder.discard()

        return commit

    def note(self, notes: TableMetadata) -> None:
        self._store_state(self._next_state(notes))

    def side_folder(self, purpose: str) -> UniqueFolder:
        return UniqueFolder(self.spark, self._side_root(), purpose)

    def compact(self) -> None:
        """Do nothing: compaction of a catalog table is left to its table format's maintenance."""

    def unused_folders(self) -> list[str]:
        root = Folder(self.spark, self._side_root())
        active_location = self._state.get("moved_to", "")
        write_folders = [
            name for name in root.names() if name.startswith(("write-", "pending-"))
        ]
        return [
            f"{root.path}/{name}"
            for name in write_folders
            if not active_location.endswith(name)
        ]

    def _location(self) -> str | None:
        """Return the location of a file-based table, or ``None`` for any other table."""
        if not self.exists:
            return None
        details = {
            row[0]: row[1]
            for row in self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)").collect()
        }
        return (
            details.get("Location")
            if details.get("Provider", "").lower() in _FILE_PROVIDERS
            else None
        )

    def _side_root(self) -> str:
        """Return the root for auxiliary folders: next to the table's original location, or else in the warehouse."""
        warehouse_path = (
            f"{self.spark.conf.get('spark.sql.warehouse.dir')}/{self._name}"
        )
        return (
            self._state.get("side_root")
            or f"{self._location() or warehouse_path}.writes"
        )

    def _method_for(self, replace: Sections) -> _WriteMethod:
        if not self.exists or (replace is not None and not replace):
            return "append"
        if self._location() is None:
            return "overwrite"
        if not (partition_cols := partition_columns(self.spark, self._name)):
            return "switch"
        return (
            "replace-current"
            if (set(replace or ()), partition_cols) == ({CURRENT}, [IS_CURRENT])
            else "overwrite"
        )

    def _write_like_table(self, rows: DataFrame, path: str) -> None:
        """Write files with the table's format, options and bucketing, via a temporary table of the same definition."""
        temp_table = f"{self._name.replace('`', '')}_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {temp_table} LIKE {self._name} LOCATION {_sql_literal(path)}"
        )
        try:
            insert(rows, temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def _finish_pending(
        self, method: _WriteMethod, inserted: str, switched: str, kept_rows: int
    ) -> None:
        reader = self.spark.read.schema(self.read().schema)
        if method == "switch":
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {_sql_literal(switched)}"
            )
        elif method == "overwrite":
            self._overwrite(reader.parquet(inserted))
        else:
            self._append_once(
                reader.parquet(inserted), _retained_rows_condition(method), kept_rows
            )
        if method == "replace-current":
            current_partition = f"PARTITION ({IS_CURRENT} = true)"
            location = _sql_literal(f"{switched}/{IS_CURRENT}=true")
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {current_partition} LOCATION {location}"
            )
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) {current_partition} SET LOCATION {location}"
            )
        self._store_state(
            {key: value for key, value in self._state.items() if key != "pending"}
        )

    def _overwrite(self, rows: DataFrame) -> None:
        if self._location() is None:
            insert(rows, self._name, "static")
            return
        partition_cols = [
            quote_identifier(name) for name in partition_columns(self.spark, self._name)
        ]
        existing_partitions, incoming_partitions = (
            df.select(*(col(name).cast("string") for name in partition_cols))
            for df in (self.read(), rows)
        )
        stale_partitions = existing_partitions.subtract(incoming_partitions).collect()
        insert(rows, self._name, "dynamic")
        for partition in stale_partitions:
            partition_spec = ", ".join(
                f"{name} = {_sql_literal(value)}"
                for name, value in zip(partition_cols, partition, strict=True)
            )
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) PARTITION ({partition_spec}) SET LOCATION {_sql_literal(self._empty_folder())}"
            )

    def _empty_folder(self) -> str:
        folder = self.side_folder("empty")
        folder.create_file("_SUCCESS", b"")
        return folder.uri

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self._name, **params})

    def _append_once(
        self, rows: DataFrame, condition: Column, previous_count: int
    ) -> None:
        """Idempotently append the rows matching ``condition``, using the row count to detect a completed append."""
        appended_count = self.read().where(condition).count() - previous_count
        if appended_count == 0:
            insert(rows.where(condition), self._name)
        elif appended_count != rows.where(condition).count():
            raise RuntimeError(
                f"{self._name} holds part of an interrupted append; take out those {appended_count} rows"
            )

    def _next_state(self, notes: TableMetadata | None) -> dict[str, Any]:
        notes = {**self.notes, **(notes or {})}
        return {
            **self._state,
            "writes": self._state["writes"] + 1,
            "side_root": self._side_root(),
            "notes": notes,
        }

    def _stored_state(self) -> dict[str, Any]:
        state_json = table_properties(self.spark, self._name).get(_STATE_PROPERTY)
        return json.loads(state_json) if state_json else {"writes": 0, "notes": {}}

    def _store_state(self, state: dict[str, Any]) -> None:
        state_json = json.dumps(state)
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_STATE_PROPERTY}' = :state)",
            state=state_json,
        )
        self._state = json.loads(state_json)


def _retained_rows_condition(method: _WriteMethod) -> Column:
    """Return a predicate for the existing rows that an appending write method leaves in place."""
    return ~is_true(IS_CURRENT) if method == "replace-current" else lit(True)
