"""Interface for writable tables, with atomic writes that also record job progress."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from dimwright.functions.times import format_day_partition, format_month_partition
from dimwright.sources.filesystem import Folder

TableMetadata = Mapping[str, Any]
Sections = Collection[str] | None
Commit = Callable[[], None]

# Dimension table sections: rows flagged as current, and all other rows.
CURRENT = "current"
CLOSED = "closed"


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table after this one read it. Nothing was committed, so the job can be rerun."""


def day_section(timestamp_col: str) -> Column:
    """Return the section expression for a table partitioned by the day of a timestamp column."""
    return coalesce(format_day_partition(timestamp_col), lit("undated"))


def month_section(timestamp_col: str) -> Column:
    """Return the section expression for a table partitioned by the month of a timestamp column."""
    return coalesce(format_month_partition(timestamp_col), lit("undated"))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


class StoredTable(ABC):
    """A table split into named logical partitions (sections) that can be read and overwritten independently."""

    spark: SparkSession

    @property
    @abstractmethod
    def exists(self) -> bool:
        """Whether the table has been written, even if it is empty."""

    @property
    @abstractmethod
    def notes(self) -> TableMetadata:
        """Metadata that jobs committed with their writes, holding the latest value for each key."""

    @abstractmethod
    def sections(self) -> list[str]:
        """Return the names of the non-empty sections."""

    @abstractmethod
    def read(self, sections: Sections = None) -> DataFrame:
        """Read the rows that overwriting the given sections would drop, or all rows by default."""

    @abstractmethod
    def prepare(
        self, rows: DataFrame, *, replace: Sections, notes: TableMetadata | None = None
    ) -> Commit:
        """Stage rows without exposing them to readers, and return a function that commits them with ``notes``.

        The commit drops the existing rows of the sections in ``replace``. ``None`` overwrites the whole table, and
        an empty collection appends.
        """

    @abstractmethod
    def note(self, notes: TableMetadata) -> None:
        """Commit metadata without changing any rows."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the sections that frequent appends have fragmented into many small files."""

    @abstractmethod
    def side_folder(self, prefix: str) -> Folder:
        """Return a new folder with the same lifetime as the table, for sidecar files referenced by its metadata."""

    @abstractmethod
    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or aborted writes. They are safe to delete while no job is running."""

    def sections_from(self, start: str | None) -> list[str]:
        """Return the day or month sections from ``start`` onward. Names such as 'undated' sort after all dates."""
        return [name for name in self.sections() if start is not None and name >= start]

    def write(
        self, rows: DataFrame, *, replace: Sections, notes: TableMetadata | None = None
    ) -> None:
        """Write rows and commit them; see :meth:`prepare`."""
        commit = self.prepare(rows, replace=replace, notes=notes)
        commit()
