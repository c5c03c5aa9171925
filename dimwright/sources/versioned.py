"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions: a job that fails during an overwrite leaves a partial table. Each write therefore
goes to a new subfolder, and a numbered commit manifest then lists the subfolders that make up the table::

    <table>/data/write-<random>/table_section=current/*.parquet
    <table>/_commits/0000000007.json

Existing files are never overwritten or deleted.
"""

import dataclasses
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimwright.functions.casts import align_to_schema
from dimwright.sources.filesystem import Folder, UniqueFolder
from dimwright.sources.stored import (
    Commit,
    ConcurrentWriteError,
    TableMetadata,
    Sections,
    StoredTable,
    empty_frame,
)
from dimwright.sources.views import point_view_at

# The section for unpartitioned rows. It is treated as part of every other section.
UNDIVIDED = "undivided"

MAX_WRITES_PER_SECTION = 200

SectionRule = Column | Callable[[DataFrame], Column]

_COMMITS = "_commits"
_DATA_DIR = "data"
_SIDE_DIR = "side"
_SECTION_COL = "table_section"


@dataclass(frozen=True)
class _CommitManifest:
    """The table state recorded in a commit file."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    view: str | None = None


def is_versioned(folder: Folder) -> bool:
    """Return whether a folder contains a versioned table."""
    return folder.holds(_COMMITS)


class VersionedTable(StoredTable):
    """A snapshot of a table as of its latest commit.

    ``section`` is a column expression that assigns each written row to a section. For tables with many sections,
    pass a function that builds the expression from the DataFrame; rows are then rebalanced by section before writing.
    """

    def __init__(
        self, spark: SparkSession, path: str, section: SectionRule | None = None
    ) -> None:
        self.spark = spark
        self._section = section
        self._root = Folder(spark, path)
        self._commits = self._root.subfolder(_COMMITS)
        commits = [name for name in self._commits.names() if name.endswith(".json")]
        if not commits and set(self._root.names()) - {_COMMITS, _DATA_DIR, _SIDE_DIR}:
            raise ValueError(
                f"{path} already holds files that are not a versioned table"
            )
        self._contents = (
            _CommitManifest(**self._commits.read_json(commits[-1]))
            if commits
            else _CommitManifest()
        )

    @property
    def exists(self) -> bool:
        return self._contents.schema is not None

    @property
    def notes(self) -> TableMetadata:
        return self._contents.notes

    def sections(self) -> list[str]:
        return sorted(self._contents.folders)

    def read(self, sections: Sections = None) -> DataFrame:
        schema = self._schema()
        external_paths, managed_paths = self._adopted_and_own(sections)
        path_groups = [
            external_paths,
            [f"{self._root.path}/{folder}" for folder in managed_paths],
        ]
        dfs = [
            self.spark.read.schema(schema).parquet(*paths)
            for paths in path_groups
            if paths
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else empty_frame(self.spark, schema)
        )

    def prepare(
        self, rows: DataFrame, *, replace: Sections, notes: TableMetadata | None = None
    ) -> Commit:
        if replace is not None and self.exists:
            rows = align_to_schema(rows, self._schema())
        replaced = self._stored(replace)
        folders = {
            name: list(paths)
            for name, paths in self._contents.folders.items()
            if name not in replaced
        }
        for section, folder in self._write_files(rows).items():
            folders.setdefault(section, []).append(folder)
        return partial(
            self._commit, notes, schema=rows.schema.jsonValue(), folders=folders
        )

    def note(self, notes: TableMetadata) -> None:
        self._commit(notes)

    def side_folder(self, prefix: str) -> Folder:
        return UniqueFolder(self.spark, f"{self._root.path}/{_SIDE_DIR}", prefix)

    def adopt(self, path: str, schema: StructType) -> None:
        """Initialize the table from external Parquet data, which is never copied or modified."""
        self._commit(
            None,
            schema=schema.jsonValue(),
            folders={UNDIVIDED: [Folder(self.spark, path).uri]},
        )

    def publish_as(self, name: str) -> None:
        """Register the table in the catalog as a view that tracks the latest commit."""
        if name != self._contents.view and self.spark.catalog.tableExists(name):
            raise ValueError(f"the catalog already has a table or view {name}")
        self._point_view(name)
        self._commit(None, view=name)

    def refresh_view(self) -> None:
        """Update the table's view, if any, to the latest commit."""
        if self._contents.view:
            self._point_view(self._contents.view)

    @property
    def is_single_write(self) -> bool:
        """Whether all rows in the table come from a single write."""
        return (
            len(
                {
                    folder.partition(f"/{_SECTION_COL}=")[0]
                    for folder in self._folders(None)
                }
            )
            <= 1
        )

    def crowded_sections(self) -> list[str]:
        """Return the sections that exceed ``MAX_WRITES_PER_SECTION`` and need compaction."""
        return [
            name
            for name, folders in self._contents.folders.items()
            if len(folders) > MAX_WRITES_PER_SECTION
        ]

    def compact(self, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact fragmented sections, optionally applying ``merge`` to their rows."""
        if fragmented_sections := self.crowded_sections():
            df = self.read(fragmented_sections)
            self.write(merge(df) if merge else df, replace=fragmented_sections)

    def unused_folders(self) -> list[str]:
        referenced, orphaned = set(self._folders(None)), []
        for name in self._root.subfolder(_DATA_DIR).names():
            write_dir = f"{_DATA_DIR}/{name}"
            section_dirs = set(self._sections_of(write_dir).values())
            if section_dirs & referenced:
                orphaned += sorted(section_dirs - referenced)
            elif write_dir not in referenced:
                orphaned.append(write_dir)
        return [f"{self._root.path}/{folder}" for folder in orphaned]

    def _schema(self) -> StructType:
        if not self.exists:
            raise ValueError(f"nothing has been committed to {self._root.path}")
        return StructType.fromJson(self._contents.schema)

    def _stored(self, sections: Sections) -> list[str]:
        """Return the stored sections that may contain rows of the requested sections."""
        if sections is None:
            return self.sections()
        requested = {*sections, UNDIVIDED} if sections else set()
        return [name for name in self.sections() if name in requested]

    def _folders(self, sections: Sections) -> list[str]:
        return [
            folder
            for name in self._stored(sections)
            for folder in self._contents.folders[name]
        ]

    def _adopted_and_own(self, sections: Sections) -> tuple[list[str], list[str]]:
        """Return the absolute paths of external data and the relative paths of table-managed folders."""
        folders = self._folders(sections)
        external_paths = [
            folder for folder in folders if not folder.startswith(f"{_DATA_DIR}/")
        ]
        return external_paths, [
            folder for folder in folders if folder not in external_paths
        ]

    def _point_view(self, name: str) -> None:
        paths, managed_paths = self._adopted_and_own(None)
        if managed_paths:
            # Use one glob pattern for all managed folders so the view reads them in a single scan.
            paths.append(self._root.uri + "/{" + ",".join(managed_paths) + "}")
        point_view_at(self.spark, name, self._root.uri, paths, self._schema())

    def _write_files(self, rows: DataFrame) -> dict[str, str]:
        target = UniqueFolder(self.spark, f"{self._root.path}/{_DATA_DIR}", "write")
        write_dir = target.path.removeprefix(f"{self._root.path}/")
        if self._section is None:
            rows.write.parquet(target.path)
            return {UNDIVIDED: write_dir}
        if isinstance(self._section, Column):
            rows = rows.withColumn(_SECTION_COL, self._section)
        else:
            rows = rows.withColumn(_SECTION_COL, self._section(rows)).hint(
                "rebalance", _SECTION_COL
            )
        rows.write.partitionBy(_SECTION_COL).parquet(target.path)
        return self._sections_of(write_dir)

    def _sections_of(self, write_dir: str) -> dict[str, str]:
        names = [
            name
            for name in self._root.subfolder(write_dir).names()
            if name.startswith(_SECTION_COL)
        ]
        return {
            unquote(name.removeprefix(f"{_SECTION_COL}=")): f"{write_dir}/{name}"
            for name in names
        }

    def _commit(self, notes: TableMetadata | None, **changes: Any) -> None:
        version = self._contents.number + 1
        manifest = dataclasses.replace(
            self._contents,
            number=version,
            notes={**self.notes, **(notes or {})},
            **changes,
        )
        if not self._commits.create_json(f"{version:010d}.json", asdict(manifest)):
            raise ConcurrentWriteError(f"{self._root.path} was changed by another job")
        self._contents = manifest
        if "folders" in changes:
            self.refresh_view()
