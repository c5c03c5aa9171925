"""Storage for an SCD Type 2 dimension and the metadata that tracks its applied changes."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dimwright.functions.casts import get_column_types, cast_columns
from dimwright.functions.rows import rebalance_by_partition
from dimwright.functions.times import format_day_partition
from dimwright.sources.cells import ShardLayout, period_of
from dimwright.sources.stored import (
    CLOSED,
    CURRENT,
    Commit,
    TableMetadata,
    Sections,
    empty_frame,
)
from dimwright.sources.tables import is_path, open_table
from dimwright.sources.versioned import VersionedTable
from dimwright.specs import EXPIRATION, IS_CURRENT, DimensionSpec

_APPLIED_RANGES_KEY = "applied"
_SETTLED_LOADS_KEY = "settled_loads"


@dataclass(frozen=True)
class IndexRange:
    """The changes that one load reads from a partition: first and last index as strings, row count and checksum."""

    partition: str | None
    first: str
    last: str
    rows: int
    checksum: int


@dataclass(frozen=True)
class AppliedRange(IndexRange):
    """An index range that has been applied to the dimension.

    Attributes:
        source: The source table of the changes.
        load_time: The load timestamp.
        mode: The load mode used to apply the changes.
        dated_until: The latest timestamp that the load assigned to any version.
        receipts: The folder with a fingerprint of each change, if the load stored them.
    """

    source: str
    load_time: str
    mode: str
    dated_until: str
    receipts: str | None = None

    @classmethod
    def of(
        cls,
        pending: IndexRange,
        source: str,
        load_time: datetime,
        mode: str = "versions",
    ) -> Self:
        """Create the load record for a pending range."""
        load_time_iso = load_time.isoformat()
        return cls(
            **asdict(pending),
            source=source,
            load_time=load_time_iso,
            mode=mode,
            dated_until=load_time_iso
        )


def applied_ranges_metadata(ranges: Sequence[AppliedRange]) -> TableMetadata:
    """Build table metadata that replaces a dimension's list of applied ranges with ``ranges``."""
    return {_APPLIED_RANGES_KEY: [asdict(applied_range) for applied_range in ranges]}


class DimensionTable:
    """A dimension table that stores current rows separately from closed rows.

    A load reads and rewrites only the current rows and appends newly closed ones, so its cost scales with the number of
    entities and changes rather than the size of the history. With ``closed_by_day``, closed rows are also partitioned
    by expiration day, so late corrections rewrite only the affected days. With ``by_key``, all rows are sharded by key
    as described in :mod:`dimwright.sources.cells`, so a small batch rewrites only the affected shards.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        spec: DimensionSpec,
        *,
        closed_by_day: bool = False,
        by_key: bool = False
    ) -> None:
        closed_period = (
            format_day_partition(EXPIRATION) if closed_by_day else lit(CLOSED)
        )
        period = when(col(IS_CURRENT), CURRENT).otherwise(closed_period)
        self.spec = spec
        self.cells = ShardLayout(period, spec.key)
        self._by_key = by_key and is_path(table)
        self.table = open_table(
            spark, table, self.cells.section if self._by_key else period
        )

    @property
    def applied(self) -> list[AppliedRange]:
        """The index ranges applied so far."""
        return [
            AppliedRange(**fields)
            for fields in self.table.notes.get(_APPLIED_RANGES_KEY, [])
        ]

    @property
    def settled(self) -> list[AppliedRange]:
        """The loads after which some other job has rewritten rows. Replaying them would undo or double its work."""
        return self.applied[: self.table.notes.get(_SETTLED_LOADS_KEY, 0)]

    def read(self, sections: Sections = None) -> DataFrame:
        """Read the given sections (all by default). Return an empty DataFrame if the table does not exist."""
        if not self.table.exists:
            return empty_frame(self.table.spark, self.spec.schema)
        return self.read_existing(sections)

    def read_existing(self, sections: Sections = None) -> DataFrame:
        """Like :meth:`read`, but require the table to exist, for jobs where a missing table means a mistyped name."""
        return cast_columns(
            self.table.read(self._with_parts(sections)),
            get_column_types(self.spec.schema),
        )

    def write(
        self, df: DataFrame, *, replace: Sections, notes: TableMetadata | None = None
    ) -> None:
        """Write ``df``, overwriting the sections in ``replace``, or the whole table if it is ``None``."""
        self.prepare(df, replace=replace, notes=notes)()

    def prepare(
        self, df: DataFrame, *, replace: Sections, notes: TableMetadata | None = None
    ) -> Commit:
        """Like :meth:`write`, but the rows are not visible until the returned commit function is called."""
        notes = dict(notes or {})
        if _APPLIED_RANGES_KEY in notes:
            notes.setdefault(
                _SETTLED_LOADS_KEY,
                min(len(self.settled), len(notes[_APPLIED_RANGES_KEY])),
            )
        elif replace is None or replace:
            notes[_SETTLED_LOADS_KEY] = len(self.applied)
        return self.table.prepare(df, replace=self._with_parts(replace), notes=notes)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by day, unless the table is sharded by key and handles its own clustering."""
        return df if self._by_key else rebalance_by_partition(df, self.cells.day)

    def _with_parts(self, sections: Sections) -> Sections:
        """Expand ``sections`` to include any of their key shards written by a streaming job."""
        if not sections or not isinstance(self.table, VersionedTable):
            return sections
        return [
            *sections,
            *(name for name in self.table.sections() if period_of(name) in sections),
        ]

    def widened(self, df: DataFrame) -> DataFrame:
        """Add any table columns missing from the new versions in ``df``, filled with nulls."""
        return self.read([]).unionByName(df, allowMissingColumns=True)
