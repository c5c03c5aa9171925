"""Incremental load tracking: find unapplied changes using a dimension's record of applied index ranges.

Indexes alone are unreliable because restaging a partition reassigns them to different changes. Each range is
therefore recorded with a row count and a checksum, and a load validates both before relying on the range.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, when

from dimwright.functions.casts import cast_columns
from dimwright.functions.indexes import Bound, IndexColumn
from dimwright.functions.rows import any_of, quote_identifier
from dimwright.operators.skew import lookup_join
from dimwright.sources.dimension import AppliedRange, IndexRange
from dimwright.sources.scratch import materialize, materialize_with_metrics
from dimwright.specs import DimensionSpec

_FINGERPRINT = "_fingerprint"


class RestagedError(ValueError):
    """Raised when changes already applied to a dimension have since been reindexed, modified or removed."""

    @classmethod
    def about(cls, ranges: Sequence[IndexRange]) -> Self:
        """Build the error for ranges whose rows no longer match what was applied."""
        partition = ranges[0].partition
        row_count = sum(r.rows for r in ranges if r.partition == partition)
        return cls(
            f"{row_count} changes of {f'partition {partition}' if partition else 'the change table'} were applied, but "
            "their index ranges now hold other rows; roll those loads back or reprocess them"
        )


@dataclass(frozen=True)
class LoadProgress:
    """The result of comparing a change table with the applied ranges.

    Attributes:
        changes: The requested changes that no applied range covers.
        pending: The index range of those changes in each partition.
        altered: The applied ranges that were validated together and no longer match what was applied.
        cleared: The applied ranges whose rows have all been deleted.
    """

    changes: DataFrame
    pending: list[IndexRange]
    altered: list[AppliedRange]
    cleared: list[AppliedRange]


@dataclass(frozen=True)
class ChangeTable:
    """The rows of a change table. ``partition`` gives each row's partition as a string, or null if unpartitioned."""

    rows: DataFrame
    spec: DimensionSpec
    index_col: str
    kind_col: str
    partition: Column

    @cached_property
    def index(self) -> IndexColumn:
        """The column that orders the changes."""
        return IndexColumn.of(self.rows, self.index_col)

    def progress(
        self,
        applied: Sequence[AppliedRange],
        start: Bound | None = None,
        end: Bound | None = None,
    ) -> LoadProgress:
        """Compare the changes from ``start`` to ``end`` with the applied ranges in a single pass.

        Each partition is validated as a whole because it is staged as a whole. For an unpartitioned table, only the
        ranges that overlap the request are read. Ranges with no remaining rows are treated as cleared, unless their
        partition now contains other rows.
        """
        checked = [r for r in applied if r.partition is not None] or self._touching(
            applied, start, end
        )
        is_requested = self.index.from_until(start, end)
        is_applied = self._within(checked)
        index = col(self.index_col)
        stats = (
            self._fingerprinted(self.rows.where(is_requested | is_applied))
            .groupBy(self.partition, is_applied)
            .agg(
                self.index.as_text(F.min(index)),
                self.index.as_text(F.max(index)),
                count("*"),
                _checksum(),
            )
            .collect()
        )
        observed = {
            (partition, was_applied): IndexRange(partition, *fields, int(checksum))
            for partition, was_applied, *fields, checksum in stats
        }
        pending, altered = [], []
        for partition in sorted({partition for partition, _ in observed}):
            recorded, actual = [
                r for r in checked if r.partition == partition
            ], observed.get((partition, True))
            expected = (
                sum(r.rows for r in recorded),
                sum(r.checksum for r in recorded),
            )
            is_intact = (
                (actual.rows, actual.checksum) == expected
                if actual
                else partition is None
            )
            if not is_intact:
                altered += recorded
            if new_range := observed.get((partition, False)):
                pending.append(new_range)
        cleared = [r for r in checked if (r.partition, True) not in observed]
        return LoadProgress(
            self.rows.where(self._within(pending) & ~is_applied),
            pending,
            altered,
            cleared,
        )

    def missing_from(
        self,
        applied: Sequence[AppliedRange],
        start: Bound | None = None,
        end: Bound | None = None,
    ) -> tuple[DataFrame, list[IndexRange]]:
        """Return unapplied changes from ``start`` to ``end``, including late ones, and their range per partition."""
        progress = self.progress(applied, start, end)
        if not progress.altered:
            return progress.changes, progress.pending
        late_changes = self._late_changes(progress.altered).where(
            self.index.from_until(start, end)
        )
        changes = materialize(
            cast_columns(progress.changes, self.spec.types).unionByName(late_changes)
        )
        return changes, replace(self, rows=changes).progress([]).pending

    def write_receipts(self, changes: DataFrame, path: str) -> str:
        """Write one fingerprint per change so that later loads can detect late arrivals, and return the path."""
        self._fingerprinted(changes).select(_FINGERPRINT).write.parquet(path)
        return path

    def applied_by(self, loads: Sequence[AppliedRange]) -> DataFrame:
        """Return the rows applied by the given loads, excluding late arrivals."""
        df = self._fingerprinted(self.rows.where(self._within(loads)))
        if all(load.receipts for load in loads):
            df = lookup_join(
                df,
                materialize(self._receipts_of(loads).distinct()),
                _FINGERPRINT,
                "left_semi",
            )
        return df.drop(_FINGERPRINT)

    def load_number(self, loads: Sequence[AppliedRange]) -> Column:
        """Return the zero-based position in ``loads`` of the load that applied each row, or null if none did."""
        numbers = [
            when(self._within([load]), number) for number, load in enumerate(loads)
        ]
        return coalesce(*numbers, lit(None).cast("int"))

    def carried_over(
        self, loads: Sequence[AppliedRange], modified_df: DataFrame
    ) -> list[AppliedRange]:
        """Return this table's load records with their checksums adjusted for a copy with modified values."""
        if not loads:
            return []
        old_checksums, new_checksums = (
            dict(
                self._fingerprinted(df)
                .groupBy(self.load_number(loads))
                .agg(_checksum())
                .collect()
            )
            for df in (self.rows, modified_df)
        )
        return [
            replace(
                load,
                checksum=load.checksum
                + int(new_checksums.get(number, 0))
                - int(old_checksums.get(number, 0)),
                receipts=None,
            )
            for number, load in enumerate(loads)
        ]

    def _late_changes(self, altered: Sequence[AppliedRange]) -> DataFrame:
        """Return late-arriving changes within applied ranges. Raise if any applied change was removed or modified."""
        if not all(r.receipts for r in altered):
            raise RestagedError.about(altered)
        current = self._fingerprinted(self.rows.where(self._within(altered)))
        recorded = self._receipts_of(altered)
        signed = current.selectExpr(_FINGERPRINT, "1 AS sign").unionByName(
            recorded.selectExpr(_FINGERPRINT, "-1 AS sign")
        )
        count_diffs = (
            signed.groupBy(_FINGERPRINT)
            .agg(F.sum("sign").alias("_surplus"))
            .where("_surplus != 0")
        )
        count_diffs, metrics = materialize_with_metrics(
            count_diffs, copies=F.min("_surplus")
        )
        if (metrics["copies"] or 0) <= 0:
            raise RestagedError.about(altered)
        late_changes = lookup_join(
            current, count_diffs, _FINGERPRINT, "inner"
        ).dropDuplicates([_FINGERPRINT])
        exploded = late_changes.withColumn(
            "_copy", explode(expr("sequence(1, _surplus)"))
        )
        return exploded.select(*map(quote_identifier, self.rows.columns))

    def _receipts_of(self, loads: Sequence[AppliedRange]) -> DataFrame:
        return self.rows.sparkSession.read.parquet(*(load.receipts for load in loads))

    def _fingerprinted(self, df: DataFrame) -> DataFrame:
        """Add a row hash. ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well."""
        names = [
            quote_identifier(name)
            for name in (self.index_col, self.kind_col, *self.spec.columns)
        ]
        fingerprint = expr(
            f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in names)})"
        )
        return cast_columns(df, self.spec.types).withColumn(_FINGERPRINT, fingerprint)

    def _within(self, ranges: Sequence[IndexRange]) -> Column:
        return any_of(
            [
                self.partition.eqNullSafe(r.partition)
                & self.index.between(r.first, r.last)
                for r in ranges
            ]
        )

    def _touching(
        self, applied: Sequence[AppliedRange], start: Bound | None, end: Bound | None
    ) -> list[AppliedRange]:
        """Return ranges that overlap the request directly or transitively, as only their totals can be validated."""
        index_value = self.index.value
        groups = []
        group_end = None
        for r in sorted(applied, key=lambda r: index_value(r.first)):
            if group_end is None or index_value(r.first) > group_end:
                groups.append([])
            groups[-1].append(r)
            group_end = max(index_value(member.last) for member in groups[-1])

        def overlaps_request(index_range: IndexRange) -> bool:
            reaches_start = start is None or index_value(start) <= index_value(
                index_range.last
            )
            return reaches_start and (
                end is None or index_value(index_range.first) < index_value(end)
            )

        return [
            r for group in groups if any(map(overlaps_request, group)) for r in group
        ]


def _checksum() -> Column:
    return F.sum(col(_FINGERPRINT).cast("decimal(28, 0)"))
