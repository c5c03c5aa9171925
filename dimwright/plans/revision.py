"""Apply new, possibly backdated versions to a history table partitioned by expiration day."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from dimwright.functions.rows import all_not_null, is_true
from dimwright.functions.times import format_day_partition
from dimwright.operators.skew import fits_broadcast, is_small, lookup_join
from dimwright.sources.dimension import DimensionTable
from dimwright.sources.scratch import materialize
from dimwright.sources.stored import CLOSED, TableMetadata
from dimwright.specs import EFFECTIVE, EXPIRATION, IS_CURRENT


@dataclass(frozen=True)
class HistoryRevision:
    """The subset of a history table that must be rewritten.

    Attributes:
        history: The history table.
        sections: The partitions containing rows that may change.
        affected: The rows in those partitions that must be merged with the new versions.
        unaffected: The remaining rows in those partitions, which are copied without a shuffle.
    """

    history: DimensionTable
    sections: list[str]
    affected: DataFrame
    unaffected: DataFrame

    @classmethod
    def by(cls, new_versions_df: DataFrame, history: DimensionTable) -> Self:
        """Find the rows that new versions can affect: those still valid at their key's earliest new version.

        Using a per-key cutoff prevents a single very late change from forcing a rewrite of every later day partition.
        """
        key, empty_df = history.spec.key, history.read([])
        if not history.table.exists:
            return cls(history, [], empty_df, empty_df)
        earliest_df = materialize(
            new_versions_df.where(all_not_null(key))
            .groupBy(key)
            .agg(F.min(EFFECTIVE).alias("_earliest"))
        )
        is_affected = all_not_null("_earliest") & is_true(
            col(IS_CURRENT) | (col(EXPIRATION) >= col("_earliest"))
        )

        recent_df = history.read(
            history.cells.since(
                history.table, earliest_df, format_day_partition("_earliest")
            )
        )
        # Always include CLOSED, since maintenance jobs write closed rows without partitioning them by day.
        partitions = [
            CLOSED,
            *history.cells.holding(
                history.table,
                lookup_join(recent_df, earliest_df, key).where(is_affected),
            ),
        ]

        existing_df = history.read(partitions)
        if is_small(existing_df) or not fits_broadcast(earliest_df):
            # Isolating the affected rows would require the same shuffle that the split is meant to avoid.
            return cls(history, partitions, existing_df, empty_df)
        joined_df = existing_df.join(broadcast(earliest_df), key, "left")
        affected_df, unaffected_df = (
            joined_df.where(condition).select(*existing_df.columns)
            for condition in (is_affected, ~is_affected)
        )
        return cls(history, partitions, affected_df, unaffected_df)

    def commit(
        self, revised_df: DataFrame, metadata: TableMetadata | None = None
    ) -> None:
        """Replace the affected rows with the revised rows."""
        output_df = self.history.clustered(revised_df).unionByName(
            self.unaffected, allowMissingColumns=True
        )
        self.history.write(output_df, replace=self.sections, notes=metadata)
