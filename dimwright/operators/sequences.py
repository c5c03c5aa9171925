"""Per-key window functions that scale under data skew.

A standard window sends all rows of a key to a single task. Here, only non-skewed keys are processed that way. Hot keys
are range-partitioned into sorted segments and the window runs within each segment. Cross-segment state (a count,
a maximum, the nearest value) comes from a summary with one row per key and segment.

    KeyedSequences.of(log, ["id"], ["inserted_at"]).scan(points_before=previous_non_null("points")).rows()
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from dimwright.functions.rows import quote_identifier
from dimwright.operators.skew import hot_key_condition, is_small, shuffle_partitions
from dimwright.sources.scratch import materialize, release

_SEGMENT = "_segment"
_POSITION = "_position"
_WHOLE_TABLE = "_whole_table"


def add_sorted_ids(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sort rows globally and add unique, non-negative IDs that increase in sort order but may have gaps.

    A sort sends all tied rows to one partition, so ties are broken by input partition ID. This preserves their
    distribution and, unlike a random salt, is deterministic across task retries.
    Unless ``num_partitions`` is set, Spark sizes the partitions by bytes.
    """
    df = df.withColumn("_tie_breaker", spark_partition_id())
    sort_cols = [*map(quote_identifier, order), "_tie_breaker"]
    sorted_df = (
        df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )
        if num_partitions
        else df.orderBy(*sort_cols)
    )
    return sorted_df.drop("_tie_breaker").withColumn(
        output_col, monotonically_increasing_id()
    )


@dataclass(frozen=True)
class WindowScan:
    """A window computation over the rows of a key, always excluding the current row.

    Attributes:
        value: The input column or expression.
        over: Builds the window expression from the input column name and a window spec.
        summary: Aggregates the input over a whole segment.
        combine: Merges the result within a segment with the result over the other segments.
    """

    value: Column | str
    over: Callable[[str, WindowSpec], Column]
    summary: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _position_if_not_null(name: str) -> Column:
    return when(col(name).isNotNull(), col(_POSITION))


def previous_non_null(value: Column | str) -> WindowScan:
    """Build a scan for the previous non-null value. Wrap the value in a struct to include nulls."""
    return WindowScan(
        value,
        lambda name, window: expr(f"lag({name}) IGNORE NULLS").over(window),
        lambda name: max_by(name, _position_if_not_null(name)),
        coalesce,
    )


def next_non_null(value: Column | str) -> WindowScan:
    """Build a scan for the next non-null value. Runs in linear time, unlike an UNBOUNDED FOLLOWING frame."""
    return WindowScan(
        value,
        lambda name, window: expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda name: min_by(name, _position_if_not_null(name)),
        coalesce,
    )


def max_before(value: Column | str) -> WindowScan:
    """Build a scan for the running maximum over the preceding rows."""
    return WindowScan(
        value,
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        F.max,
        greatest,
    )


def sum_before(value: Column | str) -> WindowScan:
    """Build a scan for the running sum over the preceding rows, which is 0 if there are none."""
    return WindowScan(
        value,
        lambda name, window: coalesce(
            F.sum(name).over(_preceding_frame(window)), lit(0)
        ),
        F.sum,
        operator.add,
    )


def count_before() -> WindowScan:
    """Build a scan that counts the preceding rows."""
    return sum_before(lit(1))


@dataclass(frozen=True)
class KeyedSequences:
    """Rows grouped by key and ordered within each key, ascending with nulls first.

    Null is treated as a regular key. Tied rows keep the same arbitrary order across successive scans, and successive
    scans share one shuffle and one sort.

    Attributes:
        keys: The columns to group by.
        order: The columns to sort by within each key.
        ordinary: The rows of the non-skewed keys, if any.
        segmented: The rows of the hot keys, if any, with segment and position columns.
        scanned: Whether an earlier scan has already placed each segment in its own partition.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame | None
    segmented: DataFrame | None
    scanned: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Group and order ``df``, which should be cheap to recompute. Without keys, all rows form one sequence."""
        order = [name for name in order if name not in keys]
        if not keys:
            return cls(
                [_WHOLE_TABLE],
                order,
                None,
                _split_into_segments(df.withColumn(_WHOLE_TABLE, lit(True)), order),
            )
        is_hot_key = None if is_small(df) else hot_key_condition(df, keys)
        if is_hot_key is None:
            return cls(keys, order, df, None)
        # Range partitioning reads its input twice, so filter and materialize the hot-key rows first.
        hot_rows = materialize(df.where(is_hot_key))
        segmented = _split_into_segments(hot_rows, [*keys, *order])
        release(hot_rows)
        return cls(keys, order, df.where(~is_hot_key), segmented)

    def scan(self, **scans: WindowScan) -> Self:
        """Add one column per scan."""
        inputs = {
            f"_input_{name}": (
                col(scan.value) if isinstance(scan.value, str) else scan.value
            )
            for name, scan in scans.items()
        }

        def apply_scans(df: DataFrame, window: WindowSpec) -> DataFrame:
            results = {
                name: scan.over(f"_input_{name}", window)
                for name, scan in scans.items()
            }
            return df.withColumns(results).drop(*inputs)

        def scan_segments(df: DataFrame) -> DataFrame:
            df = df.withColumns(inputs)
            summaries = df.groupBy(*self.keys, _SEGMENT).agg(
                *(
                    scan.summary(f"_input_{name}").alias(f"_input_{name}")
                    for name, scan in scans.items()
                )
            )
            if not self.scanned:
                # With hash partitioning, segments could collide and adaptive query execution would coalesce them.
                df = df.repartitionById(shuffle_partitions(df), col(_SEGMENT))
            partial_results = apply_scans(
                df, Window.partitionBy(*self.keys, _SEGMENT).orderBy(_POSITION)
            )
            return self._carry(
                partial_results,
                apply_scans(summaries, self._segment_window()),
                {
                    name: scan.combine(col(name), col(f"_carried.{name}"))
                    for name, scan in scans.items()
                },
            )

        result = self._each(
            lambda df: apply_scans(df.withColumns(inputs), self._key_window()),
            scan_segments,
        )
        return replace(result, scanned=True)

    def with_columns(self, columns: dict[str, Column]) -> Self:
        """Add or replace columns between scans."""
        return self._each(
            lambda df: df.withColumns(columns), lambda df: df.withColumns(columns)
        )

    def where(self, condition: Column) -> Self:
        """Filter rows between scans."""
        return self._each(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def reordered(self, order: Sequence[str]) -> Self:
        """Change the sort order within each key. Non-skewed keys are re-sorted without another shuffle."""
        order = [name for name in order if name not in self.keys]
        return replace(self, order=order, scanned=False)._each(
            lambda df: df,
            lambda df: _split_into_segments(
                df.drop(_SEGMENT, _POSITION), [*self.keys, *order]
            ),
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by scans."""
        parts = [part for part in (self.ordinary, self.segmented) if part is not None]
        return reduce(
            DataFrame.unionByName,
            (part.drop(_SEGMENT, _POSITION, _WHOLE_TABLE) for part in parts),
        )

    def _numbered(self, output_col: str, first: int) -> DataFrame:
        """Add row numbers. Positions in a new segment are consecutive, so hot keys need an offset but no window."""

        def number_by_offset(df: DataFrame) -> DataFrame:
            segments = df.groupBy(*self.keys, _SEGMENT).agg(
                count("*").alias("_rows"), F.min(_POSITION).alias("_base")
            )
            offset = (
                sum_before("_rows").over("_rows", self._segment_window())
                - col("_base")
                + first
            )
            row_numbers = {output_col: col(_POSITION) + col("_carried._offset")}
            return self._carry(df, segments.withColumn("_offset", offset), row_numbers)

        def number_by_window(df: DataFrame) -> DataFrame:
            return df.withColumn(
                output_col,
                row_number().over(self._key_window()).cast("long") + (first - 1),
            )

        return self._each(number_by_window, number_by_offset).rows()

    def _key_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _segment_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SEGMENT)

    def _each(
        self,
        ordinary_fn: Callable[[DataFrame], DataFrame],
        segmented_fn: Callable[[DataFrame], DataFrame],
    ) -> Self:
        return replace(
            self,
            ordinary=None if self.ordinary is None else ordinary_fn(self.ordinary),
            segmented=None if self.segmented is None else segmented_fn(self.segmented),
        )

    def _carry(
        self, df: DataFrame, summaries: DataFrame, results: dict[str, Column]
    ) -> DataFrame:
        """Join each row to the summary for its key and segment, exposed as ``_carried``, and compute ``results``.

        Segments are ranges of the sorted hot keys, so there are at most as many summaries as hot keys plus
        segments. Both are bounded by the number of shuffle partitions, which makes the broadcast safe.
        """
        broadcast_summaries = broadcast(summaries.select(struct("*").alias("_carried")))
        join_conditions = [
            col(name).eqNullSafe(col("_carried")[name])
            for name in (*self.keys, _SEGMENT)
        ]
        return (
            df.join(broadcast_summaries, join_conditions, "left")
            .withColumns(results)
            .drop("_carried")
        )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers in the given order, per key or globally if ``keys`` is empty."""
    return KeyedSequences.of(df, keys, order)._numbered(output_col, first)


def _split_into_segments(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows into sorted segments, materialized because Spark resamples range bounds on every run.

    The partition count is fixed: the rows of one key compress so well that sizing by bytes would give huge segments.
    """
    num_partitions = 1 if is_small(df) else shuffle_partitions(df)
    return materialize(
        add_sorted_ids(df, order, _POSITION, num_partitions).withColumn(
            _SEGMENT, spark_partition_id()
        )
    )
