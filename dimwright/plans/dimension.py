"""Jobs that load an SCD Type 2 dimension.

Each load commits its rows and its applied index range atomically. A failed load therefore leaves no visible
changes, and a rerun applies only the changes that no earlier load has covered.
"""

import logging
from dataclasses import asdict, replace
from datetime import date, datetime
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit, struct

from dimwright.functions.casts import get_column_types, cast_columns
from dimwright.functions.indexes import Bound
from dimwright.functions.rows import is_true, is_change_kind
from dimwright.functions.times import (
    to_naive_utc,
    timestamp_literal,
    midnight_after,
    parse_day_partition,
    utc_now,
)
from dimwright.operators import scd2, scd2_variants
from dimwright.operators.current import derive_changes_from_snapshot
from dimwright.operators.progress import ChangeTable
from dimwright.operators.skew import lookup_join, materialize_if_large
from dimwright.operators.slices import (
    partition_slice,
    preview_changes,
    preview_dimension,
)
from dimwright.sources.dimension import (
    AppliedRange,
    DimensionTable,
    applied_ranges_metadata,
)
from dimwright.sources.scratch import materialize, scratch_scope
from dimwright.sources.stored import CURRENT
from dimwright.sources.tables import (
    is_plain_parquet,
    overwrite_partitions,
    read_table,
    table_identity,
)
from dimwright.sources.versioned import VersionedTable
from dimwright.specs import (
    CHANGED_AT,
    DELETE,
    EFFECTIVE,
    INSERT,
    KIND,
    PARTITION,
    ROW_ID,
    UPDATE,
    dimension_spec,
)

LoadMode = Literal[
    "versions", "deletes", "skip-unchanged", "overwrite", "change-time", "inserts-only"
]

_LOGGER = logging.getLogger(__name__)


@scratch_scope()
def incremental_load(
    spark: SparkSession,
    dimension: str,
    *,
    src_table: str,
    dst_table: str,
    row_kind_col: str,
    index_col: str,
    partition_col: str | None = None,
    partition: str | None = None,
    start: Bound | None = None,
    end: Bound | None = None,
    load_time: datetime | None = None,
    mode: LoadMode = "versions",
    quarantine_table: str | None = None,
    preview: bool = True,
    publish: bool = True,
) -> None:
    """Apply a partition and index range of a change table, in index order, to an SCD Type 2 dimension.

    A partition that was restaged since an earlier load is rejected. For unpartitioned tables, late-arriving changes
    within an already applied range are picked up by this load. A change superseded by a later, already applied change
    to the same key is only added to the history.

    Args:
        src_table: The change table, usually a staging table.
        dst_table: The dimension table; created if it does not exist.
        row_kind_col: The column holding the change kind, such as INSERT or UPDATE.
        index_col: The column that orders the changes: numeric, temporal, string or binary. Ties are broken
            by last_updated_on, kind and then the business columns.
        partition_col: The change table's partition column, if it has one.
        partition: The partition to apply.
        start: The lower index bound, inclusive.
        end: The upper index bound, exclusive.
        load_time: When new versions take effect and closed versions expire, in UTC; defaults to now.
        mode: 'versions' adds a version for each INSERT and UPDATE. 'deletes' also lets a DELETE close versions.
            'skip-unchanged' ignores no-op updates. 'overwrite' updates some columns in place. 'change-time' uses
            last_updated_on as the effective time instead of the load time. 'inserts-only' only appends.
        quarantine_table: The table for out-of-order changes rejected in 'change-time' mode.
        preview: Show the first changes before the load and some dimension rows after it.
        publish: Commit the load. If disabled, the load is a dry run that writes its data but does not commit.
    """
    spec = dimension_spec(dimension)
    if mode not in get_args(LoadMode):
        raise ValueError(
            f"unknown mode {mode!r}; choose from {', '.join(get_args(LoadMode))}"
        )
    if (mode == "change-time") != (quarantine_table is not None):
        raise ValueError(
            "mode 'change-time' needs a quarantine table, and no other mode takes one"
        )
    load_time = to_naive_utc(load_time) if load_time else utc_now()

    staged_df = partition_slice(read_table(spark, src_table), partition_col, partition)
    target = DimensionTable(spark, dst_table, spec)
    source = table_identity(spark, src_table)
    prior_loads = [
        load
        for load in _get_applied_loads(target, source, partition is not None)
        if load.partition == partition
    ]
    change_table = ChangeTable(
        staged_df, spec, index_col, row_kind_col, lit(partition).cast("string")
    )
    batch_df, pending_spans = change_table.missing_from(prior_loads, start, end)
    if preview:
        preview_changes(batch_df, index_col).show()

    if pending_spans:
        effective = (
            col(CHANGED_AT) if mode == "change-time" else timestamp_literal(load_time)
        )
        changes_df = scd2.to_change_batch(
            batch_df,
            spec,
            kind_col=row_kind_col,
            sequence=col(index_col),
            effective=effective,
        )
        load = AppliedRange.of(pending_spans[0], source, load_time, mode)
        if mode == "change-time":
            (latest_time,) = changes_df.agg(
                greatest(F.max(EFFECTIVE), timestamp_literal(load_time))
            ).first()
            load = replace(load, dated_until=latest_time.isoformat())
        if partition is None:
            load = replace(
                load,
                receipts=change_table.write_receipts(
                    batch_df, target.table.side_folder("receipts").uri
                ),
            )
        higher_index_loads = [
            prior
            for prior in prior_loads
            if change_table.index.value(prior.last)
            > change_table.index.value(load.first)
        ]
        output_df, rejected_df = (
            _apply_out_of_order(
                mode, target, changes_df, change_table, higher_index_loads
            )
            if higher_index_loads
            else _apply_load_mode(mode, target, changes_df)
        )
        to_replace = [] if mode == "inserts-only" else [CURRENT]
        commit = target.prepare(
            output_df,
            replace=to_replace,
            notes=applied_ranges_metadata([*target.applied, load]),
        )
        if publish:
            if rejected_df is not None:
                _quarantine(
                    rejected_df.withColumnRenamed(scd2.SEQUENCE, index_col),
                    load,
                    quarantine_table,
                )
            commit()
        _LOGGER.info(
            "%s %s on %s", "applied" if publish else "rehearsed", load, dst_table
        )
    else:
        _LOGGER.info(
            "%s has no changes left to apply in the requested range", src_table
        )

    if preview:
        preview_dimension(target.read(), spec).show()


def _get_applied_loads(
    target: DimensionTable, source: str, by_partition: bool
) -> list[AppliedRange]:
    """Return the loads already applied from a change table. Per-partition and whole-table ranges are not comparable."""
    loads = [load for load in target.applied if load.source == source]
    if any((load.partition is not None) != by_partition for load in loads):
        raise ValueError(
            f"{source} has so far been loaded {'as a whole' if by_partition else 'by partition'}"
        )
    return loads


def _apply_load_mode(
    mode: LoadMode, target: DimensionTable, changes_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows to write and the rejected changes (``None`` for modes that never reject changes)."""
    current_df = target.read([CURRENT])
    spec = target.spec
    match mode:
        case "versions":
            return scd2.apply_changes(current_df, changes_df, spec), None
        case "deletes":
            return (
                scd2.apply_changes(
                    current_df, changes_df, spec, closing=(UPDATE, DELETE)
                ),
                None,
            )
        case "skip-unchanged":
            return (
                scd2_variants.apply_skipping_unchanged(current_df, changes_df, spec),
                None,
            )
        case "overwrite":
            return (
                scd2_variants.apply_with_overwrites(current_df, changes_df, spec),
                None,
            )
        case "change-time":
            return scd2_variants.apply_forward_only(current_df, changes_df, spec)
        case "inserts-only":
            return target.widened(scd2.inserted_versions(changes_df)), None


def _apply_out_of_order(
    mode: LoadMode,
    target: DimensionTable,
    changes_df: DataFrame,
    change_table: ChangeTable,
    higher_index_loads: list[AppliedRange],
) -> tuple[DataFrame, DataFrame | None]:
    """Apply late-arriving changes. Those superseded by an already applied closing change do not close any versions."""
    if mode in ("change-time", "inserts-only"):
        return _apply_load_mode(mode, target, changes_df)
    key = target.spec.key
    closing_kinds = [UPDATE, DELETE] if mode == "deletes" else [UPDATE]
    closing_changes_df = change_table.applied_by(higher_index_loads).where(
        col(change_table.kind_col).isin(closing_kinds)
    )
    last_closing_df = materialize(
        closing_changes_df.groupBy(key).agg(
            F.max(change_table.index_col).alias("_last_closer")
        )
    )
    joined_df = lookup_join(changes_df, last_closing_df, key)
    is_superseded = is_true(col(scd2.SEQUENCE) < col("_last_closer"))
    output_df, _ = _apply_load_mode(
        mode, target, joined_df.where(~is_superseded).drop("_last_closer")
    )
    history_df = scd2.close_versions(
        joined_df.where(is_superseded & is_change_kind(INSERT, UPDATE)), col(EFFECTIVE)
    )
    return (
        output_df.unionByName(
            history_df.select(*target.spec.schema.names), allowMissingColumns=True
        ),
        None,
    )


def _quarantine(
    rejected_df: DataFrame, load: AppliedRange, quarantine_table: str
) -> None:
    """Write rejected changes to the load's own quarantine partition, which a rerun overwrites."""
    load_id = f"{load.partition or 'all'}_{load.checksum % 2**64:016x}"
    overwrite_partitions(
        rejected_df.withColumn("load", lit(load_id)), quarantine_table, "load"
    )


@scratch_scope()
def catch_up(
    spark: SparkSession, dimension: str, *, src_table: str, dst_table: str, since: date
) -> None:
    """Apply all pending daily partitions of a staging table, as if each had been loaded at the end of its day.

    All days are applied in a single pass over the dimension. Partitions without a valid date are skipped.

    Args:
        src_table: The staging table.
        dst_table: The dimension table.
        since: The earliest date to check for pending changes.
    """
    spec = dimension_spec(dimension)
    partition_date = parse_day_partition(PARTITION)
    first_partition = f"{since:%Y%m%d}"
    staged_df = read_table(spark, src_table).where(
        (col(PARTITION) >= first_partition) & partition_date.isNotNull()
    )
    target = DimensionTable(spark, dst_table, spec)
    source = table_identity(spark, src_table)
    prior_loads = [
        load
        for load in _get_applied_loads(target, source, by_partition=True)
        if load.partition >= first_partition
    ]
    batch_df, pending_spans = ChangeTable(
        staged_df, spec, ROW_ID, KIND, col(PARTITION)
    ).missing_from(prior_loads)
    if not pending_spans:
        _LOGGER.info("%s has no pending partitions", src_table)
        return

    loads = [
        AppliedRange.of(
            span, source, midnight_after(date.fromisoformat(span.partition))
        )
        for span in pending_spans
    ]
    order_kwargs = {
        "sequence": struct(PARTITION, ROW_ID),
        "effective": date_add(partition_date, 1).cast("timestamp_ntz"),
    }
    changes_df = scd2.to_change_batch(batch_df, spec, kind_col=KIND, **order_kwargs)
    output_df = scd2.apply_changes(target.read([CURRENT]), changes_df, spec)
    target.write(
        output_df,
        replace=[CURRENT],
        notes=applied_ranges_metadata([*target.applied, *loads]),
    )
    _LOGGER.info(
        "%s now contains the partitions up to %s", dst_table, loads[-1].partition
    )


def applied_ranges(spark: SparkSession, dimension: str, *, dim_table: str) -> DataFrame:
    """List the loads applied to a dimension, newest first, to check the progress of an interrupted series of loads."""
    applied_loads = DimensionTable(spark, dim_table, dimension_spec(dimension)).applied
    schema = "source string, partition string, first string, last string, rows long, load_time string, mode string"
    return spark.createDataFrame(
        [asdict(load) for load in reversed(applied_loads)], schema
    )


def initial_load(
    spark: SparkSession,
    dimension: str,
    *,
    src_table: str,
    dst_table: str,
    load_time: datetime | None = None,
) -> None:
    """Initialize a dimension from a full snapshot of the source table. Does nothing if the dimension has rows.

    Args:
        src_table: The full snapshot.
        dst_table: The dimension table.
        load_time: The effective time of the initial versions, in UTC; defaults to now.
    """
    target = DimensionTable(spark, dst_table, dimension_spec(dimension))
    if target.table.exists and not target.read().isEmpty():
        _LOGGER.info("%s has been loaded already", dst_table)
        return
    versions_df = scd2.open_versions(
        read_table(spark, src_table),
        target.spec,
        timestamp_literal(load_time or utc_now()),
    )
    target.write(target.widened(versions_df), replace=None)


@scratch_scope()
def sync_with_export(
    spark: SparkSession,
    dimension: str,
    *,
    src_table: str,
    dst_table: str,
    load_time: datetime | None = None,
) -> None:
    """Reconcile a dimension with a full snapshot, for example when changes are missing from the change log.

    Changed keys get a new version, and keys missing from the snapshot are closed. The job is idempotent.

    Args:
        src_table: The full snapshot, with one row per key.
        dst_table: The dimension table.
        load_time: When new versions take effect and closed versions expire, in UTC; defaults to now.
    """
    spec = dimension_spec(dimension)
    load_time = load_time or utc_now()
    target = DimensionTable(spark, dst_table, spec)
    current_df = target.read([CURRENT])
    diff_df = materialize_if_large(
        derive_changes_from_snapshot(read_table(spark, src_table), current_df, spec)
    )
    changes_df = scd2.to_change_batch(
        diff_df,
        spec,
        kind_col=KIND,
        sequence=lit(0),
        effective=timestamp_literal(load_time),
    )
    target.write(
        scd2.apply_changes(current_df, changes_df, spec, closing=(UPDATE, DELETE)),
        replace=[CURRENT],
    )


def adopt(
    spark: SparkSession, dimension: str, *, src_table: str, dst_folder: str
) -> None:
    """Migrate an existing dimension and its load history to a versioned dimension folder.

    The source is left in place. Plain Parquet with the declared types is not copied until the first load, so keep it
    until a load other than 'inserts-only' has run.

    Args:
        src_table: The existing dimension.
        dst_folder: The folder for the dimension table.
    """
    spec = dimension_spec(dimension)
    target = VersionedTable(spark, dst_folder)
    if target.exists:
        raise ValueError(f"{dst_folder} already holds a table")
    if not is_plain_parquet(spark, src_table):
        source_dimension = DimensionTable(spark, src_table, spec)
        target.write(
            source_dimension.read_existing(),
            replace=None,
            notes=source_dimension.table.notes,
        )
        return
    source_df = read_table(spark, src_table)
    declared_types = get_column_types(spec.schema)
    if get_column_types(source_df.schema) == declared_types:
        target.adopt(src_table, source_df.schema)
    else:
        target.write(cast_columns(source_df, declared_types), replace=None)


def name_dimension(spark: SparkSession, *, folder: str, name: str) -> None:
    """Register a dimension folder in the catalog so that SQL queries and load jobs can refer to it by name.

    Args:
        folder: The folder of the dimension table.
        name: The catalog name, such as deliveries.accounts_dim. It is created as a view that reflects every load.
    """
    VersionedTable(spark, folder).publish_as(name)
