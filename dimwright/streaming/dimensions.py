"""Stream writers that maintain the SCD Type 2 history or the latest state of each entity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from dimwright.functions.rows import (
    arrival_order,
    all_not_null,
    is_change_kind,
    source_order,
)
from dimwright.operators.scd2 import close_at_next_change, open_versions
from dimwright.operators.sequences import KeyedSequences
from dimwright.plans.revision import HistoryRevision
from dimwright.sources.dimension import DimensionTable
from dimwright.sources.upserts import upsert
from dimwright.sources.versioned import VersionedTable
from dimwright.specs import (
    ARRIVED_AT,
    DELETE,
    EFFECTIVE,
    EXPIRATION,
    INSERT,
    KIND,
    UPDATE,
    DimensionSpec,
)
from dimwright.streaming.runner import for_each_batch, build_progress_metadata

IS_DELETED = "is_deleted"


def dimension_writer(
    log_df: DataFrame, spec: DimensionSpec, dim_table: str
) -> DataStreamWriter:
    """Maintain an SCD Type 2 dimension using the batch load's rules, with versions effective from their arrival time.

    The result does not depend on micro-batch boundaries or ordering. Versions retain their change type, so an
    out-of-order change is handled by resequencing it with the existing versions from its effective time onward.
    """
    target = DimensionTable(
        log_df.sparkSession, dim_table, spec, closed_by_day=True, by_key=True
    )
    order_by = [EFFECTIVE, *arrival_order(spec)[1:], EXPIRATION]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if progress := build_progress_metadata(batch_df, batch_id, target.table.notes):
            revision = HistoryRevision.by(batch_df, target)
            versions_df = batch_df.unionByName(
                revision.affected, allowMissingColumns=True
            )
            revision.commit(
                close_at_next_change(
                    KeyedSequences.of(versions_df, [spec.key], order_by),
                    is_change_kind(UPDATE),
                ),
                progress,
            )
            target.table.compact()

    changes_df = log_df.where(is_change_kind(INSERT, UPDATE) & all_not_null(ARRIVED_AT))
    return for_each_batch(
        open_versions(changes_df, spec, col(ARRIVED_AT), KIND), process_batch
    )


def latest_state_writer(
    log_df: DataFrame, spec: DimensionSpec, folder: str
) -> DataStreamWriter:
    """Upsert each key's latest change by event time. Deletes leave tombstones so stale changes cannot undo them."""
    table = VersionedTable(log_df.sparkSession, folder)
    changes_df = log_df.where(
        is_change_kind(INSERT, UPDATE, DELETE) & all_not_null(spec.key)
    ).withColumn(IS_DELETED, is_change_kind(DELETE))
    return for_each_batch(
        changes_df,
        lambda batch_df, _: upsert(table, batch_df, [spec.key], source_order(spec)),
    )
