"""Stream writers that stage and deduplicate change records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from dimwright.functions.rows import all_not_null
from dimwright.operators.skew import find_unmatched_rows
from dimwright.operators.staging import stage_by_day
from dimwright.session import session_setting
from dimwright.sources.cells import ShardLayout
from dimwright.sources.filesystem import Folder
from dimwright.sources.stored import day_section
from dimwright.sources.tables import (
    append_to_partitions,
    overwrite_partitions,
    read_table,
    table_exists,
)
from dimwright.sources.versioned import VersionedTable
from dimwright.specs import (
    ARRIVED_AT,
    CHANGED_AT,
    KIND,
    PARTITION,
    ROW_ID,
    DimensionSpec,
)
from dimwright.streaming.runner import for_each_batch

BATCH_ID = "batch_id"

# Leaves room for a trillion rows per day in each batch, and for eight million batches.
_ROW_IDS_PER_BATCH = 2**40

# With committer algorithm v1, completed task output from a killed append would be committed by the next append.
_COMMITTER_VERSION_SETTING = "mapreduce.fileoutputcommitter.algorithm.version"


def staging_writer(
    log_df: DataFrame,
    spec: DimensionSpec,
    stage_table: str,
    quarantine_table: str,
    checkpoint: str,
) -> DataStreamWriter:
    """Append changes to a regular staging table partitioned by arrival date, quarantining rows with no arrival time.

    Each micro-batch assigns row IDs above the existing IDs in its partitions, and saves its starting ID in the
    checkpoint before writing. A replayed batch therefore assigns the same IDs and appends only the missing rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        offset_file = f"{batch_id}.json"
        first_id = batch_id * _ROW_IDS_PER_BATCH
        offsets_dir = Folder(spark, f"{checkpoint}/first_row_ids")
        existing_ids_df = None
        if table_exists(spark, stage_table):
            days = [
                day
                for (day,) in batch_df.select(day_section(ARRIVED_AT))
                .distinct()
                .collect()
            ]
            # Parquet statistics on the row ID let this scan skip the files of all earlier batches.
            ids_df = read_table(spark, stage_table).select(PARTITION, ROW_ID)
            existing_ids_df = ids_df.where(
                col(PARTITION).isin(days) & (col(ROW_ID) >= first_id)
            )
            first_id = existing_ids_df.agg(F.max(ROW_ID) + 1).first()[0] or first_id
        is_replay = not offsets_dir.create_json(offset_file, first_id)
        staged_df = stage_by_day(batch_df, spec).withColumn(
            ROW_ID, col(ROW_ID) + offsets_dir.read_json(offset_file)
        )
        if is_replay and existing_ids_df is not None:
            staged_df = staged_df.join(
                existing_ids_df, [PARTITION, ROW_ID], "left_anti"
            )
        with session_setting(spark, _COMMITTER_VERSION_SETTING, "2"):
            append_to_partitions(staged_df, stage_table, PARTITION)
        quarantine_df = batch_df.where(~all_not_null(ARRIVED_AT)).withColumn(
            BATCH_ID, lit(batch_id).cast("long")
        )
        overwrite_partitions(quarantine_df, quarantine_table, BATCH_ID)

    return for_each_batch(log_df, process_batch)


def deduplicating_writer(
    log_df: DataFrame, spec: DimensionSpec, folder: str
) -> DataStreamWriter:
    """Append each change exactly once, dropping duplicates no matter how late they arrive.

    The output table serves as the deduplication state. Duplicates share the same key and event time, so the table
    is partitioned by both, and each batch is compared only with the sections that its rows map to.
    """
    dedup_cols = [*spec.columns, KIND]
    layout = ShardLayout(day_section(CHANGED_AT), spec.key)
    table = VersionedTable(log_df.sparkSession, folder, layout.section)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        changes_df = (
            batch_df.groupBy(*dedup_cols)
            .agg(F.min(ARRIVED_AT).alias(ARRIVED_AT))
            .select(*spec.log_schema.names)
        )
        if table.exists:
            existing_df = table.read(layout.holding(table, batch_df))
            changes_df = find_unmatched_rows(
                changes_df,
                existing_df,
                [changes_df[name].eqNullSafe(existing_df[name]) for name in dedup_cols],
            )
        table.write(changes_df, replace=())
        table.compact()

    return for_each_batch(log_df, process_batch)
