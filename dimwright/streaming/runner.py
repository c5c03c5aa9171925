"""Helpers for running streaming queries and writing each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dimwright.sources.filesystem import Folder
from dimwright.sources.scratch import scratch_scope
from dimwright.sources.tables import is_path
from dimwright.sources.versioned import TableMetadata

MAX_BATCH_BYTES = 256 * 1024**3

# By default the file source ignores a file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"
_OWNER_FILE = "_stream.json"
_PROGRESS_KEY = "stream_progress"
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def read_stream(
    spark: SparkSession, table: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a catalog table, Parquet directory or Parquet file with the given schema and a bounded batch size."""
    batch_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = spark.readStream.options(**batch_limit, maxFileAge=_MAX_FILE_AGE)
    if not is_path(table):
        return reader.table(table).to(schema)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    parent, _, name = table.rstrip("/").rpartition("/")
    return reader.schema(schema).parquet(
        f"{parent}/{{{name}}}" if name.endswith(".parquet") else table
    )


def for_each_batch(
    stream: DataFrame,
    store: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``store`` on each micro-batch, then cleans up the batch's intermediate tables."""
    return stream.writeStream.outputMode(output_mode).foreachBatch(
        scratch_scope()(store)
    )


def run_stream(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> None:
    """Run a stream from its checkpoint: indefinitely if ``trigger_interval`` is set, otherwise until caught up."""
    configured_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    configured_writer.option(
        "checkpointLocation", checkpoint
    ).start().awaitTermination()


def claim_output_folder(batch_df: DataFrame, folder: Folder) -> None:
    """Record the micro-batch's query as the owner of an empty folder; raise if another writer has populated it."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
    if all(name.startswith(".") for name in folder.names()):
        folder.create_json(_OWNER_FILE, query_id)
    if not folder.holds(_OWNER_FILE) or folder.read_json(_OWNER_FILE) != query_id:
        raise ValueError(
            f"{folder.path} has another layout, or was filled by a stream with another checkpoint"
        )


def build_progress_metadata(
    batch_df: DataFrame, batch_id: int, table_metadata: TableMetadata
) -> TableMetadata | None:
    """Return the progress metadata to commit with a micro-batch, or ``None`` if the batch is already committed.

    Raises ``ValueError`` for a stream with a different checkpoint: its batch IDs restart, duplicating or skipping rows.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
    progress = table_metadata.get(_PROGRESS_KEY)
    if progress and progress["query_id"] != query_id:
        raise ValueError("the table was filled by a stream with another checkpoint")
    if progress and batch_id <= progress["batch_id"]:
        return None
    return {_PROGRESS_KEY: {"query_id": query_id, "batch_id": batch_id}}
