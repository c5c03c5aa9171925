"""Exact deduplication with stateful Structured Streaming, using only DataFrame operations.

Two texts are duplicates if they match after collapsing each run of ASCII whitespace to a single space. Null is treated
as an empty string.

State is stored in RocksDB, keyed by digest, and never expires. For each digest it holds the first document seen: its
id, which permanently identifies that text, and its *locator* (Parquet file path and row index). Text is not stored in
the state. A document whose digest has already been seen is a *hit*. Texts are fetched by locator and compared byte by
byte only for hits, so a hash collision cannot cause a document to be dropped.

Results are appended to a *ledger* exactly once per document, even across restarts. The ledger is plain Parquet,
partitioned by ``batch_id``. An interrupted batch may be partially visible until its retry appends the missing rows.
"""

from collections.abc import Callable
from contextlib import ExitStack
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    collect_set,
    count,
    current_timestamp,
    first,
    isnotnull,
    isnull,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from dimwright.llm.frames import (
    broadcast_if_small,
    normalize_whitespace,
    with_group_totals,
)
from dimwright.operators.skew import lookup_join
from dimwright.session import session_setting
from dimwright.sources.filesystem import Folder
from dimwright.sources.scratch import materialize, materializes_result, scratch_folder
from dimwright.streaming.runner import (
    claim_output_folder,
    for_each_batch,
    read_stream,
    run_stream,
)

Digest = Callable[[Column], Column]

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Share one memory budget across an executor's state stores, and upload only the changes on each commit.
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.allowFAllocate": "false",
}

# With version 1, output from the completed tasks of a killed append would be committed by the next append.
_COMMITTER_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

_BATCH_ID = "batch_id"
_LOCATOR_COLUMNS = ["file", "row"]
_COMPARISON_BATCH_SIZE = 64


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    *,
    digest: Digest = sha256,
    max_files: int | None = None,
    every: str | None = None,
) -> None:
    """Deduplicate the documents added to a Parquet folder or file since the last call with the same ``folder``.

    The state and ledger are stored in ``folder``. Source files must not be moved or deleted, because locators reference
    them. Returns once all available input is processed, or keeps running if ``every`` sets a trigger interval.
    """
    schema = spark.read.parquet(source).select("doc_id", "text").schema
    documents = read_stream(spark, source, schema, max_files)
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    record = struct(
        doc_id,
        digest(normalize_whitespace("text")).alias("digest"),
        *_locator_columns(documents),
    )
    # Shuffle a single struct column so both branches below reuse the same exchange and each text is read only once.
    records = (
        documents.select(record.alias("sighting"))
        .repartition("sighting")
        .select("sighting.*")
    )
    # The timestamp is fixed per micro-batch, so a later batch never replaces the first document stored in the state.
    arrival = struct(
        current_timestamp().alias("at"),
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        *_LOCATOR_COLUMNS,
    )
    by_digest = records.withColumn("arrival", arrival).groupBy("digest")
    state = by_digest.agg(F.min("arrival").alias("first"), count("*").alias("seen"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch, session = materialize(batch), batch.sparkSession
        ledger = Folder(session, f"{folder}/ledger")
        claim_output_folder(batch, ledger)
        partition = ledger.subfolder(f"{_BATCH_ID}={batch_id}")
        # Spark disables AQE for the stateful step. Materializing the batch has completed that step, so re-enable it.
        with session_setting(session, "spark.sql.adaptive.enabled", "true"):
            results = _verdicts(batch, session.read.schema(schema).parquet(source))
            if partition.names():
                existing = session.read.schema(results.schema).parquet(partition.path)
                results = results.join(existing, _LOCATOR_COLUMNS, "left_anti").select(
                    *results.columns
                )
            results.write.options(**_COMMITTER_OPTIONS).parquet(
                partition.path, mode="append"
            )

    with ExitStack() as stack:
        for key, value in _STATE_SETTINGS.items():
            stack.enter_context(session_setting(spark, key, value))
        combined = records.unionByName(state, allowMissingColumns=True)
        run_stream(
            for_each_batch(combined, write_batch, "update"), f"{folder}/state", every
        )


def _locator_columns(df: DataFrame) -> list[Column]:
    metadata = df.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("row")]


def _verdicts(batch: DataFrame, source: DataFrame) -> DataFrame:
    """Build ledger rows from a micro-batch containing new documents and the state rows for their digests."""
    records = batch.where(isnull("seen")).drop("first", "seen")
    repeated_digests = batch.where(F.col("seen") > 1).select("digest", "first", "seen")
    is_first = isnull("seen") | (
        struct(*_LOCATOR_COLUMNS) == struct("first.file", "first.row")
    )
    flagged = materialize(
        lookup_join(records, repeated_digests, "digest").withColumn("is_hit", ~is_first)
    )
    collisions = broadcast_if_small(
        materialize(_find_hash_collisions(flagged.where("is_hit"), source))
    )
    first_id = when(F.col("is_hit"), F.col("first.doc_id")).otherwise(F.col("doc_id"))
    return flagged.join(collisions, _LOCATOR_COLUMNS, "left").select(
        "doc_id",
        "digest",
        *_LOCATOR_COLUMNS,
        first_id.alias("first_id"),
        "is_hit",
        "other_text",
    )


def _find_hash_collisions(hits: DataFrame, source: DataFrame) -> DataFrame:
    """Return hits whose bytes differ from the first text seen for their digest, with their text as ``other_text``.

    Hits are salted into small groups, each with its own copy of the first text, to avoid skew from heavy duplication.
    """
    salt = pmod(
        xxhash64(*_LOCATOR_COLUMNS), ceil(F.col("seen") / _COMPARISON_BATCH_SIZE)
    ).alias("lot")
    originals = hits.select(
        "first.file", "first.row", "digest", salt, lit(False).alias("is_hit")
    ).distinct()
    locators = materialize(
        hits.select(*_LOCATOR_COLUMNS, "digest", salt, "is_hit").unionByName(originals)
    )
    (files,) = locators.agg(collect_set("file")).first()
    texts = source.select(*_locator_columns(source), "text").where(
        F.col("file").isin(files)
    )
    fetched = texts.join(broadcast_if_small(locators), _LOCATOR_COLUMNS).withColumn(
        "text", normalize_whitespace("text")
    )
    first_text = first("text").over(
        Window.partitionBy("digest", "lot").orderBy("is_hit")
    )
    compared = fetched.withColumn(
        "differs", F.col("text").cast("binary") != first_text.cast("binary")
    )
    return compared.where("differs").select(
        *_LOCATOR_COLUMNS, F.col("text").alias("other_text")
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger, which has one row per document processed so far.

    In addition to ``doc_id``, ``digest`` and the locator (``file``, ``row``), ``first_id`` is the id stored in the
    state, ``is_hit`` is true if the digest was first seen in another document, and ``other_text`` holds the text of a
    hit that was a hash collision. A document is therefore a duplicate if it is a hit and ``other_text`` is null.
    """
    return spark.read.parquet(f"{folder}/ledger").drop(_BATCH_ID)


def duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and the locator for each document.

    Exactly one row per duplicate group is marked as kept: the one with the smallest id, regardless of arrival order.
    Null ids sort last, and ties are broken by file path and row index.
    """
    collision_cols = {
        "collides": isnotnull("other_text"),
        "other_text": coalesce("other_text", lit("")),
    }
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", *_LOCATOR_COLUMNS)
    grouped = with_group_totals(
        ledger.withColumns(collision_cols),
        ["digest", *collision_cols],
        _LOCATOR_COLUMNS,
        best=(F.min, sort_key),
        group_size=(F.sum, lit(1)),
    )
    is_kept = (F.col("best") == sort_key).alias("kept")
    return grouped.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        is_kept,
        "digest",
        *_LOCATOR_COLUMNS,
    )


@materializes_result
def find_exact_duplicates(
    spark: SparkSession, source: str, digest: Digest = sha256
) -> DataFrame:
    """Stream an entire Parquet table, starting from empty state, and return its :func:`duplicate_groups`.

    Texts are never truncated, other columns are ignored, and empty input produces an empty result.
    """
    folder = scratch_folder(spark, "exact-dedup")
    try:
        deduplicate_stream(spark, source, folder.path, digest=digest)
        return duplicate_groups(materialize(read_ledger(spark, folder.path)))
    finally:
        folder.discard()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop exact duplicates, preserving all columns. Input that is not a plain Parquet scan is materialized first."""
    spark = docs.sparkSession
    source = _find_source_path(docs) or unquote(
        _parent_dir(materialize(docs).inputFiles()[0])
    )
    duplicates = broadcast_if_small(
        find_exact_duplicates(spark, source).where("NOT kept").select(*_LOCATOR_COLUMNS)
    )
    source_df = spark.read.parquet(source)
    join_condition = [
        col == duplicates[name]
        for col, name in zip(_locator_columns(source_df), _LOCATOR_COLUMNS, strict=True)
    ]
    return source_df.join(duplicates, join_condition, "left_anti")


def _parent_dir(file: str) -> str:
    return file.rpartition("/")[0]


def _find_source_path(docs: DataFrame) -> str | None:
    """Return the source folder or file if the DataFrame is a plain Parquet scan of it, otherwise ``None``."""
    files = docs.inputFiles()
    is_plain_scan = (
        docs._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    if not (
        is_plain_scan and files and all(file.endswith(".parquet") for file in files)
    ):
        return None
    paths = set(files) if len(files) == 1 else set(map(_parent_dir, files))
    path = unquote(min(paths))
    source_df = docs.sparkSession.read.parquet(path)
    return (
        path
        if (source_df.schema, set(source_df.inputFiles())) == (docs.schema, set(files))
        else None
    )
