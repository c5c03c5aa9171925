"""Token ids stored as Parquet list columns, laid out for selective reads.

::

    <store>/tokens/    doc_id, shard, first, n_tokens, end, ids    one file per shard, in ascending order of doc_id
    <store>/shards/    shard, base                                 global token offset of each shard

``first`` and ``end`` are token offsets within the shard, so writing needs no initial pass to count tokens. Each file is
sorted by ``doc_id``, ``first`` and ``end``, which lets row-group statistics and page indexes prune a range query on
documents or token positions down to a few pages. Queries that only need lengths never read the ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    xxhash64,
)

from dimwright.functions.rows import any_of
from dimwright.llm.batches import Batches, to_list_array, map_batches, slice_batches
from dimwright.llm.frames import select_id_and_text
from dimwright.llm.tokens import ENCODING_SLICE_BYTES, Encoder

_TOKENS_SCHEMA = (
    "doc_id long, shard int, first long, n_tokens long, end long, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, base long, size long"

# Dictionary codes use only as many bits as the observed vocabulary needs. Delta avoids a dictionary page per read.
_ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary#ids.list.element": "true"},
    "delta": {"parquet.writer.version": "v2"},
}


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet write settings for the token files.

    Attributes:
        encoding: ``dictionary`` or ``delta``.
        row_group_bytes: The size of a row group, which each write task buffers in memory.
        page_rows: The maximum number of documents per page. A selective read decodes whole pages.
        compression: A Parquet codec.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 1024**2
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int]:
        """Return the layout as options for Spark's Parquet writer, which always adds page indexes."""
        if self.encoding not in _ENCODINGS:
            raise ValueError(f"encoding must be one of {', '.join(_ENCODINGS)}")
        return {
            "compression": self.compression,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
            "parquet.enable.dictionary": "false",
            **_ENCODINGS[self.encoding],
        }


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    layout: ParquetLayout | None = None,
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them to a new store. Fails if the store already exists.

    Texts are sorted before encoding, so the only shuffle is of raw text and each text is encoded once. Null text
    encodes to just the end id. Null ids sort first; rows with duplicate ids are all stored, ordered by text hash.
    Other columns are ignored, and empty input yields an empty store. The shard table is written last, so its presence
    marks the store as complete.
    """
    spark = docs.sparkSession
    options = (layout or ParquetLayout()).writer_options()
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_shard(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in slice_batches(batches, "text", ENCODING_SLICE_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "first": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "end": tokens_written + offsets[1:],
                    "ids": to_list_array(ids.view(np.int32), offsets),
                }
            )
            tokens_written += len(ids)

    sorted_docs = select_id_and_text(docs).orderBy("doc_id", xxhash64("text"))
    map_batches(sorted_docs, encode_shard, _TOKENS_SCHEMA).write.options(
        **options
    ).parquet(f"{path}/tokens")
    # An unpartitioned window is safe here: it only sees one row per shuffle partition.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = _read_tokens(spark, path).groupBy("shard").agg(F.max("end").alias("size"))
    shards = sizes.select(
        "shard",
        coalesce(F.sum("size").over(preceding_shards), lit(0)).alias("base"),
        "size",
    )
    shards.write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each document.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    return _with_start_offsets(_read_tokens(spark, path), _read_shards(spark, path))


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at global offsets ``[start, end)``, returning ``doc_id``, ``start`` and ``ids`` per document."""
    shards = _read_shards(spark, path).where(
        (col("base") < end) & (col("base") + col("size") > start)
    )
    overlap_filters = [
        (col("shard") == shard)
        & (col("end") > start - base)
        & (col("first") < end - base)
        for shard, base, _ in (shards.collect() if start < end else [])
    ]
    slice_start = greatest("start", lit(start))
    slice_end = least(col("start") + col("n_tokens"), lit(end))
    sliced_ids = F.slice(
        "ids",
        (slice_start - col("start") + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    documents = _with_start_offsets(
        _read_tokens(spark, path).where(any_of(overlap_filters)), shards
    )
    return documents.select(
        "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_start_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    """Add global token offsets. ``shards`` is safe to broadcast: it has at most one row per writer partition."""
    start = (col("base") + col("first")).alias("start")
    return tokens.join(broadcast(shards), "shard").select(
        "doc_id", start, "n_tokens", "ids"
    )
