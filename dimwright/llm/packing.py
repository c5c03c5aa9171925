"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into independent streams.
Each stream is packed in one pass with a fixed number of open sequences, so task memory does not depend on corpus size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from dimwright.llm.batches import Batches, map_batches
from dimwright.llm.frames import select_id_and_text
from dimwright.llm.tokens import ID_TYPE, token_count
from dimwright.operators.skew import shuffle_partitions

CAPACITY = 2048
OPEN_BINS = 1024

# A stream with this much text leaves about 1% of sequence capacity unused; larger streams barely improve on that.
_BYTES_PER_STREAM = 16 * 1024**2
# Per-row overhead: even an empty text produces a piece that must be shuffled and packed.
_ROW_BYTES = 64
_SEQUENCES_PER_STREAM = 2**40
_PLACEMENT_FIELDS = [
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
]


class BestFitPacker:
    """Online best-fit bin packer that places each item in the fullest open bin it fits in.

    Bit *f* of a bitset is set while some open bin has *f* units free, so the best bin is the lowest set bit at or above
    the item's size. If a bin must be opened when ``open_bins`` are already open, the fullest is closed permanently.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._free_spaces = 0
        self._bins_by_space: list[list[int]] = [[] for _ in range(capacity)]
        self.bins_used = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"a piece must have from 1 to {self._capacity} tokens, not {size}"
            )
        if self._free_spaces >> size:
            bin_id, free = self._take_fullest(size)
        else:
            bin_id, free = self.bins_used, self._capacity
            self.bins_used += 1
        if free > size:
            if not self._vacancies:
                self._take_fullest(0)
            self._bins_by_space[free - size].append(bin_id)
            self._free_spaces |= 1 << (free - size)
            self._vacancies -= 1
        return bin_id, self._capacity - free

    def _take_fullest(self, min_free: int) -> tuple[int, int]:
        fit_mask = self._free_spaces >> min_free
        free = min_free + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_by_space[free].pop()
        if not self._bins_by_space[free]:
            self._free_spaces ^= 1 << free
        self._vacancies += 1
        return bin_id, free


def split_into_pieces(encoded: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split rows with ``doc_id`` and packed ``ids`` into ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only a document's first piece can be shorter than ``capacity``. Rows with null or empty ``ids`` are dropped.
    """

    def split_ids(ids: Column) -> Column:
        size = length(ids)
        step = lit(capacity * ID_TYPE.itemsize)
        ends = sequence((size - 1) % step + 1, size, step)
        return transform(
            ends,
            lambda end: substring(ids, end - least(end, step) + 1, least(end, step)),
        )

    # Bind ids as a lambda argument so that a large value is read once per row rather than once per piece.
    num_tokens = token_count("ids")
    chunks = flatten(transform(array("ids"), split_ids))
    pieces = encoded.where(num_tokens > 0).select(
        "doc_id",
        pmod(-num_tokens, lit(capacity)).alias("shortfall"),
        posexplode(chunks).alias("piece", "ids"),
    )
    start = greatest(col("piece").cast("long") * capacity - col("shortfall"), lit(0))
    return pieces.select(
        "doc_id", "piece", start.alias("start"), num_tokens.alias("length"), "ids"
    )


def choose_stream_count(docs: DataFrame) -> int:
    """Choose the stream count for stored documents: one per shuffle partition, or fewer if streams would be too small.

    Streams are sized in bytes of text, so a few long documents get the same parallelism as many short ones.
    """
    (total_bytes,) = (
        select_id_and_text(docs)
        .agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES))
        .first()
    )
    return max(
        1,
        min(
            shuffle_partitions(docs), math.ceil((total_bytes or 0) / _BYTES_PER_STREAM)
        ),
    )


def pack_pieces(
    pieces: DataFrame,
    streams: int,
    capacity: int = CAPACITY,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Pieces need ``doc_id``, ``piece`` and ``length``; other columns are passed through, so drop those you do not need.
    A row hash determines stream assignment and sort order, so packing is deterministic regardless of input partitioning
    or task retries. Null and duplicate ids are packed like any other; empty input returns an empty DataFrame.
    """
    if min(streams, capacity, open_bins) < 1:
        raise ValueError("streams, capacity and open_bins must be positive")
    pieces = pieces.drop(*(field.name for field in _PLACEMENT_FIELDS))
    schema = StructType([*pieces.schema, *_PLACEMENT_FIELDS]).toNullable()

    def pack_partition(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_bins)
        for batch in batches:
            placements = np.array(
                [
                    packer.place(size)
                    for size in batch["row"].field("length").to_pylist()
                ],
                np.int64,
            )
            sequence_ids = (
                batch["stream"].to_numpy().astype(np.int64) * _SEQUENCES_PER_STREAM
                + placements[:, 0]
            )
            yield pa.record_batch(
                [*batch["row"].flatten(), sequence_ids, placements[:, 1]], schema.names
            )

    hashed_df = pieces.select(struct("*").alias("row"), xxhash64("*").alias("turn"))
    hashed_df = hashed_df.withColumn("stream", pmod("turn", lit(streams)).cast("int"))
    sorted_df = hashed_df.repartitionById(streams, "stream").sortWithinPartitions(
        "turn", "row.doc_id", "row.piece"
    )
    return map_batches(sorted_df, pack_partition, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, packed ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    lineage_columns = [
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids.alias("ids"), *lineage_columns)
    )
