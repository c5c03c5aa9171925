"""Helpers for processing Arrow batches on executors, using bounded slices and vectorized buffer operations."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from dimwright.sources.scratch import scratch_folder

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 512 * 1024

# A worker holds several copies of each batch, and text data quickly reaches Spark's default limit of 64 MB.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024**2

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size limit unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    ship_package(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. Skipped when running from an archive, which is already shipped."""
    if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = scratch_folder(spark, "code")
    zip_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folder.create_file(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{zip_name}")
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Prepare the workers, then apply a function from this package with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Slice batches by ``text`` size and map each slice with ``func``, which returns a dict of output columns."""

    def process_slices(batches: Batches) -> Batches:
        return (
            pa.record_batch(func(part))
            for part in slice_batches(batches, "text", slice_bytes)
        )

    return map_batches(df, process_slices, schema)


def make_sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Create an Arrow UDF over slices of a string or binary column. UDFs in one projection share a Python worker."""

    def process_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(part[0])
                for part in slice_batches([pa.record_batch({"value": values})], "value")
            ]
        )

    prepare_workers(spark)
    return arrow_udf(process_slices, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches at row boundaries, so each slice holds at most ``slice_bytes`` of ``column`` plus one value."""
    for batch in batches:
        _, offsets = flatten_bytes(batch[column])
        for start, end in pairwise(
            [*find_run_starts(offsets[:-1] // slice_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer keys so that no group spans batches. Yield each batch with its group offsets."""

    def find_group_starts(batch: pa.RecordBatch) -> np.ndarray:
        return find_run_starts(*(batch[key].to_numpy() for key in keys))

    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        offsets = find_group_starts(batch)
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        pending = [batch.slice(offsets[-1])]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting :func:`flatten_bytes`. ``offsets`` count elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length lists without nulls to a matrix with one row per list."""
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
