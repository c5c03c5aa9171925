"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimwright.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from dimwright.specs import ACCOUNTS, OPEN_EXPIRATION

Record = dict[str, Any]

STAGE_SCHEMA = StructType(
    [
        *ACCOUNTS.log_schema,
        StructField("ds", StringType()),
        StructField("row_id", LongType()),
    ]
)

# Treat keys with only a few rows as hot keys, and disable lookup table broadcasts and partition coalescing.
FORCE_SKEW_HANDLING_CONF = {
    HOT_KEY_ROWS_SETTING: "1",
    BROADCAST_ROWS_SETTING: "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def june(
    day: int, hour: int = 0, minute: int = 0, second: int = 0, micros: int = 0
) -> datetime:
    return datetime(2024, 6, day, hour, minute, second, micros)


def make_dimension_row(
    key: str | None,
    effective: datetime,
    expiration: datetime = OPEN_EXPIRATION,
    **values: Any
) -> Record:
    """Build a dimension row, deriving ``row_indicator`` from the expiration unless it is overridden."""
    current_flag = {"row_indicator": expiration == OPEN_EXPIRATION}
    return {
        "id": key,
        "row_effective": effective,
        "row_expiration": expiration,
        **current_flag,
        **values,
    }


def make_staged_row(
    row_id: int, kind: str | None, key: str | None, ds: str = "20240603", **values: Any
) -> Record:
    return {
        "id": key,
        "rowkind": kind,
        "inserted_at": june(3),
        "ds": ds,
        "row_id": row_id,
        **values,
    }


def _to_arrow_table(
    rows: Iterable[Mapping[str, Any] | Sequence[Any]], schema: StructType | str
) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Any], schema: StructType | str
) -> DataFrame:
    """A frame from tuples, or from dicts in which missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def parquet(path: Path, rows: Iterable[Any], schema: StructType | str) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def collect_records(df: DataFrame) -> list[Record]:
    return [row.asDict(recursive=True) for row in df.collect()]


def to_multiset(
    rows: DataFrame | Iterable[Mapping[str, Any]], *columns: str
) -> Counter:
    """Return the selected columns as a multiset of row tuples."""
    if isinstance(rows, DataFrame):
        return Counter(map(tuple, rows.select(*(columns or rows.columns)).collect()))
    return Counter(tuple(row.get(name) for name in columns) for row in rows)


def assert_same_rows(actual: DataFrame, expected: Iterable[Mapping[str, Any]]) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected, *actual.columns)
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def nulls_first_key(*columns: str) -> Any:
    """Return a sort key for dicts that matches Spark's ascending, nulls-first ordering."""
    return lambda row: tuple(
        (row.get(name) is not None, row.get(name)) for name in columns
    )


def assert_ids_follow_arrival(staged_df: DataFrame) -> None:
    """Assert that row IDs are unique, non-negative and in arrival order within each partition."""
    rows = sorted(map(tuple, staged_df.select("ds", "row_id", "inserted_at").collect()))
    assert all(row_id >= 0 for _, row_id, _ in rows)
    for (ds, row_id, arrived_at), (next_ds, next_id, next_arrived_at) in zip(
        rows, rows[1:], strict=False
    ):
        assert ds != next_ds or (row_id < next_id and arrived_at <= next_arrived_at)


def list_data_files(df: DataFrame) -> set[str]:
    """Return a DataFrame's input files. Spark never reuses a file name, so a file still listed was not rewritten."""
    return set(df.inputFiles())


@dataclass
class TaskMetrics:
    """Row counts aggregated over the tasks of one or more Spark jobs."""

    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0


@contextmanager
def capture_task_metrics(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Capture metrics for all jobs in a ``with`` block, including streaming jobs. Counts are populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = TaskMetrics()
    first_job_id = context.dagScheduler().nextJobId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().nextJobId())
    )
    # Spark quickly evicts skipped stages from the status store.
    stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for job in jobs if job for stage_id in job.stageIds},
    )
    for stage in map(context.statusStore().lastStageAttempt, stage_ids):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual: DataFrame, folder: str, query: str) -> None:
    """Assert that a DataFrame matches a DuckDB query result on the columns the query returns."""
    expected = run_duckdb_query(folder, query)
    assert_same_rows(actual.select(*expected.column_names), expected.to_pylist())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments: Any, **_options: Any) -> None:
    """Raise ``SimulatedCrash``. Patch a function with this to fail a job at that call."""
    raise SimulatedCrash
