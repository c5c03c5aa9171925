"""Test the streaming jobs with out-of-order micro-batches and a mid-stream crash and restart."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from dimwright.functions.times import EPOCH
from dimwright.plans import daily, dimension, staging
from dimwright.queries import streams
from dimwright.sources import versioned
from dimwright.sources.tables import read_table
from dimwright.specs import ACCOUNTS, ORDERS_SCHEMA
from dimwright.streaming import jobs
from dimwright.streaming.monitoring import read_edit_sessions
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    june,
    parquet,
    capture_task_metrics,
)

NUM_CHUNKS = 4
CRASH_BATCH_ID = 1
LOG_SCHEMA = ACCOUNTS.log_schema


def make_update_row(key, timestamp):
    return {
        "id": key,
        "rowkind": "UPDATE",
        "last_updated_on": timestamp,
        "inserted_at": timestamp,
    }


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(versioned, "MAX_WRITES_PER_SECTION", 2)


@pytest.fixture
def in_pieces(made_up_tables, tmp_path):
    """Return a function that splits a randomly ordered synthetic table into a directory of Parquet files."""

    def split_table(name):
        table = pq.read_table(f"{made_up_tables}/{name}.parquet")
        folder = tmp_path / name
        folder.mkdir()
        for chunk_id in range(NUM_CHUNKS):
            pq.write_table(
                table.take(list(range(chunk_id, len(table), NUM_CHUNKS))),
                folder / f"{chunk_id}.parquet",
            )
        return str(folder)

    return split_table


@pytest.fixture
def run_with_a_stop(spark, in_pieces, tmp_path, monkeypatch):
    """Return a function that runs a job with one file per micro-batch, crashes it and restarts it.

    The crash occurs just after a batch is written, so Spark replays that batch on restart.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == CRASH_BATCH_ID:
                raise SimulatedCrash("stopped on purpose")

        return original_foreach_batch(writer, write_and_crash)

    def run(job, *args, **options):
        options |= {
            "log_table": in_pieces("accounts_log"),
            "checkpoint": str(tmp_path / "checkpoint"),
            "max_files": 1,
        }
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
            job(spark, *args, **options)
        job(spark, *args, **options)

    return run


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_staging_writes_rows_exactly_once_with_unique_ids(
    spark, made_up_tables, run_with_a_stop, output
):
    run_with_a_stop(
        jobs.stream_to_staging,
        "accounts",
        dst_table=output,
        quarantine_table=f"{output}_quarantine",
    )
    staged_df = read_table(spark, output)
    log_df = read_table(spark, f"{made_up_tables}/accounts_log.parquet")
    assert_matches_sql(
        staged_df, made_up_tables, streams.STREAM_LOG_TO_STAGING_WITHOUT_IDS_SQL
    )
    assert to_multiset(
        read_table(spark, f"{output}_quarantine"), *log_df.columns
    ) == to_multiset(log_df.where("inserted_at IS NULL"))
    assert max(to_multiset(staged_df, "ds", "row_id").values()) == 1


def test_streamed_staging_table_is_compatible_with_batch_jobs(spark, tmp_path, output):
    log, day = str(tmp_path / "log"), june(3).date()

    def ingest_hour(hour):
        parquet(
            tmp_path / "log" / f"{hour}.parquet",
            [make_update_row("a", june(3)), make_update_row(str(hour), june(3, hour))],
            LOG_SCHEMA,
        )
        outputs = {"dst_table": output, "quarantine_table": f"{output}_quarantine"}
        jobs.stream_to_staging(
            spark,
            "accounts",
            log_table=log,
            **outputs,
            checkpoint=f"{output}_checkpoint",
        )
        return [
            key
            for _, key in sorted(
                to_multiset(read_table(spark, output), "row_id", "id").elements()
            )
        ]

    ingest_hour(9)
    assert ingest_hour(5) == ["a", "9", "a", "5"]
    staging.consolidate(spark, src_table=output, dst_table=f"{output}_monthly")
    assert read_table(spark, f"{output}_monthly").count() == 3
    daily.stage_day(spark, "accounts", log_table=log, stage_table=output, run_date=day)
    assert ingest_hour(7) == ["a", "a", "5", "9", "a", "7"]
    dimension.catch_up(
        spark, "accounts", src_table=output, dst_table=f"{output}_dimension", since=day
    )
    assert read_table(spark, f"{output}_dimension").count() == 6


@pytest.mark.parametrize(
    "job",
    [jobs.stream_to_dimension, jobs.stream_deduplicated, jobs.stream_enriched_orders],
)
def test_small_batch_with_very_late_row_reads_and_writes_fraction_of_table(
    spark, tmp_path, output, job
):
    history = [make_update_row(str(i % 800), june(1 + i % 23)) for i in range(8000)]
    options = {
        "log_table": str(tmp_path / "log"),
        "dst_folder": output,
        "checkpoint": f"{output}_checkpoint",
    }
    if job is jobs.stream_enriched_orders:
        orders = [
            {"order_id": i, "account_id": row["id"], "ordered_at": june(9)}
            for i, row in enumerate(history)
        ]
        parquet(tmp_path / "orders" / "0.parquet", orders, ORDERS_SCHEMA)
        options |= {
            "orders_table": str(tmp_path / "orders"),
            "states_folder": f"{output}_states",
        }
    else:
        options["dimension"] = "accounts"
    parquet(tmp_path / "log" / "0.parquet", history, LOG_SCHEMA)
    job(spark, **options)
    parquet(
        tmp_path / "log" / "1.parquet",
        [make_update_row("7", EPOCH), make_update_row("7", june(24))],
        LOG_SCHEMA,
    )
    with capture_task_metrics(spark) as metrics:
        job(spark, **options)
    assert (
        0 < metrics.rows_read < len(history) / 4
        and metrics.rows_written < len(history) / 10
    )


def test_dimension_is_independent_of_batch_boundaries(
    spark, made_up_tables, run_with_a_stop, output, either_path
):
    run_with_a_stop(jobs.stream_to_dimension, "accounts", dst_folder=output)
    assert_matches_sql(
        read_table(spark, output), made_up_tables, streams.STREAM_DIMENSION_LOAD_SQL
    )


def test_stale_change_does_not_overwrite_newer_state(
    spark, made_up_tables, run_with_a_stop, output
):
    run_with_a_stop(jobs.stream_latest_state, "accounts", dst_folder=output)
    assert_matches_sql(
        read_table(spark, output), made_up_tables, streams.STREAM_LATEST_ACCOUNTS_SQL
    )


def test_deduplicates_across_batches(spark, made_up_tables, run_with_a_stop, output):
    run_with_a_stop(jobs.stream_deduplicated, "accounts", dst_folder=output)
    changes_df = read_table(spark, output)
    assert_matches_sql(
        changes_df,
        made_up_tables,
        streams.STREAM_DEDUPLICATE_CHANGES_WITHOUT_ARRIVAL_SQL,
    )
    assert to_multiset(changes_df) <= to_multiset(
        read_table(spark, f"{made_up_tables}/accounts_log.parquet")
    )


def test_hourly_counts_include_late_rows(
    spark, made_up_tables, run_with_a_stop, output
):
    run_with_a_stop(jobs.stream_hourly_counts, "accounts", dst_folder=output)
    assert_matches_sql(
        read_table(spark, output), made_up_tables, streams.STREAM_HOURLY_CHANGES_SQL
    )


def test_late_rows_are_merged_into_sessions(
    spark, made_up_tables, run_with_a_stop, output, either_path
):
    run_with_a_stop(jobs.stream_edit_sessions, "accounts", dst_folder=output)
    assert_matches_sql(
        read_edit_sessions(spark, ACCOUNTS, output),
        made_up_tables,
        streams.STREAM_EDIT_SESSIONS_SQL,
    )


def test_late_changes_correct_enriched_orders(
    spark, made_up_tables, run_with_a_stop, in_pieces, output, either_path
):
    folders = {"dst_folder": output, "states_folder": f"{output}_states"}
    run_with_a_stop(
        jobs.stream_enriched_orders,
        orders_table=in_pieces("delivery_orders"),
        **folders,
    )
    assert_matches_sql(
        read_table(spark, output), made_up_tables, streams.STREAM_ORDERS_ENRICH_SQL
    )


def test_late_order_is_enriched_with_historical_state(spark, tmp_path, output):
    tables = {
        "orders_table": str(tmp_path / "orders"),
        "log_table": str(tmp_path / "log"),
    }
    folders = {
        "dst_folder": output,
        "states_folder": f"{output}_states",
        "checkpoint": f"{output}_checkpoint",
    }
    for day in (1, 5, 9):
        change = {
            "id": "a",
            "rowkind": "UPDATE",
            "last_updated_on": june(day),
            "points": day,
        }
        parquet(tmp_path / "log" / f"{day}.parquet", [change], ACCOUNTS.log_schema)
    for day in (10, 5, 4):
        order = {"order_id": day, "account_id": "a", "ordered_at": june(day)}
        parquet(tmp_path / "orders" / f"{day}.parquet", [order], ORDERS_SCHEMA)
        jobs.stream_enriched_orders(spark, **tables, **folders, max_files=1)
    assert to_multiset(read_table(spark, output), "order_id", "points") == {
        (10, 9): 1,
        (5, 5): 1,
        (4, 1): 1,
    }


def test_rejects_stream_from_different_checkpoint(spark, tmp_path, output):
    change = {"id": "a", "rowkind": "INSERT", "inserted_at": june(1)}
    tables = {
        "log_table": parquet(tmp_path / "log.parquet", [change], ACCOUNTS.log_schema),
        "dst_folder": output,
    }
    jobs.stream_to_dimension(
        spark, "accounts", **tables, checkpoint=str(tmp_path / "first")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        jobs.stream_to_dimension(
            spark, "accounts", **tables, checkpoint=str(tmp_path / "second")
        )
    assert read_table(spark, output).count() == 1
