import pytest
from pyspark.sql.functions import input_file_name

from dimwright.functions.times import day_bounds
from dimwright.operators.skew import HOT_KEY_ROWS_SETTING
from dimwright.plans import staging
from dimwright.session import session_setting
from dimwright.sources.tables import overwrite_partitions, read_table, replace_table
from dimwright.specs import ACCOUNTS
from tests.helpers import (
    STAGE_SCHEMA,
    assert_ids_follow_arrival,
    to_multiset,
    list_data_files,
    create_df,
    june,
    parquet,
    make_staged_row,
    capture_task_metrics,
)

JUNE_3, JUNE_4, JUNE_9 = (day_bounds(june(day).date()) for day in (3, 4, 9))
RUNS_SCHEMA = "run_id long, ds string, ts_from long, ts_to long"


@pytest.fixture
def log(tmp_path):
    arrival_times = {
        "late": june(3, 23, 59, 59, 900_000),
        "early": june(3),
        "next day": june(4),
        "undated": None,
    }
    rows = [
        {"id": key, "inserted_at": timestamp}
        for key, timestamp in arrival_times.items()
    ]
    return parquet(tmp_path / "log.parquet", rows * 2, ACCOUNTS.log_schema)


def stage(spark, log, table, partition, window, **options):
    settings = {
        "partition_col": "ds",
        "timestamp_col": "inserted_at",
        "surrogate_col": "row_id",
        **options,
    }
    staging.historic_load(
        spark,
        src_table=log,
        dst_table=table,
        partition=partition,
        ts_from=window[0],
        ts_to=window[1],
        **settings,
    )
    return read_table(spark, table)


def test_rerun_overwrites_partition_and_empty_window_is_noop(spark, log, new_table):
    table = new_table()
    original_files = list_data_files(stage(spark, log, table, "20240604", JUNE_4))
    stage(spark, log, table, "20240603", (JUNE_3[0], JUNE_4[1]))
    stage(spark, log, table, "20240603", JUNE_3)
    result_df = stage(spark, log, table, "20240604", JUNE_9)
    assert to_multiset(result_df, "ds", "id") == {
        ("20240603", "early"): 2,
        ("20240603", "late"): 2,
        ("20240604", "next day"): 2,
    }
    assert original_files < list_data_files(result_df)
    assert_ids_follow_arrival(result_df)


def test_restaging_replaces_partition_value_and_row_ids(spark, tmp_path):
    source = parquet(
        tmp_path / "old.parquet",
        [make_staged_row(-7, "INSERT", "a", ds="old")],
        STAGE_SCHEMA,
    )
    result_df = stage(
        spark, source, str(tmp_path / "new"), "0001", JUNE_3, gapless=True
    )
    assert result_df.columns == STAGE_SCHEMA.names
    assert to_multiset(result_df, "ds", "row_id") == {("0001", 0): 1}


@pytest.mark.parametrize(
    ("layout", "day_col", "days_read"),
    [("%F", "day", 1), ("%Y%m%d", "day", 1), ("%d", None, 20)],
)
def test_log_is_scanned_once_with_partition_pruning(
    spark, tmp_path, either_path, layout, day_col, days_read
):
    log = tmp_path / "log"
    for day in map(june, range(1, 21)):
        parquet(
            log / f"day={day:{layout}}" / "0.parquet",
            [{"inserted_at": day}] * 10,
            ACCOUNTS.log_schema,
        )
    with capture_task_metrics(spark) as metrics:
        result_df = stage(
            spark,
            str(log),
            str(tmp_path / "stage"),
            "20240603",
            JUNE_3,
            log_day_col=day_col,
        )
    num_slice_passes = 3
    assert result_df.count() == 10
    assert metrics.rows_read <= 10 * (days_read + num_slice_passes)


def test_additional_partition_columns_narrow_overwrite_scope(spark, log, new_table):
    table = new_table()
    existing_rows = [
        make_staged_row(7, "INSERT", key, "20240603") for key in ("early", "other")
    ]
    overwrite_partitions(
        create_df(spark, existing_rows, STAGE_SCHEMA), table, "id", "ds"
    )
    result_df = stage(spark, log, table, "20240603", JUNE_3)
    assert to_multiset(result_df, "id", "rowkind") == {
        ("early", None): 2,
        ("late", None): 2,
        ("other", "INSERT"): 1,
    }


def test_purge_retains_recent_and_unstaged_rows(spark, log, tmp_path, new_table):
    table = new_table()
    staged_rows = [
        make_staged_row(0, None, "early"),
        make_staged_row(1, None, "next day", inserted_at=june(4)),
    ]
    replace_table(read_table(spark, log), table)
    stage_table = parquet(tmp_path / "stage.parquet", staged_rows, STAGE_SCHEMA)
    for _ in range(2):
        staging.purge_log(
            spark, log_table=table, stage_table=stage_table, arrived_before=june(4)
        )
        assert to_multiset(read_table(spark, table), "id") == {
            ("late",): 2,
            ("next day",): 2,
            ("undated",): 2,
        }


@pytest.mark.parametrize("by_backfill", [False, True])
def test_skewed_duplicates_are_staged_across_multiple_tasks(
    spark, tmp_path, by_backfill
):
    runs_table = parquet(
        tmp_path / "runs.parquet", [(1, "20240603", *JUNE_3)], RUNS_SCHEMA
    )
    log = str(tmp_path / "log")
    table = str(tmp_path / "stage")
    for part in range(6):
        parquet(
            tmp_path / "log" / f"{part}.parquet",
            [{"id": "a", "inserted_at": june(3)}] * 500,
            ACCOUNTS.log_schema,
        )
    with (
        session_setting(spark, HOT_KEY_ROWS_SETTING, "1000"),
        session_setting(spark, "spark.sql.files.minPartitionNum", "6"),
    ):
        if by_backfill:
            staging.backfill(
                spark, src_table=log, runs_table=runs_table, dst_table=table
            )
        else:
            stage(spark, log, table, "20240603", JUNE_3)
    result_df = read_table(spark, table)
    assert max(to_multiset(result_df.select(input_file_name())).values()) <= 1000
    assert result_df.count() == 3000
    assert_ids_follow_arrival(result_df)


def test_backfill_matches_sequential_runs_and_is_idempotent(spark, log, tmp_path):
    runs = [
        (1, "a", *JUNE_4),
        (2, "a", *JUNE_3),
        (3, "a", *JUNE_9),
        (4, "b", JUNE_3[1], JUNE_4[0]),
        (5, "kept", JUNE_4[1], JUNE_3[0]),
    ]
    runs_table = parquet(tmp_path / "runs.parquet", runs[::-1], RUNS_SCHEMA)
    backfill_table = str(tmp_path / "together")
    sequential_table = str(tmp_path / "in_turn")
    for table in (backfill_table, sequential_table):
        existing_rows = [
            make_staged_row(5, "INSERT", "old", ds=ds) for ds in ("a", "kept")
        ]
        overwrite_partitions(create_df(spark, existing_rows, STAGE_SCHEMA), table, "ds")
    retained_files = {
        file
        for file in list_data_files(read_table(spark, backfill_table))
        if "ds=kept" in file
    }

    for _, ds, *window in runs:
        stage(spark, log, sequential_table, ds, window)
    for _ in range(2):
        staging.backfill(
            spark, src_table=log, runs_table=runs_table, dst_table=backfill_table
        )

    result_df = read_table(spark, backfill_table)
    assert to_multiset(result_df.drop("row_id")) == to_multiset(
        read_table(spark, sequential_table).drop("row_id")
    )
    assert retained_files < list_data_files(result_df)
    assert_ids_follow_arrival(result_df)


def test_gapless_ids_are_independent_of_input_partitioning(
    spark, made_up_tables, tmp_path, split_keys
):
    log = f"{made_up_tables}/accounts_log.parquet"
    repartitioned_log = str(tmp_path / "scattered")
    spark.read.parquet(log).repartition(5).write.parquet(repartitioned_log)
    results = []
    for source in (log, repartitioned_log):
        staging.stage_all_days(
            spark, "accounts", src_table=source, dst_table=str(tmp_path / "stage")
        )
        results.append(to_multiset(read_table(spark, str(tmp_path / "stage"))))
    assert results[0] == results[1]


def test_consolidate_rerun_overwrites_monthly_partitions(spark, tmp_path):
    rows = [
        make_staged_row(1, "UPDATE", "a", ds="20240603"),
        make_staged_row(8, "UPDATE", "a", ds="20240604"),
    ]
    daily_table = parquet(tmp_path / "daily.parquet", rows, STAGE_SCHEMA)
    monthly_table = str(tmp_path / "monthly")
    for _ in range(2):
        staging.consolidate(spark, src_table=daily_table, dst_table=monthly_table)
    assert to_multiset(read_table(spark, monthly_table), "ds", "id") == {
        ("202406", "a"): 1
    }
    with pytest.raises(ValueError, match="table of their own"):
        staging.consolidate(spark, src_table=monthly_table, dst_table=monthly_table)


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, made_up_tables, tmp_path
):
    source = f"{made_up_tables}/accounts_stage.parquet"
    accepted_table = str(tmp_path / "accepted")
    quarantine_table = str(tmp_path / "quarantine")
    staging.quality_filter(
        spark,
        src_table=source,
        dst_table=accepted_table,
        quarantine_table=quarantine_table,
    )
    rejected_df = read_table(spark, quarantine_table)
    assert ("ok",) not in to_multiset(rejected_df, "verdict")
    assert to_multiset(read_table(spark, accepted_table)) + to_multiset(
        rejected_df.drop("verdict")
    ) == to_multiset(read_table(spark, source))


def test_revalidating_one_partition_preserves_other_quarantine_partitions(
    spark, tmp_path, new_table
):
    partitions = ["2024/06/03", "2024/06/04"]
    outputs = {"dst_table": new_table(), "quarantine_table": new_table()}
    valid_rows = [
        make_staged_row(
            1, "INSERT", "a", ds, created_on=june(1), last_updated_on=june(2)
        )
        for ds in partitions
    ]
    invalid_table = parquet(
        tmp_path / "broken.parquet",
        [{**row, "id": None} for row in valid_rows],
        STAGE_SCHEMA,
    )
    corrected_table = parquet(tmp_path / "mended.parquet", valid_rows, STAGE_SCHEMA)
    staging.quality_filter(spark, src_table=invalid_table, **outputs)
    staging.quality_filter(
        spark, src_table=corrected_table, **outputs, partition=partitions[0]
    )
    assert to_multiset(read_table(spark, outputs["dst_table"]), "ds") == {
        (partitions[0],): 1
    }
    assert to_multiset(
        read_table(spark, outputs["quarantine_table"]), "ds", "verdict"
    ) == {(partitions[1], "missing_id"): 1}


def test_rows_that_fail_casting_are_quarantined_with_raw_values(spark, tmp_path):
    # The malformed values are synthetic test data.
    rows = [
        {"id": "good", "points": "+07"},
        {"id": "bad", "points": "1,000", "last_updated_on": "2023-02-29"},
    ]
    source = parquet(
        tmp_path / "text.parquet",
        rows,
        ", ".join(f"{name} string" for name in ACCOUNTS.columns),
    )
    typed_table = str(tmp_path / "typed")
    quarantine_table = str(tmp_path / "quarantine")
    staging.import_text(
        spark,
        "accounts",
        src_table=source,
        dst_table=typed_table,
        quarantine_table=quarantine_table,
    )
    assert to_multiset(read_table(spark, typed_table), "id", "points") == {
        ("good", 7): 1
    }
    assert to_multiset(
        read_table(spark, quarantine_table), "points", "last_updated_on", "bad_columns"
    ) == {("1,000", "2023-02-29", "points,last_updated_on"): 1}
