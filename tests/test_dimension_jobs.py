import itertools
import uuid
from datetime import UTC, date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, unix_seconds

from dimwright.functions.times import day_bounds
from dimwright.operators.progress import RestagedError
from dimwright.plans import daily, dimension, maintenance, staging
from dimwright.queries import loading
from dimwright.sources.catalog import CatalogTable
from dimwright.sources.dimension import DimensionTable
from dimwright.sources.stored import CLOSED
from dimwright.sources.tables import (
    open_table,
    overwrite_partitions,
    read_table,
    replace_table,
)
from dimwright.specs import ACCOUNTS, OPEN_EXPIRATION, STORES
from tests import one_by_one
from tests.helpers import (
    STAGE_SCHEMA,
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    list_data_files,
    create_df,
    june,
    parquet,
    make_staged_row,
    stop,
    make_dimension_row,
)

EXISTING_ROWS = [
    make_dimension_row("a", june(1), points=0),
    make_dimension_row("a", june(1), june(1)),
    make_dimension_row("b", june(1), row_indicator=None),
]
CHANGES = [
    make_staged_row(0, "UPDATE", "a", points=1),
    make_staged_row(10, "INSERT", "b", points=2),
    make_staged_row(2**33, "UPDATE", "a", points=3),
    make_staged_row(2**34, "DELETE", "b"),
    make_staged_row(0, "UPDATE", "b", ds="20240604", inserted_at=june(4), points=4),
    make_staged_row(0, "UPDATE", "a", ds="20240605", inserted_at=june(5), points=5),
]


@pytest.fixture
def stage(tmp_path):
    return parquet(tmp_path / "stage.parquet", CHANGES, STAGE_SCHEMA)


@pytest.fixture
def target(spark, new_table):
    table = new_table()
    replace_table(create_df(spark, EXISTING_ROWS, ACCOUNTS.schema), table)
    return table


def run_incremental_load(spark, stage, target, name="accounts", **options):
    defaults = {
        "index_col": "row_id",
        "partition": "20240603",
        "load_time": june(4),
        "preview": False,
    }
    dimension.incremental_load(
        spark,
        name,
        src_table=stage,
        dst_table=target,
        row_kind_col="rowkind",
        partition_col="ds",
        **defaults | options,
    )


def expected_dimension(*load_times, mode="versions"):
    """Return the expected dimension rows after applying the leading CHANGES, one per given load time."""
    timestamped_changes = [
        {**change, "at": load_time}
        for change, load_time in zip(CHANGES, load_times, strict=False)
    ]
    return one_by_one.apply_changes_sequentially(
        EXISTING_ROWS, timestamped_changes, mode
    )[0]


def test_range_loads_apply_each_change_exactly_once(spark, stage, target):
    run_incremental_load(spark, stage, target, start=0, end=10)
    run_incremental_load(
        spark, stage, target, start=10, load_time=june(4, 1), publish=False
    )
    assert_same_rows(read_table(spark, target), expected_dimension(june(4)))

    run_incremental_load(spark, stage, target, start=0, load_time=june(4, 2))
    run_incremental_load(spark, stage, target, start=10, load_time=june(4, 3))
    run_incremental_load(
        spark, stage, target, start=11, end=2**34, load_time=june(4, 4)
    )
    assert_same_rows(
        read_table(spark, target), expected_dimension(june(4), june(4, 2), june(4, 2))
    )
    applied_ranges = dimension.applied_ranges(
        spark, "accounts", dim_table=target
    ).collect()
    assert [(load.first, load.last, load.rows) for load in applied_ranges] == [
        ("10", str(2**34), 3),
        ("0", "0", 1),
    ]


def test_rejects_partition_restaged_after_load(spark, tmp_path):
    stage = str(tmp_path / "stage")
    target = str(tmp_path / "dimension")
    changes_df = create_df(spark, CHANGES, STAGE_SCHEMA)
    overwrite_partitions(changes_df, stage, "ds")
    run_incremental_load(spark, stage, target)
    loaded_rows = to_multiset(read_table(spark, target))

    overwrite_partitions(
        changes_df.withColumn("row_id", col("row_id") * 3), stage, "ds"
    )
    with pytest.raises(RestagedError, match="4 changes of partition 20240603"):
        run_incremental_load(spark, stage, target)
    maintenance.rollback(spark, "accounts", dim_table=target, before=june(4))
    run_incremental_load(spark, stage, target)
    assert to_multiset(read_table(spark, target)) == loaded_rows


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"name": "riders"}, "unknown dimension"),
        ({"mode": "merge"}, "unknown mode"),
        ({"mode": "change-time"}, "needs a quarantine"),
        ({"partition": None}, "together"),
        ({"index_col": "inserted_at", "start": "soon"}, "isoformat"),
        ({"name": "stores"}, "missing columns"),
    ],
)
def test_rejects_invalid_arguments_before_writing(
    spark, stage, tmp_path, options, complaint
):
    with pytest.raises(ValueError, match=complaint):
        run_incremental_load(spark, stage, str(tmp_path / "dimension"), **options)
    assert not (tmp_path / "dimension").exists()


def test_preview_shows_staged_changes_then_business_columns(
    spark, stage, tmp_path, capsys
):
    run_incremental_load(spark, stage, str(tmp_path / "dimension"), preview=True)
    headers = [
        line.replace(" ", "")
        for line in capsys.readouterr().out.splitlines()
        if "nickname" in line
    ]
    assert [header.strip("|").split("|") for header in headers] == [
        STAGE_SCHEMA.names,
        ACCOUNTS.columns,
    ]


def test_registered_folder_load_does_not_rewrite_closed_rows_or_original_table(
    spark, stage, tmp_path
):
    original_table = parquet(
        tmp_path / "original.parquet", EXISTING_ROWS, ACCOUNTS.schema
    )
    folder = str(tmp_path / "dimension")
    table_name = f"accounts_{uuid.uuid4().hex}"
    dimension.adopt(spark, "accounts", src_table=original_table, dst_folder=folder)
    dimension.name_dimension(spark, folder=folder, name=table_name)

    run_incremental_load(spark, stage, table_name)
    closed_files = list_data_files(
        DimensionTable(spark, table_name, ACCOUNTS).read([CLOSED])
    )
    run_incremental_load(spark, stage, folder, partition="20240604", load_time=june(5))

    assert closed_files and closed_files < list_data_files(read_table(spark, folder))
    assert_same_rows(
        spark.sql(f"SELECT * FROM {table_name}"),
        expected_dimension(*[june(4)] * 4, june(5)),
    )
    assert_same_rows(read_table(spark, original_table), EXISTING_ROWS)
    with pytest.raises(ValueError, match="already holds a table"):
        dimension.adopt(spark, "accounts", src_table=original_table, dst_folder=folder)


def test_adopt_preserves_load_history(spark, stage, target, tmp_path):
    folder = str(tmp_path / "adopted")
    run_incremental_load(spark, stage, target, end=10)
    dimension.adopt(spark, "accounts", src_table=target, dst_folder=folder)
    run_incremental_load(spark, stage, folder)
    assert_same_rows(read_table(spark, folder), expected_dimension(*[june(4)] * 4))
    with pytest.raises(ValueError, match="loaded by partition"):
        dimension.incremental_load(
            spark,
            "accounts",
            src_table=stage,
            dst_table=folder,
            row_kind_col="rowkind",
            index_col="row_id",
        )


def test_catalog_load_recovers_from_crash_without_rewriting_closed_rows(
    spark, stage, monkeypatch
):
    table_name = f"accounts_{uuid.uuid4().hex}"
    original_append = CatalogTable._append_once
    replace_table(create_df(spark, EXISTING_ROWS, ACCOUNTS.schema), table_name)
    closed_files = {
        file
        for file in list_data_files(spark.table(table_name))
        if "row_indicator=true" not in file
    }

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            CatalogTable, "_append_once", lambda *args: stop(original_append(*args))
        )
        run_incremental_load(spark, stage, table_name)
    run_incremental_load(spark, stage, table_name)

    assert closed_files and closed_files < list_data_files(spark.table(table_name))
    assert_same_rows(spark.table(table_name), expected_dimension(*[june(4)] * 4))


def test_deleting_last_active_key_leaves_no_current_rows(spark, tmp_path, target):
    stage = parquet(
        tmp_path / "deletes.parquet", [make_staged_row(0, "DELETE", "a")], STAGE_SCHEMA
    )
    run_incremental_load(spark, stage, target, mode="deletes")
    assert_same_rows(
        read_table(spark, target),
        [make_dimension_row("a", june(1), june(4), points=0), *EXISTING_ROWS[1:]],
    )


def test_catalog_load_preserves_column_order_types_and_extra_columns(spark, stage):
    table_name = f"accounts_{uuid.uuid4().hex}"
    column_defs = [
        f"{field.name} {field.dataType.simpleString().removesuffix('_ntz')}"
        for field in ACCOUNTS.schema
    ]
    spark.sql(
        f"CREATE TABLE {table_name} (remark string, {', '.join(reversed(column_defs))}) USING orc PARTITIONED BY (rank)"
    )
    run_incremental_load(spark, stage, table_name, end=10)
    result_df = spark.table(table_name).select(
        "remark", "id", "points", unix_seconds("row_effective")
    )
    assert to_multiset(result_df) == {(None, "a", 1, 1717459200): 1}


def test_inserts_only_mode_does_not_rewrite_existing_files(spark, stage, target):
    existing_files = list_data_files(read_table(spark, target))
    for _ in range(2):
        run_incremental_load(spark, stage, target, mode="inserts-only")
    assert existing_files < list_data_files(read_table(spark, target))
    assert_same_rows(
        read_table(spark, target),
        [*EXISTING_ROWS, make_dimension_row("b", june(4), points=2)],
    )


def test_quarantines_out_of_order_and_incomplete_changes(spark, tmp_path):
    events = [("a", june(3)), ("a", june(2)), ("a", None), (None, june(3))]
    changes = [
        make_staged_row(row_id, "UPDATE", key, last_updated_on=time)
        for row_id, (key, time) in enumerate(events)
    ]
    stage = parquet(tmp_path / "stage.parquet", changes, STAGE_SCHEMA)
    target = str(tmp_path / "dimension")
    run_incremental_load(
        spark,
        stage,
        target,
        mode="change-time",
        quarantine_table=str(tmp_path / "quarantine"),
    )
    assert to_multiset(
        read_table(spark, target), "row_effective", "row_expiration"
    ) == {(june(3), OPEN_EXPIRATION): 1}
    assert set(
        to_multiset(
            read_table(spark, str(tmp_path / "quarantine")), "row_id", "refusal"
        )
    ) == {
        (1, "before_current_version"),
        (2, "missing_time"),
        (3, "missing_key"),
    }


def test_catch_up_resumes_partial_day_and_matches_daily_loads(spark, stage, target):
    run_incremental_load(spark, stage, target, end=10)
    for _ in range(2):
        dimension.catch_up(
            spark, "accounts", src_table=stage, dst_table=target, since=date(2024, 6, 3)
        )
    run_incremental_load(spark, stage, target, partition="20240605")
    assert_same_rows(
        read_table(spark, target), expected_dimension(*[june(4)] * 4, june(5), june(6))
    )


def test_catch_up_skips_invalid_date_partitions_and_loads_max_date(spark, tmp_path):
    changes = [
        make_staged_row(0, "INSERT", ds, ds=ds)
        for ds in ("20240602", "20240631", "20240603 ", "later", "99991231")
    ]
    stage = parquet(tmp_path / "stage.parquet", changes, STAGE_SCHEMA)
    target = str(tmp_path / "dimension")
    dimension.catch_up(
        spark, "accounts", src_table=stage, dst_table=target, since=date(2024, 6, 3)
    )
    assert to_multiset(read_table(spark, target), "id") == {("99991231",): 1}


def test_initial_load_and_export_sync_are_idempotent(spark, tmp_path, new_table):
    table = new_table()
    schema = ACCOUNTS.schema[: len(ACCOUNTS.columns)]
    first_export = parquet(
        tmp_path / "first.parquet",
        [{"id": "same"}, {"id": "edited"}, {"id": "gone"}],
        schema,
    )
    second_export = parquet(
        tmp_path / "second.parquet",
        [{"id": "same"}, {"id": "edited", "points": 1}],
        schema,
    )
    for hour in range(2):
        dimension.initial_load(
            spark,
            "accounts",
            src_table=first_export,
            dst_table=table,
            load_time=june(1, hour),
        )
    for hour in range(2):
        dimension.sync_with_export(
            spark,
            "accounts",
            src_table=second_export,
            dst_table=table,
            load_time=june(2, hour),
        )
    assert_same_rows(
        read_table(spark, table),
        [
            make_dimension_row("same", june(1)),
            make_dimension_row("edited", june(1), june(2)),
            make_dimension_row("edited", june(2), points=1),
            make_dimension_row("gone", june(1), june(2)),
        ],
    )


@pytest.mark.parametrize("failing_step", ["historic_load", "incremental_load"])
def test_daily_load_resumes_after_step_failure(
    spark, tmp_path, new_table, monkeypatch, failing_step
):
    log_rows = [
        {**change, "inserted_at": change["inserted_at"].replace(hour=n)}
        for n, change in enumerate(CHANGES)
    ]
    log_table = parquet(tmp_path / "log.parquet", log_rows[::-1], ACCOUNTS.log_schema)
    target = new_table()
    open_table(spark, target).write(
        create_df(spark, EXISTING_ROWS, ACCOUNTS.schema), replace=None
    )
    tables = {"log_table": log_table, "stage_table": new_table(), "dim_table": target}
    date_range = {"first_date": date(2024, 6, 3), "last_date": date(2024, 6, 6)}

    daily.daily_load(spark, "accounts", **tables, run_date=date(2024, 6, 3))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(daily, failing_step, stop)
        daily.daily_load(spark, "accounts", **tables, run_date=date(2024, 6, 4))
    assert_same_rows(read_table(spark, target), expected_dimension(*[june(4)] * 4))

    daily.load_days(spark, "accounts", **tables, **date_range)
    assert_same_rows(
        read_table(spark, target), expected_dimension(*[june(4)] * 4, june(5), june(6))
    )
    assert to_multiset(read_table(spark, tables["stage_table"]), "ds") == to_multiset(
        CHANGES, "ds"
    )


@pytest.mark.parametrize("gapless", [False, True])
def test_load_after_restaging_applies_changes_exactly_once_or_raises(
    spark, tmp_path, gapless
):
    stage, target, (day_start, _) = (
        str(tmp_path / "stage"),
        str(tmp_path / "dimension"),
        day_bounds(date(2024, 6, 3)),
    )

    def restage(first_hour, last_hour, nickname=None):
        rows = [
            make_staged_row(
                0, "INSERT", str(hour), inserted_at=june(3, hour), nickname=nickname
            )
            for hour in range(6)
        ]
        log_table = parquet(tmp_path / f"{nickname}.parquet", rows, ACCOUNTS.log_schema)
        window = {
            "ts_from": day_start + 3600 * first_hour,
            "ts_to": day_start + 3600 * last_hour,
            "gapless": gapless,
        }
        columns = {
            "partition_col": "ds",
            "timestamp_col": "inserted_at",
            "surrogate_col": "row_id",
        }
        staging.historic_load(
            spark,
            src_table=log_table,
            dst_table=stage,
            partition="20240603",
            **window,
            **columns,
        )

    restage(2, 3)
    run_incremental_load(spark, stage, target)
    for conflicting_args in [(0, 5), (2, 3, "edited")]:
        restage(*conflicting_args)
        for start in (0, 2):
            with pytest.raises(RestagedError):
                run_incremental_load(spark, stage, target, start=start)
    restage(2, 5)
    run_incremental_load(spark, stage, target)
    assert sorted(to_multiset(read_table(spark, target), "id").elements()) == [
        ("2",),
        ("3",),
        ("4",),
        ("5",),
    ]


def append_and_load_store_changes(
    spark, tmp_path, target, rows, index_type="long", **options
):
    """Append (index, store_id, store_name) rows to an unpartitioned change table and run an incremental load."""
    schema = f"position {index_type}, kind string, {STORES.schema[: len(STORES.columns)].toDDL()}"
    changes = [
        {"position": index, "kind": "UPDATE", "store_id": key, "store_name": name}
        for index, key, name in rows
    ]
    parquet(tmp_path / "changes" / f"{uuid.uuid4().hex}.parquet", changes, schema)
    load_args = {
        "src_table": str(tmp_path / "changes"),
        "dst_table": target,
        "preview": False,
    }
    dimension.incremental_load(
        spark,
        "stores",
        **load_args,
        row_kind_col="kind",
        index_col="position",
        **options,
    )
    return sorted(
        to_multiset(read_table(spark, target), "store_name", "row_indicator").elements()
    )


@pytest.mark.parametrize("start", [0, 3])
def test_late_changes_apply_once_without_superseding_newer_versions(
    spark, tmp_path, start
):
    target = str(tmp_path / "dimension")
    append_and_load_store_changes(
        spark, tmp_path, target, [(1, 1, "a"), (2, 2, "b"), (5, 2, "e")]
    )
    expected = [
        ("a", False),
        ("b", False),
        ("c", True),
        ("d", False),
        ("e", True),
        ("f", True),
    ]
    assert (
        append_and_load_store_changes(
            spark,
            tmp_path,
            target,
            [(3, 1, "c"), (4, 2, "d"), (6, 3, "f")],
            start=start,
        )
        == expected
    )
    assert append_and_load_store_changes(spark, tmp_path, target, []) == expected


@pytest.mark.parametrize(
    ("index_type", "indexes", "between"),
    [
        ("decimal(30,1)", [Decimal("9.5"), Decimal("1E+25")], "9.54"),
        (
            "timestamp",
            [june(3, 0, 0, 0, n).replace(tzinfo=UTC) for n in (1, 2)],
            "2024-06-03 00:00:00.000002",
        ),
        ("date", [date(2024, 6, 3), date(2024, 6, 4)], june(3, 12)),
        ("float", [0.1, 0.3], 0.2),
        ("binary", [b"\x0a", b"\xf0\x01"], "f0"),
    ],
)
def test_load_resumes_with_any_orderable_index_type(
    spark, tmp_path, index_type, indexes, between
):
    target = str(tmp_path / "dimension")
    rows = list(zip(indexes, (1, 1), "ba", strict=True))
    assert append_and_load_store_changes(
        spark, tmp_path, target, rows, index_type, end=between
    ) == [("b", True)]
    for _ in range(2):
        assert append_and_load_store_changes(
            spark, tmp_path, target, [], index_type
        ) == [("a", True), ("b", False)]


@pytest.mark.parametrize(
    "mode",
    [
        "versions",
        "deletes",
        "skip-unchanged",
        "inserts-only",
        "overwrite",
        "change-time",
    ],
)
def test_rollback_and_reload_create_no_duplicates_in_any_mode(spark, tmp_path, mode):
    changes = [
        make_staged_row(
            n, "UPDATE" if n else "INSERT", "a", last_updated_on=june(3, n), points=n
        )
        for n in range(2)
    ]
    stage = parquet(tmp_path / "stage.parquet", changes, STAGE_SCHEMA)
    target = str(tmp_path / "dimension")
    options = {
        "mode": mode,
        "quarantine_table": (
            str(tmp_path / "quarantine") if mode == "change-time" else None
        ),
    }
    run_incremental_load(spark, stage, target, **options)
    loaded_rows = to_multiset(read_table(spark, target))
    if mode in ("overwrite", "change-time"):
        with pytest.raises(ValueError, match="cannot be rolled back"):
            maintenance.rollback(spark, "accounts", dim_table=target, before=june(4))
    else:
        maintenance.rollback(spark, "accounts", dim_table=target, before=june(4))
    run_incremental_load(spark, stage, target, **options)
    assert to_multiset(read_table(spark, target)) == loaded_rows


@pytest.mark.parametrize(
    "layout", ["", "PARTITIONED BY (row_indicator)", "PARTITIONED BY (row_expiration)"]
)
def test_task_failure_in_any_insert_leaves_catalog_table_unchanged(
    spark, stage, monkeypatch, layout
):
    table_name = f"accounts_{uuid.uuid4().hex}"
    original_insert = DataFrameWriter.insertInto
    spark.sql(
        f"CREATE TABLE {table_name} ({ACCOUNTS.schema.toDDL()}) USING parquet {layout}"
    )
    create_df(spark, EXISTING_ROWS, ACCOUNTS.schema).select(
        *spark.table(table_name).columns
    ).write.insertInto(table_name)

    def make_failing_insert(fail_after):
        call_counter = itertools.count()

        def insert_or_fail(writer, *args, **kwargs):
            failing_df = writer._df.where(
                "assert_true(rand() < 0.0 * length(id), 'broken on purpose') IS NULL"
            )
            original_insert(
                writer if next(call_counter) < fail_after else failing_df.write,
                *args,
                **kwargs,
            )

        return insert_or_fail

    for fail_after in range(2 if "row_indicator" in layout else 1):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="broken on purpose"
        ):
            patch.setattr(
                DataFrameWriter, "insertInto", make_failing_insert(fail_after)
            )
            run_incremental_load(spark, stage, table_name)
        assert_same_rows(spark.newSession().table(table_name), EXISTING_ROWS)
    run_incremental_load(spark, stage, table_name)
    assert_same_rows(spark.table(table_name), expected_dimension(*[june(4)] * 4))
    assert not any(
        "checkpoints" in file for file in list_data_files(spark.table(table_name))
    )


def test_reprocess_day_matches_full_day_loads_and_is_idempotent(
    spark, tmp_path, new_table
):
    log_rows = [
        {**change, "inserted_at": change["inserted_at"].replace(hour=n)}
        for n, change in enumerate(CHANGES)
    ]
    log_table = parquet(tmp_path / "log.parquet", log_rows, ACCOUNTS.log_schema)
    report_table = new_table()
    run_date = date(2024, 6, 3)
    tables = {
        "log_table": log_table,
        "stage_table": new_table(),
        "dim_table": new_table(),
    }
    future_row = make_dimension_row("c", june(20), june(21))
    replace_table(
        create_df(spark, [*EXISTING_ROWS, future_row], ACCOUNTS.schema),
        tables["dim_table"],
    )
    daily.daily_load(
        spark,
        "accounts",
        **tables,
        run_date=run_date,
        ts_from=day_bounds(run_date)[0] + 2 * 3600,
    )
    daily.daily_load(spark, "accounts", **tables, run_date=date(2024, 6, 4))
    next_day_files = {
        file
        for file in list_data_files(read_table(spark, tables["stage_table"]))
        if "=20240604" in file
    }

    for expected_diff in ({("a", 1, june(4), 1): 1, ("b", 2, june(5), 1): 1}, {}):
        daily.reprocess_day(
            spark, "accounts", **tables, report_table=report_table, run_date=run_date
        )
        assert (
            to_multiset(
                read_table(spark, report_table),
                "id",
                "points",
                "row_expiration",
                "copies_added",
            )
            == expected_diff
        )
        assert_same_rows(
            read_table(spark, tables["dim_table"]),
            [*expected_dimension(*[june(4)] * 4, june(5)), future_row],
        )
    assert next_day_files < list_data_files(read_table(spark, tables["stage_table"]))

    maintenance.repair(spark, "accounts", dim_table=tables["dim_table"])
    with pytest.raises(ValueError, match="another job has rewritten"):
        daily.reprocess_day(
            spark, "accounts", **tables, report_table=report_table, run_date=run_date
        )


def test_daily_load_reprocess_matches_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert_matches_sql(
        loading.daily_load_reprocess(spark, folder),
        folder,
        loading.DAILY_LOAD_REPROCESS_SQL,
    )
