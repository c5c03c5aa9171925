from datetime import datetime
from pathlib import Path

import pytest

from dimwright.plans import dimension, history, maintenance, publishing
from dimwright.plans.revision import HistoryRevision
from dimwright.sources.dimension import DimensionTable
from dimwright.sources.tables import read_table, replace_table
from dimwright.specs import ACCOUNTS, ORDERS_SCHEMA
from tests.helpers import (
    STAGE_SCHEMA,
    SimulatedCrash,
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


def create_table_with_rows(spark, table, rows):
    replace_table(create_df(spark, rows, ACCOUNTS.schema), table)
    return table


@pytest.mark.parametrize(
    ("job", "options"),
    [(maintenance.rollback, {"before": june(3)}), (maintenance.remove_replays, {})],
    ids=["rollback", "remove_replays"],
)
def test_maintenance_job_is_idempotent(spark, made_up_tables, new_table, job, options):
    table = new_table()
    original_df = read_table(spark, f"{made_up_tables}/accounts_dim.parquet")
    replace_table(original_df, table)
    job(spark, "accounts", dim_table=table, **options)
    first_run_rows = to_multiset(read_table(spark, table))
    job(spark, "accounts", dim_table=table, **options)
    assert (
        to_multiset(read_table(spark, table))
        == first_run_rows
        != to_multiset(original_df)
    )


def test_repair_raises_on_missing_dimension_table(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing has been committed"):
        maintenance.repair(spark, "accounts", dim_table=str(tmp_path / "mistyped"))


def test_archive_crash_does_not_lose_or_duplicate_rows(spark, new_table, monkeypatch):
    expirations = [
        datetime(2024, 4, 10),
        datetime(2024, 4, 20),
        datetime(2024, 5, 5),
        june(1),
    ]
    rows = [
        make_dimension_row("a", datetime(2024, 4, 1), expiration)
        for expiration in expirations
    ] * 2
    rows += [
        make_dimension_row("a", june(1)),
        make_dimension_row(
            "b", datetime(2024, 4, 1), expirations[0], row_indicator=None
        ),
    ]
    tables = {
        "dim_table": create_table_with_rows(spark, new_table(), rows),
        "archive_table": new_table(),
    }

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(DimensionTable, "write", stop)
        maintenance.archive(
            spark, "accounts", **tables, closed_before=datetime(2024, 4, 15)
        )
    assert_same_rows(maintenance.read_with_archive(spark, "accounts", **tables), rows)

    maintenance.archive(spark, "accounts", **tables, closed_before=june(1))
    assert_same_rows(
        maintenance.read_with_archive(spark, "accounts", **tables).drop(
            "archive_month"
        ),
        rows,
    )
    assert to_multiset(read_table(spark, tables["archive_table"]), "archive_month") == {
        ("202404",): 4,
        ("202405",): 2,
    }


def test_erase_deleted_removes_pii_and_loads_resume_on_erased_copies(spark, tmp_path):
    # The contact details are synthetic test data.
    pii = {
        "email": "x@made.test",
        "nickname": "x",
        "phone_number": "+999-1",
        "virtual_number": "+999-50",
    }
    events = [
        ("INSERT", "gone"),
        ("INSERT", "stays"),
        ("DELETE", "gone"),
        ("UPDATE", "stays"),
    ]
    changes = [
        make_staged_row(n, kind, key, inserted_at=june(3, n), **pii)
        for n, (kind, key) in enumerate(events)
    ]
    source_tables = {
        "log_table": parquet(tmp_path / "log.parquet", changes, ACCOUNTS.log_schema),
        "stage_table": parquet(tmp_path / "stage.parquet", changes, STAGE_SCHEMA),
        "dim_table": str(tmp_path / "dimension"),
    }
    erased_tables = {
        f"dst_{name}": str(tmp_path / f"erased_{name}") for name in source_tables
    }
    options = {"row_kind_col": "rowkind", "index_col": "row_id", "preview": False}

    dimension.incremental_load(
        spark,
        "accounts",
        src_table=source_tables["stage_table"],
        dst_table=source_tables["dim_table"],
        end=3,
        **options,
    )
    maintenance.erase_deleted(spark, "accounts", **source_tables, **erased_tables)
    dimension.incremental_load(
        spark,
        "accounts",
        src_table=erased_tables["dst_stage_table"],
        dst_table=erased_tables["dst_dim_table"],
        **options,
    )

    for table in erased_tables.values():
        actual = set(to_multiset(read_table(spark, table), "id", *pii))
        assert actual == {("gone", None, None, None, None), ("stays", *pii.values())}
    assert (
        read_table(spark, erased_tables["dst_stage_table"]).columns
        == STAGE_SCHEMA.names
    )
    current_flags = to_multiset(
        read_table(spark, erased_tables["dst_dim_table"]), "id", "row_indicator"
    )
    assert current_flags == {("gone", True): 1, ("stays", False): 1, ("stays", True): 1}


def test_erase_deleted_covers_archive_and_later_archiving_appends_to_copy(
    spark, tmp_path
):
    rows = [
        make_dimension_row(
            "gone", june(day), june(day + 1), nickname="made up for the test"
        )
        for day in (1, 2)
    ]
    delete_rows = [make_staged_row(0, "DELETE", "gone")]
    history_tables = {
        "dim_table": create_table_with_rows(spark, f"{tmp_path}/dimension", rows),
        "archive_table": f"{tmp_path}/archive",
    }
    source_tables = {
        "log_table": parquet(
            tmp_path / "log.parquet", delete_rows, ACCOUNTS.log_schema
        ),
        "stage_table": parquet(tmp_path / "stage.parquet", delete_rows, STAGE_SCHEMA),
        **history_tables,
    }
    erased_tables = {
        f"dst_{name}": str(tmp_path / f"erased_{name}") for name in source_tables
    }
    erased_history_tables = {
        name: erased_tables[f"dst_{name}"] for name in history_tables
    }

    maintenance.archive(spark, "accounts", **history_tables, closed_before=june(3))
    maintenance.erase_deleted(spark, "accounts", **source_tables, **erased_tables)
    maintenance.archive(
        spark, "accounts", **erased_history_tables, closed_before=june(4)
    )

    archived_df = read_table(spark, erased_history_tables["archive_table"])
    assert to_multiset(archived_df, "row_effective", "nickname") == {
        (june(1), None): 1,
        (june(2), None): 1,
    }


@pytest.mark.parametrize("repaired_first", [False, True])
def test_merge_arrivals_matches_full_rebuild_and_is_idempotent(
    spark, made_up_tables, tmp_path, repaired_first
):
    log_table = f"{made_up_tables}/accounts_log.parquet"
    merged_table, rebuilt_table, report_table = (
        str(tmp_path / name) for name in ("merged", "rebuilt", "report")
    )
    history.rebuild_history(
        spark,
        "accounts",
        src_table=log_table,
        dst_table=rebuilt_table,
        arrived_before=june(30),
    )
    history.rebuild_history(
        spark,
        "accounts",
        src_table=log_table,
        dst_table=merged_table,
        arrived_before=june(20),
    )
    if repaired_first:
        maintenance.repair(spark, "accounts", dim_table=merged_table)
    for expects_corrections in (True, False):
        history.merge_arrivals(
            spark,
            "accounts",
            src_table=log_table,
            dst_table=merged_table,
            arrived_since=june(20),
            report_table=report_table,
        )
        assert to_multiset(read_table(spark, merged_table)) == to_multiset(
            read_table(spark, rebuilt_table)
        )
        assert read_table(spark, report_table).isEmpty() != expects_corrections


def test_revision_affects_only_rows_expiring_after_new_version_starts(
    spark, tmp_path, split_keys
):
    rows = [
        make_dimension_row(key, *interval)
        for key in "ab"
        for interval in [(june(1), june(2)), (june(2), june(5)), (june(5),)]
    ]
    table = DimensionTable(spark, str(tmp_path), ACCOUNTS, closed_by_day=True)
    table.write(create_df(spark, rows, ACCOUNTS.schema), replace=None)
    revision = HistoryRevision.by(
        create_df(spark, [make_dimension_row("a", june(3))], ACCOUNTS.schema), table
    )
    assert_same_rows(revision.affected, rows[1:3])
    assert_same_rows(revision.unaffected, rows[4:])
    revision.commit(revision.affected)
    assert_same_rows(table.read(), rows)


def test_late_change_rewrites_only_affected_partitions(
    spark, tmp_path, new_table, split_keys
):
    updates = [("a", 1), ("a", 3), ("b", 1), ("b", 3), ("b", 5), ("b", 7)]
    rows = [
        make_staged_row(
            0, "UPDATE", key, last_updated_on=june(day), inserted_at=june(day)
        )
        for key, day in updates
    ]
    rows.append(
        make_staged_row(0, "UPDATE", "a", last_updated_on=june(2), inserted_at=june(9))
    )
    tables = {
        "src_table": parquet(tmp_path / "log.parquet", rows, ACCOUNTS.log_schema),
        "dst_table": new_table(),
    }
    history.rebuild_history(spark, "accounts", **tables, arrived_before=june(9))
    unaffected_files = {
        file
        for file in list_data_files(read_table(spark, tables["dst_table"]))
        if "=20240605" in file
    }

    history.merge_arrivals(
        spark, "accounts", **tables, arrived_since=june(9), report_table=new_table()
    )

    result_df = read_table(spark, tables["dst_table"])
    expected_intervals = [
        ("a", 1, 2),
        ("a", 2, 3),
        ("a", 3),
        ("b", 1, 3),
        ("b", 3, 5),
        ("b", 5, 7),
        ("b", 7),
    ]
    assert_same_rows(
        result_df.drop("last_updated_on"),
        [
            make_dimension_row(key, *map(june, days))
            for key, *days in expected_intervals
        ],
    )
    assert unaffected_files <= list_data_files(result_df)


def test_infer_accounts_appends_placeholders_once(spark, tmp_path, new_table):
    existing_rows = [
        make_dimension_row("known", june(1), june(2)),
        make_dimension_row(None, june(1)),
    ]
    orders = [("known", june(3)), ("new", june(4)), ("new", june(3)), (None, june(3))]
    rows = [
        {"order_id": n, "account_id": key, "ordered_at": time}
        for n, (key, time) in enumerate(orders)
    ]
    orders_table = parquet(tmp_path / "orders.parquet", rows, ORDERS_SCHEMA)
    dim_table = create_table_with_rows(spark, new_table(), existing_rows)
    for _ in range(2):
        publishing.infer_accounts(
            spark,
            orders_table=orders_table,
            dim_table=dim_table,
            report_table=new_table(),
        )
    assert_same_rows(
        read_table(spark, dim_table),
        [*existing_rows, make_dimension_row("new", june(3))],
    )


def test_placeholder_is_backfilled_and_closed_by_first_real_version(
    spark, tmp_path, either_path
):
    unchanged_rows = [
        make_dimension_row("arrived", june(5), june(6), points=1),
        make_dimension_row("arrived", june(6), points=2),
        make_dimension_row("backdated", june(1), rank="GOLD"),
        make_dimension_row("awaited", june(2)),
        make_dimension_row(None, june(2)),
        make_dimension_row(None, june(3), points=3),
    ]
    table = create_table_with_rows(
        spark,
        str(tmp_path),
        [
            *unchanged_rows,
            make_dimension_row("arrived", june(2)),
            make_dimension_row("backdated", june(2)),
        ],
    )
    backfilled_rows = [
        make_dimension_row("arrived", june(2), june(5), points=1),
        make_dimension_row("backdated", june(2), june(2), rank="GOLD"),
    ]
    for _ in range(2):
        maintenance.fill_placeholders(spark, "accounts", dim_table=table)
        assert_same_rows(read_table(spark, table), unchanged_rows + backfilled_rows)


def test_audit_rerun_overwrites_only_requested_partition(spark, tmp_path, new_table):
    rows = [
        make_staged_row(1, "INSERT", "a"),
        make_staged_row(1, "INSERT", "a", ds="20240604"),
    ]
    audit_table = new_table()
    publishing.audit_loads(
        spark,
        src_table=parquet(tmp_path / "old.parquet", rows, STAGE_SCHEMA),
        dst_table=audit_table,
    )
    updated_stage = parquet(tmp_path / "new.parquet", rows * 3, STAGE_SCHEMA)
    publishing.audit_loads(
        spark, src_table=updated_stage, dst_table=audit_table, partition="20240604"
    )
    assert to_multiset(read_table(spark, audit_table), "ds", "staged_rows") == {
        ("20240603", 1): 1,
        ("20240604", 3): 1,
    }


def test_merge_log_in_place_is_idempotent(spark, made_up_tables, tmp_path):
    log_table, snapshot_table = (
        f"{made_up_tables}/accounts_{name}.parquet" for name in ("log", "snapshot")
    )
    table = str(tmp_path / "accounts")
    publishing.merge_log(
        spark,
        "accounts",
        log_table=log_table,
        src_table=snapshot_table,
        dst_table=table,
    )
    first_run_rows = to_multiset(read_table(spark, table))
    publishing.merge_log(
        spark, "accounts", log_table=log_table, src_table=table, dst_table=table
    )
    assert to_multiset(read_table(spark, table)) == first_run_rows


def test_full_and_incremental_fact_loads_are_idempotent(
    spark, made_up_tables, tmp_path
):
    sources = {
        "orders_table": "delivery_orders",
        "accounts_table": "accounts_dim",
        "stores_table": "stores_dim",
    }
    tables = {
        argument: f"{made_up_tables}/{name}.parquet"
        for argument, name in sources.items()
    }

    def load_facts(**options):
        publishing.load_order_facts(spark, **tables, dst_table=str(tmp_path), **options)
        return read_table(spark, str(tmp_path))

    initial_df = load_facts()
    reloaded_df = load_facts()
    incremental_df = load_facts(since=june(15).date())
    orders_df = read_table(spark, tables["orders_table"]).distinct()
    assert to_multiset(initial_df, *orders_df.columns) == to_multiset(orders_df)
    assert (
        to_multiset(initial_df)
        == to_multiset(reloaded_df)
        == to_multiset(incremental_df)
    )
    retained_partitions = {
        Path(file).parent.name.partition("=")[2]
        for file in list_data_files(reloaded_df) & list_data_files(incremental_df)
    }
    assert {
        "202404",
        "202405",
    } <= retained_partitions and "202406" not in retained_partitions
