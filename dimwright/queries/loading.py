"""Dimension load queries covering single loads, index ranges, daily runs and each load mode."""

from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dimwright.functions.times import SECONDS_PER_DAY, day_bounds
from dimwright.operators.slices import preview_dimension
from dimwright.plans import daily, dimension
from dimwright.queries.history import SNAPSHOT_TO_CHANGES_SQL
from dimwright.queries.sql_parts import (
    ACCOUNT_COLUMNS,
    IS_INSERT_OR_UPDATE,
    ARRIVAL_ORDER,
    OPEN_EXPIRATION,
    ARRIVAL_EPOCH_SECONDS,
    applied,
    null_safe_equals,
)
from dimwright.queries.staging import (
    FIRST_RANGE_END,
    SECOND_RANGE_END,
    WINDOW_FROM,
    WINDOW_TO,
)
from dimwright.queries.workspace import Workspace
from dimwright.sources.tables import read_table
from dimwright.specs import ACCOUNTS, ARRIVED_AT, KIND, PARTITION, ROW_ID

_STAGED_CHANGES_SQL = "SELECT *, row_id AS step, TIMESTAMP '2024-06-04' AS load_time FROM accounts_stage WHERE ds = '20240603'"


def _load_staged_day(
    spark: SparkSession, stage: str, dim_table: str, **options: Any
) -> None:
    dimension.incremental_load(
        spark,
        "accounts",
        src_table=stage,
        dst_table=dim_table,
        row_kind_col=KIND,
        index_col=ROW_ID,
        partition_col=PARTITION,
        partition="20240603",
        **{"load_time": datetime(2024, 6, 4), "preview": False, **options},
    )


def _accounts_after_staged_day(
    spark: SparkSession, sf_dir: str, **options: Any
) -> DataFrame:
    tables = Workspace(spark, sf_dir)
    dim_table = tables.dimension_copy("accounts")
    _load_staged_day(spark, tables.named("accounts_stage"), dim_table, **options)
    return read_table(spark, dim_table)


DIMENSION_INCREMENTAL_SQL = applied(f"{_STAGED_CHANGES_SQL} AND row_id >= 0")


def dimension_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one staged partition into the account dimension, previewing the first changes and sample rows.

    An INSERT adds a version; an UPDATE first closes the account's current versions. All history is retained (SCD
    Type 2), so facts can always be joined to the account's point-in-time state.
    """
    tables = Workspace(spark, sf_dir)
    with tables.named_dimension_copy("accounts") as dim_table:
        _load_staged_day(
            spark, tables.named("accounts_stage"), dim_table, start=0, preview=True
        )
        return spark.table(dim_table)


DIMENSION_INCREMENTAL_RESUME_SQL = applied(f"""
    SELECT * REPLACE (load_time + to_hours((row_id >= {FIRST_RANGE_END})::INT) AS load_time)
    FROM ({_STAGED_CHANGES_SQL}) WHERE row_id >= 0 AND row_id < {SECOND_RANGE_END}""")


def dimension_incremental_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load two row ID ranges of a partition, stopping the second before commit, then retrying and resubmitting it.

    The dimension tracks committed ranges, so the interruption loses no data and the resubmission is idempotent.
    """
    tables = Workspace(spark, sf_dir)
    stage_table = tables.named("accounts_stage")
    dim_table = tables.dimension_copy("accounts")
    second_range = {
        "start": FIRST_RANGE_END,
        "end": SECOND_RANGE_END,
        "load_time": datetime(2024, 6, 4, 1),
    }
    _load_staged_day(spark, stage_table, dim_table, start=0, end=FIRST_RANGE_END)
    _load_staged_day(spark, stage_table, dim_table, **second_range, publish=False)
    _load_staged_day(spark, stage_table, dim_table, **second_range)
    _load_staged_day(spark, stage_table, dim_table, **second_range)
    return read_table(spark, dim_table)


STORES_DIMENSION_INCREMENTAL_SQL = applied(
    """SELECT *, change_kind AS rowkind, row_number() OVER (ORDER BY change_id) AS step,
        TIMESTAMP '2024-06-29' AS load_time
    FROM stores_log WHERE change_id >= 0""",
    dimension="stores_dim",
    columns="store_id, store_name, category, min_order, is_open",
)


def stores_dimension_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the store dimension from its entire unpartitioned change table.

    Stores have a different key and schema from accounts, but need only a registered spec and no custom code.
    """
    tables = Workspace(spark, sf_dir)
    with tables.named_dimension_copy("stores") as dim_table:
        dimension.incremental_load(
            spark,
            "stores",
            src_table=tables.named("stores_log"),
            dst_table=dim_table,
            row_kind_col="change_kind",
            index_col="change_id",
            start=0,
            load_time=datetime(2024, 6, 29),
            preview=False,
        )
        return spark.table(dim_table)


_FIRST_RUN_START = datetime(2024, 6, 2, 15, 30)
_FIRST_RUN_END = datetime(2024, 6, 19, 15, 32, 0, 900_000)
DIMENSION_LOAD_ANY_INDEX_SQL = applied(f"""
    SELECT *, row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS step,
        if(inserted_at < '{_FIRST_RUN_END}', TIMESTAMP '2024-06-20', TIMESTAMP '2024-06-29') AS load_time
    FROM accounts_log WHERE inserted_at >= '{_FIRST_RUN_START}'""")


def dimension_load_any_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the account dimension directly from the log in two runs, using arrival time as the index.

    A source that orders its changes by timestamp or log offset needs no staging step to assign row IDs.
    """
    tables = Workspace(spark, sf_dir)
    common_kwargs = {
        "src_table": tables.named("accounts_log"),
        "row_kind_col": KIND,
        "index_col": ARRIVED_AT,
        "preview": False,
    }
    runs = [
        {
            "start": _FIRST_RUN_START,
            "end": _FIRST_RUN_END,
            "load_time": datetime(2024, 6, 20),
        },
        {"start": _FIRST_RUN_END, "load_time": datetime(2024, 6, 29)},
    ]
    with tables.named_dimension_copy("accounts") as dim_table:
        for run_kwargs in runs:
            dimension.incremental_load(
                spark, "accounts", dst_table=dim_table, **common_kwargs, **run_kwargs
            )
        return spark.table(dim_table)


DAILY_ACCOUNTS_LOAD_SQL = applied(
    f"""
    WITH in_window AS (
        SELECT {ACCOUNT_COLUMNS}, rowkind, row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS step
        FROM accounts_log WHERE {ARRIVAL_EPOCH_SECONDS} BETWEEN {WINDOW_FROM} AND {WINDOW_TO})
    SELECT *, TIMESTAMP '2024-06-21' AS load_time FROM (
        FROM in_window UNION ALL
        SELECT {ACCOUNT_COLUMNS}, rowkind, row_id FROM accounts_stage WHERE ds = '20240620' AND NOT EXISTS (FROM in_window))"""
)


def daily_accounts_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job end to end: stage the load window, then apply that partition to the account dimension."""
    tables = Workspace(spark, sf_dir)
    dim_table = tables.dimension_copy("accounts")
    daily.daily_load(
        spark,
        "accounts",
        log_table=tables.named("accounts_log"),
        stage_table=tables.stage_copy(),
        dim_table=dim_table,
        run_date=date(2024, 6, 20),
        ts_from=WINDOW_FROM,
        ts_to=WINDOW_TO,
        load_time=datetime(2024, 6, 21),
    )
    return read_table(spark, dim_table)


_THREE_DAY_CHANGES_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS step, (inserted_at::DATE + 1)::TIMESTAMP AS load_time
    FROM accounts_log WHERE inserted_at::DATE BETWEEN '2024-06-03' AND '2024-06-05'"""
DAILY_LOAD_RESTART_SQL = applied(_THREE_DAY_CHANGES_SQL)


def daily_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily job for three days, restarting it after the second day is staged.

    The restart checks which days the dimension has already loaded and gives the same result as an uninterrupted run.
    """
    tables = Workspace(spark, sf_dir)
    dim_table = tables.dimension_copy("accounts")
    source_kwargs = {
        "log_table": tables.named("accounts_log"),
        "stage_table": tables.output("stage"),
    }
    daily.daily_load(
        spark,
        "accounts",
        **source_kwargs,
        dim_table=dim_table,
        run_date=date(2024, 6, 3),
    )
    daily.stage_day(spark, "accounts", **source_kwargs, run_date=date(2024, 6, 4))
    daily.load_days(
        spark,
        "accounts",
        **source_kwargs,
        dim_table=dim_table,
        first_date=date(2024, 6, 3),
        last_date=date(2024, 6, 5),
    )
    return read_table(spark, dim_table)


DAILY_LOAD_REPROCESS_SQL = f"""
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS copies_added FROM (
    SELECT *, 1 AS sign FROM ({DAILY_LOAD_RESTART_SQL})
    UNION ALL SELECT *, -1 FROM ({applied(f"{_THREE_DAY_CHANGES_SQL} AND inserted_at >= '2024-06-03 12:00:00'")}))
GROUP BY ALL HAVING copies_added <> 0
"""


def daily_load_reprocess(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reprocess the first of three loaded days, whose morning changes were missed, and return the dimension diff.

    A missed change affects more than its own version: the previous version expires earlier, and later loads close
    different rows. The day is therefore restaged, and all loads from that day onward are replayed in one commit.
    """
    tables = Workspace(spark, sf_dir)
    first_day = date(2024, 6, 3)
    table_kwargs = {
        "log_table": tables.named("accounts_log"),
        "stage_table": tables.output("stage"),
        "dim_table": tables.dimension_copy("accounts"),
    }
    noon = day_bounds(first_day)[0] + SECONDS_PER_DAY // 2
    daily.daily_load(
        spark, "accounts", **table_kwargs, run_date=first_day, ts_from=noon
    )
    daily.load_days(
        spark,
        "accounts",
        **table_kwargs,
        first_date=date(2024, 6, 4),
        last_date=date(2024, 6, 5),
    )
    daily.reprocess_day(
        spark,
        "accounts",
        **table_kwargs,
        report_table=tables.output("report"),
        run_date=first_day,
    )
    return read_table(spark, tables.output("report"))


DIMENSION_CATCH_UP_SQL = applied(
    """
    SELECT *, row_number() OVER (ORDER BY ds, row_id) AS step, try_strptime(ds, '%Y%m%d') + INTERVAL 1 DAY AS load_time
    FROM accounts_stage
    WHERE regexp_full_match(ds, '[0-9]{8}') AND try_strptime(ds, '%Y%m%d') >= TIMESTAMP '2024-06-03'"""
)


def dimension_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all daily partitions from 3 June 2024 onward into the account dimension.

    Missed runs are backfilled in one pass. Each change still takes effect at the end of its partition's day.
    """
    tables = Workspace(spark, sf_dir)
    stage_table = tables.named("accounts_stage")
    dim_table = tables.dimension_copy("accounts")
    dimension.catch_up(
        spark,
        "accounts",
        src_table=stage_table,
        dst_table=dim_table,
        since=date(2024, 6, 3),
    )
    return read_table(spark, dim_table)


DIMENSION_INITIAL_LOAD_SQL = f"""
SELECT {ACCOUNT_COLUMNS}, TIMESTAMP '2024-06-05' AS row_effective, {OPEN_EXPIRATION} AS row_expiration, true AS row_indicator
FROM accounts_snapshot
"""


def dimension_initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a new account dimension from the full snapshot.

    The oldest accounts predate the log, so each account starts with one current version.
    """
    tables = Workspace(spark, sf_dir)
    snapshot_table = tables.input("accounts_snapshot")
    dim_table = tables.output("accounts_dim")
    dimension.initial_load(
        spark,
        "accounts",
        src_table=snapshot_table,
        dst_table=dim_table,
        load_time=datetime(2024, 6, 5),
    )
    return read_table(spark, dim_table)


DIMENSION_EXPORT_SYNC_SQL = applied(
    f"SELECT *, 0 AS step, TIMESTAMP '2024-06-05' AS load_time FROM ({SNAPSHOT_TO_CHANGES_SQL})",
    closing="'UPDATE', 'DELETE'",
)


def dimension_export_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the account dimension with the full snapshot of 5 June 2024.

    Updates and deletes that never reached the log would otherwise leave the dimension permanently out of sync.
    """
    tables = Workspace(spark, sf_dir)
    snapshot_table = tables.input("accounts_snapshot")
    dim_table = tables.dimension_copy("accounts")
    dimension.sync_with_export(
        spark,
        "accounts",
        src_table=snapshot_table,
        dst_table=dim_table,
        load_time=datetime(2024, 6, 5),
    )
    return read_table(spark, dim_table)


DIMENSION_APPEND_INSERTS_SQL = f"""
SELECT * FROM accounts_dim
UNION ALL SELECT {ACCOUNT_COLUMNS}, load_time, {OPEN_EXPIRATION}, true FROM ({_STAGED_CHANGES_SQL}) WHERE rowkind = 'INSERT'
"""


def dimension_append_inserts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append only the INSERTs from a staged partition to the account dimension.

    This is the cheapest way to load new accounts, since no existing row is read or rewritten.
    """
    return _accounts_after_staged_day(spark, sf_dir, mode="inserts-only")


DIMENSION_APPLY_DELETES_SQL = applied(_STAGED_CHANGES_SQL, closing="'UPDATE', 'DELETE'")


def dimension_apply_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a staged partition into the account dimension, applying DELETEs as soft deletes.

    The default mode ignores a DELETE and leaves the account current. This mode closes its current versions and
    retains its history.
    """
    return _accounts_after_staged_day(spark, sf_dir, mode="deletes")


_COLUMNS_EXCEPT_CHANGE_TIME = ACCOUNT_COLUMNS.replace(", last_updated_on", "")
DIMENSION_SKIP_UNCHANGED_SQL = applied(
    f"""
    WITH acting AS (
        SELECT *, lag(step) OVER (PARTITION BY id ORDER BY step) AS step_before FROM ({_STAGED_CHANGES_SQL}) WHERE {IS_INSERT_OR_UPDATE})
    SELECT * FROM acting AS c
    WHERE NOT (rowkind = 'UPDATE' AND id IS NOT NULL AND CASE
        WHEN step_before IS NULL
        THEN EXISTS (FROM accounts_dim AS d WHERE row_indicator AND {null_safe_equals("c", "d", _COLUMNS_EXCEPT_CHANGE_TIME)})
        ELSE EXISTS (FROM acting AS p WHERE p.step = c.step_before AND {null_safe_equals("c", "p", _COLUMNS_EXCEPT_CHANGE_TIME)}) END)"""
)


def dimension_skip_unchanged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a staged partition into the account dimension, skipping no-op updates.

    Sources often save an account without changing it, and each such save would otherwise add a redundant version.
    """
    return _accounts_after_staged_day(spark, sf_dir, mode="skip-unchanged")


_TRACKED_COLUMNS = _COLUMNS_EXCEPT_CHANGE_TIME.replace(" points,", "")
DIMENSION_OVERWRITE_POINTS_SQL = f"""
WITH events AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY step NULLS FIRST) AS place FROM (
        SELECT *, NULL::VARCHAR AS rowkind, NULL::BIGINT AS step FROM accounts_dim WHERE row_indicator
        UNION ALL SELECT {ACCOUNT_COLUMNS}, load_time, {OPEN_EXPIRATION}, true, rowkind, step FROM ({_STAGED_CHANGES_SQL}) WHERE {IS_INSERT_OR_UPDATE})),
judged AS (
    SELECT *, rowkind IS NOT DISTINCT FROM 'UPDATE' AND id IS NOT NULL AND EXISTS (
        FROM events AS p WHERE p.place = e.place - 1 AND (p.place = 1 OR p.rowkind = 'UPDATE')
            AND {null_safe_equals("e", "p", _TRACKED_COLUMNS)}) AS in_place
    FROM events AS e),
grouped AS (SELECT *, count(*) FILTER (NOT in_place) OVER (PARTITION BY id ORDER BY place) AS version FROM judged),
versions AS (
    SELECT * REPLACE (
            last_value(points) OVER whole AS points, last_value(last_updated_on) OVER whole AS last_updated_on),
        id IS NOT NULL
            AND place < max(place) FILTER (rowkind = 'UPDATE' AND NOT in_place) OVER (PARTITION BY id) AS ends
    FROM grouped
    WINDOW whole AS (PARTITION BY id, version ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT {ACCOUNT_COLUMNS}, row_effective, CASE WHEN ends THEN TIMESTAMP '2024-06-04' ELSE row_expiration END AS row_expiration,
    ends IS NOT TRUE AS row_indicator
FROM versions WHERE NOT in_place
UNION ALL SELECT * FROM accounts_dim WHERE row_indicator IS NOT TRUE
"""


def dimension_overwrite_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a staged partition into the account dimension, applying points-only changes in place (SCD Type 1).

    Balances change with nearly every order; keeping only the latest value avoids bloating the history.
    """
    return _accounts_after_staged_day(spark, sf_dir, mode="overwrite")


DIMENSION_CHANGE_TIME_LOAD_SQL = applied(
    f"""
    SELECT * REPLACE (last_updated_on AS load_time) FROM ({_STAGED_CHANGES_SQL}) AS c
    WHERE {IS_INSERT_OR_UPDATE} AND id IS NOT NULL AND last_updated_on IS NOT NULL
        AND NOT EXISTS (
            FROM accounts_dim AS d WHERE d.id = c.id AND row_indicator AND row_effective > c.last_updated_on)
    QUALIFY last_updated_on = max(last_updated_on) OVER (PARTITION BY id ORDER BY step)"""
)


def dimension_change_time_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a staged partition into the account dimension, using change time as the effective time.

    Validity intervals then reflect event time rather than load time. A change older than the current version would
    invert an interval, so it is quarantined instead.
    """
    quarantine_table = Workspace(spark, sf_dir).output("quarantine")
    return _accounts_after_staged_day(
        spark, sf_dir, mode="change-time", quarantine_table=quarantine_table
    )


def dimension_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the business columns of 20 arbitrary rows from the account dimension."""
    return preview_dimension(Workspace(spark, sf_dir).read("accounts_dim"), ACCOUNTS)
