"""Queries for change-time history and current-state account tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimwright.operators.current import get_net_changes
from dimwright.plans import history, publishing
from dimwright.queries.sql_parts import (
    ACCOUNT_COLUMNS,
    IS_INSERT_OR_UPDATE,
    OPEN_EXPIRATION,
    descending,
    null_safe_equals,
)
from dimwright.queries.workspace import Workspace
from dimwright.sources.tables import read_table
from dimwright.specs import ACCOUNTS

HISTORY_REBUILD_SQL = f"""
SELECT {ACCOUNT_COLUMNS}, last_updated_on AS row_effective, lead(last_updated_on, 1, {OPEN_EXPIRATION}) OVER in_time AS row_expiration,
    lead(last_updated_on) OVER in_time IS NULL AS row_indicator
FROM (
    FROM accounts_log WHERE {IS_INSERT_OR_UPDATE} AND id IS NOT NULL AND last_updated_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, last_updated_on ORDER BY {descending(f"inserted_at, {ACCOUNT_COLUMNS}")}) = 1)
WINDOW in_time AS (PARTITION BY id ORDER BY last_updated_on)
"""


def history_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild account history from the full log, ordered by change time.

    A full rebuild discards errors introduced by earlier loads and orders late-arriving changes correctly.
    """
    tables = Workspace(spark, sf_dir)
    log_table = tables.input("accounts_log")
    history_table = tables.output("history")
    history.rebuild_history(
        spark, "accounts", src_table=log_table, dst_table=history_table
    )
    return read_table(spark, history_table)


HISTORY_LATE_CORRECTIONS_SQL = f"""
WITH starts AS (
    SELECT id, last_updated_on AS row_effective, min(inserted_at) < TIMESTAMP '2024-06-20' AS is_old FROM accounts_log
    WHERE {IS_INSERT_OR_UPDATE} AND id IS NOT NULL AND last_updated_on IS NOT NULL AND inserted_at IS NOT NULL
    GROUP BY id, last_updated_on),
old_history AS (
    SELECT id, row_effective,
        lead(row_effective, 1, {OPEN_EXPIRATION}) OVER (PARTITION BY id ORDER BY row_effective) AS old_expiration
    FROM starts WHERE is_old),
new_history AS (
    SELECT *, lead(row_effective, 1, {OPEN_EXPIRATION}) OVER (PARTITION BY id ORDER BY row_effective) AS row_expiration,
        max(row_effective) FILTER (is_old) OVER (PARTITION BY id) AS latest_old
    FROM starts)
SELECT id, row_effective, row_expiration, old_expiration,
    (NOT is_old AND row_effective < latest_old) IS TRUE AS backdated
FROM new_history LEFT JOIN old_history USING (id, row_effective)
WHERE old_expiration IS DISTINCT FROM row_expiration
"""


def history_late_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the versions added or shortened by merging arrivals since 20 June 2024 into the earlier history.

    A late-arriving change splits a version that reports have already used; these rows identify what to restate.
    """
    tables = Workspace(spark, sf_dir)
    table_kwargs = {
        "src_table": tables.named("accounts_log"),
        "dst_table": tables.output("history"),
    }
    cutoff = datetime(2024, 6, 20)
    report_table = tables.output("corrections")
    history.rebuild_history(spark, "accounts", **table_kwargs, arrived_before=cutoff)
    history.merge_arrivals(
        spark,
        "accounts",
        **table_kwargs,
        arrived_since=cutoff,
        report_table=report_table,
    )
    return read_table(spark, report_table)


ACCOUNTS_CURRENT_UPSERT_SQL = f"""
WITH newest AS (
    FROM accounts_log WHERE rowkind IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL AND last_updated_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY {descending(f"last_updated_on, inserted_at, rowkind, {ACCOUNT_COLUMNS}")}) = 1),
winning AS (
    FROM newest AS c
    WHERE NOT EXISTS (FROM accounts_snapshot AS s WHERE s.id = c.id AND s.last_updated_on >= c.last_updated_on))
SELECT {ACCOUNT_COLUMNS} FROM winning WHERE rowkind <> 'DELETE'
UNION ALL SELECT {ACCOUNT_COLUMNS} FROM accounts_snapshot ANTI JOIN winning USING (id)
"""


def accounts_current_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the full change log into the account snapshot.

    For consumers that need no history: one row per non-deleted account, replaced only by a newer change.
    """
    tables = Workspace(spark, sf_dir)
    log_table = tables.input("accounts_log")
    snapshot_table = tables.input("accounts_snapshot")
    merged_table = tables.output("accounts")
    publishing.merge_log(
        spark,
        "accounts",
        log_table=log_table,
        src_table=snapshot_table,
        dst_table=merged_table,
    )
    return read_table(spark, merged_table)


SNAPSHOT_TO_CHANGES_SQL = f"""
WITH current_rows AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM accounts_dim WHERE row_indicator AND id IS NOT NULL)
SELECT *, CASE WHEN id IN (SELECT id FROM current_rows) THEN 'UPDATE' ELSE 'INSERT' END AS rowkind
FROM accounts_snapshot AS s WHERE NOT EXISTS (FROM current_rows AS c WHERE copies = 1 AND {null_safe_equals("s", "c", ACCOUNT_COLUMNS)})
UNION ALL BY NAME
SELECT DISTINCT id, 'DELETE' AS rowkind FROM current_rows ANTI JOIN accounts_snapshot USING (id)
"""


def snapshot_to_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the changes needed to sync the account dimension with the full snapshot.

    They reveal what the log missed, and can replace the log for sources that only provide snapshots.
    """
    tables = Workspace(spark, sf_dir)
    snapshot_table = tables.input("accounts_snapshot")
    dim_table = tables.input("accounts_dim")
    changes_table = tables.output("changes")
    publishing.derive_changes(
        spark,
        "accounts",
        snapshot_table=snapshot_table,
        dim_table=dim_table,
        dst_table=changes_table,
    )
    return read_table(spark, changes_table)


DIMENSION_CURRENT_SQL = f"""
SELECT {ACCOUNT_COLUMNS}, row_effective, count(*) OVER (PARTITION BY id) AS current_rows
FROM accounts_dim WHERE row_indicator AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {descending(f"row_effective, last_updated_on, {ACCOUNT_COLUMNS}")}) = 1
"""


def dimension_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the latest current row for each account.

    Deduplication is needed because a repeated INSERT leaves an account with two current rows, which would duplicate
    its facts in a join.
    """
    tables = Workspace(spark, sf_dir)
    dim_table = tables.input("accounts_dim")
    current_table = tables.output("current")
    publishing.publish_current(
        spark, "accounts", dim_table=dim_table, dst_table=current_table
    )
    return read_table(spark, current_table)


def _accounts_as_of_sql(as_of_date: str) -> str:
    return f"""
    SELECT {ACCOUNT_COLUMNS} FROM accounts_dim WHERE id IS NOT NULL AND row_effective <= '{as_of_date}' AND '{as_of_date}' < row_expiration
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY {descending(f"row_effective, last_updated_on, {ACCOUNT_COLUMNS}")}) = 1"""


DIMENSION_CHANGE_FEED_SQL = f"""
WITH earlier AS ({_accounts_as_of_sql("2024-05-01")}), later AS ({_accounts_as_of_sql("2024-06-01")})
SELECT *, CASE WHEN id IN (SELECT id FROM earlier) THEN 'UPDATE' ELSE 'INSERT' END AS rowkind
FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'DELETE' FROM earlier ANTI JOIN later USING (id)
"""


def dimension_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the net account changes between 1 May and 1 June 2024."""
    dim_df = Workspace(spark, sf_dir).read("accounts_dim")
    return get_net_changes(dim_df, ACCOUNTS, datetime(2024, 5, 1), datetime(2024, 6, 1))
