"""Example queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from dimwright.queries.sql_parts import (
    ACCOUNT_COLUMNS,
    IS_INSERT_OR_UPDATE,
    ARRIVAL_ORDER,
    KIND_COUNTS,
    LOG_COLUMNS,
    applied,
    descending,
)
from dimwright.queries.workspace import Workspace
from dimwright.sources.tables import read_table
from dimwright.specs import ACCOUNTS, ARRIVED_AT
from dimwright.streaming import jobs
from dimwright.streaming.dimensions import IS_DELETED
from dimwright.streaming.monitoring import read_edit_sessions


def _account_stream_options(tables: Workspace) -> dict[str, str]:
    return {
        "log_table": tables.input("accounts_log"),
        "checkpoint": tables.output("checkpoint"),
    }


STREAM_LOG_TO_STAGING_WITHOUT_IDS_SQL = f"""
SELECT {LOG_COLUMNS}, strftime(inserted_at, '%Y%m%d') AS ds FROM accounts_log WHERE inserted_at IS NOT NULL
"""


def stream_log_to_staging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the account log into a staging table partitioned by day.

    Changes are ready to load within minutes of arrival, and there are no load windows to misconfigure.
    """
    tables = Workspace(spark, sf_dir)
    stage_table = tables.output("stage")
    quarantine_table = tables.output("quarantine")
    jobs.stream_to_staging(
        spark,
        "accounts",
        **_account_stream_options(tables),
        dst_table=stage_table,
        quarantine_table=quarantine_table,
    )
    return read_table(spark, stage_table)


STREAM_DIMENSION_LOAD_SQL = applied(
    f"""SELECT *, row_number() OVER (ORDER BY {ARRIVAL_ORDER}) AS step, inserted_at AS load_time
    FROM accounts_log WHERE inserted_at IS NOT NULL""",
    dimension="(FROM accounts_dim LIMIT 0)",
)


def stream_dimension_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the SCD Type 2 account dimension from the change stream.

    The rules match the daily load, except that a version takes effect at arrival time instead of the next midnight.
    """
    tables = Workspace(spark, sf_dir)
    jobs.stream_to_dimension(
        spark,
        "accounts",
        **_account_stream_options(tables),
        dst_folder=tables.output("accounts_dim"),
    )
    return read_table(spark, tables.output("accounts_dim")).select(
        *ACCOUNTS.schema.names
    )


STREAM_LATEST_ACCOUNTS_SQL = f"""
SELECT {ACCOUNT_COLUMNS}, rowkind = 'DELETE' AS is_deleted FROM accounts_log
WHERE rowkind IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY {descending(f"last_updated_on, inserted_at, rowkind, {ACCOUNT_COLUMNS}")}) = 1
"""


def stream_latest_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest state of each account from the change stream.

    Changes are ordered by event time, so a late-arriving change does not overwrite a more recent one.
    """
    tables = Workspace(spark, sf_dir)
    jobs.stream_latest_state(
        spark,
        "accounts",
        **_account_stream_options(tables),
        dst_folder=tables.output("latest"),
    )
    return read_table(spark, tables.output("latest")).select(
        *ACCOUNTS.columns, IS_DELETED
    )


STREAM_DEDUPLICATE_CHANGES_WITHOUT_ARRIVAL_SQL = (
    f"SELECT DISTINCT {ACCOUNT_COLUMNS}, rowkind FROM accounts_log"
)


def stream_deduplicate_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the change stream.

    The source has at-least-once delivery, so each duplicate would otherwise create an extra version.
    """
    tables = Workspace(spark, sf_dir)
    jobs.stream_deduplicated(
        spark,
        "accounts",
        **_account_stream_options(tables),
        dst_folder=tables.output("changes"),
    )
    return read_table(spark, tables.output("changes"))


STREAM_HOURLY_CHANGES_SQL = f"""
SELECT date_trunc('hour', inserted_at) AS hour_start, {KIND_COUNTS},
    count(*) FILTER (inserted_at > last_updated_on + INTERVAL 1 HOUR) AS late_rows
FROM accounts_log WHERE inserted_at IS NOT NULL GROUP BY hour_start
"""


def stream_hourly_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the change stream into hourly counts.

    An outage appears as missing hours followed by a spike in late-arriving rows.
    """
    tables = Workspace(spark, sf_dir)
    jobs.stream_hourly_counts(
        spark,
        "accounts",
        **_account_stream_options(tables),
        dst_folder=tables.output("hours"),
    )
    return read_table(spark, tables.output("hours"))


STREAM_EDIT_SESSIONS_SQL = """
WITH instants AS (
    SELECT id, last_updated_on AS changed, count(*) AS updates,
        changed > lag(last_updated_on) OVER (PARTITION BY id ORDER BY last_updated_on) + INTERVAL 30 MINUTE
            AS after_pause
    FROM accounts_log WHERE rowkind = 'UPDATE' AND id IS NOT NULL AND last_updated_on IS NOT NULL
    GROUP BY id, last_updated_on)
SELECT id, min(changed) AS first_change, max(changed) AS last_change, sum(updates)::BIGINT AS updates
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY changed) AS pauses FROM instants)
GROUP BY id, pauses
"""


def stream_edit_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the updates of each account.

    A gap of more than 30 minutes ends a session. Very long sessions suggest clients that save in a loop.
    """
    tables = Workspace(spark, sf_dir)
    jobs.stream_edit_sessions(
        spark,
        "accounts",
        **_account_stream_options(tables),
        dst_folder=tables.output("sessions"),
    )
    return read_edit_sessions(spark, ACCOUNTS, tables.output("sessions"))


STREAM_ORDERS_ENRICH_SQL = f"""
WITH states AS (
    FROM accounts_log WHERE {IS_INSERT_OR_UPDATE} AND last_updated_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, last_updated_on ORDER BY {descending("inserted_at, rank, points")}) = 1)
SELECT order_id, account_id, ordered_at, last_updated_on AS state_time, rank, points
FROM (SELECT DISTINCT * FROM delivery_orders) ASOF LEFT JOIN states ON account_id = id AND ordered_at >= last_updated_on
"""


def stream_orders_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each streamed order with its account's rank and points as of the order time.

    Orders do not wait for the nightly load, and are corrected if the relevant account change arrives late.
    """
    tables = Workspace(spark, sf_dir)
    jobs.stream_enriched_orders(
        spark,
        **_account_stream_options(tables),
        orders_table=tables.input("delivery_orders"),
        dst_folder=tables.output("orders"),
        states_folder=tables.output("states"),
    )
    return read_table(spark, tables.output("orders")).drop(ARRIVED_AT)
