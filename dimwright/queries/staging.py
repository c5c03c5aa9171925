"""Example queries that load, reload and validate the staging table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimwright.operators.quality import ACCEPTED, VERDICT, cast_text_columns
from dimwright.operators.slices import change_slice, preview_changes, create_slice_view
from dimwright.plans import staging
from dimwright.queries.sql_parts import (
    ACCOUNT_COLUMNS,
    IS_INSERT_OR_UPDATE,
    ARRIVAL_ORDER,
    LOG_COLUMNS,
    ARRIVAL_EPOCH_SECONDS,
    ascending,
    descending,
    null_safe_equals,
)
from dimwright.queries.workspace import Workspace
from dimwright.sources.tables import read_table
from dimwright.specs import ACCOUNTS, ARRIVED_AT, KIND, PARTITION, ROW_ID

# The default load window in epoch seconds (inclusive bounds), and the start of its last 24 hours.
WINDOW_FROM = 1717342320
WINDOW_TO = 1718811120
LAST_DAY_FROM = 1718724720

# Row id boundaries that split a staging partition into ranges.
FIRST_RANGE_END = 309237645312
SECOND_RANGE_END = 618475290624


def _stage_accounts(
    spark: SparkSession,
    log_table: str,
    stage_table: str,
    partition: str,
    window: tuple[int, int],
    *,
    gapless: bool = False,
) -> None:
    staging.historic_load(
        spark,
        src_table=log_table,
        dst_table=stage_table,
        partition=partition,
        partition_col=PARTITION,
        timestamp_col=ARRIVED_AT,
        ts_from=window[0],
        ts_to=window[1],
        surrogate_col=ROW_ID,
        gapless=gapless,
    )


HISTORIC_LOAD_WITHOUT_IDS_SQL = f"""
SELECT {LOG_COLUMNS}, '20240620' AS ds FROM accounts_log WHERE {ARRIVAL_EPOCH_SECONDS} BETWEEN {WINDOW_FROM} AND {WINDOW_TO}
"""


def historic_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the load window of the account log as one partition, with surrogate ids in arrival order.

    Staging pins the set and order of changes in a run, so the dimension load can be rerun or resumed.
    """
    tables = Workspace(spark, sf_dir)
    _stage_accounts(
        spark,
        tables.named("accounts_log"),
        tables.output("stage"),
        "20240620",
        (WINDOW_FROM, WINDOW_TO),
    )
    return read_table(spark, tables.output("stage"))


HISTORIC_LOAD_GAPLESS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {ascending(f"inserted_at, {ACCOUNT_COLUMNS}, rowkind")}) - 1 AS row_id
FROM ({HISTORIC_LOAD_WITHOUT_IDS_SQL})
"""


def historic_load_gapless(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the load window with consecutive ids from 0, so equal-sized id ranges have equal row counts."""
    tables = Workspace(spark, sf_dir)
    stage_table = tables.output("stage")
    _stage_accounts(
        spark,
        tables.named("accounts_log"),
        stage_table,
        "20240620",
        (WINDOW_FROM, WINDOW_TO),
        gapless=True,
    )
    return read_table(spark, stage_table)


HISTORIC_LOAD_RERUN_WITHOUT_IDS_SQL = f"""
WITH first_run AS ({HISTORIC_LOAD_WITHOUT_IDS_SQL}),
second_run AS (SELECT * FROM first_run WHERE {ARRIVAL_EPOCH_SECONDS} >= {LAST_DAY_FROM})
SELECT * FROM second_run
UNION ALL SELECT * FROM first_run WHERE NOT EXISTS (FROM second_run)
UNION ALL SELECT {LOG_COLUMNS}, ds FROM accounts_stage WHERE ds <> '20240620' OR NOT EXISTS (FROM first_run)
"""


def historic_load_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a partition, reload it with a narrower window, then load another partition with an empty window.

    This shows why scheduler retries are safe: the second load overwrites the first, the empty load deletes nothing, and
    the files of all other partitions are untouched.
    """
    tables = Workspace(spark, sf_dir)
    log_table = tables.named("accounts_log")
    stage_table = tables.stage_copy()
    _stage_accounts(spark, log_table, stage_table, "20240620", (WINDOW_FROM, WINDOW_TO))
    _stage_accounts(
        spark, log_table, stage_table, "20240620", (LAST_DAY_FROM, WINDOW_TO)
    )
    _stage_accounts(spark, log_table, stage_table, "20240603", (1, 0))
    return read_table(spark, stage_table)


HISTORIC_LOAD_EPOCH_SECONDS_SQL = f"""
SELECT *, '20240620' AS load_day FROM stores_log WHERE logged_at BETWEEN {WINDOW_FROM} AND {WINDOW_TO}
"""


def historic_load_epoch_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the store log, whose timestamp column holds epoch seconds, without surrogate ids.

    The same job works for any log because it only needs the name of the timestamp column.
    """
    tables = Workspace(spark, sf_dir)
    staging.historic_load(
        spark,
        src_table=tables.named("stores_log"),
        dst_table=tables.output("stage"),
        partition="20240620",
        partition_col="load_day",
        timestamp_col="logged_at",
        ts_from=WINDOW_FROM,
        ts_to=WINDOW_TO,
    )
    return read_table(spark, tables.output("stage"))


STAGING_BACKFILL_WITHOUT_IDS_SQL = f"""
WITH selected AS (
    SELECT {LOG_COLUMNS}, ds FROM accounts_log JOIN load_runs ON {ARRIVAL_EPOCH_SECONDS} BETWEEN ts_from AND ts_to
    QUALIFY run_id = max(run_id) OVER (PARTITION BY ds))
SELECT * FROM selected
UNION ALL SELECT {LOG_COLUMNS}, ds FROM accounts_stage WHERE ds NOT IN (SELECT ds FROM selected)
"""


def staging_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the staging table for all requested runs, including reruns, overlaps and empty windows.

    An outage leaves a backlog of many days, which are staged in a single pass instead of one log scan per day.
    """
    tables = Workspace(spark, sf_dir)
    log_table = tables.input("accounts_log")
    runs_table = tables.input("load_runs")
    stage_table = tables.stage_copy()
    staging.backfill(
        spark, src_table=log_table, runs_table=runs_table, dst_table=stage_table
    )
    return read_table(spark, stage_table)


STAGING_REPEATABLE_IDS_SQL = f"""
SELECT {LOG_COLUMNS}, strftime(inserted_at, '%Y%m%d') AS ds,
    row_number() OVER (PARTITION BY inserted_at::DATE ORDER BY {ARRIVAL_ORDER}) - 1 AS row_id
FROM accounts_log WHERE inserted_at IS NOT NULL
"""


def staging_repeatable_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the full log into daily partitions with deterministic ids.

    Ids start at 0 within each day, so a recorded id range still refers to the same rows after restaging.
    """
    tables = Workspace(spark, sf_dir)
    staging.stage_all_days(
        spark,
        "accounts",
        src_table=tables.input("accounts_log"),
        dst_table=tables.output("stage"),
    )
    return read_table(spark, tables.output("stage"))


STAGING_CONSOLIDATE_WITHOUT_IDS_SQL = f"""
SELECT DISTINCT {LOG_COLUMNS}, strftime(inserted_at, '%Y%m') AS ds FROM accounts_stage
"""


def staging_consolidate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consolidate daily partitions into deduplicated monthly partitions.

    Old days are rarely read individually, and overlapping load windows have duplicated some changes across them.
    """
    tables = Workspace(spark, sf_dir)
    staging.consolidate(
        spark,
        src_table=tables.input("accounts_stage"),
        dst_table=tables.output("monthly"),
    )
    return read_table(spark, tables.output("monthly"))


LOG_DAILY_COMPACTION_SQL = f"""
SELECT {ACCOUNT_COLUMNS}, inserted_at, max(log.rowkind) OVER same_day AS rowkind, strftime(inserted_at, '%Y%m%d') AS ds,
    count(*) OVER same_day AS merged_rows
FROM (FROM accounts_log WHERE {IS_INSERT_OR_UPDATE} AND id IS NOT NULL AND inserted_at IS NOT NULL) AS log
WINDOW same_day AS (PARTITION BY id, inserted_at::DATE)
QUALIFY row_number() OVER (same_day ORDER BY {descending(f"inserted_at, last_updated_on, log.rowkind, {ACCOUNT_COLUMNS}")}) = 1
"""


def log_daily_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the log to the latest change per account per day.

    A dimension that only needs end-of-day state can be loaded from the result with far fewer versions.
    """
    tables = Workspace(spark, sf_dir)
    staging.compact_log(
        spark,
        "accounts",
        src_table=tables.input("accounts_log"),
        dst_table=tables.output("compacted"),
    )
    return read_table(spark, tables.output("compacted"))


CHANGE_SLICE_VIEW_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) AS apply_order, rowkind, {ACCOUNT_COLUMNS}
FROM accounts_stage WHERE ds = '20240603' AND row_id >= {FIRST_RANGE_END} AND row_id < {SECOND_RANGE_END}
"""


def change_slice_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register one id range of a staging partition as the SQL view ``change_slice``.

    The view exposes exactly the changes that a load would read, numbered in the order they would be applied.
    """
    stage_df = Workspace(spark, sf_dir).read("accounts_stage")
    changes_df = change_slice(
        stage_df,
        ROW_ID,
        partition_col=PARTITION,
        partition="20240603",
        start=FIRST_RANGE_END,
        end=SECOND_RANGE_END,
    )
    return create_slice_view(
        changes_df.select(ROW_ID, KIND, *ACCOUNTS.columns), ROW_ID, "change_slice"
    )


CHANGE_SLICE_PREVIEW_SQL = "SELECT * FROM accounts_stage WHERE ds = '20240603' AND row_id >= 0 ORDER BY row_id LIMIT 20"


def change_slice_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 20 changes of a staging partition."""
    stage_df = Workspace(spark, sf_dir).read("accounts_stage")
    return preview_changes(
        change_slice(
            stage_df, ROW_ID, partition_col=PARTITION, partition="20240603", start=0
        ),
        ROW_ID,
    )


STAGING_QUALITY_FILTER_SQL = f"""
SELECT ds, row_id, id, CASE
    WHEN id IS NULL OR replace(id, ' ', '') = '' THEN 'missing_id'
    WHEN ({IS_INSERT_OR_UPDATE}) IS NOT TRUE THEN 'unhandled_kind'
    WHEN created_on IS NULL OR last_updated_on IS NULL THEN 'missing_time'
    WHEN last_updated_on < created_on THEN 'time_order'
    WHEN points < 0 THEN 'negative_points'
    ELSE 'ok' END AS verdict
FROM accounts_stage
"""


def staging_quality_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation result for each staged change, read back from the accepted and quarantine tables.

    Quarantining an invalid change is much easier than removing it from history later. The ``verdict`` column names
    the first rule that failed.
    """
    tables = Workspace(spark, sf_dir)
    stage_table = tables.input("accounts_stage")
    accepted_table = tables.output("accepted")
    quarantine_table = tables.output("quarantine")
    staging.quality_filter(
        spark,
        src_table=stage_table,
        dst_table=accepted_table,
        quarantine_table=quarantine_table,
    )
    results_df = (
        read_table(spark, accepted_table)
        .withColumn(VERDICT, lit(ACCEPTED))
        .unionByName(read_table(spark, quarantine_table))
    )
    return results_df.select(PARTITION, ROW_ID, ACCOUNTS.key, VERDICT)


IMPORT_TYPED_ACCOUNTS_SQL = r"""
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(points, '[+-]?[0-9]+') THEN TRY_CAST(points AS BIGINT) END AS number,
        [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
            AND text[1:4] <> '0000' AND text[12:13] < '24' THEN TRY_CAST(text AS TIMESTAMP) END
            FOR text IN [created_on, last_updated_on]] AS times
    FROM accounts_import)
SELECT * EXCLUDE (number, times) REPLACE (number AS points, times[1] AS created_on, times[2] AS last_updated_on),
    nullif(concat_ws(',',
        CASE WHEN parsed.points IS NOT NULL AND number IS NULL THEN 'points' END,
        CASE WHEN parsed.created_on IS NOT NULL AND times[1] IS NULL THEN 'created_on' END,
        CASE WHEN parsed.last_updated_on IS NOT NULL AND times[2] IS NULL THEN 'last_updated_on' END
    ), '') AS bad_columns
FROM parsed
"""


def import_typed_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import accounts from text and return the typed rows plus the quarantined rows, cast where possible.

    Values are not trimmed or inferred: any value that fails to cast becomes null and is reported in ``bad_columns``.
    """
    tables = Workspace(spark, sf_dir)
    raw_table = tables.input("accounts_import")
    typed_table = tables.output("typed")
    quarantine_table = tables.output("quarantine")
    staging.import_text(
        spark,
        "accounts",
        src_table=raw_table,
        dst_table=typed_table,
        quarantine_table=quarantine_table,
    )
    invalid_df = cast_text_columns(read_table(spark, quarantine_table), ACCOUNTS)
    return read_table(spark, typed_table).unionByName(
        invalid_df, allowMissingColumns=True
    )


LOG_PURGE_STAGED_SQL = f"""
FROM accounts_log AS logged
WHERE (inserted_at < TIMESTAMP '2024-06-07') IS NOT TRUE
    OR NOT EXISTS (FROM accounts_stage AS staged WHERE {null_safe_equals("logged", "staged", LOG_COLUMNS)})
"""


def log_purge_staged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the account log after purging already staged rows that arrived before 7 June 2024.

    Purging by age alone would permanently lose changes missed by a wrong load window, so unstaged rows are always kept.
    """
    tables = Workspace(spark, sf_dir)
    sources = {
        "log_table": tables.input("accounts_log"),
        "stage_table": tables.input("accounts_stage"),
    }
    staging.purge_log(
        spark,
        **sources,
        arrived_before=datetime(2024, 6, 7),
        dst_table=tables.output("accounts_log"),
    )
    return read_table(spark, tables.output("accounts_log"))
