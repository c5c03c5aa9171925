"""Audit and sizing queries for the change log, staging table and dimension."""

from pyspark.sql import DataFrame, SparkSession

from dimwright.audits import integrity, loads, profile, sizing
from dimwright.plans import publishing
from dimwright.queries.sql_parts import (
    ACCOUNT_COLUMNS,
    IS_INSERT_OR_UPDATE,
    KIND_COUNTS,
    LOG_COLUMNS,
    OPEN_EXPIRATION,
    ARRIVAL_EPOCH_SECONDS,
    null_safe_equals,
)
from dimwright.queries.workspace import Workspace
from dimwright.sources.tables import read_table
from dimwright.specs import ACCOUNTS

LOAD_AUDIT_DIMENSION_SQL = f"""
SELECT ds, count(*) AS staged_rows, {KIND_COUNTS}, count(*) - count(id) AS null_ids, count(DISTINCT id) AS accounts,
    min(row_id) AS min_row_id, max(row_id) AS max_row_id,
    min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at
FROM accounts_stage GROUP BY ds
"""


def load_audit_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the audit table, with one row per staged partition.

    Use it to spot loads that are unusually small or consist mostly of changes the dimension ignores.
    """
    tables = Workspace(spark, sf_dir)
    publishing.audit_loads(
        spark,
        src_table=tables.input("accounts_stage"),
        dst_table=tables.output("audit"),
    )
    return read_table(spark, tables.output("audit"))


STAGING_INDEX_RANGES_SQL = """
WITH placed AS (
    SELECT ds, row_id, row_number() OVER (PARTITION BY ds ORDER BY row_id) - 1 AS place,
        count(*) OVER (PARTITION BY ds) AS size
    FROM accounts_stage)
SELECT ds, (place * 4 // size + 1)::INT AS range_no, min(row_id) AS start_index, max(row_id) + 1 AS end_index,
    count(*) AS change_count
FROM placed GROUP BY ds, range_no
"""


def staging_index_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each staged partition into four row ID ranges with balanced change counts."""
    return loads.compute_index_ranges(
        Workspace(spark, sf_dir).read("accounts_stage"), ranges=4
    )


DIMENSION_DRY_RUN_SQL = f"""
WITH counted AS (
    SELECT id, {KIND_COUNTS}, count(*) FILTER (rowkind = 'INSERT' AND row_id > last_update) AS trailing_inserts,
        (SELECT count(*) FROM accounts_dim AS d WHERE d.id = c.id AND row_indicator) AS current_before
    FROM (
        SELECT *, max(row_id) FILTER (rowkind = 'UPDATE') OVER (PARTITION BY id) AS last_update
        FROM accounts_stage WHERE ds = '20240603' AND id IS NOT NULL) AS c
    GROUP BY id)
SELECT id, inserts, updates, ignored, current_before,
    CASE WHEN updates = 0 THEN current_before + inserts ELSE 1 + trailing_inserts END AS current_after,
    current_before + inserts + updates - current_after AS rows_closed
FROM counted
"""


def dimension_dry_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the per-account impact of loading one staged partition.

    Nothing is written, so a suspect partition can be reviewed before it is applied to the dimension.
    """
    tables = Workspace(spark, sf_dir)
    return loads.dry_run_load(
        tables.read("accounts_stage"), tables.read("accounts_dim"), ACCOUNTS, "20240603"
    )


LOG_STAGE_RECONCILE_SQL = f"""
WITH logged AS (SELECT {LOG_COLUMNS} FROM accounts_log), staged AS (SELECT {LOG_COLUMNS} FROM accounts_stage)
SELECT inserted_at::DATE AS log_day, count(*) FILTER (side = 'log') AS log_rows,
    count(*) FILTER (side = 'stage') AS staged_rows, count(*) FILTER (side = 'missing') AS missing_rows,
    count(*) FILTER (side = 'surplus') AS surplus_rows
FROM (
    SELECT inserted_at, 'log' AS side FROM logged
    UNION ALL SELECT inserted_at, 'stage' FROM staged
    UNION ALL SELECT inserted_at, 'missing' FROM (FROM logged EXCEPT ALL FROM staged)
    UNION ALL SELECT inserted_at, 'surplus' FROM (FROM staged EXCEPT ALL FROM logged))
WHERE inserted_at IS NOT NULL GROUP BY log_day
"""


def log_stage_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile staging with the change log, counting missing and surplus rows per day.

    This detects gaps and overlaps between load windows. Rows are compared on all columns, and duplicates are counted.
    """
    tables = Workspace(spark, sf_dir)
    return loads.reconcile_log_with_stage(
        tables.read("accounts_log"), tables.read("accounts_stage")
    )


STAGE_DIMENSION_RECONCILE_SQL = f"""
WITH staged AS (
    SELECT *, row_number() OVER (PARTITION BY {ACCOUNT_COLUMNS} ORDER BY ds, row_id) AS nth FROM accounts_stage WHERE {IS_INSERT_OR_UPDATE}),
stored AS (SELECT {ACCOUNT_COLUMNS}, count(*) AS copies FROM accounts_dim GROUP BY ALL)
SELECT ds, count(*) FILTER (applied) AS applied_rows, count(*) FILTER (NOT applied) AS missing_rows,
    max(row_id) FILTER (applied) AS last_applied_row_id, min(row_id) FILTER (NOT applied) AS first_missing_row_id
FROM (
    SELECT ds, row_id, nth <= coalesce(copies, 0) AS applied
    FROM staged LEFT JOIN stored ON {null_safe_equals("staged", "stored", ACCOUNT_COLUMNS)})
GROUP BY ds
"""


def stage_dimension_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each staged partition has been applied to the account dimension.

    Only row contents are compared, so this also finds the resume point for a dimension with no load metadata.
    """
    tables = Workspace(spark, sf_dir)
    return loads.reconcile_stage_with_dimension(
        tables.read("accounts_stage"), tables.read("accounts_dim"), ACCOUNTS
    )


STAGING_WINDOW_COVERAGE_SQL = f"""
SELECT inserted_at::DATE AS log_day, count(*) AS log_rows, count(*) FILTER (targets = 0) AS uncovered_rows,
    count(*) FILTER (targets = 1) AS single_rows, count(*) FILTER (targets > 1) AS multiple_rows
FROM (
    SELECT inserted_at, (SELECT count(DISTINCT ds) FROM load_runs WHERE {ARRIVAL_EPOCH_SECONDS} BETWEEN ts_from AND ts_to) AS targets
    FROM accounts_log WHERE inserted_at IS NOT NULL)
GROUP BY log_day
"""


def staging_window_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the changes per day that the requested runs would miss, stage once or stage multiple times.

    This catches misconfigured load windows before the runs execute.
    """
    tables = Workspace(spark, sf_dir)
    return loads.audit_window_coverage(
        tables.read("accounts_log"), tables.read("load_runs")
    )


LOG_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count,
        CASE WHEN typeof(min({name})) = 'VARCHAR'
            THEN count(*) FILTER (replace({name}::VARCHAR, ' ', '') = '') END AS blank_count,
        CASE WHEN typeof(min({name})) = 'VARCHAR' THEN max(length({name}::VARCHAR)) END AS max_length
    FROM accounts_log""" for name in LOG_COLUMNS.split(", "))


def log_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each account log column: null, blank and distinct counts, and maximum string length.

    Drift in the source data usually shows up here first. All metrics are exact.
    """
    return profile.profile_columns(Workspace(spark, sf_dir).read("accounts_log"))


CHANGE_SEQUENCE_FAULTS_SQL = """
WITH compared AS (
    SELECT id, rowkind, last_updated_on < max(last_updated_on) OVER earlier AS is_stale,
        count(*) OVER earlier AS rows_before,
        max(inserted_at) FILTER (rowkind = 'DELETE') OVER earlier AS deleted_at,
        max(inserted_at) FILTER (rowkind = 'INSERT') OVER earlier AS created_at
    FROM accounts_log WHERE rowkind IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL AND inserted_at IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY id ORDER BY epoch_us(inserted_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT id, count(*) AS change_count, count(*) FILTER (is_stale) AS stale_changes,
    count(*) FILTER (rowkind = 'INSERT' AND rows_before > 0) AS late_inserts,
    count(*) FILTER (rowkind = 'UPDATE' AND deleted_at > coalesce(created_at, '-infinity')) AS updates_after_delete
FROM compared GROUP BY id HAVING stale_changes + late_inserts + updates_after_delete > 0
"""


def change_sequence_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts whose changes arrive out of order.

    Loads apply changes in arrival order, so a stale change, a late INSERT or an UPDATE after a DELETE leaves an
    incorrect current row.
    """
    return integrity.audit_change_sequence(
        Workspace(spark, sf_dir).read("accounts_log"), ACCOUNTS
    )


DIMENSION_INTEGRITY_AUDIT_SQL = f"""
WITH flags AS (
    SELECT id, count(*) AS versions, count(*) FILTER (row_indicator) AS current_rows,
        count(*) FILTER (row_indicator IS DISTINCT FROM (row_expiration = {OPEN_EXPIRATION})) AS flag_faults,
        count(*) FILTER (row_expiration < row_effective) AS inverted_rows
    FROM accounts_dim WHERE id IS NOT NULL GROUP BY id),
steps AS (
    SELECT id, epoch_us(row_effective) - epoch_us(max(row_expiration) OVER (
        PARTITION BY id ORDER BY row_effective, row_expiration
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS step
    FROM accounts_dim WHERE row_effective < row_expiration)
SELECT flags.*, count(*) FILTER (step < 0) AS overlap_count, count(*) FILTER (step > 0) AS gap_count,
    coalesce(sum(step) FILTER (step > 0), 0)::BIGINT AS gap_micros
FROM flags LEFT JOIN steps USING (id) GROUP BY ALL
"""


def dimension_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the integrity violations in each account's history.

    Use it to decide whether a repair is needed: a valid account has exactly one current row and no violations.
    """
    return integrity.audit_dimension_integrity(
        Workspace(spark, sf_dir).read("accounts_dim"), ACCOUNTS
    )


def approx_changed_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts changed per day and per trailing week.

    This cardinality, more than the change count, determines how many rows a load closes and whether it can broadcast.
    """
    return sizing.estimate_changed_accounts(
        Workspace(spark, sf_dir).read("accounts_log")
    )


def approx_arrival_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between change time and arrival time.

    They show how long after midnight a load must wait to capture nearly all of the day's changes.
    """
    return sizing.estimate_arrival_lag(Workspace(spark, sf_dir).read("accounts_log"))


def approx_hot_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts that generate at least 1% of a day's changes.

    These hot keys are usually shared accounts or faulty clients, and they bloat the dimension with versions.
    """
    return sizing.find_hot_accounts(
        Workspace(spark, sf_dir).read("accounts_log"), share=0.01
    )


def approx_balanced_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the log into 16 load windows with roughly equal change counts.

    With fixed-length windows, the busiest one would bottleneck a backfill.
    """
    return sizing.plan_balanced_windows(
        Workspace(spark, sf_dir).read("accounts_log"), windows=16
    )
