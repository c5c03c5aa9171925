"""Maintenance queries for dimension tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dimwright.plans import maintenance, publishing
from dimwright.queries.sql_parts import (
    ACCOUNT_COLUMNS,
    IS_INSERT_OR_UPDATE,
    OPEN_EXPIRATION,
    VERSION_ORDER,
)
from dimwright.queries.workspace import Workspace
from dimwright.sources.tables import read_table

DIMENSION_ROLLBACK_SQL = f"""
SELECT {ACCOUNT_COLUMNS}, row_effective, CASE WHEN reopens THEN {OPEN_EXPIRATION} ELSE row_expiration END AS row_expiration,
    CASE WHEN reopens THEN true ELSE row_indicator END AS row_indicator
FROM (SELECT *, row_expiration >= TIMESTAMP '2024-06-03' AND row_expiration < {OPEN_EXPIRATION} AS reopens FROM accounts_dim)
WHERE row_effective < TIMESTAMP '2024-06-03'
"""


def dimension_rollback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account dimension as it was before the load of 3 June 2024, which stopped midway.

    A half-applied load cannot simply be run again. Its versions are removed and those it closed are reopened.
    """
    dim_table = Workspace(spark, sf_dir).dimension_copy("accounts")
    maintenance.rollback(
        spark, "accounts", dim_table=dim_table, before=datetime(2024, 6, 3)
    )
    return read_table(spark, dim_table)


DIMENSION_REPAIR_INTERVALS_SQL = f"""
SELECT {ACCOUNT_COLUMNS}, row_effective, coalesce(next_start, {OPEN_EXPIRATION}) AS row_expiration, next_start IS NULL AS row_indicator
FROM (SELECT *, lead(row_effective) OVER (PARTITION BY id ORDER BY {VERSION_ORDER}) AS next_start FROM accounts_dim)
WHERE id IS NOT NULL
UNION ALL SELECT * FROM accounts_dim WHERE id IS NULL
"""


def dimension_repair_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the dimension so that each account has contiguous validity intervals and one current row.

    In a point-in-time join, gaps drop facts and overlaps duplicate them, so each version must end when the next starts.
    """
    dim_table = Workspace(spark, sf_dir).dimension_copy("accounts")
    maintenance.repair(spark, "accounts", dim_table=dim_table)
    return read_table(spark, dim_table)


DIMENSION_REMOVE_REPLAYS_SQL = f"""
WITH placed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER}) AS place,
        count(*) OVER (PARTITION BY id) AS size
    FROM accounts_dim WHERE id IS NOT NULL),
originals AS (
    SELECT {ACCOUNT_COLUMNS}, row_effective, place, lead(place - 1, 1, size) OVER (PARTITION BY id ORDER BY place) AS run_end
    FROM (FROM placed QUALIFY place = min(place) OVER (PARTITION BY {ACCOUNT_COLUMNS})))
SELECT o.* EXCLUDE (place, run_end), e.row_expiration, e.row_indicator, run_end - o.place AS replays_removed
FROM originals AS o JOIN placed AS e ON e.id = o.id AND e.place = run_end
UNION ALL SELECT *, 0 FROM accounts_dim WHERE id IS NULL
"""


def dimension_remove_replays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the account dimension by removing replayed versions.

    The version preceding a run of duplicates is extended to cover their intervals, and ``replays_removed`` counts them.
    """
    tables = Workspace(spark, sf_dir)
    dim_table = tables.dimension_copy("accounts")
    deduped_table = tables.output("cleaned")
    maintenance.remove_replays(
        spark, "accounts", dim_table=dim_table, dst_table=deduped_table
    )
    return read_table(spark, deduped_table)


DIMENSION_ARCHIVE_SQL = """
SELECT *, CASE WHEN NOT row_indicator AND row_expiration < TIMESTAMP '2024-05-01'
    THEN strftime(row_expiration, '%Y%m') END AS archive_month
FROM accounts_dim
"""


def dimension_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive versions closed before May 2024 and return both live and archived rows.

    Old versions are rarely queried, and archiving keeps the live table small. ``archive_month`` is null for live rows.
    """
    tables = Workspace(spark, sf_dir)
    table_kwargs = {
        "dim_table": tables.dimension_copy("accounts"),
        "archive_table": tables.output("archive"),
    }
    maintenance.archive(
        spark, "accounts", **table_kwargs, closed_before=datetime(2024, 5, 1)
    )
    return maintenance.read_with_archive(spark, "accounts", **table_kwargs)


ACCOUNT_ERASURE_SQL = f"""
WITH deleted AS (
    SELECT id
    FROM (SELECT id, max(inserted_at) AS deleted_at FROM accounts_log WHERE rowkind = 'DELETE' GROUP BY id) AS d
    WHERE id IS NOT NULL AND deleted_at IS NOT NULL
        AND NOT EXISTS (FROM accounts_log AS l WHERE l.id = d.id AND {IS_INSERT_OR_UPDATE} AND inserted_at > deleted_at))
SELECT *, false AS erased FROM accounts_dim ANTI JOIN deleted USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (email, nickname, phone_number, virtual_number), true AS erased
FROM accounts_dim SEMI JOIN deleted USING (id)
"""


def account_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Erase deleted accounts' PII from the dimension, staging table and log, and return the dimension.

    Only contact details are removed, which honors the right to be forgotten while preserving historical report totals.
    """
    tables = Workspace(spark, sf_dir)
    maintenance.erase_deleted(
        spark,
        "accounts",
        log_table=tables.input("accounts_log"),
        stage_table=tables.input("accounts_stage"),
        dim_table=tables.dimension_copy("accounts"),
        dst_log_table=tables.output("erased_log"),
        dst_stage_table=tables.output("erased_stage"),
        dst_dim_table=tables.output("erased_dim"),
    )
    return read_table(spark, tables.output("erased_dim"))


DIMENSION_VERSION_KEYS_SQL = f"""
SELECT version_key,
    CASE WHEN id IS NOT NULL THEN row_number() OVER (PARTITION BY id ORDER BY version_key) END AS version_no,
    * EXCLUDE (version_key)
FROM (SELECT row_number() OVER (ORDER BY {VERSION_ORDER}) AS version_key, * FROM accounts_dim)
"""


def dimension_version_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a surrogate key and a version number to every row of the account dimension.

    Facts can then reference a version by a single key. Keys are deterministic for the same input rows.
    """
    tables = Workspace(spark, sf_dir)
    dim_table = tables.input("accounts_dim")
    keyed_table = tables.output("keyed")
    publishing.publish_version_keys(
        spark, "accounts", dim_table=dim_table, dst_table=keyed_table
    )
    return read_table(spark, keyed_table)


DIMENSION_INFERRED_ACCOUNTS_SQL = f"""
SELECT account_id AS id, coalesce(min(ordered_at), TIMESTAMP '2024-06-29') AS row_effective, {OPEN_EXPIRATION} AS row_expiration,
    true AS row_indicator, count(DISTINCT order_id) AS waiting_orders
FROM delivery_orders
WHERE account_id IS NOT NULL AND NOT EXISTS (FROM accounts_dim AS d WHERE d.id = account_id)
GROUP BY account_id
"""


def dimension_inferred_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append and return placeholders (inferred members) for accounts that have orders but no dimension row.

    An order can be loaded before its account. The placeholder keeps joins from dropping it until the account arrives.
    """
    tables = Workspace(spark, sf_dir)
    publishing.infer_accounts(
        spark,
        orders_table=tables.input("delivery_orders"),
        dim_table=tables.dimension_copy("accounts"),
        report_table=tables.output("placeholders"),
        load_time=datetime(2024, 6, 29),
    )
    return read_table(spark, tables.output("placeholders"))


_ATTRIBUTE_COLUMNS = ACCOUNT_COLUMNS.split(", ")[1:]
DIMENSION_FILL_PLACEHOLDERS_SQL = f"""
WITH marked AS (
    SELECT *, id IS NOT NULL AND {" AND ".join(f"{name} IS NULL" for name in _ATTRIBUTE_COLUMNS)} AS is_placeholder
    FROM accounts_dim_inferred),
firsts AS (
    FROM marked WHERE NOT is_placeholder QUALIFY row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER}) = 1)
SELECT id, {", ".join(f"firsts.{name}" for name in _ATTRIBUTE_COLUMNS)}, marked.row_effective,
    greatest(marked.row_effective, firsts.row_effective) AS row_expiration, false AS row_indicator
FROM marked JOIN firsts USING (id) WHERE marked.is_placeholder
UNION ALL SELECT * EXCLUDE (is_placeholder) FROM marked
WHERE NOT (is_placeholder AND EXISTS (FROM firsts WHERE firsts.id = marked.id))
"""


def dimension_fill_placeholders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill each placeholder in the dimension from its account's first real version.

    Early-arriving orders then join to populated attributes, and the account keeps a single current row.
    """
    dim_table = Workspace(spark, sf_dir).dimension_copy(
        "accounts", "accounts_dim_inferred"
    )
    maintenance.fill_placeholders(spark, "accounts", dim_table=dim_table)
    return read_table(spark, dim_table)
