"""Analytical queries over account history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dimwright.analytics import changes, identity, orders, ranks
from dimwright.operators.temporal import as_of
from dimwright.plans import publishing
from dimwright.queries.sql_parts import (
    IS_INSERT_OR_UPDATE,
    VERSION_ORDER,
    ascending,
    descending,
)
from dimwright.queries.workspace import Workspace
from dimwright.sources.tables import read_table
from dimwright.specs import ACCOUNTS

_NEWEST_FIRST = descending("row_effective, last_updated_on, rank")

DIMENSION_AS_OF_SQL = """
SELECT * FROM accounts_dim WHERE row_effective <= TIMESTAMP '2024-04-01' AND TIMESTAMP '2024-04-01' < row_expiration
"""


def dimension_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the account dimension as of the start of April 2024.

    Rows are selected by validity interval only, so reports for past dates are reproducible.
    """
    return as_of(Workspace(spark, sf_dir).read("accounts_dim"), datetime(2024, 4, 1))


DIMENSION_COLUMN_CHANGES_SQL = f"""
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER}) AS version_no
    FROM accounts_dim WHERE id IS NOT NULL),
cells AS (
    FROM (SELECT * REPLACE (points::VARCHAR AS points) FROM versions)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (
        email, nickname, phone_number, virtual_number, payment, family_account_id, points, rank, role)))
SELECT id, version_no, column_name, row_effective,
    lag(new_value) OVER (PARTITION BY id, column_name ORDER BY version_no) AS old_value, new_value
FROM cells QUALIFY version_no > 1 AND old_value IS DISTINCT FROM new_value
"""


def dimension_column_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each account's column-level changes, with the change time and the old and new values.

    Each version repeats every column, but support and audit staff need only the differences from the previous version.
    """
    return changes.get_column_changes(
        Workspace(spark, sf_dir).read("accounts_dim"), ACCOUNTS
    )


DIMENSION_HYBRID_RANK_SQL = f"""
WITH placed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {VERSION_ORDER}) AS place FROM accounts_dim),
turns AS (
    SELECT id, place, lag(rank) OVER (PARTITION BY id ORDER BY place) AS previous_rank FROM placed
    QUALIFY place > 1 AND previous_rank IS DISTINCT FROM rank),
endings AS (SELECT id, rank AS latest_rank FROM placed QUALIFY place = max(place) OVER (PARTITION BY id))
SELECT placed.* EXCLUDE (place), previous_rank, latest_rank
FROM placed ASOF LEFT JOIN turns ON placed.id = turns.id AND placed.place >= turns.place
    LEFT JOIN endings ON placed.id = endings.id
"""


def dimension_hybrid_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every account version with the account's previous and latest rank (SCD Type 6)."""
    return changes.with_previous_and_latest_values(
        Workspace(spark, sf_dir).read("accounts_dim"), ACCOUNTS, "rank"
    )


RANK_PERIODS_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY {ascending("row_effective, row_expiration, last_updated_on, rank")}) AS place
    FROM accounts_dim WHERE id IS NOT NULL AND row_effective < row_expiration),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY id, rank ORDER BY place) AS run FROM placed)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY min(place)) AS period_no, rank,
    min(row_effective) AS valid_from, max(row_expiration) AS valid_to, count(*) AS versions
FROM runs GROUP BY id, rank, run
"""


def rank_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the periods during which each account's rank was unchanged.

    Most versions change other attributes, so consecutive versions must be merged to show how long a rank was held.
    """
    return ranks.build_rank_periods(Workspace(spark, sf_dir).read("accounts_dim"))


RANK_MIGRATION_SQL = f"""
WITH ranked AS (
    SELECT id, moment, coalesce(rank, 'UNKNOWN') AS shown
    FROM accounts_dim JOIN (VALUES (TIMESTAMP '2024-04-01'), (TIMESTAMP '2024-06-01')) AS moments(moment)
        ON row_effective <= moment AND moment < row_expiration
    WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, moment ORDER BY {_NEWEST_FIRST}) = 1)
SELECT from_rank, to_rank, count(*) AS accounts FROM (
    SELECT coalesce(max(shown) FILTER (moment = '2024-04-01'), 'ABSENT') AS from_rank,
        coalesce(max(shown) FILTER (moment = '2024-06-01'), 'ABSENT') AS to_rank
    FROM ranked GROUP BY id)
GROUP BY from_rank, to_rank
"""


def rank_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count account rank transitions from April to June 2024.

    Promotions, demotions, new accounts and churned accounts each appear as a pair of ranks with a count.
    """
    accounts_df = Workspace(spark, sf_dir).read("accounts_dim")
    return ranks.count_rank_transitions(
        accounts_df, datetime(2024, 4, 1), datetime(2024, 6, 1)
    )


DAILY_RANK_POPULATION_SQL = f"""
SELECT midnight::DATE AS snapshot_day, coalesce(rank, 'UNKNOWN') AS rank, count(*) AS accounts,
    sum(coalesce(points, 0))::BIGINT AS points_total
FROM (
    FROM accounts_dim
    JOIN generate_series(TIMESTAMP '2024-01-25', TIMESTAMP '2024-06-04', INTERVAL 1 DAY) AS days(midnight)
        ON row_effective <= midnight AND midnight < row_expiration
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, midnight ORDER BY {_NEWEST_FIRST}, points DESC NULLS LAST) = 1)
GROUP BY ALL
"""


def daily_rank_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily account counts and point totals per rank since the dimension's first load.

    Members' point balances are a liability, which this reports as of each midnight.
    """
    return ranks.compute_daily_rank_totals(
        Workspace(spark, sf_dir).read("accounts_dim"),
        date(2024, 1, 25),
        date(2024, 6, 4),
    )


DAILY_POINTS_MOVEMENT_SQL = f"""
WITH movements AS (
    SELECT id, last_updated_on, max(points) - lag(max(points)) OVER (PARTITION BY id ORDER BY last_updated_on) AS moved
    FROM accounts_log WHERE {IS_INSERT_OR_UPDATE} AND id IS NOT NULL AND points IS NOT NULL AND last_updated_on IS NOT NULL
    GROUP BY id, last_updated_on)
SELECT last_updated_on::DATE AS change_day, sum(greatest(moved, 0))::BIGINT AS points_earned,
    sum(greatest(-moved, 0))::BIGINT AS points_spent, count(DISTINCT id) AS accounts
FROM movements WHERE moved <> 0 GROUP BY change_day
"""


def daily_points_movement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the points earned and spent per day.

    The log contains only balances, so each movement is the delta between an account's consecutive balances.
    """
    return changes.compute_daily_points_movement(
        Workspace(spark, sf_dir).read("accounts_log")
    )


VIRTUAL_NUMBER_CONFLICTS_SQL = """
WITH held AS (FROM accounts_dim WHERE virtual_number <> '' AND row_effective < row_expiration)
SELECT own.virtual_number, own.id, min(greatest(own.row_effective, other.row_effective)) AS first_conflict_at
FROM held AS own JOIN held AS other ON own.virtual_number = other.virtual_number AND own.id <> other.id
    AND own.row_effective < other.row_expiration AND other.row_effective < own.row_expiration
GROUP BY ALL
"""


def virtual_number_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find virtual phone numbers that were assigned to multiple accounts at the same time.

    While two accounts share a number, a rider's call may reach the wrong customer.
    """
    return identity.find_virtual_number_conflicts(
        Workspace(spark, sf_dir).read("accounts_dim")
    )


_ACCOUNT_AT_ORDER_TIME_SQL = f"""
    SELECT order_id, row_effective AS account_effective, rank AS account_rank
    FROM delivery_orders JOIN accounts_dim
        ON id = account_id AND row_effective <= ordered_at AND ordered_at < row_expiration
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_NEWEST_FIRST}) = 1"""
ORDERS_FACT_LOAD_SQL = f"""
WITH account_then AS ({_ACCOUNT_AT_ORDER_TIME_SQL}),
store_then AS (
    SELECT order_id, row_effective AS store_effective, category AS store_category
    FROM delivery_orders JOIN stores_dim USING (store_id)
    WHERE row_effective <= ordered_at AND ordered_at < row_expiration
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {descending("row_effective, category")}) = 1)
FROM (SELECT DISTINCT * FROM delivery_orders)
    LEFT JOIN account_then USING (order_id) LEFT JOIN store_then USING (order_id)
"""


def orders_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load and return the order fact table, joined to the account and store versions valid at order time.

    Each order appears exactly once, even if versions overlap. If no version matches, that dimension's columns are null.
    """
    workspace = Workspace(spark, sf_dir)
    publishing.load_order_facts(
        spark,
        orders_table=workspace.input("delivery_orders"),
        accounts_table=workspace.input("accounts_dim"),
        stores_table=workspace.input("stores_dim"),
        dst_table=workspace.output("order_facts"),
    )
    return read_table(spark, workspace.output("order_facts"))


ORDERS_LINK_AUDIT_SQL = """
WITH compared AS (
    SELECT order_id, account_id, ordered_at, amount,
        bool_or(row_effective <= ordered_at AND ordered_at < row_expiration) AS fits,
        bool_or(row_effective <= ordered_at) AS has_earlier, bool_or(row_effective > ordered_at) AS has_later
    FROM delivery_orders LEFT JOIN accounts_dim ON id = account_id AND row_effective < row_expiration
    GROUP BY ALL)
SELECT date_trunc('month', ordered_at)::DATE AS order_month, CASE
        WHEN account_id IS NULL THEN 'no_account'
        WHEN ordered_at IS NULL THEN 'no_time'
        WHEN fits THEN 'linked'
        WHEN has_earlier AND has_later THEN 'in_gap'
        WHEN has_earlier THEN 'after_last_version'
        WHEN has_later THEN 'before_first_version'
        ELSE 'no_version' END AS outcome,
    count(*) AS order_count, sum(coalesce(amount, 0))::BIGINT AS amount
FROM compared GROUP BY order_month, outcome
"""


def orders_link_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize by month how many orders match an account version, and why the others do not.

    Unmatched orders are excluded from every account-level report, and the reason indicates which maintenance job to run.
    """
    workspace = Workspace(spark, sf_dir)
    return orders.summarize_join_outcomes(
        workspace.read("delivery_orders"), workspace.read("accounts_dim")
    )


REVENUE_AS_WAS_AS_IS_SQL = f"""
WITH account_then AS ({_ACCOUNT_AT_ORDER_TIME_SQL}),
account_now AS (
    FROM accounts_dim WHERE row_indicator QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_NEWEST_FIRST}) = 1)
SELECT date_trunc('month', ordered_at)::DATE AS order_month, coalesce(account_rank, 'UNKNOWN') AS rank_then,
    coalesce(rank, 'UNKNOWN') AS rank_now, count(*) AS order_count, sum(coalesce(amount, 0))::BIGINT AS revenue
FROM (SELECT DISTINCT * FROM delivery_orders WHERE status = 'DELIVERED' AND ordered_at IS NOT NULL)
    LEFT JOIN account_then USING (order_id) LEFT JOIN account_now ON id = account_id
GROUP BY ALL
"""


def revenue_as_was_as_is(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly revenue by the account's rank at order time (as-was) and its current rank (as-is).

    As-was shows the revenue each rank generated at the time; as-is shows the past spend of each rank's current members.
    """
    workspace = Workspace(spark, sf_dir)
    return orders.compute_revenue_by_rank(
        workspace.read("delivery_orders"), workspace.read("accounts_dim")
    )


FAMILY_HEADS_SQL = f"""
WITH RECURSIVE members AS (
    SELECT id, family_account_id AS link FROM accounts_dim WHERE row_indicator AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY {descending("row_effective, last_updated_on, family_account_id")}) = 1),
reached AS (
    SELECT id, id AS head_id, 0::BIGINT AS link_depth FROM members
    WHERE link IS NULL OR link = id OR link NOT IN (SELECT id FROM members)
    UNION ALL
    SELECT members.id, head_id, link_depth + 1 FROM members JOIN reached ON link = reached.id AND link <> members.id)
SELECT id, head_id, link_depth, nullif(count(head_id) OVER (PARTITION BY head_id), 0) AS family_size,
    head_id IS NULL AS circular
FROM members LEFT JOIN reached USING (id)
"""


def family_heads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each account to the root account of its family.

    A parent link may point to another member rather than the root, so links are followed transitively. Chains that
    lead into a cycle are flagged.
    """
    return identity.resolve_family_roots(Workspace(spark, sf_dir).read("accounts_dim"))


DUPLICATE_ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM accounts_dim WHERE id IS NOT NULL AND len(string_split(email, '@')) = 2
    UNION
    SELECT id, regexp_replace(phone_number, '[^0-9]', '', 'g') FROM accounts_dim
    WHERE id IS NOT NULL AND regexp_matches(phone_number, '[0-9]')),
spokes AS (SELECT id, min(id) OVER (PARTITION BY contact) AS hub FROM contacts),
links AS (SELECT id AS near, hub AS far FROM spokes UNION SELECT hub, id FROM spokes),
labels AS (
    SELECT DISTINCT id, id AS label FROM accounts_dim
    WHERE id IS NOT NULL AND id NOT IN (SELECT near FROM links WHERE far < near)
    UNION
    SELECT far, label FROM labels JOIN links ON near = id AND label < far)
SELECT id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size FROM labels GROUP BY id
"""


def duplicate_account_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts into connected components by shared contact details.

    Accounts in a group probably belong to one person. Historical versions are included, since a customer who changes
    contact details is still the same customer.
    """
    return identity.find_duplicate_accounts(
        Workspace(spark, sf_dir).read("accounts_dim")
    )
