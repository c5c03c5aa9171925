"""DuckDB SQL fragments shared by the expected-result queries."""

ACCOUNT_COLUMNS = (
    "id, email, nickname, phone_number, virtual_number, payment, family_account_id, points, rank, role, "
    "created_on, last_updated_on"
)
LOG_COLUMNS = f"{ACCOUNT_COLUMNS}, inserted_at, rowkind"
OPEN_EXPIRATION = "TIMESTAMP '9999-12-31 00:00:00'"
ARRIVAL_EPOCH_SECONDS = "epoch_us(date_trunc('second', inserted_at)) // 1000000"
IS_INSERT_OR_UPDATE = "rowkind IN ('INSERT', 'UPDATE')"
KIND_COUNTS = f"""count(*) FILTER (rowkind = 'INSERT') AS inserts, count(*) FILTER (rowkind = 'UPDATE') AS updates,
    count(*) FILTER (({IS_INSERT_OR_UPDATE}) IS NOT TRUE) AS ignored"""


def ascending(columns: str) -> str:
    """Build an ascending ORDER BY list with nulls first."""
    return ", ".join(f"{name} ASC NULLS FIRST" for name in columns.split(", "))


def descending(columns: str) -> str:
    """Build a descending ORDER BY list with nulls last, the exact reverse of :func:`ascending`."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def null_safe_equals(left_alias: str, right_alias: str, columns: str) -> str:
    """Build a null-safe equality predicate on the given columns of two table aliases."""
    return " AND ".join(
        f"{left_alias}.{name} IS NOT DISTINCT FROM {right_alias}.{name}"
        for name in columns.split(", ")
    )


ARRIVAL_ORDER = ascending(f"inserted_at, last_updated_on, rowkind, {ACCOUNT_COLUMNS}")
VERSION_ORDER = ascending(
    f"row_effective, row_expiration, last_updated_on, {ACCOUNT_COLUMNS}, row_indicator"
)


def applied(
    changes_sql: str,
    *,
    dimension: str = "accounts_dim",
    columns: str = ACCOUNT_COLUMNS,
    closing: str = "'UPDATE'",
) -> str:
    """Build a query that returns an SCD Type 2 dimension with the given changes applied.

    ``changes_sql`` must provide ``rowkind``, ``load_time`` and a ``step`` sequence number that is unique per key.
    The first entry in ``columns`` is the business key.
    """
    key_col = columns.partition(",")[0]
    return f"""
WITH changes AS MATERIALIZED ({changes_sql}),
closers AS (SELECT {key_col} AS closed_key, step, load_time AS closed_at FROM changes WHERE rowkind IN ({closing})),
first_closers AS (SELECT closed_key, arg_min(closed_at, step) AS closed_at FROM closers GROUP BY closed_key)
SELECT {columns}, row_effective,
    CASE WHEN row_indicator AND closed_at IS NOT NULL THEN closed_at ELSE row_expiration END AS row_expiration,
    CASE WHEN row_indicator AND closed_at IS NOT NULL THEN false ELSE row_indicator END AS row_indicator
FROM {dimension} LEFT JOIN first_closers ON {key_col} = closed_key
UNION ALL
SELECT {columns}, load_time, coalesce(closed_at, {OPEN_EXPIRATION}), closed_at IS NULL
FROM changes ASOF LEFT JOIN closers ON {key_col} = closed_key AND changes.step < closers.step
WHERE {IS_INSERT_OR_UPDATE}
"""
