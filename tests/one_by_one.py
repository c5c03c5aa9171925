"""Row-by-row reference implementation of the load rules, used to verify the set-based operators."""

from dimwright.specs import ACCOUNTS, OPEN_EXPIRATION
from tests.helpers import Record


def _columns_match(left: Record, right: Record, *ignored_columns: str) -> bool:
    return all(
        left.get(name) == right.get(name)
        for name in ACCOUNTS.columns
        if name not in ignored_columns
    )


def apply_changes_sequentially(
    dimension: list[Record], changes: list[Record], mode: str = "versions"
) -> tuple[list[Record], list[Record]]:
    """Apply changes in list order, using ``at`` as the effective time. Return the updated dimension and rejected changes."""
    rows = [dict(row) for row in dimension]
    rejected_changes = []
    last_change_by_key = {}
    for change in changes:
        key, row_kind, effective_at = (
            change.get("id"),
            change.get("rowkind"),
            change["at"],
        )
        if row_kind not in ("INSERT", "UPDATE") and (row_kind, mode) != (
            "DELETE",
            "deletes",
        ):
            continue
        current_rows = [
            row
            for row in rows
            if key is not None and row["id"] == key and row["row_indicator"]
        ]
        baseline_rows = (
            [last_change_by_key[key]] if key in last_change_by_key else current_rows
        )
        last_change_by_key[key] = change

        if mode == "change-time" and (
            key is None
            or effective_at is None
            or any(effective_at < row["row_effective"] for row in current_rows)
        ):
            rejected_changes.append(change)
            continue
        if row_kind == "UPDATE" and key is not None:
            if mode == "skip-unchanged" and any(
                _columns_match(row, change, "last_updated_on") for row in baseline_rows
            ):
                continue
            if (
                mode == "overwrite"
                and len(current_rows) == 1
                and _columns_match(current_rows[0], change, "points", "last_updated_on")
            ):
                current_rows[0].update(
                    points=change.get("points"),
                    last_updated_on=change.get("last_updated_on"),
                )
                continue

        if row_kind != "INSERT":
            for row in current_rows:
                row.update(row_expiration=effective_at, row_indicator=False)
        if row_kind != "DELETE":
            values = {name: change.get(name) for name in ACCOUNTS.columns}
            rows.append(
                {
                    **values,
                    "row_effective": effective_at,
                    "row_expiration": OPEN_EXPIRATION,
                    "row_indicator": True,
                }
            )
    return rows, rejected_changes
