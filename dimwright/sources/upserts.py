"""Incremental, merge-on-read upserts for tables with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimwright.functions.rows import get_max_per_key
from dimwright.sources.versioned import VersionedTable

_UPSERT_RULE_KEY = "upsert_rule"


def upsert(
    table: VersionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> None:
    """Upsert rows into a table, keeping the row with the highest ``precedence`` values for each key.

    Only the incoming rows are written; deduplication happens on read and during periodic compaction. Precedence
    does not depend on arrival order, so upserting stale or replayed rows has no effect.
    """
    rule = {"keys": list(keys), "precedence": list(precedence)}
    table.write(
        _deduplicate_by_precedence(rows, **rule),
        replace=(),
        notes={_UPSERT_RULE_KEY: rule},
    )
    table.compact(lambda df: _deduplicate_by_precedence(df, **rule))


def read_upserted(table: VersionedTable) -> DataFrame:
    """Read a table, excluding rows superseded by upserts."""
    if _UPSERT_RULE_KEY in table.notes and not table.is_single_write:
        return _deduplicate_by_precedence(table.read(), **table.notes[_UPSERT_RULE_KEY])
    return table.read()


def _deduplicate_by_precedence(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    return get_max_per_key(rows, keys, [*precedence, *rows.columns]).select(
        *rows.columns
    )
