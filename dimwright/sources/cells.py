"""Partition a table by time and key hash, so a micro-batch reads only the sections it can affect.

A section name such as ``20240603@5of16`` encodes the period, shard index and shard count. Writes too small to fill one
file per day use a monthly period, ``202406~``, which sorts after every day of that month. Named periods such as
``current`` sort after all months. Section names are self-describing, so the shard count can change at any time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    concat,
    lit,
    pmod,
    regexp_replace,
    xxhash64,
)

from dimwright.operators.skew import is_small_in_bytes
from dimwright.sources.stored import StoredTable
from dimwright.sources.versioned import UNDIVIDED

KEY_SHARDS_SETTING = "spark.dimwright.keyShards"

_DEFAULT_SHARDS = 16
_MAX_SHARDS = 1024


def period_of(section: str) -> str:
    """Return the section name without its shard suffix."""
    return section.partition("@")[0]


@dataclass(frozen=True)
class ShardLayout:
    """A layout by period and key hash. ``day`` is each row's yyyyMMdd day or named period; ``key`` is the shard key."""

    day: Column
    key: str

    def section(self, df: DataFrame) -> Column:
        """Return an expression that assigns each row of ``df`` to a section for writing."""
        num_shards = int(
            df.sparkSession.conf.get(KEY_SHARDS_SETTING, str(_DEFAULT_SHARDS))
        )
        if num_shards < 1 or _MAX_SHARDS % num_shards:
            raise ValueError(
                f"{KEY_SHARDS_SETTING} must be a power of two up to {_MAX_SHARDS}"
            )
        period = (
            regexp_replace(self.day, "[0-9]{2}$", "~")
            if is_small_in_bytes(df)
            else self.day
        )
        return concat(
            period,
            lit("@"),
            (self._slot() % num_shards).cast("string"),
            lit(f"of{num_shards}"),
        )

    def holding(self, table: StoredTable, df: DataFrame) -> list[str]:
        """Return the sections that may contain rows with the same keys and days as ``df``."""
        slots_by_period: dict[str, set[int]] = {}
        for day, slots in df.groupBy(self.day).agg(collect_set(self._slot())).collect():
            for period in (day, f"{day[:-2]}~"):
                slots_by_period.setdefault(period, set()).update(slots)
        return _select_sections(
            table, lambda period: slots_by_period.get(period, set())
        )

    def since(self, table: StoredTable, df: DataFrame, first_day: Column) -> list[str]:
        """Return the sections that may contain rows for a key in ``df`` on or after that key's ``first_day``."""
        slot_start_days = (
            df.groupBy(self._slot()).agg(F.min(first_day)).dropna().collect()
        )
        return _select_sections(
            table,
            lambda period: {slot for slot, day in slot_start_days if day <= period},
        )

    def _slot(self) -> Column:
        return pmod(xxhash64(self.key), lit(_MAX_SHARDS))


def _select_sections(
    table: StoredTable, get_period_slots: Callable[[str], set[int]]
) -> list[str]:
    def has_matching_slot(section: str) -> bool:
        shard, num_shards = map(int, (section.partition("@")[2] or "0of1").split("of"))
        return any(
            slot % num_shards == shard for slot in get_period_slots(period_of(section))
        )

    return [
        name
        for name in table.sections()
        if name == UNDIVIDED or has_matching_slot(name)
    ]
