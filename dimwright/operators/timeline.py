"""Resolve the valid version of each key at any point in time, even if its history has overlaps or gaps.

Where versions overlap, the latest start takes precedence, so a long version can be interrupted and then resume::

    versions    A ──────────────────────────┤        C ────────
                      B ───────┤
    timeline    A ────B ───────A ───────────┤        C ────────
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    least,
    length,
    lit,
    struct,
    when,
)

from dimwright.functions.rows import all_not_null
from dimwright.functions.times import epoch_micros
from dimwright.operators.sequences import KeyedSequences, next_non_null, max_before
from dimwright.operators.skew import fits_broadcast, materialize_if_large
from dimwright.operators.temporal import join_latest_state
from dimwright.sources.scratch import materialize, materialize_with_metrics
from dimwright.specs import EFFECTIVE, EXPIRATION

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
VERSION = "version"

_TICK_BITS = 63
_MAX_CANDIDATE_PERIODS_PER_ROW = 500


def build_timeline(
    dimension_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Split each key's history into non-overlapping periods: the key, ``valid_from``, ``valid_to``, ``version``.

    ``version`` is a struct of the effective time, the given columns and the expiration. Where versions overlap,
    the greatest struct, and therefore the latest start, takes precedence. Gaps in history are preserved.

    A version is valid from its start until it ends or the next one starts. Extra processing is only needed when a
    version encloses its successor and therefore resumes after the successor ends.
    """
    start = col(VERSION)[EFFECTIVE]
    end = col(VERSION)[EXPIRATION]
    versions_df = dimension_df.where(
        all_not_null(key) & (col(EFFECTIVE) < col(EXPIRATION))
    ).select(key, struct(EFFECTIVE, *columns, EXPIRATION).alias(VERSION))
    sequences = KeyedSequences.of(versions_df, [key], [VERSION]).scan(
        _next_start=next_non_null(start),
        _next_end=next_non_null(end),
        _reach=max_before(end),
    )
    enclosing_level = when(
        end > col("_next_end"), _tree_level(_to_tick(start), _to_tick(end) - 1)
    )
    scanned_df = (
        sequences.rows().withColumn("_level", enclosing_level).drop("_next_end")
    )
    scanned_df, metrics = materialize_with_metrics(
        scanned_df, levels=collect_set("_level")
    )
    periods_df = scanned_df.select(
        key, start.alias(VALID_FROM), least(end, "_next_start").alias(VALID_TO), VERSION
    )
    periods_df = periods_df.where(col(VALID_FROM) < col(VALID_TO))
    levels = sorted(metrics["levels"])
    return (
        periods_df.unionByName(materialize(_fallback_periods(scanned_df, key, levels)))
        if levels
        else periods_df
    )


def join_valid_version(
    df: DataFrame,
    periods_df: DataFrame,
    *,
    key: str,
    time: str,
    name: str,
    once_per: str | None = None
) -> DataFrame:
    """Add a struct column ``name`` with the :func:`build_timeline` version valid for each row's key and time."""
    states_df = periods_df.select(
        col(periods_df.columns[0]).alias(key),
        col(VALID_FROM).alias(time),
        struct(VALID_TO, VERSION).alias(name),
    )
    period = col(name)
    joined_df = join_latest_state(
        df, states_df, key=key, time=time, state=name, once_per=once_per
    )
    return joined_df.withColumn(
        name, when(col(time) < period[VALID_TO], period[VERSION])
    )


def join_valid_version_adaptive(
    df: DataFrame, periods_df: DataFrame, *, key: str, time: str, name: str
) -> DataFrame:
    """Like :func:`join_valid_version`, but broadcast small timelines. The result is cheap to read repeatedly.

    The timeline is broadcast to avoid a shuffle if it passes the size check and no key has so many periods that
    comparing every row with each of them would cost more than the shuffle.
    """
    timeline_key = periods_df.columns[0]
    hot_keys_df = (
        periods_df.groupBy(timeline_key)
        .count()
        .where(col("count") > _MAX_CANDIDATE_PERIODS_PER_ROW)
    )
    if not (fits_broadcast(periods_df) and hot_keys_df.isEmpty()):
        return materialize_if_large(
            join_valid_version(df, periods_df, key=key, time=time, name=name)
        )
    join_condition = (
        (df[key] == periods_df[timeline_key])
        & (periods_df[VALID_FROM] <= df[time])
        & (df[time] < periods_df[VALID_TO])
    )
    return df.join(broadcast(periods_df), join_condition, "left").select(
        df["*"], periods_df[VERSION].alias(name)
    )


def _fallback_periods(scanned_df: DataFrame, key: str, levels: list[int]) -> DataFrame:
    """Return the periods in which the most recently started version has ended but an older one is still valid.

    Within such a gap the selected version can only change when an enclosing version ends, so it is looked up at the
    start of each gap and at each of those end times.
    """
    end = col(VERSION)[EXPIRATION]
    gaps_df = scanned_df.where(
        (col("_reach") > end) & (least("_reach", "_next_start") > end)
    ).select(
        key, end.alias(VALID_FROM), least("_reach", "_next_start").alias("_hole_end")
    )
    enclosing_df = scanned_df.where(all_not_null("_level")).select(
        key, VERSION, "_level"
    )
    points_df = gaps_df.drop("_hole_end").unionByName(
        enclosing_df.select(key, end.alias(VALID_FROM))
    )
    joined_df = join_latest_state(
        points_df, gaps_df, key=key, time=VALID_FROM, state="_hole_end"
    )
    gap_points_df = materialize_if_large(
        joined_df.where(col(VALID_FROM) < col("_hole_end")).distinct()
    )
    return (
        _max_covering_version(gap_points_df, enclosing_df, key, levels)
        .groupBy(key, VERSION, least(end, "_hole_end").alias(VALID_TO))
        .agg(F.min(VALID_FROM).alias(VALID_FROM))
    )


def _to_tick(timestamp: Column | str) -> Column:
    """Convert a timestamp to a tick: epoch microseconds offset to be non-negative."""
    return epoch_micros(timestamp) + 2 ** (_TICK_BITS - 1)


def _tree_level(first_tick: Column, last_tick: Column) -> Column:
    """Return the highest bit in which two ticks differ, or 0 if they are equal. There are at most 63 levels."""
    return length(F.bin(first_tick.bitwiseXOR(last_tick))) - 1


def _max_covering_version(
    points_df: DataFrame, versions_df: DataFrame, key: str, levels: list[int]
) -> DataFrame:
    """Find the greatest version covering each point, in time linear in both inputs regardless of nesting depth.

    This is a centered interval tree encoded as sort keys. With time split into blocks of ``2 ** level`` ticks, a
    version at that level starts in an even block and ends in the next, covering a suffix of the first block and a
    prefix of the second. Scanning even blocks forward and odd blocks backward therefore reduces the lookup to a
    running maximum. Each point is queried once per level in use.
    """
    ticks = array(
        _to_tick(col(VERSION)[EFFECTIVE]), _to_tick(col(VERSION)[EXPIRATION]) - 1
    )
    endpoints_df = versions_df.withColumn("_tick", explode(ticks)).withColumn(
        "_asks", lit(False)
    )
    queries_df = points_df.withColumn("_level", explode(lit(levels))).withColumns(
        {"_tick": _to_tick(VALID_FROM), "_asks": lit(True)}
    )
    block = expr("shiftright(_tick, _level)")
    events_df = endpoints_df.unionByName(
        queries_df, allowMissingColumns=True
    ).withColumns(
        {
            "_block": block,
            "_walk": when(block % 2 == 0, col("_tick")).otherwise(-col("_tick")),
        }
    )
    sequences = KeyedSequences.of(
        events_df, [key, "_level", "_block"], ["_walk", "_asks"]
    ).scan(_covering=max_before(VERSION))
    return (
        sequences.rows()
        .where("_asks")
        .groupBy(*points_df.columns)
        .agg(F.max("_covering").alias(VERSION))
    )
