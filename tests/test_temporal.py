import random
from collections import Counter
from datetime import timedelta

import pytest

from dimwright.functions.times import EPOCH
from dimwright.operators.temporal import as_of, join_latest_state
from dimwright.operators.timeline import join_valid_version, build_timeline
from dimwright.specs import ACCOUNTS, OPEN_EXPIRATION
from tests.helpers import (
    to_multiset,
    create_df,
    june,
    nulls_first_key,
    make_dimension_row,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def test_as_of_includes_start_and_excludes_end(spark):
    rows = [
        make_dimension_row("starts", june(2)),
        make_dimension_row("ends", june(1), june(2)),
        make_dimension_row("empty", june(2), june(2)),
    ]
    assert to_multiset(
        as_of(create_df(spark, rows * 2, ACCOUNTS.schema), june(2)), "id"
    ) == {("starts",): 2}


def test_enclosing_version_resumes_after_nested_version_expires(spark):
    rows = [
        make_dimension_row("a", june(1), june(9), rank="outer"),
        make_dimension_row("a", june(2), june(6), rank="middle"),
        make_dimension_row("a", june(3), june(4), rank="inner"),
        make_dimension_row("a", june(12), rank="after a gap"),
    ]
    timeline_df = build_timeline(
        create_df(spark, rows, ACCOUNTS.schema), "id", ["rank"]
    )
    assert sorted(
        to_multiset(timeline_df, "valid_from", "valid_to", "version.rank").elements()
    ) == [
        (june(1), june(2), "outer"),
        (june(2), june(3), "middle"),
        (june(3), june(4), "inner"),
        (june(4), june(6), "middle"),
        (june(6), june(9), "outer"),
        (june(12), OPEN_EXPIRATION, "after a gap"),
    ]


@pytest.mark.parametrize(
    "unit",
    [ONE_MICROSECOND, timedelta(hours=7, microseconds=3)],
    ids=["microseconds", "hours"],
)
def test_join_valid_version_matches_brute_force_search(spark, either_path, unit):
    rng = random.Random(1)
    intervals = [("nested", -depth, depth) for depth in range(1, 60)]
    for key in ["busy"] * 120 + [None, *"abcdefgh"] * 5:
        start = rng.randint(-60, 60)
        intervals.append((key, start, start + rng.choice([-1, 0, 1, 1, 2, 3, 8, 40])))
    versions = [
        make_dimension_row(
            key,
            EPOCH + start * unit,
            EPOCH + end * unit,
            rank=rng.choice([None, "x", "y"]),
        )
        for key, start, end in intervals
    ]
    versions.append(make_dimension_row("a", EPOCH - 70 * unit, rank="never closed"))
    probes = [
        (key, EPOCH + step * unit)
        for key in ["nested", "busy", None, *"abcdefgh"]
        for step in range(-72, 105)
    ]

    def find_expected_version(key, timestamp):
        key_versions = [row for row in versions if key and row["id"] == key]
        valid_versions = [
            row
            for row in key_versions
            if row["row_effective"] <= timestamp < row["row_expiration"]
        ]
        latest_version = max(
            valid_versions, key=nulls_first_key("row_effective", "rank"), default={}
        )
        return (
            key,
            timestamp,
            latest_version.get("row_effective"),
            latest_version.get("rank"),
        )

    timeline_df = build_timeline(
        create_df(spark, versions, ACCOUNTS.schema), "id", ["rank"]
    )
    probes_df = create_df(spark, probes, "who string, time timestamp_ntz")
    result_df = join_valid_version(
        probes_df, timeline_df, key="who", time="time", name="found"
    )
    assert to_multiset(
        result_df, "who", "time", "found.row_effective", "found.rank"
    ) == Counter(find_expected_version(*probe) for probe in probes)


def test_null_keys_and_timestamps_match_no_state(spark, either_path):
    states = [
        ("a", june(2), 1),
        ("a", june(2), 5),
        ("a", None, 9),
        (None, june(1), 9),
        ("a", june(2) + ONE_MICROSECOND, 2),
    ]
    probes = [
        ("a", june(1)),
        ("a", june(2)),
        ("a", june(30)),
        ("a", None),
        (None, june(3)),
    ]
    result_df = join_latest_state(
        create_df(spark, probes, "key string, time timestamp_ntz"),
        create_df(spark, states, "key string, time timestamp_ntz, state long"),
        key="key",
        time="time",
        state="state",
    )
    assert to_multiset(result_df) == Counter(
        (*probe, state)
        for probe, state in zip(probes, [None, 5, 2, None, None], strict=True)
    )


def test_removes_duplicates_but_keeps_distinct_rows_with_same_timestamp(
    spark, either_path
):
    orders = [(1, "a", june(2)), (2, "a", june(2)), (3, None, None), (4, None, None)]
    result_df = join_latest_state(
        create_df(spark, orders * 30, "order_id long, key string, time timestamp_ntz"),
        create_df(
            spark, [("a", june(2), 7)], "key string, time timestamp_ntz, state long"
        ),
        key="key",
        time="time",
        state="state",
        once_per="order_id",
    )
    assert to_multiset(result_df, "order_id", "state") == Counter(
        [(1, 7), (2, 7), (3, None), (4, None)]
    )
