"""Compare sizing estimates with exact values on the largest sample tables and on synthetic tables."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from dimwright.audits import sizing
from dimwright.functions.times import EPOCH
from dimwright.queries import audits
from dimwright.specs import ACCOUNTS
from tests.helpers import create_df, collect_records

RANK_ERROR = 0.005


@pytest.fixture(scope="module", params=["sample", "sample_in_many_files", "made_up"])
def folder(request, spark, data_dir, made_up_tables, tmp_path_factory):
    if request.param != "sample_in_many_files":
        return f"{data_dir}/sf0.1" if request.param == "sample" else made_up_tables
    output_dir = tmp_path_factory.mktemp("scattered")
    log_df = spark.read.parquet(f"{data_dir}/sf0.1/accounts_log.parquet")
    log_df.repartition(24).write.parquet(f"{output_dir}/accounts_log.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def arrivals(folder):
    """Return the log rows grouped by arrival date."""
    rows_by_day = defaultdict(list)
    columns = ["id", "rowkind", "inserted_at", "last_updated_on"]
    for row in pq.read_table(
        f"{folder}/accounts_log.parquet", columns=columns
    ).to_pylist():
        if row["inserted_at"]:
            rows_by_day[row["inserted_at"].date()].append(row)
    return rows_by_day


def assert_is_quantile(value, probability, sorted_values):
    assert (
        bisect_left(sorted_values, value)
        <= (probability + RANK_ERROR) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, value)
        >= (probability - RANK_ERROR) * len(sorted_values) - 1
    )


def test_changed_account_estimates_are_within_five_percent(spark, folder, arrivals):
    ids_by_day = {
        day: [
            row["id"]
            for row in rows
            if row["id"] is not None and row["rowkind"] in ("INSERT", "UPDATE")
        ]
        for day, rows in arrivals.items()
    }
    estimates = audits.approx_changed_accounts(spark, folder).collect()
    assert sorted(row.log_day for row in estimates) == sorted(
        day for day in ids_by_day if ids_by_day[day]
    )
    for day, change_count, daily_accounts, weekly_accounts in estimates:
        weekly_ids = {
            key
            for days_ago in range(7)
            for key in ids_by_day.get(day - timedelta(days=days_ago), [])
        }
        assert change_count == len(ids_by_day[day])
        assert daily_accounts == pytest.approx(len(set(ids_by_day[day])), rel=0.05)
        assert weekly_accounts == pytest.approx(len(weekly_ids), rel=0.05)


def test_lag_percentiles_are_observed_values_within_rank_error(spark, folder, arrivals):
    lags_by_day = defaultdict(list)
    for day, rows in arrivals.items():
        for row in filter(lambda row: row["last_updated_on"], rows):
            lags_by_day[day].append(
                (row["inserted_at"] - row["last_updated_on"])
                // timedelta(microseconds=1)
            )
    estimates = audits.approx_arrival_lag(spark, folder).collect()
    assert sorted(row.log_day for row in estimates) == sorted(lags_by_day)
    for day, change_count, *percentiles, max_lag in estimates:
        sorted_lags = sorted(lags_by_day[day])
        assert (change_count, max_lag, percentiles) == (
            len(sorted_lags),
            sorted_lags[-1],
            sorted(percentiles),
        )
        for lag, probability in zip(percentiles, (0.5, 0.9, 0.99), strict=True):
            assert lag in sorted_lags
            assert_is_quantile(lag, probability, sorted_lags)


def test_detects_all_hot_accounts_and_excludes_low_volume_accounts(
    spark, folder, arrivals
):
    counts_by_day = {
        day: Counter(row["id"] for row in rows if row["id"] is not None)
        for day, rows in arrivals.items()
    }
    detected = audits.approx_hot_accounts(spark, folder).collect()
    expected_hot = {
        (day, key)
        for day, counts in counts_by_day.items()
        for key, count in counts.items()
        if count >= 0.01 * counts.total()
    }
    assert expected_hot <= {(row.log_day, row.id) for row in detected}
    for day, key, estimate, daily_total in detected:
        assert daily_total == counts_by_day[day].total()
        assert counts_by_day[day][key] >= 0.005 * daily_total
        assert abs(estimate - counts_by_day[day][key]) <= math.ceil(0.005 * daily_total)


def test_balanced_windows_are_contiguous_with_similar_row_counts(
    spark, folder, arrivals
):
    epoch_seconds = sorted(
        (row["inserted_at"] - EPOCH) // timedelta(seconds=1)
        for rows in arrivals.values()
        for row in rows
    )
    windows = sorted(audits.approx_balanced_windows(spark, folder).collect())
    assert [window.window_no for window in windows] == list(range(1, 17))
    assert (windows[0].ts_from, windows[-1].ts_to) == (
        epoch_seconds[0],
        epoch_seconds[-1],
    )
    assert all(
        later.ts_from == earlier.ts_to + 1 <= later.ts_to + 1
        for earlier, later in pairwise(windows)
    )
    for window in windows:
        assert_is_quantile(window.ts_to, window.window_no / 16, epoch_seconds)


@pytest.mark.parametrize(
    "estimate",
    [
        sizing.estimate_changed_accounts,
        sizing.estimate_arrival_lag,
        sizing.find_hot_accounts,
        sizing.plan_balanced_windows,
    ],
)
def test_estimates_are_empty_when_arrival_times_are_null(spark, estimate):
    assert (
        collect_records(
            estimate(
                create_df(
                    spark, [{"id": "a", "rowkind": "INSERT"}], ACCOUNTS.log_schema
                )
            )
        )
        == []
    )
