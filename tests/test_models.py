"""The models: accuracy on held-out rows, no leaks from the future, and odd input."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from dimwright.models import lapse, rank, suspicion, volume
from dimwright.queries import models
from dimwright.specs import ACCOUNTS, ORDERS_SCHEMA
from tests.helpers import (
    STAGE_SCHEMA,
    assert_matches_sql,
    to_multiset,
    create_df,
    june,
    run_duckdb_query,
    make_staged_row,
    make_dimension_row,
)

MAY = datetime(2024, 5, 1)


def test_rank_prediction_beats_majority_class_baseline(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    training_labels = run_duckdb_query(
        folder,
        "SELECT rank FROM accounts_dim WHERE rank NOTNULL AND row_effective < '2024-06-01'",
    )
    rank_counts = Counter(training_labels["rank"].to_pylist())
    result_df = models.rank_prediction(spark, folder)
    assert_matches_sql(result_df, folder, "SELECT ds, row_id, rank FROM accounts_stage")

    rows = result_df.collect()
    assert all(
        row.predicted_rank in rank_counts
        and row.filled_rank == (row.rank or row.predicted_rank)
        for row in rows
    )
    labeled_rows = [row for row in rows if row.rank]
    majority_rank = max(rank_counts, key=rank_counts.get)
    baseline_accuracy = fmean(row.rank == majority_rank for row in labeled_rows)
    assert (
        fmean(row.rank == row.predicted_rank for row in labeled_rows)
        >= baseline_accuracy + 0.1
    )


def test_impute_ranks_handles_null_and_unseen_features_without_leakage(spark):
    history = [
        make_dimension_row("a", MAY, points=10, rank="low"),
        make_dimension_row("b", MAY, points=9000, rank="high"),
    ] * 5
    history += [
        make_dimension_row("c", june(1), points=10, rank="from the future")
    ] * 50
    features = [{"points": 12}, {"points": 2**62, "payment": "BARTER"}, {}]
    stage_df = create_df(
        spark,
        [make_staged_row(n, None, None, **values) for n, values in enumerate(features)],
        STAGE_SCHEMA,
    )
    imputed_df = rank.impute_ranks(
        stage_df, create_df(spark, history, ACCOUNTS.schema), june(1)
    )
    assert set(to_multiset(imputed_df, "row_id", "filled_rank")) == {
        (0, "low"),
        (1, "high"),
        (2, "low"),
    }


def test_impute_ranks_supports_many_classes_and_arbitrary_payment_methods(spark):
    features = [
        {"points": 3**level, "payment": method}
        for level in range(20)
        for method in ("SHELLS", "BEADS")
    ]
    history = [
        make_dimension_row("a", MAY, rank=f"rank {n}", **values)
        for n, values in enumerate(features)
    ]
    stage_df = create_df(
        spark,
        [make_staged_row(n, None, None, **values) for n, values in enumerate(features)],
        STAGE_SCHEMA,
    )
    imputed_df = rank.impute_ranks(
        stage_df, create_df(spark, history, ACCOUNTS.schema), june(1)
    )
    assert set(to_multiset(imputed_df, "row_id", "filled_rank")) == {
        (n, f"rank {n}") for n in range(40)
    }


def test_rank_model_requires_labeled_training_rows(spark):
    with pytest.raises(ValueError, match="no rows with a rank"):
        rank.RankModel.learn(
            create_df(spark, [make_dimension_row("a", MAY)], ACCOUNTS.schema)
        )


def test_forecast_beats_training_mean_baseline(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    hours = run_duckdb_query(
        folder, "SELECT date_trunc('hour', inserted_at) AS hour FROM accounts_log"
    )
    hourly_counts = Counter(hours["hour"].to_pylist())
    forecasts = sorted(models.change_volume_forecast(spark, folder).collect())
    hour_starts = [june(22) + timedelta(hours=n) for n in range(168)]
    assert [(row.hour_start, row.actual_rows) for row in forecasts] == [
        (start, hourly_counts[start]) for start in hour_starts
    ]

    training_mean = fmean(
        hourly_counts[june(1) + timedelta(hours=n)] for n in range(504)
    )
    assert all(row.forecast_rows >= 0 for row in forecasts)
    mse = fmean((row.forecast_rows - row.actual_rows) ** 2 for row in forecasts)
    assert mse < fmean((training_mean - row.actual_rows) ** 2 for row in forecasts)


def test_forecast_captures_seasonality_and_ignores_rows_outside_training_window(spark):
    training_times = [june(day, 12, 30) for day in range(1, 22)] * 2
    out_of_window_times = [
        None,
        datetime(1969, 12, 31),
        june(1) - timedelta(microseconds=1),
        june(22),
        june(23, 12),
    ] * 40
    log_df = create_df(
        spark,
        [{"inserted_at": time} for time in training_times + out_of_window_times],
        ACCOUNTS.log_schema,
    )
    for hour_start, _, forecast in volume.forecast_week(
        log_df, june(22).date()
    ).collect():
        assert forecast == pytest.approx(2 if hour_start.hour == 12 else 0)
    assert to_multiset(
        volume.forecast_week(log_df.limit(0), june(22).date()), "forecast_rows"
    ) == {(0.0,): 168}


def test_lapse_model_meets_auc_threshold(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    result_df = models.account_lapse_model(spark, folder)
    labels_sql = """
        SELECT account_id, count(DISTINCT order_id) FILTER (ordered_at < '2024-06-01') AS prior_orders,
            NOT bool_or(ordered_at >= '2024-06-01' AND ordered_at < '2024-06-29') AS lapsed
        FROM delivery_orders WHERE account_id IS NOT NULL GROUP BY account_id HAVING prior_orders > 0"""
    assert_matches_sql(result_df, folder, labels_sql)

    rows = result_df.collect()
    assert all(0 <= row.lapse_score <= 1 for row in rows)
    retained_scores = sorted(row.lapse_score for row in rows if not row.lapsed)
    lapsed_scores = [row.lapse_score for row in rows if row.lapsed]
    auc = (
        fmean(
            bisect_left(retained_scores, s) + bisect_right(retained_scores, s)
            for s in lapsed_scores
        )
        / 2
        / len(retained_scores)
    )
    assert auc >= 0.65


def create_orders_df(spark, *order_times):
    rows = [
        {"order_id": n, "account_id": "a", "ordered_at": time}
        for n, time in enumerate(order_times)
    ]
    return create_df(spark, rows, ORDERS_SCHEMA)


def test_lapse_features_do_not_leak_post_cutoff_data(spark):
    april = datetime(2024, 4, 10)
    original_dim_df = create_df(
        spark, [make_dimension_row("a", april, points=5)], ACCOUNTS.schema
    )
    updated_dim_df = create_df(
        spark,
        [
            make_dimension_row("a", april, MAY, points=5),
            make_dimension_row("a", MAY, points=99),
        ],
        ACCOUNTS.schema,
    )
    original_example = lapse.build_lapse_examples(
        create_orders_df(spark, april), original_dim_df, MAY
    ).first()
    updated_example = lapse.build_lapse_examples(
        create_orders_df(spark, april, MAY), updated_dim_df, MAY
    ).first()
    assert original_example.inputs == updated_example.inputs
    assert (original_example.lapsed, updated_example.lapsed) == (True, False)


def test_lapse_model_scores_account_without_dimension_rows_or_training_data(spark):
    orders_df = create_orders_df(spark, datetime(2024, 5, 20), None)
    empty_dim_df = create_df(spark, [], ACCOUNTS.schema)
    assert to_multiset(
        lapse.score_lapse_risk(orders_df, empty_dim_df, MAY, june(1))
    ) == {("a", 1, True, 0.5): 1}
    with pytest.raises(ValueError, match="must be known"):
        lapse.score_lapse_risk(orders_df, empty_dim_df, MAY, datetime(2024, 5, 20))


def test_takeover_scores_higher_than_individual_signals(spark, either_path):
    # The accounts, contact details and takeover are synthetic test data.
    states_by_account = {
        "quiet": [("a@made.test", 5000 + hour) for hour in range(20)],
        "respelled": [("b@made.test", 5000), (" B@made.test", 5000), (None, None)],
        "moved": [("c@made.test", 5000), ("d@made.test", 5000)],
        "spent": [("e@made.test", 5000), ("e@made.test", 0)],
        "robbed": [("f@made.test", 5000), ("g@made.test", 5000), ("g@made.test", 0)],
    }
    log_rows = [
        {
            "id": key,
            "rowkind": "UPDATE",
            "last_updated_on": june(3, hour),
            "email": email,
            "points": points,
        }
        for key, states in states_by_account.items()
        for hour, (email, points) in enumerate(states)
    ]
    invalid_rows = [
        {"id": None, "rowkind": "UPDATE", "last_updated_on": june(3)},
        {"id": "quiet", "rowkind": "UPDATE"},
    ]
    scored_rows = suspicion.score_changes(
        create_df(spark, log_rows[::-1] * 2 + invalid_rows, ACCOUNTS.log_schema)
    ).collect()
    top_row_by_id = {
        row.id: row for row in sorted(scored_rows, key=lambda row: row.score)
    }

    assert len(scored_rows) == len(log_rows) + len(invalid_rows)
    assert top_row_by_id["quiet"].score == top_row_by_id["respelled"].score == 0
    assert top_row_by_id["robbed"].score > max(
        top_row_by_id["moved"].score, top_row_by_id["spent"].score
    )
    assert [top_row_by_id[key].signals for key in ("moved", "spent", "robbed")] == [
        "new_email",
        "points_drained",
        "points_drained,drained_after_new_contact",
    ]


@pytest.mark.parametrize("thief", ["a@made.test", "z@made.test"])
def test_takeover_scores_highest_on_timestamp_tie_with_benign_change(spark, thief):
    # The account and its takeover are synthetic test data.
    states = [(1, "owner@made.test", 9000), (2, "owner@made.test", 9001), (2, thief, 0)]
    log_rows = [
        {
            "id": "a",
            "rowkind": "UPDATE",
            "last_updated_on": june(3, hour),
            "email": email,
            "points": points,
        }
        for hour, email, points in states
    ]
    scored_rows = suspicion.score_changes(
        create_df(spark, log_rows, ACCOUNTS.log_schema)
    ).collect()
    assert len(scored_rows) == 3
    assert (
        max(scored_rows, key=lambda row: row.score).signals
        == "new_email,points_drained,drained_after_new_contact"
    )


def test_reviewed_takeovers_score_higher_than_genuine_changes(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    reviews_df = spark.read.parquet(f"{folder}/change_reviews.parquet")
    reviews_df = reviews_df.selectExpr(
        "account_id AS id", "changed_at AS last_updated_on", "verdict"
    )
    rows = (
        models.suspicious_change_scores(spark, folder)
        .join(reviews_df, ["id", "last_updated_on"])
        .collect()
    )
    genuine_scores = sorted(row.score for row in rows if row.verdict == "GENUINE")
    takeover_scores = [row.score for row in rows if row.verdict == "TAKEOVER"]
    mean_rank = fmean(
        (bisect_left(genuine_scores, score) + bisect_right(genuine_scores, score)) / 2
        for score in takeover_scores
    )
    assert mean_rank / len(genuine_scores) > 0.75


def test_each_change_is_scored_once_and_flag_rate_is_low(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    result_df = models.suspicious_change_scores(spark, folder)
    distinct_changes_sql = f"""
        SELECT id, last_updated_on, rowkind, min(inserted_at) AS inserted_at
        FROM accounts_log GROUP BY rowkind, {", ".join(ACCOUNTS.columns)}"""
    assert_matches_sql(result_df, folder, distinct_changes_sql)
    rows = result_df.collect()
    assert all((row.score > 0) == (row.signals is not None) for row in rows)
    assert 0 < fmean(row.score > 0 for row in rows) < 0.25
