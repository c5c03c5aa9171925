"""Test reports against hand-computed results on small datasets."""

from collections import Counter
from datetime import date

from dimwright.analytics.changes import with_previous_and_latest_values
from dimwright.analytics.orders import (
    join_orders_to_dimensions,
    summarize_join_outcomes,
)
from dimwright.audits.loads import compute_index_ranges
from dimwright.operators.current import get_net_changes
from dimwright.specs import ACCOUNTS, ORDERS_SCHEMA, STORES
from tests.helpers import (
    STAGE_SCHEMA,
    to_multiset,
    create_df,
    june,
    collect_records,
    make_staged_row,
    make_dimension_row,
    capture_task_metrics,
)


def test_previous_rank_is_value_before_last_rank_change(spark):
    ranks = ["BRONZE", "GOLD", "GOLD", None, "SILVER"]
    rows = [
        make_dimension_row("a", june(day), rank=rank)
        for day, rank in enumerate(ranks, 1)
    ]
    rows.append(make_dimension_row(None, june(9), rank="VIP"))
    result = with_previous_and_latest_values(
        create_df(spark, rows, ACCOUNTS.schema), ACCOUNTS, "rank"
    )
    assert sorted(
        to_multiset(result, "row_effective", "previous_rank", "latest_rank").elements()
    ) == [
        (june(1), None, "SILVER"),
        (june(2), "BRONZE", "SILVER"),
        (june(3), "BRONZE", "SILVER"),
        (june(4), "GOLD", "SILVER"),
        (june(5), None, "SILVER"),
        (june(9), None, None),
    ]


def test_join_summary_classifies_unmatched_orders_by_reason(spark):
    versions = [
        make_dimension_row("a", june(2), june(4)),
        make_dimension_row("a", june(6), june(8)),
        make_dimension_row("b", june(3), june(3)),
    ]
    order_cases = [
        ("a", 1),
        ("a", 2),
        ("a", 7),
        ("a", 4),
        ("a", 8),
        ("b", 3),
        (None, 3),
        ("a", None),
    ]
    orders = [
        {
            "order_id": order_id,
            "account_id": key,
            "ordered_at": day and june(day),
            "amount": 2**order_id,
        }
        for order_id, (key, day) in enumerate(order_cases)
    ]
    result = summarize_join_outcomes(
        create_df(spark, orders * 2, ORDERS_SCHEMA),
        create_df(spark, versions, ACCOUNTS.schema),
    )
    month = date(2024, 6, 1)
    assert set(to_multiset(result)) == {
        (month, "before_first_version", 1, 1),
        (month, "linked", 2, 6),
        (month, "in_gap", 1, 8),
        (month, "after_last_version", 1, 16),
        (month, "no_version", 1, 32),
        (month, "no_account", 1, 64),
        (None, "no_time", 1, 128),
    }


def test_change_feed_contains_only_net_changes(spark):
    rows = [
        make_dimension_row("new", june(5), points=1),
        make_dimension_row("gone", june(1), june(5), points=2),
        make_dimension_row("edited", june(1), june(3), points=3),
        make_dimension_row("edited", june(3), points=4),
        make_dimension_row("reverted", june(1), june(3), points=5),
        make_dimension_row("reverted", june(3), june(4), points=6),
        make_dimension_row("reverted", june(4), points=5),
        make_dimension_row("fleeting", june(3), june(4), points=7),
        make_dimension_row("later", june(6), points=8),
    ]
    feed_df = get_net_changes(
        create_df(spark, rows, ACCOUNTS.schema), ACCOUNTS, june(2), june(5)
    )
    expected = [("new", 1, "INSERT"), ("gone", 2, "DELETE"), ("edited", 4, "UPDATE")]
    assert to_multiset(feed_df, "id", "points", "rowkind") == Counter(expected)


def test_index_ranges_are_balanced_despite_id_gaps(spark):
    rows = [
        make_staged_row(row_id, None, None) for row_id in (0, 1, 2, 70, 2**40)
    ] + [make_staged_row(9, None, None, "20240604")]
    assert sorted(
        to_multiset(
            compute_index_ranges(create_df(spark, rows, STAGE_SCHEMA), 2)
        ).elements()
    ) == [
        ("20240603", 1, 0, 3, 3),
        ("20240603", 2, 70, 2**40 + 1, 2),
        ("20240604", 1, 9, 10, 1),
    ]


def test_orders_are_shuffled_once_when_stores_are_broadcast(spark):
    orders = [
        {"order_id": n, "account_id": "a", "store_id": n % 2, "ordered_at": june(3)}
        for n in range(1000)
    ]
    accounts_df = create_df(
        spark, [make_dimension_row("a", june(1), rank="GOLD")], ACCOUNTS.schema
    )
    stores_df = create_df(
        spark,
        [make_dimension_row(None, june(2), store_id=1, category="SOUP")],
        STORES.schema,
    )
    with capture_task_metrics(spark) as metrics:
        joined_rows = collect_records(
            join_orders_to_dimensions(
                create_df(spark, orders, ORDERS_SCHEMA), accounts_df, stores_df
            )
        )
    assert to_multiset(joined_rows, "account_rank", "store_category") == {
        ("GOLD", "SOUP"): 500,
        ("GOLD", None): 500,
    }
    assert metrics.rows_shuffled < 1100
