from datetime import UTC
from functools import partial

import pytest
from pyspark.sql.functions import col, floor, struct, timestamp_add

from dimwright.functions.times import timestamp_literal
from dimwright.operators import scd2, scd2_variants
from dimwright.operators.skew import HOT_KEY_ROWS_SETTING
from dimwright.session import session_setting
from dimwright.specs import ACCOUNTS, DELETE, OPEN_EXPIRATION, UPDATE
from tests import one_by_one
from tests.helpers import (
    STAGE_SCHEMA,
    assert_same_rows,
    to_multiset,
    create_df,
    june,
    make_staged_row,
    make_dimension_row,
    capture_task_metrics,
)
from tests.made_up import SyntheticDataGenerator

LOAD_TIME = june(4)


def as_changes(df, effective=None):
    effective = timestamp_literal(LOAD_TIME) if effective is None else effective
    return scd2.to_change_batch(
        df, ACCOUNTS, kind_col="rowkind", sequence=col("row_id"), effective=effective
    )


def apply_change_batch(spark, dimension, changes, closing=(UPDATE,)):
    batch = as_changes(create_df(spark, changes, STAGE_SCHEMA))
    return scd2.apply_changes(
        create_df(spark, dimension, ACCOUNTS.schema), batch, ACCOUNTS, closing
    )


def load_and_summarize(spark, dimension, changes, closing=(UPDATE,)):
    """Apply the changes and return the key, points and current flag of each resulting row."""
    result = apply_change_batch(spark, dimension, changes, closing)
    assert to_multiset(result, "row_expiration", "row_indicator").keys() <= {
        (LOAD_TIME, False),
        (OPEN_EXPIRATION, True),
    } | set(to_multiset(dimension, "row_expiration", "row_indicator"))
    return sorted(
        to_multiset(result, "id", "points", "row_indicator").elements(),
        key=lambda row: (row[1], row[2] or False),
    )


def test_update_closes_all_current_rows_for_key(spark, either_path):
    dimension = [
        make_dimension_row("a", june(1), points=1),
        make_dimension_row("a", june(2), points=2),
        make_dimension_row("A", june(1), points=3),
    ]
    assert load_and_summarize(
        spark, dimension, [make_staged_row(0, "UPDATE", "a", points=4)]
    ) == [
        ("a", 1, False),
        ("a", 2, False),
        ("A", 3, True),
        ("a", 4, True),
    ]


def test_changes_apply_in_index_order_and_inserts_close_no_rows(spark, either_path):
    changes = [
        make_staged_row(9, "INSERT", "a", points=3),
        make_staged_row(5, "UPDATE", "a", points=2),
        make_staged_row(1, "INSERT", "a", points=1),
    ]
    assert load_and_summarize(spark, [], changes) == [
        ("a", 1, False),
        ("a", 2, True),
        ("a", 3, True),
    ]


def test_duplicate_updates_leave_one_current_row(spark, either_path):
    assert load_and_summarize(
        spark, [], [make_staged_row(1, "UPDATE", "a", points=1)] * 2
    ) == [("a", 1, False), ("a", 1, True)]


def test_index_ties_are_broken_by_time_then_kind_then_values(spark, either_path):
    changes = [
        make_staged_row(1, kind, "a", points=points)
        for kind, points in [("UPDATE", 3), ("UPDATE", 2), ("INSERT", 4)]
    ]
    changes += [
        make_staged_row(1, "INSERT", "b", points=6, last_updated_on=june(2)),
        make_staged_row(1, "UPDATE", "b", points=5),
    ]
    assert [
        is_current for _, _, is_current in load_and_summarize(spark, [], changes)
    ] == [False, True, False, True, True]


def test_null_keys_and_non_current_rows_are_never_closed(spark, either_path):
    dimension = [
        make_dimension_row(None, june(1), points=1),
        make_dimension_row("a", june(1), points=2, row_indicator=None),
        make_dimension_row("a", june(1), points=3, row_indicator=False),
    ]
    changes = [
        make_staged_row(1, "UPDATE", None, points=4),
        make_staged_row(2, "UPDATE", None, points=5),
        make_staged_row(3, "UPDATE", "a", points=6),
    ]
    assert [
        is_current for _, _, is_current in load_and_summarize(spark, dimension, changes)
    ] == [True, None, False, True, True, True]


def test_row_kinds_require_exact_match(spark, either_path):
    changes = [
        make_staged_row(n, kind, "a", points=2)
        for n, kind in enumerate(["DELETE", "insert", "UPDATE ", "", None])
    ]
    assert load_and_summarize(
        spark, [make_dimension_row("a", june(1), points=1)], changes
    ) == [("a", 1, True)]


def test_delete_closes_version_and_later_insert_opens_new_version(spark, either_path):
    dimension = [
        make_dimension_row("a", june(1), points=1),
        make_dimension_row("b", june(1), points=2),
    ]
    changes = [
        make_staged_row(1, "DELETE", "a"),
        make_staged_row(2, "DELETE", "b"),
        make_staged_row(3, "INSERT", "b", points=3),
    ]
    rows = load_and_summarize(spark, dimension, changes, closing=(UPDATE, DELETE))
    assert rows == [("a", 1, False), ("b", 2, False), ("b", 3, True)]


def test_open_versions_casts_to_schema_and_drops_staging_columns(spark):
    raw_schema = (
        ", ".join(f"{name} string" for name in ACCOUNTS.columns[:-1])
        + ", last_updated_on timestamp, ds string"
    )
    row = {"nickname": "o'\"\\", "points": "12", "created_on": "2024-06-01"}
    row["last_updated_on"] = june(2).replace(tzinfo=UTC)
    versions_df = scd2.open_versions(
        create_df(spark, [row], raw_schema), ACCOUNTS, timestamp_literal(LOAD_TIME)
    )
    assert versions_df.schema.simpleString() == ACCOUNTS.schema.simpleString()
    expected_row = make_dimension_row(
        None,
        LOAD_TIME,
        nickname="o'\"\\",
        points=12,
        created_on=june(1),
        last_updated_on=june(2),
    )
    assert_same_rows(versions_df, [expected_row])


def generate_random_batch(seed):
    """Generate dimension rows and changes for independent key sets with varying numbers of existing rows."""
    generator = SyntheticDataGenerator(seed)
    dimension, log = [], []
    for prefix, dimension_size in enumerate([0, 10, 10, 25, 60]):
        for target, rows in (
            (dimension, generator.dimension(dimension_size)),
            (log, generator.log(60)),
        ):
            target += [
                (
                    row
                    if row["id"] in (None, "guest")
                    else {**row, "id": f"{prefix}{row['id']}"}
                )
                for row in rows
            ]
    generator.random.shuffle(log)
    return dimension, [{**row, "row_id": row_id} for row_id, row in enumerate(log)]


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize(
    ("mode", "operator"),
    [
        ("versions", scd2.apply_changes),
        ("deletes", partial(scd2.apply_changes, closing=(UPDATE, DELETE))),
        ("skip-unchanged", scd2_variants.apply_skipping_unchanged),
        ("overwrite", scd2_variants.apply_with_overwrites),
    ],
)
def test_loads_match_sequential_reference(spark, either_path, mode, operator, seed):
    dimension, changes = generate_random_batch(seed)
    hourly_load_time = timestamp_add(
        "HOUR", floor(col("row_id") / 150), timestamp_literal(LOAD_TIME)
    )
    batch = as_changes(create_df(spark, changes[::-1], STAGE_SCHEMA), hourly_load_time)
    expected, _ = one_by_one.apply_changes_sequentially(
        dimension,
        [{**row, "at": june(4, row["row_id"] // 150)} for row in changes],
        mode,
    )
    assert_same_rows(
        operator(create_df(spark, dimension, ACCOUNTS.schema), batch, ACCOUNTS),
        expected,
    )


@pytest.mark.parametrize("with_copies", [False, True])
@pytest.mark.parametrize(
    ("mode", "closing"), [("versions", (UPDATE,)), ("deletes", (UPDATE, DELETE))]
)
def test_large_load_matches_sequential_reference(
    spark, split_keys, mode, closing, with_copies
):
    dimension, changes = generate_random_batch(6)
    if with_copies:
        changes = [row for row in changes for _ in range(1 + row["row_id"] % 3)]
    expected, _ = one_by_one.apply_changes_sequentially(
        dimension, [{**row, "at": LOAD_TIME} for row in changes], mode
    )
    assert_same_rows(
        apply_change_batch(spark, dimension, changes[::-1], closing), expected
    )


def test_successive_loads_match_sequential_reference(spark, either_path):
    dimension, changes = generate_random_batch(7)
    batched_changes = [
        {
            **row,
            "row_id": row["row_id"] % 50,
            "inserted_at": june(4, row["row_id"] // 50),
        }
        for row in changes
    ]
    staged_df = create_df(spark, batched_changes[::-1], STAGE_SCHEMA)
    batch = as_changes(
        staged_df.withColumn("row_id", struct("inserted_at", "row_id")),
        col("inserted_at"),
    )
    expected, _ = one_by_one.apply_changes_sequentially(
        dimension, [{**row, "at": row["inserted_at"]} for row in batched_changes]
    )
    assert_same_rows(
        scd2.apply_changes(
            create_df(spark, dimension, ACCOUNTS.schema), batch, ACCOUNTS
        ),
        expected,
    )


def test_index_order_takes_precedence_over_change_time(spark, either_path):
    dimension, changes = generate_random_batch(3)
    changes = [
        {**row, "at": row["last_updated_on"]}
        for row in changes
        if row["last_updated_on"]
    ]
    batch = as_changes(create_df(spark, changes, STAGE_SCHEMA), col("last_updated_on"))
    expected, _ = one_by_one.apply_changes_sequentially(dimension, changes)
    assert_same_rows(
        scd2.apply_changes(
            create_df(spark, dimension, ACCOUNTS.schema), batch, ACCOUNTS
        ),
        expected,
    )


@pytest.mark.parametrize("seed", [4, 5])
def test_change_time_load_rejects_same_changes_as_sequential_reference(
    spark, either_path, seed
):
    dimension, changes = generate_random_batch(seed)
    batch = as_changes(create_df(spark, changes, STAGE_SCHEMA), col("last_updated_on"))
    result, rejected_df = scd2_variants.apply_forward_only(
        create_df(spark, dimension, ACCOUNTS.schema), batch, ACCOUNTS
    )
    timestamped_changes = [{**row, "at": row["last_updated_on"]} for row in changes]
    expected, expected_rejected = one_by_one.apply_changes_sequentially(
        dimension, timestamped_changes, "change-time"
    )
    assert_same_rows(result, expected)
    assert to_multiset(rejected_df, scd2.SEQUENCE) == to_multiset(
        expected_rejected, "row_id"
    )


@pytest.fixture
def many_accounts(spark):
    with session_setting(spark, HOT_KEY_ROWS_SETTING, "100"):
        yield [
            make_dimension_row(str(account_id), june(1)) for account_id in range(2000)
        ]


def test_load_with_few_keys_does_not_shuffle_unaffected_versions(spark, many_accounts):
    changes = [
        {**make_staged_row(row_id, "UPDATE", "7"), "at": LOAD_TIME}
        for row_id in range(500)
    ]
    with capture_task_metrics(spark) as metrics:
        assert_same_rows(
            apply_change_batch(spark, many_accounts, changes),
            one_by_one.apply_changes_sequentially(many_accounts, changes)[0],
        )
    assert metrics.rows_shuffled < 3 * len(changes) < len(many_accounts)


def test_key_sequences_exclude_unaffected_keys(spark, many_accounts):
    changes = [{**make_staged_row(1, "UPDATE", "7"), "at": LOAD_TIME}]
    dimension_df = create_df(spark, many_accounts, ACCOUNTS.schema)
    batch = as_changes(create_df(spark, changes, STAGE_SCHEMA))
    sequences, _ = scd2.build_key_sequences(dimension_df, batch, ACCOUNTS)
    assert to_multiset(sequences.rows(), "id") == {("7",): 2}
    assert_same_rows(
        scd2.apply_changes(dimension_df, batch, ACCOUNTS),
        one_by_one.apply_changes_sequentially(many_accounts, changes)[0],
    )
