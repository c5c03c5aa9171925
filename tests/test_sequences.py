import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from dimwright.operators.sequences import (
    KeyedSequences,
    next_non_null,
    max_before,
    add_row_numbers,
    previous_non_null,
    count_before,
    add_sorted_ids,
    sum_before,
)
from dimwright.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    fits_broadcast,
    hot_key_condition,
    is_small,
    lookup_join,
)
from dimwright.session import session_setting
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    create_df,
    nulls_first_key,
    get_executed_plan,
)

SCHEMA = "key string, place long, value long"


def generate_random_rows(size=400):
    rng = random.Random(0)
    keys = ["hot"] * 8 + [None] * 5 + list("abcdef")
    return [
        {
            "key": rng.choice(keys),
            "place": position,
            "value": rng.randint(-9, 99) if rng.random() < 0.05 else None,
        }
        for position in rng.sample(range(size), size)
    ]


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_scans_match_sequential_reference(spark, either_path):
    rows, expected = generate_random_rows(), []
    for _, key_rows in groupby(
        sorted(rows, key=nulls_first_key("key", "place")), nulls_first_key("key")
    ):
        group = list(key_rows)
        for index, row in enumerate(group):
            preceding = [
                other["value"] for other in group[:index] if other["value"] is not None
            ]
            following = [
                other["value"]
                for other in group[index + 1 :]
                if other["value"] is not None
            ]
            neighbors = {
                "last": preceding[-1] if preceding else None,
                "next": following[0] if following else None,
            }
            expected.append(
                {
                    **row,
                    **neighbors,
                    "most": max(preceding, default=None),
                    "total": sum(preceding),
                    "count": index,
                }
            )
    scanned = KeyedSequences.of(
        create_df(spark, rows, SCHEMA), ["key"], ["place"]
    ).scan(
        last=previous_non_null("value"),
        next=next_non_null("value"),
        most=max_before("value"),
        total=sum_before("value"),
        count=count_before(),
    )
    assert_same_rows(scanned.rows(), expected)


def test_duplicate_row_order_is_stable_across_scans(spark, either_path):
    df = create_df(spark, [("a", 1, 1)] * 200 + [("b", 1, 1)] * 3, SCHEMA)
    scanned = (
        KeyedSequences.of(df, ["key"], ["place"])
        .scan(count=count_before())
        .scan(next=next_non_null("count"))
    )
    expected = [
        (key, n, n + 1 if n + 1 < size else None)
        for key, size in (("a", 200), ("b", 3))
        for n in range(size)
    ]
    assert to_multiset(scanned.rows(), "key", "count", "next") == Counter(expected)


def test_rows_can_be_filtered_and_reordered_between_scans(spark, either_path):
    df = create_df(
        spark, [("a", position, -position) for position in range(100)], SCHEMA
    )
    scanned = (
        KeyedSequences.of(df, ["key"], ["place"])
        .scan(forward=count_before())
        .where(col("forward") >= 40)
        .reordered(["value"])
        .scan(backward=count_before())
    )
    assert to_multiset(scanned.rows(), "forward", "backward") == Counter(
        (n, 99 - n) for n in range(40, 100)
    )


def test_rows_are_numbered_per_key_or_globally(spark, either_path):
    rows = generate_random_rows()
    expected_per_key = [
        {**row, "number": row_number}
        for _, group in groupby(
            sorted(rows, key=nulls_first_key("key", "place")), nulls_first_key("key")
        )
        for row_number, row in enumerate(group, 1)
    ]
    df = create_df(spark, rows, SCHEMA)
    assert_same_rows(
        add_row_numbers(df, ["key"], ["place"], "number"), expected_per_key
    )
    expected_global = [{**row, "number": row["place"]} for row in rows]
    assert_same_rows(
        add_row_numbers(df, [], ["place"], "number", first=0), expected_global
    )


@pytest.mark.parametrize(
    "hot_place", ["id", "0"], ids=["distinct_rows", "exact_copies"]
)
def test_hot_key_is_split_across_partitions(spark, hot_place):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", f"if(id % 2 = 0, {hot_place}, id) AS place"
    )
    with (
        session_setting(spark, HOT_KEY_ROWS_SETTING, "1000"),
        session_setting(spark, BROADCAST_ROWS_SETTING, "1000"),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert (
            largest_task_share(
                KeyedSequences.of(df, ["key"], ["place"])
                .scan(count=count_before())
                .rows()
            )
            < 0.2
        )
        assert (
            largest_task_share(add_row_numbers(df, ["key"], ["place"], "number")) < 0.2
        )
        assert largest_task_share(add_sorted_ids(df, ["key"], "number")) < 0.2
        assert (
            largest_task_share(lookup_join(df, df.groupBy("key").count(), "key")) < 0.2
        )


def test_aqe_does_not_coalesce_hot_key_segments(spark, split_keys):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "0 AS key", "id AS place", "-id AS value"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "true"
    ):
        forward = KeyedSequences.of(df, ["key"], ["place"]).scan(forward=count_before())
        backward = forward.reordered(["value"]).scan(backward=count_before())
        assert largest_task_share(forward.rows()) < 0.2
        assert largest_task_share(backward.rows()) < 0.2


def test_sort_does_not_drop_or_duplicate_tied_rows_after_executor_loss(
    spark, split_keys
):
    df = spark.range(20_000, numPartitions=5).selectExpr("0 AS key", "id")
    random_order_df = df.sortWithinPartitions(
        expr("reflect('java.util.UUID', 'randomUUID')")
    )
    nondeterministic_df = random_order_df.withColumn(
        "place", monotonically_increasing_id()
    )
    sorted_rdd = add_sorted_ids(nondeterministic_df, ["key"], "number").rdd
    partition_ids = list(range(sorted_rdd.getNumPartitions()))

    rows_before_loss = spark.sparkContext.runJob(sorted_rdd, list, partition_ids[::2])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after_loss = spark.sparkContext.runJob(sorted_rdd, list, partition_ids[1::2])

    assert rows_before_loss and rows_after_loss
    assert sorted(row.id for row in rows_before_loss + rows_after_loss) == list(
        range(20_000)
    )


def test_only_keys_exceeding_average_partition_size_are_hot(spark, split_keys):
    df = create_df(spark, generate_random_rows(), SCHEMA)
    assert set(to_multiset(df.where(hot_key_condition(df, ["key"])), "key")) == {
        ("hot",),
        (None,),
    }
    assert hot_key_condition(df, ["place"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_standard_join(spark, either_path, how):
    df = create_df(spark, generate_random_rows(), SCHEMA)
    lookup_df = create_df(
        spark,
        [("hot", 1), ("a", 2), (None, 3), ("absent", 4)],
        "key string, found long",
    )
    assert to_multiset(lookup_join(df, lookup_df, "key", how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_does_not_broadcast_large_table(spark):
    large_df = spark.range(10**10)
    assert not is_small(large_df)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(spark.range(10), large_df, "id")
        )


@pytest.mark.parametrize(("table_rows", "is_broadcast"), [(100, True), (101, False)])
def test_lookup_join_checks_row_count_before_broadcasting(
    spark, table_rows, is_broadcast
):
    with (
        session_setting(spark, HOT_KEY_ROWS_SETTING, "10"),
        session_setting(spark, BROADCAST_ROWS_SETTING, "100"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert (
            "Broadcast"
            in get_executed_plan(
                lookup_join(spark.range(5000), spark.range(table_rows), "id")
            )
        ) == is_broadcast


def test_is_small_is_false_for_small_file_with_millions_of_duplicates(spark, tmp_path):
    spark.range(2_000_000).selectExpr("'guest' AS key").write.parquet(
        str(tmp_path / "copies")
    )
    assert not is_small(spark.read.parquet(str(tmp_path / "copies")))


def test_few_rows_with_large_arrays_exceed_broadcast_limit(spark):
    with session_setting(spark, BROADCAST_ROWS_SETTING, "100"):
        assert fits_broadcast(
            spark.range(10).selectExpr(
                "array_repeat(struct(id, 'text'), 10) AS entries"
            )
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr(
                "array_repeat(struct(id, 'text'), 100) AS entries"
            )
        )
