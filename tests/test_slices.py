from datetime import UTC, date, datetime, timedelta
from itertools import product

import pytest

from dimwright.functions.times import EPOCH
from dimwright.operators.slices import (
    change_slice,
    index_slice,
    partition_slice,
    create_slice_view,
    time_slice,
)
from dimwright.sources.tables import read_table
from tests.helpers import to_multiset, create_df, parquet, capture_task_metrics

ENCODINGS = {
    "timestamp_ntz": lambda micros: EPOCH + timedelta(microseconds=micros),
    "timestamp": lambda micros: EPOCH.replace(tzinfo=UTC)
    + timedelta(microseconds=micros),
    "long": lambda micros: micros // 1_000_000,
    "double": lambda micros: micros / 1_000_000,
    "string": lambda micros: str(micros // 1_000_000),
}


def values(df, column):
    return sorted(row[column] for row in df.collect())


@pytest.mark.parametrize("data_type", ENCODINGS)
@pytest.mark.parametrize(
    ("first", "last"), [(1717342320, 1718811120), (-5, -1), (0, 0)]
)
def test_time_slice_bounds_are_inclusive_at_second_granularity(
    spark, data_type, first, last
):
    micros = {
        "before": first * 10**6 - 1,
        "first": first * 10**6,
        "last": last * 10**6,
        "within last": last * 10**6 + 900_000,
        "after": (last + 1) * 10**6,
    }
    rows = [(name, ENCODINGS[data_type](value)) for name, value in micros.items()] + [
        ("null", None)
    ]
    df = create_df(spark, rows, f"name string, time {data_type}")
    assert values(time_slice(df, "time", first, last), "name") == [
        "first",
        "last",
        "within last",
    ]


def test_time_slice_handles_reversed_and_extreme_bounds(spark):
    rows = [(EPOCH, date(1970, 1, 1)), (datetime(9999, 12, 31), date(1970, 1, 2))]
    df = create_df(spark, rows, "time timestamp_ntz, day date")
    assert time_slice(df, "time", 1, 0).count() == 0
    assert time_slice(df, "time", -(2**63), 2**63 - 1).count() == 2
    assert time_slice(df, "day", 0, 86_399).count() == 1


def test_index_ranges_are_half_open(spark):
    df = create_df(spark, [(n,) for n in (-1, 4, 5, 2**40 - 1, 2**40, None)], "n long")
    assert values(index_slice(df, "n", 5, 2**40), "n") == [5, 2**40 - 1]
    assert values(index_slice(df, "n", 5), "n") == [5, 2**40 - 1, 2**40]
    assert values(index_slice(df, "n", end=5), "n") == [-1, 4]


def test_partition_slice_requires_partition_column(spark):
    with pytest.raises(ValueError, match="together"):
        partition_slice(spark.range(1), None, "20240603")


def test_slice_view_numbers_changes_in_index_order(spark):
    create_slice_view(
        create_df(spark, [(70, "b"), (5, "a"), (2**40, None)], "n long, kind string"),
        "n",
        "numbered_changes",
    )
    assert set(
        to_multiset(spark.sql("SELECT apply_order, kind FROM numbered_changes"))
    ) == {(1, "a"), (2, "b"), (3, None)}


@pytest.mark.parametrize("data_type", ["timestamp", "long"])
def test_time_slice_skips_files_outside_range(spark, tmp_path, data_type):
    for second in range(10):
        parquet(
            tmp_path / f"{second}.parquet",
            [(ENCODINGS[data_type](second * 10**6),)] * 5,
            f"time {data_type}",
        )
    with capture_task_metrics(spark) as metrics:
        assert (
            len(time_slice(spark.read.parquet(str(tmp_path)), "time", 3, 4).collect())
            == 10
        )
    assert metrics.rows_read == 10


def test_change_slice_prunes_partitions_and_pushes_down_id_filter(spark, tmp_path):
    for ds, row_id in product(("20240603", "20240604"), range(5)):
        parquet(tmp_path / f"ds={ds}" / f"{row_id}.parquet", [(row_id,)], "row_id long")
    slice_df = change_slice(
        read_table(spark, str(tmp_path)),
        "row_id",
        partition_col="ds",
        partition="20240603",
        start=3,
    )
    with capture_task_metrics(spark) as metrics:
        assert values(slice_df, "row_id") == [3, 4]
    assert metrics.rows_read == 2
