import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from dimwright.sources import upserts, versioned
from dimwright.sources.catalog import CatalogTable
from dimwright.sources.scratch import materialize, scratch_scope, shared_folder
from dimwright.sources.stored import ConcurrentWriteError
from dimwright.sources.tables import (
    open_table,
    overwrite_partitions,
    read_table,
    replace_table,
)
from dimwright.sources.versioned import VersionedTable
from tests.helpers import SimulatedCrash, to_multiset, create_df, stop

SCHEMA = "part string, value long"


def read_sorted_rows(spark, table):
    return sorted(to_multiset(read_table(spark, table), "part", "value").elements())


def test_overwrite_replaces_only_written_partitions(spark, new_table):
    table = new_table()
    overwrite_partitions(
        create_df(spark, [("007", 1), ("007", 2), ("20240102", 3)], SCHEMA),
        table,
        "part",
    )
    overwrite_partitions(
        create_df(spark, [(4, "007")], "value int, part string"), table, "part"
    )
    overwrite_partitions(create_df(spark, [], SCHEMA), table, "part")
    assert read_sorted_rows(spark, table) == [("007", 4), ("20240102", 3)]


def test_column_matching_is_case_insensitive(spark, new_table):
    table = new_table()
    overwrite_partitions(create_df(spark, [("a", 1), ("b", 2)], SCHEMA), table, "part")
    overwrite_partitions(
        create_df(spark, [(3, "a")], "VALUE int, Part string"), table, "PART"
    )
    assert read_sorted_rows(spark, table) == [("a", 3), ("b", 2)]


def test_overwrite_rejects_partitioning_and_schema_mismatches(spark, new_table):
    table = new_table()
    df = create_df(spark, [("a", 1)], SCHEMA)
    overwrite_partitions(df, table, "part")
    with pytest.raises(ValueError, match="partitioned by part, not by value"):
        overwrite_partitions(df, table, "value")
    with pytest.raises(ValueError, match="no column extra"):
        overwrite_partitions(df.withColumn("extra", lit(1)), table, "part")
    with pytest.raises(ValueError, match="missing columns: value"):
        overwrite_partitions(df.drop("value"), table, "part")
    assert read_sorted_rows(spark, table) == [("a", 1)]


def test_externally_written_tables_keep_their_layout(spark, tmp_path):
    df = create_df(spark, [("01", 1), ("02", 2)], SCHEMA)
    partitioned_path = str(tmp_path / "partitioned")
    unpartitioned_path = str(tmp_path / "flat")
    df.write.partitionBy("part").parquet(partitioned_path)
    df.write.parquet(unpartitioned_path)
    overwrite_partitions(
        create_df(spark, [("02", 3)], SCHEMA), partitioned_path, "part"
    )
    assert read_sorted_rows(spark, partitioned_path) == [("01", 1), ("02", 3)]
    with pytest.raises(ValueError, match="partitioned by nothing"):
        overwrite_partitions(df, unpartitioned_path, "part")
    with pytest.raises(ValueError, match="not a versioned table"):
        replace_table(df, unpartitioned_path)
    assert read_sorted_rows(spark, unpartitioned_path) == [("01", 1), ("02", 2)]


def test_replace_table_supports_same_source_and_target(spark, new_table):
    table = new_table()
    replace_table(create_df(spark, [("a", 1)], SCHEMA), table)
    replace_table(read_table(spark, table).withColumn("value", col("value") + 1), table)
    assert read_sorted_rows(spark, table) == [("a", 2)]


def test_only_replaced_writes_are_reported_as_unused(spark, new_table):
    table, files = new_table(), []
    for value in range(3):
        replace_table(create_df(spark, [("a", value)], SCHEMA), table)
        files.append(read_table(spark, table).inputFiles()[0])
    unused = {Path(folder).name for folder in open_table(spark, table).unused_folders()}
    assert [Path(file).parent.name in unused for file in files[1:]] == [True, False]


def test_failed_write_leaves_table_unchanged(spark, new_table):
    table = new_table()
    replace_table(create_df(spark, [("a", 1)], SCHEMA), table)
    failing_df = spark.range(8).selectExpr(
        "'b' AS part", "if(id = 7, raise_error('broken on purpose'), id) AS value"
    )
    with pytest.raises(Exception, match="broken on purpose"):
        replace_table(failing_df, table)
    assert read_sorted_rows(spark, table) == [("a", 1)]


def test_sections_are_replaced_separately_and_old_versions_stay_readable(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), col("part"))
    table.write(
        create_df(spark, [("a", 1), ("b", 2)], SCHEMA), replace=None, notes={"first": 1}
    )
    old_snapshot_df = read_table(spark, str(tmp_path))
    table.write(
        create_df(spark, [("b", 3)], SCHEMA), replace=["a"], notes={"second": 2}
    )
    assert read_sorted_rows(spark, str(tmp_path)) == [("b", 2), ("b", 3)]
    assert VersionedTable(spark, str(tmp_path)).notes == {"first": 1, "second": 2}
    assert set(to_multiset(old_snapshot_df)) == {("a", 1), ("b", 2)}
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "table_section=a"
    ]


def test_conflicting_commit_fails_without_modifying_table(spark, new_table):
    table = new_table()
    first_writer = open_table(spark, table)
    second_writer = open_table(spark, table)
    commit_second = second_writer.prepare(
        create_df(spark, [("b", 2)], SCHEMA), replace=None
    )
    first_writer.write(create_df(spark, [("a", 1)], SCHEMA), replace=None)
    with pytest.raises(ConcurrentWriteError):
        commit_second()
    assert read_sorted_rows(spark, table) == [("a", 1)]


def test_rows_stored_without_sections_count_as_part_of_every_section(spark, tmp_path):
    replace_table(create_df(spark, [("a", 1), ("b", 2)], SCHEMA), str(tmp_path))
    table = VersionedTable(spark, str(tmp_path), col("part"))
    table.write(create_df(spark, [("c", 3)], SCHEMA), replace=[])
    table.write(table.read(["a"]), replace=["a"])
    assert table.sections() == ["a", "b", "c"]
    assert read_sorted_rows(spark, str(tmp_path)) == [("a", 1), ("b", 2), ("c", 3)]


def test_published_view_tracks_table_and_recovers_after_crash(
    spark, tmp_path, monkeypatch
):
    view_name = f"default.view_{uuid.uuid4().hex}"
    table = VersionedTable(spark, f"{tmp_path}/it's here", col("part"))
    table.write(create_df(spark, [], SCHEMA), replace=None)
    table.publish_as(view_name)
    assert read_sorted_rows(spark, view_name) == []
    table.write(create_df(spark, [("a", 1), ("b", 2)], SCHEMA), replace=[])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(versioned, "point_view_at", stop)
        table.write(create_df(spark, [("b", 3)], SCHEMA), replace=["a"])
    assert read_sorted_rows(spark, view_name) == [("a", 1), ("b", 2)]
    open_table(spark, view_name)
    assert read_sorted_rows(spark, view_name) == [("b", 2), ("b", 3)]
    with pytest.raises(ValueError, match="already has"):
        VersionedTable(spark, f"{tmp_path}/other").publish_as(view_name)


@pytest.mark.parametrize("rows_are_in", [False, True])
@pytest.mark.parametrize(
    ("replace", "expected"), [(None, [("b", 2)]), ([], [("a", 1), ("b", 2)])]
)
def test_interrupted_catalog_write_is_applied_exactly_once(
    spark, monkeypatch, rows_are_in, replace, expected
):
    table_name = f"table_{uuid.uuid4().hex}"
    original_store_state = CatalogTable._store_state
    replace_table(create_df(spark, [("a", 1)], SCHEMA), table_name)

    def crash_while_pending(table, state):
        if "pending" in state:
            original_store_state(table, state)
        if "pending" not in state or not rows_are_in:
            raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CatalogTable, "_store_state", crash_while_pending)
        CatalogTable(spark, table_name).write(
            create_df(spark, [("b", 2)], SCHEMA), replace=replace, notes={"done": True}
        )
    assert CatalogTable(spark, table_name).notes == {"done": True}
    assert read_sorted_rows(spark, table_name) == expected


def test_upsert_keeps_max_row_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_WRITES_PER_SECTION", 2)
    table = VersionedTable(spark, str(tmp_path))
    for incoming_rows, expected in [
        ([("a", 1), ("a", 5)], [("a", 5)]),
        ([("a", 2), ("b", None)], [("a", 5), ("b", None)]),
        ([("b", 1), ("a", 5)], [("a", 5), ("b", 1)]),
    ]:
        upserts.upsert(
            table, create_df(spark, incoming_rows, SCHEMA), ["part"], ["value"]
        )
        assert read_sorted_rows(spark, str(tmp_path)) == expected
    assert table.is_single_write


def test_scratch_scope_cleans_up_only_data_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        assert file.is_relative_to(urlparse(shared_folder(spark)).path)
    assert not file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
