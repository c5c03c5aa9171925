"""Tests for streaming exact deduplication."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql.functions import length

from dimwright.llm import exact_dedup, queries
from dimwright.llm.exact_dedup import (
    deduplicate_stream,
    drop_exact_duplicates,
    duplicate_groups,
    find_exact_duplicates,
    read_ledger,
)
from dimwright.sources.filesystem import Folder
from dimwright.sources.scratch import scratch_folder, scratch_scope
from dimwright.streaming.runner import claim_output_folder
from tests.helpers import assert_matches_sql, to_multiset, list_data_files, parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)

ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "a b",
            "a \t\n b",
            "a\nb",
            "a b ",
            "A b",
            "a\u00a0b",
            generate_text(0, 50_000),
            generate_text(0, 50_000),
        ]
    ),
    *((100 + number, "a flood of copies") for number in range(200)),
]


def expected_groups(rows):
    normalised = [
        (doc_id, re.sub(r"[\x20\x09-\x0d]+", " ", text or "")) for doc_id, text in rows
    ]
    groups = [
        [other_id for other_id, other_text in normalised if other_text == text]
        for _, text in normalised
    ]
    return Counter(
        (row[0], min(ids), len(ids), row[0] == min(ids))
        for row, ids in zip(rows, groups, strict=True)
    )


def test_groups_and_digests_use_normalised_text(spark, tmp_path):
    parquet(tmp_path / "documents.parquet", reversed(ROWS), DOCUMENT_SCHEMA)
    result = queries.flag_exact_duplicates(spark, str(tmp_path))
    assert to_multiset(
        result, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_groups(ROWS)
    assert (
        result.where("doc_id = 11").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )
    assert_matches_sql(result, str(tmp_path), queries.EXACT_DUPLICATES_SQL)


def test_hash_collisions_do_not_drop_documents(spark, tmp_path):
    source = parquet(tmp_path / "a folder" / "documents.parquet", ROWS, DOCUMENT_SCHEMA)
    result = find_exact_duplicates(
        spark, source, lambda text: (length(text) % 2).cast("string").cast("binary")
    )
    assert to_multiset(
        result, "doc_id", "keep_id", "group_size", "kept"
    ) == expected_groups(ROWS)


def test_state_survives_restart_and_handles_late_arriving_lower_id(spark, tmp_path):
    source = tmp_path / "arrivals"
    folder = str(tmp_path / "dedup")
    for name, rows in {
        "early": [(5, "same"), (6, "other")],
        "late": [(2, "same"), (9, "new")],
    }.items():
        parquet(source / f"{name}.parquet", rows, DOCUMENT_SCHEMA)
        deduplicate_stream(spark, str(source), folder)
    deduplicate_stream(spark, str(source), folder)
    ledger = read_ledger(spark, folder)
    expected = [(5, 5, False), (6, 6, False), (2, 5, True), (9, 9, False)]
    assert to_multiset(ledger, "doc_id", "first_id", "is_hit") == Counter(expected)
    assert to_multiset(
        duplicate_groups(ledger).where("NOT kept"), "doc_id", "keep_id"
    ) == {(5, 2): 1}
    assert list((tmp_path / "dedup" / "state").rglob("*.changelog"))


def test_ledger_is_plain_parquet_and_interrupted_batch_completes_on_restart(
    spark, tmp_path, monkeypatch
):
    source = parquet(
        tmp_path / "documents.parquet",
        [(1, "same"), (2, "same"), (3, "other")],
        DOCUMENT_SCHEMA,
    )
    folder = str(tmp_path / "dedup")
    original_verdicts = exact_dedup._verdicts
    original_writer = exact_dedup.for_each_batch

    def failing_writer(stream, store, mode):
        def store_and_fail(batch_df, batch_id):
            store(batch_df, batch_id)
            raise RuntimeError("stopped midway")

        return original_writer(stream, store_and_fail, mode)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(
            exact_dedup,
            "_verdicts",
            lambda *dfs: original_verdicts(*dfs).where("doc_id = 2"),
        )
        patch.setattr(exact_dedup, "for_each_batch", failing_writer)
        deduplicate_stream(spark, source, folder)
    deduplicate_stream(spark, source, folder)
    ledger = spark.read.parquet(f"{folder}/ledger")
    assert to_multiset(ledger, "batch_id", "doc_id", "first_id") == Counter(
        [(0, 1, 1), (0, 2, 1), (0, 3, 3)]
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        claim_output_folder(ledger, Folder(spark, f"{folder}/ledger"))


def test_removes_duplicate_rows_and_preserves_columns(spark):
    docs = create_documents_df(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (7, "filtered out")],
    )
    deduplicated_df = drop_exact_duplicates(docs.where("text != 'filtered out'"))
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "a"), (1, "b"), (None, "c")]
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_materialized_input_is_deleted_on_scratch_scope_exit(spark, copies):
    scratch = Folder(spark, scratch_folder(spark, "unused").path.rpartition("/")[0])
    entries_before = scratch.names()
    with scratch_scope():
        assert drop_exact_duplicates(
            create_documents_df(spark, enumerate(["same"] * copies))
        ).count() == min(copies, 1)
    assert scratch.names() == entries_before


def test_file_backed_input_is_streamed_without_copying(spark, tmp_path):
    for doc_id in range(2):
        parquet(
            tmp_path / "a folder" / f"{doc_id}.parquet",
            [(doc_id, "same")],
            DOCUMENT_SCHEMA,
        )
    docs = spark.read.parquet(str(tmp_path / "a folder"))
    deduplicated_df = drop_exact_duplicates(docs)
    assert to_multiset(deduplicated_df) == {(0, "same"): 1} and list_data_files(
        docs
    ) < list_data_files(deduplicated_df)


def test_empty_input_produces_no_groups(spark, tmp_path):
    assert find_exact_duplicates(
        spark, parquet(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    ).isEmpty()
