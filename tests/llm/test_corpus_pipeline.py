"""End-to-end pipeline tests on a synthetic corpus with content for each stage to remove."""

import numpy as np

import corpus_pipeline
from dimwright.sources.scratch import materialize
from tests.helpers import to_multiset, create_df, parquet
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_quality import generate_labelled_texts
from tests.llm.test_tokens import reference_token_ids

SCHEMA = "doc_id long, text string, lang string, n_chars long"
LABELS = "doc_id long, quality int"


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(100), strict=True)
    unique_text = generate_text(500, 200)
    passage = " ".join(texts[6].split()[:60])
    duplicates = {
        100: texts[1].replace("\n", " "),
        101: texts[4] + " more",
        102: f"{unique_text} {passage}",
        103: passage,
    }
    rows = [
        (doc_id, text, None, len(text))
        for doc_id, text in [*enumerate(texts), *duplicates.items(), (2, texts[2])]
    ]
    parquet(tmp_path / "labels.parquet", enumerate(labels), LABELS)
    docs = materialize(with_conflicting_columns(create_df(spark, rows, SCHEMA)))
    schema, remaining_ids = docs.schema, set(range(104))
    removed_by_stage = [
        {doc_id for doc_id, label in enumerate(labels) if not label},
        {100},
        {101},
        {103},
    ]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_by_stage, strict=False
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, str(tmp_path))),
            remaining_ids - removed_ids,
        )
        assert (
            docs.schema == schema
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    assert docs.count() == len(remaining_ids)

    expected = {
        doc_id: unique_text if doc_id == 102 else texts[doc_id]
        for doc_id in remaining_ids
    }
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in docs.collect()
    )
    for segment in corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect():
        assert np.frombuffer(segment.ids, "<u4").tolist() == [
            *reference_token_ids(expected.pop(segment.doc_id)),
            0,
        ]
    assert not expected


def test_quality_filter_handles_edge_cases_and_duplicate_rows(spark, tmp_path):
    texts, labels = zip(*generate_labelled_texts(100), strict=True)
    good_text, bad_text = texts[1], texts[0]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, good_text),
        (200, good_text),
        (201, good_text),
        (201, bad_text),
        (None, bad_text),
    ]
    rows = [
        (doc_id, text, None, None) for doc_id, text in [*enumerate(texts), *edge_cases]
    ]
    parquet(
        tmp_path / "labels.parquet",
        [*enumerate(labels), (None, 1), (100, None)],
        LABELS,
    )
    docs = with_conflicting_columns(create_df(spark, rows, SCHEMA))
    retained_counts = to_multiset(
        corpus_pipeline.filter_by_quality(spark, docs, str(tmp_path)), "doc_id"
    )
    assert [retained_counts[(doc_id,)] for doc_id in (0, 1, 200, 201, None)] == [
        0,
        1,
        2,
        0,
        1,
    ]
    assert retained_counts[(100,)] == retained_counts[(101,)]


def test_stages_after_quality_filter_handle_edge_cases(spark, tmp_path):
    rows = [
        (doc_id, text, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    ]
    docs = create_df(spark, rows, SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert {row.doc_id for row in docs.collect()} == {
        None,
        *range(len(EDGE_CASE_TEXTS)),
    } - {1, 3}


def test_empty_input_produces_no_sequences(spark, tmp_path):
    parquet(tmp_path / "documents.parquet", [], SCHEMA)
    parquet(tmp_path / "labels.parquet", [], LABELS)
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result.isEmpty() and "sequence_id" in result.columns
