"""Pairwise quality ranking. The bad texts are made up for the tests by spoiling good ones."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dimwright.llm import queries
from dimwright.llm.quality import (
    PASS_SCORE,
    compute_strength_threshold,
    fit_bradley_terry,
    score_quality,
    compute_text_features,
)
from tests.helpers import to_multiset, create_df, parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
]


def generate_labelled_texts(count: int) -> list[tuple[str, int]]:
    texts = [generate_text(seed, 30 + seed % 7 * 40) for seed in range(count)]
    return [
        (text, 1) if seed % 5 else (TEXT_CORRUPTIONS[seed % 4](text.split()), 0)
        for seed, text in enumerate(texts)
    ]


def test_features_are_between_0_and_1_and_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200)]
    batch_features = compute_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack(
            [compute_text_features(pa.array([text], pa.string())) for text in texts]
        ),
    )
    assert batch_features.min() >= 0 and batch_features.max() <= 1


def test_fitted_strength_matches_observed_log_odds():
    three_wins_one_loss = np.array([[1.0], [1.0], [1.0], [-1.0]])
    assert fit_bradley_terry(three_wins_one_loss, 1e-9)[0] == pytest.approx(
        math.log(3), abs=1e-4
    )


def test_held_out_texts_are_classified_correctly_despite_flipped_labels(
    spark, tmp_path
):
    texts, true_labels = zip(*generate_labelled_texts(300), strict=True)
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(texts))
    ]
    text_with_noisy_suffix = generate_text(1, 100) + " !!" * 50_000
    parquet(
        tmp_path / "documents.parquet",
        enumerate([*texts, text_with_noisy_suffix, *EDGE_CASE_TEXTS]),
        DOCUMENT_SCHEMA,
    )
    results = []
    for flip_labels in (False, True):
        labels = [
            (doc_id, label ^ (flip_labels and held_out[doc_id]))
            for doc_id, label in enumerate(true_labels)
        ]
        parquet(
            tmp_path / "labels.parquet",
            [*labels, (301, None), (9999, 0)],
            "doc_id long, quality int",
        )
        results.append(
            sorted(queries.score_document_quality(spark, str(tmp_path)).collect())
        )
    rows = results[0]
    assert rows == results[1]
    assert [(row.held_out, row.predicted) for row in rows[:300]] == list(
        zip(held_out, true_labels, strict=True)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= PASS_SCORE)
        for row in rows
    )
    assert rows[300].predicted == 0 and rows[301].score == rows[302].score


def test_threshold_rejects_requested_fraction_without_splitting_ties(spark):
    strengths_df = create_df(
        spark,
        [(float(value), None) for value in (1, 2, 3, 3, 3, 6, 7, 8)],
        "strength double, label int",
    )
    thresholds = [
        compute_strength_threshold(strengths_df, fraction)
        for fraction in (0, 0.25, 0.5, 1)
    ]
    assert (
        thresholds[0] < 1
        and 2 < thresholds[1] == thresholds[2] < 3
        and thresholds[3] > 8
    )


def test_accepts_all_rows_when_there_are_no_labels(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    scored_df = score_quality(docs_df, create_df(spark, [], "doc_id long, label int"))
    assert to_multiset(scored_df, "doc_id", "accepted") == {
        (1, True): 2,
        (None, True): 1,
    }


def test_empty_input_returns_no_scores(spark):
    assert score_quality(
        create_documents_df(spark, []),
        create_df(spark, [(1, 1), (2, 0)], "doc_id long, label int"),
    ).isEmpty()
