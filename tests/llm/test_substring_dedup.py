"""Tests for seed-and-extend substring deduplication against a brute-force comparison of all word windows."""

import random
from collections import Counter

import pytest

from dimwright.llm import queries
from dimwright.llm.substring_dedup import find_repeats, remove_repeats
from tests.helpers import assert_matches_sql, parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)


def expected_deduplicated_words(rows, window_size):
    def get_windows(words):
        return [
            (start, tuple(words[start : start + window_size]))
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, window in get_windows(split_words(text)):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        removed_indices = {
            start + offset
            for start, window in get_windows(words)
            if min_doc_ids[window] < doc_id
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )


@pytest.mark.parametrize(
    ("size", "anchor_words", "seeds_per_slice"), [(13, 6, 512), (13, 3, 4), (9, 9, 2)]
)
def test_matches_brute_force_on_two_word_vocabulary(
    spark, size, anchor_words, seeds_per_slice
):
    rng = random.Random(size)

    def generate_random_text() -> str:
        return "".join(
            rng.choice("ab") + rng.choice([" ", " ", "\n", " \t"])
            for _ in range(rng.randint(0, 60))
        )

    rows = [
        *((rng.randint(-40, 40), generate_random_text()) for _ in range(90)),
        *enumerate(EDGE_CASE_TEXTS * 2, 50),
    ]
    rows += rows[:3]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = remove_repeats(
        docs_df,
        find_repeats(
            docs_df, size, anchor_words=anchor_words, seeds_per_slice=seeds_per_slice
        ),
    )
    actual = [
        (row.row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(expected_deduplicated_words(rows, size))


def test_repeats_are_maximal_and_remaining_whitespace_is_preserved(spark):
    words = split_words(generate_text(0, 40))
    passage = " ".join(words)
    short_prefix = " ".join(words[:12])
    rows = [
        (1, f" {passage} "),
        (2, f"a\tb\n{passage}  c \n d {passage}\n"),
        (3, short_prefix),
        (4, passage),
        (None, passage),
    ]
    docs_df = create_documents_df(spark, rows)
    actual = {
        row.row.doc_id: (row.text, row.repeats)
        for row in remove_repeats(docs_df, find_repeats(docs_df)).collect()
    }
    assert actual == {
        1: (f" {passage} ", []),
        2: ("a\tb\nc \n d", [(2, 42), (44, 84)]),
        3: (short_prefix, []),
        4: ("", [(0, 40)]),
        None: (passage, []),
    }


def test_passage_shared_by_many_documents_is_kept_only_in_the_first(spark, tmp_path):
    overlapping_texts = (
        f"{generate_text(seed, 8)} {generate_text(0, 20)} {generate_text(seed % 400 + 5000, 6)}"
        for seed in range(1, 1001)
    )
    parquet(
        tmp_path / "documents.parquet",
        enumerate(
            [*overlapping_texts, *[generate_text(-1, 30_000)] * 2, *EDGE_CASE_TEXTS]
        ),
        DOCUMENT_SCHEMA,
    )
    assert_matches_sql(
        queries.remove_repeated_passages(spark, str(tmp_path)),
        str(tmp_path),
        queries.REPEATED_PASSAGES_SQL,
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert remove_repeats(empty_df, find_repeats(empty_df)).isEmpty()
