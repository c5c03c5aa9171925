"""Tests for the n-gram Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from dimwright.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from dimwright.llm.minhash import LshBanding, ShingleSets
from tests.helpers import to_multiset, capture_task_metrics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)


def shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_classes(texts):
    shingle_sets = list(map(shingles, texts))
    classes, link_counts = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[i] and 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            low, high = sorted([classes[i], classes[j]])
            classes = [low if label == high else label for label in classes]
    return list(zip(range(len(shingle_sets)), classes, link_counts, strict=True))


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word
        for i, word in enumerate(split_words(text))
    )


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert LshBanding.for_recall(0.8, 0.9999, 192) == LshBanding(bands=31, rows=6)
    assert LshBanding(30, 6).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="at least 6 hashes"):
        LshBanding.for_recall(0.8, 0.9999, 5)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(split_words(generate_text(seed, 104))[:length])
        for seed in range(400)
        for length in (104, 84)
    ]
    bands = ShingleSets.of(pa.array(texts), 5).band_hashes(LshBanding(31, 6))
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.8**6, abs=0.015)


@pytest.mark.parametrize("block_documents", [256, 4])
def test_classes_and_link_counts_are_exact(spark, block_documents):
    rng = random.Random(0)
    long_text = generate_text(9, 6000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            replace_words(
                generate_text(1, 120), *rng.sample(range(120), rng.randint(0, 3))
            )
            for _ in range(50)
        ),
        *(
            replace_words(generate_text(2, 150), *range(0, 14 * step, 7))
            for step in range(10)
        ),
        *(
            " ".join(split_words(generate_text(3, 104))[:length])
            for length in (104, 84)
        ),
        *(
            " ".join(split_words(generate_text(4, 104))[:length])
            for length in (104, 83)
        ),
        *[generate_text(5, 30)] * 40,
        *(generate_text(seed, 40) for seed in range(10, 30)),
        *(long_text, replace_words(long_text, 5999)),
    ]
    rng.shuffle(texts)
    classes = find_similarity_classes(
        create_documents_df(spark, enumerate(texts)), block_documents=block_documents
    )
    assert sorted(
        to_multiset(classes, "doc_id", "class_id", "n_links").elements()
    ) == expected_classes(texts)


def test_large_dense_cluster_avoids_all_pairs_comparison(spark):
    original = generate_text(0, 200)
    docs = create_documents_df(
        spark, ((doc_id, f"{original} ending{doc_id}") for doc_id in range(2000))
    )
    with capture_task_metrics(spark) as metrics:
        assert to_multiset(
            find_similarity_classes(docs, block_documents=4), "class_id", "n_links"
        ) == {(0, 1999): 2000}
    assert metrics.rows_shuffled < 2000 * 100


def test_cluster_outlier_is_compared_with_each_core_block_once(spark):
    original = generate_text(0, 200)
    texts = [
        *(f"{original} ending{doc_id}" for doc_id in range(2000)),
        replace_words(original, 50, 100, 150),
    ]
    with capture_task_metrics(spark) as metrics:
        classes = find_similarity_classes(
            create_documents_df(spark, enumerate(texts)), block_documents=16
        )
        assert to_multiset(classes, "class_id", "n_links") == {(0, 2000): 2001}
    assert metrics.rows_shuffled < 2000 * 100


def test_handles_hot_keys_from_duplicate_and_empty_texts(spark, split_keys):
    original = generate_text(0, 120)
    texts = [
        replace_words(original, 60),
        *[original, None] * 150,
        *(generate_text(seed // 2, 30) for seed in range(2, 60)),
    ]
    classes = find_similarity_classes(create_documents_df(spark, enumerate(texts)))
    assert sorted(
        to_multiset(classes, "doc_id", "class_id", "n_links").elements()
    ) == expected_classes(texts)


def test_empty_input_produces_no_classes(spark):
    assert find_similarity_classes(create_documents_df(spark, [])).isEmpty()


def test_duplicate_rows_count_as_one_document_and_null_ids_are_retained(spark):
    docs = create_documents_df(
        spark, [(doc_id, generate_text(0, 20)) for doc_id in (3, 3, 4, 4, None)]
    )
    classes = find_similarity_classes(docs)
    assert to_multiset(classes) == {(3, 3, 1, 3): 1, (4, 3, 1, 3): 1}
    assert to_multiset(drop_near_duplicates(docs, classes), "doc_id", "class_id") == {
        (3, "clash"): 2,
        (None, "clash"): 1,
    }
