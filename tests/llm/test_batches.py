"""Tests for the Arrow batch helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dimwright.llm.batches import slice_batches, align_batches_to_groups
from dimwright.llm.words import Words
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00é\u00a0", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_split_and_uniquely_encoded_in_sliced_arrays(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        word.decode()
        for word in words.passages(np.arange(len(expected)), 1).to_pylist()
    ] == expected
    for word_ids in (words.hashes.tolist(), words.codes().tolist()):
        assert (
            len(set(word_ids))
            == len(set(expected))
            == len(set(zip(word_ids, expected, strict=True)))
        )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_ngrams_do_not_cross_document_boundaries(texts):
    hashes = Words.of(pa.array(texts, pa.string())).ngram_hashes(3).tolist()
    ngrams = [
        tuple(words[start : start + 3])
        for words in map(split_words, texts)
        for start in range(len(words))
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_slice_batches_preserves_rows_without_splitting_values():
    texts = ["aaaa", None, "bb", "c" * 50, "", "d"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], "text", 5)
    ]
    assert slices == [["aaaa", None, "bb"], ["c" * 50], ["", "d"]]


def test_group_spanning_batches_is_emitted_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3, 4], [4])
    ]
    groups = [
        (batch["key"].to_pylist(), bounds.tolist())
        for batch, bounds in align_batches_to_groups(batches, "key")
    ]
    assert groups == [([1], [0, 1]), ([2, 2, 2, 3], [0, 3, 4]), ([4, 4], [0, 2])]
