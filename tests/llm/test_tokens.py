"""Tests for token encoding and decoding against the reference libraries, tiktoken and tokenizers."""

import base64
import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimwright.llm import queries, tokens
from dimwright.llm.bpe import (
    SPLIT_PATTERN,
    BytePairEncoder,
    PerfectHashTable,
    decode_documents,
)
from dimwright.llm.tokens import JsonTokenizer, encode_documents, resolve_tokenizer_path
from tests.helpers import to_multiset, create_df, parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r'stdlevrm.,!_9é한\u00a0\u0085\u2003\u3000\x1c🙂", max_size=30
)
BATCH_STRATEGY = st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, max_size=8)


@cache
def load_bpe_encoder() -> BytePairEncoder:
    return BytePairEncoder.from_file(resolve_tokenizer_path(queries.MULTILINGUAL_RANKS))


@cache
def load_tiktoken_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        resolve_tokenizer_path(queries.MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def load_json_tokenizers(
    name: str = queries.TOKENIZER,
) -> tuple[JsonTokenizer, Tokenizer]:
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    reference_tokenizer.encode_special_tokens = True
    return JsonTokenizer(resolve_tokenizer_path(name)), reference_tokenizer


def reference_token_ids(text: str | None, name: str = queries.TOKENIZER) -> list[int]:
    return (
        load_json_tokenizers(name)[1].encode(text or "", add_special_tokens=False).ids
    )


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets)[1:-1]]


def test_hash_table_has_one_slot_per_key_and_returns_none_for_unknown_keys():
    ranks = {str(rank).encode(): rank for rank in range(3000)}
    table = PerfectHashTable(ranks)
    assert table.keys_by_rank() == list(ranks)
    assert [table.get(str(rank).encode()) for rank in range(6000)] == [
        *range(3000),
        *[None] * 3000,
    ]


@given(BATCH_STRATEGY)
@settings(deadline=None, database=None, max_examples=300)
def test_both_encoders_match_reference_libraries_on_full_texts(texts):
    assert encode_texts(load_bpe_encoder(), texts) == [
        load_tiktoken_encoding().encode_ordinary(text or "") for text in texts
    ]
    assert encode_texts(load_json_tokenizers()[0], texts, 0) == [
        [*reference_token_ids(text), 0] for text in texts
    ]


def test_non_byte_level_tokenizer_receives_unsplit_texts():
    name = "word_bpe_49k.json"
    assert encode_texts(load_json_tokenizers(name)[0], EDGE_CASE_TEXTS) == [
        reference_token_ids(text, name) for text in EDGE_CASE_TEXTS
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    for text in (generate_text(1, 300), generate_text(2, 300), generate_text(1, 300)):
        assert encode_texts(load_bpe_encoder(), [text]) == [
            load_tiktoken_encoding().encode_ordinary(text)
        ]


def test_exact_vocabulary_match_bypasses_merges_and_ties_merge_leftmost():
    encoder = BytePairEncoder(
        {**{bytes([byte]): byte for byte in range(256)}, b"aa": 256, b"xyz": 257}
    )
    assert encode_texts(encoder, ["xyz", "xyzz", "aaa"]) == [
        [257],
        [120, 121, 122, 122],
        [256, 97],
    ]
    with pytest.raises(ValueError, match="every byte"):
        BytePairEncoder({b"a": 0})


def test_round_trip_reports_token_id_and_text_digests(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(3, 400_000), "ab" * 20_000]),
        (4, "one"),
        (None, "no id"),
    ]
    parquet(tmp_path / "documents.parquet", rows, DOCUMENT_SCHEMA)
    expected = []
    for doc_id, text in rows:
        ids = load_tiktoken_encoding().encode_ordinary(text or "")
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        ]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, queries.run_bpe_round_trip(spark, str(tmp_path)).collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows_and_null_token_ids_decode_to_empty_bytes(spark):
    empty_df = encode_documents(create_documents_df(spark, []), load_bpe_encoder())
    encoded_df = empty_df.unionByName(create_df(spark, [(1, None)], empty_df.schema))
    assert to_multiset(decode_documents(encoded_df, load_bpe_encoder())) == {
        (1, None, b""): 1
    }
