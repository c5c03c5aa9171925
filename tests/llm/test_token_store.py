"""Tests for the Parquet token store."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from dimwright.llm import queries
from dimwright.llm.token_store import (
    ParquetLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from dimwright.llm.tokens import JsonTokenizer, resolve_tokenizer_path
from tests.helpers import parquet, capture_task_metrics
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.llm.test_tokens import reference_token_ids


@pytest.fixture(scope="module")
def encoder():
    return JsonTokenizer(resolve_tokenizer_path(queries.TOKENIZER))


def test_start_offsets_are_contiguous_across_shards(spark, tmp_path, split_keys):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 100_000),
                *(generate_text(seed, 30) for seed in range(40)),
            ],
            -5,
        )
    )
    parquet(tmp_path / "documents.parquet", reversed(rows), DOCUMENT_SCHEMA)
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(
            map(
                tuple,
                queries.run_token_store_round_trip(spark, str(tmp_path)).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_requested_layout_and_range_read_prunes_pages(
    spark, tmp_path, encoder, encoding, stored_as
):
    texts = [generate_text(seed, 100) for seed in range(600)]
    layout = ParquetLayout(encoding, 64 * 1024, page_rows=8)
    write_token_store(
        create_documents_df(spark, enumerate(texts)), str(tmp_path), encoder, 0, layout
    )
    footer = pq.read_metadata(
        max(tmp_path.glob("tokens/*.parquet"), key=lambda file: file.stat().st_size)
    )
    column = footer.row_group(0).column(footer.num_columns - 1)
    assert footer.num_row_groups > 1
    assert (
        stored_as in " ".join(column.encodings)
        and column.has_offset_index
        and column.has_column_index
    )

    with capture_task_metrics(spark) as metrics:
        slices = sorted(
            read_token_range(spark, str(tmp_path), 50_000, 50_700).collect()
        )
    all_ids = [token for text in texts for token in (*reference_token_ids(text), 0)]
    assert [token for row in slices for token in row.ids] == all_ids[50_000:50_700]
    assert slices[0].start == 50_000 and metrics.rows_read <= 30


def test_stores_rows_with_null_and_duplicate_doc_ids(spark, tmp_path, encoder):
    write_token_store(
        create_documents_df(spark, [(2, "b"), (2, "b"), (None, "a")]),
        str(tmp_path),
        encoder,
        7,
    )
    stored_rows = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    assert list(map(tuple, stored_rows)) == [
        (None, 0, 2, [64, 7]),
        (2, 2, 2, [65, 7]),
        (2, 4, 2, [65, 7]),
    ]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path, encoder):
    write_token_store(create_documents_df(spark, []), str(tmp_path), encoder, 0)
    assert (
        read_token_store(spark, str(tmp_path)).isEmpty()
        and read_token_range(spark, str(tmp_path), 0, 9).isEmpty()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(create_documents_df(spark, []), str(tmp_path), encoder, 0)
