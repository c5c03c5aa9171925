"""Tests for best-fit sequence packing."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from dimwright.llm import queries
from dimwright.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    choose_stream_count,
)
from tests.helpers import to_multiset, create_df, parquet
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.llm.test_tokens import reference_token_ids


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("open_bins", [1, 3, 1000])
def test_bitset_placement_matches_linear_search_of_open_bins(open_bins):
    packer, rng, fill_levels, bin_totals = (
        BestFitPacker(50, open_bins),
        random.Random(open_bins),
        [],
        Counter(),
    )
    for size in (rng.randint(1, 50) for _ in range(2000)):
        level = max((level for level in fill_levels if level + size <= 50), default=0)
        if level:
            fill_levels.remove(level)
        if level + size < 50:
            fill_levels = [*sorted(fill_levels)[: open_bins - 1], level + size]
        bin_id, offset = packer.place(size)
        assert offset == level == bin_totals[bin_id]
        bin_totals[bin_id] += size
    assert packer.bins_used == len(bin_totals)


def test_rejects_item_larger_than_bin_capacity():
    with pytest.raises(ValueError, match="from 1 to 5"):
        BestFitPacker(5, 1).place(6)


def test_every_token_is_packed_once_and_sequences_are_nearly_full(spark, tmp_path):
    rng = random.Random(0)
    boundary_texts = [" a" * count for count in (2046, 2047, 2048, 4095)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(0, 20_000),
        *(generate_text(seed, rng.randint(5, 400)) for seed in range(400)),
    ]
    parquet(tmp_path / "documents.parquet", enumerate(texts), DOCUMENT_SCHEMA)
    pieces = queries.plan_packed_sequences(spark, str(tmp_path)).collect()

    expected = []
    for doc_id, ids in enumerate([*reference_token_ids(text), 0] for text in texts):
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(pack_token_ids(ids[start:end])),
                )
            )
    assert sorted(row[:5] for row in pieces) == expected
    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= math.ceil(1.03 * sequence_lengths.total() / 2048)


def test_packing_is_independent_of_partitioning_and_assembly_preserves_tokens(spark):
    rows = [
        *((doc_id, pack_token_ids(range(doc_id))) for doc_id in range(30)),
        (7, pack_token_ids(range(7))),
        (None, pack_token_ids([9])),
    ]
    pieces_df = split_into_pieces(
        create_df(spark, [*rows, (99, None)], "doc_id long, ids binary"), 16
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "'stale' AS offset"), 3, 16, 4)
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(pieces_df.repartition(5), 3, 16, 4)
    )
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    ]
    assert max(map(len, sequences)) == 16
    assert sorted(sum(sequences, [])) == sorted(
        np.frombuffer(b"".join(ids for _, ids in rows), "<u4")
    )


def test_few_long_documents_are_distributed_across_tasks(spark):
    docs_df = spark.range(4).selectExpr("id AS doc_id", "repeat(' a', 2500000) AS text")
    packed_df = pack_pieces(
        queries.build_document_pieces(docs_df), choose_stream_count(docs_df)
    )
    task_totals_df = (
        packed_df.selectExpr("spark_partition_id() AS task", "length")
        .groupBy("task")
        .sum("length")
    )
    token_counts = [total for _, total in task_totals_df.collect()]
    assert sum(token_counts) == 4 * 2_500_001 and max(token_counts) < 0.6 * sum(
        token_counts
    )


def test_empty_input_returns_no_sequences(spark):
    empty_df = create_documents_df(spark, [])
    assert pack_pieces(
        queries.build_document_pieces(empty_df), choose_stream_count(empty_df)
    ).isEmpty()
