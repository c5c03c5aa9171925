"""Byte-level byte-pair encoding (BPE) and decoding using a table of token ranks.

Encoding has two paths. A pre-token that is already in the vocabulary is looked up in a minimal perfect hash table.
Any other is merged from its bytes, using a linked list of segments and a heap of candidate merges ordered by rank.
"""

import base64
import struct
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import count
from pathlib import Path
from typing import Self

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest as seeded_hash

from dimwright.llm.batches import to_binary_array, flatten_bytes, make_sliced_udf
from dimwright.llm.tokens import ID_TYPE, Encoder

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class PerfectHashTable:
    """A static map from bytes to ranks with exactly one slot per key, built with the hash-and-displace algorithm.

    Keys are hashed into buckets. Starting with the largest, each bucket gets the first seed that maps its keys to
    distinct free slots. A single-key bucket takes any free slot and stores its bitwise complement instead of a seed.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._size = size = len(ranks)
        self._seeds = [0] * size
        self._keys = [b""] * size
        self._ranks = [0] * size
        buckets: dict[int, list[bytes]] = {}
        for key in ranks:
            buckets.setdefault(seeded_hash(key) % size, []).append(key)
        free_slots = set(range(size))
        for bucket, keys in sorted(buckets.items(), key=lambda entry: -len(entry[1])):
            self._seeds[bucket], slots = self._take_slots(keys, free_slots)
            for key, slot in zip(keys, slots, strict=True):
                self._keys[slot], self._ranks[slot] = key, ranks[key]

    def _take_slots(
        self, keys: list[bytes], free_slots: set[int]
    ) -> tuple[int, list[int]]:
        if len(keys) == 1:
            slot = free_slots.pop()
            return ~slot, [slot]
        attempts = (
            (seed, [seeded_hash(key, seed) % self._size for key in keys])
            for seed in count(1)
        )
        seed, slots = next(
            attempt
            for attempt in attempts
            if len(free_slots.intersection(attempt[1])) == len(keys)
        )
        free_slots.difference_update(slots)
        return seed, slots

    def get(self, key: bytes) -> int | None:
        """Return the rank of a key, or ``None`` if it is not in the table."""
        seed = self._seeds[seeded_hash(key) % self._size]
        slot = ~seed if seed < 0 else seeded_hash(key, seed) % self._size
        return self._ranks[slot] if self._keys[slot] == key else None

    def keys_by_rank(self) -> list[bytes]:
        """Return the keys as a list indexed by rank, with empty bytes for unused ranks."""
        rank_to_key = dict(zip(self._ranks, self._keys, strict=True))
        return [rank_to_key.get(rank, b"") for rank in range(max(rank_to_key) + 1)]


class BytePairEncoder(Encoder):
    """Encodes each match of a split pattern independently. A token's rank is its ID; there are no special tokens.

    Use with :func:`dimwright.llm.tokens.encode_documents`, which documents how edge-case rows are handled.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        super().__init__(splits_as_usual=pattern == SPLIT_PATTERN)
        self.vocabulary = PerfectHashTable(ranks)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merge_ranks = {
            token: rank for token, rank in ranks.items() if len(token) > 1
        }
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    @classmethod
    def from_file(cls, path: Path | str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load an encoder from a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        encoded_chunks = []
        for chunk in chunks:
            token_ids: list[int] = []
            for piece in map(str.encode, self._pattern.findall(chunk)):
                token_id = self.vocabulary.get(piece)
                token_ids += self._merge(piece) if token_id is None else [token_id]
            encoded_chunks.append(struct.pack(f"<{len(token_ids)}I", *token_ids))
        return encoded_chunks

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the adjacent pair with the lowest rank, leftmost first, until no pair forms a token; O(n log n).

        Segments are identified by their start offset. The heap uses lazy deletion: stale entries are skipped on pop.
        """
        size, get_rank = len(piece), self._merge_ranks.get
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        token_ids: list[int | None] = [self._byte_ids[byte] for byte in piece]
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            rank, start, end = heappop(merge_heap)
            middle = next_pos[start]
            if next_pos[middle] != end or token_ids[start] is None:
                continue
            token_ids[start], token_ids[middle] = rank, None
            next_pos[start], prev_pos[end] = end, start
            prev_start = prev_pos[start]
            next_end = next_pos[end]
            if (
                prev_start >= 0
                and (rank := get_rank(piece[prev_start:end])) is not None
            ):
                heappush(merge_heap, (rank, prev_start, end))
            if (
                next_end <= size
                and (rank := get_rank(piece[start:next_end])) is not None
            ):
                heappush(merge_heap, (rank, start, next_end))
        return [token_id for token_id in token_ids if token_id is not None]


def decode_documents(encoded_df: DataFrame, encoder: BytePairEncoder) -> DataFrame:
    """Decode the packed token IDs in ``ids`` into a ``decoded`` column.

    The result is binary because a token sequence may end mid-character. Null ``ids`` decode to empty bytes. An
    out-of-range ID raises an error, since it means the data was encoded with a different vocabulary.
    """
    spark = encoded_df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array(encoder.vocabulary.keys_by_rank(), pa.large_binary())
    )
    decode_udf = make_sliced_udf(
        spark,
        lambda token_ids: decode_token_ids(token_ids, broadcast_vocab.value),
        "binary",
    )
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def decode_token_ids(token_ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Decode each packed sequence of token IDs by concatenating the bytes of its tokens."""
    packed_ids, offsets = flatten_bytes(token_ids)
    token_bytes, token_offsets = flatten_bytes(
        vocabulary.take(packed_ids.view(ID_TYPE))
    )
    return to_binary_array(token_bytes, token_offsets[offsets // ID_TYPE.itemsize])
