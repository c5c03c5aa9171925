"""Batch tokenisation that encodes each distinct word only once.

Token ids are passed between operators *packed*: as one binary value of little-endian unsigned 32-bit integers per text.
Spark can copy, slice and checksum such a value without processing each id; ``numpy.frombuffer(ids, "<u4")`` reads it.
"""

import json
import os
import string
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dimwright.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    map_texts,
)
from dimwright.llm.frames import select_id_and_text

ID_TYPE = np.dtype("<u4")

# Larger slices contain more duplicate words, which are encoded only once.
ENCODING_SLICE_BYTES = 2 * 1024**2

_CACHE_BYTES = 96 * 1024**2
_CACHE_ENTRY_BYTES = 130
_CHUNKS_PER_CALL = 256

# Possible first bytes of a whitespace character in UTF-8.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*string.whitespace.encode(), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the driver-local path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def token_count(ids: str) -> Column:
    """Return the number of tokens per row in a column of packed ids."""
    return (length(ids) / ID_TYPE.itemsize).cast("long")


class Encoder(ABC):
    """Encodes texts chunk by chunk, storing each chunk's token ids in a size-bounded cache.

    The standard byte-level split pattern always starts a pre-token at the last space or line feed before a word, after
    such a line feed, and at punctuation that follows a letter. With ``splits_as_usual``, texts are split into chunks at
    those boundaries, which does not affect the token ids; otherwise, each text is a single chunk.
    """

    def __init__(self, splits_as_usual: bool) -> None:
        self._splits_as_usual = splits_as_usual
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Return the packed token ids of each chunk."""

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = flatten_bytes(texts)
        split_points = self._cuts(data, text_offsets)
        chunks = to_binary_array(data, split_points).dictionary_encode()
        distinct_encodings = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, chunk_offsets = flatten_bytes(
            pa.array(distinct_encodings, pa.large_binary()).take(chunks.indices)
        )
        ids = packed.view(ID_TYPE)
        offsets = (
            chunk_offsets[np.searchsorted(split_points, text_offsets)]
            // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if self._splits_as_usual:
            separators = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            separators = separators[
                ~(_MAY_BEGIN_SPACE[data[separators + 1]] | is_split[separators + 1])
            ]
            punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]]) + 1
            is_split[separators] = is_split[
                separators[data[separators] == ord("\n")] + 1
            ] = is_split[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
        return np.flatnonzero(is_split)

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        encoded = self.encode_chunks(
            [chunks[index].decode(errors="replace") for index in cache_misses]
        )
        for index, ids in zip(cache_misses, encoded, strict=True):
            results[index] = self._known[chunks[index]] = ids
            self._known_bytes += len(chunks[index]) + len(ids) + _CACHE_ENTRY_BYTES
        # Evict the newest entries first (LIFO): a word first seen late is likely to be rare.
        while self._known_bytes > _CACHE_BYTES:
            self._known_bytes -= (
                sum(map(len, self._known.popitem())) + _CACHE_ENTRY_BYTES
            )
        return results


class JsonTokenizer(Encoder):
    """Encoder backed by a ``tokenizers`` JSON file. Special tokens are neither added nor recognised in the text."""

    def __init__(self, path: Path | str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        super().__init__(_is_plain_byte_level(json.loads(self._definition)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if not self._splits_as_usual:
            return [np.array(self._ids([chunk]), ID_TYPE).tobytes() for chunk in chunks]
        batches = (
            chunks[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), ID_TYPE)
        chunk_offsets = lengths_to_offsets(
            np.array([len(chunk.encode()) for chunk in chunks])
        )
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_offsets),
        ).to_pylist()

    def _ids(self, chunks: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )[0].ids


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and all(byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet())
        and not (
            definition["model"].get("continuing_subword_prefix")
            or definition["model"].get("end_of_word_suffix")
        )
        and all(token["special"] for token in definition["added_tokens"])
    )


def encode_documents(
    docs: DataFrame, encoder: Encoder, end_id: int | None = None
) -> DataFrame:
    """Return ``doc_id`` and the packed ``ids`` of the full text for each input row, appending ``end_id`` if given.

    Null text is treated as empty. Null and duplicate document ids pass through, other columns are ignored, and empty
    input yields empty output. There is no shuffle, and only the vocabulary is broadcast; each worker reuses it and its
    chunk cache across tasks.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "ids": to_binary_array(
                *broadcast_encoder.value.encode(batch["text"], end_id)
            ),
        }

    return map_texts(
        select_id_and_text(docs),
        encode_batch,
        "doc_id long, ids binary",
        ENCODING_SLICE_BYTES,
    )
