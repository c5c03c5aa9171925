"""Vectorized whitespace tokenization and word hashing for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa

from dimwright.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Attributes:
        data: The concatenated UTF-8 bytes of the texts.
        byte_bounds: The start offset of each text in ``data``, followed by the end offset of the last text.
        starts: The start offset of each word in ``data``.
        ends: The exclusive end offset of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on whitespace. A null text has no words."""
        data, byte_bounds = flatten_bytes(texts)
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[byte_bounds] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        return cls(
            data,
            byte_bounds,
            starts,
            np.flatnonzero(is_boundary & prev_in_word),
            np.searchsorted(starts, byte_bounds),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of its 8-byte blocks, each mixed with its distance to the word's end."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)])
                + bytes_left.view(np.uint64) * _GOLDEN
            )

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_block_counts)
        offsets = self.starts[word_indices] + 8 * concat_ranges(
            np.ones_like(extra_block_counts), extra_block_counts
        )
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(offsets, self.ends[word_indices] - offsets),
        )
        return hashes

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncating n-grams at the end of their text."""
        combined = self.hashes.copy()
        for shift in range(1, n):
            combined *= _GOLDEN
            combined[:-shift] += self.hashes[shift:] * (self.remaining[:-shift] > shift)
        return mix64(combined)

    def passages(
        self, start_indices: np.ndarray, word_counts: np.ndarray | int
    ) -> pa.Array:
        """Return the bytes of each passage, given the index of its first word and its length in words."""
        starts = self.starts[start_indices]
        byte_lengths = self.ends[start_indices + word_counts - 1] - starts
        return to_binary_array(
            self.data[concat_ranges(starts, byte_lengths)],
            lengths_to_offsets(byte_lengths),
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as small integers. Unlike hashes, these codes never collide."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return (
            words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )
