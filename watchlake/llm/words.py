"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

# Word separators: ASCII whitespace, or all ASCII bytes except digits and lowercase letters.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. A null text has no words.

    Text `i` spans word indices `bounds[i]` to `bounds[i + 1]` (exclusive). Word `w` is
    `data[starts[w]:ends[w]]`, encoded as UTF-8, with A-Z lowercased unless `keep_case` is set.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, keep_case: bool = False
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        padded = b" ".join([b"", *encoded, b" " * 8])
        self.data = padded if keep_case else padded.lower()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        self._edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([1, *(len(t) + 1 for t in encoded)])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @property
    def starts(self) -> np.ndarray:
        return self._edges[::2]

    @property
    def ends(self) -> np.ndarray:
        return self._edges[1::2]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        long_word_idx, chunk_idx = expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        offsets = 8 * (chunk_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def run_hashes(self, start_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the n-gram of `length` words that begins at each of `start_indices`."""
        hashes = np.zeros(len(start_indices), np.uint64)
        for offset in range(length):
            hashes = hashes * GOLDEN_GAMMA + self.hashes[start_indices + offset]
        return hashes

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at `word_indices`."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        count = max(len(self._edges) - 1, 0)
        return pa.Array.from_buffers(pa.large_binary(), count, buffers).take(
            2 * word_indices
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, with offsets 0 to `counts[i] - 1`."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]
