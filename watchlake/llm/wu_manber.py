"""Wu-Manber multi-pattern search for fixed-length word n-grams.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). This implementation
matches words instead of characters and is vectorized: many cursors advance at once, each scanning
its own segment (lane) of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from watchlake.llm.words import TokenizedTexts, expand_counts

LANE_WORDS = 64
SLOTS_PER_PATTERN = 16


class PatternTable:
    """A search index of the n-grams of `length` words that begin at `starts` in `source`.

    Identical n-grams are deduplicated into one pattern if they are adjacent in their bucket, which
    is almost always the case.
    """

    def __init__(self, source: TokenizedTexts, starts: np.ndarray, length: int):
        self.length = length
        self._source = source
        self._block = min(3, (length + 1) // 2)
        self._slot_bits = max(16, (SLOTS_PER_PATTERN * len(starts)).bit_length())

        # Shift table: how far a cursor can advance given its window's last block. The shift aligns
        # the block with its rightmost position in any pattern, or skips it if no pattern has it.
        last_block = length - self._block
        self._shifts = np.full(
            2**self._slot_bits, last_block + 1, np.min_scalar_type(length)
        )
        for offset in range(last_block + 1):
            self._shifts[self._slots(source, starts + offset)] = last_block - offset

        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys, kind="stable")
        keys, self._firsts = keys[order], starts[order]
        candidates = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        duplicates = candidates[
            self._equal(source, self._firsts[candidates], self._firsts[candidates - 1])
        ]
        self._heads = np.delete(np.arange(len(keys) + 1), duplicates)
        self._keys = keys[self._heads[:-1]]

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern ID of every match.

        Matches may overlap but never cross text boundaries.
        """
        candidates = self._stops(words)
        candidates = candidates[
            words.owners[candidates] == words.owners[candidates + self.length - 1]
        ]
        keys = self._bucket_keys(words, candidates)
        lower_bounds = np.searchsorted(self._keys, keys)
        indices, offsets = expand_counts(
            np.searchsorted(self._keys, keys, "right") - lower_bounds
        )
        starts = candidates[indices]
        pattern_ids = lower_bounds[indices] + offsets
        is_match = self._equal(words, starts, self._firsts[self._heads[pattern_ids]])
        return starts[is_match], pattern_ids[is_match]

    def holders(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the source texts that contain any of the given patterns."""
        pattern_ids = np.unique(pattern_ids)
        indices, offsets = expand_counts(
            self._heads[pattern_ids + 1] - self._heads[pattern_ids]
        )
        return self._source.owners[
            self._firsts[self._heads[pattern_ids][indices] + offsets]
        ]

    def _stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the start indices of the candidate windows that the shift table can't rule out."""
        num_windows = len(words) - self.length + 1
        cursors = np.arange(0, num_windows, LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._slots(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.sort(np.concatenate(candidates))

    def _slots(self, words: TokenizedTexts, block_starts: np.ndarray) -> np.ndarray:
        return words.run_hashes(block_starts, self._block) >> (64 - self._slot_bits)

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Build keys that bucket n-grams by last-block hash and sort each bucket by prefix hash."""
        prefix_length = self.length - self._block
        bucket = self._slots(words, starts + prefix_length) << (64 - self._slot_bits)
        return bucket | (words.run_hashes(starts, prefix_length) >> self._slot_bits)

    def _equal(
        self, words: TokenizedTexts, starts: np.ndarray, source_starts: np.ndarray
    ) -> np.ndarray:
        """Compare n-grams byte for byte so that hash collisions can't cause false matches."""
        is_equal = np.ones(len(starts), bool)
        for offset in range(self.length if len(starts) else 0):
            expected = self._source.spelled(source_starts + offset)
            is_equal &= np.asarray(pc.equal(words.spelled(starts + offset), expected))
        return is_equal
