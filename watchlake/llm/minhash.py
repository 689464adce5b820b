"""Compute shingle sets and one-permutation MinHash sketches for a batch of texts.

See Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (ICML 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from watchlake.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64, expand_counts

MAX_BINS_PER_BAND = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Near-duplicates have a Jaccard similarity of at least `percent`.

    A text's shingle set holds the 64-bit hashes of its distinct n-grams of `shingle_words` words.
    Words are split on ASCII whitespace, with A-Z lowercased. A shorter text yields one shingle, and
    a text with no words yields none. Bands are as selective as possible while keeping the false
    negative rate at the threshold within `miss_chance`; it is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent must be from 1 to 100"
            )
        if not self.bins_per_band:
            raise ValueError(
                f"{self.bands} bands miss too many pairs at {self.percent}%"
            )

    @property
    def bins_per_band(self) -> int:
        def meets_recall_target(bins: int) -> bool:
            return (1 - (self.percent / 100) ** bins) ** self.bands <= self.miss_chance

        return max(filter(meets_recall_target, range(MAX_BINS_PER_BAND + 1)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = TokenizedTexts(texts)
        # Zero-pad between texts so that a short text still forms one full-width shingle.
        width = self.shingle_words
        padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words)) + width * words.owners] = words.hashes
        hashes = padded[:-width]
        for offset in range(1, width):
            hashes = hashes * GOLDEN_GAMMA + padded[offset : offset - width]
        hashes = mix64(hashes)
        starts = words.bounds[:-1] + width * np.arange(len(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        return [
            _deduplicate_sorted(hashes[start : start + n])
            for start, n in zip(starts.tolist(), counts.tolist())
        ]

    def sketches(self, texts: pa.Array) -> list[tuple]:
        """Return each text's shingle count, 128-bit shingle set digest and LSH bucket per band."""
        shingle_sets = self.shingle_sets(texts)
        bins = self.bands * self.bins_per_band
        signatures = np.stack(
            [compute_signature(shingles, bins) for shingles in shingle_sets]
        )
        salted_hashes = mix64(
            signatures + np.arange(bins, dtype=np.uint64) * GOLDEN_GAMMA
        )
        buckets = (
            salted_hashes.reshape(len(shingle_sets), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
        return [
            (len(shingles), blake2b(shingles, digest_size=16).digest(), text_buckets)
            for shingles, text_buckets in zip(shingle_sets, buckets)
        ]

    def links(self, left_texts: pa.Array, right_texts: pa.Array) -> list[bool]:
        """Return whether each aligned pair of texts meets the threshold on exact similarity."""
        matches = []
        for left, right in zip(
            self.shingle_sets(left_texts), self.shingle_sets(right_texts)
        ):
            intersection_size = len(np.intersect1d(left, right, assume_unique=True))
            matches.append(
                intersection_size > 0
                and self._is_enough(intersection_size, len(left) + len(right))
            )
        return matches

    def spanning_links(
        self, shingle_sets: Sequence[np.ndarray], joined: np.ndarray
    ) -> np.ndarray:
        """Return a spanning forest of the exact similarity graph as a 2 x N array of set indices.

        Sets marked in `joined` are treated as already connected. Sets are compared by their
        symmetric difference from the majority shingles, so content shared by near-duplicates adds
        no comparison cost.
        """
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        majority_shingles = shingles[2 * doc_freqs > len(shingle_sets)]
        deltas = [
            np.setxor1d(shingle_set, majority_shingles, assume_unique=True)
            for shingle_set in shingle_sets
        ]
        sizes, delta_sizes = (
            np.array(list(map(len, arrays))) for arrays in (shingle_sets, deltas)
        )
        index = np.concatenate(deltas)
        order = np.argsort(index)
        index = index[order]
        set_ids = np.repeat(np.arange(len(shingle_sets)), delta_sizes)[order]

        components = np.where(joined, -1, np.arange(len(shingle_sets)))
        edges = []
        for src in np.flatnonzero(~joined):
            starts = np.searchsorted(index, deltas[src])
            shingle_indices, offsets = expand_counts(
                np.searchsorted(index, deltas[src], "right") - starts
            )
            delta_overlaps = np.bincount(
                set_ids[starts[shingle_indices] + offsets], minlength=len(shingle_sets)
            )
            size_sums = sizes[src] + sizes
            diff_sizes = delta_sizes[src] + delta_sizes - 2 * delta_overlaps
            is_new_match = self._is_enough((size_sums - diff_sizes) // 2, size_sums) & (
                components != components[src]
            )
            matched_components, first_indices = np.unique(
                components[is_new_match], return_index=True
            )
            edges += [(src, dst) for dst in np.flatnonzero(is_new_match)[first_indices]]
            components[np.isin(components, matched_components)] = components[src]
        return np.array(edges, np.int64).reshape(-1, 2).T

    def _is_enough(self, intersection_size, size_sum):
        return 100 * intersection_size >= self.percent * (size_sum - intersection_size)


def compute_signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Return the minimum hash per equal-width bin, densifying empty bins from non-empty ones."""
    min_hashes = np.zeros(bins, np.uint64)
    if not len(shingles):
        return min_hashes
    lower_bounds, probes, probe_ranks = _build_densification_tables(bins)
    bin_starts = np.append(np.searchsorted(shingles, lower_bounds), len(shingles))
    nonempty_bins = np.flatnonzero(bin_starts[:-1] < bin_starts[1:])
    min_hashes[nonempty_bins] = shingles[bin_starts[nonempty_bins]]
    return min_hashes[probes[np.arange(bins), probe_ranks[nonempty_bins].min(axis=0)]]


@cache
def _build_densification_tables(bins: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bin's lower bound, its probe sequence and its rank in every probe sequence.

    Each bin probes itself first, then the others in its own random order, fixed across all texts.
    """
    lower_bounds = np.arange(bins, dtype=np.uint64) * np.uint64((2**64 - 1) // bins)
    sort_keys = mix64(
        np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ).reshape(bins, bins)
    np.fill_diagonal(sort_keys, 0)
    probes = np.argsort(sort_keys, axis=1)
    return (
        lower_bounds,
        probes,
        np.ascontiguousarray(np.argsort(probes, axis=1).T, np.uint16),
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
