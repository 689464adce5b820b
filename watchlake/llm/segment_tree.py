"""A segment tree of character and token counts for text segments, with subtree sums."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest
from operator import add
from typing import NamedTuple


class SegmentTree(NamedTuple):
    """A complete binary tree stored in two parallel lists.

    Node 1 is the root, and node `n` has children `2n` and `2n+1`. The leaves are the segments in
    text order; empty leaves may appear at any position.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(
        cls, char_counts: Sequence[int], token_counts: Sequence[int]
    ) -> SegmentTree:
        return cls(_build_sum_tree(char_counts), _build_sum_tree(token_counts))

    def locate(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `offset`."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if start + self.chars[node] <= offset:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def splice(
        self,
        first_leaf: int,
        last_leaf: int,
        char_counts: Sequence[int],
        token_counts: Sequence[int],
    ) -> None:
        """Replace `first_leaf` through `last_leaf` with new segments and update ancestor sums.

        If the segments don't fit in that range, the tree is rebuilt from its stored counts.
        """
        for sums, values in ((self.chars, char_counts), (self.tokens, token_counts)):
            if len(values) > last_leaf - first_leaf + 1:
                leaves = [
                    *sums[len(sums) // 2 : first_leaf],
                    *values,
                    *sums[last_leaf + 1 :],
                ]
                sums[:] = _build_sum_tree([value for value in leaves if value])
                continue
            for node, value in zip_longest(
                range(first_leaf, last_leaf + 1), values, fillvalue=0
            ):
                delta = value - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2


def _build_sum_tree(leaves: Sequence[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = level = [*leaves, *[0] * (width - len(leaves))]
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]
