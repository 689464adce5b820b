"""Keyed permutations over arbitrary integer ranges.

Uses a Feistel network with cycle walking; see Black and Rogaway, "Ciphers with Arbitrary Finite
Domains" (CT-RSA 2002). It is not a certified mode such as FF1.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import shake_256

ROUNDS = 10
MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class Permutation:
    """A permutation derived from a secret key. Set `reverse` to apply its inverse."""

    key: bytes = field(repr=False)
    reverse: bool = False

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"The key must have at least {MIN_KEY_BYTES} bytes")

    def __call__(self, value: int, size: int, domain: str) -> int:
        """Permute `value` within `range(size)`, independently for each domain and size.

        Each value maps to its successor in the cipher's secret ordering, which avoids fixed points.
        """
        keyed_hash = shake_256(
            b"%d:%b%x:%b:" % (len(self.key), self.key, size, domain.encode())
        )
        position = _cycle_walk(keyed_hash, value, size, range(ROUNDS))
        adjacent_position = (position + (-1 if self.reverse else 1)) % size
        return _cycle_walk(keyed_hash, adjacent_position, size, range(ROUNDS)[::-1])


def _cycle_walk(keyed_hash, value: int, size: int, rounds: range) -> int:
    """Apply the Feistel rounds until the value is back in range. Reverse `rounds` to invert."""
    half_bits = ((size - 1).bit_length() + 1) // 2
    half_mask = (1 << half_bits) - 1
    while True:
        left = value >> half_bits
        right = value & half_mask
        for round_idx in rounds:
            state = keyed_hash.copy()
            state.update(b"%d:%x" % (round_idx, right))
            left, right = right, left ^ (
                int.from_bytes(state.digest(half_bits // 8 + 1)) & half_mask
            )
        value = right << half_bits | left
        if value < size:
            return value
