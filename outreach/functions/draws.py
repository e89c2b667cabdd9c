"""Deterministic pseudo-random values computed by hashing a seed and the row key.

Unlike `rand()`, the values do not depend on row order or partitioning, and are stable across task
retries.
"""

from __future__ import annotations

_DOUBLE_BITS = 53


def random_bits(key: str, seed: int) -> str:
    return f"xxhash64({int(seed)}L, {key})"


def random_fraction(key: str, seed: int) -> str:
    """Return a uniformly distributed double in [0, 1)."""
    leading_bits = f"shiftrightunsigned({random_bits(key, seed)}, {64 - _DOUBLE_BITS})"
    return f"{leading_bits} / {2**_DOUBLE_BITS}D"


def random_position(key: str, seed: int, size: str) -> str:
    """Return a uniformly distributed integer from 1 to `size`, inclusive."""
    return f"pmod({random_bits(key, seed)}, {size}) + 1"
