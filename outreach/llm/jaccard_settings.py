"""Settings for the Jaccard join, and the filter bounds derived from its similarity threshold."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property


@dataclass(frozen=True)
class JaccardSettings:
    """Jaccard join settings. `orders` and the three size limits affect only performance."""

    words: int = 5
    threshold: float = 0.8
    orders: int = 3
    shard_bytes: int = 8 << 20
    block_sets: int = 512
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Need at least one word and one order, and a threshold in (0, 1]"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def reaches(self, intersection, union):
        """Return whether `intersection / union` meets the threshold, using integer arithmetic."""
        return intersection * self._ratio[1] >= union * self._ratio[0]

    def prefix_length(self, size: int) -> int:
        return size + (-size * self._ratio[0]) // self._ratio[1] + 1

    def largest_partner(self, size: str, overlap: str) -> str:
        """Return SQL for the largest set size that can match a set of `size`, given `overlap`."""
        numerator, denominator = self._ratio
        return f"({overlap}) * {numerator + denominator} DIV {numerator} - {size}"
