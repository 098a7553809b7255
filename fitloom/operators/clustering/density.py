"""Parameters for DBSCAN clustering."""

from __future__ import annotations

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Density:
    """DBSCAN parameters. A core point has at least ``min_points`` points, including itself, within ``eps``.

    A point at a distance of exactly ``eps`` counts as a neighbour only if ``inclusive`` is set.
    """

    eps: float
    min_points: int
    inclusive: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.eps < math.inf or self.min_points < 1:
            raise ValueError(f"eps and min_points must be positive: {self}")

    @property
    def radius(self) -> float:
        """The maximum distance between neighbours."""
        return float(self.eps) if self.inclusive else math.nextafter(self.eps, 0)

    @property
    def scale(self) -> float:
        """Grid cells per unit length: the smallest power of two that makes a cell's diagonal shorter than eps."""
        return 2.0 ** math.ceil(math.log2(1.4143 / self.eps))

    @property
    def reach(self) -> int:
        """The neighbour search radius, in grid cells."""
        return math.floor(self.eps * self.scale) + 1
