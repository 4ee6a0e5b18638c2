"""Spatiotemporal buckets (origin, destination, time) for finding nearby trips with an equi-join.

Each trip belongs to one bucket, and all trips within its tolerance fall in a small, enumerable set
of candidate buckets. Rows need origin and destination coordinates as doubles, and ``time`` in epoch
microseconds.
"""

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.points import EARTH_RADIUS_KM

KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

_ENDPOINTS = ("origin", "destination")
_SIDES = (-1, 1)
# Near a pole, distance along a parallel exceeds great-circle distance by up to this factor.
_DISTANCE_SAFETY_FACTOR = 1.06


@dataclass(frozen=True)
class ProximityTolerance:
    """Maximum origin distance, destination distance and time difference between similar trips."""

    km: float = 0.5
    seconds: int = 600

    def __post_init__(self) -> None:
        if self.km <= 0 or self.seconds <= 0:
            raise ValueError("a reach must be positive")

    @property
    def degrees(self) -> float:
        """The distance tolerance in degrees of latitude."""
        return self.km / KM_PER_DEGREE

    @property
    def micros(self) -> int:
        """The time tolerance in microseconds."""
        return self.seconds * 1_000_000


@dataclass(frozen=True)
class Buckets:
    """Buckets sized at ``span`` (at least 3) times the tolerance along each of their five axes.

    Spatial cells are latitude bands split into as many equal parts as fit along the band's shortest
    parallel, so they keep their size towards the poles and wrap around at the antimeridian.
    """

    reach: ProximityTolerance
    span: int

    def own(self) -> list[Column]:
        """Return a row's bucket keys: origin cell, destination cell and time period."""
        return [F.expr(key) for key in (*map(self._area, _ENDPOINTS), self._period())]

    def in_reach(self) -> list[Column]:
        """Return, for each bucket key, an array of candidate values within a row's tolerance."""
        cells = (
            [self._area(endpoint, *corner) for corner in product(_SIDES, _SIDES)]
            for endpoint in _ENDPOINTS
        )
        periods = [self._period(offset) for offset in _SIDES]
        return [
            F.expr(f"array_distinct(array({', '.join(keys)}))")
            for keys in (*cells, periods)
        ]

    def _area(self, endpoint: str, north_offset: int = 0, east_offset: int = 0) -> str:
        """Build SQL for the cell id of an endpoint, offset by multiples of the tolerance."""
        height = self.span * self.reach.degrees
        step = _DISTANCE_SAFETY_FACTOR / self.span
        band = f"floor({endpoint}_lat / {height}D + {north_offset * step}D)"
        max_abs_lat = f"least((abs({band} + 0.5D) + {0.5 + step}D) * {height}D, 90)"
        cell_count = (
            f"greatest(floor(360 * cos(radians({max_abs_lat})) / {height}D), 1)"
        )
        cell_index = f"pmod(floor({endpoint}_lon / 360 * {cell_count} + {east_offset * step}D), {cell_count})"
        return f"{band} << 32 | {cell_index}"

    def _period(self, offset: int = 0) -> str:
        return f"(time + {offset * self.reach.micros}L) div {self.span * self.reach.micros}L"
