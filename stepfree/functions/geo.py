"""Map projections as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepfree.functions.common import as_col

# Lambert-93 (EPSG:2154): a conformal cone through two parallels on the GRS 80 ellipsoid.
AXIS, FLATTENING = 6378137.0, 1 / 298.257222101
ORIGIN = (3.0, 46.5)
PARALLELS = (44.0, 49.0)
FALSE_ORIGIN = (700000.0, 6600000.0)

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)


def _narrowing(latitude: float) -> float:
    """How far a parallel lies from the pole on the conformal sphere."""
    s = _E * math.sin(latitude)
    return math.tan(math.pi / 4 - latitude / 2) * ((1 + s) / (1 - s)) ** (_E / 2)


def _parallel_radius(latitude: float) -> float:
    return math.cos(latitude) / math.sqrt(1 - _E2 * math.sin(latitude) ** 2)


_LOW, _HIGH = map(math.radians, PARALLELS)
_CONE = math.log(_parallel_radius(_LOW) / _parallel_radius(_HIGH)) / math.log(_narrowing(_LOW) / _narrowing(_HIGH))
_SCALE = AXIS * _parallel_radius(_LOW) / (_CONE * _narrowing(_LOW) ** _CONE)
_APEX = _SCALE * _narrowing(math.radians(ORIGIN[1])) ** _CONE

# Latitude on the ellipsoid from that on the conformal sphere: factors of sin 2x, sin 4x, ...
_SERIES = (
    _E2 / 2 + 5 * _E2**2 / 24 + _E2**3 / 12 + 13 * _E2**4 / 360,
    7 * _E2**2 / 48 + 29 * _E2**3 / 240 + 811 * _E2**4 / 11520,
    7 * _E2**3 / 120 + 81 * _E2**4 / 1120,
    4279 * _E2**4 / 161280,
)


def lambert93_to_degrees(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Longitude and latitude (WGS 84, degrees) of projected metres; null if either is null."""
    east, north = as_col(x) - FALSE_ORIGIN[0], F.lit(_APEX + FALSE_ORIGIN[1]) - as_col(y)
    radius = F.sqrt(east * east + north * north)
    sphere = F.lit(math.pi / 2) - 2 * F.atan(F.pow(radius / _SCALE, F.lit(1 / _CONE)))
    latitude = sphere
    for k, factor in enumerate(_SERIES, 1):
        latitude = latitude + factor * F.sin(2 * k * sphere)
    return F.degrees(F.atan2(east, north) / _CONE) + ORIGIN[0], F.degrees(latitude)


def is_position(x: Column | str, y: Column | str) -> Column:
    """Whether both coordinates are finite numbers."""
    finite = lambda c: F.coalesce(F.abs(as_col(c)) < F.lit(float("inf")), F.lit(False))
    return finite(x) & finite(y)
