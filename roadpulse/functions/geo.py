"""Great-circle geometry as Spark Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.config import EARTH_RADIUS_KM


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km: 2R asin(sqrt(a)), a capped at 1.

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), angles in radians.
    Without the cap, rounding can push a just above 1 and asin returns NaN.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for (lat, lon) in degrees.

    In 3-D the neighbourhood of a point has no seam at the date line or the
    poles, so grid cells built on these coordinates need no special cases.
    """
    p, lam = F.radians(_c(lat)), F.radians(_c(lon))
    return F.cos(p) * F.cos(lam), F.cos(p) * F.sin(lam), F.sin(p)


def chord_for_km(eps_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance on the unit sphere of a great-circle arc of eps_km."""
    return 2.0 * math.sin(min(eps_km / (2.0 * radius_km), math.pi / 2))
