"""Per-incident terms of the segment risk score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.config import RiskParams

# Score bands of the risk levels: [0, 25) low, [25, 50) moderate, [50, 75) high.
# Anything else, 75 and above or negative, is critical.
RISK_BANDS = (("low", 0.0, 25.0), ("moderate", 25.0, 50.0), ("high", 50.0, 75.0))


def hour_multiplier(ts, params: RiskParams = RiskParams()) -> Column:
    """1.4 in the rush hours 6-8 and 16-18, 1.3 for 0-4 at night, else 1.0 (UTC hours).

    The hour is taken from the epoch microseconds, so it is the UTC hour
    whatever the session time zone.
    """
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    h = F.floor(F.pmod(us, F.lit(86_400_000_000)) / F.lit(3_600_000_000))
    return (F.when(h.between(6, 8) | h.between(16, 18), F.lit(params.rush_hour_multiplier))
            .when(h.between(0, 4), F.lit(params.late_night_multiplier))
            .otherwise(F.lit(1.0)))


def risk_level(score) -> Column:
    """Name of the band holding the score; critical outside the three lower bands."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for name, low, high in RISK_BANDS:
        cond = (s >= low) & (s < high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("critical"))


def decay_weight(ts, reference_micros: Column, params: RiskParams = RiskParams()) -> Column:
    """0.5 ** (age in hours / half-life); rows after the reference time weigh 1."""
    t = F.col(ts) if isinstance(ts, str) else ts
    age_hours = F.greatest(F.lit(0.0), (reference_micros - F.unix_micros(t)).cast("double") / 3.6e9)
    return F.pow(F.lit(0.5), age_hours / params.half_life_hours)
