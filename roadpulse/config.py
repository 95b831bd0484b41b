"""Parameter sets of the analytics, with their default values."""

from __future__ import annotations

from dataclasses import dataclass

# Mean Earth radius used by every great-circle distance, in km.
EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class ClusterParams:
    """Density clustering in space (km) and time (minutes)."""

    eps_km: float = 5.0
    eps_minutes: float = 120.0
    min_samples: int = 3
    # Boxes of crowded cells are divided until at most the square of this
    # number of point pairs is left; these are then compared one by one.
    chunk_size: int = 512
    # Width of the time blocks that split one group for the time clustering.
    block_hours: float = 24.0 * 7


@dataclass(frozen=True)
class RiskParams:
    """Time-decayed segment risk."""

    half_life_hours: float = 12.0
    base_score: float = 5.0
    severity_exponent: float = 1.5
    rush_hour_multiplier: float = 1.4
    late_night_multiplier: float = 1.3
    rate_bonus_factor: float = 2.0
    rate_bonus_cap: float = 15.0
    score_cap: float = 100.0


@dataclass(frozen=True)
class AlertParams:
    """Alert thresholds, cooldown and geofence radius."""

    severity_threshold: float = 3.0
    count_threshold: int = 5
    cooldown_minutes: float = 30.0
    base_radius_km: float = 10.0
    critical_severity: float = 3.5
    max_age_hours: float = 24.0
    recent_hours: float = 24.0


# Text of the recommended action for each alert severity.
RECOMMENDED_ACTIONS = {
    1: "Monitor situation. Standard patrol response.",
    2: "Dispatch traffic patrol. Set up warning signs.",
    3: "Dispatch ambulance and traffic control. Divert traffic.",
    4: "Full emergency response. Close road segment. Helicopter standby.",
}

# Alert feed and dashboard list lengths.
FEED_LIMIT = 50
HOTSPOT_LIMIT = 20
