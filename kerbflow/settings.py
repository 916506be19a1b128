"""Business rules and tunable parameters, with the defaults used by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, TypeVar

NO_JUNCTION = "No Junction"
UNKNOWN_VEHICLE = "UNKNOWN"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SEED = 42

# Local time is UTC+05:30 all year.
LOCAL_OFFSET_MINUTES = 330

# Road space occupied by a parked vehicle, relative to a car.
VEHICLE_WEIGHTS = {
    "TANKER": 3.0,
    "BUS": 2.5,
    "TRUCK": 2.5,
    "LGV": 2.0,
    "HGV": 2.0,
    "MINI TRUCK": 2.0,
    "MAXI-CAB": 1.8,
    "PASSENGER AUTO": 1.5,
    "GOODS AUTO": 1.5,
    "AUTO": 1.5,
    "CAR": 1.0,
    "MOPED": 0.6,
    "SCOOTER": 0.5,
    "MOTOR CYCLE": 0.5,
    "CYCLE": 0.3,
}

# Offences that carry more than the base fine, in rupees.
FINES = {
    "PARKING NEAR ROAD CROSSING": 1000,
    "PARKING NEAR JUNCTION": 1000,
    "PARKING IN A MAIN ROAD": 750,
}


@dataclass(frozen=True)
class ImpactSettings:
    """Vehicle weights and peak hours used to score a violation's traffic impact."""

    vehicle_weights: Mapping[str, float] = field(
        default_factory=lambda: dict(VEHICLE_WEIGHTS)
    )
    default_weight: float = 1.0
    heavy_weight: float = 2.0
    peak_hours: tuple[int, ...] = (8, 9, 10, 17, 18, 19, 20)

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.vehicle_weights.values()]) <= 0:
            raise ValueError("Vehicle weights must be positive")


@dataclass(frozen=True)
class SpatialSettings:
    """UTM projection zone and the spillover and snap radii around junctions."""

    utm_zone: int = 43
    spillover_radius_m: float = 600.0
    snap_radius_m: float = 200.0


@dataclass(frozen=True)
class PriorityWeights:
    """Weight of each junction signal in the priority score; field names match the signal names."""

    cis_mean: float = 0.40
    stress: float = 0.28
    spillover_centrality: float = 0.17
    recency_score: float = 0.10
    quality_bonus: float = 0.05


@dataclass(frozen=True)
class PatrolSettings:
    """Size and travel speed of a patrol team."""

    zones: int = 15
    officers: int = 3
    speed_kmh: float = 20.0
    peak_stress: float = 0.5


@dataclass(frozen=True)
class EconomicSettings:
    """Parameters for estimating fine revenue, congestion cost and patrol time per violation."""

    fines: Mapping[str, int] = field(default_factory=lambda: dict(FINES))
    base_fine: int = 500
    collection_rate_bounds: tuple[float, float] = (0.3, 0.9)
    vehicles_delayed: int = 15
    delay_hours: float = 0.08
    vehicle_hour_cost: float = 120.0
    violations_per_visit: int = 50
    visit_hours: float = 1.5
    officer_hour_cost: float = 250.0


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters of a gradient-boosted tree model.

    Training stops early after `patience` consecutive trees fail to improve the best loss on the early stopping set.
    """

    learning_rate: float = 0.1
    max_depth: int = 5
    max_leaves: int = 32
    min_leaf_rows: int = 50
    feature_fraction: float = 0.8
    row_fraction: float = 1.0
    l2: float = 5.0
    max_bins: int = 64
    max_trees: int = 400
    patience: int = 50
    seed: int = SEED
    l1: float = 0.0

    def __post_init__(self) -> None:
        if not (2 <= self.max_leaves <= 255 and 2 <= self.max_bins <= 256):
            raise ValueError(
                "max_leaves must be from 2 to 255 and max_bins from 2 to 256"
            )


@dataclass(frozen=True)
class ForecastSettings:
    """Junction eligibility and training settings for the hourly forecast."""

    min_records: int = 500
    train_share: float = 0.8
    boost: BoostSettings = BoostSettings(max_depth=4)


@dataclass(frozen=True)
class ValidationSettings:
    """Label maturity and training settings for the ticket validation classifier."""

    pending_months: tuple[int, ...] = (4,)
    backtest_months: tuple[int, ...] = (3,)
    smoothing: float = 20.0
    boost: BoostSettings = BoostSettings(max_leaves=24)


@dataclass(frozen=True)
class AnomalySettings:
    """Isolation forest size and the maximum fraction of records to flag (contamination)."""

    trees: int = 200
    rows_per_tree: int = 256
    flagged_share: float = 0.05
    seed: int = SEED


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a run."""

    impact: ImpactSettings = field(default_factory=ImpactSettings)
    spatial: SpatialSettings = SpatialSettings()
    priority: PriorityWeights = PriorityWeights()
    patrol: PatrolSettings = PatrolSettings()
    economics: EconomicSettings = field(default_factory=EconomicSettings)
    forecast: ForecastSettings = ForecastSettings()
    validation: ValidationSettings = ValidationSettings()
    anomaly: AnomalySettings = AnomalySettings()


DEFAULTS = Settings()

_Section = TypeVar("_Section")


def apply_overrides(settings: _Section, overrides: Mapping[str, Any]) -> _Section:
    """Return a copy of `settings` with nested `overrides` applied, such as `{"patrol": {"officers": 4}}`."""
    unknown_keys = sorted(
        set(overrides) - {setting.name for setting in fields(settings)}
    )
    if unknown_keys:
        raise ValueError(
            f"Unknown settings in {type(settings).__name__}: {', '.join(unknown_keys)}"
        )
    updates = {}
    for name, value in overrides.items():
        current = getattr(settings, name)
        if is_dataclass(current):
            updates[name] = apply_overrides(current, value)
        else:
            updates[name] = tuple(value) if isinstance(current, tuple) else value
    return replace(settings, **updates)
