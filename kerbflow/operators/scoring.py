"""Congestion impact score (`cis`): a violation's traffic impact based on its location, vehicle and time."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import SCORE_PLACES, exact_mean, round_even
from kerbflow.functions.text import PADDING
from kerbflow.settings import DEFAULTS, ImpactSettings

MAX_SCORE = 10.0

# Location factors.
AT_JUNCTION_AND_CROSSING = 1.0
AT_JUNCTION = 0.8
AT_CROSSING = 0.6
ON_MAIN_ROAD = 0.5
ELSEWHERE = 0.3

# Time factors, by local hour and day of week.
PEAK = 1.5
SHOULDER = 1.2
DAYTIME = 1.0
NIGHT = 0.6
WEEKEND = 0.85
SHOULDER_HOURS = (6, 7, 20, 21)
WAKING_HOURS = (6, 21)

_PLACEHOLDER_NAME = rf"(?i)\A{PADDING}(?:no junction|nan)?{PADDING}\z"
_PHRASE = re.compile(r"""[^'",\[\]]*[A-Z][^'",\[\]]*""")


def offence_text() -> Column:
    """Return the raw offence list as an upper-case string, for use with `mentions`."""
    return F.coalesce(F.upper("violation_type"), F.lit(""))


def mentions(offences: Column, phrase: str) -> Column:
    """Return whether any offence in an `offence_text` column contains `phrase`.

    A phrase without list delimiters cannot match across two items, so the list need not be parsed.
    """
    if not _PHRASE.fullmatch(phrase):
        raise ValueError(
            f"An offence must be upper-case words without quotes, commas or brackets: {phrase!r}"
        )
    return offences.contains(phrase)


def with_impact_factors(
    records: DataFrame, settings: ImpactSettings = DEFAULTS.impact
) -> DataFrame:
    """Add the location flags and the three impact factors. Stateless, so it supports streaming DataFrames."""
    offences = F.col("_offences")
    flagged = records.withColumn("_offences", offence_text()).withColumns(
        {
            "vehicle_weight": _vehicle_weight(settings),
            "near_junction": (~F.col("junction_name").rlike(_PLACEHOLDER_NAME)).cast(
                "int"
            ),
            "near_crossing": mentions(offences, "CROSSING").cast("int"),
            "main_road": mentions(offences, "MAIN ROAD").cast("int"),
        }
    )
    factors = {"prox_score": _location_factor(), "time_mult": _time_factor(settings)}
    return flagged.withColumns(factors).drop("_offences")


def raw_impact() -> Column:
    """Return the unscaled impact score, which does not change as new records arrive."""
    return F.col("prox_score") * F.col("vehicle_weight") * F.col("time_mult")


def is_heavy(settings: ImpactSettings = DEFAULTS.impact) -> Column:
    """Return whether `vehicle_weight` meets the heavy-vehicle threshold."""
    return F.col("vehicle_weight") >= settings.heavy_weight


def largest_impact(df: DataFrame, settings: ImpactSettings = DEFAULTS.impact) -> float:
    """Return the maximum `raw_impact` in `df`, used to normalise the score.

    Most tables contain a row at the theoretical maximum. Short-circuiting on the first such row
    avoids a full table scan.
    """
    max_weight = max([settings.default_weight, *settings.vehicle_weights.values()])
    upper_bound = AT_JUNCTION_AND_CROSSING * max_weight * PEAK
    impacts = df.select(raw_impact().alias("impact"))
    if impacts.filter(F.col("impact") >= upper_bound).head():
        return upper_bound
    return impacts.agg(F.max("impact")).first()[0] or upper_bound


def with_cis(df: DataFrame, max_impact: float) -> DataFrame:
    """Add `cis`, scaled so that a `raw_impact` equal to `max_impact` scores 10."""
    return df.withColumn(
        "cis", round_even(raw_impact() / max_impact * MAX_SCORE, SCORE_PLACES)
    )


def score(records: DataFrame, settings: ImpactSettings = DEFAULTS.impact) -> DataFrame:
    """Add the impact factors and `cis` to cleaned records, normalising by their maximum impact."""
    with_factors = with_impact_factors(records, settings)
    return with_cis(with_factors, largest_impact(with_factors, settings))


def score_summary(scored: DataFrame) -> DataFrame:
    """Return one row with the record count and the minimum, mean and maximum `cis`."""
    return scored.agg(
        F.count("*").alias("records"),
        F.min("cis").alias("min_cis"),
        exact_mean("cis").alias("avg_cis"),
        F.max("cis").alias("max_cis"),
    )


def _vehicle_weight(settings: ImpactSettings) -> Column:
    weights = F.map_from_arrays(
        F.lit(list(settings.vehicle_weights)).cast("array<string>"),
        F.lit([float(weight) for weight in settings.vehicle_weights.values()]),
    )
    return F.coalesce(
        F.try_element_at(weights, "vehicle_type"), F.lit(float(settings.default_weight))
    )


def _location_factor() -> Column:
    near_junction = F.col("near_junction") == 1
    near_crossing = F.col("near_crossing") == 1
    return (
        F.when(near_junction & near_crossing, AT_JUNCTION_AND_CROSSING)
        .when(near_junction, AT_JUNCTION)
        .when(near_crossing, AT_CROSSING)
        .when(F.col("main_road") == 1, ON_MAIN_ROAD)
        .otherwise(ELSEWHERE)
    )


def _time_factor(settings: ImpactSettings) -> Column:
    hour = F.col("hour_ist")
    hour_factor = (
        F.when(hour.isin(*settings.peak_hours), PEAK)
        .when(hour.isin(*SHOULDER_HOURS), SHOULDER)
        .when(~hour.between(*WAKING_HOURS), NIGHT)
        .otherwise(DAYTIME)
    )
    return hour_factor * F.when(F.col("weekend") != 0, WEEKEND).otherwise(1.0)
