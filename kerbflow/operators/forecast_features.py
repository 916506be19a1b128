"""Features for the count forecaster. To avoid leakage, none uses target-hour data or is fitted on test days."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.numeric import round_even
from kerbflow.functions.times import epoch_hour_to_date
from kerbflow.operators.junctions import centroid
from kerbflow.operators.panel import (
    ACTIVE_HOURS,
    HISTORY_FEATURES,
    HourlyPanel,
    with_history,
)
from kerbflow.operators.ranking import with_position
from kerbflow.runtime import prepare_lookup_table
from kerbflow.settings import DEFAULTS, ImpactSettings

TRAIN = "train"
TEST = "test"

SEASONAL_FEATURES = ("junc_hour_mean", "junc_dow_mean")
FEATURES = (
    "local_hour",
    "weekday",
    "month",
    "day_of_month",
    "weekend",
    "days_since_start",
    "peak_hour",
    "hour_sin",
    "hour_cos",
    "junction_id",
    "prev_heavy_pct",
    "prev_avg_weight",
    "lat",
    "lon",
    *SEASONAL_FEATURES,
    *HISTORY_FEATURES,
)


def active_hours(panel: HourlyPanel) -> DataFrame:
    """Return the hours to forecast (those with a violation in the previous 24 hours) with history features."""
    return with_history(panel.recent(), panel.first_slot).filter(F.col("roll24") > 0)


def active_hours_per_day(panel: HourlyPanel) -> dict[date, int]:
    """Count `active_hours` per date, in date order. Only one row per day is collected to the driver."""
    slot = F.col("slot")
    next_slot = F.lead(slot).over(Window.partitionBy("junction_name").orderBy(slot))
    active_until = F.least(next_slot, slot + ACTIVE_HOURS, F.lit(panel.last_slot))
    daily_counts = (
        panel.observed.select(slot, active_until.alias("active_until"))
        .filter(F.col("active_until") > slot)
        .select(F.explode(F.sequence(slot + 1, "active_until")).alias("slot"))
        .groupBy(epoch_hour_to_date(slot))
        .count()
    )
    return dict(sorted(daily_counts.collect()))


def last_training_day(
    daily_counts: Mapping[date, int],
    train_share: float = DEFAULTS.forecast.train_share,
    end_date: date = date.max,
) -> date:
    """Return the last date on or before the interpolated `train_share` quantile of row dates through `end_date`."""
    daily_counts = {
        day: count for day, count in daily_counts.items() if day <= end_date
    }
    index = math.floor(train_share * (sum(daily_counts.values()) - 1))
    return next(
        (
            day
            for day, total in zip(daily_counts, accumulate(daily_counts.values()))
            if total > index
        ),
        end_date,
    )


def with_seasonal_means(hours: DataFrame, cutoff: date) -> DataFrame:
    """Add `split` and each junction's mean training count by hour of day and by day of week.

    Falls back to the 24-hour rolling mean when there are no matching training rows.
    """
    is_training = F.col("local_date") <= cutoff
    seasons = dict(
        zip(
            SEASONAL_FEATURES, ((F.col("local_hour"), 24), (F.weekday("local_date"), 7))
        )
    )
    train_df = hours.filter(is_training).withColumns(
        {name: season for name, (season, _) in seasons.items()}
    )
    # Pack all means into one row per junction to avoid sorting the wide hourly rows by either seasonal key.
    lookup = train_df.groupBy("junction_name").agg(
        *(
            F.expr(
                f"array({', '.join(f'avg(if({name} = {n}, violations, NULL))' for n in range(period))}) AS {name}"
            )
            for name, (_, period) in seasons.items()
        )
    )
    means = {
        name: F.coalesce(F.get(name, season), "roll24")
        for name, (season, _) in seasons.items()
    }
    split_df = hours.withColumn("split", F.when(is_training, TRAIN).otherwise(TEST))
    return (
        split_df.join(prepare_lookup_table(lookup), "junction_name", "left")
        .withColumns(means)
        .select(*split_df.columns, *means)
    )


def with_calendar(
    hours: DataFrame, first_slot: int, settings: ImpactSettings = DEFAULTS.impact
) -> DataFrame:
    """Add calendar features derived from `local_date` and `local_hour`."""
    angle = F.col("local_hour") * (2 * math.pi) / 24
    return hours.withColumns(
        {
            "weekday": F.weekday("local_date"),
            "month": F.month("local_date"),
            "day_of_month": F.dayofmonth("local_date"),
            "weekend": (F.weekday("local_date") >= 5).cast("int"),
            "days_since_start": F.unix_date("local_date") - first_slot // 24,
            "peak_hour": F.col("local_hour").isin(*settings.peak_hours).cast("int"),
            # Adding zero turns a rounded -0.0 into 0.0.
            "hour_sin": round_even(F.sin(angle), 9) + 0.0,
            "hour_cos": round_even(F.cos(angle), 9) + 0.0,
        }
    )


def junction_features(panel: HourlyPanel, cutoff: date) -> DataFrame:
    """Return each junction's ID and its centroid as of `cutoff`. Missing coordinates default to 0."""
    is_training = epoch_hour_to_date(F.col("slot")) <= cutoff
    centroid_cols = ("lat_sum", "lat_count", "lon_sum", "lon_count")
    centroids = (
        panel.observed.select(
            "junction_name",
            *(F.when(is_training, F.col(c)).alias(c) for c in centroid_cols),
        )
        .groupBy("junction_name")
        .agg(*centroid())
        .fillna(0.0)
    )
    return with_position(centroids, ["junction_name"], "junction_id", start=0)


def feature_table(
    panel: HourlyPanel,
    hours: DataFrame,
    cutoff: date,
    settings: ImpactSettings = DEFAULTS.impact,
) -> DataFrame:
    """Add `split` and all `FEATURES` to the panel's `active_hours`, fitting on dates through `cutoff`."""
    features = with_calendar(
        with_seasonal_means(hours, cutoff), panel.first_slot, settings
    )
    return (
        features.drop("lat", "lon")
        .join(prepare_lookup_table(junction_features(panel, cutoff)), "junction_name")
        .select(
            "junction_name",
            "local_date",
            FEATURES[0],
            "split",
            "violations",
            *FEATURES[1:],
        )
    )


def split_summary(features: DataFrame) -> DataFrame:
    """Summarise each split's size, date range and target values to help detect distribution shift."""
    return features.groupBy("split").agg(
        F.count("*").alias("panel_rows"),
        F.count_distinct("junction_name").alias("junctions"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        F.avg("violations").alias("mean_violations"),
        F.max("violations").alias("max_violations"),
    )
