"""Junction stress: a junction's hourly violation count relative to its own peak.

Records are aggregated by hour before any window function is applied. Window partition size is
therefore bounded by the number of hours in the period, even for heavily skewed junctions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.numeric import SCORE_PLACES, clip, round_even
from kerbflow.functions.times import utc_hour_start
from kerbflow.operators.cleaning import has_junction

SMOOTHING = 0.3
LOOK_BACK = 8

# Inclusive upper bound of each stress tier.
STRESS_TIERS = {"Low": 0.25, "Medium": 0.5, "High": 0.75, "Critical": 1.0}


def hourly_counts(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute violation counts and `extra_aggs` per named junction and UTC hour, omitting empty hours."""
    # Drop null timestamps after aggregating, as an earlier filter would parse each timestamp twice.
    return (
        records.filter(has_junction())
        .groupBy(
            "junction_name", utc_hour_start(F.col("created_at")).alias("hour_start")
        )
        .agg(F.count("created_at").alias("violations"), *extra_aggs)
        .filter(F.col("violations") > 0)
    )


def with_load(hourly: DataFrame) -> DataFrame:
    """Add `load`, the hourly count divided by the junction's peak hourly count."""
    peak = F.max("violations").over(Window.partitionBy("junction_name"))
    return hourly.withColumn("load", F.col("violations") / peak)


def training_windows(loads: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """Build sliding windows with each load as `target` and the previous `look_back` observed loads as `history`."""
    history_window = (
        Window.partitionBy("junction_name")
        .orderBy("hour_start")
        .rowsBetween(-look_back, -1)
    )
    return loads.select(
        "junction_name",
        "hour_start",
        F.collect_list("load").over(history_window).alias("history"),
        F.col("load").alias("target"),
    ).filter(F.size("history") == look_back)


def smoothed_stress(
    hourly: DataFrame, *extra_aggs: Column, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute each junction's exponentially smoothed load (`stress`), summary statistics and `extra_aggs`.

    The recurrence is unrolled into a weighted sum. Weights decay with each older observation, and the
    oldest one, which initialises the recurrence, gets the remaining weight.
    """
    newest_first = Window.partitionBy("junction_name").orderBy(F.desc("hour_start"))
    decay = F.pow(F.lit(1 - smoothing), F.row_number().over(newest_first) - 1)
    is_oldest = F.lead("hour_start").over(newest_first).isNull()
    peak = F.max("violations")
    # Sum the shortfall from the peak so that a constant series evaluates to exactly 1.
    shortfall = (
        peak * F.sum("weight") - F.sum(F.col("weight") * F.col("violations"))
    ) / peak
    return (
        hourly.withColumn("weight", decay * F.when(is_oldest, 1.0).otherwise(smoothing))
        .groupBy("junction_name")
        .agg(
            clip(1 - shortfall, 0.0, 1.0).alias("stress"),
            (F.avg("violations") / peak).alias("historical_mean_stress"),
            F.lit(1.0).alias("historical_peak_stress"),
            F.sum("violations").alias("total_violations"),
            F.count("*").alias("data_hours"),
            peak.alias("peak_count"),
            F.max("hour_start").alias("last_hour"),
            *extra_aggs,
        )
    )


def stress_tier(stress: Column) -> Column:
    """Map a stress value to its tier after rounding to four decimal places."""
    rounded = round_even(stress, SCORE_PLACES)
    return F.coalesce(
        *(
            F.when(rounded <= upper_bound, tier)
            for tier, upper_bound in STRESS_TIERS.items()
        )
    )


def tier_counts(stress: DataFrame) -> DataFrame:
    """Count junctions and violations in each of the four stress tiers, including empty tiers."""
    all_tiers = stress.sparkSession.range(1).select(
        F.explode(F.lit(list(STRESS_TIERS))).alias("tier"),
        F.lit(0).alias("total_violations"),
    )
    return (
        stress_levels(stress)
        .withColumn("tier", stress_tier(F.col("stress")))
        .unionByName(all_tiers, allowMissingColumns=True)
        .groupBy("tier")
        .agg(
            F.count("junction_name").alias("junctions"),
            F.sum("total_violations").alias("violations"),
        )
    )


def stress_levels(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns that downstream jobs need from a smoothed or predicted stress table."""
    stress_col = (
        "predicted_stress_next_h"
        if "predicted_stress_next_h" in df.columns
        else "stress"
    )
    return df.select(
        "junction_name",
        F.col(stress_col).alias("stress"),
        "total_violations",
        *extra_cols,
    )
