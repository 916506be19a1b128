"""Junction-level aggregates, used as the base table for the graph, priorities and plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import SCORE_PLACES, to_fixed_point
from kerbflow.operators.cleaning import has_junction
from kerbflow.operators.stress import stress_levels


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null mode of pre-counted values, breaking ties by lowest value."""
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


def junction_centroids(records_df: DataFrame) -> DataFrame:
    """Compute the violation count and centroid as in `junction_profiles`, without requiring scored records."""
    return (
        records_df.filter(has_junction())
        .groupBy("junction_name")
        .agg(
            F.count("*").alias("violation_count"),
            F.avg("latitude").alias("lat"),
            F.avg("longitude").alias("lon"),
        )
    )


def junction_profiles(scored_df: DataFrame) -> DataFrame:
    """Compute each junction's count, mean impact, centroid, latest violation, validated share and home station.

    Records are pre-aggregated by junction and station, so a single scan also finds the home
    station, which is the one that issues the most tickets at the junction.
    """
    station_totals_df = (
        scored_df.filter(has_junction())
        .groupBy("junction_name", "police_station")
        .agg(
            F.count("*").alias("records"),
            F.sum(to_fixed_point(F.col("cis"))).alias("cis_units"),
            *coordinate_sums(),
            F.max("created_at").alias("latest_at"),
            F.count_if("validated").alias("validated"),
        )
    )
    record_count = F.sum("records")
    return station_totals_df.groupBy("junction_name").agg(
        record_count.alias("violation_count"),
        (F.sum("cis_units") / (record_count * float(10**SCORE_PLACES))).alias(
            "cis_mean"
        ),
        *centroid(),
        F.max("latest_at").alias("latest_at"),
        (F.sum("validated") / record_count).alias("validated_pct"),
        most_frequent("police_station", "records").alias("police_station"),
    )


def home_stations(records_df: DataFrame) -> DataFrame:
    """Return the `police_station` that issues the most tickets at each junction, as in `junction_profiles`."""
    counts_df = (
        records_df.filter(has_junction())
        .groupBy("junction_name", "police_station")
        .count()
    )
    return counts_df.groupBy("junction_name").agg(
        most_frequent("police_station", "count").alias("police_station")
    )


def coordinate_sums() -> list[Column]:
    """Return partial coordinate aggregates (sums and counts) that `centroid` can merge across groups."""
    return [
        F.sum("latitude").alias("lat_sum"),
        F.count("latitude").alias("lat_count"),
        F.sum("longitude").alias("lon_sum"),
        F.count("longitude").alias("lon_count"),
    ]


def centroid() -> list[Column]:
    """Return aggregates that merge `coordinate_sums` into mean `lat` and `lon`, ignoring nulls per axis."""
    return [
        F.try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(axis)
        for axis in ("lat", "lon")
    ]


def with_stress(
    junctions_df: DataFrame, stress_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add `stress` and `total_violations` (0 for junctions with no timestamped records), plus `extra_cols`."""
    joined_df = junctions_df.join(
        stress_levels(stress_df, *extra_cols), "junction_name", "left"
    )
    return joined_df.fillna(0, subset=["stress", "total_violations"])


def filter_with_centroid(junctions_df: DataFrame) -> DataFrame:
    """Return the junctions that have a centroid."""
    return junctions_df.dropna(subset=["lat", "lon"])
