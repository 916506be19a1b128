"""Detect and rank hotspots: grid cells of about 100 m with recurring violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geo import CELL_DEGREES, cell_index
from kerbflow.functions.numeric import (
    SCORE_PLACES,
    exact_mean,
    to_fixed_point,
    round_even,
)
from kerbflow.functions.times import local_date, utc_week_start
from kerbflow.operators.cleaning import has_timestamp, has_coordinates
from kerbflow.operators.junctions import most_frequent
from kerbflow.operators.ranking import with_position
from kerbflow.operators.statistics import with_min_max_scaled
from kerbflow.runtime import run_concurrently, materialize

CELL = ("lat_index", "lon_index")

# Minimum score percentile for each tier above "Low".
TIER_PERCENTILES = {"Medium": 0.5, "High": 0.8, "Critical": 0.95}

VOLUME_SHARE = 0.4
IMPACT_SHARE = 0.3
PERSISTENCE_SHARE = 0.3


def with_grid_cells(records: DataFrame) -> DataFrame:
    """Drop records without coordinates and add grid cell indices."""
    return records.filter(has_coordinates()).withColumns(
        {
            "lat_index": cell_index(F.col("latitude")),
            "lon_index": cell_index(F.col("longitude")),
        }
    )


def cell_activity(scored: DataFrame) -> DataFrame:
    """Compute only the `cell_profiles` columns needed for the hotspot score."""
    weekly_totals = (
        with_grid_cells(scored)
        .groupBy(*CELL, utc_week_start(F.col("created_at")).alias("week"))
        .agg(
            F.count("*").alias("records"),
            F.sum(to_fixed_point(F.col("cis"))).alias("cis_units"),
        )
    )
    return weekly_totals.groupBy(*CELL).agg(
        *_volume_columns(F.sum("records"), F.sum("cis_units")),
        F.count("week").alias("weeks_active"),
    )


def cell_profiles(scored: DataFrame) -> DataFrame:
    """Compute each cell's volume, impact, active weeks and months, and most frequent hour, vehicle and station.

    Grouping sets count each cell's records by five dimensions in one pass. Distinct counts and modes
    derive from those counts, so even skewed cells are partially aggregated before the shuffle.
    """
    dimensions = ("week", "month_start", "hour_ist", "vehicle_type", "police_station")
    dimension_counts = (
        with_grid_cells(scored)
        .withColumns(
            {
                "week": utc_week_start(F.col("created_at")),
                "month_start": F.trunc(local_date(F.col("created_at")), "month"),
            }
        )
        .groupingSets(
            [[*CELL, dimension] for dimension in dimensions], *CELL, *dimensions
        )
        .agg(
            F.count("*").alias("records"),
            F.sum(to_fixed_point(F.col("cis"))).alias("cis_units"),
            F.max("cis").alias("max_cis"),
            F.max("near_junction").alias("near_junction"),
        )
    )

    def sum_over_vehicle_types(column: str) -> Column:
        """Sum over the `vehicle_type` grouping set. Every record has a type, so each is counted exactly once."""
        return F.sum(F.when(F.col("vehicle_type").isNotNull(), F.col(column)))

    return dimension_counts.groupBy(*CELL).agg(
        *_volume_columns(
            sum_over_vehicle_types("records"), sum_over_vehicle_types("cis_units")
        ),
        F.max("max_cis").alias("max_cis"),
        F.max("near_junction").alias("near_junction"),
        F.count("week").alias("weeks_active"),
        F.count("month_start").alias("months_active"),
        most_frequent("hour_ist", "records").alias("top_hour"),
        most_frequent("vehicle_type", "records").alias("top_vehicle"),
        most_frequent("police_station", "records").alias("police_station"),
    )


def observed_weeks(records: DataFrame) -> int:
    """Count the distinct UTC weeks across all records."""
    return records.agg(F.count_distinct(utc_week_start(F.col("created_at")))).first()[0]


def score_hotspots(scored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `persistence` (the fraction of weeks active) and `hotspot_score` to cell activity or profiles."""
    cells, num_weeks = run_concurrently(
        scored.sparkSession,
        [lambda: materialize(profiles), lambda: observed_weeks(scored)],
    )
    weighted_score = (
        VOLUME_SHARE * F.col("scaled_total_viol")
        + IMPACT_SHARE * F.col("scaled_avg_cis")
        + PERSISTENCE_SHARE * F.col("persistence")
    )
    return (
        with_min_max_scaled(cells, ["total_viol", "avg_cis"])
        .withColumn(
            "persistence",
            round_even(F.col("weeks_active") / max(num_weeks, 1), SCORE_PLACES),
        )
        .select(
            *cells.columns,
            "persistence",
            round_even(weighted_score, SCORE_PLACES).alias("hotspot_score"),
        )
    )


def with_tiers(hotspots: DataFrame, approximate: bool = False) -> DataFrame:
    """Add the `hotspot_score` percentile thresholds as `cut_<tier>` and assign each cell a `tier`.

    Scores range from 0 to 1 with four decimal places, so even exact percentiles track at most
    10,001 distinct values.
    """
    percentile = F.percentile_approx if approximate else F.percentile
    thresholds = hotspots.agg(
        percentile("hotspot_score", list(TIER_PERCENTILES.values()))
    ).scalar()
    col_names = {tier: f"cut_{tier.lower()}" for tier in TIER_PERCENTILES}
    tier_cases = [
        F.when(F.col("hotspot_score") >= F.col(col_names[tier]), tier)
        for tier in reversed(col_names)
    ]
    return (
        hotspots.withColumn("_cuts", thresholds)
        .select(
            *hotspots.columns,
            *(
                F.col("_cuts")[i].alias(name)
                for i, name in enumerate(col_names.values())
            ),
        )
        .withColumn("tier", F.coalesce(*tier_cases, F.lit("Low")))
    )


def rank_hotspots(hotspots: DataFrame) -> DataFrame:
    """Add `hotspot_rank`, ordered by descending score, and assign tiers."""
    return with_tiers(
        with_position(hotspots, [F.desc("hotspot_score"), *CELL], "hotspot_rank")
    )


def tier_summary(hotspots: DataFrame) -> DataFrame:
    """Summarise cell count, violations, mean persistence and score range for each non-empty tier."""
    return hotspots.groupBy("tier").agg(
        F.count("*").alias("cells"),
        F.sum("total_viol").alias("violations"),
        exact_mean("persistence").alias("avg_persistence"),
        F.min("hotspot_score").alias("min_score"),
        F.max("hotspot_score").alias("max_score"),
    )


def hotspot_summary(hotspots: DataFrame) -> DataFrame:
    """Return one row with the total, Critical and High cell counts and the overall mean persistence."""
    return hotspots.agg(
        F.count("*").alias("cells"),
        F.count_if(F.col("tier") == "Critical").alias("critical_cells"),
        F.count_if(F.col("tier") == "High").alias("high_cells"),
        exact_mean("persistence").alias("avg_persistence"),
    )


def station_coverage(records: DataFrame) -> DataFrame:
    """Estimate distinct tickets and cells per station and UTC week. Rows with a null week are station totals.

    The totals are computed by merging the weekly HyperLogLog sketches, so the input is scanned once.
    """
    cell_hash = F.xxhash64(
        cell_index(F.col("latitude")), cell_index(F.col("longitude"))
    )
    weekly_sketches = (
        records.filter(has_timestamp() & F.col("police_station").isNotNull())
        .groupBy(
            "police_station", utc_week_start(F.col("created_at")).alias("week_start")
        )
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("ticket_id").alias("tickets"),
            F.hll_sketch_agg(F.when(has_coordinates(), cell_hash)).alias("cells"),
        )
    )
    grouping_sets = [["police_station", "week_start"], ["police_station"]]
    return weekly_sketches.groupingSets(
        grouping_sets, "police_station", "week_start"
    ).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("distinct_tickets"),
        F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("distinct_cells"),
    )


def _volume_columns(record_count: Column, cis_units: Column) -> list[Column]:
    return [
        (F.col("lat_index") * CELL_DEGREES).alias("lat"),
        (F.col("lon_index") * CELL_DEGREES).alias("lon"),
        record_count.alias("total_viol"),
        (cis_units / (record_count * float(10**SCORE_PLACES))).alias("avg_cis"),
    ]
