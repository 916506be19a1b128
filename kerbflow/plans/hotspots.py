"""Grid cell and repeat hotspot queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs import stages
from kerbflow.operators import dashboard, hotspots
from kerbflow.plans import inputs


def grid_cell_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid cell's volume, impact, active periods and typical hour, vehicle and station."""
    return hotspots.cell_profiles(inputs.load_scored(spark, data_dir))


def rank_repeat_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of cells with recurring violations, including score, rank and tier."""
    return stages.write_hotspots(
        inputs.load_scored(spark, data_dir), inputs.new_output_folder(spark)
    ).select(
        *hotspots.CELL,
        "total_viol",
        "avg_cis",
        "weeks_active",
        "persistence",
        "hotspot_score",
        "hotspot_rank",
        "tier",
    )


def hotspot_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cells, violations and persistence per hotspot tier."""
    return hotspots.tier_summary(hotspots.with_tiers(_hotspot_scores(spark, data_dir)))


def hotspot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the hotspot dashboard page."""
    return hotspots.hotspot_summary(
        hotspots.with_tiers(_hotspot_scores(spark, data_dir))
    )


def hotspot_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells and their coordinates for the default hotspot map, excluding the lowest tier."""
    visible_cells = dashboard.filter_by_tiers(
        hotspots.with_tiers(_hotspot_scores(spark, data_dir))
    )
    return visible_cells.select(
        *hotspots.CELL,
        "lat",
        "lon",
        "total_viol",
        "persistence",
        "hotspot_score",
        "tier",
    )


def approx_hotspot_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cells to tiers using approximate percentiles of the hotspot score."""
    tiered = hotspots.with_tiers(_hotspot_scores(spark, data_dir), approximate=True)
    return tiered.select(
        *hotspots.CELL,
        "hotspot_score",
        "cut_medium",
        "cut_high",
        "cut_critical",
        "tier",
    )


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct ticket and cell counts for each station, per week and overall."""
    return hotspots.station_coverage(inputs.load_cleaned(spark, data_dir))


def _hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = inputs.load_scored(spark, data_dir)
    return hotspots.score_hotspots(scored, hotspots.cell_activity(scored))
