"""Enforcement planning queries: priorities, routes, rosters, restrictions and ROI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.jobs import refresh, route_maps, stages
from kerbflow.operators import (
    dashboard,
    economics,
    priority,
    rosters,
    routes,
    scenarios,
)
from kerbflow.plans import inputs
from kerbflow.runtime import run_concurrently, materialize
from kerbflow.sources.tables import get_input_path, read_input


def rank_junction_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank junctions by impact, stress, spillover centrality, recency and ticket quality."""
    return _ranked_junctions(spark, data_dir).select(
        "junction_name",
        "cis_mean",
        "stress",
        "spillover_centrality",
        "recency_score",
        "quality_bonus",
        "priority_score",
        "priority_rank",
    )


def priority_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each junction's priority score into its five components."""
    return priority.priority_components(_ranked_junctions(spark, data_dir))


def plan_patrol_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one short route through the top-priority junctions and split it among the officers."""
    return routes.plan_routes(routes.patrol_zones(_ranked_junctions(spark, data_dir)))


def enforcement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the priority report for all junctions, with patrol route positions for the top-ranked."""
    return stages.write_ranked_priorities(
        _ranked_junctions(spark, data_dir), inputs.new_output_folder(spark)
    ).drop("quality_bonus")


def territory_weekly_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-priority active junctions per station and week."""
    return _weekly_zones(spark, data_dir).select(
        *routes.TERRITORY_WEEK,
        "junction_name",
        "zone_rank",
        "priority_rank",
        "week_violations",
    )


def territory_zone_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances between each station's top-priority junctions."""
    group_keys = ["police_station"]
    return routes.zone_distances(
        routes.patrol_zones(_ranked_junctions(spark, data_dir), group_keys), group_keys
    )


def territory_patrol_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan officers' patrol routes per station and week."""
    return routes.plan_routes(_weekly_zones(spark, data_dir), routes.TERRITORY_WEEK)


def officer_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each officer's ordered stops, with distance and time, per station and week."""
    return routes.officer_itineraries(
        territory_patrol_routes(spark, data_dir), routes.TERRITORY_WEEK
    )


def export_patrol_route_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each station's weekly route maps and read back every stop with its position and priority."""
    scored = inputs.load_scored(spark, data_dir)
    return route_maps.export_route_maps(
        scored, priority.prioritize(scored), inputs.new_output_folder(spark)
    )


def weekly_shift_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the standard weekly roster of officers and junctions per day and shift."""
    return stages.write_roster(
        _ranked_junctions(spark, data_dir), inputs.new_output_folder(spark)
    )


def territory_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station's top-priority junctions to the shifts of every staffing plan."""
    return rosters.territory_rosters(
        _ranked_junctions(spark, data_dir),
        read_input(spark, data_dir, "shift_templates"),
    )


def roster_staffing_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the officer headcount each staffing plan needs across all stations, by shift and day."""
    return rosters.staffing_grid(_station_shifts(spark, data_dir))


def roster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each staffing plan's shifts, mean staffing and peak shifts across all stations."""
    return (
        _station_shifts(spark, data_dir)
        .groupBy("plan_name")
        .agg(*rosters.summary_figures())
    )


def restriction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the estimated drop in total impact from restricting parking at each top-priority junction."""
    scored = inputs.load_scored(spark, data_dir)
    return stages.write_scenarios(
        scored, priority.prioritize(scored), inputs.new_output_folder(spark)
    )


def scenario_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the effect of each proposed restriction scenario on total impact."""
    proposed_scenarios = read_input(spark, data_dir, "restriction_scenarios")
    return scenarios.simulate_scenarios(
        inputs.load_scored(spark, data_dir), proposed_scenarios
    )


def junction_roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of enforcement ROI per junction."""
    ranked, roi = _ranked_and_returns(spark, data_dir)
    report = stages.write_precomputed_roi(roi, ranked, inputs.new_output_folder(spark))
    return report.drop("avg_cis", "lat", "lon", "validated_pct")


def roi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total enforcement revenue, savings and cost, with the collection rate and overall ROI."""
    totals = economics.junction_totals(inputs.load_scored(spark, data_dir))
    return economics.total_returns(
        economics.returns_of(totals), economics.collection_rate(totals)
    )


def priority_roi_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify junctions into quadrants by priority and ROI, to show where to deploy officers first."""
    ranked, roi = _ranked_and_returns(spark, data_dir)
    joined = ranked.join(roi, "junction_name").select(
        "junction_name", "priority_score", "roi_ratio"
    )
    return economics.quadrants(materialize(joined))


def junction_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top junctions by stress, centrality, priority and ROI, for dashboard tables and maps."""
    ranked, roi = _ranked_and_returns(spark, data_dir)
    return dashboard.junction_leaderboards(
        ranked.filter(F.col("total_violations") > 0), ranked, roi
    )


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw violations, and list the outputs with their row counts."""
    folder = inputs.new_output_folder(spark)
    refresh.refresh(get_input_path(data_dir, "violations"), folder)
    return refresh.summarize_outputs(folder)


def _ranked_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    return priority.prioritize(inputs.load_scored(spark, data_dir))


def _ranked_and_returns(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    scored = inputs.load_scored(spark, data_dir)
    return run_concurrently(
        spark,
        [
            lambda: priority.prioritize(scored),
            lambda: economics.junction_returns(scored),
        ],
    )


def _weekly_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = inputs.load_scored(spark, data_dir)
    steps = [
        lambda: materialize(routes.weekly_activity(scored)),
        lambda: priority.prioritize(scored),
    ]
    return routes.weekly_zones(*run_concurrently(spark, steps))


def _station_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = rosters.stations(inputs.load_cleaned(spark, data_dir))
    return rosters.with_shifts(stations, read_input(spark, data_dir, "shift_templates"))
