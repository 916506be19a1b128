"""Jobs that write the main outputs.

Each job takes its upstream tables as DataFrames, overwrites its output in the output folder, logs a short
summary where applicable and returns the result as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import round_even
from kerbflow.jobs import outputs
from kerbflow.jobs.outputs import OutputFolder
from kerbflow.models.congestion import attribute
from kerbflow.models.isolation import detect_anomalies
from kerbflow.models.recurrent import forecast_stress
from kerbflow.operators import (
    economics,
    graph,
    hotspots,
    rosters,
    routes,
    scenarios,
    scoring,
)
from kerbflow.operators.cleaning import clean
from kerbflow.operators.dashboard import anomaly_summary
from kerbflow.operators.junctions import (
    junction_profiles,
    junction_centroids,
    with_stress,
)
from kerbflow.operators.priority import rank_priorities
from kerbflow.operators.ranking import with_dense_ids
from kerbflow.operators.stress import hourly_counts
from kerbflow.runtime import run_concurrently, materialize
from kerbflow.settings import DEFAULTS, Settings
from kerbflow.sources.graphs import NODE_ATTRIBUTES_SCHEMA, write_node_link
from kerbflow.sources.reports import collect_sorted_structs, write_csv, write_json
from kerbflow.sources.schemas import RAW_VIOLATIONS_SCHEMA, require_columns
from kerbflow.sources.tables import write_table

log = logging.getLogger(__name__)

# Decimal places for each metric in the scenario JSON report.
_SCENARIO_PLACES = {
    "baseline_total_cis": 2,
    "simulated_total_cis": 2,
    "cis_reduction": 2,
    "congestion_delta_pct": 3,
}
_SHIFT_KEYS = {"day_name": "day", "shift_name": "shift", "shift_hours": "hours"}


def log_summary(title: str, summary: DataFrame) -> None:
    """Collect a small DataFrame to the driver and log each row."""
    for row in summary.collect():
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )


def write_scored(
    raw: DataFrame, folder: OutputFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign ids to raw violations, clean and score them, and write the table that downstream jobs read."""
    require_columns(raw, RAW_VIOLATIONS_SCHEMA, "violations")
    max_impact = scoring.largest_impact(
        scoring.with_impact_factors(clean(raw), settings.impact), settings.impact
    )
    # Assign ids first so that only the raw columns are shuffled.
    with_factors = scoring.with_impact_factors(
        clean(with_dense_ids(raw, "row_id", "record_id")), settings.impact
    )
    stored = write_table(
        scoring.with_cis(with_factors, max_impact), folder.path("scored")
    )
    log_summary("Scored", scoring.score_summary(stored))
    return stored


def write_stress(scored: DataFrame, folder: OutputFolder) -> DataFrame:
    """Forecast every junction's stress."""
    return write_table(forecast_stress(hourly_counts(scored)), folder.path("stress"))


def write_graph(
    scored: DataFrame,
    stress: DataFrame,
    folder: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the spillover graph from smoothed or predicted stress; write it as node and edge tables and as JSON."""
    nodes, edges = graph.spillover_graph(
        with_stress(junction_centroids(scored), stress), settings.spatial
    )
    nodes = graph.with_degrees(nodes, edges).select(
        "junction_name", *NODE_ATTRIBUTES_SCHEMA
    )
    stored_nodes, stored_edges = run_concurrently(
        folder.spark,
        [
            lambda: write_table(nodes, folder.path("graph_nodes")),
            lambda: write_table(edges, folder.path("graph_edges")),
        ],
    )
    write_node_link(stored_nodes, stored_edges, folder.path("graph"))
    return stored_nodes


def write_priorities(
    scored: DataFrame,
    stress: DataFrame,
    nodes: DataFrame,
    folder: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank all junctions and assign the top ones to patrol routes."""
    junctions = graph.with_centrality(
        with_stress(junction_profiles(scored), stress), nodes
    )
    return write_ranked_priorities(
        rank_priorities(materialize(junctions), settings.priority), folder, settings
    )


def write_ranked_priorities(
    ranked: DataFrame, folder: OutputFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan patrol routes for already ranked junctions and write the priorities report."""
    zones = routes.patrol_zones(ranked, count=settings.patrol.zones)
    stops = materialize(routes.plan_routes(zones, settings=settings.patrol))
    write_csv(
        routes.with_routes(ranked, stops),
        folder.path("priorities"),
        outputs.PRIORITIES_SCHEMA,
        "priority_rank",
    )
    log_summary(
        "Route",
        routes.officer_itineraries(stops).drop("itinerary").orderBy("officer_id"),
    )
    return folder.read("priorities")


def write_attribution(
    scored: DataFrame, folder: OutputFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train both tree models and write every timestamped record with its predictions."""
    return write_table(attribute(scored, settings), folder.path("attribution"))


def write_scenarios(
    scored: DataFrame, priorities: DataFrame, folder: OutputFolder
) -> DataFrame:
    """Simulate restrictions at the top junctions. Metrics are rounded in the JSON but not in the returned rows."""
    results = scenarios.simulate_scenarios(
        scored, scenarios.standard_scenarios(priorities)
    )
    rounded_metrics = {
        name: round_even(F.col(name), places)
        for name, places in _SCENARIO_PLACES.items()
    }
    simulations = collect_sorted_structs(
        ["priority_rank", "restriction_pct"], list(outputs.SIMULATION_SCHEMA)
    )
    entries = results.withColumns(rounded_metrics).withColumnRenamed(
        "junction_name", "junction"
    )
    write_json(entries.agg(simulations.alias("simulations")), folder.path("scenarios"))
    return results.drop("priority_rank")


def write_anomalies(
    scored: DataFrame, folder: OutputFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every record with its anomaly score, and save the model for scoring later uploads."""
    model, flagged = detect_anomalies(scored, settings.anomaly)
    stored, _ = run_concurrently(
        folder.spark,
        [
            lambda: write_table(flagged, folder.path("anomalies")),
            lambda: model.save(folder.spark, folder.path("anomaly_model")),
        ],
    )
    log_summary("Anomalies", anomaly_summary(stored))
    return stored


def write_hotspots(scored: DataFrame, folder: OutputFolder) -> DataFrame:
    """Score, rank and tier the grid cells."""
    ranked = hotspots.rank_hotspots(
        hotspots.score_hotspots(scored, hotspots.cell_profiles(scored))
    )
    write_csv(ranked, folder.path("hotspots"), outputs.HOTSPOTS_SCHEMA, "hotspot_rank")
    return folder.read("hotspots")


def write_roi(
    scored: DataFrame,
    priorities: DataFrame,
    folder: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank junctions by enforcement ROI."""
    return write_precomputed_roi(
        economics.junction_returns(scored, settings.economics), priorities, folder
    )


def write_precomputed_roi(
    junction_roi: DataFrame, priorities: DataFrame, folder: OutputFolder
) -> DataFrame:
    """Rank junctions by precomputed ROI and write the ROI report."""
    ranked = economics.rank_returns(junction_roi, priorities)
    write_csv(ranked, folder.path("roi"), outputs.ROI_SCHEMA, "roi_rank")
    log_summary("Returns", economics.total_returns(ranked))
    return folder.read("roi")


def write_roster(priorities: DataFrame, folder: OutputFolder) -> DataFrame:
    """Assign the top junctions to shifts in the standard weekly roster."""
    roster = rosters.area_roster(priorities, rosters.standard_template(folder.spark))
    document = roster.withColumnsRenamed(_SHIFT_KEYS).agg(
        collect_sorted_structs(["slot_id"], list(outputs.SHIFT_SCHEMA)).alias("shifts"),
        F.struct(*rosters.summary_figures()).alias("summary"),
    )
    write_json(document, folder.path("roster"))
    return folder.read("roster").withColumnsRenamed(
        {key: name for name, key in _SHIFT_KEYS.items()}
    )
