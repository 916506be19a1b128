"""Junction queries: load, stress, location and spillover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs import stages
from kerbflow.models.recurrent import backtest_stress
from kerbflow.operators import graph, junctions, spatial, stress
from kerbflow.plans import inputs


def hourly_junction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts per junction and UTC hour, both raw and normalized by the junction's peak count."""
    return stress.with_load(stress.hourly_counts(inputs.load_cleaned(spark, data_dir)))


def smoothed_junction_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's current stress (exponentially smoothed load) and historical summary statistics."""
    return _smoothed_stress(inputs.load_cleaned(spark, data_dir)).drop(
        "peak_count", "last_hour"
    )


def stress_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each junction's load series into look-back windows, with the next load as the target."""
    return stress.training_windows(hourly_junction_load(spark, data_dir))


def stress_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count junctions and violations per stress tier."""
    return stress.tier_counts(smoothed_junction_stress(spark, data_dir))


def forecast_junction_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the load for each junction's next active hour using a per-junction recurrent network."""
    return stages.write_stress(
        inputs.load_cleaned(spark, data_dir), inputs.new_output_folder(spark)
    )


def backtest_junction_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each junction's network on its latest hours against smoothing and two naive baselines."""
    return backtest_stress(stress.hourly_counts(inputs.load_cleaned(spark, data_dir)))


def junction_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's volume, mean impact, centroid, latest violation, validation rate and station."""
    return junctions.junction_profiles(inputs.load_scored(spark, data_dir))


def project_violation_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each violation's coordinates to easting and northing in metres."""
    projected = spatial.with_projection(
        inputs.load_cleaned(spark, data_dir), "latitude", "longitude"
    )
    return projected.select("row_id", "easting", "northing")


def snap_unnamed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each violation that has no junction to the nearest junction within the snap radius."""
    return spatial.snap_unnamed(inputs.load_cleaned(spark, data_dir))


def spillover_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directed edges from each junction to nearby junctions with equal or lower stress."""
    return spatial.spillover_edges(
        spatial.project_junctions(
            _centroids_with_stress(inputs.load_cleaned(spark, data_dir))
        )
    )


def build_spillover_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spillover graph and return its nodes with their degrees and centrality."""
    records = inputs.load_cleaned(spark, data_dir)
    return stages.write_graph(
        records, _smoothed_stress(records), inputs.new_output_folder(spark)
    )


def spillover_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and maximum centrality of the spillover graph."""
    nodes, edges = graph.spillover_graph(
        _centroids_with_stress(inputs.load_cleaned(spark, data_dir))
    )
    return graph.graph_summary(graph.with_degrees(nodes, edges))


def spillover_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the spillover graph, each of which can be enforced as a unit."""
    return graph.spillover_clusters(
        junctions.junction_centroids(inputs.load_cleaned(spark, data_dir))
    )


def _smoothed_stress(records: DataFrame) -> DataFrame:
    return stress.smoothed_stress(stress.hourly_counts(records))


def _centroids_with_stress(records: DataFrame) -> DataFrame:
    return junctions.with_stress(
        junctions.junction_centroids(records), _smoothed_stress(records)
    )
