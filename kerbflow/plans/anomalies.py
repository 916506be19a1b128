"""Anomaly detection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs import stages
from kerbflow.models import isolation
from kerbflow.operators import dashboard
from kerbflow.operators.sampling import sample_rows
from kerbflow.operators.statistics import with_z_scores
from kerbflow.plans import inputs

MAP_SAMPLE_ROWS = 6000


def standardize_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each violation's anomaly features as z-scores."""
    standardized = with_z_scores(
        inputs.load_scored(spark, data_dir), isolation.FEATURES
    )
    return standardized.select("row_id", *(f"z_{name}" for name in isolation.FEATURES))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores from vehicle, location and time features, write the table and read it back."""
    return stages.write_anomalies(
        inputs.load_scored_parallel(spark, data_dir), inputs.new_output_folder(spark)
    ).select(
        "row_id",
        "junction_name",
        "vehicle_type",
        "hour_ist",
        "cis",
        "anomaly_score",
        "is_anomaly",
    )


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the anomaly dashboard page."""
    return dashboard.anomaly_summary(inputs.load_with_anomalies(spark, data_dir))


def anomalies_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and anomalies by reported hour of day."""
    return dashboard.anomaly_summary(
        inputs.load_with_anomalies(spark, data_dir), by=["hour_ist"]
    )


def top_anomalous_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 junctions by anomaly count."""
    return dashboard.top_anomalous_junctions(
        inputs.load_with_anomalies(spark, data_dir)
    )


def top_anomalous_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most anomalous violations."""
    return dashboard.top_anomalous_records(inputs.load_with_anomalies(spark, data_dir))


def anomaly_map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of violations with anomaly scores, for the map and scatter plot."""
    map_points = inputs.load_with_anomalies(spark, data_dir).select(
        "row_id",
        "latitude",
        "longitude",
        "vehicle_type",
        "hour_ist",
        "cis",
        "anomaly_score",
        "is_anomaly",
    )
    return sample_rows(map_points, "row_id", MAP_SAMPLE_ROWS)
