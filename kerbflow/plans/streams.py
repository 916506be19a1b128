"""Queries that run a streaming job over the input tables' files and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.models.isolation import detect_anomalies
from kerbflow.plans import inputs
from kerbflow.runtime import compute_num_partitions
from kerbflow.sources.tables import get_input_path, read_input
from kerbflow.streaming import events, live_tables
from kerbflow.streaming.feeds import FileStreamSource, await_all


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live violation, heavy vehicle and fine totals per junction and hour."""
    output_folder = inputs.new_output_folder(spark)
    await_all(
        live_tables.start_hourly_counts(
            _create_feed(spark, data_dir, "violations"), output_folder
        )
    )
    return live_tables.get_hourly_table(output_folder).read()


def stream_junction_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live smoothed stress and tier of each junction."""
    output_folder = inputs.new_output_folder(spark)
    await_all(
        live_tables.start_junction_stress(
            _create_feed(spark, data_dir, "violations"), output_folder
        )
    )
    return live_tables.get_stress_table(output_folder).read()


def stream_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live counts of violations and active weeks per grid cell."""
    output_folder = inputs.new_output_folder(spark)
    await_all(
        live_tables.start_hotspot_cells(
            _create_feed(spark, data_dir, "violations"), output_folder
        )
    )
    return live_tables.get_cell_table(output_folder).read()


def stream_distinct_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent tickets in the upload stream, keeping corrections."""
    output_folder = inputs.new_output_folder(spark)
    await_all(
        events.start_distinct_tickets(
            _create_feed(spark, data_dir, "violations"), output_folder
        )
    )
    return spark.read.parquet(output_folder.path(events.DISTINCT_TICKETS))


def stream_review_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review delays with a stream-stream join of tickets and reviews."""
    output_folder = inputs.new_output_folder(spark)
    uploads, reviews = (
        _create_feed(spark, data_dir, table_name)
        for table_name in ("violations", "ticket_reviews")
    )
    await_all(events.start_review_delays(uploads, reviews, output_folder))
    return spark.read.parquet(output_folder.path(events.REVIEW_DELAYS))


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an anomaly model, then return an alert for each streamed violation it flags."""
    output_folder = inputs.new_output_folder(spark)
    model, _ = detect_anomalies(inputs.load_scored(spark, data_dir))
    model.save(spark, output_folder.path("anomaly_model"))
    await_all(
        events.start_anomaly_alerts(
            _create_feed(spark, data_dir, "violations"), output_folder
        )
    )
    return spark.read.parquet(output_folder.path(events.ALERTS)).select(
        *events.ALERT_COLUMNS
    )


def _create_feed(
    spark: SparkSession, data_dir: str, table_name: str
) -> FileStreamSource:
    """Create a file stream source for an input table, with state partitions sized by its row count."""
    num_partitions = compute_num_partitions(
        spark, read_input(spark, data_dir, table_name).count(), 10_000, 20_000_000
    )
    # File streams require a directory or a glob. Braces create a glob that also matches a single-file table.
    return FileStreamSource(
        get_input_path(data_dir, "{" + table_name + "}"),
        state_partitions=num_partitions,
    )
