"""Queries that ingest, validate, clean, score and merge violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs import intake, stages
from kerbflow.operators.economics import with_fines
from kerbflow.plans import inputs
from kerbflow.sources.exports import parse_export_lines
from kerbflow.sources.tables import read_input


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export lines into typed rows using each file's header, with a status that flags invalid lines."""
    return parse_export_lines(read_input(spark, data_dir, "export_lines")).drop(
        "reason", "line"
    )


def ingest_and_score_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid export lines, quarantine the rest and return the scored table."""
    scored = intake.ingest_lines(
        read_input(spark, data_dir, "export_lines"), inputs.new_output_folder(spark)
    )
    return scored.withColumnRenamed("row_id", "line_id").select(
        "line_id",
        "record_id",
        "ticket_id",
        "created_at",
        "junction_name",
        "vehicle_type",
        "violation_types",
        "validated",
        "cis",
    )


def clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations with normalised names, parsed lists and timestamps, validated coordinates and a label."""
    return inputs.load_cleaned(spark, data_dir).select(
        "row_id",
        "junction_name",
        "vehicle_type",
        "violation_types",
        "offence_codes",
        "created_at",
        "latitude",
        "longitude",
        "validated",
    )


def audit_violation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each data quality rule and write out the failing rows."""
    return intake.audit(
        inputs.load_raw(spark, data_dir), inputs.new_output_folder(spark)
    )


def score_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored table and read back each violation's congestion impact score and factors."""
    return stages.write_scored(
        inputs.load_raw(spark, data_dir), inputs.new_output_folder(spark)
    ).select(
        "row_id",
        "record_id",
        "vehicle_weight",
        "near_junction",
        "near_crossing",
        "main_road",
        "prox_score",
        "time_mult",
        "cis",
    )


def violation_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fine amount for each violation."""
    return with_fines(inputs.load_cleaned(spark, data_dir)).select(
        "row_id", "junction_name", "fine_amount"
    )


def merge_export_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the follow-up exports and return the current version of each ticket."""
    folder = inputs.new_output_folder(spark)
    intake.start_tickets(inputs.load_raw(spark, data_dir), folder)
    return intake.merge_exports(
        read_input(spark, data_dir, "export_lines"), folder, "exports"
    ).select(
        "ticket_id",
        "action",
        "row_id",
        "line_id",
        "created_datetime",
        "junction_name",
        "vehicle_type",
        "data_sent_to_scita",
    )


def merge_ticket_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest review of each ticket and return each violation's previous and updated label."""
    folder = inputs.new_output_folder(spark)
    intake.start_reviewed(inputs.load_raw(spark, data_dir), folder)
    merged = intake.merge_reviews(
        read_input(spark, data_dir, "ticket_reviews"), folder, "reviews"
    )
    return merged.select(
        "row_id",
        "ticket_id",
        "validated_before",
        "validated",
        "review_id",
        "reviewed_at",
    )


def incremental_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily totals per junction incrementally, merging uploads in monthly batches."""
    return intake.add_uploads_by_month(
        inputs.load_raw(spark, data_dir), inputs.new_output_folder(spark)
    )
