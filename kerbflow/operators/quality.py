"""Data quality rules for raw uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.times import (
    epoch_hour_to_hour_of_day,
    hours_between,
    local_epoch_hour,
)
from kerbflow.operators.cleaning import clean, has_timestamp, has_coordinates
from kerbflow.runtime import prepare_lookup_table

LATE_UPLOAD_HOURS = 24
CALENDAR_COLUMNS = (
    "hour_ist",
    "weekday_num",
    "month",
    "day_of_week",
    "weekend",
    "peak_hour",
)


def _rules() -> dict[str, Column]:
    """Map rule names to failure conditions, evaluated on cleaned records with the original row in `raw`."""
    return {
        "missing_time": F.col("created_datetime").isNull(),
        "bad_time": F.col("created_datetime").isNotNull() & ~has_timestamp(),
        "unlocated": ~has_coordinates(),
        "missing_junction": F.col("raw.junction_name").isNull(),
        "missing_vehicle": F.col("raw.vehicle_type").isNull(),
        "missing_station": F.col("police_station").isNull(),
        "missing_calendar": F.greatest(*(F.isnull(name) for name in CALENDAR_COLUMNS)),
        "hour_mismatch": F.col("hour_ist")
        != epoch_hour_to_hour_of_day(local_epoch_hour(F.col("created_at"))),
        "unclear_flag": ~F.coalesce(F.upper("data_sent_to_scita"), F.lit("")).isin(
            "TRUE", "FALSE", "1", "0"
        ),
        "repeated_ticket": F.col("row_id") > F.col("first_copy"),
        "late_upload": hours_between(F.col("created_at"), F.col("received_at"))
        > LATE_UPLOAD_HOURS,
    }


def rule_failures(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with one output row per failed `rule`."""
    duplicates_df = (
        raw_df.filter(F.isnotnull("ticket_id"))
        .groupBy("ticket_id")
        .agg(F.min("row_id").alias("first_copy"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    cleaned_df = clean(raw_df.withColumn("raw", F.struct("*"))).join(
        prepare_lookup_table(duplicates_df), "ticket_id", "left"
    )
    failed_rules = F.array(
        *(F.when(condition, name) for name, condition in _rules().items())
    )
    return cleaned_df.select(F.explode(failed_rules).alias("rule"), "raw.*").dropna(
        subset="rule"
    )


def failure_summary(failures_df: DataFrame, total_rows: int) -> DataFrame:
    """Return each rule's failure count, failure rate and first failing row ID, including rules with no failures."""
    rules_df = failures_df.sparkSession.range(1).select(
        F.explode(F.lit(list(_rules()))).alias("rule")
    )
    return (
        failures_df.select("rule", "row_id")
        .unionByName(rules_df, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            F.count("row_id").alias("failing_rows"),
            F.try_divide(F.count("row_id"), F.lit(total_rows)).alias("failing_share"),
            F.min("row_id").alias("first_row_id"),
        )
    )
