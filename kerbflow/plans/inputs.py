"""Input loaders and helpers shared by the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.jobs.outputs import OutputFolder
from kerbflow.models.isolation import detect_anomalies
from kerbflow.operators.cleaning import clean
from kerbflow.operators.scoring import (
    largest_impact,
    score,
    with_cis,
    with_impact_factors,
)
from kerbflow.runtime import new_scratch_path, spread
from kerbflow.sources.tables import read_input


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw violations table."""
    return read_input(spark, data_dir, "violations")


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the violations."""
    return clean(load_raw(spark, data_dir))


def load_with_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned violations with their impact factors, for queries that do not need `cis`."""
    return with_impact_factors(load_cleaned(spark, data_dir))


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned violations with their impact factors and `cis`."""
    return score(load_cleaned(spark, data_dir))


def load_scored_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as `load_scored`, partitioned across all cores.

    Intended for queries that parse and write every column.
    """
    violations = load_raw(spark, data_dir)
    max_impact = largest_impact(with_impact_factors(clean(violations)))
    return with_cis(
        with_impact_factors(clean(spread(violations, "row_id"))), max_impact
    )


def load_with_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scored violations with their anomaly score and flag."""
    return detect_anomalies(load_scored(spark, data_dir))[1]


def new_output_folder(spark: SparkSession) -> OutputFolder:
    """Return an empty output folder under the shared checkpoint directory, for queries that write output."""
    return OutputFolder(spark, new_scratch_path(spark, "outputs"))
