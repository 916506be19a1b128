"""Clean raw uploads into the records used by all downstream jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.text import parse_boolean_flag, parse_list, strip
from kerbflow.functions.times import parse_timestamp
from kerbflow.settings import NO_JUNCTION, UNKNOWN_VEHICLE, VEHICLE_WEIGHTS


def clean(raw_records: DataFrame) -> DataFrame:
    """Normalise names and coordinates and add parsed lists, `created_at` and `validated`.

    No rows are dropped and other columns pass through. Supports batch and streaming DataFrames.
    """
    return raw_records.withColumns(
        {
            "junction_name": F.coalesce("junction_name", F.lit(NO_JUNCTION)),
            "vehicle_type": _normalize_vehicle_type(F.col("vehicle_type")),
            "latitude": _clean_coordinate("latitude", 90),
            "longitude": _clean_coordinate("longitude", 180),
            "violation_types": parse_list(F.col("violation_type")),
            "offence_codes": parse_list(F.col("offence_code")),
            "created_at": parse_timestamp(F.col("created_datetime")),
            "validated": is_validated(),
        }
    )


def is_validated() -> Column:
    """Check whether a raw ticket was accepted on review. A missing flag defaults to false."""
    return F.coalesce(parse_boolean_flag(F.col("data_sent_to_scita")), F.lit(False))


def has_junction() -> Column:
    """Check whether a record has a junction. Only an exact match on `NO_JUNCTION` evaluates to false."""
    return F.col("junction_name") != NO_JUNCTION


def has_timestamp() -> Column:
    """Check whether a record's timestamp was parsed successfully."""
    return F.col("created_at").isNotNull()


def has_coordinates() -> Column:
    """Check whether a record has both coordinates."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def _normalize_vehicle_type(vehicle_type: Column) -> Column:
    """Normalise the type unless it exactly matches a known one. Most rows do, and the lookup is much cheaper."""
    normalised = F.coalesce(strip(F.upper(vehicle_type)), F.lit(UNKNOWN_VEHICLE))
    return F.when(vehicle_type.isin(*VEHICLE_WEIGHTS), vehicle_type).otherwise(
        normalised
    )


def _clean_coordinate(column: str, max_degrees: int) -> Column:
    """Replace out-of-range coordinates with null. This includes NaN, which Spark orders above every number."""
    return F.when(F.abs(column) <= max_degrees, F.col(column))
