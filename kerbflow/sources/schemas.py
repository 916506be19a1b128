"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# Ticket fields required in every upload and CSV export.
TICKET_SCHEMA: Schema = {
    "ticket_id": "bigint",
    "created_datetime": "string",
    "latitude": "double",
    "longitude": "double",
    "junction_name": "string",
    "vehicle_type": "string",
    "violation_type": "string",
    "offence_code": "string",
    "police_station": "string",
    "center_code": "string",
    "data_sent_to_scita": "string",
    "hour_ist": "int",
    "weekday_num": "int",
    "month": "int",
    "day_of_week": "string",
    "weekend": "int",
    "peak_hour": "int",
}
RAW_VIOLATIONS_SCHEMA: Schema = {"row_id": "bigint", **TICKET_SCHEMA}
UPLOADS_SCHEMA: Schema = {**RAW_VIOLATIONS_SCHEMA, "received_at": "timestamp"}
EXPORT_LINES_SCHEMA: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "line": "string",
}
TICKET_REVIEWS_SCHEMA: Schema = {
    "review_id": "bigint",
    "ticket_id": "bigint",
    "reviewed_at": "timestamp",
    "outcome": "string",
}
RESTRICTION_SCENARIOS_SCHEMA: Schema = {
    "scenario_id": "bigint",
    "junction_name": "string",
    "restriction_pct": "double",
}
SHIFT_TEMPLATES_SCHEMA: Schema = {
    "slot_id": "bigint",
    "plan_name": "string",
    "day_name": "string",
    "shift_name": "string",
    "shift_hours": "string",
    "officer_count": "int",
    "zone_count": "int",
    "is_peak": "boolean",
}
SAVED_FILTERS_SCHEMA: Schema = {
    "filter_id": "bigint",
    "vehicle_types": "array<string>",
    "hour_from": "int",
    "hour_to": "int",
    "day_type": "string",
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "violations": RAW_VIOLATIONS_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "ticket_reviews": TICKET_REVIEWS_SCHEMA,
    "restriction_scenarios": RESTRICTION_SCENARIOS_SCHEMA,
    "shift_templates": SHIFT_TEMPLATES_SCHEMA,
    "saved_filters": SAVED_FILTERS_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Validate that `df` has every column in `schema` with the expected type, and return it. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{source_name}: {'; '.join(errors)}")
    return df
