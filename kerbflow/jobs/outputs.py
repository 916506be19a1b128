"""Paths, schemas and readers for the tables and reports in an output folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources import files
from kerbflow.sources.graphs import read_node_link
from kerbflow.sources.reports import read_csv, read_json
from kerbflow.sources.schemas import Schema, to_ddl

PRIORITIES_SCHEMA: Schema = {
    "junction_name": "string",
    "cis_mean": "double",
    "violation_count": "bigint",
    "lat": "double",
    "lon": "double",
    "validated_pct": "double",
    "stress": "double",
    "spillover_centrality": "double",
    "recency_score": "double",
    "quality_bonus": "double",
    "priority_score": "double",
    "priority_rank": "bigint",
    "officer_assigned": "int",
    "patrol_stop": "int",
    "route_km": "double",
}
HOTSPOTS_SCHEMA: Schema = {
    "lat_index": "bigint",
    "lon_index": "bigint",
    "lat": "double",
    "lon": "double",
    "total_viol": "bigint",
    "avg_cis": "double",
    "max_cis": "double",
    "near_junction": "int",
    "weeks_active": "bigint",
    "months_active": "bigint",
    "top_hour": "int",
    "top_vehicle": "string",
    "police_station": "string",
    "persistence": "double",
    "hotspot_score": "double",
    "hotspot_rank": "bigint",
    "tier": "string",
}
ROI_SCHEMA: Schema = {
    "junction_name": "string",
    "violation_count": "bigint",
    "avg_cis": "double",
    "total_fine_pot": "bigint",
    "lat": "double",
    "lon": "double",
    "validated_pct": "double",
    "expected_revenue": "bigint",
    "congestion_saving": "bigint",
    "patrol_visits": "bigint",
    "patrol_cost": "bigint",
    "total_benefit": "bigint",
    "roi_ratio": "double",
    "roi_pct": "double",
    "priority_rank": "bigint",
    "priority_score": "double",
    "roi_rank": "bigint",
}
SIMULATION_SCHEMA: Schema = {
    "junction": "string",
    "restriction_pct": "double",
    "violations_affected": "bigint",
    "baseline_total_cis": "double",
    "simulated_total_cis": "double",
    "cis_reduction": "double",
    "congestion_delta_pct": "double",
    "error": "string",
}
SHIFT_SCHEMA: Schema = {
    "day": "string",
    "shift": "string",
    "hours": "string",
    "officer_count": "int",
    "zones_assigned": "array<string>",
    "is_peak": "boolean",
}
SCENARIO_DOCUMENT_SCHEMA: Schema = {
    "simulations": f"array<struct<{to_ddl(SIMULATION_SCHEMA)}>>"
}
ROSTER_DOCUMENT_SCHEMA: Schema = {
    "shifts": f"array<struct<{to_ddl(SHIFT_SCHEMA)}>>",
    "summary": "struct<total_weekly_shifts bigint, avg_officers_per_shift double, peak_coverage_shifts bigint>",
}


class OutputSpec(NamedTuple):
    """File format and schema of an output. A JSON report's rows are the elements of its first array field."""

    file_format: str
    layout: Schema | None = None


OUTPUTS: Mapping[str, OutputSpec] = {
    "scored": OutputSpec("parquet"),
    "stress": OutputSpec("parquet"),
    "graph": OutputSpec("json"),
    "graph_nodes": OutputSpec("parquet"),
    "graph_edges": OutputSpec("parquet"),
    "priorities": OutputSpec("csv", PRIORITIES_SCHEMA),
    "attribution": OutputSpec("parquet"),
    "scenarios": OutputSpec("json", SCENARIO_DOCUMENT_SCHEMA),
    "anomalies": OutputSpec("parquet"),
    "anomaly_model": OutputSpec("parquet"),
    "hotspots": OutputSpec("csv", HOTSPOTS_SCHEMA),
    "roi": OutputSpec("csv", ROI_SCHEMA),
    "roster": OutputSpec("json", ROSTER_DOCUMENT_SCHEMA),
}


class MissingOutputError(FileNotFoundError):
    """Raised when a required output is missing or only partially written."""


@dataclass(frozen=True)
class OutputFolder:
    """A folder on any Hadoop file system, with one subfolder per output."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.root}/{name}"

    def is_written(self, name: str) -> bool:
        """Return whether the output's last write completed, based on its `_SUCCESS` marker."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        """Read one of the `OUTPUTS` as a DataFrame. For the graph, return its nodes."""
        if not self.is_written(name):
            raise MissingOutputError(
                f"{self.root} holds no finished '{name}' output; run its stage first"
            )
        path, (file_format, schema) = self.path(name), OUTPUTS[name]
        if file_format == "parquet":
            return self.spark.read.parquet(path)
        if file_format == "csv":
            return read_csv(self.spark, path, schema)
        if schema is None:
            return read_node_link(self.spark, path)[0]
        return read_json(self.spark, path, schema).select(F.inline(next(iter(schema))))
