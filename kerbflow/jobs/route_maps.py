"""Export every station's weekly patrol routes as JSON records for map rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.jobs.outputs import OutputFolder
from kerbflow.operators import routes
from kerbflow.operators.junctions import home_stations
from kerbflow.settings import DEFAULTS, Settings
from kerbflow.sources.reports import collect_sorted_structs, read_json, write_json
from kerbflow.sources.schemas import Schema, to_ddl

ROUTE_MAPS = "route_maps"

_ROUTE_KEY_SCHEMA: Schema = {
    "police_station": "string",
    "week_start": "date",
    "officer_id": "int",
}
_ROUTE_METRICS_SCHEMA: Schema = {"route_km": "double", "est_hours": "double"}
_STOP_SCHEMA: Schema = {
    "patrol_stop": "int",
    "junction_name": "string",
    "lat": "double",
    "lon": "double",
    "priority_score": "double",
    "is_peak_priority": "boolean",
}
ROUTE_SCHEMA: Schema = {
    **_ROUTE_KEY_SCHEMA,
    **_ROUTE_METRICS_SCHEMA,
    "stops": f"array<struct<{to_ddl(_STOP_SCHEMA)}>>",
}


def export_route_maps(
    scored: DataFrame,
    priorities: DataFrame,
    folder: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the export with one record per officer route, with stops in visit order, and return the stops."""
    ranked = priorities.drop("police_station").join(
        home_stations(scored), "junction_name"
    )
    zones = routes.weekly_zones(
        routes.weekly_activity(scored), ranked, settings.patrol.zones
    )
    stops = routes.plan_routes(zones, routes.TERRITORY_WEEK, settings.patrol).join(
        priorities.select("junction_name", "lat", "lon", "priority_score"),
        "junction_name",
    )
    records = stops.groupBy(*_ROUTE_KEY_SCHEMA, *_ROUTE_METRICS_SCHEMA).agg(
        collect_sorted_structs(["patrol_stop"], list(_STOP_SCHEMA)).alias("stops")
    )
    write_json(records, folder.path(ROUTE_MAPS))
    return read_stops(folder)


def read_stops(folder: OutputFolder) -> DataFrame:
    """Read the exported routes and explode them into one row per stop."""
    records = read_json(folder.spark, folder.path(ROUTE_MAPS), ROUTE_SCHEMA)
    return records.select(*_ROUTE_KEY_SCHEMA, F.inline("stops"), *_ROUTE_METRICS_SCHEMA)
