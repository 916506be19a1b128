"""Patrol routes through the top-priority junctions, for the whole area or per territory and week.

Each tour covers a small, fixed number of zones preselected in Spark, so only the number of tours
grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from kerbflow.functions.numeric import SCORE_PLACES, round_even
from kerbflow.functions.times import utc_week_start
from kerbflow.operators.cleaning import has_junction
from kerbflow.operators.junctions import filter_with_centroid
from kerbflow.operators.ranking import top_per_group
from kerbflow.runtime import repartition_by_row_count
from kerbflow.settings import DEFAULTS, PatrolSettings

TERRITORY_WEEK = ("police_station", "week_start")

_MIN_SAVING_KM = 1e-9


def patrol_zones(
    ranked_df: DataFrame, by: Sequence[str] = (), count: int = DEFAULTS.patrol.zones
) -> DataFrame:
    """Select the top `count` junctions with a centroid in each `by` group, numbered by `zone_rank`."""
    eligible_df = filter_with_centroid(ranked_df).dropna(subset=list(by))
    return top_per_group(eligible_df, by, ["priority_rank"], count, "zone_rank")


def weekly_activity(records_df: DataFrame) -> DataFrame:
    """Count violations per named junction and UTC week, omitting weeks with no violations."""
    return (
        records_df.filter(has_junction())
        .groupBy(
            "junction_name", utc_week_start(F.col("created_at")).alias("week_start")
        )
        .agg(F.count("created_at").alias("week_violations"))
        .filter(F.col("week_violations") > 0)
    )


def weekly_zones(
    activity_df: DataFrame, ranked_df: DataFrame, count: int = DEFAULTS.patrol.zones
) -> DataFrame:
    """Select patrol zones per station and week from the junctions with `weekly_activity` in that week."""
    return patrol_zones(
        activity_df.join(ranked_df, "junction_name"), TERRITORY_WEEK, count
    )


def zone_distances(zones_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute pairwise distances within each `patrol_zones` group. The fixed group size bounds the pair count."""
    groups_df = zones_df.groupBy(*by).agg(
        F.collect_list(F.struct("junction_name", "lat", "lon")).alias("zones")
    )
    start, end = F.col("start"), F.col("end")
    return (
        groups_df.withColumn("start", F.explode("zones"))
        .withColumn("end", F.explode(F.array_remove("zones", start)))
        .select(
            *by,
            start.junction_name.alias("from_junction"),
            end.junction_name.alias("to_junction"),
            haversine_km(start.lat, start.lon, end.lat, end.lon).alias("distance_km"),
        )
    )


def plan_routes(
    zones_df: DataFrame,
    by: Sequence[str] = (),
    settings: PatrolSettings = DEFAULTS.patrol,
) -> DataFrame:
    """Order each group of `patrol_zones` into a short tour and split it into one route per officer."""
    zones_df = zones_df.select(
        *by,
        F.struct("zone_rank", "junction_name", "lat", "lon", "stress").alias("zone"),
    )
    if by:
        zones_df = repartition_by_row_count(
            zones_df, by, min_rows=2000, max_rows=1_000_000
        )
    tours_df = zones_df.groupBy(*by).agg(
        F.sort_array(F.collect_list("zone")).alias("zones")
    )
    visiting_order = F.pandas_udf(_visiting_orders, "array<int>")(
        "zones.lat", "zones.lon"
    )
    stops_per_officer = F.ceil(F.size("zones") / settings.officers)
    stops_df = tours_df.select(
        *by, "zones", F.posexplode(visiting_order).alias("place", "index")
    ).select(
        *by,
        F.get("zones", "index").alias("zone"),
        (F.floor(F.col("place") / stops_per_officer) + 1)
        .cast("int")
        .alias("officer_id"),
        (F.col("place") % stops_per_officer + 1).cast("int").alias("patrol_stop"),
    )
    route_window = Window.partitionBy(*by, "officer_id")
    current = F.col("zone")
    previous = F.col("previous")
    route_km = F.sum(
        haversine_km(previous.lat, previous.lon, current.lat, current.lon)
    ).over(route_window)
    return (
        stops_df.withColumn(
            "previous", F.lag("zone").over(route_window.orderBy("patrol_stop"))
        )
        .withColumn("km", F.coalesce(route_km, F.lit(0.0)))
        .select(
            *by,
            current.junction_name.alias("junction_name"),
            "officer_id",
            "patrol_stop",
            round_even(F.col("km"), 2).alias("route_km"),
            round_even(F.col("km") / settings.speed_kmh, 2).alias("est_hours"),
            (round_even(current.stress, SCORE_PLACES) > settings.peak_stress).alias(
                "is_peak_priority"
            ),
        )
    )


def with_routes(ranked_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Add each junction's officer, stop number and route length, or nulls if it is not on a route."""
    stops_df = routes_df.select(
        "junction_name",
        F.col("officer_id").alias("officer_assigned"),
        "patrol_stop",
        "route_km",
    )
    return ranked_df.join(stops_df, "junction_name", "left")


def officer_itineraries(routes_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per officer with the ordered stops, route length and duration."""
    ordered_stops = F.sort_array(
        F.collect_list(F.struct("patrol_stop", "junction_name"))
    )
    return routes_df.groupBy(*by, "officer_id").agg(
        F.count("*").alias("stops"),
        F.max("route_km").alias("route_km"),
        F.max("est_hours").alias("est_hours"),
        F.count_if("is_peak_priority").alias("peak_stops"),
        ordered_stops.getField("junction_name").alias("itinerary"),
    )


def _visiting_orders(lats: pd.Series, lons: pd.Series) -> pd.Series:
    tours = []
    for lat, lon in zip(lats, lons):
        dist_km = _distance_table(np.radians(lat), np.radians(lon))
        tours.append(_two_opt(_nearest_neighbor_tour(dist_km), dist_km.tolist()))
    return pd.Series(tours, dtype=object)


def _distance_table(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat_term = np.sin(np.subtract.outer(lat, lat) / 2) ** 2
    lon_term = np.sin(np.subtract.outer(lon, lon) / 2) ** 2
    haversine = lat_term + np.outer(np.cos(lat), np.cos(lat)) * lon_term
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1.0)))


def _nearest_neighbor_tour(dist_km: np.ndarray) -> list[int]:
    """Build a greedy nearest-neighbor tour starting at the top-ranked zone, breaking ties by rank."""
    visited_penalty = np.zeros(len(dist_km))
    tour: list[int] = []
    for _ in dist_km:
        tour.append(int(np.argmin(dist_km[tour[-1]] + visited_penalty)) if tour else 0)
        visited_penalty[tour[-1]] = np.inf
    return tour


def _two_opt(tour: list[int], dist_km: list[list[float]]) -> list[int]:
    """Apply 2-opt with fixed endpoints, reversing inner segments until no reversal shortens the tour."""
    segments = [
        (first, last)
        for first in range(1, len(tour))
        for last in range(first + 1, len(tour) - 1)
    ]
    previous_tour = None
    while tour != previous_tour:
        previous_tour = list(tour)
        for first, last in segments:
            pred = tour[first - 1]
            head = tour[first]
            tail = tour[last]
            succ = tour[last + 1]
            if (
                dist_km[pred][head]
                + dist_km[tail][succ]
                - dist_km[pred][tail]
                - dist_km[head][succ]
                > _MIN_SAVING_KM
            ):
                tour[first : last + 1] = reversed(tour[first : last + 1])
    return tour
