"""Spatial operations on projected points. Neighbour searches use a grid index to avoid a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.geo import utm_conformal_angles, utm_easting_northing
from kerbflow.functions.numeric import SCORE_PLACES, round_even
from kerbflow.operators.cleaning import has_junction
from kerbflow.operators.junctions import junction_centroids
from kerbflow.runtime import (
    prepare_lookup_table,
    run_concurrently,
    materialize,
    compute_num_partitions,
)
from kerbflow.settings import DEFAULTS, SpatialSettings

_POINTS_PER_SALT_BUCKET = 256


def with_projection(
    points: DataFrame, lat_col: str, lon_col: str, zone: int = DEFAULTS.spatial.utm_zone
) -> DataFrame:
    """Add UTM `easting` and `northing` in metres; both are null for a point far from the zone."""
    xi, eta = utm_conformal_angles(F.col(lat_col), F.col(lon_col), zone)
    easting, northing = utm_easting_northing(F.col("_xi"), F.col("_eta"))
    return (
        points.withColumns({"_xi": xi, "_eta": eta})
        .withColumns({"easting": easting, "northing": northing})
        .drop("_xi", "_eta")
    )


def join_within_radius(
    points: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join each projected point to the projected sites at most `radius_m` away, adding `distance`.

    Each site (the smaller side) is replicated to its 3x3 neighbourhood of grid cells, which turns the search
    into an equi-join. To mitigate skew, points in dense cells are salted and the sites are replicated
    to every salt bucket. `points` is scanned twice, and the two sides must have no columns in common
    other than `easting` and `northing`.
    """

    def get_cell_index(axis: str) -> Column:
        return F.floor(F.col(axis) / radius_m)

    def explode_neighbour_cells(axis: str) -> Column:
        return F.explode(F.sequence(get_cell_index(axis) - 1, get_cell_index(axis) + 1))

    cell_keys = ["_column", "_row"]
    indexed = points.withColumns(
        {"_column": get_cell_index("easting"), "_row": get_cell_index("northing")}
    ).dropna(subset=cell_keys)
    cell_counts = prepare_lookup_table(
        indexed.groupBy(*cell_keys).agg(F.count("*").alias("_points"))
    )
    num_salt_buckets = F.ceil(F.col("_points") / _POINTS_PER_SALT_BUCKET)
    num_points = cell_counts.agg(F.sum("_points")).first()[0] or 0
    num_partitions = compute_num_partitions(
        points.sparkSession,
        num_points,
        min_rows=_POINTS_PER_SALT_BUCKET,
        max_rows=500_000,
    )
    salted_points = indexed.join(cell_counts, cell_keys).withColumn(
        "_lane", F.pmod(F.xxhash64(*points.columns), num_salt_buckets)
    )
    replicated_sites = (
        sites.withColumn("_column", explode_neighbour_cells("easting"))
        .withColumn("_row", explode_neighbour_cells("northing"))
        .join(cell_counts, cell_keys)
        .withColumn("_lane", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1)))
        .withColumnsRenamed({"easting": "_easting", "northing": "_northing"})
    )
    distance = F.hypot(
        F.col("easting") - F.col("_easting"), F.col("northing") - F.col("_northing")
    )
    return (
        salted_points.repartition(num_partitions, *cell_keys, "_lane")
        .join(
            replicated_sites.repartition(num_partitions, *cell_keys, "_lane"),
            [*cell_keys, "_lane"],
        )
        .withColumn("distance", distance)
        .filter(F.col("distance") <= radius_m)
        .drop(*cell_keys, "_lane", "_points", "_easting", "_northing")
    )


def project_junctions(
    junctions: DataFrame, settings: SpatialSettings = DEFAULTS.spatial
) -> DataFrame:
    """Project junction centroids to UTM and materialize the result for use on both sides of a join."""
    return materialize(with_projection(junctions, "lat", "lon", settings.utm_zone))


def spillover_edges(
    junctions: DataFrame, settings: SpatialSettings = DEFAULTS.spatial
) -> DataFrame:
    """Build directed edges from each junction to nearby junctions with equal or lower stress.

    Expects the output of `project_junctions`. Edges are weighted by inverse distance.
    """
    nodes = junctions.select(
        "junction_name",
        round_even(F.col("stress"), SCORE_PLACES),
        "easting",
        "northing",
    )
    sources, targets = (
        nodes.toDF(side, f"{side}_level", "easting", "northing")
        for side in ("source", "target")
    )
    return (
        join_within_radius(sources, targets, settings.spillover_radius_m)
        .filter(
            (F.col("source") != F.col("target"))
            & (F.col("source_level") >= F.col("target_level"))
        )
        .select(
            "source",
            "target",
            round_even(F.col("distance"), 1).alias("distance_m"),
            round_even(1 / (F.col("distance") + 1), 6).alias("weight"),
        )
    )


def snap_unnamed(
    records: DataFrame, settings: SpatialSettings = DEFAULTS.spatial
) -> DataFrame:
    """For each record without a junction, return the nearest junction within the snap radius, or null."""
    projected = with_projection(
        records.filter(~has_junction()), "latitude", "longitude", settings.utm_zone
    )
    points, sites = run_concurrently(
        records.sparkSession,
        [
            lambda: materialize(projected.select("row_id", "easting", "northing")),
            lambda: project_junctions(junction_centroids(records), settings),
        ],
    )
    deduplicated_sites = sites.groupBy("easting", "northing").agg(
        F.min("junction_name").alias("junction_name")
    )
    candidates = join_within_radius(points, deduplicated_sites, settings.snap_radius_m)
    return (
        candidates.select(
            "row_id", F.struct("distance", "junction_name").alias("candidate")
        )
        .unionByName(points.select("row_id"), allowMissingColumns=True)
        .groupBy("row_id")
        .agg(F.min("candidate").alias("nearest"))
        .select(
            "row_id",
            F.col("nearest.junction_name").alias("nearest_junction"),
            round_even(F.col("nearest.distance"), 1).alias("distance_m"),
        )
    )
