import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.operators.cleaning import clean
from kerbflow.operators.graph import clusters
from kerbflow.operators.pagerank import pagerank
from kerbflow.operators.spatial import (
    snap_unnamed,
    spillover_edges,
    with_projection,
    join_within_radius,
)
from kerbflow.runtime import materialize
from tests.samples import collect_as_dict, make_raw_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")


def snyder_projection(lat, lon):
    """Project to UTM 43N with an independent series expansion (Snyder 1987, "Map Projections: A Working Manual")."""
    a = 6378137.0
    e2 = 0.00669437999014
    phi = math.radians(lat)
    ep2 = e2 / (1 - e2)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    east = math.radians(lon - 75) * math.cos(phi)
    phi_grid = np.linspace(0, phi, 200_001)
    meridian_arc = np.trapezoid(
        a * (1 - e2) / (1 - e2 * np.sin(phi_grid) ** 2) ** 1.5, phi_grid
    )
    x = (
        east
        + (1 - t + c) * east**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * east**5 / 120
    )
    y = (
        east**2 / 2
        + (5 - t + 9 * c + 4 * c * c) * east**4 / 24
        + (61 - 58 * t + t * t) * east**6 / 720
    )
    return 500_000 + 0.9996 * n * x, 0.9996 * (meridian_arc + n * math.tan(phi) * y)


def test_projection_is_accurate_to_one_centimetre(spark):
    in_bounds = list(product([0.0, 15.2, 47.5, 84.0], [72.5, 75.0, 77.6]))
    out_of_bounds = [(0.0, 0.0), (-0.1, 75.0), (84.1, 75.0), (15.0, 81.1), (None, 75.0)]
    points_df = spark.createDataFrame(
        in_bounds + out_of_bounds, "lat double, lon double"
    )
    for lat, lon, *projected in with_projection(points_df, "lat", "lon").collect():
        expected = (
            pytest.approx(snyder_projection(lat, lon), abs=0.01)
            if (lat, lon) in in_bounds
            else [None, None]
        )
        assert projected == expected


def test_radius_join_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    points, sites = (
        rng.uniform(-2000, 2000, (count, 2)).tolist() for count in (200, 80)
    )
    dfs = (
        spark.createDataFrame(
            [(n, *xy) for n, xy in enumerate(coords)], [id_col, "easting", "northing"]
        )
        for id_col, coords in (("point", points), ("site", sites))
    )
    pairs = join_within_radius(*dfs, 600.0).select("point", "site").collect()
    assert sorted(pairs) == [
        (p, s)
        for p, s in product(range(200), range(80))
        if math.dist(points[p], sites[s]) <= 600
    ]


def test_edges_point_to_equal_or_lower_stress_within_inclusive_radius(spark):
    junctions_df = spark.createDataFrame(
        [
            ("A", 0.50001, 0.0, 0.0),
            ("B", 0.5, 600.0, 0.0),
            ("C", 0.5, -600.1, 0.0),
            ("D", 0.1, -600.1, 0.0),
        ],
        "junction_name string, stress double, easting double, northing double",
    )
    edges = sorted(spillover_edges(junctions_df).collect())
    assert edges == [
        ("A", "B", 600.0, 0.001664),
        ("B", "A", 600.0, 0.001664),
        ("C", "D", 0.0, 1.0),
    ]


def test_snapping_breaks_ties_by_junction_name(spark):
    unnamed = [
        {"junction_name": None, "latitude": lat} for lat in (15.201, 15.21, None)
    ]
    snapped_df = snap_unnamed(
        clean(
            make_raw_df(
                spark, [{"junction_name": "B"}, {"junction_name": "A"}, *unnamed]
            )
        )
    )
    assert values(snapped_df, "nearest_junction") == ["A", None, None]
    assert values(snapped_df, "distance_m") == [110.6, None, None]


def make_graph_dfs(spark, num_nodes, edges):
    nodes_df = spark.createDataFrame(
        [(f"{n:03d}", 1) for n in range(num_nodes)],
        ["junction_name", "violation_count"],
    )
    edge_rows = [
        (f"{source:03d}", f"{target:03d}", weight) for source, target, weight in edges
    ]
    return nodes_df, spark.createDataFrame(
        edge_rows, "source string, target string, weight double"
    )


def power_iteration(num_nodes, edges, max_iterations):
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    ranks = np.full(num_nodes, 1 / num_nodes)
    for _ in range(max_iterations):
        ranks, prev_ranks = (
            0.15 / num_nodes
            + 0.85 * ranks @ (weights / weights.sum(axis=1, keepdims=True)),
            ranks,
        )
        if abs(ranks - prev_ranks).sum() < num_nodes * 1e-6:
            break
    return ranks


@pytest.mark.parametrize(
    ("count", "edges", "max_iterations"),
    [
        (2, [(0, 1, 1.0)], 100),
        (3, [], 100),
        (6, [(0, 1, 0.2), (1, 2, 1.0), (2, 1, 1.0), (0, 3, 0.7), (3, 4, 0.1)], 100),
        (3, [(0, 1, 0.2), (1, 2, 1.0), (2, 1, 1.0)], 5),
    ],
    ids=["one edge", "no edges", "slow cycle", "cut short"],
)
def test_pagerank_matches_reference_power_iteration(
    spark, count, edges, max_iterations
):
    ranks_df = pagerank(
        *make_graph_dfs(spark, count, edges), max_iterations=max_iterations
    )
    centralities = values(ranks_df, "spillover_centrality", "junction_name")
    assert centralities == pytest.approx(
        power_iteration(count, edges, max_iterations), rel=1e-12
    )
    assert sum(centralities) == pytest.approx(1)


def test_every_pagerank_iteration_uses_partial_aggregation(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        "kerbflow.operators.pagerank.materialize",
        lambda df: df.explain() or materialize(df),
    )
    pagerank(
        *make_graph_dfs(spark, 200, [(source, 0, 1.0) for source in range(1, 200)]),
        max_iterations=3,
    )
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert len(plans) == 3 and all(
        "partial_sum(received" in plan and "Window" not in plan for plan in plans
    )


def test_skewed_spatial_join_is_spread_across_partitions(spark):
    skewed_df = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS junction_name", "id / 1200 AS stress", "id / 9 AS easting"
    )
    edges_df = spillover_edges(
        materialize(skewed_df.withColumn("northing", F.lit(0.0)))
    )
    partition_sizes = values(
        edges_df.groupBy(F.spark_partition_id()).count(), "count", "count"
    )
    assert sum(partition_sizes) == 1200 * 1199 / 2 and max(partition_sizes) < 0.7 * sum(
        partition_sizes
    )


def test_clusters_are_weakly_connected_components_on_long_chains(spark):
    node_ids = np.random.default_rng(2).permutation(150).tolist()
    chains = (node_ids[:100], node_ids[100:149], node_ids[149:])
    edges = [(a, b, 1.0) for chain in chains for a, b in zip(chain, chain[1:])]
    clusters_df = clusters(*make_graph_dfs(spark, 150, edges))
    assert collect_as_dict(clusters_df, "junction_name", "cluster_name") == {
        f"{node:03d}": f"{min(chain):03d}" for chain in chains for node in chain
    }
    assert set(values(clusters_df, "cluster_size", "junction_name")) == {100, 49, 1}
