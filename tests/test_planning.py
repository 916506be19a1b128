import json
import math
from collections import defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from kerbflow.jobs import stages
from kerbflow.operators import rosters, routes
from kerbflow.plans import enforcement
from kerbflow.plans.junctions import junction_profiles
from tests.comparison import assert_same_rows
from tests.samples import make_scored_df, values


def path_length_km(path):
    """Return the path's great-circle length in km, computed from the angles between unit vectors."""
    vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in np.radians(path)
    ]
    return sum(
        2 * 6371 * math.asin(math.dist(start, end) / 2)
        for start, end in pairwise(vectors)
    )


def brute_force_tour(points):
    """Build a reference tour with nearest neighbour and 2-opt, recomputing each candidate tour's full length."""

    def get_length(order):
        return path_length_km([points[index] for index in order])

    tour = [0]
    while len(tour) < len(points):
        tour = min(
            ([*tour, zone] for zone in range(len(points)) if zone not in tour),
            key=lambda t: get_length(t[-2:]),
        )
    seen = []
    while tour not in seen:
        seen.append(tour)
        for first, last in combinations(range(1, len(tour) - 1), 2):
            candidate = [
                tour[first + last - n if first <= n <= last else n]
                for n in range(len(tour))
            ]
            tour = (
                candidate if get_length(tour) - get_length(candidate) > 1e-9 else tour
            )
    return tour


def assert_routes_follow_tour(stops, junction_names, points):
    tour = brute_force_tour(points)
    route_size = math.ceil(len(tour) / 3)
    stops = sorted(stops, key=lambda stop: (stop.officer_id, stop.patrol_stop))
    assert [stop.junction_name for stop in stops] == [
        junction_names[index] for index in tour
    ]
    for position, stop in enumerate(stops):
        km = path_length_km(
            [
                points[index]
                for index in tour[position - position % route_size :][:route_size]
            ]
        )
        assert (stop.officer_id, stop.patrol_stop) == (
            position // route_size + 1,
            position % route_size + 1,
        )
        assert (stop.route_km, stop.est_hours) == (round(km, 2), round(km / 20, 2))


def test_routes_match_reference_tour_for_every_size(spark, many_partitions):
    rng = np.random.default_rng(3)
    points = {
        size: rng.uniform((15, 74), (15.2, 74.2), (size, 2)).tolist()
        for size in range(1, 16)
    }
    points[5][3] = points[5][1]
    zones_df = spark.createDataFrame(
        [
            (size, n + 1, str(n), *point, n / 10)
            for size in points
            for n, point in enumerate(points[size])
        ],
        "size int, zone_rank int, junction_name string, lat double, lon double, stress double",
    )
    stops = routes.plan_routes(zones_df, ["size"]).collect()
    for size in points:
        assert_routes_follow_tour(
            [s for s in stops if s.size == size],
            list(map(str, range(size))),
            points[size],
        )
    assert all(stop.is_peak_priority == (int(stop.junction_name) > 5) for stop in stops)


def test_enforcement_report_includes_ranking_and_patrol_routes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    report_df = enforcement.enforcement_report(spark, data_dir)
    ranking_df = enforcement.rank_junction_priorities(spark, data_dir).drop(
        "quality_bonus"
    )
    assert_same_rows(report_df.select(*ranking_df.columns), ranking_df)
    zones = report_df.dropna(subset=["lat", "lon"]).orderBy("priority_rank").take(15)
    stops = enforcement.plan_patrol_routes(spark, data_dir).collect()
    assert_routes_follow_tour(
        stops, [z.junction_name for z in zones], [(z.lat, z.lon) for z in zones]
    )
    routed_df = report_df.dropna(subset="patrol_stop").select(
        "junction_name", "officer_assigned", "patrol_stop", "route_km"
    )
    assert sorted(routed_df.collect()) == sorted(stop[:4] for stop in stops)


def test_routes_are_planned_per_station_and_week(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    coords = {
        row.junction_name: (row.lat, row.lon)
        for row in junction_profiles(spark, data_dir).collect()
    }
    names = defaultdict(list)
    stops = defaultdict(list)
    for zone in (
        enforcement.territory_weekly_zones(spark, data_dir)
        .orderBy("zone_rank")
        .collect()
    ):
        names[zone[:2]].append(zone.junction_name)
    for stop in (
        enforcement.territory_patrol_routes(spark, data_dir)
        .orderBy("patrol_stop")
        .collect()
    ):
        stops[stop[:2]].append(stop)
    assert names.keys() == stops.keys()
    for group in names:
        assert_routes_follow_tour(
            stops[group], names[group], [coords[name] for name in names[group]]
        )
    for officer in enforcement.officer_itineraries(spark, data_dir).collect():
        officer_stops = [
            stop for stop in stops[officer[:2]] if stop.officer_id == officer.officer_id
        ]
        assert (officer.itinerary, officer.route_km) == (
            [stop.junction_name for stop in officer_stops],
            officer_stops[0].route_km,
        )


def make_priorities_df(spark, *junction_names):
    return spark.createDataFrame(
        list(enumerate(junction_names, start=1)),
        "priority_rank bigint, junction_name string",
    )


def read_json_report(folder, name):
    (part_file,) = Path(folder.path(name)).glob("*.json")
    return json.loads(part_file.read_text(encoding="utf-8"))


def test_roster_report_includes_summary_and_shifts(spark, folder):
    stages.write_roster(make_priorities_df(spark, *"FEDCBA"), folder)
    roster = read_json_report(folder, "roster")
    assert roster["summary"] == {
        "total_weekly_shifts": 21,
        "avg_officers_per_shift": 2.9,
        "peak_coverage_shifts": 5,
    }
    assert ["".join(shift["zones_assigned"]) for shift in roster["shifts"][:3]] == [
        "FEDCB",
        "FEDCBA",
        "FED",
    ]
    assert (roster["shifts"][-1]["day"], roster["shifts"][-1]["officer_count"]) == (
        "Sunday",
        1,
    )
    assert (
        values(
            stages.write_roster(make_priorities_df(spark), folder),
            "zones_assigned",
            "day_name",
        )
        == [[]] * 21
    )


@pytest.mark.parametrize("broadcast_shifts", [4, 1000])
def test_shifts_join_to_every_station_regardless_of_broadcast_threshold(
    spark, monkeypatch, broadcast_shifts
):
    monkeypatch.setattr(rosters, "MAX_BROADCAST_SHIFTS", broadcast_shifts)
    stations_df = spark.createDataFrame([("North",), ("South",)], ["police_station"])
    shifts_df = rosters.with_shifts(stations_df, rosters.standard_template(spark))
    expected = [
        (station, slot) for station in ("North", "South") for slot in range(1, 22)
    ]
    assert sorted(shifts_df.select("police_station", "slot_id").collect()) == expected


def test_scenario_report_rounds_values_and_includes_errors(spark, folder):
    scored_df = make_scored_df(
        spark,
        [{}, {"junction_name": None}, {"junction_name": "B", "created_datetime": None}],
    )
    stages.write_scenarios(scored_df, make_priorities_df(spark, "A", "B"), folder)
    simulations = read_json_report(folder, "scenarios")["simulations"]
    assert simulations[0] == {
        "junction": "A",
        "restriction_pct": 0.25,
        "violations_affected": 1,
        "baseline_total_cis": 13.75,
        "simulated_total_cis": 11.25,
        "cis_reduction": 2.5,
        "congestion_delta_pct": 18.182,
        "error": None,
    }
    assert [entry["error"] for entry in simulations[4:]] == [
        "Junction not found: B"
    ] * 4
    assert [row.asDict() for row in folder.read("scenarios").collect()] == simulations
