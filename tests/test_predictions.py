"""Tests for inference with saved models, the review queue, route maps and sampling by saved filter."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbflow.cli import main
from kerbflow.jobs import route_maps, stages
from kerbflow.jobs.outputs import OutputFolder
from kerbflow.operators import dashboard, routes
from kerbflow.operators.priority import prioritize
from kerbflow.operators.sampling import sample_rows
from kerbflow.runtime import materialize
from tests.comparison import assert_same_rows
from tests.samples import (
    timestamp_at,
    collect_as_dict,
    make_raw_df,
    make_review,
    make_scored_df,
    make_df,
    generate_town_tickets,
    values,
)

TOWN_TICKETS = generate_town_tickets(2400, days=40)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    folder = OutputFolder(spark, str(tmp_path_factory.mktemp("trained")))
    stages.write_scored(make_raw_df(spark, TOWN_TICKETS), folder)
    assert main(["train", "--output", folder.root]) == 0
    return folder


def test_route_maps_include_all_stops_in_order_with_coordinates(spark, folder):
    edge_case_names = ["", ' a,"b"\n', "ಮಾರ್ಗ"]
    scored_df = make_scored_df(
        spark,
        generate_town_tickets(300, days=10)
        + [{"junction_name": name, "police_station": name} for name in edge_case_names],
    )
    ranked_df = prioritize(scored_df)
    for _ in range(2):
        stops_df = route_maps.export_route_maps(scored_df, ranked_df, folder)
    planned_df = routes.plan_routes(
        routes.weekly_zones(routes.weekly_activity(scored_df), ranked_df),
        routes.TERRITORY_WEEK,
    )
    assert_same_rows(
        stops_df,
        planned_df.join(ranked_df.drop("police_station"), "junction_name").select(
            *stops_df.columns
        ),
    )
    assert set(edge_case_names) <= set(
        values(stops_df, "junction_name", "junction_name")
    )
    for part_file in Path(folder.path(route_maps.ROUTE_MAPS)).glob("*.json"):
        for route in map(json.loads, part_file.read_text().splitlines()):
            assert [stop["patrol_stop"] for stop in route["stops"]] == list(
                range(1, len(route["stops"]) + 1)
            )


def test_samples_matching_records_for_each_saved_filter(spark, many_partitions):
    scored_df = materialize(
        make_scored_df(
            spark,
            [
                *TOWN_TICKETS,
                {"weekend": None, "vehicle_type": "TANKER"},
                {"hour_ist": None},
            ],
        )
    )
    filters = [
        {"filter_id": 0},
        {
            "filter_id": 1,
            "vehicle_types": ["BUS", "CAR", "BUS", None],
            "hour_from": 17,
            "day_type": "Weekend",
        },
        {"filter_id": 2, "vehicle_types": ["TANKER"]},
        {"filter_id": 3, "hour_from": 9, "hour_to": 8},
    ]
    filter_args = [
        (),
        (["BUS", "CAR"], (17, 23), "Weekend"),
        (["TANKER"],),
        ((), (9, 8)),
    ]
    samples_df = dashboard.sample_per_filter(
        scored_df, make_df(spark, "saved_filters", filters), size=50
    )
    assert collect_as_dict(
        samples_df.groupBy("filter_id").count(), "filter_id", "count"
    ) == {0: 50, 1: 50, 2: 1}
    for filter_id, args in enumerate(filter_args):
        expected_df = sample_rows(
            dashboard.slice_records(scored_df, *args), "row_id", 50
        ).select(*dashboard.MAP_COLUMNS)
        assert_same_rows(
            samples_df.filter(F.col("filter_id") == filter_id).drop("filter_id"),
            expected_df,
        )


def test_returns_full_sample_when_prefilter_keeps_too_few_rows(spark, monkeypatch):
    expected = sample_rows(spark.range(1000), "id", 20).collect()
    monkeypatch.setattr(
        "kerbflow.operators.sampling.generous_cut",
        lambda total, size: F.lit(-(2.0**63)),
    )
    assert sample_rows(spark.range(1000), "id", 20).collect() == expected
