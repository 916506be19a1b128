from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbflow.jobs.stages import write_scored
from kerbflow.operators.cleaning import clean
from kerbflow.operators.scoring import score
from kerbflow.settings import DEFAULTS, ImpactSettings, apply_overrides
from kerbflow.sources.schemas import SchemaError
from tests.samples import make_raw_df, make_scored_df, values


def get_cleaned_values(spark, input_col, raw_values, output_col):
    return values(
        clean(make_raw_df(spark, [{input_col: value} for value in raw_values])),
        output_col,
    )


def test_parses_list_literals_and_wraps_other_text_as_single_item(spark):
    cases = {
        None: [],
        " [ ] ": [],
        "['A', \"B\"]": ["A", "B"],
        "[112,113 , -4]": ["112", "113", "-4"],
        "['A, B', '', \"it's\", '[1]']": ["A, B", "", "it's", "[1]"],
        "NO PARKING": ["NO PARKING"],
        "['CUT": ["['CUT"],
        "[1,]": ["[1,]"],
        "[1.5]": ["[1.5]"],
        "": [""],
    }
    assert get_cleaned_values(
        spark, "violation_type", cases, "violation_types"
    ) == list(cases.values())


def test_random_lists_round_trip(spark):
    rng = Random(0)

    def generate_item():
        quote = rng.choice(["'", '"', ""])
        text = "".join(rng.choices("A1 ,[]'\"\n", k=rng.randrange(5))).replace(
            quote, ""
        )
        return (quote, text) if quote else ("", str(rng.randrange(-9, 500)))

    lists = [[generate_item() for _ in range(rng.randrange(4))] for _ in range(2000)]
    literals = [
        f"[{rng.choice([',', ', ', ' ,']).join(q + text + q for q, text in items)}]"
        for items in lists
    ]
    expected = [[text for _, text in items] for items in lists]
    assert (
        get_cleaned_values(spark, "violation_type", literals, "violation_types")
        == expected
    )


def test_parses_long_list_without_truncation(spark):
    items = [f"OFFENCE {n}" for n in range(20_000)]
    assert get_cleaned_values(
        spark, "violation_type", [str(items)], "violation_types"
    ) == [items]


def test_parses_supported_timestamp_formats(spark):
    cases = {
        "2026-01-08 03:15:00+00:00": "2026-01-08T03:15:00Z",
        "2026-03-08 02:30:00": "2026-03-08T02:30:00Z",
        "\xa02026-01-08T03:15:00.25Z\n": "2026-01-08T03:15:00.25Z",
        "2026-01-08 03:15:00+05:30": "2026-01-07T21:45:00Z",
        "2024-02-29 23:59:59.000001-00:30": "2024-03-01T00:29:59.000001Z",
    }
    expected = [
        round(datetime.fromisoformat(text).timestamp() * 1e6) for text in cases.values()
    ]
    assert (
        get_cleaned_values(
            spark, "created_datetime", cases, F.unix_micros("created_at")
        )
        == expected
    )


def test_unsupported_or_invalid_timestamps_become_null(spark):
    timestamps = [
        "2026-02-29 00:00:00+00:00",
        "2026-01-08 24:00:00+00:00",
        "2026-01-08 23:59:60+00:00",
        "0000-01-01 00:00:00",
        "2026-01-08",
        "2026-1-8 03:15:00",
        "2026-01-08 03:15:00.1234567",
        "2026-01-08 03:15:00+0530",
        "2026-01-08 03:15:00+25:00",
        "",
        None,
    ]
    assert get_cleaned_values(spark, "created_datetime", timestamps, "created_at") == [
        None
    ] * len(timestamps)


def test_cleans_names_flags_and_coordinates(spark):
    assert get_cleaned_values(
        spark, "vehicle_type", [None, "\t bus\u3000", "CAR"], "vehicle_type"
    ) == ["UNKNOWN", "BUS", "CAR"]
    assert get_cleaned_values(
        spark, "junction_name", [None, " a "], "junction_name"
    ) == ["No Junction", " a "]
    assert get_cleaned_values(
        spark, "latitude", [-90.0, 90.1, float("nan")], "latitude"
    ) == [-90.0, None, None]
    flags = ["tRue", "1", "1.0", " True", "yes", None]
    assert get_cleaned_values(spark, "data_sent_to_scita", flags, "validated") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_time_multiplier_depends_on_hour_and_weekend(spark):
    hours = [5, 6, 8, 11, 20, 21, 22, None]
    scored_df = make_scored_df(
        spark,
        [{"hour_ist": hour} for hour in hours] + [{"weekend": 1}, {"weekend": None}],
    )
    assert values(scored_df, "time_mult") == [
        0.6,
        1.2,
        1.5,
        1.0,
        1.5,
        1.2,
        0.6,
        1.0,
        0.85,
        1.0,
    ]


def test_score_is_normalized_by_max_impact(spark):
    high_impact = {
        "vehicle_type": "TANKER",
        "violation_type": "['zebra crossing']",
        "hour_ist": 8,
    }
    low_impact = {"vehicle_type": "SCOOTER", "junction_name": " NaN ", "hour_ist": 23}
    assert values(make_scored_df(spark, [high_impact, {}, low_impact]), "cis") == [
        10.0,
        1.7778,
        0.2,
    ]
    assert values(make_scored_df(spark, [{}, low_impact]), "cis") == [10.0, 1.125]


def test_weights_and_peak_hours_are_configurable(spark):
    settings = ImpactSettings(vehicle_weights={"VAN": 4}, peak_hours=(12,))
    scored_df = score(
        clean(make_raw_df(spark, [{"vehicle_type": "van"}, {"hour_ist": 20}])), settings
    )
    assert values(scored_df, "cis") == [10.0, 2.0]


def test_write_scored_overwrites_table_and_preserves_extra_columns(spark, folder):
    write_scored(make_raw_df(spark, [{}] * 5), folder)
    write_scored(
        make_raw_df(
            spark,
            [
                {"row_id": 90_000, "remarks": "late"},
                {"row_id": -3, "vehicle_type": "bus"},
            ],
        ),
        folder,
    )
    rows = (
        folder.read("scored")
        .orderBy("row_id")
        .select("record_id", "vehicle_type", "remarks")
        .collect()
    )
    assert rows == [(0, "BUS", None), (1, "CAR", "late")]


def test_write_scored_raises_on_missing_or_mistyped_column(spark, folder):
    invalid_df = (
        make_raw_df(spark, [{}]).drop("weekend").withColumn("latitude", F.lit("north"))
    )
    with pytest.raises(
        SchemaError, match="latitude is string, not double; column weekend is missing"
    ):
        write_scored(invalid_df, folder)
    assert not folder.is_written("scored")


def test_settings_are_overridden_by_name():
    settings = apply_overrides(
        DEFAULTS,
        {"impact": {"peak_hours": [7]}, "forecast": {"boost": {"max_trees": 5}}},
    )
    assert (settings.impact.peak_hours, settings.forecast.boost.max_trees) == ((7,), 5)
    assert settings.patrol == DEFAULTS.patrol
    with pytest.raises(ValueError, match="offficers"):
        apply_overrides(DEFAULTS, {"patrol": {"offficers": 2}})
