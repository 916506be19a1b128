from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.operators import forecast_features as features
from kerbflow.operators.panel import HourlyPanel, with_history
from kerbflow.runtime import materialize_as_table
from kerbflow.settings import DEFAULTS, apply_overrides
from tests.comparison import assert_same_rows
from tests.samples import timestamp_at, make_scored_df, generate_town_tickets

LOW_MIN_RECORDS_SETTINGS = apply_overrides(DEFAULTS, {"forecast": {"min_records": 2}})
LOCAL_MIDNIGHT = 18.5


def make_panel(spark, overrides):
    return HourlyPanel.of(make_scored_df(spark, overrides), LOW_MIN_RECORDS_SETTINGS)


def test_gaps_are_forward_filled_then_backfilled_per_junction(spark):
    overrides = [
        {
            "created_datetime": timestamp_at(LOCAL_MIDNIGHT + 2),
            "vehicle_type": "BUS",
            "latitude": None,
        },
        {"created_datetime": timestamp_at(LOCAL_MIDNIGHT + 4), "latitude": 15.5},
        *[
            {
                "created_datetime": timestamp_at(LOCAL_MIDNIGHT + 30),
                "junction_name": "B",
                "latitude": None,
            }
        ]
        * 2,
        {"created_datetime": timestamp_at(500), "junction_name": "Too quiet"},
    ]
    rows = (
        make_panel(spark, overrides).dense().orderBy("junction_name", "slot").collect()
    )
    assert [row.local_hour for row in rows] == list(range(24)) * 4
    assert [row.violations for row in rows[:6]] == [0, 0, 1, 0, 1, 0]
    assert [row.heavy_pct for row in rows[:6]] == [1, 1, 1, 1, 0, 0]
    assert [row.lat for row in rows] == [15.5] * 48 + [None] * 48


def test_history_features_match_pandas_windows(spark, many_partitions):
    panel = make_panel(spark, generate_town_tickets(900, days=50))
    history_pdf = (
        with_history(panel.dense(), panel.first_slot).drop("local_date").toPandas()
    )
    for _, junction_pdf in history_pdf.sort_values("slot").groupby("junction_name"):
        counts = junction_pdf["violations"]
        expected = {
            "lag168": counts.shift(168),
            "roll48": counts.shift().rolling(48, min_periods=1).mean(),
            "roll_std6": counts.shift().rolling(6, min_periods=2).std(),
            "ewm6": counts.shift().ewm(span=6).mean(),
            "lag168_roll3": counts.shift(168).rolling(504, min_periods=1).mean(),
        }
        for name, column in expected.items():
            np.testing.assert_allclose(
                junction_pdf[name], column.fillna(0), rtol=1e-9, atol=1e-6, err_msg=name
            )


def test_active_hours_history_matches_dense_panel(spark):
    panel = make_panel(spark, generate_town_tickets(300, days=90))
    assert_same_rows(
        features.active_hours(panel),
        with_history(panel.dense(), panel.first_slot).filter("roll24 > 0"),
    )


def test_outlier_timestamp_adds_only_one_day_of_rows(spark):
    baseline, with_outlier = (
        make_panel(spark, [{}, {}, *outliers])
        for outliers in ([], [{"created_datetime": "1970-01-01 00:00:00"}])
    )
    assert with_outlier.recent().count() == baseline.recent().count() + 25
    assert with_outlier.recent_partitions == baseline.recent_partitions


def test_features_do_not_leak_target_hour_or_future_data(spark):
    tickets = generate_town_tickets(600, days=12)
    cutoff = date(2026, 1, 12)
    target_hour = LOCAL_MIDNIGHT + 9 * 24 + 18
    extra_tickets = [
        {
            "junction_name": "J00",
            "created_datetime": timestamp_at(target_hour + offset),
            "vehicle_type": "BUS",
            "latitude": 16.0,
        }
        for offset in (0, 0, 1, 7)
    ]

    def build_features_through_target_hour(overrides):
        panel = make_panel(spark, overrides)
        features_df = features.feature_table(
            panel, features.active_hours(panel), cutoff
        )
        return features_df.filter(
            "(local_date, local_hour) <= (DATE '2026-01-15', 18)"
        ).drop("violations")

    baseline_df = build_features_through_target_hour(tickets)
    assert (
        baseline_df.filter(
            "junction_name = 'J00' AND local_date = DATE '2026-01-15' AND local_hour = 18"
        ).count()
        == 1
    )
    assert_same_rows(
        build_features_through_target_hour(tickets + extra_tickets), baseline_df
    )


def test_active_hours_per_day_matches_grouped_counts(spark):
    panel = make_panel(spark, generate_town_tickets(300, days=30))
    daily_counts_df = (
        features.active_hours(panel).groupBy("local_date").agg(F.count("*"))
    )
    assert features.active_hours_per_day(panel) == dict(daily_counts_df.collect())


@pytest.mark.parametrize(
    "sizes", [[1], [4, 1], [8, 1, 1], [1, 1, 1, 1, 1, 1], [3, 50, 2]]
)
def test_training_cutoff_uses_interpolated_quantile(sizes):
    daily_counts = {date(2026, 1, 1 + 3 * n): size for n, size in enumerate(sizes)}
    quantile = np.quantile(np.repeat([day.day for day in daily_counts], sizes), 0.8)
    assert features.last_training_day(daily_counts) == max(
        day for day in daily_counts if day.day <= quantile
    )


def test_rows_per_partition_stay_bounded_as_panel_grows(spark):
    for num_junctions in (10_000, 100_000):
        panel = HourlyPanel(
            spark.range(1), 0, 3599, num_junctions, observed_hours=1000 * num_junctions
        )
        assert panel.dense_rows / panel.recent_partitions <= 250_000


def test_features_on_materialized_hours_avoid_shuffle_and_sort(
    spark, many_partitions, capsys
):
    panel = make_panel(spark, generate_town_tickets(300, days=10))
    hours_df = materialize_as_table(features.active_hours(panel))
    features.feature_table(panel, hours_df, date.max).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "Sort" not in plan


def test_observed_hours_are_stored_as_zstd_parquet(spark):
    input_files = make_panel(spark, [{}] * 3).observed.inputFiles()
    assert input_files and all(path.endswith(".zstd.parquet") for path in input_files)
