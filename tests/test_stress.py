import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.models.recurrent import GRUNetwork, backtest_stress, forecast_stress
from kerbflow.operators.cleaning import clean
from kerbflow.operators.stress import hourly_counts, smoothed_stress, stress_tier
from kerbflow.plans.junctions import backtest_junction_stress, forecast_junction_stress
from tests.samples import timestamp_at, collect_as_dict, make_raw_df, values


def make_hourly_counts_df(spark, **counts_by_junction):
    """Build an hourly counts DataFrame from each junction's series, with observations five hours apart."""
    row_overrides = [
        {"junction_name": name, "created_datetime": timestamp_at(5 * index)}
        for name, series in counts_by_junction.items()
        for index, count in enumerate(series)
        for _ in range(count)
    ]
    return hourly_counts(clean(make_raw_df(spark, row_overrides)))


def test_smoothing_skips_empty_hours(spark):
    stress_df = smoothed_stress(
        make_hourly_counts_df(spark, varied=[2, 4, 1], level=[3] * 40, once=[2])
    )
    assert collect_as_dict(stress_df, "junction_name", "stress") == {
        "varied": pytest.approx(0.53),
        "level": 1.0,
        "once": 1.0,
    }


def test_tier_upper_bounds_are_inclusive(spark):
    stress_df = spark.createDataFrame(
        [(x,) for x in (0.0, 0.25004, 0.2501, 0.5, 0.75, 1.0)], ["stress"]
    )
    tiers = values(stress_df, stress_tier(F.col("stress")), "stress")
    assert tiers == ["Low", "Low", "Medium", "Medium", "High", "Critical"]


def test_gru_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = GRUNetwork(rng, np.float64)
    sequences = rng.random((5, 8))
    targets = rng.random(5)
    analytic_gradient = network.gradient(sequences, targets)

    def perturb_and_compute_loss(index, delta):
        network.parameters[index] += delta
        return np.mean((network.predict(sequences) - targets) ** 2)

    for index in range(len(analytic_gradient)):
        loss_plus = perturb_and_compute_loss(index, 1e-5)
        loss_minus = perturb_and_compute_loss(index, -2e-5)
        _ = perturb_and_compute_loss(index, 1e-5)
        assert analytic_gradient[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-5, abs=1e-9
        )


def test_gru_learns_periodic_pattern(spark):
    forecasts_df = forecast_stress(
        make_hourly_counts_df(spark, rising=[5, 1] * 200, falling=[1, 5] * 200)
    )
    predicted_stress = collect_as_dict(
        forecasts_df, "junction_name", "predicted_stress_next_h"
    )
    assert predicted_stress == {
        "rising": pytest.approx(1.0, abs=0.15),
        "falling": pytest.approx(0.2, abs=0.1),
    }


def test_short_series_fall_back_to_smoothing_and_junctions_are_independent(spark):
    series = [1, 3, 2, 1, 1, 4, 2, 2, 1, 3]
    forecasts_df = forecast_stress(
        make_hourly_counts_df(spark, ten=series, nine=series[:9], other=[2, 1] * 20)
    )
    assert collect_as_dict(forecasts_df, "junction_name", "method") == {
        "ten": "gru",
        "nine": "smoothing",
        "other": "gru",
    }
    assert (
        forecast_stress(make_hourly_counts_df(spark, ten=series)).collect()
        == forecasts_df.filter("junction_name = 'ten'").collect()
    )


def test_long_series_forecasts_are_close_to_historical_mean(spark, data_root):
    forecasts = (
        forecast_junction_stress(spark, str(data_root / "sf0.01"))
        .filter("data_hours >= 300")
        .collect()
    )
    abs_deviations = [
        abs(row.predicted_stress_next_h - row.historical_mean_stress)
        for row in forecasts
    ]
    assert 0.001 < np.mean(abs_deviations) < 0.05


def test_backtest_holds_out_last_20_percent_and_normalizes_by_training_max(spark):
    rows = backtest_stress(
        make_hourly_counts_df(
            spark, level=[2] * 10 + [4, 1], short=[1] * 11, rhythm=[5, 1] * 200
        )
    ).collect()
    flat_result, periodic_result = sorted(rows)
    assert flat_result[:3] == ("level", 10, 2)
    assert flat_result[4:] == pytest.approx(
        [np.sqrt(1.25 / 2), np.sqrt(3.25 / 2), np.sqrt(1.25 / 2)]
    )
    assert (
        periodic_result.model_rmse
        < 0.5 * periodic_result.train_mean_rmse
        < periodic_result.smoothing_rmse
        < periodic_result.last_hour_rmse
    )


def test_backtest_rmse_is_comparable_to_training_mean_baseline(spark, data_root):
    backtest_pdf = (
        backtest_junction_stress(spark, str(data_root / "sf0.01"))
        .filter("train_hours >= 300")
        .toPandas()
    )
    assert (
        backtest_pdf["train_mean_rmse"].mean()
        != backtest_pdf["model_rmse"].mean()
        <= 1.1 * backtest_pdf["train_mean_rmse"].mean()
    )
