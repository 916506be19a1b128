import numpy as np
import pytest

from kerbflow.models.calibration import Calibration
from kerbflow.operators import classification_metrics as metrics
from kerbflow.operators.cleaning import clean
from kerbflow.operators.validation_features import backtest_rates
from kerbflow.plans.validation import (
    calibrate_validation_rates,
    station_hour_validation_rates,
)
from tests.samples import make_raw_df, values

EXAMPLE = [(0.1, False), (0.35, True), (0.4, False), (0.8, True)]


def make_labelled_df(spark, scores_and_labels):
    return spark.createDataFrame(scores_and_labels, "p double, validated boolean")


def test_probability_metrics_match_known_values(spark):
    row = metrics.probability_metrics(
        metrics.score_counts(make_labelled_df(spark, EXAMPLE), "p")
    ).first()
    assert tuple(row) == pytest.approx(
        (4, 0.5, 0.75, 5 / 6, (0.01 + 0.4225 + 0.16 + 0.04) / 4)
    )


def test_roc_auc_equals_fraction_of_concordant_pairs(spark, many_partitions):
    rng = np.random.default_rng(0)
    scores = rng.random(400).round(2)
    labels = rng.random(400) < scores
    score_diffs = np.subtract.outer(scores[labels], scores[~labels])
    counts_df = metrics.score_counts(
        make_labelled_df(spark, list(zip(scores.tolist(), labels.tolist()))), "p"
    )
    assert metrics.probability_metrics(counts_df).first().roc_auc == pytest.approx(
        (np.sign(score_diffs).mean() + 1) / 2
    )


def test_metrics_handle_single_class_and_empty_input(spark):
    single_class = metrics.probability_metrics(
        metrics.score_counts(make_labelled_df(spark, [(0.5, False)]), "p")
    ).first()
    assert tuple(single_class) == (1, 0.0, None, None, 0.25)
    sweep_df = metrics.threshold_sweep(
        metrics.score_counts(make_labelled_df(spark, []), "p")
    )
    assert values(sweep_df, "macro_f1", "threshold_pct") == [0.0] * 70
    assert values(sweep_df.filter("is_best"), "threshold_pct", "threshold_pct") == [20]


def test_score_equal_to_threshold_is_predicted_positive(spark):
    metrics_df = metrics.metrics_at_threshold(
        metrics.score_counts(make_labelled_df(spark, EXAMPLE), "p"), 35
    )
    assert metrics_df.select(*metrics.CONFUSION).first() == (2, 1, 0, 1)


def test_backtest_rates_are_smoothed_without_label_leakage(spark):
    train_rows = [("A", "1"), ("A", "1"), ("A", "0"), ("B", "0")]
    overrides = [
        {"police_station": station, "data_sent_to_scita": flag}
        for station, flag in train_rows
    ]
    overrides += [
        {"police_station": "B", "month": 3},
        {"police_station": "C", "month": 4},
    ]
    rates = values(backtest_rates(clean(make_raw_df(spark, overrides))), "rate")
    assert rates == pytest.approx([12 / 23] * 3 + [10 / 21] * 2 + [0.5])


def test_calibration_interpolates_and_clips_out_of_range_scores(spark):
    test_df = make_labelled_df(spark, [(p, None) for p in (None, 0.0, 0.4, 0.6, 2.0)])
    calibrated = values(
        Calibration.fit(make_labelled_df(spark, EXAMPLE), "p").apply(test_df, "q"),
        "q",
        "p",
    )
    assert calibrated == [None, 0.0, 0.5, pytest.approx(0.75), 1.0]
    assert (
        values(
            Calibration.fit(make_labelled_df(spark, []), "p").apply(test_df, "q"),
            "q",
            "p",
        )
        == [None] * 5
    )


def test_calibrated_rates_match_isotonic_minimax_solution(
    spark, data_root, many_partitions
):
    data_dir = str(data_root / "sf0.01")
    holdout_pdf = (
        station_hour_validation_rates(spark, data_dir)
        .filter("period = 'holdout'")
        .toPandas()
    )
    groups = holdout_pdf.groupby("rate")["validated"].agg(["sum", "count"])
    cum_positives, cum_counts = (
        np.append(0, groups[name].cumsum()) for name in ("sum", "count")
    )
    fitted = [
        max(
            min(
                (cum_positives[k + 1 :] - cum_positives[start])
                / (cum_counts[k + 1 :] - cum_counts[start])
            )
            for start in range(k + 1)
        )
        for k in range(len(groups))
    ]
    result_pdf = calibrate_validation_rates(spark, data_dir).toPandas()
    assert set(result_pdf["period"]) == {"holdout", "pending"}
    np.testing.assert_allclose(
        result_pdf["calibrated"],
        np.interp(result_pdf["rate"], groups.index, fitted),
        rtol=1e-9,
    )
