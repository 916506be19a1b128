"""Check that approximate and randomized queries stay within their error bounds."""

import numpy as np
import pytest

from kerbflow.operators.hotspots import with_tiers
from kerbflow.plans import hotspots
from kerbflow.plans.definitions import build_relation_sql
from tests.comparison import run_sql
from tests.samples import values


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def exact(relation_name, data_dir):
    return run_sql(build_relation_sql(relation_name), data_dir).to_pandas()


def test_exact_tiers_use_interpolated_percentiles(spark):
    cells_df = spark.createDataFrame(
        [(2.0**n / 100,) for n in range(6)], ["hotspot_score"]
    )
    assert values(with_tiers(cells_df), "tier", "hotspot_score") == ["Low"] * 3 + [
        "Medium",
        "High",
        "Critical",
    ]


def test_approx_tier_thresholds_are_observed_scores_within_rank_error(spark, data_dir):
    cells_pdf = hotspots.approx_hotspot_tiers(spark, data_dir).toPandas()
    scores = np.sort(cells_pdf["hotspot_score"])
    np.testing.assert_array_equal(
        scores, np.sort(exact("rank_repeat_hotspots", data_dir)["hotspot_score"])
    )
    for column, probability in (
        ("cut_medium", 0.5),
        ("cut_high", 0.8),
        ("cut_critical", 0.95),
    ):
        (threshold,) = cells_pdf[column].unique()
        ranks = np.flatnonzero(scores == threshold) + 1
        assert np.abs(ranks - probability * len(scores)).min() <= 1 + len(scores) / 1000
    assert (
        (cells_pdf["tier"] == "Critical")
        == (cells_pdf["hotspot_score"] >= cells_pdf["cut_critical"])
    ).all()


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        f"""SELECT police_station, date_trunc('week', created_at)::DATE AS week_start, count(*) AS records,
                count(DISTINCT ticket_id) AS tickets,
                count(DISTINCT (latitude / 0.001)::BIGINT || ':' || (longitude / 0.001)::BIGINT) AS cells
            FROM ({build_relation_sql("dated_tickets")}) WHERE police_station IS NOT NULL
            GROUP BY police_station, ROLLUP (week_start)""",
        data_dir,
    )
    expected = {row[:2]: row[2:] for row in zip(*exact_counts.to_pydict().values())}
    estimated = {
        row[:2]: row[2:]
        for row in hotspots.approx_station_coverage(spark, data_dir).collect()
    }
    assert estimated.keys() == expected.keys()
    for group, (record_count, *distinct_counts) in estimated.items():
        assert (record_count, distinct_counts) == (
            expected[group][0],
            pytest.approx(expected[group][1:], rel=0.05),
        )
