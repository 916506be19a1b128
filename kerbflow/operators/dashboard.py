"""Datasets for the dashboard pages. `slice_records` can be applied before any record-level view."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.numeric import (
    SCORE_PLACES,
    exact_mean,
    to_fixed_point,
    round_even,
    share,
)
from kerbflow.operators.junctions import filter_with_centroid
from kerbflow.operators.ranking import top, top_per_group, with_position
from kerbflow.operators.sampling import generous_cut, random_order
from kerbflow.operators.statistics import histogram
from kerbflow.runtime import broadcast_if_small, materialize, materialize_as_table
from kerbflow.settings import DAY_NAMES

DEFAULT_VEHICLE_CHOICES = 6
HOURS = range(24)
HISTOGRAM_BINS = {"cis": 60, "validation_proba": 50, "anomaly_score": 60}
MAP_SAMPLE_ROWS = 8000
MAP_COLUMNS = (
    "row_id",
    "latitude",
    "longitude",
    "junction_name",
    "vehicle_type",
    "hour_ist",
    "cis",
)

_FILTER_FIELDS = ["hour_ist", "weekend", "vehicle_type"]


def overview(
    scored: DataFrame, stress: DataFrame, anomalies: DataFrame, hotspots: DataFrame
) -> DataFrame:
    """Return one row of KPIs for the overview page."""
    metrics = scored.agg(
        F.count("*").alias("total_violations"),
        F.min("cis").alias("min_cis"),
        exact_mean("cis").alias("avg_cis"),
        F.max("cis").alias("max_cis"),
        (100 * F.avg("peak_hour")).alias("peak_share_pct"),
    )
    return metrics.select(
        "total_violations",
        stress.agg(F.count_distinct("junction_name")).scalar().alias("named_junctions"),
        *metrics.columns[1:],
        hotspots.agg(F.count_if(F.col("tier") == "Critical"))
        .scalar()
        .alias("critical_hotspots"),
        anomalies.agg(100 * share(F.col("is_anomaly")))
        .scalar()
        .alias("anomaly_rate_pct"),
    )


def violations_by_hour(records: DataFrame) -> DataFrame:
    """Count violations by device-reported hour of day."""
    return (
        records.filter(F.isnotnull("hour_ist"))
        .groupBy("hour_ist")
        .agg(F.count("*").alias("violations"))
    )


def impact_heatmap(scored: DataFrame) -> DataFrame:
    """Pivot mean impact into one row per day of the week and one column per hour, `h00` to `h23`."""
    means = (
        scored.filter(
            F.col("day_of_week").isin(*DAY_NAMES)
            & F.col("hour_ist").between(HOURS[0], HOURS[-1])
        )
        .groupBy("day_of_week")
        .pivot("hour_ist", list(HOURS))
        .avg("cis")
        .toDF("day_of_week", *(f"h{hour:02d}" for hour in HOURS))
    )
    day_order = F.array_position(F.lit(list(DAY_NAMES)), F.col("day_of_week")) - 1
    return means.select(
        "day_of_week", day_order.cast("int").alias("day_order"), *means.columns[1:]
    )


def top_by_violations(
    records: DataFrame, by: str, count: int, *extra_aggs: Column
) -> DataFrame:
    """Return the top `count` non-null values of `by` by violation count, with any extra aggregates."""
    groups = (
        records.filter(F.isnotnull(by))
        .groupBy(by)
        .agg(F.count("*").alias("violations"), *extra_aggs)
    )
    return top(groups, [F.desc("violations"), by], count).select(
        by, "position", *groups.columns[1:]
    )


def top_vehicle_types(records: DataFrame) -> DataFrame:
    """Return the ten vehicle types with the most violations."""
    return top_by_violations(records, "vehicle_type", 10)


def top_stations(scored: DataFrame) -> DataFrame:
    """Return the ten stations with the most violations, including their mean impact."""
    return top_by_violations(
        scored, "police_station", 10, exact_mean("cis").alias("avg_cis")
    )


def impact_histogram(scored: DataFrame) -> DataFrame:
    """Compute a histogram of impact scores."""
    return histogram(scored, "cis", HISTOGRAM_BINS["cis"])


def score_histograms(**dfs_by_score: DataFrame) -> DataFrame:
    """Union the histograms for each `score_col=df` argument, labelled by `score_name`."""
    histograms = (
        histogram(df, score_col, HISTOGRAM_BINS[score_col]).select(
            F.lit(score_col).alias("score_name"), "*"
        )
        for score_col, df in dfs_by_score.items()
    )
    return reduce(DataFrame.unionByName, histograms)


def vehicle_type_options(records: DataFrame) -> DataFrame:
    """List distinct vehicle types alphabetically, flagging the first few as the filter's defaults."""
    options = with_position(
        records.select("vehicle_type").distinct(), ["vehicle_type"], "position"
    )
    position = F.col("position")
    return options.select(
        "vehicle_type",
        position.cast("int"),
        (position <= DEFAULT_VEHICLE_CHOICES).alias("is_default"),
    )


def default_vehicle_types(records: DataFrame) -> list[str]:
    """Return the vehicle types that `vehicle_type_options` flags as defaults."""
    vehicle_types = records.select("vehicle_type").distinct().orderBy("vehicle_type")
    return [row.vehicle_type for row in vehicle_types.take(DEFAULT_VEHICLE_CHOICES)]


def slice_records(
    records: DataFrame,
    vehicle_types: Sequence[str] = (),
    hour_range: tuple[int, int] = (HOURS[0], HOURS[-1]),
    day_type: str = "All",
) -> DataFrame:
    """Apply a dashboard filter. Empty `vehicle_types` matches all types; `day_type` is All, Weekday or Weekend."""
    if vehicle_types:
        records = records.filter(F.col("vehicle_type").isin(*vehicle_types))
    return records.filter(
        F.col("hour_ist").between(*hour_range) & _is_day_type(F.lit(day_type))
    )


def filter_totals(scored: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the record count and mean impact for each saved filter."""
    return (
        _with_matching_sums(filters, scored)
        .groupBy("filter_id")
        .agg(
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            (F.sum("cis_units") / (F.sum("records") * float(10**SCORE_PLACES))).alias(
                "avg_cis"
            ),
        )
    )


def sample_per_filter(
    scored: DataFrame, filters: DataFrame, size: int = MAP_SAMPLE_ROWS
) -> DataFrame:
    """Sample each saved filter's matches, returning `MAP_COLUMNS` for the rows `sample_rows` would select.

    Match counts set a per-filter threshold on the random key, so one scan yields few candidates per filter.
    """
    filter_keys = materialize_as_table(
        _with_matching_sums(filters, scored)
        .dropna(subset="records")
        .select(
            "filter_id",
            F.struct(*_FILTER_FIELDS).alias("cell"),
            F.sum("records").over(Window.partitionBy("filter_id")).alias("eligible"),
        )
    )
    any_vehicle = F.lit(None).cast("string").alias("vehicle_type")
    join_keys = F.array(
        F.struct(*_FILTER_FIELDS), F.struct(*_FILTER_FIELDS[:-1], any_vehicle)
    )
    records = scored.select(
        *MAP_COLUMNS,
        random_order("row_id").alias("draw"),
        F.explode(join_keys).alias("cell"),
    )
    joined = records.join(broadcast_if_small(filter_keys), "cell")
    target_rows = (
        filter_keys.dropDuplicates(["filter_id"])
        .agg(F.sum(F.least("eligible", F.lit(size))))
        .first()[0]
        or 0
    )
    candidate_size = size
    while True:
        candidates = joined.filter(
            F.col("draw") <= generous_cut(F.col("eligible"), candidate_size)
        )
        selected = top_per_group(
            candidates, ["filter_id"], ["draw", "row_id"], size, "place"
        )
        samples = materialize(selected.select("filter_id", *MAP_COLUMNS))
        if samples.count() >= target_rows:
            return samples
        candidate_size *= 4


def filter_by_tiers(
    hotspots: DataFrame, tiers: Sequence[str] = ("Critical", "High", "Medium")
) -> DataFrame:
    """Filter hotspots to the given tiers, or return all of them if `tiers` is empty."""
    return hotspots.filter(F.col("tier").isin(*tiers)) if tiers else hotspots


def leaderboard(
    junctions: DataFrame, board_name: str, score_col: str, count: int
) -> DataFrame:
    """Return the top junctions by `score_col`, ignoring floating-point noise and breaking ties by name."""
    order_by = [F.desc_nulls_last(round_even(F.col("score"), 12)), "junction_name"]
    top_junctions = top(
        junctions.select("junction_name", F.col(score_col).alias("score")),
        order_by,
        count,
    )
    return top_junctions.select(
        F.lit(board_name).alias("board"), "position", "junction_name", "score"
    )


def junction_leaderboards(
    stress: DataFrame, ranked: DataFrame, roi: DataFrame
) -> DataFrame:
    """Return the top junctions by stress, centrality, priority and ROI for the dashboard tables and maps."""
    leaderboards = (
        leaderboard(stress, "stress", "stress", 20),
        leaderboard(ranked, "centrality", "spillover_centrality", 20),
        leaderboard(ranked, "priority", "priority_score", 30),
        leaderboard(filter_with_centroid(ranked), "priority_map", "priority_score", 60),
        leaderboard(roi, "roi", "roi_ratio", 20),
    )
    return reduce(DataFrame.unionByName, leaderboards)


def attribution_leaders(attributed: DataFrame) -> DataFrame:
    """Return the top stations by mean validation probability and the top vehicle types by mean congestion."""
    stations = top_by_mean(
        attributed, "station_validation", "police_station", "validation_proba", 15
    )
    return stations.unionByName(
        top_by_mean(
            attributed, "vehicle_congestion", "vehicle_type", "congestion_pct", 12
        )
    )


def top_by_mean(
    records: DataFrame, board_name: str, by: str, value_col: str, count: int
) -> DataFrame:
    """Return the top `count` non-null groups by the mean of `value_col`, which must already be rounded."""
    groups = (
        records.filter(F.isnotnull(by))
        .groupBy(F.col(by).alias("group_name"))
        .agg(F.count("*").alias("records"), exact_mean(value_col).alias("mean_value"))
    )
    top_groups = top(
        groups, [F.desc(round_even(F.col("mean_value"), 9)), "group_name"], count
    )
    return top_groups.select(
        F.lit(board_name).alias("board"), "position", *groups.columns
    )


def forecast_by_hour(attributed: DataFrame) -> DataFrame:
    """Average the positive forecasts by reported hour. The mean is over records, so busy hours get more weight."""
    predicted = F.col("predicted_count")
    return (
        attributed.withColumn("forecast", F.when(predicted > 0, predicted))
        .groupBy(F.coalesce("hour_ist", F.lit(0)).alias("hour_ist"))
        .agg(
            F.count("*").alias("records"),
            F.count("forecast").alias("forecast_records"),
            exact_mean("forecast").alias("avg_predicted_count"),
        )
    )


def anomaly_summary(anomalies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the record count, anomaly count, anomaly rate and maximum score, overall or per group."""
    return anomalies.groupBy(*by).agg(
        F.count("*").alias("records"),
        F.count_if("is_anomaly").alias("anomalies"),
        share(F.col("is_anomaly")).alias("anomaly_rate"),
        F.max("anomaly_score").alias("max_score"),
    )


def top_anomalous_junctions(anomalies: DataFrame, count: int = 20) -> DataFrame:
    """Return the junctions with the most anomalies. The `NO_JUNCTION` placeholder is ranked too."""
    groups = (
        anomalies.filter("is_anomaly")
        .groupBy("junction_name")
        .agg(
            F.count("*").alias("anomalies"),
            exact_mean("anomaly_score").alias("avg_score"),
            exact_mean("cis").alias("avg_cis"),
        )
    )
    return top(groups, [F.desc("anomalies"), "junction_name"], count).select(
        "position", *groups.columns
    )


def top_anomalous_records(anomalies: DataFrame, count: int = 30) -> DataFrame:
    """Return the records with the highest anomaly scores for inspection."""
    records = anomalies.select(
        "row_id", "junction_name", "vehicle_type", "hour_ist", "cis", "anomaly_score"
    )
    return top(records, [F.desc("anomaly_score"), "row_id"], count).select(
        "position", *records.columns
    )


def _with_matching_sums(filters: DataFrame, scored: DataFrame) -> DataFrame:
    """Left-join each filter to its matching totals, grouped by `_FILTER_FIELDS`. Unmatched filters get nulls.

    Records are pre-aggregated once by hour and day type, with and without vehicle type. Each filter joins
    to the totals for its listed vehicle types, or to the all-vehicle rollup if it lists none.
    """
    vehicle_totals = scored.groupBy(*_FILTER_FIELDS).agg(
        F.count("*").alias("records"),
        F.sum(to_fixed_point(F.col("cis"))).alias("cis_units"),
    )
    totals = vehicle_totals.groupingSets(
        [_FILTER_FIELDS, _FILTER_FIELDS[:-1]], *_FILTER_FIELDS
    ).agg(F.sum("records").alias("records"), F.sum("cis_units").alias("cis_units"))
    criteria = filters.withColumn(
        "lists_none", F.coalesce(F.array_size("vehicle_types"), F.lit(0)) == 0
    )
    cond = (
        F.col("choice").eqNullSafe(F.col("vehicle_type"))
        & (F.col("lists_none") | F.col("choice").isNotNull())
        & F.col("hour_ist").between(
            F.coalesce("hour_from", F.lit(HOURS[0])),
            F.coalesce("hour_to", F.lit(HOURS[-1])),
        )
        & _is_day_type(F.col("day_type"))
    )
    return criteria.withColumn(
        "choice", F.explode_outer(F.array_distinct("vehicle_types"))
    ).join(totals, cond, "left")


def _is_day_type(day_type: Column) -> Column:
    weekend = F.col("weekend")
    return (
        F.when(day_type == "Weekday", weekend == 0)
        .when(day_type == "Weekend", weekend == 1)
        .otherwise(True)
    )
