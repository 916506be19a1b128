"""Dashboard KPIs, charts and leaderboards, computed from a refreshed output folder without training any models."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.jobs.outputs import OutputFolder
from kerbflow.operators import (
    attribution,
    dashboard,
    economics,
    graph,
    hotspots,
    stress,
)
from kerbflow.runtime import run_concurrently
from kerbflow.settings import DEFAULTS, Settings
from kerbflow.sources.schemas import SAVED_FILTERS_SCHEMA, to_ddl
from kerbflow.sources.tables import create_small_dataframe, write_table


class View(NamedTuple):
    """A view definition: its builder function, its inputs (output names, `filters` or `settings`) and key columns."""

    make: Callable[..., DataFrame]
    reads: tuple[str, ...]
    key: tuple[str, ...] = ()


def _score_histograms(attribution_df: DataFrame, anomalies: DataFrame) -> DataFrame:
    return dashboard.score_histograms(
        validation_proba=attribution_df, anomaly_score=anomalies
    )


def _roi_totals(roi: DataFrame, scored: DataFrame, settings: Settings) -> DataFrame:
    counts = scored.agg(
        F.count_if("validated").alias("validated_count"),
        F.count("*").alias("violation_count"),
    )
    return economics.total_returns(
        roi, economics.collection_rate(counts, settings.economics)
    )


def _leaderboards(
    learned: DataFrame, priorities: DataFrame, roi: DataFrame
) -> DataFrame:
    return dashboard.junction_leaderboards(
        stress.stress_levels(learned), priorities, roi
    )


VIEWS: Mapping[str, View] = {
    "overview_kpis": View(
        dashboard.overview, ("scored", "stress", "anomalies", "hotspots")
    ),
    "violations_by_hour": View(
        dashboard.violations_by_hour, ("scored",), ("hour_ist",)
    ),
    "top_vehicle_types": View(
        dashboard.top_vehicle_types, ("scored",), ("vehicle_type",)
    ),
    "top_stations": View(dashboard.top_stations, ("scored",), ("police_station",)),
    "impact_histogram": View(dashboard.impact_histogram, ("scored",), ("bin",)),
    "impact_heatmap": View(dashboard.impact_heatmap, ("scored",), ("day_of_week",)),
    "saved_filter_totals": View(
        dashboard.filter_totals, ("scored", "filters"), ("filter_id",)
    ),
    "model_score_histograms": View(
        _score_histograms, ("attribution", "anomalies"), ("score_name", "bin")
    ),
    "forecast_by_hour": View(
        dashboard.forecast_by_hour, ("attribution",), ("hour_ist",)
    ),
    "congestion_driver_counts": View(
        attribution.driver_counts, ("attribution",), ("driver",)
    ),
    "attribution_leaders": View(
        dashboard.attribution_leaders, ("attribution",), ("board", "position")
    ),
    "anomalies_by_hour": View(
        partial(dashboard.anomaly_summary, by=["hour_ist"]),
        ("anomalies",),
        ("hour_ist",),
    ),
    "top_anomalous_junctions": View(
        dashboard.top_anomalous_junctions, ("anomalies",), ("position",)
    ),
    "top_anomalous_records": View(
        dashboard.top_anomalous_records, ("anomalies",), ("position",)
    ),
    "hotspot_tier_summary": View(hotspots.tier_summary, ("hotspots",), ("tier",)),
    "roi_totals": View(_roi_totals, ("roi", "scored", "settings")),
    "stress_tier_counts": View(stress.tier_counts, ("stress",), ("tier",)),
    "junction_leaderboards": View(
        _leaderboards, ("stress", "priorities", "roi"), ("board", "position")
    ),
    "spillover_graph_summary": View(graph.graph_summary, ("graph_nodes",)),
    "priority_roi_quadrants": View(economics.quadrants, ("roi",), ("junction_name",)),
}


def compute_view(
    name: str,
    folder: OutputFolder,
    filters: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute one of the `VIEWS`. Raises an error naming the output if a required one is missing or incomplete."""
    return _make(name, _load_sources([name], folder, filters, settings))


def publish_views(
    folder: OutputFolder,
    filters: DataFrame | None,
    target_path: str,
    names: Collection[str] = tuple(VIEWS),
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Overwrite each named view's table under `target_path`. Nothing is written if a required output is missing."""
    sources = _load_sources(names, folder, filters, settings)

    def write_view(name: str) -> DataFrame:
        return write_table(_make(name, sources), f"{target_path}/{name}")

    names = list(dict.fromkeys(names))
    return dict(
        zip(
            names,
            run_concurrently(
                folder.spark, [partial(write_view, name) for name in names]
            ),
        )
    )


def unpivot_views(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot published views into one long-format table, with a row per non-key value stored as a number or text."""

    def to_value_struct(column: str, is_text: bool) -> Column:
        number, text = (
            (F.lit(None), F.col(column)) if is_text else (F.col(column), F.lit(None))
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            number.cast("double").alias("number_value"),
            text.cast("string").alias("text_value"),
        )

    def unpivot_view(name: str, table: DataFrame) -> DataFrame:
        key = VIEWS[name].key
        row_key = F.concat_ws(
            "|",
            *(
                F.coalesce(F.col(column).cast("string"), F.lit("null"))
                for column in key
            ),
        )
        values = [
            to_value_struct(column, dtype == "string")
            for column, dtype in table.dtypes
            if column not in key
        ]
        return table.select(
            F.lit(name).alias("view_name"),
            row_key.alias("row_key"),
            F.inline(F.array(*values)),
        )

    return reduce(
        DataFrame.union, (unpivot_view(name, table) for name, table in tables.items())
    )


def _load_sources(
    names: Collection[str],
    folder: OutputFolder,
    filters: DataFrame | None,
    settings: Settings,
) -> dict:
    if unknown := set(names) - set(VIEWS):
        raise ValueError(
            f"Unknown views {sorted(unknown)}; choose from {', '.join(VIEWS)}"
        )
    empty_filters = create_small_dataframe(
        folder.spark, [], to_ddl(SAVED_FILTERS_SCHEMA)
    )
    provided = {
        "filters": empty_filters if filters is None else filters,
        "settings": settings,
    }
    required = dict.fromkeys(
        source
        for name in names
        for source in VIEWS[name].reads
        if source not in provided
    )
    return provided | {output: folder.read(output) for output in required}


def _make(name: str, sources: Mapping[str, object]) -> DataFrame:
    return VIEWS[name].make(*(sources[source] for source in VIEWS[name].reads))
