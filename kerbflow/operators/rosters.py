"""Build shift rosters by assigning the top-priority junctions to staffing plans."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.functions.numeric import round_even
from kerbflow.operators.junctions import home_stations
from kerbflow.operators.ranking import top_per_group
from kerbflow.settings import DAY_NAMES
from kerbflow.sources.schemas import SHIFT_TEMPLATES_SCHEMA, to_ddl
from kerbflow.sources.tables import create_small_dataframe

SHIFT_COLUMNS = (
    "slot_id",
    "plan_name",
    "day_name",
    "shift_name",
    "shift_hours",
    "officer_count",
    "is_peak",
)
MAX_BROADCAST_SHIFTS = 10_000


class Shift(NamedTuple):
    name: str
    hours: str
    weekday_officers: int
    weekend_officers: int
    zones: int
    weekday_peak: bool


# The standard staffing plan, repeated on every day of the week.
STANDARD_SHIFTS = (
    Shift("Morning", "06:00–14:00", 3, 3, 5, False),
    Shift("Afternoon", "14:00–22:00", 4, 4, 8, True),
    Shift("Night", "22:00–06:00", 2, 1, 3, False),
)


def standard_template(spark: SparkSession) -> DataFrame:
    """Build the standard staffing plan with the `shift_templates` table schema."""
    rows = []
    for day in DAY_NAMES:
        is_weekday = day in DAY_NAMES[:5]
        for shift in STANDARD_SHIFTS:
            officer_count = (
                shift.weekday_officers if is_weekday else shift.weekend_officers
            )
            is_peak = shift.weekday_peak and is_weekday
            rows.append(
                (
                    len(rows) + 1,
                    "standard",
                    day,
                    shift.name,
                    shift.hours,
                    officer_count,
                    shift.zones,
                    is_peak,
                )
            )
    return create_small_dataframe(spark, rows, to_ddl(SHIFT_TEMPLATES_SCHEMA))


def area_roster(ranked_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Assign the area-wide top `zone_count` junctions to each shift in `template_df`."""
    top_junctions = (
        _top_junction_names(ranked_df, template_df, by=()).select("leaders").scalar()
    )
    return template_df.select(*SHIFT_COLUMNS, _zones_assigned(top_junctions))


def territory_rosters(ranked_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Return one row per station and template shift, assigned that station's top `zone_count` junctions."""
    territories_df = _top_junction_names(
        ranked_df.dropna(subset="police_station"), template_df, by=("police_station",)
    )
    shifts_df = with_shifts(territories_df, template_df)
    return shifts_df.select(
        "police_station", *SHIFT_COLUMNS, _zones_assigned(F.col("leaders"))
    )


def stations(records: DataFrame) -> DataFrame:
    """Return the stations with a territory, i.e. those that issue the most tickets at one or more junctions."""
    return home_stations(records).select("police_station").dropna().distinct()


def with_shifts(territories_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Cross join the territories with the shifts in `template_df` to form a roster.

    Small templates, the usual case, are broadcast to every task as a scalar subquery.
    """
    shifts_df = template_df.select(*SHIFT_COLUMNS, "zone_count")
    if shifts_df.count() > MAX_BROADCAST_SHIFTS:
        return territories_df.crossJoin(shifts_df)
    shifts_array = shifts_df.agg(F.collect_list(F.struct("*"))).scalar()
    return territories_df.withColumn("_shifts", shifts_array).select(
        *territories_df.columns, F.inline("_shifts")
    )


def summary_figures() -> list[Column]:
    """Return roster aggregates: shift count, mean officers per shift and peak shift count."""
    return [
        F.count("*").alias("total_weekly_shifts"),
        round_even(F.avg("officer_count"), 1).alias("avg_officers_per_shift"),
        F.count_if("is_peak").alias("peak_coverage_shifts"),
    ]


def staffing_grid(roster: DataFrame) -> DataFrame:
    """Sum the officers needed per plan and shift, pivoted to one column per day."""
    officer_count = F.col("officer_count")
    return roster.groupBy("plan_name", "shift_name").agg(
        *(
            F.sum(F.when(F.col("day_name") == day, officer_count)).alias(day.lower())
            for day in DAY_NAMES
        ),
        F.count("*").alias("shifts"),
        F.count_if("is_peak").alias("peak_shifts"),
        F.avg(officer_count).alias("avg_officers"),
    )


def _top_junction_names(
    ranked_df: DataFrame, template_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Collect each group's junction names in priority order, up to the template's maximum `zone_count`."""
    max_zones = max(template_df.agg(F.max("zone_count")).first()[0] or 1, 1)
    names = F.sort_array(F.collect_list(F.struct("place", "junction_name"))).getField(
        "junction_name"
    )
    return (
        top_per_group(ranked_df, by, ["priority_rank"], max_zones, "place")
        .groupBy(*by)
        .agg(names.alias("leaders"))
    )


def _zones_assigned(top_junctions: Column) -> Column:
    return F.slice(top_junctions, 1, F.greatest("zone_count", F.lit(0))).alias(
        "zones_assigned"
    )
