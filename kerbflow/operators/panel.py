"""Gap-filled hourly time series and history features for junctions with enough records to forecast.

Hours are indexed by `slot`, local hours since the epoch. Records are pre-aggregated by hour, so each
junction has at most one row per hour of the period, and all windows share one shuffle by junction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow.functions.numeric import ratio_or_zero, share
from kerbflow.functions.times import (
    epoch_hour_to_date,
    epoch_hour_to_hour_of_day,
    local_epoch_hour,
)
from kerbflow.operators.cleaning import has_junction
from kerbflow.operators.junctions import coordinate_sums
from kerbflow.operators.scoring import is_heavy
from kerbflow.runtime import materialize_as_table, compute_num_partitions
from kerbflow.settings import DEFAULTS, Settings

KEY = ("junction_name", "local_date", "local_hour")
DESCRIPTIVE = ("heavy_pct", "avg_weight", "lat", "lon")
LAGS = (1, 2, 24, 48, 168)
ROLLING_HOURS = (3, 6, 24, 48)
HISTORY_FEATURES = (
    *(f"lag{hours}" for hours in LAGS),
    *(f"roll{hours}" for hours in ROLLING_HOURS),
    "roll_std6",
    "ewm6",
    "lag168_roll3",
)
ACTIVE_HOURS = 24

_WEEK = 168
_DECAY = 5 / 7
_DECAY_BLOCK = 512
_NEGLIGIBLE = 1e-9
# Each task sorts its wide rows once per window spec and holds several sort buffers at a time.
_MAX_TASK_ROWS = 250_000


@dataclass(frozen=True)
class HourlyPanel:
    """The `observed` hourly aggregates of eligible junctions, with a slot range padded to full local days."""

    observed: DataFrame
    first_slot: int
    last_slot: int
    junctions: int
    observed_hours: int

    @classmethod
    def of(cls, records_df: DataFrame, settings: Settings = DEFAULTS) -> HourlyPanel:
        """Build the panel in a single pass over records that include the impact factor columns."""

        def first_non_null(column: str) -> Column:
            return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("row_id")))

        hourly_df = (
            records_df.filter(has_junction())
            .groupBy(
                "junction_name", local_epoch_hour(F.col("created_at")).alias("slot")
            )
            .agg(
                F.count("created_at").alias("violations"),
                share(is_heavy(settings.impact)).alias("heavy_pct"),
                F.avg("vehicle_weight").alias("avg_weight"),
                first_non_null("latitude").alias("lat"),
                first_non_null("longitude").alias("lon"),
                *coordinate_sums(),
            )
            .filter(F.col("violations") > 0)
        )
        observed_df = materialize_as_table(
            hourly_df.withColumn(
                "_total", F.sum("violations").over(Window.partitionBy("junction_name"))
            )
            .filter(F.col("_total") >= settings.forecast.min_records)
            .drop("_total")
        )
        min_slot, max_slot, *counts = observed_df.agg(
            F.min("slot"),
            F.max("slot"),
            F.count_distinct("junction_name"),
            F.count("*"),
        ).first()
        return cls(
            observed_df,
            (min_slot or 0) // 24 * 24,
            (max_slot or 0) // 24 * 24 + 23,
            *counts,
        )

    @property
    def dense_rows(self) -> int:
        """The row count of the `dense` panel, which may far exceed the number of observed hours."""
        return self.junctions * (self.last_slot - self.first_slot + 1)

    @property
    def recent_partitions(self) -> int:
        """The number of partitions to use for the `recent` panel."""
        return self._partitions(
            min(self.dense_rows, self.observed_hours * (ACTIVE_HOURS + 1))
        )

    def dense(self) -> DataFrame:
        """Return one row per junction and hour, zero-filling counts and forward-filling `DESCRIPTIVE` columns.

        Each observed hour is exploded across the gap after it, and a junction's first observation is also
        back-filled to the start of the panel. This avoids a join with a calendar table.
        """
        start = F.when(
            F.row_number().over(_junction_window()) == 1, self.first_slot
        ).otherwise(F.col("slot"))
        return self._stretched(
            start, self._end_of_gap(), self._partitions(self.dense_rows)
        )

    def recent(self) -> DataFrame:
        """Return the `dense` rows at or up to `ACTIVE_HOURS` after a violation, without generating the rest."""
        end = F.least(self._end_of_gap(), F.col("slot") + ACTIVE_HOURS)
        return self._stretched(F.col("slot"), end, self.recent_partitions)

    def coming_hour(self) -> DataFrame:
        """Return each junction's `with_history` features for the hour after the panel's latest violation."""
        next_slot = F.lit((self.observed.agg(F.max("slot")).first()[0] or 0) + 1).cast(
            "long"
        )
        next_hour_df = self.observed.select(
            "junction_name", next_slot.alias("slot")
        ).distinct()
        features_df = with_history(
            self.observed.unionByName(next_hour_df, allowMissingColumns=True),
            self.first_slot,
        )
        return features_df.filter(F.col("slot") == next_slot).withColumns(
            _slot_to_date_hour(next_slot)
        )

    def _partitions(self, num_rows: int) -> int:
        return compute_num_partitions(
            self.observed.sparkSession,
            num_rows,
            min_rows=10_000,
            max_rows=_MAX_TASK_ROWS,
        )

    def _end_of_gap(self) -> Column:
        return F.lead("slot", 1, self.last_slot + 1).over(_junction_window()) - 1

    def _stretched(self, start: Column, end: Column, num_partitions: int) -> DataFrame:
        """Explode each observed hour into slots `start` to `end`, by day first to keep arrays small for long gaps."""
        window = _junction_window()
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        filled_cols = [
            F.coalesce(
                F.last(name, True).over(_rows_up_to(window, 0)),
                F.first(name, True).over(full_window),
            ).alias(name)
            for name in DESCRIPTIVE
        ]
        slot = F.col("slot")
        intervals_df = self.observed.repartition(
            num_partitions, "junction_name"
        ).select(
            "junction_name",
            "violations",
            *filled_cols,
            slot.alias("observed_slot"),
            start.alias("start"),
            end.alias("end"),
        )
        days_df = intervals_df.withColumn(
            "day", F.explode(F.sequence("start", "end", F.lit(24)))
        )
        return days_df.withColumn(
            "slot", F.explode(F.sequence("day", F.least("end", F.col("day") + 23)))
        ).select(
            "junction_name",
            "slot",
            *(value.alias(name) for name, value in _slot_to_date_hour(slot).items()),
            F.when(slot == F.col("observed_slot"), F.col("violations"))
            .otherwise(0)
            .alias("violations"),
            *DESCRIPTIVE,
        )


def with_history(hourly_df: DataFrame, first_slot: int) -> DataFrame:
    """Add the `HISTORY_FEATURES` and the previous hour's vehicle mix, using only earlier hours.

    Window frames are range-based on `slot`, so empty hours need no rows. Rolling statistics are differences
    of cumulative sums, so a three-week window costs no more than a three-hour one. Windows are truncated
    at `first_slot`.
    """
    window = _junction_window()
    count = F.col("violations")
    elapsed_hours = F.col("slot") - first_slot
    # Keyed by column name so that a cumulative sum shared by several features is computed once.
    cumulative_sums: dict[str, Column] = {}

    def rolling_sum(length: int, offset: int = 0, power: int = 1) -> Column:
        sum_cols = []
        for lag in (offset + 1, offset + length + 1):
            preceding = window.rangeBetween(Window.unboundedPreceding, -lag)
            sum_cols.append(f"_sum{power}_{lag}")
            cumulative_sums[sum_cols[-1]] = F.coalesce(
                F.sum(count if power == 1 else count * count).over(preceding), F.lit(0)
            )
        return F.col(sum_cols[0]) - F.col(sum_cols[1])

    def rolling_mean(length: int, offset: int = 0) -> Column:
        return rolling_sum(length, offset) / F.greatest(
            F.least(elapsed_hours - offset, F.lit(length)), F.lit(1)
        )

    n = F.least(elapsed_hours, F.lit(6))
    variance = ratio_or_zero(
        n * rolling_sum(6, power=2) - rolling_sum(6) * rolling_sum(6), n * (n - 1)
    )
    weighted_mean = ratio_or_zero(
        F.col("_weighted") * (1 - _DECAY), 1 - F.pow(F.lit(_DECAY), elapsed_hours)
    )
    features = {
        **{f"lag{lag}": rolling_sum(1, offset=lag - 1) for lag in LAGS},
        **{f"roll{length}": rolling_mean(length) for length in ROLLING_HOURS},
        "roll_std6": F.sqrt(variance),
        "ewm6": F.when(weighted_mean >= _NEGLIGIBLE, weighted_mean).otherwise(0.0),
        "lag168_roll3": rolling_mean(3 * _WEEK, offset=_WEEK - 1),
        "prev_heavy_pct": F.lag("heavy_pct").over(window),
        "prev_avg_weight": F.lag("avg_weight").over(window),
    }
    sums_df = _with_weighted_sum(hourly_df).withColumns(cumulative_sums)
    return sums_df.select(
        *hourly_df.columns, *(value.alias(name) for name, value in features.items())
    )


def daily_ranks(dense_df: DataFrame) -> DataFrame:
    """Compute `count_rank`, the percentile rank of each count among all junction-hours of the same day.

    Ties get their average rank. Ranks are computed from each day's distinct counts to avoid sorting all
    of its rows. Only rows with a violation in that hour or the previous 24 are returned.
    """
    day_window = Window.partitionBy("local_date")
    cumulative_count = F.sum("ties").over(
        _rows_up_to(day_window.orderBy("violations"), 0)
    )
    ranks_df = (
        dense_df.groupBy("local_date", "violations")
        .agg(F.count("*").alias("ties"))
        .withColumn(
            "count_rank",
            (cumulative_count - (F.col("ties") - 1) / 2)
            / F.sum("ties").over(day_window),
        )
    )
    last_active_slot = F.max(F.when(F.col("violations") > 0, F.col("slot"))).over(
        _rows_up_to(_junction_window(), 0)
    )
    return (
        dense_df.withColumn("quiet_hours", F.col("slot") - last_active_slot)
        .filter(F.col("quiet_hours") <= 24)
        .join(ranks_df, ["local_date", "violations"])
        .select(*KEY, "violations", "count_rank")
    )


def _with_weighted_sum(hourly_df: DataFrame) -> DataFrame:
    """Add `_weighted`, the exponentially weighted sum of earlier counts, decaying by `_DECAY` per hour.

    Dividing counts by their decay factor from a fixed origin reduces this to a cumulative sum. The origin
    resets every `_DECAY_BLOCK` hours to avoid overflow, and each block carries over the previous block's
    total. Older blocks have decayed far below double precision and are ignored.
    """
    block_id = F.floor(F.col("slot") / _DECAY_BLOCK)
    block_window = Window.partitionBy("junction_name", block_id).orderBy("slot")
    scaled_count = F.col("violations") / F.col("_fade")
    block_gap = block_id - F.lag(block_id).over(_junction_window())
    prev_block_total = F.when(
        block_gap == 1,
        F.lag(F.col("_in_block") + scaled_count).over(_junction_window()),
    )
    carryover = F.coalesce(
        F.last("_handed_over", True).over(_rows_up_to(_junction_window(), 0)),
        F.lit(0.0),
    )
    return (
        hourly_df.withColumn(
            "_fade", F.pow(F.lit(_DECAY), F.pmod("slot", F.lit(_DECAY_BLOCK)))
        )
        .withColumn(
            "_in_block",
            F.coalesce(
                F.sum(scaled_count).over(_rows_up_to(block_window, -1)), F.lit(0.0)
            ),
        )
        .withColumn("_handed_over", prev_block_total.when(block_gap > 1, 0.0))
        .withColumn(
            "_weighted",
            (F.col("_in_block") + carryover * _DECAY**_DECAY_BLOCK)
            * F.col("_fade")
            / _DECAY,
        )
    )


def _slot_to_date_hour(slot: Column) -> dict[str, Column]:
    return {
        "local_date": epoch_hour_to_date(slot),
        "local_hour": epoch_hour_to_hour_of_day(slot),
    }


def _junction_window() -> WindowSpec:
    return Window.partitionBy("junction_name").orderBy("slot")


def _rows_up_to(window: WindowSpec, end_offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end_offset)
