"""Incrementally updated streaming aggregates. Late records are always included, as there is no watermark.

Spark keeps the running aggregates in its state store and emits the keys that each micro-batch changed. These
rows are upserted under the batch ID, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.times import utc_week_start
from kerbflow.jobs.outputs import OutputFolder
from kerbflow.operators.cleaning import clean, has_timestamp
from kerbflow.operators.economics import with_fines
from kerbflow.operators.hotspots import CELL, with_grid_cells
from kerbflow.operators.scoring import is_heavy, with_impact_factors
from kerbflow.operators.stress import hourly_counts, smoothed_stress, stress_tier
from kerbflow.settings import DEFAULTS, Settings
from kerbflow.sources.schemas import RAW_VIOLATIONS_SCHEMA
from kerbflow.sources.upserts import UpsertTable
from kerbflow.streaming.feeds import FileStreamSource

_JUNCTION_HOUR_KEYS = ("junction_name", "hour_start")


def get_hourly_table(folder: OutputFolder) -> UpsertTable:
    """Return the table of violations, heavy vehicles and fines per junction and UTC hour."""
    return UpsertTable(
        folder.spark,
        folder.path("live_hourly_counts"),
        _JUNCTION_HOUR_KEYS,
        part_by=["hour_start"],
    )


def get_stress_table(folder: OutputFolder) -> UpsertTable:
    """Return the table of smoothed stress and stress tier per junction."""
    return UpsertTable(folder.spark, folder.path("live_stress"), ["junction_name"])


def get_cell_table(folder: OutputFolder) -> UpsertTable:
    """Return the table of violations and active weeks per grid cell."""
    return UpsertTable(folder.spark, folder.path("live_cells"), CELL)


def start_hourly_counts(
    uploads: FileStreamSource, folder: OutputFolder, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Upsert hourly aggregates into `live_hourly_counts` and quarantine rows without a valid timestamp."""
    records_df = clean(uploads.read(folder.spark, RAW_VIOLATIONS_SCHEMA))
    hourly_df = hourly_counts(
        with_fines(
            with_impact_factors(records_df, settings.impact), settings.economics
        ),
        F.count_if(is_heavy(settings.impact)).alias("heavy_vehicles"),
        F.sum("fine_amount").alias("fine_total"),
    )
    return [
        _start_upserts(
            uploads, hourly_df, get_hourly_table(folder), folder, "live_hourly_counts"
        ),
        uploads.append(
            records_df.filter(~has_timestamp()).select(*RAW_VIOLATIONS_SCHEMA),
            folder,
            "quarantine/undated_uploads",
        ),
    ]


def start_junction_stress(
    uploads: FileStreamSource, folder: OutputFolder
) -> list[StreamingQuery]:
    """Upsert each junction's smoothed stress into `live_stress`.

    A late record can insert an hour mid-series or raise the peak, which changes all subsequent weights.
    The hourly series are therefore stored too, and each micro-batch recomputes the affected junctions.
    """
    series_table = UpsertTable(
        folder.spark,
        folder.path("live_stress_hours"),
        _JUNCTION_HOUR_KEYS,
        part_by=["junction_name"],
    )

    def update_stress(changed_hours_df: DataFrame, batch_id: int) -> None:
        batch_key = str(batch_id)
        _upsert_batch(series_table, changed_hours_df, batch_key)
        changed_junctions_df = (
            series_table.written_by(batch_key).select("junction_name").distinct()
        )
        stress_df = smoothed_stress(
            series_table.read_around(changed_junctions_df).join(
                changed_junctions_df, "junction_name", "left_semi"
            )
        ).select(
            "junction_name",
            "stress",
            stress_tier(F.col("stress")).alias("tier"),
            "total_violations",
            "data_hours",
            "peak_count",
            "last_hour",
        )
        get_stress_table(folder).upsert(stress_df, batch_key)

    hourly_df = hourly_counts(clean(uploads.read(folder.spark, RAW_VIOLATIONS_SCHEMA)))
    return [
        uploads.start(
            hourly_df.writeStream.outputMode("update").foreachBatch(update_stress),
            folder,
            "live_stress",
        )
    ]


def start_hotspot_cells(
    uploads: FileStreamSource, folder: OutputFolder
) -> list[StreamingQuery]:
    """Upsert grid cell aggregates into `live_cells`. A cell's state grows by one date per active week, not per record."""
    cells_df = (
        with_grid_cells(clean(uploads.read(folder.spark, RAW_VIOLATIONS_SCHEMA)))
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("total_viol"),
            F.size(F.collect_set(utc_week_start(F.col("created_at"))))
            .cast("bigint")
            .alias("weeks_active"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    return [
        _start_upserts(uploads, cells_df, get_cell_table(folder), folder, "live_cells")
    ]


def _start_upserts(
    source: FileStreamSource,
    aggregates_df: DataFrame,
    table: UpsertTable,
    folder: OutputFolder,
    name: str,
) -> StreamingQuery:
    writer = aggregates_df.writeStream.outputMode("update")
    return source.start(
        writer.foreachBatch(
            lambda batch_df, batch_id: _upsert_batch(table, batch_df, str(batch_id))
        ),
        folder,
        name,
    )


def _upsert_batch(table: UpsertTable, batch_df: DataFrame, batch_key: str) -> None:
    if batch_key in table.applied_batches():
        # Spark only commits a batch's state once the batch is fully consumed, even on replay.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.upsert(batch_df, batch_key)
