"""Tests for streaming queries with out-of-order input across multiple micro-batches and a restart."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.jobs.stages import write_anomalies
from kerbflow.plans import inputs
from kerbflow.sources import files
from kerbflow.streaming import events, live_tables
from kerbflow.streaming.feeds import FileStreamSource, await_all
from tests import samples
from tests.comparison import assert_matches_reference_sql, assert_same_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return samples.write_dirty_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run_with_restart(spark, data_dir, folder, tmp_path):
    """Process two files, delete the last batch's commit to simulate a crash, then add a third file and restart."""

    def write_input_file(table_name, file_index):
        arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        (tmp_path / table_name).mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(list(range(file_index, len(arrow_table), 3))),
            tmp_path / table_name / f"{file_index}.parquet",
        )
        return FileStreamSource(str(tmp_path / table_name), files_per_batch=1)

    def run(start_queries):
        for file_indices in ((0, 1), (2,)):
            for file_index in file_indices:
                uploads = write_input_file("violations", file_index)
                reviews = write_input_file("ticket_reviews", file_index)
            for commit_file in Path(folder.root).glob("_progress/**/commits/*1*"):
                commit_file.unlink()
            await_all(start_queries(uploads, reviews))

    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield run
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_hourly_counts(spark, data_dir, folder, run_with_restart):
    run_with_restart(
        lambda uploads, _: live_tables.start_hourly_counts(uploads, folder)
    )
    assert live_tables.get_hourly_table(folder).applied_batches() == ["0", "1", "2"]
    assert_matches_reference_sql(
        live_tables.get_hourly_table(folder).read(), "stream_hourly_counts", data_dir
    )
    quarantined_df = spark.read.parquet(folder.path("quarantine/undated_uploads"))
    null_timestamp_df = inputs.load_cleaned(spark, data_dir).filter(
        "created_at IS NULL"
    )
    assert_same_rows(
        quarantined_df.select("row_id"), null_timestamp_df.select("row_id")
    )


def test_junction_stress(data_dir, folder, run_with_restart):
    run_with_restart(
        lambda uploads, _: live_tables.start_junction_stress(uploads, folder)
    )
    assert_matches_reference_sql(
        live_tables.get_stress_table(folder).read(), "stream_junction_stress", data_dir
    )


def test_hotspot_cells(data_dir, folder, run_with_restart):
    run_with_restart(
        lambda uploads, _: live_tables.start_hotspot_cells(uploads, folder)
    )
    assert_matches_reference_sql(
        live_tables.get_cell_table(folder).read(), "stream_hotspot_cells", data_dir
    )


def test_distinct_tickets(spark, data_dir, folder, run_with_restart, tmp_path):
    run_with_restart(lambda uploads, _: events.start_distinct_tickets(uploads, folder))
    pq.write_table(
        pq.read_table(f"{data_dir}/violations.parquet"),
        tmp_path / "violations" / "again.parquet",
    )
    await_all(
        events.start_distinct_tickets(
            FileStreamSource(str(tmp_path / "violations")), folder
        )
    )
    output_df = spark.read.parquet(folder.path(events.DISTINCT_TICKETS))
    assert_matches_reference_sql(output_df, "stream_distinct_tickets", data_dir)
    quarantined_df = spark.read.parquet(folder.path("quarantine/unnumbered_uploads"))
    assert (
        quarantined_df.count()
        == 2 * inputs.load_raw(spark, data_dir).filter("ticket_id IS NULL").count()
    )


def test_review_delays(spark, data_dir, folder, run_with_restart):
    run_with_restart(
        lambda uploads, reviews: events.start_review_delays(uploads, reviews, folder)
    )
    assert_matches_reference_sql(
        spark.read.parquet(folder.path(events.REVIEW_DELAYS)),
        "stream_review_delays",
        data_dir,
    )


def test_streaming_alerts_match_batch_anomalies(
    spark, data_dir, folder, run_with_restart
):
    anomalies_df = write_anomalies(inputs.load_scored(spark, data_dir), folder).filter(
        "is_anomaly"
    )
    run_with_restart(lambda uploads, _: events.start_anomaly_alerts(uploads, folder))
    alerts_df = spark.read.parquet(folder.path(events.ALERTS))
    assert alerts_df.count() > 0
    assert_same_rows(
        alerts_df.select(*events.ALERT_COLUMNS),
        anomalies_df.select(*events.ALERT_COLUMNS),
    )


def test_ticket_deduplication_uses_single_stateful_operator(data_dir, folder):
    queries = events.start_distinct_tickets(
        FileStreamSource(f"{data_dir}/{{violations}}.parquet", state_partitions=2),
        folder,
    )
    await_all(queries)
    assert len(queries[0].lastProgress["stateOperators"]) == 1


def test_review_join_uses_no_state_store_and_emits_exactly_once_after_failure(
    spark, folder, tmp_path, monkeypatch
):
    def process_batch(file_index, **rows_by_table):
        for table_name, rows in rows_by_table.items():
            (tmp_path / table_name).mkdir(exist_ok=True)
            pq.write_table(
                samples.make_arrow_table(table_name, rows),
                tmp_path / table_name / f"{file_index}.parquet",
            )
        sources = (
            FileStreamSource(str(tmp_path / table_name), state_partitions=2)
            for table_name in ("violations", "ticket_reviews")
        )
        queries = events.start_review_delays(*sources, folder)
        await_all(queries)
        return queries[0].lastProgress

    early_review = samples.make_review(1, 1, 2, "1")
    late_review = samples.make_review(2, 0, 5, None)
    assert not process_batch(
        0, violations=samples.make_tickets([{}]), ticket_reviews=[early_review]
    )["stateOperators"]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "move_parts", lambda *args: 1 / 0)
        process_batch(
            1,
            violations=samples.make_tickets([{}], first_id=1),
            ticket_reviews=[early_review, late_review, late_review],
        )
    process_batch(2, ticket_reviews=[late_review])
    process_batch(3, ticket_reviews=[samples.make_review(3, None, 1, "1")])
    delays_df = spark.read.parquet(folder.path(events.REVIEW_DELAYS))
    assert sorted(delays_df.collect()) == [
        (0, 2, 0, "North", 5, None),
        (1, 1, 1, "North", 2, True),
    ]
