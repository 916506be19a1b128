"""Tests for CSV export ingestion. The malformed lines are synthetic test data."""

import csv
import gzip

import pytest
from kerbflow.jobs.refresh import refresh
from kerbflow.operators.cleaning import clean
from kerbflow.operators.scoring import score
from kerbflow.plans import intake
from tests.comparison import assert_same_rows
from tests.samples import HEADER, make_export_line, make_df, values


def test_ingest_query_scores_exactly_the_valid_lines(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    valid_df = intake.read_export_files(spark, data_dir).filter("status = 'ok'")
    result_df = intake.ingest_and_score_exports(spark, data_dir)
    assert values(result_df, "record_id", "line_id") == list(range(valid_df.count()))
    result_df = result_df.drop("record_id")
    assert_same_rows(result_df, score(clean(valid_df)).select(*result_df.columns))


def test_csv_refresh_scores_or_quarantines_every_line(spark, folder, tmp_path):
    lines = [make_export_line(ticket_id=n) for n in range(104)]
    malformed = {
        3: make_export_line(junction_name='"never closed'),
        50: lines[50][:30],
        70: HEADER,
        90: 'stray" quote',
    }
    (tmp_path / "all.csv").write_text(
        "\n".join([HEADER, *(malformed.get(n, line) for n, line in enumerate(lines))])
    )
    refresh(str(tmp_path / "all.csv"), folder, only=["score"], input_format="csv")
    assert values(folder.read("scored"), "ticket_id") == [
        n for n in range(104) if n not in malformed
    ]
    assert values(
        spark.read.parquet(folder.path("quarantine/export_lines")), "line", "line_id"
    ) == [*malformed.values()]
