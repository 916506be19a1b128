"""Tests for upserting small batches into a large table without shuffling the table."""

from pyspark.sql import functions as F
from kerbflow.sources import upserts
from kerbflow.sources.upserts import UpsertTable
from tests.samples import collect_as_dict


def test_large_table_bulk_loads_without_shuffle_and_prefilters_merge_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "_MAX_SHUFFLED_BYTES", 0)
    table = UpsertTable(spark, str(tmp_path), ["id"], parts=4)
    table.upsert(
        spark.range(0, 5000, 1, 2).withColumn("value", F.lit(0)), "start", bulk=True
    )
    assert len(table.read().inputFiles()) == 2 * 4
    updates_df = spark.range(0, 5100, 50).withColumn("value", F.lit(1))
    assert 100 <= table.read_matching(updates_df).count() < 200
    table.upsert(updates_df, "changes")
    expected_updates = dict.fromkeys(range(0, 5100, 50), 1)
    assert (
        collect_as_dict(table.read(), "id", "value")
        == dict.fromkeys(range(5000), 0) | expected_updates
    )
    assert (
        collect_as_dict(table.read_matching(updates_df), "id", "value").items()
        >= expected_updates.items()
    )
