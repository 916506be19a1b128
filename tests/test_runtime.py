"""Tests for physical query plans and cluster runtime helpers."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbflow import runtime
from kerbflow.operators.ranking import top_per_group
from kerbflow.plans import junctions
from kerbflow.runtime import (
    broadcast_if_small,
    run_concurrently,
    materialize_as_table,
    new_scratch_path,
    get_shared_dir,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    assert re.search(
        r"row_number\(\), 3, Partial",
        plan_of(top_per_group(df, ["group"], ["id"], 3, "place")),
    )


def test_broadcasts_lookup_only_within_size_limit(spark, many_partitions, plan_of):
    lookup_df = materialize_as_table(spark.range(1000))
    assert "BroadcastHashJoin" in plan_of(
        spark.range(10).join(broadcast_if_small(lookup_df), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(10).join(broadcast_if_small(lookup_df, limit_bytes=100), "id")
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "a")
    second_path = new_scratch_path(spark, "a")
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(4)]) == [
        0,
        1,
        2,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_steps_that_saturate_all_cores_run_sequentially(spark):
    assert [
        runtime.compute_concurrency(spark, row_count) for row_count in (0, 1000, 10**10)
    ] == [10, 10, 1]
