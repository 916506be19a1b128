import json
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kerbflow.jobs.outputs import MissingOutputError
from kerbflow.sources import files
from kerbflow.sources.graphs import (
    NODE_ATTRIBUTES_SCHEMA,
    read_node_link,
    write_node_link,
)
from kerbflow.sources.reports import read_csv, write_csv
from kerbflow.sources.schemas import to_ddl
from kerbflow.sources.tables import write_table
from kerbflow.sources.upserts import UpsertTable
from tests.comparison import assert_same_rows
from tests.samples import collect_as_dict


def test_csv_report_round_trips(spark, tmp_path, many_partitions):
    schema = {"name": "string", "rank": "bigint", "score": "double"}
    names = ["a,b", 'say "hi"', " padded\t", "", None, "two\nlines", "cr\r\nlf", "cr\r"]
    names += ["ಮಾರ್ಗ", "\\", '""', "#1", "null"]
    rows = [
        (name, rank, rank / 3 if rank % 2 else None) for rank, name in enumerate(names)
    ]
    write_csv(
        spark.createDataFrame(rows, to_ddl(schema)),
        str(tmp_path / "report"),
        schema,
        "rank",
    )
    assert (
        read_csv(spark, str(tmp_path / "report"), schema).orderBy("rank").collect()
        == rows
    )


def test_csv_part_files_have_headers_and_are_globally_sorted(
    spark, tmp_path, many_partitions
):
    schema = {"id": "bigint", "note": "string"}
    df = spark.range(50).repartition(4).withColumn("note", F.lit(None).cast("string"))
    write_csv(df, str(tmp_path / "report"), schema, "id")
    parts = [
        part.read_text().splitlines()
        for part in sorted((tmp_path / "report").glob("*.csv"))
    ]
    assert {part[0] for part in parts} == {"id,note"}
    assert [line for part in parts for line in part[1:]] == [f"{n}," for n in range(50)]


@pytest.mark.parametrize("count", [0, 1, 30])
def test_graph_export_forms_one_json_document_and_round_trips(
    spark, tmp_path, many_partitions, count
):
    nodes_df = spark.createDataFrame(
        [
            (f'J\n"{n}"', n / 7 if n else None, 74.0, 0.5, n, 1, 1, 1 / 30)
            for n in range(count)
        ],
        to_ddl({"junction_name": "string", **NODE_ATTRIBUTES_SCHEMA}),
    )
    edges_df = spark.createDataFrame(
        [(f'J\n"{n}"', f'J\n"{n + 1}"', 10.5, 0.086957) for n in range(count - 1)],
        "source string, target string, distance_m double, weight double",
    )
    write_node_link(nodes_df, edges_df, str(tmp_path / "graph"))
    part_files = sorted((tmp_path / "graph").glob("part-*"))
    document = json.loads("".join(part.read_text() for part in part_files))
    assert len(part_files) > 1 and document["directed"]
    assert (len(document["nodes"]), len(document["links"])) == (count, edges_df.count())
    for actual_df, expected_df in zip(
        read_node_link(spark, str(tmp_path / "graph")), (nodes_df, edges_df)
    ):
        assert_same_rows(actual_df, expected_df)


def test_filtered_read_prunes_partitions(spark, tmp_path):
    table_df = write_table(
        spark.range(9).withColumn("day", F.col("id") % 3),
        str(tmp_path / "table"),
        ["day"],
    )
    input_files = table_df.filter("day = 1").select(F.input_file_name()).collect()
    assert len(input_files) == 3 and all("day=1" in name for (name,) in input_files)


def test_directory_listing_handles_special_characters_in_paths(spark, tmp_path):
    dir_path = f"{tmp_path}/a, b%/../c, d}}%/"
    assert files.list_names(spark, dir_path) == []
    for name in ("two", "one,}"):
        files.write_marker(spark, dir_path + name, name)
    assert files.list_names(spark, dir_path) == ["one,}", "two"]
    assert (
        files.read_marker(spark, dir_path + "two"),
        files.read_marker(spark, dir_path + "three"),
    ) == ("two", None)


def test_reading_output_without_success_marker_raises(spark, folder):
    write_table(spark.range(3), folder.path("scored"))
    Path(folder.path("scored"), "_SUCCESS").unlink()
    with pytest.raises(MissingOutputError, match="no finished 'scored' output"):
        folder.read("scored")


def make_key_value_df(spark, **entries):
    return spark.createDataFrame(list(entries.items()), "key string, value int")


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], parts=1, max_folders=3)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"b": 2}, {"b": None, "c": 3}, {"a": 4}, {}, {"c": 6}]
    ):
        table.upsert(make_key_value_df(spark, **updates), str(batch_id))
        expected |= updates
        assert collect_as_dict(table.read(), "key", "value") == expected
    assert len(table.superseded_paths()) == 4


def test_single_key_batch_reads_and_rewrites_only_its_partition(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], parts=8, max_folders=2)
    table.upsert(make_key_value_df(spark, **{f"k{n}": 0 for n in range(400)}), "start")
    files_before = set(table.read().inputFiles())
    partition_files = set(
        table.read_around(make_key_value_df(spark, k7=1)).inputFiles()
    )
    for value in (1, 2):
        table.upsert(make_key_value_df(spark, k7=value), str(value))
    files_after = set(table.read().inputFiles())
    assert (len(files_before), len(partition_files), len(files_after)) == (
        8,
        1,
        8,
    ) and files_before - files_after == partition_files
    assert collect_as_dict(table.read(), "key", "value") == {
        f"k{n}": 2 * (n == 7) for n in range(400)
    }


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_id, value in (("first", 1), ("second", 2), ("first", 1)):
        table.upsert(make_key_value_df(spark, a=value), batch_id)
    assert table.applied_batches() == ["first", "second"]
    assert collect_as_dict(table.read(), "key", "value") == {"a": 2}


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, a=1), "first")
    failing_df = make_key_value_df(spark, a=2, b=0).withColumn(
        "value", F.when(F.col("value") > 0, 2).otherwise(F.raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, "second")
    assert collect_as_dict(table.read(), "key", "value") == {"a": 1}
    table.upsert(make_key_value_df(spark, a=2), "second")
    assert collect_as_dict(table.read(), "key", "value") == {"a": 2}


def test_upsert_rejects_path_traversal_in_batch_name(spark, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        UpsertTable(spark, str(tmp_path), ["key"]).upsert(
            make_key_value_df(spark, a=1), "../elsewhere"
        )


def test_write_table_cleans_up_shuffle_files(spark, tmp_path):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    write_table(spark.range(1000).repartition(3, "id"), str(tmp_path / "table"))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before


def test_write_table_uses_zstd_compression(spark, tmp_path):
    data_files = write_table(spark.range(10), str(tmp_path / "table")).inputFiles()
    assert data_files and all(name.endswith(".zstd.parquet") for name in data_files)
