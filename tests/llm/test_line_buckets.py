"""Tests for the bucket collision shuffle and candidate pruning for the edit-distance join. All texts are synthetic."""

import random
from collections import defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from kerbflow.llm import line_buckets, similar_lines, word_edits
from kerbflow.llm.line_buckets import BucketIndexSpec, LineBatch
from kerbflow.llm.spans import split_units, trimmed_lines
from kerbflow.runtime import get_shared_dir
from kerbflow.sources.tables import create_small_dataframe


def test_buckets_with_only_exact_duplicates_are_not_materialized(spark, corpus):
    lines = [
        " ".join(f"w{line_idx}x{word_idx}" for word_idx in range(400))
        for line_idx in range(200)
    ]
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    existing_files = set(shared_dir.glob("table-*/*.parquet"))
    assert similar_lines.find_similar_lines(
        corpus(list(enumerate(lines * 2))), words_per_edit=8
    ).count() == len(lines)
    new_files = set(shared_dir.glob("table-*/*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 10 * len(lines)


def test_colliding_buckets_are_complete_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_buckets, "_CHUNK_ENTRIES", 500)
    monkeypatch.setattr(line_buckets, "_PIECE_BYTES", 500)
    rng = random.Random(0)
    lines = [
        " ".join(rng.choices("abcd", [6, 1, 1, 1], k=rng.randrange(1, 50)))
        for _ in range(600)
    ]
    all_buckets = defaultdict(dict)
    for bucket, line_id, indexed in zip(
        *(column.tolist() for column in word_edits.segment_hashes(lines, 8))
    ):
        all_buckets[bucket][line_id] = indexed or all_buckets[bucket].get(
            line_id, False
        )

    lines_df = create_small_dataframe(
        spark, enumerate(lines), "node long, line string"
    ).repartition(3)
    actual = defaultdict(dict)
    for row in line_buckets.find_colliding_entries(
        lines_df, BucketIndexSpec(partial(word_edits.enter_runs, words_per_edit=8))
    ).collect():
        assert row.id not in actual[row.group] and row.size == len(
            lines[row.id].split()
        )
        actual[row.group][row.id] = row.indexed

    def get_candidate_groups(groups):
        return sorted(
            sorted(group.items())
            for group in groups.values()
            if len(group) > 1 and any(group.values())
        )

    assert (
        get_candidate_groups(actual) == get_candidate_groups(all_buckets)
        and len(actual) < len(all_buckets) / 2
    )


def test_hot_bucket_sends_one_indexed_entry_to_its_shard():
    bucket_entries = [
        5 << 17 | line_id << 1 | (line_id != 700) for line_id in range(1000)
    ]
    shard_entries, hot_entries = line_buckets._split_hot_buckets(
        np.array([4 << 17, *bucket_entries, 6 << 17], np.uint64)
    )
    assert (
        shard_entries.tolist() == [4 << 17, bucket_entries[700], 6 << 17]
        and hot_entries.tolist() == bucket_entries
    )


def test_handles_document_with_more_lines_than_chunk_size(spark):
    text = "\n".join([*map(str, range(70_000)), "3", "69999"])
    candidates_df = line_buckets.find_candidate_lines(
        create_small_dataframe(spark, [(1, text)], "a long, b string"),
        similar_lines._build_index_spec(2, 10),
    )
    assert sorted(row.number for row in candidates_df.collect()) == [
        3,
        69_999,
        70_000,
        70_001,
    ]


def test_hashing_is_consistent_with_line_splitting_and_tokenization():
    rng = random.Random(0)
    for _ in range(200):
        text = "".join(
            rng.choices("ab\0 \n\t\r\x1c\x85\xa0 　éก字🌟\U0003ffff\U0010ffff", k=80)
        )
        lines = trimmed_lines(text)
        assert lines == [line for _, _, line in split_units(text, "line")]
        hashes, counts = word_edits._hash_words(LineBatch.of(lines))
        words = [word for line in lines for word in word_edits.tokenize_line(line)]
        assert counts.tolist() == [
            len(word_edits.tokenize_line(line)) for line in lines
        ]
        assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
