"""Tests for exact deduplication."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbflow.llm import exact_copies, queries
from tests.comparison import assert_same_table
from tests.llm.corpora import assert_columns_pass_through, collect_row_counts, run_sql


def test_exact_copy_groups_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.exact_copy_groups(spark, str(data_dir))
    assert_same_table(
        result_df.toArrow(), run_sql(queries.EXACT_COPY_GROUPS_SQL, data_dir)
    )


@pytest.mark.parametrize("counters", [1, 5, 4096])
def test_edge_case_duplicate_groups_are_independent_of_sketch_size(
    odd_documents, counters
):
    groups = collect_row_counts(
        exact_copies.find_duplicate_groups(odd_documents, counters),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )
    duplicate_rows = [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (3, 4, 2, False),
        (4, 4, 2, True),
    ]
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (5, 6, 7, 9, 9, None, -10, 11)
    ]
    assert groups == Counter(
        [*duplicate_rows, *unique_rows, (8, 8, 2, True), (8, 8, 2, True)]
    )
    deduplicated_df = exact_copies.drop_exact_duplicates(odd_documents, counters)
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (2, 4, 5, 6, 7, 8, 9, 9, None, -10, 11)
    )
    assert_columns_pass_through(deduplicated_df, odd_documents)


def test_find_heavy_hitters_returns_exactly_the_frequent_digests(spark, small_batches):
    digest = (
        F.when(F.col("id") % 3 == 0, "a")
        .when(F.col("id") % 7 == 0, "b")
        .otherwise(F.hex(F.col("id") % 100))
    )
    digests_df = spark.range(0, 2100, 1, 5).select(
        F.col("id").alias("doc_id"), digest.cast("binary").alias("digest")
    )
    assert sorted(
        map(tuple, exact_copies.find_heavy_hitters(digests_df, 12).collect())
    ) == [
        (b"a", 2097, 700),
        (b"b", 2093, 200),
    ]


def test_frequent_duplicates_are_dropped_before_shuffle(corpus, capsys):
    exact_copies.drop_exact_duplicates(
        corpus([(i, "same") for i in range(9)])
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9))), st.integers(1, 6))
def test_misra_gries_undercount_is_bounded(batches, counters):
    summary = exact_copies.misra_gries(batches, counters)
    exact_counts = Counter(sum(batches, []))
    assert len(summary) <= counters
    assert all(
        0 <= count - summary[value] <= exact_counts.total() / (counters + 1)
        for value, count in exact_counts.items()
    )


def test_empty_input_returns_empty_results(corpus):
    assert (
        exact_copies.find_duplicate_groups(corpus([])).isEmpty()
        and exact_copies.drop_exact_duplicates(corpus([])).isEmpty()
    )
