"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from kerbflow.llm.queries import read
from kerbflow.runtime import materialize_as_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    collect_row_counts,
)


def test_each_stage_removes_only_expected_documents(spark, data_root, corpus):
    data_dir = str(data_root / "sf0.01")
    benchmark_text = read(spark, data_dir, "benchmark").first().text
    base_text = " ".join(f"v{i}" for i in range(3000))
    # Synthetic documents: toxic text, an exact duplicate, a near duplicate and a benchmark quote.
    injected_rows = [
        (20, "you stupid, worthless idiot"),
        (21, base_text),
        (22, base_text.upper()),
        (23, f"{base_text} end"),
        (24, benchmark_text),
    ]
    documents_df = corpus([*EDGE_CASE_ROWS, *injected_rows])
    removed_ids_by_stage = [[20], [1, None, 3, 8, 21], [5, 23], [24]]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered_df = materialize_as_table(stage(spark, documents_df, data_dir))
        assert filtered_df.dtypes == documents_df.dtypes and collect_row_counts(
            filtered_df
        ) <= collect_row_counts(documents_df)
        assert collect_row_counts(documents_df, "doc_id") - collect_row_counts(
            filtered_df, "doc_id"
        ) == Counter(zip(removed_ids))
        documents_df = filtered_df
    assert_columns_pass_through(
        corpus_pipeline.mix_sources(spark, documents_df, data_dir), documents_df
    )


def test_pipeline_outputs_distinct_texts_per_epoch(spark, data_root):
    mixed_df = corpus_pipeline.run(spark, str(data_root / "sf0.01"))
    assert max(collect_row_counts(mixed_df, F.lower("text"), "epoch").values()) == 1
    assert set(collect_row_counts(mixed_df, "epoch")) == {(0,), (1,)}


def test_each_stage_handles_empty_input(spark, data_root, corpus):
    assert all(
        stage(spark, corpus([]), str(data_root / "sf0.001")).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
