"""Tests for the positional index and benchmark decontamination."""

import hashlib
import random
from collections import Counter

import pytest

from kerbflow.llm import decontamination, phrase_index, queries
from kerbflow.sources.tables import create_small_dataframe
from tests.comparison import assert_same_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    collect_row_counts,
    run_sql,
)


def items(spark, rows):
    return create_small_dataframe(
        spark,
        [(*row, "mine") for row in rows],
        "item_id long, text string, bytes string",
    )


def find_matched_positions(words, item_words, ngram_size, slack):
    """Return the word positions covered by any match, using a brute-force scan for each n-gram of the item."""
    matched_positions, ngram_size = set(), min(ngram_size, len(item_words))
    for ngram in (
        item_words[i : i + ngram_size]
        for i in range(len(item_words) - ngram_size + 1)
        if ngram_size
    ):
        for start in (i for i, word in enumerate(words) if word == ngram[0]):
            remaining_words = list(ngram)
            for end, word in enumerate(
                words[start : start + ngram_size + slack], start + 1
            ):
                remaining_words = remaining_words[word == remaining_words[0] :]
                if not remaining_words:
                    matched_positions.update(range(start, end))
                    break
    return matched_positions


def test_benchmark_contamination_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = run_sql(queries.BENCHMARK_CONTAMINATION_SQL, data_dir)
    result = queries.benchmark_contamination(spark, str(data_dir)).toArrow()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(result.select(range(expected.num_columns)), expected)


@pytest.mark.parametrize("slack, block_bytes", [(0, 1 << 20), (2, 120)])
def test_phrase_and_proximity_search_match_brute_force(
    spark, corpus, tmp_path, slack, block_bytes
):
    rng = random.Random(slack)
    texts = [
        rng.choices("abcdefg", [9, 5, 3, 2, 1, 1, 1], k=rng.randrange(40))
        for _ in range(150)
    ]
    benchmark_items = [
        rng.choices("abcdefgz", k=rng.randrange(9)) for _ in range(25)
    ] + [list("aaaaaa")] * 2
    index = phrase_index.build_index(
        corpus(enumerate(map(" ".join, texts))), str(tmp_path / "index"), 300
    )
    matches_df = phrase_index.find_phrases(
        index,
        items(spark, enumerate(map(",".join, benchmark_items))),
        4,
        slack,
        block_bytes,
    )
    spans = matches_df.collect()
    for allowed_slack, rows in (
        (0, [row for row in spans if row.exact]),
        (slack, spans),
    ):
        assert {
            (row.key.doc_id, int(row.item_id), position)
            for row in rows
            for position in range(row.start, row.end)
        } == {
            (doc_id, item_id, position)
            for doc_id, words in enumerate(texts)
            for item_id, item_words in enumerate(benchmark_items)
            for position in find_matched_positions(words, item_words, 4, allowed_slack)
        }


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_documents):
    benchmark_rows = [
        (10, "SAME, text!"),
        (9, "the same"),
        (9, "the same"),
        (1, None),
        (2, " ... "),
        (None, "école des"),
    ]
    benchmark_df = items(
        spark,
        [
            *benchmark_rows,
            (3, " ".join(LONG_TEXT.split()[-20:])),
            (4, "line the"),
            (5, "one id"),
        ],
    )
    report_df = decontamination.measure_contamination(odd_documents, benchmark_df)
    assert collect_row_counts(report_df, "doc_id") == Counter(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert collect_row_counts(
        report_df.filter("n_hit > 0"),
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "contaminated",
    ) == Counter(
        [
            *((doc_id, 7, 3, 2, True) for doc_id in (1, 2, None)),
            (7, 9, 2, 0, True),
            (9, 5, 2, 1, True),
            (9, 7, 2, 1, True),
            (-10, 120_000, 20, 1, False),
        ]
    )
    digests = dict(report_df.select("doc_id", "items_sha256").collect())
    assert (digests[1], digests[3]) == (
        hashlib.sha256(b"10,9").hexdigest(),
        hashlib.sha256(b"").hexdigest(),
    )
    decontaminated_df = decontamination.drop_contaminated(odd_documents, benchmark_df)
    assert collect_row_counts(decontaminated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (3, 4, 5, 6, 8, 8, None, -10, 11)
    )
    assert_columns_pass_through(decontaminated_df, odd_documents)


def test_five_percent_contamination_threshold_is_inclusive(spark, corpus):
    documents_df = corpus([(1, "quote " + "x " * 19), (2, "quote " + "x " * 20)])
    assert collect_row_counts(
        decontamination.drop_contaminated(documents_df, items(spark, [(1, "quote")])),
        "doc_id",
    ) == {(2,): 1}


def test_handles_empty_corpus_or_benchmark(spark, corpus):
    assert decontamination.measure_contamination(
        corpus([]), items(spark, [(1, "a")])
    ).isEmpty()
    assert (
        decontamination.drop_contaminated(
            corpus([(1, "a"), (2, None)]), items(spark, [])
        ).count()
        == 2
    )
