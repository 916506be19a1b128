"""Tests for deduplicating lines, paragraphs and word n-grams."""

import re
import sys
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbflow.llm import queries
from kerbflow.llm.repeated_passages import remove_repeated_passages
from kerbflow.llm.spans import normalize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    collect_row_counts,
    read_stored_rows,
)


def compute_reference_cuts(texts, run_words):
    """Scan all lines and n-grams and return each document's removed spans as (start, end, keep_doc_id, keep_start)."""
    seen_lines, seen_ngrams, spans_by_doc = {}, {}, {}
    for doc_id, text in sorted(texts.items()):
        start, spans = 0, []
        for line in text.split("\n"):
            end = min(start + len(line) + 1, len(text))
            if normalize(line) and seen_lines.setdefault(
                normalize(line), (doc_id, start)
            ) != (doc_id, start):
                spans.append((start, seen_lines[normalize(line)], end))
            start = end
        words = list(re.finditer(r"\S+[^\S\n]*", text))
        normalized_words = [normalize(word[0]) for word in words]
        is_removed = [
            any(start <= word.start() < end for start, _, end in spans)
            for word in words
        ]
        for word_idx in range(len(words) - run_words + 1) if run_words else ():
            window = slice(word_idx, word_idx + run_words)
            if not all(is_removed[window]):
                original, original_stop = seen_ngrams.setdefault(
                    tuple(normalized_words[window]),
                    ((doc_id, words[word_idx].start()), window.stop),
                )
                if original[0] != doc_id or word_idx >= original_stop:
                    spans.append(
                        (words[word_idx].start(), original, words[window][-1].end())
                    )
        merged = spans_by_doc[doc_id] = []
        for start, original, end in sorted(spans):
            if merged and start < merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]), *merged[-1][2:])
            else:
                merged.append((start, end, *original))
    return spans_by_doc


def assert_matches_reference_cuts(result_df, texts, run_words):
    rows = result_df.collect()
    assert {
        row.doc_id: list(map(tuple, row.removed_spans)) for row in rows
    } == compute_reference_cuts(texts, run_words)
    for row in rows:
        assert row.text == "".join(
            texts[row.doc_id][span.start : span.end] for span in row.kept_spans
        )
        assert len(row.text) + row.removed_chars == len(texts[row.doc_id])
        assert row.n_removed == len(row.removed_spans)
    assert len(rows) == len(texts) and any(row.n_removed for row in rows)


def test_query_matches_sequential_reference_and_reports_original_offsets(
    spark, data_root
):
    texts = dict(read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    result_df = queries.documents_without_repeated_passages(
        spark, str(data_root / "sf0.01")
    )
    assert_matches_reference_cuts(result_df, texts, queries.PASSAGE_WORDS)


def test_line_only_deduplication_matches_sequential_reference(spark, data_root):
    texts = dict(read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text"))
    result_df = remove_repeated_passages(
        queries.read(spark, str(data_root / "sf0.01"), "documents")
    )
    assert_matches_reference_cuts(result_df, texts, None)


@pytest.mark.parametrize("run_words", [1, 7])
def test_finds_all_duplicate_ngrams_with_small_vocabulary(
    corpus, many_partitions, run_words
):
    rng = Random(run_words)
    # Normalization splits the last word into two.
    words = ["ab", "AB", "ａｂ", "🌟", "cd", "x¨y"]
    separators = [" "] * 6 + ["\n", "\t ", "\u00a0", " \n\n"]
    texts = {
        n: "".join(rng.choice(words) + rng.choice(separators) for _ in range(n % 40))
        for n in range(150)
    }
    result_df = remove_repeated_passages(
        corpus([(*row, "web") for row in texts.items()]), run_words=run_words
    )
    assert_matches_reference_cuts(result_df, texts, run_words)


def test_removes_inline_passage_only_if_it_meets_min_length(corpus):
    passage = [f"w{n}" for n in range(50)]
    texts = {
        1: f"first {' '.join(passage)} end",
        2: f"second {' '.join(passage[:20]).upper()}\n{' '.join(passage[20:])} finish",
        3: f"third {' '.join(passage[:49])} close",
    }
    documents_df = corpus([(*row, "web") for row in texts.items()])
    result_df = remove_repeated_passages(documents_df, run_words=50)
    assert dict(result_df.select("doc_id", "text").collect()) == {
        **texts,
        2: "second finish",
    }
    result_df = remove_repeated_passages(
        documents_df, rank=-F.col("doc_id"), run_words=50
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        **texts,
        1: "first end",
    }


def test_keeps_first_occurrence_of_passage_repeated_within_document(corpus):
    # Synthetic texts; the last two simulate spam.
    passage = " ".join(f"w{n}" for n in range(50))
    texts = {
        1: f"first {passage} again {passage} end",
        2: "buy now " * 80,
        3: "spam " * 99,
    }
    result_df = remove_repeated_passages(
        corpus([(*row, "web") for row in texts.items()]), run_words=50
    )
    expected = {1: f"first {passage} again end", 2: "buy now " * 25, 3: texts[3]}
    assert dict(result_df.select("doc_id", "text").collect()) == expected


def test_ngram_matching_detects_letter_changes_but_ignores_whitespace_type(corpus):
    separators = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    ]
    words = [f"paragraph{n}" for n in range(len(separators))]
    texts = {
        1: " ".join(words),
        2: "own "
        + "".join(word + separator for word, separator in zip(words, separators))
        + "words",
        3: " ".join(words).replace("para", "pura", 1),
    }
    result_df = remove_repeated_passages(
        corpus([(*row, "web") for row in texts.items()]), run_words=len(words)
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        **texts,
        2: "own words",
    }


@pytest.mark.parametrize("run_words", [None, 50])
def test_handles_edge_case_rows(odd_documents, many_partitions, run_words):
    result_df = remove_repeated_passages(odd_documents, run_words=run_words)
    duplicate_rows = {EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[6], EDGE_CASE_ROWS[11]}
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        (row[0], "" if row in duplicate_rows else row[1]) for row in EDGE_CASE_ROWS
    )
    assert_columns_pass_through(result_df, odd_documents)


def test_deduplicates_paragraphs_by_rank_and_skips_short_paragraphs(corpus):
    texts = [
        "🌟 one\ntwo\n\nok\n\nown",
        "new\n \n\n🌟 ＯＮＥ two\r\n\r\nok",
        "🌟 one two\n\nagain\n\nagain",
    ]
    documents_df = corpus(
        [(1, texts[0], "web"), (2, texts[1], "books"), (0, texts[2], None)]
    )
    rows = remove_repeated_passages(
        documents_df, "paragraph", rank=F.col("source"), min_chars=3
    ).collect()
    assert {
        row.doc_id: (row.text, list(map(tuple, row.removed_spans))) for row in rows
    } == {
        2: (texts[1], []),
        1: ("ok\n\nown", [(0, 11, 2, 7)]),
        0: ("again\n\n", [(0, 11, 2, 7), (18, 23, 0, 11)]),
    }


@pytest.mark.parametrize("run_words", [None, 50])
def test_handles_empty_input(corpus, run_words):
    assert remove_repeated_passages(corpus([]), run_words=run_words).isEmpty()
