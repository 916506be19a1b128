"""Tests for the line-level edit-distance join."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbflow.llm import edit_distance, linking, queries, similar_lines, word_edits
from kerbflow.llm.edit_distance import BandedVerifier
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    compute_connected_components,
    collect_row_counts,
    read_stored_rows,
)


def within(left, right, max_edits):
    """Check that the Levenshtein distance is at most `max_edits`, recursing from the first mismatch."""
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    mismatch_idx = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    edit_offsets = ((1, 1), (1, 0), (0, 1))
    return mismatch_idx is None or any(
        within(left[mismatch_idx + a :], right[mismatch_idx + b :], max_edits - 1)
        for a, b in edit_offsets
    )


def mutate(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text


def levenshtein_distance(left, right):
    """Compute the Levenshtein distance by evaluating the full dynamic programming table."""
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_item in enumerate(right):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_item != right_item),
                )
            )
    return row[-1]


def is_within_word_edit_limit(left, right, words_per_edit):
    limit = min(len(left), len(right)) // words_per_edit
    if abs(len(left) - len(right)) > limit or len(set(left).difference(right)) > limit:
        return False
    return limit > 0 and levenshtein_distance(left, right) <= limit


def expected_repeats(rows, max_edits=2, min_chars=10, words_per_edit=None):
    occurrences = []
    for doc_id, text in sorted(rows):
        start = 0
        for line in text.split("\n"):
            occurrences += [(doc_id, start, line.strip())] * bool(line.strip())
            start += len(line) + 1
    words_by_line = {line: line.split() for _, _, line in occurrences}

    def is_similar(a, b):
        return within(a, b, max_edits) or (
            words_per_edit
            and is_within_word_edit_limit(
                words_by_line[a], words_by_line[b], words_per_edit
            )
        )

    root_by_line = compute_connected_components(
        words_by_line,
        lambda a, b: min(len(a), len(b)) >= min_chars and is_similar(a, b),
    )
    first_seen = {}
    originals = {
        (doc_id, start): first_seen.setdefault(root_by_line[line], (doc_id, start))
        for doc_id, start, line in occurrences
    }
    return {
        location: original
        for location, original in originals.items()
        if location != original
    }


def collect_repeats(duplicates_df):
    return {
        (row.key.doc_id, row.start): (row.original.key.doc_id, row.original.start)
        for row in duplicates_df.collect()
    }


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 4, 8])
def test_banded_verifier_matches_recursive_reference(max_edits):
    rng = random.Random(max_edits)
    bases = [
        "".join(rng.choices("ab🌟", k=rng.choice([0, 1, 3, 9, 31, 32, 33, 100])))
        for _ in range(600)
    ]
    pairs = [
        sorted(
            (base, mutate(rng, base, rng.randrange(2 * max_edits + 4), "ab🌟")), key=len
        )
        for base in bases
    ]
    verifier = BandedVerifier([text for pair in pairs for text in pair], max_edits)
    actual = verifier.within(np.arange(0, 1200, 2), np.arange(1, 1200, 2))
    assert actual.tolist() == [within(*pair, max_edits) for pair in pairs]


@pytest.mark.parametrize(
    "max_edits, min_chars, slice_rows", [(2, 10, 256), (1, 1, 3), (3, 6, 8)]
)
def test_clusters_match_brute_force(
    corpus, small_batches, max_edits, min_chars, slice_rows
):
    rng = random.Random(max_edits)
    bases = [
        "".join(rng.choices("abcdé🌟", k=length)) for length in (2, 5, 11, 20, 45, 70)
    ]
    lines = [
        mutate(rng, rng.choice(bases), rng.randrange(7), "abcdé🌟") for _ in range(600)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::120])) for doc_id in range(120)]
    duplicates_df = similar_lines.find_similar_lines(
        corpus(rows), max_edits, min_chars, slice_rows
    )
    assert collect_repeats(duplicates_df) == expected_repeats(
        rows, max_edits, min_chars
    )


def test_templated_lines_are_split_into_small_buckets(corpus, monkeypatch):
    rng = random.Random(1)
    template = "Thank you for shopping with us, your order number is {:06d} and it will be shipped today"
    rows = [(doc_id, template.format(rng.randrange(10**6))) for doc_id in range(700)]
    bucket_sizes = []
    original_links_within_groups = linking.links_within_groups

    def spy_links_within_groups(members_df, find_links):
        bucket_sizes.extend(
            row["count"] for row in members_df.groupBy("group").count().collect()
        )
        return original_links_within_groups(members_df, find_links)

    monkeypatch.setattr(linking, "links_within_groups", spy_links_within_groups)
    assert collect_repeats(
        similar_lines.find_similar_lines(corpus(rows), slice_rows=16)
    ) == expected_repeats(rows)
    assert (
        max(bucket_sizes) <= 48 and sum(size**2 for size in bucket_sizes) < 700**2 / 4
    )


def test_query_matches_brute_force(spark, data_root):
    rows = read_stored_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    result_rows = queries.documents_without_similar_lines(
        spark, str(data_root / "sf0.001")
    ).collect()
    actual = {
        (row.doc_id, span.start): (span.keep_doc_id, span.keep_start)
        for row in result_rows
        for span in row.removed_spans
    }
    assert actual == expected_repeats(
        rows, words_per_edit=queries.WORDS_PER_EDIT
    ) and len(result_rows) == len(rows)


def test_query_allows_more_word_substitutions_in_longer_lines(spark, corpus, tmp_path):
    def make_line(prefix, num_words, num_edits):
        return " ".join(
            "unquestionably" if i in range(0, 7 * num_edits, 7) else f"{prefix}{i}"
            for i in range(num_words)
        )

    # Synthetic lines, each followed by a copy with some words replaced.
    cases = [
        ("a", 7, 1),
        ("b", 8, 1),
        ("c", 15, 2),
        ("d", 16, 2),
        ("e", 800, 101),
        ("f", 800, 100),
    ]
    texts = [
        f"{make_line(prefix, num_words, 0)}\n{make_line(prefix, num_words, num_edits)}"
        for prefix, num_words, num_edits in cases
    ]
    cjk_line = "".join(map(chr, range(0x4E00, 0x4E28)))
    texts.append(f"{cjk_line}\n{cjk_line[:10]}{cjk_line[14:]}")
    corpus(list(enumerate(texts))).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.documents_without_similar_lines(spark, str(tmp_path))
    assert [row.n_removed for row in sorted(result_df.collect())] == [
        0,
        1,
        0,
        1,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize("block_rows", [1, 7, 4096])
def test_sequence_distance_matches_reference_levenshtein(monkeypatch, block_rows):
    monkeypatch.setattr(edit_distance, "_ROWS_AT_ONCE", block_rows)
    rng = random.Random(block_rows)
    for _ in range(500):
        left, right = (rng.choices("abc", k=rng.randrange(40)) for _ in range(2))
        assert edit_distance.sequence_distance(left, right) == levenshtein_distance(
            left, right
        )


@pytest.mark.parametrize("words_per_edit", [2, 3, 8])
def test_line_probes_indexed_segment_of_every_shorter_line_within_edit_limit(
    words_per_edit,
):
    rng = random.Random(words_per_edit)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    for _ in range(1000):
        base = "".join(rng.choices(alphabet, k=rng.randrange(1, 9 * words_per_edit)))
        pair = sorted(
            (base, mutate(rng, base, len(base) // words_per_edit + 1, alphabet)),
            key=len,
        )
        if is_within_word_edit_limit(*pair, words_per_edit):
            hashes, line_ids, indexed = word_edits.segment_hashes(
                [" ".join(text) for text in pair], words_per_edit
            )
            assert set(hashes[(line_ids == 0) & indexed]) & set(hashes[line_ids == 1])


def test_word_edit_clusters_match_brute_force(corpus, small_batches):
    rng = random.Random(0)
    bases = ["".join(rng.choices("abé🌟", k=length)) for length in (8, 17, 25, 58)]
    lines = [
        mutate(rng, rng.choice(bases), rng.randrange(12), "abé🌟") for _ in range(240)
    ]
    lines = [" ".join(letter * 4 for letter in line) for line in lines]
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    duplicates_df = similar_lines.find_similar_lines(
        corpus(rows), slice_rows=16, words_per_edit=8
    )
    assert (
        collect_repeats(duplicates_df)
        == expected_repeats(rows, words_per_edit=8)
        != expected_repeats(rows)
    )


@pytest.mark.parametrize("words_per_edit", [None, 8])
def test_handles_edge_case_rows_and_very_long_lines(corpus, words_per_edit):
    long_line = "".join(random.Random(0).choices("abcdefgh", k=60_000))
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_line),
        (21, f"x{long_line[:-1]}"),
        (22, f"yy{long_line}zz"),
    ]
    result_df = similar_lines.remove_similar_lines(
        corpus(rows), words_per_edit=words_per_edit
    )
    expected_changes = {
        rows[1]: "the SAME text.\n",
        rows[6]: "",
        rows[11]: "",
        rows[-2]: "",
    }
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        (row[0], expected_changes.get(row, row[1])) for row in rows
    )
    assert_columns_pass_through(result_df, corpus(rows))


@pytest.mark.parametrize("words_per_edit", [None, 8])
def test_handles_empty_input(corpus, words_per_edit):
    assert similar_lines.remove_similar_lines(
        corpus([]), words_per_edit=words_per_edit
    ).isEmpty()


def test_shared_passage_does_not_duplicate_candidates_across_buckets(spark):
    passage = " ".join(f"shared{i}" for i in range(80))
    lines = [
        (n, " ".join(f"own{n}x{i}" for i in range(20 + n % 7)) + f" {passage}")
        for n in range(100)
    ]
    candidates_df = word_edits._build_candidate_groups(
        spark.createDataFrame(lines, "node long, line string"), 8
    )
    assert (
        candidates_df.select("node").distinct().count() == 100
        and candidates_df.count() <= 300
    )


def test_large_group_needs_about_one_verification_per_line(monkeypatch):
    # Synthetic spam in which every word occurs an even number of times, plus synthetic near-duplicates.
    spam = ["the " * 20 + f"buy{n} " * 40 for n in range(200)]
    near_duplicates = ["the " * 20 + f"order {n}" for n in range(200)]
    verified_pairs = []
    monkeypatch.setattr(
        word_edits,
        "sequence_distance",
        lambda *pair: verified_pairs.append(pair) or levenshtein_distance(*pair),
    )
    batch = pa.record_batch(
        {"group": [0] * 400, "root": list(range(400)), "line": spam + near_duplicates}
    )
    ((sources, targets),) = word_edits._link_similar_lines(batch, 8)
    assert {*sources, *targets} == set(range(200, 400)) and len(verified_pairs) == 199


def test_links_lines_across_candidate_group_slices(corpus):
    passage = " ".join(f"shared{i}" for i in range(14))
    suffixes = [
        " ".join(f"own{n // 2}x{i}" for i in range(6)) + " " + "ab"[n % 2] * 9
        for n in range(60)
    ]
    rows = [(n, f"{passage} {suffix}") for n, suffix in enumerate(suffixes)]
    duplicates_df = similar_lines.find_similar_lines(
        corpus(rows), max_edits=0, slice_rows=1, words_per_edit=8
    )
    assert collect_repeats(duplicates_df) == {
        (n, 0): (n - 1, 0) for n in range(1, 60, 2)
    }
