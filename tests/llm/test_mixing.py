"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict

import pytest

from kerbflow.llm import mixing, queries
from kerbflow.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    collect_row_counts,
    read_stored_rows,
)


def count_words(text):
    return len((text or "").encode().split())


def expected_targets(rows, budget=1.5, max_epochs=2):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(source_names)}
    targets, remaining_words = {}, budget * sizes.total()
    while True:
        shares = {
            name: remaining_words * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in shares if shares[name] > max_epochs * sizes[name]
        ]
        if not capped_sources:
            return sizes, targets | shares
        for name in capped_sources:
            targets[name] = max_epochs * sizes[name]
            remaining_words -= targets[name]
            del weights[name]


def assert_meets_targets(allocation, rows, budget=1.5):
    sizes, targets = expected_targets(rows, budget)
    assert Counter((row.doc_id, row.size) for row in allocation) == Counter(
        (i, count_words(text)) for i, text, _ in rows
    )
    rows_by_source = defaultdict(list)
    for row in allocation:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        max_size = max(count * row.size for row, count in Counter(source_rows).items())
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_size / 2 + 1e-6
        )


def test_standard_mix_meets_all_targets(spark, data_root):
    allocation = queries.source_mix(spark, str(data_root / "sf0.01")).collect()
    assert_meets_targets(
        allocation,
        read_stored_rows(data_root / "sf0.01", "documents", "doc_id", "text", "source"),
    )


def test_mix_repeats_edge_case_rows_according_to_allocation(odd_documents):
    plan = queries.standard_mix(odd_documents)
    allocation = plan.allocation().collect()
    assert_meets_targets(allocation, EDGE_CASE_ROWS)
    mixed_df = plan.apply(odd_documents)
    expected = Counter(
        (row.doc_id, epoch) for row in allocation for epoch in range(row.copies)
    )
    assert collect_row_counts(mixed_df, "doc_id", "epoch") == expected
    assert_columns_pass_through(mixed_df, odd_documents)


def test_allocation_is_monotonic_in_budget_and_independent_of_bucket_bits(
    corpus, many_partitions
):
    rows = [
        (i, "word " * (1 + i % 9), "hot" if i % 3 else f"s{i % 4}") for i in range(900)
    ]
    documents_df = corpus(rows)
    weights_df = mixing.assign_cyclic_weights(documents_df, (5, 2, 1))
    coarse, fine = (
        mixing.plan_mix(documents_df, weights_df, (0.3, 0.6, 1.5), 2, bucket_bits=bits)
        .allocation()
        .collect()
        for bits in (4, 16)
    )
    assert Counter(coarse) == Counter(fine)
    copies = {(row.doc_id, row.budget): row.copies for row in coarse}
    assert all(copies[i, 0.3] <= copies[i, 0.6] <= copies[i, 1.5] for i in range(900))
    for budget in (0.3, 0.6, 1.5):
        assert_meets_targets(
            [row for row in coarse if row.budget == budget], rows, budget
        )


def test_excludes_unweighted_sources_and_caps_copies_at_max_epochs(
    spark, corpus, capsys
):
    documents_df = corpus(
        [(1, "a b", "x"), (2, "c", "y"), (3, "d e f", None), (4, "", "blank")]
    )
    weights_df = create_small_dataframe(
        spark,
        [("x", 1.0), (None, 3.0), ("blank", 1.0), ("y", None)],
        "source string, weight double",
    )
    plan = mixing.plan_mix(documents_df, weights_df, [100], max_epochs=3)
    assert dict(plan.allocation().select("doc_id", "copies").collect()) == {
        1: 3,
        2: 0,
        3: 3,
        4: 0,
    }
    plan.apply(documents_df).explain()
    assert not any(
        operator in capsys.readouterr().out for operator in ("Python", "Arrow", "Sort")
    )


def test_empty_input_produces_empty_mix(corpus):
    plan = queries.standard_mix(corpus([]))
    assert plan.allocation().isEmpty() and plan.apply(corpus([])).isEmpty()
