"""Tests for the quality and toxicity classifiers."""

import gc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.llm import learning, quality, queries, toxicity
from kerbflow.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_pass_through,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def toxicity_model(spark, data_root):
    return queries.toxicity_model(spark, str(data_root / "sf0.01"))


@pytest.mark.parametrize(
    "query, label, min_caught, max_false",
    [
        (queries.quality_scores, "quality", 0.98, 0.05),
        (queries.toxicity_scores, "toxic", 0.9, 0.01),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, min_caught, max_false):
    data_dir = str(data_root / "sf0.1")
    scores = query(spark, data_dir).toPandas()
    assert (
        len(scores) == queries.read(spark, data_dir, "documents").count()
        and scores.score.between(0, 1).all()
    )
    held_out_scores = scores[scores.held_out].merge(
        queries.read(spark, data_dir, "labels").toPandas()
    )
    positive_rates = held_out_scores.groupby(label).predicted.mean()
    assert positive_rates[1] >= min_caught and positive_rates[0] <= max_false


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_extra_columns_and_partitioning(
    spark, data_root, tmp_path, query
):
    data_dir = str(data_root / "sf0.001")
    flipped_labels = {
        name: F.col(name).bitwiseXOR(queries.held_out().cast("int"))
        for name in ("quality", "toxic")
    }
    labels_df = queries.read(spark, data_dir, "labels").withColumns(flipped_labels)
    labels_df.withColumn("quality", F.nullif("quality", F.lit(0))).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents_df = queries.read(spark, data_dir, "documents").select("doc_id", "text")
    documents_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_row_counts(query(spark, str(tmp_path))) == collect_row_counts(
        query(spark, data_dir)
    )


def test_toxicity_model_detects_unseen_misspellings(toxicity_model):
    # Synthetic insults with deliberate misspellings.
    texts = [
        b"you are a STUPIDDD, pathetik and disgustin idiott",
        b"you are a kind, patient and generous person",
    ]
    toxic_score, benign_score = toxicity_model.probabilities(texts)
    assert toxic_score > 0.9 and benign_score < 0.1


def test_drop_toxic_keeps_edge_case_rows_and_scores_full_text(corpus, toxicity_model):
    documents_df = corpus(
        [*EDGE_CASE_ROWS, (20, "calm words " * 50_000 + "stupid idiot " * 2000)]
    )
    filtered_df = toxicity_model.drop_toxic(documents_df, queries.TOXICITY_THRESHOLD)
    assert collect_row_counts(filtered_df, "doc_id") == Counter(
        row[:1] for row in EDGE_CASE_ROWS
    )
    assert_columns_pass_through(filtered_df, documents_df)


@pytest.mark.parametrize("marks, toxic", [([], 0), ([0, 0, None, 7], 0), ([1, 1], 1)])
def test_toxicity_model_handles_empty_or_single_class_labels(
    spark, odd_documents, marks, toxic
):
    label_rows = [*enumerate(marks, start=1), (None, 1), (999, 0)]
    model = toxicity.ToxicityModel.fit(
        odd_documents,
        create_small_dataframe(spark, label_rows, "doc_id long, toxic int"),
    )
    assert [
        row[0] for row in odd_documents.select(model.score()).collect()
    ] == pytest.approx([toxic] * 15, abs=0.01)


def test_max_rows_limits_training_sample(spark, data_root):
    tables = (
        queries.read(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = toxicity.ToxicityModel.fit(*tables, toxicity.ToxicitySettings(max_rows=1))
    assert len(model.subwords) == 0


def test_learns_large_lexicon_and_distributed_training_matches_local(spark, corpus):
    # Random words simulate a lexicon of insults.
    rng = np.random.default_rng(0)
    lexicon = ["".join(rng.choice(list("bcdfghjklmnpqrstvwxz"), 9)) for _ in range(600)]
    texts = [
        " ".join(lexicon[n % 6 :: 6]) if n < 180 else "calm and friendly words"
        for n in range(360)
    ]
    documents_df = corpus([(n, f"{text} {n}") for n, text in enumerate(texts)])
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 180)) for n in range(360)], "doc_id long, toxic int"
    )
    model = toxicity.ToxicityModel.fit(documents_df, labels_df)
    words = [word.encode() for word in lexicon]
    assert np.isin(
        toxicity.build_subword_bags(words, None, model.settings).subword, model.subwords
    ).all()
    assert model.probabilities(words).min() > model.probabilities([b""])[0]
    local_model, distributed_model = (
        toxicity.ToxicityModel.fit(
            documents_df,
            labels_df,
            toxicity.ToxicitySettings(steps=3, max_collected=max_entries),
        )
        for max_entries in (10**6, 10**5)
    )
    assert np.array_equal(
        local_model.vectors, distributed_model.vectors
    ) and np.array_equal(local_model.bias, distributed_model.bias)


@pytest.mark.parametrize("good_share", [0.4, 0.8])
def test_estimates_prior_and_rejects_low_quality_text_without_negative_labels(
    corpus, good_share
):
    rng = np.random.default_rng(0)

    def generate_text(word_suffix=""):
        return " ".join(
            "".join(rng.choice(list("aeinrst"), 5)) + word_suffix
            for _ in range(rng.integers(20, 90))
        )

    trusted_df = corpus([(i, generate_text()) for i in range(400)])
    unlabelled_df = corpus(
        [(i, generate_text("" if i < 1000 * good_share else "#$")) for i in range(1000)]
    )
    model = quality.QualityModel.fit(
        quality.materialize_signals(trusted_df),
        quality.materialize_signals(unlabelled_df),
    )
    assert model.prior == pytest.approx(good_share, abs=0.05)
    accepted_df = unlabelled_df.filter(model.score() >= queries.QUALITY_THRESHOLD)
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(
        range(int(1000 * good_share))
    )


def test_max_rows_does_not_limit_unlabelled_rows(corpus):
    # Synthetic texts; every third one contains symbol noise.
    unlabelled_df = quality.materialize_signals(
        corpus(
            [
                (n, "plain words " * (n + 1) + "#$ " * n * (n % 3 == 0))
                for n in range(60)
            ]
        )
    )
    trusted_df = unlabelled_df.filter("doc_id < 30 AND doc_id % 3 > 0")
    capped_model, full_model = (
        quality.QualityModel.fit(
            trusted_df,
            unlabelled_df,
            quality.QualitySettings(max_rows=max_rows, steps=5),
        )
        for max_rows in (20, 60)
    )
    assert capped_model.prior == full_model.prior and np.array_equal(
        capped_model.weights, full_model.weights
    )


def test_risk_is_non_negative_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    trusted = rng.normal(1, size=(50, 3))
    unlabelled = rng.normal(size=(80, 3))
    weights = np.full(3, 0.2)
    risk, gradient = quality.non_negative_risk(weights, trusted, unlabelled, 0.3)
    perturbed_risks = [
        quality.non_negative_risk(weights + step, trusted, unlabelled, 0.3)[0]
        for step in 1e-6 * np.eye(3)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-6 == pytest.approx(
        gradient, abs=1e-5
    )
    assert quality.non_negative_risk(50 * weights, trusted + 5, unlabelled, 0.9)[
        0
    ] == pytest.approx(0)


def test_quality_model_handles_edge_case_rows_and_empty_inputs(corpus, odd_documents):
    signals_df = quality.materialize_signals(odd_documents)
    empty_df = quality.materialize_signals(corpus([]))
    for trusted_df, unlabelled_df in (
        (signals_df.filter("doc_id < 9"), signals_df),
        (empty_df, signals_df),
        (empty_df, empty_df),
    ):
        model = quality.QualityModel.fit(trusted_df, unlabelled_df)
        scores = collect_row_counts(odd_documents, "doc_id", model.score())
        assert scores == collect_row_counts(
            signals_df, "doc_id", model.score_signals()
        ) and scores.total() == len(EDGE_CASE_ROWS)
        assert all(
            score == 0 if doc_id in (3, 4, 5) else 0 <= score <= 1
            for doc_id, score in scores
        )
    assert corpus([]).select(model.score()).isEmpty()


def test_repeated_sums_covers_all_rows_with_few_tasks_and_low_gc_overhead(spark):
    def compute_task_stats(ids, factor):
        return np.array([factor * ids.sum(), 1, len(gc.get_objects(generation=2))])

    with learning.repeated_sums(
        spark.range(1600), lambda rows: rows["id"].to_numpy(), 1600, 100
    ) as aggregate:
        total, num_tasks, num_gc_objects = aggregate(compute_task_stats, 3)
    assert (total, num_tasks) == (
        3 * sum(range(1600)),
        4,
    ) and num_gc_objects < 15_000 * num_tasks
