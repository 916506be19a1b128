"""Predefined corpus queries that take `(spark, data_dir)`, and the settings they share with the pipeline.

`data_dir` holds `documents`, `labels`, `benchmark` and `pages` as Parquet. Every query processes its full table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm import (
    capture_index,
    decontamination,
    exact_copies,
    mixing,
    quality,
    repeated_passages,
    simhash,
    similar_lines,
    token_files,
    toxicity,
    warc,
)
from kerbflow.runtime import new_scratch_path
from kerbflow.sources.tables import get_input_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
PASSAGE_WORDS = 50
WORDS_PER_EDIT = 8
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# DuckDB reference queries that the tests compare results against. The second covers exact matches only.
EXACT_COPY_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, digest AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY digest)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT list(DISTINCT least(len(words), 13)) AS widths FROM split WHERE is_item AND len(words) > 0
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 13)], (SELECT widths FROM widths))) AS width FROM split
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM sized
    WHERE width > 0
), hit_words AS (
    SELECT quote.id, item.id::VARCHAR AS item_id, unnest(range(quote.start, quote.start + quote.width)) AS word
    FROM windows AS quote JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT quote.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

_CUT_COLUMNS = (
    "doc_id",
    "text",
    "n_removed",
    "removed_chars",
    "removed_spans",
    "kept_spans",
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_input_path(data_dir, table))


def standard_mix(documents: DataFrame) -> mixing.MixPlan:
    """Plan a mix of `documents`, assigning `SOURCE_WEIGHTS` round-robin to the sources in name order."""
    return mixing.plan_mix(
        documents,
        mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        [MIX_BUDGET],
        MAX_EPOCHS,
    )


def held_out() -> Column:
    """Return whether a row is in the deterministic 25% holdout split, which no model is trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels outside the holdout split."""
    train_labels = read(spark, data_dir, "labels").filter(~held_out())
    return toxicity.ToxicityModel.fit(read(spark, data_dir, "documents"), train_labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix takes from each document."""
    return standard_mix(read(spark, data_dir, "documents")).allocation().drop("budget")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, using word 13-grams."""
    return decontamination.measure_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and that group's canonical document."""
    return exact_copies.find_duplicate_groups(read(spark, data_dir, "documents"))


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Deduplicate lines and long passages, keeping first occurrences and reporting the removed spans."""
    documents = read(spark, data_dir, "documents")
    return repeated_passages.remove_repeated_passages(
        documents, run_words=PASSAGE_WORDS
    ).select(*_CUT_COLUMNS)


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and add each record's position in the sorted capture index."""
    files = warc.write_archives(
        read(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    return warc.resolve_revisits(
        capture_index.build_capture_index(warc.read_archives(files))
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_number",
        "captures",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained only on positive and unlabelled documents."""
    signals = quality.materialize_signals(read(spark, data_dir, "documents"))
    unlabelled = signals.filter(~held_out())
    positive_ids = (
        read(spark, data_dir, "labels").filter(F.col("quality") == 1).select("doc_id")
    )
    model = quality.QualityModel.fit(
        unlabelled.join(positive_ids, "doc_id", "semi"), unlabelled
    )
    return _predictions(signals, model.score_signals(), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = toxicity_model(spark, data_dir).score()
    return _predictions(read(spark, data_dir, "documents"), score, TOXICITY_THRESHOLD)


def documents_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines by edit distance, keeping first occurrences and reporting each removed line's cluster."""
    documents = read(spark, data_dir, "documents")
    return similar_lines.remove_similar_lines(
        documents, words_per_edit=WORDS_PER_EDIT
    ).select(*_CUT_COLUMNS)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Export the corpus as flat token files and count each document's tokens in them.

    The vocabulary is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    vocabulary = token_files.Vocabulary.load(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )
    documents = read(spark, data_dir, "documents")
    manifest = token_files.write_token_files(
        documents, new_scratch_path(spark, "tokens"), vocabulary
    )
    return token_files.count_tokens(manifest, vocabulary).select("doc_id", "n_tokens")


def _predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = df.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
