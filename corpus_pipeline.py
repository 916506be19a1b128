"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes the previous stage's output and the input directory, from which it reads any other tables.
All stages but the last filter rows without changing the schema; the last adds `epoch` and `budget`.

Null texts are treated as empty strings, so deduplication keeps one of them. Identical rows are reduced to
one, non-null ids take precedence over null ids, and every stage returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.decontamination import drop_contaminated
from kerbflow.llm.exact_copies import drop_exact_duplicates
from kerbflow.llm.queries import TOXICITY_THRESHOLD, read, standard_mix, toxicity_model
from kerbflow.llm.simhash import drop_near_duplicates
from kerbflow.runtime import materialize_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. The model is trained on the labelled documents in `sf_dir`, not `docs`."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that each source reaches its target share of the word count."""
    return standard_mix(docs).apply(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet in the shared folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
