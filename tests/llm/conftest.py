"""Shared fixtures for the corpus operator tests."""

import pytest

from kerbflow.sources.tables import create_small_dataframe
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture
def corpus(spark):
    """Return a DataFrame factory for (doc_id, text[, source]) rows that adds columns to expose name collisions."""

    def make_corpus(rows):
        df = create_small_dataframe(
            spark,
            [(*row, "web")[:3] for row in rows],
            "doc_id long, text string, source string",
        )
        return df.repartition(3).selectExpr(
            "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
        )

    return make_corpus


@pytest.fixture
def odd_documents(corpus):
    return corpus(EDGE_CASE_ROWS)


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so that groups and runs cross batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
