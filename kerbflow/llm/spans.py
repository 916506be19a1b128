"""Utilities for splitting text into lines or paragraphs and removing duplicate spans.

Offsets are zero-based character positions in the original text, and a span's `end` is exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.corpus import document_key, unique_column_name, text_or_empty

# A line ends at a line feed, and a paragraph at a line feed followed by blank lines.
UNIT_SEPARATORS = {
    "line": re.compile(r"(\n)"),
    "paragraph": re.compile(r"(\n(?:[^\S\n]*\n)+)"),
}


def valid_utf8_text() -> Column:
    """Return the document text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def nfkc_casefold(passage: str) -> str:
    """Apply Unicode NFKC normalisation and case folding."""
    return unicodedata.normalize("NFKC", passage).casefold()


def normalize(passage: str) -> str:
    """Apply `nfkc_casefold`, then trim and collapse whitespace to single spaces."""
    return " ".join(nfkc_casefold(passage).split())


def split_units(text: str, unit: str) -> Iterator[tuple[int, int, str]]:
    """Yield each non-blank unit's span, including its trailing separator, and its trimmed content."""
    parts = [*UNIT_SEPARATORS[unit].split(text), ""]
    start = 0
    for content, separator in zip(parts[::2], parts[1::2]):
        end = start + len(content) + len(separator)
        if trimmed := content.strip():
            yield start, end, trimmed
        start = end


def trimmed_lines(text: str) -> list[str]:
    """Return the same trimmed, non-blank lines as `split_units`, without their spans."""
    return list(filter(None, map(str.strip, text.split("\n"))))


def corpus_sort_key(*ranks: Column) -> Column:
    """Build a sort key for units with `key` and `start`: by `ranks`, then document id (nulls last), then offset."""
    return F.struct(
        *ranks, F.col("key.doc_id").isNull().alias("unnamed"), "key", "start"
    )


def merge_overlaps(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping spans in each document, keeping the earliest `original` at each merged span's start."""
    spans = duplicates.groupBy("key", "start").agg(
        F.max("end").alias("end"), F.min("original").alias("original")
    )
    window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.col("start") >= F.coalesce(prev_max_end, F.lit(0))
    )
    return (
        flagged.withColumn("number", F.count_if("opens").over(window))
        .groupBy("key", "number")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min_by("original", "start").alias("original"),
        )
        .drop("number")
    )


def remove_duplicate_spans(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove disjoint spans, given by `key`, `start`, `end` and the position of their `original`, from the texts.

    Adds `n_removed`, `removed_chars`, `removed_spans` (each with the `keep_doc_id` and `keep_start` of the
    retained occurrence) and `kept_spans`, which concatenate to the new text. A null text stays null.
    """
    key_col = unique_column_name(documents, "_key")
    spans_col = unique_column_name(documents, "_spans")
    span = F.struct(
        "start",
        "end",
        F.col("original.key.doc_id").alias("keep_doc_id"),
        F.col("original.start").alias("keep_start"),
    )
    spans_by_doc = duplicates.groupBy(F.col("key").alias(key_col)).agg(
        F.sort_array(F.collect_set(span)).alias(spans_col)
    )
    joined = documents.withColumn(key_col, document_key()).join(
        spans_by_doc, key_col, "left"
    )
    removed_spans = F.coalesce(F.col(spans_col), F.array())
    kept_spans = _complement_spans(removed_spans, F.length(valid_utf8_text()))
    affected_text = F.when(F.col(spans_col).isNotNull(), valid_utf8_text())
    return joined.withColumns(
        {
            "text": F.coalesce(
                _extract_span_text(affected_text, kept_spans), F.col("text")
            ),
            "n_removed": F.size(removed_spans).cast("long"),
            "removed_chars": F.aggregate(
                removed_spans,
                F.lit(0).cast("long"),
                lambda acc, x: acc + x["end"] - x["start"],
            ),
            "removed_spans": removed_spans,
            "kept_spans": kept_spans,
        }
    ).drop(key_col, spans_col)


def _complement_spans(spans: Column, length: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _extract_span_text(text: Column, spans: Column) -> Column:
    """Concatenate the substrings of `text` covered by `spans`.

    Uses a UDF because Spark's `substring` scans from the start, which is quadratic for a long text with many spans.
    """

    @F.arrow_udf("string")
    def concat_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        joined = [
            doc and "".join(doc[span["start"] : span["end"]] for span in doc_spans)
            for doc, doc_spans in rows
        ]
        return pa.array(joined, pa.string())

    return concat_spans(text, spans)
