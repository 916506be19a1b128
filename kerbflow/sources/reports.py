"""Readers and writers for CSV and JSON reports that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources.schemas import Schema, to_ddl

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default `nullValue`, the reader also parses quoted empty strings as null. With a sentinel
# that never occurs in the data, only unquoted empty fields are null.
_UNUSED_NULL_MARKER = "\ufdd0"


def write_csv(df: DataFrame, path: str, schema: Schema, order_by: str) -> None:
    """Overwrite a CSV report, including a header. Rows are sorted by `order_by` across part files in name order."""
    df.select(*schema).orderBy(order_by).write.options(**_CSV_DIALECT).csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a report written by `write_csv`, failing if a header or value does not match `schema`."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path,
        schema=to_ddl(schema),
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )


def collect_sorted_structs(order_by: Sequence[str], columns: Sequence[str]) -> Column:
    """Aggregate the rows of a fixed-size report into a sorted array of structs for a JSON document."""
    entries = F.collect_list(
        F.struct(F.struct(*order_by).alias("order"), F.struct(*columns).alias("item"))
    )
    return F.sort_array(entries).getField("item")


def write_json(documents: DataFrame, path: str) -> None:
    """Overwrite a report in JSON Lines format, with one document per row."""
    documents.write.json(path, mode="overwrite", ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a report written by `write_json`, failing if a document does not match `schema`."""
    return spark.read.json(path, schema=to_ddl(schema), mode="FAILFAST")
