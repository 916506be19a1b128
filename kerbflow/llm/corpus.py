"""Document keys, and helpers for filtering full rows using results computed on narrow tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id:bigint,text_hash:bigint>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(KEY_TYPE)


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Select only the `key` and `text` of each row."""
    return documents.select(document_key().alias("key"), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def exclude_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose key is not in the `key` column of `keys`."""
    key = unique_column_name(documents, "_key")
    return (
        documents.withColumn(key, document_key())
        .join(keys.select(F.col("key").alias(key)), key, "anti")
        .drop(key)
    )


def select_one_row_per_key(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate `documents` by key and keep the rows whose key is in the `key` column of `keys`."""
    key = unique_column_name(documents, "_key")
    deduplicated = select_first_per_group(
        documents.withColumn(key, document_key()), key
    )
    return deduplicated.join(keys.select(F.col("key").alias(key)), key, "semi").drop(
        key
    )


def select_first_per_group(
    df: DataFrame, group_col: str, *order_by: Column
) -> DataFrame:
    """Return the first row of each group, breaking ties by row hash so that reruns select the same row."""
    rank_col = unique_column_name(df, "_place")
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(
        *("`" + name.replace("`", "``") + "`" for name in hashable_cols)
    )
    ranked = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by, row_hash)),
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)
