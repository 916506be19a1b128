"""Deterministic sampling by key hash, independent of row order, partitioning and task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.runtime import materialize, materialize_as_table, get_shuffle_partitions
from kerbflow.settings import SEED

_RANGES_PER_PARTITION = 32
_MAX_RANGE_BITS = 17


def random_order(key_col: str, seed: int = SEED) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of `key_col`."""
    return F.xxhash64(key_col, F.lit(seed))


def sample_rows(
    df: DataFrame, key_col: str, sample_size: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly `sample_size` rows uniformly without replacement, or all rows if there are fewer.

    Takes the rows with the lowest hashes. Pre-filtering with `generous_cut` keeps the final sort small
    regardless of the partition count. Falls back to the full table if too few rows pass the filter.
    """
    key_hash = random_order(key_col, seed)
    total_rows = df.count()
    filtered_df = materialize(
        df.filter(key_hash <= generous_cut(F.lit(total_rows), sample_size))
    )
    return (
        (filtered_df if filtered_df.count() >= min(sample_size, total_rows) else df)
        .orderBy(key_hash, key_col)
        .limit(sample_size)
    )


def generous_cut(total_rows: Column, sample_size: int) -> Column:
    """Return the hash threshold that keeps about twice `sample_size` out of `total_rows` rows."""
    return ((2 * sample_size + 100) / F.greatest(total_rows, F.lit(1)) - 0.5) * 2.0**64


def with_stratified_positions(
    df: DataFrame,
    stratum: Column,
    key_col: str,
    seed: int = SEED,
    cuts: Sequence[Column] = (),
) -> DataFrame:
    """Randomly order each class of the boolean `stratum`, adding the zero-based position `place` and `class_size`.

    `cuts` are split boundaries derived from `class_size`; `part` counts the boundaries at or below a row's `place`.

    Hashes are uniform, so their leading bits divide even a skewed class into evenly sized ranges. Rows are numbered
    within each range and offset by the cumulative range sizes. The offset alone determines `part`, except in the few
    ranges that span a boundary. Rows are materialized without a shuffle and only fully sorted if a query reads `place`.
    """
    range_bits = min(
        (_RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)).bit_length(),
        _MAX_RANGE_BITS,
    )
    key_hash = random_order(key_col, seed)
    range_cols = {
        "_class": F.coalesce(stratum.cast("int"), F.lit(-1)),
        "_range": F.shiftright(key_hash, 64 - range_bits),
    }
    bucketed_df = materialize_as_table(df).withColumns(range_cols)
    class_window = Window.partitionBy("_class")
    range_window = Window.partitionBy(*range_cols)
    offset = F.col("_offset")
    range_size = F.col("count")

    def get_split_index(position: Column) -> Column:
        return sum(((position >= boundary).cast("int") for boundary in cuts), F.lit(0))

    offsets_df = (
        bucketed_df.groupBy(*range_cols)
        .count()
        .withColumn(
            "_offset",
            F.sum(range_size).over(class_window.orderBy("_range")) - range_size,
        )
        .withColumn("class_size", F.sum(range_size).over(class_window))
        .select(
            *range_cols,
            offset,
            "class_size",
            get_split_index(offset).alias("part"),
            get_split_index(offset + range_size - 1).alias("_last"),
        )
    )
    # Safe to broadcast: three classes (true, false and null) with at most 2 ** _MAX_RANGE_BITS ranges each.
    joined_df = bucketed_df.join(F.broadcast(materialize(offsets_df)), list(range_cols))
    # Break ties by `part` to keep it consistent with `place` when duplicate keys span a split boundary.
    position = (
        offset
        + F.row_number().over(range_window.orderBy(key_hash, key_col, "part"))
        - 1
    )
    spans_boundary = F.col("part") != F.col("_last")
    boundary_df = materialize_as_table(
        joined_df.filter(spans_boundary).withColumn("part", get_split_index(position))
    )
    assigned_df = joined_df.filter(~spans_boundary).unionByName(boundary_df)
    return assigned_df.select(
        *df.columns, position.alias("place"), "class_size", "part"
    )
