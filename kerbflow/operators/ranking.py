"""Row numbers, prefix sums and top-N queries that avoid moving a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.numeric import numeric_array_literal
from kerbflow.runtime import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the partition ID in the upper bits and a row counter in the lower 33.
_ROW_BITS = 33
_ID_BLOCK_BITS = 14


def with_position(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers sorted by `order_by`, which must have no ties. The result is materialized."""
    sorted_df = _range_partition_and_sort(df, order_by)
    (partition_offset,) = _partition_offsets(sorted_df, [F.lit(1)])
    index_in_partition = F.col("_slot").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, partition_offset + index_in_partition + start
    ).drop("_slot")


def with_prefix_sums(df: DataFrame, order_by: Order, **sum_cols: str) -> DataFrame:
    """For each `name=column`, add the exclusive prefix sum of that integer column, sorted by `order_by`."""
    sorted_df = _range_partition_and_sort(df, order_by)
    cumulative_window = (
        Window.partitionBy(_partition_id())
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _partition_offsets(sorted_df, list(sum_cols.values()))
    prefix_sums = {
        name: offset + F.sum(column).over(cumulative_window) - F.col(column)
        for (name, column), offset in zip(sum_cols.items(), offsets)
    }
    return sorted_df.withColumns(prefix_sums).drop("_slot")


def with_dense_ids(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Add consecutive zero-based IDs ordered by the unique integer column `key_col`.

    Wide tables are shuffled once and never range-sorted or checkpointed: keys are bucketed into fixed-width
    blocks, which bounds the rows per block, and only the block sizes need a prefix sum.
    """
    block_id = F.coalesce(
        F.shiftright(key_col, _ID_BLOCK_BITS),
        F.raise_error(f"{key_col} must not be null"),
    )
    bucketed_df = df.withColumn("_block", block_id)
    block_sizes_df = bucketed_df.groupBy("_block").agg(F.count("*").alias("_rows"))
    offsets_df = with_prefix_sums(block_sizes_df, ["_block"], _offset="_rows").select(
        "_block", "_offset"
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy("_block").orderBy(key_col)) - 1
    )
    return bucketed_df.join(offsets_df, "_block").select(
        *df.columns, (F.col("_offset") + index_in_block).alias(output_col)
    )


def top(
    df: DataFrame, order_by: Order, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top `n` rows by `order_by`, numbered from 1. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the top `n` rows per group, numbered from 1. Spark limits skewed groups before the shuffle."""
    if not by:
        return top(df, order_by, n, output_col)
    ranked_df = df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(output_col) <= n)


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-sort the rows and materialize their `_slot` IDs so that task retries cannot change them."""
    return materialize(
        df.orderBy(*order_by).withColumn("_slot", F.monotonically_increasing_id())
    )


def _partition_id() -> Column:
    return F.shiftright("_slot", _ROW_BITS).cast("int")


def _partition_offsets(
    sorted_df: DataFrame, values: Sequence[Column | str]
) -> list[Column]:
    """Return the sum of each value over all preceding partitions, collecting only one row per partition."""
    totals = dict(
        sorted_df.groupBy(_partition_id()).agg(F.array(*map(F.sum, values))).collect()
    )
    rows = [
        totals.get(partition_id, [0] * len(values))
        for partition_id in range(max(totals, default=0) + 1)
    ]
    return [
        F.get(
            numeric_array_literal(accumulate(sums, initial=0), "bigint"),
            _partition_id(),
        )
        for sums in zip(*rows)
    ]
