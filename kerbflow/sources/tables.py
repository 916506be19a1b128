"""Readers and writers for Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.runtime import write_parquet
from kerbflow.sources.schemas import INPUT_SCHEMAS, Schema, require_columns


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table and validate it against `schema`."""
    return require_columns(spark.read.parquet(path), schema, path)


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables defined in `INPUT_SCHEMAS` from `data_dir`."""
    return read_table(
        spark, get_input_path(data_dir, table_name), INPUT_SCHEMAS[table_name]
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and return the written table."""
    return write_parquet(
        df, path, mode="overwrite", partitionBy=list(partition_by) or None
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or model metrics, via Arrow so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
