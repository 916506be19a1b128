"""Read and write the spillover graph as node-link JSON, the interchange format of common graph libraries.

Regardless of graph size, an export's part files form a single JSON document when concatenated in name order.
Each node and link is on its own line, so the document can be written and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources.schemas import Schema, to_ddl
from kerbflow.sources.tables import create_small_dataframe

NODE_ATTRIBUTES_SCHEMA: Schema = {
    "lat": "double",
    "lon": "double",
    "stress": "double",
    "total_violations": "bigint",
    "out_edges": "bigint",
    "in_edges": "bigint",
    "spillover_centrality": "double",
}
_NODE_SCHEMA: Schema = {"id": "string", **NODE_ATTRIBUTES_SCHEMA}
_LINK_SCHEMA: Schema = {
    "source": "string",
    "target": "string",
    "distance_m": "double",
    "weight": "double",
}
# Lines enclosing the nodes (section 1) and links (section 3), keyed by section number.
_JSON_ENVELOPE = {
    0: '{"directed":true,"multigraph":false,"graph":{},"nodes":[',
    2: '],"links":[',
    4: "]}",
}


def write_node_link(nodes: DataFrame, edges: DataFrame, path: str) -> None:
    """Export materialized node and edge tables as node-link JSON. Neither may contain duplicate rows."""
    lines = (
        create_small_dataframe(
            nodes.sparkSession, _JSON_ENVELOPE.items(), "section int, line string"
        )
        .union(
            _to_json_array_items(
                nodes.withColumnRenamed("junction_name", "id"), _NODE_SCHEMA, section=1
            )
        )
        .union(_to_json_array_items(edges, _LINK_SCHEMA, section=3))
    )
    sorted_lines = lines.orderBy("section", F.col("line").startswith(","), "line")
    sorted_lines.select("line").write.mode("overwrite").text(path)


def read_node_link(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a node-link JSON export and return its nodes and edges."""
    item_json = F.regexp_replace("value", "^,", "")

    def read_items(schema: Schema) -> DataFrame:
        lines = spark.read.text(path).filter(
            item_json.startswith(f'{{"{next(iter(schema))}":')
        )
        return lines.select(
            F.from_json(item_json, to_ddl(schema), {"mode": "FAILFAST"}).alias("row")
        ).select("row.*")

    return read_items(_NODE_SCHEMA).withColumnRenamed(
        "id", "junction_name"
    ), read_items(_LINK_SCHEMA)


def _to_json_array_items(df: DataFrame, schema: Schema, section: int) -> DataFrame:
    """Serialize each row as JSON, prefixing a comma to every item except the first in sort order."""
    items = df.select(
        F.to_json(F.struct(*schema), {"ignoreNullFields": "false"}).alias("item")
    )
    separator = F.when(
        F.col("item") == items.agg(F.min("item")).scalar(), ""
    ).otherwise(",")
    return items.select(F.lit(section), F.concat(separator, "item"))
