"""Shared test data and helpers. All texts are synthetic."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq

LONG_TEXT = "\n".join(
    " ".join(f"w{line * 7919 + word}" for word in range(300)) for line in range(400)
)

EDGE_CASE_ROWS = [
    (1, "The same text.\nWith a second line", "web"),
    (2, "the SAME text.\nwith a second line", "books"),
    (3, None, None),
    (4, "", "web"),
    (5, " \t\r\n\n", None),
    (6, "École des étoiles 🌟 brillantes\r\nzweite Zeile über alles", "books"),
    (7, "école des étoiles 🌟 brillantes\r\nzweite Zeile über alles", "Zines"),
    (8, "a wholly repeated row", "web"),
    (8, "a wholly repeated row", "web"),
    (9, "one id with this text", "web"),
    (9, "and the same id with quite another", "web"),
    (None, "The same text.\nWith a second line", "web"),
    (None, "only a null id has these words", None),
    (-10, LONG_TEXT, "books"),
    (11, "nul\x00and\u00a0no-break\x1cspace", "ärchiv"),
]

CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "digest",
    "_digest",
    "_place",
    "_spans",
    "_rule",
    "node",
    "size",
    "start",
    "a.b",
)


def collect_row_counts(df, *columns):
    """Collect the rows into a Counter of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def read_stored_rows(data_dir, table, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(data_dir / f"{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        return connection.sql(statement).to_arrow_table()


def assert_columns_pass_through(result_df, documents_df):
    assert result_df.columns[: len(documents_df.columns)] == documents_df.columns
    assert set(
        collect_row_counts(
            result_df, *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
        )
    ) == {("mine",) * len(CONFLICTING_COLUMN_NAMES)}


def compute_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using union-find over all pairs."""
    nodes = sorted(set(nodes))
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for index, node in enumerate(nodes):
        for other in nodes[:index]:
            if find_root(node) != find_root(other) and has_edge(node, other):
                min_root, max_root = sorted((find_root(node), find_root(other)))
                parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}
