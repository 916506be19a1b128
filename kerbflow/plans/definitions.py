"""What each exact query returns, stated a second time in DuckDB SQL so that tests can compare the two.

Every file in `sql/` defines one relation, named after the file. A first line `-- uses: a, b` names the
relations that it reads besides the input tables.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def list_relations() -> list[str]:
    """The names of all defined relations."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in _SQL_DIR.iterdir()
        if path.name.endswith(".sql")
    )


def build_relation_sql(name: str) -> str:
    """One statement that computes the relation `name` from views of the input tables."""
    bodies: dict[str, str] = {}

    def include(relation: str) -> None:
        if relation not in bodies:
            text = (_SQL_DIR / f"{relation}.sql").read_text(encoding="utf-8")
            if text.startswith(_USES_PREFIX):
                for used in text.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
                    include(used.strip())
            bodies[relation] = text

    include(name)
    clauses = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{text})" for relation, text in bodies.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
