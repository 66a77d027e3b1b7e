"""Reference implementations of the queries in plain DuckDB SQL over the dataset's tables.

`sql/<module>/<query>.sql` corresponds to the query with that module and name. The statements favour clarity over speed
and share no code with the Spark jobs, so each is an independent check of its query.

A statement may reference any other as a table; `sql/shared` contains those used only as dependencies. The comment
directive `-- input <table>: <statement>` overrides one of the dataset's tables with a statement.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_statements() -> dict[str, str]:
    folders = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for folder in folders
        for file in folder.iterdir()
    }


def has_sql_definition(name: str) -> bool:
    return name in _load_sql_statements()


def build_sql_definition(name: str) -> str:
    """Build the SQL for the named statement, prepending its dependencies as CTEs in topological order."""
    overrides = re.findall(
        r"^-- input (\w+): (\w+)$", _load_sql_statements()[name], re.MULTILINE
    )
    statements = _load_sql_statements() | {
        table: f"SELECT * FROM {source}" for table, source in overrides
    }
    cte_names: list[str] = []

    def add_with_dependencies(current: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements[current]):
            if dependency in statements and dependency not in cte_names:
                add_with_dependencies(dependency)
        cte_names.append(current)

    add_with_dependencies(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{statements[cte]})" for cte in cte_names)
        + f"\nSELECT * FROM {name}"
    )
