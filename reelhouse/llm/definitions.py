"""Reference implementations of selected corpus queries in plain DuckDB SQL over the corpus tables."""

from __future__ import annotations

from importlib import resources


def load_query_sql(query_name: str) -> str:
    """Load the SQL statement from `sql/` for the function named `query_name` in `queries`."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )
