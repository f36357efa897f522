"""DuckDB SQL stating what queries return, read from ``quarry/plans/sql``.

Each file is named after the query it checks; the SQL reads the project
tables as views of the same names.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql() -> dict[str, str]:
    """Map of query name to DuckDB SQL."""
    folder = resources.files("quarry.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
