"""DuckDB reference queries for validating job results independently of Spark."""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_RELATIONS_PATH = _PACKAGE_DIR / "shared_relations.sql"


def with_shared_relations(statement: str) -> str:
    """Prepend the shared relation definitions to a SQL statement so that it can run standalone."""
    return f"{_SHARED_RELATIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"


def load_sql_statements() -> dict[str, str]:
    """Map each job name to its SQL query over the source tables for the default run date."""
    return {
        path.stem: with_shared_relations(path.read_text(encoding="utf-8"))
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _SHARED_RELATIONS_PATH
    }
