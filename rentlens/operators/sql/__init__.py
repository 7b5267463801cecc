"""Reference SQL that states what some queries return.

Each ``<query>.sql`` file is a single DuckDB-compatible statement over the
landing tables registered as views under their own names. The tests run the
statement and the Spark query on the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


# Queries whose JSON number cells are compared by value: the SQL keeps a
# number's text as written (``194692.0``), Spark renders the value (``194692``).
BY_VALUE = frozenset(
    {"bronze_ingest_documents", "malformed_document_rows", "streaming_document_ingest", "incremental_panel_merge"}
)


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def exact() -> list[str]:
    """Names of queries whose reference SQL returns exactly the same rows."""
    return [n for n in available() if n not in BY_VALUE]
