"""Named jobs of the click pipeline, each a function of (spark, data folder).

``duckdb_sql(name)`` returns a DuckDB statement that computes the same
rows over the stored tables; the test suite compares each job with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def duckdb_sql(name: str) -> str:
    """DuckDB SQL computing the rows of job ``name`` over the stored tables.

    Statements over decoded clicks start from the shared ``clicks.sql``
    block, which decodes and de-duplicates ``click_records``.
    """
    body = (_SQL_DIR / f"{name}.sql").read_text()
    if "-- uses: clicks" in body:
        return (_SQL_DIR / "clicks.sql").read_text() + "\n" + body
    return body


def duckdb_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem != "clicks")
