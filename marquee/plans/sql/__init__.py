"""Reference SQL for the queries, in DuckDB's dialect over the raw tables registered as
views under their own names. Each ``<query>.sql`` holds the query body; title queries are
prefixed with the shared cleaned-table definitions in ``cleaned_titles.sql`` and event
queries with ``events.sql``."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIXES = ("cleaned_titles", "events")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _PREFIXES)


def reference_sql(name: str) -> str:
    """Full SQL of query ``name``: its shared prefix, then its body."""
    body = _read(name)
    prefix = _read("events") if (_HERE / "events.sql").exists() and "-- uses: events" in body else _read("cleaned_titles")
    return prefix + "\n" + body
