"""Access to the plain-SQL statements kept beside the query code."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` beside the plans."""
    return (_HERE / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every SQL statement kept beside the plans, by query name."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
