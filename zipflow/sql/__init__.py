"""Reference SQL (DuckDB dialect) stating what the queries return.

Each ``<query>.sql`` file reads the tables as views under their own names.
``{valid_events}`` in a file stands for the shared definition of a valid
archive event (``valid_events.sql``), so the rules are written once.
Queries whose result SQL cannot state exactly (streams with lateness
bounds, estimates, random draws) have no file.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
FRAGMENTS = ("valid_events", "topic_events", "sales_cells", "price_cells")


def _fragment(name: str) -> str:
    return (HERE / "fragments" / f"{name}.sql").read_text().strip()


def load(name: str) -> str:
    """The SQL of one query with shared fragments filled in."""
    text = (HERE / f"{name}.sql").read_text()
    for frag in FRAGMENTS:
        token = "{" + frag + "}"
        if token in text:
            text = text.replace(token, _fragment(frag))
    return text


def all_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: load(p.stem) for p in sorted(HERE.glob("*.sql"))}
