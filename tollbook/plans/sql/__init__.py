"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each ``<job>.sql`` file is a plain query over the input tables, under their
own names, and over shared views. A line ``-- views: staged, ledger`` at the top
names the views a query uses: ``<view>.view.sql`` files, the queries of other
jobs, or a ledger, which is ``pricing.template.sql`` over the calls with their
account's terms. ``reference_sql`` puts them in front as common table
expressions, so the result is one statement. The SQL is written independently
of the Spark code (the fan-out reports use the literal customer-name join, for
instance), so tests comparing the two check each other.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
#: Ledgers and the view that holds their calls with the terms in force.
_LEDGERS = {"ledger": "card_terms", "dated_ledger": "dated_terms", "first_day_ledger": "first_day_terms"}


def _view_sql(view: str) -> str:
    if terms := _LEDGERS.get(view):
        return f"-- views: {terms}\n" + (_HERE / "pricing.template.sql").read_text().format(terms=terms)
    path = _HERE / f"{view}.view.sql"
    return (path if path.exists() else _HERE / f"{view}.sql").read_text()


def _needed_views(text: str, found: dict[str, str]) -> dict[str, str]:
    """The views that ``text`` names and those they need, each after what it needs."""
    first = text.partition("\n")[0]
    if first.startswith("-- views:"):
        for view in first.removeprefix("-- views:").split(","):
            if view.strip() not in found:
                sql = _view_sql(view.strip())
                _needed_views(sql, found)
                found[view.strip()] = sql
    return found


def reference_sql(name: str) -> str:
    """The single-statement DuckDB SQL for job ``name``."""
    text = (_HERE / f"{name}.sql").read_text()
    views = _needed_views(text, {})
    if not views:
        return text
    ctes = ",\n".join(f"{view} AS (\n{sql}\n)" for view, sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n) AS result"


def reference_queries() -> dict[str, str]:
    """All jobs that have reference SQL, by job name."""
    names = sorted(p.name.removesuffix(".sql") for p in _HERE.glob("*.sql"))
    return {name: reference_sql(name) for name in names if not name.endswith((".view", ".template"))}
