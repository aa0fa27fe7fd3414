"""Compare a Spark result with the same query run by DuckDB over the same
Parquet tables (registered as views under their table names)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "calls_jan",
    "calls_feb",
    "calls_mar",
    "client_rates",
    "carrier_rates",
    "vendor_rules",
    "rate_scenarios",
    "client_rate_history",
    "carrier_rate_history",
    "carrier_invoices",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, int):
        return ("num", Decimal(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", round(value, 9))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def compare(spark_df, source_dir: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty if equal).

    Columns are matched by name; floats compare to 9 decimals, decimals and
    integers exactly, timestamps as UTC instants.
    """
    columns, duck = duckdb_rows(source_dir, sql)
    problems = []
    if set(columns) != set(spark_df.columns):
        problems.append(f"columns differ: spark {spark_df.columns} duckdb {columns}")
        return problems
    ordered = spark_df.select(*columns).collect()
    got = normalised([tuple(r) for r in ordered])
    want = normalised(duck)
    if len(got) != len(want):
        problems.append(f"row count: spark {len(got)} duckdb {len(want)}")
    got_count, want_count = Counter(got), Counter(want)
    missing = list((want_count - got_count).elements())
    extra = list((got_count - want_count).elements())
    if missing:
        problems.append(f"{len(missing)} rows only in duckdb, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} rows only in spark, e.g. {extra[:3]}")
    return problems
