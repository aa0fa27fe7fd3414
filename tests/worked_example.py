"""A small, hand-checked billing quarter written as Parquet tables.

Six accounts on both cards (one with an unruled vendor), one account on
neither, and twelve made-up calls covering rounding up, a repeated call, a
NULL customer, truncation on the 30-second vendor, the 30-second minimum on a
zero-second call, NULL and unusual origins, a half cent, a NULL duration and
zero client prices. The ledger's rule table rounds the 30-second vendor up;
the legacy reports use their own fixed rules, which truncate it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tollbook.sources import schemas

UTC = dt.timezone.utc

CLIENT_RATES = [
    (1, "US", "0.50", "0.20"),
    (2, "UK", "0.80", "0.40"),
    (3, "US", "0.60", "0.30"),
    (4, "DE", "0.70", "0.335"),
    (5, "DE", "0", "0"),
    (6, "UK", "0.90", "0.45"),
]

CARRIER_RATES = [
    (1, "Vendor 1", "US", "DID", "0.004", "0.002"),
    (2, "Vendor 5", "UK", "ITFS", "0.005", "0.003"),
    (3, "Vendor 4", "US", "DID", "0.006", "0.003"),
    (4, "Vendor 3", "DE", "ITFS", "0.005", "0.002"),
    (5, "Vendor 2", "DE", "DID", "0.002", "0.001"),
    (6, "Vendor 9", "UK", "DID", "0.004", "0.002"),
]

CALLS = {
    "calls_jan": [
        ("Acme", 1, 61, "Mobile"),
        ("Acme", 1, 61, "Mobile"),
        ("Acme", 1, 30, "Landline"),
        (None, 1, 600, "Mobile"),
    ],
    "calls_feb": [("Acme", 2, 59, "Mobile"), ("Bolt", 3, 0, "Landline"), ("Bolt", 3, 31, None)],
    "calls_mar": [
        ("Cora", 4, 125, "Payphone"),
        ("Cora", 4, None, "Mobile"),
        ("Dune", 5, 45, "Mobile"),
        ("Echo", 6, 60, "Mobile"),
        ("Fern", 7, 90, "Mobile"),
    ],
}

FIRST_CALL = {
    "calls_jan": dt.datetime(2026, 1, 10, 9, tzinfo=UTC),
    "calls_feb": dt.datetime(2026, 2, 10, 9, tzinfo=UTC),
    "calls_mar": dt.datetime(2026, 3, 10, 9, tzinfo=UTC),
}

VENDOR_RULES = [
    ("Vendor 1", None, 6, "up"),
    ("Vendor 2", None, 1, "up"),
    ("Vendor 3", None, 60, "up"),
    ("Vendor 4", 30, 6, "up"),
    ("Vendor 5", None, 30, "up"),
]

RATE_SCENARIOS = [
    ("baseline", "0", "0", "0", "0"),
    ("mobile_10_landline_5", "0.10", "0.05", "0", "0"),
]


def write_tables(spark, root: str, calls=None, client_rates=None, carrier_rates=None) -> None:
    """Write the quarter's seven tables as Parquet under ``root``; any of the
    calls and the two cards can be replaced by other rows."""
    calls = CALLS if calls is None else calls
    client_rates = CLIENT_RATES if client_rates is None else client_rates
    carrier_rates = CARRIER_RATES if carrier_rates is None else carrier_rates

    def save(rows, schema, table):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{table}.parquet")

    save([(a, c, Decimal(m), Decimal(l)) for a, c, m, l in client_rates], schemas.CLIENT_RATES, "client_rates")
    save(
        [(a, v, c, t, Decimal(m), Decimal(l)) for a, v, c, t, m, l in carrier_rates],
        schemas.CARRIER_RATES,
        "carrier_rates",
    )
    for table, rows in calls.items():
        start = FIRST_CALL[table]
        save(
            [(c, a, d, o, start + dt.timedelta(minutes=i)) for i, (c, a, d, o) in enumerate(rows)],
            schemas.MONTHLY_CALLS,
            table,
        )
    save(VENDOR_RULES, schemas.VENDOR_RULES, "vendor_rules")
    save(
        [(s, *[Decimal(x) for x in r]) for s, *r in RATE_SCENARIOS], schemas.RATE_SCENARIOS, "rate_scenarios"
    )
