"""Billed time and money rounding at their boundaries."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tollbook.functions import rating

# seconds: client minutes, Vendor 1..5 as the legacy reports bill them, and
# Vendor 5 rounded up (the ledger's rule).
BOUNDARIES = [
    (-7, 0, -6, -7, 0, 30, 0, 0),
    (0, 0, 0, 0, 0, 30, 0, 0),
    (1, 1, 6, 1, 60, 30, 0, 30),
    (6, 1, 6, 6, 60, 30, 0, 30),
    (7, 1, 12, 7, 60, 30, 0, 30),
    (29, 1, 30, 29, 60, 30, 0, 30),
    (30, 1, 30, 30, 60, 30, 30, 30),
    (31, 1, 36, 31, 60, 36, 30, 60),
    (59, 1, 60, 59, 60, 60, 30, 60),
    (60, 1, 60, 60, 60, 60, 60, 60),
    (61, 2, 66, 61, 120, 66, 60, 90),
    (None, None, None, None, None, None, None, None),
]

VENDORS = ["Vendor 1", "Vendor 2", "Vendor 3", "Vendor 4", "Vendor 5"]


@pytest.fixture(scope="module")
def durations(spark):
    return spark.createDataFrame([(row[0],) for row in BOUNDARIES], "d long")


def test_billed_time_at_boundaries(durations):
    d = F.col("d")
    up30 = rating.billed_seconds(d, F.lit(None).cast("long"), F.lit(30).cast("long"), F.lit("up"))
    cols = [rating.client_minutes(d)] + [rating.rule_billed_seconds(F.lit(v), d) for v in VENDORS] + [up30]
    got = {r[0]: tuple(r[1:]) for r in durations.select(d, *cols).collect()}
    for row in BOUNDARIES:
        assert got[row[0]] == row[1:], row[0]


def test_unknown_vendor_bills_null(durations):
    out = durations.select(rating.rule_billed_seconds(F.lit("Vendor 9"), F.col("d")).alias("b")).collect()
    assert all(r["b"] is None for r in out)


def test_origin_rate_choice(spark):
    df = spark.createDataFrame([("Mobile",), ("mobile",), ("Mobile ",), ("Landline",), (None,)], "o string")
    chosen = [r[0] for r in df.select(rating.rate_for_origin(F.col("o"), F.lit(2), F.lit(1))).collect()]
    assert chosen == [2, 1, 1, 1, 1]


def test_money_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame(
        [(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("0.004999"),), (None,)], "x decimal(38,6)"
    )
    got = [r[0] for r in df.select(rating.money(F.col("x"))).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.00"), None]


def test_margin_percentages(spark):
    df = spark.createDataFrame(
        [
            (Decimal("4.31"), Decimal("1.54")),
            (Decimal("0.00"), Decimal("0.09")),
            (Decimal("0.00"), None),
            (Decimal("3.00"), Decimal("3.00")),
            (Decimal("1.00"), Decimal("2.50")),
        ],
        "b decimal(38,2), c decimal(38,2)",
    )
    got = df.select(
        rating.margin_pct(F.col("b"), F.col("c")), rating.margin_pct_zero_guarded(F.col("b"), F.col("c"))
    ).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("64.27"), Decimal("64.27")),
        (None, Decimal("0.00")),
        (None, Decimal("0.00")),
        (Decimal("0.00"), Decimal("0.00")),
        (Decimal("-150.00"), Decimal("-150.00")),
    ]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=100_000), min_size=2, max_size=40, unique=True))
def test_billed_time_never_falls_as_duration_grows(spark, seconds):
    ordered = sorted(seconds)
    df = spark.createDataFrame([(s,) for s in ordered], "d long")
    cols = [rating.client_minutes(F.col("d"))] + [rating.rule_billed_seconds(F.lit(v), F.col("d")) for v in VENDORS]
    out = [tuple(r) for r in df.orderBy("d").select(*cols).collect()]
    for earlier, later in zip(out, out[1:]):
        assert all(a <= b for a, b in zip(earlier, later))
