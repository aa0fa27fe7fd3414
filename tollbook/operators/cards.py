"""Per-account card terms: one row per account, so a join can never multiply calls.

The ledger needs, for each account, how many rows each rate card holds and,
when there is exactly one, that row's values. Both cards are reduced with a
partial (map-side) aggregation to one row per account and then full-outer
joined into a single dimension, so the call table is joined only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.operators.broadcast import bounded_broadcast

STATUS_NO_CLIENT = "no_client_rate"
STATUS_NO_CARRIER = "no_carrier_rate"
STATUS_AMBIGUOUS = "ambiguous_rate"
STATUS_UNKNOWN_VENDOR = "unknown_vendor"
STATUS_NO_DURATION = "no_duration"
STATUS_OK = "ok"


def _only_if_single(rows: str, column) -> F.Column:
    return F.when(F.col(rows) == 1, column)


def client_terms(client_rates: DataFrame, keys: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """One row per ``keys``: client card row count and the single row's values."""
    grouped = client_rates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("client_rows"),
        F.max("country").alias("country"),
        F.max("mobile_rate").alias("client_mobile_rate"),
        F.max("landline_rate").alias("client_landline_rate"),
    )
    return grouped.select(
        *keys,
        "client_rows",
        *[
            _only_if_single("client_rows", F.col(c)).alias(c)
            for c in ("country", "client_mobile_rate", "client_landline_rate")
        ],
    )


def carrier_terms(carrier_rates: DataFrame, keys: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """One row per ``keys``: carrier card row count and the single row's values."""
    grouped = carrier_rates.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("carrier_rows"),
        F.max("vendor").alias("vendor"),
        F.max("country").alias("carrier_country"),
        F.max("number_type").alias("number_type"),
        F.max("mobile_rate").alias("carrier_mobile_rate"),
        F.max("landline_rate").alias("carrier_landline_rate"),
    )
    cols = ("vendor", "carrier_country", "number_type", "carrier_mobile_rate", "carrier_landline_rate")
    return grouped.select(
        *keys,
        "carrier_rows",
        *[_only_if_single("carrier_rows", F.col(c)).alias(c) for c in cols],
    )


def with_rules(terms: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """Attach each account's vendor rule (NULL when its vendor has none)."""
    rules = bounded_broadcast(
        vendor_rules.select(
            F.col("vendor").alias("rule_vendor"),
            "minimum_seconds",
            "step_seconds",
            "direction",
        )
    )
    return terms.join(rules, terms["vendor"] == rules["rule_vendor"], "left")


def account_terms(
    client_rates: DataFrame, carrier_rates: DataFrame, vendor_rules: DataFrame
) -> DataFrame:
    """The per-account dimension the ledger joins: both cards plus the rule."""
    terms = client_terms(client_rates).join(carrier_terms(carrier_rates).hint("shuffle_hash"), "account_id", "full_outer")
    return with_status(terms, vendor_rules)


def with_status(terms: DataFrame, vendor_rules: DataFrame) -> DataFrame:
    """``terms`` with the vendor's rule and ``account_status``.

    That is the ledger status that depends on the terms alone: the first that
    applies of no client row, no carrier row, two or more rows in either card,
    a vendor without a rule; otherwise NULL (rated).
    """
    terms = with_rules(terms, vendor_rules)
    status = (
        F.when(F.col("client_rows").isNull(), F.lit(STATUS_NO_CLIENT))
        .when(F.col("carrier_rows").isNull(), F.lit(STATUS_NO_CARRIER))
        .when((F.col("client_rows") > 1) | (F.col("carrier_rows") > 1), F.lit(STATUS_AMBIGUOUS))
        .when(F.col("rule_vendor").isNull(), F.lit(STATUS_UNKNOWN_VENDOR))
    )
    return terms.withColumn("account_status", status)
