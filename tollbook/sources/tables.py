"""Readers for the monthly call files, the two rate cards and the fixed tables.

A billing quarter is described by ``BillingFolder``: which file holds which
billing month, and the first UTC day of each month. Every reader applies the
declared schema, so that Catalyst can push filters and column pruning into the
Parquet scan, and refuses a table that lacks a declared column: Spark would read
it as NULL and quietly drop or misprice the calls.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.sources import schemas


@dataclass(frozen=True)
class MonthFile:
    """One monthly call file: the period name it is billed under, the table
    name in the folder, and the first UTC day of that month."""

    period: str
    table: str
    month_start: dt.date


# The quarter the sample folders hold: January to March 2026, one file per
# billing month, named as the billing system names its periods.
DEFAULT_MONTHS = (
    MonthFile("Jan", "calls_jan", dt.date(2026, 1, 1)),
    MonthFile("Feb", "calls_feb", dt.date(2026, 2, 1)),
    MonthFile("March", "calls_mar", dt.date(2026, 3, 1)),
)


@dataclass(frozen=True)
class BillingFolder:
    """A folder of Parquet tables: monthly call files plus the rate cards."""

    root: str
    months: tuple[MonthFile, ...] = field(default=DEFAULT_MONTHS)
    fmt: str = "parquet"

    def path(self, table: str) -> str:
        return posixpath.join(self.root, f"{table}.{self.fmt}")


#: (application, path) of the tables whose columns were checked.
_checked: set[tuple[str, str]] = set()


def _read(spark: SparkSession, folder: BillingFolder, table: str, schema) -> DataFrame:
    """``table`` with its declared schema; its columns are checked once per application."""
    seen = (spark.sparkContext.applicationId, folder.path(table))
    if seen not in _checked:
        try:
            found = {c.lower() for c in spark.read.format(folder.fmt).load(folder.path(table)).columns}
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            found = {c.lower() for c in schema.names}  # a folder without files is an empty table
        if missing := [c for c in schema.names if c.lower() not in found]:
            raise ValueError(f"table {table} lacks the columns {', '.join(missing)}")
        _checked.add(seen)
    return spark.read.schema(schema).format(folder.fmt).load(folder.path(table))


def read_month(spark: SparkSession, folder: BillingFolder, month: MonthFile) -> DataFrame:
    """All rows of one monthly file, tagged with the period it was billed in."""
    calls = _read(spark, folder, month.table, schemas.MONTHLY_CALLS)
    return calls.select(F.lit(month.period).alias("period"), *schemas.MONTHLY_CALLS.names)


def read_months(
    spark: SparkSession, folder: BillingFolder, months: tuple[MonthFile, ...] | None = None
) -> DataFrame:
    """Every row of the monthly files, repeats kept (``UNION ALL``)."""
    months = folder.months if months is None else months
    frames = [read_month(spark, folder, m) for m in months]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_client_rates(spark: SparkSession, folder: BillingFolder) -> DataFrame:
    return _read(spark, folder, "client_rates", schemas.CLIENT_RATES)


def read_carrier_rates(spark: SparkSession, folder: BillingFolder) -> DataFrame:
    return _read(spark, folder, "carrier_rates", schemas.CARRIER_RATES)


def read_client_rate_history(spark: SparkSession, folder: BillingFolder) -> DataFrame:
    return _read(spark, folder, "client_rate_history", schemas.CLIENT_RATE_HISTORY)


def read_carrier_rate_history(spark: SparkSession, folder: BillingFolder) -> DataFrame:
    return _read(spark, folder, "carrier_rate_history", schemas.CARRIER_RATE_HISTORY)


def read_carrier_invoices(spark: SparkSession, folder: BillingFolder) -> DataFrame:
    return _read(spark, folder, "carrier_invoices", schemas.CARRIER_INVOICES)


def read_vendor_rules(spark: SparkSession, folder: BillingFolder) -> DataFrame:
    return _read(spark, folder, "vendor_rules", schemas.VENDOR_RULES)


def read_rate_scenarios(spark: SparkSession, folder: BillingFolder) -> DataFrame:
    return _read(spark, folder, "rate_scenarios", schemas.RATE_SCENARIOS)


def month_starts(spark: SparkSession, months: tuple[MonthFile, ...]) -> DataFrame:
    """A tiny table of (period, month_start date), one row per billing month."""
    return spark.createDataFrame(
        [(m.period, m.month_start) for m in months], "period string, month_start date"
    )


def month_start_column(period_col, months: tuple[MonthFile, ...]):
    """The first UTC day of a row's billing month, as a date Column."""
    expr = None
    for m in months:
        value = F.lit(m.month_start)
        expr = F.when(period_col == m.period, value) if expr is None else expr.when(
            period_col == m.period, value
        )
    return expr
