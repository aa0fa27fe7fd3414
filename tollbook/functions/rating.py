"""Rating expressions: billed time, rate choice and exact money arithmetic.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; integer rounding uses ``pmod`` and remainders instead of
floating point, and money stays decimal until it is rounded for output.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MOBILE = "Mobile"
MONEY = "decimal(38,2)"
EXACT = "decimal(38,6)"


def is_mobile(called_from: Column) -> Column:
    """True only for the exact origin 'Mobile'; NULL and variants are false."""
    return F.coalesce(called_from == F.lit(MOBILE), F.lit(False))


def rate_for_origin(called_from: Column, mobile_rate: Column, landline_rate: Column) -> Column:
    """Mobile rate for origin exactly 'Mobile', the landline rate otherwise."""
    return F.when(is_mobile(called_from), mobile_rate).otherwise(landline_rate)


def round_up_to(x: Column, step) -> Column:
    """The next multiple of ``step`` at or above ``x`` (towards +infinity)."""
    step = step if isinstance(step, Column) else F.lit(step)
    return x + F.pmod(-x, step)


def truncate_to(x: Column, step) -> Column:
    """The multiple of ``step`` nearest ``x`` towards zero."""
    step = step if isinstance(step, Column) else F.lit(step)
    return x - x % step


def client_minutes(duration_seconds: Column) -> Column:
    """Whole minutes, rounded up: 61 s is 2, 0 s is 0, -7 s is 0; NULL stays NULL."""
    return (round_up_to(duration_seconds, 60) / F.lit(60)).cast("long")


def billed_seconds(
    duration_seconds: Column, minimum_seconds: Column, step_seconds: Column, direction: Column
) -> Column:
    """Carrier billed seconds under one vendor rule.

    With a minimum ``m``: ``m`` for calls up to ``m`` seconds, then ``m`` plus the
    rest rounded to the step. Without one: the duration rounded to the step,
    up towards +infinity, or towards zero when the direction is 'truncate'.
    A NULL duration, step or direction gives NULL.
    """

    def to_step(x: Column) -> Column:
        return (
            F.when(direction == F.lit("truncate"), truncate_to(x, step_seconds))
            .when(direction == F.lit("up"), round_up_to(x, step_seconds))
        )

    return (
        F.when(minimum_seconds.isNull(), to_step(duration_seconds))
        .when(duration_seconds <= minimum_seconds, minimum_seconds)
        .otherwise(minimum_seconds + to_step(duration_seconds - minimum_seconds))
    )


@dataclass(frozen=True)
class VendorRule:
    """How a carrier turns call seconds into billed seconds."""

    vendor: str
    minimum_seconds: int | None
    step_seconds: int
    direction: str


# The carrier rules the legacy billing reports hard-code by vendor name:
# Vendor 1 bills 6-second steps, Vendor 2 every second, Vendor 3 whole minutes,
# Vendor 4 a 30-second minimum then 6-second steps, and Vendor 5 30-second
# steps rounded down (its integer division truncates).
REPORT_RULES = (
    VendorRule("Vendor 1", None, 6, "up"),
    VendorRule("Vendor 2", None, 1, "up"),
    VendorRule("Vendor 3", None, 60, "up"),
    VendorRule("Vendor 4", 30, 6, "up"),
    VendorRule("Vendor 5", None, 30, "truncate"),
)


def rule_billed_seconds(
    vendor: Column, duration_seconds: Column, rules: tuple[VendorRule, ...] = REPORT_RULES
) -> Column:
    """Billed seconds chosen by exact vendor name from fixed rules; NULL for
    any other vendor (a ``CASE`` with no ``ELSE``)."""
    expr = None
    for rule in rules:
        minimum = F.lit(rule.minimum_seconds).cast("long")
        billed = billed_seconds(
            duration_seconds, minimum, F.lit(rule.step_seconds).cast("long"), F.lit(rule.direction)
        )
        cond = vendor == F.lit(rule.vendor)
        expr = F.when(cond, billed) if expr is None else expr.when(cond, billed)
    return expr


def money(amount: Column) -> Column:
    """Round to cents, halves away from zero, as ``decimal(38,2)``."""
    return F.round(amount, 2).cast(MONEY)


def exact(amount: Column) -> Column:
    """An unrounded amount as ``decimal(38,6)``."""
    return amount.cast(EXACT)


def _int_div(x: Column, y: Column) -> Column:
    """Floor division of non-negative decimal integers, computed exactly."""
    return ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")


def ratio_pct(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """``round(numerator / denominator * 100, 2)`` with halves away from zero.

    Both inputs are amounts with at most ``decimals`` decimals. The quotient is
    formed in integers, so no intermediate rounding can move a half-cent boundary.
    NULL when either input is NULL or the denominator is 0.
    """
    unit = F.lit(10**decimals)
    n, d = ((x.cast(f"decimal(38,{decimals})") * unit).cast("decimal(38,0)") for x in (numerator, denominator))
    magnitude = _int_div(F.abs(n) * F.lit(20000) + F.abs(d), F.abs(d) * F.lit(2))
    hundredths = magnitude * F.signum(n).cast("int") * F.signum(d).cast("int")
    return F.when(d != F.lit(0), (hundredths / F.lit(100)).cast(MONEY))


def margin_pct(billing: Column, cost: Column, decimals: int = 2) -> Column:
    """Gross margin percentage (billing - cost) / billing x 100, to 2 places;
    NULL when billing is 0 or either amount is NULL."""
    return ratio_pct(billing - cost, billing, decimals)


def margin_pct_zero_guarded(billing: Column, cost: Column) -> Column:
    """As ``margin_pct`` but 0 when billing is exactly 0, even if cost is
    NULL, as the guarded legacy reports do."""
    return F.when(billing == F.lit(0), F.lit(0).cast(MONEY)).otherwise(margin_pct(billing, cost))


def ceil_div_positive(numerator: Column, denominator: Column) -> Column:
    """Exact ``ceil(numerator / denominator)`` for decimal inputs with at most
    10 decimals and ``denominator > 0``; both are scaled to integers first."""
    scale = F.lit(Decimal(10**10))
    n = (numerator.cast("decimal(38,10)") * scale).cast("decimal(38,0)")
    d = (denominator.cast("decimal(38,10)") * scale).cast("decimal(38,0)")
    return ((n + F.pmod(-n, d)) / d).cast("decimal(38,0)")
