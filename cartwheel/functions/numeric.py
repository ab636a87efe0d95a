"""Exact money and percentage arithmetic as Spark column expressions.

Money is DECIMAL(18,2) and is summed as a decimal, so totals are exact in any
order. Ratios (means, percentages, lifts) are rounded half away from zero by
integer arithmetic instead of a floating-point or intermediate-decimal
division: if the value in units of 10**-scale is a / b with b > 0, the rounded
value is sign(a) * ((2|a| + b) div (2b)). This never rounds twice and gives the
same digits on every engine and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"
EXACT_INT = "decimal(38,0)"


def money(col: Column) -> Column:
    """Cast an exact sum of money to the output type DECIMAL(38,2)."""
    return col.cast(MONEY)


def exact_int(col: Column) -> Column:
    """Widen an integer count to DECIMAL(38,0) so products of counts cannot overflow."""
    return col.cast(EXACT_INT)


def round_ratio(numer: Column, denom: Column, scale: int = 2, precision: int = 38) -> Column:
    """numer / denom rounded half away from zero to `scale` places, exactly.

    `numer` must be exact and have at most `scale` fraction digits (a count, a
    money sum, or a product of counts); `denom` must be an exact integer. The
    result is DECIMAL(precision, scale), or null when either side is null or
    denom is 0.
    """
    factor = 10**scale
    b = denom.cast(EXACT_INT)
    a = (numer * F.lit(factor)).cast(EXACT_INT) * F.when(b < 0, F.lit(-1)).otherwise(F.lit(1))
    safe_b = F.when(b != 0, F.abs(b))
    units = F.call_function("div", F.abs(a) * F.lit(2) + safe_b, safe_b * F.lit(2))
    signed = F.when(a < 0, -units).otherwise(units)
    return (signed.cast("decimal(20,0)") / F.lit(factor)).cast(f"decimal({precision},{scale})")


def pct(part: Column, whole: Column, precision: int = 10) -> Column:
    """100 * part / whole, rounded half away from zero to 2 places; null when whole is 0."""
    return round_ratio(exact_int(part) * F.lit(100), whole, 2, precision)


def exact_mean(total: Column, n: Column, precision: int = 38) -> Column:
    """Mean of an exact total over n rows, rounded half away from zero to 2 places."""
    return round_ratio(total, n, 2, precision)


def double_ratio(numer: Column, denom: Column) -> Column:
    """Unrounded ratio of two exact values as a double, divided once; null when denom is 0."""
    d = denom.cast("double")
    return F.when(d != 0, numer.cast("double") / d)


def double_mean(col: Column) -> Column:
    """Unrounded mean of an integer column: exact sum divided once by the count."""
    return double_ratio(F.sum(col), F.count(col))
