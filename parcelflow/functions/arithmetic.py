"""Ratios, percentages and loan payments that never raise on division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, rint, try_divide, when

from parcelflow.functions.columns import as_column


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None).cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning infinity with the sign of x for x/0 and null for 0/0.

    Infinite values still sort correctly, so those rows count towards a median.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    zero_division_case = when(denominator == 0, numerator * math.inf)
    return nan_to_null(zero_division_case.otherwise(try_divide(numerator, denominator)))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return try_divide(as_column(part) * 100.0, total)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return a percentage to two decimal places, rounding the floating-point value half to even."""
    return rint(try_divide(part, total) * 100 * 100) / 100


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to the range [`low`, `high`], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def loan_payment(
    principal: Column | str, rate_pct: Column | str, months: int = 360
) -> Column:
    """Compute the fixed monthly payment of an amortising loan from its annual rate in percent."""
    principal = as_column(principal)
    monthly_rate = as_column(rate_pct) / 1200
    payment = try_divide(principal * monthly_rate, 1 - F.pow(1 + monthly_rate, -months))
    return when(monthly_rate == 0, principal / months).otherwise(payment)
