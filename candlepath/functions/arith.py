"""Arithmetic with the missing-value and division rules of the indicators.

Prices arrive with NaN as well as NULL; both mean "missing".  Division
follows floating-point rules instead of raising: x/0 is +inf or -inf by the
sign of x, and 0/0 is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def null_double() -> Column:
    return F.lit(None).cast("double")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    return F.nanvl(c, null_double())


def finite_or_null(c: Column) -> Column:
    """+inf, -inf and NaN become NULL."""
    return F.when(F.abs(c) < F.lit(INF), c)


def div(a: Column, b: Column) -> Column:
    """a / b, with x/0 = +-inf by the sign of x; NULL for 0/0 and where either is NULL."""
    return F.when(b != 0, a / b).when((b == 0) & (a != 0), F.signum(a) * F.lit(INF))


def relative_change(current: Column, base: Column) -> Column:
    """current / base - 1, with the division rule of :func:`div`."""
    return div(current, base) - F.lit(1.0)
