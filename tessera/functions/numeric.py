"""Numeric and array column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ln(c: Column | str) -> Column:
    """Natural log; null where the argument is not positive."""
    x = _c(c)
    return F.when(x > 0, F.ln(x))


def safe_log10(c: Column | str) -> Column:
    x = _c(c)
    return F.when(x > 0, F.log10(x))


def safe_log1p(c: Column | str) -> Column:
    """ln(1 + x); null where 1 + x is not positive."""
    x = _c(c)
    return F.when(x + 1 > 0, F.log1p(x))


def safe_sqrt(c: Column | str) -> Column:
    x = _c(c)
    return F.when(x >= 0, F.sqrt(x))


def power(c: Column | str, p: float = 2) -> Column:
    return F.pow(_c(c), F.lit(p))


def hypotenuse(x: Column | str, y: Column | str) -> Column:
    """Length of (x, y) as ``sqrt(x*x + y*y)``."""
    a, b = _c(x).cast("double"), _c(y).cast("double")
    return F.sqrt(a * a + b * b)


def bucket_toward_zero(c: Column | str, width: int = 10) -> Column:
    """``x - x % width`` with the remainder taking the sign of x: 37 -> 30, -7 -> 0, -13 -> -10."""
    x = _c(c)
    return x - x % F.lit(width)


def array_cast_sum(c: Column | str) -> Column:
    """Sum of the elements of an array, each cast to double (null elements count as 0)."""
    return F.aggregate(F.transform(_c(c), lambda e: F.coalesce(e.cast("double"), F.lit(0.0))), F.lit(0.0),
                       lambda acc, e: acc + e)


def array_head(c: Column | str) -> Column:
    return F.try_element_at(_c(c), F.lit(1))


def array_last(c: Column | str) -> Column:
    return F.try_element_at(_c(c), F.lit(-1))


def array_tail(c: Column | str) -> Column:
    """All elements but the first."""
    a = _c(c)
    return F.slice(a, 2, F.greatest(F.size(a) - 1, F.lit(0)))
