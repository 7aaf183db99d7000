"""Exact means.

``F.avg`` on a DECIMAL(5,2) column returns a value already rounded to six
places, so rounding it again to two places rounds twice, and a decimal
quotient of large sums loses digits when Spark caps precision at 38.  The
helpers here therefore round with integer arithmetic: for a sum ``S`` with
two decimal places over ``n`` values, the mean rounded half away from zero
to two places is ``sign(S) * ((2 * |100 S| + n) div (2 n)) / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integer_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator div denominator`` for non-negative whole decimals, computed exactly."""
    return (numerator - F.pmod(numerator, denominator)) / denominator


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places, as DECIMAL(10, scale).

    ``total`` must have at most ``scale`` decimal places (a sum of DECIMAL(p, 2)
    values for the default).  NULL when ``count`` is 0 or NULL.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    q = _integer_quotient(F.lit(2) * F.abs(units) + n, F.lit(2) * n)
    signed = F.when(units < 0, -q).otherwise(q)
    value = (signed.cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal(10,{scale})")
    return F.when(count > 0, value)


def unrounded_mean(total: Column, count: Column) -> Column:
    """``total / count`` as DOUBLE from the exact sum; NULL when ``count`` is 0 or NULL."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))

