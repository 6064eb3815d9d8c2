"""Exact decimal helpers.

Spark's ``avg`` over ``DECIMAL(18,2)`` keeps six places (rounded half up) before any later
rounding, so ``bround(avg(x), 2)`` can round twice.  :func:`half_even_mean` instead divides the
exact sum in cents by the count with integer quotient and remainder and rounds half to even once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_mean(total: Column, count: Column, scale: int = 2,
                   result_type: str = "decimal(18,2)") -> Column:
    """Exact mean ``total / count`` rounded half to even to ``scale`` places; null when count is 0.

    ``total`` must be a decimal with at most ``scale`` places (a sum of such values).
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = F.abs(units)
    remainder = magnitude % n
    quotient = ((magnitude - remainder) / n).cast("decimal(38,0)")
    twice = remainder * F.lit(2)
    round_up = (twice > n) | ((twice == n) & ((quotient % F.lit(2)) == F.lit(1)))
    rounded = quotient + F.when(round_up, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    value = (signed * F.lit(Decimal(1).scaleb(-scale))).cast(result_type)
    return F.when(count > 0, value)
