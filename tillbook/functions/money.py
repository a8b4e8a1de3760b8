"""Exact money arithmetic on whole cents.

Amounts are cents-valued: two-decimal ``DECIMAL`` columns, or doubles that
were rounded to cents. Summing them as 64-bit integer cents is exact (up to
9.2e16 currency units; ANSI mode raises on overflow rather than wrap), does
not depend on how rows are partitioned, and runs on primitive longs. Spark
sums a wide ``DECIMAL`` through ``java.math.BigDecimal`` instead, which is
several times slower per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(x: Column | str) -> Column:
    """A cents-valued amount as a whole number of cents (``bigint``)."""
    return F.rint(_col(x).cast("double") * F.lit(100.0)).cast("long")


def sum_cents(x: Column | str) -> Column:
    """Exact sum in cents; NULLs are skipped and an all-NULL sum is NULL."""
    return F.sum(cents(x))


def cents_to_double(c: Column | str) -> Column:
    """Cents as currency units in binary64 (the nearest double)."""
    return _col(c).cast("double") / F.lit(100.0)


def cents_to_decimal(c: Column | str, precision: int = 22) -> Column:
    """Cents as a ``DECIMAL(precision, 2)``."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},2)")


def mean_half_up(total_cents: str, count: str, scale: int = 6) -> Column:
    """``total_cents / (100 * count)`` rounded half away from zero to ``scale``
    decimals, in exact integer arithmetic; NULL when ``count`` is 0."""
    k = f"(abs({total_cents}) * {10 ** (scale - 2)})"
    rounded = F.expr(f"(2 * {k} + {count}) div (2 * {count})")
    signed = F.when(F.col(total_cents) < 0, -rounded).otherwise(rounded)
    return F.when(F.col(count) > 0, signed.cast("double") / F.lit(float(10**scale)))
