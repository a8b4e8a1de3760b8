"""Rounding rules for money.

Three different rules are in use and none of them is Spark's ``round``:

* Sale amounts are repriced in binary64 and rounded as ``rint(x * 100) / 100``:
  the product ``x * 100`` is rounded to the nearest integer, ties to even.
* Forecasts are rounded to cents on the exact binary value of the double, ties
  to even, which is what a correctly rounding ``round(x, 2)`` does. ``x * 100``
  can itself round across a half-cent, so :func:`round_cents_exact` splits the
  product into an exact sum of doubles first.
* Mean discounts are rounded half away from zero to six decimals, in exact
  integer arithmetic (:func:`tillbook.functions.money.mean_half_up`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_half_even(x: Column | str) -> Column:
    """``rint(x * 100) / 100`` in binary64: the repricing rule for sale amounts."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def cents_half_away(x: Column | str) -> Column:
    """Like :func:`cents_half_even` but a tie of ``x * 100`` goes away from zero."""
    y = _col(x) * F.lit(100.0)
    tie = F.abs(y - F.floor(y)) == F.lit(0.5)
    away = F.when(y > 0, F.ceil(y)).otherwise(F.floor(y)).cast("double")
    return F.when(tie, away).otherwise(F.rint(y)) / F.lit(100.0)


def _two_sum(a: Column, b: Column) -> tuple[Column, Column]:
    """Knuth's TwoSum: ``a + b == s + e`` exactly, with ``s`` the rounded sum."""
    s = a + b
    bb = s - a
    e = (a - (s - bb)) + (b - bb)
    return s, e


def round_cents_exact(x: Column | str) -> Column:
    """Round a double to two decimals on its exact binary value, ties to even.

    ``100 * x`` is formed exactly as ``s + e`` from the exact multiples
    ``64x``, ``32x`` and ``4x``; the rounded integer of ``s`` is corrected
    with the sign of the tiny residue ``e`` when ``s`` sits on a half.
    """
    v = _col(x)
    s1, e1 = _two_sum(v * F.lit(64.0), v * F.lit(32.0))
    s2, e2 = _two_sum(s1, v * F.lit(4.0))
    e = e1 + e2
    k = F.rint(s2)
    f = s2 - k
    half = F.abs(f) == F.lit(0.5)
    corrected = (
        F.when(~half, k)
        .when(e > 0, s2 + F.lit(0.5))
        .when(e < 0, s2 - F.lit(0.5))
        .otherwise(k)
    )
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(corrected / F.lit(100.0))
