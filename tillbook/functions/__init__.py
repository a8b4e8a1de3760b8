"""Column-expression helpers. All are built-in Spark expressions (no UDFs)."""

from tillbook.functions.dates import month_start, month_text, next_month_text
from tillbook.functions.rounding import (
    cents_half_away,
    cents_half_even,
    round_cents_exact,
)

__all__ = [
    "cents_half_away",
    "cents_half_even",
    "month_start",
    "month_text",
    "next_month_text",
    "round_cents_exact",
]
