"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column | str) -> Column:
    """First day of the calendar month of ``date`` (NULL stays NULL)."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "MM")


def month_text(month: Column | str) -> Column:
    """A month as ``yyyy-MM`` text."""
    return F.date_format(F.col(month) if isinstance(month, str) else month, "yyyy-MM")


def next_month_text(month: Column | str) -> Column:
    """The month after ``month`` as ``yyyy-MM`` text."""
    m = F.col(month) if isinstance(month, str) else month
    return month_text(F.add_months(month_start(m), 1))
