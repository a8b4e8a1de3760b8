"""Conversion of raw feed text to warehouse types.

A raw feed holds every field as text, exactly as read from a CSV file. The
rules, applied per field:

* the last field of a row loses one trailing carriage return (CRLF files);
* an empty field, or one of spaces only, is NULL and valid;
* integers, decimals and dates are read after trimming spaces;
* an integer is an optional sign and digits within the type's range;
* a ``DECIMAL(p,2)`` is an optional sign, at most ``p - 2`` integer digits and
  an optional point with at most two decimals;
* a date is ``yyyy-MM-dd`` naming a real day;
* text is kept exactly (``NA`` stays text) and fails only when longer than its
  column width.

All checks are built-in expressions, so conversion runs inside whole-stage
code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.tables import TableSpec

_INT_RE = r"\A[+-]?[0-9]+\z"
_DATE_RE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _decimal_re(int_digits: int) -> str:
    return rf"\A[+-]?([0-9]{{1,{int_digits}}}(\.[0-9]{{0,2}})?|\.[0-9]{{1,2}})\z"


@dataclass(frozen=True)
class FieldRule:
    """How one raw text field converts: its target type, validity and value."""

    name: str
    dtype: T.DataType
    width: int | None


def field_rules(spec: TableSpec) -> list[FieldRule]:
    return [FieldRule(f.name, f.dataType, spec.widths.get(f.name)) for f in spec.schema.fields]


def field_text(raw: Column, is_last: bool) -> Column:
    """The field as the rules see it: the last field loses a trailing CR."""
    return F.regexp_replace(raw, r"\r\z", "") if is_last else raw


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == F.lit(""))


def convert_field(text: Column, rule: FieldRule) -> tuple[Column, Column]:
    """Return ``(value, ok)`` for one field; ``value`` is NULL when blank or bad."""
    blank = is_blank(text)
    trimmed = F.trim(text)
    dtype = rule.dtype
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        cast = trimmed.try_cast(dtype)
        valid = trimmed.rlike(_INT_RE) & cast.isNotNull()
        value = cast
    elif isinstance(dtype, T.DecimalType):
        cast = trimmed.try_cast(dtype)
        valid = trimmed.rlike(_decimal_re(dtype.precision - dtype.scale)) & cast.isNotNull()
        value = cast
    elif isinstance(dtype, T.DateType):
        cast = trimmed.try_cast(T.DateType())
        valid = trimmed.rlike(_DATE_RE) & cast.isNotNull()
        value = cast
    else:
        valid = F.lit(True) if rule.width is None else (F.length(text) <= F.lit(rule.width))
        value = text
    ok = blank | valid
    converted = F.when(blank | ~valid, F.lit(None).cast(dtype)).otherwise(value)
    return converted, ok
