"""Strict reading of number text.

A valid number is an optional sign, digits with an optional point and
fraction, and an optional exponent, with white space around it ignored.
NaN and infinity are not numbers.  Whole-number columns take only an optional
sign and digits, so ``'12.000'`` is not a valid count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number text for fractional and for whole-number columns.
DECIMAL_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def is_container_text(text: Column) -> Column:
    """True when extracted JSON text is an array or object, not a scalar."""
    return text.rlike(r"^\s*[\[{]")


def to_double(text: Column) -> Column:
    """Number text to double, null when the text is not a valid number."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_long(text: Column) -> Column:
    """Whole-number text to long, null when not a valid in-range integer."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("long"))


def is_bad_number(text: Column, kind: str) -> Column:
    """True when a present scalar value is not a valid number of ``kind``.

    Missing values, JSON nulls, arrays and objects are not bad: they read as
    null without being an error.
    """
    parsed = to_long(text) if kind == "long" else to_double(text)
    return text.isNotNull() & ~is_container_text(text) & parsed.isNull()
