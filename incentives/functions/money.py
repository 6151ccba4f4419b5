"""Exact money arithmetic on decimals (no binary floating point)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incentives.schema import MONEY, MONEY_SUM

# Optional sign, digits with an optional point, optional exponent, optional
# JVM type suffix.  NaN, Infinity, hex and grouping commas are not numbers here.
AMOUNT_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\z"


def amount_to_cents(text: Column) -> Column:
    """Parse already-trimmed amount text into ``DECIMAL(18,2)``.

    The decimal is taken from the text as written, rounded to cents with
    halves away from zero (``1.005`` gives ``1.01``).  Null when the text is
    not a finite number or does not fit ``DECIMAL(18,2)``.
    """
    # The pattern allows at most one trailing type suffix, so trimming the
    # suffix letters removes exactly that one.
    return F.when(text.rlike(AMOUNT_PATTERN), decimal(F.rtrim(text, F.lit("dDfF")), MONEY))


def decimal(number: Column, dtype: T.DecimalType) -> Column:
    """A number as written, with or without exponent, rounded to a decimal type; null where it does not fit."""
    # An extreme exponent is settled from the text: no cast should expand it.
    place = _first_digit_place(number)
    tiny = place.isNull() | (place < -dtype.scale - 1)
    settled = F.when(tiny, F.lit(0).cast(dtype)).when(place <= dtype.precision - dtype.scale, number.try_cast(dtype))
    return F.when(number.contains("e") | number.contains("E"), settled).otherwise(number.try_cast(dtype))


def _first_digit_place(number: Column) -> Column:
    """Where the first non-zero digit stands, as a power of ten: 2 for 12.5, 0 for 0.5, -1 for 0.05; null for zero."""
    mantissa = F.regexp_replace(number, r"[eE].*|^[+-]", "")
    whole = F.ltrim(F.substring_index(mantissa, ".", 1), F.lit("0"))
    fraction = F.regexp_extract(mantissa, r"\.([0-9]*)", 1)
    rest = F.ltrim(fraction, F.lit("0"))
    place = F.when(whole != "", F.length(whole)).when(rest != "", F.length(rest) - F.length(fraction))
    digits = F.regexp_extract(number, r"[eE][+-]?0*([0-9]*)$", 1)
    # No text is a billion characters long, so a longer exponent decides alone.
    power = F.when(digits == "", 0).when(F.length(digits) > 9, 1_000_000_000).otherwise(digits.try_cast("int"))
    return place + F.when(number.rlike("[eE]-"), -power).otherwise(power).cast("long")


def cents(c: Column, dtype=MONEY_SUM) -> Column:
    """Round to cents, halves away from zero, as a decimal of ``dtype``."""
    return F.round(c, 2).cast(dtype)


def commission(sales: Column, rate: Column) -> Column:
    """``sales * rate`` rounded to cents (0.35 at 10% gives 0.04, -0.35 gives -0.04)."""
    return cents(sales * rate)


def sum_money(c: Column) -> Column:
    """Sum as ``DECIMAL(28,2)``; an empty sum is 0.00."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)
