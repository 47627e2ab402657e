"""Strict number parsing and numeric helpers. Results are the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits as a signed long, or return null. Unlike a cast, this does not trim."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, point and exponent, or return null."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, which is exact for all 64-bit values."""
    return F.call_function("div", dividend, divisor)


def bit_length(value: Column) -> Column:
    """Return ``1 + floor(log2(value))`` for a positive integer, without floating-point error."""
    return F.length(F.bin(value))


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
