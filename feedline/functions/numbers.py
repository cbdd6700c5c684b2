"""Keyed numbers carried as decimal text: strict 32-bit parsing and wrap-around multiplication."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

REASON_NULL = "null"
REASON_NOT_INTEGER = "not_integer"
REASON_OUT_OF_RANGE = "out_of_range"


def _magnitude(text: Column) -> Column:
    """Digits without sign and leading zeros (at least one digit kept)."""
    digits = F.regexp_replace(text, r"^[+-]", "")
    return F.regexp_replace(digits, r"^0+(?=[0-9])", "")


def parse_int32(text: Column) -> Column:
    """The 32-bit integer ``text`` spells, or null.

    Accepted text is an optional ``+`` or ``-`` and ASCII digits only, leading
    zeros allowed, no blanks. Long zero-padded numbers are fine; magnitudes over
    ten digits are out of range before any cast.
    """
    mag = _magnitude(text)
    shaped = text.rlike(r"^[+-]?[0-9]+\z")
    value = F.when(shaped & (F.length(mag) <= 10), mag.try_cast("bigint"))
    signed = F.when(text.startswith("-"), -value).otherwise(value)
    return F.when(signed.between(INT_MIN, INT_MAX), signed.cast("int"))


def reject_reason(text: Column) -> Column:
    """Why ``text`` is not a 32-bit integer: ``null``, ``not_integer`` or ``out_of_range``; null when it is."""
    return (F.when(text.isNull(), F.lit(REASON_NULL))
            .when(~text.rlike(r"^[+-]?[0-9]+\z"), F.lit(REASON_NOT_INTEGER))
            .when(parse_int32(text).isNull(), F.lit(REASON_OUT_OF_RANGE)))


def multiply_wrapping(value: Column, factor: int) -> Column:
    """``value * factor`` wrapped to signed 32 bits (two's complement), computed in 64 bits."""
    span = 2 ** 32
    product = value.cast("bigint") * F.lit(factor).cast("bigint")
    return (F.pmod(product + F.lit(2 ** 31), F.lit(span)) - F.lit(2 ** 31)).cast("int")
