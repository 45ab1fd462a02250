"""Strict numeric parsing. Invalid input returns null regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nanvl, pmod, substring, when

# Spark's cast also accepts "NaN", "1d" and "0x1p3", so the format is validated first.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))\s*+\z"
_INTEGER_PATTERN = r"\A[+-]?+\d++\z"


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal with optional exponent, or infinity, as a double. Never returns NaN."""
    # Fast path: the cast is safe for unpadded text that ends in a digit and is not hexadecimal. This
    # covers nearly all input and is much cheaper to check than the regex.
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    is_safe_to_cast = (
        (text >= "+")
        & last_byte.between("0", "9")
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return when(is_safe_to_cast | text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a ``bigint``; null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return whether a number is neither infinite nor NaN; null for null input."""
    return F.abs(value) < math.inf


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division, including for negative values."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def ceil_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` up to a multiple of ``step``."""
    return value + pmod(-value, lit(step))


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return start + (end - start) * fraction
