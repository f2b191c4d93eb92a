"""Tolerant numeric parsing and exact rounding.

Means and ratios that the marts round are computed from exact decimal sums and
rounded half away from zero with integral division, so a result never depends
on floating-point summation order (and therefore not on partitioning).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer or decimal numeral with optional sign and surrounding white space.
_NUMERAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c) -> Column:
    """Text to a whole number: '81.0' -> 81, '81.5' -> 82, ' 12' -> 12, else null.

    Decimal numerals are rounded half away from zero (the string-to-decimal cast
    rounds HALF_UP); exponents, dates, paths and values outside bigint give null.
    """
    c = _c(c)
    body = F.regexp_extract(c, _NUMERAL, 1)
    return F.when(c.rlike(_NUMERAL), body.try_cast("decimal(38,0)").try_cast("bigint"))


def is_numeral(c) -> Column:
    """True when the text is an integer or decimal numeral that fits a whole number."""
    return whole_number(c).isNotNull()


def text_double(c) -> Column:
    """Text to a double, null when it does not parse."""
    return _c(c).try_cast("double")


def ratio_rounded(num, den, scale: int) -> Column:
    """round(num / den, scale), half away from zero, returned as a double.

    Exact for decimal or integer `num` and a positive integer `den`: the quotient
    is taken with integral division, never with floating point.  Null when `den`
    is 0 or null.
    """
    num = _c(num)
    den = _c(den).cast("decimal(38,0)")
    scaled = num * F.lit(10 ** scale)
    twice = F.abs(scaled) * F.lit(2) + den
    quotient = F.call_function("div", twice, den * F.lit(2))
    signed = F.when(scaled < 0, -quotient).otherwise(quotient)
    return F.when(den > 0, signed.cast("double") / F.lit(float(10 ** scale)))


def rounded_mean(c, scale: int, units: int = 0) -> Column:
    """Aggregate: mean of a column with at most `units` decimals, rounded to `scale`.

    The sum is exact (decimal), nulls are ignored, zeros count; null with no values.
    """
    exact = _c(c).cast(f"decimal(38,{units})")
    return ratio_rounded(F.sum(exact), F.count(exact), scale)


def exact_mean(c, units: int = 0) -> Column:
    """Aggregate: mean from an exact decimal sum, as an unrounded double."""
    exact = _c(c).cast(f"decimal(38,{units})")
    return (F.sum(exact).cast("double") / F.count(exact)).cast("double")


def round_to(c, scale: int, units: int) -> Column:
    """Round a value with at most `units` decimals to `scale` decimals, half away from zero."""
    return ratio_rounded(_c(c).cast(f"decimal(38,{units})"), F.lit(1), scale)
