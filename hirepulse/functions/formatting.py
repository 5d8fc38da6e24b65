"""Column formatting for text-typed warehouse tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's scientific rendering of a double, e.g. -1.1102230246251565E-16.
_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_decimal_text(c: Column) -> Column:
    """A double as plain decimal text (never scientific) that parses back to the same double.

    Spark renders doubles with digits that round-trip, switching to scientific
    notation outside [1e-3, 1e7). Those digits are re-positioned around the
    decimal point, so ``1.0E-4`` becomes ``0.0001`` and ``1.2345678E7``
    becomes ``12345678.0``; other values keep Spark's rendering.
    """
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_extract(s, _SCI, 3))
    point = F.regexp_extract(s, _SCI, 4).cast("int") + F.lit(1)  # digits before the point
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits)), F.lit(".0"))
    split = F.concat(
        F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + F.lit(1), F.lit(400))
    )
    plain = F.when(point <= 0, small).when(F.length(digits) <= point, whole).otherwise(split)
    return F.when(s.rlike(_SCI), F.concat(sign, _trim_fraction(plain))).otherwise(s)


def _trim_fraction(s: Column) -> Column:
    """Drop trailing zeros after the decimal point, keeping at least one digit."""
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ".0")


def integer_text(c: Column) -> Column:
    """Whole numbers without a fraction: ``1430``, never ``1430.0``."""
    return c.cast("long").cast("string")
