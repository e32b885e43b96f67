"""Numbers typed as text, and numbers rendered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Spark's own cast also accepts suffixes such as ``1d``
# and ``1f`` and surrounding spaces, so casts are gated by this pattern.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def parse_number(c: Column) -> Column:
    """Whole-text decimal number as a double, else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.cast("double"))


def parse_amount(c: Column, currency: str = "¥") -> Column:
    """Amount text as typed in sheets: drop a leading currency sign and
    thousands separators, then read a plain decimal number."""
    cleaned = F.regexp_replace(F.regexp_replace(c, "^" + currency, ""), ",", "")
    return parse_number(cleaned)


def parse_whole(c: Column) -> Column:
    """Integer text with optional thousands separators and a ``.0`` tail."""
    ok = c.rlike(r"^[+-]?\d[\d,]*(\.0+)?\z")
    digits = F.regexp_replace(F.regexp_replace(c, ",", ""), r"\.0+$", "")
    return F.when(ok, digits.try_cast("long"))


def truncate_to_long(c: Column) -> Column:
    """Drop the fraction, rounding toward zero."""
    return F.when(c.isNotNull(), F.when(c < 0, F.ceil(c)).otherwise(F.floor(c))).cast("long")


def round_half_even(c: Column, places: int) -> Column:
    """Half-even rounding of the double, the way Python's round() does it.

    ``rint`` works on the scaled double, which matches Python for the values
    a spreadsheet holds; ``bround`` would round the decimal expansion instead.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def currency_text(c: Column, symbol: str = "$", places: int = 2) -> Column:
    """``$-1,234.50`` style text; a missing amount gives the empty string.

    ``format_number`` rounds the exact binary value half-even and groups
    thousands with commas.
    """
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit(symbol), F.format_number(c, places)))


def percent_text(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """``72.4%``; ``N/A`` when the denominator is zero."""
    value = numerator.cast("double") / denominator.cast("double") * F.lit(100.0)
    return F.when(denominator == 0, F.lit("N/A")).otherwise(
        F.concat(F.regexp_replace(F.format_number(value, places), ",", ""), F.lit("%")))
