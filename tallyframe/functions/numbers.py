"""Numeric expressions: lenient number parsing and exactly rounded shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral with optional sign, fraction and exponent, ASCII digits only.
NUMERAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def to_decimal(text: Column, precision: int = 38, scale: int = 0) -> Column:
    """Convert cleaned text to ``decimal(precision, scale)``; null when it is no plain numeral.

    Extra fraction digits round half up (``'2.5'`` gives 3 at scale 0), exponents
    are accepted (``'1e3'``), and values that overflow the type (``'1e40'``),
    grouping commas, units, ``NaN`` and non-ASCII digits give null.
    """
    # Only ASCII text can be a plain numeral; the cast rejects every other ASCII text.
    return F.when(
        F.octet_length(text) == F.length(text), text.try_cast(f"decimal({precision},{scale})")
    )


def _scaled_half_up(n: Column, d: Column, scale: int) -> Column:
    # floor((n * 2 * 10^s + d) / (2 d)) is n/d rounded half up to s decimals,
    # in exact integer arithmetic (no binary or decimal intermediate rounding).
    factor = 2 * 10**scale
    num = n.cast("long") * F.lit(factor) + d.cast("long")
    den = d.cast("long") * 2
    exact_multiple = (num - F.pmod(num, den)).cast("decimal(38,0)")
    quotient = (exact_multiple / den.cast("decimal(38,0)")).cast("long")
    return F.when(d.isNotNull() & (d != 0), quotient)


def half_up_share(n: Column, d: Column, scale: int = 4) -> Column:
    """``n / d`` rounded half up to ``scale`` decimals, as double; null when ``d`` is 0 or null."""
    k = _scaled_half_up(n, d, scale)
    return (k.cast("double") / F.lit(float(10**scale))).cast("double")


def share_decimal(n: Column, d: Column, scale: int = 4, precision: int = 5) -> Column:
    """``n / d`` rounded half up to ``scale`` decimals, as ``decimal(precision, scale)``."""
    k = _scaled_half_up(n, d, scale)
    return (k.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")).cast(
        f"decimal({precision},{scale})"
    )
