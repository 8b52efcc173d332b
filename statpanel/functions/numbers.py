"""Column expressions for numbers that arrive as text, and for ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from statpanel.functions.text import col_of, trim_ws

# A finite decimal number: optional sign, digits with an optional fraction,
# and an optional exponent. 'NaN', infinities and suppression marks fail it.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def whole_number(text: str | Column) -> Column:
    """Read trimmed text as a whole number (bigint).

    '12', ' 12 ', '12.0' and '1.2e1' give 12; blanks, 'np', '-', 'NaN', infinities,
    fractions however small, and anything else give null. Wholeness is told from the
    digits and the exponent, so no rounding can hide a fraction.
    """
    v = trim_ws(text)
    fraction = F.regexp_extract(v, r"\.([0-9]*)", 1)
    exponent = F.regexp_extract(v, r"[eE]([+-]?[0-9]+)$", 1)
    zero = F.lit("0")
    digits = F.ltrim(F.concat(F.regexp_extract(v, r"^[+-]?([0-9]*)", 1), fraction), zero)
    leading = F.rtrim(digits, zero)
    # The number is its leading digits followed by this many zeros; below zero it is a fraction.
    zeros = (F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
             - F.length(fraction) + F.length(digits) - F.length(leading))
    sign = F.when(v.startswith("-"), "-").otherwise("")
    value = F.when(leading == "", zero).when(
        zeros.between(0, 18), F.concat(sign, leading, F.repeat(zero, zeros.cast("int"))))
    return F.when(v.rlike(DECIMAL_TEXT), value.try_cast("bigint"))


def number_or_null(text: str | Column) -> Column:
    """Read trimmed text as a double; non-numeric text, 'np' and 'NaN' give null."""
    v = trim_ws(text)
    return F.when(v.rlike(DECIMAL_TEXT), v.try_cast("double"))


def pct(part: str | Column, base: str | Column) -> Column:
    """100 * part / base as a double; null on a zero or null base."""
    b = col_of(base)
    return F.when(b != 0, F.lit(100.0) * col_of(part) / b)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null on a zero or null denominator."""
    d = col_of(den)
    return F.when(d != 0, col_of(num).cast("double") / d)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round halves away from zero on the value's decimal form."""
    return F.round(col_of(c), digits)
