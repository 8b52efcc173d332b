"""Column expressions for cleaning published labels.

All are built from Spark's own string functions so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Unicode marks as White_Space: tab to carriage return, space,
# next line, no-break space, ogham space, the en quad to hair space range,
# line and paragraph separators, narrow no-break, medium math and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex class for the same set, for use inside patterns.
WS_CLASS = r"\p{IsWhite_Space}"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text and case stay.

    Most labels have no white space at either end, so the full trim only runs
    when the first or last character is a control or space character (below
    '!') or outside ASCII, where every other white-space character lies.
    """
    v = col_of(c)
    ends = [F.substring(v, 1, 1), F.substring(v, -1, 1)]
    maybe = (ends[0] < "!") | (ends[0] >= "\u0080") | (ends[1] < "!") | (ends[1] >= "\u0080")
    return F.when(maybe, F.btrim(v, F.lit(UNICODE_WHITESPACE))).otherwise(v)


def trim_lower(c: str | Column) -> Column:
    return F.lower(trim_ws(c))


def is_label(c: str | Column, label: str) -> Column:
    """True when the trimmed value equals ``label`` ignoring case; null stays null."""
    return trim_lower(c) == label.lower()


def standardise_name(c: str | Column) -> Column:
    """Snake-case a header: runs of non-alphanumerics become one underscore,
    underscores are trimmed from both ends, then the text is lower-cased."""
    underscored = F.regexp_replace(col_of(c), r"[^A-Za-z0-9]+", "_")
    return F.lower(F.regexp_replace(underscored, r"^_+|_+$", ""))


def strip_footnotes(c: str | Column) -> Column:
    """Drop footnote markers: newlines become spaces, the registered sign and
    bracketed groups of one to three letters go, white space collapses, and
    spaces and full stops are trimmed from both ends."""
    v = F.regexp_replace(col_of(c), r"[\r\n]", " ")
    v = F.regexp_replace(v, "®", "")
    v = F.regexp_replace(v, r"\([A-Za-z]{1,3}\)", "")
    v = F.regexp_replace(v, WS_CLASS + "+", " ")
    return F.btrim(v, F.lit(" ."))


# A financial year such as 2024-25, written with a hyphen, en dash or em dash.
FISCAL_YEAR_PATTERN = "(20[0-9]{2})[-–—]([0-9]{2})"


def fiscal_year_label(c: str | Column) -> Column:
    """Canonical '20YY–ZZ' label (en dash) of the first financial year in the text, else null."""
    v = col_of(c)
    found = v.rlike(FISCAL_YEAR_PATTERN)
    label = F.concat(F.regexp_extract(v, FISCAL_YEAR_PATTERN, 1), F.lit("–"),
                     F.regexp_extract(v, FISCAL_YEAR_PATTERN, 2))
    return F.when(found, label)


def fiscal_year_end(c: str | Column) -> Column:
    """Year in which the first financial year in the text ends (2000 + suffix), else null."""
    v = col_of(c)
    suffix = F.regexp_extract(v, FISCAL_YEAR_PATTERN, 2).cast("int")
    return F.when(v.rlike(FISCAL_YEAR_PATTERN), F.lit(2000) + suffix)


def lookup(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map values through a small literal dictionary; unknown values become null."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    return F.try_element_at(F.create_map(*pairs), col_of(c))


def canonical_label(c: str | Column, aliases: Mapping[str, str]) -> Column:
    """Footnotes removed, lower-cased, then looked up in ``aliases`` (keys lower-case)."""
    return lookup(F.lower(strip_footnotes(c)), {k.lower(): v for k, v in aliases.items()})


def code_level(label: str | Column) -> Column:
    """Level of an offence label from its code: total, other, division
    (two-digit code), subdivision (three-digit code), else null."""
    v = F.lower(col_of(label))
    return (F.when(v.startswith("total"), "total")
             .when(v.startswith("fare evasion"), "other")
             .when(v.rlike("^[0-9]{2} "), "division")
             .when(v.rlike("^[0-9]{3} "), "subdivision"))


def strip_code_prefix(c: str | Column) -> Column:
    """Display label: the text after the first space, or the whole label."""
    return F.regexp_replace(col_of(c), r"^[^ ]* ", "")


def any_total(cols: Iterable[str | Column]) -> Column:
    """1 when any listed column, trimmed, equals 'total' ignoring case, else 0."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(is_label(c, "total"), F.lit(False))
    return cond.cast("int")


def area_class(region: str | Column, override: str | Column | None = None,
               marker: str = "Metro") -> Column:
    """'Metropolitan' when the region name contains ``marker`` (case-sensitive)
    or the override is true; otherwise 'Regional', a null region included."""
    metro = F.coalesce(col_of(region).contains(marker), F.lit(False))
    if override is not None:
        metro = metro | F.coalesce(col_of(override), F.lit(False))
    return F.when(metro, "Metropolitan").otherwise("Regional")


# Age labels that always count as youth (ages 10 to 17).
YOUTH_AGE_LABELS = ("10-11 years", "12-14 years", "15-17 years", "10-17 years", "10 - 17 years")


def youth_flag(age_group: str | Column, labels: Iterable[str] = YOUTH_AGE_LABELS,
               lo: int = 10, hi: int = 17) -> Column:
    """1 for a listed youth label or an all-digit age from ``lo`` to ``hi``, else 0."""
    v = trim_ws(age_group)
    digits = v.rlike("^[0-9]+$")
    number = v.try_cast("decimal(38,0)")
    in_range = digits & number.between(lo, hi)
    flag = v.isin(list(labels)) | in_range
    return F.coalesce(flag, F.lit(False)).cast("int")
