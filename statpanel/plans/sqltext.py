"""Fragments for the plain SQL that states what some queries return.

The statements run on any engine with regular expressions in the RE2 dialect;
the library's tests run them on DuckDB over the same Parquet tables and
compare the results with the Spark queries.
"""

# White space as Unicode defines it, as an RE2 character class.
WS_RE = r"[\s\x{0b}\x{85}\p{Z}]"


def trim(expr: str) -> str:
    """SQL that trims Unicode white space from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^{WS_RE}+|{WS_RE}+$', '', 'g')"


def round_half_up(expr: str, digits: int) -> str:
    """SQL that rounds a double's decimal form with halves away from zero."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def pct(part: str, base: str) -> str:
    """SQL for 100 * part / base as a double, null on a zero base."""
    return f"(100.0::DOUBLE * ({part}) / NULLIF(({base})::DOUBLE, 0))"
