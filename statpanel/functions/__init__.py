"""Column functions: label cleaning, code parsing and numeric coercion."""

from statpanel.functions.numbers import number_or_null, pct, ratio, round_half_up, whole_number
from statpanel.functions.text import (
    FISCAL_YEAR_PATTERN,
    UNICODE_WHITESPACE,
    YOUTH_AGE_LABELS,
    any_total,
    area_class,
    canonical_label,
    code_level,
    fiscal_year_end,
    fiscal_year_label,
    is_label,
    lookup,
    standardise_name,
    strip_code_prefix,
    strip_footnotes,
    trim_lower,
    trim_ws,
    youth_flag,
)

__all__ = [
    "FISCAL_YEAR_PATTERN", "UNICODE_WHITESPACE", "YOUTH_AGE_LABELS", "any_total", "area_class",
    "canonical_label", "code_level", "fiscal_year_end", "fiscal_year_label", "is_label", "lookup",
    "number_or_null", "pct", "ratio", "round_half_up", "standardise_name", "strip_code_prefix",
    "strip_footnotes", "trim_lower", "trim_ws", "whole_number", "youth_flag",
]
