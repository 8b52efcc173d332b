"""Column functions on small hand-built rows, odd rows included."""

from pyspark.sql import functions as F

from statpanel.functions import (
    area_class,
    canonical_label,
    code_level,
    fiscal_year_end,
    fiscal_year_label,
    standardise_name,
    strip_code_prefix,
    strip_footnotes,
    trim_ws,
    whole_number,
    youth_flag,
)
from statpanel.plans.crosstabs import JURISDICTION_ALIASES


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_trim_removes_unicode_white_space(spark):
    values = ["  a b\t", " x　", None, "", "\n\r", "inner  space", " y "]
    assert one_col(spark, values, trim_ws) == ["a b", "x", None, "", "", "inner  space", "y"]


def test_standardise_names(spark):
    values = ["2008–09", "Nm.(a)", "---", "Principal offence", "Ünïcode  Text"]
    assert one_col(spark, values, standardise_name) == ["2008_09", "nm_a", "", "principal_offence", "n_code_text"]


def test_strip_footnotes(spark):
    values = ["Nm.(a)", "Total(x)", "022 Theft(g)(h)", "A (long bracket)", "Nm.®", "Line\nbreak (q)", None]
    assert one_col(spark, values, strip_footnotes) == [
        "Nm", "Total", "022 Theft", "A (long bracket)", "Nm", "Line break", None]


def test_financial_years(spark):
    values = ["2024-25", "2010—11", "FY 2019–20 (r)", "Total", None, "1999-00"]
    assert one_col(spark, values, fiscal_year_label) == ["2024–25", "2010–11", "2019–20", None, None, None]
    assert one_col(spark, values, fiscal_year_end) == [2025, 2011, 2020, None, None, None]


def test_jurisdiction_aliases(spark):
    values = ["Nm.(a)", "Sth R.(b)", "CR", "Commonwealth(f)", "Unknown", "2008-09", "LOWFEN(d)(e)"]
    got = one_col(spark, values, lambda c: canonical_label(c, JURISDICTION_ALIASES))
    assert got == ["Northmarch", "Southreach", "Capital Reach", "Commonwealth", None, None, "Lowfen"]


def test_offence_code_levels(spark):
    values = ["01 Homicide and related offences", "021 Assault", "Total", "Fare evasion", "Footnote", "0123 Four"]
    assert one_col(spark, values, code_level) == ["division", "subdivision", "total", "other", None, None]


def test_code_prefix(spark):
    assert one_col(spark, ["A21 Serious threats", "Single", "B 2"], strip_code_prefix) == [
        "Serious threats", "Single", "2"]


def test_youth_flag(spark):
    values = ["10-11 years", "30-34 years", "15", "9", "18", " 12 ", "Total", None, "10 - 17 years", "17.0"]
    assert one_col(spark, values, youth_flag) == [1, 0, 1, 0, 0, 1, 0, 0, 1, 0]


def test_area_class(spark):
    df = spark.createDataFrame([("1 Riverside Metro", False), ("2 Highland", True), ("4 Plains", False),
                                (None, False), ("metro x", None)], "r string, o boolean")
    got = [r[0] for r in df.select(area_class("r", "o")).collect()]
    assert got == ["Metropolitan", "Metropolitan", "Regional", "Regional", "Regional"]


def test_whole_numbers_from_text(spark):
    values = ["10", " 12 ", "12.0", "12.5", "np", "-", "NaN", "", None, "1e3", "-7", "Infinity", "1,000"]
    assert one_col(spark, values, whole_number) == [10, 12, 12, None, None, None, None, None, None, 1000, -7,
                                                    None, None]


def test_whole_numbers_are_told_from_their_digits(spark):
    values = ["12", " 12 ", "12.0", "-3.00", "+7", ".0", "0e5", "1.2e1", "1200e-2", "12e0", "9223372036854775807",
              "12.5", "1e-20", "12.0000000000000000001", "1205e-2", "9223372036854775808", "1e40", "1e-99999999999",
              "", "np", "-", "NaN", "Infinity", "1 2", "0x1", ".", None]
    assert one_col(spark, values, whole_number) == [12, 12, 12, -3, 7, 0, 0, 12, 12, 12, 2**63 - 1] + [None] * 16
