"""Queries that read national crosstab workbooks from their cell table.

A sheet has title rows, a header in row 5 with labels in column 0, a block
of financial years or of jurisdictions holding counts, and the same block
repeated to its right holding rates. Section rows (Males, Females, Persons)
split some sheets; footnote markers decorate labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.text import (
    canonical_label,
    code_level,
    fiscal_year_end,
    fiscal_year_label,
    standardise_name,
    strip_footnotes,
)
from statpanel.operators import reshape as rs
from statpanel.plans.base import table

HEADER_ROW = 5

# Jurisdiction aliases: abbreviated or full header labels (lower case, footnotes
# removed) and the canonical jurisdiction name each stands for.
JURISDICTION_ALIASES = {
    "nm": "Northmarch", "northmarch": "Northmarch",
    "eastvale": "Eastvale",
    "sth r": "Southreach", "southreach": "Southreach",
    "westmoor": "Westmoor",
    "hc": "Highcairn", "highcairn": "Highcairn",
    "lowfen": "Lowfen",
    "cr": "Capital Reach", "capital reach": "Capital Reach",
    "farsound": "Farsound",
    "commonwealth": "Commonwealth",
}

# Section labels of sex-split sheets (lower case, footnotes removed) and the section they open.
SEX_SECTIONS = {"male": "Males", "males": "Males", "female": "Females", "females": "Females",
                "persons": "Persons"}

PERIOD_BLOCK = 17


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "sheet_cells")


_STD_SQL = "lower(regexp_replace(regexp_replace(value, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'))"
_FOOT_SQL = ("trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(value, '[\\r\\n]', ' ', 'g'), "
             "'®', '', 'g'), '\\([A-Za-z]{1,3}\\)', '', 'g'), '[\\s\\x{0b}\\x{85}\\p{Z}]+', ' ', 'g'), ' .')")

STANDARDISE_HEADER_NAMES_SQL = f"""
SELECT workbook, sheet, col, value AS header, {_STD_SQL} AS column_name FROM sheet_cells WHERE row = 5
"""


def standardise_header_names(spark: SparkSession, root: str) -> DataFrame:
    """Header cells of every sheet turned into snake-case column names."""
    hdr = rs.header_cells(_cells(spark, root), HEADER_ROW)
    return hdr.select("workbook", "sheet", "col", F.col("value").alias("header"),
                      standardise_name("value").alias("column_name"))


STRIP_CELL_FOOTNOTES_SQL = f"""
SELECT workbook, sheet, row, col, value, {_FOOT_SQL} AS label FROM sheet_cells WHERE col = 0 OR row = 5
"""


def strip_cell_footnotes(spark: SparkSession, root: str) -> DataFrame:
    """Row labels and header cells with footnote markers removed."""
    c = _cells(spark, root).filter((F.col("col") == 0) | (F.col("row") == HEADER_ROW))
    return c.select("workbook", "sheet", "row", "col", "value", strip_footnotes("value").alias("label"))


_FY_SQL = "regexp_extract(value, '(20[0-9]{{2}})[-–—]([0-9]{{2}})', {g})"
_FY_LABEL_SQL = (f"CASE WHEN regexp_matches(value, '20[0-9]{{2}}[-–—][0-9]{{2}}') "
                 f"THEN {_FY_SQL.format(g=1)} || '–' || {_FY_SQL.format(g=2)} END")

PARSE_FINANCIAL_YEARS_SQL = f"""
SELECT workbook, sheet, col, value, {_FY_SQL.format(g=1)} || '–' || {_FY_SQL.format(g=2)} AS financial_year,
       2000 + CAST({_FY_SQL.format(g=2)} AS INT) AS year_end
FROM sheet_cells WHERE row = 5 AND regexp_matches(value, '20[0-9]{{2}}[-–—][0-9]{{2}}')
"""


def financial_year_headers(cells: DataFrame) -> DataFrame:
    hdr = rs.header_cells(cells, HEADER_ROW)
    return hdr.select("workbook", "sheet", "col", "value", fiscal_year_label("value").alias("financial_year"),
                      fiscal_year_end("value").alias("year_end"))


def parse_financial_years(spark: SparkSession, root: str) -> DataFrame:
    """Financial-year headers written with any dash, as one canonical label and end year."""
    return financial_year_headers(_cells(spark, root)).filter(F.col("financial_year").isNotNull())


_ALIAS_CASE = "CASE lower(" + _FOOT_SQL + ") " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in JURISDICTION_ALIASES.items()) + " END"

CANONICALISE_JURISDICTIONS_SQL = f"""
SELECT workbook, sheet, col, value, {_ALIAS_CASE} AS jurisdiction FROM sheet_cells WHERE row = 5 AND col >= 1
"""


def jurisdiction_headers(cells: DataFrame, aliases: dict[str, str] = JURISDICTION_ALIASES) -> DataFrame:
    hdr = rs.header_cells(cells, HEADER_ROW).filter(F.col("col") >= 1)
    return hdr.select("workbook", "sheet", "col", "value", canonical_label("value", aliases).alias("jurisdiction"))


def canonicalise_jurisdictions(spark: SparkSession, root: str) -> DataFrame:
    """Jurisdiction headers mapped to canonical names through the alias list; unknown become null."""
    return jurisdiction_headers(_cells(spark, root))


_LEVEL_SQL = """CASE WHEN starts_with(lower(label), 'total') THEN 'total'
            WHEN starts_with(lower(label), 'fare evasion') THEN 'other'
            WHEN regexp_matches(label, '^[0-9]{2} ') THEN 'division'
            WHEN regexp_matches(label, '^[0-9]{3} ') THEN 'subdivision' END"""

CLASSIFY_OFFENCE_LEVELS_SQL = f"""
SELECT workbook, sheet, row, label, {_LEVEL_SQL} AS offence_level
FROM (SELECT *, {_FOOT_SQL} AS label FROM sheet_cells WHERE col = 0 AND row > 5)
"""


def offence_levels(cells: DataFrame) -> DataFrame:
    rows = rs.label_cells(cells, HEADER_ROW)
    return rows.select("workbook", "sheet", "row", strip_footnotes("value").alias("label")).withColumn(
        "offence_level", code_level("label"))


def classify_offence_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each row label classed total, division, subdivision, other or null from its code."""
    return offence_levels(_cells(spark, root))


SHEET_TO_TABLE_SQL = f"""
WITH h AS (SELECT workbook, sheet, col, {_STD_SQL} AS column_name FROM sheet_cells WHERE row = 5)
SELECT c.workbook, c.sheet, c.row, c.col, h.column_name, c.value
FROM sheet_cells c JOIN h USING (workbook, sheet, col) WHERE c.row > 5
"""


def sheet_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Cells below each header as named fields, named by their column's header."""
    return rs.sheet_to_table(_cells(spark, root), HEADER_ROW).select(
        "workbook", "sheet", "row", "col", "column_name", "value")


FILL_SECTION_HEADERS_SQL = f"""
WITH r AS (SELECT workbook, sheet, row, max(value) FILTER (WHERE col = 0) AS label,
                  max(1) FILTER (WHERE col = 0) AS has_label,
                  max(lower({_FOOT_SQL})) FILTER (WHERE col = 1) AS second
           FROM sheet_cells WHERE row > 5 GROUP BY ALL),
o AS (SELECT *, CASE WHEN has_label IS NULL OR trim(coalesce(label, '')) = '' THEN
                  CASE second WHEN 'male' THEN 'Males' WHEN 'males' THEN 'Males' WHEN 'female' THEN 'Females'
                              WHEN 'females' THEN 'Females' WHEN 'persons' THEN 'Persons' END END AS opened FROM r)
SELECT workbook, sheet, row, label,
       last(opened IGNORE NULLS) OVER (PARTITION BY workbook, sheet ORDER BY row
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS section
FROM o QUALIFY has_label = 1
"""


def fill_section_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every row label with the sex section it sits in, from the nearest section row above."""
    return rs.section_of(_cells(spark, root), SEX_SECTIONS, HEADER_ROW)


CUT_AT_FIRST_TOTAL_SQL = f"""
WITH l AS (SELECT workbook, sheet, row, value AS label, {_FOOT_SQL} AS clean FROM sheet_cells WHERE col = 0 AND row > 5),
c AS (SELECT *, min(row) FILTER (WHERE starts_with(lower(clean), 'total')) OVER (PARTITION BY workbook, sheet) AS cut
      FROM l)
SELECT workbook, sheet, row, label, CAST(row = coalesce(cut, -1) AS INT) AS is_total
FROM c WHERE cut IS NULL OR row <= cut
"""


def cut_at_first_total(spark: SparkSession, root: str) -> DataFrame:
    """Row labels up to each sheet's first total row, so a table printed twice is read once."""
    rows = rs.label_cells(_cells(spark, root), HEADER_ROW).select(
        "workbook", "sheet", "row", F.col("value").alias("label"))
    return rs.cut_at_first_total(rows, strip_footnotes("label")).select(
        "workbook", "sheet", "row", "label", "is_total")


def period_blocks(cells: DataFrame, periods: int | None = None) -> DataFrame:
    """Count and rate columns of each period sheet: all its years, or the first ``periods``
    of sheets with at least so many."""
    fy = financial_year_headers(cells)
    return rs.block_columns(fy, "financial_year", limit=periods, min_members=periods or 1)


def area_blocks(cells: DataFrame) -> DataFrame:
    """Count and rate columns of each jurisdiction sheet: one per distinct jurisdiction."""
    return rs.block_columns(jurisdiction_headers(cells), "jurisdiction")


_NUM_SQL = ("CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            "THEN TRY_CAST(trim(value) AS DOUBLE) END")


def _blocks_sql(key_expr: str, key: str, limit: str, header_filter: str = "true") -> str:
    return f"""
hk AS (SELECT workbook, sheet, col, {key_expr} AS {key} FROM sheet_cells WHERE row = 5 AND {header_filter}),
f AS (SELECT workbook, sheet, {key}, min(col) AS count_col FROM hk WHERE {key} IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY workbook, sheet ORDER BY count_col) AS k,
             count(*) OVER (PARTITION BY workbook, sheet) AS members FROM f),
o2 AS (SELECT * FROM o WHERE {limit}),
b AS (SELECT workbook, sheet, {key}, count_col,
             count_col + max(count_col) OVER (PARTITION BY workbook, sheet)
                       - min(count_col) OVER (PARTITION BY workbook, sheet) + 1 AS rate_col FROM o2),
v AS (SELECT workbook, sheet, row, col, {_NUM_SQL} AS num FROM sheet_cells)"""


UNPIVOT_PERIOD_BLOCKS_SQL = "WITH " + _blocks_sql(_FY_LABEL_SQL, "financial_year", "members >= 17 AND k <= 17") + """,
l AS (SELECT workbook, sheet, row, value AS label FROM sheet_cells WHERE col = 0 AND row > 5),
x AS (SELECT l.workbook, l.sheet, l.row, l.label, b.financial_year, vc.num AS offender_count, vr.num AS rate
      FROM l JOIN b USING (workbook, sheet)
      LEFT JOIN v vc ON vc.workbook = l.workbook AND vc.sheet = l.sheet AND vc.row = l.row AND vc.col = b.count_col
      LEFT JOIN v vr ON vr.workbook = l.workbook AND vr.sheet = l.sheet AND vr.row = l.row AND vr.col = b.rate_col)
SELECT * FROM x WHERE offender_count IS NOT NULL OR rate IS NOT NULL
"""


def unpivot_period_cells(cells: DataFrame, periods: int | None = None) -> DataFrame:
    rows = rs.label_cells(cells, HEADER_ROW).select("workbook", "sheet", "row", F.col("value").alias("label"))
    return rs.pair_values(rows, period_blocks(cells, periods), cells, "financial_year", keep_empty=False)


def unpivot_period_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Each row of a period crosstab as one record per financial year, with count and rate."""
    return unpivot_period_cells(_cells(spark, root), PERIOD_BLOCK).select(
        "workbook", "sheet", "row", "label", "financial_year", "offender_count", "rate")


UNPIVOT_AREA_BLOCKS_SQL = "WITH " + _blocks_sql(_ALIAS_CASE, "jurisdiction", "true", "col >= 1") + f""",
l AS (SELECT workbook, sheet, row, {_FOOT_SQL} AS principal_offence FROM sheet_cells WHERE col = 0 AND row > 5),
lv AS (SELECT *, {_LEVEL_SQL.replace('label', 'principal_offence')} AS offence_level FROM l)
SELECT lv.workbook, lv.sheet, lv.row, lv.principal_offence, lv.offence_level, b.jurisdiction,
       vc.num AS offender_count, vr.num AS rate
FROM lv JOIN b USING (workbook, sheet)
LEFT JOIN v vc ON vc.workbook = lv.workbook AND vc.sheet = lv.sheet AND vc.row = lv.row AND vc.col = b.count_col
LEFT JOIN v vr ON vr.workbook = lv.workbook AND vr.sheet = lv.sheet AND vr.row = lv.row AND vr.col = b.rate_col
WHERE lv.offence_level IS NOT NULL
"""


def unpivot_area_cells(cells: DataFrame) -> DataFrame:
    rows = offence_levels(cells).filter(F.col("offence_level").isNotNull()).select(
        "workbook", "sheet", "row", F.col("label").alias("principal_offence"), "offence_level")
    return rs.pair_values(rows, area_blocks(cells), cells, "jurisdiction", keep_empty=True)


def unpivot_area_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Each offence row of a jurisdiction crosstab as one record per jurisdiction."""
    return unpivot_area_cells(_cells(spark, root)).select(
        "workbook", "sheet", "row", "principal_offence", "offence_level", "jurisdiction", "offender_count", "rate")


# The nation's name in national tables, used for sheets that are not split by jurisdiction.
NATION = "Commonwealth"
ALL_AGES = "All ages 10+"
YOUTH_AGES = "10-17 years"


def tidy_cells(cells: DataFrame, nation: str = NATION) -> DataFrame:
    """Tidy national offender records from crosstab cells.

    Period sheets give one record per offence row and financial year for the
    nation; jurisdiction sheets give one per offence row and jurisdiction for
    the workbook's latest financial year. Sex comes from the section a row sits
    in (Persons when the sheet has none); a sheet titled as youth counts ages
    10-17. Each section is read up to its first total, so a table printed
    twice is read once.
    """
    titles = (cells.filter((F.col("row") == 0) & (F.col("col") == 0))
                   .select("workbook", "sheet", F.col("value").alias("_title")))
    age = F.when(F.lower(F.coalesce(F.col("_title"), F.lit(""))).contains("youth"), YOUTH_AGES).otherwise(ALL_AGES)
    rows = rs.section_of(cells, SEX_SECTIONS, HEADER_ROW).join(titles, rs.SHEET, "left").select(
        *rs.SHEET, "row", strip_footnotes("label").alias("principal_offence"),
        F.coalesce("section", F.lit("Persons")).alias("sex"), age.alias("age_group"))
    rows = rows.withColumn("offence_level", code_level("principal_offence")).where("offence_level IS NOT NULL")
    # The year of a jurisdiction sheet: the latest header of its workbook, else the latest
    # year that a title names.
    in_title = cells.filter(F.col("row") < HEADER_ROW).select(
        "workbook", F.lit(False).alias("_header"), fiscal_year_label("value").alias("financial_year"),
        fiscal_year_end("value").alias("year_end"))
    named = financial_year_headers(cells).select("workbook", F.lit(True).alias("_header"), "financial_year", "year_end")
    latest_fy = (named.unionByName(in_title).filter(F.col("year_end").isNotNull()).groupBy("workbook")
                 .agg(F.max_by("financial_year", F.struct("_header", "year_end")).alias("financial_year")))
    periods = rs.pair_values(rows, period_blocks(cells), cells, "financial_year", keep_empty=False).withColumn(
        "jurisdiction", F.lit(nation))
    by_area = rs.pair_values(rows.join(latest_fy, "workbook", "left"), area_blocks(cells), cells, "jurisdiction",
                             keep_empty=False)
    # Cut before the union, where each sheet still lies in one place.
    periods, by_area = (rs.cut_at_first_total(part, F.col("principal_offence"), [
        *rs.SHEET, "sex", "jurisdiction", "financial_year"]) for part in (periods, by_area))
    return periods.unionByName(by_area).select(
        F.col("workbook").alias("source_workbook"), F.col("sheet").alias("source_table"), "financial_year",
        fiscal_year_end("financial_year").alias("year_end"), "jurisdiction", "sex", "age_group", "principal_offence",
        "offence_level", "offender_count", F.col("rate").alias("rate_per_100000_age_10_plus"))


def tidy_national_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """National crosstab cells as tidy offender records by year, jurisdiction, sex, age and offence."""
    return tidy_cells(_cells(spark, root))
