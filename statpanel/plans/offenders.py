"""Queries over alleged offender incidents by sex and age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.text import any_total, trim_ws, youth_flag
from statpanel.operators.aggregate import breakdown, ordered_distribution
from statpanel.operators.filters import latest_value
from statpanel.operators.window import share_of_total
from statpanel.plans import sqltext as q
from statpanel.plans.base import AGE_BANDS, offender_detail, table, with_youth_band

FLAG_OFFENDER_TOTAL_ROWS_SQL = f"""
SELECT *, CAST(coalesce(lower({q.trim('sex')}) = 'total', false)
               OR coalesce(lower({q.trim('age_group')}) = 'total', false) AS INT) AS is_total_row
FROM offender_profiles
"""


def flag_offender_total_rows(spark: SparkSession, root: str) -> DataFrame:
    """Offender profile rows with ``is_total_row`` marking published subtotals."""
    op = table(spark, root, "offender_profiles")
    return op.withColumn("is_total_row", any_total(["sex", "age_group"]))




def _youth_sql(a: str) -> str:
    """SQL for the youth flag of an already trimmed age label ``a``."""
    return (f"CAST(coalesce({a} IN ('10-11 years', '12-14 years', '15-17 years', '10-17 years', '10 - 17 years')"
            f" OR (regexp_full_match({a}, '[0-9]+') AND TRY_CAST({a} AS HUGEINT) BETWEEN 10 AND 17), false) AS INT)")


FLAG_YOUTH_AGES_SQL = f"""
SELECT year, local_government_area, sex, a AS age_group, alleged_offender_incidents, {_youth_sql('a')} AS is_youth
FROM (SELECT *, {q.trim('age_group')} AS a FROM offender_profiles)
"""


def flag_youth_ages(spark: SparkSession, root: str) -> DataFrame:
    """Offender profile rows with ``is_youth`` for age groups in the range 10 to 17."""
    op = table(spark, root, "offender_profiles")
    return op.select("year", "local_government_area", "sex", trim_ws("age_group").alias("age_group"),
                     "alleged_offender_incidents", youth_flag("age_group").alias("is_youth"))


_BANDS_SQL = ", ".join(f"'{b.lower()}'" for b in AGE_BANDS)

OFFENDER_DETAIL_ROWS_SQL = f"""
SELECT year, CASE lower({q.trim('sex')}) WHEN 'males' THEN 'Males' ELSE 'Females' END AS sex,
       {q.trim('age_group')} AS age_group, alleged_offender_incidents
FROM offender_profiles
WHERE local_government_area IS NULL AND lower({q.trim('sex')}) IN ('males', 'females')
  AND lower({q.trim('age_group')}) IN ({_BANDS_SQL})
"""


def offender_detail_rows(spark: SparkSession, root: str) -> DataFrame:
    """Statewide offender rows by sex and age band, subtotals and unknowns removed."""
    return offender_detail(table(spark, root, "offender_profiles"))


YOUTH_ADULT_TOTALS_SQL = f"""
WITH d AS ({OFFENDER_DETAIL_ROWS_SQL})
SELECT year, CASE WHEN {_youth_sql('age_group')} = 1 THEN 'Youth' ELSE 'Adult' END AS age_band,
       CAST(sum(alleged_offender_incidents) AS BIGINT) AS alleged_offender_incidents
FROM d GROUP BY ALL
"""


def youth_adult_totals(spark: SparkSession, root: str) -> DataFrame:
    """Statewide alleged offender incidents per year in youth and adult bands."""
    detail = with_youth_band(offender_detail(table(spark, root, "offender_profiles")))
    return breakdown(detail, ["year", "age_band"], ["alleged_offender_incidents"])


_POSITIONS_SQL = " ".join(f"WHEN '{b.lower()}' THEN {i}" for i, b in enumerate(AGE_BANDS, 1))
_LABELS_SQL = " ".join(f"WHEN {i} THEN '{b}'" for i, b in enumerate(AGE_BANDS, 1))

ORDERED_AGE_DISTRIBUTION_SQL = f"""
WITH d AS ({OFFENDER_DETAIL_ROWS_SQL}),
p AS (SELECT CASE lower(age_group) {_POSITIONS_SQL} END AS position, alleged_offender_incidents
      FROM d WHERE year = (SELECT max(year) FROM d))
SELECT CASE position {_LABELS_SQL} END AS age_group, CAST(position AS INT) AS position,
       CAST(sum(alleged_offender_incidents) AS BIGINT) AS alleged_offender_incidents
FROM p GROUP BY position
"""


def ordered_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year statewide alleged offender incidents by age band, in band order."""
    detail = offender_detail(table(spark, root, "offender_profiles"))
    latest = detail.filter(F.col("year") == latest_value(detail, "year"))
    return ordered_distribution(latest, "age_group", AGE_BANDS, "alleged_offender_incidents")


SINGLE_YEAR_OF_AGE_SQL = f"""
WITH s AS (SELECT year, {q.trim('sex')} AS sx, {q.trim('age_group')} AS a, alleged_offender_incidents
           FROM offender_profiles WHERE local_government_area IS NULL)
SELECT year, CASE lower(sx) WHEN 'males' THEN 'Males' WHEN 'females' THEN 'Females'
                            WHEN 'unknown' THEN 'Unknown' ELSE sx END AS sex,
       CAST(a AS INT) AS age, CAST(sum(alleged_offender_incidents) AS BIGINT) AS alleged_offender_incidents
FROM s WHERE regexp_full_match(a, '[0-9]+') AND TRY_CAST(a AS HUGEINT) BETWEEN 10 AND 17 GROUP BY ALL
"""


def single_year_of_age(spark: SparkSession, root: str, lo: int = 10, hi: int = 17) -> DataFrame:
    """Statewide alleged offender incidents by single year of age from ``lo`` to ``hi``."""
    op = table(spark, root, "offender_profiles").filter(F.col("local_government_area").isNull())
    age = trim_ws("age_group")
    sex = trim_ws("sex")
    lsex = F.lower(sex)
    rows = op.select(
        "year",
        F.when(lsex == "males", "Males").when(lsex == "females", "Females")
         .when(lsex == "unknown", "Unknown").otherwise(sex).alias("sex"),
        F.when(age.rlike("^[0-9]+$"), age.try_cast("decimal(38,0)")).alias("_age"),
        "alleged_offender_incidents")
    rows = rows.filter(F.col("_age").between(lo, hi)).withColumn("age", F.col("_age").cast("int"))
    return breakdown(rows, ["year", "sex", "age"], ["alleged_offender_incidents"])


OFFENDER_SEX_SHARES_SQL = f"""
WITH d AS ({OFFENDER_DETAIL_ROWS_SQL}),
g AS (SELECT year, sex, CAST(sum(alleged_offender_incidents) AS BIGINT) AS c FROM d GROUP BY ALL)
SELECT year, sex, c AS alleged_offender_incidents,
       {q.round_half_up(q.pct('c', 'sum(c) OVER (PARTITION BY year)'), 1)} AS share_pct
FROM g
"""


def offender_sex_shares(spark: SparkSession, root: str) -> DataFrame:
    """Statewide alleged offender incidents per year by sex, with each sex's share."""
    detail = offender_detail(table(spark, root, "offender_profiles"))
    by_sex = breakdown(detail, ["year", "sex"], ["alleged_offender_incidents"])
    return share_of_total(by_sex, ["year"], "alleged_offender_incidents", digits=1)
