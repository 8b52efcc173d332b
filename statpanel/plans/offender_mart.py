"""Offender datasets for dashboards: offences by year, youth trend, and the products that can't be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions.numbers import pct
from statpanel.functions.text import trim_ws
from statpanel.operators.warehouse import long_mart
from statpanel.plans import sqltext as q
from statpanel.plans import statewide
from statpanel.plans.base import ALLEGED_OFFENDER_INCIDENTS, national_trimmed, statewide_detail, table

UNIQUE_OFFENDERS = "Unique alleged offenders"
MEMBER = "Eastvale"

OFFENDER_MART_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in [
    ("dataset", T.StringType()), ("product", T.StringType()), ("year", T.IntegerType()),
    ("offence_division", T.StringType()), ("offence_subdivision", T.StringType()), ("measure_count", T.DoubleType()),
    ("rate_per_100000", T.DoubleType()), ("change_pct", T.DoubleType()), ("comparable", T.IntegerType())]])

BUILD_OFFENDER_MART_SQL = f"""
WITH p AS (SELECT year, {q.trim('offence_division')} AS d, {q.trim('offence_subdivision')} AS sd, measure_count AS n
           FROM statewide_series WHERE {q.trim('product')} = 'Alleged offender incidents'),
y AS (SELECT year_end, offender_count AS n, rate_per_100000_age_10_plus AS rate FROM national_offenders
      WHERE {q.trim('jurisdiction')} = 'Eastvale' AND {q.trim('sex')} = 'Persons'
        AND {q.trim('age_group')} = '10-17 years' AND {q.trim('offence_level')} = 'total'
      QUALIFY row_number() OVER (PARTITION BY year_end ORDER BY n DESC NULLS LAST, rate DESC NULLS LAST) = 1),
b AS ({statewide.SIDE_BY_SIDE_PRODUCTS_SQL})
SELECT 'Principal offence', 'Alleged offender incidents', year, d, sd, CAST(sum(n) AS DOUBLE), NULL, NULL, NULL
FROM p WHERE lower(d) IS DISTINCT FROM 'total' GROUP BY year, d, sd
UNION ALL
SELECT 'Youth trend', 'Unique alleged offenders', year_end, NULL, NULL, n, rate,
       {q.pct('n - lag(n) OVER (ORDER BY year_end)', 'lag(n) OVER (ORDER BY year_end)')}, NULL FROM y
UNION ALL SELECT 'Product note', 'Alleged offender incidents', state_year, NULL, NULL, state_count, NULL, NULL, 0 FROM b
UNION ALL SELECT 'Product note', 'Unique alleged offenders', national_year_end, NULL, NULL, national_count, NULL, NULL, 0
FROM b
"""


def principal_offences(series: DataFrame) -> DataFrame:
    """Statewide alleged offender incidents by year, offence division and subdivision."""
    rows = statewide_detail(series).where(F.col("product") == ALLEGED_OFFENDER_INCIDENTS)
    labels = [trim_ws(c).alias(c) for c in ("offence_division", "offence_subdivision")]
    return rows.groupBy("year", *labels).agg(F.sum("measure_count").alias("measure_count"))


def youth_trend(national: DataFrame, jurisdiction: str = MEMBER) -> DataFrame:
    """A jurisdiction's unique offenders aged 10 to 17 by year, with the change from the year before.

    The count and rate of a year come together from the row with the greatest count, then rate.
    """
    rows = national_trimmed(national).where(
        (F.col("jurisdiction") == jurisdiction) & (F.col("sex") == "Persons")
        & (F.col("age_group") == "10-17 years") & (F.col("offence_level") == "total"))
    best = F.max(F.struct("offender_count", "rate_per_100000_age_10_plus")).alias("best")
    yearly = rows.groupBy(F.col("year_end").alias("year")).agg(best).select(
        "year", F.col("best.offender_count").alias("measure_count"),
        F.col("best.rate_per_100000_age_10_plus").alias("rate_per_100000"))
    before = F.lag("measure_count").over(Window.partitionBy().orderBy("year"))
    return yearly.withColumn("change_pct", pct(F.col("measure_count") - before, before))


def product_note(spark: SparkSession, root: str) -> DataFrame:
    """The latest state and national offender figures, marked as not comparable."""
    both = statewide.side_by_side_products(spark, root)
    sides = F.array(
        F.struct(F.lit(ALLEGED_OFFENDER_INCIDENTS).alias("product"), F.col("state_year").alias("year"),
                 F.col("state_count").cast("double").alias("measure_count"), "comparable"),
        F.struct(F.lit(UNIQUE_OFFENDERS).alias("product"), F.col("national_year_end").alias("year"),
                 F.col("national_count").cast("double").alias("measure_count"), "comparable"))
    return both.select(F.inline(sides))


def build_offender_mart(spark: SparkSession, root: str) -> DataFrame:
    """Principal offences by year, the youth trend and the note on products, in one long table."""
    incidents = principal_offences(table(spark, root, "statewide_series"))
    youth = youth_trend(table(spark, root, "national_offenders"))
    return long_mart([
        ("Principal offence", incidents.withColumn("product", F.lit(ALLEGED_OFFENDER_INCIDENTS))),
        ("Youth trend", youth.withColumn("product", F.lit(UNIQUE_OFFENDERS))),
        ("Product note", product_note(spark, root)),
    ], OFFENDER_MART_SCHEMA)
