"""Queries over the statewide yearly series of the three statistical products.

The products count different units, so they are stacked and compared side by
side but never added together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.text import is_label, trim_ws
from statpanel.operators.aggregate import breakdown
from statpanel.operators.joins import compare_products as compare, rounded_ratio
from statpanel.operators.window import period_change, rolling_mean
from statpanel.plans import sqltext as q
from statpanel.plans.base import (
    ALLEGED_OFFENDER_INCIDENTS,
    CRIMINAL_INCIDENTS,
    RATE,
    RECORDED_OFFENCES,
    national_trimmed,
    statewide_detail,
    table,
)

_DETAIL_SQL = f"""
SELECT *, {q.trim('product')} AS p FROM statewide_series
WHERE NOT coalesce(lower({q.trim('offence_division')}) = 'total', false)
"""

STACK_PRODUCTS_SQL = f"""
SELECT p AS product, year, CAST(sum(measure_count) AS BIGINT) AS measure_count,
       sum(rate_per_100_000_population) AS rate_sum
FROM ({_DETAIL_SQL}) WHERE year IS NOT NULL GROUP BY p, year
"""


def stacked_products(series: DataFrame) -> DataFrame:
    detail = statewide_detail(series).withColumnRenamed(RATE, "rate_sum")
    return breakdown(detail, ["product", "year"], ["measure_count", "rate_sum"], require=["year"])


def stack_products(spark: SparkSession, root: str) -> DataFrame:
    """Yearly statewide totals of the three products in one table, tagged by product."""
    return stacked_products(table(spark, root, "statewide_series"))


PRODUCT_TRENDS_SQL = f"""
WITH s AS ({STACK_PRODUCTS_SQL}),
l AS (SELECT product, year, measure_count, lag(measure_count) OVER w AS prev,
             CASE WHEN count(measure_count) OVER w3 = 3 THEN avg(measure_count::DOUBLE) OVER w3 END AS a3
      FROM s WINDOW w AS (PARTITION BY product ORDER BY year),
                    w3 AS (PARTITION BY product ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT product, year, measure_count, measure_count - prev AS measure_count_yoy,
       {q.pct('measure_count - prev', 'prev')} AS measure_count_yoy_pct, a3 AS measure_count_3yr_avg
FROM l
"""


def product_trends(spark: SparkSession, root: str) -> DataFrame:
    """Yearly count of each product with change, % change and three-year rolling mean."""
    s = stacked_products(table(spark, root, "statewide_series")).select("product", "year", "measure_count")
    s = period_change(s, "measure_count", "year", ["product"])
    return rolling_mean(s, "measure_count", "year", ["product"], n=3)


COMPARE_PRODUCTS_SQL = f"""
WITH d AS ({_DETAIL_SQL}),
g AS (SELECT year,
        CAST(sum(measure_count) FILTER (WHERE p = 'Recorded offences') AS BIGINT) AS recorded_offences,
        CAST(sum(measure_count) FILTER (WHERE p = 'Criminal incidents') AS BIGINT) AS criminal_incidents,
        CAST(sum(measure_count) FILTER (WHERE p = 'Alleged offender incidents') AS BIGINT)
          AS alleged_offender_incidents,
        count(*) FILTER (WHERE p = 'Recorded offences') AS n1, count(*) FILTER (WHERE p = 'Criminal incidents') AS n2,
        count(*) FILTER (WHERE p = 'Alleged offender incidents') AS n3
      FROM d WHERE year IS NOT NULL GROUP BY year)
SELECT year, recorded_offences, criminal_incidents, alleged_offender_incidents,
       {q.round_half_up('recorded_offences::DOUBLE / NULLIF(criminal_incidents, 0)', 2)} AS offences_per_incident,
       {q.round_half_up('alleged_offender_incidents::DOUBLE / NULLIF(criminal_incidents, 0)', 2)}
         AS offenders_per_incident
FROM g WHERE n1 > 0 AND n2 > 0 AND n3 > 0
"""


def compare_products(spark: SparkSession, root: str) -> DataFrame:
    """Yearly offences, incidents and offender incidents side by side, with ratios per incident."""
    detail = statewide_detail(table(spark, root, "statewide_series"))
    g = compare(detail, "year", "product", {RECORDED_OFFENCES: "recorded_offences",
                                            CRIMINAL_INCIDENTS: "criminal_incidents",
                                            ALLEGED_OFFENDER_INCIDENTS: "alleged_offender_incidents"},
                "measure_count")
    return g.select("year", "recorded_offences", "criminal_incidents", "alleged_offender_incidents",
                    rounded_ratio("recorded_offences", "criminal_incidents").alias("offences_per_incident"),
                    rounded_ratio("alleged_offender_incidents", "criminal_incidents").alias("offenders_per_incident"))


NOT_COMPARABLE_REASON = ("Different units and periods: state alleged offender incidents for years ending March "
                         "versus national unique offenders for financial years ending June")

SIDE_BY_SIDE_PRODUCTS_SQL = f"""
WITH s AS (SELECT *, {q.trim('product')} AS p FROM statewide_series),
sy AS (SELECT max(year) AS y FROM s WHERE p = 'Alleged offender incidents'),
sc AS (SELECT CAST(sum(measure_count) AS BIGINT) AS c FROM s, sy WHERE p = 'Alleged offender incidents'
       AND year = sy.y AND NOT coalesce(lower({q.trim('offence_division')}) = 'total', false)),
n AS (SELECT * FROM national_offenders WHERE {q.trim('jurisdiction')} = 'Eastvale' AND {q.trim('sex')} = 'Persons'
      AND {q.trim('age_group')} = 'All ages 10+' AND {q.trim('offence_level')} = 'total'),
ny AS (SELECT max(year_end) AS y FROM n),
nc AS (SELECT max(offender_count) AS c, min({q.trim('financial_year')}) AS fy FROM n, ny WHERE year_end = ny.y)
SELECT sy.y AS state_year, sc.c AS state_count, ny.y AS national_year_end, nc.fy AS national_financial_year,
       nc.c AS national_count, 0 AS comparable, '{NOT_COMPARABLE_REASON}' AS reason
FROM sy, sc, ny, nc
"""


def side_by_side_products(spark: SparkSession, root: str, jurisdiction: str = "Eastvale") -> DataFrame:
    """Latest state offender incidents next to latest national unique offenders, marked not comparable."""
    ss = table(spark, root, "statewide_series").withColumn("product", trim_ws("product"))
    aoi = ss.filter(F.col("product") == ALLEGED_OFFENDER_INCIDENTS)
    state_year = aoi.agg(F.max("year")).scalar()
    state = (aoi.filter((F.col("year") == state_year)
                        & ~F.coalesce(is_label("offence_division", "total"), F.lit(False)))
                .agg(F.sum("measure_count").alias("state_count")))
    nat = national_trimmed(table(spark, root, "national_offenders")).filter(
        (F.col("jurisdiction") == jurisdiction) & (F.col("sex") == "Persons")
        & (F.col("age_group") == "All ages 10+") & (F.col("offence_level") == "total"))
    nat_year = nat.agg(F.max("year_end")).scalar()
    nat_latest = nat.filter(F.col("year_end") == nat_year)
    return state.select(
        state_year.cast("int").alias("state_year"),
        "state_count",
        nat_year.cast("int").alias("national_year_end"),
        nat_latest.agg(F.min("financial_year")).scalar().alias("national_financial_year"),
        nat_latest.agg(F.max("offender_count")).scalar().alias("national_count"),
        F.lit(0).alias("comparable"),
        F.lit(NOT_COMPARABLE_REASON).alias("reason"),
    )
