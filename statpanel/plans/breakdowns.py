"""Queries over per-area breakdowns that arrive as text counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.numbers import whole_number
from statpanel.functions.text import trim_ws
from statpanel.operators.window import share_of_total
from statpanel.plans import sqltext as q
from statpanel.plans.base import table
from statpanel.sources.tables import drop_empty_rows, trim_strings

TRIM_BREAKDOWN_TEXT_SQL = f"""
SELECT year, {q.trim('local_government_area')} AS local_government_area, {q.trim('product')} AS product,
       {q.trim('breakdown')} AS breakdown, {q.trim('member')} AS member, {q.trim('count_text')} AS count_text
FROM area_breakdowns
WHERE NOT (year IS NULL AND local_government_area IS NULL AND product IS NULL AND breakdown IS NULL
           AND member IS NULL AND count_text IS NULL)
"""


def trim_breakdown_text(spark: SparkSession, root: str) -> DataFrame:
    """Every text value trimmed of white space; rows entirely empty dropped."""
    return trim_strings(drop_empty_rows(table(spark, root, "area_breakdowns")))


_WHOLE_SQL = (f"CASE WHEN regexp_full_match({q.trim('count_text')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
              f" AND TRY_CAST({q.trim('count_text')} AS DOUBLE) = floor(TRY_CAST({q.trim('count_text')} AS DOUBLE))"
              f" THEN TRY_CAST(TRY_CAST({q.trim('count_text')} AS DOUBLE) AS BIGINT) END")

COERCE_BREAKDOWN_COUNTS_SQL = f"""
SELECT year, {q.trim('local_government_area')} AS local_government_area, {q.trim('product')} AS product,
       {q.trim('breakdown')} AS breakdown, {q.trim('member')} AS member, {_WHOLE_SQL} AS measure_count
FROM area_breakdowns
"""


def coerced_counts(breakdowns: DataFrame) -> DataFrame:
    return breakdowns.select(
        "year", trim_ws("local_government_area").alias("local_government_area"),
        trim_ws("product").alias("product"), trim_ws("breakdown").alias("breakdown"),
        trim_ws("member").alias("member"), whole_number("count_text").alias("measure_count"))


def coerce_breakdown_counts(spark: SparkSession, root: str) -> DataFrame:
    """Breakdown counts read from text into whole numbers; suppressed and junk values become null."""
    return coerced_counts(table(spark, root, "area_breakdowns"))


BREAKDOWN_SHARES_SQL = f"""
WITH c AS ({COERCE_BREAKDOWN_COUNTS_SQL}),
g AS (SELECT year, product, breakdown, lower(member) AS member,
             CAST(coalesce(sum(measure_count), 0) AS BIGINT) AS measure_count FROM c GROUP BY ALL)
SELECT *, {q.round_half_up(q.pct('measure_count', 'sum(measure_count) OVER (PARTITION BY year, product, breakdown)'), 1)}
  AS share_pct
FROM g
"""


def breakdown_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each member's % of its classification's yearly total, per product."""
    c = coerced_counts(table(spark, root, "area_breakdowns")).withColumn("member", F.lower("member"))
    g = c.groupBy("year", "product", "breakdown", "member").agg(
        F.coalesce(F.sum("measure_count"), F.lit(0)).cast("bigint").alias("measure_count"))
    return share_of_total(g, ["year", "product", "breakdown"], "measure_count", digits=1)
