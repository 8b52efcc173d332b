"""Checks before a release: published totals against their parts, and revisions of earlier figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import pct
from statpanel.functions.text import is_label, trim_ws
from statpanel.plans import sqltext as q
from statpanel.plans.areas import CURRENT_AREA_TOTALS_SQL
from statpanel.plans.base import (
    AREA_KEY,
    RECORDED_OFFENCES,
    clean_area_labels,
    current_area_totals,
    not_region_total,
    suburb_rows,
    table,
)
from statpanel.plans.crosstabs import tidy_cells
from statpanel.plans.facts import BUILD_NATIONAL_FACT_SQL, national_fact

NATIONAL_PRODUCT = "Unique alleged offenders"

RECONCILE_PUBLISHED_TOTALS_SQL = f"""
WITH c AS ({CURRENT_AREA_TOTALS_SQL}), n AS ({BUILD_NATIONAL_FACT_SQL}),
r AS (
  SELECT 'region' AS level, product, year, police_region AS member,
         coalesce(local_government_area = 'Total', false) AS is_total, measure_count::DOUBLE AS v FROM c
  UNION ALL SELECT 'area', product, year, local_government_area, true, measure_count FROM c
  WHERE local_government_area IS DISTINCT FROM 'Total'
  UNION ALL SELECT 'area', '{RECORDED_OFFENCES}', year, {q.trim('local_government_area')}, false, offence_count
  FROM suburb_offences
  UNION ALL SELECT 'area', {q.trim('product')}, year, {q.trim('local_government_area')}, false, measure_count
  FROM area_offence_counts WHERE {q.trim('product')} IS DISTINCT FROM '{RECORDED_OFFENCES}'
  UNION ALL SELECT 'statewide', {q.trim('product')}, year, 'All',
                   coalesce(lower({q.trim('offence_division')}) = 'total', false), measure_count FROM statewide_series
  UNION ALL SELECT 'national', '{NATIONAL_PRODUCT}', year_end, jurisdiction, offence_level = 'total', offender_count
  FROM n WHERE sex = 'Persons' AND age_group = 'All ages 10+' AND offence_level IN ('total', 'division'))
SELECT level, product, year, member, sum(v) FILTER (is_total) AS published_total,
       sum(v) FILTER (NOT is_total) AS parts_total, count(*) FILTER (NOT is_total) AS parts,
       count(*) FILTER (NOT is_total AND v IS NULL) AS missing_parts,
       sum(v) FILTER (NOT is_total) - sum(v) FILTER (is_total) AS difference
FROM r GROUP BY level, product, year, member HAVING bool_or(is_total)
"""


def totals_against_parts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Set published totals against the sum of their parts.

    ``rows`` has ``keys``, ``is_total`` and ``value``. Totals and parts are summed side by
    side in one grouping, so nothing is joined and null keys match. Parts without a
    published total are left out; nulls add nothing.
    """
    part = ~F.col("is_total")
    sums = rows.groupBy(*keys).agg(
        F.sum(F.when(F.col("is_total"), F.col("value"))).alias("published_total"),
        F.sum(F.when(part, F.col("value"))).alias("parts_total"),
        F.count_if(part).alias("parts"),
        F.count_if(part & F.col("value").isNull()).alias("missing_parts"),
        F.bool_or("is_total").alias("published"))
    return (sums.where("published").drop("published")
            .withColumn("difference", F.col("parts_total") - F.col("published_total")))


def reconcile_published_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every published total of a region, an area, the state or a jurisdiction against its published parts."""
    def rows(frame: DataFrame, level: str, product: Column, member: Column, is_total: Column, value: str,
             year: str = "year") -> DataFrame:
        return frame.select(F.lit(level).alias("level"), product.alias("product"), F.col(year).alias("year"),
                            member.alias("member"), F.coalesce(is_total, F.lit(False)).alias("is_total"),
                            F.col(value).cast("double").alias("value"))

    current = current_area_totals(table(spark, root, "area_totals"))
    counts = table(spark, root, "area_offence_counts").withColumn("product", trim_ws("product"))
    counts = counts.where(~F.col("product").eqNullSafe(RECORDED_OFFENCES))
    national = national_fact(table(spark, root, "national_offenders")).where(
        "sex = 'Persons' AND age_group = 'All ages 10+' AND offence_level IN ('total', 'division')")
    product, area, recorded = F.col("product"), F.col("local_government_area"), F.lit(RECORDED_OFFENCES)
    levels = [
        rows(current, "region", product, F.col("police_region"), area == "Total", "measure_count"),
        rows(not_region_total(current), "area", product, area, F.lit(True), "measure_count"),
        rows(suburb_rows(spark, root), "area", recorded, area, F.lit(False), "offence_count"),
        rows(counts, "area", product, trim_ws("local_government_area"), F.lit(False), "measure_count"),
        rows(table(spark, root, "statewide_series"), "statewide", trim_ws("product"), F.lit("All"),
             is_label("offence_division", "total"), "measure_count"),
        rows(national, "national", F.lit(NATIONAL_PRODUCT), F.col("jurisdiction"), F.col("offence_level") == "total",
             "offender_count", "year_end"),
    ]
    return totals_against_parts(reduce(DataFrame.unionByName, levels), ["level", "product", "year", "member"])


REPORT_RELEASE_REVISIONS_SQL = f"""
WITH t AS (SELECT {q.trim('product')} AS product, published_on, year, {q.trim('police_region')} AS r,
                  {q.trim('local_government_area')} AS a, max(measure_count) AS m
           FROM area_totals WHERE lower({q.trim('local_government_area')}) IS DISTINCT FROM 'total' GROUP BY ALL),
l AS (SELECT *, lag(m) OVER w AS p, row_number() OVER w = 1 AS is_new FROM t
      WINDOW w AS (PARTITION BY product, r, a, year ORDER BY published_on NULLS FIRST))
SELECT published_on, product, year, count(*) FILTER (is_new) AS added,
       count(*) FILTER (NOT is_new AND m IS DISTINCT FROM p) AS revised,
       count(*) FILTER (NOT is_new AND m IS NOT DISTINCT FROM p) AS unchanged,
       CAST(coalesce(sum(m - p), 0) AS BIGINT) AS net_change,
       {q.pct('sum(abs(m - p))', 'sum(p) FILTER (m IS NOT NULL)')} AS revision_pct
FROM l GROUP BY published_on, product, year
"""


def release_revisions(area_totals: DataFrame) -> DataFrame:
    """Per release, product and year: areas added, revised and unchanged, and by how much.

    A release has one figure per area (the greatest count it prints), compared with the
    latest earlier release that holds the area.
    """
    figures = (not_region_total(clean_area_labels(area_totals)).groupBy("published_on", *AREA_KEY)
               .agg(F.max("measure_count").alias("now")))
    releases = Window.partitionBy(*AREA_KEY).orderBy("published_on")
    figures = (figures.withColumn("before", F.lag("now").over(releases))
               .withColumn("is_new", F.row_number().over(releases) == 1))
    same, change = F.col("now").eqNullSafe(F.col("before")), F.col("now") - F.col("before")
    return figures.groupBy("published_on", "product", "year").agg(
        F.count_if("is_new").alias("added"),
        F.count_if(~F.col("is_new") & ~same).alias("revised"),
        F.count_if(~F.col("is_new") & same).alias("unchanged"),
        F.coalesce(F.sum(change), F.lit(0)).cast("bigint").alias("net_change"),
        pct(F.sum(F.abs(change)), F.sum(F.when(change.isNotNull(), F.col("before")))).alias("revision_pct"))


def report_release_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How far each release revised the area figures published before it."""
    return release_revisions(table(spark, root, "area_totals"))


NATIONAL_SERIES = ["source_table", "jurisdiction", "sex", "age_group", "principal_offence"]


def consolidate(records: DataFrame) -> DataFrame:
    """One current figure per national series and year, from the newest workbook with the series.

    Workbooks are newer the greater their name. A series comes whole from one workbook, so a
    figure that is suppressed there isn't filled from older ones. ``previous_count`` is the
    count of the newest older workbook that has one, and ``workbooks`` the number of
    workbooks with a count for the same series and year.
    """
    newest = F.max("source_workbook").over(Window.partitionBy(*NATIONAL_SERIES))
    current = F.col("source_workbook") == F.col("newest")
    known = F.col("offender_count").isNotNull()
    figures = F.max(F.when(current, F.struct("offender_count", "rate_per_100000_age_10_plus")))
    older = F.when(~current & known, F.col("source_workbook"))
    merged = records.withColumn("newest", newest).groupBy("financial_year", "newest", *NATIONAL_SERIES).agg(
        F.count_if(current).alias("held"), figures.alias("now"),
        F.max_by("offender_count", older).alias("previous_count"),
        F.count_distinct(F.when(known, F.col("source_workbook"))).alias("workbooks"))
    return merged.where("held > 0").select(
        "source_table", "financial_year", "jurisdiction", "sex", "age_group", "principal_offence",
        F.col("newest").alias("source_workbook"), "now.offender_count", "now.rate_per_100000_age_10_plus",
        "previous_count", (F.col("now.offender_count") - F.col("previous_count")).alias("revision"), "workbooks")


def consolidate_national_releases(spark: SparkSession, root: str) -> DataFrame:
    """The current national offender figures of all landed workbooks, with their revisions."""
    return consolidate(tidy_cells(table(spark, root, "sheet_cells")))
