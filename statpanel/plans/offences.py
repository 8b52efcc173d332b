"""Queries over recorded offences by suburb, the largest table.

Every query aggregates first with map-side partial aggregation, so an area
holding a large share of the rows is reduced inside each task before any
shuffle; rankings and windows then run over per-area or per-year results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.numbers import pct, round_half_up
from statpanel.functions.text import strip_code_prefix, trim_ws
from statpanel.operators.aggregate import breakdown, period_totals
from statpanel.operators.filters import latest_value
from statpanel.operators.joins import change_between, restrict_to_top
from statpanel.operators.ranking import top_k
from statpanel.operators.reshape import share_matrix
from statpanel.operators.window import dominant_category, period_change, rolling_mean
from statpanel.plans import sqltext as q
from statpanel.plans.base import suburb_rows, table

ANNUAL_TOTALS_SQL = """
SELECT year, CAST(sum(offence_count) AS BIGINT) AS offence_count
FROM suburb_offences WHERE year IS NOT NULL GROUP BY year
"""


def annual_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total recorded offences per year; repeats count as delivered."""
    so = table(spark, root, "suburb_offences")
    return period_totals(so, "year", ["offence_count"])


ANNUAL_CHANGE_SQL = f"""
WITH t AS ({ANNUAL_TOTALS_SQL}),
l AS (SELECT year, offence_count, lag(offence_count) OVER (ORDER BY year) AS prev FROM t)
SELECT year, offence_count, CAST(offence_count - prev AS BIGINT) AS offence_count_yoy,
       {q.pct('offence_count - prev', 'prev')} AS offence_count_yoy_pct
FROM l
"""


def annual_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change in total recorded offences, as a count and a percentage."""
    return period_change(annual_totals(spark, root), "offence_count", "year")


ROLLING_THREE_YEAR_MEAN_SQL = f"""
WITH t AS ({ANNUAL_TOTALS_SQL})
SELECT year, offence_count,
       CASE WHEN count(offence_count) OVER w = 3 THEN avg(offence_count::DOUBLE) OVER w END
         AS offence_count_3yr_avg
FROM t WINDOW w AS (ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def rolling_three_year_mean(spark: SparkSession, root: str) -> DataFrame:
    """Three-year rolling mean of total recorded offences (null until three values exist)."""
    return rolling_mean(annual_totals(spark, root), "offence_count", "year", n=3)


DIVISION_BREAKDOWN_SQL = f"""
SELECT year, {q.trim('offence_division')} AS offence_division,
       {q.trim('offence_subdivision')} AS offence_subdivision,
       CAST(sum(offence_count) AS BIGINT) AS offence_count
FROM suburb_offences WHERE year IS NOT NULL GROUP BY ALL
"""


def division_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Recorded offences per year, offence division and subdivision."""
    so = suburb_rows(spark, root)
    return breakdown(so, ["year", "offence_division", "offence_subdivision"], ["offence_count"])


SUBDIVISION_CHANGE_SQL = f"""
WITH s AS (SELECT year, {q.trim('offence_division')} AS d, {q.trim('offence_subdivision')} AS sd,
                  offence_count FROM suburb_offences),
b AS (SELECT min(year) AS y0, max(year) AS y1 FROM s),
g AS (SELECT d, sd,
             CAST(sum(offence_count) FILTER (WHERE year = y0) AS BIGINT) AS start_count,
             CAST(sum(offence_count) FILTER (WHERE year = y1) AS BIGINT) AS end_count,
             count(*) FILTER (WHERE year = y0) AS ns, count(*) FILTER (WHERE year = y1) AS ne
      FROM s, b GROUP BY d, sd)
SELECT d AS offence_division, sd AS offence_subdivision, start_count, end_count,
       end_count - start_count AS change_count,
       {q.round_half_up(q.pct('end_count - start_count', 'start_count'), 1)} AS change_pct
FROM g WHERE ns > 0 AND ne > 0 AND start_count >= 1000
"""


def subdivision_change(spark: SparkSession, root: str, min_base: int = 1000) -> DataFrame:
    """Change per offence subdivision from the first year to the last, for
    subdivisions with at least ``min_base`` offences at the start."""
    so = suburb_rows(spark, root)
    years = so.agg(F.min("year").alias("a"), F.max("year").alias("b"))
    return change_between(so, ["offence_division", "offence_subdivision"], "year", "offence_count",
                          years.select("a").scalar(), years.select("b").scalar(), min_base=min_base)


def _latest_year_rows(spark: SparkSession, root: str) -> DataFrame:
    so = suburb_rows(spark, root)
    return so.filter(F.col("year") == latest_value(so, "year"))


TOP_AREA_DIVISIONS_SQL = f"""
WITH s AS (SELECT year, {q.trim('local_government_area')} AS a, {q.trim('offence_division')} AS d,
                  offence_count FROM suburb_offences),
l AS (SELECT * FROM s WHERE year = (SELECT max(year) FROM s)),
t AS (SELECT a, sum(offence_count) AS tot FROM l GROUP BY a
      ORDER BY tot DESC NULLS LAST, a ASC LIMIT 10)
SELECT a AS local_government_area, d AS offence_division, CAST(sum(offence_count) AS BIGINT) AS measure_count
FROM l WHERE a IN (SELECT a FROM t) GROUP BY a, d
"""


def top_area_divisions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Offence counts by division for the ``n`` areas with most offences in the latest year."""
    area_div = (_latest_year_rows(spark, root)
                .groupBy("local_government_area", "offence_division")
                .agg(F.sum("offence_count").alias("measure_count")))
    totals = area_div.groupBy("local_government_area").agg(F.sum("measure_count").alias("area_total"))
    return restrict_to_top(area_div, totals, "local_government_area",
                           [F.col("area_total").desc_nulls_last(), F.col("local_government_area").asc()], n)


PIVOT_DIVISION_BY_YEAR_SQL = f"""
SELECT {q.trim('offence_division')} AS offence_division,
""" + ",\n".join(
    f"  CAST(coalesce(sum(offence_count) FILTER (WHERE year = {y}), 0) AS BIGINT) AS y{y}"
    for y in range(2017, 2027)) + """
FROM suburb_offences WHERE year BETWEEN 2017 AND 2026 GROUP BY 1
"""


def pivot_division_by_year(spark: SparkSession, root: str, first: int = 2017, last: int = 2026) -> DataFrame:
    """Division-by-year grid of recorded offences, gaps filled with zero."""
    so = suburb_rows(spark, root).filter(F.col("year").between(first, last))
    years = list(range(first, last + 1))
    grid = so.groupBy("offence_division").pivot("year", years).agg(F.sum("offence_count"))
    return grid.select("offence_division",
                       *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}") for y in years])


AREA_DIVISION_SHARE_MATRIX_SQL = f"""
WITH s AS (SELECT year, {q.trim('local_government_area')} AS a, {q.trim('offence_division')} AS d,
                  offence_count FROM suburb_offences),
l AS (SELECT * FROM s WHERE year = (SELECT max(year) FROM s)),
ad AS (SELECT a, d, sum(offence_count) AS c FROM l GROUP BY a, d),
t AS (SELECT a, sum(c) AS tot FROM ad GROUP BY a ORDER BY tot DESC NULLS LAST, a LIMIT 12),
dv AS (SELECT DISTINCT d FROM l)
SELECT t.a AS local_government_area, dv.d AS offence_division,
       {q.pct('coalesce(ad.c, 0)', 't.tot')} AS share_pct
FROM t CROSS JOIN dv LEFT JOIN ad ON ad.a = t.a AND ad.d = dv.d
"""


def area_division_share_matrix(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Each division's % share of the offences of the ``n`` areas with most offences
    in the latest year; every division of that year appears for every chosen area."""
    return share_matrix(_latest_year_rows(spark, root), "local_government_area", "offence_division",
                        "offence_count", n)


DOMINANT_DIVISION_SQL = f"""
WITH s AS (SELECT year, {q.trim('local_government_area')} AS a, {q.trim('offence_division')} AS d,
                  offence_count FROM suburb_offences),
l AS (SELECT * FROM s WHERE year = (SELECT max(year) FROM s)),
ad AS (SELECT a, d, sum(offence_count) AS c FROM l GROUP BY a, d),
w AS (SELECT *, max(c) OVER (PARTITION BY a) AS mx, sum(c) OVER (PARTITION BY a) AS tot FROM ad)
SELECT a AS local_government_area, d AS offence_division, CAST(c AS BIGINT) AS offence_count,
       {q.round_half_up(q.pct('c', 'tot'), 1)} AS share_pct
FROM w WHERE c = mx
"""


def dominant_division(spark: SparkSession, root: str) -> DataFrame:
    """The division with most offences in each area in the latest year, and its share."""
    area_div = (_latest_year_rows(spark, root)
                .groupBy("local_government_area", "offence_division")
                .agg(F.sum("offence_count").alias("offence_count")))
    return dominant_category(area_div, "local_government_area", "offence_division", "offence_count")


FASTEST_MOVING_SUBGROUPS_SQL = f"""
WITH s AS (SELECT year, {q.trim('offence_subgroup')} AS g, offence_count FROM suburb_offences
           WHERE year IS NOT NULL),
y AS (SELECT max(year) AS y1 FROM s),
g AS (SELECT g, CAST(sum(offence_count) FILTER (WHERE year = y1 - 1) AS BIGINT) AS previous_count,
             CAST(sum(offence_count) FILTER (WHERE year = y1) AS BIGINT) AS latest_count,
             count(*) FILTER (WHERE year = y1) AS nl
      FROM s, y GROUP BY g),
c AS (SELECT g AS offence_subgroup, previous_count, latest_count,
             {q.round_half_up(q.pct('latest_count - previous_count', 'previous_count'), 1)} AS change_pct
      FROM g WHERE previous_count >= 500 AND nl > 0)
SELECT *, CAST(row_number() OVER (ORDER BY change_pct DESC NULLS LAST, offence_subgroup) AS INT) AS rank
FROM c QUALIFY rank <= 20
"""


def fastest_moving_subgroups(spark: SparkSession, root: str, n: int = 20, min_base: int = 500) -> DataFrame:
    """The ``n`` offence subgroups that rose fastest in the latest year, among those
    with at least ``min_base`` offences the year before."""
    so = suburb_rows(spark, root).filter(F.col("year").isNotNull())
    latest = latest_value(so, "year")
    prev = F.col("year") == latest - 1
    cur = F.col("year") == latest
    g = (so.filter(prev | cur).groupBy("offence_subgroup").agg(
            F.sum(F.when(prev, F.col("offence_count"))).alias("previous_count"),
            F.sum(F.when(cur, F.col("offence_count"))).alias("latest_count"),
            F.count_if(cur).alias("_nl")))
    g = g.filter((F.col("previous_count") >= min_base) & (F.col("_nl") > 0))
    change = round_half_up(pct(F.col("latest_count") - F.col("previous_count"), "previous_count"), 1)
    g = g.select("offence_subgroup", "previous_count", "latest_count", change.alias("change_pct"))
    return top_k(g, [F.col("change_pct").desc_nulls_last(), F.col("offence_subgroup").asc()], n)


CATEGORY_COVERAGE_SQL = f"""
WITH s AS (SELECT year, {q.trim('local_government_area')} AS a, {q.trim('suburb_town_name')} AS sb,
                  {q.trim('offence_division')} AS d, {q.trim('offence_subdivision')} AS sd,
                  {q.trim('offence_subgroup')} AS g FROM suburb_offences WHERE year IS NOT NULL)
SELECT year, count(DISTINCT a) AS areas, count(DISTINCT (a, sb)) FILTER (WHERE a IS NOT NULL AND sb IS NOT NULL)
         AS suburbs,
       count(DISTINCT d) AS divisions, count(DISTINCT sd) AS subdivisions, count(DISTINCT g) AS subgroups
FROM s GROUP BY year
"""


def category_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct areas, suburbs and offence categories present per year.

    The distinct counts share one scan: Spark expands each row once per
    counted column and de-duplicates (year, column, value) map-side, so only
    distinct members per task reach the shuffle.
    """
    so = suburb_rows(spark, root).filter(F.col("year").isNotNull())
    return so.groupBy("year").agg(
        F.count_distinct("local_government_area").alias("areas"),
        F.count_distinct("local_government_area", "suburb_town_name").alias("suburbs"),
        F.count_distinct("offence_division").alias("divisions"),
        F.count_distinct("offence_subdivision").alias("subdivisions"),
        F.count_distinct("offence_subgroup").alias("subgroups"),
    )


STRIP_CODE_PREFIXES_SQL = f"""
WITH s AS (SELECT DISTINCT {q.trim('offence_subgroup')} AS g FROM suburb_offences WHERE offence_subgroup IS NOT NULL)
SELECT g AS offence_subgroup, CASE WHEN strpos(g, ' ') > 0 THEN substr(g, strpos(g, ' ') + 1) ELSE g END
  AS display_label FROM s
"""


def strip_code_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct offence subgroup with a display label without its leading code."""
    so = table(spark, root, "suburb_offences")
    groups = so.select(trim_ws("offence_subgroup").alias("offence_subgroup")).filter(
        F.col("offence_subgroup").isNotNull()).distinct()
    return groups.withColumn("display_label", strip_code_prefix("offence_subgroup"))


def approx_distinct_suburbs(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (area, suburb) pairs per year with recorded offences.

    HyperLogLog++ sketches merge map-side, so the cost is one small sketch per
    task and year whatever the table size; ``rsd`` is the relative standard error.
    """
    so = suburb_rows(spark, root).filter(F.col("year").isNotNull() & F.col("offence_count").isNotNull())
    pair = F.struct("local_government_area", "suburb_town_name")
    return so.groupBy("year").agg(F.approx_count_distinct(pair, rsd).cast("double").alias("suburbs_estimate"))


APPROX_DISTINCT_SUBURBS_EXACT_SQL = f"""
SELECT year, count(DISTINCT ({q.trim('local_government_area')}, {q.trim('suburb_town_name')}))::DOUBLE
  AS suburbs_estimate
FROM suburb_offences WHERE year IS NOT NULL AND offence_count IS NOT NULL GROUP BY year
"""


AREA_OFFENCE_COMPOSITION_SQL = f"""
WITH s AS (SELECT year, {q.trim('local_government_area')} AS a, {q.trim('offence_division')} AS d,
                  offence_count FROM suburb_offences),
l AS (SELECT * FROM s WHERE year = (SELECT max(year) FROM s)),
ad AS (SELECT year, a, d, sum(offence_count) AS c FROM l GROUP BY ALL)
SELECT year, a AS local_government_area, d AS offence_division, CAST(c AS BIGINT) AS offence_count,
       {q.round_half_up(q.pct('c', 'sum(c) OVER (PARTITION BY a)'), 1)} AS share_pct
FROM ad
"""


def area_offence_composition(spark: SparkSession, root: str, at: int | None = None) -> DataFrame:
    """Every area's recorded offences by division in the latest year (or ``at``),
    with each division's share of the area's offences."""
    so = suburb_rows(spark, root)
    year = F.lit(at) if at is not None else latest_value(so, "year")
    g = (so.filter(F.col("year") == year)
           .groupBy("year", "local_government_area", "offence_division")
           .agg(F.sum("offence_count").alias("offence_count")))
    from statpanel.operators.window import share_of_total

    return share_of_total(g, ["local_government_area"], "offence_count", digits=1)
