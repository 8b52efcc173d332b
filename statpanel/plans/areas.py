"""Queries over yearly area totals of the three statistical products.

Area totals arrive as several releases; every query reads the current value
per product, region, area and year (see ``current_area_totals``), and
region subtotal rows are left out wherever areas are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.numbers import round_half_up
from statpanel.functions.text import area_class, is_label, trim_ws
from statpanel.operators.aggregate import (
    area_group_summary,
    correlate_measures,
    describe_measures,
    dimension_members as members_of,
    long_term_change as long_term,
)
from statpanel.operators.filters import latest_value, period_snapshot
from statpanel.operators.joins import side_by_side
from statpanel.operators.ranking import extreme_movers as movers, top_k
from statpanel.operators.window import group_change
from statpanel.plans import sqltext as q
from statpanel.plans.base import (
    ALLEGED_OFFENDER_INCIDENTS,
    CRIMINAL_INCIDENTS,
    RATE,
    RECORDED_OFFENCES,
    current_area_rows,
    current_area_totals,
    not_region_total,
    table,
    with_area_class,
)

CURRENT_AREA_TOTALS_SQL = f"""
WITH c0 AS (
  SELECT {q.trim('product')} AS product, published_on, year, {q.trim('police_region')} AS police_region,
         CASE WHEN lower({q.trim('local_government_area')}) = 'total' THEN 'Total'
              ELSE {q.trim('local_government_area')} END AS local_government_area,
         measure_count, rate_per_100_000_population
  FROM area_totals)
SELECT product, police_region, local_government_area, year, measure_count, rate_per_100_000_population,
       published_on
FROM c0
QUALIFY row_number() OVER (PARTITION BY product, police_region, local_government_area, year
                           ORDER BY published_on DESC, measure_count DESC NULLS LAST,
                                    rate_per_100_000_population DESC NULLS LAST) = 1
"""

# Current area rows without region totals.
CURRENT_AREA_ROWS_SQL = f"SELECT * FROM ({CURRENT_AREA_TOTALS_SQL}) WHERE lower(local_government_area) <> 'total'"


def refresh_area_release(spark: SparkSession, root: str) -> DataFrame:
    """Released area totals merged so each key keeps its newest published value."""
    return current_area_totals(table(spark, root, "area_totals"))


PREPARE_AREA_TOTALS_SQL = f"""
WITH t AS (
  SELECT {q.trim('product')} AS product, published_on, year, {q.trim('police_region')} AS police_region,
         {q.trim('local_government_area')} AS local_government_area, measure_count, rate_per_100_000_population
  FROM area_totals),
o AS (SELECT {q.trim('local_government_area')} AS lga, bool_or(metro_override) AS ov FROM area_lookup GROUP BY 1)
SELECT product, published_on, year, police_region, local_government_area, measure_count,
       rate_per_100_000_population,
       CAST(lower(local_government_area) = 'total' AS INT) AS is_region_total,
       CASE WHEN lower(local_government_area) = 'total' THEN 'Police region total' ELSE 'LGA' END AS geography_type,
       CASE WHEN lower(local_government_area) = 'total' THEN NULL
            WHEN coalesce(contains(police_region, 'Metro'), false) OR coalesce(o.ov, false) THEN 'Metropolitan'
            ELSE 'Regional' END AS metro_regional
FROM t LEFT JOIN o ON o.lga = t.local_government_area
"""


def prepared_area_totals(area_totals: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Area totals with labels trimmed, the region subtotal flag, geography type
    and metropolitan class (null on subtotal rows); every row and release kept."""
    t = area_totals.select(trim_ws("product").alias("product"), "published_on", "year",
                           trim_ws("police_region").alias("police_region"),
                           trim_ws("local_government_area").alias("local_government_area"),
                           "measure_count", RATE)
    total = F.coalesce(is_label("local_government_area", "total"), F.lit(False))
    out = with_area_class(t, area_lookup)
    return out.select(
        "product", "published_on", "year", "police_region", "local_government_area", "measure_count", RATE,
        total.cast("int").alias("is_region_total"),
        F.when(total, "Police region total").otherwise("LGA").alias("geography_type"),
        F.when(~total, F.col("metro_regional")).alias("metro_regional"),
    )


def prepare_area_totals(spark: SparkSession, root: str) -> DataFrame:
    """Area totals cleaned, with region subtotal flag, geography type and class."""
    return prepared_area_totals(table(spark, root, "area_totals"), table(spark, root, "area_lookup"))


CLASSIFY_METRO_REGIONAL_SQL = """
SELECT local_government_area, police_region,
       CASE WHEN coalesce(contains(police_region, 'Metro'), false) OR coalesce(metro_override, false)
            THEN 'Metropolitan' ELSE 'Regional' END AS metro_regional
FROM area_lookup
"""


def classify_metro_regional(spark: SparkSession, root: str) -> DataFrame:
    """Every area classed Metropolitan or Regional from its region and override."""
    lk = table(spark, root, "area_lookup")
    return lk.select("local_government_area", "police_region",
                     area_class("police_region", "metro_override").alias("metro_regional"))


def _latest_snapshot_sql(product: str) -> str:
    return f"""
WITH c AS ({CURRENT_AREA_TOTALS_SQL})
SELECT police_region, local_government_area, year, measure_count, rate_per_100_000_population
FROM c WHERE year = (SELECT max(year) FROM c) AND product = '{product}'
  AND lower(local_government_area) <> 'total'
"""


LATEST_YEAR_SNAPSHOT_SQL = _latest_snapshot_sql(RECORDED_OFFENCES)


def latest_snapshot(area_totals: DataFrame, at: int | None = None) -> DataFrame:
    cur = current_area_totals(area_totals)
    snap = period_snapshot(cur, "year", at=at)
    snap = not_region_total(snap.filter(F.col("product") == RECORDED_OFFENCES))
    return snap.select("police_region", "local_government_area", "year", "measure_count", RATE)


def latest_year_snapshot(spark: SparkSession, root: str, at: int | None = None) -> DataFrame:
    """Recorded offence count and rate of every area in the latest year (or ``at``)."""
    return latest_snapshot(table(spark, root, "area_totals"), at)


METRO_REGIONAL_SUMMARY_SQL = f"""
WITH c AS ({CURRENT_AREA_ROWS_SQL}),
o AS (SELECT {q.trim('local_government_area')} AS lga, bool_or(metro_override) AS ov FROM area_lookup GROUP BY 1),
k AS (SELECT c.*, CASE WHEN coalesce(contains(police_region, 'Metro'), false) OR coalesce(o.ov, false)
                       THEN 'Metropolitan' ELSE 'Regional' END AS metro_regional
      FROM c LEFT JOIN o ON o.lga = c.local_government_area WHERE product = 'Recorded offences')
SELECT year, metro_regional, CAST(sum(measure_count) AS BIGINT) AS total_count,
       count(DISTINCT local_government_area) AS area_count, avg(rate_per_100_000_population) AS mean_rate,
       min(rate_per_100_000_population) AS min_rate, max(rate_per_100_000_population) AS max_rate
FROM k GROUP BY year, metro_regional
"""


def metro_regional_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per year and class: offences, areas, and unweighted mean, min and max area rate."""
    rows = current_area_rows(table(spark, root, "area_totals"), RECORDED_OFFENCES)
    classed = with_area_class(rows, table(spark, root, "area_lookup"))
    return area_group_summary(classed, ["year", "metro_regional"], "local_government_area",
                              "measure_count", RATE)


LONG_TERM_CHANGE_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_AREA_ROWS_SQL}) WHERE product = 'Recorded offences'),
b AS (SELECT min(year) AS y0, max(year) AS y1 FROM c),
g AS (SELECT police_region, local_government_area, y0, y1,
             CAST(sum(measure_count) FILTER (WHERE year = y0) AS BIGINT) AS first_count,
             CAST(sum(measure_count) FILTER (WHERE year = y1) AS BIGINT) AS last_count
      FROM c, b GROUP BY ALL)
SELECT police_region, local_government_area, y0 AS first_year, y1 AS last_year, first_count, last_count,
       last_count - first_count AS change_count,
       {q.round_half_up(q.pct('last_count - first_count', 'first_count'), 1)} AS change_pct
FROM g WHERE first_count IS NOT NULL AND last_count IS NOT NULL
"""


def long_term_change(spark: SparkSession, root: str) -> DataFrame:
    """Each area's change in recorded offences from the first year of the series to the last."""
    rows = current_area_rows(table(spark, root, "area_totals"), RECORDED_OFFENCES)
    return long_term(rows, ["police_region", "local_government_area"], "year", "measure_count")


DESCRIBE_AREA_RATES_SQL = f"""
WITH s AS ({LATEST_YEAR_SNAPSHOT_SQL})
SELECT 'measure_count' AS measure, count(measure_count) AS n, avg(measure_count) AS mean,
       CASE WHEN count(measure_count) > 1 THEN stddev_samp(measure_count) END AS std,
       min(measure_count)::DOUBLE AS min, quantile_cont(measure_count, 0.25) AS p25,
       quantile_cont(measure_count, 0.5) AS p50, quantile_cont(measure_count, 0.75) AS p75,
       max(measure_count)::DOUBLE AS max FROM s
UNION ALL
SELECT 'rate_per_100_000_population', count(r), avg(r), CASE WHEN count(r) > 1 THEN stddev_samp(r) END, min(r),
       quantile_cont(r, 0.25), quantile_cont(r, 0.5), quantile_cont(r, 0.75), max(r)
FROM (SELECT rate_per_100_000_population AS r FROM s)
"""


def describe_area_rates(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of area counts and rates in the latest year."""
    snap = latest_year_snapshot(spark, root)
    return describe_measures(snap, ["measure_count", RATE])


PRODUCT_COLUMNS = {RECORDED_OFFENCES: "offences", CRIMINAL_INCIDENTS: "incidents",
                   ALLEGED_OFFENDER_INCIDENTS: "offenders"}

AREA_PRODUCT_PROFILE_SQL = f"""
WITH c AS ({CURRENT_AREA_ROWS_SQL})
SELECT year, police_region, local_government_area,
       max(measure_count) FILTER (WHERE product = 'Recorded offences') AS offences_count,
       max(rate_per_100_000_population) FILTER (WHERE product = 'Recorded offences') AS offences_rate,
       max(measure_count) FILTER (WHERE product = 'Criminal incidents') AS incidents_count,
       max(rate_per_100_000_population) FILTER (WHERE product = 'Criminal incidents') AS incidents_rate,
       max(measure_count) FILTER (WHERE product = 'Alleged offender incidents') AS offenders_count,
       max(rate_per_100_000_population) FILTER (WHERE product = 'Alleged offender incidents') AS offenders_rate
FROM c GROUP BY year, police_region, local_government_area
"""


def product_profile(area_totals: DataFrame) -> DataFrame:
    rows = current_area_rows(area_totals)
    prof = side_by_side(rows, ["year", "police_region", "local_government_area"], "product",
                        PRODUCT_COLUMNS, {"measure_count": "count", RATE: "rate"})
    return prof.select("year", "police_region", "local_government_area", "offences_count", "offences_rate",
                       "incidents_count", "incidents_rate", "offenders_count", "offenders_rate")


def area_product_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count and rate of the three products side by side per area and year."""
    return product_profile(table(spark, root, "area_totals"))


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    n = f"count(*) FILTER (WHERE {both})"
    vx = f"var_samp({a}::DOUBLE) FILTER (WHERE {both})"
    vy = f"var_samp({b}::DOUBLE) FILTER (WHERE {both})"
    cov = f"covar_samp({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both})"
    val = "1.0::DOUBLE" if a == b else f"{cov} / sqrt({vx} * {vy})"
    return (f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, {n} AS n, "
            f"CASE WHEN {n} >= 2 AND {vx} > 0 AND {vy} > 0 THEN {val} END AS correlation FROM p")


_MEASURES = ("offences_count", "incidents_count", "offenders_count")
CORRELATE_AREA_PRODUCTS_SQL = f"WITH p AS ({AREA_PRODUCT_PROFILE_SQL})\n" + "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in _MEASURES for b in _MEASURES)


def correlate_area_products(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations between the three products' area counts over all areas and years."""
    return correlate_measures(area_product_profile(spark, root), list(_MEASURES))


ATTACH_AREA_COORDINATES_SQL = f"""
WITH s AS ({LATEST_YEAR_SNAPSHOT_SQL})
SELECT s.local_government_area, measure_count, rate_per_100_000_population, state, country, latitude, longitude
FROM s JOIN area_lookup l ON {q.trim('l.local_government_area')} = s.local_government_area
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND s.local_government_area <> 'Unassigned facilities'
"""


def attach_area_coordinates(spark: SparkSession, root: str,
                            exclude: tuple[str, ...] = ("Unassigned facilities",)) -> DataFrame:
    """The latest area snapshot with state, country and centroid, mappable areas only."""
    snap = latest_year_snapshot(spark, root)
    lk = table(spark, root, "area_lookup").select(
        trim_ws("local_government_area").alias("local_government_area"), "state", "country", "latitude",
        "longitude")
    lk = lk.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                   & ~F.col("local_government_area").isin(list(exclude)))
    return snap.join(lk, "local_government_area", "inner").select(
        "local_government_area", "measure_count", RATE, "state", "country", "latitude", "longitude")


AREA_YEAR_CHANGE_SQL = f"""
WITH c AS ({CURRENT_AREA_ROWS_SQL}),
l AS (SELECT *, lag(measure_count) OVER w AS previous_count, lag(rate_per_100_000_population) OVER w AS pr
      FROM c WINDOW w AS (PARTITION BY product, police_region, local_government_area ORDER BY year))
SELECT product, year, police_region, local_government_area, measure_count, rate_per_100_000_population,
       previous_count, measure_count - previous_count AS count_change,
       {q.pct('measure_count - previous_count', 'previous_count')} AS count_change_pct,
       rate_per_100_000_population - pr AS rate_change
FROM l WHERE previous_count IS NOT NULL
"""


def year_change(area_totals: DataFrame) -> DataFrame:
    rows = current_area_rows(area_totals)
    ch = group_change(rows, ["product", "police_region", "local_government_area"], "year", "measure_count", RATE)
    return ch.select("product", "year", "police_region", "local_government_area", "measure_count", RATE,
                     "previous_count", "count_change", "count_change_pct", "rate_change")


def area_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Each area's change in count, % and rate against its previous published year, per product."""
    return year_change(table(spark, root, "area_totals"))


def _latest_offence_changes(spark: SparkSession, root: str) -> DataFrame:
    at = table(spark, root, "area_totals")
    cur = current_area_totals(at).filter(F.col("product") == RECORDED_OFFENCES)
    ch = year_change(at).filter(F.col("product") == RECORDED_OFFENCES)
    return ch.filter(F.col("year") == latest_value(cur, "year"))


_LATEST_CHANGES_SQL = f"""
WITH ch AS ({AREA_YEAR_CHANGE_SQL})
SELECT * FROM ch WHERE product = 'Recorded offences'
  AND year = (SELECT max(year) FROM ({CURRENT_AREA_TOTALS_SQL}) WHERE product = 'Recorded offences')
"""

FASTEST_MOVING_AREAS_SQL = f"""
WITH x AS (SELECT police_region, local_government_area, previous_count, measure_count, count_change,
                  {q.round_half_up('count_change_pct', 1)} AS change_pct FROM ({_LATEST_CHANGES_SQL})
           WHERE count_change_pct IS NOT NULL)
SELECT *, CAST(row_number() OVER (ORDER BY change_pct DESC, local_government_area ASC,
                                   police_region ASC NULLS FIRST) AS INT) AS rank
FROM x QUALIFY rank <= 20
"""


def fastest_moving_areas(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` areas whose recorded offences rose fastest in the latest year."""
    ch = _latest_offence_changes(spark, root).withColumn("change_pct", round_half_up("count_change_pct", 1))
    ch = ch.filter(F.col("change_pct").isNotNull()).select(
        "police_region", "local_government_area", "previous_count", "measure_count", "count_change", "change_pct")
    return top_k(ch, [F.col("change_pct").desc(), F.col("local_government_area").asc(),
                      F.col("police_region").asc_nulls_first()], n)


EXTREME_MOVERS_SQL = f"""
WITH x AS (SELECT police_region, local_government_area, count_change_pct FROM ({_LATEST_CHANGES_SQL})
           WHERE count_change_pct IS NOT NULL),
t AS (SELECT * FROM x ORDER BY count_change_pct DESC, local_government_area, police_region NULLS FIRST LIMIT 8),
b AS (SELECT * FROM x ORDER BY count_change_pct ASC, local_government_area, police_region NULLS FIRST LIMIT 8)
SELECT *, 'rise' AS direction FROM t
UNION ALL
SELECT *, 'fall' FROM b WHERE (police_region, local_government_area) NOT IN
  (SELECT (police_region, local_government_area) FROM t)
"""


def extreme_movers(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """The ``n`` fastest rising and ``n`` fastest falling areas of the latest year, each once."""
    ch = _latest_offence_changes(spark, root).filter(F.col("count_change_pct").isNotNull())
    ch = ch.select("police_region", "local_government_area", "count_change_pct")
    return movers(ch, "count_change_pct", n,
                  [F.col("local_government_area").asc(), F.col("police_region").asc_nulls_first()],
                  ["police_region", "local_government_area"])


TOP_AREAS_SQL = f"""
WITH s AS ({LATEST_YEAR_SNAPSHOT_SQL})
SELECT CAST(row_number() OVER (ORDER BY rate_per_100_000_population DESC, local_government_area ASC,
                               police_region ASC NULLS FIRST) AS INT) AS rank,
       police_region, local_government_area, measure_count, rate_per_100_000_population
FROM s WHERE rate_per_100_000_population IS NOT NULL QUALIFY rank <= 10
"""


def top_areas(spark: SparkSession, root: str, by: str = RATE, n: int = 10) -> DataFrame:
    """The ``n`` areas with the highest value of ``by`` in the latest year."""
    snap = latest_year_snapshot(spark, root).filter(F.col(by).isNotNull())
    ranked = top_k(snap, [F.col(by).desc(), F.col("local_government_area").asc(),
                          F.col("police_region").asc_nulls_first()], n)
    return ranked.select("rank", "police_region", "local_government_area", "measure_count", RATE)


SELECTED_YEAR_MEASURES_SQL = f"""
WITH ch AS ({AREA_YEAR_CHANGE_SQL}),
p AS (SELECT DISTINCT {q.trim('product')} AS product FROM area_totals)
SELECT p.product, CAST(sum(measure_count) AS BIGINT) AS selected_count, avg(rate_per_100_000_population) AS mean_rate,
       avg(count_change_pct) AS mean_change_pct
FROM p LEFT JOIN ch ON ch.product = p.product AND ch.year = 2025 GROUP BY p.product
"""


def selected_year_measures(spark: SparkSession, root: str, at: int = 2025) -> DataFrame:
    """For year ``at``, per product: total count, mean area rate and mean yearly % change."""
    at_df = table(spark, root, "area_totals")
    products = at_df.select(trim_ws("product").alias("product")).distinct()
    ch = year_change(at_df).filter(F.col("year") == at)
    agg = ch.groupBy("product").agg(F.sum("measure_count").alias("selected_count"),
                                    F.avg(RATE).alias("mean_rate"),
                                    F.avg("count_change_pct").alias("mean_change_pct"))
    return products.join(agg, "product", "left")


def approx_area_rate_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 25th, 50th, 75th and 90th percentiles of area offence rates per year.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is at
    most 1/``accuracy`` of the row count, and every value returned is a real rate.
    """
    rows = current_area_rows(table(spark, root, "area_totals"), RECORDED_OFFENCES).filter(F.col(RATE).isNotNull())
    qs = F.percentile_approx(RATE, [0.1, 0.25, 0.5, 0.75, 0.9], accuracy).alias("_q")
    return rows.groupBy("year").agg(qs).select(
        "year", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])])


DIMENSION_MEMBERS_SQL = f"""
SELECT DISTINCT 'local_government_area' AS dimension, {q.trim('local_government_area')} AS member FROM area_totals
WHERE lower({q.trim('local_government_area')}) <> 'total' AND {q.trim('local_government_area')} <> ''
UNION
SELECT DISTINCT 'offence_division', {q.trim('offence_division')} FROM suburb_offences
WHERE {q.trim('offence_division')} <> ''
UNION
SELECT DISTINCT 'year', CAST(year AS VARCHAR) FROM area_totals WHERE year IS NOT NULL
"""


def dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """The distinct areas, offence divisions and years a data request can choose from."""
    at = table(spark, root, "area_totals")
    areas = not_region_total(at.select(trim_ws("local_government_area").alias("local_government_area")))
    divisions = table(spark, root, "suburb_offences").select(trim_ws("offence_division").alias("offence_division"))
    return members_of([("local_government_area", areas, "local_government_area"),
                       ("offence_division", divisions, "offence_division"),
                       ("year", at, "year")])


LATEST_INCIDENT_SNAPSHOT_SQL = _latest_snapshot_sql(CRIMINAL_INCIDENTS)
LATEST_OFFENDER_SNAPSHOT_SQL = _latest_snapshot_sql(ALLEGED_OFFENDER_INCIDENTS)


def latest_product_snapshot(area_totals: DataFrame, product: str, at: int | None = None) -> DataFrame:
    cur = current_area_totals(area_totals)
    snap = not_region_total(period_snapshot(cur, "year", at=at).filter(F.col("product") == product))
    return snap.select("police_region", "local_government_area", "year", "measure_count", RATE)


def latest_incident_snapshot(spark: SparkSession, root: str, at: int | None = None) -> DataFrame:
    """Criminal incidents count and rate of every area in the latest year of the area totals."""
    return latest_product_snapshot(table(spark, root, "area_totals"), CRIMINAL_INCIDENTS, at)


def latest_offender_snapshot(spark: SparkSession, root: str, at: int | None = None) -> DataFrame:
    """Alleged offender incidents count and rate of every area in the latest year of the area totals."""
    return latest_product_snapshot(table(spark, root, "area_totals"), ALLEGED_OFFENDER_INCIDENTS, at)
