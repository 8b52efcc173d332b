"""The long dashboard mart and the headline indicators.

The mart stacks twenty-four small result sets into one typed table told
apart by ``dataset``; products stay in their own rows and are never added.
Headline indicators are one row assembled from one-row aggregates through
scalar subqueries, which the optimizer merges when they share a plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions.numbers import pct, round_half_up
from statpanel.functions.text import fiscal_year_end, trim_ws
from statpanel.operators.filters import latest_value
from statpanel.operators.warehouse import long_mart
from statpanel.plans import areas, breakdowns, national, offences, offender_mart, offenders, quality, statewide
from statpanel.plans import sqltext as q
from statpanel.plans.base import (
    ALLEGED_OFFENDER_INCIDENTS,
    CRIMINAL_INCIDENTS,
    PRODUCTS,
    RATE,
    RECORDED_OFFENCES,
    offender_detail,
    suburb_rows,
    table,
    with_area_class,
    with_youth_band,
)
from statpanel.plans.summaries import reduced_tables

MEMBER = "Eastvale"
PARENT = "Commonwealth"

# One row is a published figure: what is counted, when, where and for whom, the figure and
# how it compares with an earlier period.
_TEXT, _WHOLE, _NUMBER = T.StringType(), T.IntegerType(), T.DoubleType()
MART_SCHEMA = T.StructType([T.StructField(name, kind) for kind, name in [
    (_TEXT, "dataset"), (_TEXT, "product"),
    (_TEXT, "period_kind"), (_WHOLE, "period_end"), (_WHOLE, "compared_with"),
    (_TEXT, "place_kind"), (_TEXT, "place"), (_TEXT, "place_region"), (_TEXT, "place_class"),
    (_TEXT, "place_state"), (_NUMBER, "place_latitude"), (_NUMBER, "place_longitude"),
    (_TEXT, "offence_kind"), (_TEXT, "offence"), (_TEXT, "offence_within"),
    (_TEXT, "classified_by"), (_TEXT, "class_member"), (_TEXT, "person_sex"), (_TEXT, "person_age"),
    (_NUMBER, "figure"), (_NUMBER, "figure_rate"), (_NUMBER, "figure_share"),
    (_NUMBER, "figure_before"), (_NUMBER, "change"), (_NUMBER, "change_percent"),
    (_TEXT, "source_table"), (T.LongType(), "missing_figures"), (_NUMBER, "quality"),
]])
AREA_PRODUCTS = {"offences": RECORDED_OFFENCES, "incidents": CRIMINAL_INCIDENTS,
                 "offenders": ALLEGED_OFFENDER_INCIDENTS}
CLASSIFICATIONS = {
    "how_cases_ended": ["investigation_status", "charge_status", "outcome"],
    "where_and_between_whom": ["family_incident_flag", "location_type"],
}
DATASETS = (
    "product_trends", "offences_by_division", "long_run_offence_growth", "fastest_rising_offences",
    *CLASSIFICATIONS, "offenders_by_sex_and_age", "young_and_adult_offenders", "offenders_aged_10_to_17",
    "offenders_by_offence", "area_offences", "area_incidents", "area_offenders", "area_yearly_change",
    "area_leading_division", "city_and_country", "national_totals", "national_trends", "national_by_sex",
    "national_youth", "national_youth_trend", "national_by_division", "products_not_comparable", "table_quality",
)


def _figures(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Mart columns from a result: a string names one of its columns."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def _state_datasets(spark: SparkSession, root: str, reduced: str) -> dict[str, DataFrame]:
    march, offences_only = F.lit("year to March"), F.lit(RECORDED_OFFENCES)
    growth = offences.subdivision_change(spark, reduced)
    movers = offences.fastest_moving_subgroups(spark, reduced)
    years = suburb_rows(spark, reduced).agg(F.min("year").alias("low"), F.max("year").alias("high"))
    low, high = years.select("low").scalar(), years.select("high").scalar()
    divisions = offences.division_breakdown(spark, reduced).groupBy("year", "offence_division").agg(
        F.sum("offence_count").alias("n"))
    out = {
        "product_trends": _figures(
            statewide.product_trends(spark, root), product="product", period_kind=march, period_end="year",
            figure="measure_count", change="measure_count_yoy", change_percent="measure_count_yoy_pct"),
        "offences_by_division": _figures(
            divisions, product=offences_only, period_kind=march, period_end="year",
            offence_kind=F.lit("division"), offence="offence_division", figure="n"),
        "long_run_offence_growth": _figures(
            growth, product=offences_only, period_kind=march, period_end=high, compared_with=low,
            offence_kind=F.lit("subdivision"), offence="offence_subdivision", offence_within="offence_division",
            figure="end_count", figure_before="start_count", change="change_count", change_percent="change_pct"),
        "fastest_rising_offences": _figures(
            movers, product=offences_only, period_kind=march, period_end=high, compared_with=high - 1,
            offence_kind=F.lit("subgroup"), offence="offence_subgroup", figure="latest_count",
            figure_before="previous_count", change=F.expr("latest_count - previous_count"),
            change_percent="change_pct"),
    }
    shares = breakdowns.breakdown_shares(spark, root)
    for name, kinds in CLASSIFICATIONS.items():
        out[name] = _figures(
            shares.where(F.col("breakdown").isin(kinds)), product="product", period_kind=march, period_end="year",
            classified_by="breakdown", class_member="member", figure="measure_count", figure_share="share_pct")
    people = {"product": F.lit(ALLEGED_OFFENDER_INCIDENTS), "period_kind": march, "period_end": "year",
              "figure": "alleged_offender_incidents"}
    return out | {
        "offenders_by_sex_and_age": _figures(offenders.offender_detail_rows(spark, root), person_sex="sex",
                                             person_age="age_group", **people),
        "young_and_adult_offenders": _figures(offenders.youth_adult_totals(spark, root), person_age="age_band",
                                              **people),
        "offenders_aged_10_to_17": _figures(offenders.single_year_of_age(spark, root), person_sex="sex",
                                            person_age=F.col("age").cast("string"), **people),
        "offenders_by_offence": _figures(
            offender_mart.principal_offences(table(spark, root, "statewide_series")),
            **people | {"figure": "measure_count"}, offence_kind=F.lit("subdivision"), offence="offence_subdivision",
            offence_within="offence_division"),
    }


def _area_datasets(spark: SparkSession, reduced: str) -> dict[str, DataFrame]:
    march, area = F.lit("year to March"), F.lit("area")
    lookup = table(spark, reduced, "area_lookup")
    places = lookup.select(trim_ws("local_government_area").alias("local_government_area"), "state", "latitude",
                           "longitude").dropDuplicates(["local_government_area"])
    profile = with_area_class(areas.area_product_profile(spark, reduced), lookup).join(
        places, "local_government_area", "left")
    out = {
        f"area_{name}": _figures(
            profile.where(F.col(f"{name}_count").isNotNull()), product=F.lit(product), period_kind=march,
            period_end="year", place_kind=area, place="local_government_area", place_region="police_region",
            place_class="metro_regional", place_state="state", place_latitude="latitude",
            place_longitude="longitude", figure=f"{name}_count", figure_rate=f"{name}_rate")
        for name, product in AREA_PRODUCTS.items()}
    last = suburb_rows(spark, reduced).agg(F.max("year")).scalar()
    changes = areas.area_year_change(spark, reduced)
    latest = table(spark, reduced, "area_totals").agg(F.max("year")).scalar()
    return out | {
        "area_yearly_change": _figures(
            changes.where((F.col("year") == latest) & F.col("measure_count").isNotNull()), product="product",
            period_kind=march, period_end="year", place_kind=area, place="local_government_area",
            place_region="police_region", figure="measure_count", figure_rate=RATE, figure_before="previous_count",
            change="count_change", change_percent="count_change_pct"),
        "area_leading_division": _figures(
            offences.dominant_division(spark, reduced).where("offence_count IS NOT NULL"),
            product=F.lit(RECORDED_OFFENCES), period_kind=march, period_end=last, place_kind=area,
            place="local_government_area", offence_kind=F.lit("division"), offence="offence_division", figure="offence_count",
            figure_share="share_pct"),
        "city_and_country": _figures(
            areas.metro_regional_summary(spark, reduced), product=F.lit(RECORDED_OFFENCES), period_kind=march,
            period_end="year", place_kind=F.lit("area class"), place_class="metro_regional", figure="total_count",
            figure_rate="mean_rate"),
    }


def _national_datasets(spark: SparkSession, root: str, member: str, parent: str) -> dict[str, DataFrame]:
    same = {"product": F.lit("Unique alleged offenders"), "period_kind": F.lit("financial year"),
            "place_kind": F.lit("jurisdiction")}
    return {
        "national_totals": _figures(national.national_totals_latest(spark, root), period_end="year_end",
                                    place="jurisdiction", figure="offenders", **same),
        "national_trends": _figures(
            national.national_trend(spark, root, member, parent), period_end="year_end", place="jurisdiction",
            figure="offenders", change="offenders_yoy", change_percent="offenders_yoy_pct", **same),
        "national_by_sex": _figures(national.national_sex_latest(spark, root), period_end="year_end",
                                    place=F.lit(member), person_sex="sex", figure="offenders", figure_rate="rate",
                                    **same),
        "national_youth": _figures(national.national_youth_by_jurisdiction(spark, root), period_end="year_end",
                                   place="jurisdiction", person_age=F.lit("10-17 years"), figure="offenders",
                                   figure_rate="rate", **same),
        "national_youth_trend": _figures(
            offender_mart.youth_trend(table(spark, root, "national_offenders"), member), period_end="year",
            place=F.lit(member), person_age=F.lit("10-17 years"), figure="measure_count",
            figure_rate="rate_per_100000", change_percent="change_pct", **same),
        "national_by_division": _figures(
            national.national_divisions_ranked(spark, root, parent), period_end=fiscal_year_end("financial_year"),
            place=F.lit(parent), offence_kind="offence_level", offence="principal_offence",
            figure="offender_count", **same),
    }


def mart_datasets(spark: SparkSession, root: str, member: str = MEMBER,
                  parent: str = PARENT) -> list[tuple[str, DataFrame]]:
    """The twenty-four dashboard datasets, each with mart column names.

    All results about offences and areas come from tables that are reduced once. Only the
    quality profile reads the delivered rows again, as it counts their repeats.
    """
    reduced = reduced_tables(spark, root)
    rest = {
        "products_not_comparable": _figures(
            offender_mart.product_note(spark, root), product="product", period_end="year", figure="measure_count",
            period_kind=F.when(F.col("product") == ALLEGED_OFFENDER_INCIDENTS, "year to March")
            .otherwise("financial year")),
        "table_quality": _figures(
            quality.quality_report(spark, root), source_table="table_name", figure="row_count",
            missing_figures="missing_count", quality="score_overall")}
    found = (_state_datasets(spark, root, reduced) | _area_datasets(spark, reduced)
             | _national_datasets(spark, root, member, parent) | rest)
    return [(name, found[name]) for name in DATASETS]


def build_long_mart(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-four dashboard datasets in one long 28-column table told apart by ``dataset``."""
    return long_mart(mart_datasets(spark, root), MART_SCHEMA)


def headline_kpis(spark: SparkSession, root: str, member: str = MEMBER, parent: str = PARENT) -> DataFrame:
    """One row of headline indicators.

    Per product: the latest statewide count and summed rate, the annual % change
    and the change from the first year to the last. Then the youth share of
    all statewide alleged offender incidents, those of unknown sex or age included, the member
    jurisdiction's share and rate index against the nation, and the overall
    quality score.

    The product figures come from one pass over the yearly product series
    (windows over a few rows per product, then one conditional aggregate);
    the other figures are one-row results attached as scalar subqueries.
    """
    c = F.col
    stacked = statewide.stacked_products(table(spark, root, "statewide_series"))
    series = Window.partitionBy("product").orderBy("year")
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per = (stacked.withColumn("_prev", F.lag("measure_count").over(series))
                  .withColumn("_first", F.first("measure_count").over(whole))
                  .withColumn("_last", F.last("measure_count").over(whole))
                  .withColumn("_latest", F.max("year").over(Window.partitionBy())))
    at_latest = per.filter(c("year") == c("_latest"))
    cols = [F.max("_latest").cast("int").alias("latest_year")]
    for product, prefix in zip(PRODUCTS, ("offences", "incidents", "offenders")):
        mine = c("product") == product
        cols += [
            F.max(F.when(mine, c("measure_count"))).alias(f"{prefix}_count"),
            F.max(F.when(mine, round_half_up("rate_sum", 1))).alias(f"{prefix}_rate"),
            F.max(F.when(mine, round_half_up(pct(c("measure_count") - c("_prev"), c("_prev")), 1))).alias(
                f"{prefix}_yoy_pct"),
            F.max(F.when(mine, round_half_up(pct(c("_last") - c("_first"), c("_first")), 1))).alias(
                f"{prefix}_long_term_pct"),
        ]
    products = at_latest.agg(*cols)
    detail = with_youth_band(offender_detail(table(spark, root, "offender_profiles")))
    recent = detail.filter((c("age_band") == "Youth") & (c("year") == latest_value(detail, "year")))
    everyone = stacked.filter((c("product") == ALLEGED_OFFENDER_INCIDENTS)
                              & (c("year") == latest_value(detail, "year"))).agg(F.sum("measure_count")).scalar()
    youth = recent.agg(round_half_up(pct(F.sum("alleged_offender_incidents"), everyone), 1))
    jvn = national.jurisdiction_vs_nation(spark, root, member, parent)
    score = quality.score_quality(spark, root)
    return products.select(
        "*",
        youth.scalar().alias("youth_share_pct"),
        jvn.select("financial_year").scalar().alias("national_financial_year"),
        jvn.select("share_pct").scalar().alias("member_share_pct"),
        jvn.select("rate_index").scalar().alias("member_rate_index"),
        jvn.select("change_pct").scalar().alias("member_change_pct"),
        score.select("overall").scalar().alias("quality_score"),
    )


def _headline_product_sql(product: str, prefix: str) -> str:
    return f"""
  (SELECT measure_count FROM t, ly WHERE product = '{product}' AND year = ly.y) AS {prefix}_count,
  (SELECT {q.round_half_up('rate_sum', 1)} FROM s, ly WHERE product = '{product}' AND year = ly.y) AS {prefix}_rate,
  (SELECT {q.round_half_up('measure_count_yoy_pct', 1)} FROM t, ly WHERE product = '{product}' AND year = ly.y)
    AS {prefix}_yoy_pct,
  (SELECT {q.round_half_up(q.pct('last - first', 'first'), 1)} FROM b WHERE product = '{product}')
    AS {prefix}_long_term_pct"""


HEADLINE_KPIS_SQL = f"""
WITH s AS ({statewide.STACK_PRODUCTS_SQL}),
t AS ({statewide.PRODUCT_TRENDS_SQL}),
ly AS (SELECT max(year) AS y FROM s),
b AS (SELECT product, arg_min(measure_count, year) AS first, arg_max(measure_count, year) AS last
      FROM s GROUP BY product),
d AS (SELECT *, {offenders._youth_sql('age_group')} AS youth FROM ({offenders.OFFENDER_DETAIL_ROWS_SQL})),
dy AS (SELECT max(year) AS y FROM d),
j AS ({national.JURISDICTION_VS_NATION_SQL}),
qs AS ({quality.SCORE_QUALITY_SQL})
SELECT CAST(ly.y AS INT) AS latest_year,
{",".join(_headline_product_sql(p, x) for p, x in zip(PRODUCTS, ("offences", "incidents", "offenders")))},
  (SELECT {q.round_half_up(q.pct('sum(alleged_offender_incidents) FILTER (WHERE youth = 1)', '''(SELECT sum(measure_count) FROM s, dy
      WHERE product = 'Alleged offender incidents' AND s.year = dy.y)'''), 1)} FROM d, dy WHERE d.year = dy.y)
    AS youth_share_pct,
  (SELECT financial_year FROM j) AS national_financial_year,
  (SELECT share_pct FROM j) AS member_share_pct,
  (SELECT rate_index FROM j) AS member_rate_index,
  (SELECT change_pct FROM j) AS member_change_pct,
  (SELECT overall FROM qs) AS quality_score
FROM ly
"""
