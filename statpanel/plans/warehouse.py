"""The star schema: conformed dimensions, facts on surrogate keys, summary views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.text import area_class, trim_ws
from statpanel.operators.warehouse import extend_members, number_members, swap_keys
from statpanel.plans import sqltext as q
from statpanel.plans.base import (
    ALLEGED_OFFENDER_INCIDENTS,
    CRIMINAL_INCIDENTS,
    RATE,
    area_overrides,
    national_trimmed,
    not_region_total,
    suburb_rows,
    table,
)
from statpanel.session import ensure_checkpoint_dir
from statpanel.sources.sinks import path_exists

BUILD_AREA_DIMENSION_SQL = f"""
WITH m AS (SELECT {q.trim('local_government_area')} AS a FROM area_totals
           UNION SELECT {q.trim('local_government_area')} FROM suburb_offences),
m2 AS (SELECT DISTINCT a FROM m WHERE a IS NOT NULL AND a <> '' AND lower(a) <> 'total'),
r AS (SELECT {q.trim('local_government_area')} AS a, min({q.trim('police_region')}) AS reg FROM area_totals GROUP BY 1),
l AS (SELECT {q.trim('local_government_area')} AS a, min({q.trim('police_region')}) AS reg,
             bool_or(metro_override) AS ov FROM area_lookup GROUP BY 1),
j AS (SELECT m2.a, coalesce(r.reg, l.reg) AS police_region, l.ov FROM m2 LEFT JOIN r USING (a) LEFT JOIN l USING (a))
SELECT CAST(row_number() OVER (ORDER BY a) AS INT) AS lga_key, a AS local_government_area, police_region,
       CASE WHEN coalesce(contains(police_region, 'Metro'), false) OR coalesce(ov, false) THEN 'Metropolitan'
            ELSE 'Regional' END AS metro_regional
FROM j
"""


def area_dimension(area_totals: DataFrame, offences: DataFrame, lookup: DataFrame) -> DataFrame:
    at = area_totals.select(trim_ws("local_government_area").alias("local_government_area"),
                            trim_ws("police_region").alias("police_region"))
    members = (at.select("local_government_area")
                 .unionByName(offences.select("local_government_area"))
                 .filter(F.col("local_government_area").isNotNull() & (F.col("local_government_area") != "")))
    members = not_region_total(members).distinct()
    from_totals = at.groupBy("local_government_area").agg(F.min("police_region").alias("_r1"))
    lk = lookup.select(trim_ws("local_government_area").alias("local_government_area"),
                       trim_ws("police_region").alias("police_region"))
    from_lookup = lk.groupBy("local_government_area").agg(F.min("police_region").alias("_r2"))
    dim = (members.join(from_totals, "local_government_area", "left")
                  .join(from_lookup, "local_government_area", "left")
                  .join(area_overrides(lookup), "local_government_area", "left"))
    dim = dim.withColumn("police_region", F.coalesce("_r1", "_r2"))
    dim = dim.withColumn("metro_regional", area_class("police_region", "metro_override"))
    dim = number_members(dim, ["local_government_area"], "lga_key")
    return dim.select("lga_key", "local_government_area", "police_region", "metro_regional")


def build_area_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Conformed area dimension with surrogate keys, region and metropolitan class."""
    return area_dimension(table(spark, root, "area_totals"), suburb_rows(spark, root),
                          table(spark, root, "area_lookup"))


YEAR_ENDING_LABEL = "Year ending March "

BUILD_PERIOD_DIMENSION_SQL = f"""
WITH y AS (SELECT year FROM suburb_offences UNION SELECT year FROM area_totals
           UNION SELECT year FROM offender_profiles UNION SELECT year FROM statewide_series)
SELECT year AS date_key, year, '{YEAR_ENDING_LABEL}' || year AS year_ending FROM y WHERE year IS NOT NULL
"""


def period_dimension(frames: list[DataFrame]) -> DataFrame:
    years = None
    for df in frames:
        part = df.select("year")
        years = part if years is None else years.unionByName(part)
    years = years.filter(F.col("year").isNotNull()).distinct()
    return years.select(F.col("year").alias("date_key"), "year",
                        F.concat(F.lit(YEAR_ENDING_LABEL), F.col("year").cast("string")).alias("year_ending"))


def build_period_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every year any fact table uses, with a display label."""
    return period_dimension([table(spark, root, n) for n in
                             ("suburb_offences", "area_totals", "offender_profiles", "statewide_series")])


OFFENCE_LEVELS = ["offence_division", "offence_subdivision", "offence_subgroup"]


def offence_dimension(offences: DataFrame) -> DataFrame:
    """Offence categories numbered 1..n by division, subdivision and subgroup,
    over the rows with a year (the rows facts are built from)."""
    triples = offences.filter(F.col("year").isNotNull()).select(*OFFENCE_LEVELS).distinct()
    return number_members(triples, OFFENCE_LEVELS, "offence_key")


BUILD_OFFENCE_FACT_SQL = f"""
WITH s AS (SELECT year, {q.trim('local_government_area')} AS a, {q.trim('offence_division')} AS d,
                  {q.trim('offence_subdivision')} AS sd, {q.trim('offence_subgroup')} AS g, offence_count
           FROM suburb_offences),
o AS (SELECT d, sd, g, row_number() OVER (ORDER BY d, sd, g) AS offence_key
      FROM (SELECT DISTINCT d, sd, g FROM s WHERE year IS NOT NULL)),
ad AS ({BUILD_AREA_DIMENSION_SQL})
SELECT s.year, ad.lga_key, CAST(o.offence_key AS INT) AS offence_key, CAST(sum(offence_count) AS BIGINT) AS offence_count
FROM s LEFT JOIN ad ON ad.local_government_area = s.a LEFT JOIN o USING (d, sd, g)
WHERE s.year IS NOT NULL GROUP BY ALL
"""


def offence_fact(offences: DataFrame, area_dim: DataFrame, offence_dim: DataFrame | None = None) -> DataFrame:
    """Offences summed at (year, area, offence) grain, then keyed.

    Aggregating first shrinks the fact to its grain inside each task, so the
    joins to the two small dimensions see one row per grain cell.
    """
    grain = (offences.filter(F.col("year").isNotNull())
                     .groupBy("year", "local_government_area", *OFFENCE_LEVELS)
                     .agg(F.sum("offence_count").alias("offence_count")))
    fact = swap_keys(grain, [(area_dim, ["local_government_area"], "lga_key"),
                             (offence_dim if offence_dim is not None else offence_dimension(offences),
                              OFFENCE_LEVELS, "offence_key")])
    return fact.select("year", F.col("lga_key").cast("int"), F.col("offence_key").cast("int"), "offence_count")


def build_offence_fact(spark: SparkSession, root: str) -> DataFrame:
    """Recorded-offence fact at year, area and offence grain on surrogate keys."""
    so = suburb_rows(spark, root)
    dim = area_dimension(table(spark, root, "area_totals"), so, table(spark, root, "area_lookup"))
    return offence_fact(so, dim)


# Each product has a fact table of its own; their counts are different units.
AREA_FACTS = {
    "fact_criminal_incidents": CRIMINAL_INCIDENTS,
    "fact_alleged_offender_incidents": ALLEGED_OFFENDER_INCIDENTS,
}


def area_product_rows(counts: DataFrame) -> DataFrame:
    """Counts and rates summed at (product, year, area, offence) grain, without area subtotals."""
    labels = ["product", "local_government_area", *OFFENCE_LEVELS]
    rows = counts.select("year", *(trim_ws(c).alias(c) for c in labels), "measure_count", RATE)
    return (not_region_total(rows).groupBy("product", "year", "local_government_area", *OFFENCE_LEVELS)
            .agg(F.sum("measure_count").alias("measure_count"), F.sum(RATE).alias("rate_per_100000")))


NATIONAL_FACT_KEY = ["year_end", "financial_year", "jurisdiction", "sex", "age_group", "principal_offence",
                     "offence_level"]


def national_fact(national: DataFrame) -> DataFrame:
    """Every published national figure once, however many workbooks and tables print it.

    The count and rate come together from the row with the greatest count, then rate.
    """
    figures = ["offender_count", "rate_per_100000_age_10_plus"]
    return (national_trimmed(national).groupBy(*NATIONAL_FACT_KEY).agg(F.max(F.struct(*figures)).alias("best"))
            .select(*NATIONAL_FACT_KEY, *(f"best.{c}" for c in figures)))


# Star-schema tables stored partitioned, by the column queries filter on.
STAR_PARTITIONS = {"fact_offences": ("year",)}
# The facts on shared area and offence keys, each with its count.
FACT_COUNTS = {
    "fact_offences": "offence_count",
    "fact_criminal_incidents": "measure_count",
    "fact_alleged_offender_incidents": "measure_count",
}
# Each summary view with the fact that it reads.
SUMMARY_VIEWS = {
    "view_offences_by_year": (
        "fact_offences", "SELECT year, SUM(offence_count) AS recorded_offences FROM {fact} GROUP BY year"),
    "view_incidents_by_year": (
        "fact_criminal_incidents", "SELECT year, SUM(measure_count) AS criminal_incidents FROM {fact} GROUP BY year"),
    "view_offender_incidents_by_year": (
        "fact_alleged_offender_incidents",
        "SELECT year, SUM(measure_count) AS alleged_offender_incidents FROM {fact} GROUP BY year"),
    "view_national_by_jurisdiction": (
        "fact_national_offenders",
        "SELECT year_end, jurisdiction, MAX(offender_count) AS offenders FROM {fact} WHERE offence_level = 'total' "
        "AND sex = 'Persons' AND age_group = 'All ages 10+' GROUP BY year_end, jurisdiction"),
}


def register_keys(spark: SparkSession, path: str, first: DataFrame, rows: Sequence[DataFrame], natural: list[str],
                  key: str) -> DataFrame:
    """Keys of every member that ``first`` or any of ``rows`` holds, kept in a registry that only grows.

    The first run takes over the keys of ``first``. From then on stored keys stay as they
    are, and members that are new get the numbers after the last one. One job at a time
    may register.
    """
    known = spark.read.parquet(path) if path_exists(spark, path) else first.select(*natural, key)
    members = first.select(*natural)
    for frame in rows:
        members = members.unionByName(frame.select(*natural).distinct())
    # Every key is computed before the registry is written.
    every = extend_members(known, members, natural, key).select(*natural, F.col(key).cast("int").alias(key))
    if path_exists(spark, path):
        every = every.where(F.col(key) > F.coalesce(known.agg(F.max(key)).scalar(), F.lit(0)))
    ensure_checkpoint_dir(spark)
    every.checkpoint().write.mode("append").parquet(path)
    return spark.read.schema(every.schema).parquet(path)


def star_tables(spark: SparkSession, root: str, registry: str) -> dict[str, DataFrame]:
    """Three dimensions and the four facts without subtotals that share them.

    Recorded offences, criminal incidents and alleged offender incidents use the same
    area and offence keys, taken from the key registry at ``registry``. National figures
    count other units over other years and carry their own labels.
    """
    offences = not_region_total(suburb_rows(spark, root)).where("year IS NOT NULL")
    products = area_product_rows(table(spark, root, "area_offence_counts")).where("year IS NOT NULL")
    known_areas = area_dimension(table(spark, root, "area_totals"), offences, table(spark, root, "area_lookup"))
    areas = register_keys(spark, f"{registry}/area", known_areas, [offences, products], ["local_government_area"],
                          "lga_key")
    kinds = register_keys(spark, f"{registry}/offence", offence_dimension(offences), [products], OFFENCE_LEVELS,
                          "offence_key")
    dim_area = areas.join(known_areas.drop("lga_key"), "local_government_area", "left").select(
        "lga_key", "local_government_area", "police_region",
        F.coalesce("metro_regional", area_class("police_region", F.lit(False))).alias("metro_regional"))
    keyed = swap_keys(products, [(areas, ["local_government_area"], "lga_key"), (kinds, OFFENCE_LEVELS, "offence_key")])
    keyed = keyed.select("product", "year", "lga_key", "offence_key", "measure_count", "rate_per_100000")
    return {
        "dim_area": dim_area,
        "dim_period": period_dimension([table(spark, root, n) for n in (
            "suburb_offences", "area_offence_counts", "area_totals", "offender_profiles", "statewide_series")]),
        "dim_offence": kinds.select("offence_key", *OFFENCE_LEVELS),
        "fact_offences": offence_fact(offences, areas, kinds),
        **{name: keyed.where(F.col("product") == product).drop("product") for name, product in AREA_FACTS.items()},
        "fact_national_offenders": national_fact(table(spark, root, "national_offenders")),
    }
