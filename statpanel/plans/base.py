"""Shared views of the source tables that several queries build on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.text import area_class, is_label, trim_ws, youth_flag
from statpanel.sources.tables import read_table

RECORDED_OFFENCES = "Recorded offences"
CRIMINAL_INCIDENTS = "Criminal incidents"
ALLEGED_OFFENDER_INCIDENTS = "Alleged offender incidents"
# The three statistical products; their counts are different units and are never added.
PRODUCTS = (RECORDED_OFFENCES, CRIMINAL_INCIDENTS, ALLEGED_OFFENDER_INCIDENTS)

# The fourteen published age bands of alleged offenders, in their published order.
AGE_BANDS = (
    "10-11 years", "12-14 years", "15-17 years", "18-19 years", "20-24 years", "25-29 years",
    "30-34 years", "35-39 years", "40-44 years", "45-49 years", "50-54 years", "55-59 years",
    "60-64 years", "65 years and over",
)

AREA_KEY = ["product", "police_region", "local_government_area", "year"]
RATE = "rate_per_100_000_population"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def clean_area_labels(area_totals: DataFrame) -> DataFrame:
    """Trim labels; an area written 'total' in any case becomes 'Total'."""
    area = trim_ws("local_government_area")
    return area_totals.select(
        trim_ws("product").alias("product"),
        "published_on", "year",
        trim_ws("police_region").alias("police_region"),
        F.when(F.lower(area) == "total", F.lit("Total")).otherwise(area).alias("local_government_area"),
        "measure_count", RATE,
    )


def current_area_totals(area_totals: DataFrame) -> DataFrame:
    """The newest published value per product, region, area and year.

    Among the rows of the newest release holding a key, the greater count and
    then the greater rate win (nulls last). One grouped max over a struct does
    this in a single shuffle, independent of input order.
    """
    t = clean_area_labels(area_totals)
    best = F.max(F.struct("published_on", "measure_count", RATE)).alias("_best")
    return (t.groupBy(*AREA_KEY).agg(best)
             .select(*AREA_KEY, "_best.measure_count", f"_best.{RATE}", "_best.published_on"))


def not_region_total(df: DataFrame, area: str = "local_government_area") -> DataFrame:
    return df.filter(~F.coalesce(is_label(area, "total"), F.lit(False)))


def current_area_rows(area_totals: DataFrame, product: str | None = None) -> DataFrame:
    """Current area rows without region totals, optionally of one product."""
    rows = not_region_total(current_area_totals(area_totals))
    if product is not None:
        rows = rows.filter(F.col("product") == product)
    return rows


def area_overrides(area_lookup: DataFrame) -> DataFrame:
    """One row per trimmed area name with its metropolitan override."""
    return (area_lookup.select(trim_ws("local_government_area").alias("local_government_area"),
                               F.col("metro_override"))
                       .groupBy("local_government_area")
                       .agg(F.max("metro_override").alias("metro_override")))


def with_area_class(df: DataFrame, area_lookup: DataFrame, region: str = "police_region") -> DataFrame:
    """Add ``metro_regional`` from the region name and the lookup's override.

    The lookup has one row per area, so the planner broadcasts it when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    ov = area_overrides(area_lookup).withColumnRenamed("local_government_area", "_lga")
    joined = df.join(ov, df["local_government_area"] == ov["_lga"], "left")
    return joined.withColumn("metro_regional", area_class(region, "metro_override")).drop("_lga", "metro_override")


def suburb_rows(spark: SparkSession, root: str) -> DataFrame:
    """suburb_offences with the labels trimmed; every delivered row counts."""
    so = table(spark, root, "suburb_offences")
    return so.select(
        "year",
        trim_ws("local_government_area").alias("local_government_area"),
        trim_ws("suburb_town_name").alias("suburb_town_name"),
        trim_ws("offence_division").alias("offence_division"),
        trim_ws("offence_subdivision").alias("offence_subdivision"),
        trim_ws("offence_subgroup").alias("offence_subgroup"),
        "offence_count",
    )


def offender_detail(profiles: DataFrame) -> DataFrame:
    """Statewide offender rows of Males and Females in the fourteen age bands."""
    sex = F.lower(trim_ws("sex"))
    age = trim_ws("age_group")
    return (profiles.filter(F.col("local_government_area").isNull())
                    .select("year",
                            F.when(sex == "males", "Males").when(sex == "females", "Females").alias("sex"),
                            age.alias("age_group"),
                            "alleged_offender_incidents")
                    .filter(F.col("sex").isNotNull())
                    .filter(F.lower("age_group").isin([b.lower() for b in AGE_BANDS])))


def with_youth_band(df: DataFrame) -> DataFrame:
    return df.withColumn("age_band", F.when(youth_flag("age_group") == 1, "Youth").otherwise("Adult"))


def statewide_detail(series: DataFrame) -> DataFrame:
    """statewide_series without the per-product total rows; product trimmed."""
    return (series.filter(~F.coalesce(is_label("offence_division", "total"), F.lit(False)))
                  .withColumn("product", trim_ws("product")))


def national_trimmed(national: DataFrame) -> DataFrame:
    """national_offenders with every label trimmed."""
    cols = []
    for f in national.schema.fields:
        cols.append(trim_ws(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name))
    return national.select(*cols)


def national_clean(national: DataFrame) -> DataFrame:
    """national_offenders with labels trimmed and identical rows counted once."""
    return national_trimmed(national).distinct()


def national_totals(national: DataFrame) -> DataFrame:
    """One published total of unique offenders per year and jurisdiction.

    A total printed in several workbook tables is taken once (the greatest
    non-null count), never added.
    """
    n = national_trimmed(national)
    return (n.filter((F.col("offence_level") == "total") & (F.col("sex") == "Persons")
                     & (F.col("age_group") == "All ages 10+"))
             .groupBy("year_end", "jurisdiction")
             .agg(F.max("offender_count").alias("offenders")))
