"""Star facts of the area products and of national offenders, written beside their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.operators.warehouse import extend_members, swap_keys
from statpanel.plans import sqltext as q
from statpanel.plans.base import suburb_rows, table
from statpanel.plans.warehouse import (
    AREA_FACTS,
    BUILD_AREA_DIMENSION_SQL,
    NATIONAL_FACT_KEY,
    OFFENCE_LEVELS,
    area_dimension,
    area_product_rows,
    national_fact,
    offence_dimension,
)
from statpanel.session import run_dir
from statpanel.sources.sinks import write_tables

BUILD_AREA_PRODUCT_FACTS_SQL = f"""
WITH s AS (SELECT {q.trim('product')} AS product, year, {q.trim('local_government_area')} AS a,
                  {q.trim('offence_division')} AS d, {q.trim('offence_subdivision')} AS sd,
                  {q.trim('offence_subgroup')} AS g, measure_count, rate_per_100_000_population AS rate
           FROM area_offence_counts
           WHERE lower({q.trim('local_government_area')}) IS DISTINCT FROM 'total'),
f AS (SELECT product, year, a, d, sd, g, sum(measure_count) AS n, sum(rate) AS rate FROM s GROUP BY ALL),
o0 AS (SELECT DISTINCT {q.trim('offence_division')} AS d, {q.trim('offence_subdivision')} AS sd,
              {q.trim('offence_subgroup')} AS g FROM suburb_offences WHERE year IS NOT NULL),
o AS (SELECT d, sd, g, row_number() OVER (ORDER BY min(fresh), d NULLS FIRST, sd NULLS FIRST, g NULLS FIRST) AS k
      FROM (SELECT *, 0 AS fresh FROM o0 UNION ALL SELECT DISTINCT d, sd, g, 1 FROM f) GROUP BY d, sd, g),
l AS (SELECT a, row_number() OVER (ORDER BY min(fresh), a NULLS FIRST) AS k
      FROM (SELECT local_government_area AS a, 0 AS fresh FROM ({BUILD_AREA_DIMENSION_SQL})
            UNION ALL SELECT DISTINCT a, 1 FROM f) GROUP BY a)
SELECT product, year, CAST(l.k AS INT) AS lga_key, CAST(o.k AS INT) AS offence_key, CAST(n AS BIGINT) AS measure_count,
       rate AS rate_per_100000
FROM f JOIN l ON l.a IS NOT DISTINCT FROM f.a
       JOIN o ON o.d IS NOT DISTINCT FROM f.d AND o.sd IS NOT DISTINCT FROM f.sd AND o.g IS NOT DISTINCT FROM f.g
"""


def build_area_product_facts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Incidents and alleged offender incidents by year, area and offence, on surrogate keys.

    Writes the area and offence dimensions, extended by members that only these products
    have, and one fact table per product; returns the rows of both facts.
    """
    target = target or run_dir(spark, "area_facts")
    offences = suburb_rows(spark, root)
    rows = area_product_rows(table(spark, root, "area_offence_counts"))
    areas = area_dimension(table(spark, root, "area_totals"), offences, table(spark, root, "area_lookup"))
    write_tables(spark, {
        "dim_area": extend_members(areas, rows, ["local_government_area"], "lga_key"),
        "dim_offence": extend_members(offence_dimension(offences), rows, OFFENCE_LEVELS, "offence_key"),
    }, target)
    keyed = swap_keys(rows, [(spark.read.parquet(f"{target}/dim_area"), ["local_government_area"], "lga_key"),
                             (spark.read.parquet(f"{target}/dim_offence"), OFFENCE_LEVELS, "offence_key")])
    keyed = keyed.select("product", "year", "lga_key", "offence_key", "measure_count", "rate_per_100000")
    write_tables(spark, {name: keyed.where(F.col("product") == product) for name, product in AREA_FACTS.items()},
                 target)
    return spark.read.schema(keyed.schema).parquet(*(f"{target}/{name}" for name in AREA_FACTS))


BUILD_NATIONAL_FACT_SQL = f"""
SELECT year_end, {', '.join(f"{q.trim(c)} AS {c}" for c in NATIONAL_FACT_KEY[1:])},
       offender_count, rate_per_100000_age_10_plus
FROM national_offenders
QUALIFY row_number() OVER (PARTITION BY year_end, {', '.join(q.trim(c) for c in NATIONAL_FACT_KEY[1:])}
                           ORDER BY offender_count DESC NULLS LAST, rate_per_100000_age_10_plus DESC NULLS LAST) = 1
"""


def build_national_fact(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the national fact of unique offenders and return its rows."""
    target = target or run_dir(spark, "national_fact")
    fact = national_fact(table(spark, root, "national_offenders"))
    write_tables(spark, {"fact_national_offenders": fact}, target)
    return spark.read.schema(fact.schema).parquet(f"{target}/fact_national_offenders")
