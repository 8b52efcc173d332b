"""Reading the statistical source tables.

Each table is one Parquet dataset named after the table under a root folder.
Readers stay lazy: Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statpanel.functions.text import trim_ws

# The flat statistical tables, in the order they are cleaned and stored.
STATISTICAL_TABLES = (
    "suburb_offences",
    "area_totals",
    "area_breakdowns",
    "offender_profiles",
    "statewide_series",
    "national_offenders",
    "area_lookup",
)

# Every source table the service reads.
SOURCE_TABLES = STATISTICAL_TABLES[:6] + ("sheet_cells", "area_lookup", "request_submissions", "request_log")


# Declared schemas of the source tables. Declaring them skips footer-based
# inference on every read and fixes the types the queries rely on.
SCHEMAS = {
    "suburb_offences": "year int, year_ending string, local_government_area string, postcode int, "
                       "suburb_town_name string, offence_division string, offence_subdivision string, "
                       "offence_subgroup string, offence_count bigint",
    "area_totals": "product string, published_on date, year int, police_region string, local_government_area string, "
                   "measure_count bigint, rate_per_100_000_population double",
    "area_offence_counts": "product string, year int, police_region string, local_government_area string, "
                           "offence_division string, offence_subdivision string, offence_subgroup string, "
                           "measure_count bigint, rate_per_100_000_population double",
    "area_breakdowns": "year int, local_government_area string, product string, breakdown string, member string, "
                       "count_text string",
    "offender_profiles": "year int, local_government_area string, sex string, age_group string, "
                         "alleged_offender_incidents bigint, rate_per_100_000_population_10_years_and_older double",
    "statewide_series": "product string, year int, year_ending string, offence_division string, "
                        "offence_subdivision string, offence_subgroup string, measure_count bigint, "
                        "rate_per_100_000_population double",
    "national_offenders": "source_workbook string, source_table string, financial_year string, year_end int, "
                          "jurisdiction string, sex string, age_group string, principal_offence string, "
                          "offence_level string, offender_count double, rate_per_100000_age_10_plus double, "
                          "statistical_product string, caveat string",
    "sheet_cells": "workbook string, sheet string, row int, col int, value string",
    "area_lookup": "local_government_area string, police_region string, state string, country string, "
                   "latitude double, longitude double, metro_override boolean",
    "request_submissions": "submission_id bigint, submitted_at timestamp, received_at timestamp, request_type string, "
                           "offence_category string, lga string, start_year int, end_year int, output_format string",
    "request_log": "request_id string, requested_at timestamp, request_type string, offence_category string, "
                   "lga string, start_year int, end_year int, output_format string, status string, row_count bigint, "
                   "summary string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one source table by name from ``root``, with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


def trim_strings(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim Unicode white space from every string column except those in ``keep``."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType) and field.name not in keep:
            cols.append(trim_ws(field.name).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every column is null."""
    return df.dropna(how="all")
