"""Jobs that store, refresh, publish and export the statistical tables.

Each job writes under a folder it is given and returns a small manifest read
back from storage. Jobs that need a fresh folder take one under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.functions.numbers import whole_number
from statpanel.functions.text import any_total, youth_flag
from statpanel.operators.quality import score_quality
from statpanel.plans import areas, crosstabs, marts, offences, offenders, national, quality, statewide, warehouse
from statpanel.plans import sqltext as q
from statpanel.plans.base import AREA_KEY, current_area_totals, table
from statpanel.session import ensure_checkpoint_dir, run_dir
from statpanel.sources.sinks import (
    export_csv,
    export_json,
    manifest_of,
    path_exists,
    replace_tables,
    save_jdbc_tables,
    slug,
    write_parquet,
)
from statpanel.sources.tables import STATISTICAL_TABLES, drop_empty_rows, trim_strings

# How stored statistical tables are partitioned: by period where queries filter on it.
TABLE_PARTITIONS = {
    "suburb_offences": ("year",),
    "area_totals": ("product",),
    "offender_profiles": ("year",),
}


def cleaned_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The seven statistical tables cleaned for storage.

    Strings are trimmed and all-null rows dropped; repeats and subtotal rows
    stay. Breakdowns gain whole-number counts, area totals the region flag,
    geography type and class, offender profiles the total and youth flags.
    """
    out = {}
    lookup = table(spark, root, "area_lookup")
    for name in STATISTICAL_TABLES:
        df = trim_strings(drop_empty_rows(table(spark, root, name)))
        if name == "area_breakdowns":
            df = df.withColumn("measure_count", whole_number("count_text"))
        elif name == "area_totals":
            df = areas.prepared_area_totals(drop_empty_rows(table(spark, root, name)), lookup)
        elif name == "offender_profiles":
            df = df.withColumn("is_total_row", any_total(["sex", "age_group"])).withColumn(
                "is_youth", youth_flag("age_group"))
        out[name] = df
    return out


# Columns of the seven statistical tables as they arrive, for the row-count statement below.
SOURCE_COLUMNS = {
    "suburb_offences": ["year", "year_ending", "local_government_area", "postcode", "suburb_town_name",
                        "offence_division", "offence_subdivision", "offence_subgroup", "offence_count"],
    "area_totals": ["product", "published_on", "year", "police_region", "local_government_area", "measure_count",
                    "rate_per_100_000_population"],
    "area_breakdowns": ["year", "local_government_area", "product", "breakdown", "member", "count_text"],
    "offender_profiles": ["year", "local_government_area", "sex", "age_group", "alleged_offender_incidents",
                          "rate_per_100_000_population_10_years_and_older"],
    "statewide_series": ["product", "year", "year_ending", "offence_division", "offence_subdivision",
                         "offence_subgroup", "measure_count", "rate_per_100_000_population"],
    "national_offenders": ["source_workbook", "source_table", "financial_year", "year_end", "jurisdiction", "sex",
                           "age_group", "principal_offence", "offence_level", "offender_count",
                           "rate_per_100000_age_10_plus", "statistical_product", "caveat"],
    "area_lookup": ["local_government_area", "police_region", "state", "country", "latitude", "longitude",
                    "metro_override"],
}

# Rows each rebuilt table holds: its source rows less those with every column null.
REBUILD_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in cols)})) "
    f"AS row_count FROM {name}" for name, cols in SOURCE_COLUMNS.items())


def new_database(path: str) -> str:
    """A name for the catalog database of one run's folder."""
    return f"statpanel_{path.rsplit('/', 1)[-1][:12]}"


def rebuild_tables(spark: SparkSession, source_root: str, target_root: str, database: str) -> DataFrame:
    """Replace every stored statistical table of ``database`` in one run.

    Only the seven statistical tables are replaced, all together once they are complete;
    anything else in the database, such as the request audit log, is left as it was.
    Rerunning gives the same tables. Returns (table_name, row_count).
    """
    return replace_tables(spark, cleaned_tables(spark, source_root), target_root, database, TABLE_PARTITIONS)


def rebuild_statistical_tables(spark: SparkSession, root: str) -> DataFrame:
    """Clean and store every statistical table in a fresh folder; returns rows written per table."""
    target = run_dir(spark, "tables")
    return rebuild_tables(spark, root, target, new_database(target))


# The publisher of each statistical table: the state agency or the national bureau.
TABLE_PUBLISHERS = {
    "suburb_offences": "state", "area_totals": "state", "area_breakdowns": "state",
    "offender_profiles": "state", "statewide_series": "state", "area_lookup": "state",
    "national_offenders": "national",
}


def refresh_source(spark: SparkSession, source_root: str, target_root: str, database: str,
                   publisher: str) -> DataFrame:
    """Replace only the stored tables of one publisher; the others stay as they are."""
    frames = {k: v for k, v in cleaned_tables(spark, source_root).items() if TABLE_PUBLISHERS.get(k) == publisher}
    if not frames:
        raise ValueError(f"no tables for publisher {publisher!r}")
    return replace_tables(spark, frames, target_root, database, TABLE_PARTITIONS)


def refresh_national_tables(spark: SparkSession, cells: DataFrame, target_root: str, database: str) -> DataFrame:
    """Replace the stored national table by the records of newly landed workbook cells.

    The other publisher's tables and the audit log are not written. Returns every stored
    table with whether it was refreshed and the rows that it now holds; a second run from
    the same cells gives the same store.
    """
    replace_tables(spark, {"national_offenders": crosstabs.tidy_cells(cells)}, target_root, database)
    stored = [name for name in [*STATISTICAL_TABLES, "request_log"] if spark.catalog.tableExists(f"{database}.{name}")]
    rows = [(name, name == "national_offenders", spark.table(f"{database}.{name}").count()) for name in stored]
    return manifest_of(spark, rows, "table_name string, refreshed boolean, row_count bigint")


AREA_PARTITIONS = ("product", "year")
STORED_AREA_COLUMNS = [*AREA_KEY, "measure_count", "rate_per_100_000_population", "published_on"]


def upsert_area_release(spark: SparkSession, release: DataFrame, path: str) -> DataFrame:
    """Merge released area totals into the stored current table at ``path``.

    Only the (product, year) partitions the release touches are read and
    replaced; each key keeps its newest published value, so loading the same
    releases again, in any order, gives the same table. The merged partitions
    are checkpointed before they overwrite the files they were read from.
    """
    incoming = release.select(*[c for c in release.columns if c in STORED_AREA_COLUMNS])
    if path_exists(spark, path):
        # The declared schema also reads a table that holds no rows yet.
        stored = spark.read.schema(current_area_totals(incoming).select(*STORED_AREA_COLUMNS).schema).parquet(path)
        touched = areas.current_area_totals(incoming).select("product", "year").distinct()
        stored = stored.join(touched, ["product", "year"], "left_semi").select(*incoming.columns)
        merged = current_area_totals(stored.unionByName(incoming))
    else:
        merged = current_area_totals(incoming)
    ensure_checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    write_parquet(merged.select(*STORED_AREA_COLUMNS), path, AREA_PARTITIONS, dynamic=True)
    return spark.read.schema(merged.select(*STORED_AREA_COLUMNS).schema).parquet(path).select(*STORED_AREA_COLUMNS)


def refresh_area_store(spark: SparkSession, root: str) -> DataFrame:
    """The released area totals upserted into a fresh stored table, read back.

    Earlier releases are loaded first, then the newest release is upserted
    over them, replacing only the (product, year) partitions it touches.
    """
    at = table(spark, root, "area_totals")
    newest = at.agg(F.max("published_on")).scalar()
    path = run_dir(spark, "area_totals")
    upsert_area_release(spark, at.filter(F.col("published_on") < newest), path)
    return upsert_area_release(spark, at.filter(F.col("published_on") == newest), path)


def publish_star(spark: SparkSession, root: str, target: str, database: str) -> DataFrame:
    """Publish the star schema in a catalog database: dimensions, facts and summary views.

    Keys come from a registry under ``target`` that only grows, so publishing again with
    new areas or offences changes no key in use. The summary views are defined over the
    facts and follow them when these are replaced. Tables without rows are skipped. Returns
    (table_name, kind, row_count).
    """
    written = replace_tables(spark, warehouse.star_tables(spark, root, f"{target}/keys"), target, database,
                             warehouse.STAR_PARTITIONS, skip_empty=True)
    rows = [(name, name.split("_")[0].replace("dim", "dimension"), n) for name, n in written.collect()]
    for name, (fact, statement) in warehouse.SUMMARY_VIEWS.items():
        if not spark.catalog.tableExists(f"{database}.{fact}"):
            continue
        source = f"`{database}`.`{fact}`"
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {statement.format(fact=source)}")
        rows.append((name, "view", spark.table(f"{database}.{name}").count()))
    return manifest_of(spark, rows, "table_name string, kind string, row_count bigint")


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the star schema together: dimensions, facts and summary views."""
    target = run_dir(spark, "star_schema")
    return publish_star(spark, root, target, new_database(target))


def publish_warehouse(spark: SparkSession, root: str, database: str | None = None,
                      jdbc_url: str | None = None) -> DataFrame:
    """Replace the star-schema tables in a warehouse, skipping empty frames.

    The warehouse is a database of the Spark catalog or, given a JDBC URL, the database
    behind it, which gets copies of the published tables and of the views' results.
    """
    location = run_dir(spark, "warehouse")
    name = database or new_database(location)
    manifest = publish_star(spark, root, location, name)
    if jdbc_url is not None:
        tables = [r.table_name for r in manifest.collect() if r.row_count]
        save_jdbc_tables(spark, {t: spark.table(f"{name}.{t}") for t in tables}, jdbc_url)
    status = F.when(F.col("row_count") == 0, "skipped_empty").otherwise("replaced")
    return manifest.select("table_name", status.alias("status"), "row_count")


COMPARE_PRODUCTS_BY_OFFENCE_SQL = f"""
WITH u AS (
  SELECT year, {q.trim('local_government_area')} AS a, {q.trim('offence_division')} AS d,
         {q.trim('offence_subdivision')} AS sd, offence_count AS o, NULL::BIGINT AS i, NULL::BIGINT AS p
  FROM suburb_offences
  UNION ALL
  SELECT year, {q.trim('local_government_area')}, {q.trim('offence_division')}, {q.trim('offence_subdivision')}, NULL,
         CASE WHEN {q.trim('product')} = 'Criminal incidents' THEN measure_count END,
         CASE WHEN {q.trim('product')} = 'Alleged offender incidents' THEN measure_count END
  FROM area_offence_counts)
SELECT year, a, d, sd, CAST(sum(o) AS BIGINT), CAST(sum(i) AS BIGINT), CAST(sum(p) AS BIGINT)
FROM u WHERE year IS NOT NULL AND lower(a) IS DISTINCT FROM 'total' GROUP BY ALL
"""


def compare_products_by_offence(spark: SparkSession, root: str) -> DataFrame:
    """Offences, incidents and alleged offender incidents side by side per year, area and
    offence subdivision, read from a published star schema.

    The three facts are stacked, each with its own count column, and meet on the shared
    keys in one aggregate; names are looked up after it.
    """
    target = run_dir(spark, "star_schema")
    database = new_database(target)
    publish_star(spark, root, target, database)
    counts = {"fact_offences": "recorded_offences", "fact_criminal_incidents": "criminal_incidents",
              "fact_alleged_offender_incidents": "alleged_offender_incidents"}
    stacked = None
    for fact, name in counts.items():
        if spark.catalog.tableExists(f"{database}.{fact}"):
            rows = spark.table(f"{database}.{fact}").select("year", "lga_key", "offence_key",
                                                            F.col(warehouse.FACT_COUNTS[fact]).alias(name))
            stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    if stacked is None:
        return spark.createDataFrame([], "year int, local_government_area string, offence_division string, "
                                         "offence_subdivision string, recorded_offences bigint, "
                                         "criminal_incidents bigint, alleged_offender_incidents bigint")
    for name in counts.values():
        if name not in stacked.columns:
            stacked = stacked.withColumn(name, F.lit(None).cast("bigint"))
    sums = [F.sum(name).alias(name) for name in counts.values()]
    keyed = stacked.groupBy("year", "lga_key", "offence_key").agg(*sums)
    named = keyed.join(spark.table(f"{database}.dim_area"), "lga_key").join(
        spark.table(f"{database}.dim_offence"), "offence_key")
    return named.groupBy("year", "local_government_area", "offence_division", "offence_subdivision").agg(*sums)


SUMMARY_VIEW_VINTAGES_SQL = f"""
WITH c AS (SELECT {q.trim('product')} AS product, published_on, year, {q.trim('police_region')} AS police_region,
                  CASE WHEN lower({q.trim('local_government_area')}) = 'total' THEN 'Total'
                       ELSE {q.trim('local_government_area')} END AS local_government_area,
                  measure_count, rate_per_100_000_population FROM area_totals),
v AS (SELECT DISTINCT published_on AS loaded FROM c),
k AS (SELECT v.loaded, c.* FROM v JOIN c ON c.published_on <= v.loaded
      QUALIFY row_number() OVER (PARTITION BY v.loaded, product, police_region, local_government_area, year
        ORDER BY published_on DESC, measure_count DESC NULLS LAST, rate_per_100_000_population DESC NULLS LAST) = 1)
SELECT loaded, product, year, CAST(sum(measure_count) AS BIGINT), count(*) FROM k
WHERE lower(local_government_area) IS DISTINCT FROM 'total' GROUP BY ALL
"""


def summary_view_vintages(spark: SparkSession, root: str) -> DataFrame:
    """What the yearly summary view of the stored area totals showed after each release.

    Releases are loaded one after another. The view is defined once, over the stored
    table, and what it shows after each load is kept.
    """
    totals = table(spark, root, "area_totals")
    base = run_dir(spark, "vintages")
    database, store, kept = new_database(base), f"{base}/area_totals", f"{base}/seen"
    schema = "published_on date, product string, year int, measure_count bigint, areas bigint"
    # One value a release, so the list is short.
    releases = [r[0] for r in totals.select("published_on").distinct().orderBy("published_on").collect()]
    for number, day in enumerate(releases):
        upsert_area_release(spark, totals.where(F.col("published_on") == day), store)
        if number == 0:
            spark.sql(f"CREATE DATABASE `{database}` LOCATION '{base}/_catalog'")
            spark.sql(f"CREATE VIEW `{database}`.`yearly_area_totals` AS SELECT product, year, "
                      f"SUM(measure_count) AS measure_count, COUNT(*) AS areas FROM parquet.`{store}` "
                      "WHERE COALESCE(LOWER(local_government_area), '') <> 'total' GROUP BY product, year")
        shown = spark.table(f"{database}.yearly_area_totals").select(
            F.lit(day).alias("published_on"), "product", F.col("year").cast("int"), "measure_count", "areas")
        shown.write.mode("append").parquet(kept)
    return spark.read.schema(schema).parquet(kept) if releases else spark.createDataFrame([], schema)


def extract_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The named results published as extracts."""
    ensure_checkpoint_dir(spark)
    # One row per table, kept: the scores come from the same pass over the tables.
    profile = quality.profile_tables(spark, root).checkpoint()
    return {
        "Annual totals": offences.annual_totals(spark, root),
        "Annual change": offences.annual_change(spark, root),
        "Rolling three year mean": offences.rolling_three_year_mean(spark, root),
        "Division breakdown": offences.division_breakdown(spark, root),
        "Subdivision change": offences.subdivision_change(spark, root),
        "Latest year snapshot": areas.latest_year_snapshot(spark, root),
        "Top areas": areas.top_areas(spark, root),
        "Area year change": areas.area_year_change(spark, root),
        "Long term change": areas.long_term_change(spark, root),
        "Metro regional summary": areas.metro_regional_summary(spark, root),
        "Compare products": statewide.compare_products(spark, root),
        "Offender sex shares": offenders.offender_sex_shares(spark, root),
        "Youth adult totals": offenders.youth_adult_totals(spark, root),
        "National trend": national.national_trend(spark, root),
        "Jurisdiction vs nation": national.jurisdiction_vs_nation(spark, root),
        "Profile tables": profile,
        "Score quality": score_quality(profile),
    }


def export_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Named results written as CSV folders with header rows, one folder per result."""
    return export_csv(spark, extract_frames(spark, root), run_dir(spark, "extracts"))


def export_json_records(spark: SparkSession, root: str) -> DataFrame:
    """The long mart's datasets written as JSON records with explicit nulls."""
    return export_json(spark, marts.build_long_mart(spark, root), run_dir(spark, "mart_json"), "dataset",
                       marts.DATASETS)


# Titled Spark SQL statements over the statistical tables, run in order.
NAMED_STATEMENTS = (
    ("Recorded offences per year",
     "SELECT year, SUM(offence_count) AS offence_count FROM suburb_offences WHERE year IS NOT NULL "
     "GROUP BY year ORDER BY year"),
    ("Recorded offences per division in the latest year",
     "SELECT TRIM(offence_division) AS offence_division, SUM(offence_count) AS offence_count "
     "FROM suburb_offences WHERE year = (SELECT MAX(year) FROM suburb_offences) "
     "GROUP BY TRIM(offence_division) ORDER BY offence_count DESC"),
    ("Areas per police region",
     "SELECT TRIM(police_region) AS police_region, COUNT(DISTINCT TRIM(local_government_area)) AS areas "
     "FROM area_totals WHERE LOWER(TRIM(local_government_area)) <> 'total' GROUP BY TRIM(police_region)"),
    ("Statewide products per year",
     "SELECT TRIM(product) AS product, year, SUM(measure_count) AS measure_count FROM statewide_series "
     "WHERE LOWER(TRIM(offence_division)) <> 'total' GROUP BY TRIM(product), year ORDER BY product, year"),
    ("Breakdown members",
     "SELECT TRIM(breakdown) AS breakdown, COUNT(DISTINCT LOWER(TRIM(member))) AS members "
     "FROM area_breakdowns GROUP BY TRIM(breakdown)"),
    ("Offender incidents by sex",
     "SELECT year, TRIM(sex) AS sex, SUM(alleged_offender_incidents) AS alleged_offender_incidents "
     "FROM offender_profiles WHERE local_government_area IS NULL GROUP BY year, TRIM(sex)"),
    ("National totals per jurisdiction",
     "SELECT year_end, TRIM(jurisdiction) AS jurisdiction, MAX(offender_count) AS offenders "
     "FROM national_offenders WHERE TRIM(offence_level) = 'total' AND TRIM(sex) = 'Persons' "
     "AND TRIM(age_group) = 'All ages 10+' GROUP BY year_end, TRIM(jurisdiction)"),
)


def run_statements(spark: SparkSession, frames: dict[str, DataFrame], statements: Sequence[tuple[str, str]],
                   target: str, params: dict | None = None) -> DataFrame:
    """Run titled SQL statements over named frames and export each result as CSV
    under ``<nn>_<slug>``. Returns (number, title, name, row_count)."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    results = {}
    titles = {}
    for i, (title, sql) in enumerate(statements, 1):
        name = f"{i:02d}_{slug(title)}"
        results[name] = spark.sql(sql, args=params) if params else spark.sql(sql)
        titles[name] = (i, title)
    manifest = export_csv(spark, results, target)
    lookup = spark.createDataFrame([(n, i, t) for n, (i, t) in titles.items()], "name string, number int, title string")
    return manifest.join(lookup, "name").select("number", "title", "name", "row_count")


def run_named_statements(spark: SparkSession, root: str) -> DataFrame:
    """The titled statements run over the statistical tables, each exported under a numbered name."""
    frames = {n: table(spark, root, n) for n in STATISTICAL_TABLES}
    return run_statements(spark, frames, NAMED_STATEMENTS, run_dir(spark, "statements"))

