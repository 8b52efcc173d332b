"""Quality gate before a release: sound rows are published, the others are quarantined with a reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.text import trim_ws
from statpanel.operators.quality import ProfileSpec
from statpanel.plans import sqltext as q
from statpanel.plans.base import table
from statpanel.plans.quality import PROFILE_SPECS
from statpanel.plans.storage import SOURCE_COLUMNS, new_database
from statpanel.session import run_dir
from statpanel.sources.sinks import manifest_of, open_partitions, run_concurrently, write_counted

# What can become of a row; the first that applies holds.
OUTCOMES = ("missing_period", "missing_count", "negative_count", "negative_rate", "duplicate_key", "published")
# Labels that repeat what the period says, and so tell no rows apart.
NOT_IN_KEY = ("year_ending",)
# Bits of the filter that tells which rows may share their key.
FILTER_BITS = 1 << 27


def part_by_repeats(df: DataFrame, key: Sequence[Column]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key no other row has, and the others.

    Only a hash of each key is shuffled. Hashes that occur again mark a bit in a filter of
    fixed size, which every task knows. A few rows without a double are among the others,
    as their bit is marked by another key; no row with a double is among the first.
    """
    digest = F.xxhash64(*key)
    place = F.pmod(digest, F.lit(FILTER_BITS))
    # Dealt out before they are counted: most differ, and a task that reads many rows would hold them all for nothing.
    again = df.select(digest.alias("_digest")).repartition("_digest").groupBy("_digest").agg(
        F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.pmod("_digest", F.lit(FILTER_BITS)).alias("_place"))
    marks = again.groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")).alias("_marks"))
    marked = df.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(
        F.broadcast(marks), "_word", "left")
    repeats = F.coalesce(F.getbit("_marks", (F.col("_place") % 64).cast("int")), F.lit(0)) == 1
    return marked.where(~repeats).select(*df.columns), marked.where(repeats).select(*df.columns)


def judge_rows(df: DataFrame, spec: ProfileSpec) -> DataFrame:
    """Different rows of ``df`` with their ``outcome`` and the number of ``copies`` that have it.

    A row's key is all it holds but its count, rate and period label, whatever the case and
    outer white space of texts. Of equal keys, the row with the greatest count, then rate,
    is published once; its other copies and all other rows are duplicates. Rows that are
    alone with their key are judged where they are read. Copies of the others are counted
    before rows meet by key, so a row delivered any number of times is one here.
    """
    figures = [spec.count, *([spec.rate] if spec.rate else [])]
    rate = F.col(spec.rate) if spec.rate else F.lit(None).cast("double")
    fault = (F.when(F.col(spec.period).isNull(), "missing_period").when(F.col(spec.count).isNull(), "missing_count")
             .when(F.col(spec.count) < 0, "negative_count").when(rate < 0, "negative_rate"))
    key = [F.lower(trim_ws(name)) if kind == "string" else F.col(name) for name, kind in df.dtypes
           if name not in (*figures, *NOT_IN_KEY)]
    alone, others = part_by_repeats(df, [fault.isNull(), *key])
    rows = others.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("fault", fault)
    place = F.row_number().over(Window.partitionBy(F.col("fault").isNull(), *key).orderBy(
        *(F.col(c).desc_nulls_last() for c in figures), *df.columns))
    once = F.array(F.struct(F.lit("published").alias("outcome"), F.lit(1).cast("long").alias("copies")),
                   F.struct(F.lit("duplicate_key").alias("outcome"), (F.col("copies") - 1).alias("copies")))
    one = F.array(F.struct(F.coalesce("fault", F.lit("duplicate_key")).alias("outcome"), "copies"))
    judged = rows.withColumn("place", place).select(
        *df.columns, F.inline(F.when(F.col("fault").isNull() & (F.col("place") == 1), once).otherwise(one)))
    return judged.where("copies > 0").unionByName(alone.select(
        "*", F.coalesce(fault, F.lit("published")).alias("outcome"), F.lit(1).cast("long").alias("copies")))


def publish_checked(spark: SparkSession, frames: dict[str, tuple[ProfileSpec, DataFrame]], target: str,
                    database: str) -> DataFrame:
    """Publish the sound rows of each table and quarantine the rest; returns the rows per outcome.

    Rows are judged and written once, apart by outcome. In the catalog, ``<table>`` shows
    the published rows as they came, and ``<table>_quarantine`` the others with their
    reason and number of copies. The source tables aren't touched.
    """
    counts: dict[str, dict[str, int]] = {}

    def write(name: str) -> None:
        each = [F.sum(F.when(F.col("outcome") == o, F.col("copies")).otherwise(0)).alias(o) for o in OUTCOMES]
        counts[name] = write_counted(judge_rows(frames[name][1], frames[name][0]),
                                     lambda df: df.write.partitionBy("outcome").parquet(f"{target}/{name}"), *each)

    with open_partitions(spark):
        run_concurrently([lambda name=name: write(name) for name in frames])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{target}/_catalog'")
    for name, (_, df) in frames.items():
        if counts[name]["row_count"]:
            columns = ", ".join(f"`{c}`" for c in df.columns)
            source = f"FROM parquet.`{target}/{name}` WHERE outcome"
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} {source} = 'published'")
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}_quarantine` AS "
                      f"SELECT {columns}, outcome AS reason, copies {source} <> 'published'")
    rows = [(name, o, counts[name][o]) for name in frames for o in OUTCOMES if counts[name][o]]
    return manifest_of(spark, rows, "table_name string, outcome string, row_count bigint")


def _checked_sql(spec: ProfileSpec) -> str:
    numbers = ("year", "year_end", "published_on", "postcode")
    key = ", ".join(c if c in numbers else f"lower({q.trim(c)})" for c in SOURCE_COLUMNS[spec.name]
                    if c not in (spec.count, spec.rate, *NOT_IN_KEY))
    rate = spec.rate or "NULL::DOUBLE"
    return f"""SELECT '{spec.name}' AS table_name, CASE WHEN fault IS NOT NULL THEN fault
  WHEN row_number() OVER (PARTITION BY fault IS NULL, {key} ORDER BY {spec.count} DESC NULLS LAST, {rate} DESC NULLS LAST) = 1
  THEN 'published' ELSE 'duplicate_key' END AS outcome
FROM (SELECT *, CASE WHEN {spec.period} IS NULL THEN 'missing_period' WHEN {spec.count} IS NULL THEN 'missing_count'
        WHEN {spec.count} < 0 THEN 'negative_count' WHEN {rate} < 0 THEN 'negative_rate' END AS fault FROM {spec.name})"""


PUBLISH_CHECKED_TABLES_SQL = ("SELECT table_name, outcome, count(*) AS row_count FROM ("
                              + "\nUNION ALL\n".join(map(_checked_sql, PROFILE_SPECS)) + ") GROUP BY ALL")


def publish_checked_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every statistical table through the gate; returns the number of rows per table and outcome."""
    target = run_dir(spark, "checked")
    frames = {spec.name: (spec, table(spark, root, spec.name)) for spec in PROFILE_SPECS}
    return publish_checked(spark, frames, target, new_database(target))
