"""Writers: Parquet tables, CSV and JSON extracts, and catalog tables.

Every writer returns a small manifest DataFrame, counted while the rows were
written, so a caller can check the output without reading it again. Paths come from the caller; writers only create what they write.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


# Partitions that a task writes side by side; rows of any more are sorted.
OPEN_PARTITIONS = 32
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, tasks write to several partitions at once instead of sorting their rows by partition first.

    A file that packs well has many more rows than a task can sort in memory. A setting
    that the session has already is kept.
    """
    before = spark.conf.get(_OPEN_FILES, "0")
    if int(before) == 0:
        spark.conf.set(_OPEN_FILES, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def slug(title: str) -> str:
    """Lower-case words joined by underscores, for file and folder names."""
    return re.sub(r"[^a-z0-9]+", "_", title.lower()).strip("_")


def run_concurrently(actions: Sequence[Callable[[], None]], max_workers: int = 8) -> None:
    """Run independent write actions as concurrent Spark jobs.

    Small results leave most executors idle when written one after another;
    submitting them together lets the scheduler fill the cluster.
    """
    if len(actions) <= 1:
        for action in actions:
            action()
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                  dynamic: bool = False) -> None:
    """Write ``df`` as Parquet. ``dynamic`` replaces only the partitions the data
    holds; otherwise an overwrite replaces the whole table."""
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], *counts: Column) -> dict[str, int]:
    """Write ``df`` and return what was counted on the way: row_count and any other ``counts``.

    The figures are taken while the rows pass, so nothing is read back to count it.
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("row_count"), *counts))
    return seen.get


def manifest_of(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A short table of what a job wrote."""
    return spark.createDataFrame(rows, schema)


def write_tables(spark: SparkSession, frames: Mapping[str, DataFrame], root: str,
                 partitions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Write each named table under ``root``; returns (table_name, row_count)."""
    counts: dict[str, int] = {}

    def write(name: str) -> None:
        path, parts = f"{root.rstrip('/')}/{name}", (partitions or {}).get(name, ())
        counts[name] = write_counted(frames[name], lambda df: write_parquet(df, path, parts))["row_count"]

    with open_partitions(spark):
        run_concurrently([lambda name=name: write(name) for name in frames])
    return manifest_of(spark, [(name, counts[name]) for name in frames], "table_name string, row_count bigint")


def point_table(spark: SparkSession, database: str, name: str, path: str, columns: Sequence[str]) -> None:
    """Let a catalog table show the Parquet files at ``path``: one change of the catalog."""
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {listed} FROM parquet.`{path}`")


def replace_tables(spark: SparkSession, frames: Mapping[str, DataFrame], root: str, database: str,
                   partitions: Mapping[str, Sequence[str]] | None = None, skip_empty: bool = False) -> DataFrame:
    """Replace tables of a catalog database; returns (table_name, row_count).

    New files go to a folder of their own, and the catalog is switched to them when all
    tables are complete. A job that dies before leaves every table as it was, and readers
    of the old files aren't disturbed. Old folders stay until their owner removes them.
    ``skip_empty`` leaves a table alone when its new version has no rows.
    """
    version = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    written = write_tables(spark, frames, version, partitions)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root.rstrip('/')}/_catalog'")
    for name, rows in written.collect():
        if not rows:
            if skip_empty:
                continue
            # Without rows a partitioned table has no files that could tell its columns.
            write_parquet(frames[name].limit(0), f"{version}/{name}")
        point_table(spark, database, name, f"{version}/{name}", frames[name].columns)
    return written


def export_csv(spark: SparkSession, frames: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Each named result as a CSV folder with a header row; returns (name, path, row_count)."""
    paths = {name: f"{root.rstrip('/')}/{slug(name)}" for name in frames}
    counts: dict[str, int] = {}

    def write(name: str) -> None:
        counts[name] = write_counted(frames[name], lambda df: df.write.mode("overwrite").option("header", True)
                                     .csv(paths[name]))["row_count"]

    run_concurrently([lambda name=name: write(name) for name in frames])
    return manifest_of(spark, [(name, paths[name], counts[name]) for name in frames],
                       "name string, path string, row_count bigint")


def export_json(spark: SparkSession, df: DataFrame, root: str, partition_by: str, values: Sequence[str]) -> DataFrame:
    """JSON records with missing values written as explicit nulls, one folder per
    ``partition_by`` value; returns (value, records) for those of ``values`` that occur."""
    each = [F.count_if(F.col(partition_by) == value).alias(f"n{i}") for i, value in enumerate(values)]
    seen = write_counted(df, lambda out: out.write.mode("overwrite").option("ignoreNullFields", False)
                         .partitionBy(partition_by).json(root), *each)
    rows = [(value, seen[f"n{i}"]) for i, value in enumerate(values) if seen[f"n{i}"]]
    return manifest_of(spark, rows, f"{partition_by} string, records bigint")


def save_jdbc_tables(spark: SparkSession, frames: Mapping[str, DataFrame], url: str,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Replace tables of a database behind a JDBC address, leaving those alone whose frame
    is empty. Returns (table_name, row_count)."""
    rows = []
    for name, df in frames.items():
        count = 0 if df.isEmpty() else write_counted(
            df, lambda out, name=name: out.write.mode("overwrite").jdbc(url, name, properties=dict(properties or {}))
        )["row_count"]
        rows.append((name, count))
    return manifest_of(spark, rows, "table_name string, row_count bigint")
