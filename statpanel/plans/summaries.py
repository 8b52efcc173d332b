"""The large tables reduced once, for jobs that derive many results from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.plans.base import current_area_totals, suburb_rows, table
from statpanel.session import run_dir
from statpanel.sources.sinks import run_concurrently, write_parquet
from statpanel.sources.tables import table_path

OFFENCE_GRAIN = ["year", "local_government_area", "offence_division", "offence_subdivision", "offence_subgroup"]


def summed_offences(offences: DataFrame) -> DataFrame:
    """Recorded offences summed over suburbs and repeated rows."""
    return offences.groupBy(*OFFENCE_GRAIN).agg(F.sum("offence_count").alias("offence_count"))


def reduced_tables(spark: SparkSession, root: str) -> str:
    """A folder of tables that give every total, share, trend and ranking the same result as
    those under ``root``, at a fraction of their size.

    Offences are summed to year, area and offence, and of area totals only the current
    figures are kept, so each large table is read once however many results follow.
    Results about suburbs or about the delivered rows themselves need the original tables.
    """
    target = run_dir(spark, "reduced")
    frames = {
        "suburb_offences": summed_offences(suburb_rows(spark, root)),
        "area_totals": current_area_totals(table(spark, root, "area_totals")),
        "area_lookup": table(spark, root, "area_lookup"),
    }
    run_concurrently([lambda name=name, df=df: write_parquet(df, table_path(target, name))
                      for name, df in frames.items()])
    return target
