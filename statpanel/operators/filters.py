"""Row selections: snapshots, latest records per series, detail rows and slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_value(df: DataFrame, period: str) -> Column:
    """The greatest non-null period of ``df`` as a scalar subquery.

    The subquery runs once; the filter it feeds becomes a literal comparison at
    runtime and reaches the Parquet scan.
    """
    return df.agg(F.max(period)).scalar()


def period_snapshot(df: DataFrame, period: str, at: int | None = None,
                    basis: DataFrame | None = None) -> DataFrame:
    """Rows of period ``at``, else of the latest period of ``basis`` (default
    ``df``). The maximum is taken before any later filter."""
    target = F.lit(at) if at is not None else latest_value(basis if basis is not None else df, period)
    return df.filter(F.col(period) == target)


def latest_within(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Rows of each series' own latest non-null period."""
    w = Window.partitionBy(*keys)
    return (df.filter(F.col(period).isNotNull())
              .withColumn("_latest", F.max(period).over(w))
              .filter(F.col(period) == F.col("_latest"))
              .drop("_latest"))


def detail_rows(df: DataFrame, members: dict[str, Sequence[str]]) -> DataFrame:
    """Keep rows whose columns hold one of the listed members, ignoring case."""
    out = df
    for col, allowed in members.items():
        out = out.filter(F.lower(F.col(col)).isin([m.lower() for m in allowed]))
    return out


def slice_members(df: DataFrame, **members: str) -> DataFrame:
    """Fix dimensions to exact members, such as sex 'Persons'."""
    out = df
    for col, value in members.items():
        out = out.filter(F.col(col) == value)
    return out
