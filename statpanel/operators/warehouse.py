"""Conformed dimensions, facts with surrogate keys, and long marts.

Dimensions are small by construction (one row per area, year or offence
category), so numbering them with an unpartitioned window is cheap; facts
are aggregated to their grain first and then joined to the dimensions, which
adaptive execution broadcasts when their measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_members(members: DataFrame, order: Sequence[str | Column], key: str) -> DataFrame:
    """Surrogate keys 1..n in ``order`` (code-point order for strings)."""
    return members.withColumn(key, F.row_number().over(Window.partitionBy().orderBy(*order)))


def extend_members(known: DataFrame, rows: DataFrame, natural: Sequence[str], key: str) -> DataFrame:
    """The members of ``known`` with their keys 1..n, then those that only ``rows`` has,
    numbered on from n in the order of ``natural`` (nulls first)."""
    members = known.select(*natural, key).unionByName(rows.select(*natural), allowMissingColumns=True)
    members = members.groupBy(*natural).agg(F.min(key).alias(key))
    return number_members(members, [F.col(key).asc_nulls_last(), *natural], key)


def swap_keys(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Replace natural keys with surrogate keys: each ``(dimension, natural key
    columns, surrogate key)`` is left-joined, so facts never drop rows. Null parts of a
    natural key match each other."""
    out = fact
    for dim, natural, key in dims:
        named = dim.select(*(F.col(c).alias(f"_{c}") for c in natural), key)
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in natural]
        out = out.join(named, same, "left").drop(*natural, *(f"_{c}" for c in natural))
    return out


def long_mart(datasets: Sequence[tuple[str, DataFrame]], schema: T.StructType,
              dataset_col: str = "dataset") -> DataFrame:
    """Stack tagged datasets into one long table with a fixed typed schema;
    columns a dataset lacks are null."""
    out = None
    for name, df in datasets:
        cols: list[Column] = []
        present = set(df.columns)
        for f in schema.fields:
            if f.name == dataset_col:
                cols.append(F.lit(name).alias(f.name))
            elif f.name in present:
                cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out
