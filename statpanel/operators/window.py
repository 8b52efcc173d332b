"""Ordered comparisons within a series: change, rolling means, shares, leaders.

Windows are partitioned by the series keys. Callers aggregate to one row per
period first, so a window never sorts raw detail rows; an unpartitioned window
is used only on such period-level results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import pct, round_half_up


def _series(keys: Sequence[str], period: str):
    return (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(period)


def period_change(df: DataFrame, measure: str, period: str, keys: Sequence[str] = (),
                  prefix: str | None = None) -> DataFrame:
    """``<m>_yoy`` and ``<m>_yoy_pct`` against the previous row of the series.

    The previous row is the nearest earlier period present; the first row
    stays with nulls, and the % change is null on a zero or null base.
    """
    p = prefix or measure
    prev = F.lag(measure).over(_series(keys, period))
    change = F.col(measure) - prev
    return (df.withColumn(f"{p}_yoy", change)
              .withColumn(f"{p}_yoy_pct", pct(F.col(f"{p}_yoy"), prev)))


def rolling_mean(df: DataFrame, measure: str, period: str, keys: Sequence[str] = (),
                 n: int = 3, name: str | None = None) -> DataFrame:
    """Mean of the row and the ``n - 1`` rows before it; null unless all ``n``
    values are present and non-null."""
    w = _series(keys, period).rowsBetween(1 - n, 0)
    out = name or f"{measure}_{n}yr_avg"
    return df.withColumn(out, F.when(F.count(measure).over(w) == n,
                                     F.avg(F.col(measure).cast("double")).over(w)))


def group_change(df: DataFrame, keys: Sequence[str], period: str, count: str,
                 rate: str | None = None) -> DataFrame:
    """Count change, % change and rate change against the previous period of each
    series; rows without a previous count are dropped."""
    w = _series(keys, period)
    out = (df.withColumn("previous_count", F.lag(count).over(w))
             .withColumn("_prev_rate", F.lag(rate).over(w) if rate else F.lit(None)))
    out = out.filter(F.col("previous_count").isNotNull())
    out = (out.withColumn("count_change", F.col(count) - F.col("previous_count"))
              .withColumn("count_change_pct", pct("count_change", "previous_count")))
    if rate:
        out = out.withColumn("rate_change", F.col(rate) - F.col("_prev_rate"))
    return out.drop("_prev_rate")


def share_of_total(df: DataFrame, within: Sequence[str], measure: str,
                   digits: int | None = 1, name: str = "share_pct") -> DataFrame:
    """Each row's % of the ``within`` group's total; null when the total is 0."""
    total = F.sum(measure).over(Window.partitionBy(*within))
    share = pct(F.col(measure), total)
    return df.withColumn(name, round_half_up(share, digits) if digits is not None else share)


def dominant_category(df: DataFrame, area: str, category: str, measure: str,
                      digits: int = 1) -> DataFrame:
    """Per area, every category whose measure equals the area's maximum (ties all
    kept), with its share of the area's total."""
    w = Window.partitionBy(area)
    return (df.withColumn("_max", F.max(measure).over(w))
              .withColumn("_total", F.sum(measure).over(w))
              .filter(F.col(measure) == F.col("_max"))
              .withColumn("share_pct", round_half_up(pct(F.col(measure), F.col("_total")), digits))
              .drop("_max", "_total"))
