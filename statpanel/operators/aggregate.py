"""Grouped totals and summary statistics.

Every aggregate here is a ``groupBy`` with partial (map-side) aggregation, so a
key holding a large share of the rows is reduced inside each map task before
the shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import pct, round_half_up
from statpanel.session import ensure_checkpoint_dir


def period_totals(df: DataFrame, period: str, measures: Sequence[str]) -> DataFrame:
    """Sum each measure per non-null period (nulls add nothing; all-null gives null)."""
    return breakdown(df, [period], measures)


def breakdown(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
              require: Sequence[str] | None = None) -> DataFrame:
    """Sum each measure by ``keys``; rows with a null in ``require`` (default: the
    first key) are left out."""
    required = list(require) if require is not None else list(keys[:1])
    out = df
    for k in required:
        out = out.filter(F.col(k).isNotNull())
    return out.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def area_group_summary(df: DataFrame, keys: Sequence[str], area: str, count: str,
                       rate: str) -> DataFrame:
    """Total count, distinct areas, and unweighted mean, min and max of area rates."""
    return df.groupBy(*keys).agg(
        F.sum(count).alias("total_count"),
        F.count_distinct(area).alias("area_count"),
        F.avg(rate).alias("mean_rate"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
    )


def ordered_distribution(df: DataFrame, dim: str, order: Sequence[str], measure: str,
                         ignore_case: bool = True) -> DataFrame:
    """Totals per member of ``dim`` in a declared order; unlisted members drop out.

    The declared label is written out, and ``position`` counts from 1.
    """
    labels = F.array(*[F.lit(v.lower() if ignore_case else v) for v in order])
    names = F.array(*[F.lit(v) for v in order])
    key = F.lower(F.col(dim)) if ignore_case else F.col(dim)
    pos = F.array_position(labels, key).cast("int")
    return (df.withColumn("position", pos)
              .filter(F.col("position") > 0)
              .groupBy("position")
              .agg(F.sum(measure).alias(measure))
              .select(F.element_at(names, F.col("position")).alias(dim), "position", measure))


def long_term_change(df: DataFrame, keys: Sequence[str], period: str, measure: str,
                     digits: int = 1) -> DataFrame:
    """Change from the first period of the whole input to the last, per key.

    The bounds are global (the same for every key); a key appears only with a
    non-null measure in both. The % change is rounded and null on a zero base.
    """
    bounds = df.agg(F.min(period).alias("first_year"), F.max(period).alias("last_year"))
    first = bounds.select("first_year").scalar()
    last = bounds.select("last_year").scalar()
    at_first = (F.col(period) == first) & F.col(measure).isNotNull()
    at_last = (F.col(period) == last) & F.col(measure).isNotNull()
    g = df.filter((F.col(period) == first) | (F.col(period) == last)).groupBy(*keys).agg(
        F.sum(F.when(at_first, F.col(measure))).alias("first_count"),
        F.sum(F.when(at_last, F.col(measure))).alias("last_count"),
        F.count_if(at_first).alias("_nf"),
        F.count_if(at_last).alias("_nl"),
    )
    g = g.filter((F.col("_nf") > 0) & (F.col("_nl") > 0))
    change = F.col("last_count") - F.col("first_count")
    return g.select(
        *keys,
        first.cast("int").alias("first_year"),
        last.cast("int").alias("last_year"),
        "first_count", "last_count",
        change.alias("change_count"),
        round_half_up(pct(change, "first_count"), digits).alias("change_pct"),
    )


def exact_quantiles(df: DataFrame, cols: Sequence[str], points: Sequence[float]) -> DataFrame:
    """Quantiles of each column by linear interpolation at position q*(n-1): measure, q and value.

    Equal values are counted first. The distinct ones are sorted once across the cluster,
    and the number of values before each is its place in its sorted partition plus the
    counts of the partitions before, so no task ever holds all values of a column.
    """
    ensure_checkpoint_dir(df.sparkSession)
    value = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                                for c in cols)))
    counts = (df.select(value.alias("v")).where("v.value IS NOT NULL").groupBy("v.measure", "v.value")
              .agg(F.count(F.lit(1)).alias("n")))
    # Checkpointed, as a second sort may cut the partitions elsewhere.
    ranked = (counts.orderBy("measure", "value").withColumn("part", F.spark_partition_id()).checkpoint())
    parts = ranked.groupBy("measure", "part").agg(F.sum("n").alias("size"))
    measure = Window.partitionBy("measure")
    parts = parts.select("measure", "part", F.sum("size").over(measure).alias("total"),
                         (F.sum("size").over(measure.orderBy("part")) - F.col("size")).alias("earlier"))
    inside = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    placed = ranked.withColumn("upto", inside).join(parts, ["measure", "part"]).select(
        "measure", "value", "total", (F.col("earlier") + F.col("upto") - F.col("n")).alias("first"),
        (F.col("earlier") + F.col("upto") - 1).alias("last"))
    # A value counts for a quantile by how near its place is to the quantile's position.
    wanted = placed.withColumn("q", F.explode(F.array(*map(F.lit, points)))).withColumn(
        "at", F.col("q") * (F.col("total") - 1))
    low, high = F.floor("at"), F.ceil("at")
    return wanted.where((F.col("last") >= low) & (F.col("first") <= high)).groupBy("measure", "q", "at").agg(
        F.max(F.when((F.col("first") <= low) & (F.col("last") >= low), F.col("value"))).alias("low"),
        F.max(F.when((F.col("first") <= high) & (F.col("last") >= high), F.col("value"))).alias("high")).select(
        "measure", "q", (F.col("low") + (F.col("high") - F.col("low")) * (F.col("at") - low)).alias("value"))


def describe_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    One global aggregate gives the moments of every column; the quartiles come from
    distributed rank counts.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    rows = [F.struct(F.lit(c).alias("measure"), *(F.col(f"{s}{i}").alias(s) for s in ("n", "mean", "std", "min", "max")))
            for i, c in enumerate(cols)]
    moments = df.agg(*aggs).select(F.inline(F.array(*rows)))
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).groupBy("measure").agg(
        *(F.max(F.when(F.col("q") == p, F.col("value"))).alias(f"p{int(100 * p)}") for p in (0.25, 0.5, 0.75)))
    return moments.join(quartiles, "measure", "left").select(
        "measure", "n", "mean", "std", "min", "p25", "p50", "p75", "max")


def correlate_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson matrix over complete pairs, every ordered pair, diagonal included.

    Null with fewer than two complete pairs or a zero variance. Each pair is
    computed once, so the matrix is exactly symmetric, and a defined diagonal is 1.
    """
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            aggs += [
                F.count_if(both).alias(f"n_{i}_{j}"),
                F.covar_samp(x, y).alias(f"cov_{i}_{j}"),
                F.var_samp(x).alias(f"vx_{i}_{j}"),
                F.var_samp(y).alias(f"vy_{i}_{j}"),
            ]
    one = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            n = F.col(f"n_{lo}_{hi}")
            vx, vy, cov = F.col(f"vx_{lo}_{hi}"), F.col(f"vy_{lo}_{hi}"), F.col(f"cov_{lo}_{hi}")
            defined = (n >= 2) & (vx > 0) & (vy > 0)
            value = F.lit(1.0) if i == j else cov / F.sqrt(vx * vy)
            rows.append(F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"),
                                 n.alias("n"), F.when(defined, value).alias("correlation")))
    return one.select(F.inline(F.array(*rows)))


def dimension_members(frames: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Sorted distinct non-empty members of several dimensions, one row per
    (dimension, member); each frame contributes the column named in its tuple."""
    out = None
    for name, df, col in frames:
        part = (df.select(F.col(col).cast("string").alias("member"))
                  .filter(F.col("member").isNotNull() & (F.col("member") != ""))
                  .distinct()
                  .select(F.lit(name).alias("dimension"), "member"))
        out = part if out is None else out.unionByName(part)
    return out
