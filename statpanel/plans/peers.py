"""Areas compared with those whose mix of offences is most like their own."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.functions.numbers import pct
from statpanel.functions.text import trim_ws
from statpanel.plans import sqltext as q
from statpanel.plans.areas import CURRENT_AREA_ROWS_SQL
from statpanel.plans.base import CRIMINAL_INCIDENTS, RATE, current_area_rows, not_region_total, table

AREA = ["police_region", "local_government_area"]
PEERS = 5
BLOCK_AREAS = 2000
PEER_SCHEMA = "id string, distance double, local_government_area string, police_region string"

COMPARE_PEER_AREAS_SQL = f"""
WITH c AS (SELECT {q.trim('police_region')} AS r, {q.trim('local_government_area')} AS a,
                  {q.trim('offence_subdivision')} AS sd, year, measure_count AS n
           FROM area_offence_counts WHERE {q.trim('product')} = 'Criminal incidents'),
s AS (SELECT r, a, coalesce(sd, '') AS sd, greatest(coalesce(sum(n), 0), 0) AS n FROM c
      WHERE year = (SELECT max(year) FROM c) AND lower(a) IS DISTINCT FROM 'total' GROUP BY ALL),
m AS (SELECT coalesce(r, '') AS r, a, sd, n::DOUBLE / sum(n) OVER (PARTITION BY r, a) AS p FROM s
      QUALIFY sum(n) OVER (PARTITION BY r, a) > 0),
x AS (SELECT DISTINCT r, a FROM m),
o AS (SELECT m.r, m.a, k.r AS r2, k.a AS a2, sum(least(m.p, k.p)) AS shared FROM m JOIN m AS k USING (sd) GROUP BY ALL),
d AS (SELECT x.r, x.a, y.r AS r2, y.a AS a2, round(1 - coalesce(shared, 0), 9) AS d
      FROM x JOIN x AS y ON (x.r, x.a) <> (y.r, y.a)
      LEFT JOIN o ON o.r = x.r AND o.a = x.a AND o.r2 = y.r AND o.a2 = y.a),
k AS (SELECT *, row_number() OVER (PARTITION BY r, a ORDER BY d, a2, r2) AS k FROM d QUALIFY k <= 5),
t AS (SELECT coalesce(police_region, '') AS r, local_government_area AS a, rate_per_100_000_population AS rate
      FROM ({CURRENT_AREA_ROWS_SQL}) WHERE product = 'Criminal incidents' AND year = (SELECT max(year) FROM c)),
g AS (SELECT k.r, k.a, list(a2 ORDER BY k) AS peers, avg(t.rate) AS peer_rate
      FROM k LEFT JOIN t ON t.r = k.r2 AND t.a = k.a2 GROUP BY ALL)
SELECT nullif(x.r, '') AS police_region, x.a, coalesce(peers, []) AS peers, t.rate, peer_rate,
       {q.pct('t.rate', 'peer_rate')} AS rate_index
FROM x LEFT JOIN g USING (r, a) LEFT JOIN t USING (r, a)
"""


def offence_mix(counts: DataFrame) -> DataFrame:
    """Each area's share of every offence subdivision in its incidents, as a map from subdivision to share."""
    sums = counts.groupBy(*AREA, "offence_subdivision").agg(
        F.greatest(F.coalesce(F.sum("measure_count"), F.lit(0)), F.lit(0)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*AREA))
    shares = sums.withColumn("share", F.when(total > 0, F.col("n") / total)).where("share IS NOT NULL")
    named = F.struct(F.coalesce("offence_subdivision", F.lit("")).alias("key"), F.col("share").alias("value"))
    return shares.groupBy(*AREA).agg(F.map_from_entries(F.collect_list(named)).alias("mix"))


def _nearest_in_block(peers: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def compare(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        kinds = {kind: i for i, kind in enumerate(sorted({k for mix in [*asked["mix"], *others["mix"]] for k in dict(mix)}))}

        def matrix(mixes: pd.Series) -> np.ndarray:
            out = np.zeros((len(mixes), len(kinds)))
            for row, mix in enumerate(mixes):
                for kind, share in dict(mix).items():
                    out[row, kinds[kind]] = share
            return out

        theirs, found = matrix(others["mix"]), []
        for id_, mine in zip(asked["id"], matrix(asked["mix"]), strict=True):
            near = others[["id", "local_government_area", "police_region"]].assign(
                distance=np.round(np.abs(theirs - mine).sum(axis=1) / 2, 9))
            near = near[near["id"] != id_].sort_values(["distance", "local_government_area", "police_region"])
            found.append(near.head(peers).assign(id=id_))
        columns = ["id", "distance", "local_government_area", "police_region"]
        return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)

    return compare


def nearest_mixes(mixes: DataFrame, peers: int = PEERS) -> DataFrame:
    """The ``peers`` areas nearest to each area by half the sum of absolute share differences.

    Every area is a query against all others. Areas are cut into blocks of bounded size,
    each pair of blocks is compared by one task, and only its nearest areas go on.
    """
    blocks = -(-max(1, mixes.count()) // BLOCK_AREAS)
    named = mixes.select(F.to_json(F.struct(*AREA)).alias("id"), "local_government_area",
                         F.coalesce("police_region", F.lit("")).alias("police_region"), "mix")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = named.select("id", "mix", block.alias("a")).withColumn("b", every)
    others = named.withColumn("b", block).withColumn("a", every)
    near = asked.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInPandas(_nearest_in_block(peers), PEER_SCHEMA)
    order = Window.partitionBy("id").orderBy("distance", "local_government_area", "police_region")
    return near.withColumn("position", F.row_number().over(order)).where(F.col("position") <= peers)


def compare_peer_areas(spark: SparkSession, root: str, peers: int = PEERS) -> DataFrame:
    """Each area's incident rate against the mean rate of the areas with the most similar mix of offences."""
    counts = table(spark, root, "area_offence_counts").select(
        "year", "measure_count", *(trim_ws(c).alias(c) for c in ("product", *AREA, "offence_subdivision")))
    counts = counts.where(F.col("product") == CRIMINAL_INCIDENTS)
    latest = counts.agg(F.max("year")).scalar()
    mixes = offence_mix(not_region_total(counts.where(F.col("year") == latest)))
    rates = current_area_rows(table(spark, root, "area_totals"), CRIMINAL_INCIDENTS).where(
        F.col("year") == latest).select(F.to_json(F.struct(*AREA)).alias("id"), F.col(RATE).alias("rate"))
    near = nearest_mixes(mixes, peers)
    peer_id = F.to_json(F.struct(F.when(F.col("police_region") != "", F.col("police_region")).alias("police_region"),
                                 "local_government_area"))
    near = near.withColumn("peer", peer_id).join(rates.select(F.col("id").alias("peer"), F.col("rate").alias("theirs")),
                                                 "peer", "left")
    found = near.groupBy("id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "local_government_area"))),
                    lambda p: p["local_government_area"]).alias("peers"), F.avg("theirs").alias("peer_rate"))
    out = mixes.select(*AREA, F.to_json(F.struct(*AREA)).alias("id")).join(found, "id", "left").join(rates, "id", "left")
    return out.select(*AREA, F.coalesce("peers", F.array().cast("array<string>")).alias("peers"), "rate", "peer_rate",
                      pct("rate", "peer_rate").alias("rate_index"))
