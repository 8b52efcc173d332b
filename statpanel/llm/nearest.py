"""Exact top-k search by inner product, as a join of Voronoi cells.

Queries and data are grouped by their nearest pivot. Summaries of the groups bound the
scores that any query of a cell can reach, so a vector is sent only where it may be among
the best. Cells with few queries share one copy of what any of them needs. Each pair of groups
is then solved locally with one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from statpanel.llm.buffers import stored

PIVOTS = 24
PIVOT_SAMPLE = 2000
# The largest share of a group that one task solves; larger groups are split.
GROUP_VECTORS = 20_000
GROUP_QUERIES = 2_000
SCALE = 256


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors in whole steps of 1 / ``SCALE``, one a row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(
        len(column), -1)


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Centres of ``count`` groups of a sample of at most ``PIVOT_SAMPLE`` vectors."""
    sample = _matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).toArrow()["vector"])
    pivots = sample[:count].copy()
    for _ in range(8):
        nearest = _nearest(sample, pivots)[0]
        for i in np.unique(nearest):
            pivots[i] = sample[nearest == i].mean(0)
    return pivots


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector, and its distance."""
    cell = ((pivots ** 2).sum(1) - 2 * vectors @ pivots.T).argmin(1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(1))


def _summaries(vectors: DataFrame, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per cell: its vectors, its queries, and the largest distance of a query to the pivot."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell, distance = _nearest(_matrix(batch.column("vector")), pivots)
                query = batch.column("is_query").to_numpy(zero_copy_only=False)
                radius = np.zeros(len(pivots))
                np.maximum.at(radius, cell[query], distance[query])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(pivots))), pa.array(np.bincount(cell, minlength=len(pivots))),
                     pa.array(np.bincount(cell[query], minlength=len(pivots))), pa.array(radius)],
                    ["cell", "vectors", "queries", "radius"])

    found = (vectors.mapInArrow(summarise, "cell bigint, vectors bigint, queries bigint, radius double")
             .groupBy("cell").agg(F.sum("vectors"), F.sum("queries"), F.max("radius")).orderBy("cell").toArrow())
    return tuple(found.column(i).to_numpy() for i in (1, 2, 3))


def _least_scores(vectors: DataFrame, pivots: np.ndarray, radius: np.ndarray, k: int) -> np.ndarray:
    """Per cell, a score that each of its queries reaches with at least ``k`` other vectors.

    A query lies within the cell's radius of the pivot, so its score with a vector
    differs from the pivot's by at most the radius times the vector's length. One
    vector more is counted, as the query itself may be among them.
    """
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column("vector"))
                least = pivots @ own.T - np.outer(radius, np.sqrt((own ** 2).sum(1)))
                best = -np.sort(-least, axis=1)[:, :k + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(pivots)), best.shape[1])), pa.array(best.ravel())],
                    ["cell", "score"])

    order = Window.partitionBy("cell").orderBy(F.desc("score"))
    found = (vectors.mapInArrow(bound, "cell bigint, score double")
             .withColumn("place", F.row_number().over(order)).where(F.col("place") == k + 1).toArrow())
    out = np.full(len(pivots), -np.inf)
    out[found["cell"].to_numpy()] = found["score"].to_numpy()
    return out


def _solve(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one group for each query, ties to the smaller id."""
    if not queries.num_rows or not data.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
    data = data.sort_by("id")
    ids, vectors = data["id"].to_numpy(), _matrix(data["vector"])
    asked, points = queries["id"].to_numpy(), _matrix(queries["vector"])
    found = []
    for start in range(0, len(asked), 256):
        own = asked[start:start + 256]
        scores = points[start:start + 256] @ vectors.T
        scores[own[:, None] == ids] = -np.inf
        row = np.arange(len(own))
        for _ in range(min(k, len(ids))):
            best = scores.argmax(1)
            top = scores[row, best]
            real = top > -np.inf
            found.append((own[real], ids[best[real]], top[real].astype(np.int64)))
            scores[row, best] = -np.inf
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id",
                    vector_column: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """For each query row, the ``k`` other rows with the greatest inner product.

    Components count in whole steps of 1 / 256, rounded down, so scores are whole
    numbers; they are exact below 2**53. Returns query_id, rank (from 1), vec_id and
    score, ties to the smaller id, and all others if there are fewer than ``k``. Vectors
    that are null or hold null or non-finite components take no part, nor do rows
    without an id or of another length than most. Of several rows with one id the one
    with the greatest vector counts. Other columns are ignored.
    """
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & sound)
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .groupBy("id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")))
    rows = stored(rows, "vectors")
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    if not length:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.where(F.size("vector") == length)
    centres = choose_pivots(rows, pivots)
    n_vectors, n_queries, radius = _summaries(rows, centres)
    least = _least_scores(rows, centres, radius, k)
    data_parts = -(-n_vectors // GROUP_VECTORS)
    # Neighbouring cells with few queries form one bundle.
    bundle = (np.cumsum(n_queries) - n_queries) // GROUP_QUERIES
    query_parts = -(-np.bincount(bundle, n_queries).astype(np.int64) // GROUP_QUERIES)

    def deal(batches: Iterator[pa.RecordBatch], queries: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own, ids = _matrix(batch.column("vector")), batch.column("id").to_numpy()
            cell = _nearest(own, centres)[0]
            if queries:
                # A query meets every part of every data group.
                own_bundle = bundle[cell]
                part = ids // 7 % query_parts[own_bundle]
                groups = [(own_bundle, part, np.full(len(ids), j), np.full(len(ids), p))
                          for j in range(len(centres)) for p in range(data_parts[j])]
                takes = [np.arange(len(ids))] * len(groups)
            else:
                # A vector goes to a bundle if its greatest score reaches the bound of any cell there.
                lengths = np.sqrt((own ** 2).sum(1))
                rounding = 1e-9 * (1 + np.outer(radius + np.sqrt((centres ** 2).sum(1)), lengths))
                needed = centres @ own.T + np.outer(radius, lengths) + rounding >= least[:, None]
                needed[n_queries == 0] = False
                part = ids % data_parts[cell]
                groups, takes = [], []
                for i in np.flatnonzero(query_parts):
                    take = np.flatnonzero(needed[bundle == i].any(0))
                    for q in range(query_parts[i]):
                        groups.append((np.full(len(take), i), np.full(len(take), q), cell[take], part[take]))
                        takes.append(take)
            for group, take in zip(groups, takes, strict=True):
                if len(take):
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(g.astype(np.int64)) for g in group), *(batch.select(["id", "vector"]).take(
                            pa.array(take)).columns)], [*keys, "id", "vector"])

    keys = ["bundle", "query_part", "group", "data_part"]
    kind = rows.schema["vector"].dataType.simpleString()
    schema = "".join(f"{key} bigint, " for key in keys) + f"id bigint, vector {kind}"
    asked = rows.where("is_query").mapInArrow(lambda batches: deal(batches, True), schema)
    held = rows.mapInArrow(lambda batches: deal(batches, False), schema)
    solved = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        lambda queries, data: _solve(queries, data, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (solved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0, 5)
