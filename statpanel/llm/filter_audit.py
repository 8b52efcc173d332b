"""Audit a chain of document filters: what each removes, and how the order changes that."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COPY_FILTER = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails")


def text_filters(text: Column) -> dict[str, Column]:
    """When a text fails each filter: A few words, B many repeated words, C many capitals,
    D symbols that prose seldom holds."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.octet_length(text) - F.octet_length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 3 * F.char_length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each mask; the number of filters if none does.

    ``masks`` has a row per set of failed filters, true where a filter fails; ``orders``
    has a row per order, its filters from first to last. The minimum over the filters of
    (0 where failed, else never) + (position in the order) is a min-plus matrix product.
    """
    size = masks.shape[1]
    barred = np.where(masks, 0, size)
    positions = np.argsort(orders, axis=1)
    return np.minimum((barred[:, None, :] + positions[None, :, :]).min(axis=2), size)


def _audit_part(names: list[str], marks: list[str]):
    """A function from one part's counts per mask to its rows of the audit."""
    size = len(names)
    orders = np.array(list(permutations(range(size))))
    masks = (np.arange(1 << size)[:, None] >> np.arange(size) & 1).astype(bool)
    steps = removal_steps(masks, orders)
    labels = np.array(["".join(names[f] for f in order) for order in orders])
    which = np.broadcast_to(np.arange(len(orders)), steps.shape)
    fails = masks[:, orders]
    late = fails & (np.arange(size) > steps[:, :, None])

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        weights = np.zeros((1 << size, 1 + len(marks)), np.int64)
        weights[rows["mask"]] = rows[["n", *marks]]
        removed = np.zeros((len(orders), size + 1, 1 + len(marks)), np.int64)
        np.add.at(removed, (which, steps), weights[:, None, :])
        removed = removed[:, :size]
        total = np.zeros(size, np.int64)
        np.add.at(total, orders, removed[:, :, 0])
        out = {
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(labels, size),
            "step": np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)),
            "kept": (weights[:, 0].sum() - removed[:, :, 0].cumsum(axis=1)).ravel(),
            "removed": removed[:, :, 0].ravel(),
            "redundant": np.einsum("mos,m->os", late, weights[:, 0]).ravel(),
            "unique_fails": weights[1 << orders, 0].ravel(),
        }
        for i, mark in enumerate(marks, 1):
            out[f"{mark}_lost"] = removed[:, :, i].ravel()
        out["shapley"] = total[orders].ravel()
        return pd.DataFrame(out)

    return audit


def audit_filters(docs: DataFrame, marked: DataFrame, marks: list[str], id_column: str = "doc_id",
                  text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """Counts for every part of the documents, every order of the filters and every step.

    The filters are those of ``text_filters`` and E, a text that a document with a
    smaller id holds too. ``marked`` has the id and a boolean column for each of
    ``marks``, kinds of documents whose loss is counted apart. Returns part,
    filter_order, step (from 1), the documents that are kept after the step, removed by
    it, redundant (failing it, but gone before) and unique_fails (failing only it), a
    ``<mark>_lost`` per mark, and shapley, the removals by the step's filter summed over
    all orders.

    Documents are reduced to a set of failed filters, and these to a count per part, so
    orders are tried on at most 32 rows a part. A null text is empty and a null part is
    the part ''. Repeated rows are counted one by one, and rows of one id are no copies
    of each other; a row without an id is never a copy. Documents without a mark, or
    with a null one, have none; repeated marks count once. No documents give no rows.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filters = text_filters(text)
    names = [*filters, COPY_FILTER]
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.coalesce(F.col(part_column), F.lit("")).alias("part"))
    rows = (rows.select("id", "part", F.unhex(F.sha2(text, 256)).alias("content"), mask.alias("mask"))
            .groupBy("id", "part", "content", "mask").agg(F.count("*").alias("n")))
    known = marked.groupBy(F.col(id_column).alias("id")).agg(*(F.max(m).alias(m) for m in marks))
    rows = rows.join(known, "id", "left").select(
        "id", "part", "content", "mask", "n", *(F.coalesce(m, F.lit(False)).alias(m) for m in marks))

    # Equal rows of a text are summed first, so a text with any number of copies is short here.
    groups = rows.groupBy("content", "part", "mask", *marks).agg(
        F.sum("n").alias("n"), F.min("id").alias("first"), F.min_by("n", "id").alias("n_first"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed"))
    groups = groups.withColumn("least", F.expr("min(first) OVER (PARTITION BY content)"))
    originals = F.col("n_unnamed") + F.when(F.col("first") == F.col("least"), F.col("n_first")).otherwise(0)
    split = groups.withColumn("originals", originals).select(
        "part", *marks, F.explode(F.array(
            F.struct("mask", F.col("originals").alias("n")),
            F.struct((F.col("mask") + (1 << len(filters))).alias("mask"),
                     (F.col("n") - F.col("originals")).alias("n")))).alias("one"))
    counts = split.groupBy("part", "one.mask").agg(
        F.sum("one.n").alias("n"), *(F.sum(F.when(F.col(m), F.col("one.n")).otherwise(0)).alias(m) for m in marks))
    longs = [*COUNTS, *(f"{m}_lost" for m in marks), "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in longs)
    return counts.groupBy("part").applyInPandas(_audit_part(names, marks), schema)


def audit_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The audit of all documents by language, with the good and the toxic ones lost."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(spark.read.parquet(f"{tables}/documents.parquet"), labels, ["good", "toxic"])
