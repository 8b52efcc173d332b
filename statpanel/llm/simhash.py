"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.buffers import numbered_rows, pieces, stored
from statpanel.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def _shingles(text: str, size: int) -> Iterator[bytes]:
    """Space-joined runs of ``size`` words, A-Z lower-cased; a shorter text is one run."""
    words = text.encode().lower().split()
    if len(words) < size:
        return iter([b" ".join(words)] if words else [])
    return map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))


def fingerprints(texts: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit SimHash of each text: a bit is set if over half of the shingle hashes set it."""
    shingles = [list(_shingles(text, size)) for text in texts]
    counts = np.fromiter(map(len, shingles), np.int64, len(texts))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in chain.from_iterable(shingles)),
                         np.uint64, int(counts.sum()))
    out = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        starts = np.cumsum(counts)[filled] - counts[filled]
        sums = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        majority = 2 * sums > counts[filled, None]
        out[filled] = np.packbits(majority, axis=1).view(">u8").ravel()
    return out


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          size: int = SHINGLE_WORDS) -> DataFrame:
    """Columns ``id`` and ``print`` (the fingerprint as a signed 64-bit number) per row."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = fingerprints([t or "" for t in batch.column("text").to_pylist()], size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(prints, f"id {rows.schema['id'].dataType.simpleString()}, print bigint")


def close_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join every two distinct fingerprints within ``max_bits`` bits.

    Two fingerprints that close have a common variant within half of that distance of
    each, so every fingerprint is dealt to all its variants and meets its partners
    there. A variant's members are linked to its least member, which keeps all of them
    connected without listing pairs, and every link is checked on the fingerprints. The
    distance must be even: with an odd one, members of a variant may lie too far apart.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    flip = "transform(sequence(0, 63), i -> shiftleft(1L, i))"
    balls = {0: "array(0L)", 2: f"concat(array(0L), {flip})",
             4: f"array_distinct(flatten(transform(concat(array(0L), {flip}), a -> "
                f"transform(concat(array(0L), {flip}), b -> a ^ b))))"}
    variants = prints.select("print", F.explode(F.expr(balls[max_bits])).alias("flipped")).select(
        "print", F.col("print").bitwiseXOR(F.col("flipped")).alias("variant"))
    met = variants.selectExpr("print AS a", "min(print) OVER (PARTITION BY variant) AS b")
    return met.where("a <> b").distinct().where(F.bit_count(F.expr("a ^ b")) <= max_bits)


def group_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id
    of the group, per row. Texts without a word (null, empty, blank) have fingerprint
    zero and are linked like any others. Repeated rows stay and share their group; a
    null id is never a group's smallest unless the group has no other. Other columns are
    ignored, and no documents give no rows. Equal
    fingerprints are joined before the search, so a text copied any number of times
    costs it one row.
    """
    rows = stored(fingerprint_documents(docs, id_column, text_column, size), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(close_prints(prints, max_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(least, "root").select("print", "component_id")
    return rows.join(groups, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep exactly one row of each group, one with the smallest id, with all its columns.

    Rows are told apart by a number of their own, so neither repeated nor missing ids let a
    copy stay or take another text away. A row without an id stays only if its group has
    none with one. No documents give no rows.
    """
    rows, number = numbered_rows(docs, "numbered-documents")
    # Numbers with missing ids last, then by id, then by row.
    place = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                     F.col(number).alias("row"))
    groups = group_near_copies(rows.select(place.alias("id"), F.col(text_column).alias("text")), "id", "text", size,
                               max_bits)
    kept = groups.where("id.row = component_id.row").select(F.col("id.row").alias(number))
    return rows.join(kept, number, "left_semi").select(docs.columns)


def group_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
