"""Score documents by how much more likely a target text source makes them than the corpus.

Two models over the same vocabulary, all words of both sources, are counted in the same
way: one on texts of the wanted kind, one on the whole corpus. Each gives the probability
of a word after the word before it. The difference of their losses per word is low for
documents of the wanted kind.

Words and pairs grow with the texts and never pass through the driver. Texts are dealt out in
portions. Each sends the sorted hashes of its different words and pairs to where their range
of hashes is counted, and gets their counts back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.buffers import find_words, flat_text, mixed, pieces, span_hashes, stored

# Words of at least this share of a source are known to every task, the others are asked for.
FREQUENT_SHARE = 1 / 50_000
# Bytes of text in a portion, and words of text for each range of hashes.
PORTION_BYTES = 8 << 20
RANGE_WORDS = 1 << 20
BACKOFF_WEIGHT = 4.0
END = np.uint64(0x9E3779B97F4A7C15)

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(128, 256)]] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and an end mark, as hashes, and the offsets of texts among them."""
    data, offsets = flat_text(column)
    data = LOWER[data]
    starts, ends, bounds = find_words(data, offsets, WORD_BYTES)
    words = np.insert(span_hashes(data, starts, ends), bounds[1:], END)
    return words, bounds + np.arange(len(bounds))


def places_in(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def word_pairs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word and the one before it in the same text, and the places of the second words."""
    second = np.ones(len(words), bool)
    second[offsets[:-1]] = False
    at = np.flatnonzero(second)
    return mixed(words[at] + mixed(words[at - 1])), at


@dataclass(frozen=True)
class ModelPair:
    """Both models: their texts, and what is known of all of their words.

    Arrays and counts have a value for the target and one for the background. ``whole`` is
    the number of words with which a word's own probability is taken. ``frequent`` holds the
    sorted hashes of frequent words and ``frequent_counts`` how often they occur.
    """

    target: DataFrame
    background: DataFrame
    text_column: str
    ranges: int
    scale: list[float]
    whole: list[float]
    frequent: np.ndarray
    frequent_counts: np.ndarray


SIDES = ("target", "background")
SLICE = "range int, portion int, side int, keys binary, n binary"


def _count_words(sources: dict[str, DataFrame], text_column: str) -> DataFrame:
    """How often each word occurs in both sources: key, target and background."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 0):
            keys, n = np.unique(text_words(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    parts = [texts.select(text_column).mapInArrow(count, "key bigint, n bigint").select(
        "key", *((F.col("n") if s == own else F.lit(0).cast("long")).alias(s) for s in SIDES))
        for own, texts in sources.items()]
    return parts[0].unionByName(parts[1]).groupBy("key").agg(*(F.sum(s).alias(s) for s in SIDES))


def fit_models(target: DataFrame, background: DataFrame, text_column: str = "text") -> ModelPair:
    """Models from all words and all pairs of neighbouring words of both sources.

    A word's own probability counts every word of the vocabulary once more. After another
    word it is the pair's count plus the word's own probability with the weight of
    ``BACKOFF_WEIGHT`` words, as a share of the first word's count and that weight. The
    background's counts are scaled to the target's total, so that smoothing weighs alike
    in both models.

    The vocabulary is counted here. Pairs are many times as many; they are counted when
    texts are scored, where each count is sent only to texts that hold the pair.
    """
    counts = stored(_count_words(dict(zip(SIDES, (target, background), strict=True)), text_column), "word-counts")
    size, *totals = counts.agg(F.count("*"), *(F.coalesce(F.sum(s), F.lit(0)) for s in SIDES)).first()
    scale = [1.0, totals[0] / totals[1] if all(totals) else 1.0]
    whole = [n * x + size + 1 for n, x in zip(totals, scale, strict=True)]
    often = " OR ".join(f"{s} >= {max(n, 1) * FREQUENT_SHARE}D" for s, n in zip(SIDES, totals, strict=True))
    # At most 2 / FREQUENT_SHARE rows.
    known = counts.where(often).toArrow()
    keys = known["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return ModelPair(target, background, text_column, sum(totals) // RANGE_WORDS + 1, scale, whole, keys[order],
                     np.stack([known[s].to_numpy() for s in SIDES])[:, order])


def packed(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes first, so that those that are mostly zero compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


def portion_words(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The words of many texts, found in one piece after another, and the offsets of texts among them."""
    found = [text_words(piece.column(0)) for piece in pieces(iter(pa.table([column], ["text"]).to_batches()), 0)]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in found])
    return np.concatenate([words for words, _ in found]), np.append(0, np.cumsum(sizes))


def key_slices(keys: np.ndarray, n: np.ndarray, ranges: int, portion: int, side: int) -> pa.Table:
    """Sorted keys and their counts, a row for each range of hashes that holds some."""
    starts = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    cuts = np.append(np.searchsorted(keys, starts), len(keys))
    held = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[i], cuts[i + 1]) for i in held]
    return pa.table([pa.array(held, pa.int32()), pa.array([portion] * len(held), pa.int32()),
                     pa.array([side] * len(held), pa.int32()),
                     pa.array([packed(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                     pa.array([packed(n[p]) for p in parts], pa.binary())], ["range", "portion", "side", "keys", "n"])


def count_range(slices: pa.Table) -> pa.Table:
    """Count the keys of one range in both sources, and answer each portion that asks in the order of its keys."""
    keys = [np.cumsum(unpacked(k, np.uint64), dtype=np.uint64) for k in slices["keys"].to_pylist()]
    bounds = np.append(0, np.cumsum([len(k) for k in keys]))
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    n = np.concatenate([unpacked(x, np.int64) for x in slices["n"].to_pylist()])
    side = np.repeat(slices["side"].to_numpy(), np.diff(bounds))
    totals = [np.bincount(place, n * (side == i)).astype(np.int64) for i in range(len(SIDES))]
    asks = np.flatnonzero(slices["portion"].to_numpy() >= 0)
    answers = [pa.array([packed(t[place[bounds[i]:bounds[i + 1]]]) for i in asks], pa.binary()) for t in totals]
    return pa.table([slices["range"].take(asks), slices["portion"].take(asks), *answers], ["range", "portion", *SIDES])


def score_documents(docs: DataFrame, models: ModelPair, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Mean loss per word of every whole text under both models, and their difference.

    Returns the id, n_tokens (words and the end mark), target_loss, background_loss and
    ``score``, the first minus the second: the lower, the more the text resembles the
    target. Null and empty texts consist of the end mark. Repeated rows and null ids are
    scored one by one; other columns are ignored, and no documents give no rows. If a
    source is empty, its model gives every word the same probability.
    """
    frequent, known, ranges, scale, whole = (
        models.frequent, models.frequent_counts, models.ranges, models.scale, models.whole)
    # The background's own texts are counted and scored in one go.
    same = docs is models.background and text_column == models.text_column

    def rare(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes to ask for: of words that aren't frequent and of all pairs; with the places of both."""
        pairs, second = word_pairs(words, offsets)
        place = places_in(frequent, words)
        return np.append(words[place < 0], pairs), place, np.flatnonzero(place < 0), second

    def count(side: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches, 0, PORTION_BYTES):
                keys, n = np.unique(rare(*portion_words(pa.chunked_array([batch.column(0)])))[0], return_counts=True)
                yield from key_slices(keys, n, ranges, -1, side).to_batches()
        return run

    def ask(texts: pa.Table) -> pa.Table:
        keys, n = np.unique(rare(*portion_words(texts["text"]))[0], return_counts=True)
        return key_slices(keys, n, ranges, texts["portion"][0].as_py(), 1 if same else len(SIDES))

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, offsets = portion_words(texts["text"])
        keys, place, others, second = rare(words, offsets)
        asked = np.unique(keys, return_inverse=True)[1]
        answers = answers.sort_by("range")
        means = []
        for i, side in enumerate(SIDES):
            counts = [unpacked(x, np.int64) for x in answers[side].to_pylist()]
            counts = np.concatenate([np.zeros(0, np.int64), *counts])[asked] * scale[i]
            own = np.zeros(len(words))
            own[place >= 0] = known[i][place[place >= 0]] * scale[i]
            own[others] = counts[:len(others)]
            loss = np.log(whole[i]) + np.log1p(np.where(words != END, own, 0) / BACKOFF_WEIGHT) - np.log1p(own)
            loss[second] -= np.log1p(counts[len(others):] * whole[i] / BACKOFF_WEIGHT / (own[second] + 1))
            means.append(np.add.reduceat(loss, offsets[:-1]) / np.diff(offsets))
        return pa.table([texts["id"], pa.array(np.diff(offsets)), *map(pa.array, means), pa.array(means[0] - means[1])],
                        ["id", "n_tokens", "target_loss", "background_loss", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    portion = F.pmod(F.xxhash64("id", "text"), F.lit(size // PORTION_BYTES + 1)).cast("int")
    portions = rows.withColumn("portion", portion)
    slices = portions.groupBy("portion").applyInArrow(ask, SLICE)
    for side, source in enumerate([models.target] if same else [models.target, models.background]):
        slices = slices.unionByName(source.select(models.text_column).mapInArrow(count(side), SLICE))
    answers = slices.groupBy("range").applyInArrow(count_range, "range int, portion int, target binary, background binary")
    kind = rows.schema["id"].dataType.simpleString()
    return portions.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(
        score, f"id {kind}, n_tokens bigint, target_loss double, background_loss double, score double"
    ).withColumnRenamed("id", id_column)


def score_for_dialogue(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by its likeness to conversation turns against the whole corpus."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_documents(docs, fit_models(spark.read.parquet(f"{tables}/conversations.parquet"), docs))
