"""A document quality classifier that learns from labels of whole documents.

A document is a bag of passages. Each passage is encoded from its characters; gated
attention learns which passages tell good documents from bad ones, and the weighted mean
of the encodings is scored. A page that turns to junk half-way is thus told by the half
that matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from statpanel.llm.buffers import find_words, flat_text, pieces, span_hashes

PASSAGE_BYTES = 512
# Fitting takes at most so many labelled documents. A text with more passages than this is
# cut into longer ones, so that all of it counts.
FIT_DOCUMENTS = 4000
FIT_PASSAGES = 256
THRESHOLD = 0.3
HIDDEN, GATES = 16, 8

# Kinds of bytes: other controls, letters, digits, spaces, line ends, sentence marks,
# exclamations, separators, symbols, other marks, and bytes of letters beyond ASCII.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t", b"\r\n", b".,;:", b"!?", b"|/\\<>[]{}=_", b"#$%&*@^~+",
                                b"\"'()-`", bytes(range(128, 256))], 1):
    KINDS[list(_bytes)] = _kind
N_KINDS = 12
N_FEATURES = N_KINDS * N_KINDS + 3


def passage_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage of ``PASSAGE_BYTES`` bytes, and the offsets between texts.

    Features are the shares of neighbouring byte kinds, the share of words that repeat
    the word before, the mean word length and the passage's length. An empty text is one
    empty passage.
    """
    data, offsets = flat_text(column)
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
    passage = place // PASSAGE_BYTES + np.repeat(bounds[:-1], lengths)
    kinds = KINDS[data]
    before = np.where(place > 0, np.concatenate([[0], kinds[:-1]]), 0) if len(data) else kinds
    total = int(bounds[-1])
    size = np.bincount(passage, minlength=total)
    pairs = np.bincount(passage * N_KINDS ** 2 + before * N_KINDS + kinds,
                        minlength=total * N_KINDS ** 2).reshape(total, -1)
    starts, ends, words = find_words(data, offsets, ~np.isin(np.arange(256), list(b" \t\r\n")))
    hashes = span_hashes(data, starts, ends)
    repeats = np.zeros(len(starts), bool)
    repeats[1:] = hashes[1:] == hashes[:-1]
    repeats[words[:-1][words[:-1] < len(starts)]] = False
    n_words = np.bincount(passage[starts], minlength=total)
    out = np.empty((total, N_FEATURES), np.float32)
    out[:, :-3] = np.sqrt(pairs / np.maximum(size, 1)[:, None])
    out[:, -3] = np.bincount(passage[starts], repeats, total) / np.maximum(n_words, 1)
    out[:, -2] = np.log1p(np.minimum(size / np.maximum(n_words, 1), 100)) / 3
    out[:, -1] = size / PASSAGE_BYTES
    return out, bounds


def longer_passages(features: np.ndarray, most: int = FIT_PASSAGES) -> np.ndarray:
    """The passages of a text, with neighbours averaged where there are more than ``most``."""
    starts = np.unique(np.arange(most) * len(features) // most)
    sizes = np.diff(np.append(starts, len(features)))
    return np.add.reduceat(features, starts) / sizes[:, None].astype(np.float32)


@dataclass(frozen=True)
class AttentionModel:
    """Weights: passage encoder, the two halves of the attention gate, and the scorer."""

    encoder: np.ndarray
    gate_tanh: np.ndarray
    gate_sigmoid: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray

    def forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for every passage, and ``score`` for every bag."""
        starts, counts = bounds[:-1], np.diff(bounds)
        code = np.tanh(features @ self.encoder[:-1] + self.encoder[-1])
        left = np.tanh(code @ self.gate_tanh)
        right = 1 / (1 + np.exp(-code @ self.gate_sigmoid))
        logit = (left * right) @ self.attention
        logit = np.exp(logit - np.repeat(np.maximum.reduceat(logit, starts), counts))
        weight = logit / np.repeat(np.add.reduceat(logit, starts), counts)
        pooled = np.add.reduceat(weight[:, None] * code, starts)
        score = 1 / (1 + np.exp(-(pooled @ self.scorer[:-1] + self.scorer[-1])))
        return {"code": code, "left": left, "right": right, "weight": weight, "pooled": pooled, "score": score}


def _gradients(model: AttentionModel, features: np.ndarray, bounds: np.ndarray,
               labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss by each of the model's arrays."""
    starts, counts = bounds[:-1], np.diff(bounds)
    f = model.forward(features, bounds)
    error = (f["score"] - labels) / len(labels)
    scorer = np.append(f["pooled"].T @ error, error.sum())
    pooled = np.repeat(error[:, None] * model.scorer[:-1], counts, axis=0)
    by_weight = (pooled * f["code"]).sum(1)
    mean = np.repeat(np.add.reduceat(f["weight"] * by_weight, starts), counts)
    logit = f["weight"] * (by_weight - mean)
    gate = logit[:, None] * model.attention
    left = gate * f["right"] * (1 - f["left"] ** 2)
    right = gate * f["left"] * f["right"] * (1 - f["right"])
    code = f["weight"][:, None] * pooled + left @ model.gate_tanh.T + right @ model.gate_sigmoid.T
    code *= 1 - f["code"] ** 2
    return [np.vstack([features.T @ code, code.sum(0)]), f["code"].T @ left, f["code"].T @ right,
            (f["left"] * f["right"]).T @ logit, scorer]


def fit_attention(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
                  steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """Fit by gradient descent with per-weight step sizes; the same input gives the same model."""
    random = np.random.default_rng(7)
    shapes = [(N_FEATURES + 1, HIDDEN), (HIDDEN, GATES), (HIDDEN, GATES), (GATES,), (HIDDEN + 1,)]
    weights = [random.normal(0, shape[0] ** -0.5, shape) for shape in shapes]
    means, squares = ([np.zeros(s) for s in shapes] for _ in range(2))
    for step in range(1, steps + 1):
        for i, gradient in enumerate(_gradients(AttentionModel(*weights), features, bounds, labels)):
            gradient = gradient + decay * weights[i]
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient ** 2
            weights[i] = weights[i] - rate * (means[i] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    return AttentionModel(*weights)


def is_held_out(doc_id: F.Column) -> F.Column:
    """The fifth of all documents whose labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_classifier(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text", label_column: str = "quality") -> AttentionModel | None:
    """Fit the classifier on labelled documents that are not held out.

    At most ``FIT_DOCUMENTS`` of them are taken, by the order of a hash of their id, each
    with its whole text. Null ids, null labels and labels without a document are left out.
    Without any label there is no model.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL").where(~is_held_out(F.col("id")))
              .groupBy("id").agg(F.max("label").alias("label"))
              .join(docs.select(F.col(id_column).alias("id")), "id", "left_semi")
              .orderBy(F.xxhash64("id"), "id").limit(FIT_DOCUMENTS))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), "id").select("text", "label")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            features, bounds = passage_features(batch.column("text"))
            kept = [longer_passages(features[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array([k.tobytes() for k in kept], pa.binary())], ["label", "bag"])

    found = rows.mapInArrow(bags, "label double, bag binary").toArrow()
    if not found.num_rows:
        return None
    # One order, however the tasks finished.
    pairs = sorted(zip(found["bag"].to_pylist(), found["label"].to_pylist(), strict=True))
    parts = [np.frombuffer(bag, np.float32).reshape(-1, N_FEATURES) for bag, _ in pairs]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return fit_attention(np.concatenate(parts).astype(np.float64), bounds, np.array([y for _, y in pairs]))


def with_score(docs: DataFrame, model: AttentionModel | None, columns: list[str],
               text_column: str = "text", score_column: str = "score",
               at_least: float | None = None) -> DataFrame:
    """The named columns of ``docs`` and the quality score of each whole text, 0 to 1.

    Null and empty texts are scored as one empty passage. Without a model every document
    scores 1. With ``at_least``, rows that score less are left out. Repeated rows and
    null ids are scored one by one.
    """
    at = docs.columns.index(text_column)
    kept = [docs.columns.index(c) for c in columns]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, at):
            scores = (np.ones(batch.num_rows) if model is None
                      else model.forward(*passage_features(batch.column(at)))["score"])
            scored = pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(scores)], [*columns, score_column])
            yield scored if at_least is None else scored.filter(pa.array(scores >= at_least))

    return docs.mapInArrow(score, StructType(
        [*(docs.schema[i] for i in kept), StructField(score_column, DoubleType())]))


def drop_low_quality(docs: DataFrame, model: AttentionModel | None, text_column: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    return with_score(docs, model, docs.columns, text_column, "quality score", threshold).drop("quality score")


def classify_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and decision for every document, by a model of the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = train_classifier(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return with_score(docs, model, ["doc_id"]).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
