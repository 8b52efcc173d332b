"""Find and replace personal data: by fixed patterns, and by a model of word shapes.

The patterns catch complete email and IP addresses, card and phone numbers. A
linear-chain conditional random field over the shapes of words adds what the patterns
miss because it is written a little differently. It is trained on a bounded table of lines
that the patterns labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.buffers import find_words, flat_text
from statpanel.llm.spans import Span, find_spans, replace_spans

KINDS = ["email", "ip", "card", "phone"]
STATES = 1 + len(KINDS)
# The labelled table has at most so many different lines. Lines of over 40 words, and words
# of over 200 characters, make several.
FIT_LINES = 4000
LINE = r"(?:\S{1,200}+[^\S\n]{0,20}+){1,40}"

EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def sure_spans(text: str) -> list[Span]:
    """Personal data that fits a fixed pattern and its check."""
    found, done = [], 0
    for host in EMAIL_HOST.finditer(text):
        # The name is all that can stand before the sign, back to the last address.
        at, low = host.start(), host.start()
        while low > done and text[low - 1] in EMAIL_NAME:
            low -= 1
        if low < at:
            found.append((low, host.end(), "email"))
            done = host.end()
    found += [(m.start(), m.end(), "ip") for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part[-4:]) <= 255 for part in m.groups())]
    found += [(m.start(), m.end(), "card") for m in CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    return found + [(m.start(), m.end(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]


# Counts that describe a word's shape, each cut into steps; a shape is one combination.
SPACE = np.isin(np.arange(256), list(b" \t\r\n\x0b\x0c"))
COUNTED = [(b"0123456789", (1, 3, 4, 5, 8, 13, 20)), (b".", (1, 2, 3, 4)), (b"@", (1,)), (b"+", (1,)),
           (b"-", (1,)), (b"()", (1,)), (b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", (1, 4))]
SIZES = [len(steps) + 1 for _, steps in COUNTED]
SHAPES = int(np.prod(SIZES))


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The shape of each word, as one number."""
    shape = np.zeros(len(starts), np.int64)
    for letters, steps in COUNTED:
        sums = np.zeros(len(data) + 1, np.int32)
        np.cumsum(np.isin(np.arange(256), list(letters))[data], out=sums[1:])
        shape = shape * (len(steps) + 1) + np.searchsorted(steps, sums[ends] - sums[starts], "right")
    return shape


def shape_features() -> np.ndarray:
    """One row per shape: which step each of its counts lies on."""
    steps = np.unravel_index(np.arange(SHAPES), SIZES)
    return np.concatenate([np.eye(size)[step] for size, step in zip(SIZES, steps, strict=True)], axis=1)


@dataclass(frozen=True)
class ShapeModel:
    """A score for each shape and state by place (before, at, after the word), and for each
    step from state to state. State 0 is none, the others are ``KINDS``."""

    shapes: np.ndarray
    steps: np.ndarray

    def evidence(self, shapes: np.ndarray) -> np.ndarray:
        """Scores (place, state, line) of padded lines (place, line); -1 is padding."""
        padded = np.full((shapes.shape[0] + 2, shapes.shape[1]), -1)
        padded[1:-1] = shapes
        table = np.concatenate([self.shapes, np.zeros((3, 1, STATES))], axis=1)
        return sum(table[i][padded[i:i + len(shapes)]] for i in range(3)).transpose(0, 2, 1)


def best_states(model: ShapeModel, shapes: np.ndarray) -> np.ndarray:
    """The likeliest states of many padded lines at once (Viterbi)."""
    evidence = model.evidence(shapes)
    back = np.zeros(evidence.shape, np.int8)
    score = evidence[0]
    for i in range(1, len(evidence)):
        paths = score[:, None] + model.steps[:, :, None]
        back[i] = paths.argmax(0)
        live = shapes[i] >= 0
        score = np.where(live, paths.max(0) + evidence[i], score)
        back[i] = np.where(live, back[i], np.arange(STATES)[:, None])
    out = np.zeros(shapes.shape, np.int8)
    out[-1] = score.argmax(0)
    line = np.arange(shapes.shape[1])
    for i in range(len(evidence) - 1, 0, -1):
        out[i - 1] = back[i][out[i], line]
    return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis, keepdims=True))).squeeze(axis)


def fit_shapes(shapes: np.ndarray, states: np.ndarray, rounds: int = 120, rate: float = 0.1,
               decay: float = 1e-3) -> ShapeModel:
    """Maximise the likelihood of labelled lines (place, line; -1 is padding)."""
    features = shape_features()
    live = shapes >= 0
    padded = np.full((shapes.shape[0] + 2, shapes.shape[1]), -1)
    padded[1:-1] = shapes
    table = np.concatenate([features, np.zeros((1, features.shape[1]))])
    seen = [table[padded[i:i + len(shapes)]] for i in range(3)]
    truth = np.eye(STATES)[states].transpose(0, 2, 1) * live[:, None]
    true_steps = np.einsum("tin,tjn->ij", truth[:-1], truth[1:])
    weights = [np.zeros((3, features.shape[1], STATES)), np.zeros((STATES, STATES))]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, rounds + 1):
        model = ShapeModel(features @ weights[0], weights[1])
        evidence = model.evidence(shapes)
        ahead, behind = np.zeros_like(evidence), np.zeros_like(evidence)
        ahead[0] = evidence[0]
        for i in range(1, len(shapes)):
            ahead[i] = np.where(live[i], evidence[i] + _log_sum(ahead[i - 1][:, None] + weights[1][:, :, None], 0),
                                ahead[i - 1])
        total = _log_sum(ahead[-1], 0)
        expected_steps = np.zeros_like(weights[1])
        for i in range(len(shapes) - 1, 0, -1):
            onward = weights[1][:, :, None] + (evidence[i] + behind[i])[None]
            expected_steps += np.exp(np.where(live[i], ahead[i - 1][:, None] + onward - total, -np.inf)).sum(2)
            behind[i - 1] = np.where(live[i], _log_sum(onward, 1), 0)
        error = np.where(live[:, None], truth - np.exp(ahead + behind - total), 0).transpose(0, 2, 1)
        lines = shapes.shape[1]
        gradients = [np.stack([np.einsum("tnf,tnk->fk", s, error) for s in seen]) / lines - decay * weights[0],
                     (true_steps - expected_steps) / lines - decay * weights[1]]
        for i, gradient in enumerate(gradients):
            means[i] = 0.9 * means[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient ** 2
            weights[i] = weights[i] + rate * (means[i] / (1 - 0.9 ** step)) / (
                np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    return ShapeModel(features @ weights[0], weights[1])


def _lines(column: pa.Array) -> tuple:
    """Words of all texts, their shapes, the code point at each byte, and where lines begin."""
    data, offsets = flat_text(column)
    starts, ends, _ = find_words(data, offsets, ~SPACE)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    text = np.searchsorted(offsets, starts, "right") - 1
    line = np.concatenate([[0], np.cumsum(data == 10)])[starts]
    first = np.flatnonzero(np.diff(np.stack([text, line]), axis=1, prepend=-1).any(0))
    return data, offsets, starts, ends, points, text, word_shapes(data, starts, ends), first


def _padded(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Lines of values side by side (place, line), padded with -1."""
    place = np.arange(int(sizes.max()))[:, None]
    return np.where(place < sizes, values[np.minimum(first + place, len(values) - 1)], -1)


def likely_spans(model: ShapeModel, column: pa.Array) -> list[list[Span]]:
    """What the model takes for personal data in each text, without marks at its edges."""
    data, offsets, starts, ends, points, text, shapes, first = _lines(column)
    out: list[list[Span]] = [[] for _ in range(len(column))]
    if not len(starts):
        return out
    states = np.zeros(len(starts), np.int8)
    sizes = np.diff(np.append(first, len(starts)))
    # Lines of about equal length are decoded together.
    groups = np.ceil(np.log2(sizes) * 2).astype(int)
    for group in np.unique(groups):
        own = np.flatnonzero(groups == group)
        place = np.arange(int(sizes[own].max()))[:, None]
        found = best_states(model, _padded(shapes, first[own], sizes[own]))
        live = place < sizes[own]
        states[(first[own] + place)[live]] = found[live]
    begins = np.zeros(len(starts), bool)
    begins[first] = True
    hits = np.flatnonzero(states)
    if not len(hits):
        return out
    fresh = begins[hits] | (states[hits] != states[hits - 1]) | (hits == 0)
    heads = np.flatnonzero(fresh)
    for a, b in zip(hits[heads].tolist(), hits[np.append(heads[1:], len(hits)) - 1].tolist(), strict=True):
        raw = data[starts[a]:ends[b]].tobytes()
        low = starts[a] + len(raw) - len(raw.lstrip(b"\"'<>[{,;:.!?*#$%&"))
        high = ends[b] - (len(raw) - len(raw.rstrip(b"\"'<>]},;:.!?*#$%&")))
        if low < high:
            base = points[offsets[text[a]]]
            out[text[a]].append((int(points[low] - base), int(points[high] - base), KINDS[states[a] - 1]))
    return out


def train_shapes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> ShapeModel:
    """Fit the model on a table of ``FIT_LINES`` lines, labelled by the fixed patterns.

    The lines are taken from all whole texts, by the order of their hash, among those with
    digits or an at sign; copies count once. Without any such line the model finds nothing.
    """
    lines = (docs.select(F.explode(F.regexp_extract_all(F.col(text_column), F.lit(LINE), F.lit(0))).alias("text"))
             .where(F.col("text").rlike("[0-9]{3}|@")).withColumn("hash", F.xxhash64("text")))
    # Only hashes are compared across all documents.
    least = [row.hash for row in lines.select("hash").distinct().orderBy("hash").limit(FIT_LINES).collect()]
    chosen = lines.where(F.col("hash") <= max(least)).distinct().orderBy("hash", "text") if least else lines.limit(0)
    texts = pa.array(chosen.toArrow()["text"].to_pylist(), pa.string())
    if not len(texts):
        steps = np.zeros((STATES, STATES))
        return ShapeModel(np.broadcast_to(np.eye(STATES)[0], (3, SHAPES, STATES)).copy(), steps)
    _, offsets, starts, ends, points, text, shapes, first = _lines(texts)
    states = np.zeros(len(starts), np.int64)
    for i, one in enumerate(texts.to_pylist()):
        a, b = np.searchsorted(text, [i, i + 1])
        low, high = (points[at[a:b]] - points[offsets[i]] for at in (starts, ends))
        for start, end, kind in sure_spans(one):
            states[a:b][(low < end) & (high > start)] = 1 + KINDS.index(kind)
    sizes = np.diff(np.append(first, len(starts)))
    return fit_shapes(_padded(shapes, first, sizes), np.maximum(_padded(states, first, sizes), 0))


def _finder(model: ShapeModel):
    def find(column: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
        for text, more in zip(column.to_pylist(), likely_spans(model, column), strict=True):
            yield (sure_spans(text) if text else []), more
    return find


def find_personal_data(docs: DataFrame, model: ShapeModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns the id, n_email, n_ip, n_card and n_phone (what fits the fixed patterns), and
    ``sure_spans`` and ``spans`` (with what the model adds) as ``kind:start:end``. Null and
    empty texts hold none; repeated rows and null ids are searched one by one; other
    columns are ignored.
    """
    return find_spans(docs, _finder(model), KINDS, KINDS, id_column, text_column)


def mask_personal_data(docs: DataFrame, model: ShapeModel, text_column: str = "text") -> DataFrame:
    """All columns of ``docs``, with personal data in the text replaced by its kind."""
    return replace_spans(docs, _finder(model), text_column)


def search_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, with a digest of what fits the fixed patterns."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_personal_data(docs, train_shapes(docs))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS),
                        F.sha2("sure_spans", 256).alias("base_sha256"), "spans")
