"""Group spelling variants: rare words one edit away from a much more frequent one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.buffers import mixed, pieces, stored

MIN_LETTERS = 6
MIN_COUNT = 5
DOMINANCE = 5
SYMBOLS = 8
HELD_WORDS = 200_000
CHUNK_KEYS = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """Columns ``word`` and ``n`` for every frequent enough word of letters, A-Z lower-cased.

    Tasks add up what they read before the shuffle, up to a bounded number of words.
    """
    find = re.compile(f"[A-Za-zÀ-ÿ]{{{min_letters},}}").findall

    def packed(words: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()),
                                           pa.array(words.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in pieces(batches, "text"):
            for text in batch.column("text").to_pylist():
                if text:
                    words.update(find(text.encode().lower().decode()))
            if len(words) >= HELD_WORDS:
                yield packed(words)
                words = Counter()
        yield packed(words)

    texts = docs.select(F.col(text_column).alias("text"))
    return (texts.mapInArrow(count, "word string, n bigint").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def reduced_symbols(words: list[str]) -> np.ndarray:
    """Words of one length as rows of symbols 1 to ``SYMBOLS``: the last bits of each code point."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return (letters % SYMBOLS + 1).astype(np.uint64)


def _powers(size: int) -> np.ndarray:
    factors = np.full(size, _BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def reduced_keys(symbols: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row of symbols."""
    return mixed((symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64))


def neighbour_keys(symbols: np.ndarray) -> np.ndarray:
    """Keys of all rows of symbols at most one edit away, per row, each edit from sums before and after it."""
    count, size = symbols.shape
    power = _powers(size + 2)
    terms = symbols * power[:size]
    before = np.zeros((count, size + 1), np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    total = before[:, -1:]
    after = total - before
    back = np.uint64(pow(_BASE, -1, 1 << 64))
    choices = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    deleted = before[:, :-1] + after[:, 1:] * back
    replaced = (total - terms)[:, :, None] + power[:size, None] * choices
    inserted = (before + after * power[1])[:, :, None] + power[:size + 1, None] * choices
    return mixed(np.concatenate([deleted, replaced.reshape(count, -1), inserted.reshape(count, -1)], axis=1))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and symbols of the words of each length, in chunks of bounded size."""
    words = batch.column("word").to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, CHUNK_KEYS // int(length * 2 * (SYMBOLS + 1)))
        for start in range(0, len(rows), step):
            some = rows[start:start + step]
            yield some, reduced_symbols([words[i] for i in some])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.zeros(batch.num_rows, np.uint64)
        for rows, symbols in _by_length(batch):
            keys[rows] = reduced_keys(symbols)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["id", "word", "n", "key"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for rows, symbols in _by_length(batch):
            keys = np.sort(neighbour_keys(symbols), axis=1)
            fresh = np.ones(keys.shape, bool)
            fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
            owners = np.repeat(ids[rows], fresh.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array(keys[fresh].view(np.int64))], ["id", "key"])


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct values in ``word``, and ``n``. Letters are hashed to a few
    symbols, and each word is dealt to every reduced word at most one edit from its own.
    There it meets all partners, as an edit of the letters is at most one edit of the
    symbols; the letters themselves are compared last. Returns word, n, near and near_n.
    """
    numbered = words.select(F.monotonically_increasing_id().alias("id"), "word", "n")
    # Stored, as ids must not change between the two uses.
    keyed = stored(numbered.mapInArrow(_with_keys, "id bigint, word string, n bigint, key bigint"), "reduced-words")
    # Over a hundred rows for each word, which the planner takes for few: they must not be broadcast.
    dealt = keyed.select("id", "word").mapInArrow(_neighbourhoods, "id bigint, key bigint").hint("merge")
    met = dealt.join(keyed.select("key", F.col("id").alias("near_id"), F.col("word").alias("near"),
                                  F.col("n").alias("near_n")), "key").where("id <> near_id")
    return (met.select("id", "near", "near_n").join(keyed.select("id", "word", "n"), "id")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain that leads from each word through ``form``.

    Each round doubles the distance that a word looks ahead. Forms grow in frequency from
    link to link, so a chain is short and has no cycle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        longer = stored(longer, "spelling-roots")
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS,
                   min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Every frequent word of the texts with the word that it is probably a variant of.

    A word is a maximal run of letters (A-Z, a-z, U+00C0 to U+00FF), A-Z lower-cased, of at
    least ``min_letters`` letters and ``min_count`` occurrences ``n``. Its ``form`` is the
    most frequent word one edit away (of equal ones the first in code-point order), if
    that occurs at least ``dominance`` times as often; else null. ``root`` is the end of
    the chain of forms, the word itself without one. ``n_near`` counts the words one edit
    away and ``form_n`` the form's occurrences.

    Null and empty texts have no words, repeated rows count each time, other columns are
    ignored, and no documents give no rows.
    """
    words = stored(count_words(docs, text_column, min_letters, min_count), "frequent-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.order") >= dominance * F.col("n"), F.col("best")).alias("best")), "spelling-forms")
    found = found.select("word", F.col("best.near").alias("form"), "n", "n_near", (-F.col("best.order")).alias("form_n"))
    roots = follow_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
