"""Find benchmark passages inside training documents by winnowed fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.buffers import find_words, flat_text, mixed, numbered_rows, pieces, span_hashes, stored

SPAN_WORDS = 10
GRAM_WORDS = 5
FILTER_BITS = 1 << 22

# Words are digits, letters a-z and everything outside ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xFF51AFD7ED558CCD) + words[i:i + count]
    return mixed(out)


def winnow(words: np.ndarray, bounds: np.ndarray, span: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the chosen grams of ``size`` words.

    Of all grams in each run of ``span`` words the one with the least hash is chosen, on
    ties the last. Equal runs thus choose equal grams, so two texts that share ``span``
    words always share a chosen gram. ``bounds`` are the word offsets between texts.
    """
    grams = gram_hashes(words, size)
    count = len(words) - span + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, place = grams[:count].copy(), np.arange(count)
    for i in range(1, span - size + 1):
        lower = grams[i:i + count] <= least
        least = np.where(lower, grams[i:i + count], least)
        place[lower] = np.flatnonzero(lower) + i
    inside = np.zeros(len(words) + 1, bool)
    inside[span_starts(bounds, span)] = True
    chosen = np.zeros(len(words), bool)
    chosen[place[inside[:count]]] = True
    at = np.flatnonzero(chosen)
    return at, grams[at]


def span_starts(bounds: np.ndarray, span: int) -> np.ndarray:
    """Places of all runs of ``span`` words that lie within one text."""
    room = np.maximum(np.diff(bounds) - span + 1, 0)
    first = np.repeat(bounds[:-1] - np.cumsum(room) + room, room)
    return first + np.arange(int(room.sum()))


def gram_size(span: int) -> int:
    """Grams of ``GRAM_WORDS`` words serve full spans; short items are matched whole."""
    return GRAM_WORDS if span == SPAN_WORDS else span


def _texts(batch: pa.RecordBatch) -> tuple:
    data, offsets = flat_text(batch.column("text"))
    data = LOWER[data]
    starts, ends, bounds = find_words(data, offsets, WORD_BYTES)
    return data, starts, ends, bounds, span_hashes(data, starts, ends)


def _passage(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, span: int) -> str:
    return b" ".join(data[starts[i]:ends[i]].tobytes() for i in range(at, at + span)).decode()


def benchmark_passages(items: DataFrame) -> DataFrame:
    """Every passage to look for, once: ``passage``, ``span`` (its words), ``item_ids``, and
    ``prints``, the fingerprints that winnowing chooses in it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, starts, ends, bounds, words = _texts(batch)
            rows = []
            for item, (first, last) in enumerate(zip(bounds, bounds[1:], strict=False)):
                span = min(SPAN_WORDS, int(last - first))
                for at in range(first, last - span + 1) if span else ():
                    _, prints = winnow(words[at:at + span], np.array([0, span]), span, gram_size(span))
                    rows.append((item, _passage(data, starts, ends, at, span), span,
                                 prints.view(np.int64).tolist()))
            if rows:
                item, passage, span, prints = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(item)), pa.array(passage, pa.string()),
                     pa.array(span, pa.int32()), pa.array(prints, pa.list_(pa.int64()))],
                    ["item", "passage", "span", "prints"])

    return (items.mapInArrow(cut, "item string, passage string, span int, prints array<bigint>")
            .groupBy("passage", "span").agg(F.collect_set("item").alias("item_ids"),
                                            F.first("prints").alias("prints")))


def fingerprint_filter(passages: DataFrame) -> dict[int, np.ndarray]:
    """Per span length, a bitmap of the fingerprints to look for; its size is fixed."""
    words = (passages.select("span", F.explode("prints").alias("print"))
             .select("span", F.pmod("print", F.lit(FILTER_BITS)).cast("int").alias("bit"))
             .groupBy("span", F.expr("bit div 32").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, bit % 32)")).alias("bits")))
    found = words.toArrow()
    out: dict[int, np.ndarray] = {}
    span = found["span"].to_numpy()
    for size in np.unique(span).tolist():
        packed = np.zeros(FILTER_BITS // 32, np.uint32)
        own = span == size
        packed[found["word"].to_numpy()[own]] = found["bits"].to_numpy()[own].astype(np.uint32)
        out[size] = packed
    return out


def possible_passages(docs: DataFrame, wanted: dict[int, np.ndarray]) -> DataFrame:
    """Per row of ``docs`` (id, text): its number of words, and every run of words around a
    fingerprint that passes the filter, with its text, length and all its places."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, starts, ends, bounds, words = _texts(batch)
            met: list[dict[tuple[str, int], list[int]]] = [{} for _ in range(batch.num_rows)]
            for span, bits in wanted.items():
                size = gram_size(span)
                at, prints = winnow(words, bounds, span, size)
                bit = (prints.view(np.int64) % FILTER_BITS).astype(np.uint32)
                at = at[(bits[bit >> 5] >> (bit & 31) & 1) > 0]
                runs = np.unique(at[:, None] - np.arange(span - size + 1))
                runs = runs[runs >= 0]
                text = np.searchsorted(bounds, runs, "right") - 1
                # A run that begins in the text before belongs to no text.
                whole = runs + span <= bounds[np.minimum(text + 1, len(bounds) - 1)]
                for run, i in zip(runs[whole].tolist(), text[whole].tolist(), strict=True):
                    key = _passage(data, starts, ends, run, span), span
                    met[i].setdefault(key, []).append(run - int(bounds[i]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(bounds)),
                 pa.array([[{"passage": p, "span": n, "places": places} for (p, n), places in one.items()]
                           for one in met], runs_type)], ["id", "n_words", "runs"])

    runs_type = pa.list_(pa.struct([("passage", pa.string()), ("span", pa.int32()),
                                    ("places", pa.list_(pa.int32()))]))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"id {kind}, n_words bigint, "
                                 "runs array<struct<passage: string, span: int, places: array<int>>>")


# Words under the union of the runs (place, end), which are sorted by place.
COVERED_WORDS = """aggregate(hits, named_struct('upto', 0, 'n', 0L), (seen, hit) -> named_struct(
    'upto', greatest(seen.upto, hit.upto),
    'n', seen.n + greatest(0, hit.upto - greatest(seen.upto, hit.place))), seen -> seen.n)"""


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Words of every document that lie inside a passage of a benchmark item.

    A passage is any 10 consecutive words of an item, or all words of a shorter one.
    Winnowing picks fingerprints on both sides; a fixed-size filter of the benchmark's
    fingerprints leaves few places in the documents, whose surrounding runs of words
    are joined with the passages on their text. No shared passage is missed and no
    unequal one is counted.

    Returns per document the id, n_words, n_hit, n_items, ``item_ids`` (those found, as
    sorted strings) and contaminated. Null and wordless texts have no words and no hits;
    items without a word find nothing. Rows that share an id, or have none, count as one
    document each if their texts differ in length or hits, and repeated rows stay. Other
    columns are ignored, and no documents give no rows.
    """
    items = items.select(F.col(item_column).cast("string").alias("id"), F.col("text"))
    passages = stored(benchmark_passages(items), "passages")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    scanned = stored(possible_passages(rows, fingerprint_filter(passages)), "possible-passages")
    scanned = scanned.withColumn("key", F.when(F.size("runs") > 0, F.xxhash64("id", "n_words", "runs")))
    hits = (scanned.where("key IS NOT NULL").dropDuplicates(["key"])
            .select("key", F.inline("runs"))
            .join(passages.select("passage", "span", "item_ids"), ["passage", "span"])
            .groupBy("key").agg(
                F.array_sort(F.flatten(F.collect_list(F.expr(
                    "transform(places, p -> named_struct('place', p, 'upto', p + span))")))).alias("hits"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
            .select("key", F.expr(COVERED_WORDS).alias("n_hit"), "item_ids"))
    found = scanned.where("key IS NOT NULL").join(hits, "key", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    clean = scanned.where("key IS NULL").select(
        "id", "n_words", F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("item_ids"))
    return found.unionByName(clean).select(
        F.col("id").alias(id_column), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        "item_ids", (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text",
                      item_column: str = "item_id") -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Each row is judged by its own text, whatever ids repeat or are missing. No documents
    give no rows, and without items all stay.
    """
    rows, number = numbered_rows(docs, "numbered-documents")
    found = find_contamination(rows, items, number, text_column, item_column)
    return rows.join(found.where("contaminated").select(number), number, "left_anti").select(docs.columns)


def check_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark contamination of every document, with a digest of the items found."""
    found = find_contamination(spark.read.parquet(f"{tables}/documents.parquet"),
                               spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
