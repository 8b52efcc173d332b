"""Remove byte strings that an earlier document already holds, found by suffix arrays.

A string of ``SPAN`` bytes is dealt to a shard by its anchor: of all grams in it, the one
with the least hash. Equal strings have equal anchors and so meet in one shard, and only
strings whose anchor several documents hold travel at all. Each shard sorts its text's
suffixes; neighbours with a common prefix of ``SPAN`` bytes are equal strings. Of texts that
several documents share in full, only the first one's takes part.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statpanel.llm.buffers import flat_text, gram_hashes_of_bytes, mixed, pieces, span_hashes, stored

SPAN = 50
GRAM = 20
# The filter of shared anchors has a bit for each value of an anchor's highest bits.
FILTER_BITS = 27
FILTER_PARTS = 6
# Whole texts have a filter of the same kind, in rows of as many bits as Spark's bitmaps hold.
MAP_BITS = 15
# Three places of one suffix array fit into a 64-bit number. Arrays that also fit into the
# processor's cache are sorted twice as fast.
PLACE_BITS = 21
ARRAY_BYTES = 1 << 18
HELD_SEGMENTS = 300_000
# Runs with an anchor that occurs about this often are solved in many tasks. A piece of text
# reports its crowded anchors once for each CROWD runs.
FREQUENT = 4000
CROWD = 16
# Eight-byte words that together cover a string of SPAN bytes.
WORDS = [*range(0, SPAN - 7, 8), SPAN - 8]


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut all strings of ``SPAN`` bytes into runs with one anchor.

    Returns the first start and the last start of each run, and the anchor's hash. Ties
    go to the anchor further left, so equal strings choose alike.
    """
    count = len(data) - SPAN + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    grams = gram_hashes_of_bytes(data, GRAM)
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, SPAN - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # No string runs from one text into the next.
    inside = np.zeros(len(data) + 1, np.int32)
    room = offsets[1:] - offsets[:-1] >= SPAN
    inside[offsets[:-1][room]] += 1
    inside[offsets[1:][room] - SPAN + 1] -= 1
    inside = np.cumsum(inside[:count]) > 0
    anchor[~inside] = -1
    edge = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
    first, last = edge[:-1], edge[1:] - 1
    if not len(edge):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    real = anchor[first] >= 0
    first, last = first[real], last[real]
    # The least of many hashes is a small number; mixing spreads the anchors evenly again.
    return first, last, mixed(grams[anchor[first]])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, sorted by their first ``depth`` bytes or more.

    ``words`` has the eight bytes from each place on; the first five sort the suffixes
    into groups. Groups that are still equal are sorted by the rank of what follows,
    which doubles the sorted length each time (Larsson and Sadakane); suffixes that
    stand alone are not touched again. Group, following rank and place are sorted as one
    number.
    """
    bits, low = np.uint64(PLACE_BITS), np.uint64((1 << PLACE_BITS) - 1)
    keys = np.sort(words >> np.uint64(24) << bits | np.arange(len(words), dtype=np.uint64))
    order = keys & low
    slots, length = np.arange(len(words), dtype=np.uint64), 5
    rank = np.zeros(len(words) + depth, np.uint64)
    while True:
        groups = keys >> bits
        fresh = np.ones(len(keys), bool)
        fresh[1:] = groups[1:] != groups[:-1]
        # Ranks start at one; zero stands for the end of the text.
        rank[keys & low] = slots[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]] + np.uint64(1)
        slots = slots[~(fresh & np.append(fresh[1:], True))]
        if length >= depth or not len(slots):
            return order.astype(np.int64)
        places = order[slots]
        keys = np.sort((rank[places] << bits | rank[places + np.uint64(length)]) << bits | places)
        order[slots] = keys & low
        length *= 2


def equal_to_previous(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Does each suffix share ``SPAN`` bytes with the one before it in the order?

    The comparison runs in text order along the table of
    predecessors, where memory is read in sequence; each step of eight bytes goes on
    only with the places that have been equal so far.
    """
    before = np.full(len(words), -1)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(before >= 0)
    for step in WORDS:
        places = places[np.maximum(places, before[places]) + step < len(words)]
        places = places[words[places + step] == words[before[places] + step]]
    equal = np.zeros(len(words), bool)
    equal[places] = True
    return equal[order]


class SortedStrings:
    """The distinct strings of ``SPAN`` bytes in some segments, sorted, with their least owner."""

    def __init__(self, segments: list[bytes], owners: np.ndarray) -> None:
        data = np.frombuffer(b"".join([*segments, bytes(8)]), np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, segments), np.int64, len(segments))
        self.words = np.zeros(len(data) - 8, np.uint64)
        for i in range(8):
            self.words = self.words << np.uint64(8) | data[i:len(data) - 8 + i]
        room = sizes - SPAN + 1
        self.bounds = np.concatenate([[0], np.cumsum(room)])
        starts = np.arange(self.bounds[-1]) + np.repeat(np.cumsum(sizes) - sizes - self.bounds[:-1], room)
        order = suffix_array(self.words, SPAN)
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(~equal_to_previous(self.words, order)) - 1
        # Strings are numbered in sorted order; places near a segment's end start none.
        group = group[starts]
        known = np.bincount(group) > 0
        self.string = (np.cumsum(known) - 1)[group]
        self.heads = np.zeros(int(known.sum()), np.int64)
        self.heads[self.string] = starts
        self.least = np.full(len(self.heads), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.string, np.repeat(owners, room))

    def merge(self, other: SortedStrings) -> None:
        """Give strings that both hold the lesser owner, found by binary search."""
        low = np.zeros(len(self.heads), np.int64)
        high = np.full(len(self.heads), len(other.heads))
        while (open_ := low < high).any():
            middle = np.where(open_, (low + high) // 2, 0)
            less, _ = self._compare(other, middle)
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        at = np.minimum(low, len(other.heads) - 1)
        mine = np.flatnonzero(self._compare(other, at)[1])
        least = np.minimum(self.least[mine], other.least[at[mine]])
        self.least[mine], other.least[at[mine]] = least, least

    def _compare(self, other: SortedStrings, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Is the other's string at ``at`` less than each own one, and is it equal?"""
        less, equal = np.zeros(len(at), bool), np.ones(len(at), bool)
        for step in WORDS:
            mine, theirs = self.words[self.heads + step], other.words[other.heads[at] + step]
            less |= equal & (theirs < mine)
            equal &= theirs == mine
        return less, equal

    def ranges(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs of starts with one least owner: segment, first start, last start, owner."""
        least = self.least[self.string]
        fresh = np.diff(least, prepend=-1) != 0
        fresh[self.bounds[:-1]] = True
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(least)) - 1
        segment = np.searchsorted(self.bounds, first, "right") - 1
        return segment, first - self.bounds[segment], last - self.bounds[segment], least[first]


def _shared_anchors(rows: DataFrame, frequent: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps, by their highest bits, of the anchors that more than one document holds: those
    of fewer than about ``frequent`` runs, and the others.

    Their size is fixed. When they fill up, more text than needed travels and nothing is lost.
    Tasks send the first 38 bits of anchors, in blocks for each part of the bitmap; one task
    joins all blocks of a part.
    """
    low_bits = np.uint64(64 - FILTER_PARTS - 32)

    def blocks(found: np.ndarray) -> pa.Array:
        part = (found >> np.uint64(64 - FILTER_PARTS)).astype(np.int64)
        packed = (found >> low_bits).astype(np.uint32)
        cuts = np.searchsorted(part, np.arange((1 << FILTER_PARTS) + 1))
        return pa.array([packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())

    def marked(blocks: list[bytes], times: int) -> np.ndarray:
        found = np.sort(np.frombuffer(b"".join(blocks), np.uint32))
        last = found[times - 1:]
        bits = np.zeros(1 << FILTER_BITS - FILTER_PARTS, bool)
        bits[last[last == found[:len(last)]] >> np.uint32(32 - FILTER_BITS + FILTER_PARTS)] = True
        return bits

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = flat_text(batch.column("text"))
            first, _, found = anchored_runs(data, offsets)
            row = np.searchsorted(offsets, first, "right") - 1
            # Each document names an anchor once, and two documents of a piece suffice.
            order = np.lexsort((row, found))
            found, row = found[order], row[order]
            crowded = found[CROWD - 1::CROWD]
            crowded = crowded[crowded == found[:len(crowded) * CROWD:CROWD]]
            again = np.zeros(len(found), bool)
            again[1:] = (found[1:] == found[:-1]) & (row[1:] == row[:-1])
            found = found[~again]
            again = np.zeros(len(found), bool)
            again[2:] = found[2:] == found[:-2]
            found = found[~again]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(1 << FILTER_PARTS)), blocks(found), blocks(crowded)],
                ["part", "anchors", "crowded"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list[bytes], list[bytes]]] = {}
        for batch in batches:
            for part, *found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for known, block in zip(held.setdefault(part, ([], [])), found, strict=True):
                    known.append(block)
        for part, (found, crowded) in held.items():
            shared = marked(found, 2)
            often = shared & (marked(found, frequent) | marked(crowded, max(1, frequent // CROWD)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), *(pa.array([np.packbits(bits).tobytes() if bits.any() else b""])
                                     for bits in (shared & ~often, often))], ["part", "anchors", "crowded"])

    schema = "part bigint, anchors binary, crowded binary"
    found = (rows.select("id", "text").mapInArrow(anchors, schema)
             .repartition(1 << FILTER_PARTS, "part").mapInArrow(join, schema).toArrow())
    out = np.zeros((2, 1 << FILTER_PARTS, 1 << FILTER_BITS - FILTER_PARTS - 3), np.uint8)
    for part, *both in zip(*(c.to_pylist() for c in found.columns), strict=True):
        for own, bits in zip(out, both, strict=True):
            if bits:
                own[part] = np.frombuffer(bits, np.uint8)
    return out[0].ravel(), out[1].ravel()


def _shared_runs(batch: pa.RecordBatch, shared: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs whose anchor may be shared: row, place in the text, bytes, first and last start,
    anchor, and a hash of the run's text. Many runs can share an anchor, so all 64 bits of that
    hash are needed to tell them apart."""
    data, offsets = flat_text(batch.column("text"))
    first, last, found = anchored_runs(data, offsets)
    slot = found >> np.uint64(64 - FILTER_BITS)
    kept = (shared[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8) & 1) > 0
    first, last, found = first[kept], last[kept], found[kept]
    row = np.searchsorted(offsets, first, "right") - 1
    digest = span_hashes(data, first, last + SPAN).view(np.int64)
    return row, first - offsets[row], data, first, last, found.view(np.int64), digest


def _places(rows: DataFrame, shared: np.ndarray) -> DataFrame:
    """Where each run lies: id, ``place`` (with 24 bits of the text's hash above 40 bits of
    offset), and what names the run's text, anchor and digest."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            row, place, _, _, _, anchor, digest = _shared_runs(batch, shared)
            version = batch.column("version").to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(version << 40 | place), pa.array(anchor),
                 pa.array(digest)], ["id", "place", "anchor", "digest"])

    return rows.mapInArrow(find, "id bigint, place bigint, anchor bigint, digest bigint")


def _segments(rows: DataFrame, shared: np.ndarray, *keys: str) -> DataFrame:
    """The text of each distinct run, with the least document that has it, whether others
    have it too (``copied``), and the first half of its anchor's hash; the rest follows from
    the text. Copies are joined in the tasks first, so that no text travels once for each of
    its copies. Runs are dealt out by ``keys``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bytes], int] = {}
        copied: set[tuple[int, bytes]] = set()

        def flush() -> pa.RecordBatch:
            anchors, texts = zip(*held, strict=True) if held else ([], [])
            out = pa.RecordBatch.from_arrays(
                [pa.array(anchors, pa.int32()), pa.array(texts, pa.binary()), pa.array(held.values(), pa.int64()),
                 pa.array([key in copied for key in held], pa.bool_())], ["anchor", "segment", "least", "copied"])
            held.clear()
            copied.clear()
            return out

        for batch in pieces(batches, "text"):
            row, _, data, first, last, anchor, _ = _shared_runs(batch, shared)
            owner = batch.column("id").to_numpy()[row]
            raw = data.tobytes()
            for a, b, half, i in zip(first.tolist(), (last + SPAN).tolist(), (anchor >> 32).tolist(), owner.tolist(),
                                     strict=True):
                key = half, raw[a:b]
                known = held.setdefault(key, i)
                if known != i:
                    copied.add(key)
                    held[key] = min(known, i)
            if len(held) > HELD_SEGMENTS:
                yield flush()
        yield flush()

    return (rows.select("id", "text").mapInArrow(cut, "anchor int, segment binary, least bigint, copied boolean")
            .repartition(*keys).groupBy("anchor", "segment")
            .agg(F.min("least").alias("least"), F.expr("bool_or(copied) OR min(least) < max(least)").alias("copied")))


def cut_shards(batches: Iterator[pa.RecordBatch], limit: int = ARRAY_BYTES) -> Iterator[list[pa.Table]]:
    """Gather runs, sorted by anchor, into shards of at most ``limit`` bytes of text.

    Each shard holds all runs of its anchors. Only an anchor with more text than that
    makes a shard of several tables.
    """
    shard: list[pa.Table] = []
    waiting: pa.Table | None = None
    for batch in chain(batches, [None]):
        if batch is not None:
            part = pa.Table.from_batches([batch])
            waiting = part if waiting is None else pa.concat_tables([waiting, part])
        while waiting is not None and waiting.num_rows:
            size = np.cumsum(pc.binary_length(waiting["segment"]).to_numpy())
            if batch is not None and size[-1] <= limit:
                break
            anchor = waiting["anchor"].to_numpy()
            ends = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            if batch is None:
                ends = np.append(ends, len(anchor))
            fits = max(1, int(np.searchsorted(size, limit, "right")))
            ends = ends[ends <= fits]
            # An anchor that has begun in an earlier table is finished on its own.
            stop = int(ends[0 if shard else -1]) if len(ends) else fits
            shard.append(waiting.slice(0, stop).combine_chunks())
            waiting = waiting.slice(stop)
            if len(ends):
                yield shard
                shard = []
    if shard:
        yield shard


def solve_shard(shard: list[pa.Table]) -> Iterator[pa.Table]:
    """For every run of a shard, ranges of its strings and the least document that has them."""
    arrays = [SortedStrings(own["segment"].to_pylist(), own["least"].to_numpy()) for own in shard]
    for i, one in enumerate(arrays):
        for other in arrays[:i]:
            one.merge(other)
    for own, strings in zip(shard, arrays, strict=True):
        segment, first, last, owner = strings.ranges()
        found = own.drop_columns(["segment"]).take(pa.array(segment))
        for name, column in (("first", first), ("last", last), ("owner", owner)):
            found = found.append_column(name, pa.array(column))
        yield found


def _with_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to runs what names them: the whole anchor, and the hash of their text."""
    for batch in batches:
        data, offsets = flat_text(batch.column("segment"))
        _, _, anchor = anchored_runs(data, offsets)
        digest = span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
        yield (batch.append_column("whole_anchor", pa.array(anchor.view(np.int64)))
               .append_column("digest", pa.array(digest)))


def _least_owners(segments: DataFrame) -> DataFrame:
    """``solve_shard`` for all runs: anchor, digest, first and last start, and owner, where
    any document has the strings after their owner."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in cut_shards(_with_names(batches)):
            for found in solve_shard(shard):
                found = found.filter(pc.or_(found["copied"], pc.less(found["owner"], found["least"])))
                found = (found.select(["whole_anchor", "digest", "first", "last", "owner"])
                         .rename_columns({"whole_anchor": "anchor"}))
                yield from found.combine_chunks().to_batches()

    return segments.sortWithinPartitions("anchor").mapInArrow(
        solve, "anchor bigint, digest bigint, first bigint, last bigint, owner bigint")


def distinct_strings(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Each distinct string of some runs with the least document that has it (``owner``),
    whether several runs or documents have it, and its places in the runs."""
    strings = SortedStrings(runs["segment"].to_pylist(), runs["least"].to_numpy())
    room = np.diff(strings.bounds)
    run = np.repeat(np.arange(len(room)), room)
    start = np.arange(len(run)) - strings.bounds[run]
    order = np.argsort(strings.string, kind="stable")
    run, start = run[order], start[order]
    ends = np.cumsum(np.bincount(strings.string))
    copied = np.logical_or.reduceat(runs["copied"].to_numpy(zero_copy_only=False)[run], np.append(0, ends[:-1]))
    text = (strings.words[strings.heads[:, None] + np.arange(SPAN)] >> np.uint64(56)).astype(np.uint8)
    places = pa.StructArray.from_arrays(
        [runs["whole_anchor"].take(pa.array(run)), runs["digest"].take(pa.array(run)), pa.array(start)],
        ["anchor", "digest", "start"])
    return pa.RecordBatch.from_arrays(
        [pa.array([row.tobytes() for row in text], pa.binary()), pa.array(strings.least),
         pa.array(copied | (np.diff(ends, prepend=0) > 1)),
         pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), places)],
        ["string", "owner", "several", "places"])


def _least_owners_across_tasks(segments: DataFrame) -> DataFrame:
    """The same as ``_least_owners`` for runs that are too many for one task an anchor: each
    part of them is reduced to its distinct strings, whose owners Spark then compares."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _with_names(batches):
            for part in pieces([batch], "segment", ARRAY_BYTES):
                yield distinct_strings(part)

    runs = segments.mapInArrow(reduce, "string binary, owner bigint, several boolean, "
                                       "places array<struct<anchor:bigint,digest:bigint,start:bigint>>")
    owners = (runs.groupBy("string").agg(F.min("owner").alias("owner"), F.expr("bool_or(several) OR count(*) > 1")
                                         .alias("several")).where("several").select("string", "owner"))
    found = runs.select("string", "places").join(owners, "string").select("owner", F.inline("places"))
    # Starts that follow each other and have one owner differ from their number by the same.
    names = ["anchor", "digest", "owner"]
    number = F.row_number().over(Window.partitionBy(*names).orderBy("start"))
    return (found.withColumn("stretch", F.col("start") - number).groupBy(*names, "stretch")
            .agg(F.min("start").alias("first"), F.max("start").alias("last"))
            .select("anchor", "digest", "first", "last", "owner"))


def _split_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows without later copies of a whole text, and the later copies' ranges.

    A bitmap of bounded size tells which texts may have a copy, and only these travel. The
    more texts there are, the more travel without a copy; nothing is lost.
    """
    slot = F.shiftrightunsigned(F.xxhash64("text"), 64 - FILTER_BITS)
    within = F.col("slot") % (1 << MAP_BITS)
    maps = stored(rows.groupBy(slot.alias("slot")).agg(F.count("*").alias("n")).where("n > 1")
                  .groupBy(F.shiftright("slot", MAP_BITS).alias("map")).agg(F.bitmap_construct_agg(within).alias("bits")),
                  "copied-texts")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(within, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = (rows.withColumn("slot", slot).withColumn("map", F.shiftright("slot", MAP_BITS))
              .join(F.broadcast(maps), "map", "left")
              .withColumn("copied", F.coalesce(F.getbit(byte, (within % 8).cast("int")) == 1, F.lit(False))))
    copied = marked.where("copied").select("id", "text", "version", F.unhex(F.sha2("text", 256)).alias("content"))
    firsts = stored(copied.groupBy("content").agg(F.min("id").alias("id"), F.min_by("text", "id").alias("text"),
                                                  F.min("version").alias("version")), "first-copies")
    later = (copied.select("id", "version", "content", F.octet_length("text").cast("long").alias("stop"))
             .join(firsts.select("content", F.col("id").alias("first")), "content").where("id > first")
             .select("id", "version", F.array("stop").alias("ranges")).distinct())
    names = ["id", "text", "version"]
    return marked.where("NOT copied").select(names).unionByName(firsts.select(names)), later


def repeated_ranges(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    frequent: int = FREQUENT) -> DataFrame:
    """Byte ranges of each document that an earlier one holds: id, version (24 bits of a
    hash of the text) and ``ranges``, a sorted array of start * 2**32 + stop. Strings around
    a phrase that occurs about ``frequent`` times are compared across tasks."""
    rows = _rows(docs, id_column, text_column).where(F.col("id").isNotNull() & (F.octet_length("text") >= SPAN))
    rows, later = _split_copies(rows)
    shared, often = _shared_anchors(rows, frequent)
    owners = _least_owners(_segments(rows, shared, "anchor"))
    if often.any():
        owners = owners.unionByName(_least_owners_across_tasks(_segments(rows, often, "anchor", "segment")))
    start = F.expr("place & 1099511627775")
    return (_places(rows, shared | often).join(owners, ["anchor", "digest"])
            .where("owner < id")
            .groupBy("id", F.expr("shiftrightunsigned(place, 40)").alias("version"))
            .agg(F.array_sort(F.collect_list(F.shiftleft(start + F.col("first"), 32) + start + F.col("last") + SPAN))
                 .alias("ranges")).unionByName(later))


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.pmod(F.xxhash64(text_column), F.lit(1 << 24)).alias("version"))


def _cut(text: bytes, ranges: list[int]) -> tuple[bytes, int]:
    """``text`` without the ranges, and how many separate pieces were cut out."""
    parts, done, cuts = [], 0, 0
    for piece in ranges:
        start, stop = piece >> 32, piece & 0xFFFFFFFF
        if start > done or not cuts:
            parts.append(text[done:start])
            cuts += 1
        done = max(done, stop)
    return b"".join([*parts, text[done:]]), cuts


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   digest_only: bool = False, frequent: int = FREQUENT) -> DataFrame:
    """Remove every byte covered by a ``SPAN``-byte string that also starts in a document
    with a smaller id.

    Strings are judged on the input, whatever is removed elsewhere, and never run from
    one document into another. Returns the id, n_bytes, n_removed, n_spans (maximal
    removed runs) and ``kept``, the remaining bytes, or with ``digest_only`` their
    SHA-256. Null counts as empty. Rows that share an id remove nothing from each other;
    rows without an id stay whole and remove nothing. Other columns are ignored.
    ``frequent`` changes how the work is spread, not the result.
    """
    name = "kept_sha256" if digest_only else "kept"
    rows = _rows(docs, id_column, text_column)
    ranges = repeated_ranges(docs, id_column, text_column, frequent)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            packed = [zlib.compress((text or "").encode()) for text in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(packed, pa.binary()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                raw = zlib.decompress(text)
                kept, cuts = _cut(raw, found or [])
                out.append((len(raw), len(raw) - len(kept), cuts,
                            hashlib.sha256(kept).hexdigest() if digest_only else kept))
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c) for c in columns)],
                                             [id_column, "n_bytes", "n_removed", "n_spans", name])

    # Whole texts travel to their ranges compressed.
    packed = rows.mapInArrow(pack, "id bigint, text binary, version bigint")
    return packed.join(ranges, ["id", "version"], "left").select("id", "text", "ranges").mapInArrow(
        cut, f"`{id_column}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
             f"{name} {'string' if digest_only else 'binary'}")


def dedup_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without the strings of earlier ones."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"), digest_only=True)
