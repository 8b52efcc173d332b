"""Marked passages of a text, as (start, end, kind) in code points, end exclusive."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statpanel.llm.buffers import pieces

Span = tuple[int, int, str]
# Takes a batch's text column; gives for each text the sure spans and the added ones.
Finder = Callable[[pa.Array], Iterator[tuple[list[Span], list[Span]]]]


def add_spans(sure: list[Span], more: list[Span]) -> list[Span]:
    """``sure`` and those of ``more`` that touch none of them nor an earlier one of ``more``."""
    taken, out, at, upto = sorted(sure), list(sure), 0, 0
    for span in sorted(more):
        while at < len(taken) and taken[at][0] < span[1]:
            upto = max(upto, taken[at][1])
            at += 1
        if span[0] >= upto:
            out.append(span)
            upto = span[1]
    return out


def as_text(spans: list[Span], kinds: list[str]) -> str:
    """``kind:start:end`` by start, then by the order of ``kinds``, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_spans(docs: DataFrame, finder: Finder, kinds: list[str], sure_kinds: list[str],
               id_column: str, text_column: str) -> DataFrame:
    """Per row: the id, how many sure spans of each kind (``n_<kind>``), and ``sure_spans``
    and ``spans`` (sure and added ones) as text."""
    names = [f"n_{kind}" for kind in sure_kinds]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = list(finder(batch.column("text")))
            counts = [Counter(kind for _, _, kind in sure) for sure, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([c[kind] for c in counts], pa.int64()) for kind in sure_kinds),
                 pa.array([as_text(sure, kinds) for sure, _ in found], pa.string()),
                 pa.array([as_text(add_spans(sure, more), kinds) for sure, more in found], pa.string())],
                [id_column, *names, "sure_spans", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = "".join(f"{name} bigint, " for name in names)
    return rows.mapInArrow(find, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, {counts}"
                                 "sure_spans string, spans string")


def replace_spans(docs: DataFrame, finder: Finder, text_column: str) -> DataFrame:
    """All columns of ``docs``, with each span in the text replaced by its kind, like ``<EMAIL>``.

    Spans that overlap are replaced together, by the kind of the first.
    """
    names = docs.columns
    at = names.index(text_column)

    def cover(text: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for start, end, kind in sorted(spans):
            if start >= done:
                parts += [text[done:start], f"<{kind.upper()}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, at):
            texts = [t if t is None or not (spans := add_spans(sure, more)) else cover(t, spans)
                     for t, (sure, more) in zip(batch.column(at).to_pylist(), finder(batch.column(at)),
                                                strict=True)]
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(replace, docs.schema)
