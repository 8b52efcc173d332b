"""Reading landed spreadsheet workbooks into a cell table, and listing sources.

Workbooks are zip archives of XML parts. They are read with Spark's binary
file source and taken apart into sheets, and each sheet is decoded by a task
with the standard library; only chosen sheets and columns leave the task.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ship this module's decoding code to Python workers with the task, so
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SCHEMA = "workbook string, sheet string, row int, col int, value string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
CELLS_AT_ONCE = 50_000
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """0-based column of a spreadsheet column name: A is 0, Z 25, AA 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _elements(stream: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """Finished elements of one kind, each forgotten before the next is read."""
    parents: list[ET.Element] = []
    for event, node in ET.iterparse(stream, ("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{_NS['m']}}}{tag}":
            yield node
            for parent in parents[-2:]:
                parent.clear()


def _packed(zf: zipfile.ZipFile, part: str) -> bytes:
    """A part of a workbook, compressed again block by block."""
    pack = zlib.compressobj(1)
    with zf.open(part) as stream:
        blocks = [pack.compress(block) for block in iter(lambda: stream.read(1 << 20), b"")]
    return b"".join([*blocks, pack.flush()])


class _Unpacked(io.RawIOBase):
    """Reads compressed bytes as a stream of the original ones."""

    def __init__(self, data: bytes):
        self.rest, self.unpack = data, zlib.decompressobj()

    def readable(self) -> bool:
        return True

    def readinto(self, target) -> int:
        some = self.unpack.decompress(self.rest, len(target))
        self.rest = self.unpack.unconsumed_tail
        target[:len(some)] = some
        return len(some)


def list_sheets(data: bytes, sheets: Sequence[str] | None = None) -> Iterator[tuple[str, bytes, bytes]]:
    """Title, cells and shared strings (both compressed) of every chosen sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        names = set(zf.namelist())
        shared = _packed(zf, "xl/sharedStrings.xml") if "xl/sharedStrings.xml" in names else b""
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).findall(f"{{{_PKG_REL_NS}}}Relationship"):
                target = rel.get("Target", "")
                rels[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        for sheet in ET.fromstring(zf.read("xl/workbook.xml")).findall("m:sheets/m:sheet", _NS):
            part = rels.get(sheet.get(f"{{{_REL_NS}}}id"))
            if part in names and (sheets is None or sheet.get("name") in sheets):
                yield sheet.get("name"), _packed(zf, part), shared


def decode_sheet(cells: bytes, shared: bytes, max_col: int | None = None) -> Iterator[tuple[int, int, str]]:
    """Yield (row, col, value) for every non-empty cell of a sheet, read incrementally.

    Shared strings, inline strings and plain values are read as stored text; rows and
    columns count from 0.
    """
    strings = [_text(si) for si in _elements(io.BufferedReader(_Unpacked(shared)), "si")] if shared else []
    for cell in _elements(io.BufferedReader(_Unpacked(cells)), "c"):
        m = _REF.match(cell.get("r", ""))
        if not m:
            continue
        col, row = column_index(m.group(1)), int(m.group(2)) - 1
        if max_col is not None and col >= max_col:
            continue
        kind = cell.get("t")
        node = cell.find("m:is" if kind == "inlineStr" else "m:v", _NS)
        value = None if node is None else _text(node) if kind == "inlineStr" else node.text
        if kind == "s" and value is not None:
            value = strings[int(value)]
        if value:
            yield row, col, value


def read_workbook_cells(spark: SparkSession, path: str, sheets: Sequence[str] | None = None,
                        max_col: int | None = None, pattern: str = "*.xlsx") -> DataFrame:
    """The cells of every workbook under ``path`` as one cell table.

    Workbooks are first taken apart into sheets, which stay compressed. These are dealt to
    tasks, and each is read cell by cell, so a sheet's size doesn't matter for memory.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    chosen = list(sheets) if sheets is not None else None

    def take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p, content in zip(batch["path"], batch["content"]):
                for title, cells, shared in list_sheets(bytes(content), chosen):
                    yield pd.DataFrame({"workbook": [p.rsplit("/", 1)[-1]], "sheet": [title], "cells": [cells],
                                        "shared": [shared]})

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, title, cells, shared in batch.itertuples(index=False):
                rows = decode_sheet(cells, shared, max_col)
                while some := list(islice(rows, CELLS_AT_ONCE)):
                    found = pd.DataFrame(some, columns=["row", "col", "value"]).astype({"row": "int32", "col": "int32"})
                    found.insert(0, "workbook", name)
                    found.insert(1, "sheet", title)
                    yield found

    parts = files.mapInPandas(take_apart, "workbook string, sheet string, cells binary, shared binary")
    # Dealt evenly: sheets are few and differ in size, which a split by name can't balance.
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return parts.repartition(tasks).mapInPandas(decode, CELL_SCHEMA)


def source_manifest(spark: SparkSession, path: str, catalogue: DataFrame, pattern: str = "*.xlsx") -> DataFrame:
    """Each catalogued source file that has landed under ``path``: size, publisher,
    licence, period and extraction time. Catalogue entries without a file are skipped.

    Only file metadata is listed; file contents are not read. ``catalogue`` has
    one row per file name with ``publisher``, ``licence`` and ``period``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                  .option("recursiveFileLookup", "true").load(path)
                  .select("path", F.col("length").alias("size_bytes"), "modificationTime"))
    files = files.withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))
    out = files.join(catalogue, "file_name", "inner")
    return out.select("file_name", "path", "size_bytes", "publisher", "licence", "period",
                      F.col("modificationTime").alias("landed_at"),
                      F.current_timestamp().alias("extracted_at"))
