"""Keep web pages in WARC archives, and read archives back even where they are damaged."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.buffers import stored
from statpanel.session import run_dir

ARCHIVE_BYTES = 256 << 20
BLOCK_BYTES = 4 << 20
HEADER_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
PAGE_URN = "urn:page:"
COPY_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEXT_START = {True: re.compile(rb"\x1f\x8b\x08"), False: re.compile(rb"WARC/[0-9]\.[0-9]\r\n")}
HTTP_TYPE = "application/http"

RECORD_SCHEMA = pa.schema([
    ("path", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
RECORD_COLUMNS = ("path string, start bigint, stop bigint, problem string, record_type string, record_id string, "
                  "refers_to string, url string, payload_bytes bigint, payload_digest string, payload binary")


def sha1_base32(data: bytes) -> str:
    """A SHA-1 digest as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and plain path behind an address, also for tasks that have no Spark session."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))


def page_record(page: object, url: str | None, payload: bytes, length: int, digest: str,
                original: object, date: str) -> bytes:
    """One record: the page's answer with its payload, or a reference to the page that has the same."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n").encode()
    name = "" if page is None else page
    fields = [("WARC-Type", "response" if original is None else "revisit"),
              ("WARC-Record-ID", f"<{PAGE_URN}{name}>"), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", f"{HTTP_TYPE}; msgtype=response")]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    block = http + payload
    if original is not None:
        block = http
        fields += [("WARC-Refers-To", f"<{PAGE_URN}{original}>"), ("WARC-Profile", COPY_PROFILE)]
    fields += [("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every page as a record, and return the finished archives: path, records and bytes.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id keeps it, and the others are stored as revisits that refer to it. Each
    record is a gzip member of its own. A null payload is empty, a null address is left
    out, and characters that an address can't hold are percent-encoded. Repeated rows
    with the smallest id all keep their payload, and so do pages without an id.

    A task that runs again writes new files, and only those of the run that counts are
    listed, so archives are read by this list and not by what the folder holds.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("payload"), F.lit("")).cast("binary")
    rows = (pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("url"),
                         F.col(payload_column).alias("payload"))
            .select("page", "url", payload.alias("payload"))
            .withColumn("digest", F.unhex(F.sha1("payload"))))
    # Stored, so that its size is known and a short list of copied payloads is sent to the pages.
    copied = stored(rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                    .agg(F.min("page").alias("original"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "original"), "copied-payloads")
    rows = rows.join(copied, "digest", "left").select(
        "page", "url", "payload", "digest", F.expr("if(page > original, original, null)").alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        name, out, records = None, None, 0

        def finished() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "records": records, "bytes": size}])

        for batch in batches:
            for row in range(batch.num_rows):
                page, url, body, digest, original = (column[row].as_py() for column in batch.columns)
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{name}", compression=None)
                out.write(gzip.compress(page_record(page, url, body, len(body), base64.b32encode(digest).decode(),
                                                    original, date), 6, mtime=0))
                records += 1
                if out.tell() >= archive_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return stored(rows.mapInArrow(write, "path string, records bigint, bytes bigint"), "archive-list")


class _Blocks:
    """Any stretch of a file, which is read in blocks of a few megabytes."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size = file, file.size()
        self.start, self.data = 0, b""

    def at(self, start: int, length: int) -> bytes:
        if start < self.start or start + length > self.start + len(self.data):
            self.file.seek(start)
            self.start, self.data = start, self.file.read(max(length, BLOCK_BYTES))
        return self.data[start - self.start:start - self.start + length]


def _inflate(blocks: _Blocks, start: int) -> tuple[bytes, int]:
    """The contents of the gzip member at ``start``, checked against its checksum, and its end."""
    member, parts, at = zlib.decompressobj(31), [], start
    while not member.eof:
        some = blocks.at(at, 1 << 16)
        if not some:
            raise ValueError("cut off")
        parts.append(member.decompress(some))
        at += len(some)
    return b"".join(parts), at - len(member.unused_data)


def _digest_fits(stated: str | None, data: bytes) -> bool:
    """Whether a stated digest is right; those of other kinds than SHA-1 can't be told."""
    kind, _, value = (stated or "").partition(":")
    return kind.lower() != "sha1" or value.upper() in (sha1_base32(data), hashlib.sha1(data).hexdigest().upper())


def _parse(blocks: _Blocks, start: int) -> tuple[dict, int]:
    """The record at ``start`` and its end. ValueError if it isn't a record; a record whose
    digests are wrong comes with a ``problem``."""
    head = blocks.at(start, 1 << 12)
    if not NEXT_START[False].match(head):
        raise ValueError("no version line")
    if (size := head.find(b"\r\n\r\n")) < 0:
        size = blocks.at(start, HEADER_BYTES).find(b"\r\n\r\n")
    lines = blocks.at(start, max(size, 0)).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if size < 0 or not re.fullmatch("[0-9]{1,18}", length):
        raise ValueError("no length")
    body, stop = start + size + 4, start + size + 8 + int(length)
    if stop > blocks.size or blocks.at(stop - 4, 4) != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = blocks.at(body, int(length))
    kind, payload, full = fields.get("warc-type"), block, int(length)
    if fields.get("content-type", "").startswith(HTTP_TYPE):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,18})", http)
        full = int(stated[1]) if kind == "revisit" and stated else len(payload)
    digest = fields.get("warc-payload-digest")
    right = _digest_fits(fields.get("warc-block-digest"), block) and (kind == "revisit" or _digest_fits(digest, payload))
    return {"problem": None if right else "wrong digest", "record_type": kind,
            "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "url": fields.get("warc-target-uri"), "payload_bytes": full,
            "payload_digest": digest.rpartition(":")[2] if digest else sha1_base32(payload),
            "payload": None if kind == "revisit" else payload}, stop


def _records_at(blocks: _Blocks, start: int, zipped: bool) -> tuple[list[dict], int]:
    """The records that begin at ``start``: one, or all of a gzip member."""
    if not zipped:
        record, stop = _parse(blocks, start)
        return [record], stop
    data, stop = _inflate(blocks, start)
    inner, at, records = _Blocks(pa.BufferReader(data)), 0, []
    while at < len(data):
        record, at = _parse(inner, at)
        records.append(record)
    return records, stop


def salvage(file: pa.NativeFile, zipped: bool) -> Iterator[dict]:
    """All sound records of an archive, and between them the byte ranges that hold none.

    After a failed check the reader looks for the next place where a record starts and is
    sound, be it inside the range that the failed record claimed, and goes on from there.
    What lies between is reported as one gap with the first problem met.
    """
    blocks, at, gap = _Blocks(file), 0, None
    while at < blocks.size:
        try:
            records, stop = _records_at(blocks, at, zipped)
            problem = next((r["problem"] for r in records if r["problem"]), None)
            if problem and not zipped:  # The stated length may be wrong too.
                stop = _next_start(blocks, at + 1, zipped)
        except (ValueError, zlib.error) as error:
            records, stop = [], _next_start(blocks, at + 1, zipped)
            problem = "damaged member" if isinstance(error, zlib.error) else str(error)
        if problem:
            gap = gap or (at, problem)
        else:
            if gap:
                yield {"start": gap[0], "stop": at, "problem": gap[1]}
                gap = None
            for record in records:
                yield {"start": at, "stop": stop, **record}
        at = stop
    if gap:
        yield {"start": gap[0], "stop": blocks.size, "problem": gap[1]}


def _next_start(blocks: _Blocks, at: int, zipped: bool) -> int:
    """The next place that looks like the start of a record, or the end of the file."""
    while at < blocks.size:
        some = blocks.at(at, 1 << 16)
        if found := NEXT_START[zipped].search(some):
            return at + found.start()
        at += max(1, len(some) - 9)
    return blocks.size


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives whose addresses are in the column ``path``.

    A sound record has a null ``problem``, its byte range (that of its gzip member) in
    ``start`` and ``stop``, record_type, record_id, refers_to, url, payload_bytes,
    payload_digest and, if ``payloads``, the payload. A revisit has no payload but states
    the size and digest of the full one. A damaged range gives one row with only path,
    start, stop and problem. Names that end in ``.gz`` are read as gzip members, others as
    plain records. Empty archives, null paths and an empty list give no rows; a path listed
    twice is read twice. An archive is read by one task, which holds a record at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in filter(None, batch.column(0).to_pylist()):
                files, name = open_folder(path)
                with files.open_input_file(name) as file:
                    rows, held = [], 0
                    for row in salvage(file, path.endswith(".gz")):
                        held += 500 + len(row.get("payload") or b"") * payloads
                        rows.append({"path": path, **row, **({} if payloads else {"payload": None})})
                        if held >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return archives.select("path").mapInArrow(read, RECORD_COLUMNS)


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all crawled pages, and list what the archives hold for each page."""
    archives = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), run_dir(spark, "web-archives"))
    # One task an archive: the list is too short for Spark to split it by size.
    records = read_archives(archives.repartition(max(1, archives.count())), payloads=False)
    page = F.regexp_extract("record_id", f"{PAGE_URN}([0-9-]+)", 1)
    original = F.regexp_extract("refers_to", f"{PAGE_URN}([0-9-]+)", 1)
    return records.where("problem IS NULL").select(
        F.when(page != "", page).cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(original != "", original).cast("long").alias("refers_to"))
