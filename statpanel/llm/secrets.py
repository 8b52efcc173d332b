"""Find credentials in texts: by their surroundings, and by the structure they decode to."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.spans import Span, find_spans

SURE_KINDS = ["assign", "access", "hex"]
KINDS = [*SURE_KINDS, "key", "signed"]

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# Runs long enough to hold an encoded key: hex, or base64 in lines, or dotted base64url.
HEX_RUN = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}")
# Lines may be indented, or their breaks written as escapes, as in JSON or settings files.
LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
LINE_START = r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nr])|(?<=\\n))"
BASE64_RUN = re.compile(rf"{LINE_START}[A-Za-z0-9+/_-]{{40,}}(?:{LINE_BREAK}(?!-----)[A-Za-z0-9+/_-]+)*={{0,2}}")
BETWEEN_LETTERS = r"(?:\\[rn]|[ \t\r\n])"
# What a line starts with if it starts a key: the first bytes of a DER sequence or of OpenSSH's mark.
KEY_LINE = re.compile(rf"{LINE_START}(?:M[A-P]|b3BlbnNzaC1r)")
DOTTED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
OPENSSH_MARK = b"openssh-key-v1\0"


def sure_secrets(text: str) -> list[Span]:
    """Assigned values of 6 characters or more, access keys of 20 or more, long hex strings."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) parts that fill ``data`` exactly, or None if lengths don't fit."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width]), at + width
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def _value_size(data: bytes) -> int:
    """Bytes of the DER value that ``data`` starts with, as its length says."""
    width = data[1] & 0x7F if len(data) > 1 and data[1] & 0x80 else 0
    return 2 + width + (int.from_bytes(data[2:2 + width]) if width else int.from_bytes(data[1:2]))


def private_key_size(data: bytes) -> int:
    """How many bytes of ``data`` are a private key at its start, with every nested length right; else 0.

    Known are the OpenSSH format (length-prefixed strings after its mark) and DER: one
    sequence that starts with a small version number, followed by the numbers of an RSA
    or DSA key, the octets of an elliptic-curve key, or an algorithm and wrapped octets.
    """
    if data.startswith(OPENSSH_MARK):
        # Three strings, the number of keys, each public key, and all private ones together.
        at, strings, wanted = len(OPENSSH_MARK), 0, 3
        while strings < wanted:
            size = int.from_bytes(data[at:at + 4])
            if at + 4 > len(data) or at + 4 + size > len(data):
                return len(data) if strings >= 3 else 0
            at, strings = at + 4 + size, strings + 1
            if strings == 3:
                wanted += int.from_bytes(data[at:at + 4]) + 1
                at += 4
        return at
    size = _value_size(data)
    if data[:1] != b"\x30" or size > len(data):
        return 0
    outer = _der_parts(data[:size])
    inner = _der_parts(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2 or inner[0][0] != 0x02 or len(inner[0][1]) != 1 or inner[0][1][0] > 3:
        return 0
    tags = [tag for tag, _ in inner[1:]]
    if tags[0] == 0x30:
        known = len(tags) > 1 and tags[1] == 0x04 and bool(_der_parts(inner[1][1]))
    else:
        known = tags[0] == 0x04 or len(tags) >= 5 and set(tags[:5]) == {0x02}
    return size if known else 0


def _unbase64(text: str) -> bytes:
    text = re.sub(rf"{BETWEEN_LETTERS}|=", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _encoded_keys(run: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key in lines of base64. A key starts a line, and ends where
    its structure does, whatever follows."""
    done = 0
    for line in KEY_LINE.finditer(run):
        start = line.start()
        # The first bytes say how long a key would be; line breaks add to its text.
        head = _unbase64(run[start:start + 24])
        if start < done or head[:1] == b"\x30" and b"\x02\x01" not in head[2:8]:
            continue
        # Breaks and indentation may take twice as much room as the letters.
        rest = run[start:start + 4 * _value_size(head) + 8] if head[:1] == b"\x30" else run[start:]
        letters = re.sub(rf"{BETWEEN_LETTERS}|=", "", rest)
        size = private_key_size(_unbase64(letters[:-1] if len(letters) % 4 == 1 else letters))
        if size:
            encoded = re.compile(rf"(?:{BETWEEN_LETTERS}*[A-Za-z0-9+/_-]){{{(4 * size + 2) // 3}}}={{0,2}}")
            done = start + encoded.match(rest).end()
            yield start, done


def is_signed_token(head: str, body: str) -> bool:
    """Does the head decode to an object that names its algorithm, and the body to an object?"""
    try:
        head, body = (json.loads(_unbase64(part)) for part in (head, body))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def decoded_secrets(text: str) -> list[Span]:
    """Strings that decode to a private key or a signed token."""
    found = [(m.start(), m.end(), "signed") for m in DOTTED.finditer(text) if is_signed_token(m[1], m[2])]
    found += [(m.start() + start, m.start() + end, "key") for m in BASE64_RUN.finditer(text)
              for start, end in _encoded_keys(m[0])]
    return found + [(m.start(), m.start() + 2 * size, "key") for m in HEX_RUN.finditer(text)
                    if (size := private_key_size(bytes.fromhex(m[0][:len(m[0]) // 2 * 2])))]


def _find(texts: pa.Array) -> Iterator[tuple[list[Span], list[Span]]]:
    for text in texts.to_pylist():
        yield (sure_secrets(text), decoded_secrets(text)) if text else ([], [])


def scan_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Credentials in every whole text.

    Sure ones are values assigned to a telling name, access keys, and hex strings of 24
    digits or more. Other base64 or hex strings are reported only if they decode to a
    private key with consistent lengths, or to a signed token with a readable header.
    Returns the id, n_assign, n_access, n_hex, and ``sure_spans`` and ``spans`` as
    ``kind:start:end``. Null and empty texts hold none; repeated rows and null ids are
    scanned one by one; other columns are ignored.
    """
    return find_spans(docs, _find, KINDS, SURE_KINDS, id_column, text_column)


def scan_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, with a digest of the sure ones."""
    found = scan_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("sure_spans", 256).alias("base_sha256"), "spans")
