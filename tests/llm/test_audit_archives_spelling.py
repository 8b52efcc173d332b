"""Filter audit, web archives and spelling variants against plain re-computations.

All texts, pages and damaged archives here are made up for the tests.
"""

import base64
import gzip
import hashlib
import io
import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from statpanel.llm import filter_audit, spelling, web_archives

WORDS = "harbour ledger copper window Étude straße river stone paper market".split()


def prose(seed, size):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(200)) for _ in range(size))


@pytest.fixture(scope="module")
def documents():
    """doc_id, text, lang: copies across languages, repeated rows, nulls, blanks and a long text."""
    return [(1, prose(1, 250), "en"), (2, prose(1, 250), "de"), (3, None, "en"), (4, "", None), (5, " \t\n", "en"),
            (6, prose(2, 250) + " $", "en"), (7, "SHOUT " * 250, "en"), (8, prose(3, 30000), "de"),
            (9, prose(1, 250), "en"), (9, prose(1, 250), "en"), (1, prose(1, 250), "en"), (None, prose(1, 250), "en"),
            (10, "a|b", ""), (11, "word " * 99, "fr"), (12, prose(1, 250), "de")]


@pytest.fixture(scope="module")
def docs(spark, documents):
    rows = [(i, t, p, "clash") for i, t, p in documents]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, part string").repartition(3)


def test_removal_ranks_equal_running_the_filters(spark, docs, documents):
    labels = [(1, True, None), (2, True, True), (9, False, True), (9, True, True), (7, False, True), (99, True, True)]
    marked = {1: (1, 0), 2: (1, 1), 9: (1, 1), 7: (0, 1)}
    ids = {}
    for i, text, _ in documents:
        if i is not None:
            ids[text or ""] = min(i, ids.get(text or "", i))
    rows = []
    for i, text, part in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": i is not None and ids[text] < i}
        rows.append((part or "", {f for f in fails if fails[f]}, marked.get(i, (0, 0))))
    expected, total = {}, Counter()
    for part in {p for p, _, _ in rows}:
        mine = [(f, m) for p, f, m in rows if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [m for f, m in left if name in f]
                left = [(f, m) for f, m in left if name not in f]
                total[part, name] += len(gone)
                expected[part, order, step] = [
                    len(left), len(gone), sum(name in f for f, _ in mine) - len(gone),
                    sum(f == {name} for f, _ in mine), sum(m[0] for m in gone), sum(m[1] for m in gone)]
    table = spark.createDataFrame(labels, "doc_id bigint, good boolean, toxic boolean")
    found = filter_audit.audit_filters(docs, table, ["good", "toxic"]).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == {
        key: [*counts, total[key[0], key[1][key[2] - 1]]] for key, counts in expected.items()}
    assert len(found) == len(expected)
    assert filter_audit.audit_filters(docs.limit(0), table, ["good"]).count() == 0
    assert filter_audit.audit_filters(docs, table.limit(0), ["good"]).agg(F.sum("good_lost")).first()[0] == 0


def test_archived_pages_come_back(spark, tmp_path):
    pages = [(3, "http://a.example/ü 1\r\nX: y", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example/", None),
             (4, "x", ""), (5, "x", "long " * 500000), (6, "x", "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
             (None, "x", "<p>é</p>"), (3, "again", "<p>é</p>")]
    table = spark.createDataFrame([(i, u, h, "clash") for i, u, h in pages],
                                  "page_id bigint, url string, html string, payload string").repartition(3)
    for least in (0, 5):
        archives = web_archives.write_archives(table, f"file://{tmp_path}/a{least}", min_bytes=least, archive_bytes=2000)
        found = web_archives.read_archives(archives).collect()
        assert all(r.problem is None for r in found) and len(found) == len(pages)
        expected = []
        for i, _, html in pages:
            raw = (html or "").encode()
            first = min(j for j, _, other in pages if j is not None and (other or "") == (html or ""))
            copy = i is not None and i > first and len(raw) >= least
            expected.append((str(i or ""), len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                             "revisit" if copy else "response", str(first) if copy else None, None if copy else raw))
        name = len(web_archives.PAGE_URN)
        assert sorted(map(str, expected)) == sorted(str((
            r.record_id[name:], r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and r.refers_to[name:],
            None if r.payload is None else bytes(r.payload))) for r in found)
    assert {r.url for r in found} >= {None, "http://a.example/%C3%BC%201%0D%0AX:%20y"}
    assert web_archives.read_archives(web_archives.write_archives(table.limit(0), f"{tmp_path}/none")).count() == 0


@pytest.mark.parametrize("zipped", [True, False])
def test_later_records_survive_damage(zipped):
    def record(i):
        text = random.Random(i).randbytes(3000).hex().encode()
        raw = web_archives.page_record(i, "u", text, len(text), web_archives.sha1_base32(text), None, "2020-01-01T00:00:00Z")
        return gzip.compress(raw) if zipped else raw

    def read(raw):
        found = list(web_archives.salvage(pa.BufferReader(raw), zipped))
        ranges = [(r["start"], r["stop"]) for r in found]
        assert [0, *(b for _, b in ranges)] == [*(a for a, _ in ranges), len(raw)]
        return [int(r["record_id"].rpartition(":")[2]) if not r.get("problem") else None for r in found]

    parts = [record(i) for i in range(5)]
    assert read(b"".join(parts)) == [0, 1, 2, 3, 4]
    assert read(b"") == []
    pick = random.Random(5)
    for _ in range(60):
        hurt = bytearray(parts[2])
        at = pick.choice([0, pick.randrange(10, len(hurt) - 4)])  # The time in a gzip header may be anything.
        hurt[at:at + 3] = bytes(b ^ 0x55 for b in hurt[at:at + 3])
        found = read(b"".join([*parts[:2], bytes(hurt), *parts[3:]]))
        # A changed field that no digest covers, such as the date, leaves the record sound.
        assert found[:2] == [0, 1] and found[-2:] == [3, 4] and (not zipped or found == [0, 1, None, 3, 4])
    assert read(b"".join([parts[0], b"junk" * 50000, parts[1], parts[2][:-900]])) == [0, None, 1, None]
    assert read(b"".join([parts[0], parts[1][:1500], parts[2]])) == [0, None, 2]
    if not zipped:
        # The length of record 1 made to end where record 2 does.
        length = int(re.search(rb"\r\nContent-Length: ([0-9]+)\r\n\r\nHTTP", parts[1])[1])
        wrong = parts[1].replace(b": %d\r\n\r\nHTTP" % length, b": %d\r\n\r\nHTTP" % (length + len(parts[2]) + 1))
        assert read(b"".join([parts[0], wrong, b" " * (len(parts[1]) + 1 - len(wrong)), parts[2], parts[3]]))[-2:] == [2, 3]
    else:
        together = gzip.compress(b"".join(gzip.decompress(p) for p in parts[:2]))
        assert len(list(web_archives.salvage(io_reader(together), True))) == 2


def io_reader(raw):
    return pa.PythonFile(io.BytesIO(raw), mode="r")


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def test_spelling_variants_equal_all_pairs(spark):
    pick = random.Random(3)
    words = {"harbour": 700, "harbor": 130, "habor": 60, "harbxr": 20, "harbxrs": 4, "études": 50, "étude": 50,
             "ÉTUDES": 7, "etudes": 10, "paperé": 5, "paper×": 25, "zz" * 4000: 9, "zz" * 4000 + "a": 50}
    for _ in range(300):
        words["".join(pick.choice("abcé") for _ in range(pick.randrange(5, 9)))] = pick.randrange(3, 60)
    texts = [None, "", "ab 12"] + [f"{word.upper() if word.isascii() and i % 2 else word}{i % 10} "
                                   for word, n in words.items() for i in range(n)]
    pick.shuffle(texts)
    texts = [*texts[:50], "".join(t or "" for t in texts[50:])]
    counts = Counter(w.encode().lower().decode() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((-m, w) for w, m in counts.items() if one_edit_apart(word, w))
        forms[word] = near[word][0][1] if near[word] and -near[word][0][0] >= 5 * n else None
    expected = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    table = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    found = spelling.group_variants(table).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert any(r.root not in (r.word, r.form) for r in found)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_neighbourhoods_are_never_broadcast(spark):
    words = spark.createDataFrame([("harbour", 9), ("harbor", 5)], "word string, n bigint")
    near = spelling.near_words(words)
    assert "SortMergeJoin [key" in near._jdf.queryExecution().executedPlan().toString()
    assert near.count() == 2
