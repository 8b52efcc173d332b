"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

Words are encoded by guessing and checking. A greedy longest match proposes the tokens
of every new word. The proposal is the true encoding exactly when no merge crosses the
border of two neighbouring tokens, which one vectorised check decides for all pairs at
once. Only the words that fail are merged step by step, many of them together.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statpanel.llm.buffers import pieces

VOCABULARY_FILE = "byte_bpe_50k.json"
# The vocabulary's published split of a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MEMO_WORDS = 200_000
LONG_WORD = 100
WORDS_TOGETHER = 2048
NEVER = 2**31 - 1


def byte_letters() -> dict[int, str]:
    """The printable letter that the vocabulary file writes for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for one byte-level vocabulary file (its text, as JSON)."""

    def __init__(self, vocabulary_json: str) -> None:
        spec = json.loads(vocabulary_json)
        ids = spec["model"]["vocab"]
        self.letters = byte_letters()
        byte_of = {letter: b for b, letter in self.letters.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.as_text = [str(i) for i in range(size)]
        self.bytes_of = dict(zip(self.as_text, self.token_bytes, strict=True)) | {"": b""}
        self.byte_id = [ids[self.letters[b]] for b in range(256)]

        # Each token's two parts and the step at which merging makes it.
        self.left = np.full(size, -1, np.int32)
        self.right = np.full(size, -1, np.int32)
        self.made = np.full(size, -1, np.int32)
        self.merges: dict[tuple[int, int], int] = {}
        self.wholes: list[int] = []
        for step, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[a], ids[b], ids[a + b]
            self.merges[a, b] = step
            self.wholes.append(whole)
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = a, b, step
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.merge_keys = keys[order]
        self.merge_steps = np.array([*self.merges.values()], np.int32)[order]
        self.whole_of = np.array(self.wholes, np.int32)
        # Tokens of bytes and steps of pairs of bytes; 256 stands for the end of a word.
        self.byte_tokens = np.array([*self.byte_id, -1], np.int32)
        self.byte_steps = self.step_of(self.byte_tokens[:, None], self.byte_tokens[None, :])

        self.matcher = ahocorasick.Automaton()
        for token, i in ids.items():
            if token not in self.special:
                self.matcher.add_word(token, i)
        self.matcher.make_automaton()
        self.lengths = np.array([len(t) for t in self.token_bytes])
        self.translate = str.maketrans({chr(b): letter for b, letter in self.letters.items()} | {"\xff": "\n"})
        self.words = regex.compile(WORD_PATTERN)
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.special_text = {name: str(i) for name, i in self.special.items()}
        self.memo: dict[str, str] = dict(self.special_text)

    def step_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The step that merges each pair of tokens, or ``NEVER``."""
        keys = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
        return np.where(self.merge_keys[at] == keys, self.merge_steps[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens: does merging leave their border alone?

        Goes back in time from the finished tokens: the younger of the two pieces at
        the border is undone into its part there, until both are single bytes. The
        border breaks if the two pieces merge before either is used up by its own
        token. On a tie the pair further left goes first.
        """
        fine = np.ones(len(a), bool)
        a, b, at = a.copy(), b.copy(), np.arange(len(a))
        until_a, until_b = np.full(len(a), NEVER, np.int32), np.full(len(a), NEVER, np.int32)
        while len(at):
            step = self.step_of(a, b)
            broken = (step < until_a) & (step <= until_b) & (step < NEVER)
            fine[at[broken]] = False
            made_a, made_b = self.made[a], self.made[b]
            going = ~broken & ((made_a >= 0) | (made_b >= 0))
            undo_a = made_a > made_b
            until_a = np.where(undo_a, made_a, until_a)[going]
            until_b = np.where(undo_a, until_b, made_b)[going]
            a, b, at = (np.where(undo_a, self.right[a], a)[going],
                        np.where(undo_a, b, self.left[b])[going], at[going])
        return fine

    def merge_exactly(self, words: list[bytes]) -> list[list[int]]:
        """Apply the merges to each word one by one, earliest step first, then leftmost.

        Words of similar length are merged together, one row of an array for each. A
        round merges one pair of every row, so rows stay equally wide until they are done.
        """
        out: list[list[int]] = [[]] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        while order and len(words[order[-1]]) > LONG_WORD:
            i = order.pop()
            out[i] = self.merge_long(words[i])
        for start in range(0, len(order), WORDS_TOGETHER):
            rows = np.array(order[start:start + WORDS_TOGETHER])
            lengths = np.array([len(words[i]) for i in rows])
            letters = np.full((len(rows), lengths.max() + 1), 256)
            letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.frombuffer(
                b"".join([words[i] for i in rows]), np.uint8)
            tokens, steps = self.byte_tokens[letters], self.byte_steps[letters[:, :-1], letters[:, 1:]]
            while len(rows):
                at = steps.argmin(axis=1)
                step = steps[np.arange(len(rows)), at]
                done = step == NEVER
                for i, found, n in zip(rows[done].tolist(), tokens[done].tolist(), lengths[done].tolist()):
                    out[i] = found[:n]
                rows, lengths, tokens, steps, at, step = (
                    x[~done] for x in (rows, lengths - 1, tokens, steps, at, step))
                n, width = steps.shape
                # The pair becomes one token, which has new neighbours.
                tokens = tokens[np.arange(width + 1) != at[:, None] + 1].reshape(n, width)
                steps = steps[np.arange(width) != at[:, None]].reshape(n, width - 1)
                row, whole = np.arange(n), self.whole_of[step]
                tokens[row, at] = whole
                steps[row, at] = self.step_of(whole, tokens[row, at + 1])
                row, whole, at = row[at > 0], whole[at > 0], at[at > 0]
                steps[row, at - 1] = self.step_of(tokens[row, at - 1], whole)
        return out

    def merge_long(self, word: bytes) -> list[int]:
        """The same for one word with a queue, whose cost grows little faster than the word."""
        tokens: list[int] = [self.byte_id[b] for b in word]
        n, step_of = len(tokens), self.merges.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(step, i, *pair) for i, pair in enumerate(pairwise(tokens))
                 if (step := step_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            step, i, a, b = heapq.heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j] = self.wholes[step], -1
            after[i] = k = after[j]
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n:
                    before[right] = left
                    pair = tokens[left], tokens[right]
                    if (step := step_of(pair)) is not None:
                        heapq.heappush(queue, (step, left, *pair))
        return [t for t in tokens if t >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each distinct, non-empty word."""
        raw = [w.encode() for w in words]
        # UTF-8 has no byte 255. It parts the words as a line break, which is no letter of the
        # vocabulary, so no match runs across words.
        spelled = b"\xff".join(raw).decode("latin-1").translate(self.translate)
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long(spelled)), np.int64)
        last, ids = found[::2], found[1::2]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        stops = np.cumsum(lengths + 1)
        firsts = np.searchsorted(last, np.concatenate([[0], stops[:-1]]))
        bounds = np.append(firsts, len(ids))
        good = np.ones(len(words), bool)
        owner = np.repeat(np.arange(len(words)), np.diff(bounds))
        covered = np.bincount(owner, self.lengths[ids], len(words))
        good &= covered == lengths
        pair = np.flatnonzero(owner[1:] == owner[:-1]) if len(owner) > 1 else np.zeros(0, np.int64)
        good[owner[pair[~self.compatible(ids[pair].astype(np.int32),
                                         ids[pair + 1].astype(np.int32))]]] = False
        listed, bounds = ids.tolist(), bounds.tolist()
        merged = iter(self.merge_exactly([raw[i] for i in np.flatnonzero(~good)]))
        return [listed[bounds[i]:bounds[i + 1]] if ok else next(merged) for i, ok in enumerate(good.tolist())]

    def encode_texts(self, texts: list[str]) -> list[tuple[int, str]]:
        """Each text's number of tokens and its token ids in decimal, joined by commas."""
        split, names = self.split_special, self.special
        cut = []
        for text in texts:
            words: list[str] = []
            if split and any(name in text for name in names):
                for part in split.split(text):
                    words += [part] if part in names else self.words.findall(part)
            else:
                words = self.words.findall(text)
            cut.append(words)
        memo, used = self.memo, set(chain.from_iterable(cut))
        if len(memo) > MEMO_WORDS:
            # Frequent words are most likely among these too, so they aren't encoded again.
            memo = self.memo = {w: memo[w] for w in used & memo.keys()} | self.special_text
        new = list(used.difference(memo))
        text_of = self.as_text
        for word, ids in zip(new, self.encode_words(new) if new else [], strict=True):
            memo[word] = ",".join([text_of[i] for i in ids])
        coded = [",".join(map(memo.__getitem__, words)) for words in cut]
        return [(ids.count(",") + 1 if ids else 0, ids) for ids in coded]

    def decode(self, ids: str) -> str:
        """The text of comma-joined token ids; broken UTF-8 becomes the replacement mark."""
        return b"".join(map(self.bytes_of.__getitem__, ids.split(","))).decode("utf-8", "replace")


@cache
def codec(vocabulary_json: str) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(vocabulary_json)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
              encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_json: str, id_column: str = "doc_id",
                     text_column: str = "text",
                     results: tuple[str, ...] = ("token_ids", "decoded")) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id, n_tokens and the chosen ``results``: token_ids (in decimal, joined by
    commas), decoded (the text that they give), ids_sha256 and decoded_sha256 (digests of
    these two). A null text counts as empty: no tokens and an empty text. Repeated rows
    and null ids are kept one for one; other columns are ignored. A name of the
    vocabulary's special tokens inside a text is that token.
    """
    make: dict[str, Callable[[str, str], str]] = {
        "token_ids": lambda ids, text: ids,
        "decoded": lambda ids, text: text,
        "ids_sha256": lambda ids, text: hashlib.sha256(ids.encode()).hexdigest(),
        "decoded_sha256": lambda ids, text: hashlib.sha256(text.encode()).hexdigest(),
    }

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary_json)
        for batch in pieces(batches, "text"):
            coded = coder.encode_texts([t or "" for t in batch.column("text").to_pylist()])
            both = [(ids, coder.decode(ids)) for _, ids in coded]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([n for n, _ in coded], pa.int64()),
                 *(pa.array([make[r](*pair) for pair in both], pa.string()) for r in results)],
                [id_column, "n_tokens", *results])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_column}` {kind}, n_tokens bigint, "
                                   + ", ".join(f"{r} string" for r in results))


def encode_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return encode_documents(docs, read_vocabulary(), results=("ids_sha256", "decoded_sha256"))
