"""How the tokens of two tokenizers line up on the same texts.

Both tokenizers cut the same bytes (a space and the text). Where a token of
one ends together with a token of the other, the two are linked and the text is
cut into groups: the smallest runs of tokens that cover the same bytes on both
sides. Links are found in lockstep: one vector of positions holds the next pair
of tokens of every document in a block (and of every stretch of a long one),
and each step moves all of them at once.

A first pass over the corpus writes each document's groups and linked pairs. How
often a pair is linked corpus-wide then comes from a sum over that table. Two
tokens can only end together if the bytes of one are a suffix of the other's, so
the possible pairs, and with them the table of counts that goes to every worker,
are bounded by the two vocabularies (about half a million for 50,000 and 32,000
tokens) whatever the corpus.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowwatch.llm.tables import written

#: Characters with the Unicode property White_Space: all that Python takes for space but four separators.
WHITE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")
#: A word is a space, all up to the next space that has no other white space around it: no token reaches into the next word.
INNER = WHITE.replace(" ", "")
WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:[{INNER}][{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+")
#: Texts aligned together, in characters; a longer text is aligned by itself.
BLOCK = 1 << 21
#: Bytes that one position of the lockstep vector covers at most.
STRETCH = 512
#: How byte-level tokenizers cut a text into pieces that are encoded one by one.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelTokens:
    """A byte-level tokenizer file; ``token_bytes`` lists the bytes of each token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        pre, vocabulary = settings["pre_tokenizer"] or {}, settings["model"]["vocab"]
        if settings["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        special = {t["content"] for t in settings["added_tokens"]}
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        shown = plain + [b for b in range(256) if b not in set(plain)]
        # Bytes without a visible character of their own are shown as the characters from 256 on.
        byte_of = {chr(b if k < len(plain) else 256 + k - len(plain)): b for k, b in enumerate(shown)}
        self.token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for name, i in vocabulary.items():
            if name not in special:
                self.token_bytes[i] = bytes(map(byte_of.__getitem__, name))
        merged = [m.split(" ") if isinstance(m, str) else m for m in settings["model"]["merges"]]
        if [vocabulary[x + y] for x, y in merged] != sorted(vocabulary[x + y] for x, y in merged):
            raise ValueError(f"{path} does not number its tokens in the order of its merges")
        ranks = {x: i for i, x in enumerate(self.token_bytes) if x}
        self.model = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word with a space before it."""
        return [self.model.encode_ordinary(" " + x) for x in words]


class SentencePieceTokens:
    """A SentencePiece model that puts a space before a text; ``token_bytes`` as above."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(re.search("[^▁]▁", x) for x in names):
            raise ValueError(f"{path} has tokens that reach across words")
        self.token_bytes = [
            bytes([int(x[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i) else x.replace("▁", " ").encode()
            for i, x in enumerate(names)
        ]

    def encode(self, words: list[str]) -> list[list[int]]:
        """Tokens of each word with a space before it."""
        space = self.model.piece_to_id("▁")
        return [ids or [space] for ids in self.model.encode(words, num_threads=1)]


class TokenStore:
    """One tokenizer's tokens of numbered words, in one array."""

    def __init__(self, tokenizer: ByteLevelTokens | SentencePieceTokens):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.ids, self.start = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, words: list[str]) -> list[bool]:
        """Append words; tells which of them the tokens don't give back whole."""
        found = self.tokenizer.encode(words)
        ends = self.start[-1] + np.cumsum([len(x) for x in found])
        self.start = np.concatenate((self.start, ends))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32)))
        token_bytes = self.tokenizer.token_bytes
        if b"".join(map(token_bytes.__getitem__, chain.from_iterable(found))) == " ".join(["", *words]).encode():
            return [False] * len(words)
        return [b"".join([token_bytes[i] for i in ids]) != b" " + word.encode() for ids, word in zip(found, words, strict=True)]

    def of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a row of words, and how many come before each word."""
        start, size = self.start[numbers], self.start[numbers + 1] - self.start[numbers]
        before = np.concatenate(([0], np.cumsum(size)))
        return self.ids[np.repeat(start - before[:-1], size) + np.arange(before[-1])], before


def possible_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Sorted keys ``a_id * len(b) + b_id`` of all pairs of tokens that can end together."""

    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, x in enumerate(tokens):
            if x:
                found.setdefault(x, []).append(i)
        return found

    in_a, in_b = by_bytes(a), by_bytes(b)
    keys = {i * len(b) + j for x, i in ((x[k:], i) for i, x in enumerate(a) for k in range(len(x))) for j in in_b.get(x, ())}
    keys |= {i * len(b) + j for x, j in ((x[k:], j) for j, x in enumerate(b) for k in range(len(x))) for i in in_a.get(x, ())}
    return np.array(sorted(keys), np.int64)


def ends_together(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ascending offsets ``a`` are also in ``b``, and the reverse, as two masks.

    ``starts`` are ascending offsets from which separate stretches are merged,
    all in lockstep. Stretches that are through leave the vector.
    """
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    i, j = np.searchsorted(a, starts, "right"), np.searchsorted(b, starts, "right")
    last_i, last_j = np.append(i[1:], len(a)), np.append(j[1:], len(b))
    while True:
        live = (i < last_i) & (j < last_j)
        if not live.all():
            i, j, last_i, last_j = i[live], j[live], last_i[live], last_j[live]
        if not len(i):
            return cut_a, cut_b
        x, y = a[i], b[j]
        same = x == y
        cut_a[i[same]] = True
        cut_b[j[same]] = True
        i, j = i + (x <= y), j + (y <= x)


@dataclass
class Aligned:
    """A block of documents: token ids of both sides, which of them end a group, and the tokens before each document."""

    a: np.ndarray
    b: np.ndarray
    cut_a: np.ndarray
    cut_b: np.ndarray
    first_a: np.ndarray
    first_b: np.ndarray


class Aligner:
    """Aligns blocks of texts; made once in each task. It remembers the tokens of up to ``limit`` words."""

    def __init__(self, a_path: str, b_path: str, limit: int = 400_000):
        self.a, self.b, self.limit = TokenStore(ByteLevelTokens(a_path)), TokenStore(SentencePieceTokens(b_path)), limit
        self.size_a, self.size_b = (np.array([len(x) for x in t.tokenizer.token_bytes], np.int64) for t in (self.a, self.b))
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.lost, self.edged = np.zeros(0, bool), np.zeros(0, bool)
        self.a.clear()
        self.b.clear()

    def numbered(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.lost = np.concatenate((self.lost, np.logical_or(self.a.add(new), self.b.add(new))))
            self.edged = np.concatenate((self.edged, [not x or x[0] in WHITE or x[-1] in WHITE for x in new]))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def align(self, texts: list[str | None]) -> Aligned:
        """Groups of each text; none where a tokenizer doesn't give back the text."""
        if len(self.known) > self.limit or len(self.a.ids) > 10 * self.limit:
            self.clear()
        apart = [x.split(" ") if x else [] for x in texts]
        ends = np.cumsum([len(x) for x in apart])
        words = np.split(self.numbered(list(chain.from_iterable(apart))), ends[:-1])
        for at, numbers in enumerate(words):
            if self.edged[numbers].any():
                words[at] = numbers = self.numbered([x[1:] for x in WORDS.findall(" " + texts[at])])
            if self.lost[numbers].any():
                words[at] = numbers[:0]
        numbers, first = np.concatenate(words), np.cumsum([0] + [len(x) for x in words])
        (a, before_a), (b, before_b) = self.a.of(numbers), self.b.of(numbers)
        first_a, first_b = before_a[first], before_b[first]
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        total = int(ends_a[-1]) if len(a) else 0
        documents = np.concatenate(([0], ends_a))[first_a[:-1]]
        starts = np.union1d(documents[documents < total], np.arange(0, total, STRETCH))
        return Aligned(a, b, *ends_together(ends_a, ends_b, starts), first_a, first_b)


class GroupText:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides, group after group."""

    def __init__(self, size: int):
        parts = np.array([b"%d%c" % (i, c) for c in b",|;" for i in range(size)])
        self.part, self.size = parts.view(np.uint8).reshape(len(parts), -1), size

    def of(self, x: Aligned) -> list[bytes]:
        """The groups of each document of a block."""
        ends_a, ends_b = np.flatnonzero(x.cut_a) + 1, np.flatnonzero(x.cut_b) + 1
        group_a, group_b = np.cumsum(x.cut_a) - x.cut_a, np.cumsum(x.cut_b) - x.cut_b
        line = np.empty(len(x.a) + len(x.b), np.int64)
        line[np.arange(len(x.a)) + np.concatenate(([0], ends_b))[group_a]] = x.a + self.size * x.cut_a
        line[np.arange(len(x.b)) + np.append(ends_a, 0)[group_b]] = x.b + 2 * self.size * x.cut_b
        characters = self.part[line]
        used = characters > 0
        ends = np.concatenate(([0], np.cumsum(used.sum(axis=1))))[x.first_a + x.first_b].tolist()
        text = characters[used].tobytes()
        return [text[i : max(i, j - 1)] for i, j in zip(ends[:-1], ends[1:], strict=True)]


def _blocks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are aligned together."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text or "") > BLOCK:
            yield start, at
            start, size = at, 0
        size += len(text or "") + 1
    if size:
        yield start, len(texts)


def token_groups(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ``groups``): the groups of each document as text, ids of the first tokenizer before those of the second.

    Texts that are null, empty or not given back whole by either tokenizer have
    empty groups. Every row of ``docs`` gives one row, repeated rows too.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        text_of = GroupText(max(len(aligner.size_a), len(aligner.size_b)))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i, j in _blocks(texts):
                groups = [x.decode() for x in text_of.of(aligner.align(texts[i:j]))]
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(groups, pa.string())], ["id", "groups"])

    return rows.mapInArrow(align, f"id {id_type}, groups string").withColumnRenamed("id", id_col)


def alignment_statistics(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: how its tokens line up, and how usual its links are.

    Columns: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the most frequent one, corpus-wide, of its
    second token; ties count), ``count_sum`` (corpus-wide counts summed over
    the links) and ``groups_sha256`` of the text that ``token_groups`` gives,
    empty where there are no tokens. Null, empty and unfaithfully tokenized
    texts have zeros. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    bytes_a, bytes_b = ByteLevelTokens(a_path).token_bytes, SentencePieceTokens(b_path).token_bytes
    keys, width = possible_pairs(bytes_a, bytes_b), len(bytes_b)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_path, b_path)
        text_of = GroupText(max(len(aligner.size_a), len(aligner.size_b)))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for i, j in _blocks(texts):
                x = aligner.align(texts[i:j])
                digests = [hashlib.sha256(g).hexdigest() if g else "" for g in text_of.of(x)]
                linked = np.searchsorted(keys, x.a[x.cut_a] * np.int64(width) + x.b[x.cut_b])
                first = np.concatenate(([0], np.cumsum(x.cut_a)))[x.first_a]
                document = np.repeat(np.arange(j - i), np.diff(first))
                pairs, times = np.unique(document * len(keys) + linked, return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(j - i + 1) * len(keys)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[i:j], pa.array(np.diff(x.first_a)), pa.array(np.diff(x.first_b)), pa.array(np.diff(first)), pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array((pairs % len(keys)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                ], ["id", "n_a", "n_b", "n_links", "groups_sha256", "pairs", "times"])

    schema = f"id {id_type}, n_a long, n_b long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"
    aligned = written(rows.mapInArrow(align, schema), "alignments")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            pairs, times = (batch.column(k).flatten().to_numpy() for k in (0, 1))
            total += np.bincount(pairs, times, len(keys)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["pair", "n"])

    found = aligned.select("pairs", "times").mapInArrow(tally, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts, highest = np.zeros(len(keys), np.int64), np.zeros(width, np.int64)
    counts[found["pair"]] = found["n"]
    np.maximum.at(highest, keys % width, counts)
    best = counts == highest[keys % width]

    def usual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pairs")
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            ends = np.cumsum(lists.value_lengths().to_numpy())
            until = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])
            named = {name: batch.column(name) for name in ("id", "n_a", "n_b", "n_links", "groups_sha256")}
            named |= {"n_best": pa.array(until(times * best[pairs])), "count_sum": pa.array(until(times * counts[pairs]))}
            yield pa.RecordBatch.from_pydict(named)

    schema = f"id {id_type}, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long"
    found = aligned.mapInArrow(usual, schema)
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
