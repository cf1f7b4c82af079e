"""Token counts of whole texts, exactly as the tokenizer library gives them.

A byte-level tokenizer first cuts a text into pieces (words with their leading
space, numbers, punctuation) and then encodes each piece by itself. So the
count of a text is the sum over its pieces, and most pieces are old
acquaintances: a small table of frequent ones goes to every worker, and a
worker encodes any other piece once and remembers it. No piece is ever
shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level tokenizers cut a text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PieceCounter(dict):
    """Token counts of pieces; ``frequent`` ones are known, others are encoded when first met."""

    def __init__(self, path: str, frequent: dict[str, int] | None = None, limit: int = 500_000):
        super().__init__(frequent or {})
        self.tokenizer, self.frequent, self.limit = Tokenizer.from_file(path), frequent or {}, limit
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        pre = settings["pre_tokenizer"] or {}
        self.by_piece = settings["normalizer"] is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre["add_prefix_space"]
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        if len(self) >= self.limit + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        if len(piece) <= 64:
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_piece or self.special.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return sum(map(self.__getitem__, PIECES.findall(text)))


def frequent_pieces(docs: DataFrame, path: str, text_col: str = "text", sample: int = 4_000, size: int = 50_000) -> dict[str, int]:
    """Token counts of at most ``size`` pieces that are frequent in about ``sample`` texts.

    The sample decides only how soon a worker knows a piece, never a count. Its
    texts are drawn and tallied where they are read. ``path`` must be readable
    wherever tasks run.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                seen.update(x for x in PIECES.findall(text) if len(x) <= 64)
        top = seen.most_common(size)
        yield pd.DataFrame({"piece": [x for x, _ in top], "times": [n for _, n in top]}).astype({"piece": object, "times": "int64"})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(path)
        for batch in batches:
            yield batch[["piece"]].assign(n=[counter[x] for x in batch["piece"]])

    share = min(1.0, sample / max(docs.count(), 1))
    drawn = docs.select(F.col(text_col).alias("text")).sample(share, seed=7).mapInPandas(tally, "piece string, times long")
    top = drawn.groupBy("piece").agg(F.sum("times").alias("times")).where("times > 1").orderBy(F.desc("times"), "piece").limit(size)
    rows = top.mapInPandas(encode, "piece string, n long").toPandas()
    return dict(zip(rows["piece"], rows["n"], strict=True))


def token_count(text: Column, path: str, frequent: dict[str, int]) -> Column:
    """Number of tokens of each text, without begin, end or padding tokens; null and empty texts have none."""
    known = frequent

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(path, known)
        for texts in batches:
            yield pd.Series([counter.count(x) for x in texts], dtype="int64")

    return count(text)
