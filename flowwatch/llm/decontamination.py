"""Training documents that contain test items, word for word or edited.

Short runs of words that an item and a passage have in common are seeds. They
join passages to items, crowded ones only together with a rare word of the item,
and Smith-Waterman alignment then scores how much of the item the passage holds,
in order, allowing for changed, missing and added words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.tables import written
from flowwatch.llm.words import LETTERS_AND_DIGITS, WordHashes

STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: Size, as a power of two, of the table of bits that tells which hashes can't be seeds; 4 MB whatever the number of items.
FILTER_BITS = 25


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words."""
    n = len(words) - length + 1
    total = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        total = total * STEP + words[k : k + n]
    return (total * MIX) ^ (total >> np.uint64(29))


def beside(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of seeds together with single words."""
    total = seeds * STEP + words
    return (total * MIX) ^ (total >> np.uint64(29))


def needed(length: int, similarity: float) -> int:
    """How many of an item's ``length`` words a passage must hold, since no alignment scores more than its equal words."""
    return math.ceil(length * similarity - 1e-6)


def unbroken(length: int, similarity: float, edit: float) -> int:
    """Words in a row that every passage shares with an item of ``length`` words, if it reaches ``similarity`` with words changed or left out."""
    lost = math.floor(length * (1 - similarity) / (1 + edit) + 1e-6)
    return math.ceil((length - lost) / (lost + 1))


def align(item: np.ndarray, passage: np.ndarray, edit: float) -> tuple[float, int]:
    """Best local alignment: equal words count 1, each changed, missing or added word costs ``edit``. With the word where it ends."""
    steps = edit * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above - edit, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1.0, -edit))
        above = np.maximum.accumulate(row + steps) - steps
        if (top := above.max()) > best:
            best, end = float(top), int(above.argmax())
    return best, end


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = 0.8, seed_words: int = 4, edit: float = 0.1, common: int = 20, id_col: str = "doc_id") -> DataFrame:
    """(id, ``item_id``, ``similarity``, ``word_end``) of each document that holds a test item.

    ``similarity`` is the alignment's score as a share of the item's words.
    Case and punctuation are ignored. Items with the same text count as one,
    under the smallest ``item_id``; items without words match nothing, and
    neither do null and empty documents. An item's seeds have ``seed_words``
    words, or fewer if it is so short that an edited copy may share only those.
    Every passage that shares a seed with an item and can reach ``similarity``
    is aligned. So a copy with changed or missing words is always found, and one
    with added words if ``seed_words`` of the item's words still stand in a row. A seed is crowded for an item if it occurs in
    more than ``common`` passages and over four times as many as the item's
    median seed; this only decides how pairs are found, not which.
    """

    def seed_length(words: int) -> int:
        return min(seed_words, unbroken(words, similarity, edit))

    @F.pandas_udf("array<bigint>")
    def hashed(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([hashes.of(x.translate(LETTERS_AND_DIGITS).split()).view(np.int64) if x else [] for x in texts], dtype=object)

    @F.pandas_udf("array<struct<seed:bigint, at:int>>")
    def seeds_of(words: pd.Series) -> pd.Series:
        found = [runs(np.asarray(x, np.int64).view(np.uint64), seed_length(len(x))).view(np.int64) for x in words]
        return pd.Series([[{"seed": int(h), "at": i} for i, h in enumerate(x)] for x in found], dtype=object)

    items = items.groupBy("text").agg(F.min("item_id").alias("item_id")).select("item_id", hashed(F.col("text").cast("binary")).alias("item"))
    items = written(items.where(F.size("item") > 0), "items")
    seeds = written(items.select("item_id", F.size("item").alias("length"), F.inline(seeds_of("item"))), "seeds")
    longest = items.agg(F.max(F.size("item"))).first()[0] or 0
    lengths = sorted({seed_length(r[0]) for r in seeds.select("length").distinct().collect()})
    bits = _seed_filter(seeds)

    schema = f"{id_col} {dict(docs.dtypes)[id_col]}, words array<bigint>, seeds array<bigint>"
    texts = docs.select(id_col, F.col("text").cast("binary").alias("text"))
    passages = texts.mapInPandas(lambda batches: _passages(batches, bits, lengths, longest), schema)
    passages = written(passages.withColumn("passage", F.monotonically_increasing_id()), "passages")

    met = passages.select("passage", F.explode("seeds").alias("seed"))
    spread = met.groupBy("seed").agg(F.count("*").alias("passages"))
    rated = seeds.join(spread, "seed")
    usual = rated.groupBy("item_id").agg(F.median("passages").alias("usual"))
    crowded = F.col("passages") > F.greatest(F.lit(common), 4 * F.col("usual"))
    rated = written(rated.join(usual, "item_id").select("seed", "item_id", crowded.alias("crowded")).distinct(), "rated")
    pairs = met.join(rated.where("not crowded"), "seed").select("passage", "item_id")
    pairs = pairs.unionByName(_pairs_in_crowds(passages, items, rated.where("crowded"), similarity)).distinct()

    @F.pandas_udf("struct<similarity:double, word_end:int>")
    def aligned(found: pd.Series, passage: pd.Series) -> pd.DataFrame:
        rows = []
        for item, words in zip(found, passage, strict=True):
            enough = np.isin(item, words).sum() >= needed(len(item), similarity)
            score, end = align(item, words, edit) if enough else (0.0, 0)
            rows.append((score / len(item), end))
        return pd.DataFrame(rows, columns=["similarity", "word_end"])

    scored = pairs.join(items, "item_id").join(passages.drop("seeds"), "passage").select(id_col, "item_id", aligned("item", "words").alias("x"))
    best = scored.groupBy(id_col, "item_id").agg(F.max("x").alias("x"))
    return best.select(id_col, "item_id", "x.*").where(F.col("similarity") >= similarity)


def _pairs_in_crowds(passages: DataFrame, items: DataFrame, crowded: DataFrame, similarity: float) -> DataFrame:
    """(``passage``, ``item_id``) of passages that share a ``crowded`` seed with an item and may hold enough of it.

    A passage that reaches ``similarity`` lacks only so many of the item's
    words. Of one word more than that, it holds at least one, whichever they
    are. So the item's rarest words are taken, and a crowded seed together with
    one of them finds every such passage without pairing the whole crowd.
    """
    bits = _seed_filter(crowded)

    def in_crowds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for passage, words, seeds in zip(batch["passage"], batch["words"], batch["seeds"], strict=True):
                if len(own := seeds[_maybe(bits, seeds.view(np.uint64))]):
                    rows.append((passage, np.unique(words), own))
            yield pd.DataFrame(rows, columns=["passage", "words", "seeds"])

    crowds = passages.select("passage", "words", "seeds").mapInPandas(in_crowds, "passage long, words array<bigint>, seeds array<bigint>")
    crowds = written(crowds, "crowds")
    held = written(crowds.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("held")), "held")

    @F.pandas_udf("bigint")
    def key_of(seeds: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series(beside(seeds.to_numpy(np.int64).view(np.uint64), words.to_numpy(np.int64).view(np.uint64)).view(np.int64))

    @F.pandas_udf("int")
    def spare(lengths: pd.Series) -> pd.Series:
        return lengths.map(lambda n: min(n, n - needed(n, similarity) + 1))

    words = items.join(crowded.select("item_id").distinct(), "item_id").select("item_id", F.explode("item").alias("word"))
    words = words.join(held, "word", "left").select("item_id", F.struct(F.coalesce("held", F.lit(0)).alias("held"), "word").alias("x"))
    words = words.groupBy("item_id").agg(F.sort_array(F.collect_list("x")).alias("x"))
    words = words.select("item_id", F.explode(F.array_distinct(F.slice("x", F.lit(1), spare(F.size("x"))))).alias("x"))
    keys = written(crowded.join(words, "item_id").select("item_id", key_of("seed", "x.word").alias("key")), "keys")
    wanted = _seed_filter(keys.select(F.col("key").alias("seed")))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], [np.zeros(0, np.int64)]
            for passage, words, seeds in zip(batch["passage"], batch["words"], batch["seeds"], strict=True):
                for seed in seeds.view(np.uint64)[:, None]:
                    keys = beside(seed, words.view(np.uint64))
                    found.append(keys[_maybe(wanted, keys)].view(np.int64))
                    ids += [passage] * len(found[-1])
            yield pd.DataFrame({"passage": ids, "key": np.concatenate(found)})

    return crowds.mapInPandas(keyed, "passage long, key long").join(keys, "key").select("passage", "item_id")


def _maybe(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes whose bit is set in a filter."""
    top = hashes >> np.uint64(64 - FILTER_BITS)
    return np.flatnonzero((bits[top >> np.uint64(3)] >> (np.uint8(7) - (top & np.uint64(7)).astype(np.uint8))) & 1)


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of a seed's upper bits, set if some seed has it."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            marks[batch["seed"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        yield pd.DataFrame({"bits": [np.packbits(marks).tobytes()]})

    total = np.zeros(1 << FILTER_BITS >> 3, np.uint8)
    for row in seeds.select("seed").coalesce(4).mapInPandas(mark, "bits binary").collect():
        total |= np.frombuffer(row["bits"], np.uint8)
    return total


def _passages(batches: Iterator[pd.DataFrame], bits: np.ndarray, lengths: list[int], reach: int) -> Iterator[pd.DataFrame]:
    """The parts of each document that may hold an item: words around its possible seeds, as far as the longest item reaches."""
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.iloc[:, 0], batch["text"], strict=True):
            if not text:
                continue
            words = hashes.of(text.translate(LETTERS_AND_DIGITS).split())
            at, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for length in lengths:
                h = runs(words, length)
                hit = _maybe(bits, h)
                at.append(hit)
                found.append(h[hit])
            at, found = np.concatenate(at), np.concatenate(found)
            if not len(at):
                continue
            order = np.argsort(at, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(at) > 2 * reach) + 1
            for part, own in zip(np.split(at, cuts), np.split(found, cuts), strict=True):
                around = words[max(0, part[0] - reach) : part[-1] + reach + 1]
                rows.append((doc_id, around.view(np.int64), np.unique(own).view(np.int64)))
        yield pd.DataFrame(rows, columns=[batch.columns[0], "words", "seeds"])
