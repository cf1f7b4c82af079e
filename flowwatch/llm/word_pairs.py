"""What each word tells of the next one, from all pairs of neighbouring words.

A word that the corpus has seen ``n`` times, before ``distinct`` different
words, is followed by a certain word with probability

    (times of the pair + distinct * probability of the word alone) / (n + distinct)

So a pair's own count speaks where there is one, and the word's probability
alone where there is none. For documents that were counted themselves, one
occurrence is taken off first, so that no document vouches for itself.

On the log scale that is a sum over the words (``with_followers``) and a gain for
each pair that was seen elsewhere (``pair_gains``); only these pairs are kept.
Words are told apart by 64-bit hashes. The end of a text comes before the first
word of the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Texts whose pairs are counted at once, which bounds memory.
TEXTS = 2000


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The hashes that Spark's ``xxhash64`` gives the words, unsigned."""
    return np.fromiter((xxh64_intdigest(w, 42) for w in words), np.uint64, len(words))


def preceding(hashes: np.ndarray) -> np.ndarray:
    """Hash of the word before each word of whole texts; the last one is the end of a text."""
    return np.concatenate((hashes[-1:], hashes[:-1]))


def pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for two unsigned hashes, equal to ``pair_key``."""
    return ((before << np.uint64(1) | before >> np.uint64(63)) ^ word).view(np.int64)


def pair_key(before: Column, word: Column) -> Column:
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(word)


def pair_counts(docs: DataFrame, tokens: Callable[[bytes | None], list[bytes]]) -> DataFrame:
    """(``before``, ``word``, ``n``) of pairs that tell something of a text.

    ``n`` counts documents that are not ``held_out``. Pairs that occur once in
    these, and in no held-out one, are left out: no text learns from them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[at : at + TEXTS] for whole in batches for at in range(0, len(whole), TEXTS)):
            for held_out, texts in batch["text"].groupby(batch["held_out"].eq(True)):
                word = np.concatenate([word_hashes(tokens(text)) for text in texts])
                before = preceding(word)
                # In order, so that neighbouring rows share their first word and compress well in the shuffle.
                order = np.lexsort((word, before))
                before, word = before[order].view(np.int64), word[order].view(np.int64)
                first = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])))
                n = np.diff(np.append(first, len(word)))
                yield pd.DataFrame({"before": before[first], "word": word[first], "n": n * (not held_out)})

    counts = docs.select("held_out", F.col("text").cast("binary").alias("text")).mapInPandas(count, "before long, word long, n long")
    # Held-out occurrences count as 0, so the least count tells whether there is one.
    summed = counts.groupBy("before", "word").agg(F.sum("n").alias("n"), F.min("n").alias("least"))
    return summed.where("n > 1 or n = 1 and least = 0").drop("least")


def with_followers(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``, ``score``) with ``hash``, ``distinct`` and what each adds to a text's log10 probability.

    ``new`` is for held-out texts, ``own`` for counted ones.
    """
    repeats = pairs.groupBy(F.col("before").alias("hash")).agg(F.sum(F.col("n") - 1).alias("repeats"))
    # Each occurrence of a word has one word after it; those that are no repeats are distinct.
    distinct = F.greatest(F.col("n") - F.coalesce("repeats", F.lit(0)), F.lit(1))
    passed_on = lambda n: F.when(F.col("n") > 0, F.log10(F.col("distinct") / (n + F.col("distinct")))).otherwise(0.0)
    found = words.withColumn("hash", F.xxhash64("word")).join(repeats, "hash", "left").withColumn("distinct", distinct)
    return found.select("word", "n", "hash", "distinct", "score", (F.col("score") + passed_on(F.col("n"))).alias("new"), (F.col("score") + passed_on(F.col("n") - 1)).alias("own"))


def pair_gains(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """(``pair``, ``n``, ``new``, ``own``): what each pair adds to the log10 probability of a text that has it."""
    first = words.select(F.col("hash").alias("before"), "distinct")
    second = words.select(F.col("hash").alias("word"), "score")
    gain = lambda n: F.log10(1 + n / (F.col("distinct") * F.pow(F.lit(10.0), "score")))
    return pairs.join(first, "before").join(second, "word").select(
        pair_key(F.col("before"), F.col("word")).alias("pair"), "n", gain(F.col("n")).cast("float").alias("new"), gain(F.col("n") - 1).cast("float").alias("own")
    )
