"""Toxicity scores from logistic regression over hashed word n-grams.

The model is fitted by FTRL-proximal: every weight has its own learning rate,
and the L1 term keeps all weights at zero that the labels don't support. The
few that remain are sent to all workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.words import LETTERS_AND_DIGITS, WordHashes

#: Odd multipliers that keep pairs and skip-grams of the same words apart.
PAIR, SKIP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Settings:
    """``sample`` bounds the labelled documents that the model is fitted on; ``bits`` the table of weights."""

    bits: int = 20
    sample: int = 20_000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1


def ngrams(text: bytes | None, hashes: WordHashes, bits: int) -> np.ndarray:
    """Buckets of all words, word pairs and pairs that skip one word, with repeats."""
    h = hashes.of(text.translate(LETTERS_AND_DIGITS).split()) if text else np.empty(0, np.uint64)
    grams = np.concatenate((h, (h[:-1] * PAIR + h[1:]) * MIX, (h[:-2] * SKIP + h[2:]) * MIX))
    return (grams >> np.uint64(64 - bits)).astype(np.int32)


def fit(examples: DataFrame, settings: Settings = Settings()) -> tuple[np.ndarray, np.ndarray]:
    """Weights that aren't zero, as (buckets, weights); the last bucket is the intercept.

    ``examples`` has ``order`` (any repeatable number), ``text`` and ``label``
    (0 or 1), at most ``settings.sample`` rows. Features are made on all
    workers; one task then goes through them in a fixed order, holding only
    the table of weights. Without examples there are no weights, and all
    texts get 0.5.
    """

    @F.pandas_udf("array<int>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([np.unique(ngrams(x, hashes, settings.bits)) for x in texts], dtype=object)

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = 1 << settings.bits
        z, n = np.zeros(size + 1), np.zeros(size + 1)
        l1 = np.full(size + 1, settings.l1)
        l1[size] = 0.0

        def weights(at: np.ndarray | slice) -> np.ndarray:
            free = np.abs(z[at]) > l1[at]
            return np.where(free, (np.sign(z[at]) * l1[at] - z[at]) / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2), 0.0)

        for batch in batches:
            for found, label in zip(batch["features"], batch["label"], strict=True):
                at = np.append(found, size)
                w = weights(at)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / settings.alpha * w
                n[at] += g * g
        w = weights(slice(None))
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"bucket": kept.astype(np.int32), "weight": w[kept].astype(np.float64)})

    rounds = examples.select("order", F.col("label").cast("int").alias("label"), features(F.col("text").cast("binary")).alias("features"))
    rounds = rounds.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(settings.epochs))))
    rows = rounds.repartition(1).sortWithinPartitions("epoch", "order").mapInPandas(descend, "bucket int, weight double").toPandas()
    return rows["bucket"].to_numpy(), rows["weight"].to_numpy()


def examples_from(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """At most ``settings.sample`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; null labels, and labels of
    missing documents, teach nothing. A document labelled twice is two
    examples.
    """
    drawn = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
    drawn = drawn.withColumn("order", F.xxhash64("doc_id", "label")).orderBy("order").limit(settings.sample)
    # Bounded by the sample size, whatever the corpus: a few bytes for each drawn id.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("order", "text", "label")


def score_column(text: Column, weights: tuple[np.ndarray, np.ndarray], settings: Settings = Settings()) -> Column:
    """Probability that a text is toxic; empty and null texts get the intercept's."""
    buckets, values = weights

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, hashes = np.zeros((1 << settings.bits) + 1, np.float32), WordHashes()
        table[buckets] = values

        def of(text: bytes | None) -> float:
            found = ngrams(text, hashes, settings.bits)
            found = np.unique(found[table[found] != 0])
            return float(table[found].sum(dtype=np.float64) + table[-1])

        for texts in batches:
            yield pd.Series(1 / (1 + np.exp(-np.clip([of(x) for x in texts], -35, 35))), dtype="float64")

    return score(text.cast("binary"))
