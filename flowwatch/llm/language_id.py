"""Language identification with error-correcting output codes.

Every language gets a codeword of several bits. For each bit one binary
classifier over hashed letter n-grams learns to tell the languages that have it
from the others. A text's language is the one whose codeword loses least
against all the classifiers' answers together, so that a few wrong answers are
outvoted; where two codewords lose about equally, the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.words import LETTERS_AND_DIGITS

#: Buckets of hashed n-grams, as a power of two, and the lengths of n-grams in bytes.
BITS, LENGTHS = 16, (2, 3, 4)
#: N-grams looked up at once, which bounds the memory that a very long text needs.
CHUNK = 1 << 18


@dataclass(frozen=True)
class Model:
    """``weights`` has a row for each bucket and a last one for the intercept, and a column for each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """``n`` rows of +1 and -1 that differ from each other in as many places as possible.

    For up to five languages these are all ways to split them in two, each
    once; for more, the best of some repeatable random draws.
    """
    if n <= 5:
        splits = [(1, *s) for s in product((1, -1), repeat=n - 1) if -1 in s]
        return np.array(splits, np.int8).T.reshape(n, -1)
    width, random = 8 * int(np.ceil(np.log2(n))), np.random.default_rng(0)
    apart = lambda c: (width - c.astype(int) @ c.T + 2 * width * np.eye(n, dtype=int)).min()
    return max((random.choice(np.array([1, -1], np.int8), (n, width)) for _ in range(50)), key=apart)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of the lower-cased text, with repeats, in parts; other than letters counts as space."""
    letters = np.frombuffer(b" %b " % b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS_AND_DIGITS).split()), np.uint8).astype(np.uint32)
    for at in range(0, len(letters), CHUNK):
        part = letters[at : at + CHUNK + max(LENGTHS) - 1]
        code = part
        for n in range(2, max(LENGTHS) + 1):
            code = (code[:-1] << np.uint32(8)) | part[n - 1 :]
            if n in LENGTHS:
                yield (((code[:CHUNK] + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - BITS)).astype(np.int32)


def sample_by_language(docs: DataFrame, size: int = 12_000) -> DataFrame:
    """At most ``size`` documents with a language, drawn by a hash of their ids, as evenly over languages as there are documents.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. Null texts, and rows without an id, teach nothing.
    """
    docs = docs.select("doc_id", "text", "lang")
    known = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("order"))
    # A fifth more than needed of each language's lowest hashes, so that no task ranks a whole language.
    # There are as many counts as languages.
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    lowest = known.join(F.broadcast(counts), "lang").where((F.col("order") / 2.0**64 + 0.5) * F.col("n") < 1.2 * size).select("doc_id", "lang", "order").distinct()
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id"))
    drawn = lowest.withColumn("turn", turn).orderBy("turn", "lang").limit(size).select("doc_id", "order").distinct()
    # Bounded by the sample size, whatever the corpus: a few bytes for each drawn id.
    return docs.join(F.broadcast(drawn), "doc_id").where("lang is not null and text is not null").select("order", "lang", "text")


def fit(examples: DataFrame, epochs: int = 2, rate: float = 1.0) -> Model:
    """A model from a bounded number of examples (``order``, ``lang``, ``text``), taken one after the other in a fixed order."""
    languages = sorted(r[0] for r in examples.select("lang").distinct().collect())
    codes = codewords(len(languages)) if languages else np.empty((0, 0), np.int8)
    width = codes.shape[1]
    if not width:
        return Model(languages, codes, np.zeros(((1 << BITS) + 1, 0), np.float32), np.ones(0))

    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, seen, wrong, n = np.zeros(((1 << BITS) + 1, width)), np.full(((1 << BITS) + 1, width), 1e-8), np.ones(width), 2.0
        place = {x: i for i, x in enumerate(languages)}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                at, count = np.unique(np.concatenate(list(ngrams(text))), return_counts=True)
                at, share = np.append(at, 1 << BITS), np.append(count / max(count.sum(), 1), 1.0)[:, None]
                truth = codes[place[lang]]
                margin = (weights[at] * share).sum(axis=0)
                wrong, n = wrong + (margin * truth <= 0), n + 1
                step = share * (-truth / (1 + np.exp(np.clip(truth * margin, -35, 35))))
                seen[at] += step * step
                weights[at] -= rate * step / np.sqrt(seen[at])
        yield pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()], "trust": [np.log((n - wrong) / wrong).clip(0.05).tobytes()]})

    rounds = examples.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    row = rounds.repartition(1).sortWithinPartitions("epoch", "order", "lang").mapInPandas(descend, "weights binary, trust binary").collect()[0]
    return Model(languages, codes, np.frombuffer(row["weights"], np.float32).reshape(-1, width), np.frombuffer(row["trust"]))


def language_column(text: Column, model: Model, narrow: float = 0.6) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for each text.

    A text that is null or has no letter is ``und`` with score 0. ``score``
    is the share that the best codeword has in the exponentials of all negative
    losses; below ``narrow`` the text is ambiguous.
    """

    @F.pandas_udf("struct<lang:string, score:double, ambiguous:boolean>")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, codes = np.ascontiguousarray(model.weights), model.codes.astype(np.float64)
        trust = model.trust / model.trust.sum() if len(model.trust) else model.trust

        def of(text: str | None) -> tuple[str, float, bool]:
            if text is None or not model.languages:
                return "und", 0.0, True
            total, n = np.zeros(weights.shape[1]), 0
            for found in ngrams(text):
                total += weights.take(found, axis=0).sum(axis=0, dtype=np.float64)
                n += len(found)
            answer = total / max(n, 1) + weights[-1]
            losses = np.logaddexp(0, -codes * answer) @ trust * codes.shape[1]
            odds = np.exp(losses.min() - losses)
            score = float(1 / odds.sum())
            return model.languages[int(losses.argmin())], score, score < narrow

        for texts in batches:
            yield pd.DataFrame([of(x) for x in texts], columns=["lang", "score", "ambiguous"])

    nothing = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    return F.coalesce(F.when(text.rlike(r"\p{L}"), decide(text)), nothing)
