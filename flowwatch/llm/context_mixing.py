"""Probability of texts under a model that mixes bit predictors.

A word is spelled bit by bit. Several predictors look at different contexts
(the last one, two, three or five letters, the whole beginning of the word) in
hashed tables of how often a 0 or a 1 followed. Their answers are added up with
weights that a gate chooses by how much evidence there is, and the sum is
refined by what such sums were worth before. The bits' probabilities multiply to
that of the spelling.

A word that the corpus has is also predicted by its frequency. The more distinct
words there are among the tokens, the likelier a word is spelled rather than
recalled. So a word's probability grows with its count, which is kept for every
word of the corpus, and unseen words share what is left by how they are spelled.
The predictors therefore learn each distinct word once, as if it were new.
Their contexts begin anew with each word, so each distinct word is spelled once.

The word before is a context of the whole word: pairs of neighbouring words are
counted over the corpus, and what they tell is mixed in by how much is known of
the first word (see ``word_pairs``). So the order of words bears on a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.tables import written
from flowwatch.llm.word_pairs import pair_counts, pair_gains, pair_keys, preceding, with_followers, word_hashes

#: The token that ends each text. No word contains white space, so it is spelled like a word of one byte.
END = b"\n"
#: Letters of context of each predictor; the last one sees the whole beginning of the word.
CONTEXTS = (1, 2, 3, 5, None)
#: Tables' slots as a power of two, evidence levels of the gate, and steps of the refinement.
BITS, LEVELS, STEPS = 20, 6, 33
STEP, INVERSE, MIX = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64(0xD6E8FEB86659FD93)
#: Bytes spelled at once, which bounds memory, and words that a task counts before it passes them on.
CHUNK, FLUSH = 1 << 18, 200_000


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text, then its end."""
    return [*text.lower().split(), END] if text else [END]


@dataclass
class Spelled:
    """Some words as steps from one beginning of a word to the next, and the eight bits of each step.

    Words that begin alike share steps, since nothing before the word or
    after the step bears on its bits. ``step`` and ``word`` belong to each
    letter of the words; ``slots`` (predictor, step, bit), ``bits`` and
    ``nodes`` (the bits before it in its byte) to each step.
    """

    step: np.ndarray
    word: np.ndarray
    slots: np.ndarray
    bits: np.ndarray
    nodes: np.ndarray


def spell(words: list[bytes]) -> Spelled:
    """Steps of words that each end in a space (the end of text is its own)."""
    spelled = [w if w == END else w + b" " for w in words]
    letters = np.frombuffer(b"".join(spelled), np.uint8)
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
    word = np.repeat(np.arange(len(words)), lengths)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)

    # Differences of these sums, brought back to the same power, are hashes of any stretch of letters.
    power, back = np.full(len(letters), STEP, np.uint64), np.full(len(letters), INVERSE, np.uint64)
    power[0] = back[0] = 1
    power, back = np.multiply.accumulate(power), np.multiply.accumulate(back)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * power)))
    _, at, step = np.unique((sums[1:] - sums[first]) * back[first], return_index=True, return_inverse=True)

    letter, first = letters[at, None], first[at]
    bits = letter >> np.arange(7, -1, -1, dtype=np.uint8) & 1
    nodes = (1 << np.arange(8)) | (letter.astype(np.int32) >> np.arange(8, 0, -1))
    slots = np.empty((len(CONTEXTS), len(at), 8), np.int32)
    for k, length in enumerate(CONTEXTS):
        start = first if length is None else np.maximum(first, at - length)
        context = (sums[at] - sums[start]) * back[start] + (at - start).astype(np.uint64) * MIX
        mixed = ((context ^ (context >> np.uint64(32))) * MIX)[:, None] + nodes.astype(np.uint64) * np.uint64(STEP)
        slots[k] = ((mixed ^ (mixed >> np.uint64(29))) * MIX >> np.uint64(64 - BITS)).astype(np.int32)
    return Spelled(step, word, slots, bits, nodes)


def in_chunks(words: list[bytes]) -> Iterator[slice]:
    """Slices of ``words`` with about ``CHUNK`` bytes each."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    cuts = np.searchsorted(ends, np.arange(CHUNK, ends[-1] if len(ends) else 0, CHUNK))
    edges = np.unique([0, *cuts, len(words)])
    return (slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True))


class Mixer:
    """Log odds and evidence levels by (predictor, slot), the gate's weights, and the refinement."""

    def __init__(self, counts: np.ndarray):
        self.odds, self.levels = self.evidence(counts[:, :, 0], counts[:, :, 1])
        self.weights = np.full((LEVELS * LEVELS, len(CONTEXTS)), 1 / len(CONTEXTS))
        self.refined = np.tile(np.linspace(-8, 8, STEPS), (256, 1))

    @staticmethod
    def evidence(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A predictor's log odds of a 1, and how much it has seen."""
        odds = np.log((ones + np.float32(0.02)) / (zeros + np.float32(0.02)))
        return np.clip(odds, -12, 12), np.minimum(np.log2(zeros + ones + 1) / 2, LEVELS - 1).astype(np.uint8)

    def learn(self, total: Callable[[Callable[..., np.ndarray]], np.ndarray]) -> None:
        """One pass over all words of the corpus, for the weights and the refinement.

        ``total`` sums up a function of (counts, batches of words and their
        numbers) over the corpus's partitions, each of which is learned online.
        Their weights are averaged by how sure each partition is of them.
        """
        gates, n = self.weights.shape
        sums = total(partial(learn_online, self.weights))
        pull, sure = sums[: gates * n].reshape(gates, n, 1), sums[gates * n : gates * n * (n + 1)].reshape(gates, n, n)
        self.weights = self.weights + np.linalg.solve(sure + np.eye(n), pull)[:, :, 0]
        hits = sums[gates * n * (n + 1) :].reshape(256, STEPS, 2)
        prior = 1 / (1 + np.exp(-self.refined))
        share = (hits[:, :, 1] + 20 * prior) / (hits.sum(axis=2) + 20)
        self.refined = np.log(share / (1 - share))

    @staticmethod
    def gate(levels: list[np.ndarray]) -> np.ndarray:
        """Evidence for the whole beginning of the word, and for its last three letters."""
        return levels[-1].astype(np.int32) * LEVELS + levels[-3]

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return blended(self.weights, odds, gate)

    @staticmethod
    def place(mixed: np.ndarray) -> np.ndarray:
        return np.rint((np.clip(mixed, -8, 8) + 8) * ((STEPS - 1) / 16)).astype(np.int32)

    def score(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word."""
        out = [np.zeros(0)]
        for part in in_chunks(words):
            spelled = spell(words[part])
            odds = [t[x] for t, x in zip(self.odds, spelled.slots, strict=True)]
            mixed = self.mixed(odds, self.gate([t[x] for t, x in zip(self.levels[-3:], spelled.slots[-3:], strict=True)]))
            final = (mixed + self.refined[spelled.nodes, self.place(mixed)]) / 2
            steps = -np.log1p(np.exp(np.where(spelled.bits, -final, final))).sum(axis=1)
            out.append(np.bincount(spelled.word, steps[spelled.step], part.stop - part.start) / np.log(10))
        return np.concatenate(out)


def blended(weights: np.ndarray, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """The predictors' log odds added up with the weights of each bit's gate."""
    return np.clip(sum(weights[:, k][gate] * x for k, x in enumerate(odds)), -12, 12)


def examples(counts: np.ndarray, words: list[bytes], n: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(log odds, gates, bits, nodes, times) of the bits of words that occur ``n`` times.

    ``counts`` have seen these words already, so one occurrence is taken off
    first; else rare words would look certain.
    """
    for part in in_chunks(words):
        spelled = spell(words[part])
        times = np.bincount(spelled.step, n[part][spelled.word])
        for some in (slice(at, at + (1 << 14)) for at in range(0, len(times), 1 << 14)):
            slots, bits = spelled.slots[:, some].reshape(len(CONTEXTS), -1), spelled.bits[some].ravel()
            odds, levels = zip(*(Mixer.evidence(np.maximum(t[x, 0] - (bits == 0), 0), np.maximum(t[x, 1] - bits, 0)) for t, x in zip(counts, slots, strict=True)), strict=True)
            yield np.stack(odds), Mixer.gate(levels), bits, spelled.nodes[some].ravel(), np.repeat(times[some], 8)


def learn_online(start: np.ndarray, counts: np.ndarray, batches: Iterable[tuple[list[bytes], np.ndarray]]) -> np.ndarray:
    """What one partition learns, bit after bit in small blocks.

    Each block is predicted with the weights that the blocks before it left, and
    then moves them by an online Newton step. Returns, for each gate, how far
    the weights moved times how sure the partition is of them, and that
    certainty; then how often a 0 and a 1 followed, by node and step of the
    refinement.
    """
    gates, size = start.shape
    weights, sure = start.copy(), np.tile(np.eye(size), (gates, 1, 1))
    hits = np.zeros(256 * STEPS * 2)
    for words, n in batches:
        for odds, gate, bits, nodes, times in examples(counts, words, n):
            mixed = blended(weights, odds, gate)
            hits += np.bincount((nodes * STEPS + Mixer.place(mixed)) * 2 + bits, times, len(hits))
            share = 1 / (1 + np.exp(-mixed))
            miss, spread = (bits - share) * times, share * (1 - share) * times
            slope = np.stack([np.bincount(gate, miss * x, gates) for x in odds], axis=1)
            for i in range(size):
                own = spread * odds[i]
                for j in range(i + 1):
                    curve = np.bincount(gate, own * odds[j], gates)
                    sure[:, i, j] += curve
                    if i != j:
                        sure[:, j, i] += curve
            weights += np.clip(np.linalg.solve(sure, slope[:, :, None])[:, :, 0], -0.25, 0.25)
    sure -= np.eye(size)
    return np.concatenate(((sure @ (weights - start)[:, :, None]).ravel(), sure.ravel(), hits))


def summed(words: DataFrame, counts: np.ndarray, measure: Callable[..., np.ndarray]) -> np.ndarray:
    """``measure`` of (counts, batches of words and their numbers), added up over the vocabulary's partitions."""
    shared = words.sparkSession.sparkContext.broadcast(counts)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = measure(shared.value, ((x["word"].tolist(), x["n"].to_numpy(np.float64)) for x in batches))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "value": total[at]})

    rows = words.where("n > 0").mapInPandas(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    shared.destroy()
    total = np.zeros(len(measure(counts, [])))
    total[rows["at"].to_numpy(np.int64)] = rows["value"]
    return total


def recalled_or_spelled(n: np.ndarray, spelled: np.ndarray, total: int, distinct: int) -> np.ndarray:
    """log10 probability of words that occur ``n`` times among ``total`` tokens, ``distinct`` of them, given that of their spelling."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(n), np.log(distinct + 1) + spelled * np.log(10)) / np.log(10) - np.log10(total + distinct + 1)


def vocabulary(docs: DataFrame) -> DataFrame:
    """(``word``, ``n``) of all tokens of ``text``; ``n`` counts only documents that are not ``held_out``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, new = Counter(), set()

        def out() -> pd.DataFrame:
            new.difference_update(seen)
            return pd.DataFrame({"word": [*seen, *new], "n": [*seen.values(), *[0] * len(new)]})

        for batch in batches:
            for held_out, text in zip(batch["held_out"], batch["text"], strict=True):
                (new if held_out else seen).update(tokens(text))
                if len(seen) + len(new) > FLUSH:
                    yield out()
                    seen.clear()
                    new.clear()
        yield out()

    counts = docs.select("held_out", F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
    # In order, so that neighbours begin alike and share the work of spelling.
    return counts.groupBy("word").agg(F.sum("n").alias("n")).sortWithinPartitions("word")


def gather_counts(words: DataFrame, tasks: int = 8) -> np.ndarray:
    """How often each bit followed in each predictor's slots, over the whole vocabulary.

    The tables have a fixed size. ``tasks`` of them are filled side by side
    and added up.
    """
    blocks, size = 16, 2 << BITS

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((len(CONTEXTS), size))
        for batch in batches:
            found, n = batch["word"].tolist(), batch["n"].to_numpy(np.float64)
            for part in in_chunks(found):
                spelled = spell(found[part])
                times = np.repeat(np.bincount(spelled.step, n[part][spelled.word]), 8)
                for k, slots in enumerate(spelled.slots):
                    np.add.at(table[k], (slots * 2 + spelled.bits).ravel(), times)
        for block, part in enumerate(table.reshape(len(CONTEXTS) * blocks, -1)):
            yield pd.DataFrame({"block": [block], "counts": [part.astype(np.float32).tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, np.float32) for x in parts["counts"]], axis=0, dtype=np.float64)
        return pd.DataFrame({"block": parts["block"][:1], "counts": [total.astype(np.float32).tobytes()]})

    schema = "block int, counts binary"
    rows = words.where("n > 0").coalesce(tasks).mapInPandas(fill, schema).groupBy("block").applyInPandas(add, schema).toPandas()
    table = np.zeros((len(CONTEXTS) * blocks, size // blocks), np.float32)
    for block, counts in zip(rows["block"], rows["counts"], strict=True):
        table[block] = np.frombuffer(counts, np.float32)
    return table.reshape(len(CONTEXTS), -1, 2)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", frequent: int = 100_000, frequent_pairs: int = 100_000) -> DataFrame:
    """One row per row of ``docs`` with its probabilities, learned from documents that are not ``held_out``.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those that occur in the learned documents),
    ``train_tokens``, ``base_score`` (log10 probability under word
    frequencies with one added to each), ``score`` (log10 probability under
    the whole model) and ``bits_per_byte`` of the lower-cased words and the
    spaces between them. Null and empty texts have one token, the end.

    Counts, the weights that mix the predictors and the refinement all come
    from every document that is not held out. ``frequent`` words and
    ``frequent_pairs`` of them go to every worker; the others are joined.
    """
    docs = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    counted = written(vocabulary(docs), "vocabulary")
    total, distinct = counted.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    once = counted.where("n > 0").withColumn("n", F.lit(1))
    counts = gather_counts(once)

    mixer = Mixer(counts)
    mixer.learn(partial(summed, once, counts))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=recalled_or_spelled(batch["n"].to_numpy(), mixer.score(batch["word"].tolist()), total, distinct))

    pairs = written(pair_counts(docs, tokens), "pairs")
    words = written(with_followers(counted.mapInPandas(scored, "word binary, n long, score double"), pairs), "words")
    gains = written(pair_gains(pairs, words), "gains")

    top = words.orderBy(F.desc("n"), "word").limit(frequent).select("word", "n", "hash", "new", "own").toPandas()
    known = dict(zip(top["word"], range(1, len(top) + 1), strict=True))
    logs, new, own, old = (np.concatenate(([0.0], x)) for x in (np.log10(top["n"] + 1), top["new"], top["own"], top["n"] > 0))
    hashes = np.concatenate(([0], top["hash"])).astype(np.int64).view(np.uint64)
    top = gains.orderBy(F.desc("n"), "pair").limit(frequent_pairs).select("pair", "new", "own").toPandas().sort_values("pair")
    # The last key is there to be found by keys beyond all others.
    keys, new_gains, own_gains = np.append(top["pair"], 0).astype(np.int64), np.append(top["new"], 0.0), np.append(top["own"], 0.0)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A few texts at a time, since their lists of rare words take far more memory than the texts.
        for batch in (whole[at : at + 500].reset_index(drop=True) for whole in batches for at in range(0, len(whole), 500)):
            rows = []
            for held_out, text in zip(batch["held_out"], batch["text"], strict=True):
                found = tokens(text)
                at = np.fromiter((known.get(w, 0) for w in found), np.int32, len(found))
                others = np.flatnonzero(at == 0)
                rare = Counter(found[i] for i in others)
                hashed = hashes[at]
                hashed[others] = word_hashes([found[i] for i in others])
                # Texts end alike, so the end of this one stands for that of the one before.
                pair = pair_keys(preceding(hashed), hashed)
                place = np.searchsorted(keys[:-1], pair)
                common = keys[place] == pair
                score = (new if held_out else own)[at].sum() + (new_gains if held_out else own_gains)[place[common]].sum()
                rows.append((len(found), sum(map(len, found)) + len(found) - 1, old[at].sum(), logs[at].sum(), score, [{"word": w, "times": n} for w, n in rare.items()], pair[~common]))
            yield pd.concat([batch[["id", "held_out"]], pd.DataFrame(rows, columns=["n_tokens", "bytes", "n_known", "logs", "score", "rare", "pairs"])], axis=1)

    schema = f"id {dict(docs.dtypes)['id']}, held_out boolean, n_tokens long, bytes long, n_known long, logs double, score double, rare array<struct<word:binary, times:long>>, pairs array<long>"
    sums = docs.select("id", "held_out", F.col("text").cast("binary").alias("text")).mapInPandas(add_up, schema)
    sums = written(sums.withColumn("row", F.monotonically_increasing_id()), "sums")
    added = F.when(F.col("held_out"), F.col("new")).otherwise(F.col("own"))
    rare = sums.select("row", "held_out", F.inline("rare")).join(words, "word").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("n_known_"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs_"), F.sum(F.col("times") * added).alias("score_")
    )
    rest = sums.select("row", "held_out", F.explode("pairs").alias("pair")).join(gains, "pair").groupBy("row").agg(F.sum(added).alias("gain"))
    both = lambda name: F.col(name) + F.coalesce(name + "_", F.lit(0))
    score = both("score") + F.coalesce("gain", F.lit(0))
    return sums.drop("rare", "pairs").join(rare, "row", "left").join(rest, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        both("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (both("logs") - F.col("n_tokens") * np.log10(total + distinct + 1).item()).alias("base_score"),
        score.alias("score"),
        (-score * np.log2(10).item() / F.col("bytes")).alias("bits_per_byte"),
    )
