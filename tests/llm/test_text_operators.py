"""Operators on texts against plain versions, on the tables and on odd rows that the tests make up."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowwatch.llm import context_mixing, decontamination, jobs, language_id, mixing, secret_scan, simhash, token_counts, toxicity, word_pairs
from flowwatch.llm.words import WordHashes

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def documents(spark, sf):
    return spark.read.parquet(f"{sf}/documents.parquet").toPandas()


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and blank texts, repeated rows, a long text and unusual characters, all made up."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n ", "en", "a", 4),
        (4, "one", None, "a", 3),
        (4, "one", None, "a", 3),
        (5, "word " * 30000, "en", "b", 150000),
        (None, "Über Straße ſecret   \x1c 𝔘", "de", "b", 20),
        (7, "a b c d", "en", "\U0001f600", 7),
    ]
    return spark.createDataFrame(rows, DOCS)


def groups_of(prints: dict[int, int], most: int) -> dict[int, int]:
    """Smallest id reachable from each id, comparing all pairs of fingerprints."""
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(prints)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if bin(prints[a] ^ prints[b]).count("1") <= most:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: root(i) for i in ids}


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(ascii_lower(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_all_pairs(spark, sf, documents):
    expected = {r.doc_id: plain_fingerprint(r.text) for r in documents.itertuples()}
    found = jobs.simhash_groups(spark, sf).toPandas()
    assert {r.doc_id: int(r.fingerprint, 16) for r in found.itertuples()} == expected
    assert dict(zip(found["doc_id"], found["component_id"], strict=True)) == groups_of(expected, 2)


@pytest.mark.parametrize("most", [1, 2, 3])
def test_crowded_index_entries_give_the_same_groups(spark, most, monkeypatch):
    rng = np.random.default_rng(3)
    base = int(rng.integers(0, 1 << 62))
    prints = {base ^ sum(1 << int(b) for b in rng.choice(24, rng.integers(0, 7), replace=False)) for _ in range(150)}
    prints |= {int(x) for x in rng.integers(0, 1 << 62, 50)}
    table = spark.createDataFrame([(p,) for p in prints], "fp long")
    expected = groups_of({p: p for p in prints}, most)
    for pairwise in (64, 4):
        monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
        links = simhash.linked_fingerprints(table, most)
        assert all(bin(r.a ^ r.b).count("1") <= most for r in links.collect())
        found = {r.node: r.component for r in simhash.smallest_reachable(links).collect()}
        assert {p: found.get(p, p) for p in prints} == expected


def test_near_duplicates_of_odd_rows(odd):
    found = simhash.near_duplicates(odd).toPandas()
    assert len(found) == 8
    assert set(found[found["fp"] == 0]["doc_id"]) == {1, 2, 3}
    assert set(found[found["fp"] == 0]["component_id"]) == {1}
    kept = simhash.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 7]


def test_different_texts_under_one_id_are_judged_one_by_one(spark):
    # Invented texts.
    a, b, c = ("one two three four five", "red green blue black white", "north south east west up")
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in ((3, a), (5, a), (5, b), (5, c), (5, c), (7, b))], DOCS)
    assert sorted((r.doc_id, r.text) for r in simhash.without_near_duplicates(docs).collect()) == sorted([(3, a), (5, b), (5, c)])


def test_mixture_sums_up_to_targets(spark, sf, documents):
    found = jobs.source_mixture(spark, sf).toPandas().merge(documents[["doc_id", "source", "text"]], on="doc_id")
    assert (found["size"] == found["text"].map(lambda t: len(WORD.findall(t)))).all()
    sizes = found.groupby("source")["size"].sum()
    order = sorted(sizes.index)
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, full = dict.fromkeys(order, 0.0), set()
    while True:  # share, cut off what is above, share the rest again
        rest = sizes.sum() - sum(3 * sizes[s] for s in full)
        target = {s: 3.0 * sizes[s] if s in full else rest * weights[s] / sum(weights[x] for x in order if x not in full) for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    for source, rows in found.groupby("source"):
        assert rows["target"].iat[0] == pytest.approx(target[source])
        assert rows["taken"].sum() == round(target[source])
    assert (found["taken"] <= 3 * found["size"]).all()
    again = jobs.source_mixture(spark, sf).toPandas().merge(found, on="doc_id")
    assert (again["taken_x"] == again["taken_y"]).all()


def test_mixture_of_odd_rows(spark, odd):
    found = mixing.mixture(odd).toPandas()
    assert len(found) == 8
    by_source = found.groupby("source", dropna=False)
    assert by_source["taken"].sum().sum() == pytest.approx(found["size"].sum(), abs=4)
    assert (found["taken"] <= 3 * found["size"]).all()
    mixed = mixing.mixed_documents(odd.withColumn("size", F.lit("mine")))
    assert set(odd.columns) < set(mixed.columns)
    assert mixed.where("text is null").isEmpty()
    assert mixing.mixture(odd.limit(0)).isEmpty()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_base_secrets_equal_the_plain_patterns(spark, sf, documents):
    found = jobs.secret_spans(spark, sf).toPandas().set_index("doc_id")
    for r in documents.itertuples():
        spans = plain_spans(r.text)
        listed = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        row = found.loc[r.doc_id]
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]


def test_shared_random_strings_are_examples(spark):
    # Invented strings that only look like credentials.
    shared, own = "Zx9Qw7Er5Ty3Ui1Op2As4Df6Gh8Jk", "Lm3Nb5Vc7Xz9Qa1Ws2Ed4Rf6Tg8Yh"
    rows = [(i, f"{i} key {shared} end", "en", f"s{i}", 9) for i in range(5)] + [(9, f"mine {own} my password= \"abcdefgh1\"", "en", "s9", 9), (10, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in secret_scan.scan(docs).select("doc_id", secret_scan.listed(F.col("spans")).alias("spans")).collect()}
    assert all(found[i].spans == "" for i in range(5)) and found[10].spans == ""
    assert found[9].spans == "random:5:34,assign:38:58"
    texts = {r.doc_id: r.text for r in secret_scan.without_secrets(docs).collect()}
    assert texts[0] == f"0 key {shared} end" and texts[10] is None
    assert texts[9] == 'mine [SECRET] my [SECRET]"'


def test_copies_within_one_owner_stay_live(spark):
    # An invented string that only looks like a credential.
    own = "Lm3Nb5Vc7Xz9Qa1Ws2Ed4Rf6Tg8Yh"
    docs = spark.createDataFrame([(i, f"{i} key {own} end", "en", "s", 9) for i in range(50)], DOCS)
    assert secret_scan.scan(docs).where("size(spans) = 1 and spans[0].live and spans[0].repositories = 50").count() == 50
    assert {r.text for r in secret_scan.without_secrets(docs).collect()} == {f"{i} key [SECRET] end" for i in range(50)}


def test_token_counts_equal_the_library(spark, sf, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = jobs.document_tokens(spark, sf).toPandas().set_index("doc_id")["n_tokens"]
    expected = [len(x) for x in library.encode_batch(documents["text"].tolist(), add_special_tokens=False)]
    assert found.loc[documents["doc_id"]].tolist() == expected
    counter = token_counts.PieceCounter(path)
    characters = [chr(c) for c in range(0x3000)] + [chr(c) for c in range(0x3000, 0x110000, 97) if not 0xD800 <= c < 0xE000]
    for c in characters:
        text = f"a{c}b {c}{c} 1{c}2  {c} \n{c}"
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), hex(ord(c))
    for text in ("it's <|endoftext|> here", " <|endoftext|>", "x" * 5000, "\n\n  a", "a \n ", ""):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False))
    assert counter.count(None) == 0


def test_pieces_are_forgotten_and_learned_again():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    small, large = token_counts.PieceCounter(path, {" the": 1}, limit=5), token_counts.PieceCounter(path)
    text = " ".join(f"the word{i} {'long' * 30}" for i in range(50))
    assert small.count(text) == large.count(text)
    assert len(small) <= 6 and regex.fullmatch(token_counts.PIECES, " the")


def test_toxicity_on_held_out_documents(spark, sf):
    found = jobs.toxicity_scores(spark, sf).toPandas()
    labels = spark.read.parquet(f"{sf}/labels.parquet").toPandas()
    assert (found["held_out"] == found["doc_id"].map(lambda i: zlib.crc32(str(i).encode()) % 5 == 0)).all()
    assert found["score"].between(0, 1).all()
    held = found[found["held_out"]].merge(labels, on="doc_id")
    assert held["score"][held["toxic"] == 1].mean() > held["score"][held["toxic"] == 0].mean() + 0.2
    assert held["predicted"][held["toxic"] == 0].mean() < 0.02


def test_toxicity_of_odd_rows_and_without_labels(spark, odd):
    labels = spark.createDataFrame([(4, 1), (None, 1), (99, 0), (5, None)], "doc_id long, toxic int")
    weights = toxicity.fit(toxicity.examples_from(odd, labels))
    scores = [r[0] for r in odd.select(toxicity.score_column(F.col("text"), weights)).collect()]
    assert len(scores) == 8 and all(0 <= s <= 1 for s in scores)
    nothing = toxicity.fit(toxicity.examples_from(odd, labels.limit(0)))
    assert {r[0] for r in odd.select(toxicity.score_column(F.col("text"), nothing)).collect()} == {0.5}


def test_language_of_held_out_documents(spark, sf, documents):
    found = jobs.document_languages(spark, sf).toPandas().merge(documents, on="doc_id")
    held = found[found["held_out"]]
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97
    assert held["score"].between(0, 1).all()


def test_language_sample_is_even_and_takes_the_lowest_hashes(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "de" if i < 20 else "en", "x", 1) for i in range(2000)], DOCS)
    found = language_id.sample_by_language(docs, size=200).toPandas()
    hashes = docs.select("lang", F.xxhash64("doc_id").alias("order")).toPandas().sort_values("order").groupby("lang")["order"]
    for lang, n in (("de", 20), ("en", 180)):
        assert sorted(found[found["lang"] == lang]["order"]) == hashes.get_group(lang).head(n).tolist()


def test_language_of_odd_rows(spark, odd):
    odd = odd.withColumn("order", F.lit(1))
    model = language_id.fit(language_id.sample_by_language(odd))
    found = {r.doc_id: r.x for r in odd.select("doc_id", language_id.language_column(F.col("text"), model).alias("x")).collect()}
    assert found[1].lang == found[2].lang == found[3].lang == "und"
    assert found[5].lang == found[7].lang == found[None].lang == "en"  # the only language of rows with an id
    empty = language_id.fit(language_id.sample_by_language(odd.limit(0)))
    assert {r[0] for r in odd.select(language_id.language_column(F.col("text"), empty).lang).collect()} == {"und"}


@pytest.mark.parametrize("n", [2, 3, 5, 6, 40])
def test_codewords_differ_in_many_bits(n):
    codes = language_id.codewords(n).astype(int)
    apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert len(codes) == n and min(apart) >= (1 if n == 2 else 2)


def test_base_scores_equal_word_frequencies(spark, sf, documents):
    found = jobs.text_likelihoods(spark, sf).toPandas().set_index("doc_id")
    tokens = {r.doc_id: [*WORD.findall(ascii_lower(r.text)), None] for r in documents.itertuples()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        row = found.loc[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held[i], len(words), sum(counts[w] > 0 for w in words), n)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    unseen = found[found["held_out"]]
    assert unseen["score"].sum() > unseen["base_score"].sum()
    assert unseen["bits_per_byte"].mean() < 2.5


def test_word_probabilities_add_up_to_one():
    words = [b"ab", b"abc", b"b", context_mixing.END]
    counts = np.zeros((len(context_mixing.CONTEXTS), 2 << context_mixing.BITS), np.float32)
    spelled = context_mixing.spell(words)
    for k, slots in enumerate(spelled.slots):
        np.add.at(counts[k], (slots * 2 + spelled.bits).ravel(), 1)
    counts = counts.reshape(len(counts), -1, 2)
    mixer = context_mixing.Mixer(counts)
    mixer.learn(lambda measure: measure(counts, [(words, np.full(len(words), 2.0))]))
    # The first byte of a text is a letter of some word, or the space of an empty one, or the end.
    first = [bytes([b]) for b in range(256)]
    steps = []
    for letter in first:
        part = context_mixing.spell([letter]) if letter != b"\n" else context_mixing.spell([context_mixing.END])
        at = part.step[0]
        odds = [t[s[at]] for t, s in zip(mixer.odds, part.slots, strict=True)]
        mixed = mixer.mixed(odds, mixer.gate([t[s[at]] for t, s in zip(mixer.levels, part.slots, strict=True)]))
        final = (mixed + mixer.refined[part.nodes[at], mixer.place(mixed)]) / 2
        steps.append(np.prod(1 / (1 + np.exp(np.where(part.bits[at], -final, final)))))
    assert sum(steps) == pytest.approx(1)


def test_recalled_and_spelled_words_share_one():
    """Three words, one of them unseen, whose spellings are all there are."""
    n, spelled = np.array([6, 2, 0]), np.array([0.2, 0.3, 0.5])
    found = 10 ** context_mixing.recalled_or_spelled(n, np.log10(spelled), total=8, distinct=2)
    assert found.sum() == pytest.approx(1) and found[0] > found[1] > found[2]


NEIGHBOURS = ["the cat sat on the mat", "the cat ran", "a dog sat on the cat", None, "the cat sat on the mat", "mat the on sat cat the", "the bird sat"]


def test_pairs_of_words_equal_plain_counts(spark):
    """The last three texts are held out."""
    docs = spark.createDataFrame([(i > 3, t) for i, t in enumerate(NEIGHBOURS)], "held_out boolean, text string")
    texts = [context_mixing.tokens(t and t.encode()) for t in NEIGHBOURS]
    seen = texts[:4]
    n, pairs = Counter(w for ws in seen for w in ws), Counter(p for ws in seen for p in zip([context_mixing.END, *ws], ws))
    followers = Counter(a for a, _ in pairs)
    alone = {w: -1 - i / 7 for i, w in enumerate(sorted({w for ws in texts for w in ws}))}

    counted = word_pairs.pair_counts(docs, context_mixing.tokens)
    words = word_pairs.with_followers(spark.createDataFrame([(w, n[w], s) for w, s in alone.items()], "word binary, n long, score double"), counted)
    gains = {r.pair: r for r in word_pairs.pair_gains(counted, words).collect()}
    words = {bytes(r.word): r for r in words.collect()}
    for i, ws in enumerate(texts):
        own, kind = (1, "own") if i < 4 else (0, "new")
        hashes = word_pairs.word_hashes(ws)
        keys = word_pairs.pair_keys(word_pairs.preceding(hashes), hashes)
        found = sum(words[w][kind] for w in ws) + sum(gains[k][kind] for k in keys.tolist() if k in gains)
        expected = 0
        for a, b in zip([context_mixing.END, *ws], ws):
            expected += math.log10((max(pairs[a, b] - own, 0) + followers[a] * 10 ** alone[b]) / (n[a] - own + followers[a])) if n[a] else alone[b]
        assert found == pytest.approx(expected)


def test_order_of_words_bears_on_the_score(spark):
    docs = spark.createDataFrame([(i, t, "en", "x", 1) for i, t in enumerate(NEIGHBOURS)], DOCS)
    scores = [context_mixing.score_texts(docs, F.col("doc_id") > 3, frequent=n, frequent_pairs=n).orderBy("doc_id").toPandas()["score"] for n in (1, 1000)]
    assert scores[0].tolist() == pytest.approx(scores[1].tolist())  # whether words and pairs are looked up or joined
    assert scores[0][4] > scores[0][5] + 1  # the same words in another order


def test_all_documents_bear_on_the_weights(spark):
    """Other ids for the same texts change no score, since no choice of documents is made by id."""
    rng = np.random.default_rng(8)
    # Invented words.
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), rng.integers(1, 7))) for _ in range(5)) for _ in range(900)]
    scores = []
    for first in (0, 5000):
        docs = spark.createDataFrame([(first + i, t, "en", "x", 1) for i, t in enumerate(texts)], DOCS)
        scores.append(context_mixing.score_texts(docs, F.lit(False)).orderBy("doc_id").toPandas()["score"])
    assert scores[0].tolist() == pytest.approx(scores[1].tolist(), rel=1e-6)


def test_likelihood_of_odd_rows(odd):
    found = context_mixing.score_texts(odd, F.coalesce(F.col("doc_id") == 5, F.lit(False))).toPandas()
    assert len(found) == 8
    blank = found[found["doc_id"].isin([1, 2, 3])]
    assert (blank["n_tokens"] == 1).all() and blank["score"].nunique() == 1
    assert (found["score"] < 0).all() and np.isfinite(found["score"]).all()
    assert found[found["doc_id"] == 5]["n_tokens"].item() == 30001


def test_leaks_exact_and_edited(spark, sf, documents):
    items = spark.read.parquet(f"{sf}/benchmark.parquet").toPandas()
    plain = lambda t: " ".join(re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]", " ", ascii_lower(t)).split())
    texts = {r.doc_id: f" {plain(r.text)} " for r in documents.itertuples()}
    expected = {(d, r.item_id) for r in items.itertuples() for d, t in texts.items() if f" {plain(r.text)} " in t}
    found = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, sf).collect()}
    assert found >= expected and len(found - expected) <= 0.1 * len(expected) + 1

    rng, clean = np.random.default_rng(5), documents["text"].iloc[3]
    rows = []
    for r in items.itertuples():
        words = r.text.split()
        for at in rng.choice(len(words), max(1, len(words) // 12), replace=False):
            words[at] = "changed" if at % 2 else ""
        rows.append((r.item_id + 1000, f"{clean[:300]} {' '.join(words)} {clean[300:600]}", "en", "x", 1))
    edited = spark.createDataFrame([*rows, (1, clean, "en", "x", 1), (2, None, None, None, None), (3, "", "", "", 0)], DOCS)
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(edited, spark.read.parquet(f"{sf}/benchmark.parquet")).collect()}
    assert len(found & {(i + 1000, i) for i in items["item_id"]}) >= 0.95 * len(items)
    assert not {d for d, _ in found} & {1, 2, 3}


def test_leaks_with_odd_items(spark, odd):
    items = spark.createDataFrame([(1, None), (2, ""), (3, "b C, d"), (4, "b C, d"), (5, "word " * 50)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(odd, items).collect()}
    assert found == {(7, 3), (5, 5)}
    assert decontamination.contaminated(odd, items.limit(0)).isEmpty()


def test_common_passages_stay_leaks(spark):
    """A passage in most documents keeps its seeds, however frequent they are."""
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(i, f"start{i} {passage} end{i}", "en", "x", 1) for i in range(300)], DOCS)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert decontamination.contaminated(docs, items).count() == 300


def test_edited_copies_of_items_with_a_common_half(spark):
    """An edited copy that shares only a very common phrase with the item is found, whatever else the corpus holds."""
    # Invented words.
    words = [f"w{i}" for i in range(30)]
    edited = ["changed" if i in (16, 21, 26) else w for i, w in enumerate(words)]
    docs = [(i, f"start{i} {' '.join(words[:16])} end{i}", "en", "x", 1) for i in range(200)]
    docs += [(1000, " ".join(words), "en", "x", 1), (1001, f"before {' '.join(edited)} after", "en", "x", 1)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in decontamination.contaminated(spark.createDataFrame(docs, DOCS), items).collect()}
    assert found == {1000: 1.0, 1001: pytest.approx((27 - 0.3) / 30)}


@pytest.mark.parametrize("kind", ["changed", "missing", "added"])
def test_edited_copies_against_aligning_every_pair(spark, kind):
    """Copies with edits at several rates, in words made up for the test."""
    draw = np.random.default_rng(3)
    items = {i: [f"w{x}" for x in draw.integers(0, 3000, n)] for i, n in enumerate([6, 11, 17, 23, 40, 40, 60] * 3)}
    texts = {}
    for i, words in items.items():
        for rate in (0.05, 0.1, 0.17, 0.25):
            hit = draw.random(len(words)) < rate
            edited = {
                "changed": [f"x{draw.integers(10**6)}" if h else w for w, h in zip(words, hit, strict=True)],
                "missing": [w for w, h in zip(words, hit, strict=True) if not h],
                "added": [y for w, h in zip(words, hit, strict=True) for y in ([w, f"x{draw.integers(10**6)}"] if h else [w])],
            }[kind]
            texts[len(texts)] = [f"before{i}", *edited, "after"]
    # Every fourth word followed by another; and four words changed with only four left in a row.
    texts[1000] = ["start", *(y for k, w in enumerate(items[4]) for y in ([w, f"y{k}"] if k % 4 == 3 else [w]))]
    texts[1001] = ["z" if k in (4, 9, 14, 19) else w for k, w in enumerate(items[3])]
    hashes = WordHashes()
    hashed = lambda words: hashes.of([w.encode() for w in words])
    want = {
        (d, i) for d, text in texts.items() for i, item in items.items()
        if len(set(item) & set(text)) >= len(set(item)) / 2 and decontamination.align(hashed(item), hashed(text), 0.1)[0] >= 0.8 * len(item)
    }
    docs = spark.createDataFrame([(d, " ".join(x), None, None, None) for d, x in texts.items()], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert {(1000, 4), (1001, 3)} <= found <= want
    assert found == want if kind != "added" else len(found) >= 0.9 * len(want)


def test_secrets_are_masked_in_rows_without_an_id(spark):
    """Credentials made up for the test."""
    key = hashlib.sha256(b"made up").hexdigest()[:20].upper() + "xYz9Qw7Lm2Kp"
    rows = [(None, f"key {key} end", None, "a", 1), (5, "no key", None, "a", 1), (5, f"another {key}", None, "a", 1), (6, None, None, None, None)]
    kept = secret_scan.without_secrets(spark.createDataFrame(rows, DOCS)).collect()
    assert len(kept) == 4 and not any(key in (r.text or "") for r in kept)
