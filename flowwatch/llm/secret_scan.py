"""Secrets in texts, and how widely each of them has been copied.

A credential that many owners have in their files is an example from some
manual; one that a single owner has looks live. The scan therefore counts, over
the whole corpus, the distinct owners and repositories of each candidate by its
hash, never by its text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.tables import written

#: Kinds of secret in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{24,}")

FOUND = "array<struct<start:int, kind:int, end:int, hash:bigint>>"


def looks_random(token: str) -> bool:
    """Upper case, lower case and digits mixed, and nearly as varied as chance makes them."""
    if not (re.search("[A-Z]", token) and re.search("[a-z]", token) and len(re.findall("[0-9]", token)) >= 3):
        return False
    shares = [n / len(token) for n in Counter(token).values()]
    return -sum(p * math.log2(p) for p in shares) >= 0.8 * min(math.log2(len(token)), 6)


def candidates(text: str | None) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the secret) of every candidate, in order; offsets count characters."""
    if not text:
        return []
    hashed = lambda secret: xxhash.xxh64_intdigest(secret) - (1 << 63)
    found = [(m.start(), 0, m.end(), hashed(m[1])) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end(), hashed(m[0])) for m in pattern.finditer(text)]
    known = sorted((start, end) for start, _, end, _ in found)
    at = 0
    for m in RANDOM.finditer(text):
        while at < len(known) and known[at][1] <= m.start():
            at += 1
        if (at == len(known) or known[at][0] >= m.end()) and looks_random(m[0]):
            found.append((m.start(), 3, m.end(), hashed(m[0])))
    return sorted(found)


def candidates_column(text: Column) -> Column:
    names = ("start", "kind", "end", "hash")

    @F.pandas_udf(FOUND)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, x, strict=True)) for x in candidates(text)] for text in texts], dtype=object)

    return of(text)


def scan(docs: DataFrame, owner_col: str = "source", repository_col: str = "doc_id", id_col: str = "doc_id", text_col: str = "text", max_owners: int = 2) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of (start, kind, end, hash, owners, repositories, live).

    Kinds are named in ``KINDS``. Assignments, access keys and long hex
    strings are always listed. Strings that merely look random are listed
    only if they are live: held by at most ``max_owners`` owners in the whole
    corpus, in however many repositories, since copies within one owner don't
    make a credential public. Null and empty texts have no spans. A null owner
    counts as one owner.
    """
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(owner_col).alias("owner"),
        F.col(repository_col).alias("repository"),
        candidates_column(F.col(text_col)).alias("found"),
    )
    scanned = written(scanned, "secrets")
    each = scanned.where(F.size("found") > 0).select("row", "owner", "repository", F.inline("found"))
    held = each.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))
    held = held.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    held = held.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = each.join(held, "hash").withColumn("live", F.col("owners") <= max_owners).where(f"live or kind < {KINDS.index('random')}")
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "hash", "owners", "repositories", "live"))).alias("spans"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return scanned.join(spans, "row", "left").select(F.col("id").alias(id_col), F.coalesce("spans", empty).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x.kind), x.start, x.end)), ",")


def mask(text: str | None, live: set[int]) -> str | None:
    """``text`` with its secrets replaced by ``[SECRET]``; random-looking strings only if their hashes are in ``live``."""
    out, at = [], 0
    for start, kind, end, secret in candidates(text):
        if kind < KINDS.index("random") or secret in live:
            if start >= at:
                out += [text[at:start], "[SECRET]"]
            at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def masked_column(text: Column, live: Column) -> Column:
    @F.pandas_udf("string")
    def of(texts: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series([mask(t, set() if h is None else set(h)) for t, h in zip(texts, hashes, strict=True)], dtype=object)

    return of(text, live)


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; every row stays, and so does every other column.

    Random-looking strings that many owners share are examples and stay as
    they are. Rows are judged by their texts, so those without an id, or with
    the id of another text, are too.
    """
    keyed = docs.withColumn("_text", F.sha2(F.col("text").cast("binary"), 256))
    random = F.filter("spans", lambda x: x.kind == KINDS.index("random"))
    live = scan(keyed, id_col="_text").where("_text is not null").select("_text", F.explode(random).alias("x"))
    live = live.groupBy("_text").agg(F.collect_set("x.hash").alias("_live"))
    return keyed.join(live, "_text", "left").withColumn("text", masked_column(F.col("text"), F.col("_live"))).select(docs.columns)
