"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit position of the hashes of the
document's word shingles. Documents whose fingerprints differ in few bits are
near copies. Pairs are found through an inverted index over the fingerprint's
eight positional bytes with count filtering: ``d`` differing bits touch at
most ``d`` bytes, so a pair must share at least ``8 - d`` positional bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.components import smallest_reachable
from flowwatch.llm.tables import written

SEED = 42
#: Hashes counted at once, which bounds the memory that a very long text needs.
CHUNK = 1 << 17
#: An index entry with more fingerprints than this is linked through its fingerprints' neighbourhoods instead of pair by pair.
PAIRWISE = 64


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The text's SimHash as a signed 64-bit number.

    A-Z are lower-cased; words are runs without ASCII white space; shingles
    repeat as often as they occur. A text with fewer words than a shingle is
    one shingle; a null text or one without words has fingerprint 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    first, last = starts[: len(words) - size + 1], ends[size - 1 :]
    digest, bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(first), CHUNK):
        spans = zip(first[at : at + CHUNK].tolist(), last[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([digest(line[i:j], SEED) for i, j in spans], ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(first)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one column ``fp`` of distinct fingerprints. Each link
    joins two fingerprints that lie within ``max_bits``, and any two such
    fingerprints are connected by links, though not always directly.

    The index key is a set of positional bytes: the eight positions form
    ``max_bits + 2`` blocks, of which at least two are equal in any pair, so
    each pair meets under some key of two blocks. Under a key, the shared
    positional bytes of each pair are tallied, and pairs that reach the
    guaranteed minimum are verified bit by bit. An entry with very many
    fingerprints would give a quadratic number of pairs; its fingerprints are
    linked through common neighbours instead, which finds the same groups.
    """
    if not 0 < max_bits <= 4:
        raise ValueError("max_bits must be from 1 to 4")
    blocks = [[int(p) for p in x] for x in np.array_split(range(8), max_bits + 2)]
    masks = [sum(0xFF << (8 * p) for p in a + b) for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])
    entries = prints.select("fp", F.explode(keys).alias("key")).select("fp", "key.*")
    sizes = entries.groupBy("part", "bytes").count().where("count > 1")
    entries = written(entries.join(sizes, ["part", "bytes"]), "index")

    lists = entries.where(F.col("count") <= PAIRWISE).groupBy("part", "bytes").agg(F.sort_array(F.collect_list("fp")).alias("fps"))
    pairs = lists.select("fps", F.explode("fps").alias("a")).select("a", F.explode(F.filter("fps", lambda x: x > F.col("a"))).alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((differ.bitwiseAND(F.lit((0xFF << (8 * p)) - (1 << 64 if p == 7 else 0))) == 0).cast("int") for p in range(8))
    near = pairs.where((shared >= 8 - max_bits) & (F.bit_count(differ) <= max_bits))

    crowded = entries.where(F.col("count") > PAIRWISE).select("fp").distinct()
    return near.unionByName(_through_neighbours(crowded, max_bits)).distinct()


def _through_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``prints`` without forming pairs.

    Two fingerprints lie within ``max_bits`` exactly if some 64-bit number
    lies within half that distance of both (for an odd distance: within the
    smaller half of one and the larger half of the other). So each
    fingerprint names all numbers around it, and those that name the same
    number are linked to the smallest one that is near enough to it.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [F.lit(0).cast("long")]
    radius = [0]
    for r in range(1, far + 1):
        for bits in combinations(range(64), r):
            flip = sum(1 << b for b in bits)
            flips.append(F.lit(flip - (1 << 64) if flip >> 63 else flip))
            radius.append(r)
    around = F.arrays_zip(F.array(*flips).alias("flip"), F.array(*[F.lit(r) for r in radius]).alias("r"))
    named = prints.select("fp", F.explode(around).alias("x")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("x.flip")).alias("middle"), F.col("x.r").alias("r")
    )
    hubs = named.where(F.col("r") <= near).groupBy("middle").agg(F.min("fp").alias("a"))
    return named.join(hubs, "middle").where("fp != a").select("a", F.col("fp").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint ``fp`` and ``component_id``.

    ``component_id`` is the smallest id among the documents that are
    reachable by links of at most ``max_bits`` differing bits. Null and empty
    texts have fingerprint 0 and are near copies of each other. Rows with a
    null id get a component like any other; repeated rows stay repeated.
    """
    return _grouped(docs, shingle, max_bits, id_col, text_col).drop("component")


def _grouped(docs: DataFrame, shingle: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``near_duplicates`` with ``component``, a fingerprint that names the component even if ids repeat."""
    prints = written(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("fp")), "fingerprints")
    groups = written(prints.groupBy("fp").agg(F.min("id").alias("first")), "groups")
    parts = smallest_reachable(linked_fingerprints(groups.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    groups = groups.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    found = written(groups.join(least, "component").select("fp", "component", "component_id"), "components")
    return prints.join(found, "fp").select(F.col("id").alias(id_col), "fp", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` but belong to different groups are judged one
    by one. Rows without a ``doc_id`` can't be told apart and stay.
    """
    found = _grouped(docs, shingle, max_bits).where("doc_id is not null")
    copies = found.where("doc_id != component_id").select("doc_id")
    repeated = found.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs.join(copies.distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = written(repeated, "repeated")
    kept = docs.join(copies.unionByName(repeated).distinct(), "doc_id", "left_anti").select(docs.columns)
    first = found.where("doc_id = component_id").groupBy("component", "doc_id").agg(F.min("fp").alias("_fp")).select("doc_id", "_fp")
    again = docs.join(repeated, "doc_id", "left_semi").withColumn("_fp", fingerprint_column(F.col("text"), shingle))
    return kept.unionByName(again.join(first, ["doc_id", "_fp"], "left_semi").dropDuplicates(["doc_id", "_fp"]).select(docs.columns))
