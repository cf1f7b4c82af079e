"""Near-duplicate vectors by cosine, compared in tiles of 8-bit numbers.

Vectors of a group are cut into blocks, and each pair of blocks is one tile
for one task. A tile is first multiplied as 8-bit numbers. Every vector knows
the length of what its rounding lost, so each product has a firm bound on its
error, and only where the true cosine may reach the threshold is it computed
again in double precision. No link is missed and none is false.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.components import smallest_reachable
from flowwatch.llm.tables import written

#: Rows of a tile that are multiplied at once, which bounds a task's memory.
STRIP = 512


class Block:
    """Unit vectors in double precision and as 8-bit numbers times a scale, with the length of the difference."""

    def __init__(self, vectors: np.ndarray):
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        self.small = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.lost = np.linalg.norm(self.unit - self.scale[:, None] * self.small, axis=1)
        # Sums of products of 8-bit numbers stay exact in this type.
        self.factors = self.small.astype(np.float32 if vectors.shape[1] <= 1000 else np.float64)

    def links(self, other: Block, rows: slice, threshold: float) -> np.ndarray:
        """Which of ``rows`` and of the other block's vectors have a cosine of at least ``threshold``."""
        near = (self.factors[rows] @ other.factors.T) * self.scale[rows, None] * other.scale
        most = near + self.lost[rows, None] + (1 + self.lost[rows, None]) * other.lost + 1e-6
        found = most >= threshold
        a, b = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
        if len(a):
            at = np.ix_(a, b)
            found[at] &= self.unit[rows][a] @ other.unit[b].T >= threshold
        return found


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (for each item, an item of its group) after linking items ``a`` to items ``b``."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(group, high, low)
        while (lower := group[group]).tobytes() != group.tobytes():
            group = lower
    return group


def compare_tile(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each vector of a tile that has links in it: ``links``, counting copies, and ``root``, one node of its group there."""
    tile = tile.sort_values("node", ignore_index=True)
    vectors, copies = np.stack(tile["vector"].to_numpy()).astype(np.float64), tile["copies"].to_numpy()
    first = np.flatnonzero(tile["block"] == tile["low"])
    same = tile["low"].iat[0] == tile["high"].iat[0]
    second = first if same else np.flatnonzero(tile["block"] == tile["high"])
    links, group = np.zeros(len(tile), np.int64), np.arange(len(tile))
    if len(first) and len(second):
        left = Block(vectors[first])
        right = left if same else Block(vectors[second])
        for at in range(0, len(first), STRIP):
            rows = slice(at, min(at + STRIP, len(first)))
            found = left.links(right, rows, threshold)
            if same:
                found[np.arange(found.shape[0]), np.arange(rows.start, rows.stop)] = False
            a, b = np.nonzero(found)
            links[first[rows]] += found @ copies[second]
            if not same:
                links[second] += copies[first[rows]] @ found
            group = join_groups(group, first[rows][a], second[b])
    linked = links > 0
    node = tile["node"].to_numpy()
    return pd.DataFrame({"node": node[linked], "links": links[linked], "root": node[group[linked]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", block: int = 2048) -> DataFrame:
    """One row per row of ``vectors``: id, ``n_links`` and ``component_id``, the smallest id reachable by links.

    Only vectors of the same group and length are compared. A vector that is
    null, zero, or holds nulls or non-finite numbers, or whose group is null,
    links with nothing and is its own component. Equal vectors are compared
    once and counted as often as they occur. ``block`` bounds the vectors that
    a task holds; the work of a group grows with the square of its distinct
    vectors, spread evenly over tasks.
    """
    vector, group = F.col(vector_col), F.col(group_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = group.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), group.alias("group"), vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = rows.where("usable").groupBy("group", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = written(distinct.select(F.monotonically_increasing_id().alias("node"), "*", F.size("vector").alias("length")), "vectors")

    sizes = distinct.groupBy("group", "length").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    blocks = distinct.join(sizes, ["group", "length"]).withColumn("block", F.pmod(F.hash("node"), "blocks"))
    tiles = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.select("group", "length", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector")
    compared = tiles.groupBy("group", "length", "low", "high").applyInPandas(lambda tile: compare_tile(tile, threshold), "node long, links long, root long")
    compared = written(compared, "links")

    parts = smallest_reachable(compared.select("node", "root"))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.join(parts, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = found.groupBy("component").agg(F.min("first").alias("component_id"))
    found = written(found.join(least, "component").select("group", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "components")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = rows.where("usable").join(found, ["group", "vector"]).select("id", "n_links", "component_id")
    return linked.unionByName(alone).withColumnRenamed("id", id_col)
