"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.tables import written


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``): the smallest node reachable from each node.

    ``edges`` has two columns of equal type; direction, repeats and loops do
    not matter. Nodes that are the smallest of their own component are left
    out, so a caller fills them in with the node itself. Each round links
    every node to the smallest node that its neighbours know (alternating
    large and small stars), which needs a number of rounds logarithmic in the
    component size. Rounds are written to the shared folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, before = written(links, "links"), None
    while (state := _state(links)) != before and state[0]:
        before = state
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("least", "high"))
        large = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        large = written(large.distinct(), "links")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        pulled = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        small = pulled.unionByName(least.withColumnRenamed("least", "low"))
        links = written(small.distinct(), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("digest")).first()
    return row["n"], row["digest"]
