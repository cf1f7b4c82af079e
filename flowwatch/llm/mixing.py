"""Mixing sources to target weights by words.

Documents of a source are put into a random order by a hash, their sizes are
summed up along that order, and the mix takes each source from the start up to
its exact budget, going round again where the budget is larger than the source.
Everything is an expression of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.tables import written
from flowwatch.operators.ranking import global_rank

#: A word is a run of characters without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Key ranges in which sizes are summed separately; hashes are uniform, so each holds an equal share of a source.
RANGES_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, the words that each is to give.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and
    share the sum of all sizes by weight. A target stops at ``most`` times the
    source's size; what it can't take is shared again by weight among the
    others, until none is above. That is the same as one level that all
    sources are filled to, each up to its own brim.
    """
    weighted = global_rank(sources, [F.asc_nulls_last("source")], "rank").select("source", "source_size", ((F.col("rank") - 1) % 3 + 1).alias("weight"))
    weighted = written(weighted.withColumn("brim", most * F.col("source_size")), "sources")
    row = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    total, level = row[0] or 0, (row[0] or 0) / (row[1] or 1)
    while True:
        full = F.col("brim") < F.lit(level) * F.col("weight")
        spent, open_ = weighted.agg(F.sum(F.when(full, F.col("brim"))), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (spent or 0)) / open_ if open_ else level
        if higher <= level:
            break
        level = higher
    return weighted.select("source", "source_size", F.least(F.col("brim").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, source, ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` counts repeats: a document taken twice and a half counts 2.5
    times its size. The document at the cut gives only the words that its
    source still lacks, so the sum over a source is its target, rounded.
    Null and empty texts have size 0 and give nothing. The order depends on
    ids, sources and sizes alone, so reruns agree.
    """
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    key = F.xxhash64("id", "source", "size")
    sizes = written(sizes.withColumn("key", key).withColumn("range", F.shiftright("key", 64 - RANGES_BITS)), "sizes")

    ranges = written(sizes.groupBy("source", "range").agg(F.sum("size").alias("words")), "ranges")
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), most)
    starts = _same(starts, targets, "source").withColumnsRenamed({"source": "source_", "range": "range_"})

    before = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("source_")) & (F.col("range") == F.col("range_")))
    budget, whole = F.round("target").cast("long"), F.greatest("source_size", F.lit(1))
    rest = budget % whole - F.col("start") - F.col("before")
    taken = F.floor(budget / whole) * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, most: int = 3) -> DataFrame:
    """The documents of ``docs`` that the mix takes, with ``size``, ``source_size``, ``target`` and ``taken``.

    Columns of these names in ``docs`` are replaced. Rows with the same id,
    source and size each get their common share.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    found = mixture(docs, most=most).groupBy("doc_id", "source", "size").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.ceil(F.avg("taken")).alias("taken"))
    found = found.where("taken > 0").withColumnsRenamed({"doc_id": "_id", "source": "_source"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    sized = docs.withColumn("_size", word_count(F.col("text")))
    return sized.join(found, same & (F.col("_size") == F.col("size"))).drop("_id", "_source", "_size")


def _same(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` where null equals null."""
    right = right.withColumnRenamed(key, "_key")
    return left.join(right, F.col(key).eqNullSafe(F.col("_key"))).drop("_key")
