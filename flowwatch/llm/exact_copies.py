"""Exact copies of texts, found through an extendible-hash index.

The index is a directory over the leading bits of a text's hash; each entry
points to a bucket. A bucket that would hold too many bytes is split by one more
bit, which doubles the directory when no entry is left for the new half. So each
bucket is a range of hashes of bounded size, and one task owns it: it goes
through its texts in the order of their hashes, chains those whose hashes
collide, and compares bytes.

More bits can't split the copies of one text. A hash with very many bytes is
therefore stored on pages of its own, each with its own owner. What the pages
find are a few distinct texts each, which are matched with one another
afterwards.

All tables between the steps lie in the folder that the cluster shares.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.tables import written

#: Bytes of text that a bucket or a page may hold.
BUCKET = 64 << 20
#: A hash with more than this share of a bucket gets pages of its own.
OWN_PAGES = 8
#: Bytes that a row takes besides its text.
ROW = 16

WALKED = {"key": pa.int64(), "page": pa.int32(), "chain": pa.int32(), "first": pa.bool_(), "n": pa.int64(), "sha256": pa.string(), "text": pa.binary()}


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def leading(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def split_directory(sizes: np.ndarray, bucket: int) -> np.ndarray | None:
    """The bucket of each directory entry, or None if one needs more bits than ``sizes`` tells apart.

    ``sizes`` has the bytes under each value of the leading bits. A bucket is
    named by the first of these values that it holds, and has the fewest leading
    bits with which it fits into ``bucket`` bytes.
    """
    buckets, size = np.full(len(sizes), -1), len(sizes)
    while size:
        fits = np.repeat(sizes.reshape(-1, size).sum(axis=1) <= bucket, size)
        new = fits & (buckets < 0)
        buckets[new] = np.flatnonzero(new) // size * size
        size //= 2
    return None if (buckets < 0).any() else buckets


def directory(keys: DataFrame, bucket: int) -> tuple[int, np.ndarray]:
    """Number of leading bits and the bucket of each of their values.

    ``keys`` holds hashes ``key`` with the ``bytes`` of their texts. Their sums
    reach the driver as a few dozen numbers for each bucket of the corpus.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    bits = (total // bucket).bit_length() + 5
    while True:
        counts = keys.groupBy(leading(F.col("key"), bits).alias("entry")).agg(F.sum("bytes").alias("bytes")).toPandas()
        sizes = np.zeros(1 << bits, np.int64)
        sizes[counts["entry"].to_numpy(np.int64)] = counts["bytes"]
        buckets = split_directory(sizes, bucket)
        if buckets is not None:
            return bits, buckets
        bits += 2


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An owner's way through its rows, which come ordered by hash, page and id.

    Gives a row for each document with its place in the index (hash, page and
    chain, which numbers the distinct texts of a hash). When a page of a hash is
    through, each text that has several rows or may have further pages gives a
    row with its size instead of ``first``.
    """
    at, chains, id_type = None, [], None

    def through() -> list[tuple]:
        several = at is not None and at[2] > 1
        return [(x[1], at[0], at[1], k, None, x[3], None, x[0] if several else None) for k, x in enumerate(chains) if several or x[3] > 1]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * (len(WALKED) + 1)
        arrays = [pa.array(c, t) for c, t in zip(columns, [id_type, *WALKED.values()], strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["id", *WALKED])

    for batch in batches:
        id_type, rows = batch.column("id").type, []
        for *place, id_, text in zip(*[batch.column(c).to_pylist() for c in ("key", "page", "pages", "id", "text")], strict=True):
            if place != at:
                rows += through()
                at, chains = place, []
            number = next((k for k, x in enumerate(chains) if x[0] == text), len(chains))
            if number == len(chains):
                chains.append([text, id_, hashlib.sha256(text).hexdigest(), 0])
            own = chains[number]
            own[3] += 1
            rows.append((id_, at[0], at[1], number, own[3] == 1, None, own[2], None))
        yield batch_of(rows)
    if at:
        yield batch_of(through())


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket: int = BUCKET) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are so after ``normalised``; null and empty texts
    are equal too. ``keep_id`` is the smallest id of the rows with the same
    text, and that row is ``kept``; of repeated rows one is. Rows without an id
    come last, so one of them is kept only where no copy has an id.
    ``text_sha256`` is the digest of the normalised text. Other columns are not
    read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).cast("binary").alias("text")).withColumn("key", F.xxhash64("text"))
    keys = written(rows.groupBy("key").agg(F.sum(F.octet_length("text") + F.lit(ROW)).alias("bytes")), "keys")
    large = F.col("bytes") > bucket // OWN_PAGES
    bits, buckets = directory(keys.where(~large), bucket)
    entries = spark.createDataFrame(pd.DataFrame({"entry": np.arange(len(buckets)), "bucket": buckets}))
    paged = written(keys.where(large).select("key", F.ceil(F.col("bytes") / bucket).cast("int").alias("pages")), "pages")

    placed = rows.withColumn("entry", leading(F.col("key"), bits)).join(F.broadcast(entries), "entry").join(paged, "key", "left")
    page = F.coalesce(F.pmod(F.xxhash64("id"), F.col("pages")), F.lit(0)).cast("int")
    placed = placed.select("key", page.alias("page"), F.coalesce("pages", F.lit(1)).alias("pages"), "id", "text",
                           F.when(F.col("pages").isNull(), F.col("bucket")).otherwise(F.xxhash64("key", page)).alias("owner"))
    owned = placed.repartition("owner").sortWithinPartitions("key", "page", F.asc_nulls_last("id")).drop("owner")
    id_type = rows.schema["id"].dataType.simpleString()
    walked = written(owned.mapInArrow(_walk, f"id {id_type}, key long, page int, chain int, first boolean, n long, sha256 string, text binary"), "index")

    place = ["key", "page", "chain"]
    texts = walked.where("first is null")
    whole = texts.where("text is null").select(*place, F.col("id").alias("keep_id"), "n")
    pages = texts.where("text is not null").select(*place, "id", "n", "text")
    matched = pages.groupBy("key", "text").agg(F.min("id").alias("keep_id"), F.sum("n").alias("n"))
    groups = whole.unionByName(pages.drop("id", "n").join(matched, ["key", "text"]).select(*place, "keep_id", "n"))
    found = walked.where("first is not null").drop("n", "text").join(groups, place, "left")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("n", F.lit(1)).alias("group_size"),
        (F.col("first") & F.col("id").eqNullSafe(keep)).alias("kept"), F.col("sha256").alias("text_sha256"),
    )
