"""Writers of the two flow stores.

Each write goes to a folder of its own, and takes effect when the store's list of
live folders names it (see ``flowwatch.sources.live``). It replaces whatever the
store holds for the same source positions, or, for a batch without topic
records, under the same identity. So a retried micro-batch converges to one
copy, and so does a topic that is read again in other batches. Empty batches
write nothing and create no store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.schemas import CLASSIFIED_COLUMNS, HARMFUL_WRITE_SCHEMA
from flowwatch.sources.fs import exists
from flowwatch.sources.live import Spans, add_write, batch_position, joined, live_list, read_folders

BATCH_DIR_COLUMN = "batch"
#: Numbers of a loaded write log start here, below every position and number that is given out later.
LOADED_FROM = -(1 << 62)


def append_normal(normal: DataFrame, store: str, batch_identity: str | Column, rows: int | None = None,
                  position: Column | None = None, spans: Spans | None = None, folder_each: bool = False) -> bool:
    """Append batches of normal flows to the store, partitioned by ``proto``.

    Layout: ``<store>/batch=<identity>.<write>/proto=<name>/``.
    ``batch_identity`` is one batch's identity, or a column giving each row's
    batch so that many batches are appended in one write. They share its folder,
    so the number of files doesn't grow with that of batches, unless
    ``folder_each`` gives each its own. Either way each batch can be appended
    again by itself. A batch of topic records also gives each row's source ``position`` and the ``spans`` that it
    covers. A rebalance on ``proto`` lets adaptive execution split a hot
    protocol over several writers. Returns whether rows were written.
    """
    spark, write = normal.sparkSession, uuid.uuid4().hex[:8]
    empty = rows == 0 or (rows is None and normal.isEmpty())
    if empty and (isinstance(batch_identity, Column) or not exists(spark, store)):
        return False
    flows = normal.select(*CLASSIFIED_COLUMNS, (position if position is not None else F.lit(None)).cast("long").alias("write_seq"))
    if isinstance(batch_identity, Column):
        flows = normal.select(*CLASSIFIED_COLUMNS, batch_position(batch_identity).alias("write_seq"))
        numbers = [r[0] for r in flows.select("write_seq").distinct().collect()]
        if not folder_each:
            spans, folder = joined((n, n) for n in numbers), f"{BATCH_DIR_COLUMN}=many.{write}"
            flows.hint("rebalance", "proto").write.partitionBy("proto").parquet(f"{store}/{folder}")
            add_write(spark, store, {folder: spans}, spans)
            return True
        name = F.concat(F.lit("b"), F.abs("write_seq"), F.lit(f".{write}"))
        write_small_folders(flows.withColumn(BATCH_DIR_COLUMN, name), store)
        written = {f"{BATCH_DIR_COLUMN}=b{abs(n)}.{write}": ((n, n),) for n in numbers}
        add_write(spark, store, written, tuple(sorted(x for s in written.values() for x in s)))
        return True
    if position is None:
        number = batch_position(batch_identity)
        spans, flows = ((number, number),), flows.withColumn("write_seq", F.lit(number))
    folder = f"{BATCH_DIR_COLUMN}={batch_identity}.{write}"
    if not empty:
        flows.hint("rebalance", "proto").write.partitionBy("proto").parquet(f"{store}/{folder}")
    add_write(spark, store, {} if empty else {folder: spans}, spans)
    return not empty


def write_small_folders(flows: DataFrame, store: str) -> None:
    """Write flows to many small folders that their ``batch`` names, partitioned by protocol.

    Here time goes by the number of files, not by bytes, so rows are dealt over
    all cores however few they are. Neighbouring folders share a task, and a
    large one is cut. ``flows`` is evaluated twice.
    """
    spark = flows.sparkSession
    tasks = max(3 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = flows.repartitionByRange(tasks, BATCH_DIR_COLUMN, "proto", "log_id")
    dealt.write.mode("append").partitionBy(BATCH_DIR_COLUMN, "proto").parquet(store)


def latest_per_log_id(harmful: DataFrame, order: Column) -> DataFrame:
    """One row per non-null ``log_id``: the one with the greatest ``order`` value.

    Extra columns of ``harmful`` are kept; ``order`` must be unique per log_id.
    """
    cols = harmful.columns
    return (
        harmful.filter(F.col("log_id").isNotNull())
        .withColumn("_order", order)
        .groupBy("log_id")
        .agg(F.max_by(F.struct(*[c for c in cols if c != "log_id"]), F.col("_order")).alias("_row"))
        .select("log_id", *[F.col("_row").getField(c).alias(c) for c in cols if c != "log_id"])
        .select(*cols)
    )


def upsert_harmful(batch: DataFrame, store: str, batch_identity: str, write_seq: Column,
                   rows: int | None = None, spans: Spans | None = None) -> bool:
    """Write one batch of harmful documents into the keyed store.

    ``batch`` must hold at most one row per ``log_id``; each row replaces the
    stored document of its ``log_id`` whole if its ``write_seq`` is larger.
    That is the source position for topic records, whose batch also gives the
    ``spans`` it covers. An empty protocol name is stored as null, as the
    proto-partitioned normal store does. Rows without a ``log_id`` don't count.
    A batch left without rows creates nothing, but clears what an earlier try
    stored. Returns whether rows were written.
    """
    spark = batch.sparkSession
    empty = rows == 0 or batch.filter(F.col("log_id").isNotNull()).isEmpty()
    if empty and not exists(spark, store):
        return False
    if spans is None:
        spans = ((batch_position(batch_identity),) * 2,)
    folder = f"{BATCH_DIR_COLUMN}={batch_identity}.{uuid.uuid4().hex[:8]}"
    if not empty:
        out = batch.filter(F.col("log_id").isNotNull()).select(*CLASSIFIED_COLUMNS, write_seq.cast("long").alias("write_seq"))
        out = out.withColumn("proto", F.when(F.col("proto") != F.lit(""), F.col("proto")))
        out.to(HARMFUL_WRITE_SCHEMA).write.parquet(f"{store}/{folder}")
    add_write(spark, store, {} if empty else {folder: spans}, spans)
    return not empty


def keyed_upsert(batch: DataFrame, store: str, batch_identity: str, position: Column | None = None) -> bool:
    """Merge a batch (one row per log_id) into the store so each batch row wins.

    Rows that came from the topic give their source ``position``, the numbering
    that the stream uses, so that a newer record wins whoever writes it. A batch
    without positions gets a number above the largest in the store. When it is
    applied again it keeps the number it has, so a late retry doesn't push aside
    what later batches wrote.
    """
    spark = batch.sparkSession
    if position is not None:
        return upsert_harmful(batch, store, batch_identity, position)
    live = live_list(spark, store)
    folders = live.folders if live else ()
    own = [f for f in folders if f.name.startswith(f"{BATCH_DIR_COLUMN}={batch_identity}.")]
    last = read_folders(spark, store, own or folders).agg(F.max("write_seq")).first()[0]
    return upsert_harmful(batch, store, batch_identity, F.lit(last if own else max(last or 0, 0) + 1))


def load_harmful_log(writes: DataFrame, store: str, batch_identity: str = "initial") -> None:
    """Load an existing write log (23 columns plus ``write_seq``) into a store.

    Its numbers keep their order, but move below all source positions, so that
    any later write of a ``log_id`` replaces a loaded one.
    """
    upsert = writes.withColumn("write_seq", F.col("write_seq") + F.lit(LOADED_FROM))
    folder = f"{BATCH_DIR_COLUMN}={batch_identity}.{uuid.uuid4().hex[:8]}"
    upsert.select(*HARMFUL_WRITE_SCHEMA.fieldNames()).to(HARMFUL_WRITE_SCHEMA).write.parquet(f"{store}/{folder}")
    spans = ((batch_position(batch_identity),) * 2,)
    add_write(writes.sparkSession, store, {folder: spans}, spans)
