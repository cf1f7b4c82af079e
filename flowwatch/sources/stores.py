"""Readers of the two flow stores and the alert bookkeeping tables.

The normal store is Parquet partitioned by ``proto``, below a folder for each
write. The harmful store is an append-only write log whose current document per
``log_id`` is the write with the largest ``write_seq``. Stores with a list of live
folders are read by it (see ``flowwatch.sources.live``), others whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowwatch.schemas import (
    ACK_SCHEMA,
    ATTEMPT_SCHEMA,
    CLASSIFIED_COLUMNS,
    CLASSIFIED_SCHEMA,
    HARMFUL_WRITE_SCHEMA,
)
from flowwatch.sources.live import live_list, read_folders


class StoreMissing(Exception):
    """Raised internally when a store path does not exist."""


def _missing(err: AnalysisException) -> bool:
    cond = err.getCondition() if hasattr(err, "getCondition") else None
    return cond == "PATH_NOT_FOUND" or (cond is None and "Path does not exist" in str(err))


def read_optional(read: Callable[[], DataFrame], spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Run ``read``; a store that does not exist yet gives a typed empty frame.

    Only a missing path counts as empty. Any other problem (a corrupt file,
    denied access) is raised, at once or when the result is evaluated.
    """
    try:
        return read()
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise


def normal_store_scan(spark: SparkSession, path: str) -> DataFrame:
    """The whole normal store as classified flows, ``proto`` taken from directory names.

    The declared schema keeps ``proto`` text (a protocol named '6' stays '6');
    a null or empty protocol reads back as null. Columns come out in store
    order, not partition-last order.
    """
    if live := live_list(spark, path):
        return read_folders(spark, path, live.folders).select(*CLASSIFIED_COLUMNS)
    df = spark.read.schema(CLASSIFIED_SCHEMA).option("basePath", path).parquet(path)
    return df.select(*CLASSIFIED_COLUMNS)


def normal_store_optional(spark: SparkSession, path: str) -> DataFrame:
    """``normal_store_scan``, or an empty frame when the store does not exist."""
    if live_list(spark, path):
        return normal_store_scan(spark, path)
    return read_optional(lambda: normal_store_scan(spark, path), spark, CLASSIFIED_SCHEMA)


def harmful_write_log(spark: SparkSession, path: str) -> DataFrame:
    """Every write of a harmful store directory (23 columns plus ``write_seq``)."""
    if live := live_list(spark, path):
        return read_folders(spark, path, live.folders).drop("batch")
    return spark.read.schema(HARMFUL_WRITE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def harmful_store_current(writes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current document per ``log_id``: its write with the largest ``write_seq``.

    Writes with a null ``log_id`` are ignored; repeated writes collapse to one.
    ``max_by`` is a partial aggregate, so a hot ``log_id`` is reduced inside
    each map task before the shuffle. ``columns`` (default: all 23) limits
    what is carried through the aggregate, so the scan reads only those.
    """
    wanted = columns or CLASSIFIED_COLUMNS
    doc_cols = [c for c in wanted if c != "log_id"]
    latest = (
        writes.filter(F.col("log_id").isNotNull())
        .groupBy("log_id")
        .agg(F.max_by(F.struct(*doc_cols), F.col("write_seq")).alias("_doc"))
    )
    return latest.select("log_id", *[F.col("_doc").getField(c).alias(c) for c in doc_cols]).select(*wanted)


def harmful_store_optional(spark: SparkSession, path: str) -> DataFrame:
    """Current harmful documents of a store directory, empty when it does not exist.

    A current write that is not harmful marks a flow that moved to the normal
    store; it is no document.
    """
    read = lambda: harmful_store_current(harmful_write_log(spark, path)).where(F.coalesce("is_harmful", F.lit(True)))
    return read() if live_list(spark, path) else read_optional(read, spark, CLASSIFIED_SCHEMA)


def acks_scan(spark: SparkSession, path: str) -> DataFrame:
    """The append-only acknowledgement log, empty when it does not exist."""
    return read_optional(
        lambda: spark.read.schema(ACK_SCHEMA).option("recursiveFileLookup", "true").parquet(path),
        spark, ACK_SCHEMA,
    )


def attempts_scan(spark: SparkSession, path: str) -> DataFrame:
    """The mail relay's delivery log."""
    return spark.read.schema(ATTEMPT_SCHEMA).parquet(path)
