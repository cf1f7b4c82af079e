"""A global 1-based rank in a total order, computed without one-task windows.

The rows are range-partitioned on the order (sampled boundaries, so a large
input spreads over many tasks), numbered inside each partition, and shifted
by the row counts of the partitions before them. Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order``, which must be a total order.

    The result is checkpointed, so the range boundaries drawn from a sample
    are fixed before the rank is used more than once.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = {int(r["_part"]): int(r["count"]) for r in ranged.groupBy("_part").count().collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part] = total
        total += sizes[part]
    shift = F.create_map(*[F.lit(x) for p, b in sorted(before.items()) for x in (p, b)]) if before else None
    offset = F.coalesce(F.try_element_at(shift, F.col("_part")), F.lit(0)) if shift is not None else F.lit(0)
    return local.withColumn(name, (offset + F.col("_local")).cast("long")).drop("_part", "_local").checkpoint()
