"""Publishing flows to the topic as keyed JSON messages.

``encode_messages`` turns a flow table into (key, value) text pairs the way
the replay producer does: the key is the row's ``id`` in decimal text and the
value a JSON object with every field present. ``publish`` sends them to a
Kafka topic (all replicas acknowledge, with retries) or appends them to a
file topic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowwatch.functions.times import instant
from flowwatch.schemas import FLOW_COLUMNS, MESSAGE_COLUMNS
from flowwatch.sources.topic import FileTopic, KafkaTopic, Topic

ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def _double_fields(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def encode_messages(flows: DataFrame, published_at: Column | dt.datetime, key_column: str = "id",
                    run_tag: str | None = None) -> DataFrame:
    """Flows to (key, value): key is ``id`` as text (null id, null key); value is JSON.

    The JSON object holds the 45 flow columns in table order, then ``log_id``
    (the key, as a string) and ``producer_timestamp`` (``published_at`` as
    ISO-8601 UTC with microseconds). With ``run_tag`` (a looping replay passes
    its start time in epoch seconds) the key is ``<id>-<run_tag>``, so each
    loop's flows keep distinct keys. Null and NaN are written as null,
    infinities as the bare tokens Infinity and -Infinity, integers without a
    decimal point. Column types come from the table, so a column with a blank
    is never turned into floats.
    """
    doubles = set(_double_fields(flows))
    key = F.col(key_column).cast("string")
    if run_tag is not None:
        key = F.concat(key, F.lit(f"-{run_tag}"))
    fields = [
        (F.when(~F.isnan(F.col(c)), F.col(c)) if c in doubles else F.col(c)).alias(c) for c in FLOW_COLUMNS
    ] + [key.alias("log_id"), F.date_format(instant(published_at), ISO_MICROS_UTC).alias("producer_timestamp")]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    if doubles:
        names = "|".join(sorted(doubles))
        text = F.regexp_replace(text, f'([{{,]"(?:{names})"):"(-?Infinity)"', "$1:$2")
    return flows.select(key.alias("key"), text.alias("value"))


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _file_records(messages: DataFrame, topic: FileTopic, base: dict[int, int], broker_time: Column) -> DataFrame:
    """Topic records for a file topic: partition by key hash, offsets after ``base``.

    Null keys are spread by a hash of the value. Offsets grow with append order
    and are unique per partition; like a compacted topic they may have gaps.
    One counting pass (a row per Spark partition reaches the driver) packs the
    per-task id ranges densely, so offsets stay below the row count of the
    publish times a small factor.
    """
    part = F.when(F.col("key").isNotNull(), F.pmod(F.hash("key"), F.lit(topic.partitions))).otherwise(
        F.pmod(F.hash("value"), F.lit(topic.partitions))
    )
    base_map = F.create_map(*[F.lit(x) for p, o in sorted(base.items()) for x in (int(p), int(o))]) if base else None
    floor = F.coalesce(F.try_element_at(base_map, F.col("partition")), F.lit(0).cast("long")) if base_map is not None \
        else F.lit(0).cast("long")
    widest = messages.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0] or 0
    mid = F.monotonically_increasing_id()
    packed = F.shiftright(mid, _ROW_BITS) * F.lit(int(widest)) + mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        messages.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic.name).alias("topic"),
            part.cast("int").alias("partition"),
            broker_time.cast("timestamp").alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        .withColumn("offset", floor + packed)
        .select(*MESSAGE_COLUMNS)
    )


def publish(messages: DataFrame, topic: Topic, broker_time: Column | dt.datetime | None = None) -> None:
    """Send (key, value) messages to ``topic``.

    Kafka: written with ``acks=all`` and retries, keyed by ``log_id``. File
    topic: appended as new Parquet files, stamped with ``broker_time``
    (default: the current time).
    """
    if isinstance(topic, KafkaTopic):
        writer = (
            messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.bootstrap_servers)
            .option("topic", topic.name)
            .option("kafka.acks", "all")
            .option("kafka.retries", "5")
            .option("kafka.enable.idempotence", "true")
        )
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark = messages.sparkSession
    bt = instant(broker_time) if broker_time is not None else F.current_timestamp()
    records = _file_records(messages, topic, topic.end_offsets(spark), bt)
    records.write.mode("append").parquet(topic.path)
