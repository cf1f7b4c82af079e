"""Jobs over the raw topic: decoding, cleaning, rejects, route counts and key audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.functions.cleaning import clean_flows
from flowwatch.functions.decode import decode_messages
from flowwatch.operators import audits, routing
import logging

from flowwatch.plans.common import DEFAULT_PUBLISHED_AT, table, work_dir
from flowwatch.session import spread
from flowwatch.sinks.topic import encode_messages, publish
from flowwatch.sources.topic import FileTopic


log = logging.getLogger(__name__)


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "flow_messages"))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into the 47-field wire record, with partition, offset and broker time."""
    return decode_messages(_topic(spark, data_dir))


def flow_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records after the serving-side cleaning rules."""
    return clean_flows(decode_messages(_topic(spark, data_dir)))


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report: topic records that never reach a store, with the first reason.

    The rejects are written to a quarantine table (a new folder under the
    shared working folder), the count per reason is logged, and the table is
    read back.
    """
    path = f"{work_dir(spark, 'quarantine')}/rejects"
    routing.rejects(_topic(spark, data_dir)).write.mode("errorifexists").parquet(path)
    quarantined = spark.read.parquet(path)
    for r in quarantined.groupBy("reason").count().collect():
        log.info("quarantined %d records: %s", r["count"], r["reason"])
    return quarantined


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal, harmful and dropped counts per 10-second broker-time micro-batch."""
    return routing.route_counts(_topic(spark, data_dir))


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour: records read versus rejected and routed to each store."""
    return routing.route_reconciliation(_topic(spark, data_dir))


def message_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic keys sent more than once, separating retries from reused keys."""
    return audits.key_collisions(table(spark, data_dir, "flow_messages"))


def publish_flow_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled flows as keyed JSON messages to a new topic; the messages read back.

    The topic is a file topic under the shared working folder; a Kafka topic
    takes the same call (``publish`` with a ``KafkaTopic``).
    """
    topic = FileTopic(f"{work_dir(spark, 'publish')}/topic")
    publish(encode_messages(table(spark, data_dir, "flow_training"), DEFAULT_PUBLISHED_AT), topic,
            broker_time=DEFAULT_PUBLISHED_AT)
    return topic.batch(spark).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour: producer clock skew against broker time, from decoded records."""
    return audits.producer_clock_skew(decode_messages(_topic(spark, data_dir)))
