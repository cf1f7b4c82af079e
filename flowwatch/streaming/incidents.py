"""Incidents that are kept up to date while flows stream in.

The stream stores the harmful records of each micro-batch, known by their source
positions, so a retried batch or a new checkpoint counts none twice. Incidents
are made from the stored records when they are read. So they are current after
each micro-batch, and a late record extends or joins incidents however late it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowwatch.operators.incidents import incidents
from flowwatch.operators.routing import Classifier, label_classifier, source_position
from flowwatch.sources.live import Spans, add_write, live_list, read_folders
from flowwatch.sources.topic import KafkaTopic, Topic
from flowwatch.streaming.route import BatchRouter, RouteStores, start_route_stream


class HarmfulRecords(BatchRouter):
    """The ``foreachBatch`` step: keep every harmful record, repeats and those without a log_id included."""

    def write_normal(self, normal: DataFrame, identity: str, rows: int, spans: Spans) -> bool:
        return False

    def write_harmful(self, harmful: DataFrame, identity: str, rows: int, spans: Spans) -> bool:
        store, folder = self.stores.harmful, f"batch={identity}.{uuid.uuid4().hex[:8]}"
        if rows:
            kept = harmful.select("log_id", "ingestion_time", "threat_label", "service", source_position().alias("write_seq"))
            kept.write.parquet(f"{store}/{folder}")
        add_write(harmful.sparkSession, store, {folder: spans} if rows else {}, spans)
        return bool(rows)


def start_incident_stream(spark: SparkSession, topic: Topic, store: str, checkpoint: str, classifier: Classifier = label_classifier,
                          available_now: bool = False) -> StreamingQuery:
    """Keep the topic's harmful records in ``store``; ``read_incidents`` gives the incidents at any time."""
    step = HarmfulRecords(RouteStores(normal="", harmful=store), classifier, whole_ranges=isinstance(topic, KafkaTopic))
    return start_route_stream(spark, topic, step.stores, checkpoint, available_now=available_now, router=step)


def read_incidents(spark: SparkSession, store: str, pause_minutes: int = 10) -> DataFrame:
    """The incidents as they stand now; none before the first micro-batch."""
    live = live_list(spark, store)
    return incidents(read_folders(spark, store, live.folders if live else ()), pause_minutes)
