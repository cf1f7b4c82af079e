"""Attack waves: harmful records of one kind that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.functions.enrich import severity_of


def incidents(records: DataFrame, pause_minutes: int = 10) -> DataFrame:
    """Group harmful records into incidents, one row for each.

    Records with the same threat label and service belong together as long as
    each follows the one before by at most ``pause_minutes``. Output:
    (threat_label, service, started, ended, severity, records, flows), where
    ``flows`` counts distinct log_ids.

    Records are first counted per span of ``pause_minutes``, since all of a span
    belong together. So only spans are put in order, and a label with very many
    records does not end up in one task.
    """
    pause = pause_minutes * 60_000_000
    micros = F.unix_micros("ingestion_time")
    span = F.struct("threat_label", "service", (micros - F.pmod(micros, F.lit(pause))).alias("at")).alias("span")
    flows = records.groupBy(span, "log_id").agg(
        F.count("*").alias("records"), F.min("ingestion_time").alias("first"), F.max("ingestion_time").alias("last"))
    spans = flows.groupBy("span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("span.threat_label", "span.service").orderBy("span.at")
    follows = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) <= pause
    spans = spans.withColumn("start", F.when(follows, None).otherwise(F.col("first")))
    spans = spans.select("span", F.last("start", ignorenulls=True).over(order).alias("started"))
    found = flows.join(spans, "span").groupBy("span.threat_label", "span.service", "started").agg(
        F.max("last").alias("ended"), F.sum("records").alias("records"), F.count_distinct("log_id").alias("flows"))
    return found.select("threat_label", "service", "started", "ended", severity_of(F.col("threat_label")).alias("severity"), "records", "flows")
