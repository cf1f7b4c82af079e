"""Audits of the topic and the harmful store, and the harmful-store document contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowwatch.operators.alerts import acked_ids
from flowwatch.schemas import HARMFUL_WRITE_SCHEMA

# ISO-8601 date, optionally with 'T', a time with optional fraction, and an optional zone.
ISO_8601_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"


def key_collisions(messages: DataFrame) -> DataFrame:
    """Topic keys sent more than once: (key, records, distinct_values, first/last timestamp).

    Keys compare as raw bytes. distinct_values counts distinct payload byte
    strings, a null payload being one value; 1 means pure producer retries.
    Payloads are compared by their SHA-256 digest, so the distinct count
    shuffles 32 bytes per record instead of the payload.
    """
    return (
        messages.filter(F.col("key").isNotNull())
        .select("key", F.sha2(F.col("value"), 256).alias("digest"), "timestamp")
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            (F.count_distinct("digest") + F.max(F.when(F.col("digest").isNull(), 1).otherwise(0))).cast("long")
            .alias("distinct_values"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .filter(F.col("records") >= 2)
        .select(F.make_valid_utf8(F.col("key").cast("string")).alias("key"), "records", "distinct_values",
                "first_timestamp", "last_timestamp")
    )


def rerun_replacements(writes: DataFrame, acks: DataFrame) -> DataFrame:
    """Harmful flows written under two or more ingestion times, and their alert state.

    versions: distinct write_seq; was_alerted: some write had alerted true;
    now_alerted: alerted of the latest write; acked: an acknowledgement exists.
    """
    per_flow = (
        writes.filter(F.col("log_id").isNotNull())
        .groupBy("log_id")
        .agg(
            F.count_distinct("write_seq").alias("versions"),
            F.min("ingestion_time").alias("first_ingestion"),
            F.max("ingestion_time").alias("last_ingestion"),
            F.bool_or(F.coalesce(F.col("alerted"), F.lit(False))).alias("was_alerted"),
            F.max_by("alerted", "write_seq").alias("now_alerted"),
        )
        .filter(F.col("first_ingestion") < F.col("last_ingestion"))
    )
    flagged = acked_ids(acks).withColumn("acked", F.lit(True))
    return per_flow.join(flagged, on="log_id", how="left").withColumn("acked", F.coalesce("acked", F.lit(False)))


class ContractError(ValueError):
    """A table is missing a column or has one of the wrong type."""


def check_columns(df: DataFrame, schema: T.StructType) -> None:
    """Raise ``ContractError`` unless every field of ``schema`` exists with its type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{f.name}: missing" if f.name not in have else f"{f.name}: {have[f.name].simpleString()} is not {f.dataType.simpleString()}"
        for f in schema.fields if have.get(f.name) != f.dataType
    ]
    if problems:
        raise ContractError("; ".join(problems))


def harmful_contract_violations(writes: DataFrame) -> DataFrame:
    """Harmful-store writes that break the document contract: (write_seq, log_id, rule).

    The 23 typed fields (and write_seq) must all exist, or the check fails as
    a whole. Row rules: null_log_id, bad_producer_timestamp (non-null and not
    ISO-8601), not_harmful (is_harmful not true).
    """
    check_columns(writes, HARMFUL_WRITE_SCHEMA)
    rules = F.array_compact(F.array(
        F.when(F.col("log_id").isNull(), F.lit("null_log_id")),
        F.when(F.col("producer_timestamp").isNotNull()
               & ~F.col("producer_timestamp").rlike(ISO_8601_PATTERN), F.lit("bad_producer_timestamp")),
        F.when(~F.coalesce(F.col("is_harmful"), F.lit(False)), F.lit("not_harmful")),
    ))
    return writes.select("write_seq", "log_id", F.explode(rules).alias("rule")).distinct()


def store_counts(normal: DataFrame, harmful_writes: DataFrame) -> DataFrame:
    """One row: harmful_docs (distinct non-null log_id) and normal_rows (all rows).

    Both counts come from one aggregate over the union of the two stores.
    """
    h = harmful_writes.select(F.col("log_id").alias("_doc"), F.lit(0).alias("_normal"))
    n = normal.select(F.lit(None).cast("string").alias("_doc"), F.lit(1).alias("_normal"))
    return h.unionByName(n).agg(
        F.count_distinct("_doc").alias("harmful_docs"),
        F.coalesce(F.sum("_normal"), F.lit(0)).cast("long").alias("normal_rows"),
    )


def alert_delivery_latency(current: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per severity: delivered flows and seconds from ingestion to first delivery.

    Output: (severity, flows, median_seconds, p95_seconds, max_seconds). The
    percentiles are approximate (a bounded sketch per group, 1% relative
    error), so a severity holding most flows is never collected whole.
    """
    from flowwatch.operators.alerts import delivered_attempts

    first = delivered_attempts(attempts).groupBy("log_id").agg(F.min("attempted_at").alias("_sent"))
    lag = current.select("log_id", "severity", "ingestion_time").join(first, "log_id", "inner").select(
        "severity", (F.unix_micros("_sent") - F.unix_micros("ingestion_time")).cast("double") / 1e6
    ).toDF("severity", "lag")
    return lag.groupBy("severity").agg(
        F.count(F.lit(1)).alias("flows"),
        F.percentile_approx("lag", 0.5, 100).alias("median_seconds"),
        F.percentile_approx("lag", 0.95, 100).alias("p95_seconds"),
        F.max("lag").alias("max_seconds"),
    )


def protocol_threat_share(flows: DataFrame) -> DataFrame:
    """Per protocol: flows, harmful flows, their share, and the most frequent harmful label.

    Output: (protocol, flows, harmful, harmful_share, top_threat). Two
    aggregation levels, both partial: counts per (protocol, label), then per
    protocol. The top label is the harmful label with the most flows, ties to
    the smallest text; null when the protocol has no harmful flow.
    """
    per_label = flows.groupBy(F.col("proto").alias("protocol"), "threat_label", "is_harmful").count()
    harmful = F.coalesce(F.col("is_harmful"), F.lit(False))
    rank = F.when(harmful, F.struct((-F.col("count")).alias("n"), F.col("threat_label").alias("label")))
    return per_label.groupBy("protocol").agg(
        F.sum("count").cast("long").alias("flows"),
        F.sum(F.when(harmful, F.col("count")).otherwise(F.lit(0))).cast("long").alias("harmful"),
        F.min_by(F.col("threat_label"), rank).alias("top_threat"),
    ).select("protocol", "flows", "harmful", (F.col("harmful") / F.col("flows")).alias("harmful_share"), "top_threat")


def producer_clock_skew(decoded: DataFrame) -> DataFrame:
    """Per broker hour: how far producer clocks are from the broker's.

    skew = broker timestamp minus the payload's ISO-8601 producer_timestamp,
    in seconds; negative means the producer clock runs ahead. Output: (hour,
    records, stamped, median_skew_seconds, max_ahead_seconds,
    max_behind_seconds), where stamped counts records with a readable
    producer time. Percentiles are approximate sketches.
    """
    produced = F.when(F.col("producer_timestamp").rlike(ISO_8601_PATTERN),
                      F.try_to_timestamp(F.col("producer_timestamp")))
    skew = (F.unix_micros("ingestion_time") - F.unix_micros(produced)).cast("double") / 1e6
    return decoded.select(F.date_trunc("hour", "ingestion_time").alias("hour"), skew.alias("skew")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("skew").alias("stamped"),
        F.percentile_approx("skew", 0.5, 100).alias("median_skew_seconds"),
        F.greatest(-F.min("skew"), F.lit(0.0)).alias("max_ahead_seconds"),
        F.greatest(F.max("skew"), F.lit(0.0)).alias("max_behind_seconds"),
    )
