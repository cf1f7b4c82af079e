"""Routing decoded topic records to the normal and harmful stores.

The same functions serve the streaming job (on each micro-batch) and the
batch backfill (on the whole retained topic), so both produce the same
stores. A classifier is any function that adds a ``threat_label`` column to
complete, cleaned flows; ``label_classifier`` uses the carried attack
category, and the forest classifier lives in ``flowwatch.ml.model``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.functions.cleaning import clean_flows, features_complete
from flowwatch.functions.decode import decode_messages, readable_payload, unparseable
from flowwatch.functions.enrich import classify, harmful_flag
from flowwatch.schemas import CLASSIFIED_COLUMNS

Classifier = Callable[[DataFrame], DataFrame]

REJECT_UNPARSEABLE = "unparseable"
REJECT_NO_PROTO = "no_proto"
REJECT_INCOMPLETE = "incomplete_features"
REJECT_REASONS = [REJECT_UNPARSEABLE, REJECT_NO_PROTO, REJECT_INCOMPLETE]
POSITION_BITS = 40  # source position = partition << 40 | offset


def source_position() -> Column:
    """A record's (partition, offset) as one ordered long, partition in the high bits."""
    return F.shiftleft(F.col("partition").cast("long"), POSITION_BITS) + F.col("offset")


def label_classifier(flows: DataFrame) -> DataFrame:
    """Stand-in classifier: the threat label is the carried, cleaned ``attack_cat``."""
    return flows.withColumn("threat_label", F.col("attack_cat"))


def reject_reason(decoded: DataFrame) -> Column:
    """First reason a decoded record never reaches a store, or null if it is routed."""
    return (
        F.when(unparseable(), F.lit(REJECT_UNPARSEABLE))
        .when(F.col("proto").isNull(), F.lit(REJECT_NO_PROTO))
        .when(~features_complete(decoded), F.lit(REJECT_INCOMPLETE))
    )


def cleaned_records(messages: DataFrame) -> DataFrame:
    """Decoded and cleaned records with partition, offset and broker time."""
    return clean_flows(decode_messages(messages))


def route(messages: DataFrame, classifier: Classifier = label_classifier) -> DataFrame:
    """Classified rows of every routable record, before harmful rows are reduced per log_id.

    Output: the 23 store columns plus partition and offset. Records with a
    null or NaN unfilled numeric are left out.
    """
    return route_decoded(decode_messages(messages), classifier)


def route_decoded(decoded: DataFrame, classifier: Classifier = label_classifier) -> DataFrame:
    """``route`` for records already decoded by ``decode_messages``."""
    cleaned = clean_flows(decoded)
    scored = classifier(cleaned.filter(features_complete(cleaned)))
    return classify(scored, F.col("threat_label"), keep=("partition", "offset"))


def repaired_flows(messages: DataFrame) -> DataFrame:
    """Records whose stored row changes when whole integers are read in any notation.

    Output: partition, offset, ``change`` ('added' if the record was dropped
    before, else 'corrected'), the store and the 23 columns of the new row.
    Harmful rows without a log_id are never stored and left out.
    """
    row = F.when(~F.col("is_harmful") | F.col("log_id").isNotNull(), F.struct(*CLASSIFIED_COLUMNS))
    before, now = (
        route_decoded(decode_messages(messages, lenient=lenient)).select("partition", "offset", row.alias(name)).where(F.col(name).isNotNull())
        for lenient, name in ((False, "before"), (True, "now"))
    )
    changed = now.join(before.distinct(), ["partition", "offset"], "left").where(~F.col("now").eqNullSafe(F.col("before")))
    return changed.select(
        "partition", "offset", F.when(F.col("before").isNull(), "added").otherwise("corrected").alias("change"),
        F.when(F.col("now.is_harmful"), "harmful").otherwise("normal").alias("store"), "now.*",
    )


def with_reject_reason(decoded: DataFrame) -> DataFrame:
    """Decoded records with their reject ``reason`` (null when routed)."""
    return decoded.withColumn("reason", reject_reason(decoded))


def route_outcomes(messages: DataFrame) -> DataFrame:
    """Per record: partition, offset, broker time, reject reason, and the label route.

    ``routed_harmful`` follows the carried attack category after cleaning and
    is null for rejected records.
    """
    decoded = decode_messages(messages)
    reason = reject_reason(decoded)
    cleaned_label = F.coalesce(F.col("attack_cat"), F.lit("Normal"))
    return decoded.select(
        "partition", "offset", "ingestion_time", reason.alias("reason"),
        F.when(reason.isNull(), harmful_flag(cleaned_label)).alias("routed_harmful"),
    )


def rejects(messages: DataFrame) -> DataFrame:
    """Quarantine of records dropped before routing: (partition, offset, reason, raw_value).

    raw_value is the payload as UTF-8 text, invalid bytes shown as U+FFFD.
    """
    decoded = decode_messages(messages, keep=("value",))
    return decoded.select(
        "partition", "offset", reject_reason(decoded).alias("reason"),
        readable_payload(F.col("value")).alias("raw_value"),
    ).filter(F.col("reason").isNotNull())


def route_counts(messages: DataFrame, interval: str = "10 seconds") -> DataFrame:
    """Per broker-time interval holding a cleaned record: normal, harmful and dropped counts.

    Routing follows the carried attack category; harmful rows are counted
    before they are reduced to one per log_id.
    """
    outcomes = route_outcomes(messages).filter(
        F.col("reason").isNull() | (F.col("reason") == F.lit(REJECT_INCOMPLETE))
    )
    return outcomes.groupBy(F.window("ingestion_time", interval).getField("start").alias("batch_start")).agg(
        F.count_if(F.col("routed_harmful") == F.lit(False)).alias("normal"),
        F.count_if(F.col("routed_harmful") == F.lit(True)).alias("harmful"),
        F.count_if(F.col("reason") == F.lit(REJECT_INCOMPLETE)).alias("dropped"),
    )


def route_reconciliation(messages: DataFrame) -> DataFrame:
    """Per broker hour: records read, rejected by reason, and routed to each store."""
    counts = route_outcomes(messages).groupBy(F.date_trunc("hour", "ingestion_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS],
        F.count_if(F.col("routed_harmful") == F.lit(False)).alias("normal"),
        F.count_if(F.col("routed_harmful") == F.lit(True)).alias("harmful"),
    )
    total = sum((F.col(c) for c in REJECT_REASONS + ["normal", "harmful"]), F.lit(0))
    return counts.withColumn("balanced", F.col("records") == total)
