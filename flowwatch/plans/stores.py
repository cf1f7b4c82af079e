"""Jobs over the two flow stores: current documents, counts, contracts, upserts, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.functions.enrich import severity_of
from flowwatch.operators import audits
from flowwatch.operators.metrics import prediction_agreement as agreement
from flowwatch.operators.routing import route, source_position
from flowwatch.plans.common import store_table, table, work_dir
from flowwatch.schemas import CLASSIFIED_COLUMNS
from flowwatch.sinks.stores import keyed_upsert, latest_per_log_id, load_harmful_log
from flowwatch.sources.stores import harmful_store_current as current_docs
from flowwatch.sources.stores import harmful_store_optional


def harmful_store_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harmful store's current document per log_id (latest write wins)."""
    return current_docs(table(spark, data_dir, "harmful_writes"))


def store_verify_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-run check: current harmful documents and stored normal rows."""
    return audits.store_counts(store_table(spark, data_dir, "normal_flows"), store_table(spark, data_dir, "harmful_writes"))


def harmful_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmful-store writes that break the document contract, one row per write and rule."""
    return audits.harmful_contract_violations(table(spark, data_dir, "harmful_writes"))


def rerun_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmful flows replaced by a later producer run, and whether that reset a delivered alert."""
    return audits.rerun_replacements(table(spark, data_dir, "harmful_writes"), table(spark, data_dir, "alert_acks"))


def prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of stored threat labels against the carried attack category."""
    cols = ["attack_cat", "threat_label"]
    normal = table(spark, data_dir, "normal_flows").select(*cols)
    harmful = current_docs(table(spark, data_dir, "harmful_writes"), ["log_id"] + cols).select(*cols)
    return agreement(normal.unionByName(harmful))


def assign_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every threat label seen in the stores and the training export, with its alert severity."""
    labels = (
        table(spark, data_dir, "harmful_writes").select(F.col("threat_label").alias("threat_label"))
        .unionByName(table(spark, data_dir, "normal_flows").select("threat_label"))
        .unionByName(table(spark, data_dir, "flow_training").select(F.col("attack_cat").alias("threat_label")))
        .distinct()
    )
    return labels.select("threat_label", severity_of(F.col("threat_label")).alias("severity"))


def harmful_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's harmful flows into the harmful store by log_id, applied twice as a retry would.

    The store starts as the existing write log; the batch is one row per
    log_id (greatest source position) of the label-routed topic.
    """
    store = work_dir(spark, "harmful-upsert")
    load_harmful_log(table(spark, data_dir, "harmful_writes"), store)
    routed = route(table(spark, data_dir, "flow_messages"))
    batch = latest_per_log_id(routed.filter(F.col("is_harmful")), source_position()).select(*CLASSIFIED_COLUMNS)
    batch = batch.checkpoint()
    keyed_upsert(batch, store, "topic")
    keyed_upsert(batch, store, "topic")
    return harmful_store_optional(spark, store)


def protocol_threat_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per protocol over both stores: harmful share of flows and the top harmful label."""
    cols = ["proto", "threat_label", "is_harmful"]
    normal = table(spark, data_dir, "normal_flows").select(*cols)
    harmful = current_docs(table(spark, data_dir, "harmful_writes"), ["log_id"] + cols).select(*cols)
    return audits.protocol_threat_share(normal.unionByName(harmful))
