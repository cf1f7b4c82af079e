"""Alerting jobs over the harmful store, the acknowledgement log and the relay log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.operators import alerts as A
from flowwatch.plans.common import store_table, table, work_dir
from flowwatch.sources.stores import harmful_store_current
from flowwatch.streaming.alerts import AlertState, drain, load_acks, poll_cycle


def _current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return harmful_store_current(store_table(spark, data_dir, "harmful_writes"), columns)


def pending_alerts(spark: SparkSession, data_dir: str, severity: str = A.DEFAULT_SEVERITY) -> DataFrame:
    """Current harmful documents of the severity that are neither alerted nor acknowledged."""
    return A.pending_alerts(_current(spark, data_dir), table(spark, data_dir, "alert_acks"), severity)


def oldest_alerts(spark: SparkSession, data_dir: str, k: int = A.DEFAULT_BATCH) -> DataFrame:
    """The next ``k`` pending HIGH alerts, oldest first, ranked."""
    shown = ["log_id", "ingestion_time", "threat_label", "severity"]
    pending = A.pending_alerts(_current(spark, data_dir, [*shown, "alerted"]), table(spark, data_dir, "alert_acks"))
    return A.oldest_alerts(pending, k).select("alert_rank", *shown)


def render_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and body of the alert e-mail for every pending HIGH flow."""
    return A.render_alerts(pending_alerts(spark, data_dir)).select("log_id", "subject", "body")


def mark_alerted(spark: SparkSession, data_dir: str) -> DataFrame:
    """New acknowledgements derived from the relay's delivered attempts."""
    return A.mark_alerted(table(spark, data_dir, "alert_attempts"), table(spark, data_dir, "alert_acks"))


def alert_repeat_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows whose alert e-mail was delivered more than once."""
    return A.repeat_deliveries(table(spark, data_dir, "alert_attempts"))


def alert_backlog_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity and threat label: documents, pending, acknowledged, flagged, oldest pending."""
    columns = ["log_id", "severity", "threat_label", "alerted", "ingestion_time"]
    return A.backlog_by_severity(_current(spark, data_dir, columns), table(spark, data_dir, "alert_acks"))


def attack_alert_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored high-severity attack, traced to its alert or to the point where it was lost."""
    current = _current(spark, data_dir, ["log_id", "attack_cat", "severity", "threat_label", "alerted", "ingestion_time"])
    return A.trace_attacks(current, store_table(spark, data_dir, "normal_flows"),
                           table(spark, data_dir, "alert_acks"), table(spark, data_dir, "alert_attempts"))


def _seeded_state(spark: SparkSession, data_dir: str) -> AlertState:
    folder = work_dir(spark, "alerts")
    state = AlertState(outbox=f"{folder}/outbox", acks=f"{folder}/acks")
    load_acks(table(spark, data_dir, "alert_acks"), state)
    return state


def alert_poll_cycle(spark: SparkSession, data_dir: str, severity: str = A.DEFAULT_SEVERITY,
                     k: int = A.DEFAULT_BATCH) -> DataFrame:
    """One alert cycle: the outbox rows it wrote, ranked in selection order."""
    state = _seeded_state(spark, data_dir)
    _, rows = poll_cycle(spark, _current(spark, data_dir), state, severity, k)
    return rows


def alert_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert cycles of 50 HIGH flows until nothing is pending: (log_id, cycle, cycle_rank)."""
    state = _seeded_state(spark, data_dir)
    _, sent = drain(spark, _current(spark, data_dir), state, A.DEFAULT_SEVERITY, A.DEFAULT_BATCH)
    return sent.select("log_id", F.col("cycle").cast("int"), F.col("cycle_rank").cast("int"))


def alert_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity: seconds from a harmful flow's ingestion to its first delivered alert."""
    from flowwatch.operators.audits import alert_delivery_latency as latency

    current = harmful_store_current(store_table(spark, data_dir, "harmful_writes"), ["log_id", "severity", "ingestion_time"])
    return latency(current, table(spark, data_dir, "alert_attempts"))
