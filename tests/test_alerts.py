from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowwatch.operators import alerts as A
from flowwatch.schemas import ACK_SCHEMA, ATTEMPT_SCHEMA, CLASSIFIED_SCHEMA

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _doc(log_id, minute, severity="HIGH", label="DoS", alerted=False, proto="tcp"):
    # Made-up harmful documents for the test.
    return (log_id, 1, T0 + dt.timedelta(minutes=minute), None, 1.0, proto, "-", "FIN", 1, 1, 10, 10, 1.0, 1, 1,
            1.0, 1.0, label, 1, label, severity, True, alerted)


def test_pending_is_exact_severity_not_alerted_not_acked(spark):
    docs = spark.createDataFrame([
        _doc("1", 0), _doc("2", 0, severity="MEDIUM"), _doc("3", 0, alerted=True), _doc("4", 0),
        _doc("5", 0, alerted=None),
    ], CLASSIFIED_SCHEMA)
    acks = spark.createDataFrame([("4", T0), ("4", T0), (None, T0)], ACK_SCHEMA)
    assert {r.log_id for r in A.pending_alerts(docs, acks).collect()} == {"1"}
    assert {r.log_id for r in A.pending_alerts(docs, acks, "MEDIUM").collect()} == {"2"}


def test_oldest_alerts_order_and_ties(spark):
    docs = spark.createDataFrame([_doc("9", 5), _doc("10", 5), _doc("2", 1), _doc("x", 0)], CLASSIFIED_SCHEMA)
    docs = docs.withColumn("ingestion_time", F.when(F.col("log_id") == "x", None).otherwise(F.col("ingestion_time")))
    top = A.oldest_alerts(docs, 3).orderBy("alert_rank").collect()
    assert [(r.alert_rank, r.log_id) for r in top] == [(1, "2"), (2, "10"), (3, "9")]


def test_oldest_alerts_plans_a_top_k(spark):
    docs = spark.createDataFrame([_doc(str(i), i) for i in range(10)], CLASSIFIED_SCHEMA)
    plan = A.oldest_alerts(docs, 3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_render_alerts_format(spark):
    docs = spark.createDataFrame([_doc("7", 0, proto=None)], CLASSIFIED_SCHEMA)
    docs = docs.withColumn("threat_label", F.lit(None).cast("string"))
    r = A.render_alerts(docs).first()
    assert r.subject == "[ALERT] THREAT detected — severity HIGH"
    lines = r.body.split("\n")
    assert lines[:2] == ["THREAT DETECTED", ""]
    assert lines[2] == "log_id:        7"
    assert lines[3] == "threat_label:  None"
    assert lines[5] == "protocol:      None"
    assert lines[9] == "ingestion_time:2026-03-01T00:00:00.000000Z"
    assert len(lines) == 10 and not r.body.endswith("\n")


def test_mark_alerted_delivered_only_and_idempotent(spark):
    # Made-up relay log for the test.
    attempts = spark.createDataFrame([
        (1, "a", T0, "failed", None), (2, "a", T0 + dt.timedelta(minutes=1), " Sent ", "ok"),
        (3, "a", T0 + dt.timedelta(minutes=2), "SENT", "ok"), (4, "b", T0, "failed ", None),
        (5, "c", T0, None, None), (6, None, T0, "sent", None), (7, "d", T0, "sent", None),
    ], ATTEMPT_SCHEMA)
    acks = spark.createDataFrame([("d", T0)], ACK_SCHEMA)
    new = {r.log_id: r.acked_at for r in A.mark_alerted(attempts, acks).collect()}
    assert new == {"a": T0 + dt.timedelta(minutes=1)}
    again = A.mark_alerted(attempts, acks.unionByName(A.mark_alerted(attempts, acks)))
    assert again.count() == 0
    repeats = A.repeat_deliveries(attempts).collect()
    assert [(r.log_id, r.deliveries) for r in repeats] == [("a", 2)]


def test_backlog_by_severity(spark):
    docs = spark.createDataFrame([
        _doc("1", 0), _doc("2", 5), _doc("3", 0, alerted=True), _doc("4", 0, severity="LOW", label="Fuzzers"),
    ], CLASSIFIED_SCHEMA)
    acks = spark.createDataFrame([("1", T0), ("1", T0)], ACK_SCHEMA)
    rows = {(r.severity, r.threat_label): r for r in A.backlog_by_severity(docs, acks).collect()}
    high = rows[("HIGH", "DoS")]
    assert (high.docs, high.pending, high.acked, high.flagged) == (3, 1, 1, 1)
    assert high.oldest_pending == T0 + dt.timedelta(minutes=5)
    assert rows[("LOW", "Fuzzers")].pending == 1


def test_global_rank_is_dense_and_ordered(spark):
    from flowwatch.operators.ranking import global_rank

    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = global_rank(df, [F.col("v").desc()], partitions=7).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 1001))
    assert all(r["rank"] == 1000 - r.v for r in ranked)
