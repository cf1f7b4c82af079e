from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from flowwatch.functions.decode import decode_messages
from flowwatch.operators.audits import ContractError, harmful_contract_violations
from flowwatch.schemas import CLASSIFIED_COLUMNS, CLASSIFIED_SCHEMA, FLOW_COLUMNS, HARMFUL_WRITE_SCHEMA
from flowwatch.sinks.stores import append_normal, keyed_upsert, load_harmful_log
from flowwatch.sinks.topic import encode_messages
from flowwatch.sources.csv import CSV_SPECIALS, csv_scan
from flowwatch.sources.stores import (
    harmful_store_current,
    harmful_store_optional,
    normal_store_optional,
    normal_store_scan,
)

T0 = dt.datetime(2026, 3, 1)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def _doc(log_id, proto, alerted=False, minute=0):
    # Made-up classified flows for the test.
    return (log_id, 1, T0 + dt.timedelta(minutes=minute), "2026-03-01T00:00:00+00:00", 1.0, proto, "-", "FIN", 1, 1,
            1, 1, 1.0, 1, 1, 1.0, 1.0, "DoS", 1, "DoS", "HIGH", True, alerted)


def test_normal_store_round_trip_keeps_odd_protocols(spark, tmp_dir):
    protos = ["tcp", "6", "a b", "x/y", "c+d", "é", "", None, "tcp"]
    flows = spark.createDataFrame([_doc(str(i), p) for i, p in enumerate(protos)], CLASSIFIED_SCHEMA)
    store = f"{tmp_dir}/normal"
    append_normal(flows, store, "b1")
    append_normal(flows, store, "b1")
    back = normal_store_scan(spark, store)
    assert back.columns == CLASSIFIED_COLUMNS
    assert dict(back.schema.fields[5].jsonValue())["type"] == "string"
    got = Counter(r.proto for r in back.collect())
    assert got == Counter(["tcp", "6", "a b", "x/y", "c+d", "é", None, None, "tcp"])
    append_normal(flows.limit(0), store, "b2")
    assert back.count() == len(protos)


def test_partitioned_append_of_given_store(spark, sf, tmp_dir):
    normal = spark.read.parquet(f"{sf}/normal_flows.parquet").select(*CLASSIFIED_COLUMNS)
    store = f"{tmp_dir}/normal"
    normal.write.partitionBy("proto").parquet(store)
    want = normal.withColumn("proto", F.when(F.col("proto") != "", F.col("proto"))).collect()
    assert _bag(normal_store_scan(spark, store).collect(), CLASSIFIED_COLUMNS) == _bag(want, CLASSIFIED_COLUMNS)


def test_optional_scan_missing_and_corrupt(spark, tmp_dir):
    assert normal_store_optional(spark, f"{tmp_dir}/none").count() == 0
    assert harmful_store_optional(spark, f"{tmp_dir}/none").columns == CLASSIFIED_COLUMNS
    spark.createDataFrame([("made-up junk for the test",)], "v string").write.text(f"{tmp_dir}/bad/proto=tcp")
    try:
        normal_store_optional(spark, f"{tmp_dir}/bad").count()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_keyed_upsert_replaces_whole_documents_and_is_idempotent(spark, tmp_dir):
    store = f"{tmp_dir}/harmful"
    before = spark.createDataFrame([
        _doc("1", "tcp", alerted=True) + (5,), _doc("2", "udp") + (6,), _doc("2", "udp", alerted=True) + (7,),
    ], HARMFUL_WRITE_SCHEMA)
    load_harmful_log(before, store)
    batch = spark.createDataFrame([_doc("1", "arp", minute=9), _doc("3", "tcp")], CLASSIFIED_SCHEMA)
    keyed_upsert(batch, store, "b")
    first = _bag(harmful_store_optional(spark, store).collect(), CLASSIFIED_COLUMNS)
    keyed_upsert(batch, store, "b")
    rows = {r.log_id: r for r in harmful_store_optional(spark, store).collect()}
    assert _bag(rows.values(), CLASSIFIED_COLUMNS) == first
    assert set(rows) == {"1", "2", "3"}
    assert rows["1"].proto == "arp" and rows["1"].alerted is False
    assert rows["2"].alerted is True


def test_current_document_is_latest_write(spark):
    writes = spark.createDataFrame([
        _doc("7", "tcp", alerted=True) + (1,), _doc("7", "tcp", alerted=False) + (2,), _doc("07", "tcp") + (3,),
        _doc(None, "tcp") + (4,), _doc("7", "tcp", alerted=False) + (2,),
    ], HARMFUL_WRITE_SCHEMA)
    rows = {r.log_id: r for r in harmful_store_current(writes).collect()}
    assert set(rows) == {"7", "07"} and rows["7"].alerted is False


def test_harmful_contract(spark):
    writes = spark.createDataFrame([
        _doc(None, "tcp") + (1,), _doc("2", "tcp") + (2,),
    ], HARMFUL_WRITE_SCHEMA)
    writes = writes.withColumn("producer_timestamp", F.when(F.col("write_seq") == 2, "2026-03-01 00:00:00")
                               .otherwise("2026-03-01T00:00:00.5Z"))
    rules = sorted((r.write_seq, r.rule) for r in harmful_contract_violations(writes).collect())
    assert rules == [(1, "null_log_id"), (2, "bad_producer_timestamp")]
    try:
        harmful_contract_violations(writes.drop("severity"))
        raised = False
    except ContractError:
        raised = True
    assert raised


def test_csv_round_trip(spark, sf, tmp_dir):
    flows = spark.read.parquet(f"{sf}/flow_training.parquet")
    # A made-up row with hard text: commas, quotes, a line break and outer spaces.
    odd = flows.limit(1).withColumn("service", F.lit(' a, "b"\nc ')).withColumn("state", F.lit(""))
    data = flows.unionByName(odd)
    (data.write.option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").option("nullValue", "").options(**CSV_SPECIALS).csv(f"{tmp_dir}/csv"))
    back = csv_scan(spark, f"{tmp_dir}/csv")
    want = data.withColumn("state", F.when(F.col("state") != "", F.col("state")))
    assert _bag(back.collect(), FLOW_COLUMNS) == _bag(want.collect(), FLOW_COLUMNS)


def test_loop_run_tag_and_processing_clock(spark):
    flows = spark.createDataFrame([(7,)], "id long").select(
        *[F.col("id") if c == "id" else F.lit(None).alias(c) for c in FLOW_COLUMNS])
    msg = encode_messages(flows, T0, run_tag="1700000000").first()
    assert msg.key == "7-1700000000" and '"log_id":"7-1700000000"' in msg.value
    records = spark.createDataFrame([(None, msg.value.encode(), "raw-logs", 0, 0, T0, 0)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    stamped = decode_messages(records, clock=F.lit(dt.datetime(2030, 1, 1)).cast("timestamp")).first()
    assert stamped.ingestion_time == dt.datetime(2030, 1, 1) and stamped.log_id == "7-1700000000"


def test_unreadable_harmful_store_fails(spark, tmp_dir):
    spark.createDataFrame([("made-up junk for the test",)], "v string").write.text(f"{tmp_dir}/harmful/batch=1")
    try:
        harmful_store_optional(spark, f"{tmp_dir}/harmful").count()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_keyed_upsert_job_law(spark, sf):
    from flowwatch.operators.routing import route, source_position
    from flowwatch.plans import stores
    from flowwatch.sinks.stores import latest_per_log_id

    got = stores.harmful_keyed_upsert(spark, sf)
    writes = spark.read.parquet(f"{sf}/harmful_writes.parquet")
    batch = latest_per_log_id(route(spark.read.parquet(f"{sf}/flow_messages.parquet")).filter("is_harmful"),
                              source_position()).select(*CLASSIFIED_COLUMNS)
    ids = writes.select("log_id").union(batch.select("log_id")).filter("log_id IS NOT NULL").distinct().count()
    assert got.count() == ids
    batch_rows = batch.withColumn("proto", F.when(F.col("proto") != "", F.col("proto")))
    joined = got.join(batch_rows.select("log_id"), "log_id", "left_semi")
    assert _bag(joined.collect(), CLASSIFIED_COLUMNS) == _bag(batch_rows.collect(), CLASSIFIED_COLUMNS)


def test_csv_header_is_checked_by_position_ignoring_case(spark, sf, tmp_dir):
    flows = spark.read.parquet(f"{sf}/flow_training.parquet").limit(5)
    upper = flows.toDF(*[c.upper() for c in flows.columns])
    upper.write.option("header", "true").csv(f"{tmp_dir}/upper")
    assert csv_scan(spark, f"{tmp_dir}/upper").count() == 5
    swapped = flows.select("dur", "id", *[c for c in flows.columns if c not in ("id", "dur")])
    swapped.write.option("header", "true").csv(f"{tmp_dir}/swapped")
    try:
        csv_scan(spark, f"{tmp_dir}/swapped").count()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_mark_alerted_on_tables_is_idempotent(spark, sf):
    from flowwatch.operators.alerts import mark_alerted

    attempts = spark.read.parquet(f"{sf}/alert_attempts.parquet")
    acks = spark.read.parquet(f"{sf}/alert_acks.parquet")
    new = mark_alerted(attempts, acks)
    assert new.count() > 0
    assert mark_alerted(attempts, acks.unionByName(new)).count() == 0
