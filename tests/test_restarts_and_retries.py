"""What happens off the straight path: retries, restarts, missing stores and failing deliveries.

All flows and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from flowwatch.functions.decode import wire_record
from flowwatch.schemas import CLASSIFIED_SCHEMA, MESSAGE_SCHEMA, WIRE_SCHEMA
from flowwatch.sinks.stores import append_normal, keyed_upsert, upsert_harmful
from flowwatch.sources.fs import child_dirs
from flowwatch.sources.stores import harmful_store_optional, normal_store_optional, normal_store_scan


def flows(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in CLASSIFIED_SCHEMA.fieldNames()) for r in rows], CLASSIFIED_SCHEMA)


def test_a_changed_retry_replaces_the_whole_batch(spark, tmp_dir):
    store = f"{tmp_dir}/normal"
    append_normal(flows(spark, {"log_id": "a", "proto": "tcp"}, {"log_id": "b", "proto": "udp"}), store, "1")
    append_normal(flows(spark, {"log_id": "a", "proto": "tcp"}), store, "1")
    assert [r.log_id for r in normal_store_optional(spark, store).collect()] == ["a"]
    append_normal(flows(spark), store, "1")
    assert normal_store_optional(spark, store).isEmpty()


def test_a_late_retry_does_not_beat_newer_documents(spark, tmp_dir):
    a, b = (flows(spark, {"log_id": "x", "threat_label": t}) for t in ("A", "B"))
    for batch, name in ((a, "a"), (b, "b"), (a, "a")):
        keyed_upsert(batch, tmp_dir, name)
    assert [r.threat_label for r in harmful_store_optional(spark, tmp_dir).collect()] == ["B"]


def test_rows_without_id_create_no_store(spark, tmp_dir):
    assert not upsert_harmful(flows(spark, {"proto": "tcp"}), f"{tmp_dir}/harmful", "1", F.lit(1), rows=1)
    assert not os.path.exists(f"{tmp_dir}/harmful")


@pytest.mark.parametrize("payload", ['{"id":1,"proto":"tcp"}} trailing garbage', '{"id":1},"x":{"id":2}', "{'id':1}", '{"id":1}{"id":2}', ""])
def test_more_or_less_than_one_object_is_no_record(spark, payload):
    rows = spark.createDataFrame([(payload,), (' {"id":7} ',)], "value string").select(wire_record(F.col("value")).alias("r")).collect()
    assert rows[0].r is None or rows[0].r.id is None
    assert rows[1].r.id == 7


def messages(spark, start: int, *categories: str):
    """Topic records of made-up flows in two topic partitions, with offsets from ``start``."""
    numbers = {f.name: 1 for f in WIRE_SCHEMA.fields if f.dataType.typeName() != "string"}
    payload = lambda key, category: json.dumps(numbers | {"log_id": key, "proto": "tcp", "attack_cat": category}).encode()
    when = dt.datetime(2026, 3, 1)
    rows = [(None, payload(f"{p}-{start + i}", c), "t", p, start + i, when, 0) for p in (0, 1) for i, c in enumerate(categories)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.mark.parametrize("written, strict, lenient", [("3.0", None, 3), ("1e2", None, 100), ("3.5", None, None), ('"3"', None, None), ("7", 7, 7), ("3e10", None, None), ("true", None, None)])
def test_integers_in_other_notations(spark, written, strict, lenient):
    row = spark.createDataFrame([('{"spkts":%s,"dur":"+INF","rate":-Infinity,"sload":+Infinity,"proto":"+INF"}' % written,)], "value string")
    for way, want in ((False, strict), (True, lenient)):
        found = row.select(wire_record(F.col("value"), way).alias("r")).first().r
        assert (found.spkts, found.dur, found.rate, found.sload, found.proto) == (want, None, float("-inf"), None, "+INF")


@pytest.mark.parametrize("folder_each", (False, True))
def test_each_of_many_batches_can_be_appended_again(spark, tmp_dir, folder_each):
    store, rows = f"{tmp_dir}/normal", [{"log_id": x, "id": i, "proto": "tcp"} for i, x in enumerate("aabcd")]
    append_normal(flows(spark, *rows), store, F.col("id").cast("string"), folder_each=folder_each)
    assert len([n for n in child_dirs(spark, store) if n.startswith("batch=")]) == (5 if folder_each else 1)
    append_normal(flows(spark, {"log_id": "c again", "id": 3, "proto": None}), store, "3")
    assert sorted((r.log_id, r.proto) for r in normal_store_scan(spark, store).collect()) == [
        ("a", "tcp"), ("a", "tcp"), ("b", "tcp"), ("c again", None), ("d", "tcp")]


def test_many_small_batches_are_written_by_many_tasks(spark, tmp_dir):
    store, rows = f"{tmp_dir}/normal", [{"log_id": str(i), "id": i, "proto": "tcp"} for i in range(60)]
    append_normal(flows(spark, *rows), store, F.col("id").cast("string"), folder_each=True)
    files = normal_store_scan(spark, store).inputFiles()
    assert len(files) == 60 and len({os.path.basename(f).split("-")[1] for f in files}) > 8
