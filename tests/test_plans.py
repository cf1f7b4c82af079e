"""Physical plan checks: native expressions only, pruned scans, partial aggregation, top-k."""

from __future__ import annotations

import re

from flowwatch.plans import alerting, ingest, stores


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_routing_runs_without_python_workers(spark, sf):
    for df in (ingest.flow_cleaning(spark, sf), ingest.decode_rejects(spark, sf), ingest.route_counts(spark, sf)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_current_documents_aggregate_partially(spark, sf):
    plan = _plan(stores.harmful_store_current(spark, sf))
    assert plan.count("Aggregate") >= 2


def test_oldest_alerts_is_a_top_k(spark, sf):
    plan = _plan(alerting.oldest_alerts(spark, sf))
    assert "TakeOrderedAndProject" in plan


def test_key_audit_scans_key_value_timestamp_only(spark, sf):
    schemas = _read_schemas(_plan(ingest.message_key_collisions(spark, sf)))
    assert schemas and all(set(s.split(",")) <= {"key:binary", "value:binary", "timestamp:timestamp"} for s in schemas)


def test_sizing_scales_partitions_with_input():
    from flowwatch.session import sizing

    small = sizing(10 << 20, 8)
    big = sizing(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == "256m"
