"""Surges, incidents, retention and foreign datasets, on small rows that the tests build."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowwatch.operators.incidents import incidents
from flowwatch.operators.routing import route
from flowwatch.plans.training import import_dataset
from flowwatch.schemas import CLASSIFIED_COLUMNS, FLOW_COLUMNS, FLOW_SCHEMA
from flowwatch.sources.stores import normal_store_scan

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _hours(n):
    return START + dt.timedelta(hours=n)


def _grouped(records, pause=600):
    """Incidents record by record: (label, service, first, last, records, distinct log_ids)."""
    out = []
    for label, service, at, log_id in sorted(records, key=lambda r: r[:3]):
        if out and out[-1][:2] == [label, service] and at - out[-1][3] <= pause:
            out[-1][3], out[-1][4] = at, out[-1][4] + 1
            out[-1][5].add(log_id)
        else:
            out.append([label, service, at, at, 1, {log_id}])
    return sorted((*x[:5], len(x[5] - {None})) for x in out)


def _shown(found):
    rows = found.select("threat_label", "service", F.unix_seconds("started"), F.unix_seconds("ended"), "records", "flows").collect()
    return sorted(map(tuple, rows))


def test_incidents_against_one_by_one_grouping(spark):
    draw = random.Random(5)
    at = int(START.timestamp())
    records = [(draw.choice(["DoS", "Worms"]), draw.choice(["-", "http"]), at + 200 * draw.randrange(2000), draw.choice([None, "a", "b", "c"])) for _ in range(900)]
    frame = spark.createDataFrame(records, "threat_label string, service string, at long, log_id string")
    assert _shown(incidents(frame.withColumn("ingestion_time", F.timestamp_seconds("at")))) == _grouped(records)
    assert incidents(frame.limit(0).withColumn("ingestion_time", F.timestamp_seconds("at"))).count() == 0


def _flow(log_id, hour, harmful=False):
    row = dict.fromkeys(CLASSIFIED_COLUMNS) | {"log_id": log_id, "ingestion_time": _hours(hour), "proto": "tcp", "is_harmful": harmful}
    return row | {"threat_label": "DoS" if harmful else "Normal", "sbytes": 1, "dbytes": 1, "dur": 1.0}


def test_categories_of_a_foreign_dataset(spark, tmp_dir):
    spelled = {" Fuzzers": "Fuzzers", "dos": "DoS", "Backdoors": "Backdoor", "Exp​loits ": "Exploits", "ANALYSIS": "Analysis",
               "Botnet": "Botnet", "normal ": "Normal", "DoSss": "DoSss", None: None}
    rows = [dict.fromkeys(FLOW_COLUMNS) | {"id": i, "attack_cat": c} for i, c in enumerate(spelled)]
    foreign = spark.createDataFrame(rows, FLOW_SCHEMA).select(*[F.col(c).alias(c.title()) for c in sorted(FLOW_COLUMNS)], F.lit("x").alias("note"))
    write = lambda df, name: df.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{tmp_dir}/{name}")
    write(foreign, "csv")
    unknown = import_dataset(spark, f"{tmp_dir}/csv", f"{tmp_dir}/export")
    got = spark.read.parquet(f"{tmp_dir}/export")
    assert got.columns == FLOW_COLUMNS
    assert [r["attack_cat"] for r in got.orderBy("id").collect()] == list(spelled.values())
    assert dict(unknown.collect()) == {"Botnet": 1, "DoSss": 1}

    write(foreign.drop("Dur"), "short")
    with pytest.raises(ValueError, match="dur"):
        import_dataset(spark, f"{tmp_dir}/short", f"{tmp_dir}/export")
    assert spark.read.parquet(f"{tmp_dir}/export").count() == len(spelled)
