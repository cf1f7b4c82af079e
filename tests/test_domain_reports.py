"""Latency and clock-skew reports against record-by-record Python computations."""

from __future__ import annotations

import datetime as dt
import re

from flowwatch.operators.alerts import delivered
from flowwatch.operators.audits import ISO_8601_PATTERN
from flowwatch.plans import alerting, ingest
from pyspark.sql import functions as F


def _utc(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_alert_delivery_latency(spark, sf):
    writes = spark.read.parquet(f"{sf}/harmful_writes.parquet").collect()
    current = {}
    for w in writes:
        if w.log_id is not None and (w.log_id not in current or current[w.log_id].write_seq < w.write_seq):
            current[w.log_id] = w
    attempts = spark.read.parquet(f"{sf}/alert_attempts.parquet")
    sent = attempts.filter(F.coalesce(delivered(F.col("status")), F.lit(False)) & F.col("log_id").isNotNull())
    first = {}
    for a in sent.collect():
        if a.log_id not in first or a.attempted_at < first[a.log_id]:
            first[a.log_id] = a.attempted_at
    lags = {}
    for log_id, t in first.items():
        if log_id in current:
            doc = current[log_id]
            lags.setdefault(doc.severity, []).append((_utc(t) - _utc(doc.ingestion_time)).total_seconds())
    got = {r.severity: r for r in alerting.alert_delivery_latency(spark, sf).collect()}
    assert set(got) == set(lags)
    for sev, values in lags.items():
        r = got[sev]
        assert r.flows == len(values) and abs(r.max_seconds - max(values)) < 1e-6
        ordered = sorted(values)
        lo, hi = ordered[max(0, int(0.4 * len(ordered)) - 1)], ordered[min(len(ordered) - 1, int(0.6 * len(ordered)))]
        assert lo <= r.median_seconds <= hi


def test_producer_clock_skew(spark, sf):
    decoded = ingest.message_decode(spark, sf).select("ingestion_time", "producer_timestamp").collect()
    hours: dict = {}
    for r in decoded:
        h = _utc(r.ingestion_time).replace(minute=0, second=0, microsecond=0)
        entry = hours.setdefault(h, [0, []])
        entry[0] += 1
        p = r.producer_timestamp
        if p is not None and re.match(ISO_8601_PATTERN, p):
            produced = dt.datetime.fromisoformat(p.replace("Z", "+00:00"))
            produced = produced.astimezone(dt.timezone.utc).replace(tzinfo=None) if produced.tzinfo else produced
            entry[1].append((_utc(r.ingestion_time) - produced).total_seconds())
    got = {_utc(r.hour): r for r in ingest.producer_clock_skew(spark, sf).collect()}
    assert set(got) == set(hours)
    for h, (n, skews) in hours.items():
        r = got[h]
        assert r.records == n and r.stamped == len(skews)
        if skews:
            assert abs(r.max_behind_seconds - max(max(skews), 0.0)) < 1e-3
            assert abs(r.max_ahead_seconds - max(-min(skews), 0.0)) < 1e-3
            ordered = sorted(skews)
            lo = ordered[max(0, int(0.4 * len(ordered)) - 1)]
            hi = ordered[min(len(ordered) - 1, int(0.6 * len(ordered)))]
            assert lo <= r.median_skew_seconds <= hi
