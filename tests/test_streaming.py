from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowwatch.functions.enrich import SEVERITY_BY_LABEL
from flowwatch.ml.model import fit_threat_model
from flowwatch.schemas import CARRIED_COLUMNS, CATEGORICAL_DEFAULTS, FILLED_NUMERICS, UNFILLED_NUMERICS
from flowwatch.session import spread
from flowwatch.sources.fs import exists
from tests import plain_decoder as ref


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(_norm(row[c]) for c in ["store"] + CARRIED_COLUMNS + ["threat_label", "severity", "is_harmful", "alerted"])


def expected_label_stores(spark, sf):
    """Both stores of the label route, computed record by record in Python."""
    msgs = spark.read.parquet(f"{sf}/flow_messages.parquet").collect()
    normal, harmful = [], {}
    for m in msgs:
        rec = ref.decode(m["value"])
        if rec is None or rec["proto"] is None:
            continue
        for c in FILLED_NUMERICS:
            v = rec[c]
            rec[c] = 0 if v is None or (isinstance(v, float) and math.isnan(v)) else v
        for c, d in CATEGORICAL_DEFAULTS.items():
            rec[c] = d if rec[c] is None else rec[c]
        if any(rec[c] is None or (isinstance(rec[c], float) and math.isnan(rec[c])) for c in UNFILLED_NUMERICS):
            continue
        rec["ingestion_time"] = m["timestamp"]
        rec["proto"] = rec["proto"] or None
        label = rec["attack_cat"]
        row = dict(rec, threat_label=label, severity=SEVERITY_BY_LABEL.get(label, "MEDIUM"),
                   is_harmful=label != "Normal", alerted=False)
        if label == "Normal":
            normal.append(dict(row, store="normal"))
        elif rec["log_id"] is not None:
            pos = (m["partition"], m["offset"])
            if rec["log_id"] not in harmful or harmful[rec["log_id"]][0] < pos:
                harmful[rec["log_id"]] = (pos, dict(row, store="harmful"))
    return Counter(_key(r) for r in normal + [v for _, v in harmful.values()])


def test_rows_of_one_row_group_are_spread_over_all_cores(spark, tmp_dir):
    spark.range(0, 40_000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).write.parquet(f"{tmp_dir}/one")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = spark.read.parquet(f"{tmp_dir}/one")
        assert rows.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
        found = spread(rows)
        tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert max(tasks) < 2 * 40_000 / spark.sparkContext.defaultParallelism
        assert found.columns == rows.columns and found.exceptAll(rows).count() == 0 and found.count() == 40_000
        even = spark.range(0, 40_000, 1, 16)
        assert spread(even) is even
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
