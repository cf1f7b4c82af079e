from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowwatch.functions.cleaning import clean_flows, features_complete
from flowwatch.functions.decode import decode_messages
from flowwatch.operators import routing
from flowwatch.plans import ingest
from flowwatch.schemas import FILLED_NUMERICS, MESSAGE_SCHEMA, WIRE_COLUMNS
from tests import plain_decoder as ref


def _messages(spark, payloads):
    rows = [(None, p, "raw-logs", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


# Payloads made up for the test: good, mistyped, broken and odd records.
CASES = [
    b'{"id": 1, "proto": "tcp", "spkts": 3, "dur": 0.5, "log_id": 7}',
    b'{"id": 2, "proto": "udp", "spkts": 3.0, "sbytes": 3000000000, "sttl": 3000000000, "dload": Infinity}',
    b'{"id": 3, "proto": "tcp", "spkts": "3", "dpkts": 1e2, "rate": -Infinity, "attack_cat": "Normal "}',
    b'  {"id": 4, "proto": ""}  ',
    b'{"id": 5, "proto": "tcp"',
    b'[{"id": 6, "proto": "tcp"}]',
    b'\xef\xbb\xbf{"id": 7, "proto": "tcp"}',
    b'null',
    b'',
    b'{id=8, proto=tcp}',
    b'{"id": 9, "proto": "tcp", "service": "\xff"}',
    b'{"id": 10, "proto": "tcp"} trailing',
    b'{"id": 11, "proto": "tcp", "extra": "x", "log_id": "11-1700000000", "label": true}',
    None,
]


def test_decode_edge_cases_match_plain_decoder(spark):
    got = {r["offset"]: r for r in decode_messages(_messages(spark, CASES)).collect()}
    for i, payload in enumerate(CASES):
        want = ref.decode(payload)
        row = got[i]
        if want is None:
            assert all(row[c] is None for c in WIRE_COLUMNS), (i, row)
        else:
            for c in WIRE_COLUMNS:
                assert ref.same(row[c], want[c]), (i, c, row[c], want[c])


def test_decode_specific_values(spark):
    got = {r["offset"]: r for r in decode_messages(_messages(spark, CASES)).collect()}
    assert got[0]["log_id"] == "7"
    assert got[1]["spkts"] is None and got[1]["sbytes"] == 3000000000 and got[1]["sttl"] is None
    assert got[1]["dload"] == math.inf and got[2]["rate"] == -math.inf
    assert got[2]["spkts"] is None and got[2]["dpkts"] is None and got[2]["attack_cat"] == "Normal "
    assert got[3]["proto"] == ""
    assert got[11]["proto"] is None  # trailing text: not exactly one object
    assert got[12]["label"] is None and got[12]["log_id"] == "11-1700000000"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_table_matches_plain_decoder(spark, data_root, scale):
    messages = spark.read.parquet(f"{data_root}/{scale}/flow_messages.parquet")
    raw = {(r["partition"], r["offset"]): r["value"] for r in messages.select("partition", "offset", "value").collect()}
    decoded = decode_messages(messages).collect()
    assert len(decoded) == messages.count()
    for row in decoded:
        want = ref.decode(raw[(row["partition"], row["offset"])])
        if want is None:
            assert all(row[c] is None for c in WIRE_COLUMNS)
            continue
        for c in WIRE_COLUMNS:
            assert ref.same(row[c], want[c]), (row["partition"], row["offset"], c, row[c], want[c])


def test_cleaning_rules(spark):
    # Made-up records: null and NaN numerics, null and empty text.
    payloads = [
        b'{"proto": "tcp", "dur": null, "spkts": null, "sinpkt": NaN, "rate": Infinity}',
        b'{"proto": "", "service": "", "state": null, "attack_cat": null}',
        b'{"proto": null, "dur": 1.0}',
    ]
    out = {r["offset"]: r for r in clean_flows(decode_messages(_messages(spark, payloads))).collect()}
    assert set(out) == {0, 1}
    assert out[0]["dur"] == 0.0 and out[0]["spkts"] == 0 and out[0]["sinpkt"] == 0.0 and out[0]["rate"] == math.inf
    assert out[0]["service"] == "-" and out[0]["state"] == "UNKNOWN" and out[0]["attack_cat"] == "Normal"
    assert out[1]["proto"] == "" and out[1]["service"] == "" and out[1]["state"] == "UNKNOWN"


def test_cleaning_laws_on_table(spark, sf):
    cleaned = ingest.flow_cleaning(spark, sf)
    bad = cleaned.filter(
        F.col("proto").isNull() | F.col("service").isNull() | F.col("state").isNull() | F.col("attack_cat").isNull()
        | F.greatest(*[F.col(c).isNull() for c in FILLED_NUMERICS])
    )
    assert bad.count() == 0
    decoded = ingest.message_decode(spark, sf)
    assert cleaned.count() == decoded.filter(F.col("proto").isNotNull()).count()


def test_rejects_plus_routed_equals_records(spark, sf):
    messages = spark.read.parquet(f"{sf}/flow_messages.parquet")
    rejects = routing.rejects(messages)
    routed = routing.route(messages)
    assert rejects.count() + routed.count() == messages.count()
    reasons = {r["reason"] for r in rejects.select("reason").distinct().collect()}
    assert reasons <= set(routing.REJECT_REASONS)
    recon = routing.route_reconciliation(messages)
    assert recon.filter(~F.col("balanced")).count() == 0
    assert recon.agg(F.sum("records")).first()[0] == messages.count()


def test_route_counts_law(spark, sf):
    counts = ingest.route_counts(spark, sf)
    cleaned = ingest.flow_cleaning(spark, sf)
    total = counts.agg(F.sum(F.col("normal") + F.col("harmful") + F.col("dropped"))).first()[0]
    assert total == cleaned.count()
    dropped = cleaned.filter(~features_complete(cleaned)).count()
    assert counts.agg(F.sum("dropped")).first()[0] == dropped


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reject_reasons_match_plain_decoder(spark, data_root, scale):
    from flowwatch.schemas import UNFILLED_NUMERICS

    messages = spark.read.parquet(f"{data_root}/{scale}/flow_messages.parquet")
    want = {}
    for m in messages.select("partition", "offset", "value").collect():
        rec = ref.decode(m["value"])
        if rec is None or all(v is None for v in rec.values()):
            want[(m["partition"], m["offset"])] = "unparseable"
        elif rec["proto"] is None:
            want[(m["partition"], m["offset"])] = "no_proto"
        elif any(rec[c] is None or (isinstance(rec[c], float) and math.isnan(rec[c])) for c in UNFILLED_NUMERICS):
            want[(m["partition"], m["offset"])] = "incomplete_features"
    got = {(r["partition"], r["offset"]): r["reason"] for r in routing.rejects(messages).collect()}
    assert got == want
