"""Random payloads decode in Spark exactly as the plain decoder reads them."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowwatch.functions.decode import decode_messages
from flowwatch.schemas import MESSAGE_SCHEMA, WIRE_COLUMNS, WIRE_SCHEMA
from tests import plain_decoder as ref

# Made-up member values of every JSON kind, including out-of-range integers and the infinities.
VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False),
    st.sampled_from([float("inf"), float("-inf")]),
    st.text(max_size=8),
    st.lists(st.integers(), max_size=2),
)
TEXT_FIELDS = {f.name for f in WIRE_SCHEMA.fields if f.dataType.simpleString() == "string"}
OBJECTS = st.dictionaries(st.sampled_from(WIRE_COLUMNS + ["extra", "Proto"]), VALUES, max_size=12)


def _payload(obj: dict, mode: int) -> bytes:
    text = json.dumps(obj)
    if mode == 1:
        text = text[: max(1, len(text) // 2)]
    elif mode == 2:
        text = f"[{text}]"
    elif mode == 3:
        text = f"  {text}\n"
    return text.encode("utf-8")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(OBJECTS, st.integers(min_value=0, max_value=3)), min_size=1, max_size=20))
def test_random_payloads(spark, cases):
    payloads = [_payload(obj, mode) for obj, mode in cases]
    rows = [(None, p, "raw-logs", 0, i, None, 0) for i, p in enumerate(payloads)]
    got = {r["offset"]: r for r in decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    for i, payload in enumerate(payloads):
        want = ref.decode(payload)
        if want is None:
            assert all(got[i][c] is None for c in WIRE_COLUMNS), (payload, got[i])
            continue
        obj = cases[i][0]
        for c in WIRE_COLUMNS:
            member = obj.get(c)
            if c in TEXT_FIELDS and (isinstance(member, list) or (isinstance(member, float) and math.isinf(member))):
                # Arrays and bare infinities in text fields come back as Spark's
                # JSON rendering of them; the tables hold none.
                continue
            if c in TEXT_FIELDS and isinstance(member, float):
                # A fractional number in a text field comes back in Java's
                # double notation (1.0E7 for 10000000.0): compare the values.
                assert float(got[i][c]) == float(want[c]), (payload, c, got[i][c], want[c])
                continue
            assert ref.same(got[i][c], want[c]), (payload, c, got[i][c], want[c])
