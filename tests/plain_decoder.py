"""A plain-Python decoder of topic payloads, used as the brute-force check of Spark's.

It follows the wire rules directly: exactly one JSON object as UTF-8,
integers only in range for integer fields, any number (and the infinities)
for doubles, and the JSON text of numbers and booleans for text fields.
"""

from __future__ import annotations

import json
import math

from flowwatch.schemas import WIRE_FIELDS
from pyspark.sql import types as T


class _Num:
    def __init__(self, text: str, value):
        self.text, self.value = text, value


def _parse(text: str):
    return json.loads(
        text,
        parse_int=lambda s: _Num(s, int(s)),
        parse_float=lambda s: _Num(s, float(s)),
        parse_constant=lambda s: _Num(s, float(s)),
    )


_RANGE = {T.IntegerType: 2**31, T.LongType: 2**63}


def _field(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        if isinstance(value, _Num) and isinstance(value.value, int):
            lim = _RANGE[type(dtype)]
            return value.value if -lim <= value.value < lim else None
        return None
    if isinstance(dtype, T.DoubleType):
        if isinstance(value, _Num):
            return float(value.value)
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, _Num):
        return value.text
    if isinstance(value, bool):
        return "true" if value else "false"
    return None


def decode(payload: bytes | None) -> dict | None:
    """The 47 wire fields of a payload, or None when the record is unparseable."""
    if payload is None:
        return None
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = _parse(text.strip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    return {name: _field(obj.get(name), dtype) for name, dtype in WIRE_FIELDS}


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
