"""Decoding raw topic records into the 47-field wire record.

A payload is decoded only if it is valid UTF-8 and exactly one JSON object
(surrounding white space allowed). Wrapping the text as the value of a
one-member object makes Spark's JSON reader reject truncated text, arrays,
bare literals and a leading byte-order mark as a whole, while a mistyped
member still nulls only itself. Text after the object could close that
wrapping early, so the payload must also be the only element of an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowwatch.schemas import WIRE_COLUMNS, WIRE_SCHEMA

_INTEGERS = [f for f in WIRE_SCHEMA.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
_DOUBLES = [f.name for f in WIRE_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
_ODD_INFINITY = r'("(?:' + "|".join(_DOUBLES) + r')"\s*:\s*)("(?:\+INF|-INF|\+Infinity)"|\+INF|-INF|\+Infinity)'


def _schema(lenient: bool) -> str:
    """The wire record as the value of a one-member object; leniently parsed integers keep their JSON form."""
    kind = lambda f: "variant" if lenient and f in _INTEGERS else f.dataType.simpleString()
    return "w STRUCT<" + ", ".join(f"`{f.name}`: {kind(f)}" for f in WIRE_SCHEMA.fields) + ">"


# Names and strings stand in double quotes, as JSON has it.
_STRICT = {"allowSingleQuotes": "false"}


def readable_payload(value: Column) -> Column:
    """The payload as UTF-8 text with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _whole_numbers(record: Column) -> Column:
    """A leniently parsed record with its integers: any JSON number whose value is whole and in range."""

    def whole(f: T.StructField) -> Column:
        kind = F.schema_of_variant(record[f.name])
        number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(record[f.name], "$", "decimal(38,10)"))
        return F.when(number == F.floor(number), number).try_cast(f.dataType)

    return F.struct(*[(whole(f) if f in _INTEGERS else record[f.name]).alias(f.name) for f in WIRE_SCHEMA.fields])


def wire_record(value: Column, lenient: bool = False) -> Column:
    """Struct of the 47 wire fields parsed from a binary or string payload.

    The struct is null when the payload is null, empty, not valid UTF-8, or
    not exactly one JSON object. An integer written with a fraction or exponent
    is null, unless ``lenient`` takes whole ones such as 3.0 and 1e2 as well.
    """
    text = value.cast("string")
    # Spark also takes these for infinite numbers.
    odd = text.contains("+I") | text.contains("-INF")
    known = F.when(odd, F.regexp_replace(text, _ODD_INFINITY, "$1null")).otherwise(text)
    wrapped = F.concat(F.lit('{"w":'), known, F.lit("}"))
    parsed = F.from_json(wrapped, _schema(lenient), _STRICT).getField("w")
    if lenient:
        parsed = F.get(F.transform(F.array(parsed), _whole_numbers), 0)
    # Elements are only counted, so none of their members is read.
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<`-`: string>>", _STRICT)
    return F.when(F.is_valid_utf8(text) & (F.size(elements) == 1), parsed)


def _no_record() -> Column:
    """The wire struct with every field null."""
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in WIRE_SCHEMA.fields])


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = (), clock: Column | None = None,
                    lenient: bool = False) -> DataFrame:
    """Topic records to wire records, keeping partition, offset and broker time.

    Output: partition, offset, ingestion_time, the 47 wire fields, then the
    ``keep`` columns of the input. One row per input record, repeats
    included. ingestion_time is the broker timestamp, or ``clock`` when given
    (for example ``current_timestamp()``, the processing time of the batch).
    ``lenient`` reads whole integers in any notation, see ``wire_record``.

    The parsed struct leaves through a generator (``inline`` of a one-element
    array). The optimizer does not copy generator outputs into later
    expressions, so each payload is parsed once however many fields and
    filters use it.
    """
    parsed = F.coalesce(wire_record(F.col("value"), lenient), _no_record())
    return messages.select(
        "partition", "offset", (clock if clock is not None else F.col("timestamp")).alias("ingestion_time"), *keep,
        F.inline(F.array(parsed)),
    ).select("partition", "offset", "ingestion_time", *WIRE_COLUMNS, *keep)


def unparseable() -> Column:
    """True for a decoded record whose 47 wire fields are all null."""
    any_set = F.lit(False)
    for c in WIRE_COLUMNS:
        any_set = any_set | F.col(c).isNotNull()
    return ~any_set
