"""Serving-side cleaning of decoded flow records.

The rules: a record needs a protocol; sixteen numerics turn null and NaN into
zero (infinities stay); three text fields get defaults when null. Non-null
text is never touched, so case, spaces and empty strings survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowwatch.schemas import CATEGORICAL_DEFAULTS, FILLED_NUMERICS, UNFILLED_NUMERICS


def require_protocol(df: DataFrame) -> DataFrame:
    """Drop rows whose ``proto`` is null; this also drops every unparseable record."""
    return df.filter(F.col("proto").isNotNull())


def fill_numeric(df: DataFrame, columns: list[str] = FILLED_NUMERICS) -> DataFrame:
    """Null becomes 0 and NaN becomes 0.0 in ``columns``; column types are kept."""
    return df.na.fill(0, subset=columns)


def fill_categorical(df: DataFrame, defaults: dict[str, str] = CATEGORICAL_DEFAULTS) -> DataFrame:
    """Null ``service`` becomes '-', ``state`` 'UNKNOWN' and ``attack_cat`` 'Normal'."""
    return df.na.fill(defaults)


def clean_flows(decoded: DataFrame) -> DataFrame:
    """The three cleaning rules in serving order: protocol filter, numerics, text."""
    return fill_categorical(fill_numeric(require_protocol(decoded)))


def is_missing(df: DataFrame, column: str) -> Column:
    """True when ``column`` is null, or NaN for a floating-point column."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def features_complete(df: DataFrame, columns: list[str] = UNFILLED_NUMERICS) -> Column:
    """True when none of ``columns`` is null or NaN, i.e. the flow can be scored."""
    missing = F.lit(False)
    for c in columns:
        missing = missing | is_missing(df, c)
    return ~missing
