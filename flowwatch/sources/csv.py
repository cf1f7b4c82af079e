"""Reading headed flow CSV exports.

The declared reader never infers: each field is parsed as its column's type,
and one that does not parse reads as null without failing the read. Quoted
fields may hold commas, quotes and line breaks, so by default files are read
whole (``multiLine``); text keeps its case and inner and outer spaces. The
header is checked against the schema by position, ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowwatch.schemas import FLOW_SCHEMA

# How special doubles are spelled in flow exports.
CSV_SPECIALS = {"nanValue": "NaN", "positiveInf": "Infinity", "negativeInf": "-Infinity"}


def _reader(spark: SparkSession, multi_line: bool = True):
    return (
        spark.read.option("header", "true")
        .option("multiLine", str(multi_line).lower())
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .options(**CSV_SPECIALS)
    )


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = FLOW_SCHEMA, multi_line: bool = True) -> DataFrame:
    """The 45-column flow table from CSV files with a header line.

    An empty text field, quoted or not, reads back as null. ``multi_line``
    reads each file whole so quoted fields may span lines; an export known to
    hold no line breaks can turn it off, making large files splittable.
    """
    return _fields(_reader(spark, multi_line).option("enforceSchema", "false").schema(schema).csv(path), schema)


def _fields(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, with null for empty text."""
    return df.select(*[
        F.when(F.col(f.name) != F.lit(""), F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name).alias(f.name)
        for f in schema.fields
    ])


def csv_scan_by_name(spark: SparkSession, path: str, schema: T.StructType = FLOW_SCHEMA, multi_line: bool = True) -> tuple[DataFrame, list[str]]:
    """``csv_scan`` for files with the columns in any order and case, and the names of other columns, which are left out.

    A column that is missing or named twice is an error. All files of a folder
    must have the same header.
    """
    header = _reader(spark, multi_line).option("header", "false").csv(path).first()
    names = [x or "" for x in header or ()]
    lower = [x.lower() for x in names]
    if wrong := [f.name for f in schema.fields if lower.count(f.name.lower()) != 1]:
        raise ValueError(f"columns missing or named twice in {path}: {', '.join(wrong)}")
    types = {f.name.lower(): f.dataType for f in schema.fields}
    # Spark compares each file's header with the schema, which needs distinct names.
    distinct = all(names) and len(set(lower)) == len(names)
    found = T.StructType([
        T.StructField(name if distinct or name.lower() in types else f"_other_{i}", types.get(name.lower(), T.StringType()))
        for i, name in enumerate(names)
    ])
    df = _reader(spark, multi_line).option("enforceSchema", str(not distinct).lower()).schema(found).csv(path)
    return _fields(df, schema), [x for x in names if x.lower() not in types]


def csv_scan_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A flow CSV export with column types inferred by the reader (an extra pass over the data)."""
    return _reader(spark, multi_line).option("inferSchema", "true").csv(path)
