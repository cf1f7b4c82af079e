"""Enrichment of classified flows: label decoding, severity, routing flags.

Everything here is a native expression (literal array and map lookups), so a
scored batch stays inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.schemas import CARRIED_COLUMNS, CLASSIFIED_COLUMNS

# Alert severity of each attack class; 'Normal' traffic has none.
SEVERITY_BY_LABEL = {
    "Normal": "NONE",
    "Generic": "MEDIUM",
    "Exploits": "HIGH",
    "Fuzzers": "LOW",
    "DoS": "HIGH",
    "Reconnaissance": "MEDIUM",
    "Analysis": "MEDIUM",
    "Backdoor": "HIGH",
    "Shellcode": "HIGH",
    "Worms": "HIGH",
}
# Severity of any label the table does not name, matched exactly and case-sensitively.
DEFAULT_SEVERITY = "MEDIUM"
# Threat label of a predicted class code the label map lacks.
UNKNOWN_LABEL = "UNKNOWN"
NORMAL_LABEL = "Normal"


def severity_of(label: Column, table: dict[str, str] = SEVERITY_BY_LABEL,
                default: str = DEFAULT_SEVERITY) -> Column:
    """Severity for a threat label by exact match; ``default`` for anything else, null included."""
    lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, label), F.lit(default))


def known_category(text: Column, names: Sequence[str] = tuple(SEVERITY_BY_LABEL)) -> Column:
    """The name of ``names`` that a category stands for, or null.

    White space and U+200B anywhere, the case of A to Z and one final 's' don't matter.
    """
    letters = string.ascii_uppercase, string.ascii_lowercase
    plain = F.translate(F.regexp_replace(text, r"[\p{IsWhite_Space}\x{200B}]", ""), *letters)
    lookup = F.create_map(*[F.lit(x) for name in names for x in (name.lower().removesuffix("s"), name)])
    return F.try_element_at(lookup, F.regexp_replace(plain, r"s\z", ""))


def label_of(prediction: Column, labels: Sequence[str]) -> Column:
    """Class name of a predicted class code through the fitted label list.

    The code is the prediction's integer part; a negative code, the spare code,
    any code past the list and a null prediction give 'UNKNOWN'.
    """
    names = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    return F.coalesce(F.get(names, prediction.cast("int")), F.lit(UNKNOWN_LABEL))


def harmful_flag(label: Column) -> Column:
    """True when the threat label is not exactly 'Normal'; a null label gives false."""
    return F.when(label != F.lit(NORMAL_LABEL), F.lit(True)).otherwise(F.lit(False))


def classify(df: DataFrame, threat_label: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Attach threat_label, severity, is_harmful and alerted (false) to cleaned flows.

    Returns the 23 public columns in store order, followed by ``keep``.
    """
    labelled = df.withColumn("threat_label", threat_label)
    return labelled.select(
        *CARRIED_COLUMNS,
        "threat_label",
        severity_of(F.col("threat_label")).alias("severity"),
        harmful_flag(F.col("threat_label")).alias("is_harmful"),
        F.lit(False).alias("alerted"),
        *keep,
    )


def project_output(df: DataFrame) -> DataFrame:
    """Keep the 23 public columns in order, dropping model internals."""
    return df.select(*CLASSIFIED_COLUMNS)


def split_routes(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Disjoint (normal, harmful) frames that together cover the input."""
    return classified.filter(~F.col("is_harmful")), classified.filter(F.col("is_harmful"))
