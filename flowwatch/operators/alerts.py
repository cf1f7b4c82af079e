"""Alert selection, rendering and delivery bookkeeping.

Alert state is two append-only tables rather than an in-place flag: the
outbox of rendered alerts and the acknowledgement log. A flow is pending
when its current harmful document has the configured severity, ``alerted``
false, and no acknowledgement. Delivery results from the mail relay become
acknowledgements; failures simply stay pending and are selected again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.functions.enrich import severity_of

DEFAULT_SEVERITY = "HIGH"
DEFAULT_BATCH = 50
LABEL_WIDTH = 15
SUBJECT_DASH = "—"
UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def acked_ids(acks: DataFrame) -> DataFrame:
    """Distinct acknowledged log_ids (repeated acknowledgements count once).

    The distinct is aggregated partially in each map task, so a flow
    acknowledged many times is shuffled once per task, not once per row.
    """
    return acks.select("log_id").filter(F.col("log_id").isNotNull()).distinct()


def pending_alerts(current: DataFrame, acks: DataFrame, severity: str = DEFAULT_SEVERITY) -> DataFrame:
    """Current documents of exactly ``severity``, alerted false, and not acknowledged.

    The severity test is an equality (MEDIUM does not include HIGH); a null
    ``alerted`` is not false. The anti-join against distinct acknowledged ids
    lets adaptive execution choose a broadcast when they are few and a
    shuffle otherwise.
    """
    candidates = current.filter((F.col("severity") == F.lit(severity)) & (F.col("alerted") == F.lit(False)))
    return candidates.join(acked_ids(acks), on="log_id", how="left_anti").select(*current.columns)


def alert_order() -> list[Column]:
    """Oldest first, null times last, then log_id in code-point order."""
    return [F.col("ingestion_time").asc_nulls_last(), F.col("log_id").asc()]


def oldest_alerts(pending: DataFrame, k: int = DEFAULT_BATCH) -> DataFrame:
    """The first ``k`` pending flows in alert order, with ``alert_rank`` 1..k.

    ``orderBy().limit()`` plans as a top-k (each task keeps k rows), so no
    full sort of the backlog happens; the ranking window sees at most k rows.
    """
    top = pending.orderBy(*alert_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*alert_order())).cast("int").alias("alert_rank"),
        *[c for c in pending.columns],
    )


def _shown(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def render_alerts(flows: DataFrame) -> DataFrame:
    """E-mail subject and ten-line body for each flow: (log_id, subject, body, ...extra).

    Subject: '[ALERT] <threat> detected — severity <severity>'. Body: a
    heading, a blank line and eight 'name:' lines padded to 15 characters.
    Missing values print as 'None' ('THREAT' for a missing label in the
    subject); ingestion_time prints in UTC with microseconds.
    """
    subject = F.concat(
        F.lit("[ALERT] "), F.coalesce(F.col("threat_label"), F.lit("THREAT")),
        F.lit(f" detected {SUBJECT_DASH} severity "), _shown(F.col("severity")),
    )
    fields = [
        ("log_id:", F.col("log_id")),
        ("threat_label:", F.col("threat_label")),
        ("severity:", F.col("severity")),
        ("protocol:", F.col("proto")),
        ("service:", F.col("service")),
        ("state:", F.col("state")),
        ("attack_cat:", F.col("attack_cat")),
        ("ingestion_time:", F.date_format(F.col("ingestion_time"), UTC_MICROS)),
    ]
    lines = [F.lit("THREAT DETECTED"), F.lit("")] + [
        F.concat(F.lit(name.ljust(LABEL_WIDTH)), _shown(value)) for name, value in fields
    ]
    extra = [c for c in flows.columns if c in ("alert_rank", "cycle_rank")]
    return flows.select("log_id", subject.alias("subject"), F.concat_ws("\n", *lines).alias("body"), *extra)


def delivered(status: Column) -> Column:
    """True when a relay status is 'sent' after trimming outer white space, in any case."""
    return F.lower(F.regexp_replace(status, r"(?U)^\s+|\s+$", "")) == F.lit("sent")


def delivered_attempts(attempts: DataFrame) -> DataFrame:
    """Delivery attempts that succeeded, with a non-null log_id."""
    return attempts.filter(F.col("log_id").isNotNull() & F.coalesce(delivered(F.col("status")), F.lit(False)))


def mark_alerted(attempts: DataFrame, acks: DataFrame) -> DataFrame:
    """New acknowledgements from relay results: (log_id, acked_at).

    One row per log_id with a delivered attempt and no acknowledgement yet,
    stamped with its earliest delivered attempt. Appending the output and
    running again yields nothing.
    """
    firsts = delivered_attempts(attempts).groupBy("log_id").agg(F.min("attempted_at").alias("acked_at"))
    return firsts.join(acked_ids(acks), on="log_id", how="left_anti").select("log_id", "acked_at")


def repeat_deliveries(attempts: DataFrame) -> DataFrame:
    """Flows delivered two or more times: (log_id, deliveries, first_at, last_at)."""
    return (
        delivered_attempts(attempts).groupBy("log_id")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("attempted_at").alias("first_at"),
             F.max("attempted_at").alias("last_at"))
        .filter(F.col("deliveries") >= 2)
    )


def backlog_by_severity(current: DataFrame, acks: DataFrame) -> DataFrame:
    """Per (severity, threat_label): docs, pending, acked, flagged and oldest pending time."""
    flagged_acks = acked_ids(acks).withColumn("_acked", F.lit(True))
    docs = current.join(flagged_acks, on="log_id", how="left").withColumn("_acked", F.coalesce("_acked", F.lit(False)))
    is_pending = (F.col("alerted") == F.lit(False)) & ~F.col("_acked")
    return docs.groupBy("severity", "threat_label").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.coalesce(is_pending, F.lit(False))).alias("pending"),
        F.count_if(F.col("_acked")).alias("acked"),
        F.count_if(F.coalesce(F.col("alerted"), F.lit(False))).alias("flagged"),
        F.min(F.when(is_pending, F.col("ingestion_time"))).alias("oldest_pending"),
    )


def trace_attacks(current: DataFrame, normal: DataFrame, acks: DataFrame, attempts: DataFrame,
                  severity: str = DEFAULT_SEVERITY) -> DataFrame:
    """What became of each flow that was labelled as an attack of ``severity``.

    A flow is a log_id with its current harmful document and its rows in the
    normal store; it counts if any of them carries such an attack category.
    ``outcome`` is the first that applies: 'alerted'; 'undelivered' (rated right,
    but no attempt went out); 'unsent' (no attempt at all); 'underrated' (stored
    with another severity); 'taken_for_normal' (no document). Of several
    categories the first in code-point order is given. Repeated rows, attempts
    and acknowledgements change nothing.
    """
    category = F.when(severity_of(F.col("attack_cat")) == severity, F.col("attack_cat"))
    seen = [F.col("log_id"), F.col("ingestion_time"), category.alias("attack_cat")]
    rows = current.select(*seen, F.struct("severity", "threat_label", "alerted").alias("doc"))
    rows = rows.unionByName(normal.select(*seen), allowMissingColumns=True).where("log_id is not null")
    flows = rows.groupBy("log_id").agg(
        F.min("attack_cat").alias("attack_cat"), F.max("doc").alias("doc"), F.min("ingestion_time").alias("first_stored"),
    ).where("attack_cat is not null")
    tries = attempts.where("log_id is not null").groupBy("log_id").agg(
        F.count_distinct("attempt_id").alias("attempts"), F.max(F.coalesce(delivered(F.col("status")), F.lit(False))).alias("went_out"))
    known = flows.join(tries, "log_id", "left").join(acked_ids(acks).withColumn("acked", F.lit(True)), "log_id", "left")
    rated = F.col("doc.severity") == severity
    outcome = (
        F.when(F.col("acked") | F.col("went_out") | F.col("doc.alerted"), "alerted")
        .when(rated & (F.col("attempts") > 0), "undelivered")
        .when(rated, "unsent")
        .when(F.col("doc").isNotNull(), "underrated")
        .otherwise("taken_for_normal")
    )
    return known.select("log_id", "attack_cat", F.col("doc.threat_label").alias("threat_label"), outcome.alias("outcome"),
                        "first_stored", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"))
