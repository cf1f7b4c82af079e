"""Whether a page's site was on a list when the page was fetched.

Filter lists change. Dated additions and removals become validity intervals,
and each capture is judged by the entries that were active at its fetch time,
so that a crawl filtered again years later gives the same pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.tables import written


def host_of(url: Column) -> Column:
    """Lower-cased host of a URL without user, port and final dot, an IPv6 address in its brackets; null if there is none."""
    host = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#\s]*\]|[^/?#:\s]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.+$", "")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(``domain``, ``verdict``, ``valid_from``, ``valid_to``) of dated list entries.

    ``entries`` has ``domain``, ``verdict`` ('block' or 'allow'), ``listed``
    (true when added, false when removed) and ``changed_at``. An entry is
    active from its addition until its next removal, or for good (null).
    Repeated additions change nothing. Of changes at the same time, removal
    wins. Rows with a null in any column are ignored.
    """
    changes = entries.dropna(subset=["domain", "verdict", "listed", "changed_at"])
    changes = changes.withColumn("domain", F.lower(F.trim("domain"))).groupBy("domain", "verdict", "changed_at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("domain", "verdict").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed != before")
    spans = turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed")
    return spans.select("domain", "verdict", F.col("changed_at").alias("valid_from"), "valid_to")


def host_timelines(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each host, periods that don't overlap, each with the entry that decides in it.

    An entry covers its domain and all hosts below it. The longest domain
    decides; of two verdicts on the same domain, 'allow' does. Periods
    without an active entry are left out.
    """
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    covered = hosts.select("host", F.explode(suffixes).alias("domain")).join(intervals, "domain")
    edges = covered.select("host", F.explode(F.array("valid_from", "valid_to")).alias("since")).distinct()
    edges = edges.withColumn("until", F.lead("since").over(Window.partitionBy("host").orderBy(F.asc_nulls_last("since")))).where("since is not null")
    active = edges.join(covered, "host").where("valid_from <= since and (valid_to is null or valid_to > since)")
    rank = F.struct(F.length("domain"), F.col("verdict") == "allow")
    deciding = F.max_by(F.struct("domain", "verdict", "valid_from"), rank)
    return active.groupBy("host", "since", "until").agg(deciding.alias("entry")).select("host", "since", "until", "entry.*")


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``verdict``, ``domain`` and ``listed_since`` of the entry that applied when fetched.

    All three are null where no entry was active, and where the URL has no
    host or the fetch time is null. An entry is active from its first moment
    up to, but not at, its last. Every capture is returned once. Columns of
    the same names in ``captures`` are replaced.
    """
    captures = captures.drop("host", "verdict", "domain", "listed_since").withColumn("host", host_of(F.col(url_col)))
    hosts = captures.where("host is not null").select("host").distinct()
    # Read back from a table, the timelines are dealt out anew for the join, which can then split a host with very many captures.
    times = written(host_timelines(hosts, validity_intervals(entries)), "timelines").withColumnsRenamed({"host": "_host", "since": "_since", "until": "_until", "valid_from": "listed_since"})
    at = F.col(time_col)
    asof = (F.col("host") == F.col("_host")) & (at >= F.col("_since")) & (F.col("_until").isNull() | (at < F.col("_until")))
    return captures.join(times, asof, "left").drop("_host", "_since", "_until")
