"""Vector links and dated URL lists against plain versions."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from flowwatch.llm import embedding_links, jobs, url_lists
from flowwatch.llm.components import smallest_reachable

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_links(rows: list[tuple], threshold: float = 0.98) -> dict[int, tuple[int, int]]:
    """(links, smallest reachable id) of each vector, comparing all pairs in double precision."""
    good = [(i, np.array(v, float), g) for i, v, g in rows if g is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    links, part = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for a, x, g in good:
        for b, y, h in good:
            if a < b and g == h and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                links[a] += 1
                links[b] += 1
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {i: (links[i], part[i]) for i in links}


def test_links_equal_all_pairs_on_the_table(spark, sf):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{sf}/embeddings.parquet").collect()]
    found = jobs.vector_links(spark, sf).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_links(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_links_across_small_blocks_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.1, size=16)).astype(np.float32).tolist(), i % 2) for i in range(300)]
    rows += [(300 + i, rows[7][1], 1) for i in range(40)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, rows[0][1], None), (501, [2.0, 4.0], 0)]
    found = embedding_links.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), block=50).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain_links(rows)
    assert embedding_links.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).isEmpty()


def test_components_of_a_long_chain(spark):
    edges = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in smallest_reachable(edges).collect()} == {(i, 0) for i in range(1, 401)}


def test_captures_are_judged_as_of_their_fetch_time(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    entries = [
        ("example.com", "block", True, day(10)),
        ("example.com", "block", True, day(12)),
        ("example.com", "block", False, day(20)),
        ("example.com", "block", True, day(30)),
        ("good.example.com", "allow", True, day(0)),
        ("Other.org ", "block", True, day(5)),
        (None, "block", True, day(5)),
    ]
    urls = ["http://example.com/a", "https://me@Sub.Example.com:8080/x?y=http://other.org", "//good.example.com./", "http://a.good.example.com", "http://other.org", "notexample.com", "http://notexample.com", None, "", "http://"]
    captures = [(i * 100 + n, u, None if n == 99 else day(n)) for i, u in enumerate(urls) for n in (0, 9, 10, 15, 20, 25, 30, 90, 99)]
    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").withColumn("domain", F.lit("clash")),
        spark.createDataFrame(entries, "domain string, verdict string, listed boolean, changed_at timestamp"),
    ).collect()
    assert len(found) == len(captures)
    for r in found:
        i, n = divmod(r.page_id, 100)
        blocked = n != 99 and (10 <= n < 20 or n >= 30)
        expected = {0: blocked, 1: blocked, 4: 5 <= n != 99}.get(i, False)
        assert r.verdict == ("block" if expected else "allow" if i in (2, 3) and n != 99 else None), r
        assert r.domain != "clash"


def test_hosts_of_addresses(spark):
    urls = {"http://[2001:DB8::1]:80/a": "[2001:db8::1]", "http://[2001:db8::2]/": "[2001:db8::2]", "http://u@Example.org.:8080/x": "example.org", "//10.0.0.1/": "10.0.0.1", "no url": None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in rows.select("url", url_lists.host_of(F.col("url")).alias("host")).collect()} == urls
