"""The corpus pipeline and each of its stages, also on rows made up here: without ids, with repeated ids, and none."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_leaks_go_by_text_not_by_id(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 150").first()["text"]
    rows = [(1, "a clean text"), (1, f"before {item} after"), (None, f"{item} again"), (None, "clean without id"), (2, None), (2, None), (3, "")]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(x for x in rows if item not in (x[1] or ""))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_on_odd_and_on_no_rows(spark, folder, name, stage):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, "one two three", None, None, 13), (2, "other words altogether here", "en", "b", 27)]
    docs = spark.createDataFrame(rows, DOCS)
    found = stage(spark, docs, folder)
    if name != "mixing":
        assert found.columns == docs.columns
        assert {r.text for r in found.collect()} >= {"one two three", "other words altogether here"}
    assert stage(spark, docs.limit(0), folder).collect() == []


def test_whole_run(spark, folder):
    mixed = corpus_pipeline.run(spark, folder)
    assert 0 < mixed.count() <= spark.read.parquet(f"{folder}/documents.parquet").count() * 3
