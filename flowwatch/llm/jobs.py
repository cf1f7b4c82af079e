"""The operators of this package applied to the tables of a data folder.

Each job takes the session and the folder that holds ``documents.parquet``
and the other tables, works on whole tables and whole texts, and returns one
row per document (or vector, or pair), without an order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm import (
    context_mixing,
    decontamination,
    embedding_links,
    exact_copies,
    language_id,
    mixing,
    ranked_search,
    secret_scan,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(share: int, remainder: int) -> Column:
    """True for the documents that a model may not learn from, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == remainder


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label; one vector of each component is kept."""
    found = embedding_links.near_duplicate_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~held_out(5, 0))
    weights = toxicity.fit(toxicity.examples_from(docs, labels))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), toxicity.score_column(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes from each document, so that sources meet their target weights."""
    return mixing.mixture(table(spark, data_dir, "documents")).drop("source")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, and how many of them look live rather than copied from an example.

    A document stands for a repository here, and its source for the owner.
    """
    found = secret_scan.scan(table(spark, data_dir, "documents"))
    kind = lambda name: F.size(F.filter("spans", lambda x: x.kind == secret_scan.KINDS.index(name))).cast("long")
    base = F.filter("spans", lambda x: x.kind < secret_scan.KINDS.index("random"))
    return found.select(
        "doc_id",
        kind("assign").alias("n_assign"),
        kind("access").alias("n_access"),
        kind("hex").alias("n_hex"),
        F.sha2(secret_scan.listed(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x.live)).cast("long").alias("n_live"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is under a language model of the documents' own words."""
    return context_mixing.score_texts(table(spark, data_dir, "documents"), held_out(7, 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the known ones."""
    docs = table(spark, data_dir, "documents")
    model = language_id.fit(language_id.sample_by_language(docs.where(~held_out(3, 1))))
    found = docs.select("doc_id", held_out(3, 1).alias("held_out"), language_id.language_column(F.col("text"), model).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.ambiguous")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, exactly or edited."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of each document, and whether they exceed ``limit``; the tokenizer file defaults to one in ``TOKENIZER_DIR``."""
    docs = table(spark, data_dir, "documents")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    n = token_counts.token_count(F.col("text"), path, token_counts.frequent_pieces(docs, path))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def tokenizer_alignment(spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document; the files default to two in ``TOKENIZER_DIR``."""
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment.alignment_statistics(table(spark, data_dir, "documents"), first, second)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the same text up to white space; one of each group is kept."""
    return exact_copies.exact_duplicates(table(spark, data_dir, "documents"))
