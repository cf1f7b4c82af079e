"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
it kept. All but the last return the columns of ``documents``. ``run`` writes
each stage's result as Parquet in the shared working folder and reads it again
for the next one, so a lost executor never sends the job back to an earlier
stage.

Rows with null or empty texts pass through the filters. Of repeated rows, near
copies included, one stays. Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm import decontamination, mixing, secret_scan, simhash, toxicity
from flowwatch.llm.tables import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    weights = toxicity.fit(toxicity.examples_from(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return docs.where(toxicity.score_column(F.col("text"), weights) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item.

    They are judged by their texts, so rows without an id, or with the id of
    another text, are too.
    """
    text = F.sha2(F.col("text").cast("binary"), 256)
    leaks = decontamination.contaminated(docs.select(text.alias("digest"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col="digest")
    return docs.withColumn("digest", text).join(leaks.select("digest").distinct(), "digest", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; all documents stay."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source the words that its target weight gives it."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
