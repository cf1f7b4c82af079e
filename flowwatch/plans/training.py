"""Training jobs: split, order, counts, category codes, features, the forest and its persistence."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.functions.enrich import known_category
from flowwatch.ml import model as M
from flowwatch.operators.drift import feature_drift
from flowwatch.plans.common import table, trained_model, work_dir
from flowwatch.plans.ingest import flow_cleaning
from flowwatch.schemas import CATEGORICAL_COLUMNS, NUMERIC_FEATURES
from flowwatch.session import spread
from flowwatch.sources.csv import csv_scan_by_name

log = logging.getLogger(__name__)

_MODEL_COLUMNS = ["proto_idx", "service_idx", "state_idx", "label_idx", "features", "rawPrediction", "probability",
                  "prediction"]


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "flow_training")


def import_dataset(spark: SparkSession, csv_path: str, export: str) -> DataFrame:
    """Turn a foreign flow CSV into a new training export; returns the category names that nothing recognises, with their rows.

    Columns are found by name, others are left out. Attack categories that stand
    for a known one get its name, so that severities and alerts follow; all else
    stays as it is. ``export`` must not exist yet: an earlier export is never
    touched, whether the import succeeds or not.
    """
    flows, ignored = csv_scan_by_name(spark, csv_path)
    known = known_category(F.col("attack_cat"))
    flows.withColumn("attack_cat", F.coalesce(known, "attack_cat")).write.mode("errorifexists").parquet(export)
    log.info("import of %s: ignored columns: %s", csv_path, ", ".join(ignored) or "none")
    unknown = spark.read.parquet(export).where(F.col("attack_cat").isNotNull() & known.isNull()).groupBy("attack_cat").agg(F.count("*").alias("rows"))
    for row in unknown.orderBy(F.desc("rows"), "attack_cat").limit(20).collect():
        log.warning("import of %s: unrecognised category %r in %d rows", csv_path, row["attack_cat"], row["rows"])
    return unknown


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled row with its split: 'test' when id is divisible by 5, else 'train'."""
    return _training(spark, data_dir).select("id", M.split_label().alias("split"))


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The labelled rows in a seeded random order, none lost or repeated."""
    return M.shuffle_rows(_training(spark, data_dir), seed)


def training_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, training and test row counts, and the too-small flag."""
    return M.training_counts(_training(spark, data_dir))


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency codes of proto, service and state fitted on the training split."""
    train, _ = M.train_test_split(_training(spark, data_dir))
    fitted = M.category_indexer().fit(train)
    return M.index_table(spark, train, CATEGORICAL_COLUMNS, [list(v) for v in fitted.labelsArray])


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency codes of attack_cat fitted on the training split (spare class for null)."""
    train, _ = M.train_test_split(_training(spark, data_dir))
    fitted = M.label_indexer().fit(train)
    return M.index_table(spark, train, ["attack_cat"], [list(fitted.labelsArray[0])]).select("value", "code", "rows")


def label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-code-to-name map saved beside the trained model."""
    _, root = trained_model(spark, data_dir)
    return M.load_label_map(spark, root)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42-value feature vector of every labelled row without a null or NaN numeric."""
    flows = _training(spark, data_dir)
    train, _ = M.train_test_split(flows)
    return M.assemble_features(flows, M.category_indexer().fit(train))


def train_threat_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, measure and save the classifier; one row per metric."""
    fitted, _ = trained_model(spark, data_dir)
    order = ["total_rows", "train_rows", "test_rows", "accuracy", "weighted_f1"]
    return spark.createDataFrame([(k, float(fitted.metrics[k])) for k in order], "metric string, value double")


def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class code and threat label of every scorable test-split flow."""
    fitted, root = trained_model(spark, data_dir)
    loaded = M.load_model(spark, root)
    _, test = M.train_test_split(_training(spark, data_dir))
    return M.score_flows(loaded, test.drop("attack_cat", "label"))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model twice to one place, load it in a new session, and score the test split with both."""
    fitted, _ = trained_model(spark, data_dir)
    root = f"{work_dir(spark, 'model-roundtrip')}/model"
    M.save_model(spark, fitted, root)
    M.save_model(spark, fitted, root)
    fresh = spark.newSession()
    loaded = M.load_model(fresh, root)
    _, test = M.train_test_split(_training(spark, data_dir))
    first = fitted.pipeline.transform(spread(test)).withColumnRenamed("prediction", "prediction_fitted")
    first = first.drop(*[c for c in _MODEL_COLUMNS if c != "prediction"], *[c for c in first.columns if c.endswith("__finite")])
    both = loaded.pipeline.transform(first)
    return both.select("id", F.col("prediction_fitted").cast("int"), F.col("prediction").cast("int").alias("prediction_loaded"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the live traffic is from the rows the classifier was trained on."""
    train, _ = M.train_test_split(_training(spark, data_dir))
    return feature_drift(train, flow_cleaning(spark, data_dir), NUMERIC_FEATURES, CATEGORICAL_COLUMNS)
