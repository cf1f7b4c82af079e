"""The multiclass threat classifier: features, split, forest, metrics, persistence.

Stages of the fitted pipeline, in order: a frequency indexer of proto,
service and state (spare code for null and unseen values), a frequency
indexer of the label ``attack_cat`` (spare class for null), a projection that
maps infinite doubles to the largest finite double (the forest rejects
infinities; splits only depend on order, so predictions are unchanged), the
42-wide feature assembler (rows with a null or NaN feature are skipped), and
the random forest.

Models are saved in versioned folders ``<root>/v=<n>/`` holding the pipeline
and, beside it, the class-code-to-name map taken from the fitted label
indexer. A numbered note under ``<root>/_served/`` names the version that is
served. It is put in place in one step, so readers get a model and its own map,
and a job that fails leaves the served model as it was.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowwatch.functions.enrich import UNKNOWN_LABEL, label_of
from flowwatch.schemas import CATEGORICAL_COLUMNS, FLOW_FIELDS, NUMERIC_FEATURES
from flowwatch.session import spread
from flowwatch.sources.fs import child_dirs, child_files, exists, read_text, remove_own, write_new

log = logging.getLogger(__name__)

CODE_SUFFIX = "_idx"
LABEL_CODE = "label_idx"
FEATURES = "features"
MIN_TRAINING_ROWS = 20
TEST_MODULUS = 5  # rows whose id is divisible by 5 are held out
MIN_PARTITIONS, ROWS_PER_PARTITION = 8, 500_000  # of the training split
_FINITE_SUFFIX = "__finite"
_VERSION = re.compile(r"^v=(\d{9})$")
_MADE_HERE: set[str] = set()


@dataclass(frozen=True)
class ForestParams:
    """Forest settings; ``min_bins`` is raised to fit the widest categorical."""

    num_trees: int = 100
    max_depth: int = 10
    min_bins: int = 200
    seed: int = 42
    # Node statistics that each task gathers per pass over the data. All tasks of an executor hold
    # theirs at once, and again while they are added up, so few passes would take gigabytes.
    max_memory_mb: int = 256


# ---------------------------------------------------------------- split and order

def split_label() -> Column:
    """'test' when id is divisible by 5, else 'train' (a null id trains)."""
    return F.when((F.col("id") % TEST_MODULUS) == 0, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reproducible ~80/20 split by id: the same id always lands in the same split."""
    return flows.filter(split_label() == "train"), flows.filter(split_label() == "test")


def shuffle_rows(flows: DataFrame, seed: int = 42) -> DataFrame:
    """The rows in an order that is random but fixed by ``seed`` and the row contents.

    Sorting by a seeded hash of every column (then by the columns, for hash
    ties) does not depend on partitioning. Rows equal in every column are
    interchangeable, so the last key, a per-task row id, only orders copies
    among themselves: the sequence of rows is the same however the input is
    partitioned, and a large group of copies can still be split across
    range partitions instead of landing in one task.
    """
    cols = [F.col(c) for c in flows.columns]
    return flows.orderBy(F.xxhash64(F.lit(seed), *cols), *cols, F.monotonically_increasing_id())


def training_counts(flows: DataFrame) -> DataFrame:
    """One row: total_rows, train_rows, test_rows and small (total below 20)."""
    s = split_label()
    return flows.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(s == "train").alias("train_rows"),
        F.count_if(s == "test").alias("test_rows"),
    ).withColumn("small", F.col("total_rows") < MIN_TRAINING_ROWS)


# ---------------------------------------------------------------- feature stages

def category_indexer() -> StringIndexer:
    """Codes proto, service and state by descending frequency, ties by value."""
    return StringIndexer(
        inputCols=CATEGORICAL_COLUMNS, outputCols=[c + CODE_SUFFIX for c in CATEGORICAL_COLUMNS],
        handleInvalid="keep", stringOrderType="frequencyDesc",
    )


def label_indexer() -> StringIndexer:
    """Codes attack_cat by descending frequency; null and unseen get the spare class."""
    return StringIndexer(inputCol="attack_cat", outputCol=LABEL_CODE, handleInvalid="keep",
                         stringOrderType="frequencyDesc")


_DOUBLE_FEATURES = [n for n, t in FLOW_FIELDS if n in NUMERIC_FEATURES and isinstance(t, T.DoubleType)]


def finite_projection() -> SQLTransformer:
    """Adds copies of the double features with +-Infinity mapped to +-Double.MAX_VALUE."""
    exprs = ", ".join(
        f"CASE WHEN `{c}` = double('Infinity') THEN double('1.7976931348623157E308') "
        f"WHEN `{c}` = double('-Infinity') THEN double('-1.7976931348623157E308') ELSE `{c}` END AS `{c}{_FINITE_SUFFIX}`"
        for c in _DOUBLE_FEATURES
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def feature_assembler(finite: bool) -> VectorAssembler:
    """The 42 features: 39 numerics in table order, then the three category codes."""
    nums = [c + _FINITE_SUFFIX if finite and c in _DOUBLE_FEATURES else c for c in NUMERIC_FEATURES]
    return VectorAssembler(inputCols=nums + [c + CODE_SUFFIX for c in CATEGORICAL_COLUMNS],
                           outputCol=FEATURES, handleInvalid="skip")


def category_codes(model: StringIndexerModel, column: str) -> list[str]:
    """Values of ``column`` in code order (code = position); the spare code is the length."""
    return list(model.labelsArray[model.getInputCols().index(column)])


def assemble_features(flows: DataFrame, categories: StringIndexerModel) -> DataFrame:
    """(id, features) for every flow without a null or NaN numeric; infinities kept."""
    coded = categories.transform(flows)
    return feature_assembler(finite=False).transform(coded).select(
        "id", vector_to_array(F.col(FEATURES)).alias("features")
    )


def index_table(spark: SparkSession, flows: DataFrame, columns: list[str], labels: list[list[str]]) -> DataFrame:
    """(column, value, code, rows): fitted codes with the rows of each value, spare row last.

    Codes come from the fitted indexer (model metadata, one entry per
    distinct value); row counts from one aggregation over ``flows``.
    """
    code_rows = [(c, v, i) for c, vals in zip(columns, labels) for i, v in enumerate(vals)]
    code_rows += [(c, None, len(vals)) for c, vals in zip(columns, labels)]
    codes = spark.createDataFrame(code_rows, "column string, value string, code int")
    stacked = flows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_cv")).select("_cv.column", "_cv.value")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return codes.join(counts, on=[codes["column"] == counts["column"], codes["value"].eqNullSafe(counts["value"])],
                      how="left").select(codes["column"], codes["value"], codes["code"],
                                         F.coalesce(counts["rows"], F.lit(0)).cast("long").alias("rows"))


# ---------------------------------------------------------------- fitting

@dataclass
class FittedModel:
    """A fitted pipeline with its class names (code = list position)."""

    pipeline: PipelineModel
    labels: list[str]
    metrics: dict[str, float] = field(default_factory=dict)

    @property
    def categories(self) -> StringIndexerModel:
        return self.pipeline.stages[0]

    @property
    def spare_class(self) -> int:
        return len(self.labels)

    @property
    def scoring_pipeline(self) -> PipelineModel:
        """The fitted stages without the label indexer, whose output scoring never uses."""
        def is_label_stage(stage) -> bool:
            return (isinstance(stage, StringIndexerModel) and stage.isDefined("outputCol")
                    and stage.getOutputCol() == LABEL_CODE)

        return PipelineModel([st for st in self.pipeline.stages if not is_label_stage(st)])

    def classifier(self, flows: DataFrame) -> DataFrame:
        """Adds ``prediction`` (class code) and ``threat_label`` to scorable flows."""
        scored = self.scoring_pipeline.transform(flows)
        return scored.withColumn("threat_label", label_of(F.col("prediction"), self.labels))


def fit_partitions(train_rows: int) -> int:
    """Partitions of a fit: each brings statistics of its own, so there are no more than memory asks for."""
    return max(MIN_PARTITIONS, -(-train_rows // ROWS_PER_PARTITION))


def fit_threat_model(flows: DataFrame, params: ForestParams = ForestParams(),
                     partitions: int | None = None) -> FittedModel:
    """Fit the classifier on the training split of ``flows`` and measure it on the test split.

    Label: attack_cat exactly as stored. Rows with a null or NaN feature take
    part in neither fit nor test. Metrics: total_rows, train_rows, test_rows
    (before dropping incomplete rows), accuracy and weighted_f1.

    A forest draws its samples per partition. So rows are dealt to
    ``partitions`` by their content, whose number follows from that of the rows,
    and the same data gives the same model on any number of cores.
    """
    from flowwatch.operators.metrics import accuracy_and_f1, confusion_counts

    counts = training_counts(flows).first()
    if counts["small"]:
        log.warning("only %d labelled rows; the classifier will not be trustworthy", counts["total_rows"])
    train, test = train_test_split(flows)
    partitions = partitions or fit_partitions(counts["train_rows"])
    content = F.xxhash64(*train.columns)
    train = train.repartition(partitions, content).sortWithinPartitions(content).persist()
    try:
        categories = category_indexer().fit(train)
        labels_model = label_indexer().fit(train)
        widest = max(len(v) + 1 for v in categories.labelsArray)
        forest = RandomForestClassifier(
            featuresCol=FEATURES, labelCol=LABEL_CODE, numTrees=params.num_trees, maxDepth=params.max_depth,
            maxBins=max(params.min_bins, widest), seed=params.seed, maxMemoryInMB=params.max_memory_mb,
            cacheNodeIds=True,
        )
        pipeline = Pipeline(stages=[categories, labels_model, finite_projection(), feature_assembler(True), forest]).fit(train)
    finally:
        train.unpersist()
    fitted = FittedModel(pipeline=pipeline, labels=list(labels_model.labelsArray[0]))
    scored = pipeline.transform(spread(test))
    m = accuracy_and_f1(confusion_counts(scored, LABEL_CODE, "prediction")).first()
    fitted.metrics = {
        "total_rows": float(counts["total_rows"]), "train_rows": float(counts["train_rows"]),
        "test_rows": float(counts["test_rows"]), "accuracy": float(m["accuracy"] or 0.0),
        "weighted_f1": float(m["weighted_f1"] or 0.0),
    }
    return fitted


def score_flows(model: FittedModel, flows: DataFrame) -> DataFrame:
    """(id, prediction, threat_label) for every flow the assembler keeps."""
    scored = model.classifier(spread(flows))
    return scored.select("id", F.col("prediction").cast("int").alias("prediction"), "threat_label")


# ---------------------------------------------------------------- persistence

def label_map_frame(spark: SparkSession, labels: list[str]) -> DataFrame:
    """(class_key, class_name): the code as decimal text and the class name exactly."""
    return spark.createDataFrame([(str(i), name) for i, name in enumerate(labels)],
                                 "class_key string, class_name string")


def save_model(spark: SparkSession, model: FittedModel, root: str, serve: bool = True) -> str:
    """Save the pipeline and its label map as a new version under ``root``, and serve it unless told otherwise.

    Earlier versions this process saved under ``root`` are removed once the
    new one is served; versions from other runs are left in place (the
    loader ignores them). Returns the version folder.
    """
    taken = [int(_VERSION.match(n).group(1)) for n in child_dirs(spark, root) if _VERSION.match(n)]
    folder = f"{root}/v={(max(taken) + 1 if taken else 1):09d}"
    model.pipeline.write().save(f"{folder}/model")
    label_map_frame(spark, model.labels).coalesce(1).write.parquet(f"{folder}/label_map")
    _MADE_HERE.add(folder)
    if serve:
        serve_version(spark, root, folder)
    return folder


def serve_version(spark: SparkSession, root: str, folder: str) -> None:
    """Let ``folder``, a saved version under ``root``, take the place of the served model."""
    notes = child_files(spark, f"{root}/_served")
    write_new(spark, f"{root}/_served/{(int(notes[-1]) + 1 if notes else 1):09d}", folder.rsplit("/", 1)[1])
    for old in sorted(_MADE_HERE):
        if old.startswith(f"{root}/v=") and old != folder:
            remove_own(spark, old)
            _MADE_HERE.discard(old)


def promote_if_better(spark: SparkSession, root: str, candidate: FittedModel, test: DataFrame) -> DataFrame:
    """Save ``candidate``, and serve it if it does at least as well on ``test`` as the served model.

    Both score the same flows. Truth and prediction are compared as class names,
    because two trainings number their classes differently; flows without a
    category, and predictions of the spare class, count as UNKNOWN. Returns one
    row for the 'serving' model and one for the 'candidate': ``model``,
    ``test_rows``, ``accuracy``, ``weighted_f1`` and ``promoted``, which is true
    for the model that is served from now on.
    """
    from flowwatch.operators.metrics import accuracy_and_f1, confusion_counts

    serving, folder = load_model(spark, root), save_model(spark, candidate, root, serve=False)
    found = []
    for name, model in (("serving", serving), ("candidate", candidate)):
        scored = model.classifier(spread(test)).select(F.coalesce("attack_cat", F.lit(UNKNOWN_LABEL)).alias("truth"), "threat_label")
        m = accuracy_and_f1(confusion_counts(scored, "truth", "threat_label")).first()
        found.append((name, int(m["rows"] or 0), float(m["accuracy"] or 0), float(m["weighted_f1"] or 0)))
    won = found[1][3] >= found[0][3]
    if won:
        serve_version(spark, root, folder)
    rows = [(*row, (row[0] == "candidate") == won) for row in found]
    return spark.createDataFrame(rows, "model string, test_rows bigint, accuracy double, weighted_f1 double, promoted boolean")


def current_version(spark: SparkSession, root: str) -> str:
    """The served model folder under ``root``; without a note of it, the newest complete one."""
    if notes := child_files(spark, f"{root}/_served"):
        return f"{root}/{read_text(spark, f'{root}/_served/{notes[-1]}')}"
    done = [n for n in child_dirs(spark, root) if _VERSION.match(n) and exists(spark, f"{root}/{n}/label_map/_SUCCESS")]
    if not done:
        raise FileNotFoundError(f"no saved model under {root}")
    return f"{root}/{done[-1]}"


def load_label_map(spark: SparkSession, root: str) -> DataFrame:
    """The saved (class_key, class_name) map of the current model."""
    return spark.read.parquet(f"{current_version(spark, root)}/label_map")


def load_model(spark: SparkSession, root: str) -> FittedModel:
    """Load the current model once; its label list comes from the saved map.

    The map has one row per class (a model's classes, not data rows), so it
    is read to the driver and used as a literal lookup array.
    """
    folder = current_version(spark, root)
    pipeline = PipelineModel.read().session(spark).load(f"{folder}/model")
    rows = spark.read.parquet(f"{folder}/label_map").collect()
    by_code = {int(r["class_key"]): r["class_name"] for r in rows}
    return FittedModel(pipeline=pipeline, labels=[by_code[i] for i in range(len(by_code))])

