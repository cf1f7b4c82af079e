"""Helpers shared by the jobs: table loading, working folders, the fitted model."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession

from flowwatch.ml.model import FittedModel, ForestParams, fit_threat_model, save_model
from flowwatch.schemas import CLASSIFIED_SCHEMA, HARMFUL_WRITE_SCHEMA
from flowwatch.session import new_work_dir, shared_dir
from flowwatch.sources.fs import state_of
from flowwatch.sources.stores import read_optional

# Reporting clock of the jobs: the end of the data's month, in UTC.
DEFAULT_AS_OF = dt.datetime(2026, 3, 31, 0, 0, 0)
DEFAULT_PUBLISHED_AT = DEFAULT_AS_OF

_lock = threading.Lock()
_models: dict[tuple, tuple[FittedModel, str]] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables under ``data_dir``."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(data_dir, name))


def store_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A flow store's table, empty if the store does not exist yet; one that can't be read is an error."""
    schema = {"normal_flows": CLASSIFIED_SCHEMA, "harmful_writes": HARMFUL_WRITE_SCHEMA}[name]
    return read_optional(lambda: table(spark, data_dir, name), spark, schema)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared working folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return new_work_dir(spark, name)


def trained_model(spark: SparkSession, data_dir: str, params: ForestParams = ForestParams()) -> tuple[FittedModel, str]:
    """The classifier fitted on ``flow_training`` of ``data_dir`` and the root it was saved under.

    Fitted and saved once per session, state of the table and settings; later jobs reuse it.
    """
    path = table_path(data_dir, "flow_training")
    key = (spark.sparkContext.applicationId, path, state_of(spark, path), params)
    with _lock:
        if key not in _models:
            fitted = fit_threat_model(table(spark, data_dir, "flow_training"), params)
            root = f"{shared_dir(spark)}/models/threat-{abs(hash(key)) % 10**10:010d}"
            save_model(spark, fitted, root)
            _models[key] = (fitted, root)
        return _models[key]
