"""Feature drift against distances computed from all values."""

from __future__ import annotations

import numpy as np

from flowwatch.ml.model import train_test_split
from flowwatch.operators.drift import feature_drift
from flowwatch.plans import ingest, training
from flowwatch.schemas import CATEGORICAL_COLUMNS, NUMERIC_FEATURES


def _greatest_difference(a, b) -> float:
    at = np.union1d(a, b)
    share = lambda x: np.searchsorted(np.sort(x), at, side="right") / len(x)
    return float(np.abs(share(a) - share(b)).max())


def test_drift_of_the_tables(spark, sf):
    got = {r.feature: r for r in training.feature_drift_report(spark, sf).collect()}
    columns = [*NUMERIC_FEATURES, *CATEGORICAL_COLUMNS]
    train, _ = train_test_split(spark.read.parquet(f"{sf}/flow_training.parquet"))
    a, b = (x.select(columns).toPandas().dropna(subset=NUMERIC_FEATURES) for x in (train, ingest.flow_cleaning(spark, sf)))
    assert set(got) == set(columns)
    for name in columns:
        assert (got[name].train_rows, got[name].live_rows) == (len(a), len(b))
        if name in NUMERIC_FEATURES:
            want = _greatest_difference(a[name].to_numpy(float), b[name].to_numpy(float))
            assert abs(got[name].distance - want) < 0.01 and got[name].unseen_share is None
        else:
            p, q = (x[name].value_counts(normalize=True, dropna=False) for x in (a.fillna({name: "<null>"}), b.fillna({name: "<null>"})))
            assert abs(got[name].distance - p.subtract(q, fill_value=0).abs().sum() / 2) < 1e-9
            assert abs(got[name].unseen_share - q[~q.index.isin(p.index)].sum()) < 1e-9


def test_odd_values_and_missing_sides(spark):
    inf, nan = float("inf"), float("nan")
    schema = "x double, kind string"
    train = spark.createDataFrame([(1.0, "a"), (-inf, None), (nan, "b"), (None, "b")], schema)
    live = spark.createDataFrame([(inf, "a"), (inf, "b")], schema)
    got = {r.feature: r for r in feature_drift(train, live, ["x"], ["kind"]).collect()}
    assert (got["x"].train_rows, got["x"].live_rows, got["x"].distance) == (2, 2, 1.0)
    assert (got["kind"].distance, got["kind"].unseen_share) == (0.5, 0.5)
    for a, b in ((train.limit(0), live), (train, live.limit(0)), (train.limit(0), live.limit(0))):
        assert {(r.feature, r.distance, r.unseen_share) for r in feature_drift(a, b, ["x"], ["kind"]).collect()} == {("x", None, None), ("kind", None, None)}
