"""How far the distribution of each feature has moved between two sets of flows."""

from __future__ import annotations

import sys

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each side's values are cut into this many parts of equal weight. Distances of numeric features are off by less than 0.005.
PARTS, ACCURACY = 400, 2000


def feature_drift(train: DataFrame, live: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """One row per feature: ``train_rows``, ``live_rows``, ``distance`` and ``unseen_share``.

    Rows with a null or NaN in a numeric feature are left out on both sides.
    The distance is 0 for equal distributions and 1 for disjoint ones. For a
    numeric feature it is the greatest difference between the two shares of
    rows up to a value; for a text feature, half the sum of the differences
    of the values' shares, where null is a value too. ``unseen_share`` is the
    share of live rows whose text no training row has. Both are null if a
    side has no rows.

    The flows are read twice: for quantiles of both sides, and to count rows
    between them. Only counts are shuffled.
    """
    most = sys.float_info.max
    whole = lambda c: F.greatest(F.lit(-most), F.least(F.lit(most), F.col(c).cast("double"))).alias(c)

    def side(flows: DataFrame, is_live: bool) -> DataFrame:
        known = flows.dropna(subset=numeric)  # drops NaN too
        return known.select(F.lit(is_live).alias("is_live"), *[whole(c) for c in numeric], *text)

    flows = side(train, False).unionByName(side(live, True))

    shares = [i / PARTS for i in range(PARTS + 1)]
    found = flows.groupBy("is_live").agg(F.count("*").alias("rows"), *[F.percentile_approx(c, shares, ACCURACY).alias(c) for c in numeric]).collect()
    rows = {r["is_live"]: r["rows"] for r in found}
    edges = [[-float("inf"), *sorted({x for r in found for x in r[c]}), float("inf")] for c in numeric]
    if found:
        parts = [f"_{c}" for c in numeric]
        flows = Bucketizer(splitsArray=edges, inputCols=numeric, outputCols=parts, handleInvalid="keep").transform(flows)
    else:
        parts = numeric

    none = F.lit(None)
    places = [F.struct(F.lit(c).alias("feature"), F.col(p).alias("part"), none.cast("string").alias("value")) for c, p in zip(numeric, parts, strict=True)]
    places += [F.struct(F.lit(c).alias("feature"), none.cast("double").alias("part"), F.col(c).alias("value")) for c in text]
    each = flows.select("is_live", F.inline(F.array(*places)))
    counts = each.groupBy("feature", "part", "value").agg(F.count_if(~F.col("is_live")).alias("train"), F.count_if("is_live").alias("live")).checkpoint()

    n_train, n_live = F.lit(rows.get(False, 0)).cast("long"), F.lit(rows.get(True, 0)).cast("long")
    apart = lambda a, b: F.abs(F.try_divide(a, n_train) - F.try_divide(b, n_live))
    upto = Window.partitionBy("feature").orderBy("part")
    steps = counts.where(F.col("feature").isin(numeric)).select("feature", apart(F.sum("train").over(upto), F.sum("live").over(upto)).alias("apart"))
    of_numbers = steps.groupBy("feature").agg(F.max("apart").alias("distance"), none.cast("double").alias("unseen_share"))
    unseen = F.sum(F.when(F.col("train") == 0, F.col("live")).otherwise(0))
    of_text = counts.where(F.col("feature").isin(text)).groupBy("feature").agg(
        (F.sum(apart(F.col("train"), F.col("live"))) / 2).alias("distance"),
        F.when(n_train > 0, F.try_divide(unseen, n_live)).alias("unseen_share"),
    )
    features = flows.sparkSession.createDataFrame([(c,) for c in [*numeric, *text]], "feature string")
    measured = features.join(of_numbers.unionByName(of_text), "feature", "left")
    return measured.select("feature", n_train.alias("train_rows"), n_live.alias("live_rows"), "distance", "unseen_share")
