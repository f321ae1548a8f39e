"""The random forest finds the best splits and learns from rows in many tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from nightjar.ml import random_forest


def test_best_split_of_counts():
    counts = np.array([[[[5, 5], [5, 5], [0, 0]], [[8, 0], [1, 2], [1, 8]]]])
    feature, cut, gain, left, right = random_forest.best_splits(counts)
    assert (feature[0], cut[0], left[0]) == (1, 0, 0.0) and gain[0] > 0
    assert abs(right[0] - 10 / 12) < 1e-9


def test_forest_learns_from_numbers_and_texts(spark):
    rows = spark.range(0, 20_000, 1, 5).select(
        (F.col("id") % 100).cast("double").alias("n"),
        F.when(F.col("id") % 7 < 4, "a").when(F.col("id") % 7 < 6, "b").otherwise("c").alias("t"))
    rows = rows.withColumn("label", ((F.col("n") >= 40) & (F.col("t") == "b")).cast("double"))
    forest = random_forest.fit(rows, ["n"], ["t"], "label", trees=5, depth=4, bins=64, seed=1)
    table = rows.distinct().toPandas()
    found = forest.probability(table)
    # Numbers next to 40 may share its bin.
    clear = ((table["n"] < 37) | (table["n"] > 42)).to_numpy()
    assert ((found > 0.5) == (table["label"] == 1))[clear].all()
    assert forest.share.min() >= 0 and forest.share.max() <= 1
