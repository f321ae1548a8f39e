"""Threat classification of events with a random forest."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions.columns import json_number, json_text, norm
from nightjar.ml import random_forest
from nightjar.session import work_dir

EVENT_FEATURES = ["size", "dst_port", "attempts", "outbound", "hour", "message_length"]


def event_features(events: DataFrame) -> DataFrame:
    """Numeric features of an event (missing values are 0), its normalised type and source."""
    return events.select(
        "*",
        F.coalesce(json_number("data", "$.size"), F.lit(0.0)).alias("size"),
        F.coalesce(json_number("data", "$.dst_port"), F.lit(0.0)).alias("dst_port"),
        F.coalesce(json_number("data", "$.attempts"), F.lit(0.0)).alias("attempts"),
        F.coalesce((json_text("data", "$.direction") == "outbound").cast("double"),
                   F.lit(0.0)).alias("outbound"),
        F.coalesce(F.hour("ts").cast("double"), F.lit(0.0)).alias("hour"),
        F.coalesce(F.length("message").cast("double"), F.lit(0.0)).alias("message_length"),
        F.coalesce(norm("event_type"), F.lit("unknown")).alias("etype"),
        F.coalesce(norm("source"), F.lit("unknown")).alias("esource"))


def fit_threat_classifier(train: DataFrame, features: Sequence[str] = EVENT_FEATURES,
                          label: str = "label", trees: int = 100, max_depth: int = 12,
                          seed: int = 42) -> random_forest.Forest:
    """Random forest of ``trees`` trees on the numeric features, the event type and the
    log source (both as categories). ``train`` is read several times."""
    work_dir(train.sparkSession)
    return random_forest.fit(train, features, ["etype", "esource"], label, trees, max_depth, 64, seed)


def classify_threats(df: DataFrame, model: random_forest.Forest) -> DataFrame:
    """Adds ``probability`` of class 1 and the predicted class."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    columns = [*model.numbers, *model.texts]

    @F.pandas_udf("double")
    def probability(*values: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probability(pd.DataFrame(dict(zip(columns, values)))))

    return (df.withColumn("probability", probability(*columns))
              .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


def risk_level(p: F.Column) -> F.Column:
    return F.when(p > 0.8, "high").when(p > 0.5, "medium").otherwise("low")
