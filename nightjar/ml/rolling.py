"""Isolation forests that are refitted on a schedule, stored, and used until the next one is due.

A model learns from the rows of a time window, such as a day of five-minute buckets. That many
rows fit in one task, so all models that are due are fitted side by side, one task each.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions.columns import MICROS_PER_SECOND, micros
from nightjar.ml.forest import NODE_SCHEMA, _grow, _score_matrix, forest_arrays

TREES, SAMPLE, HEIGHT, SEED = 100, 256, 8, 42
NODES = [field.name for field in NODE_SCHEMA]
MODELS = ("trained_at timestamp, sample_size int, means array<double>, scales array<double>, "
          f"cutoff double, {', '.join(f'{f.name} array<{f.dataType.simpleString()}>' for f in NODE_SCHEMA)}")


def fit(rows: np.ndarray, contamination: float) -> dict:
    """One model as a row of MODELS. A tree takes all rows if there are fewer than SAMPLE."""
    means, scales = rows.mean(axis=0), rows.std(axis=0)
    scales[scales == 0] = 1.0
    rows, size, nodes = (rows - means) / scales, min(SAMPLE, len(rows)), []
    for tree in range(TREES):
        draw = np.random.default_rng(SEED + tree)
        sample = rows[draw.choice(len(rows), size, replace=False)]
        nodes += [(tree, i, *node) for i, node in enumerate(_grow(sample, draw, HEIGHT))]
    nodes = pd.DataFrame(nodes, columns=NODES)
    scores = _score_matrix(rows, forest_arrays(nodes), size)
    return {"sample_size": size, "means": means, "scales": scales,
            "cutoff": np.quantile(scores, 1 - contamination),
            **{name: nodes[name].to_numpy() for name in NODES}}


def due_models(rows: DataFrame, features: Sequence[str], ts: str, weight: str, least: int,
               every_s: int, window_s: int, known: Column, contamination: float = 0.1) -> DataFrame:
    """The models that were due every ``every_s`` seconds up to the last row, as MODELS.

    Each learns from the rows of the ``window_s`` seconds before, a multiple of ``every_s``. It
    is left out if their ``weight`` adds up to less than ``least``, or if its time is in the array
    ``known``.
    """
    step = every_s * MICROS_PER_SECOND
    following = F.floor(micros(ts) / step) + 1
    due = F.explode(F.sequence(following, following + window_s // every_s - 1))
    last = rows.agg(F.max(ts)).scalar()
    wanted = (rows.withColumn("trained_at", due)
              .withColumn("trained_at", F.timestamp_micros(F.col("trained_at") * step))
              .where((F.col("trained_at") <= last) & ~F.array_contains(known, F.col("trained_at"))))

    def train(own: pd.DataFrame) -> pd.DataFrame:
        if own[weight].sum() < least:
            return pd.DataFrame(columns=["trained_at", *fit_columns])
        rows = own.sort_values(ts)[list(features)].fillna(0).to_numpy(float)
        return pd.DataFrame([{"trained_at": own["trained_at"].iloc[0], **fit(rows, contamination)}])

    fit_columns = ["sample_size", "means", "scales", "cutoff", *NODES]
    return wanted.groupBy("trained_at").applyInPandas(train, MODELS)


def score(rows: DataFrame, models: DataFrame, features: Sequence[str], ts: str) -> DataFrame:
    """``ts, trained_at, score, anomaly``: each row scored by the latest model fitted before it.

    Rows older than all models are left out.
    """
    times = models.agg(F.collect_list("trained_at")).scalar()
    latest = F.array_max(F.filter("_times", lambda t: t <= F.col(ts)))
    dated = rows.withColumn("_times", times).select(ts, *features, latest.alias("trained_at")).where(
        "trained_at is not null")

    def apply(own: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        model = model.iloc[0]
        nodes = pd.DataFrame({name: model[name] for name in NODES})
        x = (own[list(features)].fillna(0).to_numpy(float) - model["means"]) / model["scales"]
        scores = _score_matrix(x, forest_arrays(nodes), model["sample_size"])
        return own[[ts, "trained_at"]].assign(score=scores, anomaly=scores >= model["cutoff"])

    return dated.groupBy("trained_at").cogroup(models.groupBy("trained_at")).applyInPandas(
        lambda own, model: apply(own, model) if len(own) else pd.DataFrame(
            columns=[ts, "trained_at", "score", "anomaly"]),
        f"{ts} timestamp, trained_at timestamp, score double, anomaly boolean")
