"""Sessions: runs of rows of one key without a gap longer than a limit.

Rows of a key whose times fall into the same bucket of the gap's width always belong together.
So rows are first grouped by key and bucket, which combines on the map side, and only these
partial sessions are put in order and joined at the bucket borders. A key has one of them per
bucket of time, however many rows it has, so a busy key is no burden to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.columns import MICROS_PER_SECOND, micros


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_s: int, least: Sequence[str] = (),
             total: Sequence[str] = (), joined: Sequence[str] = ()) -> DataFrame:
    """``keys``, ``first_ts``, ``last_ts`` and the combined columns of every session.

    A session ends when more than ``gap_s`` seconds pass without a row of its key; null is a key
    like any other. ``least`` columns give their minimum over the session and ``total`` columns
    their sum; ``joined`` columns are arrays and give the sorted distinct values of all. Rows
    without a time belong to no session.
    """
    gap_us = gap_s * MICROS_PER_SECOND

    def combined(first: str, last: str) -> list:
        return [F.min(first).alias("first_ts"), F.max(last).alias("last_ts"),
                *[F.min(c).alias(c) for c in least], *[F.sum(c).alias(c) for c in total],
                *[F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in joined]]

    parts = (df.where(F.col(ts).isNotNull())
             .groupBy(*keys, F.floor(micros(ts) / gap_us).alias("_bucket")).agg(*combined(ts, ts)))
    order = Window.partitionBy(*keys).orderBy("_bucket")
    begins = F.coalesce(micros("first_ts") - micros(F.lag("last_ts").over(order)) > gap_us,
                        F.lit(True))
    return (parts.withColumn("_begins", begins.cast("int"))
            .withColumn("_session", F.sum("_begins").over(order))
            .groupBy(*keys, "_session").agg(*combined("first_ts", "last_ts")).drop("_session"))
