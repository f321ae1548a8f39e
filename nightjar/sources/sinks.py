"""Writers: appended tables, time-partitioned archives, dead letters, topics and reports.

Re-runs are idempotent: archives overwrite only the partitions a run writes
(dynamic partition overwrite), and keyed replacements drop the replaced keys first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GRAINS = {"day": "yyyy-MM-dd", "month": "yyyy-MM"}


def stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at a path, or None if nothing was stored there yet. Other errors are raised.

    A table that may hold no rows yet needs its ``schema``.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def clustered(df: DataFrame, column: str) -> DataFrame:
    """Rows of a value kept together, in as many tasks as their size calls for."""
    return df.hint("rebalance", F.col(column))


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def append_new(df: DataFrame, path: str, keys: Sequence[str], day: str | None = None,
               form: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append the rows whose ``keys`` the table at ``path`` doesn't hold yet, each once.

    So a run that is repeated, or that stopped halfway, stores nothing twice. Keys are never
    null. With a date column ``day`` the table is partitioned by it; equal keys must then share
    their day, and only the days of ``df`` are read again. Rows are stored as ``form`` makes them,
    which keeps keys and day; columns that it adds are neither shuffled nor sorted.
    """
    # Not persisted: a task would read a whole input file's rows again, which may be a lot.
    new, earlier = df.dropDuplicates(keys), stored(df.sparkSession, path, df.schema)
    if earlier is not None:
        if day:
            days = [row[0] for row in df.select(day).distinct().collect()]
            same = F.col(day).isin([d for d in days if d is not None])
            earlier = earlier.where(same | F.col(day).isNull() if None in days else same)
        new = new.join(earlier.select(*keys), list(keys), "left_anti").select(df.columns)
    if day:
        new = clustered(new, day)
    if form:
        # A write by day sorts rows that are not in order yet, when they are longer.
        new = form(new.sortWithinPartitions(day) if day else new)
    if day:
        new.write.mode("append").partitionBy(day).parquet(path)
    else:
        append_table(new, path)


def write_time_partitioned(df: DataFrame, path: str, ts: str = "ts", grain: str = "day",
                           column: str | None = None) -> None:
    """Write partitioned by the UTC day or month of ``ts``; re-runs replace those partitions.

    Rows are clustered by partition value before writing so each task writes few files.
    A large day or month is split over many tasks.
    """
    column = column or grain
    out = df.withColumn(column, F.date_format(F.col(ts), GRAINS[grain]))
    (clustered(out, column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column).parquet(path))


def write_with_dead_letters(parsed: DataFrame, good_path: str, dead_path: str, keys: Sequence[str],
                            reason: str = "reject_reason") -> None:
    """Split on ``reason``: valid rows to ``good_path``, rejected rows with their reason
    to ``dead_path`` for replay. Rows whose ``keys`` are stored already are left out."""
    append_new(parsed.filter(F.col(reason).isNull()).drop(reason), good_path, keys)
    append_new(parsed.filter(F.col(reason).isNotNull()), dead_path, keys)


def replace_by_key(new: DataFrame, path: str, key: str, partition_col: str | None = None) -> None:
    """Write ``new`` so that the table at ``path`` holds it in place of earlier rows with
    the same ``key`` values. Only partitions of ``new`` are rewritten, unless rows of its keys lie in others."""
    spark = new.sparkSession
    current = stored(spark, path)
    writer_input, whole = new, False
    if current is not None:
        keys = new.select(key).distinct()
        if partition_col:
            parts = new.select(partition_col).distinct()
            moved = current.join(keys, key, "left_semi").join(parts, partition_col, "left_anti")
            if moved.limit(1).count():
                whole = True  # old rows lie in other partitions, which may end up empty
            else:
                current = current.join(parts, partition_col, "left_semi")
        kept = current.join(keys, key, "left_anti")
        writer_input = kept.unionByName(new.select(*current.columns))
        # Materialise before overwriting the files the plan reads from.
        writer_input = writer_input.checkpoint()
    w = writer_input.write.mode("overwrite")
    if partition_col:
        mode = "static" if whole else "dynamic"
        w = w.option("partitionOverwriteMode", mode).partitionBy(partition_col)
    w.parquet(path)


def to_topics(df: DataFrame, topic: Column) -> DataFrame:
    """Rows as (topic, key, value) records, the value being the row as JSON."""
    cols = [F.col(c) for c in df.columns]
    return df.select(topic.alias("topic"), F.to_json(F.struct(*cols)).alias("value"))


def publish(records: DataFrame, path: str) -> None:
    """Write topic records to a folder per topic (a broker sink takes the same frame)."""
    records.write.mode("append").partitionBy("topic").json(path)


def write_report(summary: DataFrame, details: DataFrame, path: str, fmt: str = "json",
                 options: Mapping[str, str] | None = None) -> None:
    """Summary as one JSON file; details as JSON, or CSV with a header on request."""
    summary.coalesce(1).write.mode("overwrite").json(f"{path}/summary")
    w = details.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", "true").options(**(options or {})).csv(f"{path}/details")
    else:
        w.json(f"{path}/details")
