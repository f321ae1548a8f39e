"""Readers for the fleet tables and their cleaned forms.

Every reader returns a lazy scan; Catalyst prunes columns and pushes filters into the
Parquet reader, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.session import ensure_utc

# Tables whose rows are exact copies when these columns are equal.
COPY_KEYS = {
    "packets": ["packet_id"],
    "windows_records": ["host", "channel", "record_number"],
    "host_samples": ["host", "ts"],
    "file_snapshots": ["host", "path", "ts"],
    "registry_snapshots": ["host", "key", "name", "ts"],
}


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the fleet export under ``base``."""
    ensure_utc(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, name: str | None = None) -> DataFrame:
    """Drop repeated rows.

    Where the table promises that rows equal on a key are copies, deduplicate on that
    key only: the shuffle then carries the key, not every wide column.
    """
    keys = COPY_KEYS.get(name or "")
    if keys and all(k in df.columns for k in keys):
        return df.dropDuplicates(keys)
    return df.distinct()


def fingerprint(df: DataFrame) -> tuple:
    """Two 64-bit hashes over every column, with each column's null flag hashed too.

    Hash functions skip nulls, so the flags keep rows such as (a, null) and (null, a)
    apart. Two hashes give 128 bits: at 10^11 rows the chance of any collision is
    about 10^-17.
    """
    parts = [F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns]
    return (F.xxhash64(F.lit(1), *parts), F.xxhash64(F.lit(2), *parts))


def distinct_by_fingerprint(df: DataFrame) -> DataFrame:
    """Drop repeated rows, shuffling only the fingerprint and the columns used later.

    ``distinct()`` would carry every column through the shuffle, including messages
    of tens of kilobytes; after column pruning this carries the 128-bit fingerprint
    and whatever the calling job reads.
    """
    h1, h2 = fingerprint(df)
    return (df.withColumn("_fp1", h1).withColumn("_fp2", h2)
              .dropDuplicates(["_fp1", "_fp2"]).drop("_fp1", "_fp2"))


def events(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """Distinct raw security events, optionally only those meeting ``where``.

    Repeats are whole-row copies, so a row filter can run before the deduplication:
    it reaches the scan and shrinks the shuffle.
    """
    df = read(spark, base, "sec_events")
    if where is not None:
        df = df.filter(where)
    return distinct_by_fingerprint(df)


def timed_events(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """Distinct raw security events that carry an event time."""
    cond = F.col("ts").isNotNull()
    return events(spark, base, cond if where is None else cond & where)


def packets(spark: SparkSession, base: str) -> DataFrame:
    """Packets, one row per packet_id (a repeated id is a copy seen on two taps)."""
    return read(spark, base, "packets").dropDuplicates(["packet_id"])


def host_samples(spark: SparkSession, base: str) -> DataFrame:
    """Host samples, one per (host, ts)."""
    return read(spark, base, "host_samples").dropDuplicates(["host", "ts"])


def windows_records(spark: SparkSession, base: str) -> DataFrame:
    """Windows records, one per (host, channel, record_number)."""
    return read(spark, base, "windows_records").dropDuplicates(
        ["host", "channel", "record_number"])
