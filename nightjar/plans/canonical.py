"""Events of every kind in one canonical form, from tables or from the batches of a stream.

Each row also carries a ``row_key`` that only its own copies share. Events and records can be given
it first and their canonical form later, when copies are gone: that form holds the whole row a
second time as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions.columns import norm, short_hash
from nightjar.plans.windows import normalize_records
from nightjar.sources import logs
from nightjar.tables import fingerprint


#: Columns that tell copies and days apart; they are no part of the row as sent.
ADDED = ("row_key", "day")


def _as_text(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns if c not in ADDED]))


def _added(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c in ADDED]


def keyed_events(events: DataFrame) -> DataFrame:
    """Raw security events with their ``row_key``."""
    return events.withColumn(
        "row_key", F.concat(*[F.lpad(F.hex(k), 16, "0") for k in fingerprint(events)]))


def keyed_records(records: DataFrame) -> DataFrame:
    """Exported Windows event log records with their ``row_key``."""
    return records.withColumn(
        "row_key", F.concat_ws("|", "host", "channel", F.col("record_number").cast("string")))


def from_events(events: DataFrame) -> DataFrame:
    """Raw security events; those without an id get one from their content."""
    return from_keyed_events(keyed_events(events))


def from_keyed_events(events: DataFrame) -> DataFrame:
    raw = _as_text(events)
    return events.select(
        F.coalesce("event_id", short_hash(raw, "evt_")).alias("event_id"), "ts", "host", "source",
        norm("event_type").alias("event_type"), norm("severity").alias("severity"),
        F.lit(None).cast("string").alias("log_level"), "user", "source_ip", "message",
        raw.alias("raw"), *_added(events))


def from_windows_records(records: DataFrame) -> DataFrame:
    """Exported Windows event log records."""
    return from_keyed_records(keyed_records(records))


def from_keyed_records(records: DataFrame) -> DataFrame:
    return normalize_records(records.withColumn("raw", _as_text(records))).select(
        short_hash("row_key", "win_").alias("event_id"), "ts", "host",
        F.concat(F.lit("windows_"), F.lower("channel")).alias("source"),
        F.col("event_code").cast("string").alias("event_type"), "severity",
        F.col("level").alias("log_level"), "user",
        F.get_json_object("data", "$.ip").alias("source_ip"), "message", "raw", *_added(records))


def from_log_lines(lines: DataFrame, year: int = 2024) -> DataFrame:
    """Log lines in the older syslog format, which has no year of its own."""
    parsed = logs.ingest_syslog(lines, year, keep=["line_no", "line"])
    key = F.col("line_no").cast("string")
    none = F.lit(None).cast("string")
    return parsed.filter(F.col("format") == "RFC3164").select(
        short_hash(key, "log_").alias("event_id"), "ts", "host", F.lit("linux").alias("source"),
        F.lit("system").alias("event_type"), F.lit("low").alias("severity"),
        F.lit("info").alias("log_level"), none.alias("user"), none.alias("source_ip"), "message",
        F.col("line").alias("raw"), key.alias("row_key"))
