"""Streaming analyses over event, packet, sample and Windows record streams.

Builders take a streaming DataFrame with the table's columns and return the streaming
result; ``start`` wires a result to a file sink with a checkpoint, so a stopped job
resumes without gaps or duplicates. Late rows are those older than the watermark
(event time minus the allowed delay); stateful operators drop them, and their state is
bounded by the watermark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from nightjar import tables
from nightjar.functions.columns import norm
from nightjar.tables import fingerprint
from nightjar.operators.correlate import threat_level
from nightjar.streaming import keyed

MINUTE_US = 60_000_000
LATENESS = "2 hours"


def read_stream(spark: SparkSession, path: str, schema, max_files: int = 1) -> DataFrame:
    """Parquet files arriving under ``path``, at most ``max_files`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def read_table_stream(spark: SparkSession, base: str, name: str, max_files: int = 64) -> DataFrame:
    """A table under ``base`` as a stream of its files.

    The path is written as a pattern because a plain one would have to be a folder, and a small
    table may be a single file.
    """
    return read_stream(spark, f"{base.rstrip('/')}/{name}.parque[t]",
                       tables.read(spark, base, name).schema, max_files)


def start(result: DataFrame, sink: str, checkpoint: str, mode: str = "append",
          available_now: bool = True) -> StreamingQuery:
    """Write a streaming result to Parquet files under ``sink`` with a checkpoint."""
    w = result.writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def drop_repeats(events: DataFrame) -> DataFrame:
    """Exact repeats dropped within the watermark; the state holds a 128-bit row
    fingerprint per row instead of the row itself."""
    h1, h2 = fingerprint(events)
    return (events.withColumn("_fp1", h1).withColumn("_fp2", h2)
                  .dropDuplicatesWithinWatermark(["_fp1", "_fp2"]).drop("_fp1", "_fp2"))


def in_time_events(events: DataFrame, delay: str = LATENESS) -> DataFrame:
    """Events with a time, a watermark of ``delay`` and exact repeats dropped."""
    return drop_repeats(events.filter(F.col("ts").isNotNull()).withWatermark("ts", delay))


def brute_force(events: DataFrame, n: int = 5, window_us: int = 30 * MINUTE_US) -> DataFrame:
    ev = in_time_events(events).filter(norm("event_type") == "login_failed")
    return keyed.stream_frequency(ev, ["source_ip", "target_user"], n, window_us, "brute_force")


def escalation(events: DataFrame, window_us: int = 30 * MINUTE_US) -> DataFrame:
    ev = (in_time_events(events).filter(F.col("user").isNotNull())
          .withColumn("etype", norm("event_type"))
          .filter(F.col("etype").isin("login_success", "privilege_change", "admin_action")))
    return keyed.stream_sequence(ev, window_us, ["login_success", "privilege_change", "admin_action"])


def silent_hosts(events: DataFrame, gap_us: int = 300_000_000, delay: str = "3 days") -> DataFrame:
    """Silences between events of a host. The delay covers the slowest deliveries seen
    (about two days), so late events still split or close gaps before they are final.
    Only the times of each host matter, so no other column is read and events of a host at the
    same time count as repeats."""
    ev = in_time_events(events.select("ts", "host"), delay).filter(F.col("host").isNotNull())
    return keyed.stream_gaps(ev, gap_us)


def activity_buckets(events: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Five-minute buckets, each emitted once the watermark closes it.

    Distinct users and sources use HyperLogLog++ sketches (2% relative deviation), the
    only distinct counts streaming aggregation supports.
    """
    ev = in_time_events(events)
    low = F.lower("event_type")
    err = F.coalesce(low.contains("error") | low.contains("warning"), F.lit(False)).cast("double")
    late = ((F.hour("ts") < 6) | (F.hour("ts") > 18)).cast("double")
    return (ev.groupBy(F.window("ts", width).alias("w"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.approx_count_distinct(F.when(F.col("user") != "", F.col("user")), 0.02).alias("users"),
                   F.approx_count_distinct("source_ip", 0.02).alias("sources"),
                   F.avg(err).alias("error_share"), F.avg(late).alias("after_hours"))
              .select(F.col("w.start").alias("bucket_start"), "events", "users", "sources",
                      "error_share", "after_hours"))


def event_rate(events: DataFrame, length: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Counts in sliding half-open windows aligned to the epoch."""
    ev = in_time_events(events)
    return (ev.groupBy(F.window("ts", length, slide).alias("w")).agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "events"))


def threat_level_live(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Running severity counts and threat level; one row, for complete output mode.

    Repeats are redelivered whole rows, so they share their arrival time; deduplicating
    within a watermark on arrival keeps the state bounded.
    """
    ev = drop_repeats(events.withWatermark("received_at", delay))
    sev = norm("severity")
    counts = ev.agg(*[F.count_if(sev == s).alias(s) for s in ("low", "medium", "high", "critical")])
    return counts.select("low", "medium", "high", "critical",
                         threat_level(F.col("critical"), F.col("high"), F.col("medium")).alias("level"))


def new_records(records: DataFrame, delay: str = "1 day") -> DataFrame:
    """Windows records without re-reads; copies share their time, so the watermark bounds state."""
    return (records.withWatermark("ts", delay)
                   .dropDuplicatesWithinWatermark(["host", "channel", "record_number"])
                   .select("host", "channel", "record_number", "ts", "event_code_raw", "message"))


SPIKE_SCHEMA = "host string, ts timestamp, finding string, change double, severity string"


def port_scan(packets: DataFrame, n: int = 10, delay: str = "1 minute") -> DataFrame:
    """Cumulative distinct ports per source; the state is the set of ports seen."""
    pk = (packets.filter(F.col("src_ip").isNotNull()).withWatermark("ts", delay)
                 .dropDuplicatesWithinWatermark(["packet_id"]))
    return keyed.stream_ports(pk, n)


def _spike_state(cpu: float, memory: float, sent: float):
    def fn(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        doc = json.loads(state.get[0]) if state.exists else {"pending": [], "context": []}
        wm = state.getCurrentWatermarkMs() * 1000
        for pdf in rows:
            us = keyed._us(pdf["ts"])
            for t, c, m, b in zip(us, pdf["cpu_percent"].tolist(), pdf["memory_percent"].tolist(),
                                  pdf["bytes_sent"].tolist()):
                if t >= wm:
                    doc["pending"].append([None, t, _num(c), _num(m), _num(b)])
        ready = sorted((r for r in doc["pending"] if r[1] <= wm), key=lambda r: r[1])
        doc["pending"] = [r for r in doc["pending"] if r[1] > wm]
        prev = doc["context"][0] if doc["context"] else None
        out = []
        for row in ready:
            if prev is not None:
                for label, i, limit, sev, absolute in (("cpu_spike", 2, cpu, "medium", True),
                                                       ("memory_spike", 3, memory, "medium", True),
                                                       ("traffic_spike", 4, sent, "high", False)):
                    if row[i] is not None and prev[i] is not None:
                        d = row[i] - prev[i]
                        if (abs(d) if absolute else d) > limit:
                            out.append((row[1], label, float(d), sev))
            prev = row
        doc["context"] = [prev] if prev is not None else []
        keyed._save(state, doc, None)
        if out:
            yield pd.DataFrame({"host": key[0], "ts": keyed._ts([o[0] for o in out]),
                                "finding": [o[1] for o in out], "change": [o[2] for o in out],
                                "severity": [o[3] for o in out]})
    return fn


def _num(v):
    return None if v is None or pd.isna(v) else float(v)


def metric_changes(samples: DataFrame, delay: str = "1 minute", cpu: float = 50.0,
                   memory: float = 30.0, sent: float = 1_000_000) -> DataFrame:
    """Each sample against the host's previous one; the state is the last sample."""
    s = samples.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["host", "ts"])
    return (s.select("host", "ts", "cpu_percent", "memory_percent", "bytes_sent").groupBy("host")
             .applyInPandasWithState(_spike_state(cpu, memory, sent), SPIKE_SCHEMA,
                                     keyed.STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))


def alerting_pipeline(events: DataFrame, root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Archive each micro-batch, run the row detectors, write alerts and planned responses.

    Each output of batch ``b`` goes to its own ``batch=b`` partition with overwrite, so a
    batch replayed after a failure replaces its own files and never duplicates them.
    """
    from nightjar.operators import rules
    from nightjar.plans.detect import REGEX_RULES, plan_actions
    from nightjar.plans.events import alerts_from_events

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            def put(df: DataFrame, name: str) -> None:
                (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
                   .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
                   .parquet(f"{root}/{name}"))

            put(batch.withColumn("day", F.to_date("ts")), "archive")
            promoted = alerts_from_events(batch).select(
                "alert_id", "ts", "rule_name", "severity", "status", "source_ip", "host")
            matched = rules.first_regex_rule(batch, REGEX_RULES).select(
                F.col("event_id").alias("alert_id"), "ts", "rule_name", "severity",
                F.lit("new").alias("status"), "source_ip", "host")
            alerts = promoted.unionByName(matched)
            put(alerts, "alerts")
            empty = batch.sparkSession.createDataFrame([], "source_ip string")
            put(plan_actions(alerts, empty), "responses")
        finally:
            batch.unpersist()

    w = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
