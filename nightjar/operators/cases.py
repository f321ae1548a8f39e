"""Alert case handling: current state from an update log, alert details, advice.

Parquet has no update, so an alert's current state is a view over an append-only log
of updates: for every field, the value of the last update (by sequence) that set it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASE_FIELDS = ["status", "assigned_to", "resolved_by", "resolution_notes", "false_positive"]


def update_changes(updates: DataFrame) -> DataFrame:
    """Field changes of each update as (alert_id, seq, ts, field, value).

    ``updates`` is (alert_id, seq, ts, action, actor, notes, false_positive) with
    action assign, resolve or note: assign sets the owner and 'investigating';
    resolve sets 'resolved', the resolver, the notes and the false-positive flag (the
    status stays 'resolved' even for a false positive); a note changes no field.
    """
    a = F.col("action")
    items = F.array(
        F.when(a == "assign", F.struct(F.lit("assigned_to").alias("field"), F.col("actor").alias("value"))),
        F.when(a == "assign", F.struct(F.lit("status").alias("field"), F.lit("investigating").alias("value"))),
        F.when(a == "resolve", F.struct(F.lit("status").alias("field"), F.lit("resolved").alias("value"))),
        F.when(a == "resolve", F.struct(F.lit("resolved_by").alias("field"), F.col("actor").alias("value"))),
        F.when(a == "resolve", F.struct(F.lit("resolution_notes").alias("field"), F.col("notes").alias("value"))),
        F.when(a == "resolve", F.struct(F.lit("false_positive").alias("field"),
                                        F.col("false_positive").cast("string").alias("value"))))
    return (updates.select("alert_id", "seq", "ts", F.explode(F.array_compact(items)).alias("c"))
                   .select("alert_id", "seq", "ts", "c.field", "c.value"))


def apply_alert_updates(alerts: DataFrame, updates: DataFrame) -> DataFrame:
    """Alerts with each case field at its last written value (a null is a value).

    One aggregation per (alert, field) with ``max_by`` on the sequence, then a pivot on
    the fixed field list; updates of unknown alerts fall away in the left join.
    """
    changes = update_changes(updates)
    last = changes.groupBy("alert_id", "field").agg(F.max_by("value", "seq").alias("value"))
    wide = last.groupBy("alert_id").pivot("field", CASE_FIELDS).agg(F.first("value"))
    wide = wide.select("alert_id", *[F.col(f).alias("_u_" + f) for f in CASE_FIELDS])
    touched = changes.groupBy("alert_id").agg(F.max("ts").alias("updated_at"))
    base = alerts.withColumn("_initial", F.col("status") if "status" in alerts.columns else F.lit("new"))
    out = base.join(wide, "alert_id", "left").join(touched, "alert_id", "left")
    return out.select(
        *[c for c in alerts.columns if c not in CASE_FIELDS],
        F.coalesce("_u_status", "_initial").alias("status"),
        F.col("_u_assigned_to").alias("assigned_to"),
        F.col("_u_resolved_by").alias("resolved_by"),
        F.col("_u_resolution_notes").alias("resolution_notes"),
        F.coalesce(F.col("_u_false_positive").cast("boolean"), F.lit(False)).alias("false_positive"),
        "updated_at")


def alert_details(alerts: DataFrame, events: DataFrame, notes: DataFrame) -> DataFrame:
    """Each alert with its triggering event as a struct and its notes in time order.

    Notes of unknown alerts are dropped; events are keyed by event_id.
    """
    ev = events.filter(F.col("event_id").isNotNull()).dropDuplicates(["event_id"])
    ev = ev.select("event_id", F.struct(*[F.col(c) for c in ev.columns]).alias("event"))
    grouped = notes.groupBy("alert_id").agg(F.sort_array(F.collect_list(
        F.struct("created_at", "user", "note"))).alias("notes"))
    out = alerts.join(ev, "event_id", "left").join(grouped, "alert_id", "left")
    return out.withColumn("notes", F.coalesce("notes", F.array().cast(grouped.schema["notes"].dataType)))


def recommend(findings: DataFrame, playbook: DataFrame) -> DataFrame:
    """Distinct advice lines for (finding_type, finding) pairs found in a run."""
    return (findings.select("finding_type", "finding").distinct()
                    .join(playbook, ["finding_type", "finding"]).select("finding_type", "finding", "advice")
                    .distinct())


def weak_ssh_findings(algorithms: DataFrame,
                      weak_kex: Sequence[str] = ("sha1", "md5"),
                      weak_ciphers: Sequence[str] = ("3des", "arcfour")) -> DataFrame:
    """Per host, one medium finding listing weak key exchanges and one listing weak ciphers.

    ``algorithms`` is a recorded inventory (host, kind, algorithm) with kind 'kex' or
    'cipher'; a host gets a finding only for a kind with at least one weak algorithm.
    """
    alg = F.lower("algorithm")

    def weak(words):
        cond = F.lit(False)
        for w in words:
            cond = cond | alg.contains(w)
        return cond

    flagged = algorithms.filter(((F.col("kind") == "kex") & weak(weak_kex))
                                | ((F.col("kind") == "cipher") & weak(weak_ciphers)))
    return (flagged.groupBy("host", "kind")
                   .agg(F.array_sort(F.collect_set("algorithm")).alias("algorithms"))
                   .withColumn("finding", F.when(F.col("kind") == "kex", "weak_key_exchange")
                               .otherwise("weak_cipher"))
                   .withColumn("severity", F.lit("medium")))
