"""Analyses over the raw security event table ``sec_events``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.functions.columns import json_number, json_text, micros, norm, short_hash
from nightjar.operators import cases, correlate, rules
from nightjar.operators.windows import own_rows, sliced_window, with_time_slices
from nightjar.session import table_dir
from nightjar.sources import sinks

MINUTE_US = 60_000_000
AS_OF = "2024-03-31 00:00:00"


def _etype(df: DataFrame) -> DataFrame:
    return df.withColumn("etype", norm("event_type"))


def with_raw(df: DataFrame) -> DataFrame:
    """Events with ``raw_event``: all of their columns as JSON."""
    return df.withColumn("raw_event", F.to_json(F.struct(*df.columns)))


# ---------------------------------------------------------------- correlation

def brute_force_alerts(spark: SparkSession, base: str, n: int = 5,
                       window_us: int = 30 * MINUTE_US) -> DataFrame:
    """The failed logins of :func:`brute_force_frequency` with all event columns."""
    ev = with_raw(tables.timed_events(spark, base, norm("event_type") == "login_failed"))
    return correlate.correlate_frequency(ev, ["source_ip", "target_user"], n, window_us,
                                         "brute_force", "high")


def brute_force_frequency(spark: SparkSession, base: str, n: int = 5,
                          window_us: int = 30 * MINUTE_US) -> DataFrame:
    """Failed logins whose (source_ip, target_user) reach ``n`` failures in the window."""
    return brute_force_alerts(spark, base, n, window_us).select("event_id", "ts", "group_key", "in_window", "rule_name", "severity")


BRUTE_FORCE_FREQUENCY_SQL = """
with e as (
  select distinct * from sec_events where ts is not null
), f as (
  select *, coalesce(source_ip, 'unknown') k1, coalesce(target_user, 'unknown') k2
  from e where lower(trim(event_type)) = 'login_failed'
)
select a.event_id, a.ts,
       'source_ip:' || a.k1 || '|target_user:' || a.k2 as group_key,
       count(*) as in_window, 'brute_force' as rule_name, 'high' as severity
from f a join f b on a.k1 = b.k1 and a.k2 = b.k2
  and b.ts <= a.ts and b.ts > a.ts - interval 30 minute
group by all
having count(*) >= 5
"""


def exfiltration_alerts(spark: SparkSession, base: str, n: int = 10,
                        window_us: int = 30 * MINUTE_US, min_size: float = 1_000_000) -> DataFrame:
    """The transfers of :func:`exfiltration_filtered` with all event columns."""
    ev = with_raw(tables.timed_events(
        spark, base, norm("event_type").isin("file_access", "network_connection")
        & (json_text("data", "$.direction") == "outbound")
        & (json_number("data", "$.size") >= min_size)))
    return correlate.correlate_frequency(ev, ["source_ip", "user"], n, window_us,
                                         "data_exfiltration", "high")


def exfiltration_filtered(spark: SparkSession, base: str) -> DataFrame:
    """Large outbound transfers by (source_ip, user) that reach ten in half an hour."""
    return exfiltration_alerts(spark, base).select("event_id", "ts", "group_key", "in_window", "rule_name", "severity")


EXFILTRATION_FILTERED_SQL = """
with e as (
  select distinct * from sec_events where ts is not null
), f as (
  select *, coalesce(source_ip, 'unknown') k1, coalesce("user", 'unknown') k2
  from e
  where lower(trim(event_type)) in ('file_access', 'network_connection')
    and json_valid(data)
    and json_extract_string(data, '$.direction') = 'outbound'
    and try_cast(json_extract_string(data, '$.size') as double) >= 1000000
)
select a.event_id, a.ts,
       'source_ip:' || a.k1 || '|user:' || a.k2 as group_key,
       count(*) as in_window, 'data_exfiltration' as rule_name, 'high' as severity
from f a join f b on a.k1 = b.k1 and a.k2 = b.k2
  and b.ts <= a.ts and b.ts > a.ts - interval 30 minute
group by all
having count(*) >= 10
"""


def escalation_alerts(spark: SparkSession, base: str, window_us: int = 30 * MINUTE_US) -> DataFrame:
    """The admin actions of :func:`escalation_sequence` with all event columns."""
    ev = _etype(with_raw(tables.timed_events(
        spark, base, F.col("user").isNotNull()
        & norm("event_type").isin("login_success", "privilege_change", "admin_action"))))
    steps = [F.col("etype") == "login_success", F.col("etype") == "privilege_change",
             F.col("etype") == "admin_action"]
    return (correlate.correlate_sequence(ev, steps, ["user"], window_us)
            .withColumn("rule_name", F.lit("privilege_escalation"))
            .withColumn("severity", F.lit("critical")))


def escalation_sequence(spark: SparkSession, base: str) -> DataFrame:
    """login_success, then privilege_change, then admin_action by one user within half an hour."""
    return escalation_alerts(spark, base).select(
        "event_id", "user", "ts", F.timestamp_micros("start_us").alias("start_ts"),
        "rule_name", "severity")


ESCALATION_SEQUENCE_SQL = """
with e as (
  select distinct *, lower(trim(event_type)) et from sec_events
  where ts is not null and "user" is not null
), l as (select "user" u, ts from e where et = 'login_success'),
   p as (select "user" u, ts from e where et = 'privilege_change'),
   a as (select * from e where et = 'admin_action')
select a.event_id, a."user" as "user", a.ts, max(l.ts) as start_ts,
       'privilege_escalation' as rule_name, 'critical' as severity
from a
join p on p.u = a."user" and p.ts < a.ts and p.ts > a.ts - interval 30 minute
join l on l.u = a."user" and l.ts < p.ts and l.ts > a.ts - interval 30 minute
group by a.event_id, a."user", a.ts, a.source, a.received_at, a.host, a.event_type,
         a.severity, a.target_user, a.source_ip, a.destination_ip, a.message, a.data
"""


def threshold_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Declared per-source thresholds: brute force, low-port scan, exfiltration, escalation.

    One scan tags every event with the presets it meets; one window pass over
    (source, preset, time slice) then counts each preset's trailing frame. Frames of
    different widths are separate window functions over the same partitioning, so
    adding a preset adds no shuffle.
    """
    ev = _etype(tables.timed_events(spark, base, F.col("source_ip").isNotNull()))
    port = json_number("data", "$.dst_port")
    size = json_number("data", "$.size")
    # (preset, condition, count reached, frame in seconds, severity)
    presets = [
        ("brute_force", F.col("etype") == "login_failed", 5, 300, "high"),
        ("port_scan", (F.col("etype") == "port_scan") & (port >= 1) & (port <= 1024), 100, 60,
         "medium"),
        ("exfiltration", (json_text("data", "$.direction") == "outbound") & (size >= 10_000_000),
         3, 300, "critical"),
        ("escalation", F.col("etype") == "privilege_change", 1, 60, "critical"),
    ]
    met = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(name).alias("preset"), F.lit(n).alias("n"),
                        F.lit(secs).alias("secs"), F.lit(sev).alias("severity")))
        for name, cond, n, secs, sev in presets]))
    tagged = (ev.select("event_id", "source_ip", "ts", met.alias("_met"))
                .select("event_id", "source_ip", "ts", F.explode("_met").alias("_p"))
                .select("event_id", "source_ip", "ts", "_p.*"))
    widths = sorted({secs for _, _, _, secs, _ in presets})
    sliced = with_time_slices(tagged, "ts", max(widths) * 1_000_000)
    w = sliced_window(["source_ip", "preset"])
    counted = sliced
    for secs in widths:
        counted = counted.withColumn(
            f"_in{secs}", F.count(F.lit(1)).over(w.rangeBetween(-(secs * 1_000_000 - 1), 0)))
    in_window = F.lit(None).cast("long")
    for secs in widths:
        in_window = F.when(F.col("secs") == secs, F.col(f"_in{secs}")).otherwise(in_window)
    return (own_rows(counted.withColumn("in_window", in_window))
            .filter(F.col("in_window") >= F.col("n"))
            .select("event_id", "source_ip", "ts", "preset", "in_window", "severity"))


THRESHOLD_PATTERNS_SQL = """
with e as (
  select distinct *, lower(trim(event_type)) et,
    case when json_valid(data) then try_cast(json_extract_string(data, '$.dst_port') as double) end dport,
    case when json_valid(data) then try_cast(json_extract_string(data, '$.size') as double) end sz,
    case when json_valid(data) then json_extract_string(data, '$.direction') end dir
  from sec_events where ts is not null and source_ip is not null
), p as (
  select *, 'brute_force' preset, 5 n, 300 w, 'high' sev from e where et = 'login_failed'
  union all
  select *, 'port_scan', 100, 60, 'medium' from e where et = 'port_scan' and dport between 1 and 1024
  union all
  select *, 'exfiltration', 3, 300, 'critical' from e where dir = 'outbound' and sz >= 10000000
  union all
  select *, 'escalation', 1, 60, 'critical' from e where et = 'privilege_change'
)
select a.event_id, a.source_ip, a.ts, a.preset, count(*) as in_window, a.sev as severity
from p a join p b on a.preset = b.preset and a.source_ip = b.source_ip
  and b.ts <= a.ts and b.ts > a.ts - to_seconds(a.w)
group by a.event_id, a.source_ip, a.ts, a.preset, a.sev, a.n, a.received_at, a.host,
  a.source, a.event_type, a.severity, a."user", a.target_user, a.destination_ip, a.message, a.data
having count(*) >= a.n
"""


# ---------------------------------------------------------------- counts and levels

def severity_threat_level(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: counts of the four severities and the derived threat level."""
    ev = tables.timed_events(spark, base).withColumn("sev", norm("severity"))
    counts = ev.groupBy(F.to_date("ts").alias("day")).agg(
        *[F.count_if(F.col("sev") == s).alias(s) for s in ("low", "medium", "high", "critical")])
    return counts.withColumn("level", correlate.threat_level(
        F.col("critical"), F.col("high"), F.col("medium")))


SEVERITY_THREAT_LEVEL_SQL = """
with e as (select distinct * from sec_events where ts is not null),
c as (
  select cast(timezone('UTC', ts) as date) as day,
    count(*) filter (where lower(trim(severity)) = 'low') as low,
    count(*) filter (where lower(trim(severity)) = 'medium') as medium,
    count(*) filter (where lower(trim(severity)) = 'high') as high,
    count(*) filter (where lower(trim(severity)) = 'critical') as critical
  from e group by 1
)
select *, case when critical > 0 then 'CRITICAL' when high > 2 then 'HIGH'
               when medium > 5 then 'MEDIUM' else 'LOW' end as level
from c
"""


def dashboard_stats(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    """One row of headline figures over the whole table."""
    ev = tables.events(spark, base)
    t = F.to_timestamp(F.lit(as_of))
    return ev.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if((F.col("ts") > t - F.expr("INTERVAL 24 HOURS")) & (F.col("ts") <= t)).alias("last_24h"),
        F.count_if(norm("severity").isin("high", "critical")).alias("severe"),
        F.count_distinct("source").alias("sources"),
        F.count_if(micros("received_at") - micros("ts") > 3_600_000_000).alias("late"),
    )


DASHBOARD_STATS_SQL = """
with e as (select distinct * from sec_events)
select count(*) as total,
  count(*) filter (where ts > timestamptz '2024-03-31 00:00:00+00' - interval 24 hour
                   and ts <= timestamptz '2024-03-31 00:00:00+00') as last_24h,
  count(*) filter (where lower(trim(severity)) in ('high', 'critical')) as severe,
  count(distinct source) as sources,
  count(*) filter (where received_at - ts > interval 1 hour) as late
from e
"""


def hourly_histogram(spark: SparkSession, base: str) -> DataFrame:
    ev = tables.timed_events(spark, base)
    return ev.groupBy(F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("events"))


HOURLY_HISTOGRAM_SQL = """
select cast(hour(timezone('UTC', ts)) as integer) as hour, count(*) as events
from (select distinct * from sec_events where ts is not null) group by 1
"""


# Threat patterns: name, event types, threshold, timeframe seconds, severity, score.
THREAT_PATTERNS = [
    ("BRUTE_FORCE", ["login_failed"], 5, 300, "high", 80),
    ("PRIVILEGE_ESCALATION", ["privilege_change", "admin_action"], 1, 600, "critical", 90),
    ("SYSTEM_ABUSE", ["process_start", "malware_detected"], 3, 900, "medium", 60),
]


def threat_patterns(spark: SparkSession, base: str, as_of: str = AS_OF,
                    patterns=THREAT_PATTERNS) -> DataFrame:
    """Pooled counts per source_ip in each pattern's look-back, and the overall score."""
    types = sorted({t for _, ts_, *_ in patterns for t in ts_})
    t = F.to_timestamp(F.lit(as_of))
    oldest = t - F.expr(f"INTERVAL {max(secs for _, _, _, secs, *_ in patterns)} SECONDS")
    ev = _etype(tables.events(spark, base, norm("event_type").isin(types)
                              & F.col("ts").between(oldest, t)))
    spec = spark.createDataFrame(
        [(name, t, n, secs, sev, score) for name, types, n, secs, sev, score in patterns
         for t in types],
        "pattern string, etype string, threshold int, secs int, severity string, score int")
    # The pattern table is a fixed handful of rows, so it is broadcast.
    joined = ev.select("etype", "ts", "source_ip").join(F.broadcast(spec), "etype")
    joined = joined.filter((F.col("ts") <= t)
                           & (micros(t) - micros("ts") <= F.col("secs") * F.lit(1_000_000)))
    hits = (joined.groupBy("pattern", "source_ip", "threshold", "severity", "score")
                  .agg(F.count(F.lit(1)).alias("matched"))
                  .filter(F.col("matched") >= F.col("threshold")))
    overall = hits.agg(F.least(F.lit(100), F.floor(F.sum("score") / F.count(F.lit(1))))
                       .cast("int").alias("overall_score"))
    return hits.crossJoin(overall).select("pattern", "source_ip", "matched", "severity",
                                          F.col("score").cast("int").alias("score"), "overall_score")


THREAT_PATTERNS_SQL = """
with e as (select distinct *, lower(trim(event_type)) et from sec_events),
p(pattern, et, threshold, secs, severity, score) as (values
  ('BRUTE_FORCE', 'login_failed', 5, 300, 'high', 80),
  ('PRIVILEGE_ESCALATION', 'privilege_change', 1, 600, 'critical', 90),
  ('PRIVILEGE_ESCALATION', 'admin_action', 1, 600, 'critical', 90),
  ('SYSTEM_ABUSE', 'process_start', 3, 900, 'medium', 60),
  ('SYSTEM_ABUSE', 'malware_detected', 3, 900, 'medium', 60)),
h as (
  select p.pattern, e.source_ip, count(*) as matched, p.severity, p.score, p.threshold
  from e join p on e.et = p.et
  where e.ts <= timestamptz '2024-03-31 00:00:00+00'
    and timestamptz '2024-03-31 00:00:00+00' - e.ts <= to_seconds(p.secs)
  group by p.pattern, e.source_ip, p.severity, p.score, p.threshold
  having count(*) >= p.threshold
)
select pattern, source_ip, matched, severity, cast(score as integer) as score,
  cast(least(100, floor(sum(score) over () / count(*) over ())) as integer) as overall_score
from h
"""


# ---------------------------------------------------------------- activity features

def _features(df: DataFrame):
    low = F.lower(F.col("event_type"))
    err = F.coalesce(low.contains("error") | low.contains("warning"), F.lit(False))
    late = (F.hour("ts") < 6) | (F.hour("ts") > 18)
    return err.cast("double"), late.cast("double")


def activity_buckets(spark: SparkSession, base: str, width: str = "5 minutes",
                     where: Column | None = None) -> DataFrame:
    """The columns of :func:`activity_features`, and its errors and warnings as shares of their own.

    An event type that names both counts as an error.
    """
    ev = tables.timed_events(spark, base, where)
    err, late = _features(ev)
    user = F.when(F.col("user") != "", F.col("user"))
    failed = F.coalesce(F.lower("event_type").contains("error"), F.lit(False))
    return (ev.groupBy(F.window("ts", width).start.alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct(user).alias("users"),
                   F.count_distinct("source_ip").alias("sources"),
                   F.avg(err).alias("error_share"),
                   F.avg(late).alias("after_hours"),
                   F.avg(failed.cast("double")).alias("errors"),
                   F.avg((F.coalesce(F.lower("event_type").contains("warning"), F.lit(False))
                          & ~failed).cast("double"))
                   .alias("warnings")))


def activity_features(spark: SparkSession, base: str) -> DataFrame:
    """Per non-empty five-minute bucket: count, users, sources, error and after-hours share."""
    return activity_buckets(spark, base).drop("errors", "warnings")


ACTIVITY_FEATURES_SQL = """
with e as (select distinct * from sec_events where ts is not null)
select to_timestamp(floor(epoch_us(ts) / 300000000) * 300) as bucket_start,
  count(*) as events,
  count(distinct case when "user" <> '' then "user" end) as users,
  count(distinct source_ip) as sources,
  avg(case when lower(event_type) like '%error%' or lower(event_type) like '%warning%'
      then 1.0 else 0.0 end) as error_share,
  avg(case when hour(timezone('UTC', ts)) < 6 or hour(timezone('UTC', ts)) > 18
      then 1.0 else 0.0 end) as after_hours
from e group by 1
"""


TIE_BREAK = ["received_at", "source", "event_type", "severity", "user", "target_user", "source_ip",
             "destination_ip", "message", "data"]


def trailing_features(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The six activity features over each host's last ``n`` events (row frames).

    Rows are numbered per host and cut into buckets that carry the previous bucket's
    last ``n - 1`` rows, so a busy host is spread over many tasks.
    """
    from pyspark.sql import Window

    from nightjar.operators.windows import OWN, with_row_buckets

    ev = tables.timed_events(spark, base, F.col("host").isNotNull())
    err, late = _features(ev)
    ev = ev.withColumn("_err", err).withColumn("_late", late).withColumn(
        "_user", F.when(F.col("user") != "", F.col("user")))
    # Ties in (ts, event_id) are broken by the other columns, so frames are deterministic.
    ties = [F.col(c).asc_nulls_first() for c in TIE_BREAK]
    order = ["ts", F.col("event_id").asc_nulls_first(), *ties]
    tagged = with_row_buckets(ev, ["host"], "ts", order, n - 1)
    w = Window.partitionBy("host", "_b").orderBy("_idx").rowsBetween(-(n - 1), 0)
    out = tagged.select(
        "host", "event_id", "ts", OWN,
        F.count(F.lit(1)).over(w).alias("events"),
        F.size(F.collect_set("_user").over(w)).cast("long").alias("users"),
        F.size(F.collect_set("source_ip").over(w)).cast("long").alias("sources"),
        F.avg("_err").over(w).alias("error_share"),
        F.avg("_late").over(w).alias("after_hours"))
    return out.filter(F.col(OWN)).drop(OWN)


# ---------------------------------------------------------------- alerts and incidents

def alerts_from_events(ev: DataFrame) -> DataFrame:
    """High and critical events as alerts named after their type and source."""
    sev = norm("severity")
    return (ev.filter(sev.isin("high", "critical"))
              .select(F.col("event_id").alias("alert_id"), "ts",
                      F.concat(F.lit("High severity "), F.col("event_type"), F.lit(" from "),
                               F.col("source")).alias("rule_name"),
                      sev.alias("severity"), F.lit("new").alias("status"),
                      "event_id", "source_ip", "host", "source"))


def severe_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One alert for each distinct high or critical event."""
    severe = tables.events(spark, base, norm("severity").isin("high", "critical"))
    return alerts_from_events(severe).select("alert_id", "ts", "rule_name", "severity", "status")


def archive_events(spark: SparkSession, base: str, path: str | None = None) -> str:
    """Store the distinct raw events by UTC day; a rerun replaces the same days."""
    path = path or table_dir(spark, base, "event_archive")
    days = tables.events(spark, base).withColumn("day", F.to_date("ts"))
    (sinks.clustered(days, "day").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return path


def promote_events(spark: SparkSession, base: str, path: str | None = None,
                   archive: str | None = None) -> DataFrame:
    """Alerts for distinct high and critical events.

    They are added to the alert table, unless an earlier run stored them, and all events are
    archived by day; both tables lie in the work folder unless paths are given. Alerts without
    an id can be equal, so the n-th of equal alerts is told from the others by its number.
    """
    archive_events(spark, base, archive)
    alerts = severe_alerts(spark, base)
    text = F.to_json(F.struct(*alerts.columns), {"ignoreNullFields": "false"})
    copies = Window.partitionBy("alert_key").orderBy("alert_key")
    keyed = (alerts.withColumn("alert_key", F.sha2(text, 256))
             .withColumn("copy", F.row_number().over(copies)).withColumn("day", F.to_date("ts")))
    sinks.append_new(keyed, path or table_dir(spark, base, "alerts"), ["alert_key", "copy"], "day")
    return alerts


PROMOTE_EVENTS_SQL = """
select event_id as alert_id, ts,
  'High severity ' || event_type || ' from ' || source as rule_name,
  lower(trim(severity)) as severity, 'new' as status
from (select distinct * from sec_events)
where lower(trim(severity)) in ('high', 'critical')
"""


INCIDENT_TYPES = ["security_alert", "malware_detected", "port_scan", "privilege_change"]


def escalate_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Incidents for high or critical events of the incident types."""
    sev = F.coalesce(norm("severity"), F.lit("medium"))
    inc = tables.events(spark, base, F.col("event_id").isNotNull() & sev.isin("high", "critical")
                        & norm("event_type").isin(INCIDENT_TYPES))
    return inc.select(short_hash(F.col("event_id"), "inc_").alias("incident_id"), "event_id",
                      F.col("event_type").alias("title"), "source", sev.alias("severity"),
                      F.lit("new").alias("status"), (sev == "critical").alias("needs_response"))


ESCALATE_INCIDENTS_SQL = """
with e as (select distinct *, coalesce(lower(trim(severity)), 'medium') sev from sec_events
           where event_id is not null)
select 'inc_' || left(sha256(event_id), 16) as incident_id, event_id, event_type as title,
  source, sev as severity, 'new' as status, sev = 'critical' as needs_response
from e where sev in ('high', 'critical')
  and lower(trim(event_type)) in ('security_alert', 'malware_detected', 'port_scan', 'privilege_change')
"""


def failed_login_scores(ev: DataFrame) -> DataFrame:
    attempts = F.coalesce(json_text("data", "$.attempts").try_cast("decimal(38, 0)"), F.lit(1))
    # Capped before it is multiplied, so that no number is too large; five attempts reach 100.
    score = F.when(norm("event_type") == "login_failed",
                   F.greatest(F.least(attempts, F.lit(5)), F.lit(-10**6)) * 20).otherwise(0).cast("int")
    return ev.withColumn("score", score).withColumn(
        "watch", (F.col("score") >= 80) & F.col("source_ip").isNotNull())


def score_failed_logins(spark: SparkSession, base: str) -> DataFrame:
    """min(20 x attempts, 100) for failed logins; ``watch`` marks watchlist candidates."""
    return failed_login_scores(tables.events(spark, base)).select(
        "event_id", "source_ip", "score", "watch")


SCORE_FAILED_LOGINS_SQL = """
with e as (select distinct * from sec_events),
s as (
  select event_id, source_ip,
    cast(case when lower(trim(event_type)) = 'login_failed' then least(100, 20 * coalesce(
      case when json_valid(data) then try_cast(json_extract_string(data, '$.attempts') as hugeint) end, 1))
      else 0 end as integer) as score
  from e
)
select *, score >= 80 and source_ip is not null as watch from s
"""


def suppress_allowlisted(spark: SparkSession, base: str,
                         allowlist=(("203.0.113.66", "svc.backup"),)) -> DataFrame:
    """Events not equal to an allowlist entry on every named field (null never equals)."""
    ev = tables.read(spark, base, "sec_events")
    allow = spark.createDataFrame(list(allowlist), "source_ip string, user string")
    kept = ev.join(F.broadcast(allow), ["source_ip", "user"], "left_anti")
    return kept.select("event_id", "source_ip", "user")


SUPPRESS_ALLOWLISTED_SQL = """
select event_id, source_ip, "user" from sec_events e
where not exists (select 1 from (values ('203.0.113.66', 'svc.backup')) a(ip, u)
                  where e.source_ip = a.ip and e."user" = a.u)
"""


def search_events(spark: SparkSession, base: str, text: str = "denied",
                  severities=("high", "critical"), types=("login_failed", "file_access"),
                  start: str = "2024-03-05", end: str = "2024-03-12") -> DataFrame:
    ev = tables.read(spark, base, "sec_events")
    hit = rules.search(ev, text, severities, types, start, end)
    return hit.select("event_id", "ts", "severity", "event_type", "message")


SEARCH_EVENTS_SQL = """
select event_id, ts, severity, event_type, message from sec_events
where lower(message) like '%denied%'
  and lower(trim(severity)) in ('high', 'critical')
  and lower(trim(event_type)) in ('login_failed', 'file_access')
  and ts >= timestamptz '2024-03-05 00:00:00+00' and ts < timestamptz '2024-03-12 00:00:00+00'
"""


def recent_events(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The latest ``n`` events, newest first (a top-k, not a full sort)."""
    ev = tables.timed_events(spark, base)
    return (ev.orderBy(F.col("ts").desc(), F.col("event_id").desc_nulls_last()).limit(n)
              .select("event_id", "ts", "event_type", "severity", "source"))


RECENT_EVENTS_SQL = """
select event_id, ts, event_type, severity, source
from (select distinct * from sec_events where ts is not null)
order by ts desc, event_id desc nulls last limit 100
"""


def last_n_per_source(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    from pyspark.sql import Window

    ev = tables.timed_events(spark, base)
    w = Window.partitionBy("source").orderBy(F.col("ts").desc(), F.col("event_id").desc_nulls_last())
    return (ev.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
              .select("source", F.col("rank").cast("int").alias("rank"), "event_id", "ts"))


LAST_N_PER_SOURCE_SQL = """
select * from (
  select source, cast(row_number() over (partition by source order by ts desc,
         event_id desc nulls last) as integer) as rank, event_id, ts
  from (select distinct * from sec_events where ts is not null)
) where rank <= 1000
"""


def event_rate(spark: SparkSession, base: str) -> DataFrame:
    return correlate.event_rate(tables.timed_events(spark, base))


EVENT_RATE_SQL = """
with e as (select distinct * from sec_events where ts is not null),
s as (select distinct date_trunc('second', ts) as second from e)
select s.second, count(*) as rate
from s join e on e.ts >= s.second + interval 999999 microsecond - interval 60 second
            and e.ts <= s.second + interval 999999 microsecond
group by s.second
"""


def running_threat_level(spark: SparkSession, base: str) -> DataFrame:
    alerts = alerts_from_events(tables.timed_events(spark, base, norm("severity").isin("high", "critical")))
    return correlate.running_threat_level(alerts)


RUNNING_THREAT_LEVEL_SQL = """
with a as (
  select event_id as alert_id, ts, lower(trim(severity)) as sev
  from (select distinct * from sec_events)
  where lower(trim(severity)) in ('high', 'critical') and ts is not null
), r as (
  select alert_id, ts,
    sum(case when sev = 'high' then 1 else 0 end) over w as high,
    sum(case when sev = 'critical' then 1 else 0 end) over w as critical
  from a window w as (order by ts, alert_id nulls first rows between unbounded preceding and current row)
)
select alert_id, ts, cast(high as bigint) as high, cast(critical as bigint) as critical,
  case when critical > 0 then 'CRITICAL' when high > 2 then 'HIGH' else 'LOW' end as level
from r
"""


def silent_sources(spark: SparkSession, base: str, as_of: str = AS_OF,
                   gap_s: int = 300) -> DataFrame:
    ev = tables.timed_events(spark, base, F.col("host").isNotNull())
    return correlate.silent_gaps(ev, "host", gap_s * 1_000_000, as_of)


SILENT_SOURCES_SQL = """
with e as (select distinct host, ts from sec_events where ts is not null and host is not null),
n as (select host, ts as silent_from,
  coalesce(lead(ts) over (partition by host order by ts), timestamptz '2024-03-31 00:00:00+00') as silent_until
  from e)
select * from n where silent_until - silent_from > interval 300 second
"""


def apply_retention(spark: SparkSession, base: str, days: int = 30, as_of: str = AS_OF,
                    path: str | None = None) -> DataFrame:
    """Every event with an ``expired`` flag; expired ones are removed from the stored table.

    That is the archive at ``path``, or a table of its own in the work folder, filled first if it
    doesn't exist. Only days that hold expired rows are written again.
    """
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {days} DAYS")
    expired = F.coalesce(F.col("ts") < cutoff, F.lit(False))
    path = path or table_dir(spark, base, "retained_events")
    if sinks.stored(spark, path) is None:
        archive_events(spark, base, path)
    table = spark.read.parquet(path)
    old_days = [day for day, in table.where(expired).select("day").distinct().collect()]
    kept = table.where(F.col("day").isin(old_days) & ~expired).checkpoint()
    for day in old_days:
        kept.where(F.col("day") == F.lit(day)).drop("day").write.mode("overwrite").parquet(
            f"{path}/day={day}")
    return tables.read(spark, base, "sec_events").select(
        "event_id", "ts", expired.alias("expired"))


APPLY_RETENTION_SQL = """
select event_id, ts,
  coalesce(ts < timestamptz '2024-03-31 00:00:00+00' - interval 30 day, false) as expired
from sec_events
"""


TRAILING_FEATURES_SQL = """
with e as (select distinct * from sec_events where ts is not null and host is not null)
select host, event_id, ts,
  count(*) over w as events,
  count(distinct case when "user" <> '' then "user" end) over w as users,
  count(distinct source_ip) over w as sources,
  avg(case when lower(event_type) like '%error%' or lower(event_type) like '%warning%' then 1.0 else 0.0 end) over w
    as error_share,
  avg(case when hour(timezone('UTC', ts)) < 6 or hour(timezone('UTC', ts)) > 18 then 1.0 else 0.0 end) over w
    as after_hours
from e window w as (partition by host order by ts, event_id nulls first, received_at nulls first,
  source nulls first, event_type nulls first, severity nulls first, "user" nulls first, target_user nulls first,
  source_ip nulls first, destination_ip nulls first, message nulls first, data nulls first
  rows between 99 preceding and current row)
"""


# ---------------------------------------------------------------- alert cases

def current_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Every alert with its status and owner after the analysts' updates."""
    alerts = alerts_from_events(
        tables.events(spark, base, norm("severity").isin("high", "critical")))
    updates = tables.read(spark, base, "alert_updates").distinct()
    return cases.apply_alert_updates(alerts, updates)


def query_alerts(spark: SparkSession, base: str, severity: str | None = "high",
                 status: str | None = "investigating", source: str | None = None,
                 assigned_to: str | None = None) -> DataFrame:
    """Alerts that equal every given filter, newest first."""
    found = current_alerts(spark, base)
    for column, value in (("severity", severity), ("status", status), ("source", source),
                          ("assigned_to", assigned_to)):
        if value is not None:
            found = found.where(F.col(column) == value)
    return found.select("alert_id", "ts", "severity", "source", "status", "assigned_to").orderBy(
        F.desc_nulls_last("ts"))


def alert_stats(spark: SparkSession, base: str) -> DataFrame:
    """Alerts in total and by severity, status and source; known levels appear even if empty."""
    levels = {"severity": ("low", "medium", "high", "critical"),
              "status": ("new", "investigating", "resolved", "false_positive")}
    pairs = [F.struct(F.lit("total").alias("statistic"), F.lit(None).cast("string").alias("value")),
             *[F.struct(F.lit(c).alias("statistic"), F.col(c).alias("value"))
               for c in ("severity", "status", "source")]]
    always = [F.struct(F.lit(s).alias("statistic"), F.lit(v).cast("string").alias("value"))
              for s, own in {"total": (None,), **levels}.items() for v in own]
    counted = current_alerts(spark, base).select(F.explode(F.array(*pairs)).alias("p"),
                                                 F.lit(1).alias("n"))
    empty = spark.range(1).select(F.explode(F.array(*always)).alias("p"), F.lit(0).alias("n"))
    return counted.union(empty).groupBy("p").agg(F.sum("n").alias("alerts")).select(
        "p.statistic", "p.value", "alerts")


def overdue_alerts(spark: SparkSession, base: str, as_of: str = AS_OF,
                   limit_s: int = 300) -> DataFrame:
    """High and critical alerts that nobody took up within ``limit_s`` seconds of arrival.

    Only what was known at ``as_of`` counts. An alert without a response waits until then.
    """
    now = F.to_timestamp(F.lit(as_of))
    alerts = tables.events(spark, base, norm("severity").isin("high", "critical")
                           & (F.col("received_at") <= now))
    first = (tables.read(spark, base, "alert_updates")
             .filter(F.col("action").isin("assign", "resolve") & (F.col("ts") <= now))
             .groupBy("alert_id").agg(F.min("ts").alias("first_response")))
    waited = micros(F.coalesce("first_response", now)) - micros("received_at")
    return (alerts.select(F.col("event_id").alias("alert_id"), "received_at",
                          norm("severity").alias("severity"))
            .join(first, "alert_id", "left").withColumn("waited_s", waited / 1e6)
            .filter(F.col("waited_s") > limit_s)
            .select("alert_id", "received_at", "severity", "first_response", "waited_s"))


OVERDUE_ALERTS_SQL = """
with a as (select event_id as alert_id, received_at, lower(trim(severity)) as severity
  from (select distinct * from sec_events)
  where lower(trim(severity)) in ('high', 'critical') and received_at <= timestamptz '2024-03-31 00:00:00+00'),
f as (select alert_id, min(ts) as first_response from alert_updates
  where action in ('assign', 'resolve') and ts <= timestamptz '2024-03-31 00:00:00+00' group by alert_id),
w as (select a.*, f.first_response, (epoch_us(coalesce(f.first_response, timestamptz '2024-03-31 00:00:00+00'))
  - epoch_us(a.received_at)) / 1e6 as waited_s from a left join f using (alert_id))
select alert_id, received_at, severity, first_response, waited_s from w where waited_s > 300
"""


def alert_case_state(spark: SparkSession, base: str) -> DataFrame:
    """Every alert with its owner, status, resolution and time of the last change."""
    return current_alerts(spark, base).select(
        "alert_id", "ts", "rule_name", "severity", "status", "assigned_to", "resolved_by",
        "resolution_notes", "false_positive", "updated_at")


def alert_details(spark: SparkSession, base: str) -> DataFrame:
    """Every alert with the event that triggered it and the analysts' notes in time order."""
    severe = norm("severity").isin("high", "critical")
    alerts = alerts_from_events(tables.events(spark, base, severe)).select(
        "alert_id", "event_id", "ts", "rule_name", "severity", "status")
    notes = (tables.read(spark, base, "alert_updates").distinct().filter(F.col("action") == "note")
             .select("alert_id", F.col("ts").alias("created_at"), F.col("actor").alias("user"),
                     F.col("notes").alias("note")))
    return cases.alert_details(alerts, tables.read(spark, base, "sec_events").filter(severe), notes)


LOOKUP_IDS = ("evt-00-000000005", "evt-00-00000001b", "evt-00-000000053", "evt-00-000000100",
              "evt-00-unknown")


def lookup_by_id(spark: SparkSession, base: str, ids: Sequence[str] = LOOKUP_IDS) -> DataFrame:
    """Events with the given ids, and the status of those that became alerts."""
    found = tables.events(spark, base, F.col("event_id").isin(*ids))
    updates = tables.read(spark, base, "alert_updates").where(F.col("alert_id").isin(*ids))
    cased = cases.apply_alert_updates(
        found.withColumn("alert_id", F.col("event_id")).withColumn("status", F.lit("new")),
        updates.distinct())
    return cased.select(
        "event_id", "ts", "host", "source", "event_type", "severity", "user", "source_ip",
        "message", "data",
        F.when(norm("severity").isin("high", "critical"), F.col("status")).alias("alert_status"))
