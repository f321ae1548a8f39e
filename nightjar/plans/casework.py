"""Work on alerts across all detection rules: incidents, the worth of each rule, the daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.functions.columns import norm, severity_of_rank, severity_rank
from nightjar.operators import rules
from nightjar.operators.sessions import sessions
from nightjar.plans import events
from nightjar.plans.detect import SIGMA_RULES, event_fields
from nightjar.session import run_dir

RULE_NAMES = [rule["title"] for rule in SIGMA_RULES] + [
    "brute_force", "privilege_escalation", "data_exfiltration", "high_severity"]


def rule_hits(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct event and rule that it sets off, with the rule's ``level``.

    ``row_1`` and ``row_2`` name the event, as its own id may be missing or repeated.
    """
    severe = norm("severity").isin("high", "critical")
    found = F.array_compact(F.concat(
        F.array(F.when(severe, F.struct(F.lit("high_severity").alias("rule_name"),
                                        norm("severity").alias("level")))),
        F.transform(rules.sigma_hits(SIGMA_RULES, event_fields()), lambda hit: F.struct(
            hit["title"].alias("rule_name"), hit["level"].alias("level")))))
    single = (events.with_raw(tables.events(spark, base, F.size(found) > 0))
              .withColumn("hit", F.explode(found)).select("*", "hit.rule_name", "hit.level"))
    correlated = [alerts(spark, base).withColumn("level", F.col("severity")) for alerts in (
        events.brute_force_alerts, events.escalation_alerts, events.exfiltration_alerts)]
    # The JSON text of an event rounds its times, so these are hashed too.
    row = ["raw_event", "ts", "received_at"]
    columns = [F.xxhash64(F.lit(1), *row).alias("row_1"), F.xxhash64(F.lit(2), *row).alias("row_2"),
               "event_id", "ts", "source_ip", "host", "rule_name", "level"]
    hits = single.select(*columns)
    for alerts in correlated:
        hits = hits.unionByName(alerts.select(*columns))
    return hits


def group_incidents(spark: SparkSession, base: str, gap_s: int = 1800) -> DataFrame:
    """Alerts of one source address in a row as one incident, so that analysts get one case.

    An incident ends when its source sets off no rule for more than ``gap_s`` seconds. Events
    without a time form an incident of their own per source.
    """
    alerting = (rule_hits(spark, base).groupBy("row_1", "row_2", "source_ip", "ts", "host")
                .agg(F.collect_set("rule_name").alias("rules"),
                     F.min(-severity_rank("level")).alias("below"))
                .withColumn("hosts", F.array_compact(F.array("host"))).withColumn("events", F.lit(1)))
    timed = sessions(alerting, ["source_ip"], "ts", gap_s, least=["below"], total=["events"],
                     joined=["rules", "hosts"])
    untimed = sessions(alerting.where("ts is null").withColumn("ts", F.timestamp_seconds(F.lit(0))),
                       ["source_ip"], "ts", gap_s, least=["below"], total=["events"],
                       joined=["rules", "hosts"])
    for column in ("first_ts", "last_ts"):
        untimed = untimed.withColumn(column, F.lit(None).cast("timestamp"))
    return timed.unionByName(untimed).select(
        "source_ip", "first_ts", "last_ts", F.col("events").cast("long").alias("events"),
        severity_of_rank(-F.col("below")).alias("severity"), "rules", "hosts")


HITS_TABLES = """
e as (select row_number() over () as n, *, lower(trim(event_type)) as et,
  case when json_valid(data) then data end as js from (select distinct * from sec_events)),
moved as (select * from e where et in ('file_access', 'network_connection')
  and json_extract_string(js, '$.direction') = 'outbound'
  and try_cast(json_extract_string(js, '$.size') as double) >= 1000000),
hits as (
  select n, 'high_severity' as rule_name, lower(trim(severity)) as level from e
    where lower(trim(severity)) in ('high', 'critical')
  union all select n, 'Encoded PowerShell', 'high' from e
    where contains(lower(json_extract_string(js, '$.process.cmdline')), 'encodedcommand')
  union all select n, 'Credential dumper', 'critical' from e
    where ends_with(lower(json_extract_string(js, '$.process.name')), 'mimikatz.exe')
      or ends_with(lower(json_extract_string(js, '$.process.name')), 'secretsdump.py')
  union all select n, 'Root login', 'medium' from e
    where lower(event_type) = 'login_success' and lower("user") = 'root'
  union all select a.n, 'brute_force', 'high' from e a join e b
    on coalesce(a.source_ip, 'unknown') = coalesce(b.source_ip, 'unknown')
    and coalesce(a.target_user, 'unknown') = coalesce(b.target_user, 'unknown')
    and b.ts <= a.ts and b.ts > a.ts - interval 30 minute
    where a.et = 'login_failed' and b.et = 'login_failed' group by a.n having count(*) >= 5
  union all select a.n, 'data_exfiltration', 'high' from moved a join moved b
    on coalesce(a.source_ip, 'unknown') = coalesce(b.source_ip, 'unknown')
    and coalesce(a."user", 'unknown') = coalesce(b."user", 'unknown')
    and b.ts <= a.ts and b.ts > a.ts - interval 30 minute group by a.n having count(*) >= 10
  union all select distinct a.n, 'privilege_escalation', 'critical' from e a
    join e p on p."user" = a."user" and p.ts < a.ts and p.et = 'privilege_change'
    join e l on l."user" = a."user" and l.ts < p.ts and l.ts > a.ts - interval 30 minute
      and l.et = 'login_success'
    where a.et = 'admin_action')
"""

GROUP_INCIDENTS_SQL = f"""
with {HITS_TABLES},
a as (select e.n, e.source_ip, e.ts, e.host, list(rule_name) as rules, max(case level when 'low' then 1
    when 'medium' then 2 when 'high' then 3 when 'critical' then 4 end) as r
  from hits join e using (n) group by all),
b as (select *, coalesce(ts - lag(ts) over (partition by source_ip, ts is null order by ts)
  > interval 30 minute, false)::int as begins from a),
c as (select *, sum(begins) over (partition by source_ip, ts is null order by ts) as part from b)
select source_ip, min(ts) as first_ts, max(ts) as last_ts, count(*) as events,
  case max(r) when 4 then 'critical' when 3 then 'high' when 2 then 'medium' else 'low' end as severity,
  list_sort(list_distinct(flatten(list(rules)))) as rules, list_sort(list_distinct(list(host))) as hosts
from c group by source_ip, ts is null, part
"""


def latest_labels(updates: DataFrame) -> DataFrame:
    """``event_id, is_threat``: the analysts' last word on each labelled event."""
    return (updates.where("action = 'label' and is_threat is not null")
            .groupBy(F.col("alert_id").alias("event_id"))
            .agg(F.max_by("is_threat", "seq").alias("is_threat")))


def rate_detection_rules(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of every rule by the analysts' labels.

    They show which rules raise false alarms and which miss threats. Rules without a hit are listed.
    """
    labels = latest_labels(tables.read(spark, base, "alert_updates"))
    hits = rule_hits(spark, base).groupBy("rule_name", "event_id").agg(F.count("*").alias("n"))
    rated = (hits.join(labels, "event_id", "left").groupBy("rule_name")
             .agg(F.sum("n").alias("events"),
                  F.sum(F.when(F.col("is_threat").isNotNull(), F.col("n"))).alias("labelled"),
                  F.sum(F.when(F.col("is_threat"), F.col("n"))).alias("threats")))
    known = (tables.events(spark, base, F.col("event_id").isNotNull()).groupBy("event_id")
             .agg(F.count("*").alias("n")).join(labels.where("is_threat"), "event_id")
             .agg(F.sum("n").alias("known")))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, RULE_NAMES))).alias("rule_name"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("events", "labelled", "threats")]
    return (names.join(rated, "rule_name", "left").crossJoin(known)
            .select("rule_name", *counts, "known")
            .select("rule_name", "events", "labelled", "threats",
                    F.try_divide("threats", "labelled").alias("precision"),
                    F.try_divide("threats", "known").alias("recall")))


RATE_DETECTION_RULES_SQL = f"""
with {HITS_TABLES},
l as (select alert_id as event_id, arg_max(is_threat, seq) as threat from alert_updates
  where action = 'label' and is_threat is not null group by all),
names as (select unnest({RULE_NAMES}) as rule_name),
c as (select rule_name, count(n) as events, count(threat) as labelled,
    count(case when threat then 1 end) as threats
  from names left join hits using (rule_name) left join e using (n) left join l using (event_id) group by all)
select *, threats / nullif(labelled, 0) as precision,
  threats / nullif((select count(*) from e join l using (event_id) where threat), 0) as recall
from c
"""


def daily_security_report(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Activity, alerts and their backlog, worst sources and traffic of each UTC day.

    The report is also written as CSV to ``path``, or to a new folder in the work folder.
    """
    severity = norm("severity")
    arrived = (tables.events(spark, base).groupBy(F.to_date("received_at").alias("day"), "source_ip")
               .agg(F.count("*").alias("events"),
                    F.count_if(severity.isin("high", "critical")).alias("alerts"),
                    F.count_if(severity == "critical").alias("critical")))
    most = Window.partitionBy("day").orderBy(F.desc("alerts"), "source_ip")
    worst = (arrived.where("source_ip is not null and alerts > 0")
             .withColumn("place", F.row_number().over(most)).where("place <= 5").groupBy("day")
             .agg(F.array_sort(F.collect_list(F.struct("place", "source_ip")))["source_ip"]
                  .alias("top_sources")))
    closed = (tables.read(spark, base, "alert_updates").where("action = 'resolve'")
              .groupBy(F.col("alert_id").alias("event_id")).agg(F.min("ts").alias("closed_at")))
    resolved = (tables.events(spark, base, severity.isin("high", "critical")).join(closed, "event_id")
                .groupBy(F.to_date(F.greatest("closed_at", "received_at")).alias("day"))
                .agg(F.count("*").alias("resolved")))
    traffic = (tables.packets(spark, base).groupBy(F.to_date("ts").alias("day"))
               .agg(F.count("*").alias("packets"), F.sum("length").alias("bytes")))

    counts = ["events", "alerts", "critical", "resolved", "packets", "bytes"]
    days = (arrived.drop("source_ip").unionByName(resolved, allowMissingColumns=True)
            .unionByName(traffic, allowMissingColumns=True).groupBy("day")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]))
    # One row per day is left, so a single task can carry the backlog forward.
    report = (days.join(worst, "day", "left")
              .withColumn("open", F.sum(F.col("alerts") - F.col("resolved")).over(Window.orderBy("day")))
              .select("day", "events", "alerts", "critical", "resolved", "open",
                      F.coalesce("top_sources", F.array().cast("array<string>")).alias("top_sources"),
                      "packets", "bytes"))
    folder = path or run_dir(spark, "daily_report")
    report = report.checkpoint()
    (report.withColumn("top_sources", F.array_join("top_sources", " ")).coalesce(1)
     .write.mode("overwrite").option("header", True).csv(folder))
    return report


DAILY_SECURITY_REPORT_SQL = """
with e as (select *, received_at::date as day, lower(trim(severity)) in ('high', 'critical') as alert
  from (select distinct * from sec_events)),
c as (select alert_id, min(ts) as ts from alert_updates where action = 'resolve' group by all),
a as (select e.*, greatest(c.ts, received_at)::date as closed, c.ts is not null as done
  from e left join c on alert_id = event_id where alert),
p as (select ts::date as day, length from (select distinct on (packet_id) * from packets)),
days as (select day from e union select closed from a where done union select day from p),
s as (select day, source_ip, count(*) as n from a where source_ip is not null group by day, source_ip
  qualify row_number() over (partition by day order by n desc, source_ip) <= 5)
select day, (select count(*) from e where e.day = d.day) as events,
  (select count(*) from a where a.day = d.day) as alerts,
  (select count(*) from a where a.day = d.day and lower(trim(severity)) = 'critical') as critical,
  (select count(*) from a where done and closed = d.day) as resolved,
  (select count(*) from a where a.day <= d.day and not (done and closed <= d.day)) as open,
  coalesce((select list(source_ip order by n desc, source_ip) from s where s.day = d.day), []) as top_sources,
  (select count(*) from p where p.day = d.day) as packets,
  coalesce((select sum(length) from p where p.day = d.day), 0)::bigint as bytes
from days d
"""
