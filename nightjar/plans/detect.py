"""Detectors over events and processes, threat intelligence, and the alert pipeline:
rule matching, finding roll-up, indicator matching, responses, archives and topics."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.functions.columns import norm, severity_of_rank, severity_rank, short_hash
from nightjar.operators import rules
from nightjar.plans import canonical, events
from nightjar.plans.events import BRUTE_FORCE_FREQUENCY_SQL
from nightjar.session import table_dir
from nightjar.sources import sinks

# ---------------------------------------------------------------- rule packs

# Field rules over the JSON ``data`` of an event; the first matching rule wins.
FIELD_RULES = [
    {"name": "R1", "match": {"process": {"name": ["mimikatz", "psexec"]}}, "level": "critical"},
    {"name": "R2", "match": {"process": {"cmdline": "hidden"}}, "level": "high"},
    {"name": "R3", "match": {"direction": "outbound", "url": "files."}},
]

# Selection rules: one named selection each, fields AND, listed values OR.
SIGMA_RULES = [
    {"title": "Encoded PowerShell", "level": "high", "logsource": {"category": "process_creation"},
     "detection": {"selection": {"process.cmdline|contains": "encodedcommand"},
                   "condition": "selection"}},
    {"title": "Credential dumper", "level": "critical", "logsource": {"category": "process_creation"},
     "detection": {"selection": {"process.name|endswith": ["mimikatz.exe", "secretsdump.py"]},
                   "condition": "selection"}},
    {"title": "Root login", "level": "medium", "logsource": {"category": "authentication"},
     "detection": {"selection": {"event_type": "login_success", "user": "root"},
                   "condition": "selection"}},
]

# Content signatures: (name, any/all tree of case-insensitive literals, severity).
SIGNATURES = [
    ("powershell", ("all", ["powershell", ("any", ["-enc", "hidden", "downloadstring"])]), "high"),
    ("credential_theft", ("any", ["mimikatz", "secretsdump", "hashdump"]), "critical"),
    ("lateral_movement", ("any", ["psexec", "wmic /node"]), "high"),
    ("ransomware", "vssadmin delete shadows", "critical"),
    ("exfiltration", ("all", ["files.", ".bin"]), "medium"),
    ("web_shell", ("all", ["cmd.exe /c", "w3wp"]), "high"),
    ("persistence", "currentversion\\run", "medium"),
    ("command_and_control", "-encodedcommand", "high"),
    ("defense_evasion", "bypass", "medium"),
]

# Ordered regex rules over event data: (name, Java regex, severity).
REGEX_RULES = [
    ("encoded_ps", "(?i)encodedcommand", "critical"),
    ("dumper", "(?i)mimikatz|psexec", "high"),
    ("big_transfer", '"size":[0-9]{8,}', "medium"),
]


def event_fields() -> dict:
    """Fields selection rules may name: event columns and process fields of ``data``."""
    return {"event_type": F.col("event_type"), "source": F.col("source"), "user": F.col("user"),
            "host": F.col("host"),
            "process.name": F.get_json_object("data", "$.process.name"),
            "process.cmdline": F.get_json_object("data", "$.process.cmdline")}


def match_field_rules(spark: SparkSession, base: str, rule_pack=FIELD_RULES) -> DataFrame:
    ev = tables.read(spark, base, "sec_events")
    return rules.match_field_rules(ev, rule_pack).select("event_id", "rule_name", "level")


def _field_sql(path: str, words: list[str]) -> str:
    truthy = (f"json_extract(data, '{path}') is not null and json_extract(data, '{path}')::varchar "
              "not in ('0', '0.0', '-0', 'false', '\"\"', '[]', '{}', 'null')")
    any_hit = " or ".join(f"contains(lower(json_extract_string(data, '{path}')), '{w}')" for w in words)
    return f"({truthy} and ({any_hit}))"


MATCH_FIELD_RULES_SQL = f"""
with e as (select event_id, case when json_valid(data) then data end as data from sec_events),
m as (select event_id, case
  when {_field_sql('$.process.name', ['mimikatz', 'psexec'])} then 'R1'
  when {_field_sql('$.process.cmdline', ['hidden'])} then 'R2'
  when {_field_sql('$.direction', ['outbound'])} and {_field_sql('$.url', ['files.'])} then 'R3'
  end as rule_name from e)
select event_id, rule_name, case rule_name when 'R1' then 'critical' when 'R2' then 'high'
  else 'medium' end as level
from m where rule_name is not null
"""


def match_sigma_rules(spark: SparkSession, base: str, rule_pack=SIGMA_RULES) -> DataFrame:
    ev = tables.read(spark, base, "sec_events")
    return rules.match_sigma_rules(ev, rule_pack, event_fields()).select("event_id", "title", "level")


MATCH_SIGMA_RULES_SQL = """
with e as (select event_id, event_type, "user",
  case when json_valid(data) then json_extract_string(data, '$.process.name') end as pname,
  case when json_valid(data) then json_extract_string(data, '$.process.cmdline') end as pcmd
  from sec_events)
select event_id, 'Encoded PowerShell' as title, 'high' as level from e
  where contains(lower(pcmd), 'encodedcommand')
union all select event_id, 'Credential dumper', 'critical' from e
  where ends_with(lower(pname), 'mimikatz.exe') or ends_with(lower(pname), 'secretsdump.py')
union all select event_id, 'Root login', 'medium' from e
  where lower(event_type) = 'login_success' and lower("user") = 'root'
"""


def signature_records(spark: SparkSession, base: str) -> DataFrame:
    """Text records to scan: event data, and process command lines joined by spaces."""
    ev = tables.read(spark, base, "sec_events").select(
        F.lit("event").alias("origin"), "event_id", F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("int").alias("pid"),
        F.col("data").alias("text"))
    pr = tables.read(spark, base, "processes").select(
        F.lit("process").alias("origin"), F.lit(None).cast("string").alias("event_id"),
        "host", "ts", "pid", F.array_join("cmdline", " ").alias("text"))
    return ev.unionByName(pr)


def match_signatures(spark: SparkSession, base: str, signatures=SIGNATURES) -> DataFrame:
    recs = signature_records(spark, base)
    return rules.match_signatures(recs, F.col("text"), signatures).select(
        "origin", "event_id", "host", "ts", "pid", "signature", "severity")


def _sig_sql(tree) -> str:
    if isinstance(tree, str):
        lit = tree.lower().replace("'", "''")
        return f"coalesce(contains(lower(text), '{lit}'), false)"
    kind, parts = tree
    joiner = " and " if kind == "all" else " or "
    return "(" + joiner.join(_sig_sql(p) for p in parts) + ")"


MATCH_SIGNATURES_SQL = """
with r as (
  select 'event' as origin, event_id, null::varchar as host, null::timestamptz as ts,
    null::integer as pid, data as text from sec_events
  union all
  select 'process', null, host, ts, pid, array_to_string(cmdline, ' ') from processes)
""" + "union all\n".join(
    f"select origin, event_id, host, ts, pid, '{name}' as signature, '{sev}' as severity "
    f"from r where {_sig_sql(tree)}\n" for name, tree, sev in SIGNATURES)


def first_regex_rule(spark: SparkSession, base: str, rule_pack=REGEX_RULES) -> DataFrame:
    ev = tables.read(spark, base, "sec_events")
    return rules.first_regex_rule(ev, rule_pack).select("event_id", "rule_name", "severity", "kind")


FIRST_REGEX_RULE_SQL = """
with m as (select event_id, case
  when regexp_matches(data, '(?i)encodedcommand') then 'encoded_ps'
  when regexp_matches(data, '(?i)mimikatz|psexec') then 'dumper'
  when regexp_matches(data, '"size":[0-9]{8,}') then 'big_transfer' end as rule_name
  from sec_events)
select event_id, rule_name, case rule_name when 'encoded_ps' then 'critical' when 'dumper' then 'high'
  else 'medium' end as severity, 'event_rule_match' as kind
from m where rule_name is not null
"""


def rollup_findings(spark: SparkSession, base: str) -> DataFrame:
    """Per event, the top severity of the three rule detectors and the number of findings.

    The detectors are evaluated side by side in one scan of the events: each row yields
    the top rank and the number of its findings before the group-by, so
    the shuffle carries one small row per event row with a finding and partial
    aggregation merges repeats of an event on the map side.
    """
    ev = (tables.read(spark, base, "sec_events").filter(F.col("event_id").isNotNull())
            .withColumn("_doc", F.try_parse_json("data")))
    fields = event_fields()
    # Each detector once per row, as its own column.
    hits = ev.select(
        "event_id",
        rules.field_rule_hit(FIELD_RULES, F.col("_doc")).alias("_f"),
        rules.regex_rule_hit(REGEX_RULES).alias("_x"),
        *[F.when(rules.sigma_condition(fields, r), F.lit(r.get("level", "medium"))).alias(f"_s{i}")
          for i, r in enumerate(SIGMA_RULES)])
    # The rank of each finding a row has, null where the detector found nothing.
    levels = [F.col("_f.level"), F.col("_x.severity")] + [F.col(f"_s{i}") for i in range(len(SIGMA_RULES))]
    ranks = [F.when(lv.isNotNull(), severity_rank(norm(lv))) for lv in levels]
    found = sum(lv.isNotNull().cast("int") for lv in levels)
    # Exploding a zero-or-one element array keeps rows with findings; the detectors
    # above are already evaluated, so this step only reads their columns.
    summary = F.when(found > 0, F.struct(F.greatest(*ranks).alias("_rank"), found.alias("_n")))
    per_row = (hits.select("event_id", F.explode(F.array_compact(F.array(summary))).alias("_r"))
                   .select("event_id", "_r._rank", "_r._n"))
    per = per_row.groupBy("event_id").agg(F.max("_rank").alias("_top"),
                                          F.sum("_n").cast("long").alias("findings"))
    severe = F.col("_top") >= 3
    return per.select("event_id", F.when(severe, severity_of_rank("_top")).otherwise("info").alias("severity"),
                      severe.alias("response_needed"), "findings")


ROLLUP_FINDINGS_SQL = f"""
with f as (
  select event_id, level as severity from ({MATCH_FIELD_RULES_SQL})
  union all select event_id, level from ({MATCH_SIGMA_RULES_SQL})
  union all select event_id, severity from ({FIRST_REGEX_RULE_SQL})),
r as (select event_id, max(case lower(trim(severity)) when 'low' then 1 when 'medium' then 2
  when 'high' then 3 when 'critical' then 4 else 0 end) as top, count(*) as findings
  from f where event_id is not null group by event_id)
select event_id, case when top >= 3 then (case top when 4 then 'critical' else 'high' end) else 'info' end
  as severity, top >= 3 as response_needed, findings from r
"""


# ---------------------------------------------------------------- detector runs

def sigma_alerts(spark: SparkSession, base: str) -> DataFrame:
    hits = F.size(rules.sigma_hits(SIGMA_RULES, event_fields())) > 0
    found = rules.match_sigma_rules(events.with_raw(tables.events(spark, base, hits)), SIGMA_RULES,
                                    event_fields())
    return (found.withColumn("threat_type", F.lit("sigma_rule_match"))
                 .withColumn("rule_name", F.col("title")).withColumn("severity", F.col("level")))


def correlation_alerts(spark: SparkSession, base: str) -> DataFrame:
    columns = ["ts", "event_id", "source", "event_type", "raw_event", "rule_name", "severity"]
    found = [f(spark, base).select(columns) for f in (
        events.brute_force_alerts, events.escalation_alerts, events.exfiltration_alerts)]
    return reduce(DataFrame.unionByName, found).withColumn("threat_type", F.lit("correlation"))


def anomaly_alerts(spark: SparkSession, base: str) -> DataFrame:
    from nightjar.plans import models

    none = F.lit(None).cast("string")
    return models.activity_anomalies(spark, base).filter("anomaly").select(
        F.col("bucket_start").alias("ts"), "severity", F.lit("anomaly").alias("threat_type"),
        *[none.alias(c) for c in ("event_id", "source", "event_type", "raw_event", "rule_name")])


DETECTORS = {"sigma_detector": sigma_alerts, "correlation_engine": correlation_alerts,
             "anomaly_detector": anomaly_alerts}
ENABLED = {"sigma_detector": True, "correlation_engine": True, "anomaly_detector": True,
           "behavior_detector": True}


def run_detectors(spark: SparkSession, base: str, enabled: Mapping[str, bool] = ENABLED,
                  path: str | None = None) -> DataFrame:
    """Alerts of all enabled detectors in one table; names without a detector are logged.

    The alerts are also added to the alert table at ``path``, or in the work folder, unless
    an earlier run stored them already.
    """
    wanted = [name for name, on in enabled.items() if on]
    unknown = [name for name in wanted if name not in DETECTORS]
    if unknown:
        logging.getLogger(__name__).warning("no such detector: %s", ", ".join(unknown))
    path = path or table_dir(spark, base, "detector_alerts")
    columns = """detector string, threat_type string, rule_name string, severity string,
        severity_level int, description string, ts timestamp, event_id string,
        event_source string, event_type string, raw_event string"""
    alerts = spark.createDataFrame([], columns)
    for name in wanted:
        if name in DETECTORS:
            alerts = alerts.unionByName(DETECTORS[name](spark, base).select(
                F.lit(name).alias("detector"), "threat_type", "rule_name", "severity",
                severity_rank(norm("severity")).cast("int").alias("severity_level"),
                F.concat_ws(" ", F.lit("Alert of"), F.coalesce("rule_name", F.lit("unusual activity")),
                            F.lit("at"), F.col("ts").cast("string")).alias("description"),
                "ts", "event_id", F.col("source").alias("event_source"), "event_type", "raw_event"))
    alerts = alerts.checkpoint()
    key = F.sha2(F.to_json(F.struct(*alerts.columns)), 256)
    new, earlier = alerts.withColumn("alert_key", key), sinks.stored(spark, path)
    if earlier is not None:
        new = new.join(earlier.select("alert_key"), "alert_key", "left_anti")
    sinks.append_table(new, path)
    return alerts


# ---------------------------------------------------------------- threat intelligence

URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@]+)"


def observable_items() -> Column:
    """Addresses and the URL domain of an event as an array of (kind, value), some of them null."""
    domain = F.regexp_extract(F.get_json_object("data", "$.url"), URL_HOST, 1)

    def item(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), norm(value).alias("value"))

    return F.array(item("ip", F.col("source_ip")), item("ip", F.col("destination_ip")),
                   item("domain", F.when(domain != "", domain)))


def observables(events: DataFrame) -> DataFrame:
    """(event_id, kind, value) for addresses and URL domains of each event."""
    obs = events.select("event_id", F.explode(observable_items()).alias("o"))
    return obs.select("event_id", "o.kind", "o.value").filter("value is not null").distinct()


def indicator_matches(events: DataFrame, feed: DataFrame) -> DataFrame:
    ind = (feed.select(F.lower(F.trim("indicator")).alias("value"), "kind",
                       severity_rank(norm("severity")).alias("_rank"))
               .groupBy("value", "kind").agg(F.max("_rank").alias("_rank")))
    obs = observables(events.filter(F.col("event_id").isNotNull()))
    hits = obs.join(ind, ["value", "kind"])
    return hits.select("event_id", F.col("value").alias("indicator"), "kind",
                       severity_of_rank("_rank").alias("severity"))


def match_indicators(spark: SparkSession, base: str) -> DataFrame:
    return indicator_matches(tables.read(spark, base, "sec_events"),
                             tables.read(spark, base, "intel_indicators"))


MATCH_INDICATORS_SQL = r"""
with o as (
  select distinct event_id, kind, lower(trim(value)) as value from (
    select event_id, 'ip' as kind, source_ip as value from sec_events
    union all select event_id, 'ip', destination_ip from sec_events
    union all select event_id, 'domain', nullif(regexp_extract(
      case when json_valid(data) then json_extract_string(data, '$.url') end,
      '^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#@]+)', 1), '') from sec_events)
  where event_id is not null and value is not null),
i as (select lower(trim(indicator)) as value, kind, max(case lower(trim(severity)) when 'low' then 1
  when 'medium' then 2 when 'high' then 3 when 'critical' then 4 else 0 end) as r
  from intel_indicators group by all)
select o.event_id, o.value as indicator, o.kind,
  case i.r when 4 then 'critical' when 3 then 'high' when 2 then 'medium' when 1 then 'low' end as severity
from o join i using (value, kind)
"""


def max_indicator_severity(spark: SparkSession, base: str) -> DataFrame:
    ev = tables.read(spark, base, "sec_events")
    ids = ev.filter(F.col("event_id").isNotNull()).select("event_id").distinct()
    hits = indicator_matches(ev, tables.read(spark, base, "intel_indicators"))
    top = hits.groupBy("event_id").agg(F.max(severity_rank("severity")).alias("_r"))
    out = ids.join(top, "event_id", "left")
    return out.select("event_id", F.coalesce(F.when(F.col("_r") >= 1, severity_of_rank("_r")),
                                             F.lit("low")).alias("severity"))


MAX_INDICATOR_SEVERITY_SQL = f"""
with m as ({MATCH_INDICATORS_SQL}),
t as (select event_id, max(case severity when 'low' then 1 when 'medium' then 2 when 'high' then 3
  when 'critical' then 4 else 0 end) as r from m group by event_id)
select e.event_id, case when t.r = 4 then 'critical' when t.r = 3 then 'high' when t.r = 2 then 'medium'
  else 'low' end as severity
from (select distinct event_id from sec_events where event_id is not null) e left join t using (event_id)
"""


def merge_feed(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Every update row, plus current rows whose key no update carries."""
    key = [F.lower(F.trim("indicator")).alias("_k"), F.col("kind").alias("_kind")]
    upd_keys = updates.select(*key).distinct()
    kept = current.join(upd_keys, (F.lower(F.trim(current["indicator"])) == upd_keys["_k"])
                        & (current["kind"] == upd_keys["_kind"]), "left_anti")
    return kept.unionByName(updates)


def merge_indicator_feed(spark: SparkSession, base: str, split_at: str = "2024-03-01 00:00:00",
                         path: str | None = None) -> DataFrame:
    """Merge entries added from ``split_at`` on into the current feed and store the result.

    The current feed is the one stored at ``path``, or in the work folder, by the last run; the
    first run starts from the older entries.
    """
    path = path or table_dir(spark, base, "indicator_feed")
    feed = tables.read(spark, base, "intel_indicators").select(
        "indicator", "kind", "feed", "severity", "added_at")
    cut = F.to_timestamp(F.lit(split_at))
    current = sinks.stored(spark, path)
    if current is None:
        current = feed.filter(F.col("added_at") < cut)
    # Written out first, as the plan reads the files that are about to be replaced.
    merged = merge_feed(current, feed.filter(F.col("added_at") >= cut)).checkpoint()
    merged.write.mode("overwrite").parquet(path)
    return merged


MERGE_INDICATOR_FEED_SQL = """
with c as (select indicator, kind, feed, severity, added_at from intel_indicators
           where added_at < timestamptz '2024-03-01 00:00:00+00'),
u as (select indicator, kind, feed, severity, added_at from intel_indicators
      where added_at >= timestamptz '2024-03-01 00:00:00+00')
select * from u
union all
select * from c where not exists (select 1 from u where lower(trim(u.indicator)) = lower(trim(c.indicator))
  and u.kind = c.kind)
"""


# ---------------------------------------------------------------- responses and delivery

def plan_actions(alerts: DataFrame, brute_sources: DataFrame, expiry_s: int = 3600) -> DataFrame:
    """Distinct (action, target) rows; block actions expire after ``expiry_s`` seconds."""
    severe = alerts.filter(F.col("severity").isin("high", "critical"))
    acts = (severe.select(F.lit("block_ip").alias("action"), F.col("source_ip").alias("target"))
            .unionByName(severe.select(F.lit("quarantine_host").alias("action"),
                                       F.col("host").alias("target")))
            .unionByName(brute_sources.select(F.lit("block_ip").alias("action"),
                                              F.col("source_ip").alias("target")))
            .unionByName(brute_sources.select(F.lit("add_to_watchlist").alias("action"),
                                              F.col("source_ip").alias("target"))))
    return (acts.filter(F.col("target").isNotNull()).distinct()
                .withColumn("expires_after_s",
                            F.when(F.col("action") == "block_ip", F.lit(expiry_s)).cast("int")))


def plan_responses(spark: SparkSession, base: str) -> DataFrame:
    # Repeated events plan the same actions, which are made distinct at the end.
    alerts = events.alerts_from_events(tables.read(spark, base, "sec_events"))
    sources = events.brute_force_alerts(spark, base).select("source_ip").distinct()
    return plan_actions(alerts, sources)


def archive_events_daily(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Archive distinct raw events by UTC day; returns per-day counts of the stored rows."""
    path = events.archive_events(spark, base, path)
    stored = spark.read.parquet(path).withColumn("day", F.col("day").cast("date"))
    late = F.unix_micros("received_at") - F.unix_micros("ts") > 3_600_000_000
    return stored.groupBy("day").agg(F.count(F.lit(1)).alias("events"),
                                     F.count_if(F.coalesce(late, F.lit(False))).alias("late"))


ARCHIVE_EVENTS_DAILY_SQL = """
select cast(timezone('UTC', ts) as date) as day, count(*) as events,
  count(*) filter (where received_at - ts > interval 1 hour) as late
from (select distinct * from sec_events) group by 1
"""


def unify(spark: SparkSession, base: str) -> DataFrame:
    found = [canonical.from_events(tables.events(spark, base)),
             canonical.from_windows_records(tables.windows_records(spark, base)),
             canonical.from_log_lines(tables.read(spark, base, "log_lines"))]
    return reduce(DataFrame.unionByName, found).drop("row_key")


def unify_events(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The canonical event table, also stored by event date at ``path`` or in the work folder.

    A rerun replaces the same days.
    """
    path = path or table_dir(spark, base, "unified_events")
    sinks.write_time_partitioned(unify(spark, base), path, "ts", "day")
    return spark.read.parquet(path).drop("day")


def publish_topics(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Alerts, network records and planned block and quarantine actions as topic records."""
    from nightjar.plans import network

    alerts = events.severe_alerts(spark, base)
    net = network.ingest_packets(spark, base)
    actions = plan_responses(spark, base)
    topic_of = F.when(F.col("action") == "block_ip", "block").when(
        F.col("action") == "quarantine_host", "quarantine").otherwise("notification")
    recs = (sinks.to_topics(alerts, F.lit("alerts"))
            .unionByName(sinks.to_topics(net, F.lit("network")))
            .unionByName(actions.select(topic_of.alias("topic"),
                                        F.to_json(F.struct("action", "target", "expires_after_s"))
                                        .alias("value"))))
    if path:
        sinks.publish(recs, path)
    return recs


# Advice per finding: (finding_type, finding) -> lines. Written for this library.
PLAYBOOK = {
    ("threat", "BRUTE_FORCE"): [
        "Lock or rate-limit the targeted accounts",
        "Block the attacking source addresses at the perimeter",
        "Require multi-factor authentication for remote logins"],
    ("threat", "PRIVILEGE_ESCALATION"): [
        "Review recent group and role membership changes",
        "Revoke privileges granted outside change control",
        "Audit administrative actions of the accounts involved"],
    ("threat", "SYSTEM_ABUSE"): [
        "Inspect recently started processes on the affected hosts",
        "Scan the hosts for malware with current signatures",
        "Restrict execution to approved software"],
    ("behaviour", "exfiltration"): [
        "Inspect outbound transfers of the host for sensitive data",
        "Restrict outbound traffic to approved destinations",
        "Preserve network captures for the investigation"],
    ("behaviour", "mining"): [
        "Terminate unknown high-CPU processes",
        "Block connections to mining pool ports",
        "Reimage the host if the miner returns"],
    ("behaviour", "lateral_movement"): [
        "Segment the host from internal file-sharing services",
        "Reset credentials used from the host",
        "Review remote service creation on peer hosts"],
    ("web_attack", "traversal"): [
        "Normalise and validate request paths on the server",
        "Run the web service without access outside its root",
        "Review files served in response to the requests"],
    ("web_attack", "sql_injection"): [
        "Use parameterised queries in the affected application",
        "Review database logs for unexpected statements",
        "Enable a web application firewall rule set for injection"],
    ("web_attack", "xss"): [
        "Encode output and validate input in the affected pages",
        "Set a restrictive content security policy",
        "Review stored content for injected scripts"],
    ("web_attack", "shell"): [
        "Remove shell execution paths from request handlers",
        "Check the server for web shells and new files",
        "Run the web service with least privilege"],
    ("behaviour_score", "above_2"): [
        "Isolate hosts that show several behaviour patterns at once"],
    ("behaviour_score", "above_1"): [
        "Review hosts that show more than one behaviour finding"],
}


def recommend_actions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct advice lines for the threat, behaviour and web-attack findings of a run."""
    from nightjar.operators.cases import recommend
    from nightjar.plans import hosts, logs, models

    threats = events.threat_patterns(spark, base).select(
        F.lit("threat").alias("finding_type"), F.col("pattern").alias("finding"))
    behaviour = hosts.behavior_patterns(spark, base).select(
        F.lit("behaviour").alias("finding_type"), F.col("pattern").alias("finding"))
    web = logs.detect_web_attacks(spark, base).select(
        F.lit("web_attack").alias("finding_type"), F.explode("categories").alias("finding"))
    top = models.score_behavior(spark, base).agg(F.max("score").alias("top"))
    score = top.select(F.lit("behaviour_score").alias("finding_type"),
                       F.when(F.col("top") > 2, "above_2").when(F.col("top") > 1, "above_1")
                       .alias("finding")).filter(F.col("finding").isNotNull())
    findings = threats.unionByName(behaviour).unionByName(web).unionByName(score)
    playbook = spark.createDataFrame(
        [(t, f, line) for (t, f), lines in PLAYBOOK.items() for line in lines],
        "finding_type string, finding string, advice string")
    # The playbook is a fixed literal of a few dozen lines, so it is broadcast.
    return recommend(findings, F.broadcast(playbook))


PLAN_RESPONSES_SQL = """
with e as (select distinct * from sec_events),
a as (select source_ip, host from e where lower(trim(severity)) in ('high', 'critical')),
b as (""" + BRUTE_FORCE_FREQUENCY_SQL + """),
bs as (select distinct f.source_ip from b join (select distinct * from sec_events where ts is not null) f
       on f.event_id = b.event_id and f.ts = b.ts where f.source_ip is not null),
acts as (select 'block_ip' as action, source_ip as target from a
  union select 'quarantine_host', host from a
  union select 'block_ip', source_ip from bs
  union select 'add_to_watchlist', source_ip from bs)
select distinct action, target, case when action = 'block_ip' then 3600 end::integer as expires_after_s
from acts where target is not null
"""
