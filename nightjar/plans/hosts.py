"""Analyses over host samples, process snapshots and file and registry checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.operators import cases, correlate, rules
from nightjar.operators.snapshots import snapshot_diff


def _samples(spark: SparkSession, base: str) -> DataFrame:
    return tables.host_samples(spark, base)


def _clamp(c: Column) -> Column:
    return F.least(F.lit(100.0), F.greatest(F.lit(0.0), c))


def health_of(samples: DataFrame) -> DataFrame:
    cpu = _clamp(F.coalesce(F.col("cpu_percent"), F.lit(0.0)))
    mem = _clamp(F.coalesce(F.col("memory_percent"), F.lit(0.0)))
    disk = _clamp(F.coalesce(F.array_max(F.map_values("disk_percent")), F.lit(0.0)))
    health = F.round(100 - (cpu + mem + disk) / 3, 2)
    band = (F.when(F.col("health") >= 90, "excellent").when(F.col("health") >= 70, "good")
             .when(F.col("health") >= 50, "fair").otherwise("poor"))
    return (samples.withColumn("health", health).withColumn("band", band)
                   .withColumn("network_kb", (F.col("bytes_sent") + F.col("bytes_recv")) / 1024.0))


def host_health(spark: SparkSession, base: str) -> DataFrame:
    return health_of(_samples(spark, base)).select("host", "ts", "health", "band", "network_kb")


HOST_HEALTH_SQL = """
with s as (select distinct on (host, ts) * from host_samples),
h as (select host, ts, round(100 - (
    least(100, greatest(0, coalesce(cpu_percent, 0)))
  + least(100, greatest(0, coalesce(memory_percent, 0)))
  + least(100, greatest(0, coalesce(list_max(map_values(disk_percent)), 0)))) / 3, 2) as health,
  (bytes_sent + bytes_recv) / 1024.0 as network_kb from s)
select host, ts, health, case when health >= 90 then 'excellent' when health >= 70 then 'good'
  when health >= 50 then 'fair' else 'poor' end as band, network_kb from h
"""


def host_status(spark: SparkSession, base: str) -> DataFrame:
    return rules.host_status(_samples(spark, base)).select("host", "ts", "status", "issues")


def metric_thresholds(spark: SparkSession, base: str, cpu: float = 90, memory: float = 85,
                      traffic: float = 1_000_000) -> DataFrame:
    s = tables.read(spark, base, "host_samples")
    return rules.over_limits(s, ["host", "ts"], [
        ("cpu", F.col("cpu_percent"), cpu), ("memory", F.col("memory_percent"), memory),
        ("traffic", F.col("bytes_sent") + F.col("bytes_recv"), traffic)])


METRIC_THRESHOLDS_SQL = """
select host, ts, 'cpu' as metric, cpu_percent as value, 90.0::double as threshold from host_samples where cpu_percent > 90
union all
select host, ts, 'memory', memory_percent, 85.0::double from host_samples where memory_percent > 85
union all
select host, ts, 'traffic', cast(bytes_sent + bytes_recv as double), 1000000.0::double from host_samples
where bytes_sent + bytes_recv > 1000000
"""


def baseline_deviation(spark: SparkSession, base: str, share: float = 0.2) -> DataFrame:
    """Metrics of later samples that moved more than ``share`` from the host's first sample."""
    s = _samples(spark, base).withColumn("traffic", (F.col("bytes_sent") + F.col("bytes_recv")).cast("double"))
    metrics = ["cpu_percent", "memory_percent", "traffic"]
    first = s.groupBy("host").agg(F.min_by(F.struct("ts", *metrics), "ts").alias("b"))
    joined = s.join(first, "host").filter(F.col("ts") > F.col("b.ts"))
    items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                               F.col("b." + m).cast("double").alias("base")) for m in metrics])
    out = joined.select("host", "ts", F.explode(items).alias("m")).select("host", "ts", "m.*")
    out = out.withColumn("deviation", F.abs(F.col("value") - F.col("base")))
    return out.filter(F.col("deviation") > share * F.col("base"))


BASELINE_DEVIATION_SQL = """
with s as (select distinct on (host, ts) *, cast(bytes_sent + bytes_recv as double) as traffic from host_samples),
b as (select distinct on (host) host, ts bts, cpu_percent bc, memory_percent bm, traffic bt from s order by host, ts),
j as (select s.*, b.* from s join b using (host) where s.ts > b.bts),
m as (select host, ts, 'cpu_percent' as metric, cpu_percent as value, bc as base from j
      union all select host, ts, 'memory_percent', memory_percent, bm from j
      union all select host, ts, 'traffic', traffic, bt from j)
select *, abs(value - base) as deviation from m where abs(value - base) > 0.2 * base
"""


def behavior_patterns(spark: SparkSession, base: str) -> DataFrame:
    return rules.behavior_patterns(_samples(spark, base)).select("host", "ts", "pattern", "severity")


BEHAVIOR_PATTERNS_SQL = """
with s as (select distinct on (host, ts) * from host_samples)
select host, ts, 'exfiltration' as pattern, 'critical' as severity from s
  where bytes_sent > 1000000 and list_has_any(destination_ports, [21, 22, 443, 8080])
union all select host, ts, 'mining', 'high' from s
  where cpu_percent > 90 and list_has_any(destination_ports, [3333, 8332, 8333])
union all select host, ts, 'lateral_movement', 'critical' from s
  where internal_connections > 10 and list_has_any(destination_ports, [135, 139, 445])
"""


def metric_spikes(spark: SparkSession, base: str) -> DataFrame:
    return correlate.metric_spikes(_samples(spark, base))


METRIC_SPIKES_SQL = """
with s as (select distinct on (host, ts) * from host_samples),
l as (select host, ts, cpu_percent - lag(cpu_percent) over w as dc,
  memory_percent - lag(memory_percent) over w as dm,
  cast(bytes_sent - lag(bytes_sent) over w as double) as ds
  from s window w as (partition by host order by ts))
select host, ts, 'cpu_spike' as finding, dc as change, 'medium' as severity from l where abs(dc) > 50
union all select host, ts, 'memory_spike', dm, 'medium' from l where abs(dm) > 30
union all select host, ts, 'traffic_spike', ds, 'high' from l where ds > 1000000
"""


def counter_rates(spark: SparkSession, base: str) -> DataFrame:
    return correlate.counter_rates(_samples(spark, base))


COUNTER_RATES_SQL = """
with s as (select distinct on (host, ts) * from host_samples),
l as (select host, ts, (epoch_us(ts) - epoch_us(lag(ts) over w)) / 1e6 as el,
  bytes_sent - lag(bytes_sent) over w as bs, bytes_recv - lag(bytes_recv) over w as br,
  packets_sent - lag(packets_sent) over w as ps, packets_recv - lag(packets_recv) over w as pr
  from s window w as (partition by host order by ts)),
r as (select host, ts, 'bytes_sent' as counter, bs / el as rate, 1e6 as lim from l where bs >= 0 and el > 0
  union all select host, ts, 'bytes_recv', br / el, 1e6 from l where br >= 0 and el > 0
  union all select host, ts, 'packets_sent', ps / el, 1000 from l where ps >= 0 and el > 0
  union all select host, ts, 'packets_recv', pr / el, 1000 from l where pr >= 0 and el > 0)
select host, ts, counter, rate, rate > lim as flagged from r
"""


def counter_increase(spark: SparkSession, base: str) -> DataFrame:
    return correlate.counter_increase(_samples(spark, base))


COUNTER_INCREASE_SQL = """
with s as (select distinct on (host, ts) host, ts, bytes_recv from host_samples),
d as (select host, ts, case when lag(bytes_recv) over w is null then 0
  when bytes_recv < lag(bytes_recv) over w then bytes_recv else bytes_recv - lag(bytes_recv) over w end as delta
  from s window w as (partition by host order by ts))
select a.host, a.ts, cast(sum(b.delta) as bigint) as increase, sum(b.delta) / 300.0 as rate
from d a join d b on a.host = b.host and b.ts <= a.ts and b.ts > a.ts - interval 300 second
group by a.host, a.ts
"""


def network_health_alerts(spark: SparkSession, base: str, max_connections: int = 1000) -> DataFrame:
    s = _samples(spark, base)
    first = s.groupBy("host").agg(F.min_by("interfaces_up", "ts").alias("baseline"))
    j = s.join(first, "host")
    down = F.array_except(F.array_distinct("baseline"), F.col("interfaces_up"))
    items = F.concat(
        F.array(F.when(F.col("connection_count") > max_connections,
                       F.struct(F.lit("HIGH_CONNECTION_COUNT").alias("alert"),
                                F.lit(None).cast("string").alias("detail"))),
                F.when((F.col("errin") > 0) | (F.col("errout") > 0),
                       F.struct(F.lit("NETWORK_ERRORS").alias("alert"),
                                F.lit(None).cast("string").alias("detail")))),
        F.transform(down, lambda i: F.struct(F.lit("INTERFACE_DOWN").alias("alert"), i.alias("detail"))))
    return (j.select("host", "ts", F.explode(F.array_compact(items)).alias("a"))
             .select("host", "ts", "a.alert", "a.detail"))


NETWORK_HEALTH_ALERTS_SQL = """
with s as (select distinct on (host, ts) * from host_samples),
b as (select distinct on (host) host, interfaces_up as baseline from s order by host, ts),
j as (select s.*, b.baseline from s join b using (host))
select host, ts, 'HIGH_CONNECTION_COUNT' as alert, null::varchar as detail from j where connection_count > 1000
union all select host, ts, 'NETWORK_ERRORS', null from j where errin > 0 or errout > 0
union all select host, ts, 'INTERFACE_DOWN', i from (select host, ts, interfaces_up,
  unnest(list_distinct(baseline)) as i from j) where not list_contains(interfaces_up, i)
"""


def sustained_breach(spark: SparkSession, base: str, limit: float = 70.0,
                     hold_s: int = 300) -> DataFrame:
    h = health_of(_samples(spark, base))
    runs = correlate.sustained_runs(h, ["host"], F.col("health") < limit, hold_s * 1_000_000, "warning")
    return runs.select("host", "run_start", "run_end", "samples", "severity")


def snapshot_asof(samples: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each sample, the time of the host's latest snapshot not after it.

    Samples and snapshot times are merged per host in time order and the last
    snapshot time is carried forward; no pairs are formed.
    """
    marks = snapshots.select("host", F.col("ts").alias("snap_ts")).distinct()
    merged = (samples.select("host", "ts", F.lit(None).cast("timestamp").alias("snap_ts"),
                             F.lit(1).alias("_kind"))
                     .unionByName(marks.select("host", F.col("snap_ts").alias("ts"), "snap_ts",
                                               F.lit(0).alias("_kind"))))
    w = (Window.partitionBy("host").orderBy("ts", "_kind")
               .rowsBetween(Window.unboundedPreceding, 0))
    carried = merged.withColumn("snap_ts", F.last("snap_ts", ignorenulls=True).over(w))
    return carried.filter(F.col("_kind") == 1).drop("_kind").distinct()


def top_names(procs: DataFrame, metric: str, n: int = 5) -> DataFrame:
    """Names of the ``n`` processes with the highest metric per snapshot, in rank order."""
    w = Window.partitionBy("host", "ts").orderBy(F.col(metric).desc_nulls_last(), "pid")
    ranked = procs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return ranked.groupBy("host", "ts").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "name"))), lambda x: x["name"])
        .alias("top_" + metric))


def host_resource_alerts(spark: SparkSession, base: str, limit: float = 90.0) -> DataFrame:
    s = _samples(spark, base)
    procs = tables.read(spark, base, "processes")
    cpu = F.col("cpu_percent") > limit
    mem = F.col("memory_percent") > limit
    empty = F.array().cast("array<string>")
    items = F.concat(
        F.array(F.when(cpu, F.struct(F.lit("HIGH_CPU_USAGE").alias("alert_type"),
                                     F.lit(None).cast("string").alias("mount"),
                                     F.col("cpu_percent").alias("value"))),
                F.when(mem, F.struct(F.lit("HIGH_MEMORY_USAGE").alias("alert_type"),
                                     F.lit(None).cast("string").alias("mount"),
                                     F.col("memory_percent").alias("value")))),
        F.transform(F.filter(F.map_entries("disk_percent"), lambda e: e["value"] > limit),
                    lambda e: F.struct(F.lit("HIGH_DISK_USAGE").alias("alert_type"),
                                       e["key"].alias("mount"), e["value"].alias("value"))))
    alerts = (s.select("host", "ts", F.explode(F.array_compact(items)).alias("a"))
               .select("host", "ts", "a.*"))
    need = alerts.filter(F.col("alert_type") != "HIGH_DISK_USAGE").select("host", "ts").distinct()
    asof = snapshot_asof(need, procs)
    tops = (top_names(procs, "cpu_percent").join(top_names(procs, "memory_percent"), ["host", "ts"])
            .withColumnRenamed("ts", "snap_ts"))
    lookup = asof.join(tops, ["host", "snap_ts"], "left").drop("snap_ts")
    out = alerts.join(lookup, ["host", "ts"], "left")
    top = (F.when(F.col("alert_type") == "HIGH_CPU_USAGE", F.coalesce("top_cpu_percent", empty))
            .when(F.col("alert_type") == "HIGH_MEMORY_USAGE", F.coalesce("top_memory_percent", empty))
            .otherwise(empty))
    return out.select("host", "ts", "alert_type", "mount", "value", top.alias("top_processes"))


# ---------------------------------------------------------------- processes

def _procs(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "processes")


def process_resource_alerts(spark: SparkSession, base: str, cpu: float = 90, memory: float = 90) -> DataFrame:
    p = _procs(spark, base)
    out = rules.over_limits(p, ["host", "ts", "pid", "name"], [
        ("cpu", F.col("cpu_percent"), cpu), ("memory", F.col("memory_percent"), memory)],
        name="resource", null_as_zero=True)
    return out.drop("threshold")


PROCESS_RESOURCE_ALERTS_SQL = """
select host, ts, pid, name, 'cpu' as resource, coalesce(cpu_percent, 0) as value from processes
where coalesce(cpu_percent, 0) > 90
union all
select host, ts, pid, name, 'memory', coalesce(memory_percent, 0) from processes
where coalesce(memory_percent, 0) > 90
"""


def suspicious_processes(spark: SparkSession, base: str) -> DataFrame:
    return rules.suspicious_process_reasons(_procs(spark, base)).select(
        "host", "ts", "pid", "name", "reasons")


SUSPICIOUS_PROCESSES_SQL = """
with r as (select host, ts, pid, name, list_filter([
  case when contains(lower(username), 'system') then 'system_user' end,
  case when regexp_matches(lower(name), 'mimikatz|psexec|netcat|powersploit|metasploit|meterpreter|empire')
    then 'tool_name' end,
  case when regexp_matches(lower(array_to_string(cmdline, ' ')),
    '-encode|bypass|downloadstring|hidden|secretsdump|hashdump') then 'command_line' end],
  lambda x: x is not null) as reasons from processes)
select * from r where len(reasons) > 0
"""


def triage_processes(spark: SparkSession, base: str) -> DataFrame:
    return rules.triage_process_flags(_procs(spark, base)).select("host", "ts", "pid", "name", "flags")


TRIAGE_PROCESSES_SQL = """
with r as (select host, ts, pid, name, list_filter([
  case when lower(name) in ('mimikatz.exe', 'psexec.exe', 'nc', 'xmrig') then 'denylisted' end,
  case when cpu_percent > 50 then 'high_cpu' end,
  case when memory_percent > 50 then 'high_memory' end,
  case when epoch_us(ts) - epoch_us(create_time) < 300000000 then 'new' end],
  lambda x: x is not null) as flags from processes)
select * from r where len(flags) > 0
"""


def top_processes(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    p = _procs(spark, base)
    w = Window.partitionBy("host", "ts").orderBy(F.col("cpu_percent").desc_nulls_last(), "pid",
                                                 "name")
    return (p.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
             .select("host", "ts", F.col("rank").cast("int"), "pid", "name", "cpu_percent"))


TOP_PROCESSES_SQL = """
select * from (select host, ts, cast(row_number() over (partition by host, ts
  order by cpu_percent desc nulls last, pid, name) as integer) as rank, pid, name, cpu_percent
  from processes) where rank <= 5
"""


def memory_growth(spark: SparkSession, base: str) -> DataFrame:
    return correlate.memory_growth(_procs(spark, base).distinct())


MEMORY_GROWTH_SQL = """
with p as (select distinct * from processes),
l as (select host, pid, name, ts, memory_percent,
  lag(memory_percent) over (partition by host, pid, name order by ts) as previous from p)
select * from l where memory_percent > 1.5 * previous
"""


def process_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    p = _procs(spark, base).select("host", "ts", "pid", "name").distinct()
    diff = snapshot_diff(p, ["host"], ["pid", "name"], [])
    change = F.when(F.col("change") == "ADDED", "created").otherwise("removed")
    return (diff.filter(F.col("change") != "MODIFIED")
                .select("host", "ts", "pid", "name", change.alias("change")))


PROCESS_SNAPSHOT_DIFF_SQL = """
with p as (select distinct host, ts, pid, name from processes),
s as (select distinct host, ts from p),
o as (select host, ts, lag(ts) over (partition by host order by ts) as prev from s)
select o.host, o.ts, c.pid, c.name, 'created' as change
from o join p c on c.host = o.host and c.ts = o.ts
where o.prev is not null and not exists (select 1 from p b where b.host = o.host and b.ts = o.prev
  and b.pid is not distinct from c.pid and b.name is not distinct from c.name)
union all
select o.host, o.ts, b.pid, b.name, 'removed'
from o join p b on b.host = o.host and b.ts = o.prev
where not exists (select 1 from p c where c.host = o.host and c.ts = o.ts
  and b.pid is not distinct from c.pid and b.name is not distinct from c.name)
"""


# ---------------------------------------------------------------- file and registry drift

def registry_diff(spark: SparkSession, base: str) -> DataFrame:
    r = tables.read(spark, base, "registry_snapshots")
    diff = snapshot_diff(r, ["host"], ["key", "name"], ["value", "type"])
    return diff.select("host", "ts", "key", "name",
                       F.concat(F.lit("REGISTRY_VALUE_"), F.col("change")).alias("change"),
                       F.col("before_value").alias("old_value"), F.col("after_value").alias("new_value"))


REGISTRY_DIFF_SQL = """
with r as (select distinct * from registry_snapshots),
s as (select distinct host, ts from r),
o as (select host, ts, lag(ts) over (partition by host order by ts) as prev from s),
c as (select o.host, o.ts, o.prev, r.key, r.name, r.value, r.type from o join r using (host, ts)
      where o.prev is not null),
b as (select o.host, o.ts, r.key, r.name, r.value, r.type from o join r on r.host = o.host and r.ts = o.prev)
select coalesce(c.host, b.host) as host, coalesce(c.ts, b.ts) as ts, coalesce(c.key, b.key) as key,
  coalesce(c.name, b.name) as name,
  case when b.key is null then 'REGISTRY_VALUE_ADDED' when c.key is null then 'REGISTRY_VALUE_DELETED'
    else 'REGISTRY_VALUE_MODIFIED' end as change, b.value as old_value, c.value as new_value
from c full join b on c.host = b.host and c.ts = b.ts and c.key = b.key and c.name = b.name
where b.key is null or c.key is null or c.value is distinct from b.value or c.type <> b.type
"""


def file_integrity(spark: SparkSession, base: str) -> DataFrame:
    f = tables.read(spark, base, "file_snapshots").dropDuplicates(["host", "path", "ts"])
    w = Window.partitionBy("host", "path").orderBy("ts")
    prev = {c: F.lag(c).over(w) for c in ["ts", "sha256", "size", "mtime", "mode"]}
    content = ~F.col("sha256").eqNullSafe(prev["sha256"])
    meta = ((F.col("size") != prev["size"]) | (F.col("mtime") != prev["mtime"])
            | (F.col("mode") != prev["mode"]))
    changes = F.array_compact(F.array(F.when(content, F.lit("content")),
                                      F.when(meta, F.lit("metadata"))))
    out = f.withColumn("_first", prev["ts"].isNull()).withColumn("_c", changes)
    return (out.filter(~F.col("_first"))
               .select("host", "path", "ts", F.explode("_c").alias("change")))


FILE_INTEGRITY_SQL = """
with f as (select distinct on (host, path, ts) * from file_snapshots),
l as (select *, lag(ts) over w pts, lag(sha256) over w psha, lag(size) over w psize,
  lag(mtime) over w pmtime, lag(mode) over w pmode from f window w as (partition by host, path order by ts))
select host, path, ts, 'content' as change from l where pts is not null and sha256 is distinct from psha
union all
select host, path, ts, 'metadata' from l where pts is not null
  and (size <> psize or mtime <> pmtime or mode <> pmode)
"""


def classify_file_events(spark: SparkSession, base: str) -> DataFrame:
    """Files created, modified or deleted since the host's previous check, with warnings.

    Temporary files and logs are left out after the comparison, so a check that holds
    nothing else still counts as one.
    """
    f = tables.read(spark, base, "file_snapshots").dropDuplicates(["host", "path", "ts"])
    diff = snapshot_diff(f, ["host"], ["path"], ["sha256", "size", "mtime", "mode"])
    path, low = F.col("path"), F.lower("path")
    action = (F.when(F.col("change") == "ADDED", "created")
               .when(F.col("change") == "DELETED", "deleted").otherwise("modified"))
    warnings = [("SUSPICIOUS_FILE_CREATED", low.rlike(r"\.(exe|dll|sys|bat|ps1)\z")),
                ("HIDDEN_FILE_ACTIVITY", path.rlike(r"(^|[/\\])\.[^/\\]*\z")),
                ("SYSTEM_DIRECTORY_ACTIVITY", low.rlike("windows|system32|syswow64"))]
    findings = F.array_compact(F.array(
        F.struct(F.concat(F.lit("FILE_"), F.upper("action")).alias("finding"),
                 F.lit("info").alias("severity")),
        *[F.when(met, F.struct(F.lit(name).alias("finding"), F.lit("warning").alias("severity")))
          for name, met in warnings]))
    return (diff.filter(~path.endswith(".tmp") & ~path.endswith(".log")).withColumn("action", action)
                .select("host", "ts", "path", "action", F.explode(findings).alias("_f"))
                .select("host", "ts", "path", "action", "_f.finding", "_f.severity"))


CLASSIFY_FILE_EVENTS_SQL = r"""
with f as (select distinct on (host, path, ts) * from file_snapshots),
o as (select host, ts, lag(ts) over (partition by host order by ts) as prev
      from (select distinct host, ts from f)),
c as (select f.*, o.prev from f join o using (host, ts) where o.prev is not null),
b as (select o.ts as next_ts, f.* from f join o on f.host = o.host and f.ts = o.prev),
e as (
  select c.host, c.ts, c.path, case when b.path is null then 'created' else 'modified' end as action
  from c left join b on b.host = c.host and b.next_ts = c.ts and b.path = c.path
  where b.path is null or c.sha256 is distinct from b.sha256 or c.size <> b.size
    or c.mtime <> b.mtime or c.mode <> b.mode
  union all
  select host, next_ts, path, 'deleted' from b
  where not exists (select 1 from c where c.host = b.host and c.ts = b.next_ts and c.path = b.path)),
k as (select * from e where not ends_with(path, '.tmp') and not ends_with(path, '.log'))
select *, 'FILE_' || upper(action) as finding, 'info' as severity from k
union all select *, 'SUSPICIOUS_FILE_CREATED', 'warning' from k
  where right(lower(path), 4) in ('.exe', '.dll', '.sys', '.bat', '.ps1')
union all select *, 'HIDDEN_FILE_ACTIVITY', 'warning' from k
  where starts_with(string_split(replace(path, '\', '/'), '/')[-1], '.')
union all select *, 'SYSTEM_DIRECTORY_ACTIVITY', 'warning' from k
  where contains(lower(path), 'windows') or contains(lower(path), 'system32') or contains(lower(path), 'syswow64')
"""


def missing_paths(spark: SparkSession, base: str) -> DataFrame:
    f = tables.read(spark, base, "file_snapshots").select("host", "path", "ts")
    watched = f.select("host", "path").distinct()
    latest = f.groupBy("host").agg(F.max("ts").alias("ts"))
    present = f.join(latest, ["host", "ts"], "left_semi").select("host", "path")
    return (watched.join(present, ["host", "path"], "left_anti")
                   .withColumn("finding", F.lit("WATCH_PATH_MISSING")))


MISSING_PATHS_SQL = """
with w as (select distinct host, path from file_snapshots),
l as (select host, max(ts) as ts from file_snapshots group by host),
p as (select distinct f.host, f.path from file_snapshots f join l using (host, ts))
select host, path, 'WATCH_PATH_MISSING' as finding from w
where not exists (select 1 from p where p.host = w.host and p.path = w.path)
"""


def watched_paths_missing(watched: DataFrame, inventory: DataFrame,
                          keys: Sequence[str] = ("host", "path")) -> DataFrame:
    """Watched entries absent from an inventory (any table with the key columns)."""
    return (watched.join(inventory.select(*keys).distinct(), list(keys), "left_anti")
                   .withColumn("finding", F.lit("WATCH_PATH_MISSING")))



HOST_STATUS_SQL = """
with s as (select distinct on (host, ts) * from host_samples),
d as (select host, ts, list_transform(list_sort(map_entries(disk_percent)), lambda e:
  case when e.value > 90 then 'disk ' || e.key || ' critical' when e.value > 75 then 'disk ' || e.key || ' warning' end)
  as di, cpu_percent, memory_percent from s),
i as (select host, ts, list_filter([
  case when cpu_percent > 90 then 'cpu critical' when cpu_percent > 75 then 'cpu warning' end,
  case when memory_percent > 90 then 'memory critical' when memory_percent > 75 then 'memory warning' end]
  || coalesce(di, []), lambda x: x is not null) as issues from d)
select host, ts, case when len(list_filter(issues, lambda x: ends_with(x, 'critical'))) > 0 then 'critical'
  when len(issues) > 0 then 'warning' else 'normal' end as status, issues from i
"""

SUSTAINED_BREACH_SQL = """
with s as (select distinct on (host, ts) * from host_samples),
h as (select host, ts, round(100 - (
    least(100, greatest(0, coalesce(cpu_percent, 0)))
  + least(100, greatest(0, coalesce(memory_percent, 0)))
  + least(100, greatest(0, coalesce(list_max(map_values(disk_percent)), 0)))) / 3, 2) < 70 as low from s),
f as (select *, low and not coalesce(lag(low) over (partition by host order by ts), false) as starts from h),
g as (select *, sum(case when starts then 1 else 0 end)
  over (partition by host order by ts rows between unbounded preceding and current row) as run from f),
r as (select host, min(ts) as run_start, max(ts) as run_end, count(*) as samples from g where low group by host, run)
select host, run_start, run_end, samples, 'warning' as severity from r
where epoch_us(run_end) - epoch_us(run_start) >= 300000000
"""

HOST_RESOURCE_ALERTS_SQL = """
with s as (select distinct on (host, ts) * from host_samples),
a as (select host, ts, 'HIGH_CPU_USAGE' as alert_type, null::varchar as mount, cpu_percent as value from s where cpu_percent > 90
  union all select host, ts, 'HIGH_MEMORY_USAGE', null, memory_percent from s where memory_percent > 90
  union all select host, ts, 'HIGH_DISK_USAGE', e.key, e.value from (select host, ts, unnest(map_entries(disk_percent)) e from s)
    where e.value > 90),
snap as (select distinct host, ts as snap_ts from processes),
m as (select a.*, snap.snap_ts from a asof left join snap on a.host = snap.host and a.ts >= snap.snap_ts),
tc as (select host, ts, list(name order by rk) as names from (select host, ts, name,
  row_number() over (partition by host, ts order by cpu_percent desc nulls last, pid) as rk from processes) where rk <= 5 group by all),
tm as (select host, ts, list(name order by rk) as names from (select host, ts, name,
  row_number() over (partition by host, ts order by memory_percent desc nulls last, pid) as rk from processes) where rk <= 5 group by all)
select m.host, m.ts, m.alert_type, m.mount, m.value,
  case when m.alert_type = 'HIGH_CPU_USAGE' then coalesce(tc.names, [])
       when m.alert_type = 'HIGH_MEMORY_USAGE' then coalesce(tm.names, []) else []::varchar[] end as top_processes
from m left join tc on tc.host = m.host and tc.ts = m.snap_ts left join tm on tm.host = m.host and tm.ts = m.snap_ts
"""


def weak_ssh_findings(spark: SparkSession, base: str) -> DataFrame:
    """Weak key exchanges and ciphers that each host's SSH server offered in its latest scan."""
    offered = tables.read(spark, base, "ssh_algorithms").withColumn("algorithm", F.lower("algorithm"))
    latest = offered.groupBy("host").agg(F.max("ts").alias("ts"))
    found = cases.weak_ssh_findings(offered.join(latest, ["host", "ts"]))
    return found.join(latest, "host").select("host", "ts", "finding", "severity", "algorithms")


WEAK_SSH_FINDINGS_SQL = """
with a as (select host, ts, kind, lower(algorithm) as algorithm from ssh_algorithms
           qualify ts = max(ts) over (partition by host))
select host, ts, case kind when 'kex' then 'weak_key_exchange' else 'weak_cipher' end as finding,
  'medium' as severity, list_sort(list(distinct algorithm)) as algorithms
from a where (kind = 'kex' and regexp_matches(algorithm, 'sha1|md5'))
  or (kind = 'cipher' and regexp_matches(algorithm, '3des|arcfour'))
group by host, ts, kind
"""
