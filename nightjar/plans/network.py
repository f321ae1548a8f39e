"""Analyses over decoded packets, socket snapshots and address reputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.functions.columns import ipv4_to_long, is_ipv6
from nightjar.operators import correlate, rules
from nightjar.session import table_dir
from nightjar.sources.sinks import append_new


def ingest_packets(spark: SparkSession, base: str) -> DataFrame:
    """Typed network log rows with HTTP or DNS fields taken from the application record."""
    pk = tables.packets(spark, base)
    app = F.col("application.protocol")
    http = app == "http"
    dns = app == "dns"
    return pk.select(
        "packet_id", "ts", "length", "protocol", "src_ip", "dst_ip", "src_port", "dst_port",
        "ttl", "tcp_flags", app.alias("app_protocol"),
        F.when(http, F.col("application.method")).alias("http_method"),
        F.when(http, F.col("application.host")).alias("http_host"),
        F.when(http, F.col("application.uri")).alias("http_uri"),
        F.when(dns, F.col("application.qry_name")).alias("dns_query"),
        F.when(dns, F.col("application.qry_type")).alias("dns_type"))


INGEST_PACKETS_SQL = """
select packet_id, ts, length, protocol, src_ip, dst_ip, src_port, dst_port, ttl, tcp_flags,
  application.protocol as app_protocol,
  case when application.protocol = 'http' then application.method end as http_method,
  case when application.protocol = 'http' then application.host end as http_host,
  case when application.protocol = 'http' then application.uri end as http_uri,
  case when application.protocol = 'dns' then application.qry_name end as dns_query,
  case when application.protocol = 'dns' then application.qry_type end as dns_type
from (select distinct on (packet_id) * from packets)
"""


def flag_packets(spark: SparkSession, base: str, known: Sequence[str] = ()) -> DataFrame:
    return rules.packet_flags(tables.packets(spark, base), known).select(
        "packet_id", "risky_port", "unknown_protocol", "bad_size", "legacy_protocol")


FLAG_PACKETS_SQL = """
select packet_id,
  coalesce(src_port in (22, 23, 135, 137, 138, 139, 445, 3389), false)
    or coalesce(dst_port in (22, 23, 135, 137, 138, 139, 445, 3389), false) as risky_port,
  true as unknown_protocol,
  coalesce(length > 1500 or length < 20, false) as bad_size,
  coalesce(protocol in ('TELNET', 'SMB', 'NETBIOS'), false) as legacy_protocol
from (select distinct on (packet_id) * from packets)
"""


def port_risk_column(port):
    return (F.when(port.isin(22, 23, 445, 3389, 4444), "high")
             .when(port.isin(21, 137, 161), "medium").otherwise("low"))


def port_risk(spark: SparkSession, base: str) -> DataFrame:
    pk = tables.packets(spark, base)
    return pk.select("packet_id", "dst_port", port_risk_column(F.col("dst_port")).alias("risk"))


PORT_RISK_SQL = """
select packet_id, dst_port, case when dst_port in (22, 23, 445, 3389, 4444) then 'high'
  when dst_port in (21, 137, 161) then 'medium' else 'low' end as risk
from (select distinct on (packet_id) * from packets)
"""


def port_scan_sliding(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    pk = tables.packets(spark, base).filter(F.col("src_ip").isNotNull())
    return correlate.port_scan_sliding(pk, n).select("packet_id", "src_ip", "ts", "distinct_ports")


PORT_SCAN_SLIDING_SQL = """
with p as (select distinct on (packet_id) * from packets where src_ip is not null)
select a.packet_id, a.src_ip, a.ts, count(distinct b.dst_port) as distinct_ports
from p a join p b on a.src_ip = b.src_ip and b.ts < a.ts and b.ts > a.ts - interval 60 second
  and b.dst_port is not null and b.dst_port <> 0
group by a.packet_id, a.src_ip, a.ts
having count(distinct b.dst_port) > 10
"""


def port_scan_cumulative(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    pk = tables.packets(spark, base).filter(F.col("src_ip").isNotNull())
    hits = correlate.port_scan_cumulative(pk, n)
    return hits.select("packet_id", "src_ip", F.col("ports_so_far").cast("long"),
                       F.lit("high").alias("severity"))


PORT_SCAN_CUMULATIVE_SQL = """
with p as (select distinct on (packet_id) * from packets where src_ip is not null),
f as (select src_ip, dst_port, min((ts, packet_id)) as first from p
      where dst_port is not null group by all)
select a.packet_id, a.src_ip, count(*) as ports_so_far, 'high' as severity
from p a join f on f.src_ip = a.src_ip and f.first <= (a.ts, a.packet_id)
group by a.packet_id, a.src_ip
having count(*) > 10
"""


def volume_outliers(spark: SparkSession, base: str) -> DataFrame:
    return correlate.volume_outliers(tables.packets(spark, base))


VOLUME_OUTLIERS_SQL = """
with s as (select date_trunc('second', ts) as second, sum(length) as bytes
           from (select distinct on (packet_id) * from packets) group by 1),
w as (select second, bytes,
  count(*) over x as n, avg(bytes) over x as mean, stddev_pop(bytes) over x as stddev
  from s window x as (order by second rows between unbounded preceding and 1 preceding))
select second, cast(bytes as bigint) as bytes, mean, stddev, 'medium' as severity
from w where n > 60 and bytes > mean + 2 * stddev
"""


def top_talkers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    pk = tables.packets(spark, base).filter(F.col("src_ip").isNotNull())
    agg = pk.groupBy("src_ip").agg(F.sum("length").cast("long").alias("bytes"),
                                   F.count(F.lit(1)).alias("packets"))
    return agg.orderBy(F.col("bytes").desc(), "src_ip").limit(n)


TOP_TALKERS_SQL = """
select src_ip, cast(sum(length) as bigint) as bytes, count(*) as packets
from (select distinct on (packet_id) * from packets) where src_ip is not null
group by 1 order by bytes desc, src_ip limit 10
"""


def top_ports(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    pk = tables.packets(spark, base).filter(F.col("dst_port").isNotNull())
    agg = pk.groupBy("dst_port").agg(F.count(F.lit(1)).alias("packets"))
    return agg.orderBy(F.col("packets").desc(), "dst_port").limit(n)


TOP_PORTS_SQL = """
select dst_port, count(*) as packets
from (select distinct on (packet_id) * from packets) where dst_port is not null
group by 1 order by packets desc, dst_port limit 10
"""


def traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """One grouping-sets aggregate: distinct sources, counts by protocol and by port."""
    pk = tables.packets(spark, base).filter(F.col("src_ip").isNotNull())
    agg = pk.groupingSets([[], ["protocol"], ["dst_port"]], "protocol", "dst_port").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("src_ip").alias("sources"),
        F.grouping_id().alias("gid"))
    # grouping_id bits: protocol is the high bit, dst_port the low bit (1 = not grouped).
    dimension = (F.when(F.col("gid") == 3, "sources").when(F.col("gid") == 1, "protocol")
                  .otherwise("dst_port"))
    value = (F.when(F.col("gid") == 1, F.col("protocol"))
              .when(F.col("gid") == 2, F.col("dst_port").cast("string")))
    count = F.when(F.col("gid") == 3, F.col("sources")).otherwise(F.col("n"))
    out = agg.select(dimension.alias("dimension"), value.alias("value"), count.alias("count"))
    return out.filter((F.col("dimension") != "dst_port") | F.col("value").isNotNull())


TRAFFIC_REPORT_SQL = """
with p as (select distinct on (packet_id) * from packets where src_ip is not null)
select 'sources' as dimension, null::varchar as value, count(distinct src_ip) as count from p
union all
select 'protocol', protocol, count(*) from p group by protocol
union all
select 'dst_port', cast(dst_port as varchar), count(*) from p where dst_port is not null group by dst_port
"""


def traffic_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC minute: packets, bytes, packets per protocol and cumulative distinct addresses."""
    return minute_totals(tables.packets(spark, base))


def minute_totals(packets: DataFrame) -> DataFrame:
    """The rows of :func:`traffic_summary` for packets without repeats."""
    pk = packets.withColumn("minute", F.date_trunc("minute", "ts"))
    per_proto = pk.groupBy("minute", "protocol").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("length").alias("b"))
    minutes = per_proto.groupBy("minute").agg(
        F.sum("n").alias("packets"), F.sum("b").cast("long").alias("bytes"),
        F.map_from_entries(F.collect_list(F.struct("protocol", "n"))).alias("by_protocol"))
    ends = pk.select("minute", F.explode(F.array("src_ip", "dst_ip")).alias("address"))
    first = ends.filter(F.col("address").isNotNull()).groupBy("address").agg(
        F.min("minute").alias("minute"))
    new = first.groupBy("minute").agg(F.count(F.lit(1)).alias("new_addresses"))
    joined = minutes.join(new, "minute", "left").fillna(0, ["new_addresses"])
    # One row per minute with traffic: the table grows with the time span (about
    # 525,000 rows a year), not with the packets, so one ordered pass over it is cheap.
    so_far = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    counted = joined.withColumn("addresses_so_far", F.sum("new_addresses").over(so_far).cast("long"))
    return counted.select("minute", "packets", "bytes", "by_protocol", "addresses_so_far")


TRAFFIC_SUMMARY_SQL = """
with p as (select distinct on (packet_id) *, date_trunc('minute', ts) as minute from packets),
pp as (select minute, protocol, count(*) n, sum(length) b from p group by all),
m as (select minute, sum(n)::bigint as packets, sum(b)::bigint as bytes,
      map_from_entries(list((protocol, n))) as by_protocol from pp group by minute),
a as (select address, min(minute) as minute from (
        select minute, src_ip as address from p union all select minute, dst_ip from p)
      where address is not null group by address)
select m.minute, m.packets, m.bytes, m.by_protocol,
  (select count(*) from a where a.minute <= m.minute) as addresses_so_far
from m
"""


# Risky ranges, first match wins.
RISKY_RANGES = ["185.0.0.0/8", "192.168.0.0/16"]


def ip_reputation_of(addresses: DataFrame, ranges: Sequence[str] = RISKY_RANGES) -> DataFrame:
    """Reputation of each address by the first containing range.

    The ranges become an equi-join on (prefix length, masked address): each address is
    masked once per prefix length that the range list uses, so a feed of any size
    joins by hash instead of being tested pair by pair.
    """
    spark = addresses.sparkSession
    rows = []
    for order, cidr in enumerate(ranges):
        net, plen = cidr.split("/")
        parts = [int(x) for x in net.split(".")]
        value = (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]
        mask = ((1 << 32) - 1) ^ ((1 << (32 - int(plen))) - 1)
        rows.append((order, cidr, int(plen), value & mask))
    table = spark.createDataFrame(rows, "rank int, cidr string, plen int, network long")
    lengths = sorted({r[2] for r in rows})
    addr = addresses.withColumn("_v4", ipv4_to_long(F.col("address")))
    masked = addr.filter(F.col("_v4").isNotNull()).select(
        "address", F.explode(F.array(*[
            F.struct(F.lit(p).alias("plen"),
                     F.col("_v4").bitwiseAND(F.lit(((1 << 32) - 1) ^ ((1 << (32 - p)) - 1)))
                     .alias("network")) for p in lengths])).alias("m"))
    masked = masked.select("address", "m.plen", "m.network")
    hits = (masked.join(table, ["plen", "network"])
                  .groupBy("address").agg(F.min_by("cidr", "rank").alias("cidr")))
    out = addr.join(hits, "address", "left")
    valid = F.col("_v4").isNotNull() | is_ipv6(F.col("address"))
    return out.select(
        "address",
        F.when(F.col("cidr").isNotNull(), "high_risk").when(valid, "low_risk")
         .otherwise("unknown").alias("reputation"),
        F.when(F.col("cidr").isNotNull(), F.concat(F.lit("in "), F.col("cidr"))).alias("reason"))


def ip_reputation(spark: SparkSession, base: str) -> DataFrame:
    ev = tables.read(spark, base, "sec_events").select(F.trim("source_ip").alias("address"))
    pk = tables.read(spark, base, "packets").select(F.trim("src_ip").alias("address"))
    addrs = ev.unionByName(pk).filter(F.col("address").isNotNull()).distinct()
    return ip_reputation_of(addrs)


def connection_profile(spark: SparkSession, base: str) -> DataFrame:
    conns = tables.read(spark, base, "connections")
    by_status = conns.groupBy("host", "ts", "status").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("local_port").alias("ports"))
    return by_status.groupBy("host", "ts").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("status", "n"))).alias("by_status"),
        F.size(F.array_distinct(F.flatten(F.collect_list("ports")))).cast("long").alias("local_ports"))


CONNECTION_PROFILE_SQL = """
with s as (select host, ts, status, count(*) n from connections group by all),
m as (select host, ts, sum(n)::bigint as total, map_from_entries(list((status, n))) as by_status
      from s group by all),
d as (select host, ts, count(distinct local_port) as local_ports from connections group by all)
select m.host, m.ts, m.total, m.by_status, d.local_ports from m join d using (host, ts)
"""

BACKDOOR_PORTS = [4444, 1337, 6666, 31337]


def denylisted_connections(spark: SparkSession, base: str,
                           ports: Sequence[int] = BACKDOOR_PORTS) -> DataFrame:
    conns = tables.read(spark, base, "connections").filter(F.col("status") == "ESTABLISHED")
    ips = (tables.read(spark, base, "intel_indicators").filter(F.col("kind") == "ip")
                 .select(F.col("indicator").alias("remote_ip")).distinct())
    cols = ["host", "ts", "pid", "remote_ip", "remote_port"]
    by_port = conns.filter(F.col("remote_port").isin(list(ports))).select(
        *cols, F.lit("port").alias("kind"))
    by_addr = conns.join(ips, "remote_ip", "left_semi").select(*cols, F.lit("address").alias("kind"))
    return by_port.unionByName(by_addr)


DENYLISTED_CONNECTIONS_SQL = """
select host, ts, pid, remote_ip, remote_port, 'port' as kind from connections
where status = 'ESTABLISHED' and remote_port in (4444, 1337, 6666, 31337)
union all
select host, ts, pid, remote_ip, remote_port, 'address' from connections c
where status = 'ESTABLISHED'
  and exists (select 1 from intel_indicators i where i.kind = 'ip' and i.indicator = c.remote_ip)
"""

EXPECTED_LISTENERS = ["svchost", "lsass", "services"]


def suspicious_connections(spark: SparkSession, base: str) -> DataFrame:
    conns = tables.read(spark, base, "connections")
    names = (tables.read(spark, base, "processes").filter(F.col("pid").isNotNull())
                   .groupBy("host", "ts", "pid").agg(F.min("name").alias("pname")))
    joined = conns.join(names, ["host", "ts", "pid"], "left")
    process = F.coalesce(F.regexp_replace("pname", r"(?i)\.exe$", ""), F.lit("Unknown"))
    joined = joined.withColumn("process", process)
    from nightjar.functions.columns import ordered_labels

    reasons = ordered_labels([
        ("backdoor_port", F.coalesce(F.col("remote_port").isin(BACKDOOR_PORTS), F.lit(False))),
        ("unexpected_listener", (F.col("status") == "LISTEN")
         & ~F.lower("process").isin(EXPECTED_LISTENERS)),
    ])
    return (joined.withColumn("reasons", reasons).filter(F.size("reasons") > 0)
                  .select("host", "ts", "pid", "process", "local_port", "remote_ip",
                          "remote_port", "reasons"))


SUSPICIOUS_CONNECTIONS_SQL = r"""
with n as (select host, ts, pid, min(name) pname from processes where pid is not null group by all),
j as (select c.*, coalesce(regexp_replace(n.pname, '\.[eE][xX][eE]$', ''), 'Unknown') as process
      from connections c left join n on c.host = n.host and c.ts = n.ts and c.pid = n.pid),
r as (select *, list_filter([
  case when remote_port in (4444, 1337, 6666, 31337) then 'backdoor_port' end,
  case when status = 'LISTEN' and lower(process) not in ('svchost', 'lsass', 'services')
    then 'unexpected_listener' end], lambda x: x is not null) as reasons from j)
select host, ts, pid, process, local_port, remote_ip, remote_port, reasons from r where len(reasons) > 0
"""


def process_traffic_rate(spark: SparkSession, base: str, limit: float = 1e6) -> DataFrame:
    return correlate.process_traffic_rate(tables.read(spark, base, "connections"), limit)


PROCESS_TRAFFIC_RATE_SQL = """
with t as (select host, pid, ts, sum(coalesce(bytes_sent, 0) + coalesce(bytes_recv, 0)) as traffic
           from connections where pid is not null group by all),
l as (select *, lag(traffic) over w as pt, lag(ts) over w as pts from t
      window w as (partition by host, pid order by ts)),
r as (select host, pid, ts, (traffic - pt) / (epoch_us(ts) - epoch_us(pts)) * 1e6 as rate
      from l where pts is not null and epoch_us(ts) > epoch_us(pts))
select * from r where rate > 1000000
"""

SENSITIVE_PORTS = [22, 23, 445, 3389]


def traffic_risk(spark: SparkSession, base: str, watchlist_path: str | None = None) -> DataFrame:
    """30 for a sensitive local port plus 50 for a watchlisted remote address.

    The watchlist is refreshed from failed-login scores first and stored for the next run, at
    ``watchlist_path`` or in the work folder.
    """
    from nightjar.plans.events import failed_login_scores

    scores = failed_login_scores(tables.events(spark, base))
    new = scores.filter("watch").select(F.col("source_ip").alias("remote_ip")).distinct()
    watchlist_path = watchlist_path or table_dir(spark, base, "watchlist")
    append_new(new, watchlist_path, ["remote_ip"])
    watch = spark.read.schema(new.schema).parquet(watchlist_path)
    watch = watch.withColumn("_watched", F.lit(True))
    conns = tables.read(spark, base, "connections").filter(F.col("remote_ip").isNotNull())
    joined = conns.join(watch, "remote_ip", "left")
    risk = (F.when(F.col("local_port").isin(SENSITIVE_PORTS), 30).otherwise(0)
            + F.when(F.col("_watched"), 50).otherwise(0)).cast("int")
    return joined.select("host", "ts", "remote_ip", "local_port", risk.alias("risk"))


TRAFFIC_RISK_SQL = """
with e as (select distinct * from sec_events),
w as (select distinct source_ip from e where source_ip is not null
      and lower(trim(event_type)) = 'login_failed'
      and least(100, 20 * coalesce(case when json_valid(data)
          then try_cast(json_extract_string(data, '$.attempts') as integer) end, 1)) >= 80)
select host, ts, remote_ip, local_port,
  cast((case when local_port in (22, 23, 445, 3389) then 30 else 0 end)
     + (case when remote_ip in (select source_ip from w) then 50 else 0 end) as integer) as risk
from connections where remote_ip is not null
"""


IP_REPUTATION_SQL = r"""
with a as (select distinct trim(source_ip) as address from sec_events where source_ip is not null
           union select distinct trim(src_ip) from packets where src_ip is not null),
v as (select address, string_split(address, '.') p,
  regexp_full_match(address, '[0-9]{1,3}(\.[0-9]{1,3}){3}') as dotted from a),
n as (select address, case when dotted and cast(p[1] as int) <= 255 and cast(p[2] as int) <= 255
  and cast(p[3] as int) <= 255 and cast(p[4] as int) <= 255
  then cast(p[1] as bigint) * 16777216 + cast(p[2] as bigint) * 65536 + cast(p[3] as bigint) * 256 + cast(p[4] as bigint)
  end as v4 from v),
r as (select address, v4,
  case when v4 // 16777216 = 185 then 'in 185.0.0.0/8' when v4 // 65536 = 192 * 256 + 168 then 'in 192.168.0.0/16' end as reason,
  regexp_full_match(address, '(([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(([0-9A-Fa-f]{1,4}:){0,7}[0-9A-Fa-f]{1,4})?::(([0-9A-Fa-f]{1,4}:){0,7}[0-9A-Fa-f]{1,4})?)')
    and len(list_filter(string_split(address, ':'), lambda g: g <> '')) <= 8
    and not contains(address, ':::') and len(string_split(address, '::')) <= 2 as v6 from n)
select address, case when reason is not null then 'high_risk' when v4 is not null or v6 then 'low_risk'
  else 'unknown' end as reputation, reason from r
"""
