"""Analyses over recorded port scans and the vulnerability catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.functions.columns import first_label
from nightjar.session import table_dir
from nightjar.sources import sinks

# Service names of well-known ports, used when the banner names none.
WELL_KNOWN_PORTS = {21: "ftp", 22: "ssh", 23: "telnet", 25: "smtp", 53: "dns", 80: "http",
                    110: "pop3", 139: "netbios", 443: "https", 445: "smb", 3306: "mysql",
                    3389: "rdp", 5432: "postgresql", 8080: "http"}


def identified_service(banner: Column, port: Column) -> Column:
    low = F.lower(banner)
    by_banner = first_label([("ssh", low.contains("ssh")), ("http", low.contains("http")),
                             ("ftp", low.contains("ftp")),
                             ("smtp", low.contains("smtp") | low.contains("esmtp"))])
    ports = F.create_map(*[x for k, v in WELL_KNOWN_PORTS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(by_banner, ports[port], F.lit("unknown"))


def identify_open(scans: DataFrame) -> DataFrame:
    return (scans.filter(F.col("state") == "open")
                 .withColumn("identified", identified_service(F.col("banner"), F.col("port"))))


def identify_services(spark: SparkSession, base: str) -> DataFrame:
    return identify_open(tables.read(spark, base, "scan_ports")).select(
        "scan_id", "host", "port", "protocol", "identified")


IDENTIFY_SERVICES_SQL = """
select scan_id, host, port, protocol, coalesce(
  case when contains(lower(banner), 'ssh') then 'ssh' when contains(lower(banner), 'http') then 'http'
    when contains(lower(banner), 'ftp') then 'ftp'
    when contains(lower(banner), 'smtp') or contains(lower(banner), 'esmtp') then 'smtp' end,
  case port when 21 then 'ftp' when 22 then 'ssh' when 23 then 'telnet' when 25 then 'smtp'
    when 53 then 'dns' when 80 then 'http' when 110 then 'pop3' when 139 then 'netbios'
    when 443 then 'https' when 445 then 'smb' when 3306 then 'mysql' when 3389 then 'rdp'
    when 5432 then 'postgresql' when 8080 then 'http' end, 'unknown') as identified
from scan_ports where state = 'open'
"""


def match_vuln_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Open services whose banner contains a catalogue signature for the same service."""
    svc = identify_open(tables.read(spark, base, "scan_ports"))
    db = tables.read(spark, base, "vuln_db").select(
        F.lower(F.trim("service")).alias("identified"), "vuln_id", "signature", "severity")
    # Equi-join on the service name; the signature test is a residual filter.
    hits = svc.join(db, "identified").filter(F.col("banner").contains(F.col("signature")))
    return hits.select("scan_id", "host", "port", "vuln_id", "severity")


MATCH_VULN_SIGNATURES_SQL = """
with s as (select scan_id, host, port, banner, coalesce(
  case when contains(lower(banner), 'ssh') then 'ssh' when contains(lower(banner), 'http') then 'http'
    when contains(lower(banner), 'ftp') then 'ftp'
    when contains(lower(banner), 'smtp') or contains(lower(banner), 'esmtp') then 'smtp' end,
  case port when 21 then 'ftp' when 22 then 'ssh' when 23 then 'telnet' when 25 then 'smtp'
    when 53 then 'dns' when 80 then 'http' when 110 then 'pop3' when 139 then 'netbios'
    when 443 then 'https' when 445 then 'smb' when 3306 then 'mysql' when 3389 then 'rdp'
    when 5432 then 'postgresql' when 8080 then 'http' end, 'unknown') as identified
  from scan_ports where state = 'open')
select s.scan_id, s.host, s.port, v.vuln_id, v.severity
from s join vuln_db v on lower(trim(v.service)) = s.identified and contains(s.banner, v.signature)
"""


def version_key(text: Column) -> Column:
    """All dot-separated integer parts, without zeros at the end, so arrays compare like versions."""
    parts = F.transform(F.split(F.trim(text), r"\."),
                        lambda p: F.coalesce(p.try_cast("decimal(38, 0)"), F.lit(0)))
    used = F.array_max(F.transform(parts, lambda p, i: F.when(p != 0, i + 1).otherwise(0)))
    return F.slice(parts, F.lit(1), used)


def version_ranges(db: DataFrame) -> DataFrame:
    """One row per catalogue entry and '>=a,<b' range, with comparable bounds."""
    r = db.select("*", F.explode("affected_versions").alias("_range"))
    low = F.regexp_extract("_range", r">=\s*([0-9][0-9.]*)", 1)
    high = F.regexp_extract("_range", r"<\s*([0-9][0-9.]*)", 1)
    return (r.withColumn("_low", F.when(low != "", version_key(low)))
             .withColumn("_high", F.when(high != "", version_key(high))))


def version_hits(scans: DataFrame, db: DataFrame) -> DataFrame:
    """Open scan rows whose version lies in a catalogue range, once per range.

    The catalogue joins on the service name; the range test is a residual filter on
    integer arrays, which compare part by part like versions.
    """
    svc = identify_open(scans).filter(F.col("version").isNotNull()).withColumn(
        "_v", version_key(F.col("version")))
    ranges = version_ranges(db.withColumn("identified", F.lower(F.trim("service"))))
    joined = svc.join(ranges.select("identified", "vuln_id", "severity", "remediation", "_low", "_high"),
                      "identified")
    inside = ((F.col("_low").isNull() | (F.col("_v") >= F.col("_low")))
              & (F.col("_high").isNull() | (F.col("_v") < F.col("_high"))))
    return joined.filter(inside)


def version_findings(scans: DataFrame, db: DataFrame) -> DataFrame:
    """Open scan rows (with a ``_row`` id) whose version is affected, once per catalogue entry."""
    return version_hits(scans, db).dropDuplicates(["_row", "vuln_id"])


def _scan_rows(spark: SparkSession, base: str) -> DataFrame:
    """Scan rows with a row number, so a range hit twice counts once per scan row."""
    return tables.read(spark, base, "scan_ports").withColumn("_row", F.monotonically_increasing_id())


def match_vuln_versions(spark: SparkSession, base: str) -> DataFrame:
    found = version_findings(_scan_rows(spark, base), tables.read(spark, base, "vuln_db"))
    return found.select("scan_id", "host", "port", "version", "vuln_id", "severity", "remediation")


def _version_sql_key(col: str, most: int = 12) -> str:
    parts = ", ".join(
        f"coalesce(try_cast(string_split(trim({col}), '.')[{i}] as integer), 0)"
        for i in range(1, most + 1))
    return f"[{parts}]"


MATCH_VULN_VERSIONS_SQL = f"""
with s as (select row_number() over () as rid, *, coalesce(
  case when contains(lower(banner), 'ssh') then 'ssh' when contains(lower(banner), 'http') then 'http'
    when contains(lower(banner), 'ftp') then 'ftp'
    when contains(lower(banner), 'smtp') or contains(lower(banner), 'esmtp') then 'smtp' end,
  case port when 21 then 'ftp' when 22 then 'ssh' when 23 then 'telnet' when 25 then 'smtp'
    when 53 then 'dns' when 80 then 'http' when 110 then 'pop3' when 139 then 'netbios'
    when 443 then 'https' when 445 then 'smb' when 3306 then 'mysql' when 3389 then 'rdp'
    when 5432 then 'postgresql' when 8080 then 'http' end, 'unknown') as identified
  from scan_ports where state = 'open' and version is not null),
r as (select vuln_id, severity, remediation, lower(trim(service)) as identified,
  regexp_extract(rng, '>=\\s*([0-9][0-9.]*)', 1) as lo, regexp_extract(rng, '<\\s*([0-9][0-9.]*)', 1) as hi
  from (select *, unnest(affected_versions) as rng from vuln_db))
select distinct on (s.rid, r.vuln_id) s.scan_id, s.host, s.port, s.version, r.vuln_id, r.severity, r.remediation
from s join r on s.identified = r.identified
where (r.lo = '' or {_version_sql_key('s.version')} >= {_version_sql_key('r.lo')})
  and (r.hi = '' or {_version_sql_key('s.version')} < {_version_sql_key('r.hi')})
"""


def service_drift(spark: SparkSession, base: str) -> DataFrame:
    """New or changed open TCP services against the host's previous scan.

    A port recorded several times in a scan counts once, under its first service by name;
    it is 'unknown' only if no record names one.
    """
    s = (tables.read(spark, base, "scan_ports")
               .filter((F.col("state") == "open") & (F.col("protocol") == "tcp"))
               .groupBy("host", "scan_id", "port")
               .agg(F.coalesce(F.min(F.lower("service")), F.lit("unknown")).alias("service")))
    scans = tables.read(spark, base, "scan_ports").select("host", "scan_id").distinct()
    order = scans.withColumn("prev_scan", F.lag("scan_id").over(
        Window.partitionBy("host").orderBy("scan_id")))
    now = s.join(order.filter(F.col("prev_scan").isNotNull()), ["host", "scan_id"])
    before = s.select("host", F.col("scan_id").alias("prev_scan"), "port",
                      F.col("service").alias("old_service"))
    j = now.join(before, ["host", "prev_scan", "port"], "left")
    change = (F.when(F.col("old_service").isNull(), "NEW_SERVICE_DETECTED")
               .when(F.col("old_service") != F.col("service"), "SERVICE_CHANGED"))
    out = j.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select("host", "scan_id", "port", "change", "old_service",
                      F.col("service").alias("new_service"))


def vuln_summary_of(scans: DataFrame, db: DataFrame, last: int = 100) -> DataFrame:
    """Scans, hosts, findings and severity counts over the latest ``last`` scans."""
    ids = scans.select("scan_id").distinct()
    latest = ids.orderBy(F.col("scan_id").desc()).limit(last)
    chosen = scans.join(latest, "scan_id", "left_semi")
    found = version_findings(chosen.withColumn("_row", F.monotonically_increasing_id()), db)
    sev = F.lower("severity")
    f = found.agg(F.count(F.lit(1)).alias("findings"),
                  *[F.count_if(sev == s).alias(s) for s in ("low", "medium", "high", "critical")])
    c = chosen.agg(F.count_distinct("scan_id").alias("scans"), F.count_distinct("host").alias("hosts"))
    return c.crossJoin(f).select("scans", "hosts", "findings", "low", "medium", "high", "critical")


def vuln_summary(spark: SparkSession, base: str) -> DataFrame:
    return vuln_summary_of(tables.read(spark, base, "scan_ports"), tables.read(spark, base, "vuln_db"))


VULN_SUMMARY_SQL = f"""
with l as (select distinct scan_id from scan_ports order by scan_id desc limit 100),
c as (select count(distinct scan_id) scans, count(distinct host) hosts from scan_ports
      where scan_id in (select scan_id from l)),
f as (select * from ({MATCH_VULN_VERSIONS_SQL}) where scan_id in (select scan_id from l))
select scans, hosts, (select count(*) from f) as findings,
  (select count(*) from f where lower(severity) = 'low') as low,
  (select count(*) from f where lower(severity) = 'medium') as medium,
  (select count(*) from f where lower(severity) = 'high') as high,
  (select count(*) from f where lower(severity) = 'critical') as critical
from c
"""


def vuln_incidents(spark: SparkSession, base: str) -> DataFrame:
    found = version_findings(_scan_rows(spark, base), tables.read(spark, base, "vuln_db"))
    crit = found.filter(F.lower("severity") == "critical")
    return (crit.groupBy("scan_id", "host")
                .agg(F.count(F.lit(1)).alias("critical_count"),
                     F.array_sort(F.collect_set("vuln_id")).alias("vuln_ids"))
                .select("scan_id", "host", F.lit("high").alias("severity"), "critical_count", "vuln_ids"))


VULN_INCIDENTS_SQL = f"""
select scan_id, host, 'high' as severity, count(*) as critical_count,
  list_sort(list_distinct(list(vuln_id))) as vuln_ids
from ({MATCH_VULN_VERSIONS_SQL}) where lower(severity) = 'critical' group by scan_id, host
"""


def exposures(scans: DataFrame, db: DataFrame) -> DataFrame:
    """Times during which each vulnerability was open on a port, from scan to scan.

    A scan speaks about a port if it lists it as closed, or as open with a version. What it
    finds there is open, and what it no longer finds was fixed.
    """
    port, none = ["host", "protocol", "port"], F.array().cast("array<string>")
    times = scans.groupBy("host", "scan_id").agg(F.min("ts").alias("at"))
    found = version_hits(scans, db).groupBy(*port, "scan_id").agg(
        F.collect_set("vuln_id").alias("found"))
    spoken = (scans.where("state = 'closed' or (state = 'open' and version is not null)")
              .select(*port, "scan_id").distinct().join(times, ["host", "scan_id"])
              .join(found, [*port, "scan_id"], "left")
              .withColumn("found", F.coalesce("found", none)))
    before = F.lag("found").over(Window.partitionBy(*port).orderBy("at", "scan_id"))
    # Only changes are kept: those of a vulnerability alternate between found and fixed.
    changes = (spoken.withColumn("before", F.coalesce(before, none))
               .withColumn("vuln_id", F.explode(F.concat(F.array_except("found", "before"),
                                                         F.array_except("before", "found"))))
               .withColumn("opens", F.array_contains("found", F.col("vuln_id"))))
    later = Window.partitionBy(*port, "vuln_id").orderBy("at", "scan_id")
    return (changes.withColumn("fixed_at", F.lead("at").over(later)).where("opens")
            .join(db.select("vuln_id", F.lower("severity").alias("severity")), "vuln_id")
            .select(*port, "vuln_id", "severity", F.col("scan_id").alias("first_scan"),
                    F.col("at").alias("found_at"), "fixed_at"))


def vuln_exposure(spark: SparkSession, base: str) -> DataFrame:
    """How long each known vulnerability stayed open on each host, and which still are."""
    return exposures(tables.read(spark, base, "scan_ports"), tables.read(spark, base, "vuln_db"))


VULN_EXPOSURE_SQL = f"""
with t as (select host, scan_id, row_number() over (partition by host order by min(ts), scan_id) as o,
  min(ts) as at from scan_ports group by host, scan_id),
m as (select distinct scan_id, host, port, version, vuln_id from ({MATCH_VULN_VERSIONS_SQL})),
s as (select distinct p.host, p.protocol, p.port, t.o from scan_ports p
  join t using (host, scan_id) where state = 'closed' or (state = 'open' and version is not null)),
f as (select distinct p.host, p.protocol, p.port, p.scan_id, t.o, t.at, m.vuln_id from scan_ports p
  join m using (scan_id, host, port, version) join t using (host, scan_id) where p.state = 'open'),
c as (select distinct v.host, v.protocol, v.port, v.vuln_id, s.o
  from (select distinct host, protocol, port, vuln_id from f) v join s using (host, protocol, port)
  anti join f using (host, protocol, port, vuln_id, o)),
x as (select f.*, (select min(c.o) from c where c.host = f.host and c.protocol = f.protocol
  and c.port = f.port and c.vuln_id = f.vuln_id and c.o > f.o) as fixed from f),
y as (select distinct on (host, protocol, port, vuln_id, fixed) * from x
  order by host, protocol, port, vuln_id, fixed, o)
select y.host, y.protocol, y.port, y.vuln_id, lower(v.severity) as severity, y.scan_id as first_scan,
  y.at as found_at, t.at as fixed_at
from y join vuln_db v using (vuln_id) left join t on t.host = y.host and t.o = y.fixed
"""


def ingest_scan_results(spark: SparkSession, base: str, archive: str | None = None) -> DataFrame:
    """Scan rows normalised. They replace earlier rows of the same scan in the monthly archive
    at ``archive``, or in the work folder."""
    s = tables.read(spark, base, "scan_ports")
    out = s.select("scan_id", "ts", "host", "protocol", "port", F.lower("state").alias("state"),
                   F.coalesce(F.lower(F.trim("service")), F.lit("unknown")).alias("service"),
                   "product", "version", "banner")
    monthly = out.withColumn("month", F.date_format("ts", "yyyy-MM"))
    sinks.replace_by_key(monthly, archive or table_dir(spark, base, "scan_archive"), "scan_id", "month")
    return out


INGEST_SCAN_RESULTS_SQL = """
select scan_id, ts, host, protocol, port, lower(state) as state,
  coalesce(lower(trim(service)), 'unknown') as service, product, version, banner
from scan_ports
"""


def network_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Per host: latest connection snapshot, latest sample's interfaces, latest scan's services."""
    conns = tables.read(spark, base, "connections")
    last_conn = conns.groupBy("host").agg(F.max("ts").alias("ts"))
    c = (conns.join(last_conn, ["host", "ts"], "left_semi").groupBy("host")
              .agg(F.count(F.lit(1)).alias("connections"),
                   F.array_sort(F.collect_set("local_port")).alias("local_ports")))
    samples = tables.read(spark, base, "host_samples")
    i = samples.groupBy("host").agg(
        F.array_sort(F.max_by("interfaces_up", "ts")).alias("interfaces"))
    scans = tables.read(spark, base, "scan_ports")
    last_scan = scans.groupBy("host").agg(F.max("scan_id").alias("scan_id"))
    svc = (scans.join(last_scan, ["host", "scan_id"], "left_semi").filter(F.col("state") == "open")
                .groupBy("host", "port").agg(F.min(F.coalesce(F.lower("service"), F.lit("unknown")))
                                             .alias("service"))
                .groupBy("host").agg(F.map_from_entries(F.array_sort(F.collect_list(
                    F.struct("port", "service")))).alias("services")))
    hosts = (c.select("host").unionByName(i.select("host")).unionByName(last_scan.select("host"))
              .distinct())
    return (hosts.join(c, "host", "left").join(i, "host", "left").join(svc, "host", "left")
                 .select("host", "connections", "local_ports", "interfaces", "services"))


def write_scan_report(spark: SparkSession, base: str, path: str | None = None,
                      fmt: str = "json") -> DataFrame:
    """The vulnerability summary; the summary and the findings are written under ``path``."""
    from nightjar.session import run_dir
    from nightjar.sources import sinks

    summary = vuln_summary(spark, base)
    details = match_vuln_versions(spark, base)
    sinks.write_report(summary, details, path or run_dir(spark, "scan_report"), fmt)
    return summary


WRITE_SCAN_REPORT_SQL = VULN_SUMMARY_SQL


SERVICE_DRIFT_SQL = """
with s as (select host, scan_id, port, coalesce(min(lower(service)), 'unknown') as service
           from scan_ports where state = 'open' and protocol = 'tcp' group by all),
o as (select host, scan_id, lag(scan_id) over (partition by host order by scan_id) as prev
      from (select distinct host, scan_id from scan_ports))
select s.host, s.scan_id, s.port,
  case when b.service is null then 'NEW_SERVICE_DETECTED' else 'SERVICE_CHANGED' end as change,
  b.service as old_service, s.service as new_service
from s join o on s.host = o.host and s.scan_id = o.scan_id and o.prev is not null
left join s b on b.host = s.host and b.scan_id = o.prev and b.port = s.port
where b.service is distinct from s.service
"""


NETWORK_BASELINE_SQL = """
with lc as (select host, max(ts) as ts from connections group by host),
c as (select c.host, count(*) as connections, list_sort(list_distinct(list(c.local_port))) as local_ports
      from connections c join lc on c.host = lc.host and c.ts = lc.ts group by c.host),
ls as (select distinct on (host) host, list_sort(interfaces_up) as interfaces from host_samples order by host, ts desc),
sc as (select host, max(scan_id) as scan_id from scan_ports group by host),
sv as (select p.host, p.port, min(coalesce(lower(p.service), 'unknown')) as service
       from scan_ports p join sc on p.host = sc.host and p.scan_id = sc.scan_id where p.state = 'open' group by all),
svm as (select host, map_from_entries(list((port, service) order by port)) as services from sv group by host),
h as (select host from c union select host from ls union select host from sc)
select h.host, c.connections, c.local_ports, ls.interfaces, svm.services
from h left join c using (host) left join ls using (host) left join svm using (host)
"""
