"""Analyses over exported log lines (``log_lines``): parsing, triage and line rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.operators import rules
from nightjar.session import table_dir
from nightjar.sources import logs, sinks
from nightjar.streaming.jobs import read_table_stream, start

YEAR = 2024
# The files that hold event envelopes received over HTTP end in this name.
ENVELOPES = "envelopes.jsonl"


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "log_lines")


def read_log_files(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Non-blank lines, stripped, with their source file.

    Each run reads only files of the export that no earlier run has read, and adds their lines
    to the table at ``path``, or in the work folder. The table is returned, so all runs together
    equal one run over everything.
    """
    root = path or table_dir(spark, base, "log_line_table")
    lines = logs.nonblank_lines(read_table_stream(spark, base, "log_lines")).select(
        "source", "line_no", "line")
    start(lines, f"{root}/lines", f"{root}/progress").awaitTermination()
    return spark.read.schema(lines.schema).parquet(f"{root}/lines")


READ_LOG_FILES_SQL = r"""
select * from (
  select file_path as source, line_no,
    regexp_replace(regexp_replace(line, '^[ \t\r\n]+', ''), '[ \t\r\n]+$', '') as line
  from log_lines
) where length(line) > 0
"""


def ingest_syslog(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return logs.ingest_syslog(_lines(spark, base), year)


def triage_syslog(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base).filter(F.col("file_path").endswith("/syslog")
                                       | F.col("file_path").endswith("rfc5424.log"))
    return logs.triage_syslog(lines)


TRIAGE_SYSLOG_SQL = r"""
with l as (
  select line_no, line,
    case when regexp_matches(line, '^<[0-9]+>') then
      try_cast(regexp_extract(line, '^<([0-9]+)>', 1) as bigint) end as pri,
    case when regexp_matches(line, '^<[0-9]+>') then regexp_replace(line, '^<[0-9]+>', '')
      else line end as rest
  from log_lines where file_path like '%/syslog' or file_path like '%rfc5424.log'
)
select line_no, cast(coalesce(pri // 8, 0) as integer) as facility,
  cast(coalesce(pri % 8, 5) as integer) as level,
  case when strpos(rest, ':') > 0 then trim(substr(rest, 1, strpos(rest, ':') - 1)) end as tag,
  case when strpos(rest, ':') > 0 then trim(substr(rest, strpos(rest, ':') + 1)) else trim(rest) end
    as message,
  coalesce(pri % 8, 5) <= 3 as urgent
from l
"""


def ingest_mixed_logs(spark: SparkSession, base: str, year: int = YEAR) -> DataFrame:
    return logs.ingest_mixed_logs(_lines(spark, base), year)


def ingest_iis(spark: SparkSession, base: str) -> DataFrame:
    return logs.ingest_iis(_lines(spark, base).filter(F.col("file_path").contains("/inetpub/")))


INGEST_IIS_SQL = r"""
with l as (select line_no, line, string_split(line, ' ') p from log_lines
           where file_path like '%/inetpub/%' and not starts_with(line, '#'))
select line_no,
  try_strptime(p[1] || ' ' || p[2], '%Y-%m-%d %H:%M:%S')::timestamp as ts,
  p[4] as method, p[5] as uri, p[8] as status, p[9] as client_ip, p[10] as user_agent,
  case when regexp_full_match(p[12], '[0-9]+') then try_cast(p[12] as integer) end as status_code
from l where len(p) >= 15
"""


def ingest_firewall(spark: SparkSession, base: str) -> DataFrame:
    return logs.ingest_firewall(
        _lines(spark, base).filter(F.col("file_path").endswith("pfirewall.log")))


INGEST_FIREWALL_SQL = r"""
with l as (select line_no, string_split(line, ' ') p from log_lines
           where file_path like '%pfirewall.log' and not starts_with(line, '#'))
select line_no,
  try_strptime(p[1] || ' ' || p[2], '%Y-%m-%d %H:%M:%S')::timestamp as ts,
  p[3] as action, p[4] as protocol,
  case when regexp_matches(p[5], ':[0-9]+$') then regexp_extract(p[5], '^(.*):[0-9]+$', 1) else p[5] end as src_ip,
  case when regexp_matches(p[5], ':[0-9]+$') then try_cast(regexp_extract(p[5], ':([0-9]+)$', 1) as integer) end as src_port,
  case when regexp_matches(p[6], ':[0-9]+$') then regexp_extract(p[6], '^(.*):[0-9]+$', 1) else p[6] end as dst_ip,
  case when regexp_matches(p[6], ':[0-9]+$') then try_cast(regexp_extract(p[6], ':([0-9]+)$', 1) as integer) end as dst_port
from l where len(p) >= 5
"""


def ingest_journal(spark: SparkSession, base: str) -> DataFrame:
    return logs.ingest_journal(_lines(spark, base).filter(F.col("file_path").contains("/journal/")))


def ingest_audit(spark: SparkSession, base: str) -> DataFrame:
    return logs.ingest_audit(_lines(spark, base).filter(F.col("file_path").contains("/audit/")))


def envelope_lines(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base).filter(F.col("file_path").endswith(ENVELOPES))


def ingest_envelopes(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Valid envelopes as events.

    They are also added to the table ``events`` at ``path``, or in the work folder, and rejected
    lines with their reason to ``dead_letters`` beside it, each line once over all runs.
    """
    parsed = logs.ingest_envelopes(envelope_lines(spark, base))
    root = path or table_dir(spark, base, "envelopes")
    sinks.write_with_dead_letters(parsed, f"{root}/events", f"{root}/dead_letters", ["line_no"])
    return parsed.filter(F.col("reject_reason").isNull()).select(
        "line_no", "event_id", "ts", "source", "event_type", "severity", "user",
        "source_ip", "pid", "message")


def envelope_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected envelope lines with their reason, for replay."""
    parsed = logs.ingest_envelopes(envelope_lines(spark, base))
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "line_no", "line", "reject_reason")


def ingest_by_regex(spark: SparkSession, base: str, formats=None) -> DataFrame:
    formats = formats or [
        ("sshd_fail", r"Failed password for (?<user>\S+) from (?<ip>\S+) port (?<port>\d+)")]
    return logs.ingest_by_regex(_lines(spark, base), formats)


LINE_PATTERNS = ["Failed password", "sudo", "GET /test", "DROP"]


def match_line_patterns(spark: SparkSession, base: str, patterns=None) -> DataFrame:
    patterns = LINE_PATTERNS if patterns is None else patterns
    return rules.match_patterns(_lines(spark, base), patterns).select("line_no", "matched")


MATCH_LINE_PATTERNS_SQL = r"""
select * from (
  select line_no, list_filter([
    case when regexp_matches(line, 'Failed password') then 'Failed password' end,
    case when regexp_matches(line, 'sudo') then 'sudo' end,
    case when regexp_matches(line, 'GET /test') then 'GET /test' end,
    case when regexp_matches(line, 'DROP') then 'DROP' end], lambda x: x is not null) as matched
  from log_lines
) where len(matched) > 0
"""

KEYWORD_CLASSES = [
    ("error", ["error", "exception", "fail", "critical"]),
    ("warning", ["warn", "alert"]),
    ("suspicious", ["invalid", "unauthorized", "denied", "blocked"]),
]


def flag_keyword_lines(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base)
    return (lines.select("line_no", rules.keyword_classes(F.col("line"), KEYWORD_CLASSES)
                         .alias("classes"))
                 .filter(F.size("classes") > 0))


FLAG_KEYWORD_LINES_SQL = r"""
select * from (
  select line_no, list_filter([
    case when regexp_matches(lower(line), 'error|exception|fail|critical') then 'error' end,
    case when regexp_matches(lower(line), 'warn|alert') then 'warning' end,
    case when regexp_matches(lower(line), 'invalid|unauthorized|denied|blocked') then 'suspicious' end],
    lambda x: x is not null) as classes
  from log_lines
) where len(classes) > 0
"""


def classify_log_levels(spark: SparkSession, base: str) -> DataFrame:
    return _lines(spark, base).select("line_no", rules.classify_level(F.col("line")).alias("level"))


CLASSIFY_LOG_LEVELS_SQL = r"""
select line_no, case when contains(lower(line), 'error') then 'error'
  when contains(lower(line), 'warn') then 'warning' when contains(lower(line), 'info') then 'info'
  when contains(lower(line), 'debug') then 'debug' else 'unknown' end as level
from log_lines
"""


def score_logs(spark: SparkSession, base: str) -> DataFrame:
    """70 for error, 40 for warning, +30 for 'unauthorized', capped at 100."""
    lines = _lines(spark, base)
    level = rules.classify_level(F.col("line"))
    base_score = F.when(level == "error", 70).when(level == "warning", 40).otherwise(0)
    bonus = F.when(F.lower(F.col("line")).contains("unauthorized"), 30).otherwise(0)
    scored = lines.select("line_no", level.alias("level"),
                          F.least(F.lit(100), base_score + bonus).cast("int").alias("score"))
    return scored.filter(F.col("score") > 0)


SCORE_LOGS_SQL = r"""
with c as (
  select line_no, lower(line) l, case when contains(lower(line), 'error') then 'error'
    when contains(lower(line), 'warn') then 'warning' when contains(lower(line), 'info') then 'info'
    when contains(lower(line), 'debug') then 'debug' else 'unknown' end as level
  from log_lines
), s as (
  select line_no, level, cast(least(100, case level when 'error' then 70 when 'warning' then 40 else 0 end
    + case when contains(l, 'unauthorized') then 30 else 0 end) as integer) as score from c
)
select * from s where score > 0
"""


def web_requests(spark: SparkSession, base: str) -> DataFrame:
    """URIs from IIS and access logs and from HTTP packets, with their origin."""
    lines = _lines(spark, base)
    iis = logs.ingest_iis(lines.filter(F.col("file_path").contains("/inetpub/")))
    mixed = logs.ingest_mixed_logs(lines, YEAR).filter(F.col("path").isNotNull())
    pk = tables.packets(spark, base).filter(F.col("application.protocol") == "http")
    log_uris = iis.select(F.col("line_no").alias("record_id"), "uri").unionByName(
        mixed.select(F.col("line_no").alias("record_id"), F.col("path").alias("uri")))
    return (log_uris.withColumn("origin", F.lit("log"))
                    .unionByName(pk.select(F.lit("packet").alias("origin"),
                                           F.col("packet_id").alias("record_id"),
                                           F.col("application.uri").alias("uri"))))


def detect_web_attacks(spark: SparkSession, base: str) -> DataFrame:
    req = web_requests(spark, base).filter(F.col("uri").isNotNull())
    return rules.detect_web_attacks(req).select("origin", "record_id", "uri", "categories")


def detect_firewall_hits(spark: SparkSession, base: str) -> DataFrame:
    fw = logs.ingest_firewall(
        _lines(spark, base).filter(F.col("file_path").endswith("pfirewall.log")))
    return rules.detect_firewall_hits(fw).select("line_no", "action", "dst_ip", "dst_port", "reason")


DETECT_FIREWALL_HITS_SQL = r"""
with l as (select line_no, string_split(line, ' ') p from log_lines
           where file_path like '%pfirewall.log' and not starts_with(line, '#')),
f as (
  select line_no, p[3] as action,
    case when regexp_matches(p[6], ':[0-9]+$') then regexp_extract(p[6], '^(.*):[0-9]+$', 1) else p[6] end as dst_ip,
    case when regexp_matches(p[6], ':[0-9]+$') then try_cast(regexp_extract(p[6], ':([0-9]+)$', 1) as integer) end as dst_port
  from l where len(p) >= 5
)
select *, case when lower(action) = 'drop' then 'drop' else 'port' end as reason from f
where lower(action) = 'drop' or dst_port in (22, 23, 445, 3389, 4444, 5555)
"""


INGEST_SYSLOG_SQL = r"""
with l as (
  select line_no, line,
    regexp_matches(line, '(?s)^<([0-9]{1,3})>1 (\S+) (\S+) (\S+) (\S+) (\S+) -(?: (.*))?$') as r5,
    regexp_matches(line, '(?s)^<([0-9]{1,3})>([A-Z][a-z]{2} [ 0-9]?[0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) ([^:\s]+): ?(.*)$') as r3
  from log_lines where regexp_matches(line, '^<([0-9]{1,3})>')),
p5 as (select '(?s)^<([0-9]{1,3})>1 (\S+) (\S+) (\S+) (\S+) (\S+) -(?: (.*))?$' as p),
p3 as (select '(?s)^<([0-9]{1,3})>([A-Z][a-z]{2} [ 0-9]?[0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) ([^:\s]+): ?(.*)$' as p)
select line_no,
  case when r5 then 'RFC5424' when r3 then 'RFC3164' else 'RAW' end as format,
  case when r5 or r3 then cast(regexp_extract(line, '^<([0-9]{1,3})>', 1) as integer) end as priority,
  case when r5 then try_cast(regexp_extract(line, (select p from p5), 2) as timestamptz)
       when r3 then try_strptime('2024 ' || regexp_replace(regexp_extract(line, (select p from p3), 2), ' +', ' ', 'g'),
                                 '%Y %b %d %H:%M:%S')::timestamp end as ts,
  case when r5 then regexp_extract(line, (select p from p5), 3) when r3 then regexp_extract(line, (select p from p3), 3) end as host,
  case when r5 then regexp_extract(line, (select p from p5), 4) end as app_name,
  case when r5 then regexp_extract(line, (select p from p5), 5) end as proc_id,
  case when r5 then regexp_extract(line, (select p from p5), 6) end as msg_id,
  case when r3 and not r5 then regexp_extract(line, (select p from p3), 4) end as tag,
  case when r5 then regexp_extract(line, (select p from p5), 7) when r3 then regexp_extract(line, (select p from p3), 5)
    else line end as message
from l
"""

INGEST_JOURNAL_SQL = r"""
with l as (select line_no, line from log_lines
           where file_path like '%/journal/%' and json_valid(line) and json_type(line) = 'OBJECT')
select line_no,
  case when regexp_full_match(json_extract_string(line, '$.__REALTIME_TIMESTAMP'), '[0-9]+')
    then make_timestamp(cast(json_extract_string(line, '$.__REALTIME_TIMESTAMP') as bigint)) end as ts,
  json_extract_string(line, '$.MESSAGE') as message,
  json_extract_string(line, '$._SYSTEMD_UNIT') as unit,
  case when regexp_full_match(json_extract_string(line, '$.PRIORITY'), '[0-9]+')
    then try_cast(json_extract_string(line, '$.PRIORITY') as integer) end as priority,
  json_extract_string(line, '$._HOSTNAME') as hostname
from l
"""

INGEST_AUDIT_SQL = r"""
with l as (select line_no, json_extract(line, '$.records') as r from log_lines
           where file_path like '%/audit/%' and json_valid(line)),
x as (select line_no, r, unnest(range(cast(json_array_length(r) as bigint))) as ordinal from l where json_type(r) = 'ARRAY')
select line_no, cast(ordinal as integer) as ordinal,
  try_cast(json_extract_string(r, '$[' || ordinal || '].time') as timestamptz) as ts,
  json_extract_string(r, '$[' || ordinal || '].type') as type,
  try_cast(json_extract_string(r, '$[' || ordinal || '].serial') as bigint) as serial,
  json_extract_string(r, '$[' || ordinal || '].message') as message
from x
"""

INGEST_ENVELOPES_SQL = r"""
with l as (select line_no, line, json_valid(line) and json_type(line) = 'OBJECT' as obj
           from log_lines where file_path like '%envelopes.jsonl'),
k as (select *, obj and coalesce(json_type(line, '$.source') = 'VARCHAR' and json_type(line, '$.type') = 'VARCHAR'
  and json_type(line, '$.severity') = 'VARCHAR' and json_type(line, '$.data') = 'OBJECT', false) as keys from l),
t as (select *, case when keys then try_cast(json_extract_string(line, '$.data.timestamp') as timestamptz) end as ts from k)
select line_no, 'evt_' || left(sha256(line), 16) as event_id, ts,
  json_extract_string(line, '$.source') as source, json_extract_string(line, '$.type') as event_type,
  lower(json_extract_string(line, '$.severity')) as severity,
  json_extract_string(line, '$.data.metadata.user') as "user",
  json_extract_string(line, '$.data.metadata.ip') as source_ip,
  try_cast(json_extract_string(line, '$.data.metadata.pid') as integer) as pid,
  json_extract_string(line, '$.data.details') as message
from t where keys and ts is not null
"""

INGEST_BY_REGEX_SQL = r"""
select line_no, 'sshd_fail' as format_type, map {
  'user': regexp_extract(line, 'Failed password for (\S+) from (\S+) port (\d+)', 1),
  'ip': regexp_extract(line, 'Failed password for (\S+) from (\S+) port (\d+)', 2),
  'port': regexp_extract(line, 'Failed password for (\S+) from (\S+) port (\d+)', 3)} as fields
from log_lines where regexp_matches(line, 'Failed password for (\S+) from (\S+) port (\d+)')
"""

INGEST_MIXED_LOGS_SQL = r"""
with c as (select
  '^([0-9]{1,3}(?:\.[0-9]{1,3}){3}) - - \[([^\]]*)\] "([^"]*)" ([0-9]+) ([0-9]+) "([^"]*)" "([^"]*)"' as ap,
  '^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" ([0-9]+) ([0-9]+)' as cp,
  '(?s)^([A-Z][a-z]{2} [ 0-9]?[0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) ([^:]+): (.*)' as sp),
l as (select line_no, line, regexp_matches(line, ap) as a,
  not regexp_matches(line, ap) and regexp_matches(line, cp) as cl,
  not regexp_matches(line, ap) and not regexp_matches(line, cp) and regexp_matches(line, sp) as s, ap, cp, sp
  from log_lines, c),
r as (select *, case when a then regexp_extract(line, ap, 3) when cl then regexp_extract(line, cp, 5) end as req from l)
select line_no,
  case when a then 'APACHE' when cl then 'CLF' when s then 'SYSLOG' else 'UNPARSED' end as log_format,
  case when a then regexp_extract(line, ap, 1) when cl then regexp_extract(line, cp, 1) end as client,
  case when cl then regexp_extract(line, cp, 3) end as "user",
  case when a then try_strptime(regexp_extract(line, ap, 2), '%d/%b/%Y:%H:%M:%S %z')
       when cl then try_strptime(regexp_extract(line, cp, 4), '%d/%b/%Y:%H:%M:%S %z')
       when s then timezone('UTC', try_strptime('2024 ' || regexp_replace(regexp_extract(line, sp, 1), ' +', ' ', 'g'),
                                     '%Y %b %d %H:%M:%S')) end as ts,
  string_split(req, ' ')[1] as method,
  string_split(req, ' ')[2] as path,
  try_cast(case when a then regexp_extract(line, ap, 4) when cl then regexp_extract(line, cp, 6) end as integer) as status,
  try_cast(case when a then regexp_extract(line, ap, 5) when cl then regexp_extract(line, cp, 7) end as bigint) as bytes,
  case when a then regexp_extract(line, ap, 7) end as agent,
  case when s then regexp_extract(line, sp, 3) end as program,
  case when s then regexp_extract(line, sp, 4) end as message
from r
"""

DETECT_WEB_ATTACKS_SQL = r"""
with iis as (select line_no, string_split(line, ' ') p from log_lines
             where file_path like '%/inetpub/%' and not starts_with(line, '#')),
mixed as (select * from (""" + INGEST_MIXED_LOGS_SQL + r""") where path is not null),
u as (
  select 'log' as origin, line_no as record_id, p[5] as uri from iis where len(p) >= 15
  union all select 'log', line_no, path from mixed
  union all select 'packet', packet_id, application.uri from (select distinct on (packet_id) * from packets)
    where application.protocol = 'http'),
c as (select origin, record_id, uri, list_filter([
  case when regexp_matches(uri, '(?is)\.\./') then 'traversal' end,
  case when regexp_matches(uri, '(?is)''.*or') or regexp_matches(uri, '(?is)union.*select')
    or regexp_matches(uri, '(?is)--') then 'sql_injection' end,
  case when regexp_matches(uri, '(?is)<script') or regexp_matches(uri, '(?is)javascript:') then 'xss' end,
  case when regexp_matches(uri, '(?is);\s*(cat|ls|wget|curl|sh|bash)\b')
    or regexp_matches(uri, '(?is)\|\s*(cat|ls|wget|curl|sh|bash)\b') then 'shell' end],
  lambda x: x is not null) as categories from u where uri is not null)
select * from c where len(categories) > 0
"""
