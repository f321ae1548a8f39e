"""Parsers for exported log lines.

Each parser is a projection over a ``(file_path, line_no, line)`` table: anchored
``regexp_extract`` under ``rlike`` guards, ``split``/``get`` for positional formats and
``from_json`` for JSON lines. Nothing leaves the JVM, so a parser runs at scan speed and
Catalyst drops the columns a caller does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.functions.columns import short_hash

WHITESPACE = " \t\r\n"


def strip(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF (``trim`` alone keeps tabs)."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def nonblank_lines(lines: DataFrame) -> DataFrame:
    """One row per line that is not blank after stripping, with ``source`` = file path."""
    stripped = strip(F.col("line"))
    return (lines.select(F.col("file_path").alias("source"), "line_no", stripped.alias("line"))
                 .filter(F.length("line") > 0))


def _rx(line: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(line, pattern, idx)


def _nz(c: Column) -> Column:
    """Empty regex captures become null."""
    return F.when(c != "", c)


# ---------------------------------------------------------------- syslog

SYSLOG_LINE = r"^<[0-9]+>"
SYSLOG_PRI = r"^<([0-9]{1,3})>"
RFC5424 = (SYSLOG_PRI + r"1 (\S+) (\S+) (\S+) (\S+) (\S+) -(?: (.*))?$")
RFC3164 = (SYSLOG_PRI + r"([A-Z][a-z]{2} [ 0-9]?[0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) "
           r"([^:\s]+): ?(.*)$")


def syslog_time(text: Column, year: int) -> Column:
    """'Mmm d HH:MM:SS' with a given year; padded days are collapsed first."""
    t = F.regexp_replace(text, " +", " ")
    return F.try_to_timestamp(F.concat(F.lit(f"{year} "), t), F.lit("yyyy MMM d HH:mm:ss"))


def iso_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; offsets are honoured, naive times read as UTC."""
    return text.try_cast("timestamp")


def ingest_syslog(lines: DataFrame, year: int, keep: Sequence[str] = ("line_no",)) -> DataFrame:
    """RFC 5424, else RFC 3164, else RAW, for lines that start with a ``<PRI>``.

    The columns in ``keep`` come first, unchanged."""
    line = F.col("line")
    is5424 = line.rlike("(?s)" + RFC5424)
    is3164 = ~is5424 & line.rlike("(?s)" + RFC3164)
    fmt = F.when(is5424, "RFC5424").when(is3164, "RFC3164").otherwise("RAW")
    r5 = "(?s)" + RFC5424
    r3 = "(?s)" + RFC3164
    return (lines.filter(line.rlike(SYSLOG_LINE))
                 .select(
                     *keep,
                     fmt.alias("format"),
                     F.when(is5424 | is3164, _rx(line, SYSLOG_PRI, 1).cast("int")).alias("priority"),
                     F.when(is5424, iso_time(_rx(line, r5, 2)))
                      .when(is3164, syslog_time(_rx(line, r3, 2), year)).alias("ts"),
                     F.when(is5424, _rx(line, r5, 3)).when(is3164, _rx(line, r3, 3)).alias("host"),
                     F.when(is5424, _rx(line, r5, 4)).alias("app_name"),
                     F.when(is5424, _rx(line, r5, 5)).alias("proc_id"),
                     F.when(is5424, _rx(line, r5, 6)).alias("msg_id"),
                     F.when(is3164, _rx(line, r3, 4)).alias("tag"),
                     F.when(is5424, _rx(line, r5, 7)).when(is3164, _rx(line, r3, 5))
                      .otherwise(line).alias("message"),
                 ))


def triage_syslog(lines: DataFrame, urgent_level: int = 3) -> DataFrame:
    """Facility and level from a leading ``<n>`` (defaults 0 and 5), tag and message."""
    line = F.col("line")
    has_pri = line.rlike(r"^<[0-9]+>")
    pri = F.when(has_pri, _rx(line, r"^<([0-9]+)>", 1).try_cast("int"))
    rest = F.when(has_pri, F.regexp_replace(line, r"^<[0-9]+>", "")).otherwise(line)
    parts = F.split(rest, ":", 2)
    has_colon = F.size(parts) > 1
    facility = F.coalesce(F.shiftright(pri, 3), F.lit(0)).cast("int")
    level = F.coalesce(F.col("_pri").bitwiseAND(7), F.lit(5)).cast("int")
    out = lines.withColumn("_pri", pri)
    return out.select(
        "line_no",
        facility.alias("facility"),
        level.alias("level"),
        F.when(has_colon, F.trim(F.get(parts, 0))).alias("tag"),
        F.when(has_colon, F.trim(F.get(parts, 1))).otherwise(F.trim(rest)).alias("message"),
        (level <= urgent_level).alias("urgent"),
    )


# ---------------------------------------------------------------- web and system logs

APACHE = (r'^([0-9]{1,3}(?:\.[0-9]{1,3}){3}) - - \[([^\]]*)\] "([^"]*)" ([0-9]+) ([0-9]+) '
          r'"([^"]*)" "([^"]*)"')
CLF = r'^(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" ([0-9]+) ([0-9]+)'
PLAIN_SYSLOG = r"^([A-Z][a-z]{2} [ 0-9]?[0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) ([^:]+): (.*)"


def web_time(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def ingest_mixed_logs(lines: DataFrame, year: int) -> DataFrame:
    """APACHE, CLF or SYSLOG by the first anchored match; other lines are UNPARSED."""
    line = F.col("line")
    a = line.rlike(APACHE)
    c = ~a & line.rlike(CLF)
    s = ~a & ~c & line.rlike("(?s)" + PLAIN_SYSLOG)
    req = F.when(a, _rx(line, APACHE, 3)).when(c, _rx(line, CLF, 5))
    req_parts = F.split(req, " ")
    fmt = F.when(a, "APACHE").when(c, "CLF").when(s, "SYSLOG").otherwise("UNPARSED")
    ps = "(?s)" + PLAIN_SYSLOG
    return lines.select(
        "line_no",
        fmt.alias("log_format"),
        F.when(a, _rx(line, APACHE, 1)).when(c, _rx(line, CLF, 1)).alias("client"),
        F.when(c, _rx(line, CLF, 3)).alias("user"),
        F.when(a, web_time(_rx(line, APACHE, 2))).when(c, web_time(_rx(line, CLF, 4)))
         .when(s, syslog_time(_rx(line, ps, 1), year)).alias("ts"),
        F.get(req_parts, 0).alias("method"),
        F.get(req_parts, 1).alias("path"),
        F.when(a, _rx(line, APACHE, 4)).when(c, _rx(line, CLF, 6)).try_cast("int").alias("status"),
        F.when(a, _rx(line, APACHE, 5)).when(c, _rx(line, CLF, 7)).try_cast("long").alias("bytes"),
        F.when(a, _rx(line, APACHE, 7)).alias("agent"),
        F.when(s, _rx(line, ps, 3)).alias("program"),
        F.when(s, _rx(line, ps, 4)).alias("message"),
    )


def _fields(line: Column) -> Column:
    return F.split(line, " ")


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def ingest_iis(lines: DataFrame, status_field: int = 7, code_field: int = 11) -> DataFrame:
    """IIS W3C lines by position; ``#`` headers and lines under 15 fields are skipped.

    The default layout puts the user name at position 7, which is kept as ``status``
    text; the numeric status code is read from position 11.
    """
    parts = _fields(F.col("line"))
    kept = lines.filter(~F.col("line").startswith("#") & (F.size(parts) >= 15))
    code = _field(parts, code_field)
    return kept.select(
        "line_no",
        F.try_to_timestamp(F.concat_ws(" ", _field(parts, 0), _field(parts, 1)),
                           F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        _field(parts, 3).alias("method"),
        _field(parts, 4).alias("uri"),
        _field(parts, status_field).alias("status"),
        _field(parts, 8).alias("client_ip"),
        _field(parts, 9).alias("user_agent"),
        F.when(code.rlike("^[0-9]+$"), code.try_cast("int")).alias("status_code"),
    )


def _endpoint(text: Column) -> tuple[Column, Column]:
    has_port = text.rlike(":[0-9]+$")
    address = F.when(has_port, F.regexp_extract(text, r"^(.*):[0-9]+$", 1)).otherwise(text)
    port = F.when(has_port, F.regexp_extract(text, r":([0-9]+)$", 1).try_cast("int"))
    return address, port


def ingest_firewall(lines: DataFrame) -> DataFrame:
    """Firewall lines: time, action (as written), protocol and both endpoints."""
    parts = _fields(F.col("line"))
    kept = lines.filter(~F.col("line").startswith("#") & (F.size(parts) >= 5))
    src, sport = _endpoint(_field(parts, 4))
    dst, dport = _endpoint(_field(parts, 5))
    return kept.select(
        "line_no",
        F.try_to_timestamp(F.concat_ws(" ", _field(parts, 0), _field(parts, 1)),
                           F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
        _field(parts, 2).alias("action"),
        _field(parts, 3).alias("protocol"),
        src.alias("src_ip"), sport.alias("src_port"),
        dst.alias("dst_ip"), dport.alias("dst_port"),
    )


# ---------------------------------------------------------------- JSON logs

def _digits_or_null(c: Column, as_type: str) -> Column:
    return F.when(c.rlike("^[0-9]+$"), c.try_cast(as_type))


def ingest_journal(lines: DataFrame) -> DataFrame:
    """Journal JSON lines; a line that is not a JSON object gives no row."""
    v = F.try_parse_json(F.col("line"))
    is_obj = F.schema_of_variant(v).startswith("OBJECT")

    def get(k: str) -> Column:
        return F.try_variant_get(v, f"$['{k}']", "string")

    return (lines.withColumn("_v", v).filter(F.coalesce(is_obj, F.lit(False)))
                 .select("line_no",
                         F.timestamp_micros(_digits_or_null(get("__REALTIME_TIMESTAMP"), "long")).alias("ts"),
                         get("MESSAGE").alias("message"),
                         get("_SYSTEMD_UNIT").alias("unit"),
                         _digits_or_null(get("PRIORITY"), "int").alias("priority"),
                         get("_HOSTNAME").alias("hostname")))


AUDIT_SCHEMA = T.StructType([T.StructField("records", T.ArrayType(T.StructType([
    T.StructField("message", T.StringType()), T.StructField("time", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("serial", T.StringType())])))])


def ingest_audit(lines: DataFrame) -> DataFrame:
    """One row per element of ``records`` in each audit JSON document."""
    v = F.try_parse_json(F.col("line"))
    records = F.try_variant_get(v, "$.records", "array<variant>")
    rec = F.col("_r")
    return (lines.select("line_no", F.posexplode(records).alias("ordinal", "_r"))
                 .select("line_no", F.col("ordinal").cast("int").alias("ordinal"),
                         iso_time(F.try_variant_get(rec, "$.time", "string")).alias("ts"),
                         F.try_variant_get(rec, "$.type", "string").alias("type"),
                         F.try_variant_get(rec, "$.serial", "bigint").alias("serial"),
                         F.try_variant_get(rec, "$.message", "string").alias("message")))


def ingest_envelopes(lines: DataFrame) -> DataFrame:
    """Validate and flatten HTTP event envelopes.

    Returns every line once with ``reject_reason`` null for valid envelopes, else
    ``not_object``, ``missing_key`` or ``bad_time`` (the first failing test). Valid rows
    carry the flattened event; ``event_id`` hashes the line text so a resent line keeps
    its id.
    """
    v = F.try_parse_json(F.col("line"))

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, path, "variant"))

    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    has_keys = F.lit(True)
    for k in ("source", "type", "severity"):
        has_keys = has_keys & F.coalesce(kind(f"$.{k}") == "STRING", F.lit(False))
    has_keys = has_keys & F.coalesce(kind("$.data").startswith("OBJECT"), F.lit(False))
    ts = iso_time(F.try_variant_get(v, "$.data.timestamp", "string"))
    reason = (F.when(~is_obj, "not_object").when(~has_keys, "missing_key")
               .when(ts.isNull(), "bad_time"))

    def s(path: str) -> Column:
        return F.try_variant_get(v, path, "string")

    return lines.select(
        "line_no", "line",
        reason.alias("reject_reason"),
        short_hash(F.col("line"), "evt_").alias("event_id"),
        ts.alias("ts"),
        s("$.source").alias("source"),
        s("$.type").alias("event_type"),
        F.lower(s("$.severity")).alias("severity"),
        s("$.data.metadata.user").alias("user"),
        s("$.data.metadata.ip").alias("source_ip"),
        F.try_variant_get(v, "$.data.metadata.pid", "int").alias("pid"),
        s("$.data.details").alias("message"),
    )


def ingest_by_regex(lines: DataFrame, formats: Sequence[tuple[str, str]]) -> DataFrame:
    """User formats as (type, regex with named groups); the first format found wins.

    Each group becomes an entry of ``fields`` (group name to matched text).
    """
    import re

    line = F.col("line")
    branches = []
    for ftype, rx in formats:
        # Unnamed groups count too, so each name is looked up with its own number.
        named = re.compile(re.sub(r"\(\?<(?=[A-Za-z])", "(?P<", rx)).groupindex
        fields = F.create_map(*[x for n, i in named.items()
                                for x in (F.lit(n), F.regexp_extract(line, rx, i))])
        branches.append((F.coalesce(line.rlike(rx), F.lit(False)), ftype, fields))
    fmt = F.lit(None).cast("string")
    flds = F.lit(None).cast("map<string,string>")
    for cond, ftype, fields in reversed(branches):
        fmt = F.when(cond, F.lit(ftype)).otherwise(fmt)
        flds = F.when(cond, fields).otherwise(flds)
    return (lines.select("line_no", fmt.alias("format_type"), flds.alias("fields"))
                 .filter(F.col("format_type").isNotNull()))
