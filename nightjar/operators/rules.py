"""Row rules: field rules, selection rules, content signatures, keyword and threshold flags.

Rules are plain Python data that become Spark Columns, so one projection evaluates a
whole rule pack in a single scan, inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions.columns import col, first_label, ordered_labels

# ---------------------------------------------------------------- field rules on JSON data

FALSY_JSON = ["0", "0.0", "-0", "-0.0", "false", '""', "[]", "{}", "null"]


def _json_path(parts: Sequence[str]) -> str:
    return "$" + "".join(f"['{p}']" for p in parts)


def field_rule_condition(data_variant: Column, rule: Mapping[str, Any],
                         prefix: tuple[str, ...] = ()) -> Column:
    """Condition of one field rule over a parsed JSON document.

    A string pattern is a case-insensitive substring of the field's text, a list
    matches when any element does, a mapping recurses into the object. Every field
    of the rule must match; a missing, null, empty, false or zero value fails.
    """
    cond = F.lit(True)
    for field, pattern in rule.items():
        path = prefix + (field,)
        if isinstance(pattern, Mapping):
            cond = cond & field_rule_condition(data_variant, pattern, path)
            continue
        value = F.try_variant_get(data_variant, _json_path(path), "variant")
        as_json = F.to_json(value)
        text = F.lower(F.try_variant_get(data_variant, _json_path(path), "string"))
        truthy = value.isNotNull() & ~as_json.isin(FALSY_JSON)
        options = pattern if isinstance(pattern, (list, tuple)) else [pattern]
        hit = F.lit(False)
        for o in options:
            hit = hit | F.coalesce(text.contains(str(o).lower()), F.lit(False))
        cond = cond & truthy & hit
    return cond


def field_rule_hit(rules: Sequence[Mapping[str, Any]], doc: Column) -> Column:
    """``struct(rule_name, level)`` of the first field rule the parsed document matches, else null.

    ``doc`` is the JSON already parsed to a variant column (``try_parse_json``), so the
    text is parsed once per row however many fields the rules read.
    """
    hit = F.lit(None).cast("struct<rule_name:string,level:string>")
    for r in reversed(rules):
        hit = F.when(field_rule_condition(doc, r["match"]),
                     F.struct(F.lit(r["name"]).alias("rule_name"),
                              F.lit(r.get("level") or "medium").alias("level"))).otherwise(hit)
    return hit


def match_field_rules(events: DataFrame, rules: Sequence[Mapping[str, Any]],
                      data: str = "data") -> DataFrame:
    """Rows whose JSON ``data`` matches a field rule; the first matching rule wins.

    ``rules`` are mappings with ``name``, ``match`` (the field rule) and an optional
    ``level`` (medium when absent). Unparsable data matches nothing.
    """
    parsed = events.withColumn("_doc", F.try_parse_json(F.col(data)))
    # A zero-or-one element array, exploded: the rule pack is evaluated once per row,
    # where a filter on the computed column would be pushed down and evaluate it again.
    found = F.array_compact(F.array(field_rule_hit(rules, F.col("_doc"))))
    hit = parsed.select("*", F.explode(found).alias("_hit"))
    return (hit.withColumn("rule_name", F.col("_hit.rule_name"))
               .withColumn("level", F.col("_hit.level")).drop("_hit", "_doc"))


def _selection_value(df_fields: Mapping[str, Column], key: str) -> tuple[Column, str | None]:
    field, _, modifier = key.partition("|")
    if field not in df_fields:
        raise ValueError(f"unknown rule field {field!r}")
    if modifier not in ("", "contains", "endswith", "startswith"):
        raise ValueError(f"unsupported modifier {modifier!r}")
    return df_fields[field], modifier or None


def selection_condition(fields: Mapping[str, Column], selection: Mapping[str, Any]) -> Column:
    """Fields AND, listed values OR; equality, contains and endswith ignore case."""
    cond = F.lit(True)
    for key, values in selection.items():
        column, modifier = _selection_value(fields, key)
        text = F.lower(column)
        options = values if isinstance(values, (list, tuple)) else [values]
        hit = F.lit(False)
        for v in options:
            v = str(v).lower()
            if modifier == "contains":
                test = text.contains(v)
            elif modifier == "endswith":
                test = text.endswith(v)
            elif modifier == "startswith":
                test = text.startswith(v)
            else:
                test = text == F.lit(v)
            hit = hit | F.coalesce(test, F.lit(False))
        cond = cond & hit
    return cond


def sigma_condition(fields: Mapping[str, Column], rule: Mapping[str, Any]) -> Column:
    """Condition of a rule with one named selection, referenced by its ``condition``."""
    for required in ("title", "detection"):
        if required not in rule:
            raise ValueError(f"rule lacks {required!r}")
    detection = rule["detection"]
    name = detection.get("condition", "selection")
    if name not in detection or not isinstance(detection[name], Mapping):
        raise ValueError(f"condition {name!r} must name one selection")
    return selection_condition(fields, detection[name])


def sigma_hits(rules: Sequence[Mapping[str, Any]], fields: Mapping[str, Column]) -> Column:
    """Array of ``struct(title, level)``, one per selection rule the row meets."""
    return F.array_compact(F.array(*[
        F.when(sigma_condition(fields, r), F.struct(F.lit(r["title"]).alias("title"),
                                                    F.lit(r.get("level", "medium")).alias("level")))
        for r in rules]))


def match_sigma_rules(events: DataFrame, rules: Sequence[Mapping[str, Any]],
                      fields: Mapping[str, Column]) -> DataFrame:
    """One row per input row and matching rule, with the rule's title and level."""
    return (events.withColumn("_m", F.explode(sigma_hits(rules, fields)))
                  .withColumn("title", F.col("_m.title"))
                  .withColumn("level", F.col("_m.level")).drop("_m"))


# ---------------------------------------------------------------- content signatures

def signature_condition(text_lower: Column, tree: Any) -> Column:
    """An any/all tree over case-insensitive literals; a bare string is one literal."""
    if isinstance(tree, str):
        return F.coalesce(text_lower.contains(tree.lower()), F.lit(False))
    kind, parts = tree
    conds = [signature_condition(text_lower, p) for p in parts]
    out = conds[0]
    for c in conds[1:]:
        out = (out & c) if kind == "all" else (out | c)
    return out


def match_signatures(df: DataFrame, text: Column,
                     signatures: Sequence[tuple[str, Any, str]]) -> DataFrame:
    """One row per record and matching signature (name, tree, severity), all matches kept."""
    low = F.lower(text)
    hits = F.array_compact(F.array(*[
        F.when(signature_condition(low, tree), F.struct(F.lit(name).alias("signature"),
                                                       F.lit(sev).alias("severity")))
        for name, tree, sev in signatures]))
    return (df.withColumn("_m", F.explode(hits))
              .withColumn("signature", F.col("_m.signature"))
              .withColumn("severity", F.col("_m.severity")).drop("_m"))


def regex_rule_hit(rules: Sequence[tuple[str, str, str]], data: str = "data") -> Column:
    """``struct(rule_name, severity)`` of the first rule regex found in ``data``, else null."""
    text = F.col(data)
    hit = F.lit(None).cast("struct<rule_name:string,severity:string>")
    for n, rx, sv in reversed(rules):
        hit = F.when(F.coalesce(text.rlike(rx), F.lit(False)),
                     F.struct(F.lit(n).alias("rule_name"), F.lit(sv).alias("severity"))).otherwise(hit)
    return hit


def first_regex_rule(events: DataFrame, rules: Sequence[tuple[str, str, str]],
                     data: str = "data") -> DataFrame:
    """Rows whose ``data`` contains a match of a rule regex; the first rule names it."""
    hit = events.withColumn("_hit", regex_rule_hit(rules, data))
    return (hit.filter(F.col("_hit").isNotNull())
               .withColumn("rule_name", F.col("_hit.rule_name"))
               .withColumn("severity", F.col("_hit.severity"))
               .withColumn("kind", F.lit("event_rule_match")).drop("_hit"))


# ---------------------------------------------------------------- log line rules

def match_patterns(lines: DataFrame, patterns: Sequence[str], line: str = "line") -> DataFrame:
    """Lines with the case-sensitive regexes they contain; all lines when none is given."""
    if not patterns:
        return lines.withColumn("matched", F.array().cast("array<string>"))
    text = F.col(line)
    found = ordered_labels([(p, F.coalesce(text.rlike(p), F.lit(False))) for p in patterns])
    return (lines.withColumn("matched", F.array_distinct(found))
                 .filter(F.size("matched") > 0))


def keyword_classes(text: Column, classes: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Array of the classes with a word found in ``text``, ignoring case."""
    low = F.lower(text)
    pairs = []
    for name, words in classes:
        hit = F.lit(False)
        for w in words:
            hit = hit | F.coalesce(low.contains(w.lower()), F.lit(False))
        pairs.append((name, hit))
    return ordered_labels(pairs)


def classify_level(text: Column) -> Column:
    """error, warning, info or debug by the first of the words present, else unknown."""
    low = F.lower(text)
    return first_label([("error", low.contains("error")), ("warning", low.contains("warn")),
                        ("info", low.contains("info")), ("debug", low.contains("debug"))],
                       "unknown")


# Web attack tests on raw URI text, case-insensitive.
WEB_ATTACKS = [
    ("traversal", [r"\.\./"]),
    ("sql_injection", [r"'.*or", r"union.*select", r"--"]),
    ("xss", [r"<script", r"javascript:"]),
    ("shell", [r";\s*(cat|ls|wget|curl|sh|bash)\b", r"\|\s*(cat|ls|wget|curl|sh|bash)\b"]),
]


def web_attack_categories(uri: Column, tests=WEB_ATTACKS) -> Column:
    pairs = []
    for name, regexes in tests:
        hit = F.lit(False)
        for rx in regexes:
            hit = hit | F.coalesce(uri.rlike("(?is)" + rx), F.lit(False))
        pairs.append((name, hit))
    return ordered_labels(pairs)


def detect_web_attacks(requests: DataFrame, uri: str = "uri") -> DataFrame:
    return (requests.withColumn("categories", web_attack_categories(F.col(uri)))
                    .filter(F.size("categories") > 0))


SENSITIVE_FIREWALL_PORTS = [22, 23, 445, 3389, 4444, 5555]


def detect_firewall_hits(fw: DataFrame, ports: Sequence[int] = SENSITIVE_FIREWALL_PORTS) -> DataFrame:
    drop = F.coalesce(F.lower(F.col("action")) == "drop", F.lit(False))
    port = F.coalesce(F.col("dst_port").isin(list(ports)), F.lit(False))
    return (fw.filter(drop | port)
              .withColumn("reason", F.when(drop, "drop").otherwise("port")))


# ---------------------------------------------------------------- host and process rules

def over_limits(df: DataFrame, keep: Sequence[str], metrics: Sequence[tuple[str, Column, float]],
                name: str = "metric", null_as_zero: bool = False) -> DataFrame:
    """One row per input row and metric whose value is strictly above its limit."""
    items = []
    for m, value, limit in metrics:
        v = value.cast("double")
        if null_as_zero:
            v = F.coalesce(v, F.lit(0.0))
        items.append(F.when(v > limit, F.struct(F.lit(m).alias(name), v.alias("value"),
                                                F.lit(float(limit)).alias("threshold"))))
    return (df.select(*keep, F.explode(F.array_compact(F.array(*items))).alias("_b"))
              .select(*keep, F.col("_b." + name).alias(name), "_b.value", "_b.threshold"))


def host_status(samples: DataFrame, critical: float = 90.0, warning: float = 75.0) -> DataFrame:
    """normal / warning / critical from CPU, memory and each disk, with the issues found."""
    def level(v: Column) -> Column:
        return F.when(v > critical, "critical").when(v > warning, "warning")

    disks = F.array_sort(F.map_entries(F.col("disk_percent")))
    disk_issues = F.transform(disks, lambda e: F.when(
        level(e["value"]).isNotNull(), F.concat(F.lit("disk "), e["key"], F.lit(" "), level(e["value"]))))
    issues = F.array_compact(F.concat(
        F.array(F.when(level(F.col("cpu_percent")).isNotNull(),
                       F.concat(F.lit("cpu "), level(F.col("cpu_percent")))),
                F.when(level(F.col("memory_percent")).isNotNull(),
                       F.concat(F.lit("memory "), level(F.col("memory_percent"))))),
        F.coalesce(disk_issues, F.array().cast("array<string>"))))
    status = (F.when(F.exists(issues, lambda i: i.endswith("critical")), "critical")
               .when(F.size(issues) > 0, "warning").otherwise("normal"))
    return samples.withColumn("issues", issues).withColumn("status", status)


def suspicious_process_reasons(procs: DataFrame) -> DataFrame:
    tools = ["mimikatz", "psexec", "netcat", "powersploit", "metasploit", "meterpreter", "empire"]
    words = ["-encode", "bypass", "downloadstring", "hidden", "secretsdump", "hashdump"]
    cmd = F.lower(F.array_join(F.col("cmdline"), " "))
    name = F.lower(F.col("name"))
    reasons = ordered_labels([
        ("system_user", F.coalesce(F.lower(F.col("username")).contains("system"), F.lit(False))),
        ("tool_name", F.coalesce(F.exists(F.array(*[F.lit(t) for t in tools]),
                                          lambda t: name.contains(t)), F.lit(False))),
        ("command_line", F.coalesce(F.exists(F.array(*[F.lit(w) for w in words]),
                                             lambda w: cmd.contains(w)), F.lit(False))),
    ])
    return procs.withColumn("reasons", reasons).filter(F.size("reasons") > 0)


DENYLIST = ["mimikatz.exe", "psexec.exe", "nc", "xmrig"]


def triage_process_flags(procs: DataFrame, denylist: Sequence[str] = DENYLIST,
                         cpu: float = 50.0, memory: float = 50.0,
                         new_within_us: int = 300 * 1_000_000) -> DataFrame:
    from nightjar.functions.columns import micros

    flags = ordered_labels([
        ("denylisted", F.coalesce(F.lower(F.col("name")).isin(list(denylist)), F.lit(False))),
        ("high_cpu", F.coalesce(F.col("cpu_percent") > cpu, F.lit(False))),
        ("high_memory", F.coalesce(F.col("memory_percent") > memory, F.lit(False))),
        ("new", F.coalesce(micros("ts") - micros("create_time") < new_within_us, F.lit(False))),
    ])
    return procs.withColumn("flags", flags).filter(F.size("flags") > 0)


RISKY_PACKET_PORTS = [22, 23, 135, 137, 138, 139, 445, 3389]
LEGACY_PROTOCOLS = ["TELNET", "SMB", "NETBIOS"]


def packet_flags(packets: DataFrame, known: Sequence[str] = ()) -> DataFrame:
    """risky_port, unknown_protocol, bad_size and legacy_protocol for each packet."""
    ports = list(RISKY_PACKET_PORTS)
    risky = (F.coalesce(F.col("src_port").isin(ports), F.lit(False))
             | F.coalesce(F.col("dst_port").isin(ports), F.lit(False)))
    unknown = (~F.coalesce(F.col("protocol").isin(list(known)), F.lit(False))
               if known else F.lit(True))
    bad_size = F.coalesce((F.col("length") > 1500) | (F.col("length") < 20), F.lit(False))
    legacy = F.coalesce(F.col("protocol").isin(LEGACY_PROTOCOLS), F.lit(False))
    return (packets.withColumn("risky_port", risky).withColumn("unknown_protocol", unknown)
                   .withColumn("bad_size", bad_size).withColumn("legacy_protocol", legacy))


# Behaviour patterns: (name, severity, condition on a sample, ports it needs to meet).
BEHAVIOR_PATTERNS = [
    ("exfiltration", "critical", ("bytes_sent", 1_000_000), [21, 22, 443, 8080]),
    ("mining", "high", ("cpu_percent", 90), [3333, 8332, 8333]),
    ("lateral_movement", "critical", ("internal_connections", 10), [135, 139, 445]),
]


def behavior_patterns(samples: DataFrame, patterns=BEHAVIOR_PATTERNS) -> DataFrame:
    items = []
    for name, sev, (metric, limit), ports in patterns:
        cond = (F.col(metric) > limit) & F.arrays_overlap(
            F.col("destination_ports"), F.array(*[F.lit(p) for p in ports]))
        items.append(F.when(F.coalesce(cond, F.lit(False)),
                            F.struct(F.lit(name).alias("pattern"), F.lit(sev).alias("severity"))))
    return (samples.withColumn("_p", F.explode(F.array_compact(F.array(*items))))
                   .withColumn("pattern", F.col("_p.pattern"))
                   .withColumn("severity", F.col("_p.severity")).drop("_p"))


def search(df: DataFrame, text: str | None = None, severities: Sequence[str] | None = None,
           types: Sequence[str] | None = None, start: str | None = None,
           end: str | None = None) -> DataFrame:
    """Free text in the message, severity and type sets, and a half-open time range."""
    from nightjar.functions.columns import norm

    cond = F.lit(True)
    if text:
        cond = cond & F.lower(F.col("message")).contains(text.lower())
    if severities:
        cond = cond & norm("severity").isin(list(severities))
    if types:
        cond = cond & norm("event_type").isin(list(types))
    if start:
        cond = cond & (F.col("ts") >= F.to_timestamp(F.lit(start)))
    if end:
        cond = cond & (F.col("ts") < F.to_timestamp(F.lit(end)))
    return df.filter(F.coalesce(cond, F.lit(False)))


def col_text(c: str) -> Column:
    return col(c).cast("string")
