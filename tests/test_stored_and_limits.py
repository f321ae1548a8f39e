"""Inputs beyond former limits, stored tables over several runs, and alert queries."""

import pytest
from pyspark.sql import functions as F

from nightjar.functions.columns import is_ipv6
from nightjar.plans import events, scans
from nightjar.sources import logs, sinks


def column(spark, values, expression):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expression(df.x)).collect()]


def test_long_versions_compare_in_full(spark):
    short, zero, long, other = column(
        spark, ["1.2", "1.2.0.0", "1.2.0.0.0.0.0.0.1", "1.10"], scans.version_key)
    assert short == zero < long < other


def test_syslog_priorities_of_any_length(spark):
    lines = spark.createDataFrame([(1, "<1234>Jun  2 07:08:09 db7 a: b"), (2, "<" + "9" * 14 + ">a: b")],
                                  "line_no long, line string")
    assert [r.format for r in logs.ingest_syslog(lines, 2024).collect()] == ["RAW", "RAW"]
    row = logs.triage_syslog(lines).where("line_no = 2").first()
    assert (row.facility, row.level) == (0, 5)


def test_unnamed_groups_shift_nothing(spark):
    lines = spark.createDataFrame([(1, "in ann 7")], "line_no long, line string")
    row = logs.ingest_by_regex(lines, [("t", r"(in|out) (?<user>\w+) (?<n>\d+)")]).first()
    assert row.fields == {"user": "ann", "n": "7"}


def test_ipv6_with_an_ipv4_tail(spark):
    assert column(spark, ["::ffff:10.0.0.1", "1:2:3:4:5:6:1.2.3.4", "::ffff:10.0.0.256", "1.2.3.4",
                          "::1"], is_ipv6) == [True, True, False, False, True]


def test_very_many_attempts(spark):
    rows = spark.createDataFrame([("login_failed", '{"attempts": 2000000000}', "10.0.0.1")],
                                 "event_type string, data string, source_ip string")
    assert events.failed_login_scores(rows).first().score == 100


def test_replaced_keys_leave_other_partitions(spark, tmp_path):
    path = str(tmp_path / "scans")
    for month, port in (("2024-01", 1), ("2024-02", 2)):
        sinks.replace_by_key(spark.createDataFrame([(7, port, month)], "scan_id int, port int, month string"),
                             path, "scan_id", "month")
    assert [r.port for r in spark.read.parquet(path).collect()] == [2]


def test_an_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    assert sinks.stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("made up for the test: no Parquet file")
    with pytest.raises(Exception):
        sinks.stored(spark, str(tmp_path / "bad"))


def test_alert_queries_agree(spark, sf001):
    stats = {(r.statistic, r.value): r.alerts for r in events.alert_stats(spark, sf001).collect()}
    total = stats["total", None]
    for statistic in ("severity", "status", "source"):
        assert sum(n for (s, _), n in stats.items() if s == statistic) == total > 0
    assert stats["severity", "low"] == 0
    every = events.query_alerts(spark, sf001, severity=None)
    assert every.count() == stats["status", "investigating"] > 0
    one = every.where("alert_id is not null").first()
    row = events.lookup_by_id(spark, sf001, [one.alert_id, "unknown"]).first()
    assert (row.event_id, row.alert_status) == (one.alert_id, "investigating")


def test_appended_rows_are_not_held_by_input_file(spark, tmp_path, monkeypatch):
    held, rows = [], spark.range(1000).withColumn("day", F.lit("2024-03-01").cast("date"))
    persist = type(rows).persist
    monkeypatch.setattr(type(rows), "persist", lambda df, *level: held.append(df) or persist(df, *level))
    for part in (rows.where("id < 600"), rows.union(rows)):
        sinks.append_new(part.coalesce(1), str(tmp_path / "t"), ["id"], "day")
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert held == [] and stored.count() == stored.select("id").distinct().count() == 1000
