"""Detector runs, fused verdicts, the threat classifier and archives on small built tables."""

import datetime as dt

from pyspark.sql import functions as F

from nightjar.ml.classify import classify_threats, event_features, fit_threat_classifier
from nightjar.plans import detect, events, models
from nightjar.sources import sinks

COLUMNS = """event_id string, ts timestamp, received_at timestamp, host string, source string,
    event_type string, severity string, user string, target_user string, source_ip string,
    destination_ip string, message string, data string"""
START = dt.datetime(2024, 3, 1, 12)


def event(i, event_type="file_access", data="{}", source="fw", event_id="", minute=0):
    """A made-up event."""
    at = START + dt.timedelta(minutes=minute)
    return (f"e{i}" if event_id == "" else event_id, at, at, "h1", source, event_type, "low", "ann",
            "root", "10.0.0.9", "10.0.0.1", f"made up {i}", data)


def write(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/sec_events.parquet")
    return str(folder)


def test_detector_runs_store_each_alert_once(spark, tmp_path, caplog):
    dumper = event(9, data='{"process": {"name": "mimikatz.exe"}}')
    base = write(spark, tmp_path, [event(i, "login_failed", minute=i) for i in range(6)] + [dumper] * 2)
    path = str(tmp_path / "alerts")
    enabled = {"sigma_detector": True, "correlation_engine": True, "behavior_detector": True,
               "anomaly_detector": False}
    for _ in range(2):
        found = detect.run_detectors(spark, base, enabled, path).collect()
        assert sorted((r.detector, r.rule_name, r.event_id, r.severity_level) for r in found) == [
            ("correlation_engine", "brute_force", "e4", 3), ("correlation_engine", "brute_force", "e5", 3),
            ("sigma_detector", "Credential dumper", "e9", 4)]
        assert '"severity":"low"' in found[0].raw_event
    assert spark.read.parquet(path).count() == 3
    assert "behavior_detector" in caplog.text


def test_threat_patterns_look_back_from_a_given_time(spark, tmp_path):
    rows = [event(i, "login_failed", minute=i) for i in range(6)] + [event(6, "admin_action", minute=-5)]
    base = write(spark, tmp_path, rows)
    found = events.threat_patterns(spark, base, "2024-03-01 12:05:00")
    assert sorted((r.pattern, r.matched, r.overall_score) for r in found.collect()) == [
        ("BRUTE_FORCE", 6, 85), ("PRIVILEGE_ESCALATION", 1, 85)]
    assert events.threat_patterns(spark, base, "2024-03-01 12:10:01").count() == 0


def test_verdicts_learn_from_labels_and_cover_events_without_id(spark):
    rows = [event(i, "port_scan" if i % 2 else "file_access") for i in range(60)]
    rows += [event(60, "port_scan", event_id=None),
             event(61, data='{"process": {"name": "mimikatz.exe"}}', event_id=None)]
    table = spark.createDataFrame(rows, COLUMNS)
    labels = spark.createDataFrame([(f"e{i}", i % 2 == 1) for i in range(40)],
                                   "event_id string, is_threat boolean")
    found = {r.event_id or r.detections: r for r in models.fuse(table, labels).collect()}
    assert len(found) == 62
    assert found["e41"].threat_probability > 0.7 > 0.3 > found["e42"].threat_probability
    assert (found[0].severity, found[0].is_threat) == ("medium", True)
    assert (found[2].severity, found[2].is_threat) == ("high", True)
    assert (found["e42"].severity, found["e42"].is_threat) == ("low", False)
    one_class = models.fuse(table, labels.where("is_threat"))
    assert {r.threat_probability for r in one_class.collect()} == {1.0}
    assert {r.threat_probability for r in models.fuse(table, labels.limit(0)).collect()} == {0.0}


def test_verdicts_read_the_events_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(data):
        read.add(1)
        return data

    table = spark.createDataFrame([event(i) for i in range(40)], COLUMNS).withColumn(
        "data", counted.asNondeterministic()("data"))
    labels = spark.createDataFrame([(f"e{i}", i % 2 == 1) for i in range(20)],
                                   "event_id string, is_threat boolean")
    assert len(models.fuse(table, labels).collect()) == 40
    assert read.value == 40


def test_classifier_takes_many_sources(spark):
    rows = [event(i, source=f"s{i % 90}") for i in range(180)]
    data = event_features(spark.createDataFrame(rows, COLUMNS)).withColumn(
        "label", (F.col("esource") == "s1").cast("double"))
    assert classify_threats(data, fit_threat_classifier(data, trees=3)).count() == 180


def test_a_large_day_is_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(
            "id", F.sha2(F.col("id").cast("string"), 256).alias("text"),
            F.timestamp_seconds(F.lit(1_709_294_400)).alias("ts"))
        sinks.write_time_partitioned(rows, str(tmp_path / "days"))
    finally:
        spark.conf.set(size, before)
    stored = spark.read.parquet(str(tmp_path / "days"))
    assert stored.count() == 200_000
    assert stored.select(F.input_file_name()).distinct().count() > 1
