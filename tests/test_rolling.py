"""Models refitted on a schedule: which one scores what, and what a second run fits again."""

import datetime as dt

from pyspark.sql import functions as F

from nightjar.plans import events, models, scans


def test_models_are_kept_and_only_due_ones_fitted(spark, sf001, tmp_path):
    path = str(tmp_path / "models")
    found = models.rolling_activity_anomalies(spark, sf001, path, min_events=150).collect()
    trained = {r.trained_at for r in spark.read.parquet(path).collect()}
    assert len(trained) > 50 and all(t.hour % 6 == 0 and t.minute == 0 for t in trained)
    buckets = {r.bucket_start: r for r in events.activity_buckets(spark, sf001).collect()}
    for t in sorted(trained)[:5]:
        day = [r.events for s, r in buckets.items() if t - dt.timedelta(days=1) <= s < t]
        assert sum(day) >= 150
    assert {r.bucket_start for r in found} == {s for s in buckets if s >= min(trained)}
    for r in found:
        assert r.trained_at == max(t for t in trained if t <= r.bucket_start)
    assert 0.02 < sum(r.anomaly for r in found) / len(found) < 0.3
    busy = sorted(found, key=lambda r: -buckets[r.bucket_start].events)[:20]
    assert sum(r.score for r in busy) / 20 > sum(r.score for r in found) / len(found)

    files = set(spark.read.parquet(path).inputFiles())
    again = models.rolling_activity_anomalies(spark, sf001, path, min_events=150).collect()
    assert sorted(again) == sorted(found)
    fitted = [f for f in spark.read.parquet(path).inputFiles() if f not in files]
    assert not fitted or spark.read.parquet(*fitted).count() == 0


def test_warnings_are_a_feature_of_their_own(spark, sf001, tmp_path):
    kinds = F.element_at(F.array(*map(F.lit, ["Disk_ERROR", "warning", "error warning", "login"])),
                         F.pmod(F.xxhash64("event_id"), F.lit(4)).cast("int") + 1)
    (spark.read.parquet(f"{sf001}/sec_events.parquet").where("ts is not null").limit(400)
     .withColumn("event_type", kinds).write.parquet(f"{tmp_path}/sec_events.parquet"))
    rows = events.activity_buckets(spark, str(tmp_path)).collect()
    assert all(abs(r.error_share - r.errors - r.warnings) < 1e-9 for r in rows)
    assert any(r.errors for r in rows) and any(r.warnings for r in rows)


def test_numbers_beyond_32_bits(spark):
    logins = spark.createDataFrame(
        [("login_failed", "1.2.3.4", f'{{"attempts": {n}}}') for n in (3, 3_000_000_000, 10**30, -10**30)],
        "event_type string, source_ip string, data string")
    scores = [r.score for r in events.failed_login_scores(logins).collect()]
    assert scores[:3] == [60, 100, 100] and scores[3] < 0
    versions = spark.createDataFrame([("1.20240101123456", "1.5"), ("1.5", "1.4.99999999999")], "a string, b string")
    assert versions.where(scans.version_key(F.col("a")) > scans.version_key(F.col("b"))).count() == 2
