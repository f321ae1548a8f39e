"""Model-based analyses: isolation forests, density outliers, threat classification and
the combined packet, behaviour and host scores built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar import tables
from nightjar.ml import forest, rolling
from nightjar.ml.classify import (
    EVENT_FEATURES, classify_threats, event_features, fit_threat_classifier, risk_level,
)
from nightjar.ml.density import density_noise
from nightjar.functions.columns import norm, severity_rank
from nightjar.operators import correlate, rules
from nightjar.plans import detect
from nightjar.plans.events import activity_buckets
from nightjar.session import run_dir, table_dir
from nightjar.sources import sinks

HOST_FEATURES = ["cpu_percent", "memory_percent", "process_count", "handle_count", "thread_count"]
PACKET_FEATURES = ["length", "ttl", "src_port", "dst_port"]
ACTIVITY_FEATURES = ["events", "users", "sources", "after_hours", "errors", "warnings"]
AS_OF = "2024-03-31 00:00:00"


def host_forest(samples: DataFrame, model_path: str | None = None) -> DataFrame:
    model = forest.fit_isolation_forest(samples, HOST_FEATURES, ["host", "ts"])
    flagged, _ = forest.flag(forest.score(samples, model), 0.1, model)
    if model_path:
        model.save(samples.sparkSession, model_path)
    return flagged


def host_anomaly_forest(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Isolation forest over host samples.

    The model is saved at ``model_path``, or in the work folder, for :func:`score_host_samples`.
    """
    model_path = model_path or table_dir(spark, base, "host_forest")
    return host_forest(tables.host_samples(spark, base), model_path).select(
        "host", "ts", "score", "anomaly")


def score_host_samples(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Score host samples with the forest that :func:`host_anomaly_forest` saved."""
    model_path = model_path or table_dir(spark, base, "host_forest")
    model = forest.ForestModel.load(spark, model_path)
    scored = forest.score(tables.host_samples(spark, base), model)
    flagged, _ = forest.flag(scored, 0.1, model)
    return flagged.select("host", "ts", "score", "anomaly")


def activity_anomalies(spark: SparkSession, base: str, as_of: str = AS_OF,
                       min_events: int = 1000) -> DataFrame:
    """Five-minute buckets of the day before ``as_of`` scored by a forest trained on them."""
    t = F.to_timestamp(F.lit(as_of))
    start = t - F.expr("INTERVAL 24 HOURS")
    buckets = activity_buckets(spark, base, where=F.col("ts") >= start).filter(
        (F.col("bucket_start") >= start) & (F.col("bucket_start") < t))
    total = buckets.agg(F.sum("events")).first()[0] or 0
    if total < min_events:
        return spark.createDataFrame(
            [], "bucket_start timestamp, score double, anomaly boolean, severity string")
    flagged = forest.detect(buckets, ACTIVITY_FEATURES, ["bucket_start"])
    return flagged.select("bucket_start", "score", "anomaly",
                          F.when(F.col("anomaly"), "high").alias("severity"))


def rolling_activity_anomalies(spark: SparkSession, base: str, path: str | None = None,
                               every_s: int = 6 * 3600, window_s: int = 24 * 3600,
                               min_events: int = 1000) -> DataFrame:
    """Five-minute buckets scored by the model that was in use when they began.

    A model is due every ``every_s`` seconds and learns from the ``window_s`` seconds before. Models
    are kept at ``path``, or in the work folder, with the time they were due; a run only fits
    those that are not there yet.
    """
    path = path or table_dir(spark, base, "activity_models")
    buckets = activity_buckets(spark, base).checkpoint()
    kept = sinks.stored(spark, path)
    times = [] if kept is None else [t for t, in kept.select("trained_at").collect()]
    known = F.array(*[F.lit(t) for t in times]).cast("array<timestamp>")
    models = rolling.due_models(buckets, ACTIVITY_FEATURES, "bucket_start", "events", min_events,
                                every_s, window_s, known=known)
    sinks.append_new(models, path, ["trained_at"])
    return rolling.score(buckets, spark.read.schema(models.schema).parquet(path), ACTIVITY_FEATURES,
                         "bucket_start")


def density_outliers(spark: SparkSession, base: str, eps: float = 0.3,
                     min_samples: int = 2) -> DataFrame:
    s = tables.host_samples(spark, base)
    noise = density_noise(s, ["cpu_percent", "memory_percent", "internal_connections"],
                          ["host", "ts"], eps, min_samples)
    return noise.withColumn("severity", F.lit("medium"))


DENSITY_OUTLIERS_SQL = """
with s as (select distinct on (host, ts) host, ts, coalesce(cpu_percent, 0) a, coalesce(memory_percent, 0) b,
           coalesce(internal_connections, 0)::double c from host_samples),
st as (select avg(a) ma, coalesce(nullif(stddev_pop(a), 0), 1) sa, avg(b) mb,
  coalesce(nullif(stddev_pop(b), 0), 1) sb, avg(c) mc, coalesce(nullif(stddev_pop(c), 0), 1) sc from s),
z as (select host, ts, (a - ma) / sa x, (b - mb) / sb y, (c - mc) / sc w from s, st),
n as (select p.host, p.ts, count(*) as k from z p join z q
      on (p.x - q.x) ^ 2 + (p.y - q.y) ^ 2 + (p.w - q.w) ^ 2 <= 0.09 group by p.host, p.ts),
core as (select host, ts from n where k >= 2)
select z.host, z.ts, 'medium' as severity from z
where not exists (select 1 from core where core.host = z.host and core.ts = z.ts)
  and not exists (select 1 from z q join core on core.host = q.host and core.ts = q.ts
                  where (z.x - q.x) ^ 2 + (z.y - q.y) ^ 2 + (z.w - q.w) ^ 2 <= 0.09)
"""


def labelled_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events with features and a label: 1 when an address of the event is
    an ip indicator of the threat-intelligence feed, else 0."""
    ev = tables.events(spark, base)
    ev = event_features(ev.withColumn("row_hash", F.xxhash64(*ev.columns)))
    ips = (tables.read(spark, base, "intel_indicators").filter(F.col("kind") == "ip")
                 .select(F.lower(F.trim("indicator")).alias("ip")).distinct())
    for column in ("source_ip", "destination_ip"):
        ev = ev.join(ips.select(F.col("ip").alias(f"_{column}")),
                     F.lower(F.trim(column)) == F.col(f"_{column}"), "left")
    known = F.coalesce("_source_ip", "_destination_ip").isNotNull()
    return ev.withColumn("label", known.cast("double")).drop("_source_ip", "_destination_ip")


def classified_events(spark: SparkSession, base: str) -> DataFrame:
    """Labelled events with the threat probability that a classifier learned from them.

    What the classifier reads is written out once, as it goes over the events several times.
    """
    path = run_dir(spark, "labelled_events")
    labelled_events(spark, base).select(
        "event_id", "row_hash", *EVENT_FEATURES, "etype", "esource", "label").write.parquet(path)
    data = spark.read.parquet(path)
    return classify_threats(data, fit_threat_classifier(data))


def threat_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Random forest trained on labelled events; every event gets a threat probability."""
    return classified_events(spark, base).select("event_id", "label", "probability", "prediction")


def evaluate_threats(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly flag, threat probability and the risk level of each event."""
    flagged = forest.detect(classified_events(spark, base), ["size", "dst_port", "attempts", "hour"],
                            ["row_hash"])
    return flagged.select("event_id", "anomaly", "probability",
                          F.col("probability").alias("risk"),
                          risk_level(F.col("probability")).alias("level"))


def detection_features(events: DataFrame) -> DataFrame:
    """``event_id, ts, user`` of each event with what the threat classifier reads.

    ``detections`` is the number of rules that the event hits, ``rank`` that of its severity.
    """
    # Columns of their own, so that each is computed once and not again for every rule.
    parsed = {f"_{i}": field for i, field in enumerate(detect.event_fields().values())}
    fields = dict(zip(detect.event_fields(), map(F.col, parsed)))
    hits = F.size(rules.sigma_hits(detect.SIGMA_RULES, fields)) + sum(
        rules.signature_condition(F.col("_low"), tree).cast("int") for _, tree, _ in detect.SIGNATURES)
    return event_features(
        events.withColumns(parsed | {"_low": F.lower("data")})
        .withColumn("detections", hits.cast("long"))
        .withColumn("rank", F.coalesce(severity_rank(norm("severity")), F.lit(0)))).select(
        "event_id", "ts", "user", *EVENT_FEATURES, "detections", "rank", "etype", "esource")


def with_threat_probability(events: DataFrame, labels: DataFrame) -> DataFrame:
    """``event_id, ts, user`` of each event, its ``detections`` and a learned ``probability``.

    ``labels`` has ``event_id`` (once each) and ``is_threat``. The classifier learns from the
    labelled events and also sees how many rules an event hits and its severity. Where the
    labels hold a single class, nothing can be learned and their share of threats is the
    probability of every event; it is 0 without labels.

    What the classifier reads is written out once, both to learn from and to classify.
    """
    spark = events.sparkSession
    path = run_dir(spark, "event_features")
    detection_features(events).write.parquet(path)
    data = spark.read.parquet(path)
    train = (data.join(labels, "event_id").withColumn("label", F.col("is_threat").cast("double"))
             .select(*EVENT_FEATURES, "detections", "rank", "etype", "esource", "label").checkpoint())
    share = train.agg(F.avg("label")).first()[0] or 0.0
    if 0 < share < 1:
        model = fit_threat_classifier(train, [*EVENT_FEATURES, "detections", "rank"])
        data = classify_threats(data, model)
    else:
        data = data.withColumn("probability", F.lit(share))
    return data


def fuse(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Verdict of each event from its rule hits and its threat probability."""
    p, n = F.col("probability"), F.col("detections")
    severity = (F.when(p > 0.9, "critical").when(n > 1, "high").when(p > 0.7, "medium")
                 .otherwise("low"))
    return with_threat_probability(events, labels).select("event_id", "ts", "detections", p.alias("threat_probability"),
        ((n > 0) | (p > 0.7)).alias("is_threat"), severity.alias("severity"))


def event_labels(spark: SparkSession, base: str) -> DataFrame:
    """The analysts' last label of each event."""
    return (tables.read(spark, base, "alert_updates")
            .filter((F.col("action") == "label") & F.col("is_threat").isNotNull())
            .groupBy(F.col("alert_id").alias("event_id"))
            .agg(F.max_by("is_threat", "seq").alias("is_threat")))


def fuse_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts of all events, learned from the analysts' last label of each event."""
    return fuse(tables.events(spark, base), event_labels(spark, base))


def action_steps(actions: DataFrame) -> DataFrame:
    """``user, day, previous, action``: each action of a user's day with the one before it.

    ``actions`` has ``user, ts, action``. Actions are ordered within the hour, and an hour's first
    one follows the last one of the day's hour before, so a busy user is not one task's work.
    """
    hour = F.date_trunc("hour", "ts")
    timed = actions.select("user", "ts", "action", F.to_date("ts").alias("day"), hour.alias("hour"))
    last = (timed.groupBy("user", "day", "hour")
            .agg(F.max(F.struct("ts", "action"))["action"].alias("last"))
            .select("user", "hour", F.lag("last").over(
                Window.partitionBy("user", "day").orderBy("hour")).alias("earlier")))
    within = F.lag("action").over(Window.partitionBy("user", "hour").orderBy("ts", "action"))
    return (timed.withColumn("within", within).join(last, ["user", "hour"])
            .select("user", "day", F.coalesce("within", "earlier").alias("previous"), "action"))


def sequence_scores(actions: DataFrame) -> DataFrame:
    """``user, day, events, sequence_score``: how unusual the order of a user's actions is.

    The score is the mean of 1 - p over the day's steps, p being the smoothed share of the step
    among all steps from the same action. A day with a single action has none.
    """
    steps = action_steps(actions).groupBy("user", "day", "previous", "action").agg(
        F.count("*").alias("n"))
    kinds = steps.agg(F.countDistinct("action").alias("kinds"))
    known = steps.where("previous is not null").groupBy("previous", "action").agg(
        F.sum("n").alias("times"))
    from_one = known.groupBy("previous").agg(F.sum("times").alias("starts"))
    likely = (F.col("times") + 1) / (F.col("starts") + kinds.scalar())
    likely = known.join(from_one, "previous").select("previous", "action", likely.alias("p"))
    scored = steps.join(likely, ["previous", "action"], "left")
    n = F.when(F.col("p").isNotNull(), F.col("n"))
    return scored.groupBy("user", "day").agg(
        F.sum("n").alias("events"), (F.sum(n * (1 - F.col("p"))) / F.sum(n)).alias("sequence_score"))


def score_user_days(spark: SparkSession, base: str) -> DataFrame:
    """Risk of each user's day, from the order of the actions and the worst event."""
    events = tables.events(spark, base)
    theirs = F.col("ts").isNotNull() & F.col("user").isNotNull()
    action = F.coalesce(norm("event_type"), F.lit("unknown"))
    days = sequence_scores(events.where(theirs).select("user", "ts", action.alias("action")))
    worst = (with_threat_probability(events, event_labels(spark, base)).where(theirs)
             .groupBy("user", F.to_date("ts").alias("day"))
             .agg(F.max("probability").alias("threat_probability")))
    p = F.col("threat_probability")
    return days.join(worst, ["user", "day"]).select(
        "user", "day", "events", "sequence_score", p,
        F.coalesce((F.col("sequence_score") + p) / 2, p).alias("risk"), risk_level(p).alias("alert_level"))


def score_packets(spark: SparkSession, base: str) -> DataFrame:
    """1 risky port + 1 unknown protocol + 1 bad size + 2 port scan + 2 anomaly."""
    pk = tables.packets(spark, base)
    flags = rules.packet_flags(pk)
    scans = (correlate.port_scan_sliding(pk.filter(F.col("src_ip").isNotNull()))
             .select("packet_id", F.lit(True).alias("scan")))
    anomalies = forest.detect(pk, PACKET_FEATURES, ["packet_id"]).select("packet_id", "anomaly")
    j = flags.join(scans, "packet_id", "left").join(anomalies, "packet_id", "left")
    scan = F.coalesce("scan", F.lit(False))
    anomaly = F.coalesce("anomaly", F.lit(False))
    score = (F.col("risky_port").cast("int") + F.col("unknown_protocol").cast("int")
             + F.col("bad_size").cast("int") + 2 * scan.cast("int") + 2 * anomaly.cast("int"))
    from nightjar.functions.columns import ordered_labels

    findings = ordered_labels([("port", F.col("risky_port")), ("protocol", F.col("unknown_protocol")),
                               ("size", F.col("bad_size")), ("scan", scan), ("anomaly", anomaly)])
    return j.select("packet_id", score.cast("int").alias("score"), findings.alias("findings"))


def score_behavior(spark: SparkSession, base: str) -> DataFrame:
    """0.5 per behaviour pattern plus 1.0 for an anomaly; outliers and spikes are listed."""
    s = tables.host_samples(spark, base)
    key = ["host", "ts"]
    pats = (rules.behavior_patterns(s).groupBy(*key)
                 .agg(F.array_sort(F.collect_list("pattern")).alias("_patterns")))
    anom = host_forest(s).select(*key, "anomaly")
    noise = density_noise(s, ["cpu_percent", "memory_percent", "internal_connections"], key).withColumn(
        "_outlier", F.lit(True))
    spikes = (correlate.metric_spikes(s).groupBy(*key)
                       .agg(F.array_sort(F.collect_list("finding")).alias("_spikes")))
    j = (s.select(*key).join(pats, key, "left").join(anom, key, "left")
          .join(noise, key, "left").join(spikes, key, "left"))
    empty = F.array().cast("array<string>")
    patterns = F.coalesce("_patterns", empty)
    anomaly = F.coalesce("anomaly", F.lit(False))
    score = F.size(patterns) * 0.5 + F.when(anomaly, 1.0).otherwise(0.0)
    findings = F.concat(patterns, F.when(anomaly, F.array(F.lit("anomaly"))).otherwise(empty),
                        F.when(F.col("_outlier"), F.array(F.lit("cluster_outlier"))).otherwise(empty),
                        F.coalesce("_spikes", empty))
    return j.select(*key, score.cast("double").alias("score"), findings.alias("findings"))


def host_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Critical resource, high suspicious-process and high anomaly alerts per host sample."""
    s = tables.host_samples(spark, base)
    status = (rules.host_status(s).filter(F.col("status") == "critical")
              .select("host", "ts", F.lit("system_resources").alias("alert_type"),
                      F.lit("critical").alias("severity")))
    procs = (rules.triage_process_flags(tables.read(spark, base, "processes"))
             .select("host", "ts").distinct()
             .select("host", "ts", F.lit("suspicious_process").alias("alert_type"),
                     F.lit("high").alias("severity")))
    anom = (host_forest(s).filter("anomaly")
            .select("host", "ts", F.lit("anomaly").alias("alert_type"), F.lit("high").alias("severity")))
    return status.unionByName(procs).unionByName(anom)
