"""Time-window and sequence correlation over event, packet and sample tables.

All frames are event-time frames. Bounded frames go through the time-sliced windows of
``nightjar.operators.windows`` so that one hot key never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.columns import group_key, micros, null_as, seconds_between
from nightjar.operators.windows import (
    DAY_US, HOUR_US, OWN, SLICE, US, next_time, own_rows, running_sum, sliced_window, trailing_count,
    with_time_slices,
)

MINUTE_US = 60 * 1_000_000


def correlate_frequency(events: DataFrame, keys: Sequence[str], n: int, window_us: int,
                        rule_name: str, severity: str = "high",
                        detector: str = "correlation") -> DataFrame:
    """Alert on each row whose key has at least ``n`` rows in the trailing ``(t - W, t]``.

    ``events`` is already filtered to the rows the pattern counts. A missing key part
    reads 'unknown' both for grouping and in ``group_key``.
    """
    keyed = events
    kcols = []
    for k in keys:
        keyed = keyed.withColumn("_k_" + k, null_as(k))
        kcols.append("_k_" + k)
    counted = trailing_count(keyed, kcols, "ts", window_us, "in_window")
    return (counted.filter(F.col("in_window") >= n)
                   .withColumn("group_key", group_key(list(keys)))
                   .withColumn("rule_name", F.lit(rule_name))
                   .withColumn("severity", F.lit(severity))
                   .withColumn("detector", F.lit(detector))
                   .drop(*kcols))


def correlate_sequence(events: DataFrame, steps: Sequence[Column], keys: Sequence[str],
                       window_us: int) -> DataFrame:
    """Rows of the last step that complete the ordered steps within the window.

    Step k at time t_k needs step k-1 at a strictly earlier time, and the first step
    must be later than t_last - W. The latest feasible start time is carried forward:
    s_1 = t on step-1 rows, and s_k = max s_(k-1) over strictly earlier rows in
    ``(t - W, t)``. A last-step row alerts when s_n > t - W; ``start_us`` is s_n.
    Every frame is bounded by W, so the look-back is (steps - 1) * W.
    """
    nsteps = len(steps)
    lookback = (nsteps - 1) * window_us
    slice_us = max(4 * lookback, DAY_US)
    tagged = events
    for i, cond in enumerate(steps):
        tagged = tagged.withColumn(f"_step{i}", cond)
    tagged = with_time_slices(tagged, "ts", lookback, slice_us)
    earlier = sliced_window(keys).rangeBetween(-(window_us - 1), -1)
    tagged = tagged.withColumn("_s0", F.when(F.col("_step0"), F.col(US)))
    for i in range(1, nsteps):
        tagged = tagged.withColumn(
            f"_s{i}", F.when(F.col(f"_step{i}"), F.max(f"_s{i - 1}").over(earlier)))
    last = f"_s{nsteps - 1}"
    hits = tagged.filter(F.col(OWN) & (F.col(last) > F.col(US) - F.lit(window_us)))
    hits = hits.withColumn("start_us", F.col(last))
    drop = [f"_step{i}" for i in range(nsteps)] + [f"_s{i}" for i in range(nsteps)]
    return own_rows(hits.drop(*drop).withColumn(OWN, F.lit(True)))


def port_scan_sliding(packets: DataFrame, n: int = 10, window_us: int = MINUTE_US,
                      slice_us: int = HOUR_US) -> DataFrame:
    """Packets whose source reached more than ``n`` distinct ports in the earlier minute.

    Counts distinct non-zero destination ports among strictly earlier packets of the
    same source in ``(t - W, t)``. Packets are cut into (source, time slice) groups, with
    the last ``W`` of each slice copied into the next one, so every packet's frame is
    complete inside its own group and a scanning source spreads over many tasks.

    Inside a group a port covers the open interval (u, u + W) after each of its packets
    at u; overlapping coverage of one port merges into one interval (found with
    ``lag``/``lead`` per port). The count at t is the number of intervals with
    start < t < end: a running sum of +1 at starts and -1 at ends, read at each packet
    (ends before packets before starts at equal times). Work is linear in the packets.
    """
    pk = with_time_slices(packets.select("packet_id", "src_ip", "ts", "dst_port"), "ts",
                          window_us, slice_us)
    per_port = Window.partitionBy("src_ip", "dst_port", SLICE).orderBy(US)
    prev_gap = F.col(US) - F.lag(US).over(per_port)
    next_gap = F.lead(US).over(per_port) - F.col(US)
    marks = F.array_compact(F.array(
        F.when(prev_gap.isNull() | (prev_gap >= window_us),
               F.struct(F.col(US).alias("_at"), F.lit(2).alias("_rank"), F.lit(1).alias("_v"))),
        F.when(next_gap.isNull() | (next_gap >= window_us),
               F.struct((F.col(US) + F.lit(window_us)).alias("_at"), F.lit(0).alias("_rank"),
                        F.lit(-1).alias("_v")))))
    bounds = (pk.filter(F.col("dst_port").isNotNull() & (F.col("dst_port") != 0))
                .select("src_ip", SLICE, marks.alias("_marks"))
                .select("src_ip", SLICE, F.explode("_marks").alias("_m"))
                .select("src_ip", SLICE, "_m._at", "_m._rank", "_m._v",
                        F.lit(None).cast("long").alias("packet_id"),
                        F.lit(None).cast("timestamp").alias("ts")))
    probes = pk.filter(F.col(OWN)).select(
        "src_ip", SLICE, F.col(US).alias("_at"), F.lit(1).alias("_rank"), F.lit(0).alias("_v"),
        "packet_id", "ts")
    sweep = Window.partitionBy("src_ip", SLICE).orderBy("_at", "_rank").rowsBetween(
        Window.unboundedPreceding, 0)
    counted = bounds.unionByName(probes).withColumn("distinct_ports", F.sum("_v").over(sweep))
    return (counted.filter((F.col("_rank") == 1) & (F.col("distinct_ports") > n))
                   .select("packet_id", "src_ip", "ts", F.col("distinct_ports").cast("long")))


def port_scan_cumulative(packets: DataFrame, n: int = 10) -> DataFrame:
    """Packets after which their source has touched more than ``n`` distinct ports.

    A (source, port) pair counts from its first packet in (ts, packet_id) order. First
    packets come from a grouped ``min``, which aggregates partially on the map side,
    so one busy (source, port) pair never sorts in a single task. Each first packet is
    a +1 mark swept with the packets in (ts, packet_id) order, marks before packets,
    by the two-level running sum, so a scanning source is spread over many tasks.
    """
    firsts = (packets.filter(F.col("dst_port").isNotNull())
                     .groupBy("src_ip", "dst_port")
                     .agg(F.min(F.struct("ts", "packet_id")).alias("_f"))
                     .select("src_ip", F.col("_f.ts").alias("ts"), F.col("_f.packet_id").alias("packet_id"),
                             F.lit(0).alias("_rank"), F.lit(1).alias("_first")))
    probes = packets.withColumn("_rank", F.lit(1)).withColumn("_first", F.lit(0))
    swept = probes.unionByName(firsts, allowMissingColumns=True)
    counted = running_sum(swept, ["src_ip"], "ts", ["ts", "packet_id", "_rank"], "_first",
                          "ports_so_far")
    return (counted.filter((F.col("_rank") == 1) & (F.col("ports_so_far") > n))
                   .drop("_first", "_rank"))


def per_second(df: DataFrame, value: str | Column | None = None, out: str = "value") -> DataFrame:
    """Rows grouped into UTC seconds: ``second`` and a count or a sum of ``value``."""
    second = F.date_trunc("second", F.col("ts")).alias("second")
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return df.groupBy(second).agg(agg.alias(out))


def volume_outliers(packets: DataFrame, k: float = 2.0, min_history: int = 60) -> DataFrame:
    """Seconds whose bytes exceed mean + k population deviations of all earlier seconds.

    The table of seconds holds one row per second with traffic, so one ordered pass
    over it is cheap; the running moments are exact sums of x and x squared.
    """
    secs = per_second(packets, F.col("length").cast("long"), "bytes")
    w = Window.orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    stats = (secs.withColumn("_n", F.count(F.lit(1)).over(w))
                 .withColumn("mean", F.avg(F.col("bytes").cast("double")).over(w))
                 .withColumn("stddev", F.stddev_pop(F.col("bytes").cast("double")).over(w)))
    return (stats.filter((F.col("_n") > min_history)
                         & (F.col("bytes") > F.col("mean") + k * F.col("stddev")))
                 .withColumn("severity", F.lit("medium"))
                 .select("second", "bytes", "mean", "stddev", "severity"))


def previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
             cols: Sequence[str]) -> DataFrame:
    """Adds ``prev_<c>`` for each column: its value on the key's previous row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    for c in cols:
        df = df.withColumn("prev_" + c, F.lag(c).over(w))
    return df


def metric_spikes(samples: DataFrame, cpu: float = 50.0, memory: float = 30.0,
                  sent: int = 1_000_000) -> DataFrame:
    """Findings against the host's previous sample: CPU, memory and sent-byte jumps."""
    s = previous(samples, ["host"], ["ts"], ["cpu_percent", "memory_percent", "bytes_sent"])
    d_cpu = F.col("cpu_percent") - F.col("prev_cpu_percent")
    d_mem = F.col("memory_percent") - F.col("prev_memory_percent")
    d_sent = (F.col("bytes_sent") - F.col("prev_bytes_sent")).cast("double")
    findings = F.array_compact(F.array(
        F.when(F.abs(d_cpu) > cpu, F.struct(F.lit("cpu_spike").alias("finding"),
                                            d_cpu.alias("change"), F.lit("medium").alias("severity"))),
        F.when(F.abs(d_mem) > memory, F.struct(F.lit("memory_spike").alias("finding"),
                                               d_mem.alias("change"), F.lit("medium").alias("severity"))),
        F.when(d_sent > sent, F.struct(F.lit("traffic_spike").alias("finding"),
                                       d_sent.alias("change"), F.lit("high").alias("severity"))),
    ))
    return (s.select("host", "ts", F.explode(findings).alias("f"))
             .select("host", "ts", "f.finding", "f.change", "f.severity"))


def counter_rates(samples: DataFrame, limits: dict[str, float] | None = None) -> DataFrame:
    """Per-second rates between consecutive samples; a counter that fell gives no rate."""
    limits = limits or {"bytes_sent": 1e6, "bytes_recv": 1e6,
                        "packets_sent": 1000.0, "packets_recv": 1000.0}
    names = list(limits)
    s = previous(samples, ["host"], ["ts"], [*names, "ts"])
    elapsed = seconds_between("ts", "prev_ts")
    rates = F.array(*[F.struct(F.lit(c).alias("counter"),
                               F.when((F.col(c) >= F.col("prev_" + c)) & (elapsed > 0),
                                      (F.col(c) - F.col("prev_" + c)) / elapsed).alias("rate"),
                               F.lit(limits[c]).alias("limit"))
                      for c in names])
    return (s.filter(F.col("prev_ts").isNotNull())
             .select("host", "ts", F.explode(rates).alias("r"))
             .filter(F.col("r.rate").isNotNull())
             .select("host", "ts", F.col("r.counter").alias("counter"),
                     F.col("r.rate").alias("rate"),
                     (F.col("r.rate") > F.col("r.limit")).alias("flagged")))


def process_traffic_rate(conns: DataFrame, limit: float = 1e6) -> DataFrame:
    """Processes whose summed connection bytes grow faster than ``limit`` per second."""
    traffic = (conns.filter(F.col("pid").isNotNull())
                    .groupBy("host", "pid", "ts")
                    .agg(F.sum(F.coalesce(F.col("bytes_sent"), F.lit(0))
                               + F.coalesce(F.col("bytes_recv"), F.lit(0))).alias("traffic")))
    t = previous(traffic, ["host", "pid"], ["ts"], ["traffic", "ts"])
    elapsed = seconds_between("ts", "prev_ts")
    rated = t.filter(F.col("prev_ts").isNotNull() & (elapsed > 0)).withColumn(
        "rate", (F.col("traffic") - F.col("prev_traffic")) / elapsed)
    return rated.filter(F.col("rate") > limit).select("host", "pid", "ts", "rate")


def memory_growth(procs: DataFrame, factor: float = 1.5) -> DataFrame:
    """Process rows whose memory exceeds ``factor`` times the same process's previous row."""
    w = Window.partitionBy("host", "pid", "name").orderBy("ts")
    p = procs.withColumn("previous", F.lag("memory_percent").over(w))
    return (p.filter(F.col("memory_percent").isNotNull() & F.col("previous").isNotNull()
                     & (F.col("memory_percent") > factor * F.col("previous")))
             .select("host", "pid", "name", "ts", "memory_percent", "previous"))


def event_rate(events: DataFrame, window_s: int = 60) -> DataFrame:
    """For each second with events: events with ts in [s_end - W, s_end], both ends closed.

    Events are first counted per second; the closed window then covers the whole
    seconds s - W + 1 .. s plus the events of second s - W at its last microsecond,
    which are counted separately. The per-second table is cut into time slices with a
    W-second look-back, so the timeline is never ordered in one task.
    """
    us = micros("ts")
    per_sec = events.select(F.floor(us / 1_000_000).alias("sec"),
                            ((us % 1_000_000) == 999_999).alias("_edge"))
    counts = (per_sec.groupBy("sec").agg(F.count(F.lit(1)).alias("n"), F.count_if("_edge").alias("edge"))
                     .withColumn("second", F.timestamp_seconds("sec")))
    tagged = with_time_slices(counts, "second", window_s * 1_000_000)
    full = sliced_window([]).rangeBetween(-(window_s - 1) * 1_000_000, 0)
    edge = sliced_window([]).rangeBetween(-window_s * 1_000_000, -window_s * 1_000_000)
    rated = (tagged.withColumn("_full", F.sum("n").over(full))
                   .withColumn("_edge_prev", F.coalesce(F.sum("edge").over(edge), F.lit(0))))
    return own_rows(rated).select("second", (F.col("_full") + F.col("_edge_prev")).cast("long").alias("rate"))


def threat_level(critical: Column, high: Column, medium: Column | None = None) -> Column:
    """CRITICAL if any critical, else HIGH above 2 high, else MEDIUM above 5 medium, else LOW."""
    out = F.when(critical > 0, "CRITICAL").when(high > 2, "HIGH")
    if medium is not None:
        out = out.when(medium > 5, "MEDIUM")
    return out.otherwise("LOW")


def running_threat_level(alerts: DataFrame) -> DataFrame:
    """High and critical counts so far after each alert in (ts, alert_id) order."""
    marked = (alerts.withColumn("_h", (F.col("severity") == "high").cast("int"))
                    .withColumn("_c", (F.col("severity") == "critical").cast("int")))
    order = ["ts", F.col("alert_id").asc_nulls_first()]
    counted = running_sum(marked, [], "ts", order, ["_h", "_c"], ["high", "critical"]).drop("_h", "_c")
    return counted.select("alert_id", "ts", "high", "critical",
                          threat_level(F.col("critical"), F.col("high")).alias("level"))


def sustained_runs(series: DataFrame, keys: Sequence[str], cond: Column, hold_us: int,
                   severity: str) -> DataFrame:
    """Maximal runs of consecutive rows where ``cond`` holds, lasting at least ``hold_us``."""
    w = Window.partitionBy(*keys).orderBy("ts")
    marked = series.withColumn("_in", F.coalesce(cond, F.lit(False)))
    marked = marked.withColumn(
        "_start", F.col("_in") & ~F.coalesce(F.lag("_in").over(w), F.lit(False)))
    marked = marked.withColumn("_run", F.sum(F.col("_start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (marked.filter("_in").groupBy(*keys, "_run")
                  .agg(F.min("ts").alias("run_start"), F.max("ts").alias("run_end"),
                       F.count(F.lit(1)).alias("samples")))
    return (runs.filter(micros("run_end") - micros("run_start") >= hold_us)
                .withColumn("severity", F.lit(severity)).drop("_run"))


def counter_increase(samples: DataFrame, counter: str = "bytes_recv",
                     window_us: int = 300 * 1_000_000) -> DataFrame:
    """Reset-aware increase over ``(t - W, t]``: a counter that fell counts its new value."""
    w = Window.partitionBy("host").orderBy("ts")
    prev = F.lag(counter).over(w)
    delta = (F.when(prev.isNull(), F.lit(0))
              .when(F.col(counter) < prev, F.col(counter))
              .otherwise(F.col(counter) - prev))
    d = samples.withColumn("_delta", delta)
    tagged = with_time_slices(d, "ts", window_us)
    frame = sliced_window(["host"]).rangeBetween(-(window_us - 1), 0)
    out = own_rows(tagged.withColumn("increase", F.sum("_delta").over(frame)))
    return out.select("host", "ts", F.col("increase").cast("long").alias("increase"),
                      (F.col("increase") / F.lit(window_us / 1_000_000)).alias("rate"))


def silent_gaps(events: DataFrame, key: str, gap_us: int, as_of: str | None) -> DataFrame:
    """Gaps longer than ``gap_us`` between consecutive events of a key.

    The next event comes from the time-sliced ``next_time``; the last event of a key is
    followed by ``as_of`` when given, else it closes nothing.
    """
    g = next_time(events.select(key, "ts"), [key], "ts", "silent_until")
    if as_of is not None:
        g = g.withColumn("silent_until", F.coalesce("silent_until", F.to_timestamp(F.lit(as_of))))
    return (g.filter(micros("silent_until") - micros("ts") > gap_us)
             .select(key, F.col("ts").alias("silent_from"), "silent_until"))
