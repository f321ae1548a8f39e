"""Skew-safe window building blocks.

A window partitioned only by an entity key puts every row of that key into one task.
An attacker address or a busy domain controller can hold a large share of all rows, so
the frames here are also cut by time:

* Bounded trailing frames (``(t - W, t]``) use *time slices*: each row is computed in
  the slice that holds its time, and rows within the look-back of the next slice are
  copied there as read-only context. A hot key spreads over as many tasks as it has
  slices, and each task sees at most one slice plus the look-back.
* Unbounded running totals use a two-level prefix sum: totals per (key, slice) are
  summed over earlier slices (a table of one row per key and slice), then added to a
  running sum inside each slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.columns import micros

HOUR_US = 3_600 * 1_000_000
DAY_US = 24 * HOUR_US

SLICE = "_slice"
OWN = "_own"
US = "_us"


def default_slice(lookback_us: int) -> int:
    """Slice width: at least four look-backs (so copies add at most a quarter) and a day."""
    return max(4 * lookback_us, DAY_US)


def with_time_slices(df: DataFrame, ts: str, lookback_us: int,
                     slice_us: int | None = None) -> DataFrame:
    """Rows tagged with ``_slice`` and ``_own``, plus context copies for the next slice.

    A row at time t in slice s is kept once as an own row of s; when
    t >= start(s + 1) - lookback it is also emitted as a context row of s + 1. Frames
    that look back at most ``lookback_us`` from an own row are then complete inside
    the row's (key, slice) partition.
    """
    slice_us = slice_us or default_slice(lookback_us)
    if lookback_us > slice_us:
        raise ValueError("look-back must not exceed the slice width")
    us = micros(ts)
    s = F.floor(us / F.lit(slice_us))
    copy = us >= (s + 1) * F.lit(slice_us) - F.lit(lookback_us)
    tags = F.array_compact(F.array(
        F.struct(s.alias(SLICE), F.lit(True).alias(OWN)),
        F.when(copy, F.struct((s + 1).alias(SLICE), F.lit(False).alias(OWN))),
    ))
    return (df.withColumn(US, us)
              .withColumn("_tag", F.explode(tags))
              .withColumn(SLICE, F.col("_tag." + SLICE))
              .withColumn(OWN, F.col("_tag." + OWN))
              .drop("_tag"))


def sliced_window(keys: Sequence[str]) -> Window:
    """Window spec over a (key, slice) partition, ordered by time in microseconds."""
    return Window.partitionBy(*keys, SLICE).orderBy(US)


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col(OWN)).drop(OWN, SLICE, US)


def trailing_count(df: DataFrame, keys: Sequence[str], ts: str, window_us: int,
                   out: str = "in_window", slice_us: int | None = None) -> DataFrame:
    """Count of rows of the same key with time in ``(t - W, t]``, itself included.

    Rows at equal times all count. Ties in time across slices cannot split a frame,
    because a frame never reaches further back than the copied look-back.
    """
    tagged = with_time_slices(df, ts, window_us, slice_us)
    frame = sliced_window(keys).rangeBetween(-(window_us - 1), 0)
    return own_rows(tagged.withColumn(out, F.count(F.lit(1)).over(frame)))


def running_sum(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str | Column],
                value: str | Column | Sequence[str | Column], out: str | Sequence[str],
                slice_us: int = DAY_US) -> DataFrame:
    """Running sum of ``value`` per key in the order (slice, ``order``...), current row included.

    ``order`` must start with the time column so that slice order agrees with it, and
    must end with a unique tie-break. Keys may be empty for one global order; the
    per-slice totals then form a small table of one row per slice. ``value`` and
    ``out`` may be lists, to compute several running sums over one pass of the input.
    """
    values = list(value) if isinstance(value, (list, tuple)) else [value]
    outs = list(out) if isinstance(out, (list, tuple)) else [out]
    if len(values) != len(outs):
        raise ValueError("one output name per value")
    vcols = [f"_v{i}" for i in range(len(values))]
    base = df.withColumn(SLICE, F.floor(micros(ts) / F.lit(slice_us)))
    for name, v in zip(vcols, values):
        base = base.withColumn(name, (F.col(v) if isinstance(v, str) else v).cast("long"))
    totals = base.groupBy(*keys, SLICE).agg(*[F.sum(v).alias(f"_t{v}") for v in vcols])
    before = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias("_o_" + k) for k in [*keys, SLICE]],
        *[F.coalesce(F.sum(f"_t{v}").over(before), F.lit(0)).alias(f"_off{v}") for v in vcols])
    inner = Window.partitionBy(*keys, SLICE).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    cond = [F.col(k).eqNullSafe(F.col("_o_" + k)) for k in [*keys, SLICE]]
    cond = reduce(lambda a, b: a & b, cond)
    joined = base.join(offsets, cond, "inner").drop(*["_o_" + k for k in [*keys, SLICE]])
    for name, v in zip(outs, vcols):
        joined = joined.withColumn(name, F.col(f"_off{v}") + F.sum(v).over(inner))
    return joined.drop(*vcols, *[f"_off{v}" for v in vcols], SLICE)


def next_time(df: DataFrame, keys: Sequence[str], ts: str, out: str,
              slice_us: int = DAY_US) -> DataFrame:
    """The next ``ts`` of the same key (a ``lead``), computed per (key, slice).

    The last row of a slice takes the first time of the key's next non-empty slice,
    read from a table of one row per key and slice, so no key is ordered in one task.
    """
    base = df.withColumn(SLICE, F.floor(micros(ts) / F.lit(slice_us)))
    firsts = base.groupBy(*keys, SLICE).agg(F.min(ts).alias("_first"))
    nxt = firsts.withColumn("_next_first", F.lead("_first").over(
        Window.partitionBy(*keys).orderBy(SLICE))).drop("_first")
    nxt = nxt.select(*[F.col(k).alias("_o_" + k) for k in [*keys, SLICE]], "_next_first")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col("_o_" + k)) for k in [*keys, SLICE]])
    joined = base.join(nxt, cond, "inner").drop(*["_o_" + k for k in [*keys, SLICE]])
    inner = Window.partitionBy(*keys, SLICE).orderBy(ts)
    return (joined.withColumn(out, F.coalesce(F.lead(ts).over(inner), F.col("_next_first")))
                  .drop("_next_first", SLICE))


def with_row_buckets(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str | Column],
                     lookback_rows: int, bucket_rows: int = 100_000) -> DataFrame:
    """Rows tagged for row-count frames (the last ``lookback_rows`` rows of a key).

    Each row gets its position ``_idx`` in the key's order (a two-level running count),
    then a bucket of ``bucket_rows`` positions; the last ``lookback_rows`` rows of each
    bucket are copied into the next one as context (``_own`` false). A frame of up to
    ``lookback_rows`` preceding rows is then complete inside (key, bucket), and no key
    holds more than one bucket plus its context in a task.
    """
    if lookback_rows >= bucket_rows:
        raise ValueError("look-back must be shorter than a bucket")
    indexed = running_sum(df.withColumn("_one", F.lit(1)), keys, ts, order, "_one", "_idx").drop("_one")
    pos = F.col("_idx") - 1
    b = F.floor(pos / F.lit(bucket_rows))
    copy = pos % F.lit(bucket_rows) >= F.lit(bucket_rows - lookback_rows)
    tags = F.array_compact(F.array(F.struct(b.alias("_b"), F.lit(True).alias(OWN)),
                                   F.when(copy, F.struct((b + 1).alias("_b"), F.lit(False).alias(OWN)))))
    return (indexed.withColumn("_tag", F.explode(tags))
                   .withColumn("_b", F.col("_tag._b")).withColumn(OWN, F.col(f"_tag.{OWN}")).drop("_tag"))
