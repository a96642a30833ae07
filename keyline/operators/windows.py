"""Event-time windows over keyed readings.

All windows work on an epoch-millisecond time column.  Tumbling and hopping
windows are computed arithmetically per row and aggregated with partial
(map-side) aggregation.  Session and sliding windows depend on neighbouring
rows; instead of one ordered window per key (which would put a hot key into
one task), rows are cut into (key, time bucket) groups.  Each bucket also gets
copies of the few rows near its edge that its own windows need, so every
bucket is computed independently and in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators.running import block_sums, whole_groups

MINUTE_MS = 60_000
HOUR_MS = 3_600_000


def _floor_to(t: Column, size: int) -> Column:
    return t - F.pmod(t, F.lit(size))


def tumbling(df: DataFrame, time_ms: str, size_ms: int) -> DataFrame:
    """Assign each row its epoch-aligned window [start, start + size)."""
    start = _floor_to(F.col(time_ms), size_ms)
    return df.withColumn("window_start", start).withColumn("window_end", start + F.lit(size_ms))


def window_means(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum, count and mean of ``value`` per key and window."""
    return (df.groupBy(key, "window_start", "window_end")
              .agg(F.sum(F.col(value)).cast("double").alias("total_temp"),
                   F.count(F.lit(1)).alias("count"))
              .select(key, "total_temp", "count",
                      (F.col("total_temp") / F.col("count")).alias("average_temp"),
                      "window_start", "window_end"))


def _bucket(t: Column, width: int) -> Column:
    return F.floor(t / F.lit(width)).cast("long")


def session_starts(df: DataFrame, key: str, time_ms: str, gap_ms: int,
                   bucket_ms: int = HOUR_MS, order: str | None = "seq") -> DataFrame:
    """Add ``session_start``: the first time of the row's session.

    Rows of a key ordered by time form one session while each is at most
    ``gap_ms`` after the previous one.  With ``order`` given, rows repeating
    it are copies and only one is kept (in the same pass).
    """
    if bucket_ms < gap_ms:
        raise ValueError("bucket width must be at least the session gap")
    t = F.col(time_ms)
    own = df.withColumn("_b", _bucket(t, bucket_ms)).withColumn("_ctx", F.lit(False))
    # A row within one gap of its bucket's end is also context for the next
    # bucket, where it may be the predecessor of that bucket's first rows.
    ctx = (own.where(t >= (F.col("_b") + 1) * F.lit(bucket_ms) - F.lit(gap_ms))
              .withColumn("_b", F.col("_b") + 1).withColumn("_ctx", F.lit(True)))
    rows = own.unionByName(ctx)
    part = ["_b", key]  # by time first: keys often begin alike, which makes them slow to sort
    if order:
        rows = (rows.withColumn("_copy", F.row_number().over(
                    Window.partitionBy(*part, "_ctx", order).orderBy(order)))
                    .where(F.col("_copy") == 1).drop("_copy"))
    by_time = Window.partitionBy(*part).orderBy(time_ms)
    rows = rows.withColumn("_prev", F.lag(time_ms).over(by_time))
    own_rows = rows.where(~F.col("_ctx"))
    own_rows = own_rows.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (t - F.col("_prev") > F.lit(gap_ms)), t))
    running = Window.partitionBy(*part).orderBy(time_ms).rangeBetween(Window.unboundedPreceding, 0)
    own_rows = own_rows.withColumn("_run", F.max("_start").over(running))
    # The latest session start of all earlier buckets of the key.
    summary = own_rows.groupBy(*part).agg(F.max("_start").alias("_bstart"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_b", F.max("_bstart").over(earlier).alias("_carry"))
    out = own_rows.join(carry, on=part, how="left")
    out = out.withColumn("session_start", F.coalesce(F.col("_run"), F.col("_carry")))
    return out.drop("_b", "_ctx", "_prev", "_start", "_run", "_carry")


def session_means(df: DataFrame, key: str, time_ms: str, value: str, gap_ms: int,
                  bucket_ms: int = HOUR_MS, order: str | None = "seq") -> DataFrame:
    """Sum, count and mean per session; bounds are the first and last row times."""
    s = session_starts(df, key, time_ms, gap_ms, bucket_ms, order)
    return (s.groupBy(key, "session_start")
             .agg(F.sum(F.col(value)).cast("double").alias("total_temp"),
                  F.count(F.lit(1)).alias("count"),
                  F.max(time_ms).alias("window_end"))
             .select(key, "total_temp", "count",
                     (F.col("total_temp") / F.col("count")).alias("average_temp"),
                     F.col("session_start").alias("window_start"), "window_end"))


def _in_blocks(df: DataFrame, key: str, times: list[Column], width: int, tasks: int | None, distinct: bool) -> DataFrame:
    """Each row once in every block ``_b`` of its key that holds one of ``times``; whole blocks lie in one task."""
    rows = df.withColumn("_b", F.explode(F.array_distinct(F.array(*[_bucket(t, width) for t in times]))))
    rows = rows.repartition(tasks, key, "_b") if tasks else rows.repartition(key, "_b")
    return rows.distinct() if distinct else rows


def _means(sums: DataFrame, key: str) -> DataFrame:
    return sums.select(key, F.col("total").cast("double").alias("total_temp"), F.col("n").alias("count"),
                       (F.col("total") / F.col("n")).alias("average_temp"), "window_start", "window_end")


def hopping_means(df: DataFrame, key: str, time_ms: str, value: str, size_ms: int, advance_ms: int, tasks: int | None = None,
                  clock: str | None = None, grace_ms: int = 0, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sum, count and mean per key and window [k*advance, k*advance + size); equal rows count once.

    A bucket gets all rows of the windows that start in it, so rows move once, and each
    of the ``tasks`` only adds up its own.  ``clock`` and ``grace_ms`` are those of ``hopping_sums``.
    """
    if bucket_ms < size_ms:
        raise ValueError("bucket width must be at least the window size")
    pane = _floor_to(F.col(time_ms), advance_ms)
    rows = _in_blocks(df, key, [pane - F.lit(size_ms - advance_ms), pane], bucket_ms, tasks, distinct=True)
    sums = hopping_sums(rows, [key, "_b"], time_ms, {"total": F.col(value), "n": F.lit(1)}, size_ms, advance_ms, clock, grace_ms)
    return _means(sums.where(_bucket(F.col("window_start"), bucket_ms) == F.col("_b")), key)


def sliding_means(df: DataFrame, key: str, time_ms: str, value: str, size_ms: int, bucket_ms: int = HOUR_MS,
                  order: str | None = "seq", tasks: int | None = None, clock: str | None = None, grace_ms: int = 0) -> DataFrame:
    """Sum, count and mean of a whole-numbered ``value`` over the windows of ``sliding_sums``.

    With ``order`` given, rows repeating it are copies and only one is kept (in the same pass).
    """
    rows = df.select(key, time_ms, value, *[c for c in (order, clock) if c])
    sums = sliding_sums(rows, key, time_ms, {"total": F.col(value), "n": F.lit(1)}, size_ms, clock, grace_ms, bucket_ms, tasks,
                        distinct=order is not None)
    return _means(sums, key)


def hopping_sums(df: DataFrame, key: str | list[str], time_ms: str, values: dict[str, Column], size_ms: int, advance_ms: int,
                 clock: str | None = None, grace_ms: int = 0) -> DataFrame:
    """Sums of ``values`` per key and window [k*advance, k*advance + size), added up in panes.

    Windows that start one ``advance_ms`` apart share most of their rows, so rows
    are first summed in panes of that width and only these sums go into every window
    that holds the pane.  With ``clock``, a row counts only in windows whose end plus
    ``grace_ms`` lies after it.  ``advance_ms`` must divide ``size_ms``; equal, they give
    tumbling windows.
    """
    if size_ms % advance_ms:
        raise ValueError("the window size must be a multiple of the advance")
    keys = [key] if isinstance(key, str) else key
    pane, n = _floor_to(F.col(time_ms), advance_ms), size_ms // advance_ms
    # The latest window starts with the pane; of the earlier ones the row misses those closed by its clock.
    open_for = F.ceil((pane + F.lit(size_ms + grace_ms) - F.col(clock)) / F.lit(advance_ms)) if clock else F.lit(n)
    panes = df.groupBy(*keys, pane.alias("_pane"), F.least(open_for, F.lit(n)).cast("int").alias("_open")).agg(
        *[F.sum(v).alias(name) for name, v in values.items()]).where("_open > 0")
    shared = panes.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_open") - 1)))
    start = F.col("_pane") - F.col("_k") * F.lit(advance_ms)
    return (shared.groupBy(*keys, start.alias("window_start")).agg(*[F.sum(name).alias(name) for name in values])
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def sliding_sums(df: DataFrame, key: str, time_ms: str, values: dict[str, Column], size_ms: int,
                 clock: str | None = None, grace_ms: int = 0, block_ms: int = HOUR_MS, tasks: int | None = None,
                 distinct: bool = False) -> DataFrame:
    """Sums of ``values`` per key over data-driven windows [s, s + size], both ends inclusive.

    A row at t opens [t - size, t] (start clamped at 0) and [t + 1, t + 1 + size].
    With ``clock``, it opens and counts in only those windows whose end plus
    ``grace_ms`` isn't before its clock.  So each row counts for one range of window
    starts, and running sums over where the ranges begin and end answer all windows,
    however many rows they share.
    The sums start anew in each block of ``block_ms``, with copies of the rows whose
    range reaches into it; ``tasks`` share the blocks, each holding some blocks at a time,
    and with ``distinct`` equal rows count once.
    ``opened`` sums the values of the rows that open the window, as a struct.  Windows
    without a row are left out; ``values`` are whole numbers, so that sums stay exact.
    """
    if block_ms <= size_ms:
        raise ValueError("block width must exceed the window size")
    t, late = F.col(time_ms), (F.col(clock) - F.lit(size_ms + grace_ms)) if clock else F.lit(None).cast("long")
    rows = _in_blocks(df.where(t.isNotNull()), key, [t - F.lit(size_ms), t, F.greatest(t - F.lit(size_ms), F.lit(0)), t + F.lit(1)],
                      block_ms, tasks, distinct)
    rows = rows.select(key, "_b", t.cast("long").alias("_t"), late.alias("_late"),
                       *[v.cast("long").alias(name) for name, v in values.items()])
    long = T.LongType()
    sums = T.StructType([T.StructField(name, long) for name in values])
    schema = T.StructType([df.schema[key], T.StructField("window_start", long), *sums.fields, T.StructField("opened", sums)])
    names = list(values)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in whole_groups(batches, ["_b", key]):
            yield from block_sums(blocks, key, names, size_ms, block_ms).to_batches(max_chunksize=50_000)

    # By time first: keys often begin alike, and then each comparison of the sort would have to read them whole.
    return (rows.sortWithinPartitions("_b", key).mapInArrow(add_up, schema)
            .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))
