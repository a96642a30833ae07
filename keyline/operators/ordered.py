"""Order-dependent computations split into blocks, so no key lands in one task.

Running values in arrival order (a per-partition clock, running statistics per
company) are prefix aggregates.  Computed with one window per key, a key with a
third of the log would be computed by a single task.  Here the order column is
cut into blocks: each block computes its own running values in parallel and
adds a carry, the aggregate of all earlier blocks of the same key, taken from
a small per-block summary table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """How many tasks ``df`` is dealt to, so that one gets about ``rows`` however large the table is.

    Counts the rows, so ``df`` should be a table as it is read.  Never fewer than the
    session's shuffle partitions.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / rows))


def block_width(df: DataFrame, order: str, target_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Width of ``order`` blocks holding about ``target_rows`` rows each.

    Runs one small aggregate (min, max, count of one column).
    """
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return 1
    n_blocks = max(1, math.ceil(row["n"] / target_rows))
    return max(1, math.ceil((row["hi"] - row["lo"] + 1) / n_blocks))


def block_of(order: Column, width: int) -> Column:
    """Block number of an integer order column."""
    return F.floor(order / F.lit(width)).cast("long")


def prefix_aggregate(df: DataFrame, keys: list[str], order: str,
                     sums: dict[str, Column], maxes: dict[str, Column] | None = None,
                     width: int | None = None, dedupe: bool = False, tasks: int | None = None) -> DataFrame:
    """Add running sums and maxima over rows of each key up to the current row.

    ``sums`` and ``maxes`` map output names to per-row values.  Rows with the
    same ``order`` value are peers and share their running values.  With
    ``dedupe``, rows repeating ``order`` within a key are taken as copies and
    only one is kept, in the same pass, by so many ``tasks``.
    """
    maxes = maxes or {}
    if width is None:
        width = block_width(df, order)
    d = df.withColumn("_blk", block_of(F.col(order), width))
    for name, expr in {**sums, **maxes}.items():
        d = d.withColumn(f"_v_{name}", expr)
    raw = d
    part = keys + ["_blk"]
    if dedupe:
        # One shuffle by (key, block) serves both the copy removal and the
        # running window below.
        d = d.repartition(tasks, *part) if tasks else d.repartition(*part)
        d = (d.withColumn("_copy", F.row_number().over(
                Window.partitionBy(*part, order).orderBy(order)))
              .where(F.col("_copy") == 1).drop("_copy"))
    run = Window.partitionBy(*part).orderBy(order).rangeBetween(Window.unboundedPreceding, 0)
    windowed = d
    for name in sums:
        windowed = windowed.withColumn(f"_r_{name}", F.sum(f"_v_{name}").over(run))
    for name in maxes:
        windowed = windowed.withColumn(f"_r_{name}", F.max(f"_v_{name}").over(run))

    # Per-block totals, then the carry of all earlier blocks of the key.
    # Maxima ignore copies, so their summary is aggregated straight from the
    # input with map-side partial aggregation; sums need the copy-free rows.
    aggs = [F.sum(f"_v_{n}").alias(f"_b_{n}") for n in sums]
    aggs += [F.max(f"_v_{n}").alias(f"_b_{n}") for n in maxes]
    summary = (d if sums and dedupe else raw).groupBy(*part).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.sum(f"_b_{n}").over(before).alias(f"_c_{n}") for n in sums]
    carry_cols += [F.max(f"_b_{n}").over(before).alias(f"_c_{n}") for n in maxes]
    carry = summary.select(*keys, "_blk", *carry_cols)

    out = windowed.join(carry, on=keys + ["_blk"], how="left")
    for name in sums:
        out = out.withColumn(name, F.coalesce(F.col(f"_c_{name}"), F.lit(0)) + F.col(f"_r_{name}"))
    for name in maxes:
        out = out.withColumn(name, F.greatest(F.col(f"_c_{name}"), F.col(f"_r_{name}")))
    drop = ["_blk"] + [c for c in out.columns if c.startswith(("_v_", "_r_", "_c_"))]
    return out.drop(*drop)


def partition_clock(df: DataFrame, time_ms: Column, by: list[str] | None = None,
                    order: str = "seq", out: str = "clock", width: int | None = None,
                    dedupe: bool = True, tasks: int | None = None) -> DataFrame:
    """Add the stream-time clock: the largest event time seen so far per group.

    For each row x the clock is the largest ``time_ms`` among rows of x's
    group (by default its log partition) whose ``order`` is at most x's.  It is
    the time a stream processor reading the partition in arrival order has
    observed when x arrives, and decides lateness.  With ``dedupe`` repeated
    deliveries (equal ``order``) are reduced to one row in the same pass.
    """
    by = by if by is not None else ["log_partition"]
    return prefix_aggregate(df, by, order, sums={}, maxes={out: time_ms},
                            width=width, dedupe=dedupe, tasks=tasks)
