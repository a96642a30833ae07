"""Joins of keyed logs: interval, as-of, foreign-key and replicated lookups.

* ``interval_join`` pairs same-key records whose times lie within a band.  The
  band is turned into an equi-join on (key, time bucket): each right row sits
  in one bucket, each left row probes the one or two buckets its band touches.
  A hot key is spread over its time buckets instead of one task.
* ``asof_join`` gives each left row the right row of the same key with the
  latest order value not after the left row's.  Rows are cut into (key,
  bucket) groups; each group is seeded with the last right row of all earlier
  buckets, found in a small per-bucket summary, then solved with a running
  ``last`` over the group.
* ``checked_broadcast`` broadcasts a side only after counting it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.ordered import DEFAULT_BLOCK_ROWS, block_width

LONG_MIN = -(1 << 63)
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      bound: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    ``bound`` is a cheaper frame with at least as many rows as ``df`` (for a
    table snapshot, the raw changelog, whose Parquet row count comes from file
    footers); counting it proves the bound without computing ``df``.  Larger
    sides are left to a shuffle join, which adaptive execution may still turn
    into a broadcast from measured sizes, and splits when skewed.
    """
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def _bucket(t: Column, width: int) -> Column:
    return F.floor(t / F.lit(width)).cast("long")


def interval_pairs(left: DataFrame, right: DataFrame, key: str, time_ms: str,
                   before_ms: int, after_ms: int) -> DataFrame:
    """All (l, r) with equal key and r.t - l.t in [-before, +after], ends inclusive.

    Both inputs have ``key`` and ``time_ms``; the result has every left column
    prefixed ``l_`` and every right column prefixed ``r_``.  Null keys never
    match.
    """
    width = max(before_ms + after_ms, 1)
    lt, rt = F.col(f"l_{time_ms}"), F.col(f"r_{time_ms}")
    l = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    l = l.withColumn("_b", F.explode(F.array_distinct(F.array(
        _bucket(lt - F.lit(before_ms), width), _bucket(lt + F.lit(after_ms), width)))))
    r = r.withColumn("_rb", _bucket(rt, width))
    cond = ((F.col(f"l_{key}") == F.col(f"r_{key}")) & (F.col("_b") == F.col("_rb"))
            & rt.between(lt - F.lit(before_ms), lt + F.lit(after_ms)))
    return l.join(r, cond, "inner").drop("_b", "_rb")


def interval_join(left: DataFrame, right: DataFrame, key: str, time_ms: str,
                  before_ms: int, after_ms: int, grace_ms: int = 0,
                  order: str = "seq", clock: str | None = "clock",
                  how: str = "inner") -> DataFrame:
    """Interval join with stream lateness.

    With a ``clock`` column (the stream time seen when each record arrived),
    a pair is kept only if it was formed before the earlier-arriving record
    ``f`` expired: ``f.t + reach + grace >= clock(s)``, ``s`` being the later
    record and ``reach`` = ``after`` when ``f`` is the left record, else
    ``before``.  ``how`` = ``left`` or ``full`` adds records without a kept
    pair, if they had not expired on arrival, with the other side null.
    """
    pairs = interval_pairs(left, right, key, time_ms, before_ms, after_ms)
    if clock:
        left_first = F.col(f"l_{order}") <= F.col(f"r_{order}")
        f_t = F.when(left_first, F.col(f"l_{time_ms}")).otherwise(F.col(f"r_{time_ms}"))
        reach = F.when(left_first, F.lit(after_ms)).otherwise(F.lit(before_ms))
        s_clock = F.when(left_first, F.col(f"r_{clock}")).otherwise(F.col(f"l_{clock}"))
        pairs = pairs.where(f_t + reach + F.lit(grace_ms) >= s_clock)
    if how == "inner":
        return pairs
    parts = [pairs]
    sides = [("l", left, after_ms)] if how == "left" else [("l", left, after_ms), ("r", right, before_ms)]
    for side, df, reach in sides:
        matched = pairs.select(F.col(f"{side}_{order}").alias("_m")).distinct()
        alone = df.join(matched, df[order] == matched["_m"], "left_anti")
        if clock:
            alone = alone.where(F.col(time_ms) + F.lit(reach + grace_ms) >= F.col(clock))
        parts.append(alone.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def asof_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
              left_order: str, right_order: str, right_tiebreak: str,
              value_cols: list[str], how: str = "inner", width: int | None = None,
              target_rows: int = DEFAULT_BLOCK_ROWS, left_id: str | None = None) -> DataFrame:
    """Each left row with the right row of the same key and the largest
    (``right_order``, ``right_tiebreak``) whose ``right_order`` is at most the
    left row's ``left_order``.

    The match is returned whole as the struct column ``match`` (its fields are
    ``value_cols``), so a tombstone or a null field in the latest version never
    lets an older version show through.  ``how`` = ``left`` keeps left rows
    without a match (``match`` null); null left keys never match.  With
    ``left_id``, repeated left rows (equal id) are returned once; repeated
    right rows need no removal, being identical versions.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    if width is None:
        width = block_width(left, left_order, target_rows)
    L = left.select(F.col(left_key).alias("_k"), F.col(left_order).cast("long").alias("_t"),
                    (F.col(left_id) if left_id else F.lit(None)).cast("long").alias("_id"),
                    F.struct(*left.columns).alias("_l"))
    L = L.withColumn("_b", _bucket(F.col("_t"), width))
    R = right.select(F.col(right_key).alias("_k"), F.col(right_order).cast("long").alias("_t"),
                     F.col(right_tiebreak).cast("long").alias("_tb"),
                     F.struct(*value_cols).alias("_v")).where(F.col("_k").isNotNull())
    R = R.withColumn("_b", _bucket(F.col("_t"), width))

    # Last version per (key, bucket), then for each bucket holding left rows
    # the last version of all earlier buckets of the key.
    latest = Window.partitionBy("_k", "_b").orderBy(F.col("_t").desc(), F.col("_tb").desc())
    last_in_bucket = (R.withColumn("_n", F.row_number().over(latest))
                       .where(F.col("_n") == 1).select("_k", "_b", "_v"))
    wanted = L.where(F.col("_k").isNotNull()).select("_k", "_b").distinct()
    null_v = F.lit(None).cast(R.schema["_v"].dataType)
    seeds = (wanted.select("_k", "_b", F.lit(0).alias("_side"), null_v.alias("_v"))
             .unionByName(last_in_bucket.withColumn("_side", F.lit(1))))
    upto = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, 0)
    seeds = (seeds.withColumn("_seed", F.last("_v", ignorenulls=True).over(upto))
                  .where((F.col("_side") == 0) & F.col("_seed").isNotNull())
                  .select("_k", "_b", F.lit(LONG_MIN).alias("_t"), F.lit(None).cast("long").alias("_tb"),
                          F.col("_seed").alias("_v")))

    null_l = F.lit(None).cast(L.schema["_l"].dataType)
    none = F.lit(None).cast("long")
    rows = (L.select("_k", "_b", "_t", F.lit(1).alias("_ord"), none.alias("_tb"), "_id",
                     null_v.alias("_v"), "_l")
            .unionByName(R.select("_k", "_b", "_t", F.lit(0).alias("_ord"), "_tb", none.alias("_id"),
                                  "_v", null_l.alias("_l")))
            .unionByName(seeds.select("_k", "_b", "_t", F.lit(0).alias("_ord"), "_tb",
                                      none.alias("_id"), "_v", null_l.alias("_l"))))
    running = (Window.partitionBy("_k", "_b").orderBy("_t", "_ord", "_tb")
               .rowsBetween(Window.unboundedPreceding, 0))
    out = (rows.withColumn("match", F.last("_v", ignorenulls=True).over(running))
               .where(F.col("_ord") == 1))
    if left_id:
        # Copies of a left row share key and bucket, so this reuses the
        # window's partitioning.
        first = Window.partitionBy("_k", "_b", "_id").orderBy("_id")
        out = out.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    if how == "inner":
        out = out.where(F.col("match").isNotNull())
    return out.select("_l.*", "match")
