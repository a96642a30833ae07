"""Replaying session windows in arrival order: change events and lateness.

A stream processor merges each arriving reading with the sessions it touches
(those ending at most one gap before it or starting at most one gap after it):
it retracts them and emits the merged session.  With a clock, a reading is
ignored when even the merged session ended more than gap + grace before the
stream time at its arrival.

Arrival-order sessions are subsets of the final sessions (computed over all
readings in time order): a session only grows by merging, and ignoring a
reading can only split one.  So every final session is replayed on its own: a
hot sensor's sessions are spread over many tasks.  Spark sorts each task's readings by session and arrival,
and the replay reads them as a stream.  It holds the sessions open within the
current final session, never its readings, however many these are.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators.ordered import tasks_for
from keyline.operators.windows import HOUR_MS, session_starts

CHANGE_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("change_no", T.IntegerType()), T.StructField("is_delete", T.BooleanType()),
    T.StructField("window_start", T.LongType()), T.StructField("window_end", T.LongType()),
    T.StructField("total_temp", T.DoubleType()), T.StructField("count", T.LongType()),
])


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.name for f in CHANGE_SCHEMA.fields])
    return frame.astype({"change_no": np.int32, "window_start": np.int64, "window_end": np.int64,
                         "total_temp": np.float64, "count": np.int64})


def _replay(frames: Iterator[pd.DataFrame], gap_ms: int, grace_ms: int | None, emit_changes: bool) -> Iterator[pd.DataFrame]:
    """Replay readings that come by final session (``whole``) and in arrival order.

    Rows may also be sessions found earlier: they reach from ``t`` to ``end``, hold
    ``n`` readings, come first (no ``seq``) and are never ignored (no ``clock``).
    """
    current, starts, sessions = None, [], {}  # of the current final session: starts (sorted) and sessions by start
    for pdf in frames:
        out = []
        ts = pdf["t"].tolist()
        ends = pdf["end"].tolist() if "end" in pdf else ts
        ns = pdf["n"].tolist() if "n" in pdf else [1] * len(pdf)
        clocks = pdf["clock"].fillna(np.iinfo(np.int64).min).tolist() if grace_ms is not None else ts
        seqs = pdf["seq"].fillna(-1).astype(np.int64).tolist()
        for sensor, whole, seq, t, end, temp, size, clock in zip(
                pdf["sensor_id"].tolist(), pdf["whole"].tolist(), seqs, ts, ends, pdf["temp"].tolist(), ns, clocks):
            if (sensor, whole) != current:
                if not emit_changes:
                    out += [(current[0], None, 0, False, *s) for s in sessions.values()]
                current, starts, sessions = (sensor, whole), [], {}
            touched = []
            # Sessions are disjoint and sorted by start; those touching t start at
            # most one gap after t and end at most one gap before it.
            j = bisect.bisect_right(starts, end + gap_ms) - 1
            while j >= 0 and sessions[starts[j]][1] >= t - gap_ms:
                touched.append(sessions[starts[j]])
                j -= 1
            m_start = min([t] + [s[0] for s in touched])
            m_end = max([end] + [s[1] for s in touched])
            if grace_ms is not None and m_end + gap_ms + grace_ms < clock:
                continue
            merged = (m_start, m_end, temp + sum(s[2] for s in touched), size + sum(s[3] for s in touched))
            # The touched sessions are neighbours: one slice of the starts gives way to the merged one.
            starts[j + 1:j + 1 + len(touched)] = [m_start]
            for n, s in enumerate(touched):
                del sessions[s[0]]
                if emit_changes:
                    out.append((sensor, seq, n, True, *s))
            sessions[m_start] = merged
            if emit_changes:
                out.append((sensor, seq, len(touched), False, *merged))
        yield _frame(out)
    if not emit_changes:
        yield _frame([(current[0], None, 0, False, *s) for s in sessions.values()])


def _replayed(rows: DataFrame, tasks: int, gap_ms: int, grace_ms: int | None, emit_changes: bool) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _replay(frames, gap_ms, grace_ms, emit_changes)

    # A fixed partition count keeps adaptive execution from merging the small
    # shuffle into a few partitions, which would run the Python replay serially.
    dealt = rows.repartition(tasks, "sensor_id", "whole").sortWithinPartitions("sensor_id", "whole", F.asc_nulls_first("seq"), "t")
    return dealt.mapInPandas(run, schema=CHANGE_SCHEMA)


def replay_merged(rows: DataFrame, tasks: int, gap_ms: int, grace_ms: int) -> DataFrame:
    """On-time sessions of readings that follow sessions found earlier, as sums ``total`` and ``n``.

    ``merged`` is where the session would start if no reading were ignored; rows with
    the same one are replayed together, by one of ``tasks``.
    """
    out = _replayed(rows.withColumnRenamed("merged", "whole"), tasks, gap_ms, grace_ms, False)
    return out.select("sensor_id", "window_start", "window_end", F.col("total_temp").cast("long").alias("total"),
                      F.col("count").alias("n"))


def replay_sessions(readings: DataFrame, gap_ms: int, grace_ms: int | None = None,
                    emit_changes: bool = True, key: str = "sensor_id", time_ms: str = "t",
                    bucket_ms: int = HOUR_MS, tasks: int | None = None) -> DataFrame:
    """Session change events (``emit_changes``) or final on-time sessions.

    ``readings`` holds one row per record with ``seq``, ``key``, ``time_ms``,
    ``temp`` and, when ``grace_ms`` is given, the arrival ``clock``.  The sessions
    are dealt to ``tasks``, by default as many as suit the number of readings.
    """
    final = session_starts(readings, key, time_ms, gap_ms, bucket_ms, order=None)
    final = final.select("seq", F.col(key).alias("sensor_id"), F.col(time_ms).alias("t"), "temp",
                         F.col("session_start").alias("whole"), *(["clock"] if grace_ms is not None else []))
    out = _replayed(final, tasks or tasks_for(readings), gap_ms, grace_ms, emit_changes)
    out = out.withColumn("average_temp", F.col("total_temp") / F.col("count"))
    return out.withColumnRenamed("sensor_id", key)
