"""Temperature windows per sensor over the reading log.

Event time is the log timestamp ``ts`` (as epoch ms), never the device's
``created_time``.  Repeated deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import epoch_ms
from keyline.operators import windows
from keyline.operators.aggregates import mean_parts, merge_means
from keyline.operators.ordered import partition_clock, tasks_for
from keyline.sources import distinct_records, read_log

TUMBLE_MS = 5 * windows.MINUTE_MS
HOP_SIZE_MS = 10 * windows.MINUTE_MS
HOP_ADVANCE_MS = 2 * windows.MINUTE_MS
SESSION_GAP_MS = 3 * windows.MINUTE_MS
SLIDE_MS = 5 * windows.MINUTE_MS
GRACE_MS = 30_000


def readings(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Readings with event time ``t`` in epoch ms (one row per record by default)."""
    log = read_log(spark, data_dir, "reading_log").select(
        "seq", "log_partition", "ts", "sensor_id", "temp")
    if dedupe:
        log = distinct_records(log)
    return log.withColumn("t", epoch_ms("ts"))


def tumbling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute epoch-aligned windows per sensor."""
    r = windows.tumbling(readings(spark, data_dir), "t", TUMBLE_MS)
    return windows.window_means(r, "sensor_id", "temp")


def hopping_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute windows advancing every two minutes per sensor."""
    r = readings(spark, data_dir, dedupe=False)
    return windows.hopping_means(r, "sensor_id", "t", "temp", HOP_SIZE_MS, HOP_ADVANCE_MS, tasks=tasks_for(r))


def session_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of readings at most three minutes apart per sensor."""
    r = readings(spark, data_dir, dedupe=False)
    return windows.session_means(r, "sensor_id", "t", "temp", SESSION_GAP_MS, order="seq")


def sliding_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-driven five-minute windows per sensor, both ends inclusive."""
    r = readings(spark, data_dir, dedupe=False)
    return windows.sliding_means(r, "sensor_id", "t", "temp", SLIDE_MS, order="seq", tasks=tasks_for(r))


def sensor_temp_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, count and mean per sensor, merged from per-partition partial sums."""
    parts = mean_parts(readings(spark, data_dir), ["sensor_id", "log_partition"], "temp")
    merged = merge_means(parts, ["sensor_id"])
    return merged.select("sensor_id", F.col("total").alias("total_temp"), "count",
                         F.col("average").alias("average_temp"))


def clocked_readings(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """Readings (one per record) with the clock of their log partition on arrival."""
    r = readings(spark, data_dir, dedupe=False)
    return partition_clock(r, F.col("t"), by=["log_partition"], order="seq", dedupe=True, tasks=tasks)


def late_readings(spark: SparkSession, data_dir: str, grace_ms: int = GRACE_MS) -> DataFrame:
    """Readings arriving after their five-minute window closed (plus grace)."""
    r = windows.tumbling(clocked_readings(spark, data_dir), "t", TUMBLE_MS)
    late = r.where(F.col("window_end") + F.lit(grace_ms) <= F.col("clock"))
    return late.select("seq", "sensor_id", "log_partition", "ts", "window_start",
                       "window_end", "clock")


def tumbling_avg_on_time(spark: SparkSession, data_dir: str, grace_ms: int = GRACE_MS) -> DataFrame:
    """Tumbling windows counting only readings that arrived before their window closed."""
    r = windows.tumbling(clocked_readings(spark, data_dir), "t", TUMBLE_MS)
    return windows.window_means(r.where(F.col("window_end") + F.lit(grace_ms) > F.col("clock")),
                                "sensor_id", "temp")


def hopping_avg_on_time(spark: SparkSession, data_dir: str, grace_ms: int = GRACE_MS) -> DataFrame:
    """Hopping windows; a reading counts only in windows still open when it arrived."""
    tasks = tasks_for(readings(spark, data_dir, dedupe=False))
    return windows.hopping_means(clocked_readings(spark, data_dir, tasks), "sensor_id", "t", "temp", HOP_SIZE_MS, HOP_ADVANCE_MS,
                                 tasks, "clock", grace_ms)


_MEANS = """CAST(sum(temp) AS DOUBLE) AS total_temp, count(*) AS count,
       CAST(sum(temp) AS DOUBLE) / count(*) AS average_temp"""
_READINGS = "(SELECT DISTINCT seq, log_partition, ts, sensor_id, temp, epoch_ms(ts) AS t FROM reading_log)"
_CLOCKED = f"""(SELECT *, max(t) OVER (PARTITION BY log_partition ORDER BY seq
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS clock
              FROM {_READINGS})"""

TUMBLING_AVG_SQL = f"""
SELECT sensor_id, {_MEANS}, t - t % 300000 AS window_start, t - t % 300000 + 300000 AS window_end
FROM {_READINGS} GROUP BY sensor_id, t - t % 300000
"""

HOPPING_AVG_SQL = f"""
SELECT sensor_id, {_MEANS}, ws AS window_start, ws + 600000 AS window_end
FROM (SELECT r.*, t - t % 120000 - k * 120000 AS ws FROM {_READINGS} r, range(5) AS g(k))
GROUP BY sensor_id, ws
"""

SESSION_AVG_SQL = f"""
WITH r AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY sensor_id ORDER BY t, seq) <= 180000
                          THEN 0 ELSE 1 END AS new_session FROM {_READINGS}),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY t, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM r)
SELECT sensor_id, {_MEANS}, min(t) AS window_start, max(t) AS window_end
FROM s GROUP BY sensor_id, sid
"""

SLIDING_AVG_SQL = f"""
WITH r AS {_READINGS},
a AS (SELECT DISTINCT sensor_id, greatest(t - 300000, 0) AS ws FROM r
      UNION SELECT DISTINCT sensor_id, t + 1 FROM r)
SELECT a.sensor_id, CAST(sum(r.temp) AS DOUBLE) AS total_temp, count(*) AS count,
       CAST(sum(r.temp) AS DOUBLE) / count(*) AS average_temp,
       a.ws AS window_start, a.ws + 300000 AS window_end
FROM a JOIN r ON r.sensor_id = a.sensor_id AND r.t BETWEEN a.ws AND a.ws + 300000
GROUP BY a.sensor_id, a.ws
"""

SENSOR_TEMP_TOTALS_SQL = f"""
SELECT sensor_id, {_MEANS} FROM {_READINGS} GROUP BY sensor_id
"""

LATE_READINGS_SQL = f"""
SELECT seq, sensor_id, log_partition, ts, t - t % 300000 AS window_start,
       t - t % 300000 + 300000 AS window_end, clock
FROM {_CLOCKED} WHERE t - t % 300000 + 300000 + 30000 <= clock
"""

TUMBLING_AVG_ON_TIME_SQL = f"""
SELECT sensor_id, {_MEANS}, t - t % 300000 AS window_start, t - t % 300000 + 300000 AS window_end
FROM {_CLOCKED} WHERE t - t % 300000 + 300000 + 30000 > clock
GROUP BY sensor_id, t - t % 300000
"""

HOPPING_AVG_ON_TIME_SQL = f"""
SELECT sensor_id, {_MEANS}, ws AS window_start, ws + 600000 AS window_end
FROM (SELECT c.*, t - t % 120000 - k * 120000 AS ws FROM {_CLOCKED} c, range(5) AS g(k))
WHERE ws + 600000 + 30000 > clock
GROUP BY sensor_id, ws
"""


def session_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session results as they change in arrival order.

    Each reading retracts the sessions it touches (``is_delete`` true) and
    emits the merged one; ``seq`` is the arriving reading and ``change_no``
    orders its changes.  Folding by (sensor, window) with the last change
    winning gives the final sessions.
    """
    from keyline.operators.session_replay import replay_sessions
    tasks = tasks_for(readings(spark, data_dir, dedupe=False))
    out = replay_sessions(readings(spark, data_dir), SESSION_GAP_MS, grace_ms=None, emit_changes=True, tasks=tasks)
    return out.select("sensor_id", "seq", "change_no", "is_delete", "window_start", "window_end",
                      "total_temp", "count", "average_temp")


def session_avg_on_time(spark: SparkSession, data_dir: str, grace_ms: int = GRACE_MS) -> DataFrame:
    """Sessions per sensor ignoring readings that arrived after their session closed.

    A reading is ignored when the session it would join (merged with every
    session it touches) ended more than gap + grace before its partition's
    clock on arrival.
    """
    from keyline.operators.session_replay import replay_sessions
    tasks = tasks_for(readings(spark, data_dir, dedupe=False))
    r = clocked_readings(spark, data_dir, tasks)
    out = replay_sessions(r, SESSION_GAP_MS, grace_ms=grace_ms, emit_changes=False, tasks=tasks)
    return out.select(*[c for c in ["sensor_id", "total_temp", "count", "average_temp",
                                    "window_start", "window_end"]])


def sliding_avg_on_time(spark: SparkSession, data_dir: str, grace_ms: int = GRACE_MS) -> DataFrame:
    """Sliding windows where a reading counts only if the window was still open on arrival.

    A window [s, s + size] is closed for a reading x when its end plus grace
    is before x's partition clock on arrival.  So x counts for one range of window
    starts, and a running sum over them answers every window.  Windows left without
    readings are dropped, and so are those that only ignored readings opened.
    """
    tasks = tasks_for(readings(spark, data_dir, dedupe=False))
    return windows.sliding_means(clocked_readings(spark, data_dir, tasks), "sensor_id", "t", "temp", SLIDE_MS, order=None,
                                 tasks=tasks, clock="clock", grace_ms=grace_ms)


_SLIDING_PAIRS = f"""
WITH r AS {_CLOCKED},
a AS (SELECT DISTINCT sensor_id, greatest(t - 300000, 0) AS ws FROM r
      WHERE greatest(t - 300000, 0) + 330000 >= clock
      UNION SELECT DISTINCT sensor_id, t + 1 FROM r WHERE t + 1 + 330000 >= clock)"""

SLIDING_AVG_ON_TIME_SQL = _SLIDING_PAIRS + """
SELECT a.sensor_id, CAST(sum(r.temp) AS DOUBLE) AS total_temp, count(*) AS count,
       CAST(sum(r.temp) AS DOUBLE) / count(*) AS average_temp,
       a.ws AS window_start, a.ws + 300000 AS window_end
FROM a JOIN r ON r.sensor_id = a.sensor_id AND r.t BETWEEN a.ws AND a.ws + 300000
WHERE a.ws + 300000 + 30000 >= r.clock
GROUP BY a.sensor_id, a.ws
"""
