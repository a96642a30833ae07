"""All four temperature windows as one restartable stream over the reading log.

Lateness is judged as in the batch jobs, by the clock of the reading's own log
partition at its arrival.  The clocks, and how far each partition has been read,
are carried from batch to batch, so results don't depend on where the log is split.
Records arrive in ``seq`` order, so one that isn't above its partition's last is a copy.

* Tumbling, hopping and sliding windows need the readings of the last eleven
  minutes by the slowest partition's clock: no later reading counts in a window that
  reaches further back.  They are kept, older ones forgotten.
* Sessions are kept as intervals with their sums.  A new reading extends one, opens
  one, or bridges two; those absorbed are retracted.  Only where a reading may be too
  late does the order of arrival matter, and only those sessions are replayed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline import schemas
from keyline.functions import epoch_ms
from keyline.operators import windows
from keyline.operators.changelog import latest_per_key
from keyline.operators.ordered import block_width, partition_clock, tasks_for
from keyline.operators.session_replay import replay_merged
from keyline.plans.readings import GRACE_MS, HOP_ADVANCE_MS, HOP_SIZE_MS, SESSION_GAP_MS, SLIDE_MS, TUMBLE_MS
from keyline.sources.logs import read_log_stream
from keyline.sources.sinks import write_table
from keyline.streaming.runner import declare_output, read_batches, run_until_caught_up
from keyline.streaming.state import StateTable

TUMBLING, HOPPING, SESSION, SLIDING = OUTPUTS = [
    f"{kind}-temp-output" for kind in ("tumbling", "hopping", "session", "sliding")]
PUBLISHED = ("sensor_id string, total_temp double, count long, average_temp double, window_start long, window_end long, "
             "is_delete boolean")
ARRIVED = "seq long, log_partition int, sensor_id string, t long, temp int"
READING = "seq long, sensor_id string, t long, temp int, clock long"
SESSION_STATE = "sensor_id string, window_start long, window_end long, total long, n long"
CLOCK_ROWS = 1 << 17  # one task follows the clock through so many readings


def _published(rows: DataFrame, is_delete: Column | None = None) -> DataFrame:
    """``rows`` with sums ``total`` and ``n`` in the form of an output."""
    return rows.select("sensor_id", F.col("total").cast("double").alias("total_temp"), F.col("n").alias("count"),
                       (F.col("total") / F.col("n")).alias("average_temp"), "window_start", "window_end",
                       (F.lit(False) if is_delete is None else is_delete).alias("is_delete"))


def touched_spans(before: DataFrame, starts: DataFrame, gap_ms: int = SESSION_GAP_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """Spans of new readings (with their ``session_start``), and the ``old`` sessions from before that these may join.

    ``merged`` is where a session would start if no reading came too late, ``replayed`` whether one may have.
    """
    late = F.col("t") + F.lit(gap_ms + grace_ms) < F.col("clock")
    spans = starts.groupBy("sensor_id", F.col("session_start").alias("window_start")).agg(
        F.max("t").alias("window_end"), F.sum("temp").alias("total"), F.count("*").alias("n"), F.max(late).alias("late"))
    both = spans.withColumn("old", F.lit(False)).unionByName(
        before.withColumn("late", F.lit(False)).withColumn("old", F.lit(True)))
    # Spans of a sensor are few, however many readings they hold: at most one begins in each gap.
    in_order = Window.partitionBy("sensor_id").orderBy("window_start", "old")
    reached = F.max("window_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("window_start") > reached + F.lit(gap_ms)), F.col("window_start"))
    both = both.withColumn("begins", begins).withColumn("merged", F.max("begins").over(in_order)).drop("begins")
    whole = Window.partitionBy("sensor_id", "merged")
    return (both.withColumn("touched", F.max(~F.col("old")).over(whole)).where("touched")
            .withColumn("replayed", F.max("late").over(whole)))


def changed_sessions(both: DataFrame, starts: DataFrame, gap_ms: int = SESSION_GAP_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """The touched sessions, with ``old`` if they were there before and ``now`` if they are there after."""
    sums = [F.max("window_end").alias("window_end"), F.sum("total").alias("total"), F.sum("n").alias("n")]
    merged = both.where("not replayed").groupBy("sensor_id", F.col("merged").alias("window_start")).agg(*sums)
    suspects = both.where("replayed")
    readings = starts.join(suspects.where("not old").select("sensor_id", F.col("window_start").alias("session_start"), "merged"),
                           ["sensor_id", "session_start"])
    replayed = replay_merged(
        suspects.where("old").select("sensor_id", "merged", F.lit(None).cast("long").alias("seq"), F.col("window_start").alias("t"),
                                     F.col("window_end").alias("end"), F.col("total").alias("temp"), "n",
                                     F.lit(None).cast("long").alias("clock"))
        .unionByName(readings.select("sensor_id", "merged", "seq", "t", F.col("t").alias("end"), F.col("temp").cast("long").alias("temp"),
                                     F.lit(1).cast("long").alias("n"), "clock")), tasks_for(starts), gap_ms, grace_ms)
    after = merged.unionByName(replayed.select(merged.columns)).withColumn("now", F.lit(True))
    gone = both.where("old").select(*merged.columns).withColumn("now", F.lit(False))
    key = ["sensor_id", "window_start"]
    return after.unionByName(gone).groupBy(*key).agg(
        F.max_by(F.struct("window_end", "total", "n"), "now").alias("s"), F.max("now").alias("now"),
        F.max(~F.col("now")).alias("old")).select(*key, "s.*", "now", "old")


def still_open(sessions: DataFrame, clock: int | None, gap_ms: int = SESSION_GAP_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """The sessions that a later reading can still change.

    A reading up to one gap after a session's end may extend it, and one that bridges
    it to a session that is still open may come at any time; so may the next bridge.
    """
    if clock is None:
        return sessions
    backwards = Window.partitionBy("sensor_id").orderBy(F.desc("window_start"))
    apart = F.lag("window_start").over(backwards) - F.col("window_end") > F.lit(2 * gap_ms)
    chained = sessions.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "chain", F.sum("apart").over(backwards))
    last = F.max("window_end").over(Window.partitionBy("sensor_id", "chain"))
    return chained.withColumn("last", last).where(F.col("last") + F.lit(2 * gap_ms + grace_ms) >= F.lit(clock)).select(
        sessions.columns)


def run_temperature_windows(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Bring the four outputs in ``out_dir`` up to date with what the reading log holds now, and stop."""
    clocks = StateTable(spark, f"{checkpoint}-state/clocks", "log_partition int, last_seq long, last_clock long")
    landed = StateTable(spark, f"{checkpoint}-state/arrived", ARRIVED)
    recent = StateTable(spark, f"{checkpoint}-state/readings", READING)
    sessions = StateTable(spark, f"{checkpoint}-state/sessions", SESSION_STATE)
    for name in OUTPUTS:
        declare_output(f"{out_dir}/{name}", spark.createDataFrame([], PUBLISHED))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Read back, the batch is planned like any other table; within a stream's own plan nothing adapts to its size.
        landed.write(batch, batch_id)
        log = landed.before(batch_id + 1)
        tasks, width = tasks_for(log), block_width(log, "seq", CLOCK_ROWS)
        known = clocks.before(batch_id)
        arrived = log.join(F.broadcast(known), "log_partition", "left")  # a row for each partition
        arrived = arrived.where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
        cached: list[DataFrame] = []

        def keep(rows: DataFrame) -> DataFrame:
            cached.append(rows.persist())
            return rows

        new = keep(partition_clock(arrived, F.col("t"), width=width, tasks=tasks)
                   .withColumn("clock", F.greatest("clock", "last_clock")).drop("last_clock"))
        try:
            moved = new.groupBy("log_partition").agg(F.max("seq").alias("last_seq"), F.max("clock").alias("last_clock"))
            moved = moved.unionByName(known).groupBy("log_partition").agg(
                *[F.max(c).alias(c) for c in ("last_seq", "last_clock")])
            clocks.write(moved, batch_id)
            slowest = clocks.before(batch_id + 1).agg(F.min("last_clock")).first()[0]
            columns = recent.before(0).columns
            readings = new.select(*columns, F.lit(1).alias("fresh")).unionByName(
                recent.before(batch_id).withColumn("fresh", F.lit(0)))
            late = {"clock": "clock", "grace_ms": GRACE_MS}
            values = {"total": F.col("temp"), "n": F.lit(1), "fresh": F.col("fresh")}
            hop = [(TUMBLING, TUMBLE_MS, TUMBLE_MS), (HOPPING, HOP_SIZE_MS, HOP_ADVANCE_MS)]
            results = {name: windows.hopping_sums(readings, "sensor_id", "t", values, size, advance, **late).where("fresh > 0")
                       for name, size, advance in hop}
            results[SLIDING] = windows.sliding_sums(readings, "sensor_id", "t", values, SLIDE_MS, tasks=tasks, **late).where(
                "fresh > 0 or opened.fresh > 0")
            for name, rows in results.items():
                write_table(_published(rows), f"{out_dir}/{name}/batch_id={batch_id}")
            recent.write(readings.where(F.col("t") >= F.lit((slowest or 0) - HOP_SIZE_MS - GRACE_MS)).select(columns), batch_id)

            before = sessions.before(batch_id)
            starts = keep(windows.session_starts(new, "sensor_id", "t", SESSION_GAP_MS, order=None))
            spans = keep(touched_spans(before, starts))
            changed = keep(changed_sessions(spans, starts))
            write_table(_published(changed, ~F.col("now")), f"{out_dir}/{SESSION}/batch_id={batch_id}")
            kept = before.join(changed.where("old").select("sensor_id", "window_start"), ["sensor_id", "window_start"], "left_anti")
            current = kept.unionByName(changed.where("now").select(before.columns))
            sessions.write(still_open(current, slowest).select(before.columns), batch_id)
        finally:
            for rows in cached:
                rows.unpersist()

    log = read_log_stream(spark, source, "reading_log", max_files_per_trigger)
    run_until_caught_up(log.select("seq", "log_partition", "sensor_id", epoch_ms("ts").alias("t"), "temp"), checkpoint, "append",
                        write)


def current_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each output's windows as last published, without retracted sessions."""
    parts = []
    for name in OUTPUTS:
        # Times differ sooner than sensors, so rows are sorted by them first.
        last = latest_per_key(read_batches(spark, f"{out_dir}/{name}"), ["window_start", "sensor_id"], order="batch_id")
        parts.append(last.where("not is_delete").select(
            F.lit(name).alias("output"), *schemas.WINDOW_AGG_COLUMNS))
    return reduce(DataFrame.unionAll, parts)
