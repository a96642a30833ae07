"""Jobs over the reading log deal it to more tasks as it grows, and none holds more than its share."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyline.operators import windows
from keyline.operators.ordered import tasks_for
from keyline.operators.running import whole_groups
from keyline.operators.session_replay import _replay
from keyline.sources.sinks import write_batches

MINUTE = 60_000


@pytest.fixture(scope="module")
def readings(spark):
    """Dense readings of one sensor around two full hours, some delivered twice."""
    rng = np.random.default_rng(5)
    times = np.sort(rng.integers(windows.HOUR_MS - 9 * MINUTE, 2 * windows.HOUR_MS + 9 * MINUTE, 400))
    times[200:203] = 2 * windows.HOUR_MS - 1, 2 * windows.HOUR_MS, 2 * windows.HOUR_MS + 1
    clocks = np.maximum.accumulate(times) + rng.choice([0, 0, 3 * MINUTE, 7 * MINUTE], len(times))
    rows = [(i, "a", int(t), int(v), int(c)) for i, (t, v, c) in enumerate(zip(times, rng.integers(-5, 90, len(times)), clocks))]
    return rows, spark.createDataFrame(rows + rows[::7], "seq long, sensor_id string, t long, temp int, clock long").cache()


def _sums(rows, starts, size, inclusive, closed=lambda start, clock: False):
    found = {}
    for start in starts:
        temps = [v for _, _, t, v, clock in rows if start <= t < start + size + inclusive and not closed(start, clock)]
        if temps:
            found[start] = (float(sum(temps)), len(temps))
    return found


def _got(df):
    rows = df.collect()
    assert len(rows) == len({r.window_start for r in rows})
    return {r.window_start: (r.total_temp, r["count"]) for r in rows}


def test_more_rows_get_more_tasks(spark):
    fewest = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks_for(spark.range(10), rows=5) == max(fewest, 2)
    assert tasks_for(spark.range(1000), rows=5) == max(fewest, 200)


def test_hopping_windows_are_added_up_where_their_rows_lie(readings):
    rows, df = readings
    got = windows.hopping_means(df, "sensor_id", "t", "temp", 10 * MINUTE, 2 * MINUTE, tasks=7)
    assert got.rdd.getNumPartitions() == 7
    starts = {t - t % (2 * MINUTE) - k * 2 * MINUTE for _, _, t, _, _ in rows for k in range(5)}
    assert _got(got) == _sums(rows, starts, 10 * MINUTE, 0)


def test_sliding_windows_are_added_up_where_their_rows_lie(readings):
    rows, df = readings
    got = windows.sliding_means(df.drop("clock"), "sensor_id", "t", "temp", 5 * MINUTE, tasks=7)
    assert got.rdd.getNumPartitions() == 7
    starts = {s for _, _, t, _, _ in rows for s in (t - 5 * MINUTE, t + 1)}
    assert _got(got) == _sums(rows, starts, 5 * MINUTE, 1)


def test_sliding_windows_with_a_clock_are_added_up_where_their_rows_lie(readings):
    rows, df = readings
    got = windows.sliding_means(df, "sensor_id", "t", "temp", 5 * MINUTE, tasks=7, clock="clock", grace_ms=MINUTE)
    assert got.rdd.getNumPartitions() == 7

    def closed(start, clock):
        return start + 6 * MINUTE < clock

    starts = {s for _, _, t, _, clock in rows for s in (t - 5 * MINUTE, t + 1) if not closed(s, clock)}
    assert _got(got) == _sums(rows, starts, 5 * MINUTE, 1, closed)


def test_sliding_windows_sort_each_reading_once_and_not_where_it_begins_and_ends(readings):
    sums = windows.sliding_sums(readings[1], "sensor_id", "t", {"n": F.lit(1)}, 5 * MINUTE, "clock", MINUTE, tasks=7)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Generate ") == 1 and "Window [" not in plan


def test_groups_stay_whole_however_batches_and_tables_are_cut():
    keys = [None, "a", "a", "b", *"c" * 20, "d", "e", "e"]
    rows = pa.table({"key": keys, "n": range(len(keys))})
    tables = list(whole_groups(iter(rows.to_batches(max_chunksize=2)), ["key"], rows=4))
    assert pa.concat_tables(tables).equals(rows) and len(tables) > 2
    found = [key for table in tables for key in set(table["key"].to_pylist())]
    assert len(found) == len(set(found))


def test_a_long_session_is_replayed_as_it_is_read():
    def frames():
        for start in range(0, 40, 10):
            read.append(start)
            yield pd.DataFrame({"sensor_id": "a", "whole": 0, "seq": range(start, start + 10), "t": range(start, start + 10), "temp": 1})

    read = []
    changes = _replay(frames(), 5, None, True)
    assert len(next(changes)) == 19 and read == [0]
    last = list(changes)[-1].iloc[-1]
    assert (last.window_start, last.window_end, last["count"], last.is_delete) == (0, 39, 40, False)


def test_repeated_rows_of_a_batch_are_written_once_without_another_shuffle(spark, scratch):
    df = spark.createDataFrame([(i % 50, i % 50 % 4) for i in range(120)], "seq long, batch int")
    write_batches(df, f"{scratch}/batches", ["batch"], tasks=3)
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/batches").collect()) == list(range(50))
