"""The four temperature windows as a stream, against the batch jobs over the whole log."""

import os
import random
from functools import reduce

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline import schemas
from keyline.operators.windows import MINUTE_MS
from keyline.plans import readings
from keyline.streaming import temperatures
from tests.frames import diff, same_rows, spark_rows
from tests.tables import reading, write_table

START = 1_780_272_000_000


def batch_windows(spark, data_dir: str) -> DataFrame:
    jobs = [readings.tumbling_avg_on_time, readings.hopping_avg_on_time, readings.session_avg_on_time, readings.sliding_avg_on_time]
    return reduce(DataFrame.unionAll, [job(spark, data_dir).select(F.lit(name).alias("output"), *schemas.WINDOW_AGG_COLUMNS)
                                       for name, job in zip(temperatures.OUTPUTS, jobs)])


def check_stream(spark, data_dir: str, folder: str, cuts: list[float], below: int | None = None) -> None:
    """Deliver the log in ``data_dir`` in parts, stop after each, and compare with the batch jobs."""
    rows = pq.read_table(f"{data_dir}/reading_log.parquet", filters=below and [("seq", "<", below)]).sort_by("seq")
    os.makedirs(f"{folder}/src")
    os.makedirs(f"{folder}/whole")
    pq.write_table(rows, f"{folder}/whole/reading_log.parquet")
    bounds = [0, *(int(c * len(rows)) for c in cuts), len(rows)]
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        pq.write_table(rows.slice(a, b - a), f"{folder}/src/reading_log-{k:03d}.parquet")
        temperatures.run_temperature_windows(spark, f"{folder}/src", f"{folder}/out", f"{folder}/ck")
    temperatures.run_temperature_windows(spark, f"{folder}/src", f"{folder}/out", f"{folder}/ck")  # nothing new
    got, want = spark_rows(temperatures.current_windows(spark, f"{folder}/out")), spark_rows(batch_windows(spark, f"{folder}/whole"))
    assert same_rows(got, want), diff(got, want)


def test_a_log_in_parts_gives_the_windows_of_the_whole_log(spark, data_root, scratch):
    check_stream(spark, f"{data_root}/odd", scratch, [0.4], below=40_000_000_000_000)


def test_late_bridging_and_repeated_readings(spark, scratch):
    rng, rows, now = random.Random(2), [], [0, 0]
    for seq in range(400):
        part = rng.randrange(2)
        now[part] += rng.choice([5_000, 60_000, 170_000, 400_000])
        t = START + now[part] - rng.choice([0, 0, 0, 100_000, 200_000, 500_000, 3_000_000])
        rows += [reading(seq, t, rng.randrange(-9, 50), f"S{part}{rng.randrange(2)}", part)] * rng.choice([1, 1, 1, 2])
    write_table(scratch, "reading_log", rows)
    check_stream(spark, scratch, scratch, sorted(rng.random() for _ in range(2)))


def test_state_stays_flat_and_absorbed_sessions_are_retracted(spark, scratch):
    os.makedirs(f"{scratch}/src")
    sizes, steps = [], [[0, 5], [2], *[range(60 * k, 60 * k + 60, 2) for k in range(1, 4)]]  # minutes
    for k, minutes in enumerate(steps):
        rows = [reading(k * 1000 + m, START + m * MINUTE_MS) for m in minutes]
        write_table(f"{scratch}/src", "reading_log", rows, f"reading_log-{k}")
        temperatures.run_temperature_windows(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck")
        sizes.append([spark.read.parquet(f"{scratch}/ck-state/{name}/batch_id={k}").count() for name in ("readings", "sessions")])
    assert sizes[-1] == sizes[-2] and sizes[-1][0] < 10 and sizes[-1][1] == 1
    merged = spark.read.parquet(f"{scratch}/out/{temperatures.SESSION}/batch_id=1").collect()
    assert sorted((r.window_start - START, r["count"], r.is_delete) for r in merged) == [(0, 3, False), (5 * MINUTE_MS, 1, True)]
