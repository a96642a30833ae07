"""Jobs without a plain-SQL statement, checked against direct Python versions."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from keyline.operators.changelog import latest_per_key
from keyline.plans import ingest, readings
from tests.frames import same_rows, spark_rows, diff

GAP, GRACE = 180_000, 30_000


def _murmur2_partition(key: str, n: int) -> int:
    data = key.encode()
    m, h = 0x5BD1E995, (0x9747B28C ^ len(data)) & 0xFFFFFFFF
    for i in range(len(data) // 4):
        k = (int.from_bytes(data[4 * i:4 * i + 4], "little") * m) & 0xFFFFFFFF
        k = ((k ^ (k >> 24)) * m) & 0xFFFFFFFF
        h = ((h * m) & 0xFFFFFFFF) ^ k
    rest = data[len(data) & ~3:]
    if rest:
        h = ((h ^ int.from_bytes(rest, "little")) * m) & 0xFFFFFFFF
    h = ((h ^ (h >> 13)) * m) & 0xFFFFFFFF
    h ^= h >> 15
    h = h - (1 << 32) if h >= 1 << 31 else h
    a = h if h == -(1 << 31) else abs(h)
    return int(math.fmod(a, n))


def _expected_partition(department, key, is_delete, n=4):
    fixed = {"ENGINEERING": 0, "SALES": 1, "HR": 2, "FINANCE": 3}
    if not is_delete and department in fixed:
        return fixed[department] % n
    return _murmur2_partition(key, n)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingested_users_carry_their_partition(spark, data_root, scale):
    rows = ingest.ingest_user_requests(spark, f"{data_root}/{scale}").collect()
    assert rows
    for r in rows:
        assert r.partition == _expected_partition(r.department, r.user_id, False)


def _replay(rows, grace):
    """Arrival-order sessions per sensor over the whole sensor, no grouping."""
    by_sensor = {}
    for seq, sensor, t, temp, clock in sorted(rows):
        by_sensor.setdefault(sensor, []).append((seq, t, temp, clock))
    out = []
    for sensor, items in by_sensor.items():
        sessions = []  # [start, end, total, count]
        for seq, t, temp, clock in items:
            touched = [s for s in sessions if s[1] >= t - GAP and s[0] <= t + GAP]
            start = min([t] + [s[0] for s in touched])
            end = max([t] + [s[1] for s in touched])
            if grace is not None and end + GAP + grace < clock:
                continue
            sessions = [s for s in sessions if s not in touched]
            sessions.append([start, end, temp + sum(s[2] for s in touched),
                             1 + sum(s[3] for s in touched)])
        out += [(sensor, float(s[2]), s[3], s[2] / s[3], s[0], s[1]) for s in sessions]
    return out


def _clocked(spark, data):
    return [(r.seq, r.sensor_id, r.t, r.temp, r.clock)
            for r in readings.clocked_readings(spark, data).collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_session_avg_on_time_matches_whole_sensor_replay(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    want = _replay(_clocked(spark, data), GRACE)
    got = spark_rows(readings.session_avg_on_time(spark, data))
    want = sorted(want)
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_session_changes_fold_to_the_sessions(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    ch = readings.session_merge_changes(spark, data)
    keyed = (ch.withColumn("_k", F.concat_ws("|", "sensor_id", "window_start", "window_end"))
               .withColumn("_o", F.col("seq") * 1000 + F.col("change_no")))
    fold = latest_per_key(keyed, "_k", "_o").where(~F.col("is_delete")).select(
        "sensor_id", "total_temp", "count", "average_temp", "window_start", "window_end")
    got, want = spark_rows(fold), spark_rows(readings.session_avg(spark, data))
    assert same_rows(got, want), diff(got, want)
    replay = sorted(_replay(_clocked(spark, data), None))
    assert same_rows(got, replay), diff(got, replay)
