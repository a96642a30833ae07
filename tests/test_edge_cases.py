"""Hand-worked cases on tiny made-up tables: boundaries, ties and deletes."""

import math

from pyspark.sql import functions as F

from keyline.functions import kafka_partition
from keyline.operators.joins import interval_join
from keyline.plans import  readings, stats, tables
from tests.tables import company, reading, user, write_table

S = 1000  # one second in ms


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_company_stats_counts_events_and_null_salary(spark, scratch):
    write_table(scratch, "user_log", [
        user(1, "u1", 1 * S, department="HR", salary=100.0),
        user(2, "u1", 2 * S, department="HR", salary=200.0),
        user(3, "u2", 3 * S, department="OPERATIONS", salary=None),
        user(3, "u2", 3 * S, department="OPERATIONS", salary=None)])  # a redelivered copy
    s = stats.company_stats(spark, scratch).first()
    assert (s.headcount, s.total_salary, s.average_salary) == (3, 300.0, 100.0)
    assert (s.hr_count, s.engineering_count, s.sales_count, s.finance_count) == (2, 0, 0, 0)
    assert s.last_updated_at == 3 * S


def test_changelog_table_and_compaction(spark, scratch):
    write_table(scratch, "user_log", [
        user(1, "a", 1 * S, first_name="one"), user(2, "b", 2 * S, first_name="one"),
        user(3, "a", 3 * S, first_name="two"), user(4, "b", 4 * S, delete=True)])
    assert rows(tables.current_users(spark, scratch), "user_id", "first_name") == [("a", "two")]
    assert rows(tables.compact_user_log(spark, scratch), "record_key", "seq", "is_delete") == [
        ("a", 3, False), ("b", 4, True)]


def test_replay_from_cutoff_includes_later_arrivals_stamped_earlier(spark, scratch):
    write_table(scratch, "reading_log", [reading(1, 10 * S), reading(2, 50 * S),
                                         reading(3, 20 * S), reading(4, 60 * S)])
    got = tables.replay_from_time(spark.read.parquet(f"{scratch}/reading_log.parquet"), 40 * S)
    assert rows(got, "seq") == [(2,), (3,), (4,)]


def test_key_hash_partition_matches_brute_force(spark):
    def murmur2(data: bytes) -> int:
        m, h = 0x5BD1E995, (0x9747B28C ^ len(data)) & 0xFFFFFFFF
        for i in range(len(data) // 4):
            k = int.from_bytes(data[4 * i:4 * i + 4], "little")
            k = (k * m) & 0xFFFFFFFF
            k ^= k >> 24
            k = (k * m) & 0xFFFFFFFF
            h = ((h * m) & 0xFFFFFFFF) ^ k
        rest = data[len(data) & ~3:]
        if rest:
            h ^= int.from_bytes(rest, "little")
            h = (h * m) & 0xFFFFFFFF
        h ^= h >> 13
        h = (h * m) & 0xFFFFFFFF
        h ^= h >> 15
        return h - (1 << 32) if h >= 1 << 31 else h

    keys = ["", "a", "ab", "abc", "abcd", "USER-12345", " \t", "Zoë", "x" * 301, "日本"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = dict((r.k, r.p) for r in df.select("k", kafka_partition(F.col("k"), 4).alias("p")).collect())
    for k in keys:
        h = murmur2(k.encode())
        a = h if h == -(1 << 31) else abs(h)  # Java's Math.abs keeps MIN_VALUE negative
        assert got[k] == int(math.fmod(a, 4)), k


def _two_sided(spark, left_times, right_times, clock=False):
    left = spark.createDataFrame([(i, "k", t * S, 0) for i, t in enumerate(left_times)],
                                 "seq long, key string, t long, clock long")
    right = spark.createDataFrame([(100 + i, "k", t * S, 0) for i, t in enumerate(right_times)],
                                  "seq long, key string, t long, clock long")
    return left, right


def test_interval_join_band_ends_are_inclusive(spark):
    left, right = _two_sided(spark, [1000], [699, 700, 1000, 1300, 1301, 1600, 1601])
    inner = interval_join(left, right, "key", "t", 300 * S, 300 * S, clock=None)
    assert sorted(r.r_t // S for r in inner.collect()) == [700, 1000, 1300]
    outer = interval_join(left, right, "key", "t", 300 * S, 300 * S, clock=None, how="full")
    assert sum(1 for r in outer.collect() if r.l_seq is None) == 4
    asym = interval_join(left, right, "key", "t", 0, 600 * S, clock=None)
    assert sorted(r.r_t // S for r in asym.collect()) == [1000, 1300, 1301, 1600]


def test_interval_join_self_pairs(spark):
    left, _ = _two_sided(spark, [1000, 1100], [])
    assert interval_join(left, left, "key", "t", 300 * S, 300 * S, clock=None).count() == 4


def test_interval_join_grace_keeps_late_partner(spark):
    left = spark.createDataFrame([(1, "k", 1000 * S, 1000 * S)], "seq long, key string, t long, clock long")
    right = spark.createDataFrame([(3, "k", 1200 * S, 1320 * S)], "seq long, key string, t long, clock long")
    # left at 1000 s; the stream clock has reached 1320 s when the right record at 1200 s arrives.
    with_grace = interval_join(left, right, "key", "t", 300 * S, 300 * S, grace_ms=30 * S)
    without = interval_join(left, right, "key", "t", 300 * S, 300 * S, grace_ms=0)
    assert (with_grace.count(), without.count()) == (1, 0)


def _windows(df):
    return sorted((r.window_start / S, r["count"], r.total_temp) for r in df.collect())


def test_tumbling_and_hopping_boundaries(spark, scratch):
    write_table(scratch, "reading_log", [reading(1, 600 * S), reading(2, 899_999), reading(3, 900 * S)])
    assert [(s, c) for s, c, _ in _windows(readings.tumbling_avg(spark, scratch))] == [(600, 2), (900, 1)]
    write_table(scratch, "reading_log", [reading(1, 1200 * S)])
    assert [s for s, _, _ in _windows(readings.hopping_avg(spark, scratch))] == [720, 840, 960, 1080, 1200]


def test_session_gap_is_inclusive(spark, scratch):
    write_table(scratch, "reading_log", [reading(1, 0), reading(2, 180 * S), reading(3, 360_001)])
    got = sorted((r.window_start, r.window_end, r["count"]) for r in readings.session_avg(spark, scratch).collect())
    assert got == [(0, 180 * S, 2), (360_001, 360_001, 1)]


def test_bridging_reading_retracts_both_sessions(spark, scratch):
    write_table(scratch, "reading_log", [reading(1, 1000 * S), reading(2, 1200 * S), reading(3, 1175 * S)])
    changes = readings.session_merge_changes(spark, scratch).where(F.col("seq") == 3)
    got = sorted((r.is_delete, r.window_start // S, r.window_end // S, r["count"]) for r in changes.collect())
    assert got == [(False, 1000, 1200, 3), (True, 1000, 1000, 1), (True, 1200, 1200, 1)]


def test_sliding_windows(spark, scratch):
    write_table(scratch, "reading_log", [reading(1, 600 * S, 10), reading(2, 780 * S, 20),
                                         reading(3, 960 * S, 30), reading(4, 1320 * S, 40)])
    got = _windows(readings.sliding_avg(spark, scratch))
    assert [(s, t, c) for s, c, t in got] == [
        (300, 10, 1), (480, 30, 2), (600.001, 20, 1), (660, 50, 2), (780.001, 30, 1), (1020, 40, 1)]


def test_late_reading_is_dropped_from_its_window(spark, scratch):
    write_table(scratch, "reading_log", [reading(i + 1, t * S) for i, t in enumerate([610, 929, 620, 930, 630])])
    assert rows(readings.late_readings(spark, scratch), "seq") == [(5,)]
    on_time = {(r.window_start // S): r["count"] for r in readings.tumbling_avg_on_time(spark, scratch).collect()}
    assert on_time[600] == 2
