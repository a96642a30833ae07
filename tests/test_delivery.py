"""Logs that arrive late, twice, unevenly or as folders, and logs without anything to return."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyline.functions.text import is_blank, java_trim
from keyline.plans import  readings
from keyline.streaming import jobs
from keyline.streaming.fk_join import fold_join_changes, run_fk_join
from keyline.streaming.runner import read_batches
from tests.frames import diff, same_rows, spark_rows
from tests.tables import company, reading, user, write_table


def _same(a_df, b_df):
    a, b = spark_rows(a_df), spark_rows(b_df)
    assert same_rows(a, b), diff(a, b)


@pytest.fixture()
def folders(scratch):
    os.makedirs(f"{scratch}/src")
    return f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"


def test_a_record_ten_days_late_is_acknowledged_and_its_copy_is_not(spark, folders):
    src, out, ck = folders
    day = 24 * 3600 * 1000
    deliveries = [[user(1, "u1", 20 * day)], [user(2, "u2", 30 * day)], [user(3, "u3", 10 * day)], [user(1, "u1", 20 * day)]]
    for i, rows in enumerate(deliveries):
        write_table(src, "user_log", rows, file_name=f"user_log-{i}")
        jobs.run_user_consumer(spark, src, out, ck, 0)
    acknowledged = jobs.consumed(spark, out, "ack").select("seq").collect()
    assert sorted(r.seq for r in acknowledged) == [1, 2, 3]


def test_a_redelivered_record_neither_undoes_a_move_nor_revives_a_user(spark, folders):
    src, out, ck = folders
    steps = [("company_log", [company(1, "C1", 1000), company(2, "C2", 1000)]),
             ("user_log", [user(3, "u1", 3000, company_id="C1"), user(4, "u2", 3000, company_id="C1")]),
             ("user_log", [user(5, "u1", 5000, company_id="C2"), user(6, "u2", 5000, delete=True)]),
             ("user_log", [user(3, "u1", 3000, company_id="C1"), user(4, "u2", 3000, company_id="C1")])]
    for i, (name, rows) in enumerate(steps):
        write_table(src, name, rows, file_name=f"{name}-{i}")
        run_fk_join(spark, src, out, ck)
    left = fold_join_changes(read_batches(spark, out)).select("user_key", "company_id").collect()
    assert [tuple(r) for r in left] == [("u1", "C2")]


def test_user_records_wait_for_a_company_log_that_lags(spark, folders):
    src, out, ck = folders
    steps = [("user_log", [user(5, "u1", 1000, company_id="C1")]), ("company_log", [company(2, "C1", 1000)]),
             ("company_log", [company(4, "C1", 2000, name="renamed"), company(9, "C2", 2000)])]
    for i, (name, rows) in enumerate(steps):
        write_table(src, name, rows, file_name=f"{name}-{i}")
        if i:
            jobs.run_company_enrichment(spark, src, out, ck, hold_back=True)
    assert [(r.user_seq, r.c_name) for r in read_batches(spark, out).collect()] == [(5, "renamed")]


def test_only_readings_in_time_open_sliding_windows(spark, scratch):
    rows = [reading(1, 700_000), reading(2, 2_000_000), reading(3, 800_000)]
    write_table(scratch, "reading_log", rows)
    got = readings.sliding_avg_on_time(spark, scratch).orderBy("window_start").collect()
    assert [(r.window_start, r["count"]) for r in got] == [(400_000, 1), (1_700_000, 1)]


def test_only_white_space_is_blank_and_only_edges_are_trimmed(spark):
    rows = spark.createDataFrame([("\u0085",), (" \t",), ("a \u0085",), ("",)], "s string")
    got = rows.select(is_blank(F.col("s")), java_trim(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(False, "\u0085"), (True, ""), (False, "a \u0085"), (True, "")]
