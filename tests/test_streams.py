"""Streams stopped and resumed over a growing log end where the batch jobs end."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyline.plans import  stats, tables
from keyline.streaming import jobs
from keyline.streaming.fk_join import run_fk_join
from keyline.streaming.runner import read_batches
from tests.frames import same_rows, spark_rows, diff
from tests.tables import company, user, write_table


def _split(data_dir, names, parts):
    """Each log cut at the same seq boundaries, so the logs arrive in seq order together."""
    tables = {n: pq.read_table(f"{data_dir}/{n}.parquet").sort_by("seq") for n in names}
    seqs = sorted(s for t in tables.values() for s in t.column("seq").to_pylist())
    cuts = [seqs[len(seqs) * i // parts] for i in range(1, parts)]
    bounds = [None] + cuts + [None]
    out = {}
    for n, t in tables.items():
        col = t.column("seq").to_pylist()
        out[n] = []
        for lo, hi in zip(bounds, bounds[1:]):
            keep = [(lo is None or v >= lo) and (hi is None or v < hi) for v in col]
            out[n].append(t.filter(keep))
    return out


def _arrive(source, name, chunk, i):
    pq.write_table(chunk, f"{source}/{name}-{i:03d}.parquet")


def _grow_and_run(data_dir, source, names, parts, run):
    """Deliver each log in ``parts`` chunks; run (and stop) the job after each one."""
    chunks = _split(data_dir, names, parts)
    for i in range(parts):
        for n in names:
            _arrive(source, n, chunks[n][i], i)
        run()
    run()  # a restart with nothing new adds nothing


def _same(a_df, b_df):
    a, b = spark_rows(a_df), spark_rows(b_df)
    assert same_rows(a, b), diff(a, b)


def test_current_users_stream_resumes(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    _grow_and_run(data, src, ["user_log"], 3,
                  lambda: jobs.run_current_users(spark, src, out, ck, max_files_per_trigger=1))
    assert read_batches(spark, out).select("batch_id").distinct().count() >= 3
    assert read_batches(spark, out).where("is_delete").count() > 0
    _same(jobs.folded_users(spark, out), tables.current_users(spark, data))


def test_company_stats_stream_resumes(spark, data_root, scratch):
    data = f"{data_root}/odd"
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    _grow_and_run(data, src, ["user_log"], 3, lambda: jobs.run_company_stats(spark, src, out, ck))
    _same(jobs.latest_stats(spark, out), stats.company_stats(spark, data))


def test_fk_join_changes_follow_company_lifecycle(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    steps = [("user_log", [user(1, "u1", 1000, company_id="C1")]),
             ("company_log", [company(2, "C1", 2000)]),
             ("company_log", [company(3, "C1", 3000, name="renamed")]),
             ("company_log", [company(4, "C1", 4000, delete=True)]),
             ("user_log", [user(5, "u1", 5000, delete=True)])]
    for i, (name, rows) in enumerate(steps):
        write_table(src, name, rows, file_name=f"{name}-{i:03d}")
        run_fk_join(spark, src, out, ck)
    changes = read_batches(spark, out).orderBy("batch_id").collect()
    assert [(r.batch_id, r.is_delete, r.company) for r in changes] == [
        (1, False, "C1 v2 [TECH]"), (2, False, "renamed [TECH]"), (3, True, None)]


def test_window_streams_publish_each_window_consistently(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    from keyline.plans import readings
    for name, run, final in [
            ("tumbling", jobs.run_tumbling, jobs.final_windows),
            ("session", jobs.run_sessions, lambda s, o: read_batches(s, o))]:
        src, out, ck = f"{scratch}/{name}/src", f"{scratch}/{name}/out", f"{scratch}/{name}/ck"
        os.makedirs(src)
        _grow_and_run(data, src, ["reading_log"], 3, lambda: run(spark, src, out, ck))
        result = final(spark, out)
        keys = result.select("sensor_id", "window_start")
        assert keys.count() == keys.distinct().count()
        total = result.agg(F.sum("count")).first()[0]
        assert 0 < total <= readings.readings(spark, data).count()
