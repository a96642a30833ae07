"""Results per arrival batch, against tables kept in plain dictionaries batch by batch."""

import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyline.plans import arrivals, stats, streams
from keyline.sources.logs import read_log
from keyline.streaming import memberships, serving
from keyline.streaming.runner import read_batches
from keyline.streaming.state import PublishedTable, VersionedTable
from tests.frames import diff, same_rows, spark_rows


def _batches(spark, data, name):
    rows = {r.seq: r for r in read_log(spark, data, name).collect()}
    out = collections.defaultdict(list)
    for seq in sorted(rows):
        out[seq // arrivals.BATCH_SEQS].append(rows[seq])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_batch_sees_the_tables_as_of_then(spark, data_root, scale):
    data = f"{data_root}/{scale}"
    users, companies = _batches(spark, data, "user_log"), _batches(spark, data, "company_log")
    text = lambda x: "null" if x is None else x
    current, people, lines, lookups, changes = {}, {}, {}, {}, {}
    for batch in range(max([*users, *companies]) + 1):
        current |= {c.record_key: c for c in companies[batch]}
        people |= {u.record_key: u for u in users[batch]}
        for u in users[batch]:
            if not u.is_delete:
                c = current.get(u.company_id) if u.company_id is not None else None
                c = None if c is None or c.is_delete else c
                end = f"{text(c.name)} [{text(c.industry)}]" if c else "COMPANY_NOT_YET_REPLICATED"
                lookups[u.seq] = (batch, c and c.seq, f"company={end}")
        now = {}
        for key, u in people.items():
            if not u.is_delete:
                c = current.get(u.company_id) if u.company_id is not None else None
                c = None if c is None or c.is_delete else c
                now[key] = (f"[TT-LEFT] userId={text(u.user_id)} | dept={text(u.department)} | company="
                            f"{text(c.name) if c else 'UNREGISTERED'} | industry={text(c.industry) if c else 'N/A'}")
        for key in now.keys() | lines.keys():
            if now.get(key) != lines.get(key):
                changes[batch, key] = (key not in now, now.get(key))
        lines = now
    got = {r.user_seq: r for r in streams.global_company_lookup_stream(spark, data).collect()}
    assert {k: (r.batch, r.company_seq) for k, r in got.items()} == {k: v[:2] for k, v in lookups.items()}
    assert all(got[k].line.endswith(v[2]) for k, v in lookups.items())
    found = arrivals.user_company_changes(spark, data).collect()
    assert {(r.batch, r.record_key): (r.is_delete, r.line) for r in found} == changes and len(found) == len(changes)
    later = arrivals.user_company_changes(spark, data, after=3)
    assert later.count() == sum(batch > 3 for batch, _ in changes)


def test_the_last_batch_is_answered_from_the_whole_statistics(spark, data_root):
    data = f"{data_root}/sf0.001"
    got = streams.company_stats_serving(spark, data).collect()
    keys = {(b, c.record_key) for b, rows in _batches(spark, data, "company_log").items() for c in rows}
    assert {(r.batch, r.company_id) for r in got} == keys and len(got) == len(keys)
    users = _batches(spark, data, "user_log")
    for r in got:
        mine = [u for b in users if b <= r.batch for u in users[b] if not u.is_delete and u.company_id == r.company_id]
        assert r.found == bool(mine) and (r.headcount or 0) == len(mine)
    last = max(users)
    whole = {r.company_id: r for r in stats.company_stats(spark, data).collect()}
    for r in got:
        if r.batch == last and r.found:
            assert r.total_salary == pytest.approx(whole[r.company_id].total_salary)
            assert r.last_updated_at == whole[r.company_id].last_updated_at


@pytest.mark.parametrize("run, query", [(memberships.run_memberships, arrivals.user_company_changes),
                                        (serving.run_statistics, streams.company_stats_serving),
                                        (serving.run_company_lookups, streams.global_company_lookup_stream)])
def test_tables_continue_from_what_they_hold(spark, data_root, scratch, run, query):
    data, start = f"{data_root}/odd", 0
    os.makedirs(f"{scratch}/src")
    for end in (2, 5, 100):
        for name in serving.LOGS:
            rows = pq.read_table(f"{data}/{name}.parquet")
            batch = [s // arrivals.BATCH_SEQS for s in rows["seq"].to_pylist()]
            # The last batch of the part before is delivered again.
            pq.write_table(rows.filter([max(start - 1, 0) <= b < end for b in batch]), f"{scratch}/src/{name}-{end}.parquet")
        run(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/table", f"{scratch}/ck")
        start = end
    got, want = spark_rows(read_batches(spark, f"{scratch}/out").drop("batch_id")), spark_rows(query(spark, data))
    assert same_rows(got, want), diff(got, want)


def test_a_lookup_reads_one_folder_and_a_repeated_update_adds_nothing(spark, scratch):
    table = PublishedTable(spark, f"{scratch}/table", "k string, v long", "k", buckets=8)
    rows = spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    table.update(rows, 0)
    table.update(rows.where("v < 2").withColumn("v", F.col("v") + 1000), 1)
    assert table.repeat(1) and not table.repeat(2)
    assert table.lookup(rows).count() == 100 and table.lookup(rows).agg(F.sum("v")).first()[0] == 4950 + 2000
    key = spark.createDataFrame([("1",)], "k string")
    own = key.select(F.pmod(F.hash("k"), F.lit(8))).first()[0]
    for other in set(range(8)) - {own}:  # unreadable files, made up to show that nobody opens them
        with open(f"{scratch}/table/bucket={other}/part-broken.parquet", "wb") as file:
            file.write(b"not a table")
    assert [tuple(r) for r in table.lookup(key).collect()] == [("1", 1001)]


def test_a_versioned_table_computes_its_new_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(100).selectExpr("string(id) as k", "timestamp_seconds(1000 + id) as at").mapInArrow(counted, "k string, at timestamp")
    table = VersionedTable(spark, str(tmp_path), "k string, at timestamp", "k", order="at", buckets=1)
    table.write(rows, {0}, 0)
    assert computed.value == 100 and table.current().count() == 100
    assert table.lists.before(1).selectExpr("unix_seconds(lowest) as s").first().s == 1000
