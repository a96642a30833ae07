"""The cleaned user log over several runs, against the whole log judged at once."""

import os

import pyarrow.parquet as pq

from keyline.plans.arrivals import BATCH_SEQS
from keyline.sources.logs import read_log
from keyline.streaming import cleaning
from keyline.streaming.runner import read_batches
from tests.frames import diff, duck, duck_rows, same_rows, spark_rows
from tests.tables import user, write_table

DAY_MS = 86_400_000
START = 1_780_272_000_000


def test_runs_over_a_growing_log_remove_each_record_once(spark, data_root, scratch):
    data, start = f"{data_root}/odd", 0
    rows = pq.read_table(f"{data}/user_log.parquet")
    batch = [s // BATCH_SEQS for s in rows["seq"].to_pylist()]
    os.makedirs(f"{scratch}/src")
    for end in (1, 4, 100):
        # The last batch of the part before is delivered again.
        pq.write_table(rows.filter([max(start - 1, 0) <= b < end for b in batch]), f"{scratch}/src/user_log-{end}.parquet")
        cleaning.run_cleaning(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/table", f"{scratch}/ck", buckets=4)
        start = end
    removed = read_batches(spark, f"{scratch}/out").drop("batch_id")
    got, want = spark_rows(removed), duck_rows(duck(data), cleaning.CLEAN_USER_LOG_SQL)
    assert same_rows(got, want), diff(got, want)
    left = read_log(spark, data, "user_log").distinct().join(removed, "seq", "left_anti")
    held = cleaning.cleaned_log(spark, f"{scratch}/table").current().select(left.columns)
    got, want = spark_rows(held), spark_rows(left)
    assert same_rows(got, want), diff(got, want)


def test_only_touched_folders_are_written_and_a_stopped_batch_stays_unseen(spark, scratch):
    os.makedirs(f"{scratch}/src")

    def run(name, rows):
        write_table(f"{scratch}/src", "user_log", rows, f"user_log-{name}")
        cleaning.run_cleaning(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/table", f"{scratch}/ck", buckets=8)

    run(0, [user(k, f"u{k}", START + k) for k in range(50)])
    run(1, [user(BATCH_SEQS, "u1", START + DAY_MS)])
    assert len([d for d in os.listdir(f"{scratch}/table/rows/batch_id=1") if d.startswith("bucket=")]) == 1
    table = cleaning.cleaned_log(spark, f"{scratch}/table", buckets=8)
    assert table.current().count() == 50
    # Rows of a batch that stopped before its list was written are no part of the table.
    table.current().withColumn("bucket", table.bucket()).write.partitionBy("bucket").parquet(f"{scratch}/table/rows/batch_id=2")
    assert table.current().count() == 50
    run(2, [user(2 * BATCH_SEQS, "new", START + 8 * DAY_MS - 1)])
    assert {r.record_key for r in table.current().collect()} == {"u1", "new"}
