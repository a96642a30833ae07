"""Requests appended to the logs: offsets without gaps that stay the same when requests are sent again."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from keyline.plans import ingest, topics
from keyline.sources.logs import read_log


@pytest.mark.parametrize("scale", ["odd"])
def test_requests_keep_their_places_in_the_log(spark, data_root, scratch, scale):
    data, log_dir = f"{data_root}/{scale}", f"{scratch}/log"
    part = f"{scratch}/part"  # the same logs, with the first third of the requests only
    os.makedirs(part)
    os.symlink(f"{data}/user_log.parquet", f"{part}/user_log.parquet")
    requests = pq.read_table(f"{data}/user_requests.parquet").sort_by("request_id")
    pq.write_table(requests.slice(0, len(requests) // 3), f"{part}/user_requests.parquet")

    first = {r.request_id: r for r in topics.user_request_delivery(spark, part, log_dir).collect()}
    got = {r.request_id: r for r in topics.user_request_delivery(spark, data, log_dir).collect()}
    again = {r.request_id: r for r in topics.user_request_delivery(spark, part, log_dir).collect()}
    assert first == again == {k: got[k] for k in first} and len(got) == len(requests)
    assert len(os.listdir(log_dir)) == 3  # two batches and the columns; the third run appended nothing

    free = collections.Counter()
    for r in read_log(spark, data, "user_log").collect():
        free[r.log_partition] = max(free[r.log_partition], r.log_offset + 1)
    accepted = {r.request_id: r for r in ingest.ingest_user_requests(spark, data, log_dir).collect()}
    for key in sorted(got):
        r, user = got[key], accepted.get(key)
        if not user:
            assert tuple(r)[1:] == ("rejected", None, None)
            continue
        blank = user.user_id.strip() == ""
        want = "skipped" if user.status == "INACTIVE" else "dead-lettered" if blank else "acknowledged"
        assert tuple(r)[1:] == (want, user.partition, free[user.partition])
        free[user.partition] += 1


def test_company_requests_are_appended_once(spark, data_root, scratch):
    data = f"{data_root}/odd"
    runs = [sorted(map(str, ingest.ingest_company_requests(spark, data, f"{scratch}/log").collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) > 100
