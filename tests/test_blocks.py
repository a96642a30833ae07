"""Results do not depend on block or bucket sizes: tiny blocks force every
carry, seed and edge-copy path that large blocks rarely take."""

import pytest
from pyspark.sql import functions as F

from keyline.functions import epoch_ms
from keyline.operators import aggregates, windows
from keyline.operators.ordered import partition_clock, prefix_aggregate
from keyline.plans import readings, stats
from keyline.sources import read_log
from tests.frames import diff, same_rows, spark_rows

HUGE = 1 << 62


def _same(a, b):
    ra, rb = spark_rows(a), spark_rows(b)
    assert same_rows(ra, rb), diff(ra, rb)


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/odd"


def test_clock_blocks(spark, data):
    r = readings.readings(spark, data, dedupe=False)
    small = partition_clock(r, F.col("t"), width=10**10)
    assert small.select(F.floor(F.col("seq") / F.lit(10**10))).distinct().count() > 20
    _same(small, partition_clock(r, F.col("t"), width=HUGE))


def test_running_statistics_blocks(spark, data):
    log = read_log(spark, data, "user_log").select(*stats.STAT_INPUT)
    users = log.where(~F.col("is_delete") & F.col("company_id").isNotNull())
    vals = aggregates.stat_values(users)

    def run(width):
        return prefix_aggregate(users, ["company_id"], "seq", sums=vals,
                                maxes={"last": epoch_ms("ts")}, width=width, dedupe=True)
    _same(run(10**10), run(HUGE))


def test_session_buckets(spark, data):
    r = readings.readings(spark, data, dedupe=False)
    small = windows.session_means(r, "sensor_id", "t", "temp", 180_000, bucket_ms=180_000)
    _same(small, windows.session_means(r, "sensor_id", "t", "temp", 180_000, bucket_ms=HUGE // 4))


def test_sliding_buckets(spark, data):
    r = readings.readings(spark, data, dedupe=False)
    small = windows.sliding_means(r, "sensor_id", "t", "temp", 300_000, bucket_ms=300_001)
    _same(small, windows.sliding_means(r, "sensor_id", "t", "temp", 300_000, bucket_ms=HUGE // 4))
