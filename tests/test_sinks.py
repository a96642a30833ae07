"""Sinks keep each batch once, however often it is written."""

import os

from pyspark.sql import functions as F

from keyline.sources.sinks import write_batches, write_table
from tests.frames import  diff


def test_rewritten_batch_replaces_itself(spark, scratch):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 7).alias("batch"))
    path = f"{scratch}/t"
    write_batches(df, path, ["batch"])
    write_batches(df.where("batch = 3"), path, ["batch"])  # batch 3 delivered again
    write_batches(df.where("batch = 3"), path, ["batch"])
    back = spark.read.parquet(path)
    assert back.count() == 1000
    assert back.select("id").distinct().count() == 1000


def test_retried_output_write_adds_no_copies(spark, scratch):
    df = spark.range(100)
    for _ in range(3):
        write_table(df, f"{scratch}/target=a")
    assert spark.read.parquet(scratch).count() == 100
