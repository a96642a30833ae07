"""Sinks: written tables that readers see whole or not at all.

Spark's file commit protocol makes a written folder visible only once its
``_SUCCESS`` marker exists, and ``mode("overwrite")`` of one folder per batch
id makes a retried batch replace, not add to, its earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write ``df`` as one committed table folder (replacing any earlier attempt)."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, read back."""
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def write_batches(df: DataFrame, path: str, batch_cols: list[str], split_large: bool = False,
                  tasks: int | None = None) -> None:
    """Append batches to a table so that each is stored once and seen whole.

    Every distinct value of ``batch_cols`` is one batch and one partition
    folder.  With dynamic partition overwrite, writing a batch again replaces
    its folder instead of adding to it, so retries and repeated deliveries
    leave the table unchanged; the commit protocol moves each folder into
    place only when the job commits.  With ``split_large``, for batches such as
    whole days, adaptive execution splits a large batch over several tasks by
    its measured size and lets one task write several small ones.  With ``tasks``,
    so many share the batches, and rows repeated in a batch are written once, without
    moving them again.
    """
    # An explicit partition count keeps adaptive execution from merging the
    # (often small) shuffle into a few tasks that would write folders serially.
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.hint("rebalance", *batch_cols) if split_large else df.repartition(tasks or n, *batch_cols)
    if tasks:
        dealt = dealt.distinct()
    (dealt.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*batch_cols).parquet(path))
