"""Changelog tables: a keyed log read as "latest value per key".

A record with a higher arrival position replaces the key's earlier value; a
tombstone deletes the key.  The latest record is found with a top-1 window per
key, which Spark evaluates with a map-side group limit before the shuffle, so
even a key holding a large share of the log leaves at most one row per key and
input partition to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str] = "record_key", order: str = "seq") -> DataFrame:
    """Each key's last record in ``order``, tombstones included (log compaction)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))


def table_snapshot(df: DataFrame, key: str = "record_key", order: str = "seq",
                   delete_col: str = "is_delete") -> DataFrame:
    """The current table: last record per key, keys ending in a tombstone removed."""
    return latest_per_key(df, key, order).where(~F.col(delete_col))


def fold_changes(changes: DataFrame, key: str, order: str = "seq",
                 delete_col: str = "is_delete") -> DataFrame:
    """Fold a published change stream (upserts and tombstones) into a table."""
    return table_snapshot(changes, key, order, delete_col)


def expire(df: DataFrame, as_of_ms: int, retention_ms: int, ts_col: str = "ts") -> DataFrame:
    """Records still within retention as of ``as_of_ms``."""
    cutoff = F.timestamp_millis(F.lit(as_of_ms - retention_ms))
    return df.where(F.col(ts_col) >= cutoff)
