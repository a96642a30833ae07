"""Intermediate tables, written once to the shared working folder and read by several steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyline.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table: cuts the lineage, so lost executors cost no recomputation."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
