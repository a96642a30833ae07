"""Keyed logs stored as Parquet: one table per topic.

A log row is one record: its arrival position ``seq`` (comparable across
logs), its ``log_partition`` and ``log_offset``, its event time ``ts`` and a
flat payload.  Whole batches may have been delivered twice; such copies repeat
``seq`` and are identical, so deduplication never needs to pick between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a keyed log with its declared columns, in declared order."""
    df = read_table(spark, data_dir, name)
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_log_stream(spark: SparkSession, source: str, name: str | None = None,
                    max_files_per_trigger: int | None = None, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read a log as a stream.

    By default ``source`` is a folder of Parquet files that grows as the log
    grows; when ``name`` is given, only what is called ``<name>.parquet`` or
    ``<name>-*.parquet`` in that folder is read, be it a file or a folder of
    part files that Spark wrote, so a data folder holding several tables can
    serve as the source of one of them.  Another streaming
    source (for example ``kafka``, where its connector is installed) is used
    by passing ``fmt`` and its ``options``; its rows must then be decoded into
    the log's columns by the caller.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "parquet":
        return reader.options(**(options or {})).load()
    schema = schemas.TABLE_SCHEMAS[name] if name else None
    if schema is not None:
        reader = reader.schema(schema)
        source = f"{source.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**(options or {})).load(source)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record.

    Repeated deliveries are exact copies, so a hash aggregate over the
    selected columns removes them; select only the columns you need first so
    the shuffle carries nothing else.
    """
    return df.distinct()


def payload_rows(df: DataFrame, delete_col: str = "is_delete") -> DataFrame:
    """Rows that carry a value (tombstones dropped)."""
    return df.where(~F.col(delete_col))
