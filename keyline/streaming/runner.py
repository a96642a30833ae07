"""Running a streaming query to completion with an idempotent per-batch sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_folder_writer(out_dir: str, partition_by: list[str] | None = None
                        ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch N to ``<out_dir>/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{out_dir}/batch_id={batch_id}")
    return write


STATE_PARTITIONS_CONF = "keyline.stream.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """Partitions of keyed state for a new stream.

    Fixed by a stream's first run and kept in its checkpoint; defaults to twice
    the cluster's parallelism unless ``keyline.stream.statePartitions`` is set.
    """
    configured = spark.conf.get(STATE_PARTITIONS_CONF, None)
    return int(configured) if configured else 2 * spark.sparkContext.defaultParallelism


def run_until_caught_up(stream: DataFrame, checkpoint: str, output_mode: str,
                        write_batch: Callable[[DataFrame, int], None],
                        query_name: str | None = None) -> None:
    """Process everything available now, then stop (state stays in ``checkpoint``)."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    spark = stream.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    # The query copies the session settings when it starts; a resumed query
    # takes its state partition count from the checkpoint instead.
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions(spark)))
    try:
        query = writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state beyond Spark's built-in operators needs the RocksDB store."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete batches in ``folder`` (a metadata listing)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def declare_output(out_dir: str, columns: DataFrame) -> None:
    """Keep the columns of an output beside its batches, as an empty table that readers skip."""
    spark = columns.sparkSession
    spark.createDataFrame([], columns.schema).write.mode("overwrite").parquet(f"{out_dir}/_columns")


def publish(stream: DataFrame, out_dir: str, checkpoint: str, output_mode: str,
            partition_by: list[str] | None = None) -> None:
    """Process everything available now and write each micro-batch to a folder of ``out_dir``."""
    declare_output(out_dir, stream)
    run_until_caught_up(stream, checkpoint, output_mode, batch_folder_writer(out_dir, partition_by))


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All written micro-batches, with their ``batch_id``; no rows if none was written yet."""
    columns = spark.read.parquet(f"{out_dir}/_columns").schema
    if "batch_id" not in columns.names:
        columns = columns.add("batch_id", "long")
    return spark.read.schema(columns).parquet(out_dir)
