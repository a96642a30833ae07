"""Tables that a stream keeps beside its checkpoint and renews with every micro-batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.sources.logs import read_log_stream
from keyline.sources.sinks import write_table
from keyline.streaming.runner import batch_ids, declare_output


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class StateTable:
    """A small table that each micro-batch replaces whole.

    Batch N starts from the newest version before N, so a batch that is repeated
    after a failure finds the same rows again.  Versions that this object wrote are
    removed once no repeated batch can need them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path, schema
        self.written: list[int] = []

    def before(self, batch_id: int) -> DataFrame:
        earlier = [i for i in batch_ids(self.spark, self.path) if i < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={max(earlier)}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_table(rows, f"{self.path}/batch_id={batch_id}")
        # The batch before this one is committed; a repeated batch reads its version, never an older one.
        for old in [i for i in self.written if i < batch_id - 1]:
            _delete(self.spark, f"{self.path}/batch_id={old}")
            self.written.remove(old)
        self.written.append(batch_id)


class PublishedTable:
    """A table that others look keys up in while a stream keeps it up to date.

    Rows lie in folders by the hash of their key, sorted by key.  A lookup reads the
    folders of its keys, and an update rewrites only those of the keys it changes.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 64) -> None:
        self.spark, self.path, self.key, self.buckets = spark, path, key, buckets
        self.schema = f"{schema}, bucket int"
        # An update is computed once and then put in place; after a failure it is only put in place again.
        self.updates = StateTable(spark, f"{path}-updates", self.schema)
        declare_output(path, spark.createDataFrame([], self.schema))

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.hash(self.key), F.lit(self.buckets)))

    def _near(self, keys: DataFrame) -> DataFrame:
        """All rows that lie in a folder with one of ``keys``; there are never more folder numbers than ``buckets``."""
        touched = [r.bucket for r in self._with_bucket(keys.select(self.key)).select("bucket").distinct().collect()]
        return self.spark.read.schema(self.schema).parquet(self.path).where(F.col("bucket").isin(touched))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is in the column ``key`` of ``keys``."""
        return self._near(keys).join(keys.select(self.key).distinct(), self.key, "left_semi").drop("bucket")

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Replace or add ``rows``, one for each key."""
        others = self._near(rows).join(rows.select(self.key), self.key, "left_anti")
        self.updates.write(self._with_bucket(rows).unionByName(others), batch_id)
        self._put(batch_id)

    def repeat(self, batch_id: int) -> bool:
        """Put the update of a repeated batch in place again; False if there is none yet."""
        if batch_id not in batch_ids(self.spark, self.updates.path):
            return False
        self._put(batch_id)
        return True

    def _put(self, batch_id: int) -> None:
        rows = self.updates.before(batch_id + 1)
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (rows.repartition(n, "bucket").sortWithinPartitions("bucket", self.key).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path))


class VersionedTable:
    """A table that changes as a whole: readers see it as one batch left it, never half of the next.

    Rows lie in folders by the hash of their key.  A batch writes the folders it changes
    anew, beside the old ones, and then a small list of the folders that now make up the
    table.  Folders that this object wrote are removed once the last two lists don't name them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, order: str | None = None, buckets: int = 64) -> None:
        self.spark, self.path, self.key, self.order, self.buckets = spark, path, key, order, buckets
        self.schema = f"{schema}, bucket int"
        # ``lowest`` is the smallest ``order``, a time, in a folder.
        self.lists = StateTable(spark, f"{path}/versions", "bucket int, written long, lowest timestamp")
        self.written: set[tuple[int, int]] = set()

    def bucket(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.buckets))

    def touched(self, rows: DataFrame) -> set[int]:
        """The folders that hold the keys of ``rows``: never more numbers than ``buckets``."""
        return {r.bucket for r in rows.select(self.bucket().alias("bucket")).distinct().collect()}

    def _folder(self, written: int, bucket: int) -> str:
        return f"{self.path}/rows/batch_id={written}/bucket={bucket}"

    def before(self, batch_id: int, buckets: set[int] | None = None) -> DataFrame:
        """The rows as the batches before ``batch_id`` left them, of all folders or some."""
        folders = [self._folder(r.written, r.bucket) for r in self.lists.before(batch_id).collect()
                   if buckets is None or r.bucket in buckets]
        if not folders:
            return self.spark.createDataFrame([], self.schema).drop("bucket")
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*folders).drop("bucket", "batch_id")

    def current(self) -> DataFrame:
        """The rows as the last complete batch left them."""
        return self.before(2 ** 62)

    def write(self, rows: DataFrame, buckets: set[int], batch_id: int) -> None:
        """Replace what lies in ``buckets`` by ``rows``."""
        # Adaptive execution splits a folder that is large for one task, such as that of a key with many rows.
        (rows.withColumn("bucket", self.bucket()).hint("rebalance", "bucket").sortWithinPartitions("bucket", self.key)
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/rows/batch_id={batch_id}"))
        # Read back, since ``rows`` would be computed a second time.
        stored = self.spark.read.schema(self.schema).parquet(f"{self.path}/rows/batch_id={batch_id}")
        lowest = stored.groupBy("bucket").agg(
            F.min(self.order if self.order else F.lit(None).cast("timestamp")).alias("lowest")).select(
            "bucket", F.lit(batch_id).cast("long").alias("written"), "lowest")
        old = self.lists.before(batch_id)
        self.lists.write(old.where(~F.col("bucket").isin(buckets)).unionByName(lowest).coalesce(1), batch_id)
        now = {(r.written, r.bucket) for r in self.lists.before(batch_id + 1).collect()}
        named = now | {(r.written, r.bucket) for r in old.collect()}
        for folder in self.written - named:
            _delete(self.spark, self._folder(*folder))
        self.written = (self.written & named) | {f for f in now if f[0] == batch_id}


class NewRecords:
    """The records of some logs that a stream hasn't had yet.

    Records of a log partition arrive in the order of ``seq``, so one that isn't above
    the partition's last is a copy.  ``positions`` keeps how far each partition has been
    read, and the latest event time in it.  ``columns`` names those a log's records are
    taken with, all by default.
    """

    def __init__(self, spark: SparkSession, source: str, logs: tuple[str, ...], state_dir: str,
                 max_files_per_trigger: int | None = None, columns: dict[str, list[str]] | None = None) -> None:
        self.logs = logs
        self.positions = StateTable(spark, f"{state_dir}/positions", "log string, log_partition int, last_seq long, last_ts timestamp")
        parts = []
        for name in logs:
            log = read_log_stream(spark, source, name, max_files_per_trigger)
            parts.append(log.select(F.lit(name).alias("log"), "seq", "log_partition", "ts", F.struct(*(columns or {}).get(name, log.columns)).alias(name)))
        self.stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        self.arrived = StateTable(spark, f"{state_dir}/arrived", self.stream.schema.toDDL())

    def take(self, batch: DataFrame, batch_id: int) -> list[DataFrame]:
        """The new records of each log, one for each ``seq``."""
        self.arrived.write(batch, batch_id)
        known = self.positions.before(batch_id)
        new = self.arrived.before(batch_id + 1).join(F.broadcast(known), ["log", "log_partition"], "left")  # a row for each partition
        new = new.where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
        read_to = new.groupBy("log", "log_partition").agg(F.max("seq").alias("last_seq"), F.max("ts").alias("last_ts"))
        self.positions.write(read_to.unionByName(known).groupBy("log", "log_partition").agg(
            F.max("last_seq").alias("last_seq"), F.max("last_ts").alias("last_ts")), batch_id)
        return [new.where(F.col("log") == name).select(f"{name}.*").distinct() for name in self.logs]
