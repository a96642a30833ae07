"""The user log kept compacted and within its retention while it grows.

Records arrive in batches of a fixed range of ``seq``.  After each, a record leaves
the log if a later one has its key, or if it is older than the retention by the
latest event time that has arrived.  A run reads the new records and the parts of the
cleaned log that hold their keys or anything expired; the rest stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline import schemas
from keyline.plans.arrivals import BATCH_SEQS
from keyline.sources.sinks import write_table
from keyline.streaming.runner import declare_output, run_until_caught_up
from keyline.streaming.state import NewRecords, VersionedTable

RETENTION_DAYS = 7
REMOVED = "seq long, record_key string, batch long, reason string"


def judge_records(held: DataFrame, new: DataFrame, clock_before: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """``held`` and ``new`` records with the ``batch`` after which each leaves the log, and the ``reason``; null if it stays.

    ``clock_before`` holds, in ``last_ts``, the latest event times from before ``new``.
    """
    new = new.withColumn("came", F.floor(F.col("seq") / BATCH_SEQS))
    records = new.unionByName(held.withColumn("came", F.lit(-1).cast("long")))
    # One row for each batch in which a key occurs: a key with many records is spread over the tasks that read them.
    last = records.groupBy("record_key", "came").agg(F.max("seq").alias("last_seq"))
    last = last.withColumn("next", F.lead("came").over(Window.partitionBy("record_key").orderBy("came")))
    superseded = F.when(F.col("seq") < F.col("last_seq"), F.col("came")).otherwise(F.col("next"))

    clocks = new.groupBy("came").agg(F.max("ts").alias("ts")).unionByName(
        clock_before.select(F.lit(-1).cast("long").alias("came"), F.col("last_ts").alias("ts")))
    clocks = clocks.agg(F.sort_array(F.collect_list(F.struct("came", "ts"))).alias("clocks"))  # one for each batch
    limit = F.col("ts") + F.expr(f"interval {retention_days} days")
    expired = F.filter("clocks", lambda c: (c["ts"] > limit) & (c["came"] >= 0))
    return (records.join(last, ["record_key", "came"]).select("*", superseded.alias("superseded"), clocks.scalar().alias("clocks"))
            # A clock that has passed the limit before the record came removes it with its own batch.
            .withColumn("expired", F.when(F.exists("clocks", lambda c: (c["ts"] > limit) & (c["came"] <= F.col("came"))), F.col("came"))
                        .otherwise(F.get(expired, F.lit(0))["came"]))
            .withColumn("batch", F.least("superseded", "expired"))
            .withColumn("reason", F.when(F.col("superseded") == F.col("batch"), "superseded").when(F.col("batch").isNotNull(), "expired"))
            .select(*held.columns, "batch", "reason"))


def cleaned_log(spark: SparkSession, table_dir: str, buckets: int = 64) -> VersionedTable:
    """The cleaned user log in ``table_dir``; ``current()`` reads it."""
    return VersionedTable(spark, table_dir, schemas.TABLE_SCHEMAS["user_log"].toDDL(), "record_key", "ts", buckets)


def run_cleaning(spark: SparkSession, source: str, out_dir: str, table_dir: str, checkpoint: str, buckets: int = 64,
                 max_files_per_trigger: int | None = None) -> None:
    """Bring the cleaned log in ``table_dir`` up to date; what was removed, and why, goes to ``out_dir``."""
    declare_output(out_dir, spark.createDataFrame([], REMOVED))
    table = cleaned_log(spark, table_dir, buckets)
    records = NewRecords(spark, source, ("user_log",), f"{checkpoint}-state", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = records.take(batch, batch_id)[0].persist()
        latest = records.positions.before(batch_id + 1).agg(F.max("last_ts")).first()[0]
        touched = table.touched(new)
        oldest = table.lists.before(batch_id).where(F.col("lowest") < F.lit(latest) - F.expr(f"interval {RETENTION_DAYS} days"))
        touched |= {r.bucket for r in oldest.collect()}
        judged = judge_records(table.before(batch_id, touched), new, records.positions.before(batch_id)).persist()
        try:
            write_table(judged.where("batch is not null").select("seq", "record_key", "batch", "reason"), f"{out_dir}/batch_id={batch_id}")
            table.write(judged.where("batch is null").drop("batch", "reason"), touched, batch_id)
        finally:
            judged.unpersist()
            new.unpersist()

    run_until_caught_up(records.stream, checkpoint, "append", write)


CLEAN_USER_LOG_SQL = f"""
WITH records AS (SELECT DISTINCT seq, record_key, ts, seq // {BATCH_SEQS} AS came FROM user_log),
clocks AS (SELECT came, max(max(ts)) OVER (ORDER BY came) AS clock FROM records GROUP BY came),
ends AS (
  SELECT seq, record_key, lead(came) OVER (PARTITION BY record_key ORDER BY seq) AS superseded,
         (SELECT min(c.came) FROM clocks c WHERE c.came >= r.came AND c.clock > r.ts + INTERVAL {RETENTION_DAYS} DAY) AS expired
  FROM records r)
SELECT seq, record_key, least(superseded, expired) AS batch,
       CASE WHEN superseded = least(superseded, expired) THEN 'superseded' ELSE 'expired' END AS reason
FROM ends
WHERE superseded IS NOT NULL OR expired IS NOT NULL
"""
