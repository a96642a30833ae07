"""Profile updates joined with user activity as a restartable stream, in four forms.

Records of active users stand for profile updates, all others for activity.  New
records first land in a table, once each.  Every form then joins what has landed
since its own last output with the recent records that it can still meet, and
writes its result as one batch, so a form that failed is repeated alone.

A record without a partner is published once none can come: when the clocks of
all log partitions have passed its interval.  Until then it waits in a table of
which only the newest batch counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import epoch_ms
from keyline.operators.joins import interval_join
from keyline.operators.ordered import partition_clock
from keyline.operators.windows import MINUTE_MS
from keyline.sources.logs import read_log_stream
from keyline.sources.sinks import write_table
from keyline.streaming.jobs import distinct_stream
from keyline.streaming.runner import batch_ids, declare_output, publish, read_batches

BAND_MS = 5 * MINUTE_MS
GRACE_MS = 30_000
# How far a partner may lie before and after a profile update, the grace, and who is kept without one.
FORMS = {
    "left": (BAND_MS, BAND_MS, 0, "left"),
    "outer": (BAND_MS, BAND_MS, 0, "full"),
    "asymmetric": (0, 2 * BAND_MS, 0, "inner"),
    "grace": (BAND_MS, BAND_MS, GRACE_MS, "inner"),
}
LOG_PARTITIONS = 4
COLUMNS = "user_id string, left_seq long, right_seq long"
NAMES = ["user_id", "left_seq", "right_seq"]


def output_name(form: str) -> str:
    return f"join-stream-stream-{form}-v1"


def _passed(clocks: list[int | None], partitions: int) -> int | None:
    """The time that all log partitions have reached; None while one of them has no record."""
    known = [c for c in clocks if c is not None]
    return min(known) if len(known) >= partitions else None


def _publish_form(landed: DataFrame, form: str, out_dir: str, last: int, partitions: int) -> None:
    before, after, grace, how = FORMS[form]
    published, waiting = f"{out_dir}/published/{output_name(form)}", f"{out_dir}/waiting/{output_name(form)}"
    spark = landed.sparkSession
    for folder in (published, waiting):
        declare_output(folder, spark.createDataFrame([], COLUMNS))
    done = max(batch_ids(spark, published), default=-1)
    if done >= last:
        return
    clocks = landed.groupBy("log_partition").agg(
        F.max(F.when(F.col("batch_id") <= done, F.col("t"))).alias("then"), F.max("t").alias("now")).collect()
    then, now = (_passed([c[k] for c in clocks], partitions) for k in ("then", "now"))
    if then is not None:
        # Whatever a new record can meet, and what that may have met before, lies within two intervals.
        landed = landed.where(F.col("t") >= then - 2 * (before + after) - grace)
    clocked = partition_clock(landed, F.col("t"), by=["log_partition"], order="seq", dedupe=False)
    profiles, activity = clocked.where("active"), clocked.where("active is null or not active")
    joined = interval_join(profiles, activity, "record_key", "t", before, after, grace, how=how)
    alone = F.col("l_seq").isNull() | F.col("r_seq").isNull()
    until = F.coalesce("l_t", "r_t") + F.lit(BAND_MS)
    open_still = alone & (until >= F.lit(now) if now is not None else F.lit(True))
    new = F.when(alone, until >= F.lit(then) if then is not None else F.lit(True)).otherwise(
        F.greatest("l_batch_id", "r_batch_id") > done)
    rows = joined.where(new).select(F.coalesce("l_record_key", "r_record_key").alias("user_id"),
                                    F.col("l_seq").alias("left_seq"), F.col("r_seq").alias("right_seq"),
                                    open_still.alias("waits")).persist()
    try:
        write_table(rows.where("waits").drop("waits"), f"{waiting}/batch_id={last}")
        write_table(rows.where("not waits").drop("waits"), f"{published}/batch_id={last}")
    finally:
        rows.unpersist()


def run_activity_joins(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, partitions: int = LOG_PARTITIONS) -> None:
    """Join what the user log in ``source`` holds now, and stop; ``partitions`` is how many the log has."""
    landed = f"{checkpoint}-landed"
    users = distinct_stream(read_log_stream(spark, source, "user_log", max_files_per_trigger))
    publish(users.where(~F.col("is_delete")).select("seq", "log_partition", epoch_ms("ts").alias("t"), "record_key",
                                                    "active"), landed, checkpoint, "append")
    last = max(batch_ids(spark, landed), default=-1)
    for form in FORMS:
        _publish_form(read_batches(spark, landed), form, out_dir, last, partitions)


def joined_activity(spark: SparkSession, out_dir: str, with_waiting: bool = True) -> DataFrame:
    """All published rows of the four outputs, and those of records that still wait for a partner."""
    parts = []
    for form in FORMS:
        output = F.lit(output_name(form)).alias("output")
        parts.append(read_batches(spark, f"{out_dir}/published/{output_name(form)}").select(output, *NAMES))
        if with_waiting:
            waiting = f"{out_dir}/waiting/{output_name(form)}"
            newest = max(batch_ids(spark, waiting), default=-1)
            parts.append(read_batches(spark, waiting).where(F.col("batch_id") == newest).select(output, *NAMES))
    return reduce(DataFrame.unionAll, parts)
