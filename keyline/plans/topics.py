"""Topics as operators of a log see them: appending to one, cleaning it up, and whether it arrived whole.

A topic is a folder of keyed messages.  Keys and values are bytes; a message
without a value is a tombstone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import schemas
from keyline.functions import epoch_ms
from keyline.operators import aggregates
from keyline.operators.changelog import expire, latest_per_key
from keyline.operators.ordered import partition_clock
from keyline.operators.routing import not_inactive
from keyline.operators.validation import consumer_outcomes, user_rules
from keyline.plans.arrivals import BATCH_SEQS
from keyline.plans.consumers import DLT_META, USER_TOPIC, outcomes_of
from keyline.plans.ingest import accepted_user_records, append_user_requests, user_requests
from keyline.plans.tables import AS_OF_MS, DAY_MS, USER_RETENTION_MS
from keyline.session import new_output_dir
from keyline.sources import distinct_records, read_log
from keyline.sources.sinks import write_and_read, write_batches

DEAD_LETTER_RETENTION_MS = 3 * DAY_MS
LOGS = ["reading_log", "user_log", "company_log"]
MESSAGE = "batch long, seq long, log_partition int, log_offset long, ts timestamp, key binary, value binary"


def append_users(records: DataFrame, topic_dir: str, batch: Column) -> None:
    """Append user records to the topic in ``topic_dir``, a new one or one that holds messages.

    A batch is one folder for each log partition, and appending it again
    replaces it with itself; other batches are not touched.  Values are JSON in
    UTF-8 and leave out null fields, so a record of nulls is ``{}``, not a tombstone.
    """
    value = F.when(~F.col("is_delete"), F.to_json(F.struct(*schemas.USER_FIELDS)).cast("binary"))
    messages = records.select(batch.cast("long").alias("batch"), "seq", "log_partition", "log_offset", "ts",
                              F.col("record_key").cast("binary").alias("key"), value.alias("value"))
    write_batches(messages, topic_dir, ["batch", "log_partition"], split_large=True)


def read_users(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The messages of a topic decoded into the columns of the user log."""
    payload = F.from_json(F.col("value").cast("string"), schemas.USER_PAYLOAD)
    return (spark.read.schema(MESSAGE).parquet(topic_dir)
            .select("seq", "log_partition", "log_offset", "ts", F.col("key").cast("string").alias("record_key"),
                    F.col("value").isNull().alias("is_delete"), payload.alias("payload"))
            .select("seq", "log_partition", "log_offset", "ts", "record_key", "is_delete", "payload.*"))


def user_topic_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user log appended to a topic in batches, and all of the topic's messages read back."""
    topic = new_output_dir(spark, USER_TOPIC)
    append_users(distinct_records(read_log(spark, data_dir, "user_log")), topic, F.floor(F.col("seq") / BATCH_SEQS))
    return read_users(spark, topic).select(F.lit(USER_TOPIC).alias("topic"), "*")


def ingest_to_company_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company statistics over the user log and the requests accepted after it.

    Accepted requests are appended to the user topic, a batch for each day, with
    the time they were received as their event time; rejected ones stay in the
    ingest table with a reason.  The log itself is read where it lies.
    """
    topic = new_output_dir(spark, USER_TOPIC)
    accepted = accepted_user_records(spark, data_dir).select(
        F.col("request_id").alias("seq"), F.col("partition").alias("log_partition"),
        F.lit(None).cast("long").alias("log_offset"), F.col("received_at").alias("ts"),
        F.col("user_id").alias("record_key"), F.lit(False).alias("is_delete"), *schemas.USER_FIELDS, "batch")
    append_users(accepted, topic, F.col("batch"))
    columns = ["seq", "ts", "company_id", "salary", "status", "department"]
    log = distinct_records(read_log(spark, data_dir, "user_log").where(~F.col("is_delete")).select(columns))
    events = log.unionByName(read_users(spark, topic).select(columns)).where("company_id is not null")
    return write_and_read(spark, aggregates.company_stats(events), new_output_dir(spark, "company_stats"))


def user_request_delivery(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """What became of each user request: rejected, skipped, dead-lettered or acknowledged, and its place in the log.

    Accepted requests are appended to the user log, and the user consumer reads them there.  Its
    acknowledged records and dead letters are written as one table.  ``log_dir`` holds what was appended
    before; requests sent again keep their places there.
    """
    requests = user_requests(spark, data_dir)
    accepted = requests.where("outcome = 'accepted'")
    appended = append_user_requests(spark, accepted, data_dir, log_dir).join(accepted.select("request_id"), "request_id", "left_semi")
    read = appended.where(not_inactive(F.col("status"))).withColumn("seq", F.col("request_id"))
    consumed = write_and_read(spark, consumer_outcomes(read, user_rules(), USER_TOPIC, schemas.USER_FIELDS, AS_OF_MS),
                              new_output_dir(spark, "user_request_consumer"), ["outcome"])
    outcome = F.when(F.col("outcome") == "dead", "dead-lettered").otherwise("acknowledged")
    nowhere = [F.lit(None).cast(kind).alias(name) for name, kind in (("log_partition", "int"), ("log_offset", "long"))]
    return (consumed.select(F.col("seq").alias("request_id"), outcome.alias("outcome"), "log_partition", "log_offset")
            .unionByName(appended.where(~not_inactive(F.col("status"))).select("request_id", F.lit("skipped").alias("outcome"),
                                                                              "log_partition", "log_offset"))
            .unionByName(requests.where("outcome = 'rejected'").select("request_id", F.lit("rejected").alias("outcome"), *nowhere)))


def clean_user_topics(spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """What is left of the user topic and of its dead letters after cleanup.

    The topic keeps each key's last record if that is at most 7 days old; an
    older version never comes back.  Dead letters are kept for 3 days after
    their record's time.  Each topic is written whole as a new table, which
    readers see once it is complete.
    """
    log = read_log(spark, data_dir, "user_log")
    compacted = expire(latest_per_key(log, key="record_key", order="seq"), as_of_ms, USER_RETENTION_MS)
    letters = outcomes_of(log, user_rules(), USER_TOPIC, ["ts", *schemas.USER_FIELDS], as_of_ms,
                          skip=not_inactive(F.col("status"))).where("outcome = 'dead'")
    letters = expire(letters, as_of_ms, DEAD_LETTER_RETENTION_MS).select(
        "seq", "record_key", "ts", *schemas.USER_FIELDS, *DLT_META)
    cleaned = {USER_TOPIC: compacted, f"{USER_TOPIC}.DLT": letters}
    return reduce(DataFrame.unionAll, (
        write_and_read(spark, rows, new_output_dir(spark, topic)).select(
            F.lit(topic).alias("topic"), "seq", "record_key", "ts") for topic, rows in cleaned.items()))


def log_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each partition of the logs: records, redeliveries, missing offsets and how late records came.

    A record is late if one with a later time came before it in its partition.
    """
    rows = reduce(DataFrame.unionAll, (
        read_log(spark, data_dir, name).select(F.lit(name).alias("log"), "log_partition", "seq", "log_offset",
                                               epoch_ms("ts").alias("t")) for name in LOGS))
    by = ["log", "log_partition"]
    delay = F.col("clock") - F.col("t")
    records = partition_clock(rows, F.col("t"), by=by, order="seq", dedupe=True)
    # Offsets are counted in two steps, so that no task holds all those of a partition.
    offsets = records.groupBy(*by, "log_offset").agg(
        F.count("*").alias("records"), F.sum((delay > 0).cast("long")).alias("late"), F.max(delay).alias("delay"))
    report = offsets.groupBy(*by).agg(
        F.sum("records").alias("records"), F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"), F.count("*").alias("offsets"),
        F.sum("late").alias("out_of_order"), F.max("delay").alias("max_delay_ms"))
    delivered = rows.groupBy(*by).agg(F.count("*").alias("delivered"))
    return report.join(delivered, by).select(
        *by, "records", (F.col("delivered") - F.col("records")).alias("redelivered"), "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("offsets")).alias("missing_offsets"),
        "out_of_order", "max_delay_ms")


_USER_COLUMNS = ", ".join(schemas.USER_FIELDS)

USER_TOPIC_APPEND_SQL = f"""
SELECT DISTINCT 'user-topic' AS topic, seq, log_partition, log_offset, ts, record_key, is_delete, {_USER_COLUMNS}
FROM user_log
"""

LOG_DELIVERY_REPORT_SQL = """
WITH rows AS (SELECT 'reading_log' AS log, log_partition, seq, log_offset, epoch_ms(ts) AS t FROM reading_log
              UNION ALL SELECT 'user_log', log_partition, seq, log_offset, epoch_ms(ts) FROM user_log
              UNION ALL SELECT 'company_log', log_partition, seq, log_offset, epoch_ms(ts) FROM company_log),
records AS (SELECT *, greatest(max(t) OVER (PARTITION BY log, log_partition ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0) AS delay
            FROM (SELECT DISTINCT * FROM rows)),
delivered AS (SELECT log, log_partition, count(*) AS n FROM rows GROUP BY ALL)
SELECT log, log_partition, count(*) AS records, any_value(n) - count(*) AS redelivered,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing_offsets,
       count(*) FILTER (WHERE delay > 0) AS out_of_order, max(coalesce(delay, 0)) AS max_delay_ms
FROM records JOIN delivered USING (log, log_partition) GROUP BY log, log_partition
"""
