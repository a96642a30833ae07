"""Streaming forms of the log jobs.

Each ``run_*`` function processes what its source holds now and stops; called
again with the same checkpoint it resumes after the last committed batch.
Each result function turns the written batches into the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import schemas
from keyline.functions import epoch_ms
from keyline.operators import aggregates, routing
from keyline.operators.changelog import fold_changes, latest_per_key
from keyline.operators.joins import asof_join
from keyline.operators.validation import company_rules, consumer_outcomes, user_rules
from keyline.sources.logs import read_log_stream
from keyline.sources.sinks import write_table
from keyline.streaming.runner import batch_ids, declare_output, publish, read_batches, use_rocksdb_state


def distinct_stream(stream: DataFrame) -> DataFrame:
    """One row per seq across all micro-batches, however late a record or its copy arrives.

    Every seq is remembered, on the executors' disks rather than in memory: one
    number for each record of the log, spread over the state partitions.
    """
    use_rocksdb_state(stream.sparkSession)
    return stream.dropDuplicates(["seq"])


# --- current user table -----------------------------------------------------

def run_current_users(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Maintain the latest record per user key; publish changes per micro-batch.

    The aggregation state holds each key's latest record; update mode emits
    the keys a batch changed.  A key whose latest record is a tombstone is
    published as a tombstone.
    """
    log = read_log_stream(spark, source, "user_log", max_files_per_trigger)
    cols = ["seq", "ts", "is_delete", *schemas.USER_FIELDS]
    latest = (log.groupBy("record_key")
                 .agg(F.max_by(F.struct(*cols), "seq").alias("r"))
                 .select("record_key", "r.*"))
    changes = latest.select(
        "record_key",
        F.when(F.col("is_delete"), F.col("record_key")).otherwise(F.col("user_id")).alias("user_id"),
        *[F.when(~F.col("is_delete"), F.col(c)).alias(c) for c in schemas.USER_FIELDS[1:]],
        "seq", "ts", "is_delete")
    publish(changes, out_dir, checkpoint, "update")


def published_user_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir)


def folded_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """Fold the published changes: last change per key wins, tombstones delete."""
    changes = published_user_changes(spark, out_dir)
    table = fold_changes(changes, key="record_key", order="seq", delete_col="is_delete")
    return table.select(*schemas.USER_FIELDS, "seq", "ts")


# --- user consumer ---------------------------------------------------------

CONSUMED_COLUMNS = ["seq", "log_partition", "log_offset", "user_id", "first_name", "last_name"]


def _run_consumer(spark, source, out_dir, checkpoint, name, rules, topic, payload, as_of_ms,
                  skip=None, max_files_per_trigger=None) -> None:
    log = distinct_stream(read_log_stream(spark, source, name, max_files_per_trigger))
    if skip is not None:
        log = log.where(skip)
    out = consumer_outcomes(log, rules, topic, payload, as_of_ms)
    publish(out, out_dir, checkpoint, "append", ["outcome"])


def run_user_consumer(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      as_of_ms: int, max_files_per_trigger: int | None = None) -> None:
    """Skip INACTIVE, dead-letter tombstones and blank ids, acknowledge the rest."""
    _run_consumer(spark, source, out_dir, checkpoint, "user_log", user_rules(), "user-topic",
                  schemas.USER_FIELDS, as_of_ms, routing.not_inactive(F.col("status")),
                  max_files_per_trigger)


def run_company_consumer(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         as_of_ms: int, max_files_per_trigger: int | None = None) -> None:
    """Dead-letter tombstones and company id ABC after retries, acknowledge the rest."""
    _run_consumer(spark, source, out_dir, checkpoint, "company_log", company_rules(),
                  "company-topic", schemas.COMPANY_FIELDS, as_of_ms, None, max_files_per_trigger)


def consumed(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    return read_batches(spark, out_dir).where(F.col("outcome") == outcome)


# --- company statistics ------------------------------------------------------

def run_company_stats(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Running statistics per company; every changed company is published."""
    log = distinct_stream(read_log_stream(spark, source, "user_log", max_files_per_trigger))
    users = log.where(~F.col("is_delete") & F.col("company_id").isNotNull())
    stats = aggregates.company_stats(users)
    publish(stats, out_dir, checkpoint, "update")


def latest_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last published row per company."""
    updates = read_batches(spark, out_dir)
    return latest_per_key(updates, key="company_id", order="batch_id").select(
        *schemas.COMPANY_STATS_COLUMNS)


# --- routing -----------------------------------------------------------------

def run_routing(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Employed users routed by country, each route written to its own folder."""
    log = distinct_stream(read_log_stream(spark, source, "user_log", max_files_per_trigger))
    routed = routing.route_by_country(routing.filter_employed(log))
    cols = ["seq", "route", "user_id", "first_name", "last_name", "status", "country", "department"]
    publish(routed.select(*cols), out_dir, checkpoint, "append", ["route"])


# --- windows -------------------------------------------------------------------

def _reading_stream(spark, source, max_files_per_trigger):
    return read_log_stream(spark, source, "reading_log", max_files_per_trigger)


def run_tumbling(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 size: str = "5 minutes", lateness: str = "30 seconds",
                 max_files_per_trigger: int | None = None) -> None:
    """Tumbling means per sensor; readings later than the allowed lateness are dropped.

    Update mode publishes each changed window; the last update per window
    is its final value.
    """
    r = _reading_stream(spark, source, max_files_per_trigger)
    r = r.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])
    agg = (r.groupBy("sensor_id", F.window("ts", size))
            .agg(F.sum("temp").cast("double").alias("total_temp"), F.count(F.lit(1)).alias("count")))
    out = agg.select("sensor_id", "total_temp", "count",
                     (F.col("total_temp") / F.col("count")).alias("average_temp"),
                     epoch_ms(F.col("window.start")).alias("window_start"),
                     epoch_ms(F.col("window.end")).alias("window_end"))
    publish(out, out_dir, checkpoint, "update")


def final_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Last published value per (sensor, window)."""
    updates = read_batches(spark, out_dir).withColumn(
        "_key", F.concat_ws("|", "sensor_id", F.col("window_start").cast("string")))
    return latest_per_key(updates, key="_key", order="batch_id").select(*schemas.WINDOW_AGG_COLUMNS)


def run_sessions(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 gap: str = "3 minutes", lateness: str = "30 seconds",
                 max_files_per_trigger: int | None = None) -> None:
    """Closed sessions per sensor, emitted once the watermark passes them.

    Spark's session ends one gap after the last reading; the published end
    is the last reading itself.
    """
    r = _reading_stream(spark, source, max_files_per_trigger)
    r = r.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])
    agg = (r.groupBy("sensor_id", F.session_window("ts", gap))
            .agg(F.sum("temp").cast("double").alias("total_temp"), F.count(F.lit(1)).alias("count"),
                 F.max("ts").alias("last_ts")))
    out = agg.select("sensor_id", "total_temp", "count",
                     (F.col("total_temp") / F.col("count")).alias("average_temp"),
                     epoch_ms(F.col("session_window.start")).alias("window_start"),
                     epoch_ms(F.col("last_ts")).alias("window_end"))
    publish(out, out_dir, checkpoint, "append")


# --- interval join -----------------------------------------------------------------

def run_interval_join(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      before_ms: int = 300_000, after_ms: int = 300_000, grace_ms: int = 0,
                      max_files_per_trigger: int | None = None) -> None:
    """Stream-stream interval join of the user log with itself.

    Both sides are watermarked by the band plus grace, so state for a record
    is dropped only once no partner can still arrive in time.
    """
    delay = f"{(max(before_ms, after_ms) + grace_ms) // 1000} seconds"

    def side(prefix):
        s = read_log_stream(spark, source, "user_log", max_files_per_trigger)
        s = s.where(~F.col("is_delete")).withWatermark("ts", delay)
        s = s.dropDuplicatesWithinWatermark(["seq"])
        return s.select(*[F.col(c).alias(f"{prefix}_{c}") for c in
                          ["seq", "ts", "record_key", "department", "status"]])

    left, right = side("l"), side("r")
    cond = ((F.col("l_record_key") == F.col("r_record_key"))
            & (F.col("r_ts") >= F.col("l_ts") - F.expr(f"INTERVAL {before_ms // 1000} SECONDS"))
            & (F.col("r_ts") <= F.col("l_ts") + F.expr(f"INTERVAL {after_ms // 1000} SECONDS")))
    pairs = left.join(right, cond, "inner").select(
        F.col("l_record_key").alias("user_id"), F.col("l_seq").alias("left_seq"),
        F.col("r_seq").alias("right_seq"), F.col("l_department").alias("dept"),
        F.col("r_status").alias("activity_status"))
    publish(pairs, out_dir, checkpoint, "append")


# --- arrival-order company enrichment -------------------------------------------------

def run_company_enrichment(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, hold_back: bool = False) -> None:
    """Enrich user records with their company's version as of arrival.

    Both logs land in one table, in whatever order their files come; when the
    run has caught up, its new user records are joined to the latest company
    record with a lower ``seq``.  If the company log can lag behind the user log
    between runs, ``hold_back`` keeps user records newer than the last
    company record for the next run.
    """
    landed, held = f"{checkpoint}-landed", f"{checkpoint}-held"
    users = distinct_stream(read_log_stream(spark, source, "user_log", max_files_per_trigger))
    users = users.where(~F.col("is_delete") & F.col("company_id").isNotNull()).select(
        "seq", "company_id", "user_id", "first_name", "last_name")
    companies = read_log_stream(spark, source, "company_log", max_files_per_trigger).select(
        "seq", F.struct("record_key", "is_delete", "name", "industry", "country").alias("version"))
    publish(users.unionByName(companies, allowMissingColumns=True), landed, checkpoint, "append")

    done = max(batch_ids(spark, out_dir), default=-1)
    last = max(batch_ids(spark, landed), default=-1)
    arrived = read_batches(spark, landed)
    versions = arrived.where("version is not null").select("seq", "version.*")
    waiting = arrived.where(F.col("version").isNull() & (F.col("batch_id") > done)).drop("version", "batch_id")
    if done >= 0:
        waiting = waiting.unionByName(
            spark.read.schema(waiting.schema).parquet(f"{held}/batch_id={done}"))
    delivered = versions.agg(F.max("seq")).first()[0] if hold_back else None
    ready = waiting.where(F.col("seq") < F.lit(delivered or 0)) if hold_back else waiting
    out = asof_join(ready, versions, "company_id", "record_key", "seq", "seq", "seq",
                    ["is_delete", "name", "industry", "country"], how="left", left_id="seq")
    hit = F.col("match").isNotNull() & ~F.col("match.is_delete")
    out = out.select(F.col("seq").alias("user_seq"), "company_id", "user_id", "first_name", "last_name",
                     hit.alias("hit"), *[F.when(hit, F.col(f"match.{c}")).alias(f"c_{c}")
                                         for c in ("name", "industry", "country")])
    declare_output(out_dir, out)
    if last > done:
        write_table(waiting.join(ready.select("seq"), "seq", "left_anti"), f"{held}/batch_id={last}")
        write_table(out, f"{out_dir}/batch_id={last}")
