"""Streaming jobs run over a data folder until caught up, returning their final tables.

The data folder is the stream source: each job reads the files of its log(s)
from it.  Outputs and checkpoints go to a fresh folder under the session's
checkpoint folder; calling a ``keyline.streaming.jobs`` runner again with the
same folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import schemas
from keyline.functions import full_name, tagged_line
from keyline.plans.consumers import DLT_META
from keyline.plans.tables import AS_OF_MS
from keyline.session import new_output_dir
from keyline.streaming import activity, cleaning, enrichment, jobs, memberships, serving, temperatures
from keyline.streaming.runner import read_batches


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_output_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def current_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table maintained as a stream, folded from its published changes."""
    out, ck = _folders(spark, "current_users_stream")
    jobs.run_current_users(spark, data_dir, out, ck)
    return jobs.folded_users(spark, out)


def changelog_sink_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published changelog of the current user table: upserts and tombstones.

    Folding it by key (last change wins, tombstones delete) rebuilds the table.
    """
    out, ck = _folders(spark, "user_changelog")
    jobs.run_current_users(spark, data_dir, out, ck)
    return jobs.published_user_changes(spark, out).select(
        "record_key", *schemas.USER_FIELDS, "seq", "ts", "is_delete", "batch_id")


def consume_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledged user records from the restartable user consumer."""
    out, ck = _folders(spark, "user_consumer_stream")
    jobs.run_user_consumer(spark, data_dir, out, ck, AS_OF_MS)
    return jobs.consumed(spark, out, "ack").select(*jobs.CONSUMED_COLUMNS)


def user_dead_letters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters written by the restartable user consumer."""
    out, ck = _folders(spark, "user_consumer_stream")
    jobs.run_user_consumer(spark, data_dir, out, ck, AS_OF_MS)
    return jobs.consumed(spark, out, "dead").select(
        "seq", "record_key", *schemas.USER_FIELDS, *DLT_META)


def consume_companies_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledged company records from the restartable company consumer."""
    out, ck = _folders(spark, "company_consumer_stream")
    jobs.run_company_consumer(spark, data_dir, out, ck, AS_OF_MS)
    return jobs.consumed(spark, out, "ack").select(
        "seq", "log_partition", "log_offset", "company_id", "name")


def company_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company statistics maintained as a stream; the last update per company."""
    out, ck = _folders(spark, "company_stats_stream")
    jobs.run_company_stats(spark, data_dir, out, ck)
    return jobs.latest_stats(spark, out)


def route_employed_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employed users routed by country as a restartable stream."""
    out, ck = _folders(spark, "routing_stream")
    jobs.run_routing(spark, data_dir, out, ck)
    return read_batches(spark, out).select(
        "seq", "route", "user_id", "first_name", "last_name", "status", "country", "department")


def tumbling_avg_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute tumbling means as a stream with thirty seconds of allowed lateness."""
    out, ck = _folders(spark, "tumbling_stream")
    jobs.run_tumbling(spark, data_dir, out, ck)
    return jobs.final_windows(spark, out)


def session_avg_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sensor sessions emitted by a stream."""
    out, ck = _folders(spark, "session_stream")
    jobs.run_sessions(spark, data_dir, out, ck)
    return read_batches(spark, out).select(*schemas.WINDOW_AGG_COLUMNS)


def interval_join_inner_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute user interval join as a stream with watermarks on both sides."""
    out, ck = _folders(spark, "interval_join_stream")
    jobs.run_interval_join(spark, data_dir, out, ck)
    pairs = read_batches(spark, out)
    return pairs.select("user_id", "left_seq", "right_seq", "dept", "activity_status",
                        tagged_line("[SS-INNER]", [("userId", F.col("user_id")),
                                                   ("dept", F.col("dept")),
                                                   ("activity-status", F.col("activity_status"))])
                        .alias("line"))


def profile_activity_joins_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile updates joined with user activity in four forms, each published to its own output."""
    out, ck = _folders(spark, "activity_joins_stream")
    activity.run_activity_joins(spark, data_dir, out, ck)
    return activity.joined_activity(spark, out)


def stream_table_left_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival-order company enrichment as a stream holding each company's version."""
    out, ck = _folders(spark, "company_enrichment_stream")
    jobs.run_company_enrichment(spark, data_dir, out, ck)
    e = read_batches(spark, out)
    name = full_name(F.col("first_name"), F.col("last_name"))
    company = F.when(F.col("hit"), F.col("c_name")).otherwise(F.lit("UNKNOWN_COMPANY"))
    industry = F.when(F.col("hit"), F.col("c_industry")).otherwise(F.lit("N/A"))
    country = F.when(F.col("hit"), F.col("c_country")).otherwise(F.lit("N/A"))
    return e.select("user_seq", "company_id", "user_id", name.alias("name"),
                    company.alias("company"), industry.alias("industry"), country.alias("country"),
                    tagged_line("[LEFT]", [("userId", F.col("user_id")), ("name", name),
                                           ("company", company), ("industry", industry),
                                           ("country", country)]).alias("line"))


def table_fk_join_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts and retractions of the maintained user-company foreign-key join.

    ``user_key`` keys each change; ``is_delete`` marks a retraction; folding
    the changes in ``batch_id`` order gives the current join.
    """
    from keyline.streaming.fk_join import run_fk_join
    out, ck = _folders(spark, "fk_join_changes")
    run_fk_join(spark, data_dir, out, ck)
    return read_batches(spark, out).select(
        "user_key", "is_delete", "user_id", "company_id", "name", "company", "country", "line",
        "batch_id")


def temperature_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling, hopping, session and sliding temperature averages, each from its own output of one stream."""
    out, ck = _folders(spark, "temperature_windows_stream")
    temperatures.run_temperature_windows(spark, data_dir, out, ck)
    return temperatures.current_windows(spark, out)


def company_stats_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to each arrival batch's lookups from the company statistics published with that batch."""
    out, ck = _folders(spark, "company_stats_serving")
    serving.run_statistics(spark, data_dir, out, f"{out}-table", ck)
    return read_batches(spark, out).drop("batch_id")


def global_company_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user record with its company as the replicated company table had it after the record's batch."""
    out, ck = _folders(spark, "global_company_lookup_stream")
    serving.run_company_lookups(spark, data_dir, out, f"{out}-table", ck)
    return read_batches(spark, out).drop("batch_id")


def clean_user_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that leave the user log as it grows, each with the batch after which it went and why."""
    out, ck = _folders(spark, "clean_user_log_stream")
    cleaning.run_cleaning(spark, data_dir, out, f"{out}-table", ck)
    return read_batches(spark, out).drop("batch_id")


def table_fk_join_left_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each arrival batch changes in the maintained left join of users to companies."""
    out, ck = _folders(spark, "table_fk_join_left_changes")
    memberships.run_memberships(spark, data_dir, out, f"{out}-table", ck)
    return read_batches(spark, out).drop("batch_id")


def user_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """User records with their company as known on arrival (inner and left) and as of their own time, from one stream."""
    out, ck = _folders(spark, "user_enrichment_stream")
    enrichment.run_enrichment(spark, data_dir, out, f"{out}-table", ck)
    return enrichment.enriched_users(spark, out)
