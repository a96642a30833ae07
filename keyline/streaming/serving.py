"""Tables published for lookups and kept up to date by new log records alone.

Both logs arrive in batches of a fixed range of ``seq``, each delivered whole.  A run
reads the records that are new, looks up what the published table holds for their
keys, answers the lookups of each batch and then updates the table.  The history of
the logs is never read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import schemas
from keyline.operators.changelog import latest_per_key
from keyline.plans.arrivals import BATCH_SEQS, company_lookups, running_statistics, statistics_lookups
from keyline.sources.logs import read_log_stream
from keyline.sources.sinks import write_table
from keyline.streaming.runner import declare_output, run_until_caught_up
from keyline.streaming.state import PublishedTable, StateTable

LOGS = ("user_log", "company_log")
STATISTICS = ("company_id string, headcount long, total_salary double, active_count long, engineering_count long, hr_count long, "
              "sales_count long, finance_count long, last_updated_at long")
COMPANIES = "record_key string, seq long, is_delete boolean, name string, industry string"
ANSWERS = "batch long, company_id string, found boolean, " + ", ".join(
    f"{c} {'double' if 'salary' in c else 'long'}" for c in schemas.COMPANY_STATS_COLUMNS if c != "company_id")
LOOKUPS = "user_seq long, batch long, company_seq long, line string"
Step = Callable[[DataFrame, DataFrame, PublishedTable], tuple[DataFrame, DataFrame]]


def _run(spark: SparkSession, source: str, out_dir: str, checkpoint: str, table: PublishedTable, columns: str, step: Step,
         max_files_per_trigger: int | None) -> None:
    """Give ``step`` the new user and company records; write its answers and update ``table`` with its rows."""
    declare_output(out_dir, spark.createDataFrame([], columns))
    read_to = StateTable(spark, f"{checkpoint}-state/positions", "log string, log_partition int, last_seq long")
    logs = [read_log_stream(spark, source, name, max_files_per_trigger) for name in LOGS]
    both = logs[0].select(F.lit(LOGS[0]).alias("log"), "seq", "log_partition", F.struct(*logs[0].columns).alias(LOGS[0])).unionByName(
        logs[1].select(F.lit(LOGS[1]).alias("log"), "seq", "log_partition", F.struct(*logs[1].columns).alias(LOGS[1])),
        allowMissingColumns=True)
    arrived = StateTable(spark, f"{checkpoint}-state/arrived", both.schema.toDDL())

    def write(batch: DataFrame, batch_id: int) -> None:
        if table.repeat(batch_id):
            return
        arrived.write(batch, batch_id)
        known = read_to.before(batch_id)
        new = arrived.before(batch_id + 1).join(F.broadcast(known), ["log", "log_partition"], "left")  # a row for each partition
        new = new.where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
        records = [new.where(F.col("log") == name).select(f"{name}.*").distinct().withColumn("batch", F.floor(F.col("seq") / BATCH_SEQS))
                   for name in LOGS]
        answers, rows = step(*records, table)
        write_table(answers, f"{out_dir}/batch_id={batch_id}")
        positions = new.groupBy("log", "log_partition").agg(F.max("seq").alias("last_seq")).unionByName(known)
        read_to.write(positions.groupBy("log", "log_partition").agg(F.max("last_seq").alias("last_seq")), batch_id)
        table.update(rows, batch_id)

    run_until_caught_up(both, checkpoint, "append", write)


def run_statistics(spark: SparkSession, source: str, out_dir: str, table_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Keep the company statistics in ``table_dir`` up to date; the companies of a batch's own records are its lookups."""
    def step(users: DataFrame, companies: DataFrame, table: PublishedTable) -> tuple[DataFrame, DataFrame]:
        users = users.where("not is_delete and company_id is not null")
        lookups = companies.select(F.col("record_key").alias("company_id"), "batch").distinct()
        before = table.lookup(users.select("company_id").unionAll(lookups.select("company_id")))
        running = running_statistics(users, before)
        last = latest_per_key(running, "company_id", "batch").where("batch >= 0").drop("batch")
        return statistics_lookups(lookups, running), last

    table = PublishedTable(spark, table_dir, STATISTICS, "company_id")
    _run(spark, source, out_dir, checkpoint, table, ANSWERS, step, max_files_per_trigger)


def run_company_lookups(spark: SparkSession, source: str, out_dir: str, table_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep the replicated companies in ``table_dir`` up to date and look up each new user record's company there."""
    def step(users: DataFrame, companies: DataFrame, table: PublishedTable) -> tuple[DataFrame, DataFrame]:
        users = users.where("not is_delete")
        companies = companies.select(*[c.split()[0] for c in COMPANIES.split(", ")], "batch")
        before = table.lookup(users.where("company_id is not null").select(F.col("company_id").alias("record_key")))
        versions = companies.unionByName(before.withColumn("batch", F.lit(-1).cast("long")))
        return company_lookups(users, versions), latest_per_key(companies).drop("batch")

    table = PublishedTable(spark, table_dir, COMPANIES, "record_key")
    _run(spark, source, out_dir, checkpoint, table, LOOKUPS, step, max_files_per_trigger)
