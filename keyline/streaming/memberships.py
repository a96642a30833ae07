"""The left join of current users to current companies, maintained from new records alone.

Three tables are kept in folders by key: the current users, the current companies, and
an index from each company to its users.  A new company record finds its users through
the index, a new user record finds its company by key; only the folders of these keys are
read and written.  Deleted users and companies leave the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.changelog import table_snapshot
from keyline.plans.arrivals import BATCH_SEQS, company_line_changes
from keyline.sources.sinks import write_table
from keyline.streaming.runner import declare_output, run_until_caught_up
from keyline.streaming.state import NewRecords, VersionedTable

USERS = "record_key string, seq long, is_delete boolean, user_id string, company_id string, department string"
COMPANIES = "record_key string, seq long, is_delete boolean, name string, industry string"
MEMBERS = "company_id string, record_key string"
CHANGES = "batch long, record_key string, is_delete boolean, line string"


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def run_memberships(spark: SparkSession, source: str, out_dir: str, table_dir: str, checkpoint: str, buckets: int = 64,
                    max_files_per_trigger: int | None = None) -> None:
    """Publish to ``out_dir`` what the new records of both logs change in the join, and stop."""
    declare_output(out_dir, spark.createDataFrame([], CHANGES))
    users = VersionedTable(spark, f"{table_dir}/users", USERS, "record_key", buckets=buckets)
    companies = VersionedTable(spark, f"{table_dir}/companies", COMPANIES, "record_key", buckets=buckets)
    members = VersionedTable(spark, f"{table_dir}/members", MEMBERS, "company_id", buckets=buckets)
    records = NewRecords(spark, source, ("user_log", "company_log"), f"{checkpoint}-state", max_files_per_trigger,
                         {"user_log": _columns(USERS), "company_log": _columns(COMPANIES)})

    def write(batch: DataFrame, batch_id: int) -> None:
        cached: list[DataFrame] = []

        def keep(rows: DataFrame) -> DataFrame:
            cached.append(rows.persist())
            return rows

        def known(table: VersionedTable, keys: DataFrame) -> DataFrame:
            """The rows of ``table`` with one of ``keys``."""
            return table.before(batch_id, table.touched(keys)).join(keys.select(table.key).distinct(), table.key, "left_semi")

        def arrived(new: DataFrame, old: DataFrame) -> DataFrame:
            return new.withColumn("batch", F.floor(F.col("seq") / BATCH_SEQS)).unionByName(
                old.withColumn("batch", F.lit(-1).cast("long")))

        def replace(table: VersionedTable, gone: DataFrame, old: DataFrame, rows: DataFrame) -> None:
            """Put ``rows`` in the place of those of the users or companies ``gone``, which lay in the folders of ``old``."""
            folders = table.touched(old.select(table.key).unionAll(rows.select(table.key)))
            others = table.before(batch_id, folders).join(gone.select("record_key").distinct(), "record_key", "left_anti")
            table.write(others.unionByName(rows), folders, batch_id)

        try:
            new_users, new_companies = map(keep, records.take(batch, batch_id))
            theirs = known(members, new_companies.select(F.col("record_key").alias("company_id")))
            old_users = keep(known(users, new_users.select("record_key").unionAll(theirs.select("record_key"))))
            wanted = new_users.select("company_id").unionAll(old_users.select("company_id")).where("company_id is not null")
            old_companies = known(companies, wanted.select(F.col("company_id").alias("record_key")).unionAll(
                new_companies.select("record_key")))
            changes = company_line_changes(arrived(new_users, old_users), arrived(new_companies, old_companies))
            write_table(changes.select(*_columns(CHANGES)), f"{out_dir}/batch_id={batch_id}")

            current = keep(table_snapshot(new_users))
            replace(users, new_users, new_users, current)
            replace(companies, new_companies, new_companies, table_snapshot(new_companies))
            moved = old_users.join(new_users.select("record_key").distinct(), "record_key", "left_semi")
            replace(members, new_users, moved.where("company_id is not null"),
                    current.where("company_id is not null").select(*_columns(MEMBERS)))
        finally:
            for rows in cached:
                rows.unpersist()

    run_until_caught_up(records.stream, checkpoint, "append", write)
