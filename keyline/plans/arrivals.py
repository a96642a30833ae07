"""Jobs over logs that arrive together in batches, with one result for each batch.

A batch holds a fixed range of ``seq``, so later batches hold later records and a
record that is delivered again falls into its own batch.  What a table held
after each batch follows from its records: any number of batches are computed in
one plan, without a loop over them.  ``streaming.serving`` feeds the lookups with
what is new and what its tables hold from before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline import schemas
from keyline.functions import epoch_ms, full_name, tagged_line
from keyline.operators import aggregates
from keyline.operators.joins import asof_join
from keyline.sources.logs import distinct_records, read_log

BATCH_SEQS = 50_000_000_000_000


def _arrived(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The log's records with the batch each arrived in."""
    log = read_log(spark, data_dir, name).select("seq", "record_key", "is_delete", *columns)
    return distinct_records(log).withColumn("batch", F.floor(F.col("seq") / BATCH_SEQS))


def _after_each_batch(log: DataFrame) -> DataFrame:
    """Each key's last record of every batch that changed it, and in ``until`` the batch of its next change."""
    last = Window.partitionBy("record_key", "batch").orderBy(F.desc("seq"))
    changes = log.withColumn("n", F.row_number().over(last)).where("n = 1").drop("n")
    return changes.withColumn("until", F.lead("batch").over(Window.partitionBy("record_key").orderBy("batch")))


def _company_at(wanted: DataFrame, companies: DataFrame) -> DataFrame:
    """``wanted`` (company_id, batch) with the company record ``match`` in force after that batch."""
    return asof_join(wanted, companies.withColumn("company_seq", F.col("seq")), "company_id", "record_key", "batch",
                     "batch", "seq", ["company_seq", "is_delete", "name", "industry"], how="left", width=1)


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def company_lookups(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Each user record with its company as ``companies`` had it after the record's batch.

    A company that is not there yet, or deleted by then, is marked as not yet replicated.
    """
    known = _company_at(users.where("company_id is not null").select("company_id", "batch").distinct(), companies)
    known = known.where(F.col("match").isNotNull() & ~F.col("match.is_delete"))
    out = users.join(known, ["company_id", "batch"], "left")
    company = F.when(F.col("match").isNotNull(), F.format_string("%s [%s]", "match.name", "match.industry")).otherwise(
        F.lit("COMPANY_NOT_YET_REPLICATED"))
    return out.select(F.col("seq").alias("user_seq"), "batch", F.col("match.company_seq").alias("company_seq"),
                      tagged_line("[GLOBAL-LEFT]", [
                          ("userId", F.col("user_id")), ("name", full_name(F.col("first_name"), F.col("last_name"))),
                          ("dept", F.col("department")), ("status", F.col("status")), ("company", company)]).alias("line"))


def running_statistics(users: DataFrame, before: DataFrame) -> DataFrame:
    """The sums of each company's statistics after each batch with records of it.

    ``before`` holds the sums that ``users`` add to; its rows come back as batch -1.
    """
    users = users.where(F.col("company_id").isNotNull())
    sums = aggregates.stat_values(users)
    parts = users.groupBy("company_id", "batch").agg(
        *[F.sum(v).alias(n) for n, v in sums.items()], F.max(epoch_ms("ts")).alias("last_updated_at"))
    parts = parts.unionByName(before.withColumn("batch", F.lit(-1).cast("long")))
    so_far = Window.partitionBy("company_id").orderBy("batch")
    return parts.select("company_id", "batch", *[F.sum(n).over(so_far).alias(n) for n in sums],
                        F.max("last_updated_at").over(so_far).alias("last_updated_at"))


def statistics_lookups(lookups: DataFrame, running: DataFrame) -> DataFrame:
    """Answers to ``lookups`` (company_id, batch) from the statistics as they stood after that batch."""
    published = aggregates.finish_stats(running.withColumn("key", F.struct("company_id", "batch")), "key")
    values = [c for c in schemas.COMPANY_STATS_COLUMNS if c != "company_id"]
    out = asof_join(lookups, published.select("key.*", *values), "company_id", "company_id", "batch", "batch", "batch",
                    values, how="left", width=1)
    return out.select("batch", "company_id", F.col("match").isNotNull().alias("found"),
                      *[F.col(f"match.{c}").alias(c) for c in values])


def company_line_changes(users: DataFrame, companies: DataFrame, after: int = -1) -> DataFrame:
    """What each batch later than ``after`` changed in the left join of current users to current companies.

    A user's line can change with the user's own record or with one of the
    company it then belongs to.  Lines are compared from change to change; a
    deleted company turns its users' lines to UNREGISTERED, and only a deleted
    user is retracted.  Records known from before count as batch -1.
    """
    users, companies = _after_each_batch(users), _after_each_batch(companies)
    moves = companies.select(F.col("record_key").alias("company_id"), F.col("batch").alias("moved"))
    by_company = (users.where(~F.col("is_delete")).join(moves, "company_id")
                  .where((F.col("moved") > F.col("batch")) & (F.col("moved") < F.coalesce("until", F.col("moved") + 1)))
                  .withColumn("batch", F.col("moved")))
    columns = ["record_key", "batch", "is_delete", "user_id", "company_id", "department"]
    points = users.select(*columns).unionByName(by_company.select(*columns))
    known = _company_at(points.where("company_id is not null").select("company_id", "batch").distinct(), companies)
    known = known.where(F.col("match").isNotNull() & ~F.col("match.is_delete"))
    registered = F.col("match").isNotNull()
    line = tagged_line("[TT-LEFT]", [
        ("userId", F.col("user_id")), ("dept", F.col("department")),
        ("company", F.when(registered, F.format_string("%s", "match.name")).otherwise(F.lit("UNREGISTERED"))),
        ("industry", F.when(registered, F.format_string("%s", "match.industry")).otherwise(F.lit("N/A")))])
    lines = points.join(known, ["company_id", "batch"], "left").withColumn("line", F.when(~F.col("is_delete"), line))
    before = F.lag("line").over(Window.partitionBy("record_key").orderBy("batch"))
    return (lines.withColumn("before", before).where(~_same("line", "before") & (F.col("batch") > after))
            .select("batch", "record_key", "is_delete", "line"))


def user_company_changes(spark: SparkSession, data_dir: str, after: int = -1) -> DataFrame:
    """The changes of the left join over the whole logs, computed in one plan."""
    return company_line_changes(_arrived(spark, data_dir, "user_log", "user_id", "company_id", "department"),
                                _arrived(spark, data_dir, "company_log", "name", "industry"), after)
