"""User records enriched with their company as they arrive, in three forms from one stream.

``inner`` and ``left`` take the company as last heard of when the user record arrived;
``temporal`` takes the version valid at the record's own time, among those that had
arrived, and gives up on records more than a day behind the companies' latest time.
So the only versions kept are each company's last to arrive, those of the last day and
the one before them.  Where the logs are split into batches makes no difference.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions import epoch_ms, full_name, tagged_line
from keyline.operators.changelog import latest_per_key
from keyline.operators.joins import asof_join
from keyline.operators.ordered import partition_clock
from keyline.sources.sinks import write_table
from keyline.streaming.runner import declare_output, read_batches, run_until_caught_up
from keyline.streaming.state import NewRecords, StateTable, VersionedTable

INNER, LEFT, TEMPORAL = OUTPUTS = [f"join-stream-table-{form}-v1" for form in ("inner", "left", "temporal")]
HOUR_MS = 3_600_000
HISTORY_MS = 24 * HOUR_MS
VERSIONS = "record_key string, seq long, t long, is_delete boolean, name string, industry string, country string"
VERSION = [c.split()[0] for c in VERSIONS.split(", ")]
ENRICHED = "company_id string, user_seq long, company_seq long, line string"
LEVELS = 63


def versions_in_time(users: DataFrame, versions: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each user record with the company version ``match`` of the latest time ``t`` up to its own that had arrived by then.

    Nearly always that is the latest version of all.  Where that one arrived after the
    user record, the versions that came before it are searched in blocks: the numbers
    up to ``seq`` are at most 63 blocks whose sizes are powers of two, one for each bit.
    ``keep`` stores rows that are read several times.
    """
    found = keep(asof_join(users, versions, "company_id", "record_key", "t", "t", "seq", VERSION, width=HOUR_MS))
    in_time = F.col("match.seq") <= F.col("seq")
    early = found.where(~in_time).drop("match")
    end = F.col("seq") + 1
    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))

    def block(company: str, number: Column, level: Column) -> Column:
        return F.struct(F.col(company).alias("company"), level.alias("level"), number.cast("long").alias("number"))

    wanted = F.transform(F.filter(levels, lambda n: F.call_function("getbit", end, n) == 1),
                         lambda n: block("company_id", F.call_function("shiftright", end, n) - 1, n))
    held = F.transform(levels, lambda n: block("record_key", F.call_function("shiftright", F.col("seq"), n), n))
    theirs = versions.join(early.select(F.col("company_id").alias("record_key")).distinct(), "record_key", "left_semi")
    searched = asof_join(early.withColumn("block", F.explode(wanted)), theirs.withColumn("block", F.explode(held)), "block", "block",
                         "t", "t", "seq", VERSION, width=HOUR_MS)
    best = F.max_by("match", F.struct("match.t", "match.seq")).alias("match")
    return found.where(in_time).unionByName(searched.groupBy(*users.columns).agg(best))


def enrich(users: DataFrame, versions: DataFrame, clock_before: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """The rows of each output for new ``users``; ``clock_before`` holds the companies' latest time ``t`` from before, if any."""
    hit = F.col("match").isNotNull() & ~F.col("match.is_delete")
    user = ("userId", F.col("user_id"))

    def rows(matched: DataFrame, tag: str, fields: list[tuple[str, Column]]) -> DataFrame:
        return matched.select("company_id", F.col("seq").alias("user_seq"), F.when(hit, F.col("match.seq")).alias("company_seq"),
                              tagged_line(tag, [user, *fields]).alias("line"))

    def value(name: str, missing: str) -> Column:
        return F.when(hit, F.format_string("%s", f"match.{name}")).otherwise(F.lit(missing))

    arrival = asof_join(users, versions, "company_id", "record_key", "seq", "seq", "seq", VERSION, how="left")
    fields = [("name", full_name(F.col("first_name"), F.col("last_name"))), ("company", value("name", "UNKNOWN_COMPANY")),
              ("industry", value("industry", "N/A")), ("country", value("country", "N/A"))]

    times = clock_before.select(F.lit(-1).cast("long").alias("seq"), "t").unionByName(versions.select("seq", "t")).select(
        F.lit(0).alias("log"), "seq", "t", F.lit(None).cast(users.select(F.struct("*")).schema[0].dataType).alias("user"))
    clocked = partition_clock(times.unionByName(users.select(
        F.lit(0).alias("log"), "seq", F.lit(None).cast("long").alias("t"), F.struct(*users.columns).alias("user"))),
        F.col("t"), by=["log"], dedupe=False).where("user is not null")
    recent = clocked.where(F.col("user.t") >= F.col("clock") - F.lit(HISTORY_MS)).select("user.*")
    return {INNER: rows(arrival.where(hit), "[INNER]", fields), LEFT: rows(arrival, "[LEFT]", fields),
            TEMPORAL: rows(versions_in_time(recent, versions, keep).where(hit), "[TEMPORAL]", [
                ("company-at-event-time", F.col("match.name")), ("industry", F.col("match.industry"))])}


def still_needed(versions: DataFrame, clock: int) -> DataFrame:
    """The versions that a later user record can still use, once the companies' latest time is ``clock``."""
    old = F.col("t") < F.lit(clock - HISTORY_MS)
    before = latest_per_key(versions.where(old).withColumn("place", F.struct("t", "seq")), order="place").drop("place")
    return versions.where(~old).unionByName(before).unionByName(latest_per_key(versions)).distinct()


def run_enrichment(spark: SparkSession, source: str, out_dir: str, table_dir: str, checkpoint: str, buckets: int = 64,
                   max_files_per_trigger: int | None = None) -> None:
    """Enrich the new user records into the three outputs in ``out_dir``; ``table_dir`` keeps the company versions."""
    for name in OUTPUTS:
        declare_output(f"{out_dir}/{name}", spark.createDataFrame([], ENRICHED))
    table = VersionedTable(spark, table_dir, VERSIONS, "record_key", buckets=buckets)
    records = NewRecords(spark, source, ("user_log", "company_log"), f"{checkpoint}-state", max_files_per_trigger)

    def company_time(batch_id: int) -> DataFrame:
        """The latest company time before a batch, in one row (null: none yet)."""
        return records.positions.before(batch_id).where("log = 'company_log'").agg(F.max(epoch_ms("last_ts")).alias("t"))

    def write(batch: DataFrame, batch_id: int) -> None:
        users, companies = records.take(batch, batch_id)
        users = users.where("not is_delete and company_id is not null").select(
            "seq", epoch_ms("ts").alias("t"), "company_id", "user_id", "first_name", "last_name").persist()
        companies = companies.withColumn("t", epoch_ms("ts")).select(*VERSION).persist()
        try:
            keys = users.select(F.col("company_id").alias("record_key"))
            known = table.before(batch_id, table.touched(keys)).join(keys.distinct(), "record_key", "left_semi")

            def keep(rows: DataFrame) -> DataFrame:
                matches = StateTable(spark, f"{checkpoint}-state/matches", rows.schema.toDDL())
                matches.write(rows, batch_id)
                return matches.before(batch_id + 1)

            for name, rows in enrich(users, known.unionByName(companies), company_time(batch_id), keep).items():
                write_table(rows, f"{out_dir}/{name}/batch_id={batch_id}")
            clock, changed = company_time(batch_id + 1).first()[0], table.touched(companies)
            if changed:
                table.write(still_needed(table.before(batch_id, changed).unionByName(companies), clock), changed, batch_id)
        finally:
            users.unpersist()
            companies.unpersist()

    run_until_caught_up(records.stream, checkpoint, "append", write)


def enriched_users(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of the three outputs."""
    return reduce(DataFrame.unionAll, [read_batches(spark, f"{out_dir}/{name}").select(
        F.lit(name).alias("output"), "user_seq", "company_seq", "line") for name in OUTPUTS])
