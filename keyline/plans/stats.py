"""Company statistics over user records: final, running, per current user, lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline import schemas
from keyline.functions import epoch_ms
from keyline.operators import aggregates
from keyline.operators.ordered import prefix_aggregate
from keyline.plans.tables import current_users_of
from keyline.sources import distinct_records, read_log

STAT_INPUT = ["seq", "ts", "is_delete", "company_id", "salary", "status", "department"]


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload user records with a company id, one per seq, statistic columns only."""
    log = read_log(spark, data_dir, "user_log").select(*STAT_INPUT)
    return distinct_records(log).where(~F.col("is_delete") & F.col("company_id").isNotNull())


def company_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: headcount, salary total and mean, status and department counts."""
    return aggregates.company_stats(user_events(spark, data_dir))


def company_stats_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of each record's company as they stand after that record.

    Running sums per company in arrival order, computed block by block so a
    hot company is spread over many tasks.  Copies are removed in the same pass.
    """
    log = read_log(spark, data_dir, "user_log").select(*STAT_INPUT)
    users = log.where(~F.col("is_delete") & F.col("company_id").isNotNull())
    vals = aggregates.stat_values(users)
    running = prefix_aggregate(users, ["company_id"], "seq", sums=vals,
                               maxes={"last_updated_at": epoch_ms("ts")}, dedupe=True)
    return running.select("seq", *[
        c if c not in ("average_salary", "inactive_count") else stats_expr(c)
        for c in schemas.COMPANY_STATS_COLUMNS])


def stats_expr(name: str):
    """Derived statistic columns from the summed ones."""
    if name == "average_salary":
        return (F.col("total_salary") / F.col("headcount")).alias(name)
    return (F.col("headcount") - F.col("active_count")).alias(name)


def company_stats_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over current users only: each person counts once, latest record."""
    current = current_users_of(read_log(spark, data_dir, "user_log"))
    return aggregates.company_stats(current.where(F.col("company_id").isNotNull()))


def headcount_by_day(users: DataFrame) -> DataFrame:
    """Each company's people, active people and salaries at the end of every UTC day.

    ``users`` is the user log.  A person's state at midnight is their last record by
    event time, however late it arrived.  Only changes from one state to the next are
    summed, so the work grows with the records and not with people times days.
    Salaries are summed as decimals: whoever leaves takes away exactly what they brought.
    """
    users = users.select("record_key", "seq", "ts", "is_delete", "company_id", "status", "salary").withColumn("day", F.to_date("ts"))
    last_day = users.agg(F.max("day")).first()[0]
    newest = Window.partitionBy("record_key", "day").orderBy(F.desc("ts"), F.desc("seq"))
    states = users.withColumn("n", F.row_number().over(newest)).where("n = 1").withColumn(
        "until", F.lead("day").over(Window.partitionBy("record_key").orderBy("day")))
    states = states.where(~F.col("is_delete") & F.col("company_id").isNotNull()).select(
        "company_id", "day", "until", F.lit(1).alias("people"), (F.upper(F.coalesce("status", F.lit(""))) == "ACTIVE").cast("int").alias("active"),
        F.coalesce("salary", F.lit(0)).cast("decimal(28,6)").alias("salary"))
    sums = ["people", "active", "salary"]
    moves = states.select("company_id", "day", *sums).unionByName(
        states.where("until is not null").select("company_id", F.col("until").alias("day"), *[(-F.col(c)).alias(c) for c in sums]))
    days = Window.partitionBy("company_id").orderBy("day")  # a row for each day at most
    totals = moves.groupBy("company_id", "day").agg(*[F.sum(c).alias(c) for c in sums]).select(
        "company_id", F.col("day").alias("since"), F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last_day)).alias("last"),
        *[F.sum(c).over(days).alias(c) for c in sums])
    total = F.col("salary").cast("double")
    return totals.where("people > 0").withColumn("day", F.explode(F.sequence("since", "last"))).select(
        "day", "company_id", F.col("people").alias("headcount"), F.col("active").alias("active_count"),
        total.alias("total_salary"), (total / F.col("people")).alias("average_salary"))


def company_headcount_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each company's workforce develops over the days of the user log."""
    return headcount_by_day(read_log(spark, data_dir, "user_log"))


def stats_lookup(keys: DataFrame, stats: DataFrame, key: str = "company_id") -> DataFrame:
    """Statistics for requested keys; ``found`` is false and values null on a miss."""
    hit = stats.withColumn("_found", F.lit(True))
    out = keys.join(hit, on=key, how="left")
    return out.select(key, F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                      *[c for c in schemas.COMPANY_STATS_COLUMNS if c != key])


def company_stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the statistics of every company key seen in the company log."""
    keys = (read_log(spark, data_dir, "company_log").select(F.col("record_key").alias("company_id"))
            .distinct())
    return stats_lookup(keys, company_stats(spark, data_dir))


_STATS_SELECT = """
    count(*) AS headcount,
    CAST(sum(coalesce(salary, 0)) AS DOUBLE) AS total_salary,
    CAST(sum(coalesce(salary, 0)) AS DOUBLE) / count(*) AS average_salary,
    count(*) FILTER (WHERE upper(status) = 'ACTIVE') AS active_count,
    count(*) - count(*) FILTER (WHERE upper(status) = 'ACTIVE') AS inactive_count,
    count(*) FILTER (WHERE upper(department) = 'ENGINEERING') AS engineering_count,
    count(*) FILTER (WHERE upper(department) = 'HR') AS hr_count,
    count(*) FILTER (WHERE upper(department) = 'SALES') AS sales_count,
    count(*) FILTER (WHERE upper(department) = 'FINANCE') AS finance_count,
    max(epoch_ms(ts)) AS last_updated_at
"""

COMPANY_STATS_SQL = f"""
SELECT company_id, {_STATS_SELECT}
FROM (SELECT DISTINCT * FROM user_log)
WHERE NOT is_delete AND company_id IS NOT NULL
GROUP BY company_id
"""

COMPANY_STATS_CURRENT_USERS_SQL = f"""
SELECT company_id, {_STATS_SELECT}
FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) AS rn
      FROM user_log)
WHERE rn = 1 AND NOT is_delete AND company_id IS NOT NULL
GROUP BY company_id
"""

COMPANY_STATS_LOOKUP_SQL = f"""
WITH stats AS (
  SELECT company_id, {_STATS_SELECT}
  FROM (SELECT DISTINCT * FROM user_log)
  WHERE NOT is_delete AND company_id IS NOT NULL
  GROUP BY company_id),
keys AS (SELECT DISTINCT record_key AS company_id FROM company_log)
SELECT k.company_id, s.company_id IS NOT NULL AS found,
       s.headcount, s.total_salary, s.average_salary, s.active_count, s.inactive_count,
       s.engineering_count, s.hr_count, s.sales_count, s.finance_count, s.last_updated_at
FROM keys k LEFT JOIN stats s ON k.company_id = s.company_id
"""

COMPANY_STATS_RUNNING_SQL = """
WITH u AS (SELECT DISTINCT * FROM user_log WHERE NOT is_delete AND company_id IS NOT NULL),
r AS (
  SELECT seq, company_id,
    count(*) OVER w AS headcount,
    CAST(sum(coalesce(salary, 0)) OVER w AS DOUBLE) AS total_salary,
    count(*) FILTER (WHERE upper(status) = 'ACTIVE') OVER w AS active_count,
    count(*) FILTER (WHERE upper(department) = 'ENGINEERING') OVER w AS engineering_count,
    count(*) FILTER (WHERE upper(department) = 'HR') OVER w AS hr_count,
    count(*) FILTER (WHERE upper(department) = 'SALES') OVER w AS sales_count,
    count(*) FILTER (WHERE upper(department) = 'FINANCE') OVER w AS finance_count,
    max(epoch_ms(ts)) OVER w AS last_updated_at
  FROM u
  WINDOW w AS (PARTITION BY company_id ORDER BY seq
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, company_id, headcount, total_salary, total_salary / headcount AS average_salary,
       active_count, headcount - active_count AS inactive_count,
       engineering_count, hr_count, sales_count, finance_count, last_updated_at
FROM r
"""

COMPANY_HEADCOUNT_BY_DAY_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(CAST(ts AS DATE)) AS TIMESTAMP), CAST(max(CAST(ts AS DATE)) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS day
  FROM user_log),
states AS (
  SELECT d.day, u.*, row_number() OVER (PARTITION BY d.day, u.record_key ORDER BY u.ts DESC, u.seq DESC) AS n
  FROM days d JOIN user_log u ON CAST(u.ts AS DATE) <= d.day)
SELECT day, company_id, count(*) AS headcount, count(*) FILTER (WHERE upper(status) = 'ACTIVE') AS active_count,
       CAST(sum(coalesce(salary, 0)) AS DOUBLE) AS total_salary,
       CAST(sum(coalesce(salary, 0)) AS DOUBLE) / count(*) AS average_salary
FROM states
WHERE n = 1 AND NOT is_delete AND company_id IS NOT NULL
GROUP BY day, company_id
"""
