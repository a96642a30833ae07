"""Changelog tables and log maintenance over the user, company and reading logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import schemas
from keyline.operators.changelog import expire, latest_per_key, table_snapshot
from keyline.session import new_output_dir
from keyline.sources import distinct_records, read_log
from keyline.sources.sinks import write_and_read

DAY_MS = 86_400_000
# The stated "now" of the jobs that need one: 2026-07-01T00:00:00Z.
AS_OF_MS = 1_782_864_000_000
USER_RETENTION_MS = 7 * DAY_MS


def current_users_of(user_log: DataFrame) -> DataFrame:
    snap = table_snapshot(user_log, key="record_key", order="seq")
    return snap.select(*schemas.USER_FIELDS, "seq", "ts")


def current_companies_of(company_log: DataFrame) -> DataFrame:
    snap = table_snapshot(company_log, key="record_key", order="seq")
    return snap.select(*schemas.COMPANY_FIELDS, "seq", "ts")


def current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current user table: last record per key in arrival order, deletes removed."""
    return current_users_of(read_log(spark, data_dir, "user_log"))


def current_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current company table: last record per key in arrival order, deletes removed."""
    return current_companies_of(read_log(spark, data_dir, "company_log"))


def _compact(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    log = read_log(spark, data_dir, name)
    compacted = latest_per_key(log, key="record_key", order="seq")
    return write_and_read(spark, compacted, new_output_dir(spark, f"compacted_{name}"))


def compact_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted user log (last record per key, tombstones kept), written anew."""
    return _compact(spark, data_dir, "user_log")


def compact_company_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted company log (last record per key, tombstones kept), written anew."""
    return _compact(spark, data_dir, "company_log")


def dedupe_reading_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading log with repeated deliveries removed, written as the clean log."""
    clean = distinct_records(read_log(spark, data_dir, "reading_log"))
    return write_and_read(spark, clean, new_output_dir(spark, "clean_reading_log"))


def user_partition_scan(spark: SparkSession, data_dir: str, partitions=(0, 1)) -> DataFrame:
    """Only the user log partitions the consumer is assigned (0 and 1 by default)."""
    log = read_log(spark, data_dir, "user_log")
    return distinct_records(log.where(F.col("log_partition").isin(*partitions)))


def expire_user_log(spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS,
                    retention_ms: int = USER_RETENTION_MS) -> DataFrame:
    """User log records within 7-day retention as of a time, written as the new log."""
    kept = distinct_records(expire(read_log(spark, data_dir, "user_log"), as_of_ms, retention_ms))
    return write_and_read(spark, kept, new_output_dir(spark, "expired_user_log"))


def replay_from_time(log: DataFrame, cutoff_ms: int) -> DataFrame:
    """Per partition, every record from the first one stamped at or after the cutoff.

    The start positions form one row per log partition, a number fixed by the
    topic's configuration, so they are broadcast to the scan.
    """
    starts = (log.where(F.col("ts") >= F.timestamp_millis(F.lit(cutoff_ms)))
                 .groupBy("log_partition").agg(F.min("seq").alias("_start")))
    return (log.join(F.broadcast(starts), "log_partition")
               .where(F.col("seq") >= F.col("_start")).drop("_start")
               .select(*log.columns))


def replay_readings_from_time(spark: SparkSession, data_dir: str,
                              cutoff_ms: int = AS_OF_MS - 3_600_000) -> DataFrame:
    """Readings replayed from one hour before the stated now, per partition."""
    log = read_log(spark, data_dir, "reading_log")
    return distinct_records(replay_from_time(log, cutoff_ms))


def _json_fields(pairs):
    return F.to_json(F.struct(*[c.alias(k) for k, c in pairs]),
                     {"ignoreNullFields": "false"})


def user_json(users: DataFrame) -> DataFrame:
    """Users rendered in the camelCase request shape; null age and salary become 0."""
    col = F.col
    return users.select("user_id", _json_fields([
        ("userId", col("user_id")), ("companyId", col("company_id")),
        ("firstName", col("first_name")), ("lastName", col("last_name")),
        ("status", col("status")), ("country", col("country")),
        ("department", col("department")), ("active", col("active")),
        ("createdAt", col("created_at")),
        ("age", F.coalesce(col("age"), F.lit(0))),
        ("salary", F.coalesce(col("salary"), F.lit(0.0)))]).alias("json"))


def company_json(companies: DataFrame) -> DataFrame:
    """Companies in the camelCase request shape; softwareCompany is always false."""
    col = F.col
    return companies.select("company_id", _json_fields([
        ("companyId", col("company_id")), ("name", col("name")),
        ("industry", col("industry")), ("country", col("country")),
        ("address", col("address")),
        ("employeeCount", F.coalesce(col("employee_count"), F.lit(0))),
        ("revenue", F.coalesce(col("revenue"), F.lit(0.0))),
        ("updatedAt", col("updated_at")),
        ("softwareCompany", F.lit(False))]).alias("json"))


def export_user_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_json(current_users(spark, data_dir))


def export_company_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_json(current_companies(spark, data_dir))


CURRENT_USERS_SQL = """
SELECT user_id, company_id, first_name, last_name, status, country, department,
       active, created_at, age, salary, seq, ts
FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) AS rn
      FROM user_log)
WHERE rn = 1 AND NOT is_delete
"""

CURRENT_COMPANIES_SQL = """
SELECT company_id, name, industry, country, address, employee_count, revenue,
       updated_at, seq, ts
FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) AS rn
      FROM company_log)
WHERE rn = 1 AND NOT is_delete
"""

COMPACT_USER_LOG_SQL = """
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) AS rn
      FROM user_log)
WHERE rn = 1
"""

COMPACT_COMPANY_LOG_SQL = """
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY seq DESC) AS rn
      FROM company_log)
WHERE rn = 1
"""

DEDUPE_READING_LOG_SQL = "SELECT DISTINCT * FROM reading_log"

USER_PARTITION_SCAN_SQL = "SELECT DISTINCT * FROM user_log WHERE log_partition IN (0, 1)"

EXPIRE_USER_LOG_SQL = """
SELECT DISTINCT * FROM user_log
WHERE ts >= TIMESTAMPTZ '2026-06-24 00:00:00+00'
"""

REPLAY_READINGS_FROM_TIME_SQL = """
WITH starts AS (
  SELECT log_partition, min(seq) AS start_seq FROM reading_log
  WHERE ts >= TIMESTAMPTZ '2026-06-30 23:00:00+00' GROUP BY log_partition)
SELECT DISTINCT r.* FROM reading_log r JOIN starts s USING (log_partition)
WHERE r.seq >= s.start_seq
"""

EXPORT_USER_JSON_SQL = CURRENT_USERS_SQL.replace(
    """SELECT user_id, company_id, first_name, last_name, status, country, department,
       active, created_at, age, salary, seq, ts""",
    """SELECT user_id, CAST(json_object('userId', user_id, 'companyId', company_id,
       'firstName', first_name, 'lastName', last_name, 'status', status, 'country', country,
       'department', department, 'active', active, 'createdAt', created_at,
       'age', coalesce(age, 0), 'salary', coalesce(salary, 0.0)) AS VARCHAR) AS json""")

EXPORT_COMPANY_JSON_SQL = CURRENT_COMPANIES_SQL.replace(
    """SELECT company_id, name, industry, country, address, employee_count, revenue,
       updated_at, seq, ts""",
    """SELECT company_id, CAST(json_object('companyId', company_id, 'name', name,
       'industry', industry, 'country', country, 'address', address,
       'employeeCount', coalesce(employee_count, 0), 'revenue', coalesce(revenue, 0.0),
       'updatedAt', updated_at, 'softwareCompany', false) AS VARCHAR) AS json""")
