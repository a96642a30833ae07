"""Request ingest, request upserts, fan-out and batch-atomic log writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline import schemas
from keyline.functions.hashing import kafka_partition
from keyline.functions.time import utc_day, utc_hour
from keyline.operators import routing
from keyline.operators.ordered import prefix_aggregate, tasks_for
from keyline.session import new_output_dir
from keyline.sources import read_log, read_table
from keyline.sources.requests import COMPANY_REQUEST, USER_REQUEST, bind_requests
from keyline.sources.sinks import write_and_read, write_batches, write_table
from keyline.streaming.runner import batch_ids, declare_output

USER_LOG_PARTITIONS = COMPANY_LOG_PARTITIONS = 4
COMPANY_TARGETS = ["company-topic", "company-changelog-topic", "global-company-topic"]


def bound_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_requests(read_table(spark, data_dir, "user_requests"), USER_REQUEST)


def bound_company_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return bind_requests(read_table(spark, data_dir, "company_requests"), COMPANY_REQUEST)


def run_ingest(spark: SparkSession, bound: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Write accepted and rejected requests in one pass; return the written table.

    The table is partitioned by ``outcome`` (``accepted`` or ``rejected``) and
    by ``batch``, the UTC day the request was received.  Each batch is
    replaced whole when written again, so a retried batch adds no copies, and
    readers of one outcome prune the other away.  Binding is evaluated once
    per body: nothing filters on the bound columns before the write.
    """
    out = bound.select(
        *columns, "body", "reason",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        utc_day(F.col("received_at")).alias("batch"))
    path = new_output_dir(spark, name)
    write_batches(out, path, ["outcome", "batch"], split_large=True)
    return spark.read.schema(out.schema).parquet(path)


def user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All user requests bound and written, with their ``outcome``; accepted ones with their log partition."""
    bound = bound_user_requests(spark, data_dir)
    part = routing.department_partition(F.col("department"), F.col("user_id"), F.lit(False),
                                        USER_LOG_PARTITIONS)
    bound = bound.withColumn("partition", F.when(F.col("reason").isNull(), part))
    return run_ingest(spark, bound, ["request_id", "received_at", *schemas.USER_FIELDS, "partition"], "user_ingest")


def _company_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind company requests and write them (softwareCompany is not kept)."""
    bound = bound_company_requests(spark, data_dir)
    return run_ingest(spark, bound, ["request_id", *schemas.COMPANY_FIELDS], "company_ingest")


def _outcome(written: DataFrame, outcome: str) -> DataFrame:
    return written.where(F.col("outcome") == outcome)


def accepted_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted user requests with all that ingest knows of them: day (``batch``), time and log partition."""
    return _outcome(user_requests(spark, data_dir), "accepted").withColumn("partition", F.col("partition").cast("int"))


def accepted_users(spark: SparkSession, data_dir: str, written: DataFrame | None = None) -> DataFrame:
    """Accepted user requests as typed records with their user log partition."""
    written = written or user_requests(spark, data_dir)
    return _outcome(written, "accepted").select(
        "request_id", *schemas.USER_FIELDS, F.col("partition").cast("int").alias("partition"))


def accepted_companies(spark: SparkSession, data_dir: str, written: DataFrame | None = None) -> DataFrame:
    """Accepted company requests as typed records."""
    written = written or _company_ingest(spark, data_dir)
    return _outcome(written, "accepted").select("request_id", *schemas.COMPANY_FIELDS)


def append_requests(records: DataFrame, log: DataFrame, log_dir: str) -> DataFrame:
    """Append ``records`` to the log whose own records are ``log`` and whose appended ones lie in ``log_dir``; return the latter.

    Records have a ``request_id`` and a ``log_partition``.  In the order of their requests each takes the next free
    offset of its partition.  A request that was appended before keeps its place and adds nothing, so a batch can be
    sent again whole or in part.  A batch is a folder that readers see once it is complete.
    """
    spark = records.sparkSession
    declare_output(log_dir, records.withColumn("log_offset", F.lit(0).cast("long")))

    def appended() -> DataFrame:
        columns = spark.read.parquet(f"{log_dir}/_columns").schema
        folders = [f"{log_dir}/batch_id={k}" for k in batch_ids(spark, log_dir)]
        return spark.read.schema(columns).parquet(*(folders or [f"{log_dir}/_columns"]))

    before, place = appended(), ["log_partition", "log_offset"]
    new = records.join(before.select("request_id"), "request_id", "left_anti")
    if not new.isEmpty():
        free = log.select(place).unionByName(before.select(place)).groupBy("log_partition").agg(
            (F.max("log_offset") + 1).alias("_free"))
        numbered = prefix_aggregate(new, ["log_partition"], "request_id", {"_n": F.lit(1).cast("long")})
        numbered = numbered.join(F.broadcast(free), "log_partition", "left")  # one row for each log partition
        offset = F.coalesce("_free", F.lit(0)) + F.col("_n") - 1
        write_table(numbered.withColumn("log_offset", offset).select(before.columns),
                    f"{log_dir}/batch_id={max(batch_ids(spark, log_dir), default=-1) + 1}")
    return appended()


def append_user_requests(spark: SparkSession, accepted: DataFrame, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Accepted user requests appended to the user log; ``log_dir`` holds what was appended before."""
    records = accepted.select(
        "request_id", F.col("partition").cast("int").alias("log_partition"), F.col("received_at").alias("ts"),
        F.col("user_id").alias("record_key"), F.lit(False).alias("is_delete"), *schemas.USER_FIELDS)
    return append_requests(records, read_log(spark, data_dir, "user_log"), log_dir or new_output_dir(spark, "user_log_appended"))


def ingest_user_requests(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Typed user records from accepted request bodies, appended to the user log in their partition."""
    appended = append_user_requests(spark, accepted_user_records(spark, data_dir), data_dir, log_dir)
    return appended.select("request_id", *schemas.USER_FIELDS, F.col("log_partition").alias("partition"))


def user_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies user ingest cannot accept, unchanged, with a reason."""
    return _outcome(user_requests(spark, data_dir), "rejected").select(
        "request_id", "body", "reason")


def ingest_company_requests(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Typed company records from accepted request bodies, appended to the company log by company id."""
    records = accepted_companies(spark, data_dir).withColumn("record_key", F.col("company_id")).withColumn(
        "log_partition", kafka_partition(F.col("company_id"), COMPANY_LOG_PARTITIONS).cast("int"))
    appended = append_requests(records, read_log(spark, data_dir, "company_log"),
                               log_dir or new_output_dir(spark, "company_log_appended"))
    return appended.select("request_id", *schemas.COMPANY_FIELDS)


def company_request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies company ingest cannot accept, unchanged, with a reason."""
    return _outcome(_company_ingest(spark, data_dir), "rejected").select(
        "request_id", "body", "reason")


def fan_out_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted company written to three outputs, each its own commit.

    Each output is a separate write that replaces its own folder, so a failed
    and retried output neither loses nor doubles rows and never touches the
    other outputs.  All three copy the accepted rows of the ingest table.
    """
    companies = accepted_companies(spark, data_dir).select("request_id", "company_id")
    root = new_output_dir(spark, "company_fan_out")
    for target in COMPANY_TARGETS:
        write_table(companies, f"{root}/target={target}")
    return spark.read.parquet(root).select("target", "request_id", "company_id")


def upsert_requests_into_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current user table with accepted requests applied after the whole log.

    The log's records and the requests are ranked per key, requests after
    every log record and among themselves by request id; the top row of each
    key wins.  The merged table is written as one new table in one commit.
    """
    log = read_log(spark, data_dir, "user_log")
    log_rows = log.select(F.col("record_key").alias("_key"), "is_delete", *schemas.USER_FIELDS,
                          F.lit("log").alias("source"), F.col("seq").alias("source_id"),
                          F.lit(0).alias("_stage"))
    req = accepted_users(spark, data_dir).select(
        F.col("user_id").alias("_key"), F.lit(False).alias("is_delete"), *schemas.USER_FIELDS,
        F.lit("request").alias("source"), F.col("request_id").alias("source_id"),
        F.lit(1).alias("_stage"))
    rows = log_rows.unionByName(req)
    last = Window.partitionBy("_key").orderBy(F.col("_stage").desc(), F.col("source_id").desc())
    merged = (rows.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1)
                  .where(~F.col("is_delete"))
                  .select(*schemas.USER_FIELDS, "source", "source_id"))
    return write_and_read(spark, merged, new_output_dir(spark, "users_with_requests"))


def atomic_batch_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reading log batch by batch (per partition and UTC hour).

    All batches are written in one job; then every batch that the input
    delivered more than once (it holds a repeated seq) is written again, as a
    redelivery would.  Rewritten batches replace themselves, so the table ends
    with exactly one row per record.
    """
    log = read_log(spark, data_dir, "reading_log")
    tasks = tasks_for(log)
    batches = log.withColumn("batch_hour", utc_hour(F.col("ts")))
    path = new_output_dir(spark, "reading_batches")
    write_batches(batches, path, ["log_partition", "batch_hour"], tasks=tasks)
    repeated = (batches.groupBy("seq", "log_partition", "batch_hour").count().where(F.col("count") > 1)
                .select("log_partition", "batch_hour").distinct())
    again = batches.join(repeated, ["log_partition", "batch_hour"], "left_semi")
    write_batches(again, path, ["log_partition", "batch_hour"], tasks=tasks)
    return spark.read.parquet(path).select(*schemas.READING_LOG_COLUMNS)


def message_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts written to a one-partition message log and read back.

    Offsets are positions in ``msg_no`` order, computed as block-wise running
    counts so that no single task numbers the whole log.
    """
    texts = read_table(spark, data_dir, "message_texts").select("msg_no", "text")
    numbered = prefix_aggregate(texts, [], "msg_no", sums={"_pos": F.lit(1).cast("long")})
    log = numbered.select("msg_no", F.col("text").alias("key"), F.col("text").alias("value"),
                          (F.col("_pos") - 1).alias("log_offset"), F.lit(0).alias("log_partition"))
    path = new_output_dir(spark, "message_log")
    write_table(log.sortWithinPartitions("log_offset"), path, partition_by=["log_partition"])
    back = spark.read.parquet(path).where(F.col("log_partition") == 0)
    return back.select("msg_no", "key", "value", "log_offset")


def _bind_sql(fields, table: str) -> str:
    """DuckDB SQL binding request bodies by the same rules as ``bind_requests``."""
    checks, values = [], []
    for f in fields:
        t = f"json_type(j, '$.{f.json}')"
        txt = f"json_extract_string(j, '$.{f.json}')"
        absent = f"({t} IS NULL OR {t} = 'NULL')"
        wrong = f"'wrong type for {f.json}'"
        if f.kind in ("string", "enum"):
            checks.append(f"WHEN {absent} THEN 'missing or null {f.json}'")
            checks.append(f"WHEN {t} <> 'VARCHAR' THEN {wrong}")
            if f.kind == "enum":
                allowed = ", ".join(f"'{v}'" for v in f.values)
                checks.append(f"WHEN {txt} NOT IN ({allowed}) THEN 'invalid {f.json} value'")
            values.append(f"{txt} AS {f.column}")
        elif f.kind == "optional_string":
            checks.append(f"WHEN NOT {absent} AND {t} <> 'VARCHAR' THEN {wrong}")
            values.append(f"CASE WHEN NOT {absent} THEN {txt} END AS {f.column}")
        elif f.kind == "boolean":
            checks.append(f"WHEN NOT {absent} AND {t} <> 'BOOLEAN' THEN {wrong}")
            values.append(f"CASE WHEN {absent} THEN false ELSE CAST({txt} AS BOOLEAN) END AS {f.column}")
        else:
            sql_type = {"int": "INTEGER", "long": "BIGINT", "double": "DOUBLE"}[f.kind]
            if f.kind == "double":
                numeric = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
                plain = f"({t} = 'VARCHAR' AND regexp_full_match({txt}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))"
            else:
                numeric = f"{t} IN ('BIGINT', 'UBIGINT')"
                plain = f"({t} = 'VARCHAR' AND regexp_full_match({txt}, '[+-]?[0-9]+'))"
            checks.append(f"WHEN NOT {absent} AND NOT {numeric} AND NOT {plain} THEN {wrong}")
            checks.append(f"WHEN NOT {absent} AND TRY_CAST({txt} AS {sql_type}) IS NULL "
                          f"THEN 'out of range {f.json}'")
            values.append(f"CASE WHEN {absent} THEN CAST(0 AS {sql_type}) "
                          f"ELSE TRY_CAST({txt} AS {sql_type}) END AS {f.column}")
    reason = ("CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' "
              "THEN 'not a JSON object' " + " ".join(checks) + " END")
    parsed = (f"(SELECT request_id, body, CASE WHEN json_valid(body) THEN body END AS j "
              f"FROM {table})")
    objects = (f"(SELECT request_id, body, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j "
               f"FROM {parsed})")
    return (f"SELECT request_id, body, {reason} AS reason, "
            f"{', '.join(values)} FROM {objects}")


_USERS_BOUND = _bind_sql(USER_REQUEST, "user_requests")
_COMPANIES_BOUND = _bind_sql(COMPANY_REQUEST, "company_requests")

USER_REQUEST_REJECTS_SQL = f"""
SELECT request_id, body, reason FROM ({_USERS_BOUND}) WHERE reason IS NOT NULL
"""

COMPANY_REQUEST_REJECTS_SQL = f"""
SELECT request_id, body, reason FROM ({_COMPANIES_BOUND}) WHERE reason IS NOT NULL
"""

INGEST_COMPANY_REQUESTS_SQL = f"""
SELECT request_id, company_id, name, industry, country, address, employee_count, revenue,
       updated_at
FROM ({_COMPANIES_BOUND}) WHERE reason IS NULL
"""

FAN_OUT_COMPANIES_SQL = f"""
SELECT t.target, b.request_id, b.company_id
FROM ({_COMPANIES_BOUND}) b,
     (VALUES ('company-topic'), ('company-changelog-topic'), ('global-company-topic')) t(target)
WHERE b.reason IS NULL
"""

_USER_COLS = ("user_id, company_id, first_name, last_name, status, country, department, "
              "active, created_at, age, salary")

UPSERT_REQUESTS_INTO_USERS_SQL = f"""
WITH req AS (SELECT * FROM ({_USERS_BOUND}) WHERE reason IS NULL),
r AS (SELECT record_key AS k, is_delete, {_USER_COLS}, 'log' AS source, seq AS source_id,
             0 AS stage FROM user_log
      UNION ALL
      SELECT user_id, false, {_USER_COLS}, 'request', request_id, 1 FROM req)
SELECT {_USER_COLS}, source, source_id
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY stage DESC, source_id DESC) AS rn FROM r)
WHERE rn = 1 AND NOT is_delete
"""

MESSAGE_ROUNDTRIP_SQL = """
SELECT msg_no, text AS key, text AS value, row_number() OVER (ORDER BY msg_no) - 1 AS log_offset
FROM message_texts
"""

INGEST_TO_COMPANY_STATS_SQL = f"""
WITH events AS (
  SELECT DISTINCT seq, company_id, salary, status, department, ts FROM user_log WHERE NOT is_delete
  UNION ALL SELECT b.request_id, b.company_id, b.salary, b.status, b.department, r.received_at
  FROM ({_USERS_BOUND}) b JOIN user_requests r USING (request_id) WHERE b.reason IS NULL)
SELECT company_id, count(*) AS headcount, CAST(sum(coalesce(salary, 0)) AS DOUBLE) AS total_salary,
       CAST(sum(coalesce(salary, 0)) AS DOUBLE) / count(*) AS average_salary,
       count(*) FILTER (WHERE upper(status) = 'ACTIVE') AS active_count,
       count(*) - count(*) FILTER (WHERE upper(status) = 'ACTIVE') AS inactive_count,
       count(*) FILTER (WHERE upper(department) = 'ENGINEERING') AS engineering_count,
       count(*) FILTER (WHERE upper(department) = 'HR') AS hr_count,
       count(*) FILTER (WHERE upper(department) = 'SALES') AS sales_count,
       count(*) FILTER (WHERE upper(department) = 'FINANCE') AS finance_count,
       max(epoch_ms(ts)) AS last_updated_at
FROM events WHERE company_id IS NOT NULL GROUP BY company_id
"""

ATOMIC_BATCH_WRITE_SQL = "SELECT DISTINCT * FROM reading_log"
