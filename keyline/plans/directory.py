"""Name lists loaded into tables, and Avro export and import of records."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline import schemas
from keyline.functions import java_trim, split_first_last, split_name_address
from keyline.session import new_output_dir
from keyline.sources import distinct_records, read_log, read_table

AVRO_FORMATS = ["avro", "org.apache.spark.sql.avro.AvroFileFormat"]


def kept_lines(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """Lines of one list, trimmed, without blank and comment ('#', '!') lines."""
    lines = read_table(spark, data_dir, "name_lines").where(F.col("list_name") == list_name)
    lines = lines.select("line_no", java_trim(F.col("line")).alias("line"))
    return lines.where((F.length("line") > 0) & ~F.col("line").startswith("#")
                       & ~F.col("line").startswith("!"))


def user_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """User names: first and last name from each kept line."""
    first, last = split_first_last(F.col("line"))
    return kept_lines(spark, data_dir, "users").select("line_no", first.alias("first_name"),
                                                       last.alias("last_name"))


def company_name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names and addresses split at the first '|'."""
    name, address = split_name_address(F.col("line"))
    return kept_lines(spark, data_dir, "companies").select("line_no", name.alias("name"),
                                                           address.alias("address"))


def _avro_field(name: str, avro_type, nullable: bool) -> dict:
    if nullable:
        return {"name": name, "type": ["null", avro_type], "default": None}
    return {"name": name, "type": avro_type}


def _enum(name: str, symbols: list[str]) -> dict:
    return {"type": "enum", "name": name, "symbols": symbols}


TS_MILLIS = {"type": "long", "logicalType": "timestamp-millis"}

USER_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "User", "namespace": "keyline", "fields": [
        _avro_field("seq", "long", False), _avro_field("ts", TS_MILLIS, False),
        _avro_field("user_id", "string", False), _avro_field("company_id", "string", False),
        _avro_field("first_name", "string", False), _avro_field("last_name", "string", False),
        _avro_field("status", _enum("Status", schemas.STATUSES), False),
        _avro_field("country", _enum("Country", schemas.COUNTRIES), False),
        _avro_field("department", _enum("Department", schemas.DEPARTMENTS), False),
        _avro_field("active", "boolean", False), _avro_field("created_at", "long", False),
        _avro_field("age", "int", True), _avro_field("salary", "double", True)]})

COMPANY_AVRO_SCHEMA = json.dumps({
    "type": "record", "name": "Company", "namespace": "keyline", "fields": [
        _avro_field("seq", "long", False), _avro_field("ts", TS_MILLIS, False),
        _avro_field("company_id", "string", False), _avro_field("name", "string", False),
        _avro_field("industry", _enum("Industry", schemas.INDUSTRIES), False),
        _avro_field("country", _enum("Country", schemas.COUNTRIES), False),
        _avro_field("address", "string", True), _avro_field("employee_count", "int", True),
        _avro_field("revenue", "double", True), _avro_field("updated_at", "long", False)]})


def avro_format(spark: SparkSession) -> str:
    """The Avro data source name this session resolves (short name, else class name)."""
    lookup = spark._jvm.org.apache.spark.sql.execution.datasources.DataSource
    for fmt in AVRO_FORMATS:
        try:
            lookup.lookupDataSource(fmt, spark._jsparkSession.sessionState().conf())
            return fmt
        except Exception:
            continue
    raise RuntimeError("no Avro data source is available in this session")


def avro_reject_reason(avro_schema: str):
    """Why a row cannot be encoded under ``avro_schema`` (null when it can).

    A null in a required field or a value outside an enum's symbols would make
    the Avro writer fail the whole task.
    """
    reason = None
    for field in json.loads(avro_schema)["fields"]:
        ftype, name = field["type"], field["name"]
        nullable = isinstance(ftype, list) and "null" in ftype
        if not nullable:
            cond, why = F.col(name).isNull(), f"null in required field {name}"
            reason = F.when(cond, F.lit(why)) if reason is None else reason.when(cond, F.lit(why))
        if isinstance(ftype, dict) and ftype.get("type") == "enum":
            cond, why = ~F.col(name).isin(*ftype["symbols"]), f"{name} outside its symbols"
            reason = reason.when(cond, F.lit(why))
    return reason


def avro_roundtrip(spark: SparkSession, df: DataFrame, avro_schema: str, name: str) -> DataFrame:
    """Write ``df`` as Avro under ``avro_schema`` and read it back under the same schema.

    Rows the schema cannot encode are written, with a reason, to a
    ``rejects`` folder beside the Avro files instead of failing the job.
    """
    fmt = avro_format(spark)
    root = new_output_dir(spark, name)
    checked = df.withColumn("_reject", avro_reject_reason(avro_schema)).persist()
    try:
        (checked.where(F.col("_reject").isNull()).drop("_reject")
            .write.format(fmt).option("avroSchema", avro_schema).mode("overwrite")
            .save(f"{root}/records"))
        (checked.where(F.col("_reject").isNotNull())
            .select("seq", F.col("_reject").alias("reason"))
            .write.mode("overwrite").parquet(f"{root}/rejects"))
    finally:
        checked.unpersist()
    back = spark.read.format(fmt).option("avroSchema", avro_schema).load(f"{root}/records")
    return back.select(*[F.col(c).cast(df.schema[c].dataType).alias(c) for c in df.columns])


def avro_roundtrip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload user records through Avro files with enum and nullable fields."""
    users = distinct_records(read_log(spark, data_dir, "user_log").where(~F.col("is_delete"))
                             .select("seq", "ts", *schemas.USER_FIELDS))
    return avro_roundtrip(spark, users, USER_AVRO_SCHEMA, "users_avro")


def avro_roundtrip_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload company records through Avro files with enum and nullable fields."""
    companies = distinct_records(read_log(spark, data_dir, "company_log").where(~F.col("is_delete"))
                                 .select("seq", "ts", *schemas.COMPANY_FIELDS))
    return avro_roundtrip(spark, companies, COMPANY_AVRO_SCHEMA, "companies_avro")


_TRIMMED = """regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"""

USER_NAME_DIRECTORY_SQL = f"""
WITH k AS (SELECT line_no, {_TRIMMED} AS line FROM name_lines WHERE list_name = 'users')
SELECT line_no, string_split_regex(line, '[ \\t\\n\\x0B\\f\\r]+')[1] AS first_name,
       coalesce(string_split_regex(line, '[ \\t\\n\\x0B\\f\\r]+')[2], '') AS last_name
FROM k WHERE length(line) > 0 AND NOT starts_with(line, '#') AND NOT starts_with(line, '!')
"""

COMPANY_NAME_DIRECTORY_SQL = f"""
WITH k AS (SELECT line_no, {_TRIMMED} AS line FROM name_lines WHERE list_name = 'companies')
SELECT line_no,
       CASE WHEN strpos(line, '|') > 0 THEN substr(line, 1, strpos(line, '|') - 1) ELSE line END AS name,
       CASE WHEN strpos(line, '|') > 0 THEN substr(line, strpos(line, '|') + 1) ELSE '' END AS address
FROM k WHERE length(line) > 0 AND NOT starts_with(line, '#') AND NOT starts_with(line, '!')
"""

AVRO_ROUNDTRIP_USERS_SQL = """
SELECT DISTINCT seq, ts, user_id, company_id, first_name, last_name, status, country, department,
       active, created_at, age, salary
FROM user_log
WHERE NOT is_delete AND user_id IS NOT NULL AND company_id IS NOT NULL
  AND first_name IS NOT NULL AND last_name IS NOT NULL AND active IS NOT NULL
  AND created_at IS NOT NULL
  AND status IN ('ACTIVE', 'INACTIVE', 'TERMINATED', 'ON_LEAVE')
  AND country IN ('IN', 'US', 'UK', 'OTHER')
  AND department IN ('ENGINEERING', 'SALES', 'HR', 'FINANCE', 'OPERATIONS', 'OTHER')
"""

AVRO_ROUNDTRIP_COMPANIES_SQL = """
SELECT DISTINCT seq, ts, company_id, name, industry, country, address, employee_count, revenue,
       updated_at
FROM company_log
WHERE NOT is_delete AND company_id IS NOT NULL AND name IS NOT NULL AND updated_at IS NOT NULL
  AND industry IN ('TECH', 'FINANCE', 'HEALTH', 'OTHER')
  AND country IN ('IN', 'US', 'UK', 'OTHER')
"""
