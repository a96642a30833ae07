"""Declared record schemas and enum symbols of the three entities."""

from __future__ import annotations

from pyspark.sql import types as T

# Enum symbols as declared by the record schemas, in declaration order.
STATUSES = ["ACTIVE", "INACTIVE", "TERMINATED", "ON_LEAVE"]
COUNTRIES = ["IN", "US", "UK", "OTHER"]
DEPARTMENTS = ["ENGINEERING", "SALES", "HR", "FINANCE", "OPERATIONS", "OTHER"]
INDUSTRIES = ["TECH", "FINANCE", "HEALTH", "OTHER"]

# Metadata every log row carries: arrival position, log partition and offset,
# event time.
LOG_META = ["seq", "log_partition", "log_offset", "ts"]

USER_FIELDS = ["user_id", "company_id", "first_name", "last_name", "status",
               "country", "department", "active", "created_at", "age", "salary"]
COMPANY_FIELDS = ["company_id", "name", "industry", "country", "address",
                  "employee_count", "revenue", "updated_at"]
READING_FIELDS = ["sensor_id", "temp", "created_time"]

USER_LOG_COLUMNS = LOG_META + ["record_key", "is_delete"] + USER_FIELDS
COMPANY_LOG_COLUMNS = LOG_META + ["record_key", "is_delete"] + COMPANY_FIELDS
READING_LOG_COLUMNS = LOG_META + READING_FIELDS

_META_FIELDS = [
    T.StructField("seq", T.LongType(), False),
    T.StructField("log_partition", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
]

USER_PAYLOAD = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created_at", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("salary", T.DoubleType()),
])

COMPANY_PAYLOAD = T.StructType([
    T.StructField("company_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("employee_count", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("updated_at", T.LongType()),
])

USER_LOG = T.StructType(_META_FIELDS + [
    T.StructField("record_key", T.StringType(), False),
    T.StructField("is_delete", T.BooleanType(), False),
] + USER_PAYLOAD.fields)

COMPANY_LOG = T.StructType(_META_FIELDS + [
    T.StructField("record_key", T.StringType(), False),
    T.StructField("is_delete", T.BooleanType(), False),
] + COMPANY_PAYLOAD.fields)

READING_LOG = T.StructType(_META_FIELDS + [
    T.StructField("sensor_id", T.StringType(), False),
    T.StructField("temp", T.IntegerType(), False),
    T.StructField("created_time", T.LongType(), False),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

MESSAGE_TEXTS = T.StructType([
    T.StructField("msg_no", T.LongType(), False),
    T.StructField("posted_at", T.TimestampType(), False),
    T.StructField("text", T.StringType()),
])

NAME_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("list_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

TABLE_SCHEMAS = {
    "user_log": USER_LOG,
    "company_log": COMPANY_LOG,
    "reading_log": READING_LOG,
    "user_requests": REQUESTS,
    "company_requests": REQUESTS,
    "message_texts": MESSAGE_TEXTS,
    "name_lines": NAME_LINES,
}

# Company statistics and window aggregates, as published.
COMPANY_STATS_COLUMNS = ["company_id", "headcount", "total_salary", "average_salary",
                         "active_count", "inactive_count", "engineering_count",
                         "hr_count", "sales_count", "finance_count", "last_updated_at"]
WINDOW_AGG_COLUMNS = ["sensor_id", "total_temp", "count", "average_temp",
                      "window_start", "window_end"]
