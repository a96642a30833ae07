"""Small made-up log tables written as a data folder for the jobs to read."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from keyline import schemas

_ARROW = {"LongType": pa.int64(), "IntegerType": pa.int32(), "StringType": pa.string(),
          "BooleanType": pa.bool_(), "DoubleType": pa.float64(),
          "TimestampType": pa.timestamp("us", tz="UTC")}


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def write_table(folder: str, name: str, rows: list[dict], file_name: str | None = None) -> None:
    """Write rows (dicts; missing columns null) as ``<folder>/<name>.parquet``."""
    schema = schemas.TABLE_SCHEMAS[name]
    fields = [pa.field(f.name, _ARROW[type(f.dataType).__name__]) for f in schema.fields]
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    table = pa.table({k: pa.array(v, type=fld.type) for (k, v), fld in zip(cols.items(), fields)})
    pq.write_table(table, f"{folder}/{file_name or name}.parquet")


def user(seq, key, t_ms, partition=0, offset=None, delete=False, **payload) -> dict:
    row = {"seq": seq, "log_partition": partition, "log_offset": seq if offset is None else offset,
           "ts": ts(t_ms), "record_key": key, "is_delete": delete}
    if not delete:
        row.update({"user_id": key, "company_id": "COMP-001", "first_name": "Ann", "last_name": "Lee",
                    "status": "ACTIVE", "country": "IN", "department": "HR", "active": True,
                    "created_at": t_ms, "age": 30, "salary": 100.0})
        row.update(payload)
    return row


def company(seq, key, t_ms, partition=0, delete=False, **payload) -> dict:
    row = {"seq": seq, "log_partition": partition, "log_offset": seq, "ts": ts(t_ms),
           "record_key": key, "is_delete": delete}
    if not delete:
        row.update({"company_id": key, "name": f"{key} v{seq}", "industry": "TECH",
                    "country": "US", "address": "1 Main Street", "employee_count": 10,
                    "revenue": 1000.0, "updated_at": t_ms})
        row.update(payload)
    return row


def reading(seq, t_ms, temp=20, sensor="SENSOR-001", partition=0) -> dict:
    return {"seq": seq, "log_partition": partition, "log_offset": seq, "ts": ts(t_ms),
            "sensor_id": sensor, "temp": temp, "created_time": t_ms}
