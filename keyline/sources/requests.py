"""JSON request bodies bound to typed records, with a reason for every reject.

Bodies are parsed once into Spark's variant type, which keeps each field's
JSON type, so a number sent as a string can be told from a number and a
wrong type from a missing field, without any Python in the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline import schemas

_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_NUMBER_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class Field:
    json: str          # name in the body
    column: str        # column name of the record
    kind: str          # string, enum, int, long, double, boolean, optional_string
    values: tuple = ()  # allowed values of an enum


USER_REQUEST = [
    Field("userId", "user_id", "string"), Field("companyId", "company_id", "string"),
    Field("firstName", "first_name", "string"), Field("lastName", "last_name", "string"),
    Field("status", "status", "enum", tuple(schemas.STATUSES)),
    Field("country", "country", "enum", tuple(schemas.COUNTRIES)),
    Field("department", "department", "enum", tuple(schemas.DEPARTMENTS)),
    Field("active", "active", "boolean"), Field("createdAt", "created_at", "long"),
    Field("age", "age", "int"), Field("salary", "salary", "double"),
]

COMPANY_REQUEST = [
    Field("companyId", "company_id", "string"), Field("name", "name", "string"),
    Field("industry", "industry", "enum", tuple(schemas.INDUSTRIES)),
    Field("country", "country", "enum", tuple(schemas.COUNTRIES)),
    Field("address", "address", "optional_string"),
    Field("employeeCount", "employee_count", "int"), Field("revenue", "revenue", "double"),
    Field("updatedAt", "updated_at", "long"), Field("softwareCompany", "software_company", "boolean"),
]


def _type_of(v: Column) -> Column:
    """JSON type name of a variant value; null when the field is absent."""
    return F.schema_of_variant(v)


def _bind(f: Field) -> tuple[Column, Column]:
    """(value, reason) for one field from its prepared type and text columns.

    ``reason`` is null when the field is fine.
    """
    t, text = F.col(f"_t_{f.json}"), F.col(f"_s_{f.json}")
    absent = t.isNull() | (t == "VOID")
    is_str = t == "STRING"
    wrong = F.lit(f"wrong type for {f.json}")
    if f.kind in ("string", "enum"):
        reason = F.when(absent, F.lit(f"missing or null {f.json}")).when(~is_str, wrong)
        if f.kind == "enum":
            reason = reason.when(~text.isin(*f.values), F.lit(f"invalid {f.json} value"))
        return text, reason
    if f.kind == "optional_string":
        return F.when(~absent, text), F.when(~absent & ~is_str, wrong)
    if f.kind == "boolean":
        ok = absent | (t == "BOOLEAN")
        value = F.when(absent, F.lit(False)).when(t == "BOOLEAN", text.cast("boolean"))
        return value, F.when(~ok, wrong)
    target = {"int": "int", "long": "bigint", "double": "double"}[f.kind]
    if f.kind == "double":
        numeric = t.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        plain = is_str & text.rlike(_NUMBER_TEXT)
    else:
        numeric = t.isin(*_INTEGRAL)
        plain = is_str & text.rlike(_INT_TEXT)
    value = (F.when(absent, F.lit(0).cast(target))
              .when(numeric | plain, text.try_cast(target)))
    reason = (F.when(~absent & ~numeric & ~plain, wrong)
               .when(~absent & text.try_cast(target).isNull(), F.lit(f"out of range {f.json}")))
    return value, reason


def bind_requests(requests: DataFrame, fields: list[Field], body: str = "body") -> DataFrame:
    """Add the bound record columns and ``reason`` (null when accepted).

    Each field's JSON type and text are extracted once into their own
    columns; the rules then only compare those.
    """
    parsed = requests.withColumn("_v", F.try_parse_json(F.col(body)))
    prepared = parsed.select(
        "*", F.coalesce(_type_of(F.col("_v")).startswith("OBJECT"), F.lit(False)).alias("_obj"),
        *[_type_of(F.try_variant_get(F.col("_v"), f"$.{f.json}", "variant")).alias(f"_t_{f.json}")
          for f in fields],
        *[F.try_variant_get(F.col("_v"), f"$.{f.json}", "string").alias(f"_s_{f.json}")
          for f in fields]).drop("_v")
    values, reasons = [], [F.when(~F.col("_obj"), F.lit("not a JSON object"))]
    for f in fields:
        value, why = _bind(f)
        values.append(value.alias(f.column))
        reasons.append(why)
    # One small rule per field, combined by coalesce: the first failing field
    # names the reason.  Small expressions keep the generated code compact.
    helper = ["_obj"] + [f"_t_{f.json}" for f in fields] + [f"_s_{f.json}" for f in fields]
    return prepared.select(*requests.columns, *values,
                           F.coalesce(*reasons).alias("reason")).drop(*helper)


def accepted(bound: DataFrame) -> DataFrame:
    return bound.where(F.col("reason").isNull())


def rejected(bound: DataFrame, body: str = "body") -> DataFrame:
    return bound.where(F.col("reason").isNotNull()).select("request_id", body, "reason")
