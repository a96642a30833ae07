"""Incrementally maintained foreign-key join of the user and company tables.

Per micro-batch the job folds the batch's user and company records into the
two current tables and re-joins only the affected users: those whose own
record changed and those whose company changed.  Their new results are
compared with their previous ones; changed results are published as upserts
and lost results as tombstones (both keyed by user).

State lives beside the checkpoint as table snapshots versioned by batch id:
batch N reads the latest snapshot before N and, for each table it changes,
writes snapshot N, plus its changes; a replayed batch reads the same prior
state and overwrites its own outputs.  A table a batch leaves unchanged is
not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline import schemas
from keyline.functions import full_name, tagged_line
from keyline.operators.changelog import latest_per_key
from keyline.sources.logs import read_log_stream
from keyline.streaming.runner import batch_ids, declare_output, run_until_caught_up

USER_STATE = T.StructType([T.StructField("record_key", T.StringType()),
                           T.StructField("seq", T.LongType()),
                           T.StructField("is_delete", T.BooleanType())] + schemas.USER_PAYLOAD.fields)
COMPANY_STATE = T.StructType([T.StructField("record_key", T.StringType()),
                              T.StructField("seq", T.LongType()),
                              T.StructField("is_delete", T.BooleanType())] + schemas.COMPANY_PAYLOAD.fields)


def _snapshot(spark: SparkSession, root: str, name: str, batch_id: int, schema) -> DataFrame:
    """The table as of ``batch_id``: its latest snapshot at or before it."""
    ids = [i for i in batch_ids(spark, f"{root}/{name}") if i <= batch_id]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}/batch_id={max(ids)}")


def _fold(prev: DataFrame, changes: DataFrame, schema) -> DataFrame:
    """The latest record per key of a snapshot and a batch.

    Tombstones stay in the table with their ``seq``, so a record that is
    delivered again later neither revives a deleted key nor undoes a change.
    """
    both = prev.unionByName(changes.select(*schema.names))
    return latest_per_key(both, key="record_key", order="seq").select(*schema.names)


def join_result(users: DataFrame, companies: DataFrame) -> DataFrame:
    """The join's rows for the given users: one per user with a current company."""
    users = users.where(~F.col("is_delete"))
    c = companies.where(~F.col("is_delete")).select(F.col("record_key").alias("_ck"), F.col("name").alias("_cn"),
                         F.col("industry").alias("_ci"), F.col("country").alias("_cc"))
    j = users.join(c, users["company_id"] == F.col("_ck"), "inner")
    name = full_name(F.col("first_name"), F.col("last_name"))
    company = F.format_string("%s [%s]", F.col("_cn"), F.col("_ci"))
    return j.select(F.col("record_key").alias("user_key"), "user_id", "company_id",
                    name.alias("name"), company.alias("company"), F.col("_cc").alias("country"),
                    tagged_line("[TT-INNER]", [("userId", F.col("user_id")), ("name", name),
                                               ("company", company),
                                               ("country", F.col("_cc"))]).alias("line"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                out_dir: str) -> None:
    """Fold one micro-batch into the tables and publish the join's changes."""
    prev_u = _snapshot(spark, state_dir, "users", batch_id - 1, USER_STATE)
    prev_c = _snapshot(spark, state_dir, "companies", batch_id - 1, COMPANY_STATE)
    du = batch.where(F.col("source") == "user").select(
        "record_key", "seq", "is_delete", *schemas.USER_FIELDS)
    dc = batch.where(F.col("source") == "company").select(
        "record_key", "seq", "is_delete", *[f.name for f in schemas.COMPANY_PAYLOAD.fields])
    for name, prev, changes, schema in [("users", prev_u, du, USER_STATE),
                                        ("companies", prev_c, dc, COMPANY_STATE)]:
        if not changes.isEmpty():
            _fold(prev, changes, schema).write.mode("overwrite").parquet(
                f"{state_dir}/{name}/batch_id={batch_id}")
    new_u = _snapshot(spark, state_dir, "users", batch_id, USER_STATE)
    new_c = _snapshot(spark, state_dir, "companies", batch_id, COMPANY_STATE)

    changed_companies = dc.select(F.col("record_key").alias("company_id")).distinct()
    affected = (du.select("record_key")
                .unionByName(prev_u.join(changed_companies, "company_id", "left_semi").select("record_key"))
                .unionByName(new_u.join(changed_companies, "company_id", "left_semi").select("record_key"))
                .distinct())
    old = join_result(prev_u.join(affected, "record_key", "left_semi"), prev_c)
    new = join_result(new_u.join(affected, "record_key", "left_semi"), new_c)
    upserts = new.subtract(old).withColumn("is_delete", F.lit(False))  # nulls equal nulls here
    gone = (old.select("user_key").join(new.select("user_key"), "user_key", "left_anti")
               .select("user_key", *[F.lit(None).cast(new.schema[c].dataType).alias(c)
                                     for c in new.columns if c != "user_key"])
               .withColumn("is_delete", F.lit(True)))
    changes = upserts.unionByName(gone).withColumn("batch_id", F.lit(batch_id).cast("long"))
    changes.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")


def run_fk_join(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Maintain the user-company join over both logs read as one stream."""
    users = read_log_stream(spark, source, "user_log", max_files_per_trigger)
    companies = read_log_stream(spark, source, "company_log", max_files_per_trigger)
    u = users.select(F.lit("user").alias("source"), "record_key", "seq", "is_delete",
                     *schemas.USER_FIELDS)
    c = companies.select(F.lit("company").alias("source"), "record_key", "seq", "is_delete",
                         *[F.col(f.name).alias(f"c_{f.name}") if f.name in schemas.USER_FIELDS
                           else F.col(f.name) for f in schemas.COMPANY_PAYLOAD.fields])
    both = u.unionByName(c, allowMissingColumns=True)
    for f in schemas.COMPANY_PAYLOAD.fields:
        if f.name in schemas.USER_FIELDS:
            both = both.withColumn(f.name, F.when(F.col("source") == "company", F.col(f"c_{f.name}"))
                                   .otherwise(F.col(f.name))).drop(f"c_{f.name}")
    state_dir = f"{checkpoint}/tables"
    nothing = join_result(spark.createDataFrame([], USER_STATE), spark.createDataFrame([], COMPANY_STATE))
    declare_output(out_dir, nothing.withColumn("is_delete", F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            apply_batch(spark, batch, batch_id, state_dir, out_dir)
        finally:
            batch.unpersist()

    run_until_caught_up(both, checkpoint, "append", write)


def fold_join_changes(changes: DataFrame) -> DataFrame:
    """The join table rebuilt from its published changes."""
    last = latest_per_key(changes, key="user_key", order="batch_id")
    return last.where(~F.col("is_delete")).drop("is_delete", "batch_id")
