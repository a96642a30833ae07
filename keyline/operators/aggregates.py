"""Keyed aggregates: company statistics and mergeable means.

Statistics are sums, counts and maxima, so Spark aggregates them partially on
each input partition before the shuffle: a company holding a third of all
records costs one partial row per input partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions import epoch_ms

# Departments counted separately; others add to the headcount only.
COUNTED_DEPARTMENTS = ["ENGINEERING", "HR", "SALES", "FINANCE"]


def stat_values(users: DataFrame) -> dict[str, Column]:
    """Per-record contributions to the statistics."""
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    vals = {
        "headcount": one,
        "total_salary": F.coalesce(F.col("salary"), F.lit(0.0)).cast("double"),
        "active_count": F.when(F.upper(F.col("status")) == "ACTIVE", one).otherwise(zero),
    }
    for dept in COUNTED_DEPARTMENTS:
        vals[f"{dept.lower()}_count"] = F.when(F.upper(F.col("department")) == dept, one).otherwise(zero)
    return vals


def finish_stats(df: DataFrame, key: str = "company_id") -> DataFrame:
    """Derived columns and the published column order."""
    return df.select(
        key, "headcount", "total_salary",
        (F.col("total_salary") / F.col("headcount")).alias("average_salary"),
        "active_count", (F.col("headcount") - F.col("active_count")).alias("inactive_count"),
        "engineering_count", "hr_count", "sales_count", "finance_count",
        "last_updated_at")


def company_stats(users: DataFrame, key: str = "company_id") -> DataFrame:
    """Statistics per company over user records (each record is an event)."""
    vals = stat_values(users)
    aggs = [F.sum(v).alias(n) for n, v in vals.items()]
    aggs.append(F.max(epoch_ms("ts")).alias("last_updated_at"))
    return finish_stats(users.groupBy(key).agg(*aggs), key)


def mean_parts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Partial sums and counts: mergeable pieces of a mean."""
    return df.groupBy(*keys).agg(F.sum(F.col(value)).cast("double").alias("total"),
                                 F.count(F.lit(1)).alias("count"))


def merge_means(parts: DataFrame, keys: list[str], total: str = "total",
                count: str = "count") -> DataFrame:
    """Merge partial (total, count) pieces by adding, then divide."""
    return (parts.groupBy(*keys)
                 .agg(F.sum(total).alias(total), F.sum(count).alias(count))
                 .withColumn("average", F.col(total) / F.col(count)))
