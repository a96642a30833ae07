"""Filters and content-based routing of user records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.functions import full_name, kafka_partition

# Country routes, tried in order; anything else goes to the default route.
COUNTRY_ROUTES = [("IN", "indian-users"), ("US", "us-users"), ("UK", "uk-users")]
DEFAULT_ROUTE = "other-users"

# Departments with a fixed partition (taken modulo the partition count).
DEPARTMENT_PARTITIONS = [("ENGINEERING", 0), ("SALES", 1), ("HR", 2), ("FINANCE", 3)]


def employed(status: Column) -> Column:
    """Status is neither INACTIVE nor TERMINATED (exact match); null passes."""
    return ~F.coalesce(status.isin("INACTIVE", "TERMINATED"), F.lit(False))


def not_inactive(status: Column) -> Column:
    """The consumer's record filter: drop exactly 'INACTIVE'; null passes."""
    return ~status.eqNullSafe("INACTIVE")


def country_route(country: Column) -> Column:
    """First matching route for a country code."""
    expr = None
    for code, route in COUNTRY_ROUTES:
        expr = (F.when(country == code, route) if expr is None
                else expr.when(country == code, route))
    return expr.otherwise(DEFAULT_ROUTE)


def filter_employed(users: DataFrame) -> DataFrame:
    """Payload rows of employed users (ON_LEAVE passes; ``active`` is not read)."""
    return users.where(~F.col("is_delete") & employed(F.col("status")))


def route_by_country(users: DataFrame, route_col: str = "route") -> DataFrame:
    return users.withColumn(route_col, country_route(F.col("country")))


def audit_view(users: DataFrame) -> DataFrame:
    """Name, status, country and department of each passing record."""
    return users.select("seq", full_name(F.col("first_name"), F.col("last_name")).alias("name"),
                        "status", "country", "department")


def department_partition(department: Column, key: Column, is_delete: Column,
                         n_partitions: int) -> Column:
    """Content-based partition: fixed for four departments, else by key hash.

    Tombstones and other departments go by abs(murmur2(key)) mod n.
    """
    if n_partitions < 1:
        raise ValueError(f"partition count must be at least 1, got {n_partitions}")
    expr = None
    for dept, part in DEPARTMENT_PARTITIONS:
        cond = ~is_delete & (department == dept)
        value = F.lit(part % n_partitions)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(kafka_partition(key, n_partitions)).cast("int")
