"""Integrity checks as small DataFrames of (check_name, failures).

Parquet enforces no keys or constraints, so these stand in for them.  Row-level
checks over one table are fused into a single aggregate; key checks are joins
and groupings that run on the executors and return one row each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_SCHEMA = "check_name string, failures long"


def orphans(child: DataFrame, child_key: list[str] | str, parent: DataFrame, parent_key: list[str] | str, name: str) -> DataFrame:
    """Child rows whose (non-NULL) key matches no parent row."""
    ck = [child_key] if isinstance(child_key, str) else child_key
    pk = [parent_key] if isinstance(parent_key, str) else parent_key
    keyed = child.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(ck)])
    keyed = keyed.where(reduce(lambda a, b: a & b, [F.col(f"__k{i}").isNotNull() for i in range(len(ck))]))
    parents = parent.select(*[F.col(c).alias(f"__k{i}") for i, c in enumerate(pk)]).distinct()
    missing = keyed.join(parents, on=[f"__k{i}" for i in range(len(ck))], how="left_anti")
    return missing.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), F.col("failures").cast("long"))


def duplicate_keys(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number of distinct key values that occur in more than one row."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), F.col("failures").cast("long"))


def row_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Several row-level checks over one table in one pass: each entry counts
    the rows where its condition is true (a NULL condition passes)."""
    if not checks:
        return df.sparkSession.createDataFrame([], CHECK_SCHEMA)
    names = list(checks)
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__c{i}") for i, cond in enumerate(checks.values())])
    stacked = F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"__c{i}").cast("long").alias("failures")) for i, n in enumerate(names)]))
    return agg.select(stacked)


def outside(c: Column, lo=None, hi=None) -> Column:
    """True when ``c`` lies outside [lo, hi]; NULL passes."""
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < lo)
    if hi is not None:
        cond = cond | (c > hi)
    return F.when(c.isNotNull(), cond).otherwise(F.lit(False))


def union_checks(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)
