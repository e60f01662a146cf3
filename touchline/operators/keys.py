"""Distributed numbering and running sums.

A window ordered over a whole table runs in a single task.  Here the rows are
range-partitioned on the ordering columns instead; each range is numbered
locally, and a table with one row per range (tiny, bounded by the partition
count) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__range"


def _ranges(df: DataFrame, order_cols: list[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn(_BUCKET, F.spark_partition_id())
    # The range bounds come from a sample; cut the lineage so that the counts
    # and the rows they number come from the same partitioning.
    return ranged.checkpoint(eager=True)


def dense_number(
    df: DataFrame,
    order_cols: list[str],
    out: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = start, start + 1, ... in ``order_cols`` order, without gaps.
    Ties in ``order_cols`` get distinct numbers in an arbitrary order."""
    ranged = _ranges(df, order_cols, partitions)
    local = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]))
    counts = ranged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _BUCKET,
        (F.sum("__n").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.withColumn("__local", local)
        .join(F.broadcast(offsets), on=_BUCKET)
        .withColumn(out, (start_col + F.col("__offset") + F.col("__local") - 1).cast("long"))
        .drop(_BUCKET, "__local", "__offset")
    )


def first_rows(df: DataFrame, order_cols: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order.

    Rows are counted by the first of these columns, and only those up to the value at
    which the count reaches ``n`` are sorted and stored to be numbered."""
    lead = order_cols[0]
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("__rows"))
    upto = running_sum(counts, [lead], "__rows", "__upto").where(F.col("__upto") >= n)
    last = upto.agg(F.min(lead)).first()[0]
    if last is not None:
        df = df.where(F.col(lead).isNull() | (F.col(lead) <= F.lit(last)))
    return dense_number(df, order_cols, "__n").where(F.col("__n") <= n).drop("__n")


def running_sum(df: DataFrame, order_cols: list[str], value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over all rows up to and including this
    one in ``order_cols`` order (which must be unique)."""
    ranged = _ranges(df, order_cols, partitions)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    local = F.sum(value).over(Window.partitionBy(_BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    totals = ranged.groupBy(_BUCKET).agg(F.sum(value).alias("__t"))
    offsets = totals.select(
        _BUCKET,
        F.sum("__t").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("__offset"),
    ).fillna(0, subset=["__offset"])
    return (
        ranged.withColumn("__local", local)
        .join(F.broadcast(offsets), on=_BUCKET)
        .withColumn(out, F.col("__offset") + F.col("__local"))
        .drop(_BUCKET, "__local", "__offset")
    )


def assign_surrogate_keys(
    existing: DataFrame | None,
    incoming: DataFrame,
    business_keys: list[str],
    key_col: str,
    key_type: str = "int",
) -> DataFrame:
    """Surrogate keys for every business key of ``existing`` and ``incoming``.

    Keys already assigned are kept; new business keys are numbered from the
    current maximum in business-key order.  Returns (business keys, key_col)
    for the union of both sides."""
    members = incoming.select(*business_keys).dropna(subset=business_keys).distinct()
    if existing is None:
        fresh = dense_number(members, business_keys, key_col, start=1)
        return fresh.select(*business_keys, F.col(key_col).cast(key_type))
    known = existing.select(*business_keys, F.col(key_col).cast("long").alias(key_col))
    top = known.agg(F.coalesce(F.max(key_col), F.lit(0)).alias("m")).first()["m"]
    new = members.join(known.select(*business_keys), on=business_keys, how="left_anti")
    fresh = dense_number(new, business_keys, key_col, start=int(top) + 1)
    return known.unionByName(fresh.select(*business_keys, key_col)).select(*business_keys, F.col(key_col).cast(key_type))
