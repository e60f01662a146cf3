"""Integrity checks must catch planted defects, not only pass on clean data."""

from pyspark.sql import functions as F

from touchline.operators.checks import duplicate_keys, orphans, outside, row_checks
from touchline.plans.validation import check_partition_coverage


def test_orphans_ignore_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (9,)], "k int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert orphans(child, "k", parent, "k", "x").first()["failures"] == 1


def test_duplicates_count_keys_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,)], "k int")
    assert duplicate_keys(df, ["k"], "x").first()["failures"] == 2


def test_row_checks_fuse_and_null_passes(spark):
    df = spark.createDataFrame([(0, "real"), (131, "sintetico"), (None, None), (-1, "Real")], "minute int, origin string")
    got = {r["check_name"]: r["failures"] for r in row_checks(df, {
        "range": outside(F.col("minute"), 0, 130),
        "origin": F.col("origin").isNull() | ~F.col("origin").isin("real", "sintetico"),
    }).collect()}
    assert got == {"range": 2, "origin": 2}


def test_partition_coverage_flags_undeclared_years(spark):
    fe = spark.createDataFrame([(20200101,), (20350101,), (None,)], "date_key int")
    assert check_partition_coverage(fe, (2019, 2021)).first()["failures"] == 2
