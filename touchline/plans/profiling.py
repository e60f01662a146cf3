"""Profile of landed tables: what their columns hold before cleaning rules are set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parse import DEC_GRAMMAR, parse_date
from touchline.sources.raw import RAW_COLUMNS


def profile_raw_tables(raw: dict[str, DataFrame]) -> DataFrame:
    """One row for every source column of every landed table: gaps, distinct values,
    the commonest value, and how many values read as numbers or dates.

    Equal cells are counted first, so that a value that fills a column is one row in
    the shuffle, and texts are parsed once for each distinct value.
    """
    counted, names = [], []
    for table, rows in raw.items():
        cells = rows.unpivot([], RAW_COLUMNS[table], "column_name", "value")
        counted.append(cells.groupBy("column_name", "value").agg(F.count("*").alias("n")).select(F.lit(table).alias("table_name"), "*"))
        names += [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name")) for c in RAW_COLUMNS[table]]
    value, n = F.col("value"), F.col("n")
    rows_where = lambda condition, name: F.sum(F.when(condition, n).otherwise(0)).alias(name)
    figures = reduce(DataFrame.unionByName, counted).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        rows_where(value.isNull(), "nulls"),
        rows_where(F.trim(value) == "", "blanks"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(value.isNotNull(), F.struct((-n).alias("less"), value.alias("value")))).alias("top"),
        rows_where(value.rlike(DEC_GRAMMAR), "numbers"),
        rows_where(parse_date(value).isNotNull(), "dates"),
    ).withColumns({"top_value": F.col("top.value"), "top_rows": -F.col("top.less")})
    # Columns of an empty table have no cells, but a row of zeros.
    columns = next(iter(raw.values())).sparkSession.range(1).select(F.inline(F.array(*names)))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return columns.join(figures, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *map(number, ("rows", "nulls", "blanks", "distinct_values")), "top_value", *map(number, ("top_rows", "numbers", "dates"))
    )
