"""Removal of repeated passages of lines, in DataFrame operations only.

Three consecutive lines form a window.  A window that starts earlier elsewhere is
repeated, and every line under a repeated window goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from touchline.llm.texts import id_and_text

WINDOW = 3


def _window_hashes(lines: Column) -> Column:
    """128 bits of hash for each run of WINDOW lines, by position of its first;
    NULL for runs of blank lines."""

    def hashed(i: Column) -> Column:
        run = [F.element_at(lines, (i + k).cast("int")) for k in range(WINDOW)]
        blank = F.concat(*(F.trim(line) for line in run)) == ""
        return F.when(~blank, F.struct(F.xxhash64(*run).alias("h1"), F.xxhash64(F.lit(1), *run).alias("h2")))

    return F.when(F.size(lines) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(lines) - WINDOW + 1), hashed))


def repeated_spans(spread: DataFrame) -> DataFrame:
    """(doc_id, content, spans) for texts with repeated windows: the covered lines as
    merged spans [start, end), in order.  `spread` holds doc_id, lines and content, a
    hash that tells apart the texts of one id."""
    text = ["doc_id", "content"]
    place = F.struct(*text, "pos")
    windows = spread.select(*text, F.posexplode(_window_hashes(F.col("lines")))).where("col is not null").select(*text, "pos", "col.h1", "col.h2")
    firsts = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("pos").alias("n")).where("n > 1")
    later = windows.join(firsts, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first"))).select(*text, "pos")
    in_order = W.partitionBy(*text).orderBy("pos")
    gap = F.coalesce(F.col("pos") > F.lag("pos").over(in_order) + WINDOW, F.lit(True))
    runs = later.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_order))
    runs = runs.groupBy(*text, "run").agg(F.min("pos").alias("start"), (F.max("pos") + WINDOW).alias("end"))
    return runs.groupBy(*text).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _kept_lines(lines: Column, spans: Column) -> Column:
    """The lines outside the spans, in order."""

    def between(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(spans, (i - 1).cast("int"))["end"])
        end = F.when(i == F.size(spans), F.size(lines)).otherwise(F.get(spans, i.cast("int"))["start"])
        return F.slice(lines, (start + 1).cast("int"), (end - start).cast("int"))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(spans)), between))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, text, n_lines, n_removed) for every row: the input row as a struct, and its
    text without the lines that lie in a repeated window.

    A window is repeated if the same three lines also start earlier: in a row with
    a smaller id, or further up in the same text.  Windows of blank lines do not
    count.  Windows are judged on the input, so overlapping ones remove every line
    that they cover.  Texts of fewer than three lines, NULL and empty texts stay as
    they are.  A NULL id comes first in order.  Different texts under one id, or
    without an id, are texts of their own, in the order of their hashes.  Rows that
    repeat both id and text lose the same lines, and none to each other.
    """
    split, content = F.split("text", "\n", -1), F.xxhash64("text").alias("content")
    found = repeated_spans(id_and_text(docs, id_col, text_col).select("doc_id", content, split.alias("lines")))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = found.withColumnRenamed("doc_id", "at_id")
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.xxhash64("text") == F.col("content")), "left")
    spans = F.col("spans")
    removed = F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return joined.select(
        "row",
        F.when(spans.isNull(), F.col("text")).otherwise(F.array_join(_kept_lines(split, spans), "\n")).alias("text"),
        F.coalesce(F.size(split), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
    )
