"""Landing raw CSV extracts as text tables with lineage (the bronze layer).

A source is a headed, comma-separated, double-quoted CSV file, or a folder of
such part files, named ``{table}.csv``.  Every column is read as text; only an
empty field or a literal ``\\N`` becomes NULL.  Headers are matched to the
declared columns by normalised name, files that are not valid UTF-8 are read
as Latin-1 as a whole, and malformed records (a field count that differs from
the header) are counted and kept.  A delivery may also bring several files
``{table}-*.csv`` for a table, each with a header and an encoding of its own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.plans.audit import Audit
from touchline.sources.raw import RAW_COLUMNS, TABLES
from touchline.sources.store import Warehouse

NULL_MARKER = "\\N"
UTF8, LATIN1 = "utf-8", "latin-1"
_SPARK_ENCODING = {UTF8: "UTF-8", LATIN1: "ISO-8859-1"}
_FILE = "__file"
_CORRUPT = "_corrupt_record"


def _reader(spark: SparkSession, encoding: str = UTF8):
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", _SPARK_ENCODING[encoding])
        .option("mode", "PERMISSIVE")
    )


def normalise_header(name: str) -> str:
    return name.strip().lower()


def source_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return False
        raise


def detect_encodings(spark: SparkSession, path: str) -> DataFrame:
    """Per file of a source: 'utf-8' when every byte sequence is valid UTF-8,
    else 'latin-1' (the whole file is then read as Latin-1), and its header line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias(_FILE), F.is_valid_utf8("value").alias("ok"), "value", F.monotonically_increasing_id().alias("at")
    )
    return lines.groupBy(_FILE).agg(F.bool_and("ok").alias("ok"), F.min_by("value", "at").alias("header")).select(
        _FILE, F.when(F.col("ok"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"), "header"
    )


def ingest_csv(spark: SparkSession, path: str, encodings: DataFrame | None = None) -> DataFrame:
    """All columns of a source as text, with the file each row came from.

    Files are grouped by encoding and header, and each group is read on its own:
    a file is never split between encodings, and its columns go by its own header."""
    enc = (encodings if encodings is not None else detect_encodings(spark, path)).collect()
    groups: dict[tuple[str, str], list[str]] = {}
    for r in enc:
        groups.setdefault((r["encoding"], r["header"]), []).append(r[_FILE])
    frames = []
    for (encoding, _), files in sorted(groups.items()):
        df = _reader(spark, encoding).csv(sorted(files))
        frames.append(df.withColumn(_FILE, F.col("_metadata.file_path")))
    if not frames:
        return _reader(spark).csv(path).withColumn(_FILE, F.lit(None).cast("string"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def null_markers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Empty text and the literal \\N become NULL; 'NA' and 'null' stay text."""
    return df.select(*[F.when(F.col(c).isin("", NULL_MARKER), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


@dataclass
class Aligned:
    frame: DataFrame
    missing: list[str]
    extra: list[str]


def align_columns(df: DataFrame, declared: list[str], keep: list[str] | None = None) -> Aligned:
    """Match headers to the declared columns by trimmed, lower-cased name:
    missing columns become NULL, extra ones are dropped and reported."""
    keep = keep or []
    by_name = {}
    for c in df.columns:
        if c in keep:
            continue
        by_name.setdefault(normalise_header(c), c)
    missing = [c for c in declared if c not in by_name]
    extra = [n for n, c in by_name.items() if n not in declared]
    cols = [F.col(f"`{by_name[c]}`").alias(c) if c in by_name else F.lit(None).cast("string").alias(c) for c in declared]
    return Aligned(df.select(*cols, *[F.col(k) for k in keep]), missing, extra)


def add_lineage(df: DataFrame, load_seed: str, loaded_at: dt.datetime, source_name: str | Column) -> DataFrame:
    """Add ``_row_id`` (position in file order, files in name order),
    ``_load_id`` (one UUID per source), ``_loaded_at`` and ``_source_file``.
    ``source_name`` is a column where a table comes from several sources.

    Rows of one file are read in order by one task, so a row's position is its
    monotonically increasing id minus the file's first id; the per-file counts
    (one row per file) give each file's offset."""
    with_id = df.withColumn("__mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    files = with_id.groupBy(_FILE).agg(F.min("__mono").alias("__first"), F.count(F.lit(1)).alias("__n"))
    files = files.select(
        _FILE,
        "__first",
        F.coalesce(F.sum("__n").over(Window.orderBy(_FILE).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
    )
    source = source_name if isinstance(source_name, Column) else F.lit(source_name)
    digest = F.md5(F.concat(F.lit(f"{load_seed}|"), source))
    load_id = F.concat_ws("-", *[F.substring(digest, s, n) for s, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]])
    out = with_id.join(F.broadcast(files), _FILE)
    return out.select(
        *[c for c in df.columns if c != _FILE],
        (F.col("__offset") + F.col("__mono") - F.col("__first") + 1).cast("long").alias("_row_id"),
        load_id.alias("_load_id"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("_loaded_at"),
        source.alias("_source_file"),
    )


def source_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.csv"


def land_raw_files(wh: Warehouse, folder: str, run_id: str, clock=dt.datetime.now, tables: list[str] | None = None) -> DataFrame:
    """Land each ``{table}.csv`` of ``folder`` into bronze, replacing the table;
    a missing file is reported and its table keeps its previous contents.
    Record counts, malformed ones among them, are appended to meta.landed_records."""
    spark = wh.spark
    audit = Audit(wh, run_id, "bronze", clock)
    rows = []
    for table in tables or TABLES:
        path = source_path(folder, table)
        if not source_exists(spark, path):
            rows.append((table, 0, "MISSING", [], []))
            continue
        with audit.step(table) as counts:
            raw = ingest_csv(spark, path)
            aligned = align_columns(raw, RAW_COLUMNS[table], keep=[_FILE])
            typed = null_markers(aligned.frame, RAW_COLUMNS[table])
            landed = add_lineage(typed, f"{run_id}|{table}", clock(), f"{table}.csv")
            wh.write("bronze", table, landed)
            n = wh.read("bronze", table).count()
            counts.update(read=n, transformed=n, discarded=0, inserted=n)
            records = count_malformed_records(spark, path).withColumn("run_id", F.lit(run_id))
            wh.append("meta", "landed_records", records)
            rows.append((table, n, "OK", aligned.missing, aligned.extra))
    return spark.createDataFrame(rows, "table_name string, rows long, status string, missing array<string>, extra array<string>")


def count_malformed_records(spark: SparkSession, path: str) -> DataFrame:
    """Logical records (a record spanning lines counts once; blank lines are
    not records), rows loaded (short and long records are kept, missing fields
    NULL) and malformed records (field count differs from the header)."""
    header = _reader(spark).csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in header) + f", {_CORRUPT} string"
    df = _reader(spark).option("columnNameOfCorruptRecord", _CORRUPT).schema(schema).csv(path)
    # The corrupt-record column cannot be queried alone straight from the file.
    df = df.withColumn(_FILE, F.col("_metadata.file_name")).checkpoint(eager=True)
    agg = df.agg(F.count(F.lit(1)).cast("long").alias("records"), F.count_if(F.col(_CORRUPT).isNotNull()).cast("long").alias("malformed"))
    return agg.select(F.lit(path.rstrip("/").split("/")[-1]).alias("file_name"), "records", F.col("records").alias("loaded"), "malformed")


def file_name(table: str) -> Column:
    """Name of the delivered file that a part file (column ``__file``) belongs to."""
    return F.regexp_extract(_FILE, f"/({table}-[^/]*[.]csv)", 1)


def read_delivered(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, DataFrame] | None:
    """All records of the files ``{table}-*.csv`` as text, and (file, encoding, missing)
    for each file; None if there is no such file.

    A file is read in one encoding and by its own header, also if it is a folder of part
    files.  The records keep their part file and whether their field count differs from
    the header's (``malformed``)."""
    path = f"{folder.rstrip('/')}/{table}-*.csv"
    if not source_exists(spark, path):
        return None
    parts = detect_encodings(spark, path).withColumn("file", file_name(table))
    latin = F.max(F.col("encoding") == LATIN1).over(Window.partitionBy("file"))
    parts = parts.withColumn("encoding", F.when(latin, LATIN1).otherwise(UTF8)).collect()
    groups: dict[tuple[str, str], list] = {}
    for r in parts:
        groups.setdefault((r["encoding"], r["header"]), []).append(r)
    frames, files = [], {}
    for (encoding, _), its in sorted(groups.items()):
        paths = sorted(r[_FILE] for r in its)
        header = _reader(spark, encoding).csv(paths[0]).columns
        schema = ", ".join(f"`{c}` string" for c in [*header, _CORRUPT])
        records = _reader(spark, encoding).option("columnNameOfCorruptRecord", _CORRUPT).schema(schema).csv(paths)
        records = records.withColumn(_FILE, F.col("_metadata.file_path")).withColumn("malformed", F.col(_CORRUPT).isNotNull())
        aligned = align_columns(records.drop(_CORRUPT), RAW_COLUMNS[table], keep=[_FILE, "malformed"])
        frames.append(aligned.frame)
        files |= {r["file"]: (r["file"], encoding, aligned.missing) for r in its}
    return reduce(DataFrame.unionByName, frames), spark.createDataFrame(sorted(files.values()), "file string, encoding string, missing array<string>")


def land_delivery(wh: Warehouse, folder: str, run_id: str, clock=dt.datetime.now) -> DataFrame:
    """Land a delivery of several files per table, replacing each table that has any.

    Returns one row per file: its encoding, the records landed, how many of them are
    malformed (kept, missing fields NULL) and the declared columns that its header lacks.
    In the audit of a table, rows_transformed leaves out malformed records."""
    audit = Audit(wh, run_id, "bronze", clock)
    reports = []
    for table in TABLES:
        delivered = read_delivered(wh.spark, folder, table)
        if delivered is None:
            continue
        records, files = delivered
        with audit.step(table) as counts:
            typed = null_markers(records, RAW_COLUMNS[table])
            landed = add_lineage(typed, f"{run_id}|{table}", clock(), file_name(table))
            wh.write("bronze", table, landed.drop("malformed"))
            found = landed.groupBy(F.col("_source_file").alias("file")).agg(
                F.count(F.lit(1)).alias("rows"), F.count_if("malformed").cast("long").alias("malformed")
            )
            report = files.join(found, "file", "left").select(F.col("file").alias("file_name"), "encoding", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "malformed")), "missing")
            reports += report.collect()  # a row per file
            n, bad = (sum(r[c] for r in reports if r["file_name"].startswith(f"{table}-")) for c in ("rows", "malformed"))
            counts.update(read=n, transformed=n - bad, discarded=0, inserted=n)
    return wh.spark.createDataFrame(reports, "file_name string, encoding string, rows long, malformed long, missing array<string>")
