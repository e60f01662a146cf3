"""A warehouse of versioned Parquet tables under one root folder.

Parquet has no transactions, so every write of a table (or of one yearly
partition of a fact) goes to a new version folder, and a small append-only
commit log names the current version.  Readers resolve the log first, so they
see either the previous or the new version, never a mix; a job that fails
before its commit leaves the table as it was.  A candidate holds back the
commits of several tables and publishes them all in one record.  Meta tables
(audit, rejects) are plain append-only Parquet.

Layout::

    root/_commits/                        commit log (append-only)
    root/{layer}/{table}/v={n}/           an unpartitioned table version
    root/{layer}/{table}/v={n}/year={y}/  yearly partitions written by version n
    root/meta/{table}/                    append-only meta tables
    root/_work/                           frames that a running step reads several times
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "layer string, name string, part int, version long, path string, schema string, committed_at timestamp_ntz"

#: Partition number in the commit log, and folder name, of rows without a year.
NO_YEAR, NO_YEAR_FOLDER = 0, "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Commit:
    layer: str
    name: str
    part: int | None
    version: int
    path: str | None
    schema: str


def _read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class Warehouse:
    """Versioned tables of one warehouse root (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] | None = None

    # -- commit log -------------------------------------------------------
    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> list[Commit]:
        if self._commits is None:
            log = _read_or_none(self.spark, self.log_path)
            # one row per table and partition, however long the log
            rows = [] if log is None else log.groupBy("layer", "name", "part").agg(F.max(F.struct("version", "path", "schema")).alias("c")).collect()
            found = [Commit(r["layer"], r["name"], r["part"], *r["c"]) for r in rows]
            self._commits = sorted(found, key=lambda c: c.version)
        return self._commits

    def candidate(self) -> Candidate:
        """The current state with changes of its own that others do not see yet."""
        return Candidate(self)

    def _next_version(self) -> int:
        c = self.commits()
        return (max(x.version for x in c) + 1) if c else 1

    def current(self, layer: str, name: str) -> dict[int | None, Commit]:
        """Latest commit per partition (``None`` for an unpartitioned table)."""
        latest: dict[int | None, Commit] = {}
        for c in self.commits():
            if c.layer == layer and c.name == name:
                latest[c.part] = c
        return latest

    def exists(self, layer: str, name: str) -> bool:
        return any(c.path is not None for c in self.current(layer, name).values())

    def _table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # -- reads ------------------------------------------------------------
    def read(self, layer: str, name: str) -> DataFrame | None:
        """The current version of a table, or None if it was never written.
        Partitioned tables come back with their ``year`` column."""
        latest = self.current(layer, name)
        paths = sorted(c.path for c in latest.values() if c.path is not None)
        if not latest:
            return None
        partitioned = any(p is not None for p in latest)
        if not paths:
            schema = StructType.fromJson(json.loads(next(iter(latest.values())).schema))
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if partitioned:
            reader = reader.option("basePath", self._table_dir(layer, name))
        df = reader.parquet(*paths).drop("attempt", "v")
        if partitioned:
            df = df.withColumn("year", F.col("year").cast("int"))
        return df

    def read_or_empty(self, layer: str, name: str, schema) -> DataFrame:
        df = self.read(layer, name)
        return df if df is not None else self.spark.createDataFrame([], schema)

    # -- writes -----------------------------------------------------------
    def _new_folder(self, layer: str, name: str, version: int) -> str:
        """A folder that no other attempt uses: one that failed midway leaves files
        behind, which no commit names and which do not stand in the way of the next."""
        return f"{self._table_dir(layer, name)}/attempt={uuid.uuid4()}/v={version}"

    def _append_to_log(self, commits: list[Commit]) -> None:
        """One file, so that readers see all of these commits or none."""
        now = dt.datetime.now()
        rows = [(c.layer, c.name, c.part, c.version, c.path, c.schema, now) for c in commits]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    def _log(self, commits: list[Commit]) -> None:
        self._append_to_log(commits)
        self.commits().extend(commits)

    def write(self, layer: str, name: str, df: DataFrame, part: int | None = None) -> int:
        """Write ``df`` as the next version of a table (or of one partition)
        and commit it.  Returns the version number."""
        version = self._next_version()
        base = self._new_folder(layer, name, version)
        path = base if part is None else f"{base}/year={part}"
        data = df.drop("year") if part is not None and "year" in df.columns else df
        data.write.mode("errorifexists").parquet(path)
        self._log([Commit(layer, name, part, version, path, df.schema.json())])
        return version

    def write_years(self, layer: str, name: str, df: DataFrame, years: list[int | None], after_commit=None, together: set[int | None] = frozenset()) -> int:
        """Write the rows of ``years`` (column ``year``) in one job, then commit
        each year on its own, in ascending order; a year without rows is
        committed empty.  ``None`` stands for the rows without a year, which have
        a partition of their own and come last.  The years in ``together``, between
        which rows move, are committed first and in one record.
        ``after_commit(years)`` runs after each commit.

        A failure between commits leaves the earlier years committed and the
        later ones as they were."""
        version = self._next_version()
        folder = self._new_folder(layer, name, version)
        listed = F.col("year").isin([y for y in years if y is not None])
        wanted = df.where(listed | F.col("year").isNull() if None in years else listed)
        # rebalancing keeps a year's rows together but lets a large year go to several tasks
        wanted.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(folder)
        stored = _read_or_none(self.spark, folder)  # None if no row was written
        written = set() if stored is None else {r["year"] for r in stored.select("year").distinct().collect()}
        ordered = sorted(years, key=lambda y: (y is None, y))
        batches = [[y for y in ordered if y in together], *([y] for y in ordered if y not in together)]
        for batch in filter(None, batches):
            paths = {y: f"{folder}/year={NO_YEAR_FOLDER if y is None else y}" if y in written else None for y in batch}
            self._log([Commit(layer, name, NO_YEAR if y is None else y, version, path, df.schema.json()) for y, path in paths.items()])
            if after_commit is not None:
                after_commit(batch)
        return version

    @contextmanager
    def working_copy(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` computed once and stored for the length of a ``with`` block.  Its
        compressed columns take less room than a checkpoint, and go when the block ends."""
        path = f"{self.root}/_work/{uuid.uuid4()}"
        try:
            df.write.mode("errorifexists").parquet(path)
            yield self.spark.read.parquet(path)
        finally:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table."""
        df.write.mode("append").parquet(self._table_dir(layer, name))

    def read_appended(self, layer: str, name: str) -> DataFrame | None:
        return _read_or_none(self.spark, self._table_dir(layer, name))

    # -- storage facts ----------------------------------------------------
    def stored_tables(self) -> list[tuple[str, str]]:
        seen = []
        for c in self.commits():
            if (c.layer, c.name) not in seen:
                seen.append((c.layer, c.name))
        return seen

    def current_paths(self, layer: str, name: str) -> list[str]:
        return sorted(c.path for c in self.current(layer, name).values() if c.path is not None)


class Candidate(Warehouse):
    """A next state of a warehouse, built and checked before readers can see it.

    It starts as the state current when it was made and keeps it, whatever others
    publish; what it writes stays its own until :meth:`publish`.  Audit records and
    rejects, which tell what happened to a load, are appended at once."""

    def __init__(self, published: Warehouse):
        super().__init__(published.spark, published.root)
        self.published = published
        self._commits = list(published.commits())
        self._held_back: dict[tuple[str, str, int | None], Commit] = {}

    def _log(self, commits: list[Commit]) -> None:
        self._held_back |= {(c.layer, c.name, c.part): c for c in commits}
        self.commits().extend(commits)

    def publish(self) -> None:
        """Make every table that the candidate wrote current, all at once."""
        if self._held_back:
            self.published._log(list(self._held_back.values()))
            self._held_back = {}
