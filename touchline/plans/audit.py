"""Audit trail and reject log of warehouse runs (append-only meta tables).

A step appends a RUNNING record when it starts and a second record with the
same ``audit_id`` when it ends, so a failed step still leaves its start (and
an ERROR record when the failure could be caught)."""

from __future__ import annotations

import datetime as dt
import itertools
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.store import Warehouse

AUDIT_SCHEMA = (
    "audit_id long, run_id string, layer string, table_name string, rows_read long, rows_transformed long, "
    "rows_discarded long, rows_inserted long, status string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, recorded_at timestamp_ntz"
)

RUNNING, OK, ERROR = "RUNNING", "OK", "ERROR"

_sequence = itertools.count()


def _new_audit_id() -> int:
    # Microseconds since the epoch plus a process-local counter: unique for a
    # single writer, and increasing in start order.
    return int(time.time() * 1_000_000) * 1000 + next(_sequence) % 1000


class Audit:
    """Audit records of one run and layer."""

    def __init__(self, wh: Warehouse, run_id: str, layer: str, clock=dt.datetime.now):
        self.wh = wh
        self.run_id = run_id
        self.layer = layer
        self.clock = clock

    def _write(self, row: tuple) -> None:
        self.wh.append("meta", "etl_audit", self.wh.spark.createDataFrame([row], AUDIT_SCHEMA))

    @contextmanager
    def step(self, table: str):
        """Record the start, yield a dict for the counts, record the end."""
        audit_id = _new_audit_id()
        started = self.clock()
        self._write((audit_id, self.run_id, self.layer, table, None, None, None, None, RUNNING, started, None, started))
        counts: dict[str, int | None] = {}
        try:
            yield counts
        except BaseException:
            now = self.clock()
            self._write((audit_id, self.run_id, self.layer, table, None, None, None, None, ERROR, started, now, now))
            raise
        now = self.clock()
        self._write(
            (
                audit_id, self.run_id, self.layer, table,
                counts.get("read"), counts.get("transformed"), counts.get("discarded"), counts.get("inserted"),
                OK, started, now, now,
            )
        )


def audit_records(wh: Warehouse) -> DataFrame | None:
    """The latest record of every audited step."""
    log = wh.read_appended("meta", "etl_audit")
    if log is None:
        return None
    latest = log.groupBy("audit_id").agg(F.max_by(F.struct(*[c for c in log.columns if c != "audit_id"]), "recorded_at").alias("r"))
    return latest.select("audit_id", "r.*").drop("recorded_at")


def append_rejects(wh: Warehouse, rejects: DataFrame, run_id: str, created_at: dt.datetime) -> None:
    wh.append(
        "meta",
        "etl_rejected",
        rejects.select(
            F.lit(run_id).alias("run_id"),
            "table_name",
            F.col("source_row_id").cast("long"),
            "rule_id",
            "reason",
            "raw_record",
            F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
        ),
    )


def append_summaries(wh: Warehouse, summary: DataFrame, reasons: dict[str, str], run_id: str, created_at: dt.datetime) -> None:
    """Per-rule summary rows (no source row) whose payload holds the count."""
    reason = F.element_at(F.create_map(*itertools.chain.from_iterable((F.lit(k), F.lit(v)) for k, v in reasons.items())), F.col("rule_id"))
    rows = summary.select(
        "table_name",
        F.lit(None).cast("long").alias("source_row_id"),
        "rule_id",
        reason.alias("reason"),
        F.to_json(F.struct(F.col("rows_affected"))).alias("raw_record"),
    )
    append_rejects(wh, rows, run_id, created_at)
