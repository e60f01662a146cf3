"""Warehouse jobs: silver load, gold load, aggregate refresh and the full load.

Each job reads the current table versions, computes the next state as a
DataFrame plan, and commits it as a new version only when the step succeeds,
writing audit records around every step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import year_of_key
from touchline.operators.checks import duplicate_keys
from touchline.operators.cleanse import broadcast_if_few
from touchline.operators.keys import dense_number
from touchline.operators.merge import ACTION, INSERT, UPDATE, insert_missing, upsert, upsert_changed
from touchline.plans import gold as G
from touchline.plans.aggregates import GRAINS, build_aggregates
from touchline.plans.serving import event_counts
from touchline.plans.audit import Audit, append_rejects, append_summaries, audit_records
from touchline.plans.silver import ENTITIES, ORDER, SUMMARY_REASONS, clean_from_staged, quality_rows, rejects_from_staged, stage, stage_counts
from touchline.sources.store import Warehouse

SILVER, GOLD, BRONZE = "silver", "gold", "bronze"

SILVER_COUNTS_SCHEMA = (
    "table_name string, rows_read long, rows_rejected long, rows_duplicate long, rows_inserted long, "
    "bad_numeric_cells long, nulled_keys long"
)
GOLD_COUNTS_SCHEMA = "table_name string, rows_read long, rows long"

DIMENSION_ORDER = ["dim_competition", "dim_club", "dim_player", "dim_referee", "dim_event_type", "dim_game"]
FACT_ORDER = ["fact_event", "fact_performance", "fact_valuation"]
INSERT_ONLY = {"dim_referee", "dim_event_type"}
SERVING_EVENT_COUNTS = "serving_event_counts"

# Silver table each gold table is built from.
GOLD_SOURCE = {
    "dim_competition": "competitions",
    "dim_club": "clubs",
    "dim_player": "players",
    "dim_referee": "games",
    "dim_event_type": "game_events",
    "dim_game": "games",
    "fact_event": "game_events",
    "fact_performance": "appearances",
    "fact_valuation": "player_valuations",
}


@dataclass
class RunContext:
    """One run of warehouse jobs: its id, clock and how frames are materialised."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    clock: object = dt.datetime.now
    stop_after_fact_batches: int | None = None  # for restart drills: fail after k yearly commits

    def now(self) -> dt.datetime:
        return self.clock()


class StopRequested(RuntimeError):
    """Raised when a run was asked to stop after a number of fact batches."""


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame read several times (reliable checkpoint in
    the session's ``spark.checkpoint.dir``)."""
    return df.checkpoint(eager=True)


def silver_tables(wh: Warehouse) -> dict[str, DataFrame]:
    out = {}
    for t, e in ENTITIES.items():
        out[t] = wh.read_or_empty(SILVER, t, e.schema)
    return out


# -- silver ------------------------------------------------------------------

def silver_load(wh: Warehouse, raw: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    """Clean every non-empty raw table parent-first into silver by upsert, with
    rejects, rule summaries and audit records; returns per-table counts."""
    audit = Audit(wh, ctx.run_id, SILVER, ctx.clock)
    rows = []
    for table in ORDER:
        source = raw.get(table)
        if source is None or source.isEmpty():
            continue
        entity = ENTITIES[table]
        with audit.step(table) as counts, wh.working_copy(stage(table, source, silver_tables(wh))) as staged:
            c = stage_counts(table, staged).first()
            append_rejects(wh, rejects_from_staged(table, staged), ctx.run_id, ctx.now())
            clean = clean_from_staged(table, staged)
            target = wh.read(SILVER, table)
            if target is None:
                nxt = clean
            else:
                # Real loads overwrite every column, provenance included.
                nxt = upsert(target.select(*entity.columns), clean, list(entity.keys))
            wh.write(SILVER, table, nxt.select(*entity.columns))
            summary = wh.spark.createDataFrame([c], stage_counts(table, staged).schema)
            append_summaries(wh, quality_rows(summary), SUMMARY_REASONS, ctx.run_id, ctx.now())
            counts.update(
                read=c["rows_read"],
                transformed=c["rows_read"] - c["rows_rejected"],
                discarded=c["rows_rejected"] + c["rows_duplicate"],
                inserted=c["rows_inserted"],
            )
            rows.append(tuple(c[k] for k in ["table_name", "rows_read", "rows_rejected", "rows_duplicate", "rows_inserted", "bad_numeric_cells", "nulled_keys"]))
    return wh.spark.createDataFrame(rows, SILVER_COUNTS_SCHEMA)


# -- gold --------------------------------------------------------------------

def gold_tables(wh: Warehouse) -> dict[str, DataFrame | None]:
    return {t: wh.read(GOLD, t) for t in ["dim_date", *DIMENSION_ORDER, *FACT_ORDER]}


def _business(df: DataFrame | None, table: str) -> DataFrame | None:
    """A stored gold table without storage-only columns."""
    if df is None:
        return None
    return df.drop("year")


def _load_dimension(wh: Warehouse, table: str, built: DataFrame) -> int:
    keys, key_col = G.DIMENSIONS[table]
    existing = wh.read(GOLD, table)
    if table in INSERT_ONLY:
        if existing is None:
            nxt = G.with_surrogate_keys(table, built, None)
        else:
            new = insert_missing(existing, built, keys)
            if new.isEmpty():
                return existing.count()
            keyed = G.with_surrogate_keys(table, new, existing.select(*keys, key_col))
            nxt = existing.unionByName(keyed.select(*existing.columns))
        nxt = materialize(nxt)
        wh.write(GOLD, table, nxt)
        return nxt.count()
    if existing is None:
        nxt = materialize(G.with_surrogate_keys(table, built, None))
        wh.write(GOLD, table, nxt)
        return nxt.count()
    keyed = G.with_surrogate_keys(table, built, existing.select(*keys, key_col))
    merged = materialize(upsert_changed(existing, keyed, keys, compare=[c for c in built.columns if c not in keys], columns=[c for c in built.columns if c not in keys]))
    changes = merged.where(F.col(ACTION).isin(INSERT, UPDATE)).count()
    if changes:
        wh.write(GOLD, table, merged.drop(ACTION))
    return merged.count()


def row_hash(columns: list[str]):
    """Hash of a row's values that tells NULLs apart by their column."""
    return F.xxhash64(F.lit(0), *columns, *(F.col(c).isNull() for c in columns))


def _merge_fact(wh: Warehouse, table: str, built: DataFrame, ctx: RunContext, batches: list[int]) -> int:
    """Upsert a fact by key and rewrite only the calendar years whose rows changed.

    The fact is computed once and read from a working copy.  All rows of a first load are new.
    Later, changes are found on keys, years and row hashes alone; whole rows are read only for
    the years that are written.  Years between which a row moves become current together, so a
    stop never loses one."""
    keys, key_col = G.FACTS[table]
    stored = wh.read(GOLD, table)

    def committed(done: list[int | None]) -> None:
        batches.extend(done)
        if ctx.stop_after_fact_batches is not None and len(batches) >= ctx.stop_after_fact_batches:
            raise StopRequested(f"stopped after {len(batches)} yearly fact batches")

    with wh.working_copy(built) as rows:
        if stored is None:
            _write_first(wh, table, rows, committed)
        else:
            compare = [c for c in rows.columns if c not in keys]
            top = stored.agg(F.coalesce(F.max(key_col), F.lit(0))).first()[0]
            known = stored.select(*keys, key_col, row_hash(compare).alias("old"), F.col("year").alias("old_year"))
            narrow = rows.select(*keys, row_hash(compare).alias("new"), year_of_key("date_key").alias("year"))
            changed = narrow.join(known, keys, "left").where(F.col("old").isNull() | (F.col("old") != F.col("new")))
            with wh.working_copy(changed) as changes:
                _write_changes(wh, table, rows, stored, changes, int(top), committed)
    return wh.read(GOLD, table).count()


def _write_first(wh: Warehouse, table: str, rows: DataFrame, committed) -> None:
    """Write all years of a fact that was not stored before.  Its keys follow the place of a
    row in the stored ``rows``, so they need no sort and a repeated task gives the same ones."""
    key_col = G.FACTS[table][1]
    dated = rows.withColumn("year", year_of_key("date_key"))
    years = [r["year"] for r in dated.select("year").distinct().collect()]
    numbered = dated.select((F.monotonically_increasing_id() + 1).alias(key_col), *rows.columns, "year")
    wh.write_years(GOLD, table, numbered, years or [None], after_commit=committed)


def _write_changes(wh: Warehouse, table: str, built: DataFrame, stored: DataFrame, changes: DataFrame, top: int, committed) -> None:
    """Write the years of a fact that ``changes`` (keys, hashes and years) touch; new rows
    are numbered after ``top``."""
    keys, key_col = G.FACTS[table]
    year = year_of_key("date_key").alias("year")
    inserts = changes.where(F.col("old").isNull()).select(*keys)
    numbered = dense_number(inserts, keys, key_col, start=top + 1)
    updates = changes.where(F.col("old").isNotNull())
    keyed = numbered.unionByName(updates.select(*keys, key_col))
    columns = [key_col, *built.columns]
    rows = built.join(keyed, keys).select(*columns, year)

    years = {r["year"] for r in changes.select("year").distinct().collect()}
    moved = updates.where(~F.col("year").eqNullSafe(F.col("old_year"))).select("old_year", "year").distinct().collect()
    together = {y for r in moved for y in r}
    years |= together
    if years:
        same_years = F.col("year").isin([y for y in years if y is not None]) | (F.col("year").isNull() if None in years else F.lit(False))
        rows = rows.unionByName(stored.where(same_years).join(changes.select(*keys), keys, "left_anti").select(*columns, "year"))
        wh.write_years(GOLD, table, rows, list(years), after_commit=committed, together=together)


def gold_load(wh: Warehouse, ctx: RunContext) -> DataFrame:
    """Load silver into the calendar, dimensions and facts; returns per-table
    rows read and rows after the load (empty when silver holds no dates)."""
    spark = wh.spark
    audit = Audit(wh, ctx.run_id, GOLD, ctx.clock)
    silver = silver_tables(wh)
    span = G.date_span(silver).first()
    if span["min_date"] is None:
        return spark.createDataFrame([], GOLD_COUNTS_SCHEMA)
    out = []
    with audit.step("dim_date") as counts:
        built = G.build_dim_date(spark.createDataFrame([(span["min_date"], span["max_date"])], "min_date date, max_date date"))
        existing = wh.read(GOLD, "dim_date")
        if existing is None:
            wh.write(GOLD, "dim_date", materialize(built))
        else:
            new = insert_missing(existing, built, ["date_key"])
            if not new.isEmpty():
                wh.write(GOLD, "dim_date", materialize(existing.unionByName(new)))
        n = wh.read(GOLD, "dim_date").count()
        counts.update(read=None, transformed=n, discarded=0, inserted=n)
        out.append(("dim_date", None, n))

    def dims() -> dict[str, DataFrame]:
        return {t: _business(wh.read(GOLD, t), t) for t in DIMENSION_ORDER}

    builders = {
        "dim_competition": lambda d: G.build_dim_competition(silver["competitions"]),
        "dim_club": lambda d: G.build_dim_club(silver["clubs"], d["dim_competition"]),
        "dim_player": lambda d: G.build_dim_player(silver["players"]),
        "dim_referee": lambda d: G.build_dim_referee(silver["games"]),
        "dim_event_type": lambda d: G.build_dim_event_type(silver["game_events"]),
        "dim_game": lambda d: G.build_dim_game(silver["games"], d["dim_competition"], broadcast_if_few(d["dim_referee"]), broadcast_if_few(d["dim_club"])),
    }
    for table in DIMENSION_ORDER:
        with audit.step(table) as counts:
            read = silver[GOLD_SOURCE[table]].count()
            n = _load_dimension(wh, table, builders[table](dims()))
            counts.update(read=read, transformed=n, discarded=0, inserted=n)
            out.append((table, read, n))
    d = dims()
    d |= {t: broadcast_if_few(d[t]) for t in ("dim_club", "dim_event_type")}
    fact_builders = {
        "fact_event": lambda: G.build_fact_event(silver["game_events"], d["dim_game"], d["dim_club"], d["dim_event_type"], d["dim_player"]),
        "fact_performance": lambda: G.build_fact_performance(silver["appearances"], d["dim_game"], d["dim_player"], d["dim_club"]),
        "fact_valuation": lambda: G.build_fact_valuation(silver["player_valuations"], d["dim_player"], d["dim_club"]),
    }
    batches: list[int] = []
    for table in FACT_ORDER:
        with audit.step(table) as counts:
            read = silver[GOLD_SOURCE[table]].count()
            n = _merge_fact(wh, table, fact_builders[table](), ctx, batches)
            counts.update(read=read, transformed=n, discarded=0, inserted=n)
            out.append((table, read, n))
    return spark.createDataFrame(out, GOLD_COUNTS_SCHEMA)


def gold_business_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """Current gold tables as the builders and aggregates consume them."""
    return {t: _business(df, t) for t, df in gold_tables(wh).items()}


# -- aggregates ----------------------------------------------------------------

class GrainViolation(RuntimeError):
    pass


def refresh_aggregates(wh: Warehouse, ctx: RunContext) -> DataFrame:
    """Recompute the five aggregates from current gold, check each grain, and
    replace each aggregate whole; returns rows per aggregate."""
    audit = Audit(wh, ctx.run_id, GOLD, ctx.clock)
    gold = gold_business_tables(wh)
    out = []
    for name, df in build_aggregates(gold).items():
        with audit.step(name) as counts:
            fresh = materialize(df)
            dups = duplicate_keys(fresh, GRAINS[name], name).first()["failures"]
            if dups:
                raise GrainViolation(f"{name}: {dups} grain keys occur more than once")
            wh.write(GOLD, name, fresh)
            n = fresh.count()
            counts.update(read=n, transformed=n, discarded=0, inserted=n)
            out.append((name, n))
    # Serving pre-aggregate of the event fact, replaced with the aggregates.
    counts = materialize(event_counts(gold["fact_event"]))
    if duplicate_keys(counts, ["competition_id", "band", "is_synthetic"], "event_counts").first()["failures"]:
        raise GrainViolation("event_counts: grain keys occur more than once")
    wh.write(GOLD, SERVING_EVENT_COUNTS, counts)
    return wh.spark.createDataFrame(out, "aggregate string, rows long")


def aggregate_tables(wh: Warehouse) -> dict[str, DataFrame | None]:
    return {name: wh.read(GOLD, name) for name in GRAINS}
