"""End-to-end warehouse jobs: the full load, expansion, rollback and validation."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans import expansion as X
from touchline.plans import serving
from touchline.plans.audit import Audit, audit_records
from touchline.plans.silver import ENTITIES, ORDER, SYNTHETIC
from touchline.plans.validation import (
    control_totals,
    declared_years,
    run_checks,
    table_checksum,
    table_footprint,
    volume_report,
)
from touchline.plans.warehouse import (
    SERVING_EVENT_COUNTS,
    BRONZE,
    FACT_ORDER,
    GOLD,
    SILVER,
    RunContext,
    aggregate_tables,
    gold_business_tables,
    gold_load,
    materialize,
    refresh_aggregates,
    row_hash,
    silver_load,
    silver_tables,
)
from touchline.plans import gold as G
from touchline.sources.raw import TABLES
from touchline.sources.store import Candidate, Warehouse

LOAD_REPORT_SCHEMA = "layer string, table_name string, rows_read long, rows_inserted long, status string"

# Serving queries and the latency each must stay under, in seconds.
LATENCY_LIMIT = 3.0


def land_tables(wh: Warehouse, raw: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    """Store already-landed raw tables (lineage kept) as the bronze layer."""
    audit = Audit(wh, ctx.run_id, BRONZE, ctx.clock)
    rows = []
    for t in TABLES:
        if t not in raw:
            continue
        with audit.step(t) as counts:
            wh.write(BRONZE, t, raw[t])
            n = wh.read(BRONZE, t).count()
            counts.update(read=n, transformed=n, discarded=0, inserted=n)
            rows.append((t, n))
    return wh.spark.createDataFrame(rows, "table_name string, rows long")


def bronze_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(BRONZE, t) for t in TABLES if wh.exists(BRONZE, t)}


def _save_baselines(wh: Warehouse) -> None:
    if not wh.exists("meta", "baseline_checksums"):
        wh.write("meta", "baseline_checksums", materialize(table_checksum(silver_tables(wh))))
    if not wh.exists("meta", "baseline_totals"):
        aggs = aggregate_tables(wh)
        wh.write("meta", "baseline_totals", materialize(control_totals(aggs, None).drop("matches")))


class ValidationError(RuntimeError):
    """A warehouse that must not be published or served as it is."""


class IntegrityError(ValidationError):
    """Integrity checks that failed, with the number of failures of each."""

    def __init__(self, failures: dict[str, int]):
        super().__init__("integrity checks failed; " + "; ".join(f"{name}: {n}" for name, n in failures.items()))
        self.failures = failures


def check_stored(wh: Warehouse, years: tuple[int, int] | None = None) -> DataFrame:
    """The integrity checks on the stored silver and gold tables.  ``years`` are the event
    fact's declared years, by default those that the silver dates span."""
    silver = silver_tables(wh)
    return run_checks(silver, gold_business_tables(wh), years or declared_years(G.date_span(silver).first()))


def require_integrity(wh: Warehouse, years: tuple[int, int] | None = None) -> None:
    """Raise if any integrity check fails on the stored silver and gold tables."""
    if not wh.exists(GOLD, "fact_event"):
        return
    failed = {r["check_name"]: r["failures"] for r in check_stored(wh, years).where("failures > 0").collect()}
    if failed:
        raise IntegrityError(failed)


def publish(candidate: Candidate, ctx: RunContext, years: tuple[int, int] | None = None) -> None:
    """Check a candidate and make all its tables current at once.  If a check fails, the
    audit records the failed step and readers keep the state published before."""
    with Audit(candidate, ctx.run_id, "publish", ctx.clock).step("warehouse"):
        require_integrity(candidate, years)
        candidate.publish()


def require_valid(report: DataFrame, latencies: dict[str, float]) -> None:
    """Raise if a row of the validation report failed or a serving query was slow."""
    failed = [r["check_name"] for r in report.where("not passed").collect()]
    slow = [f"{name} took {seconds:.1f} s" for name, seconds in latencies.items() if seconds > LATENCY_LIMIT]
    if failed or slow:
        raise ValidationError("; ".join(failed + slow))


def full_warehouse_load(wh: Warehouse, raw: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    """Land, clean, load gold and refresh aggregates under one run id; report
    the finishing audit record of every step (dim_date excluded).

    Readers see the tables as they were until all steps are done and every integrity
    check has passed; a load that fails changes none of them."""
    load = wh.candidate()
    land_tables(load, raw, ctx)
    silver_load(load, bronze_tables(load), ctx)
    gold_load(load, ctx)
    refresh_aggregates(load, ctx)
    _save_baselines(load)
    publish(load, ctx)
    return load_report(wh, ctx.run_id)


#: Business keys of the stored tables that a delivery can change.
STORED_KEYS = {f"{SILVER}.{t}": list(e.keys) for t, e in ENTITIES.items()} | {f"{GOLD}.dim_date": ["date_key"]} | {
    f"{GOLD}.{t}": list(keys) for t, (keys, _) in (G.DIMENSIONS | G.FACTS).items()
}


def compare_states(before: Warehouse, after: Warehouse) -> DataFrame:
    """Per stored table, how many business keys are new, changed and as before.  Only keys
    and row hashes are joined; a table's own surrogate key does not count as a change."""
    parts = []
    for name, keys in STORED_KEYS.items():
        layer, table = name.split(".")
        own_key = (G.DIMENSIONS | G.FACTS).get(table, (None, None))[1]
        new, old = after.read(layer, table), before.read(layer, table)
        if new is None:
            continue
        compared = [c for c in new.columns if c not in (*keys, own_key, "year")]
        old = new.limit(0) if old is None else old
        hashed = lambda df, name: df.select(*keys, row_hash(compared).alias(name))
        joined = hashed(new, "new").join(hashed(old, "old"), keys, "left")
        count = lambda condition: F.count_if(condition).cast("long")
        parts.append(joined.select(F.lit(name).alias("table_name"), "new", "old").groupBy("table_name").agg(
            F.count(F.lit(1)).alias("rows_after"),
            count(F.col("old").isNull()).alias("inserted"),
            count(F.col("old") != F.col("new")).alias("updated"),
            count(F.col("old") == F.col("new")).alias("unchanged"),
        ))
    return reduce(DataFrame.unionByName, parts)


def load_delivery(wh: Warehouse, raw: dict[str, DataFrame], ctx: RunContext) -> DataFrame:
    """Load a newer full delivery into a warehouse and report what it changed, by table.

    Rows are upserted by business key, surrogate keys keep their values, and rows that an
    earlier load rejected for a missing parent enter once the parent is there."""
    before = wh.candidate()
    full_warehouse_load(wh, raw, ctx)
    return compare_states(before, wh)


def load_report(wh: Warehouse, run_id: str) -> DataFrame:
    audit = audit_records(wh).where((F.col("run_id") == run_id) & F.col("layer").isin(BRONZE, SILVER, GOLD) & (F.col("table_name") != "dim_date"))
    return audit.select(
        F.when(F.col("table_name").startswith("agg_") | F.col("table_name").startswith("dim_") | F.col("table_name").startswith("fact_"), F.lit("gold"))
        .otherwise(F.col("layer"))
        .alias("layer"),
        "table_name",
        "rows_read",
        "rows_inserted",
        "status",
    )


# -- rollback and expansion -----------------------------------------------------

SILVER_CHILDREN_FIRST = ["game_events", "appearances", "player_valuations", "games"]


def rollback_synthetic(wh: Warehouse, ctx: RunContext, refresh: bool = True) -> DataFrame:
    """Delete synthetic rows from the gold facts and the game dimension, then
    from silver, children first; refresh the aggregates; report removals."""
    audit = Audit(wh, ctx.run_id, "rollback", ctx.clock)
    removed = []
    for fact in FACT_ORDER:
        stored = wh.read(GOLD, fact)
        if stored is None:
            removed.append((f"gold.{fact}", 0))
            continue
        years = [r["year"] for r in stored.where(F.col("is_synthetic")).select("year").distinct().collect()]
        n = stored.where(F.col("is_synthetic")).count()
        if years:
            wh.write_years(GOLD, fact, stored.where(~F.col("is_synthetic")), years)
        removed.append((f"gold.{fact}", n))
    dim_game = wh.read(GOLD, "dim_game")
    n = 0 if dim_game is None else dim_game.where(F.col("is_synthetic")).count()
    if n:
        wh.write(GOLD, "dim_game", dim_game.where(~F.col("is_synthetic")))
    removed.append(("gold.dim_game", n))
    for t in SILVER_CHILDREN_FIRST:
        df = wh.read(SILVER, t)
        n = 0 if df is None else df.where(F.col("origin") == SYNTHETIC).count()
        if n:
            wh.write(SILVER, t, df.where(F.col("origin").isNull() | (F.col("origin") != SYNTHETIC)))
        removed.append((f"silver.{t}", n))
    with audit.step("synthetic rows") as counts:
        total = sum(r[1] for r in removed)
        counts.update(read=total, transformed=0, discarded=total, inserted=0)
    if refresh and wh.exists(GOLD, "dim_game"):
        refresh_aggregates(wh, ctx)
    return wh.spark.createDataFrame(removed, "table_name string, removed long")


def expand_warehouse(wh: Warehouse, ctx: RunContext, targets: X.Targets | None = None, batch_id: str | None = None) -> DataFrame:
    """Roll back earlier synthetic rows, add clones sized by the plan, load
    gold, refresh aggregates, and report real, synthetic and total rows.  Readers
    see the expanded tables once all of them have passed the integrity checks."""
    wh = wh.candidate()
    rollback_synthetic(wh, ctx, refresh=False)
    batch_id = batch_id or X.new_batch_id()
    silver = silver_tables(wh)
    counts = X.real_counts(silver)
    targets = targets or X.default_targets(counts)
    templates = materialize(X.rank_templates(silver["games"], silver["game_events"]))
    plan = materialize(X.plan_expansion(silver, templates, targets))
    clones = {
        "games": X.clone_games(silver["games"], templates, plan, batch_id),
        "game_events": X.clone_events(silver["game_events"], silver["games"], templates, plan, batch_id),
        "appearances": X.clone_appearances(silver["appearances"], silver["games"], templates, plan, batch_id),
        "player_valuations": X.densify_valuations(silver["player_valuations"], plan, batch_id),
    }
    audit = Audit(wh, ctx.run_id, "expand", ctx.clock)
    for t in ["games", "game_events", "appearances", "player_valuations"]:
        with audit.step(t) as c:
            cols = ENTITIES[t].columns
            wh.write(SILVER, t, silver[t].select(*cols).unionByName(clones[t].select(*cols)))
            n = wh.read(SILVER, t).where(F.col("synthetic_batch") == batch_id).count()
            c.update(read=n, transformed=n, discarded=0, inserted=n)
    gold_load(wh, ctx)
    refresh_aggregates(wh, ctx)
    after = silver_tables(wh)
    publish(wh, ctx)
    report = volume_report(after, targets.target_total)
    return report.select(
        F.when(F.col("table_name") == "TOTAL", F.lit("total")).otherwise(F.col("table_name")).alias("table_name"),
        "real",
        "synthetic",
        "total",
        "met",
    )


# -- validation -------------------------------------------------------------------

def validate_warehouse(wh: Warehouse, targets: X.Targets | None = None) -> tuple[DataFrame, dict[str, float], DataFrame]:
    """Volume, checksums against the first-load baseline, aggregate control
    totals and the 39 integrity checks, one row per check with ``passed``.

    Also returns the latency of each serving query (seconds) and the table
    footprints."""
    spark = wh.spark
    silver = silver_tables(wh)
    gold = gold_business_tables(wh)
    aggs = aggregate_tables(wh)
    counts = X.real_counts(silver)
    real_target = targets or X.default_targets(counts)
    vol = volume_report(silver, real_target.target_total).where(F.col("table_name") == "TOTAL").first()
    rows = [("volume", 0 if vol["met"] else 1)]
    base = wh.read("meta", "baseline_checksums")
    current = table_checksum(silver)
    if base is not None:
        j = current.join(base.select("table_name", F.col("rows").alias("__r"), F.col("checksum").alias("__c")), "table_name", "left")
        for r in j.collect():
            same = r["rows"] == r["__r"] and r["checksum"] == r["__c"]
            rows.append((f"checksum {r['table_name']}", 0 if same else 1))
    totals = control_totals(aggs, wh.read("meta", "baseline_totals"))
    for r in totals.groupBy("aggregate").agg(F.count_if(~F.coalesce(F.col("matches"), F.lit(False))).alias("bad")).collect():
        rows.append((f"totals {r['aggregate']}", int(r["bad"])))
    span = declared_years(G.date_span(silver).first())
    checks = run_checks(silver, gold, span)
    rows.extend((r["check_name"], r["failures"]) for r in checks.collect())
    report = spark.createDataFrame([(n, int(f), int(f) == 0) for n, f in rows], "check_name string, failures long, passed boolean")
    latencies = time_queries(serving_queries(serving_tables(wh)))
    footprint = warehouse_footprint(wh)
    return report, latencies, footprint


def serving_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The stored tables the serving queries read."""
    aggs = aggregate_tables(wh)
    names = ["agg_player_season", "agg_club_season", "agg_referee_discipline", "agg_home_away"]
    return {name: aggs[name] for name in names} | {
        "fact_event": wh.read(GOLD, "fact_event"),
        "event_counts": wh.read(GOLD, SERVING_EVENT_COUNTS),
        "dim_competition": wh.read(GOLD, "dim_competition").drop("competition_key"),
    }


def serving_queries(t: dict[str, DataFrame]) -> dict[str, object]:
    return {
        "top_scorers": lambda: serving.top_scorers(t["agg_player_season"]),
        "latest_standings": lambda: serving.latest_standings(t["agg_club_season"]),
        "events_per_band": lambda: serving.events_per_band(t["fact_event"]),
        "strictest_referees": lambda: serving.strictest_referees(t["agg_referee_discipline"]),
        "home_away_page": lambda: serving.home_away_page(t["agg_home_away"]),
        "events_per_competition": lambda: serving.events_per_competition(t["fact_event"], t["dim_competition"]),
    }


def preaggregated_queries(t: dict[str, DataFrame]) -> dict[str, object]:
    """The two serving queries that count events, from the stored event counts."""
    return {
        "events_per_band_from_counts": lambda: serving.events_per_band_from_counts(t["event_counts"]),
        "events_per_competition_from_counts": lambda: serving.events_per_competition_from_counts(t["event_counts"], t["dim_competition"]),
    }


def time_queries(queries: dict[str, object]) -> dict[str, float]:
    """Wall-clock seconds of each query, including the fetch."""
    out = {}
    for name, q in queries.items():
        t0 = time.perf_counter()
        q().collect()
        out[name] = time.perf_counter() - t0
    return out


def warehouse_footprint(wh: Warehouse) -> DataFrame:
    tables = {f"{layer}.{name}": wh.current_paths(layer, name) for layer, name in wh.stored_tables() if layer in (BRONZE, SILVER, GOLD) and name != SERVING_EVENT_COUNTS}
    return table_footprint(wh.spark, tables)
