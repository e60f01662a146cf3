"""Warehouse validation: integrity checks standing in for keys and constraints,
volume against a target, order-independent checksums, aggregate control
totals, audit reconciliation and table footprints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import year_of_key
from touchline.functions.hashing import md5_prefix_uint32, row_text
from touchline.operators.checks import duplicate_keys, orphans, outside, row_checks, union_checks
from touchline.plans.silver import ENTITIES, ORDER, REAL, SYNTHETIC

PROVENANCE_TABLES = ["games", "appearances", "game_events", "player_valuations"]


def check_orphans(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """19 foreign-key checks: 12 silver and 7 gold relations."""
    s, g = silver, gold
    specs = [
        ("silver.clubs->competitions", s["clubs"], "domestic_competition_id", s["competitions"], "competition_id"),
        ("silver.players->clubs", s["players"], "current_club_id", s["clubs"], "club_id"),
        ("silver.games->competitions", s["games"], "competition_id", s["competitions"], "competition_id"),
        ("silver.games->clubs(home)", s["games"], "home_club_id", s["clubs"], "club_id"),
        ("silver.games->clubs(away)", s["games"], "away_club_id", s["clubs"], "club_id"),
        ("silver.appearances->games", s["appearances"], "game_id", s["games"], "game_id"),
        ("silver.appearances->players", s["appearances"], "player_id", s["players"], "player_id"),
        ("silver.appearances->clubs", s["appearances"], "player_club_id", s["clubs"], "club_id"),
        ("silver.game_events->games", s["game_events"], "game_id", s["games"], "game_id"),
        ("silver.game_events->clubs", s["game_events"], "club_id", s["clubs"], "club_id"),
        ("silver.game_events->players", s["game_events"], "player_id", s["players"], "player_id"),
        ("silver.player_valuations->players", s["player_valuations"], "player_id", s["players"], "player_id"),
        ("gold.fact_event->dim_game", g["fact_event"], "game_id", g["dim_game"], "game_id"),
        ("gold.fact_event->dim_club", g["fact_event"], "club_id", g["dim_club"], "club_id"),
        ("gold.fact_event->dim_event_type", g["fact_event"], "event_type", g["dim_event_type"], "event_type"),
        ("gold.fact_performance->dim_game", g["fact_performance"], "game_id", g["dim_game"], "game_id"),
        ("gold.fact_performance->dim_player", g["fact_performance"], "player_id", g["dim_player"], "player_id"),
        ("gold.fact_performance->dim_club", g["fact_performance"], "club_id", g["dim_club"], "club_id"),
        ("gold.fact_valuation->dim_player", g["fact_valuation"], "player_id", g["dim_player"], "player_id"),
    ]
    return union_checks([orphans(c, ck, p, pk, f"orphans {name}") for name, c, ck, p, pk in specs])


def check_duplicates(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    """Business keys seen more than once, for nine tables."""
    specs = [
        ("silver.games", silver["games"], ["game_id"]),
        ("silver.appearances", silver["appearances"], ["appearance_id"]),
        ("silver.game_events", silver["game_events"], ["game_event_id"]),
        ("silver.player_valuations", silver["player_valuations"], ["player_id", "valuation_date"]),
        ("gold.dim_game", gold["dim_game"], ["game_id"]),
        ("gold.fact_event", gold["fact_event"], ["game_event_id"]),
        ("gold.fact_performance", gold["fact_performance"], ["appearance_id"]),
        ("gold.fact_valuation", gold["fact_valuation"], ["player_id", "date_key"]),
        ("gold.dim_player", gold["dim_player"], ["player_id"]),
    ]
    return union_checks([duplicate_keys(df, keys, f"dups {name}") for name, df, keys in specs])


def check_not_null(silver: dict[str, DataFrame]) -> DataFrame:
    specs = [("games", "game_date"), ("appearances", "game_date"), ("game_events", "game_date"), ("player_valuations", "valuation_date")]
    return union_checks([row_checks(silver[t], {f"nulls silver.{t}.{c}": F.col(c).isNull()}) for t, c in specs])


def check_range(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    a = silver["appearances"]
    metrics = reduce(lambda x, y: x | y, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in ["goals", "assists", "yellow_cards", "red_cards"]])
    return union_checks(
        [
            row_checks(silver["game_events"], {"range silver.game_events.minute": outside(F.col("minute"), 0, 130)}),
            row_checks(a, {"range silver.appearances.minutes_played": outside(F.col("minutes_played"), 0, 130), "range silver.appearances.metrics": metrics}),
            row_checks(gold["fact_event"], {"range gold.fact_event.band": outside(F.col("band"), 0, 6)}),
        ]
    )


def check_provenance(silver: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t in PROVENANCE_TABLES:
        origin = F.col("origin")
        parts.append(
            row_checks(
                silver[t],
                {
                    f"invalid silver.{t}.origin": origin.isNull() | ~origin.isin(REAL, SYNTHETIC),
                    f"batch silver.{t}": (origin == SYNTHETIC) & F.col("synthetic_batch").isNull(),
                },
            )
        )
    return union_checks(parts)


def declared_years(span_row) -> tuple[int, int] | None:
    if span_row is None or span_row["min_date"] is None:
        return None
    return span_row["min_date"].year, span_row["max_date"].year


def check_partition_coverage(fact_event: DataFrame, years: tuple[int, int] | None) -> DataFrame:
    """Event-fact rows whose year lies in no declared yearly partition."""
    y = year_of_key("date_key")
    if years is None:
        cond = F.lit(True)
    else:
        cond = y.isNull() | ~y.between(years[0], years[1])
    return row_checks(fact_event, {"gold.fact_event default partition rows": cond})


def run_checks(silver: dict[str, DataFrame], gold: dict[str, DataFrame], years: tuple[int, int] | None) -> DataFrame:
    """All 39 checks sorted by name, with ``passed`` true when every one is 0."""
    ranges = check_range(silver, gold).where(F.col("check_name").isin("range silver.game_events.minute", "range silver.appearances.minutes_played"))
    provenance = check_provenance(silver).where(F.col("check_name").startswith("invalid "))
    checks = union_checks(
        [
            check_orphans(silver, gold),
            check_duplicates(silver, gold),
            check_not_null(silver),
            ranges,
            provenance,
            check_partition_coverage(gold["fact_event"], years),
        ]
    )
    # 39 rows: collecting them to order them and decide the gate is bounded.
    rows = sorted(checks.collect(), key=lambda r: r["check_name"])
    passed = all(r["failures"] == 0 for r in rows)
    spark = checks.sparkSession
    return spark.createDataFrame([(r["check_name"], r["failures"], passed) for r in rows], "check_name string, failures long, passed boolean")


def volume_report(silver: dict[str, DataFrame], target_total: int | None) -> DataFrame:
    """Real, synthetic and total rows per silver table and a TOTAL row."""
    parts = []
    for t in ORDER:
        df = silver[t]
        if ENTITIES[t].provenance:
            real = F.count_if(F.col("origin") == REAL)
            syn = F.count_if(F.col("origin") == SYNTHETIC)
        else:
            real = F.count(F.lit(1))
            syn = F.lit(0)
        parts.append(df.agg(real.cast("long").alias("real"), syn.cast("long").alias("synthetic"), F.count(F.lit(1)).cast("long").alias("total")).select(F.lit(t).alias("table_name"), "*"))
    per_table = union_checks(parts)
    total = per_table.agg(F.sum("real").cast("long").alias("real"), F.sum("synthetic").cast("long").alias("synthetic"), F.sum("total").cast("long").alias("total"))
    met = (F.col("total") >= F.lit(target_total)) if target_total is not None else F.lit(None).cast("boolean")
    total = total.select(F.lit("TOTAL").alias("table_name"), "real", "synthetic", "total", met.alias("met"))
    return per_table.withColumn("met", F.lit(None).cast("boolean")).unionByName(total)


def table_checksum(silver: dict[str, DataFrame]) -> DataFrame:
    """Row count and sum of row hashes of each silver table's real rows."""
    parts = []
    for t in ORDER:
        e = ENTITIES[t]
        df = silver[t]
        if e.provenance:
            df = df.where(F.col("origin") == REAL)
        cols = [c for c in e.columns if c not in ("origin", "synthetic_batch")]
        h = md5_prefix_uint32(row_text([F.col(c) for c in cols]))
        parts.append(
            df.agg(F.count(F.lit(1)).cast("long").alias("rows"), F.coalesce(F.sum(h), F.lit(0)).cast("long").alias("checksum")).select(F.lit(t).alias("table_name"), "rows", "checksum")
        )
    return union_checks(parts)


CONTROL_MEASURES = {
    "agg_player_season": ["games", "goals", "assists", "minutes"],
    "agg_club_season": ["games", "goals_for", "goals_against", "points", "squad_value"],
    "agg_event_bands": ["rows", "events"],
    "agg_referee_discipline": ["games", "yellows", "reds", "minutes"],
    "agg_home_away": ["rows", "games", "home_wins", "draws", "away_wins"],
}


def control_values(aggregates: dict[str, DataFrame]) -> DataFrame:
    """Counts and column sums of each stored aggregate."""
    parts = []
    for name, measures in CONTROL_MEASURES.items():
        df = aggregates[name]
        exprs = [
            (F.count(F.lit(1)) if m == "rows" else F.sum(m)).cast("decimal(38,2)").alias(m)
            for m in measures
        ]
        agg = df.agg(*exprs)
        stacked = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
        parts.append(agg.select(F.lit(name).alias("aggregate"), stacked))
    return union_checks(parts)


def control_totals(aggregates: dict[str, DataFrame], baseline: DataFrame | None) -> DataFrame:
    """Control values compared exactly with a baseline (NULL equals NULL)."""
    current = control_values(aggregates)
    if baseline is None:
        return current.withColumn("matches", F.lit(None).cast("boolean"))
    b = baseline.select("aggregate", "measure", F.col("value").alias("__base"))
    j = current.join(b, ["aggregate", "measure"], "left")
    return j.select("aggregate", "measure", "value", F.col("value").eqNullSafe(F.col("__base")).alias("matches"))


def reconcile_audit(audit: DataFrame, landed_counts: DataFrame) -> DataFrame:
    """Latest OK audit record per bronze and silver table against actual counts.

    ``landed_counts`` holds (table_name, rows) of the landed bronze tables."""
    ok = audit.where((F.col("status") == "OK") & F.col("layer").isin("bronze", "silver"))
    latest = ok.groupBy("layer", "table_name").agg(F.max_by(F.struct("rows_read", "rows_discarded", "rows_inserted"), "audit_id").alias("r"))
    j = latest.join(landed_counts.select("table_name", F.col("rows").alias("__landed")), "table_name", "left")
    expected = F.when(F.col("layer") == "bronze", F.col("r.rows_inserted")).otherwise(F.col("r.rows_read"))
    actual = F.when(F.col("layer") == "bronze", F.col("__landed")).otherwise(F.col("r.rows_discarded") + F.col("r.rows_inserted"))
    return j.select(
        "layer",
        "table_name",
        expected.cast("long").alias("expected"),
        actual.cast("long").alias("actual"),
        F.coalesce(expected == actual, F.lit(False)).alias("ok"),
    )


def table_footprint(spark: SparkSession, tables: dict[str, list[str]]) -> DataFrame:
    """Rows, files and bytes per stored table (partitions rolled up), largest
    first.  ``tables`` maps a table name to the data folders of its current
    version."""
    parts = []
    for name, paths in tables.items():
        if not paths:
            continue
        df = spark.read.parquet(*paths).select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        per_file = df.groupBy("f", "s").agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_file.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).cast("long").alias("files"),
                F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("bytes"),
            ).select(F.lit(name).alias("table_name"), "rows", "files", "bytes")
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, rows long, files long, bytes long")
    return union_checks(parts).orderBy(F.col("bytes").desc(), F.col("table_name"))
