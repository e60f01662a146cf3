"""Named jobs over a folder of landed raw tables.

Every job takes a Spark session and the folder holding the seven landed raw
tables (``{folder}/{table}.parquet``) and returns a DataFrame.  Read-only jobs
compose lazy plans from the raw tables; jobs that maintain a warehouse build
one in a fresh folder under the session's ``spark.checkpoint.dir`` (shared
storage on a cluster) and report on it.
"""

from __future__ import annotations

import uuid
from functools import cache, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import aggregates as A
from touchline.plans import analytics as D
from touchline.plans import careers
from touchline.plans import expansion as X
from touchline.plans import gold as G
from touchline.plans import history
from touchline.plans import lifecycle as L
from touchline.plans import matches, profiling, ratings
from touchline.plans import serving as Q
from touchline.plans import validation as V
from touchline.plans.audit import audit_records
from touchline.plans.silver import ENTITIES, build_silver, quality_rows, rejects_from_staged, stage_counts
from touchline.plans.warehouse import (
    FACT_ORDER,
    GOLD,
    RunContext,
    StopRequested,
    aggregate_tables,
    gold_business_tables,
    gold_load,
    materialize,
    refresh_aggregates,
    silver_load,
    silver_tables,
)
from touchline.sources.raw import read_raw_tables
from touchline.sources.store import Warehouse


# -- shared building blocks ------------------------------------------------------

def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    return folder.rstrip("/")


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """A new, empty warehouse in the shared folder."""
    return Warehouse(spark, f"{shared_folder(spark)}/touchline-warehouse-{uuid.uuid4().hex}")


@cache
def _loaded(spark: SparkSession, folder: str) -> Warehouse:
    wh = scratch_warehouse(spark)
    L.full_warehouse_load(wh, read_raw_tables(spark, folder), RunContext())
    return wh


def loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse that holds one full load of the raw tables.  Jobs that only read it
    share it within a session; changes stay in the candidate that is returned."""
    return _loaded(spark, folder).candidate()


def _reused(df: DataFrame) -> DataFrame:
    """A cleaned table read by several children and gold builders: kept after
    its first computation (memory, spilling to disk), recomputed from lineage
    if an executor is lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class Pipeline:
    """Lazy silver, gold and aggregate plans over one folder of raw tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.raw = read_raw_tables(spark, folder)
        self.silver_build = build_silver(self.raw, materialize=_reused)
        self.silver = self.silver_build.clean
        self.gold = G.build_gold(self.silver)
        self.aggregates = A.build_aggregates(self.gold)


def _pipeline(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline(spark, folder)


def _silver_only(spark: SparkSession, folder: str):
    return build_silver(read_raw_tables(spark, folder), materialize=_reused)


# -- silver ---------------------------------------------------------------------

def _clean(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _silver_only(spark, folder).clean[table].select(*ENTITIES[table].columns)

    job.__name__ = f"clean_{table}"
    job.__doc__ = f"Silver {table}: typed, rule-checked, one row per key (last arrival wins)."
    return job


clean_competitions = _clean("competitions")
clean_clubs = _clean("clubs")
clean_players = _clean("players")
clean_games = _clean("games")
clean_appearances = _clean("appearances")
clean_game_events = _clean("game_events")
clean_player_valuations = _clean("player_valuations")


def reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row that fails a cleaning rule, with its first failing rule."""
    b = _silver_only(spark, folder)
    parts = [rejects_from_staged(t, s) for t, s in b.staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Exact copies of a raw row share its _row_id and are one reject.
    return out.dropDuplicates(["table_name", "source_row_id"])


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates, unparseable numeric cells and nulled optional keys per table."""
    b = _silver_only(spark, folder)
    parts = [quality_rows(stage_counts(t, s)) for t, s in b.staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all seven raw tables into an empty silver layer; per-table counts."""
    wh = scratch_warehouse(spark)
    return silver_load(wh, read_raw_tables(spark, folder), RunContext())


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """The silver audit records of one load run."""
    wh = scratch_warehouse(spark)
    ctx = RunContext()
    silver_load(wh, read_raw_tables(spark, folder), ctx)
    a = audit_records(wh).where((F.col("layer") == "silver") & (F.col("run_id") == ctx.run_id))
    return a.select(
        "run_id", "layer", "table_name", "rows_read", "rows_transformed", "rows_discarded", "rows_inserted", "status",
        F.col("started_at").cast("timestamp").alias("started_at"), F.col("finished_at").cast("timestamp").alias("finished_at"),
    )


# -- gold -------------------------------------------------------------------------

def date_span(spark: SparkSession, folder: str) -> DataFrame:
    return G.date_span(_silver_only(spark, folder).clean)


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return G.build_dim_date(G.date_span(_silver_only(spark, folder).clean))


def _dimension(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        p = _pipeline(spark, folder)
        return G.with_fresh_keys(table, p.gold[table])

    job.__name__ = table
    job.__doc__ = f"The {table} dimension with surrogate keys."
    return job


dim_competition = _dimension("dim_competition")
dim_club = _dimension("dim_club")
dim_player = _dimension("dim_player")
dim_referee = _dimension("dim_referee")
dim_event_type = _dimension("dim_event_type")
dim_game = _dimension("dim_game")
fact_event = _dimension("fact_event")
fact_performance = _dimension("fact_performance")
fact_valuation = _dimension("fact_valuation")


def gold_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silver load then gold load into a fresh warehouse; rows per gold table."""
    wh = scratch_warehouse(spark)
    ctx = RunContext()
    silver_load(wh, read_raw_tables(spark, folder), ctx)
    return gold_load(wh, ctx)


def load_facts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per fact and calendar year as stored after a gold load."""
    wh = scratch_warehouse(spark)
    ctx = RunContext()
    silver_load(wh, read_raw_tables(spark, folder), ctx)
    gold_load(wh, ctx)
    parts = []
    for fact in FACT_ORDER:
        stored = wh.read(GOLD, fact)
        if stored is not None:
            parts.append(stored.groupBy("year").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(fact).alias("fact"), F.col("year").cast("int"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_aggregates_job(spark: SparkSession, folder: str) -> DataFrame:
    wh = scratch_warehouse(spark)
    ctx = RunContext()
    silver_load(wh, read_raw_tables(spark, folder), ctx)
    gold_load(wh, ctx)
    return refresh_aggregates(wh, ctx)


def full_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land, clean, load and aggregate into a fresh warehouse; the audit of every step."""
    wh = scratch_warehouse(spark)
    return L.full_warehouse_load(wh, read_raw_tables(spark, folder), RunContext())


def resume_load_after_stop(spark: SparkSession, folder: str, stop_after: int = 3) -> DataFrame:
    """Stop a gold load after ``stop_after`` yearly fact batches, rerun it, and
    compare every gold table with an uninterrupted load (keys resolved)."""
    raw = read_raw_tables(spark, folder)
    ref, wh = scratch_warehouse(spark), scratch_warehouse(spark)
    silver_load(ref, raw, RunContext())
    gold_load(ref, RunContext())
    silver_load(wh, raw, RunContext())
    try:
        gold_load(wh, RunContext(stop_after_fact_batches=stop_after))
    except StopRequested:
        pass
    gold_load(wh, RunContext())
    rows = []
    for table in ["dim_date", "dim_competition", "dim_club", "dim_player", "dim_referee", "dim_event_type", "dim_game", *FACT_ORDER]:
        a = wh.read(GOLD, table).drop("year")
        b = ref.read(GOLD, table).drop("year")
        key = (G.DIMENSIONS.get(table) or G.FACTS.get(table) or (None, None))[1]
        cols = [c for c in a.columns if c != key]
        diff = a.select(*cols).exceptAll(b.select(*cols)).union(b.select(*cols).exceptAll(a.select(*cols)))
        rows.append((table, a.count(), diff.isEmpty()))
    return spark.createDataFrame(rows, "table_name string, rows long, same boolean")


# -- aggregates and serving queries ------------------------------------------------------

def _aggregate(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _pipeline(spark, folder).aggregates[name]

    job.__name__ = name
    job.__doc__ = f"The {name} aggregate over real rows."
    return job


agg_player_season = _aggregate("agg_player_season")
agg_club_season = _aggregate("agg_club_season")
agg_event_bands = _aggregate("agg_event_bands")
agg_referee_discipline = _aggregate("agg_referee_discipline")
agg_home_away = _aggregate("agg_home_away")


def club_points(spark: SparkSession, folder: str) -> DataFrame:
    return A.club_points(_pipeline(spark, folder).gold["dim_game"])


def squad_value(spark: SparkSession, folder: str) -> DataFrame:
    return A.squad_value(_pipeline(spark, folder).gold["fact_valuation"])


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return Q.top_scorers(_pipeline(spark, folder).aggregates["agg_player_season"])


def latest_standings(spark: SparkSession, folder: str) -> DataFrame:
    return Q.latest_standings(_pipeline(spark, folder).aggregates["agg_club_season"])


def events_per_band(spark: SparkSession, folder: str) -> DataFrame:
    return Q.events_per_band(_pipeline(spark, folder).gold["fact_event"])


def strictest_referees(spark: SparkSession, folder: str) -> DataFrame:
    return Q.strictest_referees(_pipeline(spark, folder).aggregates["agg_referee_discipline"])


def home_away_page(spark: SparkSession, folder: str) -> DataFrame:
    return Q.home_away_page(_pipeline(spark, folder).aggregates["agg_home_away"])


def events_per_competition(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return Q.events_per_competition(p.gold["fact_event"], p.gold["dim_competition"])


def player_rates(spark: SparkSession, folder: str) -> DataFrame:
    return D.player_rates(_pipeline(spark, folder).aggregates["agg_player_season"])


def league_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return D.league_leaders(_pipeline(spark, folder).aggregates["agg_player_season"])


def position_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    p.silver["appearances"].unpersist()  # read once here, so storing it would only cost time
    return D.position_profile(p.gold["fact_performance"], p.gold["dim_player"])


def player_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.player_trend(_pipeline(spark, folder).gold["fact_performance"])


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return D.league_table(p.aggregates["agg_club_season"], p.gold["dim_game"], p.gold["fact_valuation"])


def value_points_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return D.value_points_correlation(_pipeline(spark, folder).aggregates["agg_club_season"])


def event_band_share(spark: SparkSession, folder: str) -> DataFrame:
    return D.event_band_share(_pipeline(spark, folder).gold["fact_event"])


def scout_under_23(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return D.scout_under_23(p.gold["dim_player"], p.gold["fact_performance"], p.gold["fact_valuation"])


def home_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return D.home_advantage(_pipeline(spark, folder).aggregates["agg_home_away"])


def season_kpis(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return D.season_kpis(p.gold["dim_game"], p.gold["dim_competition"], p.gold["dim_club"], p.gold["fact_valuation"])


def club_form(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every club from its last five games, after each game."""
    return matches.club_form(_pipeline(spark, folder).gold["dim_game"])


def referee_home_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Home wins under each referee against what is usual in the same competitions."""
    return matches.referee_home_bias(_pipeline(spark, folder).gold["dim_game"])


def lineup_value(spark: SparkSession, folder: str) -> DataFrame:
    """Market value of both sides' players in each game, and whether the dearer won."""
    gold = _pipeline(spark, folder).gold
    return matches.lineup_value(gold["dim_game"], gold["fact_performance"], gold["fact_valuation"])


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's goals by score, events and player figures."""
    gold = _pipeline(spark, folder).gold
    return matches.score_reconciliation(gold["dim_game"], gold["fact_event"], gold["fact_performance"])


def player_club_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's spells at clubs with appearances, goals and minutes."""
    return careers.player_club_spells(_pipeline(spark, folder).gold["fact_performance"])


def valuation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each player's market value from one valuation to the next."""
    return careers.valuation_trend(_pipeline(spark, folder).gold["fact_valuation"])


def player_plus_minus(spark: SparkSession, folder: str) -> DataFrame:
    """Goals for and against each player's side while they were on the pitch."""
    p = _pipeline(spark, folder)
    return matches.player_plus_minus(p.gold["dim_game"], p.gold["fact_performance"], p.silver["game_events"])


def transfer_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Players who joined and left each club in a season, and their market value."""
    gold = _pipeline(spark, folder).gold
    return careers.transfer_balance(gold["fact_performance"], gold["fact_valuation"])


def club_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of each club in a season, comparable between leagues."""
    return ratings.club_strength(_pipeline(spark, folder).gold["dim_game"])


def undervalued_players(spark: SparkSession, folder: str) -> DataFrame:
    """Market value of regular players against what is usual for their output."""
    gold = _pipeline(spark, folder).gold
    return ratings.undervalued_players(gold["dim_player"], gold["fact_performance"], gold["fact_valuation"])


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """What every source column of the landed tables holds."""
    return profiling.profile_raw_tables(read_raw_tables(spark, folder))


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stores a history table for competitions, clubs and players, and reports every
    version of their members."""
    raw, wh = read_raw_tables(spark, folder), scratch_warehouse(spark)
    silver = build_silver(raw, materialize=_reused)
    reports = []
    for table in history.HISTORIES:
        wh.write("history", table, history.member_versions(table, silver.staged[table], raw[table]))
        reports.append(history.history_report(table, wh.read("history", table)))
    return reduce(DataFrame.unionByName, reports)


# -- expansion ----------------------------------------------------------------------

def _templates(silver) -> DataFrame:
    return materialize(X.rank_templates(silver["games"], silver["game_events"]))


def rank_templates(spark: SparkSession, folder: str) -> DataFrame:
    return _templates(_silver_only(spark, folder).clean)


def plan_expansion(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver_only(spark, folder).clean
    return X.plan_expansion(s, _templates(s))


def _clones(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        s = _silver_only(spark, folder).clean
        templates = _templates(s)
        plan = materialize(X.plan_expansion(s, templates))
        batch = X.new_batch_id()
        if table == "games":
            return X.clone_games(s["games"], templates, plan, batch)
        if table == "game_events":
            return X.clone_events(s["game_events"], s["games"], templates, plan, batch)
        if table == "appearances":
            return X.clone_appearances(s["appearances"], s["games"], templates, plan, batch)
        return X.densify_valuations(s["player_valuations"], plan, batch)

    return job


clone_games = _clones("games")
clone_events = _clones("game_events")
clone_appearances = _clones("appearances")
densify_valuations = _clones("player_valuations")


def expand_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Full load, then expansion to three times the real rows; volume per table."""
    wh = scratch_warehouse(spark)
    L.full_warehouse_load(wh, read_raw_tables(spark, folder), RunContext())
    return L.expand_warehouse(wh, RunContext())


def rollback_synthetic(spark: SparkSession, folder: str) -> DataFrame:
    """Full load, expansion, then rollback; rows removed per table."""
    wh = scratch_warehouse(spark)
    L.full_warehouse_load(wh, read_raw_tables(spark, folder), RunContext())
    L.expand_warehouse(wh, RunContext())
    return L.rollback_synthetic(wh, RunContext())


# -- validation ---------------------------------------------------------------------

def _stored(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Silver and gold as a full load has stored them."""
    wh = loaded_warehouse(spark, folder)
    return silver_tables(wh), gold_business_tables(wh)


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_orphans(*_stored(spark, folder))


def check_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_duplicates(*_stored(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_not_null(_stored(spark, folder)[0])


def check_range(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_range(*_stored(spark, folder))


def check_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_provenance(_stored(spark, folder)[0])


def check_partition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    silver, gold = _stored(spark, folder)
    return V.check_partition_coverage(gold["fact_event"], V.declared_years(G.date_span(silver).first()))


def run_checks(spark: SparkSession, folder: str) -> DataFrame:
    """All integrity checks on a stored full load."""
    return L.check_stored(loaded_warehouse(spark, folder))


def volume_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver_only(spark, folder).clean
    return V.volume_report(s, X.default_targets(X.real_counts(s)).target_total)


def table_checksum(spark: SparkSession, folder: str) -> DataFrame:
    return V.table_checksum(_silver_only(spark, folder).clean)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Control totals of a fresh full load against its own first-load baseline."""
    wh = loaded_warehouse(spark, folder)
    return V.control_totals(aggregate_tables(wh), wh.read("meta", "baseline_totals"))


def reconcile_audit(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder)
    landed = [(t, wh.read("bronze", t).count()) for t in ENTITIES if wh.exists("bronze", t)]
    counts = spark.createDataFrame(landed, "table_name string, rows long")
    return V.reconcile_audit(audit_records(wh), counts)


def table_footprint(spark: SparkSession, folder: str) -> DataFrame:
    wh = loaded_warehouse(spark, folder)
    return L.warehouse_footprint(wh)


def validate_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report of a fresh full load (only 'volume' fails before expansion)."""
    wh = loaded_warehouse(spark, folder)
    report, _, _ = L.validate_warehouse(wh)
    return report
