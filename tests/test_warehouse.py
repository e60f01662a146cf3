"""Warehouse jobs on the smallest data set: reloads change nothing, a stopped
gold load resumes to the same state, and rollback undoes expansion."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rawrows import base_raw
from touchline.plans import lifecycle as L
from touchline.plans.audit import audit_records
from touchline.plans.validation import table_checksum
from touchline.plans.warehouse import GOLD, RunContext, StopRequested, _merge_fact, gold_load, silver_load, silver_tables
from touchline.sources.raw import read_raw_tables
from touchline.sources.store import Warehouse

GOLD_TABLES = ["dim_date", "dim_competition", "dim_club", "dim_player", "dim_referee", "dim_event_type", "dim_game",
               "fact_event", "fact_performance", "fact_valuation"]


def _snapshot(wh):
    return {t: sorted(tuple(r) for r in wh.read(GOLD, t).drop("year").collect()) for t in GOLD_TABLES}


@pytest.fixture(scope="module")
def loaded(spark, tiny, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    report = L.full_warehouse_load(wh, read_raw_tables(spark, tiny), RunContext())
    return wh, report


def test_full_load_reports_every_step_ok(loaded):
    wh, report = loaded
    rows = report.collect()
    assert {r["status"] for r in rows} == {"OK"}
    assert {r["layer"] for r in rows} == {"bronze", "silver", "gold"}
    assert len(rows) == 7 + 7 + 9 + 5


def test_reload_changes_no_row_and_no_key(spark, tiny, loaded):
    wh, _ = loaded
    before = _snapshot(wh)
    ctx = RunContext()
    silver_load(wh, read_raw_tables(spark, tiny), ctx)
    counts = {r["table_name"]: r["rows"] for r in gold_load(wh, ctx).collect()}
    after = _snapshot(wh)
    assert after == before
    assert counts["fact_event"] == len(before["fact_event"])


def test_validation_fails_only_on_volume_before_expansion(loaded):
    wh, _ = loaded
    report, latencies, footprint = L.validate_warehouse(wh)
    failing = [r["check_name"] for r in report.collect() if not r["passed"]]
    assert failing == ["volume"]
    assert set(latencies) == {"top_scorers", "latest_standings", "events_per_band", "strictest_referees", "home_away_page", "events_per_competition"}
    assert footprint.where(F.col("table_name") == "gold.fact_event").first()["rows"] == wh.read(GOLD, "fact_event").count()


def test_a_defect_is_not_published(loaded):
    wh, _ = loaded
    before = wh.current(GOLD, "fact_performance"), wh.current("silver", "games")
    load, ctx = wh.candidate(), RunContext()
    performances = load.read(GOLD, "fact_performance")
    twice = performances.unionByName(performances.orderBy("appearance_id").limit(3))
    load.write_years(GOLD, "fact_performance", twice, [r["year"] for r in twice.select("year").distinct().collect()])
    load.write("silver", "games", load.read("silver", "games"))
    with pytest.raises(L.IntegrityError) as error:
        L.publish(load, ctx)
    assert error.value.failures == {"dups gold.fact_performance": 3}
    again = Warehouse(wh.spark, wh.root)
    assert (again.current(GOLD, "fact_performance"), again.current("silver", "games")) == before
    assert [r["status"] for r in audit_records(wh).where(F.col("run_id") == ctx.run_id).collect()] == ["ERROR"]


def test_a_candidate_is_published_whole_and_older_readers_keep_their_state(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = lambda n: spark.range(n).withColumn("year", F.lit(2020))
    wh.write("silver", "a", rows(1))
    reader, load = wh.candidate(), wh.candidate()
    load.write("silver", "a", rows(2))
    load.write("silver", "a", rows(3))
    load.write_years(GOLD, "b", rows(4), [2020, 2021])
    load.write_years(GOLD, "c", rows(0), [2020])
    assert wh.read("silver", "a").count() == 1 and not Warehouse(spark, wh.root).exists(GOLD, "b")
    load.publish()
    for state in (wh, Warehouse(spark, wh.root)):
        assert [state.read("silver", "a").count(), state.read(GOLD, "b").count(), state.read(GOLD, "c").count()] == [3, 4, 0]
    assert reader.read("silver", "a").count() == 1


def test_a_second_delivery_updates_the_first(spark, tiny, tmp_path_factory, loaded):
    ref, _ = loaded
    raw = read_raw_tables(spark, tiny)
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("delivery")))
    L.full_warehouse_load(wh, {t: df.where("_row_id % 10 <> 0") for t, df in raw.items()}, RunContext())
    first = wh.candidate()
    report = {r["table_name"]: tuple(r)[1:] for r in L.load_delivery(wh, raw, RunContext()).collect()}
    assert len(report) == 7 + 7 + 3
    for name, keys in L.STORED_KEYS.items():
        layer, table = name.split(".")
        own = [c for c in wh.read(layer, table).columns if c == "year" or c.endswith("_key") and c != "date_key"]
        rows = lambda w: {tuple(r[k] for k in keys): r for r in w.read(layer, table).drop(*own).collect()}
        old, new = rows(first), rows(wh)
        inserted, updated = len(new.keys() - old.keys()), sum(old[k] != new[k] for k in new.keys() & old.keys())
        assert report[name] == (len(new), inserted, updated, len(new) - inserted - updated) and old.keys() <= new.keys(), name
        if layer == "silver" or table.startswith("fact_"):
            assert new == rows(ref), name
    keys = lambda w: {r["game_event_id"]: r["event_key"] for r in w.read(GOLD, "fact_event").collect()}
    assert keys(first).items() <= keys(wh).items()


def test_a_changed_event_rewrites_only_its_years_and_keeps_its_key(loaded):
    wh, _ = loaded
    load = wh.candidate()
    files = lambda: {y: c.path for y, c in load.current(GOLD, "fact_event").items()}
    stored, before = load.read(GOLD, "fact_event").orderBy("game_event_id").first(), files()
    year = stored["year"]
    other = next(y for y in before if y not in (year, 0))
    events = load.read("silver", "game_events")
    this = F.col("game_event_id") == stored["game_event_id"]

    load.write("silver", "game_events", events.withColumn("minute", F.when(this, (F.coalesce("minute", F.lit(0)) + 1) % 90).otherwise(F.col("minute")).cast(events.schema["minute"].dataType)))
    gold_load(load, RunContext())
    after = files()
    assert {y for y in after if after[y] != before[y]} == {year}

    # the event moves to another year, and the load stops after its first commit
    moved = F.when(this, F.make_date(F.lit(other), F.lit(6), F.lit(1))).otherwise(F.col("game_date"))
    load.write("silver", "game_events", events.withColumn("game_date", moved))
    with pytest.raises(StopRequested):
        gold_load(load, RunContext(stop_after_fact_batches=1))
    found = load.read(GOLD, "fact_event").where(this).collect()
    assert [(r["year"], r["event_key"]) for r in found] == [(other, stored["event_key"])]


def test_stopped_gold_load_resumes_to_the_same_state(spark, tiny, tmp_path_factory, loaded):
    ref, _ = loaded
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("resume")))
    silver_load(wh, read_raw_tables(spark, tiny), RunContext())
    with pytest.raises(StopRequested):
        gold_load(wh, RunContext(stop_after_fact_batches=2))
    gold_load(wh, RunContext())
    for t in GOLD_TABLES:
        key = {"dim_date": None}.get(t, "x")
        a = wh.read(GOLD, t).drop("year")
        b = ref.read(GOLD, t).drop("year")
        drop = [c for c in a.columns if c.endswith("_key") and c != "date_key"]
        assert sorted(a.drop(*drop).collect()) == sorted(b.drop(*drop).collect()), t


def test_expand_then_rollback_restores_checksums_and_totals(spark, tiny, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("expand")))
    L.full_warehouse_load(wh, read_raw_tables(spark, tiny), RunContext())
    before = sorted(table_checksum(silver_tables(wh)).collect())
    volume = {r["table_name"]: r for r in L.expand_warehouse(wh, RunContext()).collect()}
    assert volume["total"]["met"] is True and volume["games"]["synthetic"] > 0
    report, _, _ = L.validate_warehouse(wh)
    assert all(r["passed"] for r in report.collect())
    removed = {r["table_name"]: r["removed"] for r in L.rollback_synthetic(wh, RunContext()).collect()}
    assert removed["silver.games"] == volume["games"]["synthetic"]
    assert sorted(table_checksum(silver_tables(wh)).collect()) == before
    report, _, _ = L.validate_warehouse(wh)
    assert [r["check_name"] for r in report.collect() if not r["passed"]] == ["volume"]
    again = {r["table_name"]: r["removed"] for r in L.rollback_synthetic(wh, RunContext()).collect()}
    assert set(again.values()) == {0}


@pytest.mark.parametrize("years", [None, [2020, 2021, None]])
def test_a_write_that_fails_midway_can_be_repeated(spark, tmp_path, years):
    """A made-up row makes the first attempt fail while it writes; a new session of the
    warehouse then writes the same table."""
    root = str(tmp_path)
    good = spark.createDataFrame([(1, 2020), (2, 2021), (3, None)], "id int, year int")
    bad = good.withColumn("id", F.when(F.col("id") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("int"))

    def write(rows):
        wh = Warehouse(spark, root)
        wh.write("silver", "t", rows) if years is None else wh.write_years("gold", "t", rows, years)

    with pytest.raises(Exception, match="stopped"):
        write(bad)
    write(good)
    stored = Warehouse(spark, root).read("silver" if years is None else "gold", "t")
    assert sorted(map(tuple, stored.select("id", "year").collect())) == [(1, 2020), (2, 2021), (3, None)]


def test_a_defect_stops_the_load(loaded):
    wh, _ = loaded
    L.require_integrity(wh)
    events = wh.read(GOLD, "fact_event")
    undated = events.limit(1).withColumn("date_key", F.lit(None).cast(events.schema["date_key"].dataType)).withColumn("year", F.lit(None).cast("int"))
    with pytest.raises(L.ValidationError, match="default partition rows: 1"):
        planted = Warehouse(wh.spark, wh.root)
        planted.write_years(GOLD, "fact_event", undated, [None])
        L.require_integrity(planted)


def test_silver_load_leaves_only_the_warehouse_tables(spark, tmp_path):
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(kept.rglob("part-*"))
    silver_load(Warehouse(spark, str(tmp_path)), base_raw(spark), RunContext())
    assert set(kept.rglob("part-*")) <= before
    assert not list((tmp_path / "_work").iterdir())


def test_a_first_load_computes_each_row_of_a_fact_once(spark, scratch_dir):
    schema = "player_id int, date_key int, club_id int, market_value_eur decimal(14,2), is_synthetic boolean"
    given = [(1, 20200101, 7, None, False), (1, 20210101, 7, None, False), (2, 20210101, None, None, False)]
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    wh = Warehouse(spark, scratch_dir)
    built = spark.createDataFrame(given, schema).mapInArrow(counted, schema)
    assert _merge_fact(wh, "fact_valuation", built, RunContext(), []) == 3
    assert computed.value == 3
    stored = wh.read(GOLD, "fact_valuation").collect()
    assert sorted((r["player_id"], r["date_key"], r["year"]) for r in stored) == [(1, 20200101, 2020), (1, 20210101, 2021), (2, 20210101, 2021)]
    assert len({r["valuation_key"] for r in stored}) == 3
