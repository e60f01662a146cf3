"""Serving queries, aggregates and analytics on small made-up tables, with answers
worked out by hand."""

import datetime as dt
from decimal import Decimal as Dec

import pytest

from touchline.plans import aggregates as A
from touchline.plans import analytics as D
from touchline.plans import gold as G
from touchline.plans import serving as Q
from touchline.plans import validation as V

PLAYED = "game_id int, player_id int, competition_id string, date_key int, goals smallint, assists smallint, yellow_cards smallint, red_cards smallint, minutes_played smallint, is_synthetic boolean"
GAME = "game_id int, season smallint, competition_id string, home_club_id int, away_club_id int, home_goals smallint, away_goals smallint, is_synthetic boolean"
VALUED = "player_id int, date_key int, club_id int, market_value_eur decimal(14,2), is_synthetic boolean"
EVENT = "competition_id string, event_type string, band smallint, date_key int, is_synthetic boolean"


def rows(df):
    return [tuple(r) for r in df.collect()]


def unordered(df):
    return sorted(rows(df), key=str)


def same(df, expected):
    assert unordered(df) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def played(spark):
    return spark.createDataFrame([
        (1, 1, "L1", 20200815, 2, 1, 1, 0, 90, False),
        (2, 1, "L1", 20210701, 1, 0, 0, 1, 45, False),  # a game of season 2020, played in calendar season 2021
        (3, 1, "C1", 20210901, 0, 2, 0, 0, 0, False),
        (4, 1, "L1", 20240101, 4, 0, 0, 0, 90, False),
        (1, 2, "L1", 20200815, 0, 0, 0, 0, 90, False),
        (1, 3, "L1", 20200815, 0, 0, 0, 0, 0, False),
        (1, 3, "L1", 20200815, 9, 9, 9, 9, 90, True),
    ], PLAYED)


@pytest.fixture(scope="module")
def players(spark):
    return spark.createDataFrame([
        (1, "Attack", "Left Winger", dt.date(2000, 12, 31)), (2, "Attack", "Centre-Forward", None), (3, "Goalkeeper", "Goalkeeper", dt.date(2004, 1, 1)),
    ], "player_id int, position string, sub_position string, date_of_birth date")


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame([
        (1, 2020, "L1", 1, 2, 2, 0, False), (2, 2020, "C1", 2, 1, 1, 1, False), (3, 2021, "L1", 1, 2, 0, 3, False), (4, 2020, "L1", 1, 2, 9, 0, True),
    ], GAME)


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([
        (1, 20200801, 1, Dec("10.00"), False), (2, 20210301, 1, Dec("5.01"), False), (3, 20210801, 2, Dec("7.00"), False), (4, 20220801, 2, Dec("9.00"), False),
    ], VALUED)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([
        ("L1", "Goals", 0, 20200815, False), ("L1", "Goals", 0, 20200816, False), ("L1", "Goals", 6, 20210630, False), ("L1", "Goals", 0, 20210701, False),
        ("L2", "Goals", None, 20200815, False), ("L2", "Cards", 0, 20200815, False), ("L2", "Goals", 6, 20200815, True), ("C1", "Goals", None, 20200815, True),
    ], EVENT)


def test_top_scorers_break_ties_by_player_competition_and_season(spark):
    given = [(2, "L1", 2020, 9), (1, "L2", 2021, 9), (1, "L2", 2020, 9), (1, "L1", 2021, 9), (3, "L1", 2020, 1), *((n, "L1", 2020, 0) for n in range(10, 40))]
    got = rows(Q.top_scorers(spark.createDataFrame(given, "player_id int, competition_id string, season smallint, goals long")))
    assert got[:6] == [(1, 1, "L1", 2021, 9), (2, 1, "L2", 2020, 9), (3, 1, "L2", 2021, 9), (4, 2, "L1", 2020, 9), (5, 3, "L1", 2020, 1), (6, 10, "L1", 2020, 0)]
    assert len(got) == 20


def test_latest_standings_show_the_last_season_only(spark):
    given = [(3, 2021, 6), (1, 2021, 6), (2, 2020, 99), (4, 2021, 7)]
    assert rows(Q.latest_standings(spark.createDataFrame(given, "club_id int, season smallint, points long"))) == [(1, 4, 7), (2, 1, 6), (3, 3, 6)]


def test_events_per_band_count_missing_minutes_last(events):
    assert rows(Q.events_per_band(events)) == [(0, 4), (6, 2), (None, 2)]
    assert rows(Q.events_per_band(events, real_only=True)) == [(0, 4), (6, 1), (None, 1)]


def test_strictest_referees_without_rates_come_last(spark):
    rate = lambda x: x and Dec(x)
    given = [("b", rate("0.5000")), ("b", None), ("a", rate("0.2500")), ("a", rate("0.2500")), ("A0", None), ("C", rate("0.5000")), ("d", rate("0.5001"))]
    got = rows(Q.strictest_referees(spark.createDataFrame(given, "referee string, cards_per_90 decimal(12,4)")))
    assert got == [(1, "d", Dec("0.5001")), (2, "C", Dec("0.5000")), (3, "a", Dec("0.5000")), (4, "b", Dec("0.5000")), (5, "A0", None)]


def test_home_away_page_holds_fifty_rows_in_order(spark):
    given = [(f"K{n % 4}", 2000 + n // 4, n) for n in reversed(range(60))]
    got = rows(Q.home_away_page(spark.createDataFrame(given, "competition_id string, season smallint, games long")))
    assert got == sorted(given)[:50]


def test_competitions_that_share_a_name_count_together(spark, events):
    named = spark.createDataFrame([("L1", "League"), ("L2", "Cup"), ("C1", "Cup"), ("X", "Empty")], "competition_id string, name string")
    assert rows(Q.events_per_competition(events, named)) == [(1, "Cup", 4), (2, "League", 4)]


def test_player_seasons(spark, played, players):
    seasons = spark.createDataFrame([(1, 2020), (2, 2020), (3, 2021), (4, 2023)], "game_id int, season smallint")
    same(A.agg_player_season(played, seasons, players), [
        (1, "L1", 2020, 2, 3, 1, 135, 1, 1, 20), (1, "C1", 2021, 1, 0, 2, 0, 0, 0, 21), (1, "L1", 2023, 1, 4, 0, 90, 0, 0, 23),
        (2, "L1", 2020, 1, 0, 0, 90, 0, 0, None), (3, "L1", 2020, 1, 0, 0, 0, 0, 0, 16),
    ])


def test_player_trend_passes_over_seasons_without_games(played):
    same(D.player_trend(played), [
        (1, 2020, 1, 2, 1, 90, None, None, None), (1, 2021, 2, 1, 2, 45, 2020, 2, -1), (1, 2023, 1, 4, 0, 90, 2021, 1, 3),
        (2, 2020, 1, 0, 0, 90, None, None, None), (3, 2020, 1, 0, 0, 0, None, None, None),
    ])


def test_position_profile_with_subtotals(played, players):
    same(D.position_profile(played, players), [
        ("Attack", "Left Winger", 4, 1, 7, 3, 225, 1, 1, 2.8), ("Attack", "Centre-Forward", 1, 1, 0, 0, 90, 0, 0, 0.0), ("Attack", None, 5, 2, 7, 3, 315, 1, 1, 2.0),
        ("Goalkeeper", "Goalkeeper", 1, 1, 0, 0, 0, 0, 0, None), ("Goalkeeper", None, 1, 1, 0, 0, 0, 0, 0, None), (None, None, 6, 3, 7, 3, 315, 1, 1, 2.0),
    ])


def test_position_profile_adds_up_each_player_before_the_join(played, players, capsys):
    D.position_profile(played, players).explain()
    assert "keys=[player_id#" in capsys.readouterr().out


def test_player_rates_need_more_than_the_least_minutes(spark):
    given = [(1, "L1", 2020, 900, 9, 1, 0), (1, "L1", 2021, 1800, 10, 3, 1), (2, "L1", 2021, 0, 0, 1, 0)]
    table = spark.createDataFrame(given, "player_id int, competition_id string, season smallint, minutes long, goals long, yellows long, reds long")
    kept = (1, "L1", 2021, 1800, 10, 0.5, 0.2)
    same(D.player_rates(table), [kept])
    same(D.player_rates(table, min_minutes=-1), [kept, (1, "L1", 2020, 900, 9, 0.9, 0.1), (2, "L1", 2021, 0, 0, 0.0, 0.0)])


def test_club_seasons_and_league_table(games, values):
    clubs = A.agg_club_season(games, values)
    same(clubs, [(1, 2020, 2, 3, 1, 4, Dec("15.01")), (2, 2020, 2, 1, 3, 1, None), (1, 2021, 1, 0, 3, 0, None), (2, 2021, 1, 3, 0, 3, Dec("7.00"))])
    same(D.league_table(clubs, games, values), [
        (1, 2020, 2, 1, 1, 0, 3, 1, 2, 4, Dec("15.01"), 2, Dec("7.51")), (2, 2020, 2, 0, 1, 1, 1, 3, -2, 1, None, None, None),
        (1, 2021, 1, 0, 0, 1, 0, 3, -3, 0, None, None, None), (2, 2021, 1, 1, 0, 0, 3, 0, 3, 3, Dec("7.00"), 1, Dec("7.00")),
    ])


def test_season_figures_with_subtotals(spark, games, values):
    games = games.union(spark.createDataFrame([(5, 2021, "W1", 1, 2, 1, 1, False)], GAME))
    competitions = spark.createDataFrame([("L1", "europa"), ("C1", "europa"), ("W1", "world")], "competition_id string, confederation string")
    clubs = spark.createDataFrame([(1, "L1"), (2, None)], "club_id int, competition_id string")  # the second club's value counts nowhere
    two, worth = Dec("2.000"), Dec("15.01")
    same(D.season_kpis(games, competitions, clubs, values), [
        ("europa", "L1", 2020, 1, 2, two, worth), ("europa", "C1", 2020, 1, 2, two, None), ("europa", None, 2020, 2, 4, two, worth), (None, None, 2020, 2, 4, two, worth),
        ("europa", "L1", 2021, 1, 3, Dec("3.000"), None), ("world", "W1", 2021, 1, 2, two, None), ("europa", None, 2021, 1, 3, Dec("3.000"), None),
        ("world", None, 2021, 1, 2, two, None), (None, None, 2021, 2, 5, Dec("2.500"), None),
    ])


def test_event_bands_and_their_shares(events):
    same(A.agg_event_bands(events), [("Goals", 0, 2020, 2), ("Goals", 6, 2020, 1), ("Goals", 0, 2021, 1), ("Cards", 0, 2020, 1)])
    same(D.event_band_share(events), [
        ("L1", 2020, "Goals", 0, 2, Dec("66.67")), ("L1", 2020, "Goals", 6, 1, Dec("33.33")), ("L1", 2021, "Goals", 0, 1, Dec("100.00")), ("L2", 2020, "Cards", 0, 1, Dec("100.00")),
    ])


def test_home_advantage_rounds_half_up(spark):
    given = [("L1", 2020, 8, 1, 2, 5), ("L1", 2021, 3, 1, 1, 1), ("L2", 2020, 0, 0, 0, 0), ("L3", 2020, 800, 1, 799, 0)]
    table = spark.createDataFrame(given, "competition_id string, season smallint, games long, home_wins long, draws long, away_wins long")
    third = Dec("33.33")
    same(D.home_advantage(table), [
        ("L1", 2020, 8, Dec("12.50"), Dec("25.00"), Dec("62.50")), ("L1", 2021, 3, third, third, third), ("L2", 2020, 0, None, None, None),
        ("L3", 2020, 800, Dec("0.13"), Dec("99.88"), Dec("0.00")),
    ])


def test_scouting_looks_no_further_than_its_day(spark):
    born = lambda year: dt.date(year, 12, 31)
    young = spark.createDataFrame([(1, born(2003)), (2, born(2002)), (3, born(2005)), (4, born(2005)), (5, born(2005)), (6, None)], "player_id int, date_of_birth date")
    minutes = [(1, 20250630, 901, 10, False), (2, 20250101, 1000, 1, False), (3, 20250101, 900, 1, False), (4, 20250101, 800, 1, False), (4, 20250701, 200, 1, False),
               (5, 20240101, 500, 0, False), (5, 20250101, 500, 2, False), (5, 20250102, 90, 9, True), (6, 20250101, 1000, 1, False)]
    minutes = spark.createDataFrame(minutes, "player_id int, date_key int, minutes_played smallint, goals smallint, is_synthetic boolean")
    worth = spark.createDataFrame([(1, 20250101, 1, Dec(5), False), (1, 20250601, 1, None, False), (1, 20250701, 1, Dec(9), False), (1, 20250602, 1, Dec(8), True)], VALUED)
    same(D.scout_under_23(young, minutes, worth), [(1, 22, 901, 10, 900 / 901, Dec("5.00")), (5, 20, 1000, 2, 0.18, None)])


def test_date_span_covers_all_dated_tables(spark):
    dated = lambda column, *days: spark.createDataFrame([(d,) for d in days], f"{column} date")
    first, last = dt.date(2019, 5, 1), dt.date(2021, 2, 3)
    silver = {"games": dated("game_date", dt.date(2020, 1, 1), None), "appearances": dated("game_date", last), "game_events": dated("game_date"), "player_valuations": dated("valuation_date", first)}
    assert rows(G.date_span(silver)) == [(first, last)]
    nothing = G.date_span({t: df.limit(0) for t, df in silver.items()})
    assert rows(nothing) == [(None, None)] and rows(G.build_dim_date(nothing)) == []


def test_audit_is_held_against_landed_rows(spark):
    audit = [(1, "bronze", "clubs", "OK", 9, 0, 9), (2, "bronze", "clubs", "OK", 5, 0, 5), (3, "silver", "clubs", "OK", 5, 1, 4), (4, "silver", "clubs", "FAILED", 5, 0, 0),
             (5, "silver", "games", "OK", 7, 1, 5), (6, "bronze", "players", "OK", 3, 0, 3), (7, "gold", "dim_club", "OK", 4, 0, 4)]
    audit = spark.createDataFrame(audit, "audit_id long, layer string, table_name string, status string, rows_read long, rows_discarded long, rows_inserted long")
    landed = spark.createDataFrame([("clubs", 5), ("games", 7)], "table_name string, rows long")
    same(V.reconcile_audit(audit, landed), [("bronze", "clubs", 5, 5, True), ("silver", "clubs", 5, 5, True), ("silver", "games", 7, 6, False), ("bronze", "players", 3, None, False)])
