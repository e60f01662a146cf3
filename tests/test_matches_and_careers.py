"""Form, referees, line-ups, scores and careers on made-up rows, with answers worked
out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from touchline.plans import careers, matches

GAME = "game_id int, season smallint, game_date date, date_key int, competition_id string, referee string, home_club_id int, away_club_id int, home_goals smallint, away_goals smallint, is_synthetic boolean"
PLAYED = "appearance_id string, game_id int, date_key int, player_id int, club_id int, goals smallint, minutes_played smallint, is_synthetic boolean"
VALUED = "player_id int, date_key int, market_value_eur decimal(14,2), is_synthetic boolean"


def _game(n, day, home, away, score, competition="L1", referee="R", season=2020, synthetic=False):
    return n, season, dt.date(2020, 9, day), 20200900 + day, competition, referee, home, away, *score, synthetic


@pytest.fixture(scope="module")
def games(spark):
    return spark.createDataFrame([
        _game(1, 1, 1, 2, (2, 0)), _game(2, 2, 2, 1, (1, 1)), _game(4, 3, 1, 3, (0, 1), "C1", "S"), _game(3, 3, 1, 2, (1, 0), "C1"),
        _game(5, 5, 3, 1, (0, 4)), _game(6, 6, 1, 2, (0, 0), "C2", "T"), _game(7, 7, 1, 2, (3, 0), season=2021), _game(8, 8, 1, 2, (9, 0), synthetic=True),
    ], GAME)


def test_form_covers_five_games_of_a_season(games):
    rows = [r for r in matches.club_form(games).collect() if r.club_id == 1]
    rows.sort(key=lambda r: (r.game_date, r.game_id))
    assert [(r.game_id, r.is_home, r.points, r.form_games, r.form_points) for r in rows] == [
        (1, True, 3, 1, 3), (2, False, 1, 2, 4), (3, True, 3, 3, 7), (4, True, 0, 4, 7), (5, False, 3, 5, 10), (6, True, 1, 5, 8), (7, True, 3, 1, 3),
    ]


def test_referee_shares_are_weighed_by_competition(games):
    got = {(r.referee, r.season): tuple(r)[2:] for r in matches.referee_home_bias(games).collect()}
    # L1 2020: one home win in three games; C1: one in two; C2: none
    usual = (3 * (1 / 3) + 0.5) / 4
    assert got["R", 2020] == pytest.approx((4, 2, 0.5, usual, 0.5 / usual))
    assert got["S", 2020] == (1, 0, 0.0, 0.5, 0.0) and got["T", 2020] == (1, 0, 0.0, 0.0, None) and got["R", 2021] == (1, 1, 1.0, 1.0, 1.0)


def test_lineups_take_the_value_of_the_day(spark, games):
    played = [("a", 1, 20200901, 10, 1, 0, 90, False), ("b", 1, 20200901, 10, 1, 0, 1, False), ("c", 1, 20200901, 11, 2, 0, 90, False), ("d", 1, 20200901, 12, 1, 0, 90, False),
              ("e", 1, 20200901, 13, 9, 0, 90, False), ("f", 2, 20200902, 10, 1, 0, 90, False), ("g", 2, 20200902, 11, 2, 0, 90, False), ("h", 3, 20200903, 10, 1, 0, 9, True)]
    values = [(10, 20200101, 5, False), (10, 20200901, 7, False), (10, 20200902, None, False), (10, 20200903, 99, False), (11, 20200801, 6, False), (11, 20200902, 7, False), (11, 20200831, 50, True)]
    values = spark.createDataFrame([(p, d, v if v is None else Decimal(v), s) for p, d, v, s in values], VALUED)
    got = {r.game_id: tuple(r)[1:] for r in matches.lineup_value(games, spark.createDataFrame(played, PLAYED), values).collect()}
    assert got[1] == (2, 1, 7, 1, 1, 6, True)
    assert got[2] == (1, 1, 7, 1, 1, 7, None)
    assert got[3] == (0, 0, None, 0, 0, None, None) and 8 not in got


def test_scores_are_held_against_events_and_players(spark, games):
    events = spark.createDataFrame([(1, "Goals", False), (1, "Goals", False), (1, "Shootout", False), (2, "Cards", False), (3, "Goals", True)], "game_id int, event_type string, is_synthetic boolean")
    played = spark.createDataFrame([("a", 1, 20200901, 10, 1, 2, 90, False), ("b", 4, 20200903, 10, 1, 0, 90, False)], PLAYED)
    got = {r.game_id: tuple(r)[1:] for r in matches.score_reconciliation(games, events, played).collect()}
    assert got[1] == (2, 2, 2, True) and got[2] == (2, 0, None, False) and got[3] == (1, None, None, True) and got[4] == (1, None, 0, False)


def test_spells_end_with_a_game_for_another_club(spark):
    rows = [("b", 5, 20200101, 1, 7, 1, 90, False), ("a", 5, 20200101, 1, 8, 0, 10, False), ("c", 4, 20200101, 1, 8, 2, 20, False), ("d", 1, 20230101, 1, 7, 0, 30, False), ("e", 2, 20200601, 1, 9, 0, 30, True), ("f", 2, 20200601, 2, 7, 0, 30, False)]
    got = sorted(map(tuple, careers.player_club_spells(spark.createDataFrame(rows, PLAYED)).collect()))
    assert got == [(1, 1, 8, 20200101, 20200101, 2, 2, 30), (1, 2, 7, 20200101, 20230101, 2, 1, 120), (2, 1, 7, 20200601, 20200601, 1, 0, 30)]


def test_value_changes_pass_over_missing_values(spark):
    rows = [(1, 20200101, Decimal(5), False), (1, 20200201, None, False), (1, 20200301, Decimal(0), False), (1, 20200215, Decimal(9), True), (1, 20210101, Decimal(3), False)]
    got = sorted(map(tuple, careers.valuation_trend(spark.createDataFrame(rows, VALUED)).collect()))
    assert got == [(1, 20200101, 5, None, None, None), (1, 20200301, 0, 20200101, 5, -5), (1, 20210101, 3, 20200301, 0, 3)]
