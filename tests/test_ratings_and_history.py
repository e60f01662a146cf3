"""Ratings, moves, time on the pitch, profiles and histories on made-up rows, with
answers worked out by hand or by a plain fit."""

import datetime as dt
import math
from decimal import Decimal

import pytest

from touchline.plans import careers, matches, profiling, ratings
from touchline.sources.raw import RAW_COLUMNS, raw_schema

GAME = "game_id int, season smallint, home_club_id int, away_club_id int, home_goals smallint, away_goals smallint, is_synthetic boolean"
PLAYED = "appearance_id string, game_id int, date_key int, player_id int, club_id int, goals smallint, assists smallint, minutes_played smallint, is_synthetic boolean"
VALUED = "player_id int, date_key int, market_value_eur decimal(14,2), is_synthetic boolean"
EVENT = "game_id int, minute smallint, type string, club_id int, player_id int, player_in_id int, origin string"


def _played(spark, rows):
    return spark.createDataFrame([(str(n), *r[:4], 0, 0, 90, len(r) > 4) for n, r in enumerate(rows)], PLAYED)


def test_goals_count_while_a_player_is_on_the_pitch(spark):
    games = spark.createDataFrame([(1, 2020, 7, 8, 0, 0, False), (2, 2020, 7, 8, 0, 0, False)], GAME)
    events = spark.createDataFrame([
        (1, 60, "Substitutions", 7, 10, 11, "real"), (1, 80, "Substitutions", 7, 11, None, "real"),
        (1, 59, "Goals", 7, 1, None, "real"), (1, 60, "Goals", 7, 1, None, "real"), (1, 60, "Goals", 8, 1, None, "real"),
        (1, None, "Goals", 8, 1, None, "real"), (1, None, "Goals", 8, 1, None, "real"), (1, 5, "Cards", 7, 10, None, "real"), (1, 5, "Goals", 7, 1, None, "sintetico"),
    ], EVENT)
    played = _played(spark, [(1, 20200901, 10, 7), (1, 20200901, 11, 7), (1, 20200901, 12, 8), (2, 20200902, 10, 7), (2, 20200902, 13, 7, True)])
    got = sorted(map(tuple, matches.player_plus_minus(games, played, events).collect()))
    # 10 leaves at 60, before the goals of that minute; 11 comes on for them; 12 stays throughout
    assert got == [(10, 2020, 2, 1, 0, 1), (11, 2020, 1, 1, 1, 0), (12, 2020, 1, 3, 2, 1)]


def test_moves_carry_the_value_of_the_day(spark):
    played = _played(spark, [(1, 20200801, 1, 7), (2, 20210301, 1, 8), (3, 20210701, 1, 7), (4, 20210301, 2, 7), (5, 20210302, 2, 8), (6, 20210303, 2, 9, True)])
    values = [(1, 20200101, 5, False), (1, 20210301, 6, False), (1, 20210401, None, False), (1, 20210601, 99, True), (1, 20210702, 9, False), (2, 20210401, 4, False)]
    values = spark.createDataFrame([(p, d, v if v is None else Decimal(v), s) for p, d, v, s in values], VALUED)
    got = sorted(map(tuple, careers.transfer_balance(played, values).collect()))
    assert got == [(7, 2020, 0, 2, 0, 6, -6), (7, 2021, 1, 0, 6, 0, 6), (8, 2020, 2, 0, 6, 0, 6), (8, 2021, 0, 1, 0, 6, -6)]


def test_strengths_of_two_clubs(spark):
    # club 1 beats club 2 by two goals at home and by one away
    games = spark.createDataFrame([(1, 2020, 1, 2, 2, 0, False), (2, 2020, 2, 1, 0, 1, False), (3, 2021, 5, 5, 3, 0, False), (4, 2020, 1, 2, 0, 9, True)], GAME)
    got = sorted(map(tuple, ratings.club_strength(games).collect()))
    # h = 1/2, and r minimises (3/2 - 2r)^2 * 2 + 2r^2, so r = 3/5
    assert got == [(2020, 1, 2, 0.6, 0.5), (2020, 2, 2, -0.6, 0.5), (2021, 5, 1, 0.0, 3.0)]


def test_strengths_without_games(spark):
    assert ratings.club_strength(spark.createDataFrame([], GAME)).collect() == []


def test_values_that_follow_the_rule_are_as_expected(spark):
    born, played, values = [], [], []
    for n in range(24):
        age, goals, assists, place = 18 + n % 9, n % 5, n % 4, "AB"[n % 2]
        born.append((n, place, dt.date(2025 - age, 5, 1)))
        played.append((str(n), 1, 20250101, n, 7, goals, assists, 1800, False))
        worth = math.exp(12 + (place == "A") + 0.3 * age - 0.005 * age**2 + goals / 20 * 2 + assists / 20)
        values += [(n, 20250101, Decimal(round(worth, 2)).quantize(Decimal("0.01")), False), (n, 20250701, Decimal(1), False), (n, 20250201, None, False)]
    born += [(90, "C", dt.date(2000, 1, 1)), (91, "A", None), (92, "A", dt.date(2000, 1, 1))]
    played += [("x", 1, 20250101, 90, 7, 3, 0, 901, False), ("y", 1, 20250101, 91, 7, 3, 0, 901, False), ("z", 1, 20250101, 92, 7, 3, 0, 900, False)]
    values += [(n, 20240101, Decimal(500), False) for n in (90, 91, 92)]
    players = spark.createDataFrame(born, "player_id int, position string, date_of_birth date")
    got = {r.player_id: r for r in ratings.undervalued_players(players, spark.createDataFrame(played, PLAYED), spark.createDataFrame(values, VALUED)).collect()}
    assert set(got) == {*range(24), 90}
    assert all(r.value_ratio == pytest.approx(1, abs=1e-6) for r in got.values())
    assert (got[3].age, got[3].goals_per_90, got[3].assists_per_90) == (21, 0.15, 0.15)


def test_nobody_to_value(spark):
    none = spark.createDataFrame([], "player_id int, position string, date_of_birth date")
    assert ratings.undervalued_players(none, spark.createDataFrame([], PLAYED), spark.createDataFrame([], VALUED)).collect() == []


def _raw(spark, table, rows):
    """Landed rows from the given columns; the row number gives number and time."""
    day = dt.datetime(2025, 1, 1)
    made = [tuple(r.get(c) for c in RAW_COLUMNS[table]) + (n, "load", day + dt.timedelta(days=n), "file") for n, r in enumerate(rows)]
    return spark.createDataFrame(made, raw_schema(table))


def test_profile_of_columns(spark):
    clubs = _raw(spark, "clubs", [{"name": v, "url": "u"} for v in ("b", "a", " ", "", None, "a ", "b", "a", "5.", "2020-02-30", "1/2/2020 x")])
    raw = {"clubs": clubs, "games": _raw(spark, "games", [])}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profiling.profile_raw_tables(raw).collect()}
    assert len(got) == len(RAW_COLUMNS["clubs"]) + len(RAW_COLUMNS["games"])
    assert got["clubs", "name"] == (11, 1, 2, 8, "a", 2, 1, 1)
    assert got["clubs", "club_id"] == (11, 11, 0, 0, None, 0, 0, 0) and got["clubs", "url"] == (11, 0, 0, 1, "u", 11, 0, 0)
    assert got["games", "date"] == (0, 0, 0, 0, None, 0, 0, 0)
