"""Calendar, bands, facts and aggregates on small made-up tables, checked
against values worked out by hand and against plain Python."""

import datetime as dt
import hashlib
from decimal import Decimal
from fractions import Fraction
import math
import random

from pyspark.sql import functions as F

from touchline.functions.calendar import minute_band
from touchline.functions.numeric import round_div
from touchline.plans import aggregates as A
from touchline.plans import analytics as D
from touchline.plans import gold as G


def test_dim_date_parts(spark):
    span = spark.createDataFrame([(dt.date(2021, 3, 1), dt.date(2023, 7, 1))], "min_date date, max_date date")
    d = {r["date"]: r for r in G.build_dim_date(span).collect()}
    assert len(d) == 365 + 365 + 365
    assert d[dt.date(2023, 6, 30)]["season"] == 2022 and d[dt.date(2023, 7, 1)]["season"] == 2023
    r = d[dt.date(2021, 1, 1)]
    assert (r["week"], r["year"], r["date_key"], r["month_name"], r["quarter"]) == (53, 2021, 20210101, "Enero", 1)
    assert d[dt.date(2022, 12, 31)]["month_name"] == "Diciembre"


def test_minute_bands(spark):
    df = spark.createDataFrame([(m,) for m in [0, 14, 15, 89, 90, 130, None]], "m smallint")
    assert [r[0] for r in df.select(minute_band("m")).collect()] == [0, 0, 1, 5, 6, 6, None]


def test_round_div_matches_exact_fractions(spark):
    random.seed(11)
    pairs = [(random.randint(-10**9, 10**9), random.randint(1, 10**6)) for _ in range(300)] + [(1, 8), (3, 8), (-5, 2), (1, 0)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(round_div(F.col("a"), F.col("b"), 2)).collect()]
    for (a, b), g in zip(pairs, got):
        if b == 0:
            assert g is None
            continue
        q = Fraction(abs(a), b) * 100
        mag = math.floor(q + Fraction(1, 2))
        exp = Decimal(mag if a >= 0 else -mag) / 100
        assert g == exp, (a, b, g, exp)


def test_squad_value_takes_latest_valuation_of_the_season(spark):
    # One season: 10 at club A in August, 20 at B in February, NULL at C in May.
    fv = spark.createDataFrame(
        [(10, 20200801, 1, Decimal("10.00"), False), (10, 20210201, 2, Decimal("20.00"), False), (10, 20210501, 3, None, False),
         (11, 20210101, 1, Decimal("5.00"), True)],
        "player_id int, date_key int, club_id int, market_value_eur decimal(14,2), is_synthetic boolean",
    )
    rows = {(r["club_id"], r["season"]): r["squad_value"] for r in A.squad_value(fv).collect()}
    assert rows == {(2, 2020): Decimal("20.00")}


def test_referee_rates_example(spark):
    # 3 cards over 1,980 player-minutes in one game.
    dim_game = spark.createDataFrame([(1, "Ref", 2020, False), (2, "Ref", 2021, False)], "game_id int, referee string, season smallint, is_synthetic boolean")
    fp = spark.createDataFrame(
        [(1, 2, 1, 990, False), (1, 0, 0, 990, False), (2, 1, 0, 0, False)],
        "game_id int, yellow_cards smallint, red_cards smallint, minutes_played smallint, is_synthetic boolean",
    )
    r = {x["season"]: x for x in A.agg_referee_discipline(fp, dim_game).collect()}
    assert r[2020]["cards_per_90"] == Decimal("0.1364") and r[2020]["cards_per_game"] == Decimal("3.000") and r[2020]["games"] == 1
    assert r[2021]["cards_per_90"] is None


def test_correlation_is_null_for_constant_columns(spark):
    acs = spark.createDataFrame(
        [(1, 2020, 10, Decimal("1.00")), (2, 2020, 10, Decimal("2.00")), (1, 2021, 3, Decimal("1.00")), (2, 2021, 9, Decimal("3.00"))],
        "club_id int, season smallint, points long, squad_value decimal(24,2)",
    )
    rows = {r["season"]: r for r in D.value_points_correlation(acs).collect()}
    assert rows[2020]["correlation"] is None and rows[2020]["pairs"] == 2
    assert abs(rows[2021]["correlation"] - 1.0) < 1e-12 and rows[None]["pairs"] == 4


def test_league_leaders_ties_share_rank(spark):
    aps = spark.createDataFrame(
        [(1, "L1", 2020, 5, 0), (2, "L1", 2020, 5, 1), (3, "L1", 2020, 3, 2), (4, "L1", 2020, 1, 2)],
        "player_id int, competition_id string, season smallint, goals long, assists long",
    )
    rows = {(r["metric"], r["player_id"]): r["rank"] for r in D.league_leaders(aps, n=2).collect()}
    assert rows[("goals", 1)] == rows[("goals", 2)] == 1 and ("goals", 3) not in rows
    assert rows[("assists", 3)] == rows[("assists", 4)] == 1 and ("assists", 2) not in rows


def test_members_and_valuations(spark):
    competition = spark.createDataFrame([("L1", "League", "first_tier", "Aland", "europa")], "competition_id string, name string, type string, country_name string, confederation string")
    assert G.build_dim_competition(competition).first().asDict() == {"competition_id": "L1", "name": "League", "type": "first_tier", "country": "Aland", "confederation": "europa"}
    player = spark.createDataFrame([(10, "P", "Attack", "Left Winger", dt.date(2000, 1, 2), "Aland", "left", 180, 1)], "player_id int, name string, position string, sub_position string, date_of_birth date, country_of_citizenship string, foot string, height_in_cm smallint, current_club_id int")
    members = G.build_dim_player(player)
    assert members.first().asDict() == {
        "player_id": 10, "name": "P", "position": "Attack", "sub_position": "Left Winger", "date_of_birth": dt.date(2000, 1, 2), "citizenship": "Aland", "foot": "left", "height_cm": 180,
    }
    names = [("Ana",), ("ana",), ("Ána",), ("Ana",), (None,)]
    assert sorted(r.referee for r in G.build_dim_referee(spark.createDataFrame(names, "referee string")).collect()) == ["Ana", "ana", "Ána"]
    assert sorted(r.event_type for r in G.build_dim_event_type(spark.createDataFrame(names, "type string")).collect()) == ["Ana", "ana", "Ána"]
    valued = [(10, dt.date(2020, 8, 1), 1, Decimal("5.00"), "real"), (10, dt.date(2020, 8, 2), 77, None, "sintetico"), (10, dt.date(2020, 8, 3), None, Decimal("6.00"), "real"), (99, dt.date(2020, 8, 1), 1, Decimal("7.00"), "real")]
    valued = spark.createDataFrame(valued, "player_id int, valuation_date date, current_club_id int, market_value_in_eur decimal(14,2), origin string")
    fact = G.build_fact_valuation(valued, members, spark.createDataFrame([(1,)], "club_id int"))
    assert sorted(map(tuple, fact.collect())) == [(10, 20200801, 1, Decimal("5.00"), False), (10, 20200802, None, None, True), (10, 20200803, None, Decimal("6.00"), False)]
