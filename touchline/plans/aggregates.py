"""The five stored gold aggregates and their building blocks, over real rows.

Every aggregate is a grouped hash aggregate, so map-side partial aggregation
shrinks a heavily used key (a club in a fifth of all games) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import calendar_season_of_key
from touchline.functions.numeric import round_div

# Grain of each stored aggregate.
GRAINS: dict[str, list[str]] = {
    "agg_player_season": ["player_id", "competition_id", "season"],
    "agg_club_season": ["club_id", "season"],
    "agg_event_bands": ["event_type", "band", "season"],
    "agg_referee_discipline": ["referee", "season"],
    "agg_home_away": ["competition_id", "season"],
}


def _real(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_synthetic"))


def agg_player_season(fact_performance: DataFrame, dim_game: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Per player, competition and game season: appearances, goals, assists,
    minutes and cards; age = season - birth year."""
    f = _real(fact_performance).join(dim_game.select("game_id", "season"), "game_id", "inner")
    grouped = f.groupBy("player_id", "competition_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("minutes_played").alias("minutes"),
        F.sum("yellow_cards").alias("yellows"),
        F.sum("red_cards").alias("reds"),
    )
    # The player join runs after the aggregate, on far fewer rows.
    g = grouped.join(dim_player.select("player_id", "date_of_birth"), "player_id", "left")
    return g.select(
        F.col("player_id").cast("int"),
        "competition_id",
        F.col("season").cast("smallint"),
        *[F.col(c).cast("long").alias(c) for c in ["games", "goals", "assists", "minutes", "yellows", "reds"]],
        (F.col("season") - F.year("date_of_birth")).cast("int").alias("age"),
    )


def club_results(dim_game: DataFrame) -> DataFrame:
    """Each real game as a home row and an away row: club, game season, goals
    for and against."""
    g = _real(dim_game)
    sides = F.array(
        F.struct(F.col("home_club_id").alias("club_id"), F.col("home_goals").alias("goals_for"), F.col("away_goals").alias("goals_against")),
        F.struct(F.col("away_club_id").alias("club_id"), F.col("away_goals").alias("goals_for"), F.col("home_goals").alias("goals_against")),
    )
    return g.select("game_id", "season", F.inline(sides))


def club_points(dim_game: DataFrame) -> DataFrame:
    r = club_results(dim_game)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    points = F.when(gf > ga, F.lit(3)).when(gf == ga, F.lit(1)).otherwise(F.lit(0))
    return r.groupBy("club_id", "season").agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        F.sum(gf).cast("long").alias("goals_for"),
        F.sum(ga).cast("long").alias("goals_against"),
        F.sum(points).cast("long").alias("points"),
    ).select(F.col("club_id").cast("int"), F.col("season").cast("smallint"), "games", "goals_for", "goals_against", "points")


def latest_valuations(fact_valuation: DataFrame) -> DataFrame:
    """Each player's latest real valuation per calendar season, among those
    with a known club and value: (player_id, season, club_id, value)."""
    v = _real(fact_valuation).where(F.col("club_id").isNotNull() & F.col("market_value_eur").isNotNull())
    v = v.withColumn("season", calendar_season_of_key("date_key"))
    last = v.groupBy("player_id", "season").agg(
        F.max_by(F.struct("club_id", "market_value_eur"), F.col("date_key")).alias("__last")
    )
    return last.select("player_id", "season", F.col("__last.club_id").alias("club_id"), F.col("__last.market_value_eur").alias("value"))


def squad_value(fact_valuation: DataFrame, with_players: bool = False) -> DataFrame:
    """Per club and calendar season: summed latest values of the players whose
    latest valuation that season names the club."""
    last = latest_valuations(fact_valuation)
    aggs = [F.sum("value").cast("decimal(24,2)").alias("squad_value")]
    if with_players:
        aggs.append(F.count(F.lit(1)).cast("long").alias("valued_players"))
    measures = ["squad_value", "valued_players"] if with_players else ["squad_value"]
    grouped = last.groupBy("club_id", "season").agg(*aggs)
    return grouped.select(F.col("club_id").cast("int"), F.col("season").cast("smallint"), *measures)


def agg_club_season(dim_game: DataFrame, fact_valuation: DataFrame) -> DataFrame:
    """club_points with the squad value of the same club and (calendar) season."""
    return club_points(dim_game).join(squad_value(fact_valuation), ["club_id", "season"], "left").select(
        "club_id", "season", "games", "goals_for", "goals_against", "points", "squad_value"
    )


def agg_event_bands(fact_event: DataFrame) -> DataFrame:
    """Real events with a minute per event type, band and calendar season."""
    e = _real(fact_event).where(F.col("band").isNotNull())
    return e.groupBy(
        "event_type", "band", calendar_season_of_key("date_key").alias("season")
    ).agg(F.count(F.lit(1)).cast("long").alias("events")).select(
        "event_type", F.col("band").cast("smallint"), F.col("season").cast("smallint"), "events"
    )


def agg_referee_discipline(fact_performance: DataFrame, dim_game: DataFrame) -> DataFrame:
    """Per referee and game season: games with appearances, cards, minutes,
    cards per 90 player-minutes and cards per game."""
    games = _real(dim_game).select("game_id", "referee", "season")
    f = _real(fact_performance).join(games, "game_id", "inner")
    per_game = f.groupBy("referee", "season", "game_id").agg(
        F.sum("yellow_cards").alias("y"), F.sum("red_cards").alias("r"), F.sum("minutes_played").alias("m")
    )
    g = per_game.groupBy("referee", "season").agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        F.sum("y").cast("long").alias("yellows"),
        F.sum("r").cast("long").alias("reds"),
        F.sum("m").cast("long").alias("minutes"),
    )
    cards = F.col("yellows") + F.col("reds")
    return g.select(
        "referee",
        F.col("season").cast("smallint"),
        "games",
        "yellows",
        "reds",
        "minutes",
        round_div(cards * 90, F.col("minutes"), 4).alias("cards_per_90"),
        round_div(cards, F.col("games"), 3).alias("cards_per_game"),
    )


def agg_home_away(dim_game: DataFrame) -> DataFrame:
    """Per competition and game season: games, results and mean goals."""
    g = _real(dim_game)
    hg, ag = F.col("home_goals"), F.col("away_goals")
    a = g.groupBy("competition_id", "season").agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        F.count_if(hg > ag).cast("long").alias("home_wins"),
        F.count_if(hg == ag).cast("long").alias("draws"),
        F.count_if(hg < ag).cast("long").alias("away_wins"),
        F.sum(hg).cast("long").alias("__hg"),
        F.sum(ag).cast("long").alias("__ag"),
    )
    return a.select(
        "competition_id",
        F.col("season").cast("smallint"),
        "games",
        "home_wins",
        "draws",
        "away_wins",
        round_div(F.col("__hg"), F.col("games"), 3, 10).alias("avg_home_goals"),
        round_div(F.col("__ag"), F.col("games"), 3, 10).alias("avg_away_goals"),
    )


def build_aggregates(gold: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "agg_player_season": agg_player_season(gold["fact_performance"], gold["dim_game"], gold["dim_player"]),
        "agg_club_season": agg_club_season(gold["dim_game"], gold["fact_valuation"]),
        "agg_event_bands": agg_event_bands(gold["fact_event"]),
        "agg_referee_discipline": agg_referee_discipline(gold["fact_performance"], gold["dim_game"]),
        "agg_home_away": agg_home_away(gold["dim_game"]),
    }
