"""Analytical views over the gold layer: rates, leaders, profiles, trends,
league tables, correlations, band shares, scouting, home advantage and KPIs.

All of them aggregate on the executors first and join the small results, and
windows only ever run over bounded groups (a player's seasons, the bands of a
group, or a per-group top-n that Spark limits before the shuffle).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.calendar import calendar_season_of_key, date_key
from touchline.functions.numeric import round_div
from touchline.plans.aggregates import club_results, squad_value


def _per_90(x, minutes, zero_when_no_minutes: bool):
    rate = F.try_divide(x.cast("double") * F.lit(90.0), minutes.cast("double"))
    if zero_when_no_minutes:
        return F.when(minutes == 0, F.lit(0.0)).otherwise(rate)
    return F.when(minutes == 0, F.lit(None).cast("double")).otherwise(rate)


def player_rates(agg_player_season: DataFrame, min_minutes: int = 900) -> DataFrame:
    """Goals and cards per 90 minutes for rows with more than ``min_minutes``."""
    a = agg_player_season.where(F.col("minutes") > min_minutes)
    m = F.col("minutes")
    return a.select(
        "player_id",
        "competition_id",
        "season",
        "minutes",
        "goals",
        _per_90(F.col("goals"), m, True).alias("goals_per_90"),
        _per_90(F.col("yellows") + F.col("reds"), m, True).alias("cards_per_90"),
    )


def league_leaders(agg_player_season: DataFrame, n: int = 10) -> DataFrame:
    """Top-n scorers and assisters per competition and season; ties share a rank
    (so a group may return more than n rows)."""
    metrics = F.array(
        F.struct(F.lit("goals").alias("metric"), F.col("goals").alias("value")),
        F.struct(F.lit("assists").alias("metric"), F.col("assists").alias("value")),
    )
    long = agg_player_season.select("competition_id", "season", "player_id", F.inline(metrics))
    w = Window.partitionBy("metric", "competition_id", "season").orderBy(F.col("value").desc())
    ranked = long.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("metric", "competition_id", "season", "player_id", F.col("value").cast("long"), "rank")


def position_profile(fact_performance: DataFrame, dim_player: DataFrame) -> DataFrame:
    """Totals and goals per 90 by position and sub-position, with position
    subtotals and a grand total (NULL marks the rolled-up level)."""
    # Added up by player first: the join and the distinct count then see a player once.
    f = fact_performance.where(~F.col("is_synthetic")).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("minutes_played").alias("minutes"),
        F.sum("yellow_cards").alias("yellows"),
        F.sum("red_cards").alias("reds"),
    )
    f = f.join(dim_player.select("player_id", "position", "sub_position"), "player_id", "inner")
    r = f.rollup("position", "sub_position").agg(
        F.sum("appearances").cast("long").alias("appearances"),
        F.count_distinct("player_id").cast("long").alias("players"),
        *(F.sum(c).cast("long").alias(c) for c in ["goals", "assists", "minutes", "yellows", "reds"]),
    )
    return r.withColumn("goals_per_90", _per_90(F.col("goals"), F.col("minutes"), False))


def player_trend(fact_performance: DataFrame) -> DataFrame:
    """Per player and calendar season, with the change in goals from the
    player's previous season with appearances."""
    f = fact_performance.where(~F.col("is_synthetic")).withColumn("season", calendar_season_of_key("date_key"))
    s = f.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        F.sum("goals").cast("long").alias("goals"),
        F.sum("assists").cast("long").alias("assists"),
        F.sum("minutes_played").cast("long").alias("minutes"),
    )
    w = Window.partitionBy("player_id").orderBy("season")
    return s.select(
        "player_id",
        "season",
        "games",
        "goals",
        "assists",
        "minutes",
        F.lag("season").over(w).cast("smallint").alias("prev_season"),
        F.lag("goals").over(w).alias("prev_goals"),
    ).withColumn("goals_change", F.col("goals") - F.col("prev_goals"))


def league_table(agg_club_season: DataFrame, dim_game: DataFrame, fact_valuation: DataFrame) -> DataFrame:
    """The club-season aggregate with wins, draws, losses, goal difference,
    valued players and mean player value."""
    r = club_results(dim_game)
    gf, ga = F.col("goals_for"), F.col("goals_against")
    results = r.groupBy("club_id", "season").agg(
        F.count_if(gf > ga).cast("long").alias("wins"),
        F.count_if(gf == ga).cast("long").alias("draws"),
        F.count_if(gf < ga).cast("long").alias("losses"),
    )
    valued = squad_value(fact_valuation, with_players=True).select("club_id", "season", "valued_players")
    t = agg_club_season.join(results, ["club_id", "season"], "left").join(valued, ["club_id", "season"], "left")
    valued_players = F.when(F.col("squad_value").isNotNull(), F.col("valued_players"))
    cents = (F.col("squad_value") * 100).cast("decimal(38,0)")
    return t.select(
        "club_id",
        "season",
        "games",
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        F.coalesce("draws", F.lit(0)).cast("long").alias("draws"),
        F.coalesce("losses", F.lit(0)).cast("long").alias("losses"),
        "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        "points",
        "squad_value",
        valued_players.cast("long").alias("valued_players"),
        round_div(cents, valued_players * 100, 2, 24).alias("avg_player_value"),
    )


def value_points_correlation(agg_club_season: DataFrame) -> DataFrame:
    """Pearson correlation of squad value and points, per season and overall
    (season NULL); NULL with fewer than two pairs or a constant column."""
    a = agg_club_season.where(F.col("squad_value").isNotNull()).select(
        "season", F.col("squad_value").cast("double").alias("x"), F.col("points").cast("double").alias("y")
    )
    r = a.rollup("season").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.covar_pop("x", "y").alias("__cov"),
        F.stddev_pop("x").alias("__sx"),
        F.stddev_pop("y").alias("__sy"),
    )
    usable = (F.col("pairs") >= 2) & (F.col("__sx") > 0) & (F.col("__sy") > 0)
    corr = F.when(usable, F.try_divide(F.col("__cov"), F.col("__sx") * F.col("__sy")))
    return r.select("season", "pairs", corr.alias("correlation"))


def event_band_share(fact_event: DataFrame) -> DataFrame:
    """Share of each band in the events of a competition, calendar season and
    event type, in percent to two places."""
    e = fact_event.where(~F.col("is_synthetic") & F.col("band").isNotNull())
    counts = e.groupBy(
        "competition_id", calendar_season_of_key("date_key").alias("season"), "event_type", "band"
    ).agg(F.count(F.lit(1)).cast("long").alias("events"))
    total = F.sum("events").over(Window.partitionBy("competition_id", "season", "event_type"))
    return counts.select(
        "competition_id",
        "season",
        "event_type",
        "band",
        "events",
        round_div(F.col("events") * 100, total, 2, 5).alias("share_pct"),
    )


def scout_under_23(
    dim_player: DataFrame,
    fact_performance: DataFrame,
    fact_valuation: DataFrame,
    as_of: dt.date | str = "2025-06-30",
) -> DataFrame:
    """Players under 23 (in calendar years at ``as_of``) with more than 900 real
    minutes up to ``as_of``: goals per 90 and their latest value by then."""
    as_of_date = F.to_date(F.lit(str(as_of)))
    as_of_key = date_key(as_of_date)
    young = dim_player.where(F.col("date_of_birth").isNotNull()).select(
        "player_id", (F.year(as_of_date) - F.year("date_of_birth")).cast("int").alias("age")
    ).where(F.col("age") < 23)
    played = (
        fact_performance.where(~F.col("is_synthetic") & (F.col("date_key") <= as_of_key))
        .groupBy("player_id")
        .agg(F.sum("minutes_played").cast("long").alias("minutes"), F.sum("goals").cast("long").alias("goals"))
        .where(F.col("minutes") > 900)
    )
    value = (
        fact_valuation.where(~F.col("is_synthetic") & (F.col("date_key") <= as_of_key) & F.col("market_value_eur").isNotNull())
        .groupBy("player_id")
        .agg(F.max_by("market_value_eur", "date_key").alias("market_value_eur"))
    )
    s = young.join(played, "player_id", "inner").join(value, "player_id", "left")
    return s.select(
        "player_id",
        "age",
        "minutes",
        "goals",
        _per_90(F.col("goals"), F.col("minutes"), False).alias("goals_per_90"),
        F.col("market_value_eur").cast("decimal(14,2)"),
    )


def home_advantage(agg_home_away: DataFrame) -> DataFrame:
    """Home-win, draw and away-win percentages per competition and season."""
    g = F.col("games")
    return agg_home_away.select(
        "competition_id",
        "season",
        "games",
        round_div(F.col("home_wins") * 100, g, 2, 5).alias("home_win_pct"),
        round_div(F.col("draws") * 100, g, 2, 5).alias("draw_pct"),
        round_div(F.col("away_wins") * 100, g, 2, 5).alias("away_win_pct"),
    )


def season_kpis(dim_game: DataFrame, dim_competition: DataFrame, dim_club: DataFrame, fact_valuation: DataFrame) -> DataFrame:
    """Games, goals, goals per game and squad value by confederation,
    competition and game season, with confederation and season subtotals."""
    conf = F.broadcast(dim_competition.select("competition_id", "confederation"))
    games = dim_game.where(~F.col("is_synthetic")).join(conf, "competition_id", "inner")
    g = games.rollup("season", "confederation", "competition_id").agg(
        F.count(F.lit(1)).cast("long").alias("games"),
        F.sum(F.col("home_goals") + F.col("away_goals")).cast("long").alias("goals"),
        F.grouping_id().alias("__level"),
    ).where(F.col("__level") < 7)
    clubs = dim_club.where(F.col("competition_id").isNotNull()).select("club_id", "competition_id").join(conf, "competition_id", "inner")
    values = squad_value(fact_valuation).join(clubs, "club_id", "inner")
    v = values.rollup("season", "confederation", "competition_id").agg(
        F.sum("squad_value").cast("decimal(24,2)").alias("market_value"),
        F.grouping_id().alias("__level"),
    ).where(F.col("__level") < 7)
    keys = ["season", "confederation", "competition_id"]
    cond = [g[k].eqNullSafe(v[k]) for k in keys] + [g["__level"] == v["__level"]]
    j = g.join(v, cond, "left")
    return j.select(
        g["confederation"],
        g["competition_id"],
        g["season"].cast("smallint").alias("season"),
        g["games"],
        g["goals"],
        round_div(g["goals"], g["games"], 3, 10).alias("goals_per_game"),
        v["market_value"],
    )
