"""Views of single games and short runs of them: form, referees, line-ups, scores and
goals while a player was on the pitch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.silver import REAL

#: Stoppage time arrives without a minute; such events count as after all others.
STOPPAGE_MINUTE = 131


def _real(table: DataFrame) -> DataFrame:
    return table.where(~F.col("is_synthetic"))


def club_form(dim_game: DataFrame, games: int = 5) -> DataFrame:
    """Both clubs of every game with their points from it and from their last
    ``games`` games of the season, this one included."""

    def side(home: bool):
        own, other = ("home", "away") if home else ("away", "home")
        won, level = F.col(f"{own}_goals") > F.col(f"{other}_goals"), F.col("home_goals") == F.col("away_goals")
        points = F.when(won, 3).when(level, 1).otherwise(0)
        return F.struct(F.col(f"{own}_club_id").alias("club_id"), F.lit(home).alias("is_home"), points.alias("points"))

    sides = _real(dim_game).select("season", "game_id", "game_date", F.inline(F.array(side(True), side(False))))
    in_order = Window.partitionBy("club_id", "season").orderBy("game_date", "game_id", F.col("is_home").desc())
    last = in_order.rowsBetween(1 - games, 0)
    return sides.select(
        "club_id", "season", "game_id", "is_home", "game_date", "points",
        F.count("points").over(last).alias("form_games"),
        F.sum("points").over(last).alias("form_points"),
    )


def referee_home_bias(dim_game: DataFrame) -> DataFrame:
    """Share of home wins per referee and season, against the share usual in the
    competitions of the same games.  Games are counted per referee and competition
    first, so that a referee with very many games is no single task's work."""
    won = F.col("home_goals") > F.col("away_goals")
    counts = _real(dim_game).groupBy("referee", "competition_id", "season").agg(F.count("game_id").alias("n"), F.count_if(won).alias("won"))
    usual = counts.groupBy("competition_id", "season").agg((F.sum("won") / F.sum("n")).alias("usual"))
    shares = counts.join(usual, ["competition_id", "season"]).groupBy("referee", "season").agg(
        F.sum("n").alias("games"), F.sum("won").alias("home_wins"), (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("usual_share")
    )
    share = F.col("home_wins") / F.col("games")
    ratio = F.when(F.col("usual_share") > 0, share / F.col("usual_share"))
    return shares.select("referee", "season", "games", "home_wins", share.alias("home_win_share"), "usual_share", ratio.alias("home_win_ratio"))


def lineup_value(dim_game: DataFrame, fact_performance: DataFrame, fact_valuation: DataFrame) -> DataFrame:
    """Market value of the players that each side fielded, as known on the day of the
    game.  Appearances and valuations of a player are put in one order by date, so
    that each appearance takes the last value before it without a range join."""
    games = _real(dim_game).select("game_id", "date_key", "home_club_id", "away_club_id", "home_goals", "away_goals")
    fielded = _real(fact_performance).select("game_id", "player_id", "club_id").distinct().join(games.select("game_id", "date_key"), "game_id")
    valued = _real(fact_valuation).where("market_value_eur is not null").select("player_id", "date_key", F.col("market_value_eur").alias("value"))
    before = Window.partitionBy("player_id").orderBy("date_key", F.col("game_id").asc_nulls_first())
    dated = fielded.unionByName(valued, allowMissingColumns=True)
    dated = dated.withColumn("value", F.last("value", ignorenulls=True).over(before)).where("game_id is not null")

    players = games.join(dated.select("game_id", "club_id", "value", "player_id"), "game_id", "left")
    figures = []
    for side in ("home", "away"):
        own = F.col("club_id") == F.col(f"{side}_club_id")
        figures += [
            F.count(F.when(own, F.col("player_id"))).alias(f"{side}_players"),
            F.count(F.when(own, F.col("value"))).alias(f"{side}_valued"),
            F.sum(F.when(own, F.col("value"))).alias(f"{side}_value"),
        ]
    sums = players.groupBy("game_id", "home_goals", "away_goals").agg(*figures)
    home, away = F.col("home_value"), F.col("away_value")
    dearer_won = F.when(home > away, F.col("home_goals") > F.col("away_goals")).when(home < away, F.col("home_goals") < F.col("away_goals"))
    return sums.select("game_id", "home_players", "home_valued", "home_value", "away_players", "away_valued", "away_value", dearer_won.alias("dearer_won"))


def score_reconciliation(dim_game: DataFrame, fact_event: DataFrame, fact_performance: DataFrame) -> DataFrame:
    """Goals of every game by its score, its goal events and its players' figures,
    and whether those that are known agree."""
    events = _real(fact_event).groupBy("game_id").agg(F.count_if(F.col("event_type") == "Goals").alias("event_goals"))
    players = _real(fact_performance).groupBy("game_id").agg(F.sum("goals").alias("player_goals"))
    score = (F.col("home_goals").cast("int") + F.col("away_goals").cast("int")).alias("score_goals")
    goals = _real(dim_game).select("game_id", score).join(events, "game_id", "left").join(players, "game_id", "left")
    same = lambda name: F.coalesce(F.col(name) == F.col("score_goals"), F.lit(True))
    return goals.select("game_id", "score_goals", "event_goals", "player_goals", (same("event_goals") & same("player_goals")).alias("agrees"))


def player_plus_minus(dim_game: DataFrame, fact_performance: DataFrame, game_events: DataFrame) -> DataFrame:
    """Goals that each player's side scored and conceded while they were on the pitch,
    per season.  Substitutions tell when a player came on and went off.  The goals of a
    game are counted by minute and club and travel as one short list to its players."""
    events = game_events.where(F.col("origin") == REAL).withColumn("minute", F.coalesce("minute", F.lit(STOPPAGE_MINUTE)))
    changed = lambda player, on: F.struct(F.col(player).alias("player_id"), F.lit(on).alias("on"))
    changes = events.where("type = 'Substitutions'").select("game_id", "minute", F.inline(F.array(changed("player_in_id", True), changed("player_id", False))))
    spells = changes.where("player_id is not null").groupBy("game_id", "player_id").agg(
        F.min(F.when(F.col("on"), F.col("minute"))).alias("came_on"), F.min(F.when(~F.col("on"), F.col("minute"))).alias("went_off")
    )
    goals = events.where("type = 'Goals'").groupBy("game_id", "minute", F.col("club_id").alias("club")).agg(F.count("*").alias("n"))
    goals = goals.groupBy("game_id").agg(F.collect_list(F.struct("minute", "club", "n")).alias("goals"))

    played = _real(fact_performance).select("game_id", "player_id", "club_id").join(dim_game.select("game_id", "season"), "game_id")
    played = played.join(spells, ["game_id", "player_id"], "left").join(goals, "game_id", "left")

    def seen(own: bool):
        on_pitch = lambda g: (g["minute"] >= F.coalesce("came_on", F.lit(0))) & (F.col("went_off").isNull() | (g["minute"] < F.col("went_off")))
        counted = F.filter("goals", lambda g: on_pitch(g) & ((g["club"] == F.col("club_id")) == F.lit(own)))
        return F.coalesce(F.aggregate(counted, F.lit(0).cast("bigint"), lambda total, g: total + g["n"]), F.lit(0))

    sums = played.groupBy("player_id", "season").agg(F.count("*").alias("appearances"), F.sum(seen(True)).alias("goals_for"), F.sum(seen(False)).alias("goals_against"))
    return sums.withColumn("plus_minus", F.col("goals_for") - F.col("goals_against"))
