"""Ratings fitted by least squares: strength of clubs, and what players should cost."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import date_key

STRENGTHS = "season smallint, club_id int, games bigint, strength double, home_edge double"


def _fit_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Strengths of one season's clubs, by conjugate gradients over the pairs that met.
    The last unknown is the home edge.  Memory grows with the pairs, not with the
    square of the clubs."""
    clubs, at = np.unique(np.concatenate([pairs["home"], pairs["away"]]), return_inverse=True)
    (home, away), size = np.split(at, 2), len(clubs) + 1
    games, margin = pairs["games"].to_numpy(float), pairs["margin"].to_numpy(float)

    def gathered(goals: np.ndarray) -> np.ndarray:
        sums = np.bincount(home, goals, size) - np.bincount(away, goals, size)
        sums[-1] = goals.sum()
        return sums

    def normal(x: np.ndarray) -> np.ndarray:
        return gathered(games * (x[-1] + x[home] - x[away])) + np.append(x[:-1], 0)

    scale = np.bincount(home, games, size) + np.bincount(away, games, size) + 1
    scale[-1] = games.sum()
    x, left = np.zeros(size), gathered(margin)
    enough, step, before = 1e-13 * np.linalg.norm(left), np.zeros(size), 1.0
    for _ in range(20 * size):
        if np.linalg.norm(left) <= enough:
            break
        scaled = left / scale
        now = left @ scaled
        step = scaled + now / before * step
        moved = normal(step)
        part = now / (step @ moved)
        x, left, before = x + part * step, left - part * moved, now
    played = np.bincount(home, games, size) + np.bincount(away, games * (home != away), size)
    return pd.DataFrame({"season": pairs["season"].iloc[0], "club_id": clubs, "games": played[:-1].astype(np.int64), "strength": x[:-1], "home_edge": x[-1]})


def club_strength(dim_game: DataFrame) -> DataFrame:
    """Strength of every club in a season, in goals per game against an average club.

    Goal differences are explained by both clubs' strengths and one home edge, with the
    sum of squared strengths added to the squared errors, so that clubs with few games
    stay near the average and leagues are tied together by the games between them.
    Spark adds up the games of each pair of clubs; a season's pairs are solved together.
    """
    pairs = dim_game.where(~F.col("is_synthetic")).groupBy("season", F.col("home_club_id").alias("home"), F.col("away_club_id").alias("away")).agg(
        F.count("*").alias("games"), F.sum(F.col("home_goals").cast("int") - F.col("away_goals").cast("int")).alias("margin")
    )
    # Rounded in two steps: an exact tie may come out of the fit a hair below itself.
    places = lambda name: F.round(F.round(name, 10), 4).alias(name)
    return pairs.groupBy("season").applyInPandas(_fit_season, STRENGTHS).select("season", "club_id", "games", places("strength"), places("home_edge"))


def undervalued_players(dim_player: DataFrame, fact_performance: DataFrame, fact_valuation: DataFrame, as_of: dt.date | str = "2025-06-30", minutes: int = 900) -> DataFrame:
    """Market value of every regular player against the value usual for their position,
    age and output; a ratio below 1 marks players who cost less than they deliver.

    The logarithm of the value is fitted by least squares on a constant per position,
    age, its square, and goals and assists per 90 minutes.  Spark reduces the players to
    one row of products, from which the four coefficients follow.
    """
    day = F.to_date(F.lit(str(as_of)))
    known = lambda fact: fact.where(~F.col("is_synthetic") & (F.col("date_key") <= date_key(day)))
    total = {name: F.sum(name).cast("bigint").alias(name) for name in ("minutes_played", "goals", "assists")}
    played = known(fact_performance).groupBy("player_id").agg(*total.values()).where(F.col("minutes_played") > minutes)
    value = known(fact_valuation).where("market_value_eur is not null").groupBy("player_id").agg(F.max_by("market_value_eur", "date_key").alias("market_value_eur"))
    born = dim_player.where("date_of_birth is not null").select("player_id", "position", (F.year(day) - F.year("date_of_birth")).alias("age"))
    per_90 = lambda name: (F.col(name) * 90 / F.col("minutes_played")).alias(f"{name}_per_90")
    players = born.join(played, "player_id").join(value.where("market_value_eur > 0"), "player_id")
    players = players.select("player_id", "position", "age", per_90("goals"), per_90("assists"), "market_value_eur").checkpoint()

    # Squaring the distance from a usual age spans the same fits and keeps the products apart.
    inputs = [F.col("age").cast("double"), F.pow(F.col("age") - 26, F.lit(2)), F.col("goals_per_90"), F.col("assists_per_90")]
    worth = F.ln(F.col("market_value_eur").cast("double"))
    columns = [*inputs, worth]
    products = [(F.covar_pop(a, b) * F.count("*")).alias(f"p{i}_{k}") for i, a in enumerate(inputs) for k, b in enumerate(columns)]
    within = players.groupBy("position").agg(*products)
    sums = within.agg(*(F.coalesce(F.sum(c), F.lit(0.0)) for c in within.columns[1:])).first()
    table = np.array(sums, float).reshape(len(inputs), len(columns))
    spread = np.sqrt(np.diag(table))
    spread[spread < 1e-9] = np.inf  # the same for all players of each position: no influence
    scaled = table[:, :-1] / np.outer(spread, spread)
    weights = np.linalg.lstsq(scaled, table[:, -1] / spread, rcond=1e-10)[0] / spread

    explained = sum((F.lit(float(w)) * x for w, x in zip(weights, inputs)), F.lit(0.0))
    usual = players.groupBy("position").agg(F.avg(worth - explained).alias("usual"))
    fitted = players.join(usual, "position").withColumn("expected_value_eur", F.exp(F.col("usual") + explained))
    return fitted.select(
        "player_id", "position", "age", "goals_per_90", "assists_per_90", "market_value_eur", "expected_value_eur",
        (F.col("market_value_eur").cast("double") / F.col("expected_value_eur")).alias("value_ratio"),
    )
