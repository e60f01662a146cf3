"""The dimensional model: seven dimensions and three facts built from silver.

Builders return business-keyed frames: every foreign key is the business id of
the referenced member, checked against its dimension by a join.  Surrogate
keys are attached separately (:func:`with_surrogate_keys`) when a table is
stored, so that keys survive reloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import calendar_season, date_key, minute_band, month_name
from touchline.operators.cleanse import lookup
from touchline.operators.keys import assign_surrogate_keys
from touchline.plans.silver import SYNTHETIC

# Business keys and surrogate key column of each dimension.
DIMENSIONS: dict[str, tuple[list[str], str]] = {
    "dim_competition": (["competition_id"], "competition_key"),
    "dim_club": (["club_id"], "club_key"),
    "dim_player": (["player_id"], "player_key"),
    "dim_referee": (["referee"], "referee_key"),
    "dim_event_type": (["event_type"], "event_type_key"),
    "dim_game": (["game_id"], "game_key"),
}

# Business keys and own key column of each fact.
FACTS: dict[str, tuple[list[str], str]] = {
    "fact_event": (["game_event_id"], "event_key"),
    "fact_performance": (["appearance_id"], "performance_key"),
    "fact_valuation": (["player_id", "date_key"], "valuation_key"),
}

DATE_SOURCES = {
    "games": "game_date",
    "appearances": "game_date",
    "game_events": "game_date",
    "player_valuations": "valuation_date",
}


def _synthetic(origin: Column) -> Column:
    return F.coalesce(origin == F.lit(SYNTHETIC), F.lit(False))


def date_span(silver: dict[str, DataFrame]) -> DataFrame:
    """One row: the earliest and latest date over games, appearances, events
    and valuations (both NULL when there is none)."""
    parts = [silver[t].agg(F.min(c).alias("min_date"), F.max(c).alias("max_date")) for t, c in DATE_SOURCES.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.agg(F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"))


def build_dim_date(span: DataFrame) -> DataFrame:
    """Every day of every whole year of the span, with calendar parts."""
    days = span.where(F.col("min_date").isNotNull()).select(
        F.explode(
            F.sequence(
                F.make_date(F.year("min_date"), F.lit(1), F.lit(1)),
                F.make_date(F.year("max_date"), F.lit(12), F.lit(31)),
            )
        ).alias("date")
    )
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).cast("smallint").alias("week"),
        calendar_season(d).alias("season"),
    )


def build_dim_competition(competitions: DataFrame) -> DataFrame:
    return competitions.select(
        "competition_id", "name", "type", F.col("country_name").alias("country"), "confederation"
    )


def build_dim_club(clubs: DataFrame, dim_competition: DataFrame) -> DataFrame:
    # The competition list is small and fixed, so it is broadcast.
    x = lookup(clubs, F.broadcast(dim_competition), F.col("domestic_competition_id"), "competition_id", "__comp")
    return x.select(
        "club_id",
        "name",
        F.col("__comp").alias("competition_id"),
        F.col("stadium_name").alias("stadium"),
        "squad_size",
        "average_age",
    )


def build_dim_player(players: DataFrame) -> DataFrame:
    return players.select(
        "player_id",
        "name",
        "position",
        "sub_position",
        "date_of_birth",
        F.col("country_of_citizenship").alias("citizenship"),
        "foot",
        F.col("height_in_cm").alias("height_cm"),
    )


def build_dim_referee(games: DataFrame) -> DataFrame:
    return games.select("referee").where(F.col("referee").isNotNull()).distinct()


def build_dim_event_type(game_events: DataFrame) -> DataFrame:
    return game_events.select(F.col("type").alias("event_type")).where(F.col("event_type").isNotNull()).distinct()


def build_dim_game(
    games: DataFrame,
    dim_competition: DataFrame,
    dim_referee: DataFrame,
    dim_club: DataFrame,
) -> DataFrame:
    """Games whose competition, referee and both clubs resolve."""
    g = games.join(F.broadcast(dim_competition.select("competition_id")), "competition_id", "left_semi")
    g = g.join(dim_referee.select("referee"), "referee", "left_semi")
    clubs = dim_club.select("club_id")
    g = g.join(clubs.withColumnRenamed("club_id", "home_club_id"), "home_club_id", "left_semi")
    g = g.join(clubs.withColumnRenamed("club_id", "away_club_id"), "away_club_id", "left_semi")
    return g.select(
        "game_id",
        "competition_id",
        "referee",
        "home_club_id",
        "away_club_id",
        date_key("game_date").alias("date_key"),
        "season",
        "round",
        "game_date",
        F.col("home_club_goals").alias("home_goals"),
        F.col("away_club_goals").alias("away_goals"),
        "stadium",
        "attendance",
        _synthetic(F.col("origin")).alias("is_synthetic"),
    )


def build_fact_event(
    game_events: DataFrame,
    dim_game: DataFrame,
    dim_club: DataFrame,
    dim_event_type: DataFrame,
    dim_player: DataFrame,
) -> DataFrame:
    """One row per event whose game, club and type resolve; competition and
    referee come from the game, the band from the minute."""
    games = dim_game.select(
        "game_id",
        F.col("competition_id").alias("__competition_id"),
        F.col("referee").alias("__referee"),
        F.col("home_club_id").alias("__home"),
    )
    e = game_events.join(games, "game_id", "inner")
    e = e.join(dim_club.select("club_id"), "club_id", "left_semi")
    e = e.join(dim_event_type.select(F.col("event_type").alias("type")), "type", "left_semi")
    e = lookup(e, dim_player, F.col("player_assist_id"), "player_id", "__assist")
    return e.select(
        "game_event_id",
        date_key("game_date").alias("date_key"),
        "game_id",
        F.col("__competition_id").alias("competition_id"),
        "club_id",
        "player_id",
        F.col("__assist").alias("assist_player_id"),
        F.col("__referee").alias("referee"),
        F.col("type").alias("event_type"),
        "minute",
        minute_band("minute").alias("band"),
        F.coalesce(F.col("club_id") == F.col("__home"), F.lit(False)).alias("is_home"),
        _synthetic(F.col("origin")).alias("is_synthetic"),
    )


def build_fact_performance(
    appearances: DataFrame,
    dim_game: DataFrame,
    dim_player: DataFrame,
    dim_club: DataFrame,
) -> DataFrame:
    games = dim_game.select("game_id", F.col("competition_id").alias("__competition_id"))
    a = appearances.join(games, "game_id", "inner")
    a = a.join(dim_player.select("player_id"), "player_id", "left_semi")
    a = a.join(dim_club.select(F.col("club_id").alias("player_club_id")), "player_club_id", "left_semi")
    return a.select(
        "appearance_id",
        date_key("game_date").alias("date_key"),
        "game_id",
        "player_id",
        F.col("player_club_id").alias("club_id"),
        F.col("__competition_id").alias("competition_id"),
        "goals",
        "assists",
        "yellow_cards",
        "red_cards",
        "minutes_played",
        _synthetic(F.col("origin")).alias("is_synthetic"),
    )


def build_fact_valuation(player_valuations: DataFrame, dim_player: DataFrame, dim_club: DataFrame) -> DataFrame:
    v = player_valuations.join(dim_player.select("player_id"), "player_id", "left_semi")
    v = lookup(v, dim_club, F.col("current_club_id"), "club_id", "__club")
    return v.select(
        "player_id",
        date_key("valuation_date").alias("date_key"),
        F.col("__club").alias("club_id"),
        F.col("market_value_in_eur").alias("market_value_eur"),
        _synthetic(F.col("origin")).alias("is_synthetic"),
    )


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All gold tables (without surrogate keys) from silver tables."""
    span = date_span(silver)
    g: dict[str, DataFrame] = {"dim_date": build_dim_date(span)}
    g["dim_competition"] = build_dim_competition(silver["competitions"])
    g["dim_club"] = build_dim_club(silver["clubs"], g["dim_competition"])
    g["dim_player"] = build_dim_player(silver["players"])
    g["dim_referee"] = build_dim_referee(silver["games"])
    g["dim_event_type"] = build_dim_event_type(silver["game_events"])
    g["dim_game"] = build_dim_game(silver["games"], g["dim_competition"], g["dim_referee"], g["dim_club"])
    g["fact_event"] = build_fact_event(silver["game_events"], g["dim_game"], g["dim_club"], g["dim_event_type"], g["dim_player"])
    g["fact_performance"] = build_fact_performance(silver["appearances"], g["dim_game"], g["dim_player"], g["dim_club"])
    g["fact_valuation"] = build_fact_valuation(silver["player_valuations"], g["dim_player"], g["dim_club"])
    return g


def with_surrogate_keys(table: str, built: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Attach the surrogate (or own fact) key: existing members keep theirs,
    new members are numbered after the current maximum."""
    keys, key_col = DIMENSIONS.get(table) or FACTS[table]
    key_type = "int" if table in DIMENSIONS else "long"
    assigned = assign_surrogate_keys(existing, built, keys, key_col, key_type)
    return built.join(assigned, on=keys, how="left").select(key_col, *built.columns)


def with_fresh_keys(table: str, built: DataFrame) -> DataFrame:
    """Attach keys for a one-off result: dimensions are numbered densely; facts
    get distinct arbitrary bigints without a numbering pass."""
    if table in FACTS:
        _, key_col = FACTS[table]
        return built.select(F.monotonically_increasing_id().alias(key_col), *built.columns)
    return with_surrogate_keys(table, built, None)

