"""Serving queries over the stored aggregates and facts.

Top-k queries end in ``orderBy(...).limit(n)``, which Spark runs as a
per-partition top-k followed by a merge of at most ``n`` rows per partition;
positions are numbered on those ``n`` rows only.  Every ordering has a full
tie-break, and NULL placement is stated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _positions(top: DataFrame, order: list[Column], cols: list[str]) -> DataFrame:
    # ``top`` holds at most n rows, so one ordered window over it is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *cols)


def top_scorers(agg_player_season: DataFrame, n: int = 20) -> DataFrame:
    """The n (player, competition, season) rows with the most goals overall."""
    order = [F.col("goals").desc(), F.col("player_id").asc(), F.col("competition_id").asc(), F.col("season").asc()]
    cols = ["player_id", "competition_id", "season", "goals"]
    top = agg_player_season.select(*cols).orderBy(*order).limit(n)
    return _positions(top, order, cols).orderBy("position")


def latest_standings(agg_club_season: DataFrame, n: int = 20) -> DataFrame:
    """The n clubs with the most points in the latest season present."""
    latest = agg_club_season.select(F.max("season")).scalar()
    order = [F.col("points").desc(), F.col("club_id").asc()]
    top = agg_club_season.where(F.col("season") == latest).select("club_id", "points").orderBy(*order).limit(n)
    return _positions(top, order, ["club_id", "points"]).orderBy("position")


def events_per_band(fact_event: DataFrame, real_only: bool = False) -> DataFrame:
    """Events per 15-minute band, the missing-minute band (NULL) last."""
    e = fact_event.where(~F.col("is_synthetic")) if real_only else fact_event
    return (
        e.groupBy("band")
        .agg(F.count(F.lit(1)).cast("long").alias("events"))
        .orderBy(F.col("band").asc_nulls_last())
    )


def strictest_referees(agg_referee_discipline: DataFrame, n: int = 20) -> DataFrame:
    """Referees by the sum of their per-season cards-per-90 rates, NULL last."""
    sums = agg_referee_discipline.groupBy("referee").agg(F.sum("cards_per_90").cast("decimal(38,4)").alias("rate_sum"))
    order = [F.col("rate_sum").desc_nulls_last(), F.col("referee").asc()]
    top = sums.orderBy(*order).limit(n)
    return _positions(top, order, ["referee", "rate_sum"]).orderBy("position")


def home_away_page(agg_home_away: DataFrame, n: int = 50) -> DataFrame:
    """The first n rows of the home/away aggregate in grain order."""
    return agg_home_away.orderBy("competition_id", "season").limit(n)


def events_per_competition(fact_event: DataFrame, dim_competition: DataFrame, n: int = 20) -> DataFrame:
    """The n competition names with the most events, synthetic events included.

    Events are counted per competition first, so the name lookup joins one
    row per competition instead of one per event."""
    per_comp = fact_event.groupBy("competition_id").agg(F.count(F.lit(1)).alias("__n"))
    named = per_comp.join(F.broadcast(dim_competition.select("competition_id", "name")), "competition_id", "inner")
    by_name = named.groupBy("name").agg(F.sum("__n").cast("long").alias("events"))
    order = [F.col("events").desc(), F.col("name").asc()]
    top = by_name.orderBy(*order).limit(n)
    return _positions(top, order, ["name", "events"]).orderBy("position")


def event_counts(fact_event: DataFrame) -> DataFrame:
    """Events per competition, band and provenance: a bounded pre-aggregate
    (competitions x 8 bands x 2) from which the band and competition counts
    are served without scanning the event fact."""
    return fact_event.groupBy("competition_id", "band", "is_synthetic").agg(F.count(F.lit(1)).cast("long").alias("events"))


def events_per_band_from_counts(counts: DataFrame, real_only: bool = False) -> DataFrame:
    c = counts.where(~F.col("is_synthetic")) if real_only else counts
    return c.groupBy("band").agg(F.sum("events").cast("long").alias("events")).orderBy(F.col("band").asc_nulls_last())


def events_per_competition_from_counts(counts: DataFrame, dim_competition: DataFrame, n: int = 20) -> DataFrame:
    per_comp = counts.groupBy("competition_id").agg(F.sum("events").alias("__n"))
    named = per_comp.join(F.broadcast(dim_competition.select("competition_id", "name")), "competition_id", "inner")
    by_name = named.groupBy("name").agg(F.sum("__n").cast("long").alias("events"))
    order = [F.col("events").desc(), F.col("name").asc()]
    top = by_name.orderBy(*order).limit(n)
    return _positions(top, order, ["name", "events"]).orderBy("position")
