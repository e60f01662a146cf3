"""Views of players over time: spells at clubs, moves between clubs and changes of
market value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.calendar import calendar_season_of_key


def player_club_spells(fact_performance: DataFrame) -> DataFrame:
    """Unbroken runs of a player's appearances for one club, numbered in order.  A
    return to a former club starts a new spell; a long pause does not."""
    in_order = Window.partitionBy("player_id").orderBy("date_key", "game_id", "appearance_id")
    moved = F.lag("club_id").over(in_order).eqNullSafe(F.col("club_id"))
    played = fact_performance.where(~F.col("is_synthetic")).withColumn("moved", (~moved).cast("int"))
    return played.withColumn("spell", F.sum("moved").over(in_order).cast("int")).groupBy("player_id", "spell", "club_id").agg(
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
        F.count("appearance_id").alias("appearances"),
        F.sum("goals").alias("goals"),
        F.sum("minutes_played").alias("minutes"),
    )


def valuation_trend(fact_valuation: DataFrame) -> DataFrame:
    """Market value of a player on each date with the value before it and the change;
    dates without a value are passed over."""
    in_order = Window.partitionBy("player_id").orderBy("date_key")
    valued = fact_valuation.where(~F.col("is_synthetic") & F.col("market_value_eur").isNotNull())
    before = F.lag("market_value_eur").over(in_order)
    return valued.select(
        "player_id", "date_key", "market_value_eur",
        F.lag("date_key").over(in_order).alias("prev_date_key"),
        before.alias("prev_value_eur"),
        (F.col("market_value_eur") - before).alias("change_eur"),
    )


def transfer_balance(fact_performance: DataFrame, fact_valuation: DataFrame) -> DataFrame:
    """Players who came to and left each club in a season, and what they were worth on
    the day of their first game for the new club.  A move is the step from one spell to
    the next, loans and returns included; one without a known value adds 0."""
    in_order = Window.partitionBy("player_id").orderBy("spell")
    moves = player_club_spells(fact_performance).select(
        "player_id", F.col("first_date_key").alias("date_key"), F.lag("club_id").over(in_order).alias("left"), F.col("club_id").alias("joined")
    ).where("left is not null")
    valued = fact_valuation.where(~F.col("is_synthetic") & F.col("market_value_eur").isNotNull()).select("player_id", "date_key", F.col("market_value_eur").alias("value"))
    # Rows of one day are peers, so a valuation of the day itself counts.
    until = Window.partitionBy("player_id").orderBy("date_key")
    dated = moves.unionByName(valued, allowMissingColumns=True)
    dated = dated.withColumn("value", F.last("value", ignorenulls=True).over(until)).where("joined is not null")

    value, none = F.coalesce("value", F.lit(0).cast("decimal(14,2)")), F.lit(0).cast("decimal(14,2)")
    side = lambda club, came: F.struct(
        F.col(club).alias("club_id"), F.lit(int(came)).alias("came"), (value if came else none).alias("value_in"), (none if came else value).alias("value_out")
    )
    sides = dated.select(calendar_season_of_key("date_key").alias("season"), F.inline(F.array(side("joined", True), side("left", False))))
    sums = sides.groupBy("club_id", "season").agg(
        F.sum("came").alias("arrivals"), F.sum(1 - F.col("came")).alias("departures"), F.sum("value_in").alias("value_in"), F.sum("value_out").alias("value_out")
    )
    return sums.withColumn("balance", F.col("value_in") - F.col("value_out"))
