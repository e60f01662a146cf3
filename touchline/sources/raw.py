"""The seven raw football extracts: their declared source columns, lineage
columns and readers for landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared source columns of each raw table, in file order.
RAW_COLUMNS: dict[str, list[str]] = {
    "competitions": [
        "competition_id", "competition_code", "name", "sub_type", "type", "country_id", "country_name",
        "domestic_league_code", "confederation", "total_clubs", "url",
    ],
    "clubs": [
        "club_id", "club_code", "name", "domestic_competition_id", "total_market_value", "squad_size",
        "average_age", "foreigners_number", "foreigners_percentage", "national_team_players", "stadium_name",
        "stadium_seats", "net_transfer_record", "coach_name", "last_season", "filename", "url",
    ],
    "players": [
        "player_id", "first_name", "last_name", "name", "last_season", "current_club_id", "player_code",
        "country_of_birth", "city_of_birth", "country_of_citizenship", "date_of_birth", "sub_position",
        "position", "foot", "height_in_cm", "contract_expiration_date", "agent_name", "image_url",
        "international_caps", "international_goals", "current_national_team_id", "url",
        "current_club_domestic_competition_id", "current_club_name", "market_value_in_eur",
        "highest_market_value_in_eur",
    ],
    "games": [
        "game_id", "competition_id", "season", "round", "date", "home_club_id", "away_club_id",
        "home_club_goals", "away_club_goals", "home_club_position", "away_club_position",
        "home_club_manager_name", "away_club_manager_name", "stadium", "attendance", "referee", "url",
        "home_club_formation", "away_club_formation", "home_club_name", "away_club_name", "aggregate",
        "competition_type",
    ],
    "appearances": [
        "appearance_id", "game_id", "player_id", "player_club_id", "player_current_club_id", "date",
        "player_name", "competition_id", "yellow_cards", "red_cards", "goals", "assists", "minutes_played",
    ],
    "game_events": [
        "game_event_id", "date", "game_id", "minute", "type", "club_id", "club_name", "player_id",
        "description", "player_in_id", "player_assist_id",
    ],
    "player_valuations": [
        "player_id", "date", "market_value_in_eur", "current_club_name", "current_club_id",
        "player_club_domestic_competition_id",
    ],
}

# Parent-first load order.
TABLES = list(RAW_COLUMNS)

LINEAGE_COLUMNS = ["_row_id", "_load_id", "_loaded_at", "_source_file"]


def raw_schema(table: str) -> str:
    cols = ", ".join(f"`{c}` string" for c in RAW_COLUMNS[table])
    return f"{cols}, _row_id bigint, _load_id string, _loaded_at timestamp_ntz, _source_file string"


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A landed raw table stored as ``{folder}/{table}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_raw_table(spark, folder, t) for t in TABLES}
