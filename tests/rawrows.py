"""Builds small raw tables (all text plus lineage) from a few given fields."""

import datetime as dt

from touchline.sources.raw import RAW_COLUMNS, raw_schema

LOADED_AT = dt.datetime(2024, 1, 1, 12, 0, 0)


def raw_frame(spark, table, rows):
    cols = RAW_COLUMNS[table]
    data = []
    for i, r in enumerate(rows, start=1):
        rid = r.get("_row_id", i)
        data.append(tuple(r.get(c) for c in cols) + (rid, "load-1", LOADED_AT, f"{table}.csv"))
    return spark.createDataFrame(data, raw_schema(table))


def base_raw(spark):
    """A consistent little world: two competitions, three clubs, three players,
    two games."""
    return {
        "competitions": raw_frame(spark, "competitions", [
            {"competition_id": "L1", "name": "League One", "type": "first_tier", "country_name": "Aland", "confederation": "europa"},
            {"competition_id": "C1", "name": "Cup", "type": "domestic_cup", "country_name": "Aland", "confederation": "europa"},
        ]),
        "clubs": raw_frame(spark, "clubs", [
            {"club_id": "1", "name": "Alpha", "domestic_competition_id": "L1", "squad_size": "25", "average_age": "25.5", "stadium_name": "A Park"},
            {"club_id": "2", "name": "Beta", "domestic_competition_id": "L1", "squad_size": "22", "average_age": "24.0", "stadium_name": "B Park"},
            {"club_id": "3", "name": "Gamma", "domestic_competition_id": "L1", "squad_size": "20", "average_age": "27.1", "stadium_name": "C Park"},
        ]),
        "players": raw_frame(spark, "players", [
            {"player_id": "10", "name": "P Ten", "current_club_id": "1", "date_of_birth": "2000-01-01", "position": "Attack", "sub_position": "Centre-Forward", "height_in_cm": "180", "market_value_in_eur": "1000000"},
            {"player_id": "11", "name": "P Eleven", "current_club_id": "2", "date_of_birth": "1999-05-05", "position": "Defender", "sub_position": "Centre-Back", "height_in_cm": "190", "market_value_in_eur": "500000"},
            {"player_id": "12", "name": "P Twelve", "current_club_id": "3", "date_of_birth": "1998-02-02", "position": "Goalkeeper", "sub_position": "Goalkeeper", "height_in_cm": "195", "market_value_in_eur": "250000"},
        ]),
        "games": raw_frame(spark, "games", [
            {"game_id": "100", "competition_id": "L1", "season": "2020", "date": "2020-08-15", "home_club_id": "1", "away_club_id": "2", "home_club_goals": "2", "away_club_goals": "1", "referee": "Ref A", "attendance": "1000", "round": "1"},
            {"game_id": "101", "competition_id": "L1", "season": "2020", "date": "2021-02-10", "home_club_id": "2", "away_club_id": "3", "home_club_goals": "0", "away_club_goals": "0", "referee": "Ref B", "attendance": "2000", "round": "2"},
        ]),
        "appearances": raw_frame(spark, "appearances", [
            {"appearance_id": "100_10", "game_id": "100", "player_id": "10", "player_club_id": "1", "date": "2020-08-15", "goals": "2", "assists": "0", "yellow_cards": "1", "red_cards": "0", "minutes_played": "90"},
            {"appearance_id": "100_11", "game_id": "100", "player_id": "11", "player_club_id": "2", "date": "", "goals": "0", "assists": "1", "yellow_cards": "0", "red_cards": "0", "minutes_played": "90"},
        ]),
        "game_events": raw_frame(spark, "game_events", [
            {"game_event_id": "e1", "game_id": "100", "minute": "10", "type": "Goals", "club_id": "1", "player_id": "10", "player_assist_id": "11"},
            {"game_event_id": "e2", "game_id": "100", "minute": "95", "type": "Cards", "club_id": "2", "player_id": "11"},
        ]),
        "player_valuations": raw_frame(spark, "player_valuations", [
            {"player_id": "10", "date": "2020-08-01", "market_value_in_eur": "1000000", "current_club_id": "1"},
            {"player_id": "11", "date": "2021-02-01", "market_value_in_eur": "500000", "current_club_id": "2"},
        ]),
    }
