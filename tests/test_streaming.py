"""Streaming silver game events: micro-batches, restarts and replays end in the
same table as the batch cleaning."""

import os

from pyspark.sql import functions as F
from touchline.plans.warehouse import RunContext, silver_load, silver_tables
from touchline.sources.store import Warehouse
from touchline.streaming.game_events import apply_batch, merge_latest

from rawrows import base_raw, raw_frame


def test_merge_latest_keeps_the_later_arrival(spark):
    target = spark.createDataFrame([("a", 1, 5), ("b", 2, 9)], "k string, v int, _row_id long")
    batch = spark.createDataFrame([("a", 10, 7), ("b", 20, 3), ("c", 30, 1)], "k string, v int, _row_id long")
    got = {r["k"]: r["v"] for r in merge_latest(target, batch, ["k"]).collect()}
    assert got == {"a": 10, "b": 2, "c": 30}
    again = {r["k"]: r["v"] for r in merge_latest(merge_latest(target, batch, ["k"]), batch, ["k"]).collect()}
    assert again == got


def test_streamed_rows_join_a_loaded_table(spark, scratch_dir):
    raw = base_raw(spark)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    silver_load(wh, raw, RunContext())
    event = {"game_id": "101", "type": "Goals", "club_id": "3"}
    first = raw_frame(spark, "game_events", [event | {"game_event_id": "e2", "minute": "50", "_row_id": 9}, event | {"game_event_id": "e9", "minute": "60", "_row_id": 8}])
    late = raw_frame(spark, "game_events", [event | {"game_event_id": "e2", "minute": "70", "_row_id": 7}, event | {"game_event_id": "e9", "minute": "80", "_row_id": 10}])
    for batch in (first, late, late):
        apply_batch(wh, silver_tables(wh), batch, "run-1")
    # a new reader finds the loaded event, the one replaced by the stream, and the new one
    stored = silver_tables(Warehouse(spark, f"{scratch_dir}/wh"))["game_events"]
    assert {r.game_event_id: r.minute for r in stored.collect()} == {"e1": 10, "e2": 50, "e9": 80}
