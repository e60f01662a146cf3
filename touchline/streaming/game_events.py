"""Keep silver game events current from a stream of raw event rows.

Each micro-batch is cleaned with the batch rules against static cleaned
parents (games, clubs, players) and merged into silver ``game_events`` by key, the
row with the greatest ``_row_id`` winning within and across batches.  Silver rows
have no arrival number, so a table beside them keeps it; both become current
together.  The merge is idempotent, so a batch that Spark replays after a failure
changes nothing, and progress lives in the query's checkpoint on shared storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.cleanse import ROW_ID, dedup_keep_last, split_valid
from touchline.plans.audit import append_rejects
from touchline.plans.silver import ENTITIES, rejects_from_staged, stage
from touchline.sources.raw import raw_schema
from touchline.sources.store import Warehouse

TABLE = "game_events"
ARRIVALS = "game_events_arrivals"
#: Arrival number of rows that no stream has brought: any streamed row replaces them.
LOADED = -1


def merge_latest(target: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` replace target rows of the same key unless the target
    row arrived later (greater ``_row_id``)."""
    if target is None:
        return batch
    t = target.alias("t")
    s = batch.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    j = t.join(s, cond, "full_outer")
    take_source = F.col(f"s.{keys[0]}").isNotNull() & (F.col(f"t.{keys[0]}").isNull() | (F.col(f"s.{ROW_ID}") >= F.col(f"t.{ROW_ID}")))
    return j.select(*[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in batch.columns])


def apply_batch(wh: Warehouse, parents: dict[str, DataFrame], batch: DataFrame, run_id: str) -> None:
    """Merge one batch of raw events into the silver table and add its rejected rows
    to the reject log, each once per run."""
    entity = ENTITIES[TABLE]
    staged = stage(TABLE, batch, parents).checkpoint(eager=True)
    rejects = rejects_from_staged(TABLE, staged).dropDuplicates(["source_row_id"])
    logged = wh.read_appended("meta", "etl_rejected")
    if logged is not None:  # a replayed batch finds its rejects there already
        mine = logged.where((F.col("run_id") == run_id) & (F.col("table_name") == TABLE)).select("source_row_id")
        rejects = rejects.join(mine, "source_row_id", "left_anti")
    append_rejects(wh, rejects, run_id, dt.datetime.now())
    valid, _ = split_valid(staged)
    keys = list(entity.keys)
    latest = dedup_keep_last(valid.select(*entity.columns, ROW_ID), keys).select(*entity.columns, ROW_ID)
    state = wh.candidate()
    stored, arrivals = state.read("silver", TABLE), state.read("silver", ARRIVALS)
    if stored is not None:
        stored = stored.withColumn(ROW_ID, F.lit(LOADED).cast("long")) if arrivals is None else stored.join(arrivals, keys, "left").fillna(LOADED, [ROW_ID])
    merged = merge_latest(stored, latest, keys).checkpoint(eager=True)
    state.write("silver", TABLE, merged.select(*entity.columns))
    state.write("silver", ARRIVALS, merged.select(*keys, ROW_ID))
    state.publish()


def start_game_events_stream(
    spark: SparkSession,
    source: str,
    wh: Warehouse,
    parents: dict[str, DataFrame],
    checkpoint_location: str,
    run_id: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the stream over the raw Parquet files in ``source``; it processes
    what is available in micro-batches and stops.  A restarted stream keeps its run id,
    so that its rejects are not logged again."""
    schema = raw_schema(TABLE)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(wh, parents, batch, run_id)

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
