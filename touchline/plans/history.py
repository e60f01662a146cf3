"""History of members that the dimensions overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.cleanse import ROW_ID, split_valid
from touchline.plans.silver import ENTITIES

HISTORIES = ("competitions", "clubs", "players")


def member_versions(table: str, staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Every version of each member with all its silver columns, when it applied and
    which columns changed.

    The accepted rows of a key, in order of arrival, are the states of a member; equal
    states in a row are one version, and a return to an earlier state is a new one.  The
    last version equals the member's silver row.
    """
    entity = ENTITIES[table]
    keys, values = list(entity.keys), [c for c in entity.columns if c not in entity.keys]
    valid, _ = split_valid(staged)
    arrived = Window.partitionBy(*keys).orderBy(ROW_ID)
    states = valid.select(*entity.columns, ROW_ID).withColumn("before", F.lag(F.struct(*values)).over(arrived))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values]
    first = F.col("before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    starts = states.withColumns({"first": first, "changed": changed}).where(F.col("first") | (F.size("changed") > 0))
    # Copies of a raw row share its number and its time of arrival.
    times = raw.groupBy(ROW_ID).agg(F.min("_loaded_at").alias("valid_from"))
    return starts.join(times, ROW_ID).select(
        *entity.columns,
        F.row_number().over(arrived).alias("version"),
        "valid_from",
        F.lead("valid_from").over(arrived).alias("valid_to"),
        "changed",
    )


def history_report(table: str, versions: DataFrame) -> DataFrame:
    """The versions of any table in one form: member, version, times and changes."""
    key = F.col(ENTITIES[table].keys[0]).cast("string")
    return versions.select(F.lit(table).alias("table_name"), key.alias("member_id"), "version", "valid_from", "valid_to", "changed")
