"""Generic cleansing operators: ordered reject rules, parent lookups, last-arrival
deduplication and the split into valid and rejected rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE = "_rule"
REASON = "_reason"
BAD_CELLS = "_bad_cells"
NULLED_KEYS = "_nulled_keys"
ROW_ID = "_row_id"

HELPER_COLUMNS = [RULE, REASON, BAD_CELLS, NULLED_KEYS]


@dataclass(frozen=True)
class Rule:
    """A reject rule: rows where ``condition`` is true fail with ``rule_id``.
    A NULL condition passes."""

    condition: Column
    rule_id: str
    reason: str


def first_failing_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """Columns holding the id and reason of the first rule that fails, or NULL."""
    rule_col = None
    reason_col = None
    for r in rules:
        if rule_col is None:
            rule_col = F.when(r.condition, F.lit(r.rule_id))
            reason_col = F.when(r.condition, F.lit(r.reason))
        else:
            rule_col = rule_col.when(r.condition, F.lit(r.rule_id))
            reason_col = reason_col.when(r.condition, F.lit(r.reason))
    if rule_col is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return rule_col, reason_col


def lookup(
    df: DataFrame,
    parent: DataFrame,
    child_key: Column,
    parent_key: str,
    found_as: str,
    carry: dict[str, str] | None = None,
    salt: int = 64,
) -> DataFrame:
    """Left-join ``parent`` on ``child_key == parent_key`` and expose the
    matched parent key as ``found_as`` (NULL when absent), plus the ``carry``
    columns renamed as given.

    Child rows without a key can never match, so their join key is replaced by
    a salted value that no parent can hold: NULL keys would otherwise all hash
    to one shuffle partition.
    """
    carry = carry or {}
    probe_col = f"{found_as}__probe"
    key_type = parent.schema[parent_key].dataType
    # Any stable per-row value spreads the keyless rows; the row id is cheapest.
    spread_on = [F.col(ROW_ID)] if ROW_ID in df.columns else [F.col(c) for c in df.columns]
    spread = F.pmod(F.xxhash64(*spread_on), F.lit(salt))
    if isinstance(key_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        # Integral keys: probe as bigint; the salt values lie below any int.
        impossible = F.lit(-(2**40)) - spread
        probe = F.coalesce(child_key.try_cast("long"), impossible)
        parent_probe = F.col(parent_key).cast("long")
    else:
        impossible = F.concat(F.lit("\u0000absent:"), spread.cast("string"))
        probe = F.coalesce(child_key.cast("string"), impossible)
        parent_probe = F.col(parent_key).cast("string")
    p = parent.select(
        parent_probe.alias(probe_col),
        F.col(parent_key).alias(found_as),
        *[F.col(s).alias(t) for s, t in carry.items()],
    ).dropDuplicates([probe_col])
    return df.withColumn(probe_col, probe).join(p, on=probe_col, how="left").drop(probe_col)


def broadcast_if_few(members: DataFrame, most: int = 100_000) -> DataFrame:
    """``members`` marked for broadcast if it has at most ``most`` rows, which are
    counted.  A join on a column with a few heavy values, such as an event type, then
    needs no shuffle that would send each value to one task.  Larger tables are left
    to a shuffled join, whose heavy partitions adaptive execution splits."""
    return F.broadcast(members) if members.limit(most + 1).count() <= most else members


def dedup_keep_last(df: DataFrame, keys: list[str], order: str = ROW_ID) -> DataFrame:
    """One row per key: the row with the greatest ``order`` wins.

    Runs as a hash aggregate with map-side partial aggregation, so a key that
    holds a large share of the rows is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])
    )


def split_valid(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (no failing rule) and rejected rows of a classified frame."""
    return staged.where(F.col(RULE).isNull()), staged.where(F.col(RULE).isNotNull())


def reject_records(rejected: DataFrame, table: str, payload_columns: list[str]) -> DataFrame:
    """Reject-log rows: table, source row, rule, reason and the typed row as JSON
    with NULLs written as null, plus its ``_row_id``."""
    payload = F.to_json(
        F.struct(*[F.col(c) for c in payload_columns], F.col(ROW_ID)),
        {"ignoreNullFields": "false"},
    )
    return rejected.select(
        F.lit(table).alias("table_name"),
        F.col(ROW_ID).cast("long").alias("source_row_id"),
        F.col(RULE).alias("rule_id"),
        F.col(REASON).alias("reason"),
        payload.alias("raw_record"),
    )
