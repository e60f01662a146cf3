"""Table merges expressed as DataFrame functions from the current table state
and a source to the next state.  Plain Parquet has no MERGE, so the caller
writes the returned frame as a new version of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTION = "_action"
INSERT, UPDATE, UNCHANGED, KEPT = "insert", "update", "unchanged", "kept"

_IN_T = "__in_target"
_IN_S = "__in_source"


def _joined(target: DataFrame, source: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    t_cols = [c for c in target.columns if c not in keys]
    s_cols = [c for c in source.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias(f"t__{c}") for c in t_cols], F.lit(True).alias(_IN_T))
    s = source.select(*keys, *[F.col(c).alias(f"s__{c}") for c in s_cols], F.lit(True).alias(_IN_S))
    j = t.join(s, on=keys, how="full_outer")
    j = j.withColumn(_IN_T, F.coalesce(F.col(_IN_T), F.lit(False))).withColumn(_IN_S, F.coalesce(F.col(_IN_S), F.lit(False)))
    return j, t_cols, s_cols


def _merged_value(c: str, listed: set[str], t_cols: list[str], s_cols: list[str]):
    in_t, in_s = F.col(_IN_T), F.col(_IN_S)
    tv = F.col(f"t__{c}") if c in t_cols else F.lit(None)
    sv = F.col(f"s__{c}") if c in s_cols else F.lit(None)
    if c in listed:
        # A source NULL overwrites: the flag decides, not coalesce.
        return F.when(in_s, sv).otherwise(tv)
    return F.when(in_t, tv).otherwise(sv)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Insert source keys missing from the target and overwrite the listed
    ``columns`` of existing keys.  Unlisted columns keep the target's value
    when the key exists; nothing is deleted.  ``columns`` defaults to every
    non-key source column."""
    j, t_cols, s_cols = _joined(target, source, keys)
    listed = set(s_cols if columns is None else columns)
    out_cols = list(target.columns) + [c for c in source.columns if c not in target.columns]
    return j.select(*[F.col(c) if c in keys else _merged_value(c, listed, t_cols, s_cols).alias(c) for c in out_cols])


def upsert_changed(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    compare: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """As :func:`upsert`, but a key present on both sides is only updated when
    some ``compare`` column differs under null-safe comparison.  The result
    carries ``_action``: insert, update, unchanged (in both, equal) or kept
    (only in the target)."""
    j, t_cols, s_cols = _joined(target, source, keys)
    compare = [c for c in (compare if compare is not None else s_cols) if c in t_cols and c in s_cols]
    listed = set(s_cols if columns is None else columns)
    same = F.struct(*[F.col(f"t__{c}") for c in compare]).eqNullSafe(F.struct(*[F.col(f"s__{c}") for c in compare])) if compare else F.lit(True)
    in_t, in_s = F.col(_IN_T), F.col(_IN_S)
    action = (
        F.when(in_s & ~in_t, F.lit(INSERT))
        .when(in_s & in_t & ~same, F.lit(UPDATE))
        .when(in_s & in_t, F.lit(UNCHANGED))
        .otherwise(F.lit(KEPT))
    )
    j = j.withColumn(ACTION, action)
    takes_source = F.col(ACTION).isin(INSERT, UPDATE)
    out_cols = list(target.columns) + [c for c in source.columns if c not in target.columns]
    exprs = []
    for c in out_cols:
        if c in keys:
            exprs.append(F.col(c))
            continue
        tv = F.col(f"t__{c}") if c in t_cols else F.lit(None)
        sv = F.col(f"s__{c}") if c in s_cols else F.lit(None)
        if c in listed:
            exprs.append(F.when(takes_source, sv).otherwise(tv).alias(c))
        else:
            exprs.append(F.when(in_t, tv).otherwise(sv).alias(c))
    return j.select(*exprs, F.col(ACTION))


def action_counts(merged: DataFrame) -> dict[str, int]:
    """Rows per action of an :func:`upsert_changed` result (a four-row report)."""
    rows = merged.groupBy(ACTION).count().collect()
    counts = {INSERT: 0, UPDATE: 0, UNCHANGED: 0, KEPT: 0}
    counts.update({r[ACTION]: r["count"] for r in rows})
    return counts


def insert_missing(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` whose keys are absent from ``target``."""
    return source.join(target.select(*keys), on=keys, how="left_anti")
