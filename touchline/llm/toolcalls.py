"""Chat records with linked tool calls, in DataFrame operations only.

Calls and results meet in a join on their identifier.  A call may use the result of
another by naming it in its arguments; calls are put in an order in which every one
comes after those that it uses, checked against their tools' schemas, and written
as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: How arguments name the result of another call of the same conversation.
REFERENCE = r"\$\{([^}\s]+)\}"
#: Variant types that satisfy each schema type.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that use no other, else one more than the
    highest level they use.  Calls in a circle, or that use an unknown call, get none.

    Every call holds its longest known ways down to calls still open.  In each round a
    way that ends at a call with a single way onward is joined to it, so that ways
    double in length: a chain of n calls takes about log2(n) rounds.  Only calls that
    use several others of different levels, one above another, add a round each.
    """
    keys = ["conv_id", "call_id"]
    used = F.explode_outer(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE))))
    ways = calls.select(*keys, used.alias("used")).distinct().withColumn("steps", F.col("used").isNotNull().cast("bigint"))
    done = -1
    while True:
        # `used` is NULL where a way has reached the ground; `open` counts the others
        ways = ways.withColumn("open", F.count("used").over(W.partitionBy(*keys))).checkpoint()
        levels = ways.where("open = 0")
        before, done = done, levels.count()
        if done == before:
            return levels.select(*keys, F.col("steps").alias("level"))
        onward = ways.where("open <= 1").select("conv_id", F.col("call_id").alias("used"), F.col("used").alias("next"), F.col("steps").alias("more"))
        joined = ways.join(onward, ["conv_id", "used"], "left")
        # ways round a circle grow until they overflow to NULL, and stay open
        ways = joined.select(
            *keys,
            F.when(F.col("more").isNull(), F.col("used")).otherwise(F.col("next")).alias("used"),
            F.try_add("steps", F.coalesce("more", F.lit(0))).alias("steps"),
        )
        ways = ways.groupBy(*keys, "used").agg(F.max("steps").alias("steps"))


def faulty_arguments(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, call_id, faults): required arguments that are missing and arguments of
    the wrong type, by name, for calls that have any."""
    wanted = schemas.select("tool", "parameter", "type", "required")
    given = calls.select("conv_id", "call_id", "tool", F.try_parse_json("arguments").alias("given")).join(wanted, "tool")
    value = F.expr("try_variant_get(given, concat('$[\"', parameter, '\"]'), 'variant')")
    kind = F.schema_of_variant(value)
    fits = F.lit(False)
    for name, pattern in TYPES.items():
        fits = fits | ((F.col("type") == name) & kind.rlike(f"^({pattern})$"))
    wrong = F.when(value.isNull() | (kind == "VOID"), F.col("required")).otherwise(~fits)
    return given.where(wrong).groupBy("conv_id", "call_id").agg(F.array_sort(F.collect_set("parameter")).alias("faults"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """One row per call, per result without a call and per message: conv_id, call_id,
    turn, level, status, faults and record.

    `calls` holds conv_id, call_id, turn, tool and arguments (JSON text), `results`
    conv_id, call_id and content, `schemas` tool, parameter, type and required, and
    `messages`, the turns that are neither, conv_id, turn, role and content.  Within a
    conversation, level, turn and call_id give the order of the records.  status is
    "message", or the first that applies of "no call" (a result whose call is missing),
    "unknown tool", "not JSON", "bad arguments", "unresolved" (the call is in a circle
    or uses an unknown call), "no result" and "ok".  record is JSON with sorted keys and
    no spaces, NULL parts left out.

    Calls and results without conv_id or call_id cannot be linked and are left out.  Of
    those that repeat an identifier, the first by turn and content counts.  Every
    message is kept.
    """
    keys = ["conv_id", "call_id"]
    calls = calls.select(*keys, "turn", "tool", "arguments").dropna(subset=keys)
    calls = calls.groupBy(*keys).agg(F.min(F.struct("turn", "tool", "arguments")).alias("c")).select(*keys, "c.*", F.lit(True).alias("called")).checkpoint()
    results = results.select(*keys, "content").dropna(subset=keys).groupBy(*keys).agg(F.min("content").alias("content"))
    schemas = schemas.select("tool", "parameter", "type", "required").distinct()
    tools = schemas.select("tool").distinct().withColumn("known", F.lit(True))
    linked = calls.join(results, keys, "full").join(tools, "tool", "left").join(call_levels(calls), keys, "left").join(faulty_arguments(calls, schemas), keys, "left")
    parsed = F.try_parse_json("arguments")
    status = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("known").isNull(), "unknown tool")
        .when(parsed.isNull(), "not JSON")
        .when(F.col("faults").isNotNull(), "bad arguments")
        .when(F.col("level").isNull(), "unresolved")
        .when(F.col("content").isNull(), "no result")
        .otherwise("ok")
    )
    record = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), F.col("content").alias("result"), "tool"))
    linked = linked.select(*keys, "turn", "level", status.alias("status"), "faults", record.alias("record"))
    if messages is None:
        return linked
    record = F.to_json(F.struct("content", "role"))
    plain = messages.select("conv_id", "turn", F.lit(0).alias("level"), F.lit("message").alias("status"), record.alias("record"))
    return linked.unionByName(plain, allowMissingColumns=True)
