"""Tool calls of chats: link them with their results, order, check and serialise them.

Everything is joins, aggregates and SQL functions.  No step gathers a conversation
in one task, so a conversation of any length is spread over the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlepath.session import materialize

#: Variant types, without their parameters, that satisfy each JSON schema type.
TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
    "null": ["VOID"],
}

KEY = ["conv_id", "call_id"]


def call_depths(calls: DataFrame, spark: SparkSession) -> DataFrame:
    """How many calls each call follows: ``conv_id, call_id, depth``.

    ``after`` names the call whose result a call needs.  Every round doubles the
    distance that a call looks back, so rounds grow with the logarithm of the
    longest chain.  Calls in or behind a circle have no depth; an unknown ``after``
    counts as none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("there"))
    state = calls.select(*KEY, F.col("after").alias("up")).join(known, ["conv_id", "up"], "left")
    up, steps = F.when(F.col("there"), F.col("up")), F.when(F.col("there"), 1).otherwise(0).cast("long")
    state = state.select(*KEY, up.alias("up"), steps.alias("depth"))
    state = materialize(state, spark, "call-depths")
    for _ in range(1 + math.ceil(math.log2(1 + state.count()))):
        if state.where("up is not null").isEmpty():
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = state.join(above, ["conv_id", "up"], "left").select(*KEY, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        state = materialize(state, spark, "call-depths")
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _has_type(value: Column, wanted: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    allowed = F.create_map(*[x for name, kinds in TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, kinds)))])
    return F.array_contains(F.coalesce(F.try_element_at(allowed, wanted), F.array(kind)), kind)


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, in order of the parameters' names.

    ``arguments`` is a map of variants, NULL if the text is no JSON object;
    ``parameters`` is an array of (name, type, required), NULL for an unknown tool.
    """
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(arguments, p["name"])), lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.filter(parameters, lambda p: F.map_contains_key(arguments, p["name"]) & ~_has_type(F.try_element_at(arguments, p["name"]), p["type"]))
    wrong = F.transform(wrong, lambda p: F.concat(F.lit("no "), p["type"], F.lit(": "), p["name"]))
    unknown = F.transform(F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["name"])), lambda name: F.concat(F.lit("unknown "), name))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("no JSON object")))
        .otherwise(F.array_sort(F.concat(missing, wrong, unknown)))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame, spark: SparkSession) -> DataFrame:
    """One row for every call and for every result without a call.

    ``calls``: conv_id, call_id, turn, after, tool, arguments (JSON text);
    ``results``: conv_id, call_id, turn, content; ``schemas``: tool, name, type,
    required.  Other columns are ignored.  Of repeated ids, the earliest turn counts,
    then the smallest text.  Rows without an id are left out, as nothing can be
    linked with them.

    Returns ``conv_id``, ``call_id``, ``depth`` and ``turn`` (sorted by these, every
    call comes after the one it needs), ``status`` (``linked``, ``unanswered``,
    ``early`` for a result before its call, ``circular`` or ``orphan``), ``errors`` of
    the arguments, and ``json``: the call with its result as JSON with sorted keys and
    no spaces.  Arguments that are no JSON stand in it as ``text``.
    """
    named = "conv_id is not null and call_id is not null"
    calls = calls.where(named).groupBy(*KEY).agg(F.min(F.struct("turn", "tool", "arguments", "after")).alias("call")).select(*KEY, "call.*")
    results = results.where(named).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result"))
    parameters = schemas.groupBy("tool").agg(F.array_sort(F.collect_set(F.struct("name", "type", "required"))).alias("parameters"))
    depths = call_depths(calls, spark)
    parsed = F.try_parse_json("arguments")
    linked = calls.withColumn("called", F.lit(True)).join(depths, KEY).join(parameters, "tool", "left").join(results, KEY, "full")
    linked = linked.withColumn("parsed", parsed).withColumn("map", F.try_variant_get("parsed", "$", "map<string,variant>"))
    status = (
        F.when(F.col("called").isNull(), "orphan")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("result").isNull(), "unanswered")
        .when(F.col("result.turn") < F.col("turn"), "early")
        .otherwise("linked")
    )
    message = F.struct(
        F.coalesce("parsed", F.when(F.col("arguments").isNotNull(), F.to_variant_object(F.struct(F.col("arguments").alias("text"))))).alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        F.col("result.content").alias("result"),
    )
    return linked.select(
        *KEY,
        "depth",
        F.coalesce("turn", "result.turn").alias("turn"),
        status.alias("status"),
        F.when(F.col("called"), argument_errors(F.col("map"), F.col("parameters"))).otherwise(F.array().cast("array<string>")).alias("errors"),
        F.to_json(message).alias("json"),
    )
