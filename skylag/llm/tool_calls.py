"""Link tool calls in conversations to their results and write training lines.

Calls and results meet in a hash join on conversation and call identifier.
Messages are then ordered topologically: a result follows its call, and a call
that names another call's identifier as an argument follows that call's
results.  What comes too early moves right behind what it waits for, and all
else keeps its turn.  Arguments are checked against the tools' schemas, and each
message becomes one line of canonical JSON (sorted keys, no spaces).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.session import cut_lineage

#: Variant types that satisfy each schema type.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
         "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*"}

#: Text in quotes, and numbers of more digits than JSON values keep exactly.
QUOTED = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
LONG_NUMBER = r"[0-9][0-9.]{38,}|[0-9.]{17,}[eE]"


def _inexact(arguments: Column) -> Column:
    return F.coalesce(F.regexp(F.regexp_replace(arguments, QUOTED, ""), F.lit(LONG_NUMBER)), F.lit(False))


def _problems(arguments: Column, parameters: Column) -> Column:
    """Sorted list of what is wrong with a call's arguments; empty when valid."""
    given = F.from_json(arguments, "map<string,variant>")
    kinds = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    missing = F.transform(
        F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["parameter"])),
        lambda p: F.concat(p["parameter"], F.lit(": missing")))
    mistyped = F.transform(
        F.filter(parameters, lambda p: F.map_contains_key(given, p["parameter"]) & ~F.coalesce(
            F.regexp(F.schema_of_variant(F.try_element_at(given, p["parameter"])),
                     F.concat(F.lit("^("), F.try_element_at(kinds, p["type"]), F.lit(")$"))), F.lit(False))),
        lambda p: F.concat(p["parameter"], F.lit(": not "), p["type"]))
    unknown = F.transform(
        F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["parameter"])),
        lambda name: F.concat(name, F.lit(": unknown")))
    kept_as_text = F.filter(F.array(
        F.when(_inexact(arguments), "number too long"),
        F.when(F.try_parse_json(arguments).isNull(), "repeated key")), lambda p: p.isNotNull())
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
            .otherwise(F.array_sort(F.concat(missing, mistyped, unknown, kept_as_text))))


def _positions(calls: DataFrame, links: DataFrame) -> DataFrame | None:
    """``place`` and ``depth`` of calls that wait for others or are waited for; None when there are none.

    Each round places the calls whose needs all have a place, so there are as
    many rounds as the longest chain has calls.  Calls left over wait for each
    other in a circle, or for one that does, and have no place.
    """
    values = F.map_values(F.from_json("arguments", "map<string,variant>"))
    named = F.transform(F.filter(values, lambda v: F.schema_of_variant(v) == "STRING"),
                        lambda v: F.try_variant_get(v, "$", "string"))
    known = links.where("call_turn IS NOT NULL").select("conv_id", "call_id", "call_turn", "last_result")
    waits = cut_lineage(
        calls.where("turn = call_turn").select("conv_id", "call_id", F.explode(F.array_distinct(named)).alias("needs"))
        .distinct().join(known.select("conv_id", F.col("call_id").alias("needs")), ["conv_id", "needs"]))
    if waits.isEmpty():
        return None
    waiting = waits.select("conv_id", "call_id").distinct().withColumn("waits", F.lit(True))
    concerned = waits.select("conv_id", F.col("needs").alias("call_id")).union(waits.select("conv_id", "call_id"))
    free = F.col("waits").isNull()
    placed = cut_lineage(known.join(concerned.distinct(), ["conv_id", "call_id"])
                         .join(waiting, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", "call_turn", "last_result", F.when(free, F.col("call_turn")).alias("place"),
        F.when(free, F.lit(0)).alias("depth")))
    left = placed.where("place IS NULL").count()
    while left:
        # A call is done with its last result, or at once when it has none.
        done = (F.when(F.col("place").isNull(), None)
                .when(F.col("last_result") > F.col("place"), F.struct(F.col("last_result").alias("place"), F.lit(1).alias("depth")))
                .otherwise(F.struct("place", (F.col("depth") + F.col("last_result").isNotNull().cast("int")).alias("depth"))))
        ready = (waits.join(placed.select("conv_id", F.col("call_id").alias("needs"), done.alias("done")), ["conv_id", "needs"])
                 .groupBy("conv_id", "call_id").agg(F.max("done").alias("after"), F.count_if(F.col("done").isNull()).alias("open"))
                 .where("open = 0").drop("open"))
        moved = F.col("after.place") >= F.col("call_turn")
        found = F.col("place").isNull() & F.col("after").isNotNull()
        placed = cut_lineage(placed.join(ready, ["conv_id", "call_id"], "left").select(
            "conv_id", "call_id", "call_turn", "last_result",
            F.when(found, F.greatest("after.place", "call_turn")).otherwise(F.col("place")).alias("place"),
            F.when(found, F.when(moved, F.col("after.depth") + 1).otherwise(0)).otherwise(F.col("depth")).alias("depth")))
        before, left = left, placed.where("place IS NULL").count()
        if left == before:
            break
    return placed.select("conv_id", "call_id", "place", "depth", F.col("place").isNull().alias("circular"))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per message, in training order by ``(conv_id, place, step, turn)``.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``, and for calls
    (role ``assistant``) and results (role ``tool``) ``call_id``; calls also
    have ``tool`` and ``arguments`` (JSON text).  ``schemas``: ``tool``,
    ``parameter``, ``type`` and ``required``.  Other columns are ignored.

    ``status`` is ``answered``, ``unanswered`` or ``repeated`` for calls (an
    identifier belongs to its earliest call), ``linked`` or ``orphan`` for
    results and ``message`` for the rest.  ``problems`` lists schema
    violations of calls.  Null texts are left out of the JSON line.  Arguments
    that are no JSON, repeat a key or hold a number of too many digits stay as
    text.  Calls that wait for each other in a circle keep their turn.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    is_call = F.coalesce((F.col("role") == "assistant") & F.col("call_id").isNotNull(), F.lit(False))
    is_result = F.coalesce((F.col("role") == "tool") & F.col("call_id").isNotNull(), F.lit(False))
    links = (messages.where(is_call | is_result).groupBy("conv_id", "call_id")
             .agg(F.min(F.when(is_call, F.col("turn"))).alias("call_turn"),
                  F.max(F.when(is_result, F.col("turn"))).alias("last_result"),
                  F.max(is_result.cast("int")).alias("answers")))
    linked = messages.join(links, ["conv_id", "call_id"], "left")
    positions = _positions(linked.where(is_call), links)
    if positions is None:
        linked = linked.select("*", F.col("call_turn").alias("call_place"), F.lit(0).alias("depth"), F.lit(False).alias("circular"))
    else:
        linked = linked.join(positions, ["conv_id", "call_id"], "left").select(
            *linked.columns, F.coalesce("place", "call_turn").alias("call_place"),
            F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("circular", F.lit(False)).alias("circular"))

    parameters = schemas.groupBy("tool").agg(F.collect_set(F.struct(
        "parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))
    calls = linked.where(is_call).join(parameters, "tool", "left").withColumn(
        "problems", _problems(F.col("arguments"), F.col("parameters"))).withColumn(
        "problems", F.when(F.col("circular"), F.array_append("problems", F.lit("circular reference")))
        .otherwise(F.col("problems"))).drop("parameters")
    rest = linked.where(~is_call).withColumn("problems", F.array().cast("array<string>"))

    status = (F.when(is_call & (F.col("turn") > F.col("call_turn")), "repeated")
              .when(is_call, F.when(F.col("answers") == 1, "answered").otherwise("unanswered"))
              .when(is_result, F.when(F.col("call_turn").isNull(), "orphan").otherwise("linked"))
              .otherwise("message"))
    arguments = F.coalesce(F.when(~_inexact(F.col("arguments")), F.try_parse_json("arguments")),
                           F.col("arguments").cast("variant"))
    # Fields in the order of their names; parsed arguments are sorted already.
    line = F.to_json(F.struct(
        F.col("text").alias("content"), "role",
        F.when(is_call, F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"),
                                 F.col("tool").alias("name"))).alias("tool_call"),
        F.when(is_result, F.col("call_id")).alias("tool_call_id")))
    first_call = is_call & (F.col("turn") == F.col("call_turn"))
    behind = F.col("call_place") >= F.col("turn")
    return calls.unionByName(rest).select(
        "conv_id", F.when(is_result, F.greatest("turn", "call_place")).when(first_call, F.col("call_place"))
        .otherwise(F.col("turn")).alias("place"),
        F.when(is_result, F.when(behind, F.col("depth") + 1).otherwise(1)).when(first_call, F.col("depth"))
        .otherwise(0).alias("step"),
        "turn", "role", "call_id", status.alias("status"), "problems", line.alias("line"))
