"""Links the tool calls of conversations with their results and writes every message as canonical JSON.

Calls and results meet in a join on conversation and call id.  Their order is
topological: a call follows the calls whose results it needs, and a result
follows its call, wherever the log has put them.  Arguments are checked against
the tools' schemas.  Canonical JSON has sorted keys and no free white space.

A message's place is a column of its own, so no conversation, however long, is
gathered in one task; sort by conv_id and place to read one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SQL types of the JSON values that each schema type takes.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def argument_errors(name: Column, arguments: Column, tools: dict[str, dict]) -> Column:
    """What is wrong with a call: an array of texts, empty for a valid one.

    ``arguments`` is a variant, null where the text was no JSON.  ``tools`` maps
    a tool's name to its JSON Schema, of which properties with their type and
    required count; properties that it does not list are errors.
    """
    kind = F.schema_of_variant(arguments)
    errors = F.array(F.lit("unknown tool"))
    for tool, schema in tools.items():
        found = []
        for key, rule in schema.get("properties", {}).items():
            value = F.try_variant_get(arguments, f"$['{key}']", "variant")
            wrong = ~F.schema_of_variant(value).rlike(f"^({JSON_TYPES[rule['type']]})$")
            if key in schema.get("required", ()):
                found.append(F.when(value.isNull(), f"{key} is missing"))
            found.append(F.when(value.isNotNull() & wrong, f"{key} is no {rule['type']}"))
        keys = F.coalesce(F.json_object_keys(F.to_json(arguments)), F.array().cast("array<string>"))
        unknown = F.transform(F.array_except(keys, F.array(*map(F.lit, schema.get("properties", {}))).cast("array<string>")), lambda k: F.concat(k, F.lit(" is unknown")))
        errors = F.when(name == tool, F.concat(F.array_compact(F.array(*found).cast("array<string>")), unknown)).otherwise(errors)
    return F.when(arguments.isNull() | ~kind.startswith("OBJECT"), F.array(F.lit("arguments are no JSON object"))).otherwise(errors)


def order_calls(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, turn, after, depth): where each call goes, after those it needs.

    ``calls`` has conv_id, call_id, turn and needs.  Every call points at the one
    it needs, and each round doubles the distance of all pointers, so a chain of
    a thousand calls takes ten rounds.  A need that names no call is ignored;
    calls that need each other in a circle, or a call of one, keep their own turn.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("needs"), F.lit(True).alias("exists"))
    needs = F.when(F.col("exists"), F.col("needs"))
    known = calls.join(ids, ["conv_id", "needs"], "left").select("conv_id", "call_id", "turn", needs.alias("needs"))
    # after and depth cover the calls from this one up to the one it points at.
    placed = known.select("*", F.col("turn").alias("after"), F.when(F.col("needs").isNotNull(), 1).otherwise(0).alias("depth")).checkpoint()
    longest = placed.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    distance = 1
    while distance < longest and not placed.where("needs IS NOT NULL").isEmpty():
        ahead = placed.select("conv_id", F.col("call_id").alias("needs"), F.col("needs").alias("_needs"), F.col("after").alias("_after"), F.col("depth").alias("_depth"))
        moved = placed.where("needs IS NOT NULL").join(ahead, ["conv_id", "needs"]).select(
            "conv_id", "call_id", "turn", F.col("_needs").alias("needs"), F.greatest("after", "_after").alias("after"), (F.col("depth") + F.col("_depth")).alias("depth")
        )
        placed = placed.where("needs IS NULL").unionByName(moved).checkpoint()
        distance *= 2
    circle = F.col("needs").isNotNull()
    after, depth = F.when(circle, F.col("turn")).otherwise(F.col("after")), F.when(circle, 0).otherwise(F.col("depth"))
    return placed.select("conv_id", "call_id", "turn", after.alias("after"), depth.alias("depth"))


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per distinct message: conv_id, place, role, call_id, state, errors and message (canonical JSON).

    ``messages`` has conv_id, turn, role, text, call_id, name, arguments (JSON
    text) and needs (the call whose result a call uses).  An assistant's row
    with a call_id is a call, a tool's row with one is a result.  state is null
    for other messages, and else linked, unanswered (a call without a result),
    orphan (a result without a call) or repeated (a call id used again, or a
    further result; the first turn counts, and within a turn a hash of the
    content decides).  Null ids link with nothing.
    Arguments that are no JSON stand in the message as a string.
    """
    columns = ["conv_id", "turn", "role", "text", "call_id", "name", "arguments", "needs"]
    rows = messages.select(*columns).distinct()
    is_call = F.coalesce((F.col("role") == "assistant") & F.col("call_id").isNotNull(), F.lit(False))
    is_result = F.coalesce((F.col("role") == "tool") & F.col("call_id").isNotNull(), F.lit(False))
    part = F.when(is_call, 0).when(is_result, 1)
    rows = rows.withColumns({"part": part, "mark": F.xxhash64("text", "name", "arguments", "needs")}).checkpoint()
    key = ["conv_id", "call_id"]
    first = F.min(F.struct("turn", "mark", "needs"))
    calls = order_calls(rows.where("part = 0").groupBy(*key).agg(first.alias("first")).select(*key, "first.*"))
    calls = calls.select(*key, F.col("turn").alias("call_turn"), "after", "depth")
    own = F.struct("turn", "mark")
    firsts = rows.where("part IS NOT NULL").groupBy(*key).agg(F.min(F.when(F.col("part") == 0, own)).alias("call"), F.min(F.when(F.col("part") == 1, own)).alias("result"))
    joined = rows.where("part IS NOT NULL").join(firsts.join(calls, key, "left"), key, "left")
    joined = joined.withColumns({"result_turn": F.col("result.turn"), "counts": own.eqNullSafe(F.when(F.col("part") == 0, F.col("call")).otherwise(F.col("result")))})
    plain = rows.where("part IS NULL")
    for name, kind in (("call_turn", "bigint"), ("after", "bigint"), ("depth", "int"), ("result_turn", "bigint"), ("counts", "boolean")):
        plain = plain.withColumn(name, F.lit(None).cast(kind))
    state = (
        F.when(F.col("part").isNull(), None)
        .when((F.col("part") == 1) & F.col("call_turn").isNull(), "orphan")
        .when(~F.col("counts"), "repeated")
        .when(F.col("result_turn").isNull(), "unanswered")
        .otherwise("linked")
    )
    value = F.try_parse_json("arguments")
    place = F.struct(
        F.coalesce("after", "turn").alias("turn"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("call_turn", "turn").alias("call_turn"),
        F.coalesce("call_id", F.lit("")).alias("call_id"),
        F.coalesce("part", F.lit(0)).alias("part"),
        F.col("turn").alias("own_turn"),
    )
    # Fields stand in the order of their names, nulls are left out, and a variant's keys are sorted already.
    rest = ["call_id", F.col("text").alias("content"), "name", "role"]
    message = F.when(value.isNull(), F.to_json(F.struct("arguments", *rest))).otherwise(F.to_json(F.struct(value.alias("arguments"), *rest)))
    errors = F.when(F.col("part") == 0, argument_errors(F.col("name"), value, tools))
    return plain.unionByName(joined.select(*plain.columns)).select(
        "conv_id", place.alias("place"), "role", "call_id", state.alias("state"), errors.alias("errors"), message.alias("message")
    )
