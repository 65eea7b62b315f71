"""Chats as canonical JSON lines, with their tool calls linked to the results.

Everything is DataFrame work: calls and results are joined by conversation and call id, calls that
build on others are ordered by levels, and arguments are checked against the parameters of their tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.stored import stored

# JSON types of parameters and how the type of a parsed value starts.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL|FLOAT", "boolean": "BOOLEAN",
              "object": "OBJECT", "array": "ARRAY", "null": "VOID"}


def _levels(calls: DataFrame) -> DataFrame:
    """Level of each call: 0 without earlier calls to wait for, else one more than the highest of these.

    Calls that wait for each other in a circle, or for one that does, get no level.
    """
    known = stored(calls.select("conv_id", "call_id", F.lit(0).alias("level"))
                        .join(waits := stored(_waits(calls)), ["conv_id", "call_id"], "left_anti"))
    level = 0
    fresh = known
    while fresh.limit(1).count():
        level += 1
        ready = (waits.join(known.select("conv_id", F.col("call_id").alias("after"), "level"), ["conv_id", "after"], "left")
                 .groupBy("conv_id", "call_id").agg(F.count_if(F.col("level").isNull()).alias("open"),
                                                    F.max("level").alias("last")))
        fresh = stored(ready.where((F.col("open") == 0) & (F.col("last") == level - 1))
                            .select("conv_id", "call_id", F.lit(level).alias("level")))
        known = stored(known.unionByName(fresh))
    return known


def _waits(calls: DataFrame) -> DataFrame:
    """Pairs of a call and an existing one of the same conversation that it builds on."""
    return (calls.select("conv_id", "call_id", F.explode("after").alias("after")).distinct()
            .join(calls.select("conv_id", F.col("call_id").alias("after")), ["conv_id", "after"], "left_semi"))


def _problems() -> Column:
    """What is wrong with the arguments: not an object, missing, of another type, or not a parameter."""
    given = F.expr("try_variant_get(parsed, '$', 'map<string,variant>')")
    kinds = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    missing = F.transform(F.filter("parameters", lambda p: p["required"] & ~F.map_contains_key("given", p["name"])),
                          lambda p: F.concat(F.lit("missing: "), p["name"]))
    wrong = F.transform(F.filter("parameters", lambda p: F.map_contains_key("given", p["name"]) & ~F.call_function(
        "rlike", F.schema_of_variant(F.element_at("given", p["name"])), F.concat(F.lit("^("), kinds[p["type"]], F.lit(")")))),
        lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"]))
    unknown = F.transform(F.array_sort(F.array_except(F.map_keys("given"), F.transform("parameters", lambda p: p["name"]))),
                          lambda n: F.concat(F.lit("unknown: "), n))
    return given, F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).when(
        F.col("given").isNull(), F.array(F.lit("not a JSON object"))).otherwise(F.concat(missing, wrong, unknown))


def _calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """A row per tool call, linked if it is the first with its id; ``first`` tells which are."""
    every = (messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("nth", "call"))
             .select("conv_id", "turn", "nth", F.col("call.id").alias("call_id"), "call.name", "call.arguments", "call.after")
             .withColumn("body", F.xxhash64("name", "arguments", "after")))
    firsts = stored(every.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id")
                         .agg(F.min(F.struct("turn", "nth", "body", "after")).alias("c"))
                         .select("conv_id", "call_id", F.struct("c.turn", "c.nth", "c.body").alias("place"), "c.after"))
    results = (messages.where((F.col("role") == "tool") & F.col("tool_call_id").isNotNull())
               .groupBy("conv_id", F.col("tool_call_id").alias("call_id"))
               .agg(F.min(F.struct("turn", F.xxhash64("text").alias("body"), "text")).alias("r"))
               .select("conv_id", "call_id", F.lit(True).alias("answered"), F.col("r.text").alias("result")))
    links = (firsts.drop("after").join(results, ["conv_id", "call_id"], "left")
             .join(_levels(firsts), ["conv_id", "call_id"], "left"))
    first = F.coalesce(F.struct("turn", "nth", "body").eqNullSafe(F.col("place")) & F.col("place").isNotNull(), F.lit(False))
    given, problems = _problems()
    linked = (every.join(links, ["conv_id", "call_id"], "left").withColumn("first", first)
              .join(tools.select("name", "parameters").dropDuplicates(["name"]), "name", "left")
              .withColumn("parsed", F.try_parse_json("arguments")).withColumn("given", given).withColumn("problems", problems)
              .withColumn("result", F.when(F.col("first"), F.col("result"))))
    line = F.to_json(F.struct(F.coalesce("parsed", F.expr("cast(arguments as variant)")).alias("arguments"), "call_id",
                              "conv_id", "name", "result"), {"ignoreNullFields": "false"})
    return linked.select("conv_id", "turn", "nth", "call_id", F.when(F.col("first"), F.col("level")).alias("level"),
                         (F.col("first") & F.coalesce("answered", F.lit(False))).alias("answered"), "problems",
                         line.alias("line"), "first")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call id, in topological order within each conversation; ``chat_lines`` gives all that chats hold.

    ``messages``: conv_id, turn, role, text, tool_calls (array of id, name, arguments as JSON text, and
    ``after``, ids of calls whose results it uses) and tool_call_id on messages of role ``tool``.
    ``tools``: name and parameters (array of name, type, required).

    Returns conv_id, turn, call_id, level, answered, problems and line: the call with its result as JSON with
    sorted keys, no spaces and numbers in their shortest form. Rows come sorted by conv_id, level, turn and call_id.
    Repeated ids of a conversation keep the first call and the first result. A call without
    a result has answered = false; circular calls have a null level and come first.
    """
    order = ["conv_id", "level", "turn", "call_id"]
    return (_calls(messages, tools).where("first").dropDuplicates(["conv_id", "call_id"]).drop("nth", "first")
            .repartitionByRange(*order).sortWithinPartitions(*order))


def _said(messages: DataFrame) -> DataFrame:
    """A row per message, with what keeps a result from being linked."""
    line = F.to_json(F.struct("conv_id", "role", "text", "tool_call_id"), {"ignoreNullFields": "false"})
    rows = messages.select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), line.alias("line"),
                           F.coalesce(F.col("role") == "tool", F.lit(False)).alias("is_result"), F.xxhash64("text").alias("body"))
    results = rows.where("is_result")
    ids = (messages.where("conv_id is not null").select("conv_id", F.explode("tool_calls.id").alias("call_id"))
           .distinct().withColumn("called", F.lit(True)))
    firsts = (results.groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "body")).alias("place"))
              .join(ids, ["conv_id", "call_id"]))
    problem = (F.when(F.col("call_id").isNull(), "result without call id").when(F.col("called").isNull(), "result without call")
               .when(~F.struct("turn", "body").eqNullSafe(F.col("place")), "repeated result"))
    checked = results.join(firsts, ["conv_id", "call_id"], "left").withColumn("problems", F.array_compact(F.array(problem)))
    columns = ["conv_id", "turn", "call_id", "problems", "line"]
    return (rows.where("not is_result").withColumn("problems", F.array().cast("array<string>")).select(columns)
            .unionByName(checked.select(columns)))


def chat_lines(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every message and every tool call of all chats, in the order of the chats.

    Takes the tables of ``link_tool_calls``. Returns conv_id, turn, part, call_id, level, answered, problems and line.
    Part 0 is the message itself, with its text; parts from 1 are its calls, each with its result in the line. Sorting the
    calls of a conversation by level gives an order in which each follows those it builds on; circular ones have none.

    Nothing is left out: calls without an id or with one used before, and results without a call or after the
    first one, are not linked and say so in ``problems``. Exact copies of a message are treated alike.
    """
    unlinked = F.when(F.col("conv_id").isNull(), "call without conversation").when(
        F.col("call_id").isNull(), "call without id").when(~F.col("first"), "repeated call id")
    calls = _calls(messages, tools).withColumn("part", F.col("nth") + 1).withColumn(
        "problems", F.concat(F.array_compact(F.array(unlinked)), "problems")).drop("nth", "first")
    said = _said(messages).withColumn("part", F.lit(0))
    order = ["conv_id", "turn", "part"]
    return (said.unionByName(calls, allowMissingColumns=True)
            .select(*order, "call_id", "level", "answered", "problems", "line")
            .repartitionByRange(*order).sortWithinPartitions(*order))
