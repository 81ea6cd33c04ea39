"""Link the tool calls of chats to their results and write them as messages.

Calls and results meet by conversation and call id. Calls of a conversation are
ordered so that each follows those whose results it uses; arguments are checked
against the tool's schema; and every call with its result becomes one canonical
JSON text, with sorted keys and no spaces, so equal calls give equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldnote.llm.staging import Scratch

KEY = ["conv_id", "call_id"]


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON text) and ``uses`` (ids of calls whose results it needs, or null).
    ``results``: ``conv_id``, ``call_id``, ``content``. ``schemas``: per unique
    ``name``, ``required`` (names of arguments) and ``types`` (from argument to
    ``string``, ``number``, ``boolean``, ``object`` or ``array``).

    One row per call: ``conv_id``, ``call_id``, ``turn``, ``step`` (0 for calls
    that use no other, else one more than the last they use), ``problem`` and
    ``message``. ``problem`` is the first that applies of ``repeated_call``,
    ``unordered`` (uses a missing call, or one that waits for it),
    ``unknown_tool``, ``bad_json``, ``missing_argument``, ``unknown_argument``,
    ``wrong_type`` and ``no_result``, or null. Of repeated calls and results the
    first counts, by turn or content and then text. Rows with a null key take no
    part; results without a call are dropped."""
    scratch = Scratch(calls.sparkSession, "toolcalls")
    order = F.struct("turn", "name", "arguments", "uses")
    unique = scratch.save(calls.where("conv_id is not null and call_id is not null")
                          .groupBy(KEY).agg(F.min(order).alias("call"), F.count("*").alias("copies"))
                          .select(*KEY, "call.*", "copies"))
    answers = (results.where("conv_id is not null and call_id is not null")
               .groupBy(KEY).agg(F.min(F.struct("content")).alias("result")))
    linked = (unique.join(_steps(unique, scratch), KEY, "left").join(answers, KEY, "left")
              .join(schemas.select("name", "required", "types"), "name", "left")
              .withColumn("parsed", F.try_parse_json("arguments")))
    message = F.to_json(F.struct(
        F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result")),
        {"ignoreNullFields": "false"})
    return linked.select(*KEY, "turn", "step", _problem().alias("problem"), message.alias("message"))


def _steps(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """Order calls in rounds: each takes those that only use calls placed
    before. What uses itself, directly or not, is never placed."""
    needs = scratch.save(calls.select(*KEY, F.explode(F.array_distinct("uses")).alias("used")))
    placed = scratch.save(calls.join(needs, KEY, "left_anti").select(*KEY, F.lit(0).alias("step")))
    waiting, step = needs, 0
    while True:
        step += 1
        before = placed.select("conv_id", F.col("call_id").alias("used"), F.lit(True).alias("ready"))
        ready = (waiting.join(before, ["conv_id", "used"], "left").groupBy(KEY)
                 .agg(F.every(F.col("ready").isNotNull()).alias("all")).where("all").select(*KEY, F.lit(step).alias("step")))
        ready = scratch.save(ready)
        if not ready.take(1):
            return placed
        waiting = scratch.save(waiting.join(ready, KEY, "left_anti"))
        placed = scratch.save(placed.union(ready))


def _problem() -> Column:
    given = F.from_json("arguments", "map<string,string>")
    names = F.coalesce(F.map_keys(given), F.array().cast("array<string>"))
    kinds = F.from_json("arguments", "map<string,variant>")

    def wrong(name: Column) -> Column:
        kind = F.lower(F.schema_of_variant(F.element_at(kinds, name)))
        simple = (F.when(kind.rlike(r"^(bigint|double|decimal|float)"), "number")
                  .when(kind.startswith("object"), "object").when(kind.startswith("array"), "array").otherwise(kind))
        return simple != F.element_at("types", name)

    return (F.when(F.col("copies") > 1, "repeated_call")
            .when(F.col("step").isNull(), "unordered")
            .when(F.col("types").isNull(), "unknown_tool")
            .when(F.col("parsed").isNull() | ~F.schema_of_variant("parsed").startswith("OBJECT"), "bad_json")
            .when(F.size(F.array_except("required", names)) > 0, "missing_argument")
            .when(F.size(F.array_except(names, F.map_keys("types"))) > 0, "unknown_argument")
            .when(F.exists(names, wrong), "wrong_type")
            .when(F.col("result").isNull(), "no_result"))
