"""Tool calls in chats, linked to their results and written as canonical JSON.

An assistant message may hold ``{"tool_calls": [{"id", "name", "arguments",
"after"}]}``, where ``after`` lists the ids of calls whose results it needs.
A tool message holds ``{"tool_call_id", "content"}``.  Calls and results are
joined by conversation and id, ordered so that each call follows those it
needs, and checked against the schemas of the tools.

Everything is made of Spark's own functions.  The result has a row for each
call, so a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.plans.workspace import ensure_checkpoint_dir

CALLS = "struct<tool_calls:array<struct<id:string,name:string,arguments:string,after:array<string>>>>"
RESULT = "struct<tool_call_id:string,content:string>"

#: What a value's type in parsed JSON may be for each type of a schema.
TYPES = {
    "string": "^STRING",
    "integer": "^BIGINT",
    "number": "^(BIGINT|DOUBLE|DECIMAL)",
    "boolean": "^BOOLEAN",
    "array": "^ARRAY",
    "object": "^OBJECT",
}


def tool_calls(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, place, call_id, name, arguments, after) of every call."""
    parsed = messages.where("role = 'assistant' AND text LIKE '%tool_calls%'").select(
        "conv_id", "turn", F.posexplode(F.from_json("text", CALLS)["tool_calls"]).alias("place", "call")
    )
    return parsed.select(
        "conv_id",
        "turn",
        "place",
        F.col("call.id").alias("call_id"),
        "call.name",
        "call.arguments",
        F.array_distinct(F.coalesce("call.after", F.array().cast("array<string>"))).alias("after"),
    )


def _far_needs(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, needed, plus) of calls that need a single other one:
    the end of the chain of such calls behind each, and its length.

    The reach doubles in each round, so a chain of a thousand calls takes ten.
    Calls in a circle have no end and are left out."""
    once = calls.groupBy("conv_id", "call_id").agg(F.count("*").alias("n"), F.first("after").alias("after"))
    single = once.where("n = 1 AND size(after) = 1").select("conv_id", "call_id", F.col("after")[0].alias("needed"), F.lit(1).alias("plus"))
    single = single.checkpoint()
    links, is_open = single, True
    for _ in range(single.count().bit_length() + 1):
        ahead = links.select("conv_id", F.col("call_id").alias("needed"), F.col("needed").alias("further"), F.col("plus").alias("more"))
        reached = links.join(ahead, ["conv_id", "needed"], "left")
        is_open = not reached.where("more IS NOT NULL").isEmpty()
        if not is_open:
            break
        links = reached.select(
            "conv_id", "call_id", F.when(F.col("more").isNotNull(), F.col("further")).otherwise(F.col("needed")).alias("needed"),
            (F.col("plus") + F.coalesce("more", F.lit(0))).alias("plus"),
        ).checkpoint()
    ends = single.select("conv_id", F.col("call_id").alias("needed"))
    return links.join(ends, ["conv_id", "needed"], "left_anti") if is_open else links


def ordered(calls: DataFrame) -> DataFrame:
    """``calls`` with ``step``: 0 for those that need no other, and otherwise
    one more than the last that they need.  Calls in a circle, or that need
    one that does not exist, have none."""
    ensure_checkpoint_dir(calls.sparkSession)
    key = ["conv_id", "turn", "place"]
    order = calls.select(*key, "call_id", "after").checkpoint()  # without the arguments, which may be long
    done = order.where("size(after) = 0").select(*key, "call_id", F.lit(0).alias("step"))
    needs = order.where("size(after) > 0").select(*key, "call_id", F.size("after").alias("n"), F.explode("after").alias("needed"))
    if needs.isEmpty():
        return calls.join(done.select(*key, "step"), key, "left")
    far = _far_needs(order).withColumnRenamed("needed", "far")
    needs = needs.join(far, ["conv_id", "call_id"], "left").select(
        *key, "call_id", "n", F.coalesce("far", "needed").alias("needed"), F.coalesce("plus", F.lit(1)).alias("plus")
    )
    needs, latest = needs.checkpoint(), done
    while not needs.isEmpty() and not latest.isEmpty():
        ready = done.groupBy("conv_id", F.col("call_id").alias("needed")).agg(F.max("step").alias("step"))
        met = needs.join(ready, ["conv_id", "needed"], "left").groupBy(*key, "call_id", "n")
        latest = (
            met.agg(F.count("step").alias("met"), F.max(F.col("step") + F.col("plus")).alias("step"))
            .where("met = n")
            .select(*key, "call_id", "step")
            .checkpoint()
        )
        done = done.union(latest)
        needs = needs.join(latest.select(*key), key, "left_anti").checkpoint()
    return calls.join(done.select(*key, "step"), key, "left")


def linked_calls(messages: DataFrame, schemas: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """A row for each tool call in ``messages`` (conv_id, turn, role, text).

    ``step``, then ``turn`` and ``place``, order a conversation's calls.
    ``schemas`` maps a tool's name to its arguments' (type, required).
    ``status`` is ``ok`` or the first of: ``no_id``, ``unknown_tool``,
    ``bad_json``, ``bad_arguments``, ``no_order``, ``no_result``.  ``record``
    is the call with its result, as JSON with sorted keys and no spaces; it is
    null unless the arguments are JSON.  A result given more than once counts
    once, the earliest; calls that share an id share its result.  Messages that
    are null or not JSON hold no calls.
    """
    results = (
        messages.where("role = 'tool'")
        .select("conv_id", "turn", F.from_json("text", RESULT).alias("r"))
        .where("r.tool_call_id IS NOT NULL")
        .groupBy("conv_id", F.col("r.tool_call_id").alias("call_id"))
        .agg(F.min(F.struct("turn", "r.content")).alias("result"))
    )
    linked = ordered(tool_calls(messages)).join(results, ["conv_id", "call_id"], "left")
    parsed = linked.withColumn("parsed", F.try_parse_json("arguments"))

    fits = F.lit(False)
    for name, arguments in schemas.items():
        good = F.schema_of_variant("parsed").startswith("OBJECT")
        for argument, (kind, required) in arguments.items():
            value = F.try_variant_get("parsed", f"$.{argument}", "variant")
            matches = F.schema_of_variant(value).rlike(TYPES[kind])
            good = good & F.coalesce(matches, F.lit(not required))
        fits = F.when(F.col("name") == name, good).otherwise(fits)
    status = (
        F.when(F.col("call_id").isNull(), "no_id")
        .when(~F.coalesce(F.col("name").isin(*schemas), F.lit(False)), "unknown_tool")
        .when(F.col("parsed").isNull(), "bad_json")
        .when(~fits, "bad_arguments")
        .when(F.col("step").isNull(), "no_order")
        .when(F.col("result").isNull(), "no_result")
        .otherwise("ok")
    )
    record = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result"))
    )
    return parsed.select(
        "conv_id", "step", "turn", "place", "call_id", "name", status.alias("status"), F.when(F.col("parsed").isNotNull(), record).alias("record")
    )
