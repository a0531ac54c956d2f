"""Chat transcripts with tool calls, as ordered canonical JSON.

Calls and results are matched by conversation and identifier, arguments are
checked against the tools' parameters, and everything is put in an order in which
each event follows what it depends on.  There is one row for each event, so a
conversation of any length is never gathered in one place: sorting by
``conv_id, turn, step, kind, call_id, nth`` gives the transcript.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.tables import stored

MESSAGE, CALL, RESULT = 0, 1, 2


def canonical(json: Column) -> Column:
    """JSON text with sorted keys and no spaces; null if it can't be parsed."""
    return F.to_json(F.try_parse_json(json))


def needed_calls(calls: DataFrame) -> DataFrame:
    """(call, turn, needs): each of ``calls`` with the key of the call whose result it uses, if there is one.

    ``calls`` has (call, turn, needs), where ``call`` is a key of (conv_id, call_id, nth)
    and ``needs`` an identifier.  If that is used more than once, the last such call up to
    the same turn is meant, or else the first one after it.  A call that needs its own
    identifier means the call before it.
    """
    free = calls.where("needs is null").select("call", "turn", F.lit(None).cast(calls.schema["call"].dataType).alias("needs"))
    made = calls.select("call", "turn", F.col("call.call_id").alias("id"), F.col("call.nth").alias("nth"))
    asked = calls.where("needs is not null").select("call", "turn", F.col("needs").alias("id"), F.lit(None).cast("int").alias("nth"))
    same = Window.partitionBy("call.conv_id", "id")
    before = F.when(F.col("id") == F.col("call.call_id"), F.greatest(F.col("call.nth") - 1, F.lit(1))).otherwise(F.max("nth").over(same.orderBy("turn")))
    found = made.unionByName(asked).select("call", "turn", "id", "nth", F.coalesce(before, F.min("nth").over(same)).alias("found")).where("nth is null")
    needs = F.when(F.col("found").isNotNull(), F.struct(F.col("call.conv_id").alias("conv_id"), F.col("id").alias("call_id"), F.col("found").alias("nth")))
    return free.unionByName(found.select("call", "turn", needs.alias("needs")))


def call_steps(calls: DataFrame) -> DataFrame:
    """(call, step, turn): how many calls must be answered before this one, and the latest turn among them and itself.

    ``calls`` has (call, turn, needs), the last being the key of the call whose result it
    uses.  Every round doubles the distance looked back.  Calls that wait for each other in
    a circle get a null step.
    """
    steps = calls.withColumn("step", F.col("needs").isNotNull().cast("long"))
    left = None
    while True:
        steps = stored(steps, "call-steps")
        now = steps.where("needs is not null").count()
        if now in (0, left):
            break
        left = now
        back = steps.select(F.col("call").alias("needs"), F.col("needs").alias("next"), F.col("step").alias("more"), F.col("turn").alias("other"))
        steps = steps.join(back, "needs", "left").select("call", F.greatest("turn", "other").alias("turn"), F.col("next").alias("needs"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"))
    return steps.select("call", F.when(F.col("needs").isNull(), F.col("step")).alias("step"), "turn")


def argument_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``calls`` with ``errors``: sorted findings on their JSON ``arguments``, empty if valid.

    ``parameters`` has (name, parameter, type, required): one row for each parameter of
    a tool, with types as in ``STRING``, ``BIGINT``, ``DOUBLE``, ``BOOLEAN``, ``ARRAY`` or ``OBJECT``.
    """
    wanted = F.map_from_entries(F.collect_list(F.struct("parameter", F.struct("type", "required"))))
    tools = parameters.dropDuplicates(["name", "parameter"]).groupBy("name").agg(wanted.alias("_wanted"))
    rows = calls.join(tools, "name", "left").withColumn("_given", F.from_json("arguments", "map<string,variant>"))
    given, wanted = F.col("_given"), F.col("_wanted")
    missing = F.transform(F.filter(F.map_entries(wanted), lambda p: p["value"]["required"] & ~F.map_contains_key(given, p["key"])), lambda p: F.concat(F.lit("missing "), p["key"]))
    extra = F.transform(F.filter(F.map_keys(given), lambda k: ~F.map_contains_key(wanted, k)), lambda k: F.concat(F.lit("unknown "), k))
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    number = lambda p, v: (F.element_at(wanted, p)["type"] == "DOUBLE") & kind(v).isin("BIGINT", "DECIMAL", "DOUBLE")
    wrong = F.transform(F.filter(F.map_entries(given), lambda e: F.map_contains_key(wanted, e["key"]) & (kind(e["value"]) != F.element_at(wanted, e["key"])["type"]) & ~number(e["key"], e["value"])), lambda e: F.concat(F.lit("type of "), e["key"]))
    errors = F.when(wanted.isNull(), F.array(F.lit("unknown tool"))).when(given.isNull(), F.array(F.lit("not an object"))).otherwise(F.array_sort(F.concat(missing, extra, wrong)))
    return rows.withColumn("errors", errors).drop("_wanted", "_given")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row for each message, call and result: its place, its link, its errors and its JSON.

    ``messages`` has (conv_id, turn, role, text), ``calls`` (conv_id, turn, call_id, name,
    arguments, needs), ``results`` (conv_id, turn, call_id, content).  An identifier may be
    used more than once in a conversation: its ``nth`` call belongs to its ``nth`` result,
    in the order of turns.  Results follow their call, whatever turn they were logged in.
    ``link`` tells calls without a result (``unanswered``), results without a call
    (``orphan``) and results beyond the number of calls (``surplus``, they follow the last
    call) from ``linked`` ones.  Calls and results without an identifier can't be linked and
    are orphans.  A null conversation is one like any other.  Arguments that are not valid
    JSON stay in the output as a string.
    """
    called = F.to_json(F.struct(F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("assistant").alias("role")))
    answered = F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")))
    said = F.to_json(F.struct(F.col("text").alias("content"), "role"))
    none = F.lit(None)
    made = argument_errors(calls, parameters).select("conv_id", "turn", F.lit(CALL).alias("kind"), "call_id", "needs", "errors", called.alias("json"))
    given = results.select("conv_id", "turn", F.lit(RESULT).alias("kind"), "call_id", none.cast("string").alias("needs"), none.cast("array<string>").alias("errors"), answered.alias("json"))
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id", "kind").orderBy("turn", "json", "needs"))
    number = lambda events: events.where("call_id is not null").withColumn("nth", nth)
    steps = call_steps(needed_calls(number(made).select(F.struct("conv_id", "call_id", "nth").alias("call"), "turn", "needs")))
    same = Window.partitionBy("conv_id", "call_id")
    events = number(made.unionByName(given)).withColumn("calls", F.count_if(F.col("kind") == CALL).over(same)).withColumn("results", F.count_if(F.col("kind") == RESULT).over(same))
    link = F.when(F.col("calls") == 0, "orphan").when(F.col("nth") > F.col("calls"), "surplus").when(F.col("nth") > F.col("results"), "unanswered").otherwise("linked")
    place = F.struct("conv_id", "call_id", F.least("nth", F.col("calls").cast("int")).alias("nth"))
    columns = ["conv_id", "turn", "step", "kind", "call_id", "nth", "link", "errors", "json"]
    tools = events.withColumn("link", link).withColumn("call", place).join(steps.withColumnRenamed("turn", "later"), "call", "left").withColumn("turn", F.coalesce("later", "turn"))
    alone = made.unionByName(given).where("call_id is null").withColumns({"step": F.lit(0).cast("long"), "nth": none.cast("int"), "link": F.lit("orphan")})
    talk = messages.select("conv_id", "turn", F.lit(0).cast("long").alias("step"), F.lit(MESSAGE).alias("kind"), none.cast("string").alias("call_id"), none.cast("int").alias("nth"), none.cast("string").alias("link"), none.cast("array<string>").alias("errors"), said.alias("json"))
    return talk.unionByName(tools.select(*columns)).unionByName(alone.select(*columns))
