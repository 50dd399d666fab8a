"""Tool calls in chats: each call with its result, checked, in order, as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.session import work_dir

#: JSON kinds of parameters, and how the type of such a value begins in Spark.
KINDS = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}

KEY = ["conv_id", "call_id"]


LEVELS = "conv_id long, call_id string, level long"


def _chains(links: DataFrame) -> DataFrame:
    """Levels where each call waits for one other at most, in doubling steps.

    Every call points to one that it waits for, and each turn makes it point as far
    again. So a chain of thousands of calls takes a dozen turns.
    """
    left = stored(links.withColumn("level", F.lit(1).cast("long")), "calls-chains")
    waiting, before = left.count(), None
    while waiting and waiting != before:
        ahead = left.select("conv_id", F.col("call_id").alias("needed"), F.col("needed").alias("further"),
                            F.col("level").alias("more"))
        left = stored(left.join(ahead, ["conv_id", "needed"], "left").select(
            *KEY, F.when(F.col("needed").isNotNull(), F.col("further")).alias("needed"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "calls-chains")
        waiting, before = left.filter("needed is not null").count(), waiting
    return left.select(*KEY, F.when(F.col("needed").isNull(), F.col("level")).alias("level"))


def _nets(links: DataFrame) -> DataFrame:
    """Levels where calls wait for several others: each turn takes one link off every chain."""
    spark, path = links.sparkSession, work_dir(links.sparkSession, "calls-turns")
    waiting = stored(links, "calls-waiting")
    left, before = waiting.count(), None
    while left:
        blocked = waiting.select(*KEY).distinct().withColumn("circle", F.lit(left == before))
        blocked.write.mode("append").parquet(path)
        if left == before:
            break
        waiting = stored(waiting.join(blocked.select("conv_id", F.col("call_id").alias("needed")),
                                      ["conv_id", "needed"], "left_semi"), "calls-waiting")
        left, before = waiting.count(), left
    if before is None:
        return spark.createDataFrame([], LEVELS)
    turns = spark.read.schema("conv_id long, call_id string, circle boolean").parquet(path)
    return turns.groupBy(*KEY).agg(F.count("*").alias("level"), F.max("circle").alias("circle")).select(
        *KEY, F.when(~F.col("circle"), F.col("level")).alias("level"))


def levels(calls: DataFrame) -> DataFrame:
    """Rows (conv_id, call_id, level): the longest chain of calls that each one waits for.

    Only chats where a call waits for one of the same or a later turn have rows, as the
    turns order all others already; and only their calls that wait for some other. Calls
    that wait for each other in a circle, and those that wait for them, have the level null.
    """
    links = calls.select(*KEY, "turn", F.explode("depends_on").alias("needed"))
    known = calls.groupBy("conv_id", F.col("call_id").alias("needed")).agg(F.max("turn").alias("needed_turn"))
    found = stored(links.join(known, ["conv_id", "needed"]).groupBy(*KEY, "needed").agg(
        F.max(F.coalesce(F.col("needed_turn") >= F.col("turn"), F.lit(True))).alias("late")), "calls-links")
    if found.filter("late").isEmpty():
        return calls.sparkSession.createDataFrame([], LEVELS)
    unordered = found.join(found.filter("late").select("conv_id").distinct(), "conv_id", "left_semi").drop("late")
    several = unordered.groupBy(*KEY).count().filter("count > 1").select("conv_id").distinct()
    return _chains(unordered.join(several, "conv_id", "left_anti")).unionByName(
        _nets(unordered.join(several, "conv_id", "left_semi")))


def _problems(fields: Column, params: Column) -> Column:
    """What is wrong with the arguments, as `missing`, `kind` or `unknown` and the parameter."""
    def problem(p: Column) -> Column:
        value = F.try_element_at(fields, p["parameter"])
        kind = F.schema_of_variant(value)
        fits = F.exists(p["types"], lambda t: kind.startswith(t))
        return F.when(value.isNull() & p["required"], F.concat(F.lit("missing "), p["parameter"])).when(
            value.isNotNull() & ~fits, F.concat(F.lit("kind "), p["parameter"]))
    known = F.transform(params, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys(fields), known), lambda k: F.concat(F.lit("unknown "), k))
    return F.array_sort(F.concat(F.array_compact(F.transform(params, problem)), unknown))


def link(calls: DataFrame, results: DataFrame,
         schemas: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One row for each row of `calls`, linked to its result and checked.

    `calls` has conv_id, turn, call_id, name, arguments (a JSON object as text) and
    depends_on (ids of calls in the same chat whose results it uses); `results` has
    conv_id, turn, call_id and content. `schemas` gives each tool's parameters with
    their kind, one of KINDS, and whether they are required.

    Returns conv_id, call_id, step, level, valid, problems and json. `step` orders a
    chat's calls from 0 so that each follows those it depends on: by turn, after `level`
    in chats whose turns don't give such an order (see `levels`; 0 elsewhere). Calls in a
    circle come last. `json` has its keys sorted and no white space; it leaves out a result
    that is missing. Of several results for a call the earliest counts. Ids that no
    call has are ignored in `depends_on`. Malformed or null arguments, a null or
    unknown tool and null ids are problems, never errors. Rows that repeat an id
    each give a row.
    """
    spark = calls.sparkSession
    tools = spark.createDataFrame(
        [(name, [(p, KINDS[kind], required) for p, (kind, required) in params.items()])
         for name, params in schemas.items()],
        "name string, params array<struct<parameter string, types array<string>, required boolean>>")
    first = results.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("first")).select(
        *KEY, F.col("first.content").alias("result"))
    linked = (calls.select(*KEY, "turn", "name", F.try_parse_json("arguments").alias("parsed"))
              .join(first.hint("shuffle_hash"), KEY, "left")
              .join(levels(calls).hint("shuffle_hash").withColumn("waits", F.lit(True)), KEY, "left")
              .join(F.broadcast(tools), "name", "left"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    fields = F.when(is_object, F.col("parsed")).cast("map<string,variant>")
    checked = linked.select(
        *KEY, "turn", F.when(F.col("waits"), F.col("level")).otherwise(0).alias("level"),
        F.when(F.col("call_id").isNull(), F.array(F.lit("no id")))
        .when(F.col("params").isNull(), F.array(F.lit("unknown tool")))
        .when(~is_object, F.array(F.lit("arguments are no object")))
        .otherwise(_problems(fields, F.col("params"))).alias("problems"),
        F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"),
                           "name", "result")).alias("json"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("level"), "turn", "call_id", "json")
    return checked.select(
        *KEY, (F.row_number().over(order) - 1).alias("step"), "level",
        (F.size("problems") == 0).alias("valid"), "problems", "json")
