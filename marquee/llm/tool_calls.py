"""Tool calls of conversations: linked to their results, ordered, validated, and written as canonical JSON.

Calls and results are joined by conversation and call identifier, so a conversation of any length
spreads over all tasks. A call may name other calls whose results it uses; its `level` is the
longest chain of such calls before it, so sorting by level, then turn, is an order in which
every call comes after what it needs. Arguments are compared with the tool's fields, and every call
becomes one JSON object with sorted keys and no spaces.

All steps are DataFrame operations and Spark SQL functions.

Defined results: of several calls, or results, with one identifier in a conversation, the one of the
smallest turn (then text) counts; a call without a result has a null result; a result without a call, as
also one with a null conversation or identifier, is reported by `orphan_results` and has a row of its own in `link_all`; calls in a circle, and those that wait for one, have a null level and the
error `circular`; needed calls that do not exist are ignored for the order and give the error `missing call`;
arguments that are null or no JSON object give `no object`; an unknown tool gives `unknown tool`;
calls with a null conversation or identifier are left out; empty tables give empty results. Columns other than the
named ones play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from marquee.session import new_run_dir

KEY = ["conv_id", "call_id"]
TYPES = {"integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "DECIMAL"], "string": ["STRING"], "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"]}
"""JSON types, as a schema names them and as Spark names them for a variant."""


def _first(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per call identifier: that of the smallest turn."""
    chosen = F.min(F.struct("turn", *columns)).alias("chosen")
    return rows.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*KEY).agg(chosen).select(*KEY, "chosen.*")


def call_levels(calls: DataFrame) -> DataFrame:
    """For calls that need others (`needs`, an array of identifiers): their level, null in or behind a circle.

    Round by round, needs that are met are dropped; the rounds are as many as the longest chain.
    """
    spark = calls.sparkSession
    folder = new_run_dir(spark, "call-levels")
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    open_ = calls.select(*KEY, F.explode(F.array_distinct("needs")).alias("need")).join(known, ["conv_id", "need"], "left_semi")
    number, before = 0, None
    while True:
        open_.select("conv_id", "call_id", "need").write.parquet(f"{folder}/round={number}")
        open_ = spark.read.parquet(f"{folder}/round={number}")
        left = open_.count()
        if left in (0, before):
            break
        waiting = open_.select("conv_id", F.col("call_id").alias("need")).distinct()
        open_, before, number = open_.join(waiting, ["conv_id", "need"], "left_semi"), left, number + 1
    rounds = spark.read.schema(StructType([*open_.schema.fields, StructField("round", IntegerType())])).parquet(folder)
    return rounds.groupBy(*KEY).agg(F.countDistinct("round").alias("rounds"), F.max("round").alias("last")).select(
        *KEY, F.when((F.col("last") < number) | F.lit(left == 0), F.col("rounds")).cast("int").alias("level"))


def _type_matches(kind: Column, wanted: Column) -> Column:
    """Whether a variant's type is one of those that the schema's type allows."""
    name = F.regexp_extract(kind, "^[A-Z]+", 0)
    names = F.create_map(*(F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in TYPES.items() for x in pair))
    return F.coalesce(F.array_contains(F.try_element_at(names, wanted), name), F.lit(False))


def _argument_errors() -> Column:
    """Errors of `given` (name to variant) against `fields` (name, type, required)."""
    missing = F.transform(F.filter("fields", lambda f: f.required & ~F.map_contains_key("given", f["name"])), lambda f: F.concat(F.lit("missing "), f["name"]))
    wrong = F.transform(
        F.filter("fields", lambda f: F.map_contains_key("given", f["name"]) & ~_type_matches(F.schema_of_variant(F.try_element_at("given", f["name"])), f["type"])),
        lambda f: F.concat(F.lit("wrong type "), f["name"]))
    names = F.transform("fields", lambda f: f["name"])
    unknown = F.transform(F.array_except(F.map_keys("given"), names), lambda x: F.concat(F.lit("unknown "), x))
    return F.array_sort(F.concat(missing, wrong, unknown))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call: level, turn, tool, errors, and `json`, the call with its result.

    `calls` has conv_id, turn, call_id, tool, arguments (JSON text) and needs; `results` has conv_id, turn,
    call_id and result; `schemas` has tool, name, type and required, a row for each field.
    """
    calls = _first(calls, "tool", "arguments", "needs")
    answers = _first(results, "result").select(*KEY, "result")
    fields = schemas.groupBy("tool").agg(F.collect_list(F.struct("name", "type", "required")).alias("fields"))
    linked = (calls.join(answers, KEY, "left").join(call_levels(calls), KEY, "left").join(fields, "tool", "left")
              .join(_missing_needs(calls), KEY, "left"))
    parsed = linked.withColumn("value", F.try_parse_json("arguments"))
    parsed = parsed.withColumn("given", F.when(F.schema_of_variant("value").startswith("OBJECT"), F.expr("CAST(value AS map<string, variant>)")))
    own = F.when(F.col("fields").isNull(), F.array(F.lit("unknown tool"))).when(F.col("given").isNull(), F.array(F.lit("no object"))).otherwise(_argument_errors())
    circular = F.col("level").isNull() & F.coalesce(F.col("known_needs") > 0, F.lit(False))
    errors = F.concat(own, F.when(circular, F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>")),
                      F.when(F.col("missing_needs") > 0, F.array(F.lit("missing call"))).otherwise(F.array().cast("array<string>")))
    text = F.concat(
        F.lit('{"arguments":'), F.coalesce(F.when(F.col("given").isNotNull(), F.to_json("value")), F.lit("null")),
        F.lit(',"id":'), _quoted("call_id"), F.lit(',"name":'), _quoted("tool"), F.lit(',"result":'), _quoted("result"), F.lit("}"))
    return parsed.select(*KEY, F.when(~circular, F.coalesce("level", F.lit(0))).alias("level"), "turn", "tool", errors.alias("errors"), text.alias("json"))


def _missing_needs(calls: DataFrame) -> DataFrame:
    """How many of the calls that a call needs exist, and how many do not."""
    known = calls.select("conv_id", F.col("call_id").alias("need"), F.lit(1).alias("there"))
    needs = calls.select(*KEY, F.explode(F.array_distinct("needs")).alias("need")).join(known, ["conv_id", "need"], "left")
    return needs.groupBy(*KEY).agg(F.count("there").alias("known_needs"), (F.count("*") - F.count("there")).alias("missing_needs"))


def _quoted(column: str) -> Column:
    """A text as a JSON string, or null."""
    inside = F.to_json(F.array(F.col(column)))
    return F.when(F.col(column).isNull(), F.lit("null")).otherwise(inside.substr(F.lit(2), F.length(inside) - 2))


def orphan_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Results whose call does not exist."""
    return results.join(calls.select(*KEY).distinct(), KEY, "left_anti")


def link_all(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """The rows of `link_calls`, and one for each result without a call, with its own turn and the error `no call`."""
    text = F.concat(F.lit('{"arguments":null,"id":'), _quoted("call_id"), F.lit(',"name":null,"result":'), _quoted("result"), F.lit("}"))
    orphans = orphan_results(calls, results).select(
        *KEY, F.lit(None).cast("int").alias("level"), "turn", F.lit(None).cast("string").alias("tool"), F.array(F.lit("no call")).alias("errors"), text.alias("json"))
    return link_calls(calls, results, schemas).unionByName(orphans)
