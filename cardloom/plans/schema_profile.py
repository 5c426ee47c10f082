"""Which keys and value types the landed card documents hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.cards import is_json_object
from cardloom.workspace import write_table


def _members(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _items(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def json_type(value: Column) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    start = F.substring(F.to_json(value), 1, 1)
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null")
        .when(is_json_object(value), "object")
        .when(_items(value).isNotNull(), "array")
        .when(start == '"', "string").when(start.isin("t", "f"), "boolean").otherwise("number"))


def _inside(node: Column) -> Column:
    """The members or items of a value, with their paths."""
    path, value = node["path"], node["value"]
    members = F.transform(F.map_entries(_members(value)), lambda m: F.struct(
        F.concat(path, F.lit("."), m["key"]).alias("path"), m["value"].alias("value")))
    items = F.transform(_items(value), lambda item: F.struct(
        F.concat(path, F.lit("[]")).alias("path"), item.alias("value")))
    return F.when(is_json_object(value), members).otherwise(F.coalesce(items, F.slice(F.array(node), 1, 0)))


def schema_profile(elements: DataFrame, path: str) -> DataFrame:
    """Per landing run, path and type: the cards with such a value, all such values, and
    whether no earlier run had them.

    ``elements`` has ``batch_no`` and a card's JSON ``element``.  Each round goes one level
    deeper in all cards; a card stays one row, so only counts are shuffled."""
    level = elements.select("batch_no", F.array().cast("array<string>").alias("seen"), F.array(
        F.struct(F.lit("$").alias("path"), F.col("element").alias("value"))).alias("nodes"))
    depth, found = 0, []
    while not level.isEmpty():
        seen = F.transform("nodes", lambda node: F.concat(json_type(node["value"]), F.lit(" "), node["path"]))
        level = write_table(level.select(
            "batch_no", F.concat("seen", seen).alias("seen"), F.flatten(F.transform("nodes", _inside)).alias("nodes")),
            f"{path}/level_{depth}")
        found.append(level.where(F.size("nodes") == 0).select("batch_no", "seen"))
        level, depth = level.where(F.size("nodes") > 0), depth + 1
    if not found:
        found = [level.select("batch_no", "seen")]
    cards = found[0]
    for more in found[1:]:
        cards = cards.union(more)

    def counted(kinds: Column, card: int) -> Column:
        return F.transform(kinds, lambda kind: F.struct(
            kind.alias("kind"), F.lit(card).alias("card"), F.lit(1 - card).alias("value")))

    counts = cards.select("batch_no", F.explode(F.concat(
        counted(F.col("seen"), 0), counted(F.array_distinct("seen"), 1))).alias("c")).groupBy("batch_no", "c.kind").agg(
        F.sum("c.card").alias("cards"), F.sum("c.value").alias("occurrences"))
    first = F.min("batch_no").over(Window.partitionBy("kind"))
    return counts.withColumn("is_new", F.col("batch_no") == first).select(
        "batch_no", F.expr("substring(kind, instr(kind, ' ') + 1)").alias("path"),
        F.substring_index("kind", " ", 1).alias("json_type"), "cards", "occurrences", "is_new")
