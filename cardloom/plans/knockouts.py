"""Which cards can knock out which, by attack damage and weaknesses.

Cards are first grouped by what counts in a fight: attackers by damage and types, defenders by
hit points and weaknesses.  There are few such groups however many cards there are, and only
groups meet each other, on a type that one has and the other is weak to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: No hit points are above this, so neither need a bonus be.
MOST = 2**31


def _amount(value: Column, sign: str) -> Column:
    """The whole number behind ``sign``, at most ``MOST``; NULL for any other text."""
    digits = F.regexp_extract(value, rf"^\Q{sign}\E0*([0-9]+)\z", 1)
    return F.when(F.length(digits) > 10, MOST).when(digits != "", F.least(digits.try_cast("long"), F.lit(MOST)))


def damage_needed(hp: Column, value: Column) -> Column:
    """The least damage that, with a weakness of ``value`` (``×2``, ``+20``), takes all ``hp``."""
    times, plus = _amount(value, "×"), _amount(value, "+")
    hp = hp.cast("long")
    return F.when(times > 0, F.ceil(hp / times)).when(plus.isNotNull(), hp - plus)


def knockout_counters(attackers: DataFrame, types: DataFrame, defenders: DataFrame, weaknesses: DataFrame) -> DataFrame:
    """Per defender: how many cards can knock it out with one attack, how many of them only
    through a weakness, and the cheapest of all with its price.

    ``attackers``: card_id, damage, market_price; ``types``: card_id, type_name; ``defenders``:
    card_id, hp; ``weaknesses``: card_id, type_name, value, one for each card and type."""
    offer = F.when(F.col("market_price") > 0, F.struct("market_price", "card_id"))
    own_types = types.groupBy("card_id").agg(F.sort_array(F.collect_set("type_name")).alias("types"))
    strong = attackers.where("damage is not null").join(own_types, "card_id", "left").groupBy("damage", "types").agg(
        F.count("*").alias("n"), F.min(offer).alias("offer"))

    weak = weaknesses.groupBy("card_id").agg(F.sort_array(F.collect_list(F.struct("type_name", "value"))).alias("weak"))
    fragile = defenders.where("hp is not null").join(weak, "card_id", "left").withColumn(
        "weak", F.coalesce("weak", F.array().cast("array<struct<type_name:string,value:string>>")))
    kinds = fragile.select("hp", "weak").distinct()

    # Without weaknesses: one row for each distinct damage and number of hit points, from the highest.
    levels = strong.select(F.col("damage").alias("level"), "n", "offer", F.lit(None).cast("int").alias("hp")).union(
        kinds.select("hp", F.lit(0).cast("long"), F.lit(None), "hp").distinct()).groupBy("level").agg(
        F.sum("n").alias("n"), F.min("offer").alias("offer"), F.max("hp").alias("hp"))
    above = Window.orderBy(F.desc("level"))
    plain = levels.select("hp", F.sum("n").over(above).alias("plain"), F.min("offer").over(above).alias("plain_offer")).where(
        "hp is not null")

    entries = kinds.select("hp", "weak", F.explode("weak").alias("w")).select(
        "hp", "weak", "w.type_name", damage_needed(F.col("hp"), F.col("w.value")).alias("needed")).where("needed < hp")
    by_type = strong.withColumn("type_name", F.explode("types"))
    helped = entries.join(by_type, "type_name").where("damage >= needed and damage < hp").dropDuplicates(
        ["hp", "weak", "damage", "types"]).groupBy("hp", "weak").agg(
        F.sum("n").alias("helped"), F.min("offer").alias("helped_offer"))

    cheapest = F.least("plain_offer", "helped_offer")
    return fragile.join(plain, "hp").join(helped, ["hp", "weak"], "left").select(
        "card_id", (F.col("plain") + F.coalesce("helped", F.lit(0))).alias("counters"),
        F.coalesce("helped", F.lit(0)).cast("long").alias("by_weakness"),
        cheapest["card_id"].alias("cheapest_card"), cheapest["market_price"].alias("cheapest_price"))
