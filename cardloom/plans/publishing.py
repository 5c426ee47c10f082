"""The catalogue as nested documents, for applications that don't read its tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.plans import card_details as D

LISTS = {
    "types": "array<string>",
    "attacks": "array<struct<name:string,cost:array<string>,converted_energy_cost:int,damage:string,text:string>>",
    "weaknesses": "array<struct<type:string,value:string>>",
}


def _or_empty(name: str, kind: str) -> Column:
    return F.coalesce(F.col(name), F.array().cast(kind)).alias(name)


def nested_cards(cards: DataFrame, elements: DataFrame) -> DataFrame:
    """``cards`` with the lists of their types, attacks and weaknesses, which may be empty.

    Attacks are in the order of the card; types, costs and weaknesses in that of their text.
    ``elements`` has the ``element`` of each card's last record."""
    attacks = D.attack_rows(elements)
    costs = D.attack_costs(elements).groupBy("card_id", "attack_pos").agg(
        F.sort_array(F.collect_list(F.struct("type_name", "count"))).alias("counts"))
    cost = F.flatten(F.transform("counts", lambda c: F.array_repeat(c["type_name"], c["count"])))
    attack = F.struct("name", _or_empty("cost", "array<string>"), "converted_energy_cost", "damage",
                      F.col("description").alias("text"))
    by_card = {
        "types": D.card_type_names(elements).groupBy("card_id").agg(
            F.sort_array(F.collect_list("type_name")).alias("types")),
        "attacks": attacks.join(costs, ["card_id", "attack_pos"], "left").withColumn("cost", cost).groupBy("card_id").agg(
            F.sort_array(F.collect_list(F.struct("attack_pos", attack.alias("attack"))))["attack"].alias("attacks")),
        "weaknesses": D.card_weaknesses(elements).groupBy("card_id").agg(
            F.sort_array(F.collect_list(F.struct(F.col("type_name").alias("type"), "value"))).alias("weaknesses")),
    }
    for lists in by_card.values():
        cards = cards.join(lists, "card_id", "left")
    kept = [c for c in cards.columns if c not in LISTS]
    return cards.select(*kept, *(_or_empty(name, kind) for name, kind in LISTS.items()))


def set_documents(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, document): the nested cards of each set by id, under the keys of landed card files.

    Missing values are written as JSON null: a card without the key would get a default rarity."""
    attacks = F.transform("attacks", lambda a: F.struct(
        a["name"].alias("name"), a["cost"].alias("cost"), a["converted_energy_cost"].alias("convertedEnergyCost"),
        a["damage"].alias("damage"), a["text"].alias("text")))
    card = F.struct(
        F.col("card_id").alias("id"), "name", "supertype", F.col("hp").cast("string").alias("hp"), "types",
        F.col("evolves_from").alias("evolvesFrom"), attacks.alias("attacks"), "weaknesses",
        F.col("artist_name").alias("artist"), "rarity", F.col("flavor_text").alias("flavorText"),
        F.struct(F.col("image_url_small").alias("small"), F.col("image_url_large").alias("large")).alias("images"),
        "set_name", "market_price")
    texts = cards.select("set_id", F.struct("card_id", F.to_json(card, {"ignoreNullFields": "false"}).alias("text")).alias("card"))
    by_set = texts.groupBy("set_id").agg(F.array_join(F.sort_array(F.collect_list("card"))["text"], ",").alias("cards"))
    return sets.join(by_set, "set_id", "left").select(
        "set_id", F.concat(F.lit('{"data":['), F.coalesce("cards", F.lit("")), F.lit("]}")).alias("document"))
