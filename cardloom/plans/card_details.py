"""Child tables of the silver cards and the card measures of the fact table.

The card loader keeps only flat card fields; the silver schema also declares
types, attacks, attack costs and weaknesses, and the gold fact declares attack
and energy measures.  They are derived here from the card records (``elements``: card_id and
``element``, the :func:`typed_details` of a record; see :func:`cardloom.plans.silver.card_elements`):

* child rows (types, attacks, costs, weaknesses) come from the **last** record
  of each card, the one whose name, hp and rarity the card carries;
* insert-only columns (predecessor and image addresses) come from the **first**
  record, as the other insert-only card columns do.

Each table is one explode over the per-card elements (no shuffle) followed, where
needed, by one aggregation keyed on the card; nothing is grouped globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions import cards as C
from cardloom.operators.keys import append_members, global_row_number


#: The part of a card object that is read here.  Text fields take other JSON values as their text.
_READ = (
    "struct<evolvesFrom string, images struct<small string, large string>, types array<variant>, "
    "attacks array<struct<name string, damage string, text string, convertedEnergyCost int, "
    "cost array<variant>>>, weaknesses array<struct<type variant, value string>>>"
)


def _string(v: Column) -> Column:
    """A JSON string value as text; NULL for any other JSON type."""
    return F.when(C.is_json_text(v), v.cast("string"))


def typed_details(element: Column) -> Column:
    """What the child tables and measures need of a card object, as typed columns.

    Read once for each record, so that no later step searches or copies JSON.  An entry of a list
    stays in its place, as NULL when it is of a wrong kind; a value that isn't a list gives NULL."""
    read = F.try_variant_get(element, "$", _READ)
    attack = lambda a: F.when(a.isNotNull(), F.struct(
        a["name"].alias("name"), a["damage"].alias("damage"), a["text"].alias("description"),
        a["convertedEnergyCost"].alias("converted_energy_cost"), F.transform(a["cost"], _string).alias("cost")))
    weakness = lambda w: F.struct(_string(w["type"]).alias("type_name"), w["value"].alias("value"))
    return F.struct(
        read["evolvesFrom"].alias("evolves_from"),
        read["images"]["small"].alias("image_url_small"),
        read["images"]["large"].alias("image_url_large"),
        F.transform(read["types"], _string).alias("types"),
        F.transform(read["attacks"], attack).alias("attacks"),
        F.transform(read["weaknesses"], weakness).alias("weaknesses"),
    )


def card_extras(elements: DataFrame) -> DataFrame:
    """(card_id, evolves_from, image_url_small, image_url_large) from the first
    record of each card; absent or null keys give NULL, '' is kept."""
    return elements.select(
        "card_id", "element.evolves_from", "element.image_url_small", "element.image_url_large")


def is_evolution(extras: DataFrame) -> DataFrame:
    """True when a card names a predecessor (neither NULL nor '')."""
    return extras.select(
        "card_id",
        F.coalesce(F.nullif(F.col("evolves_from"), F.lit("")).isNotNull(), F.lit(False))
        .alias("is_evolution"),
    )


def card_type_names(elements: DataFrame) -> DataFrame:
    """(card_id, type_name): distinct string entries of each card's types array."""
    return (
        elements
        .select("card_id", F.explode("element.types").alias("type_name"))
        .filter(F.col("type_name").isNotNull())
        .distinct()
    )


def _named_attacks(elements: DataFrame) -> DataFrame:
    """(card_id, attack_pos, attack) for every object with a non-null name in each card's attacks."""
    return elements.select(
        "card_id", F.posexplode("element.attacks").alias("attack_pos", "attack"),
    ).filter(F.col("attack.name").isNotNull())


def attack_rows(elements: DataFrame) -> DataFrame:
    """One row per object attack with a non-null name; damage stays text."""
    return _named_attacks(elements).select(
        "card_id", "attack_pos", "attack.name", "attack.damage", "attack.description",
        "attack.converted_energy_cost",
    )


def attacks_flatten(elements: DataFrame) -> DataFrame:
    """The attack rows with attack_id, numbered in (card_id, attack_pos) order without a
    single-partition window (see :func:`cardloom.operators.keys.global_row_number`)."""
    return global_row_number(attack_rows(elements), ["card_id", "attack_pos"], "attack_id").select(
        "attack_id", "card_id", "attack_pos", "name", "damage", "description",
        "converted_energy_cost",
    )


def attack_costs(elements: DataFrame) -> DataFrame:
    """(card_id, attack_pos, type_name, count) per distinct string in the cost array of each
    attack of :func:`attack_rows`; a repeated type counts each time."""
    return (
        _named_attacks(elements)
        .select("card_id", "attack_pos", F.explode("attack.cost").alias("type_name"))
        .filter(F.col("type_name").isNotNull())
        .groupBy("card_id", "attack_pos", "type_name")
        .agg(F.count(F.lit(1)).cast("int").alias("count"))
    )


def card_weaknesses(elements: DataFrame) -> DataFrame:
    """(card_id, type_name, value): for each string type among a card's object
    weakness entries, the value of its first entry in array order."""
    entries = (
        elements
        .select("card_id", F.posexplode("element.weaknesses").alias("pos", "w"))
        .select("card_id", "pos", "w.type_name", "w.value")
        .filter(F.col("type_name").isNotNull())
    )
    # Grouped by card first: the (card, type) key is only ever as hot as one card.
    return entries.groupBy("card_id", "type_name").agg(F.min_by("value", "pos").alias("value"))


def named_types(elements: DataFrame, *keep: str) -> DataFrame:
    """``type_name`` for every type string named by a card's types, the cost arrays of its
    attacks, or the type of its weaknesses, with repeats and the columns ``keep``."""
    from_types = elements.select(*keep, F.explode("element.types").alias("type_name"))
    from_costs = elements.select(*keep, F.explode("element.attacks.cost").alias("cost")).select(
        *keep, F.explode("cost").alias("type_name"))
    from_weak = elements.select(*keep, F.explode("element.weaknesses.type_name").alias("type_name"))
    return from_types.unionByName(from_costs).unionByName(from_weak).filter(F.col("type_name").isNotNull())


def type_names(elements: DataFrame) -> DataFrame:
    """Every distinct type string that the cards name."""
    return named_types(elements).distinct()


def type_dictionary(elements: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """silver_types: (type_id, type_name); known names keep their ids."""
    return append_members(current, type_names(elements), "type_name", "type_id").select(
        "type_id", "type_name"
    )


def damage_stats(attacks: DataFrame, cards: DataFrame) -> DataFrame:
    """Per silver card: max_attack_damage and avg_attack_damage (two decimals,
    half away from zero) over the first digit runs of its damage texts."""
    dmg = attacks.select("card_id", C.damage_number("damage").alias("d"))
    per_card = dmg.groupBy("card_id").agg(
        F.max("d").alias("max_attack_damage"),
        # Exact mean: a decimal average rounded HALF_UP (half away from zero).
        F.round(F.avg(F.col("d").cast("decimal(20,0)")), 2)
        .cast("decimal(10,2)").alias("avg_attack_damage"),
    )
    return cards.select("card_id").join(per_card, "card_id", "left")


def energy_cost_total(attacks: DataFrame, cards: DataFrame) -> DataFrame:
    """Per silver card: sum of the stated converted energy costs; NULL without any."""
    per_card = attacks.groupBy("card_id").agg(
        F.sum("converted_energy_cost").cast("int").alias("energy_cost_total")
    )
    return cards.select("card_id").join(per_card, "card_id", "left")


def card_measures(attacks: DataFrame, extras: DataFrame, cards: DataFrame) -> DataFrame:
    """The four fact measures per card, in one row per silver card.

    Attacks are aggregated per card before the join, so the join is one-to-one
    on card_id.
    """
    per_card = attacks.groupBy("card_id").agg(
        F.max(C.damage_number("damage")).alias("max_attack_damage"),
        F.round(F.avg(C.damage_number("damage").cast("decimal(20,0)")), 2)
        .cast("decimal(10,2)").alias("avg_attack_damage"),
        F.sum("converted_energy_cost").cast("int").alias("energy_cost_total"),
    )
    return (
        cards.select("card_id")
        .join(per_card, "card_id", "left")
        .join(is_evolution(extras), "card_id", "left")
    )


def keyed_card_types(bridge: DataFrame, types: DataFrame) -> DataFrame:
    """silver_card_types: (card_id, type_id)."""
    return bridge.join(types, "type_name").select("card_id", "type_id")


def keyed_attack_costs(costs: DataFrame, attacks: DataFrame, types: DataFrame) -> DataFrame:
    """silver_attack_costs: (attack_id, type_id, count)."""
    return (
        costs.join(attacks.select("attack_id", "card_id", "attack_pos"), ["card_id", "attack_pos"])
        .join(types, "type_name")
        .select("attack_id", "type_id", "count")
    )


def keyed_weaknesses(weak: DataFrame, types: DataFrame) -> DataFrame:
    """silver_card_weaknesses: (card_id, type_id, value)."""
    return weak.join(types, "type_name").select("card_id", "type_id", "value")
