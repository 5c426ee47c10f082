"""Gold load: append-only dimensions and a fully rebuilt card fact table.

Dimensions only ever gain members (later changes to a set never reach gold and
unused rarities stay); the fact table is replaced whole on every load with keys
1..N.  Dimension joins are plain equi-joins: a NULL rarity gets a NULL key.
The planner broadcasts a dimension when its stored size is under the broadcast
threshold and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.keys import append_members, global_row_number

DIM_SETS_COLUMNS = [
    "set_key", "set_id", "set_name", "series", "release_date", "release_year",
    "total_cards_in_set",
]
FACT_COLUMNS = [
    "fact_key", "card_id", "set_key", "rarity_key", "artist_key", "hp_value",
    "max_attack_damage", "avg_attack_damage", "energy_cost_total", "is_evolution",
    "market_price", "inserted_at",
]


def dim_sets_append(sets: DataFrame, current: DataFrame | None = None,
                    with_year: bool = False) -> DataFrame:
    """Append silver sets whose set_id is not in ``current``; renames name to
    set_name and printed_total to total_cards_in_set."""
    year = F.year("release_date") if with_year else F.lit(None)
    cand = sets.select(
        "set_id",
        F.col("name").alias("set_name"),
        "series",
        "release_date",
        year.cast("int").alias("release_year"),
        F.col("printed_total").alias("total_cards_in_set"),
    )
    out = append_members(current, cand, "set_id", "set_key")
    return out.select(*DIM_SETS_COLUMNS)


def dim_rarity_append(cards: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Append distinct non-null rarities not yet in ``current``."""
    cand = cards.select(F.col("rarity").alias("rarity_name")).filter(
        F.col("rarity_name").isNotNull()
    ).distinct()
    return append_members(current, cand, "rarity_name", "rarity_key").select(
        "rarity_key", "rarity_name"
    )


def dim_artists_append(artists: DataFrame, current: DataFrame | None = None) -> DataFrame:
    cand = artists.select("artist_name").distinct()
    return append_members(current, cand, "artist_name", "artist_key").select(
        "artist_key", "artist_name"
    )


def star_lookup(cards: DataFrame, dim_sets: DataFrame, dim_rarity: DataFrame) -> DataFrame:
    """Cards left-joined to both dimensions; a miss keeps the card with a NULL key."""
    return (
        cards.join(dim_sets.select("set_id", "set_key"), "set_id", "left")
        .join(
            dim_rarity.select("rarity_key", F.col("rarity_name").alias("rarity")),
            "rarity",
            "left",
        )
    )


def fact_cards(cards: DataFrame, dim_sets: DataFrame, dim_rarity: DataFrame,
               measures: DataFrame | None = None, dim_artists: DataFrame | None = None,
               run_ts=None) -> DataFrame:
    """The card fact table, keys 1..N in card_id order.

    ``measures`` (optional) carries card_id plus max_attack_damage,
    avg_attack_damage, energy_cost_total and is_evolution; without it they stay
    NULL, as does artist_key without ``dim_artists``.
    """
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts)
    looked = star_lookup(cards, dim_sets, dim_rarity)
    if dim_artists is not None:
        looked = looked.join(dim_artists.select("artist_name", "artist_key"), "artist_name", "left")
    else:
        looked = looked.withColumn("artist_key", F.lit(None).cast("bigint"))
    if measures is not None:
        looked = looked.join(measures, "card_id", "left")
    else:
        looked = (
            looked.withColumn("max_attack_damage", F.lit(None).cast("int"))
            .withColumn("avg_attack_damage", F.lit(None).cast("decimal(10,2)"))
            .withColumn("energy_cost_total", F.lit(None).cast("int"))
            .withColumn("is_evolution", F.lit(None).cast("boolean"))
        )
    facts = looked.select(
        "card_id", "set_key", "rarity_key", "artist_key",
        F.col("hp").alias("hp_value"),
        "max_attack_damage", "avg_attack_damage", "energy_cost_total", "is_evolution",
        "market_price",
        ts.cast("timestamp_ntz").alias("inserted_at"),
    )
    return global_row_number(facts, ["card_id"], "fact_key").select(*FACT_COLUMNS)


def resolve_facts(facts: DataFrame, dim_sets: DataFrame, dim_rarity: DataFrame) -> DataFrame:
    """Facts with set_key and rarity_key resolved back to set_id and rarity_name."""
    return (
        facts.join(dim_sets.select("set_key", "set_id"), "set_key", "left")
        .join(dim_rarity.select("rarity_key", "rarity_name"), "rarity_key", "left")
    )


def star_summary(resolved: DataFrame) -> DataFrame:
    """Per (set_id, rarity_name), NULLs forming their own groups: cards, priced
    cards, exact total price and highest hit points."""
    return resolved.groupBy("set_id", "rarity_name").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count("market_price").alias("priced_cards"),
        F.sum("market_price").cast("decimal(20,2)").alias("total_price"),
        F.max("hp_value").alias("max_hp"),
    )
