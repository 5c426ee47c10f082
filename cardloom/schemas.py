"""The twelve typed silver and gold tables every load conforms to.

Every column is nullable in the Spark schema: not-null, length, range, key
and reference rules are checked as queries (:mod:`cardloom.operators.quality`),
because ``DataFrame.to`` refuses nullable input for a non-null field and a
``varchar(n)`` cast does not enforce its length.  Serial keys are ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SILVER = {
    "silver_artists": "artist_id bigint, artist_name string, created_at timestamp_ntz",
    "silver_sets": (
        "set_id string, name string, series string, printed_total int, total int, "
        "release_date date, updated_at timestamp_ntz"
    ),
    "silver_cards": (
        "card_id string, name string, supertype string, hp int, rarity string, "
        "evolves_from string, flavor_text string, image_url_small string, "
        "image_url_large string, artist_id bigint, set_id string, "
        "market_price decimal(10,2), created_at timestamp_ntz"
    ),
    "silver_types": "type_id bigint, type_name string",
    "silver_attacks": (
        "attack_id bigint, card_id string, name string, damage string, "
        "description string, converted_energy_cost int"
    ),
    "silver_attack_costs": "attack_id bigint, type_id bigint, count int",
    "silver_card_weaknesses": "card_id string, type_id bigint, value string",
    "silver_card_types": "card_id string, type_id bigint",
}

GOLD = {
    "dim_sets": (
        "set_key bigint, set_id string, set_name string, series string, "
        "release_date date, release_year int, total_cards_in_set int"
    ),
    "dim_rarity": "rarity_key bigint, rarity_name string",
    "dim_artists": "artist_key bigint, artist_name string",
    "fact_cards": (
        "fact_key bigint, card_id string, set_key bigint, rarity_key bigint, "
        "artist_key bigint, hp_value int, max_attack_damage int, "
        "avg_attack_damage decimal(10,2), energy_cost_total int, is_evolution boolean, "
        "market_price decimal(10,2), inserted_at timestamp_ntz"
    ),
}

TABLES = {**SILVER, **GOLD}

# Primary keys (single or composite).
PRIMARY_KEYS = {
    "silver_artists": ["artist_id"],
    "silver_sets": ["set_id"],
    "silver_cards": ["card_id"],
    "silver_types": ["type_id"],
    "silver_attacks": ["attack_id"],
    "silver_attack_costs": ["attack_id", "type_id"],
    "silver_card_weaknesses": ["card_id", "type_id"],
    "silver_card_types": ["card_id", "type_id"],
    "dim_sets": ["set_key"],
    "dim_rarity": ["rarity_key"],
    "dim_artists": ["artist_key"],
    "fact_cards": ["fact_key"],
}

# Unique natural names besides the primary key.
UNIQUE = {"silver_artists": ["artist_name"], "silver_types": ["type_name"]}

# Columns that must not be NULL besides the key.
NOT_NULL = {
    "silver_artists": ["artist_name"],
    "silver_sets": ["name"],
    "silver_cards": ["name"],
    "silver_types": ["type_name"],
    "silver_attacks": ["name"],
}

# Maximum lengths in code points.
MAX_LENGTH = {
    "silver_artists": {"artist_name": 255},
    "silver_sets": {"set_id": 50, "name": 255, "series": 100},
    "silver_cards": {
        "card_id": 50, "name": 255, "supertype": 50, "rarity": 50, "evolves_from": 255,
    },
    "silver_types": {"type_name": 50},
    "silver_attacks": {"name": 255, "damage": 50},
    "silver_card_weaknesses": {"value": 10},
    "dim_sets": {"set_id": 50, "set_name": 255, "series": 100},
    "dim_rarity": {"rarity_name": 50},
    "dim_artists": {"artist_name": 255},
    "fact_cards": {"card_id": 50},
}

# (child table, column) -> (parent table, column)
FOREIGN_KEYS = {
    ("silver_cards", "artist_id"): ("silver_artists", "artist_id"),
    ("silver_cards", "set_id"): ("silver_sets", "set_id"),
    ("silver_attacks", "card_id"): ("silver_cards", "card_id"),
    ("silver_attack_costs", "attack_id"): ("silver_attacks", "attack_id"),
    ("silver_attack_costs", "type_id"): ("silver_types", "type_id"),
    ("silver_card_weaknesses", "card_id"): ("silver_cards", "card_id"),
    ("silver_card_weaknesses", "type_id"): ("silver_types", "type_id"),
    ("silver_card_types", "card_id"): ("silver_cards", "card_id"),
    ("silver_card_types", "type_id"): ("silver_types", "type_id"),
    ("fact_cards", "set_key"): ("dim_sets", "set_key"),
    ("fact_cards", "rarity_key"): ("dim_rarity", "rarity_key"),
    ("fact_cards", "artist_key"): ("dim_artists", "artist_key"),
}


def schema(table: str) -> StructType:
    return StructType.fromDDL(TABLES[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df`` in declared order and
    types; a column ``df`` lacks is filled with NULL."""
    target = schema(table)
    return df.select(*[c for c in target.names if c in df.columns]).to(target)
