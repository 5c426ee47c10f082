"""Audits of a catalogue load: what each run changed, what was rejected and what is missing.

A table's history is compared version by version.  A card's rows in any table only change with
a new record of the card, so each record is compared with the one before it, and rows that no
record touched are counted without being read again.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.plans import card_details as D
from cardloom.plans import silver as S


def last_records(records: DataFrame) -> DataFrame:
    """``version, element`` and the flat fields of the record that counts after each landing run
    that has records of the card; ``version`` holds the card, the run and the card's next run."""
    last = records.groupBy("card_id", "batch_no").agg(F.max("ord").alias("ord")).withColumn(
        "next_batch", F.lead("batch_no").over(Window.partitionBy("card_id").orderBy("batch_no")))
    return records.join(last.select("card_id", "ord", "next_batch"), ["card_id", "ord"]).select(
        F.struct("card_id", "batch_no", "next_batch").alias("version"), "element", *S.LAST_FIELDS)


def version_changes(rows: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """``batch_no, inserted, updated, deleted`` over the rows that each card version has.

    ``rows`` has ``card_id`` (a version), ``key`` and ``values``.  A version is compared with the
    card's previous one: each row counts as new in its own run and as old in the card's next."""
    held = rows.select(F.col("card_id").alias("version"), *key, F.struct(*values, F.lit(1).alias("held")).alias("row"))
    none, row = F.lit(None).cast(held.schema["row"].dataType), F.col("row")
    sides = F.array(F.struct(F.col("version.batch_no").alias("batch_no"), row.alias("new"), none.alias("old")),
                    F.struct(F.col("version.next_batch").alias("batch_no"), none.alias("new"), row.alias("old")))
    pairs = held.select("version.card_id", *key, F.explode(sides).alias("side")).where("side.batch_no is not null").groupBy(
        "card_id", "side.batch_no", *key).agg(F.first("side.new", True).alias("new"), F.first("side.old", True).alias("old"))
    return pairs.groupBy("batch_no").agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"),
        F.count_if(F.col("new").isNull()).alias("deleted"))


def member_changes(named: DataFrame) -> DataFrame:
    """``batch_no, inserted, updated, deleted`` of the members that card versions name.

    ``named`` has ``card_id`` (a version) and ``member``.  A member exists while any card names it."""
    uses = named.select("card_id", "member").distinct()
    steps = uses.select("member", F.col("card_id.batch_no").alias("batch_no"), F.lit(1).alias("step")).union(
        uses.where("card_id.next_batch is not null").select("member", "card_id.next_batch", F.lit(-1)))
    so_far = Window.partitionBy("member").orderBy("batch_no")
    present = steps.groupBy("member", "batch_no").agg(F.sum("step").alias("step")).withColumn(
        "after", F.sum("step").over(so_far.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "before", F.col("after") - F.col("step"))
    return present.groupBy("batch_no").agg(
        F.count_if((F.col("before") == 0) & (F.col("after") > 0)).alias("inserted"),
        F.lit(0).cast("long").alias("updated"),
        F.count_if((F.col("before") > 0) & (F.col("after") == 0)).alias("deleted"))


def first_seen(table: DataFrame) -> DataFrame:
    """Changes of a table whose rows are only ever inserted, by their ``first_batch``."""
    return table.groupBy(F.col("first_batch").alias("batch_no")).agg(
        F.count("*").alias("inserted"), F.lit(0).cast("long").alias("updated"), F.lit(0).cast("long").alias("deleted"))


def silver_changes(records: DataFrame, artists: DataFrame, sets: DataFrame) -> dict[str, DataFrame]:
    """For each silver table, the rows that every landing run inserted, updated and deleted.

    ``records`` are the accepted card records, stored by :func:`last_records`."""
    elements = records.select(F.col("version").alias("card_id"), "element")
    attacks = D.attack_rows(elements)
    children = {
        "silver_card_types": (D.card_type_names(elements), ["type_name"], []),
        "silver_attacks": (attacks, ["attack_pos"], ["name", "damage", "description", "converted_energy_cost"]),
        "silver_attack_costs": (D.attack_costs(elements), ["attack_pos", "type_name"], ["count"]),
        "silver_card_weaknesses": (D.card_weaknesses(elements), ["type_name"], ["value"]),
        "silver_cards": (records.withColumn("card_id", F.col("version")), [], S.LAST_FIELDS),
    }
    return {"silver_artists": first_seen(artists), "silver_sets": first_seen(sets),
            "silver_types": member_changes(D.named_types(elements, "card_id").withColumnRenamed("type_name", "member")),
            **{name: version_changes(rows, key, values) for name, (rows, key, values) in children.items()}}


def run_diffs(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """``batch_no, table_name`` and the rows inserted, updated, unchanged and deleted, for every
    run and table; ``changes`` has them for some.  The windows have one row for each run."""
    so_far = Window.partitionBy("table_name").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["inserted", "updated", "deleted"]
    every = runs.join(changes, ["batch_no", "table_name"], "left").fillna(0, counts)
    after = F.sum(F.col("inserted") - F.col("deleted")).over(so_far)
    return every.withColumn("unchanged", after - F.col("inserted") - F.col("updated")).select(
        "batch_no", "table_name", "inserted", "updated", "unchanged", "deleted")


def rejected_records(projected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each record that breaks a rule, with all rules it breaks and the outcome of its file."""
    rules = F.when(F.col("is_object"), F.array_sort(F.array_distinct("rules"))).otherwise(F.array(F.lit("not_object")))
    return projected.withColumn("rules", rules).where(F.size("rules") > 0).join(
        outcomes.select("batch_no", "file_name", "outcome", F.col("reasons").alias("file_reasons")),
        ["batch_no", "file_name"]).select(
        "batch_no", "file_name", "pos", F.when(F.col("is_object"), F.col("card_id")).alias("card_id"), "rules",
        "outcome", "file_reasons")


def set_completeness(manifest: DataFrame, files: DataFrame, sets: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards loaded for each set beside the total its latest manifest entry promises."""
    order = F.struct(-F.unix_micros("updated_at"), F.col("name").isNull(), "name",
                     F.coalesce(-F.col("total").cast("long"), F.lit(1 << 62)))
    listed = manifest.groupBy("set_id").agg(F.min_by(F.struct("total"), order).alias("entry")).select(
        "set_id", F.col("entry.total").cast("int").alias("listed_total"), F.lit(True).alias("listed"))
    landed = files.groupBy("set_id").agg(F.max(F.col("outcome") == "loaded").alias("loaded"))
    counted = cards.groupBy("set_id").agg(F.count("*").alias("loaded_cards"))
    both = listed.join(sets.select("set_id"), "set_id", "full").join(landed, "set_id", "left").join(
        counted, "set_id", "left").fillna(0, ["loaded_cards"]).withColumn(
        "missing", F.col("listed_total") - F.col("loaded_cards"))
    state = (
        F.when(F.col("listed").isNull(), "unlisted").when(F.col("loaded").isNull(), "not_landed")
        .when(~F.col("loaded"), "not_loaded").when(F.col("listed_total").isNull(), "no_total")
        .when(F.col("missing") == 0, "complete").when(F.col("missing") > 0, "short").otherwise("over"))
    return both.select("set_id", "listed_total", "loaded_cards", "missing", state.alias("state"))


WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def same_spelling(name: str) -> str:
    """What spellings of one name share: lower case, composed characters and single spaces."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name.lower())).strip(" ")


def spelling_groups(members: DataFrame) -> DataFrame:
    """``dim, member, cards, preferred, variants`` of distinct members with their card counts.

    The spelling with most cards is preferred, the smallest of several.  Only distinct names
    are normalised, in Python, as Spark has no function for Unicode normal forms."""

    @F.pandas_udf("string")
    def spelling(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(same_spelling)

    spelled = members.withColumn("spelling", spelling(F.col("member")))
    groups = spelled.groupBy("dim", "spelling").agg(
        F.min_by("member", F.struct(-F.col("cards"), "member")).alias("preferred"), F.count("*").alias("variants"))
    return spelled.join(groups, ["dim", "spelling"]).select("dim", "member", "cards", "preferred", "variants")


def named_members(artists: DataFrame, cards: DataFrame) -> DataFrame:
    """``dim, member, cards``: artists and rarities with the cards that carry exactly this name."""
    by_artist = cards.groupBy("artist_name").agg(F.count("*").alias("cards"))
    artist = artists.select("artist_name").join(by_artist, "artist_name", "left").select(
        F.lit("artist").alias("dim"), F.col("artist_name").alias("member"), F.coalesce("cards", F.lit(0)).alias("cards"))
    return artist.union(cards.where("rarity is not null").groupBy("rarity").agg(F.count("*").alias("cards")).select(
        F.lit("rarity"), "rarity", "cards"))
