"""Runnable histories, replays and audits over a folder of landed tables.

As in :mod:`cardloom.jobs`, every job takes ``(spark, data_dir)``, writes its tables into a fresh
run directory under the session's ``spark.checkpoint.dir`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.plans import audits as A
from cardloom.plans import card_details as D
from cardloom.plans import card_files as CF
from cardloom.plans import evolution, knockouts, publishing, schema_profile
from cardloom.plans import loads as L
from cardloom.plans import price_history as H
from cardloom.plans import prices as P
from cardloom.plans import replay as R
from cardloom.plans import set_details as SD
from cardloom.plans import silver as S
from cardloom.sources import landing
from cardloom.sources import tables as T
from cardloom.workspace import configure, exists, new_run_dir, write_table


def _cards_and_lines(spark: SparkSession, data_dir: str, run: str) -> tuple[L.SilverTables, DataFrame]:
    """The silver tables and the lines of accepted feed files."""
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    lines = P.feed_lines(T.price_feed(spark, data_dir))
    return silver, P.accepted_lines(lines, write_table(P.file_gate(lines), f"{run}/feed_gate"))


def _price_changes(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(silver cards, accepted lines, changes of card prices)."""
    silver, lines = _cards_and_lines(spark, data_dir, run)
    changes = write_table(H.price_changes(H.price_moments(lines), silver.cards), f"{run}/price_changes")
    return silver.cards, lines, changes


def card_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price that a card has had, with the time from which and to which it was valid."""
    run = new_run_dir(spark, "card_price_history")
    *_, changes = _price_changes(spark, data_dir, run)
    return write_table(H.price_periods(changes), f"{run}/price_periods")


def set_value_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summed price of each set's cards at the end of every month."""
    run = new_run_dir(spark, "set_value_by_month")
    cards, lines, changes = _price_changes(spark, data_dir, run)
    return H.set_value_by_month(changes, cards, lines.agg(F.max("landed_at")).first()[0])


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines with a price far from the card's median, and which of them are in force."""
    run = new_run_dir(spark, "price_outliers")
    silver, lines = _cards_and_lines(spark, data_dir, run)
    lines = P.distinct_lines(lines).select("feed_file", "line_no", "card_id", "price", "landed_at")
    return H.price_outliers(write_table(lines, f"{run}/lines"), silver.cards)


def catalog_price_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay card and price loads as they arrived; returns the cards after the last one.

    Also writes the silver cards after each landing run (``silver_cards``, by ``batch_no``),
    rejected card files and feed files with their reasons, and how many lines of each feed came
    before their card (``early_lines``)."""
    run = new_run_dir(spark, "catalog_price_replay")
    card_files = T.card_files(spark, data_dir)
    silver = L.silver_load(card_files, f"{run}/silver")
    lines = P.feed_lines(T.price_feed(spark, data_dir))
    gate = write_table(P.file_gate(lines), f"{run}/feed_gate")
    write_table(P.rejected_files(gate), f"{run}/rejected_feeds")

    runs = write_table(R.run_times(card_files), f"{run}/run_times")
    versions = write_table(R.card_versions(silver.records, runs), f"{run}/card_versions")
    prices, early = R.split_by_load(R.timed_lines(lines, gate), versions)
    prices = write_table(prices, f"{run}/prices")
    write_table(early, f"{run}/early_lines")
    after = R.cards_after_runs(versions, prices, runs).join(
        silver.cards.drop("name", "hp", "rarity", "market_price"), "card_id")
    after.write.partitionBy("batch_no").parquet(f"{run}/silver_cards")
    return write_table(R.final_cards(versions, prices), f"{run}/final_cards")


def silver_table_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every silver table that each landing run inserted, updated, left or deleted."""
    run = new_run_dir(spark, "silver_table_diffs")
    card_files = T.card_files(spark, data_dir)
    silver = L.silver_load(card_files, f"{run}/silver")
    changes = A.silver_changes(write_table(A.last_records(silver.records), f"{run}/last_records"),
                               silver.artists, silver.sets)
    named = [table.withColumn("table_name", F.lit(name)) for name, table in changes.items()]
    runs = card_files.select("batch_no").distinct().select(
        "batch_no", F.explode(F.array(*map(F.lit, changes))).alias("table_name"))
    return A.run_diffs(write_table(reduce(DataFrame.unionByName, named), f"{run}/changes"), runs)


def rejected_records_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected card record with its place and all rules it breaks."""
    run = new_run_dir(spark, "rejected_records_detail")
    files, projected = L.parse_card_files(T.card_files(spark, data_dir), run)
    return write_table(A.rejected_records(projected, CF.file_outcomes(files, projected)), f"{run}/rejected_records")


def set_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded cards of each set against its listed total, with the reason for a difference."""
    silver = L.silver_load(T.card_files(spark, data_dir), f"{new_run_dir(spark, 'set_completeness')}/silver")
    return A.set_completeness(T.set_manifest(spark, data_dir), silver.files, silver.sets, silver.cards)


def member_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists and rarities that are spelled in several ways, with the preferred spelling.

    The mapping of all members, those with one spelling too, is written as ``spellings``."""
    run = new_run_dir(spark, "member_variants")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    spellings = write_table(A.spelling_groups(A.named_members(silver.artists, silver.cards)), f"{run}/spellings")
    return spellings.where("variants > 1").drop("variants")


def evolution_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card names by evolution family, with the steps from each name back to a first form."""
    run = new_run_dir(spark, "evolution_families")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    extras = D.card_extras(silver.first_elements).select("card_id", "evolves_from")
    return evolution.evolution_families(silver.cards.join(extras, "card_id", "left"), run)


def card_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types of all landed card documents, run by run, rejected files too."""
    parsed = CF.parse_documents(CF.listed_files(T.card_files(spark, data_dir)))
    return schema_profile.schema_profile(CF.card_elements(parsed), new_run_dir(spark, "card_schema_profile"))


def catalog_publish(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every card with its set's name, types, attacks, weaknesses and current price.

    Also writes them to ``folder`` as one document for each set, ``<set_id>.json``.  A document
    that is there already stays, so each issue of the catalogue needs a new folder."""
    run = new_run_dir(spark, "catalog_publish")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    sets = SD.set_enrich(silver.sets, T.set_manifest(spark, data_dir)).select("set_id", F.col("name").alias("set_name"))
    cards = L.price_load(silver.cards, T.price_feed(spark, data_dir), f"{run}/prices").cards
    elements = write_table(silver.last_elements, f"{run}/card_elements")
    nested = write_table(publishing.nested_cards(
        cards.join(D.card_extras(silver.first_elements), "card_id", "left").join(sets, "set_id"), elements), f"{run}/cards")
    documents = publishing.set_documents(nested, silver.sets.select("set_id"))
    landing.write_set_files(documents.withColumn("state", F.lit("landed_now")), folder or f"{run}/documents")
    return nested.select("card_id", "set_id", "set_name", "types", "attacks", "weaknesses", "market_price")


def knockout_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each card, how many cards can knock it out with one attack, and the cheapest of them."""
    run = new_run_dir(spark, "knockout_counters")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    cards = L.price_load(silver.cards, T.price_feed(spark, data_dir), f"{run}/prices").cards
    elements = write_table(silver.last_elements, f"{run}/card_elements")
    damage = D.damage_stats(D.attack_rows(elements), cards).select("card_id", F.col("max_attack_damage").alias("damage"))
    attackers = write_table(cards.select("card_id", "market_price").join(damage, "card_id"), f"{run}/attackers")
    return knockouts.knockout_counters(
        attackers, D.card_type_names(elements), cards.select("card_id", "hp"), D.card_weaknesses(elements))


def landing_replay(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Replay the fetch log into ``folder`` and report each day's landings and backlog.

    A set that has a file in the folder is landed already, so a second call lands nothing."""
    run = new_run_dir(spark, "landing_replay")
    folder = folder or f"{run}/cards"
    listed = T.set_manifest(spark, data_dir).select("set_id").distinct()
    files = T.card_folder(spark, folder) if exists(spark, folder) else T.card_files(spark, data_dir).limit(0)
    landed = write_table(landing.landed_set_ids(files).join(listed, "set_id", "left_semi"), f"{run}/landed_before")
    classed = write_table(
        landing.classify_fetches(T.set_fetches(spark, data_dir), listed, landed), f"{run}/fetches")
    landing.write_set_files(
        classed.where("outcome = 'landed'").withColumn("state", F.lit("landed_now")), folder)
    return landing.landings_by_day(classed, listed.count() - landed.count())


def folder_catalog(spark: SparkSession, card_folder: str, price_folder: str) -> DataFrame:
    """Load the catalogue from a folder of card JSON files and a folder of CSV price feeds.

    Files load in the order of their names.  A folder that is missing or has no such files is
    skipped: without cards there are no rows, without feeds no prices.  Silver tables and the
    rejected files of both kinds are written."""
    configure(spark)
    run = new_run_dir(spark, "folder_catalog")
    empty = spark.createDataFrame([], S.SILVER_CARD_SCHEMA)
    if not exists(spark, card_folder) or (files := T.card_folder(spark, card_folder)).isEmpty():
        return empty
    cards = L.silver_load(files, f"{run}/silver").cards
    if exists(spark, price_folder) and not (feed := T.price_folder(spark, price_folder)).isEmpty():
        cards = L.price_load(cards, write_table(feed, f"{run}/price_feed"), f"{run}/prices").cards
    return cards.select(*S.SILVER_CARD_COLUMNS)
