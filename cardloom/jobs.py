"""Runnable jobs over a folder of landed tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
tables as Parquet (``card_files``, ``price_feed``, ``set_manifest``,
``set_fetches``), and returns a DataFrame.  Jobs that load tables write them
into a fresh run directory under the session's ``spark.checkpoint.dir`` and
return results read back from what they wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions import cards as C
from cardloom.operators import quality as Q
from cardloom.operators.keys import global_row_number
from cardloom.plans import card_files as CF
from cardloom.plans import gold as G
from cardloom.plans import loads as L
from cardloom.plans import prices as P
from cardloom.plans import silver as S
from cardloom.sources import tables as T
from cardloom.workspace import configure, exists, new_run_dir, write_table

DEFAULT_SEED = 42
DEFAULT_BASE_URL = "https://cards.example.com/v2/sets"
NEW_MEMBERS = "batch_no int, dim string, natural_key string"


# ------------------------------------------------------------------ helpers


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return CF.parse_documents(CF.listed_files(T.card_files(spark, data_dir)))


def _projected(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.project_cards(CF.card_elements(_parsed(spark, data_dir)))


def _silver(spark: SparkSession, data_dir: str, name: str) -> L.SilverTables:
    run = new_run_dir(spark, name)
    return L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")


def _priced(spark: SparkSession, data_dir: str, name: str) -> tuple[L.SilverTables, L.PriceLoad]:
    run = new_run_dir(spark, name)
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    prices = L.price_load(silver.cards, T.price_feed(spark, data_dir), f"{run}/prices")
    return silver, prices


def _star(spark: SparkSession, data_dir: str, name: str):
    return star_from(T.card_files(spark, data_dir), T.price_feed(spark, data_dir), name)


def star_from(card_files: DataFrame, price_feed: DataFrame, name: str):
    """Silver load, price load and gold load over the given card-file rows and
    feed lines; returns (silver, prices, gold, run directory)."""
    spark = card_files.sparkSession
    configure(spark)
    run = new_run_dir(spark, name)
    silver = L.silver_load(card_files, f"{run}/silver")
    prices = L.price_load(silver.cards, price_feed, f"{run}/prices")
    cards = prices.cards.select(*S.SILVER_CARD_COLUMNS)
    gold = L.gold_load(cards, silver.sets, f"{run}/gold")
    return silver, prices, gold, run


def star_summary_of(card_files: DataFrame, price_feed: DataFrame) -> DataFrame:
    """The star summary by set and rarity over the given inputs."""
    _, _, gold, _ = star_from(card_files, price_feed, "star_summary")
    return G.star_summary(gold.resolved)


# ------------------------------------------------------------------ card files


def card_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed card files in load order, with the set id each names and whether
    the body is one valid JSON document."""
    files = _parsed(spark, data_dir).select("batch_no", "file_name", "set_id", "parsed")
    return global_row_number(files, ["batch_no", "file_name"], "seq")


def set_id_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    listed = CF.listed_files(T.card_files(spark, data_dir))
    return listed.select("file_name", "set_id").distinct()


def set_display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    listed = CF.listed_files(T.card_files(spark, data_dir))
    return listed.select("set_id").distinct().withColumn(
        "display_name", C.set_display_name("set_id")
    )


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir).filter("parsed").select(
        "batch_no", "file_name", "kind", "n_elements"
    )


def card_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.card_elements(_parsed(spark, data_dir)).select(
        "batch_no", "file_name", "pos", F.to_json("element").alias("element")
    )


def card_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return _projected(spark, data_dir).filter("is_object").select(
        "batch_no", "file_name", "pos", "card_id", "name", "supertype", "hp",
        "rarity", "artist_name", "flavor_text",
    )


def hp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    hp = C.json_key(F.col("element"), "hp")
    return _projected(spark, data_dir).filter("is_object").select(
        "batch_no", "file_name", "pos", F.to_json(hp).alias("hp_raw"), "hp"
    )


def absent_key_default(spark: SparkSession, data_dir: str) -> DataFrame:
    e = F.col("element")
    return _projected(spark, data_dir).filter("is_object").select(
        "batch_no", "file_name", "pos",
        C.key_state(C.json_key(e, "name")).alias("name_state"), "name",
        C.key_state(C.json_key(e, "rarity")).alias("rarity_state"), "rarity",
    )


def artist_default(spark: SparkSession, data_dir: str) -> DataFrame:
    artist = C.json_key(F.col("element"), "artist")
    return _projected(spark, data_dir).filter("is_object").select(
        "batch_no", "file_name", "pos", F.to_json(artist).alias("artist_raw"), "artist_name"
    )


def row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return CF.record_violations(_projected(spark, data_dir))


def file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir, "file_quarantine")
    return silver.files.select("batch_no", "file_name", "outcome", "reasons")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir, "load_counts")
    counts = silver.files.agg(
        F.count(F.lit(1)).alias("files_found"),
        F.count_if(F.col("outcome") == "loaded").alias("files_loaded"),
        F.count_if(F.col("outcome") == "skipped").alias("files_skipped"),
        F.count_if(F.col("outcome") == "rejected").alias("files_rejected"),
        F.coalesce(F.sum(F.when(F.col("kind") != "skipped", F.col("n_elements"))), F.lit(0))
        .cast("bigint").alias("records_seen"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "loaded", F.col("n_elements"))), F.lit(0))
        .cast("bigint").alias("records_accepted"),
    )
    return counts.withColumn("cards_distinct", F.lit(silver.cards.count()).cast("bigint"))


# ------------------------------------------------------------------ silver


def silver_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listed card file into silver artists, sets and cards; return the cards."""
    return _silver(spark, data_dir, "silver_catalog_load").cards


def card_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir, "card_upsert")
    return S.cards_from_state(silver.state).drop("market_price").join(
        silver.state.select("card_id", "versions"), "card_id"
    )


def artist_get_or_create(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "artist_get_or_create").artists.select(
        "artist_id", "artist_name", "first_batch"
    )


def set_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "set_upsert").sets.select(
        "set_id", "name", "series", "printed_total", "total", "release_date"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set keys given at first appearance, numbered by (first batch, set id), so
    keys given in earlier batches never move when later batches load."""
    sets = _silver(spark, data_dir, "surrogate_keys").sets
    return global_row_number(sets.select("set_id", "first_batch"),
                             ["first_batch", "set_id"], "set_key").select(
        "set_id", "set_key", "first_batch"
    )


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing run whose load inserted each silver row (and so set its stamp)."""
    silver = _silver(spark, data_dir, "column_defaults")
    first_card = silver.state.select(
        F.lit("silver_cards").alias("table_name"),
        F.col("card_id").alias("natural_key"),
        F.col("first_ord.batch_no").alias("stamped_batch"),
    )
    return (
        silver.artists.select(
            F.lit("silver_artists").alias("table_name"),
            F.col("artist_name").alias("natural_key"),
            F.col("first_batch").alias("stamped_batch"),
        )
        .unionByName(
            silver.sets.select(
                F.lit("silver_sets").alias("table_name"),
                F.col("set_id").alias("natural_key"),
                F.col("first_batch").alias("stamped_batch"),
            )
        )
        .unionByName(first_card)
    )


def artist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "artist_lookup").silver_cards.select(
        "card_id", "artist_name", "artist_id"
    )


def card_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the stored silver cards keeping id, set and name (column pruning
    reaches the Parquet scan)."""
    silver = _silver(spark, data_dir, "card_key_scan")
    stored = spark.read.parquet(f"{silver.path}/silver_cards")
    return stored.select("card_id", "set_id", "name")


def unique_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir, "unique_constraints")
    return Q.duplicate_keys(silver.records, "card_id", "card_records").unionByName(
        Q.duplicate_keys(T.set_manifest(spark, data_dir), "set_id", "set_manifest")
    )


def foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir, "foreign_keys")
    feed = P.distinct_lines(T.price_feed(spark, data_dir))
    fetches = T.set_fetches(spark, data_dir).dropDuplicates(["fetch_id"])
    return Q.orphans(feed, "card_id", silver.cards, "card_id", "price_feed").unionByName(
        Q.orphans(fetches, "set_id", T.set_manifest(spark, data_dir), "set_id", "set_fetches")
    )


def _has_rows(read: Callable[[], DataFrame]) -> bool:
    """Whether a table exists and has rows; any other read error is raised."""
    try:
        return not read().isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which load steps run: a step whose input is missing or empty is
    skipped cleanly and writes nothing."""
    configure(spark)
    rows = []
    has_files = _has_rows(lambda: CF.listed_files(T.card_files(spark, data_dir)))
    rows.append(("silver_load", has_files, None if has_files else "missing input"))
    if has_files:
        cards = _silver(spark, data_dir, "input_guard").cards
        has_cards = not cards.isEmpty()
        rows.append(("price_generation", has_cards, None if has_cards else "no cards"))
    else:
        rows.append(("price_generation", False, "no cards"))
    has_feed = _has_rows(lambda: T.price_feed(spark, data_dir))
    rows.append(("price_load", has_feed, None if has_feed else "missing input"))
    return spark.createDataFrame(rows, "step string, runs boolean, reason string")


# ------------------------------------------------------------------ prices


def price_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines as text (set_id is not read), each once, with their 1-based
    rank in application order (landed_at, feed_file, line_no)."""
    feed = P.distinct_lines(
        T.price_feed(spark, data_dir).select(
            "feed_file", "line_no", "card_id", "market_price_usd", "landed_at"
        )
    )
    return global_row_number(feed, P.APPLY_ORDER, "load_seq").drop("landed_at")


def price_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    values = T.price_feed(spark, data_dir).select("market_price_usd").distinct()
    return values.select(
        "market_price_usd",
        C.price_valid("market_price_usd").alias("valid"),
        C.price_cast("market_price_usd").alias("price"),
    )


def batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "batch_gate")
    counts = P.file_card_counts(P.feed_lines(T.price_feed(spark, data_dir)))
    return write_table(P.gate_from_counts(counts), f"{run}/gate").select("feed_file", "lines", "bad_lines", "accepted")


def market_price_load(spark: SparkSession, data_dir: str) -> DataFrame:
    _, prices = _priced(spark, data_dir, "market_price_load")
    return prices.cards.select("card_id", "market_price")


def price_update(spark: SparkSession, data_dir: str) -> DataFrame:
    _, prices = _priced(spark, data_dir, "price_update")
    return prices.cards.select("card_id", "market_price", "winning_file", "winning_line")


def price_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "price_match_count")
    cards = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver").cards
    counts = write_table(P.file_card_counts(P.feed_lines(T.price_feed(spark, data_dir))),
                         f"{run}/file_card_counts")
    return P.match_counts(counts, cards, P.gate_from_counts(counts))


def keyed_price(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return P.keyed_prices(_silver(spark, data_dir, "keyed_price").cards, seed)


def market_price_generation(spark: SparkSession, data_dir: str,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """A stand-in feed, one keyed price per silver card, written as one CSV feed
    (header card_id,set_id,market_price_usd) replacing the old one; nothing is
    written when there are no cards."""
    run = new_run_dir(spark, "market_price_generation")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    feed = P.generated_feed(silver.cards, seed)
    if feed.isEmpty():
        return feed
    P.write_feed_csv(feed, f"{run}/prices/market_prices.csv")
    return feed


def price_feed_export(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    run = new_run_dir(spark, "price_feed_export")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    path = f"{run}/prices/market_prices.csv"
    P.write_feed_csv(P.generated_feed(silver.cards, seed), path)
    return P.read_feed_csv(spark, path)


# ------------------------------------------------------------------ gold


def _resolved(gold: L.GoldTables) -> DataFrame:
    return gold.resolved.select(
        "fact_key", "card_id", "set_id", "rarity_name", "hp_value", "market_price"
    )


def gold_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, gold, _ = _star(spark, data_dir, "gold_star_load")
    return _resolved(gold)


def star_summary_by_set_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, gold, _ = _star(spark, data_dir, "star_summary_by_set_rarity")
    return G.star_summary(gold.resolved)


def star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    _, prices, gold, _ = _star(spark, data_dir, "star_lookup")
    cards = prices.cards.select(*S.SILVER_CARD_COLUMNS)
    looked = G.star_lookup(cards, gold.dim_sets, gold.dim_rarity)
    return G.resolve_facts(
        looked.select("card_id", "set_key", "rarity_key", F.col("hp").alias("hp_value"),
                      "market_price"),
        gold.dim_sets, gold.dim_rarity,
    ).select("card_id", "set_id", "rarity_name", "hp_value", "market_price")


def dim_sets_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set dimension after one load from empty; a second load over the same
    silver sets is applied and must add nothing."""
    silver = _silver(spark, data_dir, "dim_sets_append")
    first = write_table(G.dim_sets_append(silver.sets), f"{silver.path}/../gold/dim_sets_1")
    second = write_table(G.dim_sets_append(silver.sets, first), f"{silver.path}/../gold/dim_sets_2")
    return second


def dim_rarity_append(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver(spark, data_dir, "dim_rarity_append")
    first = write_table(G.dim_rarity_append(silver.cards), f"{silver.path}/../gold/dim_rarity_1")
    return write_table(G.dim_rarity_append(silver.cards, first),
                       f"{silver.path}/../gold/dim_rarity_2")


def fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold load twice on the same silver tables; the fact table is
    replaced whole each time, so both runs report the same facts."""
    silver, prices, gold1, run = _star(spark, data_dir, "fact_refresh")
    cards = prices.cards.select(*S.SILVER_CARD_COLUMNS)
    gold2 = L.gold_load(cards, silver.sets, f"{run}/gold_2", gold1.dim_sets, gold1.dim_rarity)

    def report(n: int, g: L.GoldTables) -> DataFrame:
        return g.facts.agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.min("fact_key").alias("min_fact_key"),
            F.max("fact_key").alias("max_fact_key"),
            F.count_distinct("card_id").alias("distinct_cards"),
        ).select(F.lit(n).alias("run"), "*")

    return report(1, gold1).unionByName(report(2, gold2))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = _silver(spark, data_dir, "distinct_members").cards
    return cards.groupBy("rarity").agg(F.count(F.lit(1)).alias("cards"))


def rarity_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    cards = _silver(spark, data_dir, "rarity_not_null").cards
    return cards.filter(F.col("rarity").isNotNull()).select("card_id", "rarity")


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    silver, prices, gold, _ = _star(spark, data_dir, "row_counts")
    read = silver.cards.count()
    priced = prices.cards.filter(F.col("market_price").isNotNull()).count()
    return spark.createDataFrame(
        [("fact_rows", gold.fact_rows), ("cards_read", read), ("cards_priced", priced)],
        "measure string, value bigint",
    )


# ------------------------------------------------------------------ landing


def set_manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.sources.landing import manifest_set_ids

    return manifest_set_ids(T.set_manifest(spark, data_dir).select("set_id"))


def bronze_land(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keep good payloads, wrap each in a data envelope and land them in ``folder``: documents
    are appended, one folder per set id, and the manifest is replaced.  Fetches that landed
    there before are not landed again; the rows are all documents in the folder."""
    from cardloom.sources.landing import good_payloads

    folder = folder or f"{new_run_dir(spark, 'bronze_land')}/bronze"
    cards = f"{folder}/cards"

    def landed() -> DataFrame:
        return spark.read.option("basePath", cards).schema(
            "fetch_id bigint, document string, set_id string").json(cards)

    docs = good_payloads(T.set_fetches(spark, data_dir)).select("fetch_id", "set_id", "document")
    if exists(spark, cards):
        docs = docs.join(landed().select("fetch_id"), "fetch_id", "left_anti")
    docs.write.mode("append").partitionBy("set_id").json(cards)
    T.set_manifest(spark, data_dir).write.mode("overwrite").parquet(f"{folder}/all_sets")
    return landed().select("fetch_id", "set_id", "document")


def pending_sets(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    from cardloom.sources.landing import pending_sets as pending

    return pending(T.set_manifest(spark, data_dir), T.card_files(spark, data_dir), base_url)


def _land(spark: SparkSession, data_dir: str, run: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Land pending sets as files in ``folder``; returns (plan, all landed card files)."""
    from cardloom.sources.landing import landing_plan, write_set_files

    files = T.card_files(spark, data_dir)
    next_batch = (files.agg(F.max("batch_no")).first()[0] or 0) + 1
    known = files.unionByName(T.card_folder(spark, folder, next_batch)) if exists(spark, folder) else files
    plan = write_table(
        landing_plan(T.set_manifest(spark, data_dir), T.set_fetches(spark, data_dir), known),
        f"{run}/landing_plan",
    )
    write_set_files(plan, folder)
    T.set_manifest(spark, data_dir).write.mode("overwrite").parquet(f"{folder.rstrip('/')}_manifest")
    return plan, files.unionByName(T.card_folder(spark, folder, next_batch))


def bronze_landing(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land every pending set of the manifest as ``<set_id>.json`` in ``folder`` and report
    the state of all sets.  Sets that have a file there are not landed again.  The manifest
    itself replaces the one in ``<folder>_manifest``."""
    run = new_run_dir(spark, "bronze_landing")
    plan, _ = _land(spark, data_dir, run, folder or f"{run}/cards")
    return plan


def catalog_end_to_end(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Land pending sets, load all card files, apply prices, rebuild the star."""
    run = new_run_dir(spark, "catalog_end_to_end")
    _, files = _land(spark, data_dir, run, folder or f"{run}/cards")
    silver = L.silver_load(files, f"{run}/silver")
    prices = L.price_load(silver.cards, T.price_feed(spark, data_dir), f"{run}/prices")
    cards = prices.cards.select(*S.SILVER_CARD_COLUMNS)
    gold = L.gold_load(cards, silver.sets, f"{run}/gold")
    return _resolved(gold)


# ------------------------------------------------------------------ per landing run


def _per_batch(spark: SparkSession, data_dir: str, name: str):
    """Silver then gold after every landing run, on top of the previous state.
    Yields (batch_no, silver, gold, previous gold)."""
    run = new_run_dir(spark, name)
    files = T.card_files(spark, data_dir)
    batches = sorted(r[0] for r in files.select("batch_no").distinct().collect())
    # Parsed in one go: the files of one landing run can't be read without all others.
    parsed = L.parse_card_files(files, run) if batches else ()
    silver, gold = None, None
    for b in batches:
        in_run = F.col("batch_no") == b
        silver = L.silver_load(files.filter(in_run), f"{run}/b{b}/silver", previous=silver,
                               parsed=tuple(table.filter(in_run) for table in parsed))
        prev = gold
        gold = L.gold_load(
            silver.cards, silver.sets, f"{run}/b{b}/gold",
            None if prev is None else prev.dim_sets,
            None if prev is None else prev.dim_rarity,
        )
        yield b, silver, gold, prev


def gold_reload_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of both dimensions after the last landing run, with the run
    whose gold load added each."""
    added = [spark.createDataFrame([], NEW_MEMBERS)]
    for b, _, gold, prev in _per_batch(spark, data_dir, "gold_reload_per_batch"):
        added.append(_new_members(b, gold, prev))
    return _union_all(added).select(
        "dim", "natural_key", F.col("batch_no").alias("first_batch")
    )


def new_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension members that each landing run added; no rows without card files."""
    added = [spark.createDataFrame([], NEW_MEMBERS)]
    for b, _, gold, prev in _per_batch(spark, data_dir, "new_members"):
        added.append(_new_members(b, gold, prev))
    return _union_all(added)


def _new_members(b: int, gold: L.GoldTables, prev: L.GoldTables | None) -> DataFrame:
    sets = gold.dim_sets.select(F.col("set_id").alias("natural_key"))
    rar = gold.dim_rarity.select(F.col("rarity_name").alias("natural_key"))
    if prev is not None:
        sets = sets.join(prev.dim_sets.select(F.col("set_id").alias("natural_key")),
                         "natural_key", "left_anti")
        rar = rar.join(prev.dim_rarity.select(F.col("rarity_name").alias("natural_key")),
                       "natural_key", "left_anti")
    out = sets.select(F.lit("sets").alias("dim"), "natural_key").unionByName(
        rar.select(F.lit("rarity").alias("dim"), "natural_key")
    )
    return out.select(F.lit(b).cast("int").alias("batch_no"), "dim", "natural_key")


def _union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ declared model


def set_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import set_details as SD

    silver = _silver(spark, data_dir, "set_enrich")
    return SD.set_enrich(silver.sets, T.set_manifest(spark, data_dir)).select(
        "set_id", "name", "series", "printed_total", "total", "release_date"
    )


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import set_details as SD

    silver = _silver(spark, data_dir, "release_year")
    return SD.release_year(SD.set_enrich(silver.sets, T.set_manifest(spark, data_dir)))


def card_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    return D.card_extras(_silver(spark, data_dir, "card_extras").first_elements)


def is_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    return D.is_evolution(D.card_extras(_silver(spark, data_dir, "is_evolution").first_elements))


def type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    return D.type_dictionary(_silver(spark, data_dir, "type_dictionary").last_elements)


def card_types_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    return D.card_type_names(_silver(spark, data_dir, "card_types_bridge").last_elements)


def attacks_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    return D.attacks_flatten(_silver(spark, data_dir, "attacks_flatten").last_elements)


def attack_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    silver = _silver(spark, data_dir, "attack_costs")
    write_table(D.attacks_flatten(silver.last_elements), f"{silver.path}/../silver_attacks")
    return D.attack_costs(silver.last_elements)


def card_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    return D.card_weaknesses(_silver(spark, data_dir, "card_weaknesses").last_elements)


def attack_damage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    silver = _silver(spark, data_dir, "attack_damage_stats")
    attacks = write_table(D.attacks_flatten(silver.last_elements), f"{silver.path}/../silver_attacks")
    return D.damage_stats(attacks, silver.cards)


def energy_cost_total(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardloom.plans import card_details as D

    silver = _silver(spark, data_dir, "energy_cost_total")
    attacks = write_table(D.attacks_flatten(silver.last_elements), f"{silver.path}/../silver_attacks")
    return D.energy_cost_total(attacks, silver.cards)


def dim_artists_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist dimension after a load from empty and a second load over the
    same silver artists (which adds nothing), with the cards of each artist."""
    silver = _silver(spark, data_dir, "dim_artists_append")
    first = write_table(G.dim_artists_append(silver.artists),
                        f"{silver.path}/../gold/dim_artists_1")
    second = write_table(G.dim_artists_append(silver.artists, first),
                         f"{silver.path}/../gold/dim_artists_2")
    per_artist = silver.cards.groupBy("artist_name").agg(F.count(F.lit(1)).alias("cards"))
    return second.join(per_artist, "artist_name", "left").select(
        "artist_key", "artist_name", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards")
    )


def _declared(spark: SparkSession, data_dir: str, name: str):
    run = new_run_dir(spark, name)
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/load")
    prices = L.price_load(silver.cards, T.price_feed(spark, data_dir), f"{run}/prices")
    cards = prices.cards.select(*S.SILVER_CARD_COLUMNS)
    model = L.declared_load(silver, cards, T.set_manifest(spark, data_dir), f"{run}/model")
    return silver, prices, model, run


def declared_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all twelve declared tables and return the complete card facts with
    their keys resolved to natural values."""
    _, _, model, _ = _declared(spark, data_dir, "declared_model_build")
    return model.gold.resolved.select(
        "fact_key", "card_id", "set_id", "rarity_name", "artist_name", "hp_value",
        "max_attack_damage", "avg_attack_damage", "energy_cost_total", "is_evolution",
        "market_price",
    )


# ------------------------------------------------------------------ ELT path


def _staged(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame]:
    from cardloom.plans import elt as E

    configure(spark)
    cards = write_table(E.stage_card_files(T.card_files(spark, data_dir)),
                        f"{run}/staging/card_files")
    feed = write_table(E.stage_feed(T.price_feed(spark, data_dir)), f"{run}/staging/price_feed")
    return cards, feed


def staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage listed card files and distinct feed lines unchanged; return the card staging."""
    run = new_run_dir(spark, "staging_load")
    cards, _ = _staged(spark, data_dir, run)
    return cards


def _elt(spark: SparkSession, data_dir: str, run: str) -> dict:
    from cardloom.plans import elt as E

    cards, feed = _staged(spark, data_dir, run)
    views = E.run_elt(spark, cards, feed,
                      store=lambda df, name: write_table(df, f"{run}/elt/_{name}"))
    return {name: write_table(df, f"{run}/elt/{name}") for name, df in views.items()}


def elt_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver tables built from staging with SQL alone; returns the priced cards."""
    run = new_run_dir(spark, "elt_sql")
    return _elt(spark, data_dir, run)["silver_cards"].select(*S.SILVER_CARD_COLUMNS)


def etl_elt_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that differs between the DataFrame load and the SQL load."""
    from cardloom.plans import elt as E

    run = new_run_dir(spark, "etl_elt_reconcile")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/etl/silver")
    prices = L.price_load(silver.cards, T.price_feed(spark, data_dir), f"{run}/etl/prices")
    etl = {"silver_artists": silver.artists, "silver_sets": silver.sets,
           "silver_cards": prices.cards}
    return E.reconcile(etl, _elt(spark, data_dir, run))


# ------------------------------------------------------------------ streams


def incremental_load(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the card files one landing run at a time and, after each, let the
    card stream pick up what is new from its checkpoint (a stop and restart per
    run).  Returns the silver cards after the last run.

    ``work_dir`` holds landed files, state and checkpoint; a later call with the same
    folder goes on where the last one stopped."""
    from cardloom.streaming import loads as SL

    configure(spark)
    run = work_dir or new_run_dir(spark, "incremental_load")
    files = T.card_files(spark, data_dir)
    # One row per landing run: the loop runs once per run, never per file or card.
    runs = sorted(r[0] for r in files.select("batch_no").distinct().collect())
    silver = None
    for b in runs:
        SL.land_card_runs(files.filter(F.col("batch_no") == b), f"{run}/landing")
        silver = SL.run_card_stream(spark, f"{run}/landing", f"{run}/state",
                                    f"{run}/checkpoint") or silver
    if silver is None:
        return spark.createDataFrame([], S.SILVER_CARD_SCHEMA)
    return silver.cards


def price_feed_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load silver cards, land the feed files and apply them as a stream; rejected
    feed files are written as a table.

    ``work_dir`` holds landed files, state and checkpoint; a later call with the same
    folder applies only feed files that are new."""
    from cardloom.streaming import loads as SL

    run = new_run_dir(spark, "price_feed_stream")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    work = work_dir or run
    SL.land_feed_files(T.price_feed(spark, data_dir), f"{work}/landing")
    out = SL.run_price_stream(spark, f"{work}/landing", f"{work}/state", f"{work}/checkpoint",
                              silver.cards)
    if out is None:
        return silver.cards.select("card_id", "market_price")
    priced, applied = out
    write_table(P.rejected_files(applied), f"{run}/rejected_feeds")
    return priced.select("card_id", "market_price")


# ------------------------------------------------------------------ declared tables


def _plain_tables(spark: SparkSession, data_dir: str, name: str) -> tuple[dict, str]:
    """The tables of the plain silver, price and gold loads, conformed to the
    declared schemas."""
    from cardloom import schemas as SC

    silver, prices, gold, run = _star(spark, data_dir, name)
    stored = prices.cards.drop("winning_file", "winning_line").join(
        silver.silver_cards.select("card_id", "artist_id", "created_at", "evolves_from",
                                   "image_url_small", "image_url_large"),
        "card_id",
    )
    tables = {
        "silver_artists": silver.artists,
        "silver_sets": silver.sets,
        "silver_cards": stored,
        "dim_sets": gold.dim_sets,
        "dim_rarity": gold.dim_rarity,
        "fact_cards": gold.facts,
    }
    return {t: SC.conform(df, t) for t, df in tables.items()}, run


def silver_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored silver and gold tables against every declared rule; the
    run fails when any violation exists (the report is written first)."""
    tables, run = _plain_tables(spark, data_dir, "silver_validation_report")
    report = write_table(Q.table_violations(tables), f"{run}/validation_report")
    Q.require_empty(report, "silver and gold tables")
    return report


def layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the twelve declared tables, conform each to its declared schema and
    report (table_name, layer, columns, rows) per table."""
    from cardloom import schemas as SC

    silver, _, model, run = _declared(spark, data_dir, "layer_tables")
    base = f"{run}/model"
    rows = []
    for table in SC.TABLES:
        layer = "silver" if table in SC.SILVER else "gold"
        stored = spark.read.parquet(f"{base}/{layer}/{table}")
        conformed = write_table(SC.conform(stored, table), f"{run}/conformed/{table}")
        rows.append(conformed.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(layer).alias("layer"),
            F.lit(SC.TABLES[table]).alias("columns"), "rows",
        ))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def jdbc_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None,
                   slices: int = 4) -> DataFrame:
    """Copy the silver cards to a database table in batches and read them back
    in ``slices`` parallel slices.  Without ``url`` an embedded Derby database
    in the run directory is used (reachable only from this process)."""
    from cardloom.sources import jdbc as J
    from cardloom.workspace import local_path

    run = new_run_dir(spark, "jdbc_roundtrip")
    cards = _silver(spark, data_dir, "jdbc_roundtrip").cards
    if url is None:
        url = J.embedded_derby_url(spark, local_path(f"{run}/derby"))
    J.write_table(cards, url, "silver_cards", slices)
    back = J.read_table(spark, url, "silver_cards", cards.schema, slices)
    return back.select(*S.SILVER_CARD_COLUMNS)
