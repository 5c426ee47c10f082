"""Whole load steps that write their tables: silver, prices and gold.

Each step writes into a run directory and returns the tables read back, so
later steps start from stored data (lineage is cut at every table) and a lost
executor only recomputes from the last written table.  A step writes nothing
when its input is empty (it is skipped, not failed).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.plans import card_details as D
from cardloom.plans import card_files as CF
from cardloom.plans import gold as G
from cardloom.plans import prices as P
from cardloom.plans import silver as S
from cardloom.workspace import write_table


@dataclass
class SilverTables:
    files: DataFrame       # one row per listed file: kind, outcome, reasons
    records: DataFrame     # this load's accepted card records with their order key
    state: DataFrame       # merged card state (first and last record per card)
    artists: DataFrame     # silver_artists (+ first_batch)
    sets: DataFrame        # silver_sets (+ first_batch)
    cards: DataFrame       # silver cards by artist name (market_price NULL)
    silver_cards: DataFrame  # silver_cards as stored (artist_id, audit stamp)
    rejects: DataFrame     # rejected files and their reasons
    path: str

    @property
    def first_elements(self) -> DataFrame:
        """(card_id, element) from the first record of each card that this load read."""
        return S.card_elements(self.records, self.state, "first_ord")

    @property
    def last_elements(self) -> DataFrame:
        """(card_id, element) from the last record of each card that this load read."""
        return S.card_elements(self.records, self.state, "last_ord")


FILE_COLUMNS = ("parsed", "kind", "n_elements")


def parse_card_files(card_files: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every listed file once and store one row per card-list element.

    ``posexplode_outer`` keeps a row (with a NULL position) for files that give
    no elements, so the one stored table carries both the per-file shape and
    every record, with its details in typed columns; no later step reads JSON
    again.  Returns (files, records).
    """
    parsed = CF.parse_documents(CF.listed_files(card_files))
    elements = parsed.select(
        *CF.FILE_KEY, "set_id", *FILE_COLUMNS,
        F.posexplode_outer("cards").alias("pos", "element"),
    )
    records = CF.row_rules(CF.project_cards(elements, keep=FILE_COLUMNS))
    stored = write_table(records.withColumn("element", D.typed_details(F.col("element"))), f"{path}/_records")
    files = stored.filter(F.col("pos").isNull() | (F.col("pos") == 0)).select(
        *CF.FILE_KEY, "set_id", *FILE_COLUMNS
    )
    records = stored.filter(F.col("pos").isNotNull()).drop(*FILE_COLUMNS)
    return files, records


def silver_load(card_files: DataFrame, path: str, run_ts=None,
                previous: SilverTables | None = None,
                parsed: tuple[DataFrame, DataFrame] | None = None) -> SilverTables:
    """Load listed card files into silver artists, sets and cards.

    Any bad record rejects its whole file; skipped and rejected files add
    nothing.  With ``previous`` (the tables after earlier landing runs) the
    files are merged on top of that state: files already processed (same
    batch_no and file_name) are ignored, so replaying a run changes nothing,
    artist ids and set rows already given stay, cards keep the price they have in
    ``previous.cards``, and audit stamps are never refreshed.  Writes silver_artists,
    silver_sets, silver_cards, rejects and the per-file outcomes under ``path``.

    ``parsed`` is what :func:`parse_card_files` gave for these files, if they are parsed
    already; none of them may be in ``previous``.
    """
    if previous is not None and parsed is None:
        card_files = card_files.join(
            previous.files.select(*CF.FILE_KEY), CF.FILE_KEY, "left_anti"
        )
    files, projected = parsed or parse_card_files(card_files, path)
    outcomes = CF.file_outcomes(files, projected)
    if previous is not None:
        outcomes = previous.files.unionByName(outcomes.select(*previous.files.columns))
    outcomes = write_table(outcomes, f"{path}/files")
    records = CF.accepted_records(projected, outcomes)
    rows = S.card_state_rows(records)
    if previous is not None:
        rows = previous.state.unionByName(rows)
    state = write_table(S.merge_card_state(rows), f"{path}/_card_state")
    artists = write_table(
        S.artists_table(
            S.artist_candidates(records), None if previous is None else previous.artists, run_ts
        ),
        f"{path}/silver_artists",
    )
    sets = write_table(
        S.sets_table(
            S.set_candidates(outcomes), None if previous is None else previous.sets, run_ts
        ),
        f"{path}/silver_sets",
    )
    cards = S.cards_from_state(state)
    if previous is not None:
        stored = previous.cards.select("card_id", "market_price")
        cards = cards.drop("market_price").join(stored, "card_id", "left")
    stamps = None if previous is None else previous.silver_cards.select("card_id", "created_at")
    silver_cards = write_table(
        S.silver_cards_table(cards, artists, run_ts, stamps), f"{path}/silver_cards"
    )
    rejects = write_table(
        outcomes.filter(F.col("outcome") == "rejected").select(
            "batch_no", "file_name", F.explode("reasons").alias("reason")
        ),
        f"{path}/rejects",
    )
    return SilverTables(
        files=outcomes,
        records=records,
        state=state,
        artists=artists,
        sets=sets,
        cards=silver_cards.select(*S.SILVER_CARD_COLUMNS),
        silver_cards=silver_cards,
        rejects=rejects,
        path=path,
    )


@dataclass
class PriceLoad:
    cards: DataFrame        # silver card rows with market_price, winning_file, winning_line
    gate: DataFrame         # one row per feed file: bad_lines, accepted
    rejected: DataFrame     # rejected feed files with a reason


def price_load(cards: DataFrame, price_feed: DataFrame, path: str) -> PriceLoad:
    """Apply the feed to ``cards`` and write the updated cards and the rejected files."""
    lines = P.feed_lines(price_feed)
    gate = write_table(P.file_gate(lines), f"{path}/feed_gate")
    winners = P.last_prices(P.accepted_lines(lines, gate))
    priced = write_table(P.price_update(cards, winners), f"{path}/priced_cards")
    rejected = write_table(P.rejected_files(gate), f"{path}/rejected_feeds")
    return PriceLoad(priced, gate, rejected)


@dataclass
class GoldTables:
    dim_sets: DataFrame
    dim_rarity: DataFrame
    facts: DataFrame
    resolved: DataFrame
    fact_rows: int


def gold_load(cards: DataFrame, sets: DataFrame, path: str,
              dim_sets: DataFrame | None = None, dim_rarity: DataFrame | None = None,
              run_ts=None) -> GoldTables:
    """Append unseen sets and rarities to the dimensions and replace the fact
    table whole.  Nothing becomes visible until all tables are written: the fact
    table is written to a fresh directory under ``path``."""
    ds = write_table(G.dim_sets_append(sets, dim_sets), f"{path}/dim_sets")
    dr = write_table(G.dim_rarity_append(cards, dim_rarity), f"{path}/dim_rarity")
    facts = write_table(G.fact_cards(cards, ds, dr, run_ts=run_ts), f"{path}/fact_cards")
    resolved = G.resolve_facts(facts, ds, dr)
    return GoldTables(ds, dr, facts, resolved, facts.count())


@dataclass
class DeclaredModel:
    sets: DataFrame             # silver_sets enriched from the manifest
    silver_cards: DataFrame     # silver_cards with predecessor and image addresses
    types: DataFrame            # silver_types
    attacks: DataFrame          # silver_attacks (with card_id, attack_pos)
    costs: DataFrame            # attack costs by type name
    weaknesses: DataFrame       # card weaknesses by type name
    bridge: DataFrame           # card types by type name
    extras: DataFrame           # card_id, evolves_from, image addresses
    measures: DataFrame         # per card: damage, energy and evolution measures
    gold: GoldTables
    dim_artists: DataFrame


def declared_load(silver: SilverTables, priced_cards: DataFrame, manifest: DataFrame,
                  path: str, run_ts=None) -> DeclaredModel:
    """Fill every declared silver and gold table on top of a silver load.

    Sets are enriched from the manifest before they enter the set dimension;
    child tables come from the last record of each card; the fact table gets
    the artist key and the attack, energy and evolution measures.
    """
    from cardloom.plans import set_details as SD

    sets = write_table(SD.set_enrich(silver.sets, manifest), f"{path}/silver/silver_sets")
    extras = write_table(D.card_extras(silver.first_elements), f"{path}/_card_extras")
    elements = write_table(silver.last_elements, f"{path}/_card_elements")
    silver_cards = write_table(
        silver.silver_cards.drop("evolves_from", "image_url_small", "image_url_large")
        .join(extras, "card_id", "left")
        .select(*silver.silver_cards.columns),
        f"{path}/silver/silver_cards",
    )
    types = write_table(D.type_dictionary(elements), f"{path}/silver/silver_types")
    attacks = write_table(D.attacks_flatten(elements), f"{path}/silver/silver_attacks")
    costs = D.attack_costs(elements)
    weaknesses = D.card_weaknesses(elements)
    bridge = D.card_type_names(elements)
    write_table(D.keyed_attack_costs(costs, attacks, types), f"{path}/silver/silver_attack_costs")
    write_table(D.keyed_weaknesses(weaknesses, types), f"{path}/silver/silver_card_weaknesses")
    write_table(D.keyed_card_types(bridge, types), f"{path}/silver/silver_card_types")
    write_table(silver.artists, f"{path}/silver/silver_artists")
    measures = write_table(D.card_measures(attacks, extras, silver.cards), f"{path}/_measures")
    ds = write_table(G.dim_sets_append(sets, with_year=True), f"{path}/gold/dim_sets")
    dr = write_table(G.dim_rarity_append(priced_cards), f"{path}/gold/dim_rarity")
    da = write_table(G.dim_artists_append(silver.artists), f"{path}/gold/dim_artists")
    facts = write_table(
        G.fact_cards(priced_cards, ds, dr, measures=measures, dim_artists=da, run_ts=run_ts),
        f"{path}/gold/fact_cards",
    )
    resolved = G.resolve_facts(facts, ds, dr).join(
        da.select("artist_key", "artist_name"), "artist_key", "left"
    )
    gold = GoldTables(ds, dr, facts, resolved, facts.count())
    return DeclaredModel(sets, silver_cards, types, attacks, costs, weaknesses, bridge,
                         extras, measures, gold, da)


def read_silver(spark, path: str) -> SilverTables:
    """The silver tables a :func:`silver_load` wrote under ``path``."""
    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}")

    silver_cards = t("silver_cards")
    files = t("files")
    state = t("_card_state")
    return SilverTables(
        files=files,
        records=None,
        state=state,
        artists=t("silver_artists"),
        sets=t("silver_sets"),
        cards=silver_cards.select(*S.SILVER_CARD_COLUMNS),
        silver_cards=silver_cards,
        rejects=t("rejects"),
        path=path,
    )
