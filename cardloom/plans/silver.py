"""Silver load: merge accepted card records into artists, sets and cards.

The merge is order-keyed, not arrival-keyed: every record carries
``ord`` = (batch_no, file_name, pos).  A card's name, hp and rarity come from
its last record (even a NULL value wins); supertype, artist, set and flavour
text stay as first written.  Because the merge picks by ``ord`` it is
associative and commutative, so the same code merges one landing run into the
current state (incremental and streaming loads) or all runs at once, and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions import cards as C
from cardloom.operators.keys import append_members

LAST_FIELDS = ["name", "hp", "rarity"]
FIRST_FIELDS = ["supertype", "artist_name", "set_id", "flavor_text"]
SILVER_CARD_COLUMNS = [
    "card_id", "name", "supertype", "hp", "rarity", "artist_name", "set_id",
    "flavor_text", "market_price",
]
SILVER_CARD_SCHEMA = (
    "card_id string, name string, supertype string, hp int, rarity string, "
    "artist_name string, set_id string, flavor_text string, market_price decimal(10,2)"
)


def card_state_rows(records: DataFrame) -> DataFrame:
    """Shape accepted records as mergeable card-state rows (one per record).

    Only flat fields enter the merge; see :func:`card_elements` for the documents."""
    return records.select(
        "card_id",
        F.col("ord").alias("first_ord"),
        F.struct(*FIRST_FIELDS).alias("first"),
        F.col("ord").alias("last_ord"),
        F.struct(*LAST_FIELDS).alias("last"),
        F.lit(1).cast("bigint").alias("versions"),
        F.col("batch_no").alias("first_batch"),
    )


def merge_card_state(rows: DataFrame) -> DataFrame:
    """Collapse card-state rows to one row per card_id.

    ``min_by``/``max_by`` aggregate partially on the map side, so a card seen in
    a third of all records still shuffles one row per task, not all its records.
    """
    return rows.groupBy("card_id").agg(
        F.min("first_ord").alias("first_ord"),
        F.min_by("first", "first_ord").alias("first"),
        F.max("last_ord").alias("last_ord"),
        F.max_by("last", "last_ord").alias("last"),
        F.sum("versions").alias("versions"),
        F.min("first_batch").alias("first_batch"),
    )


def card_elements(records: DataFrame, state: DataFrame, order_key: str) -> DataFrame:
    """(card_id, element): the details of each card's first or last record,
    as ``order_key`` ('first_ord' or 'last_ord') says."""
    kept = state.select("card_id", F.col(order_key).alias("ord"))
    return records.select("card_id", "ord", "element").join(kept, ["card_id", "ord"]).select(
        "card_id", "element")


def cards_from_state(state: DataFrame) -> DataFrame:
    """Silver card rows (by artist name) from the merged card state."""
    return state.select(
        "card_id",
        "last.name",
        "first.supertype",
        "last.hp",
        "last.rarity",
        "first.artist_name",
        "first.set_id",
        "first.flavor_text",
        F.lit(None).cast("decimal(10,2)").alias("market_price"),
    )


def artist_candidates(records: DataFrame) -> DataFrame:
    """Every accepted record names an artist, even when another record of the
    same card is the one kept."""
    return records.groupBy("artist_name").agg(F.min("batch_no").alias("first_batch"))


def set_candidates(outcomes: DataFrame) -> DataFrame:
    """One set per loaded file's set id (empty card lists included)."""
    return (
        outcomes.filter(F.col("outcome") == "loaded")
        .groupBy("set_id")
        .agg(F.min("batch_no").alias("first_batch"))
    )


def artists_table(
    candidates: DataFrame, current: DataFrame | None = None, run_ts=None
) -> DataFrame:
    """silver_artists: (artist_id, artist_name, first_batch, created_at).

    Names compare exactly.  Known names keep their ids and stamps; new names get
    ids above the current maximum, numbered by (first_batch, name), so ids given
    in earlier batches never move.
    """
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts)
    cand = candidates.select(
        "artist_name", "first_batch", ts.cast("timestamp_ntz").alias("created_at")
    )
    if current is not None:
        cand = cand.join(current.select("artist_name"), "artist_name", "left_anti")
    return append_members(
        None if current is None else current.select(
            "artist_id", "artist_name", "first_batch", "created_at"),
        cand,
        "artist_name",
        "artist_id",
        order_by=["first_batch", "artist_name"],
    ).select("artist_id", "artist_name", "first_batch", "created_at")


def sets_table(candidates: DataFrame, current: DataFrame | None = None, run_ts=None) -> DataFrame:
    """silver_sets: one row per set id of a loaded file.

    The name is derived from the set id (so a conflicting re-insert renames to
    the same value); series is 'Unknown Series' from the first insert; totals and
    release date are unknown to the card files.
    """
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts)
    new = candidates.select(
        "set_id",
        C.set_display_name("set_id").alias("name"),
        F.lit(C.UNKNOWN_SERIES).alias("series"),
        F.lit(None).cast("int").alias("printed_total"),
        F.lit(None).cast("int").alias("total"),
        F.lit(None).cast("date").alias("release_date"),
        ts.cast("timestamp_ntz").alias("updated_at"),
        "first_batch",
    )
    if current is None:
        return new
    fresh = new.join(current.select("set_id"), "set_id", "left_anti")
    return current.select(*new.columns).unionByName(fresh)


def silver_cards_table(cards: DataFrame, artists: DataFrame, run_ts=None,
                       stamps: DataFrame | None = None) -> DataFrame:
    """silver_cards with ``artist_id`` resolved by exact artist name.

    ``stamps`` (card_id, created_at) keeps the insert stamps of cards already
    stored; only new cards get the current run's time.
    """
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts)
    if stamps is not None:
        cards = cards.join(stamps.withColumnRenamed("created_at", "_old"), "card_id", "left")
        ts = F.coalesce(F.col("_old"), ts.cast("timestamp_ntz"))
    return cards.join(artists.select("artist_name", "artist_id"), "artist_name", "left").select(
        "card_id", "name", "supertype", "hp", "rarity",
        F.lit(None).cast("string").alias("evolves_from"),
        "flavor_text",
        F.lit(None).cast("string").alias("image_url_small"),
        F.lit(None).cast("string").alias("image_url_large"),
        "artist_id", "artist_name", "set_id", "market_price",
        ts.cast("timestamp_ntz").alias("created_at"),
    )
