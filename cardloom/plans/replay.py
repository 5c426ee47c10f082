"""Card loads and price loads in the order in which they arrived.

Reloading a card updates its fields but leaves its price, and a price only reaches a card that
is already loaded.  Nothing is replayed event by event: a card's first load and each feed's
landing time decide which lines count, and the price at any later time is the last of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.plans import prices as P
from cardloom.plans import silver as S


def run_times(card_files: DataFrame) -> DataFrame:
    """``batch_no, loaded_at``: each landing run loads at the greatest modification time of all
    files up to it.  The window has one row for each run."""
    up_to = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    return card_files.groupBy("batch_no").agg(F.max("modified_at").alias("latest")).select(
        "batch_no", F.max("latest").over(up_to).alias("loaded_at"))


def card_versions(records: DataFrame, runs: DataFrame) -> DataFrame:
    """``card_id, batch_no, loaded_at, last``: the record that counts after each run with a
    record of the card."""
    return records.groupBy("card_id", "batch_no").agg(
        F.max_by(F.struct(*S.LAST_FIELDS), "ord").alias("last")).join(F.broadcast(runs), "batch_no")


def timed_lines(lines: DataFrame, gate: DataFrame) -> DataFrame:
    """Lines of accepted files; a file that landed several times counts from its last landing.

    The landings have one row for each file, so the lines stay where they are."""
    landings = lines.groupBy("feed_file").agg(F.max("landed_at").alias("landed_at"))
    return P.accepted_lines(lines.drop("landed_at"), gate).join(F.broadcast(landings), "feed_file")


def split_by_load(lines: DataFrame, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(prices, early): what each feed sets as ``card_id, feed_file, landed_at, price``, and
    ``feed_file, early_lines``, the number of lines that came before their card.

    Lines are reduced to one row for each card and file before they meet the cards."""
    first = versions.groupBy("card_id").agg(F.min("loaded_at").alias("first_load"))
    per_file = P.distinct_lines(lines).groupBy("card_id", "feed_file", "landed_at").agg(
        F.max_by("price", "line_no").alias("price"), F.count("*").alias("lines")).join(first, "card_id")
    early = per_file.where(F.col("landed_at") < F.col("first_load")).groupBy("feed_file").agg(
        F.sum("lines").alias("early_lines"))
    return per_file.where(F.col("landed_at") >= F.col("first_load")).select(
        "card_id", "feed_file", "landed_at", "price"), early


def final_cards(versions: DataFrame, prices: DataFrame) -> DataFrame:
    """Every card after the last event, with the time of the load that last set its price."""
    latest = versions.groupBy("card_id").agg(
        F.max_by("last", "batch_no").alias("last"), F.max("batch_no").alias("last_batch"))
    set_last = prices.groupBy("card_id").agg(
        F.max_by(F.struct("price", "landed_at"), F.struct("landed_at", "feed_file")).alias("set"))
    return latest.join(set_last, "card_id", "left").select(
        "card_id", "last.*", "last_batch", F.col("set.price").alias("market_price"),
        F.col("set.landed_at").alias("priced_at"))


def cards_after_runs(versions: DataFrame, prices: DataFrame, runs: DataFrame) -> DataFrame:
    """``batch_no, card_id, name, hp, rarity, market_price``: all cards after each landing run,
    with the prices that were in force when it loaded.  ``runs`` has a row for each run."""
    run = F.explode(F.array(*(F.struct(F.lit(r.batch_no).alias("batch_no"), F.lit(r.loaded_at).alias("at"))
                              for r in runs.collect())))
    # Every card gets a row for each run, so that cards that the run didn't touch are carried over.
    each_run = versions.select("card_id").distinct().select("card_id", run.alias("run")).select("card_id", "run.*")
    events = each_run.join(versions.select("card_id", "batch_no", "last"), ["card_id", "batch_no"], "left").select(
        "card_id", "at", "batch_no", "last", F.lit(None).cast("decimal(10,2)").alias("price"), F.lit("").alias("feed_file"))
    events = events.unionByName(prices.select(
        "card_id", F.col("landed_at").alias("at"), F.lit(None).cast("int").alias("batch_no"),
        F.lit(None).cast(events.schema["last"].dataType).alias("last"), "price", "feed_file"))
    # At equal times runs come before feeds, and runs and feeds follow their own order.
    in_time = Window.partitionBy("card_id").orderBy("at", F.col("batch_no").asc_nulls_last(), "feed_file").rowsBetween(
        Window.unboundedPreceding, 0)
    carried = events.select("batch_no", "card_id", F.last("last", True).over(in_time).alias("last"),
                            F.last("price", True).over(in_time).alias("market_price"))
    return carried.where("batch_no is not null and last is not null").select(
        "batch_no", "card_id", "last.*", "market_price")
