"""Structured Streaming versions of the card and price loads.

Both loads keep their state as tables written by ``foreachBatch``: micro-batch
``n`` reads the state committed by the latest earlier micro-batch, merges its
new input on top and writes the next state to a new directory named after ``n``
before marking it committed.  Spark records a micro-batch as done only after
``foreachBatch`` returns, so a batch replayed after a failure writes the same
content again (idempotent), and a restart from the checkpoint never reads a
processed file again.

Both merges are keyed on an order column, not on arrival: cards by
(batch_no, file_name, position) and prices by (landed_at, feed_file, line_no).
The final state is therefore the same however files are split into
micro-batches, and equals the batch load over the whole input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.plans import loads as L
from cardloom.plans import prices as P
from cardloom.sources.tables import CARD_FILES, PRICE_FEED
from cardloom.workspace import exists

COMMITTED = "_COMMITTED"


# ------------------------------------------------------------------ committed state


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """Micro-batches whose state is complete under ``state_dir``, with its directory."""
    root, fs = _fs(spark, state_dir)
    done = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, f"batch=*/{COMMITTED}")) or []
    names = sorted(marker.getPath().getParent().getName() for marker in done)
    return {int(name.removeprefix("batch=").partition("-")[0]): f"{state_dir}/{name}" for name in names}


def latest_state(spark: SparkSession, state_dir: str, before: int | None = None) -> str | None:
    """Directory of the latest committed state (before micro-batch ``before``)."""
    states = [path for b, path in committed_batches(spark, state_dir).items()
              if before is None or b < before]
    return states[-1] if states else None


def _new_state(state_dir: str, batch_id: int) -> str:
    """A directory for one attempt at a micro-batch; a stopped attempt is never touched again."""
    return f"{state_dir}/batch={batch_id:010d}-{uuid.uuid4().hex}"


def _commit(spark: SparkSession, path: str) -> None:
    marker, fs = _fs(spark, f"{path}/{COMMITTED}")
    fs.create(marker, True).close()


# ------------------------------------------------------------------ landing


def _not_landed(rows: DataFrame, landing_dir: str, key: list[str]) -> DataFrame:
    """The rows whose key no earlier call has landed."""
    if not exists(rows.sparkSession, landing_dir):
        return rows
    landed = rows.sparkSession.read.schema(rows.schema).option("basePath", landing_dir).parquet(landing_dir)
    return rows.join(landed.select(key).distinct(), key, "left_anti")


def land_card_runs(card_files: DataFrame, landing_dir: str) -> None:
    """Land card-file rows as one Parquet folder per landing run (``batch_no=N``).
    Files landed before are left out."""
    new = _not_landed(card_files.select(*CARD_FILES), landing_dir, ["batch_no", "file_name"])
    new.write.mode("append").partitionBy("batch_no").parquet(landing_dir)


def land_feed_files(price_feed: DataFrame, landing_dir: str) -> None:
    """Land feed lines as one Parquet folder per feed file.  A feed file should be
    landed whole, before any trigger can see part of it; lines landed before are left out."""
    new = _not_landed(price_feed.select(*PRICE_FEED), landing_dir, ["feed_file", "line_no"])
    new.write.mode("append").partitionBy("feed_file").parquet(landing_dir)


# ------------------------------------------------------------------ card stream


def card_file_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    schema = "file_name string, body string, modified_at timestamp, batch_no int"
    return (
        spark.readStream.schema(schema)
        .option("basePath", landing_dir)
        .parquet(landing_dir)
        .select(*CARD_FILES)
    )


def silver_batch_writer(state_dir: str, run_ts=None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging landed card files into the silver state."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_dir = latest_state(spark, state_dir, before=batch_id)
        previous = None if prev_dir is None else L.read_silver(spark, prev_dir)
        out = _new_state(state_dir, batch_id)
        L.silver_load(batch, out, run_ts=run_ts, previous=previous)
        _commit(spark, out)

    return apply


def run_card_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                    checkpoint_dir: str, run_ts=None) -> L.SilverTables | None:
    """Process every landed card file not yet processed, then stop; returns the
    silver tables after the last committed micro-batch."""
    query = (
        card_file_stream(spark, landing_dir)
        .writeStream.foreachBatch(silver_batch_writer(state_dir, run_ts))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = latest_state(spark, state_dir)
    return None if last is None else L.read_silver(spark, last)


# ------------------------------------------------------------------ price stream


WINNER_COLUMNS = ["card_id", "last_ord", "market_price", "winning_file", "winning_line"]


def price_feed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    schema = ("line_no bigint, card_id string, set_id string, market_price_usd string, "
              "landed_at timestamp, feed_file string")
    return (
        spark.readStream.schema(schema)
        .option("basePath", landing_dir)
        .parquet(landing_dir)
        .select(*PRICE_FEED)
    )


def price_batch_writer(state_dir: str, cards: DataFrame) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: gate each new feed file, then merge the last
    accepted line per known card into the winners table.

    The state holds ``applied`` (one row per feed file seen, with its gate),
    ``winners`` (one row per priced card with the order key of its line) and
    ``late_lines`` (lines that came after their file had been applied; see
    :func:`late_lines`).
    """
    card_ids = cards.select("card_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_dir = latest_state(spark, state_dir, before=batch_id)
        out = _new_state(state_dir, batch_id)
        lines = P.feed_lines(batch)
        if prev_dir is not None:
            applied_before = spark.read.parquet(f"{prev_dir}/applied")
            late = lines.join(applied_before.select("feed_file"), "feed_file", "left_semi")
            late.write.parquet(f"{out}/late_lines")
            lines = lines.join(applied_before.select("feed_file"), "feed_file", "left_anti")
        gate = P.file_gate(lines).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        new_winners = P.last_prices(
            P.accepted_lines(lines, gate).join(card_ids, "card_id", "left_semi")
        ).select(*WINNER_COLUMNS)
        applied = gate
        winners = new_winners
        if prev_dir is not None:
            applied = applied_before.unionByName(gate)
            winners = spark.read.parquet(f"{prev_dir}/winners").unionByName(new_winners)
        winners = winners.groupBy("card_id").agg(
            F.max_by(F.struct(*WINNER_COLUMNS[1:]), "last_ord").alias("w")
        ).select("card_id", "w.*")
        applied.write.mode("overwrite").parquet(f"{out}/applied")
        winners.write.mode("overwrite").parquet(f"{out}/winners")
        _commit(spark, out)

    return apply


def late_lines(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Feed lines that came after their file had been judged and applied.  They change no
    price: a file is accepted or rejected whole.  None if there was no second micro-batch."""
    paths = [f"{path}/late_lines" for path in list(committed_batches(spark, state_dir).values())[1:]]
    return spark.read.parquet(*paths) if paths else None


def run_price_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                     checkpoint_dir: str, cards: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Apply every landed feed file not yet applied, then stop.  Returns
    (cards with market_price, feed files with their gate)."""
    query = (
        price_feed_stream(spark, landing_dir)
        .writeStream.foreachBatch(price_batch_writer(state_dir, cards))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = latest_state(spark, state_dir)
    if last is None:
        return None
    winners = spark.read.parquet(f"{last}/winners")
    applied = spark.read.parquet(f"{last}/applied")
    return P.price_update(cards, winners), applied
