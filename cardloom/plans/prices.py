"""Price feed: gate whole feed files, then apply the last matching line per card.

Each feed file is one load.  A file with any unreadable price (NULL, not a
decimal number, or too large for decimal(10,2)) is rejected whole, whatever its
card ids.  Accepted files apply in landing order (landed_at, feed_file), lines by
line_no; the last line naming a card wins.  Unknown card ids are ignored and
cards never named keep their price.

The winner per card is a ``max_by`` over the application order, computed with a
map-side partial aggregate, so a card named by a tenth of all lines shuffles one
row per task rather than all of its lines.  Exactly repeated lines (a file
ingested twice) cannot change a winner, so the price path does not de-duplicate.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions import cards as C

LINE_KEY = ["feed_file", "line_no"]
APPLY_ORDER = ["landed_at", "feed_file", "line_no"]


def feed_lines(price_feed: DataFrame) -> DataFrame:
    """Feed lines with the cast price and its validity; ``set_id`` is not read."""
    return price_feed.select(
        "feed_file", "line_no", "card_id", "market_price_usd", "landed_at",
        C.price_cast("market_price_usd").alias("price"),
    ).withColumn("valid", F.col("price").isNotNull())


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (feed_file, line_no): a file ingested twice counts once.

    Lines compress so well that a shuffle merged by its size would give a task millions of them;
    a stated number of partitions is kept.  It also leaves out sorting lines before the shuffle,
    where hardly any are equal."""
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(partitions, *LINE_KEY).dropDuplicates(LINE_KEY)


def file_card_counts(lines: DataFrame) -> DataFrame:
    """One row per (feed_file, card_id) named in the feed, NULL ids included:
    distinct lines, unreadable lines and the file's landing time.

    Lines are de-duplicated on (feed_file, line_no) first (a file ingested
    twice counts once); the count per pair then aggregates partially on the
    map side, so a card named by a tenth of all lines costs one row per task.
    Both the file gate and the match counts are small aggregates of this table.
    """
    narrow = lines.select("feed_file", "line_no", "card_id", "valid", "landed_at")
    return distinct_lines(narrow).groupBy("feed_file", "card_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("valid")).alias("bad_lines"),
        F.min("landed_at").alias("landed_at"),
    )


def gate_from_counts(counts: DataFrame) -> DataFrame:
    """One row per feed file: lines, bad_lines and accepted (no bad line)."""
    return counts.groupBy("feed_file").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("bad_lines").cast("bigint").alias("bad_lines"),
        F.min("landed_at").alias("landed_at"),
    ).withColumn("accepted", F.col("bad_lines") == 0)


def file_gate(lines: DataFrame) -> DataFrame:
    """One row per feed file: bad_lines and accepted (no bad line).

    Only unreadable lines are told apart by number, so a file ingested twice is
    judged right without a shuffle of all its lines."""
    return lines.groupBy("feed_file").agg(
        F.count_distinct(F.when(~F.col("valid"), F.col("line_no"))).alias("bad_lines"),
    ).withColumn("accepted", F.col("bad_lines") == 0)


def rejected_files(gate: DataFrame) -> DataFrame:
    """Feed files rejected whole, with the reason."""
    return gate.filter(~F.col("accepted")).select(
        "feed_file",
        F.format_string("%d unreadable price(s)", F.col("bad_lines")).alias("reason"),
        "bad_lines",
    )


def accepted_lines(lines: DataFrame, gate: DataFrame) -> DataFrame:
    """Lines of accepted files only.  The gate has one row per file, so the lines stay where
    they are."""
    bad = gate.filter(~F.col("accepted")).select("feed_file")
    return lines.join(F.broadcast(bad), "feed_file", "left_anti")


def last_prices(lines: DataFrame) -> DataFrame:
    """Per card id named in ``lines``: price, winning file and line of its last line.

    The place of a line in the order is one number, and only numbers are compared and kept for
    each card, so that lines are summed up by hashing and never sorted."""
    # One row for each landing of a file.
    landings = lines.select(F.struct("landed_at", "feed_file").alias("landing")).distinct().select(
        "landing", F.row_number().over(Window.orderBy("landing")).alias("nth"))
    # Line numbers have up to 19 digits.
    place = F.col("nth").cast("decimal(10,0)") * F.lit(Decimal(10**20)) + F.coalesce("line_no", F.lit(-2**63))
    placed = lines.withColumn("landing", F.struct("landed_at", "feed_file")).join(
        F.broadcast(landings), "landing").select("card_id", "price", "nth", "line_no", place.alias("place"))
    last = placed.groupBy("card_id").agg(*(F.max_by(c, "place").alias(c) for c in ("price", "nth", "line_no")))
    return last.join(F.broadcast(landings), "nth").select(
        "card_id",
        F.col("price").alias("market_price"),
        F.col("landing.feed_file").alias("winning_file"),
        F.col("line_no").alias("winning_line"),
        F.struct("landing.landed_at", "landing.feed_file", "line_no").alias("last_ord"),
    )


def price_update(cards: DataFrame, winners: DataFrame) -> DataFrame:
    """Set each known card's price from the winners; never inserts cards, and
    cards without a winner keep their current ``market_price``."""
    w = winners.select(
        "card_id",
        F.col("market_price").alias("_new"),
        "winning_file",
        "winning_line",
    )
    joined = cards.join(w, "card_id", "left")
    return joined.withColumn(
        "market_price",
        F.when(F.col("winning_file").isNotNull(), F.col("_new")).otherwise(F.col("market_price")),
    ).drop("_new")


def match_counts(counts: DataFrame, cards: DataFrame, gate: DataFrame) -> DataFrame:
    """Per feed file: lines naming a known card (several per card counted) and
    the distinct cards they name, from the (file, card) counts of
    :func:`file_card_counts`, whether or not the file was accepted."""
    hits = counts.join(cards.select("card_id"), "card_id", "left_semi")
    per_file = hits.groupBy("feed_file").agg(
        F.sum("lines").alias("matched_lines"), F.count(F.lit(1)).alias("matched_cards")
    )
    return gate.select("feed_file", "accepted").join(per_file, "feed_file", "left").select(
        "feed_file",
        F.coalesce("matched_lines", F.lit(0)).cast("bigint").alias("matched_lines"),
        F.coalesce("matched_cards", F.lit(0)).cast("bigint").alias("matched_cards"),
        "accepted",
    )


def keyed_prices(cards: DataFrame, seed: int = 42) -> DataFrame:
    """A repeatable stand-in price per card, 0.50 to 150.00, from seed and id."""
    return cards.select(
        "card_id", C.cents_to_price(C.keyed_price_cents("card_id", seed)).alias("price")
    )


def generated_feed(cards: DataFrame, seed: int = 42) -> DataFrame:
    """A stand-in feed: card_id, set_id and the keyed price as two-decimal text."""
    return cards.select(
        "card_id",
        "set_id",
        C.cents_to_price(C.keyed_price_cents("card_id", seed)).cast("string").alias(
            "market_price_usd"
        ),
    )


# Quote and escape with '"', allow quoted line breaks, and keep surrounding
# white space of every field exactly.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_feed_csv(feed: DataFrame, path: str) -> None:
    """Write a feed as CSV with a header, replacing any earlier feed at ``path``."""
    feed.select("card_id", "set_id", "market_price_usd").write.mode("overwrite").options(
        **CSV_OPTIONS
    ).csv(path)


def read_feed_csv(spark, path: str) -> DataFrame:
    """Read a CSV feed by header name, every column as text."""
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    return df.select("card_id", "set_id", "market_price_usd")


# Reference SQL over the landed feed (registered as a view under its name).

# Each distinct feed line with its 1-based rank in application order.
FEED_APPLICATION_ORDER_SQL = """
SELECT feed_file, line_no, card_id, market_price_usd,
       row_number() OVER (ORDER BY landed_at, feed_file, line_no) AS load_seq
FROM (SELECT DISTINCT feed_file, line_no, card_id, market_price_usd, landed_at FROM price_feed)
"""

# Per feed file: distinct lines, lines whose price cannot be stored, and the decision.
FEED_FILE_GATE_SQL = r"""
WITH lines AS (
  SELECT DISTINCT feed_file, line_no, market_price_usd FROM price_feed
), checked AS (
  SELECT feed_file, line_no,
         CASE WHEN regexp_matches(market_price_usd,
                 '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN abs(round(CAST(trim(market_price_usd) AS DOUBLE), 2)) < 1e8
              ELSE false END AS ok
  FROM lines
)
SELECT feed_file, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS bad_lines,
       count(*) FILTER (WHERE NOT ok) = 0 AS accepted
FROM checked
GROUP BY feed_file
"""
