"""Prices over time: periods of validity, monthly set values and unusual prices.

All of them start from the lines of accepted feed files.  Lines are first reduced to one row
for each card and moment (or price), so a card named by a tenth of all lines reaches the
per-card windows with few rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.plans import prices as P


def price_moments(lines: DataFrame) -> DataFrame:
    """``card_id, landed_at, price``: the last price of each card among all files that landed
    at the same moment."""
    return lines.groupBy("card_id", "landed_at").agg(
        F.max_by("price", F.struct("feed_file", "line_no")).alias("price"))


def price_changes(moments: DataFrame, cards: DataFrame) -> DataFrame:
    """``card_id, landed_at, price, before`` for each moment at which a card's price is first
    set (``before`` is NULL) or becomes different.  Only cards of the catalogue count."""
    in_time = Window.partitionBy("card_id").orderBy("landed_at")
    known = moments.join(cards.select("card_id"), "card_id", "left_semi")
    return known.withColumn("before", F.lag("price").over(in_time)).where(
        F.col("before").isNull() | (F.col("before") != F.col("price")))


def price_periods(changes: DataFrame) -> DataFrame:
    """``card_id, valid_from, market_price, valid_to``; the current price has no end."""
    in_time = Window.partitionBy("card_id").orderBy("landed_at")
    return changes.select(
        "card_id", F.col("landed_at").alias("valid_from"), F.col("price").alias("market_price"),
        F.lead("landed_at").over(in_time).alias("valid_to"))


def set_value_by_month(changes: DataFrame, cards: DataFrame, last: datetime) -> DataFrame:
    """``set_id, month, priced_cards, total_value`` at the end of each month.

    Each change adds its difference to the month it happens in, and a running sum over the
    months of a set gives the value, so no card is repeated for months without a change.
    ``last`` is when the last accepted feed landed."""
    month = F.trunc(F.col("landed_at").cast("date"), "month")
    added = changes.join(cards.select("card_id", "set_id"), "card_id").groupBy("set_id", month.alias("month")).agg(
        F.count_if(F.col("before").isNull()).alias("cards"),
        F.sum(F.col("price") - F.coalesce("before", F.lit(0).cast("decimal(10,2)"))).alias("value"))
    calendar = added.groupBy("set_id").agg(F.min("month").alias("first")).select(
        "set_id", F.explode(F.sequence("first", F.trunc(F.lit(last).cast("date"), "month"), F.expr(
            "interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("set_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(added, ["set_id", "month"], "left").select(
        "set_id", "month", F.sum(F.coalesce("cards", F.lit(0))).over(so_far).alias("priced_cards"),
        F.sum(F.coalesce("value", F.lit(0))).over(so_far).cast("decimal(20,2)").alias("total_value"))


def median_prices(lines: DataFrame) -> DataFrame:
    """``card_id, median_price``: the middle price of each card over all lines, or the lower of
    two.  Lines are counted by price first, so a window holds a card's distinct prices only."""
    counted = lines.groupBy("card_id", "price").agg(F.count("*").alias("n"))
    by_price = Window.partitionBy("card_id").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("below", F.sum("n").over(by_price)).withColumn(
        "total", F.sum("n").over(Window.partitionBy("card_id"))).where(
        F.col("below") * 2 >= F.col("total")).groupBy("card_id").agg(F.min("price").alias("median_price"))


def price_outliers(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Lines whose price is further from the card's median than half of it.

    ``lines`` are those of accepted files, each once.  ``in_force`` marks the line that gives
    the card its current price.  Lines are summed up before they meet the cards, so that those of
    one card need not be together in a task."""
    current = P.last_prices(lines).select("card_id", "winning_file", "winning_line")
    per_card = median_prices(lines).join(current, "card_id").join(cards.select("card_id"), "card_id", "left_semi")
    far = F.abs(F.col("price") - F.col("median_price")) * 2 > F.abs("median_price")
    return lines.join(per_card, "card_id").where(far).select(
        "feed_file", "line_no", "card_id", F.col("price").alias("market_price"), "median_price",
        ((F.col("feed_file") == F.col("winning_file")) & (F.col("line_no") == F.col("winning_line"))).alias("in_force"))
