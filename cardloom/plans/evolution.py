"""Families of card names that evolve from one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions.cards import UNKNOWN_CARD
from cardloom.workspace import write_table


def _real_name(name: str) -> F.Column:
    return F.when(~F.col(name).isin("", UNKNOWN_CARD), F.col(name))


def name_steps(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(name, cards) of every name, and the distinct steps (name, evolves_from).

    ``cards`` has one row per card with its name and predecessor.  Empty and default names are
    no names.  A name that only occurs as a predecessor has no cards."""
    named = cards.select(_real_name("name").alias("name"), _real_name("evolves_from").alias("evolves_from")).where(
        "name is not null")
    counted = named.groupBy("name", "evolves_from").agg(F.count("*").alias("cards"))
    names = counted.select("name", "cards").union(
        counted.where("evolves_from is not null").select("evolves_from", F.lit(0).cast("long")))
    return (names.groupBy("name").agg(F.sum("cards").alias("cards")),
            counted.where("evolves_from is not null").select("name", "evolves_from"))


def evolution_stages(names: DataFrame, steps: DataFrame, path: str) -> DataFrame:
    """(name, stage): the fewest steps from a first form, for the names that have one.

    Each round finds the names one step further on, so there are as many rounds as stages."""
    reached = write_table(
        names.select("name").join(steps, "name", "left_anti").withColumn("stage", F.lit(0)), f"{path}/stage_0")
    stage, last = 0, reached
    while not last.isEmpty():
        stage += 1
        following = steps.join(last.select(F.col("name").alias("evolves_from")), "evolves_from").select("name").distinct()
        last = write_table(following.join(reached, "name", "left_anti").withColumn("stage", F.lit(stage)),
                           f"{path}/stage_{stage}")
        reached = reached.union(last)
    return reached


def name_families(names: DataFrame, steps: DataFrame, path: str) -> DataFrame:
    """(name, family): the smallest name that steps lead to, in whatever direction.

    In each round a name takes the smallest family among its neighbours, then the family of
    the name that stands for it, which doubles the distance covered."""
    links = write_table(steps.union(steps.select("evolves_from", "name")).toDF("name", "other").where(
        "name <> other").distinct(), f"{path}/links")
    families = write_table(names.select("name", F.col("name").alias("family")), f"{path}/family_0")
    turn, changed = 0, True
    while changed:
        turn += 1
        around = links.join(families.withColumnRenamed("name", "other"), "other").groupBy("name").agg(
            F.min("family").alias("near"))
        nearer = write_table(families.join(around, "name", "left").select(
            "name", F.col("family").alias("before"), F.least("family", "near").alias("near")), f"{path}/near_{turn}")
        of_near = nearer.select(F.col("name").alias("near"), F.col("near").alias("family"))
        moved = write_table(nearer.join(of_near, "near"), f"{path}/family_{turn}")
        changed = not moved.where("family <> before").isEmpty()
        families = moved.select("name", "family")
    return families


def evolution_families(cards: DataFrame, path: str) -> DataFrame:
    """``name, cards, stage, family`` of every card name; see the functions above."""
    names, steps = (write_table(table, f"{path}/{name}") for table, name in zip(name_steps(cards), ("names", "steps")))
    return names.join(evolution_stages(names, steps, path), "name", "left").join(
        name_families(names, steps, path), "name").select("name", "cards", "stage", "family")
