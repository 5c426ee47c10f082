"""Bronze landing: the set manifest, fetched card payloads and the landed files.

Landing is a table operation here: the fetch log (one row per HTTP response)
is filtered to good payloads and appended to the landed card directory as
``<set_id>.json`` files, each an enveloped document ``{"data": [...]}``.  A set
already landed is never fetched or replaced again.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardloom.functions.json_text import json_document


def manifest_set_ids(manifest: DataFrame) -> DataFrame:
    """Distinct set ids of the manifest (exact text) with how often each is listed."""
    return manifest.groupBy("set_id").agg(F.count(F.lit(1)).alias("listed"))


def good_payloads(fetches: DataFrame) -> DataFrame:
    """Fetches with status 200 whose body is valid JSON, each wrapped in a
    ``data`` envelope (``document``, compact JSON text)."""
    return (
        fetches.filter((F.col("status") == 200) & F.col("body").isNotNull())
        .withColumn("_v", json_document())
        .filter(F.col("_v").isNotNull())
        .withColumn("document", F.concat(F.lit('{"data":'), F.to_json("_v"), F.lit("}")))
        .drop("_v")
    )


def landed_set_ids(card_files: DataFrame) -> DataFrame:
    """Set ids whose '<set_id>.json' file exists in any landing run (even an
    empty or rejected file counts)."""
    return (
        card_files.filter(F.col("file_name").endswith(".json"))
        .select(F.expr("substring(file_name, 1, char_length(file_name) - 5)").alias("set_id"))
        .distinct()
    )


def pending_sets(manifest: DataFrame, card_files: DataFrame, base_url: str) -> DataFrame:
    """Manifest sets with no landed file, with their source address and target path."""
    ids = manifest.select("set_id").distinct()
    return ids.join(landed_set_ids(card_files), "set_id", "left_anti").select(
        "set_id",
        F.concat(F.lit(base_url.rstrip("/") + "/"), "set_id", F.lit(".json")).alias("source_url"),
        F.concat(F.lit("bronze/cards/"), "set_id", F.lit(".json")).alias("target_path"),
    )


def landing_plan(manifest: DataFrame, fetches: DataFrame, card_files: DataFrame) -> DataFrame:
    """Every manifest set as 'landed' (file exists: never refetched), 'landed_now'
    (its earliest good payload by (fetched_at, fetch_id)) or 'pending'."""
    ids = manifest.select("set_id").distinct()
    landed = landed_set_ids(card_files).withColumn("_landed", F.lit(True))
    first = (
        good_payloads(fetches.join(ids, "set_id", "left_semi"))
        .groupBy("set_id")
        .agg(F.min_by(F.struct("fetch_id", "document"),
                      F.struct("fetched_at", "fetch_id")).alias("_f"))
    )
    j = ids.join(landed, "set_id", "left").join(first, "set_id", "left")
    state = (
        F.when(F.col("_landed"), "landed")
        .when(F.col("_f").isNotNull(), "landed_now")
        .otherwise("pending")
    )
    return j.select(
        "set_id",
        state.alias("state"),
        F.when(state == "landed_now", F.col("_f.fetch_id")).alias("fetch_id"),
        F.when(state == "landed_now", F.col("_f.document")).alias("document"),
    )


def classify_fetches(fetches: DataFrame, listed: DataFrame, landed: DataFrame) -> DataFrame:
    """``fetch_id, set_id, fetched_at, outcome, document`` of every fetch, taken in time order.

    A set lands once, with its first readable good payload; fetches after it, or of a set in
    ``landed``, find it ``already_landed``.  ``document`` is the payload in a ``data`` envelope,
    its text unchanged, for the fetches that landed.  ``listed`` has distinct set ids."""
    order = F.struct("fetched_at", "fetch_id")
    checked = fetches.select(
        "fetch_id", "set_id", "fetched_at", order.alias("at"), (F.col("status") == 200).alias("ok"),
        F.when(F.col("status") == 200, json_document()).isNotNull().alias("readable"))
    before = listed.join(landed.select("set_id", F.lit(True).alias("before")), "set_id", "left")
    first = checked.where("ok and readable").groupBy("set_id").agg(F.min("at").alias("landed_at"))
    known = checked.join(before.select("set_id", F.lit(True).alias("listed"), "before"), "set_id", "left").join(
        first, "set_id", "left")
    outcome = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("before") | (F.col("landed_at") < F.col("at")), "already_landed")
        .when(~F.col("ok"), "failed").when(~F.col("readable"), "unreadable").otherwise("landed"))
    classed = known.select("fetch_id", "set_id", "fetched_at", outcome.alias("outcome"))
    bodies = fetches.select("fetch_id", F.concat(F.lit('{"data":'), "body", F.lit("}")).alias("document"))
    wanted = classed.where("outcome = 'landed'").select("fetch_id").join(bodies, "fetch_id")
    return classed.join(wanted, "fetch_id", "left")


def landings_by_day(classed: DataFrame, waiting: int) -> DataFrame:
    """Fetches of each day by outcome, and how many sets are left at its end.

    ``waiting`` sets were to be landed before the first day.  The window has one row for a day."""
    outcomes = ["unlisted", "already_landed", "failed", "unreadable", "landed"]
    days = classed.groupBy(F.col("fetched_at").cast("date").alias("run_date")).agg(
        F.count("*").alias("fetches"), *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes))
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("pending", F.lit(waiting) - F.sum("landed").over(so_far))


def write_set_files(plan: DataFrame, folder: str) -> None:
    """Write each newly landed document of the plan as ``<set_id>.json`` in ``folder``.

    Tasks write the documents to a hidden folder, then each file is moved to its name, so
    no reader sees half a file.  A file that exists already stays as it is."""
    spark = plan.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    staged = path(f"{folder}/_landing-{uuid.uuid4().hex}")
    new = plan.filter(F.col("state") == "landed_now").select("set_id", F.col("document").alias("value"))
    new.repartition("set_id").write.partitionBy("set_id").text(staged.toString())
    fs = staged.getFileSystem(spark._jsc.hadoopConfiguration())
    for written in fs.globStatus(path(staged, "set_id=*/part-*")):
        set_id = unquote(written.getPath().getParent().getName().removeprefix("set_id="))
        target = path(f"{folder}/{set_id}.json")
        if not fs.exists(target):
            fs.rename(written.getPath(), target)
    fs.delete(staged, True)


# Reference SQL over the landed tables (registered as views under their names).

# Distinct manifest set ids with how often each is listed.
MANIFEST_SET_IDS_SQL = """
SELECT set_id, count(*) AS listed
FROM set_manifest
GROUP BY set_id
"""

# Manifest sets with no '<set_id>.json' file in any landing run, with the
# default source address.
PENDING_SETS_SQL = """
SELECT DISTINCT m.set_id,
       'https://cards.example.com/v2/sets/' || m.set_id || '.json' AS source_url,
       'bronze/cards/' || m.set_id || '.json' AS target_path
FROM set_manifest m
WHERE NOT EXISTS (SELECT 1 FROM card_files c WHERE c.file_name = m.set_id || '.json')
"""
