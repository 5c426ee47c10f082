"""Readers for the catalogue's landed inputs, stored as Parquet tables.

``set_manifest``  the published list of sets
``set_fetches``   one row per HTTP fetch of a set's card payload
``card_files``    the landed card directory, one row per file per landing run
``price_feed``    market price CSV feeds, one row per data line

Each reader selects columns by name, so Parquet column pruning and predicate
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.workspace import configure, new_run_dir, write_table

CARD_FILES = ["batch_no", "file_name", "body", "modified_at"]
PRICE_FEED = ["feed_file", "line_no", "card_id", "set_id", "market_price_usd", "landed_at"]
SET_MANIFEST = [
    "set_id", "name", "series", "printed_total", "total", "release_date", "code", "updated_at",
]
SET_FETCHES = ["fetch_id", "set_id", "status", "body", "fetched_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def card_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_files").select(*CARD_FILES)


def stored_name(name: str = "_metadata.file_name") -> Column:
    """The name of the file that a row was read from, as it is on disk.

    Spark gives it percent-encoded, except for ``+``."""
    return F.url_decode(F.replace(F.col(name), F.lit("+"), F.lit("%2B")))


def card_folder(spark: SparkSession, folder: str, batch_no: int = 1) -> DataFrame:
    """A folder of ``*.json`` card files, as rows of ``card_files`` in one landing run."""
    configure(spark)
    files = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    return files.select(
        F.lit(batch_no).cast("int").alias("batch_no"),
        stored_name().alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


#: Columns of a CSV feed that are looked at; more are ignored.
CSV_COLUMNS = 32


def csv_columns(spark: SparkSession, folder: str) -> int:
    """How many columns of the CSV files in a folder have to be looked at.

    A quoted line break shows as a line with an odd number of quotes; then lines don't tell."""
    def times(character: str) -> Column:
        return F.octet_length("value") - F.octet_length(F.replace("value", F.lit(character), F.lit("")))

    found = spark.read.option("pathGlobFilter", "*.csv").text(folder).agg(
        F.max(times(",")).alias("commas"), F.max(times('"') % 2).alias("broken")).first()
    return CSV_COLUMNS if found.broken else min((found.commas or 0) + 1, CSV_COLUMNS)


def price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of ``*.csv`` price feeds, as rows of ``price_feed`` that landed at one moment.

    Each file's own header says where its columns are.  A file is read by one task, so its rows
    keep their order, and a column it lacks is NULL.  The files are read once, into a table: rows
    are told apart by their position, which another reading might give anew."""
    configure(spark)
    # Each column that a row lacks costs the CSV reader an exception, far more than the row itself.
    names = [f"c{k}" for k in range(csv_columns(spark, folder))]
    rows = write_table(spark.read.schema(", ".join(f"{name} string" for name in names)).options(
        quote='"', escape='"', multiLine="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        pathGlobFilter="*.csv").csv(folder).select(
        F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"), *names),
        new_run_dir(spark, "price_folder"))
    tops = rows.groupBy("file").agg(F.min("at").alias("at"))
    wanted = ["card_id", "set_id", "market_price_usd"]
    # One row for each file.
    headers = rows.join(F.broadcast(tops), ["file", "at"]).select(
        "file", F.col("at").alias("top"), stored_name("file").alias("feed_file"),
        *(F.array_position(F.array(*names), name).cast("int").alias(f"{name}_at") for name in wanted))
    fields = [F.get(F.array(*names), F.col(f"{name}_at") - 1).alias(name) for name in wanted]
    return rows.join(F.broadcast(headers), "file").where(F.col("at") > F.col("top")).select(
        "feed_file", (F.col("at") - F.col("top")).alias("line_no"), *fields,
        F.lit(0).cast("timestamp").alias("landed_at"))


def price_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_feed").select(*PRICE_FEED)


def set_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "set_manifest").select(*SET_MANIFEST)


def set_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "set_fetches").select(*SET_FETCHES)
