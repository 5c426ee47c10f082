"""Set enrichment from the published set manifest.

The card loader only knows a set's id (from the file name); the manifest
carries its real name, series, totals and release date.  Enrichment runs after
the set upsert (which resets names to the derived display name) and before the
set dimension is appended (which never updates members).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHED = ["name", "series", "printed_total", "total", "release_date"]

# Release dates in the manifest are written either way; anything else (such as
# 'TBA' or an impossible day) is unknown.
DATE_FORMATS = ["yyyy/MM/dd", "yyyy-MM-dd"]


def parse_release_date(text) -> F.Column:
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])


def latest_manifest(manifest: DataFrame) -> DataFrame:
    """One row per set_id: the latest ``updated_at`` wins, ties to the smallest name.

    ``min_by`` over a (negated time, name) order aggregates partially before
    the shuffle, so a set listed many times costs one row per task.
    """
    order = F.struct((-F.unix_micros("updated_at")).alias("t"), F.col("name").alias("n"))
    values = F.struct(
        "name", "series",
        F.col("printed_total").cast("int").alias("printed_total"),
        F.col("total").cast("int").alias("total"),
        parse_release_date(F.col("release_date")).alias("release_date"),
    )
    return manifest.groupBy("set_id").agg(F.min_by(values, order).alias("m")).select(
        "set_id", *[F.col(f"m.{c}").alias(c) for c in ENRICHED]
    )


def set_enrich(sets: DataFrame, manifest: DataFrame) -> DataFrame:
    """Silver sets with each enriched column taken from the manifest when it is
    not NULL there; sets missing from the manifest keep their values."""
    m = latest_manifest(manifest).select(
        "set_id", *[F.col(c).alias(f"_m_{c}") for c in ENRICHED]
    )
    joined = sets.join(m, "set_id", "left")
    for c in ENRICHED:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_m_{c}"), F.col(c)))
    return joined.drop(*[f"_m_{c}" for c in ENRICHED])


def release_year(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", "release_date", F.year("release_date").alias("release_year"))
