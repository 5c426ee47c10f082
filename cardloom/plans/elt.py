"""The load as ELT: stage raw text unchanged, then build silver in SQL alone.

``stage`` copies listed card files and distinct feed lines into staging tables
without parsing or casting anything.  ``ELT_STATEMENTS`` then rebuild silver
artists, sets and priced cards from those tables with Spark SQL only, under the
same rules as the DataFrame load (:mod:`cardloom.plans.card_files`,
:mod:`cardloom.plans.silver`, :mod:`cardloom.plans.prices`).  ``reconcile``
compares the two paths row by row.

Each statement is a view over the previous ones; ``{p}`` is a per-run prefix
so that concurrent runs in one session do not share view names.  Surrogate ids
are given per hash bucket plus a running bucket offset, so no statement needs
a window over the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.functions import cards as C
from cardloom.functions.json_text import JSON_DOCUMENT_SQL
from cardloom.plans import card_files as CF

# Number of hash buckets used to number surrogate ids in SQL.
ID_BUCKETS = 1024


def stage_card_files(card_files: DataFrame) -> DataFrame:
    """Listed card files, body byte for byte, one row per (batch_no, file_name)."""
    return (
        card_files.filter(C.is_listed_file("file_name", "body"))
        .select("batch_no", "file_name", "body")
        .dropDuplicates(CF.FILE_KEY)
    )


def stage_feed(price_feed: DataFrame) -> DataFrame:
    """Every distinct feed line as text with its lineage."""
    return price_feed.select(
        "feed_file", "line_no", "card_id", "set_id", "market_price_usd", "landed_at"
    ).dropDuplicates(["feed_file", "line_no"])


# Each entry: (view name, SELECT over staging and earlier views).
ELT_STATEMENTS: list[tuple[str, str]] = [
    ("docs", r"""
SELECT batch_no, file_name,
       replace(file_name, '.json', '') AS set_id,
       {json_document} AS doc
FROM {p}stg_card_files
"""),
    ("shaped", r"""
SELECT batch_no, file_name, set_id, doc IS NOT NULL AS parsed,
       CASE
         WHEN doc IS NULL THEN NULL
         WHEN try_variant_get(doc, '$', 'array<variant>') IS NOT NULL THEN 'array'
         WHEN try_variant_get(doc, '$', 'struct<>') IS NOT NULL
              AND try_variant_get(doc, '$.data', 'array<variant>') IS NOT NULL THEN 'envelope'
         WHEN try_variant_get(doc, '$', 'struct<>') IS NOT NULL
              AND try_variant_get(doc, '$.data', 'variant') IS NULL THEN 'no_data'
         ELSE 'skipped'
       END AS kind,
       doc
FROM {p}docs
"""),
    ("lists", r"""
SELECT batch_no, file_name, set_id, parsed, kind,
       CASE kind
         WHEN 'array' THEN try_variant_get(doc, '$', 'array<variant>')
         WHEN 'envelope' THEN try_variant_get(doc, '$.data', 'array<variant>')
         WHEN 'no_data' THEN CAST(array() AS array<variant>)
       END AS cards
FROM {p}shaped
"""),
    ("elements", r"""
SELECT batch_no, file_name, set_id, parsed, kind, pos, element
FROM {p}lists LATERAL VIEW OUTER posexplode(cards) e AS pos, element
"""),
    ("fields", r"""
SELECT batch_no, file_name, set_id, parsed, kind, pos,
       try_variant_get(element, '$', 'struct<>') IS NOT NULL AS is_object,
       try_variant_get(element, '$.id', 'variant') AS v_id,
       try_variant_get(element, '$.name', 'variant') AS v_name,
       try_variant_get(element, '$.supertype', 'variant') AS v_supertype,
       try_variant_get(element, '$.hp', 'variant') AS v_hp,
       try_variant_get(element, '$.rarity', 'variant') AS v_rarity,
       try_variant_get(element, '$.artist', 'variant') AS v_artist,
       try_variant_get(element, '$.flavorText', 'variant') AS v_flavor
FROM {p}elements
"""),
    ("texts", r"""
SELECT batch_no, file_name, set_id, parsed, kind, pos, is_object,
       CASE WHEN v_id IS NULL OR is_variant_null(v_id) THEN NULL
            WHEN startswith(to_json(v_id), '"') THEN CAST(v_id AS string)
            ELSE to_json(v_id) END AS card_id,
       CASE WHEN v_name IS NULL THEN 'Unknown Card'
            WHEN is_variant_null(v_name) THEN NULL
            WHEN startswith(to_json(v_name), '"') THEN CAST(v_name AS string)
            ELSE to_json(v_name) END AS name,
       CASE WHEN v_supertype IS NULL OR is_variant_null(v_supertype) THEN NULL
            WHEN startswith(to_json(v_supertype), '"') THEN CAST(v_supertype AS string)
            ELSE to_json(v_supertype) END AS supertype,
       CASE WHEN v_rarity IS NULL THEN 'Unknown'
            WHEN is_variant_null(v_rarity) THEN NULL
            WHEN startswith(to_json(v_rarity), '"') THEN CAST(v_rarity AS string)
            ELSE to_json(v_rarity) END AS rarity,
       coalesce(nullif(
         CASE WHEN v_artist IS NULL OR is_variant_null(v_artist) THEN NULL
              WHEN startswith(to_json(v_artist), '"') THEN CAST(v_artist AS string)
              ELSE to_json(v_artist) END, ''), 'Unknown') AS artist_name,
       CASE WHEN v_flavor IS NULL OR is_variant_null(v_flavor) THEN NULL
            WHEN startswith(to_json(v_flavor), '"') THEN CAST(v_flavor AS string)
            ELSE to_json(v_flavor) END AS flavor_text,
       to_json(v_hp) AS hp_json,
       regexp_extract(CASE WHEN startswith(to_json(v_hp), '"') THEN CAST(v_hp AS string) END,
                      '^\\s*([+-]?[0-9]+)\\s*$', 1) AS hp_digits,
       try_variant_get(v_hp, '$', 'double') AS hp_number
FROM {p}fields
"""),
    ("records", r"""
SELECT batch_no, file_name, set_id, parsed, kind, pos, is_object, card_id, name, supertype,
       rarity, artist_name, flavor_text,
       CASE WHEN hp_json IS NULL OR hp_json = 'null' THEN NULL
            WHEN startswith(hp_json, '"') THEN
              try_cast(CASE WHEN hp_digits <> '' THEN regexp_replace(hp_digits, '^\\+', '') END
                       AS int)
            WHEN hp_json = 'true' THEN 1
            WHEN hp_json RLIKE '^-?[0-9]' AND hp_number <> 0
                 AND hp_number > -2147483649.0 AND hp_number < 2147483648.0
              THEN CAST(hp_number AS int)
       END AS hp,
       coalesce(
         (startswith(hp_json, '"') AND hp_digits <> ''
            AND try_cast(regexp_replace(hp_digits, '^\\+', '') AS int) IS NULL)
         OR (hp_json RLIKE '^-?[0-9]' AND hp_number IS NOT NULL
             AND (hp_number <= -2147483649.0 OR hp_number >= 2147483648.0)),
         false) AS hp_overflow
FROM {p}texts
"""),
    ("bad_files", r"""
SELECT DISTINCT batch_no, file_name
FROM {p}records
WHERE pos IS NOT NULL AND (NOT is_object
   OR card_id IS NULL OR name IS NULL OR hp < 0 OR hp_overflow
   OR char_length(card_id) > 50 OR char_length(supertype) > 50
   OR char_length(rarity) > 50 OR char_length(name) > 255
   OR char_length(artist_name) > 255)
"""),
    ("loaded_files", r"""
SELECT l.batch_no, l.file_name, l.set_id
FROM {p}records l
LEFT ANTI JOIN {p}bad_files b ON l.batch_no = b.batch_no AND l.file_name = b.file_name
WHERE (l.pos IS NULL OR l.pos = 0)
  AND l.parsed AND l.kind <> 'skipped' AND char_length(l.set_id) <= 50
"""),
    ("accepted", r"""
SELECT r.*, named_struct('batch_no', r.batch_no, 'file_name', r.file_name, 'pos', r.pos) AS ord
FROM {p}records r
LEFT SEMI JOIN {p}loaded_files f ON r.batch_no = f.batch_no AND r.file_name = f.file_name
WHERE r.pos IS NOT NULL
"""),
    ("merged", r"""
SELECT card_id,
       max_by(named_struct('name', name, 'hp', hp, 'rarity', rarity), ord) AS last,
       min_by(named_struct('supertype', supertype, 'artist_name', artist_name,
                           'set_id', set_id, 'flavor_text', flavor_text), ord) AS first
FROM {p}accepted
GROUP BY card_id
"""),
    ("artist_names", r"""
SELECT artist_name, min(batch_no) AS first_batch,
       pmod(hash(artist_name), {buckets}) AS bucket
FROM {p}accepted
GROUP BY artist_name
"""),
    ("artist_buckets", r"""
SELECT bucket, sum(n) OVER (ORDER BY bucket) - n AS start
FROM (SELECT bucket, count(1) AS n FROM {p}artist_names GROUP BY bucket)
"""),
    ("silver_artists", r"""
SELECT CAST(b.start + row_number() OVER (PARTITION BY a.bucket ORDER BY a.artist_name) AS bigint)
         AS artist_id,
       a.artist_name, a.first_batch
FROM {p}artist_names a JOIN {p}artist_buckets b ON a.bucket = b.bucket
"""),
    ("silver_sets", r"""
SELECT set_id,
       concat(upper(substring(translate(set_id, '-', ' '), 1, 1)),
              lower(substring(translate(set_id, '-', ' '), 2))) AS name,
       'Unknown Series' AS series,
       CAST(NULL AS int) AS printed_total, CAST(NULL AS int) AS total,
       CAST(NULL AS date) AS release_date,
       min(batch_no) AS first_batch
FROM {p}loaded_files
GROUP BY set_id
"""),
    ("feed_lines", r"""
SELECT feed_file, line_no, card_id, landed_at,
       CASE WHEN market_price_usd
                 RLIKE '^\\s*([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*$'
            THEN try_cast(market_price_usd AS decimal(10,2)) END AS price
FROM {p}stg_feed
"""),
    ("bad_feeds", r"""
SELECT feed_file FROM {p}feed_lines GROUP BY feed_file HAVING count_if(price IS NULL) > 0
"""),
    ("last_prices", r"""
SELECT card_id,
       max_by(price, named_struct('landed_at', landed_at, 'feed_file', feed_file,
                                  'line_no', line_no)) AS market_price
FROM {p}feed_lines l
LEFT ANTI JOIN {p}bad_feeds b ON l.feed_file = b.feed_file
GROUP BY card_id
"""),
    ("silver_cards", r"""
SELECT m.card_id, m.last.name AS name, m.first.supertype AS supertype, m.last.hp AS hp,
       m.last.rarity AS rarity, m.first.artist_name AS artist_name,
       a.artist_id, m.first.set_id AS set_id, m.first.flavor_text AS flavor_text,
       p.market_price
FROM {p}merged m
LEFT JOIN {p}silver_artists a ON m.first.artist_name = a.artist_name
LEFT JOIN {p}last_prices p ON m.card_id = p.card_id
"""),
]

OUTPUT_VIEWS = ["silver_artists", "silver_sets", "silver_cards"]


# Views stored as tables as soon as they are defined: the parsed records feed
# every later statement, so the card documents are parsed once.
STORED_VIEWS = {"records", "loaded_files"}


def run_elt(spark: SparkSession, stg_card_files: DataFrame, stg_feed: DataFrame,
            store=None) -> dict:
    """Register the staging tables and every ELT view; return the silver views.

    ``store(df, name)`` writes a view's rows and returns them read back; the
    views in ``STORED_VIEWS`` are replaced by what it returns.
    """
    p = f"elt_{uuid.uuid4().hex[:12]}_"
    stg_card_files.createOrReplaceTempView(f"{p}stg_card_files")
    stg_feed.createOrReplaceTempView(f"{p}stg_feed")
    for name, select in ELT_STATEMENTS:
        df = spark.sql(select.format(p=p, buckets=ID_BUCKETS, json_document=JSON_DOCUMENT_SQL))
        if store is not None and name in STORED_VIEWS:
            df = store(df, name)
        df.createOrReplaceTempView(f"{p}{name}")
    return {name: spark.table(f"{p}{name}") for name in OUTPUT_VIEWS}


RECONCILE_COLUMNS = {
    "silver_artists": ["artist_name"],
    "silver_sets": ["set_id", "name", "series", "printed_total", "total", "release_date"],
    "silver_cards": [
        "card_id", "name", "supertype", "hp", "rarity", "artist_name", "set_id",
        "flavor_text", "market_price",
    ],
}


def reconcile(etl: dict, elt: dict) -> DataFrame:
    """Rows present more often on one side, as multisets, without surrogate ids
    and audit stamps: (table_name, side, row_text)."""
    parts = []
    for table, cols in RECONCILE_COLUMNS.items():
        a = etl[table].select(*cols)
        b = elt[table].select(*cols)
        for side, x, y in (("etl_only", a, b), ("elt_only", b, a)):
            parts.append(
                x.exceptAll(y).select(
                    F.lit(table).alias("table_name"),
                    F.lit(side).alias("side"),
                    F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_text"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
