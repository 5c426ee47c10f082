"""From landed card files to validated card records.

Steps, each a DataFrame function:

1. :func:`listed_files`    which landed files a load reads, in (batch_no, file_name) order
2. :func:`parse_documents` parse each body once into a VARIANT and classify its shape
3. :func:`card_elements`   one row per element of a file's card list
4. :func:`project_cards`   the flat fields the load keeps, absent/null/empty kept apart
5. :func:`record_violations` and :func:`file_outcomes`: one bad record rejects its file
6. :func:`accepted_records` records of loaded files only

A file is the unit of failure: every record is validated before any merge, and
sets and artists come only from accepted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.functions import cards as C
from cardloom.functions.json_text import json_document_in_array

FILE_KEY = ["batch_no", "file_name"]
RECORD_KEY = ["batch_no", "file_name", "pos"]

#: Keys of a card object that the load reads, all in one pass over the object.
CARD_KEYS = ["id", "name", "supertype", "hp", "rarity", "artist", "flavorText"]


def listed_files(card_files: DataFrame) -> DataFrame:
    """Files a load reads: named '*.json' (case-sensitive), not hidden ('_' or '.'
    prefix), non-blank body.  A file landed twice in one run is one file."""
    return (
        card_files.filter(C.is_listed_file("file_name", "body"))
        .dropDuplicates(FILE_KEY)
        .withColumn("set_id", C.set_id_from_file("file_name"))
    )


def parse_documents(listed: DataFrame) -> DataFrame:
    """Parse each body once and classify it.

    kind: 'array' (a bare card list), 'envelope' (an object whose 'data' is an
    array), 'no_data' (an object without 'data': an empty list that still makes
    its set), 'skipped' ('data' null or not an array, or a scalar document);
    NULL when the body is not valid JSON.  ``cards`` is the card list and
    ``n_elements`` its length.
    """
    # A generator, so that filters on these columns don't parse the text once more below it.
    documents = listed.select("*", F.explode(F.array(json_document_in_array())).alias("doc"))
    lists = documents.select(
        "*",
        F.try_variant_get(F.col("doc"), "$[0]", "array<variant>").alias("_bare"),
        F.try_variant_get(F.col("doc"), "$[0].data", "array<variant>").alias("_data"),
    )
    # Only looked at in documents without a card list, as it copies all of 'data'.
    no_data = (F.try_variant_get(F.col("doc"), "$[0]", "struct<>").isNotNull()
               & F.try_variant_get(F.col("doc"), "$[0].data", "variant").isNull())
    kind = (
        F.when(F.col("doc").isNull(), F.lit(None).cast("string"))
        .when(F.col("_bare").isNotNull(), F.lit("array"))
        .when(F.col("_data").isNotNull(), F.lit("envelope"))
        .when(no_data, F.lit("no_data"))
        .otherwise(F.lit("skipped"))
    )
    no_cards = F.when(F.col("kind") == "no_data", F.array().cast("array<variant>"))
    cards = F.coalesce("_bare", "_data", no_cards)
    return lists.select("*", kind.alias("kind")).select(
        *listed.columns,
        F.col("doc").isNotNull().alias("parsed"),
        "kind",
        cards.alias("cards"),
        F.when(cards.isNotNull(), F.size(cards).cast("bigint")).alias("n_elements"),
    )


def card_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of each file's card list, ``pos`` 0-based."""
    # Files without elements are dropped behind the explode: before it, the test would build
    # every list a second time.
    return parsed.select(
        "batch_no", "file_name", "set_id",
        F.posexplode_outer("cards").alias("pos", "element"),
    ).filter(F.col("pos").isNotNull())


def project_cards(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The flat fields a card load keeps, plus the validation flags.

    ``is_object`` is false for elements that are not objects (which reject
    their file).  Field rules: see :mod:`cardloom.functions.cards`.  Columns
    named in ``keep`` are carried through unchanged.
    """
    keys = ", ".join(f"{k} variant" for k in CARD_KEYS)
    e = F.col("element")
    fields = F.try_variant_get(e, "$", f"struct<{keys}>")

    def key(k: str) -> F.Column:
        return F.col(f"_fields.{k}")

    return elements.withColumn("_fields", fields).select(
        "batch_no", "file_name", "set_id", "pos", *keep,
        C.is_json_object(e).alias("is_object"),
        C.json_text(key("id")).alias("card_id"),
        C.name_with_default(key("name")).alias("name"),
        C.json_text(key("supertype")).alias("supertype"),
        C.hp_parse(key("hp")).alias("hp"),
        C.hp_overflow(key("hp")).alias("hp_overflow"),
        C.rarity_with_default(key("rarity")).alias("rarity"),
        C.artist_with_default(key("artist")).alias("artist_name"),
        C.json_text(key("flavorText")).alias("flavor_text"),
        "element",
    )


def _rule_checks() -> list[tuple[str, F.Column]]:
    def n(c: str) -> F.Column:
        return F.char_length(F.col(c))

    L = C.MAX_LEN
    return [
        ("id_null", F.col("card_id").isNull()),
        ("name_null", F.col("name").isNull()),
        ("hp_negative", F.col("hp") < 0),
        ("hp_overflow", F.col("hp_overflow")),
        ("card_id_too_long", n("card_id") > L["card_id"]),
        ("supertype_too_long", n("supertype") > L["supertype"]),
        ("rarity_too_long", n("rarity") > L["rarity"]),
        ("name_too_long", n("name") > L["name"]),
        ("artist_too_long", n("artist_name") > L["artist_name"]),
    ]


# Row rule -> file rejection reason.
_REASON = {
    "id_null": "id_missing",
    "name_null": "name_null",
    "hp_negative": "hp_negative",
    "hp_overflow": "hp_overflow",
}


def row_rules(projected: DataFrame) -> DataFrame:
    """Add ``rules``: the silver row rules each object record breaks (NULLs pass).

    Stored records have them already."""
    if "rules" in projected.columns:
        return projected
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _rule_checks()]
    return projected.withColumn(
        "rules", F.when(F.col("is_object"), F.array_compact(F.array(*checks)))
    )


def record_violations(projected: DataFrame) -> DataFrame:
    """One row per (object record, row rule broken)."""
    return (
        row_rules(projected)
        .filter(F.col("is_object") & (F.size("rules") > 0))
        .select(*RECORD_KEY, F.explode("rules").alias("rule"))
    )


def _record_reason(rule: F.Column) -> F.Column:
    out = F.lit("too_long")
    for r, reason in _REASON.items():
        out = F.when(rule == r, F.lit(reason)).otherwise(out)
    return out


def file_outcomes(parsed: DataFrame, projected: DataFrame) -> DataFrame:
    """One row per listed file: outcome 'loaded', 'skipped' or 'rejected' and the
    sorted distinct rejection reasons (empty unless rejected).

    Only offending records are shuffled (grouped by file); the files table then
    joins a table with one row per bad file.
    """
    bad = row_rules(projected).filter(~F.col("is_object") | (F.size("rules") > 0))
    bad_reasons = bad.select(
        *FILE_KEY,
        F.explode(
            F.when(~F.col("is_object"), F.array(F.lit("not_object"))).otherwise(
                F.transform("rules", _record_reason)
            )
        ).alias("reason"),
    )
    per_file = bad_reasons.groupBy(*FILE_KEY).agg(F.collect_set("reason").alias("_rec"))
    files = parsed.select(*FILE_KEY, "set_id", "parsed", "kind", "n_elements")
    set_too_long = F.char_length("set_id") > C.MAX_LEN["set_id"]
    reasons = (
        F.when(~F.col("parsed"), F.array(F.lit("malformed")))
        .when(F.col("kind") == "skipped", F.array().cast("array<string>"))
        .otherwise(
            F.array_sort(
                F.array_distinct(
                    F.concat(
                        F.coalesce(F.col("_rec"), F.array().cast("array<string>")),
                        F.when(set_too_long, F.array(F.lit("too_long"))).otherwise(
                            F.array().cast("array<string>")
                        ),
                    )
                )
            )
        )
    )
    outcome = (
        F.when(~F.col("parsed"), "rejected")
        .when(F.col("kind") == "skipped", "skipped")
        .when(F.size("reasons") > 0, "rejected")
        .otherwise("loaded")
    )
    return (
        files.join(per_file, FILE_KEY, "left")
        .withColumn("reasons", reasons)
        .withColumn("outcome", outcome)
        .drop("_rec")
    )


def accepted_records(projected: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Records of loaded files, with their order key ``ord`` = (batch_no, file_name, pos)."""
    loaded = outcomes.filter(F.col("outcome") == "loaded").select(*FILE_KEY)
    return projected.join(loaded, FILE_KEY, "left_semi").withColumn(
        "ord", F.struct(*RECORD_KEY)
    )


# Listed card files in load order, with the set id each names and whether it parses.
LISTED_FILES_SQL = r"""
WITH listed AS (
  SELECT DISTINCT batch_no, file_name, body
  FROM card_files
  WHERE suffix(file_name, '.json') AND NOT starts_with(file_name, '_')
    AND NOT starts_with(file_name, '.') AND regexp_matches(body, '\S')
)
SELECT batch_no, file_name, replace(file_name, '.json', '') AS set_id, json_valid(body) AS parsed,
       row_number() OVER (ORDER BY batch_no, file_name) AS seq
FROM listed
"""


# Per listed file whose body parses: the document's shape and its card list length.
DOCUMENT_SHAPES_SQL = r"""
WITH listed AS (
  SELECT DISTINCT batch_no, file_name, body
  FROM card_files
  WHERE suffix(file_name, '.json') AND NOT starts_with(file_name, '_')
    AND NOT starts_with(file_name, '.') AND regexp_matches(body, '\S')
), docs AS (
  SELECT batch_no, file_name, CAST(body AS JSON) AS doc FROM listed WHERE json_valid(body)
)
SELECT batch_no, file_name,
       CASE WHEN json_type(doc) = 'ARRAY' THEN 'array'
            WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') = 'ARRAY' THEN 'envelope'
            WHEN json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.data') THEN 'no_data'
            ELSE 'skipped' END AS kind,
       CASE WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)
            WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') = 'ARRAY'
              THEN json_array_length(doc, '$.data')
            WHEN json_type(doc) = 'OBJECT' AND NOT json_exists(doc, '$.data') THEN 0
       END AS n_elements
FROM docs
"""
