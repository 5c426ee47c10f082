"""Column expressions for card records, file names and prices.

All of them are built-in Spark expressions (no Python UDF), so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Length limits of the silver schema, in Unicode code points.
MAX_LEN = {
    "card_id": 50,
    "supertype": 50,
    "rarity": 50,
    "set_id": 50,
    "name": 255,
    "artist_name": 255,
}

# Defaults the card load applies to absent keys.
UNKNOWN_CARD = "Unknown Card"
UNKNOWN_RARITY = "Unknown"
UNKNOWN_ARTIST = "Unknown"
UNKNOWN_SERIES = "Unknown Series"

# An integer written as text: optional sign and ASCII digits, white space around.
_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# A decimal number written as text: optional sign, digits with an optional
# fraction (or a point and digits), optional exponent, white space around.
_DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- file names


def set_id_from_file(file_name: Column | str) -> Column:
    """The set id a card file names: the file name with every '.json' removed."""
    return F.replace(_c(file_name), F.lit(".json"), F.lit(""))


def set_display_name(set_id: Column | str) -> Column:
    """Hyphens become spaces; the first character is upper-cased, the rest lower-cased."""
    s = F.translate(_c(set_id), "-", " ")
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def is_listed_file(file_name: Column | str, body: Column | str) -> Column:
    """A landed file the card load reads: '*.json' (case-sensitive), not hidden,
    with a non-blank body."""
    name = _c(file_name)
    return (
        name.endswith(".json")
        & ~name.startswith("_")
        & ~name.startswith(".")
        & _c(body).rlike(r"\S")
    )


# ---------------------------------------------------------------- JSON values


def json_key(v: Column, key: str) -> Column:
    """The value under ``key`` of an object variant: SQL NULL when the key is
    absent (or ``v`` is not an object), a variant null for JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def is_json_text(v: Column) -> Column:
    """True for a JSON string.  Its type is looked at, so no value is written as JSON."""
    return F.schema_of_variant(v) == "STRING"


def json_text(v: Column) -> Column:
    """Text of a JSON value: strings as they are, other values as compact JSON;
    SQL NULL for an absent key or a JSON null."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(is_json_text(v), v.cast("string"))
        .otherwise(F.to_json(v))
    )


def is_json_object(v: Column) -> Column:
    """True for a JSON object.  Casting to an empty struct succeeds only for
    objects and reads no field, so large documents are not serialised."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


# ---------------------------------------------------------------- card fields


def name_with_default(v: Column) -> Column:
    """Card name: absent gives 'Unknown Card', JSON null gives NULL."""
    return F.when(v.isNull(), F.lit(UNKNOWN_CARD)).otherwise(json_text(v))


def rarity_with_default(v: Column) -> Column:
    """Rarity: absent gives 'Unknown', JSON null gives NULL."""
    return F.when(v.isNull(), F.lit(UNKNOWN_RARITY)).otherwise(json_text(v))


def artist_with_default(v: Column) -> Column:
    """Artist: absent, JSON null or '' gives 'Unknown'; anything else is kept exactly."""
    return F.coalesce(F.nullif(json_text(v), F.lit("")), F.lit(UNKNOWN_ARTIST))


def key_state(v: Column) -> Column:
    """'absent', 'null' or 'value' for an extracted key."""
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .otherwise(F.lit("value"))
    )


def _hp_number(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def _hp_int_text(v: Column) -> Column:
    s = F.when(is_json_text(v), v.cast("string"))
    m = F.regexp_extract(s, _INT_TEXT, 1)
    return F.when(m != "", F.regexp_replace(m, r"^\+", ""))


def hp_overflow(v: Column) -> Column:
    """True when hit points are given as an integer (text or number) outside 32 bits."""
    digits = _hp_int_text(v)
    num = _hp_number(v)
    text_over = digits.isNotNull() & digits.try_cast("int").isNull()
    num_over = (
        num.isNotNull()
        & ((num <= F.lit(INT32_MIN - 1.0)) | (num >= F.lit(INT32_MAX + 1.0)))
        & F.to_json(v).rlike(r"^-?[0-9]")
    )
    return F.coalesce(text_over | num_over, F.lit(False))


def hp_parse(v: Column) -> Column:
    """Lenient hit points.

    Text: an optional sign and ASCII digits, white space around, gives that
    integer; any other text gives NULL.  Numbers: 0 gives NULL, others are
    truncated toward zero.  true gives 1; false, null, arrays and objects give
    NULL.  Values beyond 32 bits give NULL (see :func:`hp_overflow`).
    """
    js = F.to_json(v)
    num = _hp_number(v)
    in_range = (num > F.lit(INT32_MIN - 1.0)) & (num < F.lit(INT32_MAX + 1.0))
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("int"))
        .when(is_json_text(v), _hp_int_text(v).try_cast("int"))
        .when(js == "true", F.lit(1))
        .when(
            js.rlike(r"^-?[0-9]") & (num != 0) & in_range,
            num.cast("int"),
        )
        .otherwise(F.lit(None).cast("int"))
    )


# ---------------------------------------------------------------- prices


def price_cast(text: Column | str) -> Column:
    """Price text to decimal(10,2), rounding half away from zero.

    NULL for NULL, text that is not a decimal number, and values whose rounded
    magnitude is 10^8 or more (they do not fit decimal(10,2)).  Text that
    passes the pattern carries only ASCII white space around the number, which
    the decimal cast removes; the cast rounds HALF_UP and yields NULL on
    overflow.
    """
    t = _c(text)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("decimal(10,2)"))


def price_valid(text: Column | str) -> Column:
    return F.coalesce(price_cast(text).isNotNull(), F.lit(False))


def keyed_price_cents(card_id: Column | str, seed: int = 42) -> Column:
    """Repeatable stand-in price in cents, 50..15000, from a seed and the card id:
    50 + (first 8 hex digits of md5('<seed>:<card_id>') as unsigned) mod 14951."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(card_id)))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.lit(50) + F.pmod(head, F.lit(14951))


def cents_to_price(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")


# ---------------------------------------------------------------- attacks


def damage_number(damage: Column | str) -> Column:
    """First run of ASCII digits of a damage text as an integer ('30+' gives 30)."""
    digits = F.regexp_extract(_c(damage), r"([0-9]+)", 1)
    return F.when(digits != "", digits).try_cast("int")


# Reference SQL over the landed card files (registered as a view under its name).

# Set id and display name of every listed card file name.
LISTED_FILE_SET_IDS_SQL = r"""
SELECT DISTINCT file_name, replace(file_name, '.json', '') AS set_id
FROM card_files
WHERE suffix(file_name, '.json') AND NOT starts_with(file_name, '_')
  AND NOT starts_with(file_name, '.') AND regexp_matches(body, '\S')
"""

SET_DISPLAY_NAMES_SQL = r"""
SELECT DISTINCT s AS set_id,
       upper(substr(replace(s, '-', ' '), 1, 1)) || lower(substr(replace(s, '-', ' '), 2))
         AS display_name
FROM (
  SELECT replace(file_name, '.json', '') AS s
  FROM card_files
  WHERE suffix(file_name, '.json') AND NOT starts_with(file_name, '_')
    AND NOT starts_with(file_name, '.') AND regexp_matches(body, '\S')
)
"""


# Each distinct price text, whether it can be stored, and its two-decimal amount.
PRICE_CAST_SQL = r"""
WITH texts AS (
  SELECT DISTINCT market_price_usd FROM price_feed
), amounts AS (
  SELECT market_price_usd,
         CASE WHEN regexp_matches(market_price_usd,
                 '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN round(TRY_CAST(trim(market_price_usd) AS DECIMAL(38, 20)), 2) END AS amount
  FROM texts
)
SELECT market_price_usd,
       coalesce(abs(amount) < 100000000, false) AS valid,
       CASE WHEN abs(amount) < 100000000 THEN CAST(amount AS DECIMAL(10, 2)) END AS price
FROM amounts
"""
