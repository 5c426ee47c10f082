"""Column functions on small rows built here, including odd values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardloom.functions import cards as C


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_set_id_from_file_removes_every_json(spark):
    df = _one_col(spark, ["x.json.json", "ab+c d.json", "é-1.json", "a.jsonb.json"])
    got = [r[0] for r in df.select(C.set_id_from_file("v")).collect()]
    assert got == ["x", "ab+c d", "é-1", "ab"]


def test_set_display_name(spark):
    df = _one_col(spark, ["a-ONE", "ax12pt5", "big-set-two", "é-x", "+x"])
    got = [r[0] for r in df.select(C.set_display_name("v")).collect()]
    assert got == ["A one", "Ax12pt5", "Big set two", "É x", "+x"]


HP_CASES = [
    ('"60"', 60), ('" 60 "', 60), ('"+60"', 60), ('"-10"', -10), ("60.9", 60),
    ('"60.5"', None), ('"60+"', None), ('""', None), ('"n/a"', None), ("false", None),
    ("true", 1), ('"0"', 0), ("0", None), ("0.0", None), ("[60]", None), ('{"a":1}', None),
    ("null", None), ('"99999999999"', None), ("99999999999", None), ("-7", -7),
]


@pytest.mark.parametrize("raw,expected", HP_CASES)
def test_hp_parse(spark, raw, expected):
    df = spark.createDataFrame([(f'{{"hp": {raw}}}',)], "doc string")
    v = C.json_key(F.parse_json("doc"), "hp")
    assert df.select(C.hp_parse(v)).first()[0] == expected


def test_hp_absent_and_overflow(spark):
    df = spark.createDataFrame(
        [('{"x": 1}',), ('{"hp": "99999999999"}',), ('{"hp": -3000000000}',), ('{"hp": "12"}',)],
        "doc string",
    )
    v = C.json_key(F.parse_json("doc"), "hp")
    rows = df.select(C.hp_parse(v), C.hp_overflow(v)).collect()
    assert [tuple(r) for r in rows] == [(None, False), (None, True), (None, True), (12, False)]


def test_absent_null_and_empty_keys(spark):
    docs = [
        '{"id": "a", "name": "N", "rarity": "R", "artist": "Ana "}',
        '{"id": "b"}',
        '{"id": "c", "name": null, "rarity": null, "artist": null}',
        '{"id": "d", "name": "", "rarity": "", "artist": ""}',
        '{"id": "e", "name": 5, "rarity": ["x"], "artist": {"k": 1}}',
        '{"id": "f", "name": "first", "name": "last"}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    e = F.parse_json("doc")
    rows = df.select(
        C.name_with_default(C.json_key(e, "name")),
        C.rarity_with_default(C.json_key(e, "rarity")),
        C.artist_with_default(C.json_key(e, "artist")),
        C.key_state(C.json_key(e, "name")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("N", "R", "Ana ", "value"),
        ("Unknown Card", "Unknown", "Unknown", "absent"),
        (None, None, "Unknown", "null"),
        ("", "", "Unknown", "value"),
        ("5", '["x"]', '{"k":1}', "value"),
        ("last", "Unknown", "Unknown", "value"),
    ]


PRICE_CASES = [
    ("12.345", Decimal("12.35")), ("1.005", Decimal("1.01")), (" 4 ", Decimal("4.00")),
    ("-2.5", Decimal("-2.50")), (".5", Decimal("0.50")), ("1e2", Decimal("100.00")),
    ("-0.005", Decimal("-0.01")), ("\t4\n", Decimal("4.00")), ("1.", Decimal("1.00")),
    ("+1.5", Decimal("1.50")), ("1e-400", Decimal("0.00")), ("1e400", None),
    ("-99999999.995", None), ("- 1", None), ("1 2", None), ("99999999.994", Decimal("99999999.99")),
    ("99999999.995", None), ("123456789", None), ("abc", None), ("N/A", None),
    ("1,25", None), ("NaN", None), ("$4.10", None), ("Infinity", None), ("", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", PRICE_CASES)
def test_price_cast(spark, text, expected):
    df = _one_col(spark, [text])
    price, valid = df.select(C.price_cast("v"), C.price_valid("v")).first()
    assert price == expected
    assert valid == (expected is not None)


def test_keyed_price_examples(spark):
    df = _one_col(spark, ["a-1", "a-2"])
    got = [r[0] for r in df.select(C.cents_to_price(C.keyed_price_cents("v", 42))).collect()]
    assert got == [Decimal("134.78"), Decimal("143.68")]


def test_keyed_price_range(spark):
    df = spark.range(5000).select(F.concat(F.lit("c-"), F.col("id").cast("string")).alias("v"))
    lo, hi = df.select(C.keyed_price_cents("v", 7).alias("c")).agg(F.min("c"), F.max("c")).first()
    assert 50 <= lo and hi <= 15000


def test_damage_number(spark):
    df = _one_col(spark, ["30", "30+", "20×", "10-", "", None, "x", "a12b34"])
    got = [r[0] for r in df.select(C.damage_number("v")).collect()]
    assert got == [30, 30, 20, 10, None, None, None, 12]
