"""The card and price loads against a row-at-a-time model of the load rules,
on the small tables and on the odd copy (nulls, repeated rows, repeated keys),
plus hand-made edge cases."""

import datetime as dt
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as BF
from cardloom import jobs
from cardloom.functions.json_text import json_document
from cardloom.plans import elt
from cardloom.plans import loads as L
from cardloom.plans import silver as S
from cardloom.sources import tables as T
from cardloom.workspace import new_run_dir


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.fixture(scope="module", params=["small", "odd"])
def loaded(request, spark, small_dir, odd_dir):
    data_dir = small_dir if request.param == "small" else odd_dir
    run = new_run_dir(spark, "test_card_load")
    silver = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver")
    prices = L.price_load(silver.cards, T.price_feed(spark, data_dir), f"{run}/prices")
    model = BF.catalog_load(_rows(f"{data_dir}/card_files.parquet"))
    return data_dir, silver, prices, model


def test_file_outcomes_match_model(loaded):
    _, silver, _, (outcomes, _, _, _) = loaded
    got = {
        (r.batch_no, r.file_name): (r.outcome, list(r.reasons))
        for r in silver.files.select("batch_no", "file_name", "outcome", "reasons").collect()
    }
    assert got == outcomes


def test_cards_match_model(loaded):
    _, silver, _, (_, cards, _, _) = loaded
    cols = ["name", "supertype", "hp", "rarity", "artist_name", "set_id", "flavor_text"]
    got = {r.card_id: tuple(r[c] for c in cols) for r in silver.cards.collect()}
    want = {k: tuple(v[c] for c in cols) for k, v in cards.items()}
    assert got == want
    versions = {r.card_id: r.versions for r in silver.state.select("card_id", "versions").collect()}
    assert versions == {k: v["versions"] for k, v in cards.items()}


def test_artists_and_sets_match_model(loaded):
    _, silver, _, (_, _, artists, sets) = loaded
    got_artists = {r.artist_name: r.first_batch for r in silver.artists.collect()}
    assert got_artists == artists
    ids = [r.artist_id for r in silver.artists.collect()]
    assert len(ids) == len(set(ids))
    assert {r.set_id: r.first_batch for r in silver.sets.collect()} == sets


def test_every_card_finds_its_artist(loaded):
    _, silver, _, _ = loaded
    sc = silver.silver_cards
    assert sc.filter(F.col("artist_id").isNull()).count() == 0
    assert sc.count() == silver.cards.count()


def test_prices_match_model(loaded):
    data_dir, silver, prices, _ = loaded
    card_ids = {r.card_id for r in silver.cards.select("card_id").collect()}
    want = BF.price_load(_rows(f"{data_dir}/price_feed.parquet"), card_ids)
    got = {r.card_id: r.market_price for r in prices.cards.collect() if r.market_price is not None}
    assert got == want


def test_reload_changes_nothing(spark, loaded):
    data_dir, silver, _, _ = loaded
    run = new_run_dir(spark, "test_reload")
    again = L.silver_load(T.card_files(spark, data_dir), f"{run}/silver", previous=silver)
    assert again.cards.exceptAll(silver.cards).isEmpty()
    assert silver.cards.exceptAll(again.cards).isEmpty()
    assert again.artists.exceptAll(silver.artists).isEmpty()


def test_reload_keeps_prices(spark, small_dir, loaded):
    data_dir, silver, prices, _ = loaded
    priced = {r.card_id: r.market_price for r in prices.cards.collect()}
    assert data_dir != small_dir or any(priced.values())
    again = L.silver_load(T.card_files(spark, data_dir), f"{new_run_dir(spark, 'test_reload_prices')}/silver",
                          previous=replace(silver, cards=prices.cards))
    assert {r.card_id: r.market_price for r in again.cards.collect()} == priced


def test_batch_by_batch_equals_all_at_once(spark, loaded):
    data_dir, silver, _, _ = loaded
    files = T.card_files(spark, data_dir)
    run = new_run_dir(spark, "test_batches")
    state = None
    for b in sorted(r[0] for r in files.select("batch_no").distinct().collect()):
        state = L.silver_load(files.filter(F.col("batch_no") == b), f"{run}/b{b}", previous=state)
    assert state.cards.exceptAll(silver.cards).isEmpty()
    assert silver.cards.exceptAll(state.cards).isEmpty()
    keep = ["artist_name", "artist_id"]
    # Ids given in earlier batches never move, and the names are the same.
    assert {r.artist_name for r in state.artists.collect()} == {
        r.artist_name for r in silver.artists.collect()}
    assert state.artists.select(*keep).distinct().count() == state.artists.count()


def test_result_does_not_depend_on_partitioning(spark, small_dir, loaded):
    data_dir, silver, _, _ = loaded
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        run = new_run_dir(spark, "test_partitions")
        other = L.silver_load(
            T.card_files(spark, data_dir).repartition(5), f"{run}/silver"
        )
        assert other.cards.exceptAll(silver.cards).isEmpty()
        assert silver.cards.exceptAll(other.cards).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


# Hand-made card files; the names and texts are made up for the test.
EDGE_FILES = [
    (1, "a-ONE.json", """{"data": [
      {"id": "a-1", "name": "Fox", "supertype": "Creature", "hp": "60", "artist": "Ana",
       "rarity": "Common", "flavorText": "café"},
      {"id": "a-2", "hp": "n/a", "artist": ""},
      {"id": "a-3", "name": "Owl", "hp": "0", "artist": "Ana", "rarity": null},
      {"id": "a-4", "name": "Elk", "hp": 0, "artist": "ana", "rarity": "Rare"}]}"""),
    (1, "b.json", '[{"id":"a-1","name":"Fox II","supertype":"Trainer","artist":"Bo","rarity":"Rare"}]'),
    (1, "c.json", "{}"),
    (1, "d.json", '{"data":null}'),
    (1, "e.json", '{"data":['),
    (1, "f.json", '[{"id":"f-1","artist":"Cy"},{"id":"f-2","hp":"-10"}]'),
    (1, "g.json", '[{"id":"g-1","name":null}]'),
    (1, "h.json", '[{"name":"No id"}]'),
    (1, "i.json", "[3]"),
    (1, "notes.txt", "anything"),
    (1, "_hidden.json", "[]"),
    (1, "k.JSON", "[]"),
    (1, "blank.json", "   "),
]


@pytest.fixture(scope="module")
def edge(spark):
    ts = dt.datetime(2024, 1, 1)
    files = spark.createDataFrame(
        [(b, n, body, ts) for b, n, body in EDGE_FILES],
        "batch_no int, file_name string, body string, modified_at timestamp",
    )
    run = new_run_dir(spark, "test_edge")
    return L.silver_load(files, f"{run}/silver")


def test_edge_outcomes(edge):
    got = {r.file_name: (r.outcome, list(r.reasons)) for r in edge.files.collect()}
    assert got == {
        "a-ONE.json": ("loaded", []),
        "b.json": ("loaded", []),
        "c.json": ("loaded", []),
        "d.json": ("skipped", []),
        "e.json": ("rejected", ["malformed"]),
        "f.json": ("rejected", ["hp_negative"]),
        "g.json": ("rejected", ["name_null"]),
        "h.json": ("rejected", ["id_missing"]),
        "i.json": ("rejected", ["not_object"]),
    }
    reasons = {(r.file_name, r.reason) for r in edge.rejects.collect()}
    assert ("e.json", "malformed") in reasons and len(reasons) == 5


def test_edge_cards(edge):
    cards = {r.card_id: r for r in edge.cards.collect()}
    assert set(cards) == {"a-1", "a-2", "a-3", "a-4"}
    a1 = cards["a-1"]
    # name, hp and rarity from the last record; the rest from the first.
    assert (a1.name, a1.hp, a1.rarity) == ("Fox II", None, "Rare")
    assert (a1.supertype, a1.artist_name, a1.set_id, a1.flavor_text) == (
        "Creature", "Ana", "a-ONE", "café")
    assert (cards["a-2"].name, cards["a-2"].hp, cards["a-2"].artist_name,
            cards["a-2"].rarity) == ("Unknown Card", None, "Unknown", "Unknown")
    assert (cards["a-3"].hp, cards["a-3"].rarity) == (0, None)
    assert cards["a-4"].hp is None and cards["a-4"].artist_name == "ana"


def test_edge_artists_and_sets(edge):
    # Bo comes from a later record of a-1 that is not the kept artist; Cy's file was rejected.
    assert {r.artist_name for r in edge.artists.collect()} == {"Ana", "Unknown", "ana", "Bo"}
    sets = {r.set_id: (r.name, r.series) for r in edge.sets.collect()}
    assert sets == {
        "a-ONE": ("A one", "Unknown Series"),
        "b": ("B", "Unknown Series"),
        "c": ("C", "Unknown Series"),
    }


# Bodies made up for the test: whole documents, and documents with something behind them.
BODIES = ["[1]", " {} \n", '{"data":[{"id":"x"}]}', "null", "3", '"text"', "[1] x", "{} {}", "[1]]", "{}}",
          "1, 2", '1, "e": 2', "[1],", "", "[", "nul", "{'a':1}", '{"a":1,"a":2}']


def test_only_whole_json_documents_parse(spark):
    def valid(body: str) -> bool:
        try:
            json.loads(body)
            return True
        except ValueError:
            return False

    df = spark.createDataFrame([(body,) for body in BODIES], "body string")
    found = {r.body: r.ok for r in df.select("body", json_document().isNotNull().alias("ok")).collect()}
    assert found == {body: valid(body) for body in BODIES}


def test_both_load_paths_reject_text_behind_a_document(spark):
    rows = [(1, f"{i}.json", body, dt.datetime(2024, 1, 1)) for i, body in enumerate(["[1] x", "{} {}", "[1]]", "[]"])]
    files = spark.createDataFrame(rows, "batch_no int, file_name string, body string, modified_at timestamp")
    run = new_run_dir(spark, "test_trailing")
    outcomes = {r.file_name: list(r.reasons) for r in L.silver_load(files, f"{run}/silver").files.collect()}
    assert outcomes == {f"{i}.json": ["malformed"] * (i < 3) for i in range(4)}
    feed = spark.createDataFrame([], "feed_file string, line_no long, card_id string, set_id string, "
                                     "market_price_usd string, landed_at timestamp")
    sets = elt.run_elt(spark, elt.stage_card_files(files), feed)["silver_sets"]
    assert [r.set_id for r in sets.collect()] == ["3"]


def test_runs_without_card_files_add_no_members(spark, tmp_path):
    spark.createDataFrame([], "batch_no int, file_name string, body string, modified_at timestamp").write.parquet(
        f"{tmp_path}/card_files.parquet")
    assert jobs.new_members(spark, str(tmp_path)).isEmpty()
    assert jobs.gold_reload_per_batch(spark, str(tmp_path)).isEmpty()


def test_input_guard_skips_empty_inputs(spark, tmp_path):
    empty = str(tmp_path)
    files = spark.createDataFrame([], "batch_no int, file_name string, body string, "
                                      "modified_at timestamp")
    files.write.parquet(f"{empty}/card_files.parquet")
    rows = {r.step: (r.runs, r.reason) for r in jobs.input_guard(spark, empty).collect()}
    assert rows == {
        "silver_load": (False, "missing input"),
        "price_generation": (False, "no cards"),
        "price_load": (False, "missing input"),
    }


def test_silver_cards_columns(loaded):
    _, silver, _, _ = loaded
    assert silver.cards.columns == S.SILVER_CARD_COLUMNS
