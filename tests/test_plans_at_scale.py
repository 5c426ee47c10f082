"""Steps that must stay cheap for large catalogues: what is read once, joined or gathered."""

import datetime as dt
from decimal import Decimal

from cardloom import jobs
from cardloom.plans import audits as A
from cardloom.plans import card_details as D
from cardloom.plans import card_files as CF
from cardloom.plans import loads as L
from cardloom.plans import price_history as H
from cardloom.plans import prices as P
from cardloom.sources import tables as T


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_documents_are_parsed_once(spark):
    files = spark.createDataFrame(
        [(1, "ax1.json", '{"data": [{"id": "ax1-1"}, 5]}', dt.datetime(2026, 1, 1)), (1, "ax2.json", "{}", dt.datetime(2026, 1, 1))],
        "batch_no int, file_name string, body string, modified_at timestamp")
    cards = CF.project_cards(CF.card_elements(CF.parse_documents(CF.listed_files(files)))).filter("is_object")
    assert optimized(cards).count("parseJson") == 1
    assert [(r.file_name, r.pos, r.card_id) for r in cards.collect()] == [("ax1.json", 0, "ax1-1")]


def test_card_versions_are_compared_without_a_join(spark):
    types = spark.createDataFrame(
        [(("a", 1, 2), "Leaf"), (("a", 1, 2), "Tide"), (("a", 2, None), "Leaf"), (("b", 2, 4), "Leaf")],
        "card_id struct<card_id: string, batch_no: int, next_batch: int>, type_name string")
    changes = A.version_changes(types, ["type_name"], [])
    assert "Join" not in optimized(changes)
    assert {tuple(r) for r in changes.collect()} == {(1, 2, 0, 0), (2, 1, 0, 1), (4, 0, 0, 1)}


LINES = "feed_file string, line_no long, card_id string, price decimal(10,2), landed_at timestamp"


def test_distinct_lines_stay_divided_among_tasks(spark):
    lines = spark.range(2000).selectExpr("concat('feed-', id % 2, '.csv') AS feed_file", "id % 1000 AS line_no")
    distinct = P.distinct_lines(lines)
    assert distinct.count() == 1000
    assert distinct.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lines_are_summed_up_before_they_meet_the_cards(spark):
    at = dt.datetime(2026, 1, 1)
    prices = [("a", 1), ("a", 1), ("a", 2), ("unknown", 1), ("unknown", 9)]
    lines = spark.createDataFrame([("f.csv", n, card, Decimal(price), at) for n, (card, price) in enumerate(prices)], LINES)
    outliers = H.price_outliers(lines, spark.createDataFrame([("a",)], "card_id string"))
    assert optimized(outliers).count("LeftSemi") == 1
    assert [(r.line_no, r.card_id, r.in_force) for r in outliers.collect()] == [(2, "a", True)]


def test_card_fields_are_read_in_one_pass(spark):
    files = spark.createDataFrame([(1, "a.json", "a", "[]")], "batch_no int, file_name string, set_id string, body string")
    elements = CF.card_elements(CF.parse_documents(files))
    read = optimized(CF.project_cards(elements).select("card_id", "name", "supertype", "rarity", "artist_name", "flavor_text"))
    assert read.count("variant_get(element") == 1


def test_price_folder_reads_only_columns_that_feeds_have(spark, tmp_path):
    # Made-up feeds; the second has a quoted line break, so its lines don't tell its columns.
    (tmp_path / "1.csv").write_text("card_id,set_id,market_price_usd\na,s,1.00\n")
    assert T.csv_columns(spark, str(tmp_path)) == 3
    (tmp_path / "2.csv").write_text('"one\ntwo",market_price_usd,card_id\nx,2.00,b\n')
    assert T.csv_columns(spark, str(tmp_path)) == T.CSV_COLUMNS
    found = T.price_folder(spark, str(tmp_path)).select("feed_file", "line_no", "card_id", "market_price_usd").collect()
    assert sorted(map(tuple, found)) == [("1.csv", 1, "a", "1.00"), ("2.csv", 1, "b", "2.00")]


def test_card_details_are_stored_as_typed_columns(spark, tmp_path):
    # Made-up card with entries of wrong kinds.
    card = """{"id": "a-1", "name": "A", "evolvesFrom": 5.0, "images": {"small": "s"}, "types": ["Leaf", 1, "Leaf"],
        "attacks": [7, {"name": "Hit", "damage": 30, "convertedEnergyCost": "2", "cost": ["Tide", null, "Tide"]}, {"cost": ["Mind"]}],
        "weaknesses": [{"type": 3}, {"type": "Gale", "value": "x2"}, {"type": "Gale", "value": "x3"}]}"""
    files = spark.createDataFrame([(1, "a.json", f"[{card}]", dt.datetime(2026, 1, 1))],
                                  "batch_no int, file_name string, body string, modified_at timestamp")
    _, records = L.parse_card_files(files, str(tmp_path))
    found = {
        "extras": D.card_extras(records), "types": D.card_type_names(records), "attacks": D.attack_rows(records),
        "costs": D.attack_costs(records), "weaknesses": D.card_weaknesses(records), "named": D.type_names(records)}
    assert not [name for name, rows in found.items() if "variant" in optimized(rows)]
    assert {name: sorted(tuple(r) for r in rows.collect()) for name, rows in found.items()} == {
        "extras": [("a-1", "5", "s", None)], "types": [("a-1", "Leaf")], "attacks": [("a-1", 1, "Hit", "30", None, 2)],
        "costs": [("a-1", 1, "Tide", 2)], "weaknesses": [("a-1", "Gale", "x2")],
        "named": [("Gale",), ("Leaf",), ("Mind",), ("Tide",)]}


def test_last_prices_are_found_without_sorting_lines(spark):
    days = [dt.datetime(2026, 1, d) for d in (1, 2)]
    lines = spark.createDataFrame(
        [("b.csv", 2**62, "a", Decimal(1), days[0]), ("a.csv", 1, "a", None, days[1]), ("b.csv", 7, "b", Decimal(2), days[0]),
         ("b.csv", 8, "b", Decimal(3), days[0]), ("a.csv", 9, "b", Decimal(4), days[0])], LINES)
    last = P.last_prices(lines)
    assert "SortAggregate" not in last._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, last.collect())) == [
        ("a", None, "a.csv", 1, (days[1], "a.csv", 1)), ("b", Decimal(3), "b.csv", 8, (days[0], "b.csv", 8))]


def test_files_of_all_landing_runs_are_parsed_in_one_go(spark, tmp_path, monkeypatch):
    spark.createDataFrame(
        [(run, f"s{run}.json", f'[{{"id": "c{run}", "name": "C"}}]', dt.datetime(2026, 1, run)) for run in (1, 2)],
        "batch_no int, file_name string, body string, modified_at timestamp").write.parquet(f"{tmp_path}/card_files.parquet")
    calls, parse = [], L.parse_card_files
    monkeypatch.setattr(L, "parse_card_files", lambda *given: calls.append(given) or parse(*given))
    members = {tuple(r) for r in jobs.gold_reload_per_batch(spark, str(tmp_path)).collect()}
    assert len(calls) == 1
    assert members == {("sets", "s1", 1), ("sets", "s2", 2), ("rarity", "Unknown", 1)}
