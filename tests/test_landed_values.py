"""Values of the landing, count and child-table jobs against the landed tables read directly."""

import json
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

import brute_force as BF
from cardloom import jobs


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def last_records(small_dir):
    """The last accepted record of each card, as parsed JSON."""
    files = rows(small_dir, "card_files")
    outcomes, *_ = BF.catalog_load(files)
    last = {}
    for batch, name, body in BF.listed_files(files):
        if outcomes[(batch, name)][0] == "loaded":
            for card in BF.card_list(BF.parse(body))[1]:
                last[BF.text(card.get("id"))] = card
    return last


def items(card, key):
    value = card.get(key)
    return value if isinstance(value, list) else []


def test_card_types(spark, small_dir, last_records):
    want = {(i, t) for i, card in last_records.items() for t in items(card, "types") if isinstance(t, str)}
    assert want
    assert {tuple(r) for r in jobs.card_types_bridge(spark, small_dir).collect()} == want


def test_duplicate_keys(spark, small_dir):
    listed = Counter(r["set_id"] for r in rows(small_dir, "set_manifest"))
    found = jobs.unique_constraints(spark, small_dir).where("table_name = 'set_manifest'")
    assert {r[1] for r in found.collect()} == {i for i, n in listed.items() if n > 1}


def test_match_counts(spark, small_dir):
    _, cards, *_ = BF.catalog_load(rows(small_dir, "card_files"))
    lines = {(r["feed_file"], r["line_no"]): r for r in rows(small_dir, "price_feed")}.values()
    hits = [(r["feed_file"], r["card_id"]) for r in lines if r["card_id"] in cards]
    bad = {r["feed_file"] for r in lines if BF.price(r["market_price_usd"]) is None}
    want = {f: (sum(g == f for g, _ in hits), len({c for g, c in hits if g == f}), f not in bad)
            for f in {r["feed_file"] for r in lines}}
    found = jobs.price_match_count(spark, small_dir).collect()
    assert {r.feed_file: (r.matched_lines, r.matched_cards, r.accepted) for r in found} == want


def test_landed_payloads(spark, small_dir):
    def valid(body):
        return body is not None and BF.parse(body) is not BF._ABSENT

    good = {r["fetch_id"]: json.loads(r["body"]) for r in rows(small_dir, "set_fetches")
            if r["status"] == 200 and valid(r["body"])}
    found = {r.fetch_id: json.loads(r.document)["data"] for r in jobs.bronze_land(spark, small_dir).collect()}
    assert found == good


def test_pending_sets_read_only_file_names(spark, small_dir, capsys):
    jobs.pending_sets(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "struct<file_name:string>" in plan and "body" not in plan


def test_copy_through_a_database(spark, small_dir):
    back, cards = jobs.jdbc_roundtrip(spark, small_dir), jobs.silver_catalog_load(spark, small_dir)
    assert back.exceptAll(cards).isEmpty() and cards.exceptAll(back).isEmpty()


@pytest.fixture(scope="module")
def model(small_dir):
    """Cards, artists and sets of a row-at-a-time load, with each card's price."""
    _, cards, artists, sets = BF.catalog_load(rows(small_dir, "card_files"))
    return cards, artists, sets, BF.price_load(rows(small_dir, "price_feed"), cards)


def test_attack_tables(spark, small_dir, last_records):
    attacks = {(i, pos): a for i, card in last_records.items() for pos, a in enumerate(items(card, "attacks"))
               if isinstance(a, dict) and a.get("name") is not None}
    found = jobs.attacks_flatten(spark, small_dir).collect()
    assert {(r.card_id, r.attack_pos): (r.name, r.damage, r.description, r.converted_energy_cost) for r in found} == {
        k: (a["name"], a.get("damage"), a.get("text"), a.get("convertedEnergyCost")) for k, a in attacks.items()}
    assert len({r.attack_id for r in found}) == len(attacks) > 0
    costs = {(*k, t): n for k, a in attacks.items() for t, n in Counter(
        t for t in items(a, "cost") if isinstance(t, str)).items()}
    assert {tuple(r)[:3]: r[3] for r in jobs.attack_costs(spark, small_dir).collect()} == costs


def test_attack_measures(spark, small_dir, last_records):
    damage, energy = {}, {}
    for i, card in last_records.items():
        attacks = [a for a in items(card, "attacks") if isinstance(a, dict) and a.get("name") is not None]
        digits = [re.search("[0-9]+", a.get("damage") or "") for a in attacks]
        numbers = [int(m[0]) for m in digits if m]
        mean = Decimal(sum(numbers)) / len(numbers) if numbers else None
        damage[i] = (max(numbers, default=None), mean and mean.quantize(Decimal("0.01"), ROUND_HALF_UP))
        stated = [a["convertedEnergyCost"] for a in attacks if a.get("convertedEnergyCost") is not None]
        energy[i] = sum(stated) if stated else None
    assert {r[0]: (r[1], r[2]) for r in jobs.attack_damage_stats(spark, small_dir).collect()} == damage
    assert {r[0]: r[1] for r in jobs.energy_cost_total(spark, small_dir).collect()} == energy


def test_weaknesses_and_types(spark, small_dir, last_records):
    first, types = {}, set()
    for i, card in last_records.items():
        types |= {t for t in items(card, "types") if isinstance(t, str)}
        types |= {t for a in items(card, "attacks") for t in items(a, "cost") if isinstance(t, str)}
        for w in items(card, "weaknesses"):
            if isinstance(w, dict) and isinstance(w.get("type"), str):
                first.setdefault((i, w["type"]), w.get("value"))
    assert first and {(r[0], r[1]): r[2] for r in jobs.card_weaknesses(spark, small_dir).collect()} == first
    found = jobs.type_dictionary(spark, small_dir).collect()
    assert sorted(r.type_name for r in found) == sorted(types | {t for _, t in first})
    assert len({r.type_id for r in found}) == len(found)


def test_predecessors_and_images(spark, small_dir):
    files = rows(small_dir, "card_files")
    outcomes, *_ = BF.catalog_load(files)
    first = {}
    for batch, name, body in BF.listed_files(files):
        if outcomes[batch, name][0] == "loaded":
            for card in BF.card_list(BF.parse(body))[1]:
                first.setdefault(BF.text(card["id"]), card)
    images = {i: card.get("images") or {} for i, card in first.items()}
    want = {i: (card.get("evolvesFrom"), images[i].get("small"), images[i].get("large")) for i, card in first.items()}
    assert {r[0]: tuple(r)[1:] for r in jobs.card_extras(spark, small_dir).collect()} == want
    assert {r[0]: r[1] for r in jobs.is_evolution(spark, small_dir).collect()} == {i: bool(w[0]) for i, w in want.items()}


def test_enriched_sets(spark, small_dir, model):
    def date(text):
        for form in ("%Y/%m/%d", "%Y-%m-%d"):
            try:
                return datetime.strptime(text or "", form).date()
            except ValueError:
                pass

    latest = {}
    for r in sorted(rows(small_dir, "set_manifest"), key=lambda r: (r["updated_at"], [-ord(c) for c in r["name"] or ""])):
        latest[r["set_id"]] = r
    for r in jobs.set_enrich(spark, small_dir).collect():
        m = latest.get(r.set_id, {})
        shown = r.set_id.replace("-", " ")
        assert tuple(r)[1:] == (m.get("name") or shown[:1].upper() + shown[1:].lower(), m.get("series") or "Unknown Series",
                                m.get("printed_total"), m.get("total"), date(m.get("release_date")))
    years = {r.set_id: r.release_year for r in jobs.release_year(spark, small_dir).collect()}
    assert years == {i: (d := date(latest.get(i, {}).get("release_date"))) and d.year for i in model[2]}


def test_counts_and_members(spark, small_dir, model):
    cards, artists, sets, prices = model
    rarities = Counter(c["rarity"] for c in cards.values())
    assert dict(tuple(r) for r in jobs.distinct_members(spark, small_dir).collect()) == rarities
    assert {tuple(r) for r in jobs.rarity_not_null(spark, small_dir).collect()} == {
        (i, c["rarity"]) for i, c in cards.items() if c["rarity"] is not None}
    assert dict(tuple(r) for r in jobs.row_counts(spark, small_dir).collect()) == {
        "fact_rows": len(cards), "cards_read": len(cards), "cards_priced": len(prices)}
    assert {tuple(r) for r in jobs.card_key_scan(spark, small_dir).collect()} == {
        (i, c["set_id"], c["name"]) for i, c in cards.items()}
    held = Counter(c["artist_name"] for c in cards.values())
    assert {r.artist_name: r.cards for r in jobs.dim_artists_append(spark, small_dir).collect()} == {
        name: held[name] for name in artists}


def test_members_and_stamps_by_run(spark, small_dir, model):
    files = rows(small_dir, "card_files")
    added, seen = set(), set()
    for batch in sorted({f["batch_no"] for f in files}):
        _, cards, _, sets = BF.catalog_load([f for f in files if f["batch_no"] <= batch])
        now = {("sets", i) for i in sets} | {("rarity", c["rarity"]) for c in cards.values() if c["rarity"] is not None}
        added |= {(batch, *member) for member in now - seen}
        seen |= now
    assert {tuple(r) for r in jobs.new_members(spark, small_dir).collect()} == added
    stamps = {(r[0], r[1]): r[2] for r in jobs.column_defaults(spark, small_dir).collect()}
    assert {k[1]: b for k, b in stamps.items() if k[0] == "silver_artists"} == model[1]
    assert {k[1]: b for k, b in stamps.items() if k[0] == "silver_sets"} == model[2]
    assert {k[1] for k in stamps if k[0] == "silver_cards"} == set(model[0])


def test_references_without_parents(spark, small_dir, model):
    lines = {(r["feed_file"], r["line_no"]): r["card_id"] for r in rows(small_dir, "price_feed")}
    listed = {r["set_id"] for r in rows(small_dir, "set_manifest")}
    want = {("price_feed", i, n) for i, n in Counter(lines.values()).items() if i is not None and i not in model[0]}
    want |= {("set_fetches", i, n) for i, n in Counter(r["set_id"] for r in rows(small_dir, "set_fetches")).items()
             if i not in listed}
    assert want and {tuple(r) for r in jobs.foreign_keys(spark, small_dir).collect()} == want


def test_landing_keeps_earlier_documents(spark, small_dir, tmp_path):
    folder = str(tmp_path / "bronze")
    first, again = (jobs.bronze_land(spark, small_dir, folder).collect() for _ in range(2))
    assert sorted(first) == sorted(again)


def test_sets_with_spaces_land_once(spark, tmp_path):
    # Made-up set and card, under a name that file listings write in another form.
    now, body = datetime(2026, 1, 1), '[{"id": "a", "name": "x"}]'
    tables = {
        "set_manifest": ([("new set+é%", None, None, None, None, None, None, now)],
                         "set_id string, name string, series string, printed_total int, total int, release_date string, "
                         "code string, updated_at timestamp"),
        "set_fetches": ([(1, "new set+é%", 200, body, now)],
                        "fetch_id long, set_id string, status int, body string, fetched_at timestamp"),
        "card_files": ([], "batch_no int, file_name string, body string, modified_at timestamp"),
        "price_feed": ([], "feed_file string, line_no long, card_id string, set_id string, market_price_usd string, "
                           "landed_at timestamp"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    states = [jobs.bronze_landing(spark, str(tmp_path), f"{tmp_path}/cards").first().state for _ in range(2)]
    assert states == ["landed_now", "landed"]
    facts = jobs.catalog_end_to_end(spark, str(tmp_path), f"{tmp_path}/cards").collect()
    assert [(r.card_id, r.set_id) for r in facts] == [("a", "new set+é%")]
