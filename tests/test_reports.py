"""Histories, replays and audits against plain models over the landed tables."""

import json
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

import pyarrow.parquet as pq
import pytest

import brute_force as BF
from cardloom import reports
from cardloom.plans.audits import same_spelling


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def catalog(data_dir):
    return BF.catalog_load(rows(data_dir, "card_files"))


@pytest.fixture(scope="module")
def feeds(data_dir):
    """Accepted feed files as (landed_at, name, lines), in the order in which they apply."""
    lines = {(r["feed_file"], r["line_no"]): r for r in rows(data_dir, "price_feed")}
    files = [[*group] for _, group in groupby(sorted(lines.values(), key=lambda r: (r["feed_file"], r["line_no"])),
                                              key=lambda r: r["feed_file"])]
    return sorted(((file[0]["landed_at"], file[0]["feed_file"], [(r["line_no"], r["card_id"], BF.price(
        r["market_price_usd"])) for r in file]) for file in files if all(
            BF.price(r["market_price_usd"]) is not None for r in file)), key=lambda f: f[:2])


@pytest.fixture(scope="module")
def history(catalog, feeds):
    """Per card, (moment, price) at each change."""
    known, changes = catalog[1], defaultdict(list)
    for moment, files in groupby(feeds, key=lambda f: f[0]):
        last = {card: price for *_, lines in files for _, card, price in lines if card in known}
        for card, price in last.items():
            if not changes[card] or changes[card][-1][1] != price:
                changes[card].append((moment, price))
    return changes


def test_price_history(spark, data_dir, history):
    found = {(r.card_id, r.valid_from): (r.market_price, r.valid_to)
             for r in reports.card_price_history(spark, data_dir).collect()}
    expected = {(card, since): (price, until) for card, changes in history.items()
                for (since, price), until in zip(changes, [*(at for at, _ in changes[1:]), None])}
    assert {k: (p, t and t.replace(tzinfo=None)) for k, (p, t) in found.items()} == {
        (c, s.replace(tzinfo=None)): (p, t and t.replace(tzinfo=None)) for (c, s), (p, t) in expected.items()}


def test_set_values(spark, data_dir, catalog, feeds, history):
    def month(at):
        return at.year * 12 + at.month - 1

    values = defaultdict(list)
    for card, changes in history.items():
        values[catalog[1][card]["set_id"]].append(changes)
    expected = {}
    for set_id, cards in values.items():
        for m in range(min(month(c[0][0]) for c in cards), month(max(f[0] for f in feeds)) + 1):
            prices = [[p for at, p in changes if month(at) <= m][-1:] for changes in cards]
            expected[set_id, m] = (sum(map(len, prices)), sum((p[0] for p in prices if p), Decimal(0)))
    found = {(r.set_id, month(r.month)): (r.priced_cards, r.total_value)
             for r in reports.set_value_by_month(spark, data_dir).collect()}
    assert found == expected and (expected or not history)


def test_outliers(spark, data_dir, catalog, feeds):
    lines = defaultdict(list)
    for _, name, file in feeds:
        for line_no, card, price in file:
            if card in catalog[1]:
                lines[card].append((name, line_no, price))
    expected = set()
    for card, named in lines.items():
        median = sorted(price for *_, price in named)[(len(named) - 1) // 2]
        expected |= {(name, n, card, price, median, (name, n) == named[-1][:2]) for name, n, price in named
                     if 2 * abs(price - median) > abs(median)}
    assert expected or not feeds
    assert {tuple(r) for r in reports.price_outliers(spark, data_dir).collect()} == expected


def test_replay(spark, data_dir, catalog):
    files = rows(data_dir, "card_files")
    outcomes, *_ = catalog
    by_feed = defaultdict(dict)
    for r in rows(data_dir, "price_feed"):
        by_feed[r["feed_file"]][r["line_no"]] = r
    events = [(max(f["modified_at"] for f in files if f["batch_no"] <= b), 0, b, None) for b in {f["batch_no"] for f in files}]
    events += [(max(r["landed_at"] for r in lines.values()), 1, name, lines) for name, lines in by_feed.items()]
    cards, listed = {}, BF.listed_files(files)
    for at, kind, name, lines in sorted(events, key=lambda e: e[:3]):
        if kind == 0:
            for batch, file, body in listed:
                if batch == name and outcomes[batch, file][0] == "loaded":
                    for record in map(BF.project, BF.card_list(BF.parse(body))[1]):
                        card = cards.setdefault(record["card_id"], {"price": None, "at": None})
                        card.update(name=record["name"], hp=record["hp"], rarity=record["rarity"], batch=batch)
        elif all(BF.price(r["market_price_usd"]) is not None for r in lines.values()):
            for _, r in sorted(lines.items()):
                if r["card_id"] in cards:
                    cards[r["card_id"]].update(price=BF.price(r["market_price_usd"]), at=at.replace(tzinfo=None))
    found = {r.card_id: (r.name, r.hp, r.rarity, r.last_batch, r.market_price, r.priced_at)
             for r in reports.catalog_price_replay(spark, data_dir).collect()}
    assert found == {i: tuple(c[k] for k in ("name", "hp", "rarity", "batch", "price", "at")) for i, c in cards.items()}


def silver_tables(files):
    """Every silver table as {key: other columns}, from card files read one by one."""
    outcomes, cards, artists, sets = BF.catalog_load(files)
    tables = {"silver_artists": dict.fromkeys(artists), "silver_sets": dict.fromkeys(sets),
              "silver_cards": {i: (c["name"], c["hp"], c["rarity"]) for i, c in cards.items()}}
    last = {}
    for batch, name, body in BF.listed_files(files):
        if outcomes[batch, name][0] == "loaded":
            last.update({BF.text(card["id"]): card for card in BF.card_list(BF.parse(body))[1]})

    def items(value, key):
        return value[key] if isinstance(value, dict) and isinstance(value.get(key), list) else []

    children = {name: {} for name in ("silver_types", "silver_card_types", "silver_attacks", "silver_attack_costs",
                                      "silver_card_weaknesses")}
    for i, card in last.items():
        types = [t for t in items(card, "types") if isinstance(t, str)]
        children["silver_card_types"].update(dict.fromkeys((i, t) for t in types))
        for pos, attack in enumerate(items(card, "attacks")):
            costs = [t for t in items(attack, "cost") if isinstance(t, str)]
            types += costs
            if isinstance(attack, dict) and attack.get("name") is not None:
                children["silver_attacks"][i, pos] = json.dumps([attack.get(k) for k in ("name", "damage", "text", "convertedEnergyCost")])
                children["silver_attack_costs"].update({(i, pos, t): n for t, n in Counter(costs).items()})
        for weakness in items(card, "weaknesses"):
            if isinstance(weakness, dict) and isinstance(weakness.get("type"), str):
                types.append(weakness["type"])
                children["silver_card_weaknesses"].setdefault((i, weakness["type"]), weakness.get("value"))
        children["silver_types"].update(dict.fromkeys(types))
    return tables | children


def test_table_diffs(spark, data_dir):
    files = rows(data_dir, "card_files")
    expected, before = {}, defaultdict(dict)
    for batch in sorted({f["batch_no"] for f in files}):
        after = silver_tables([f for f in files if f["batch_no"] <= batch])
        for name, table in after.items():
            old = before[name]
            same = sum(k in old and old[k] == v for k, v in table.items())
            new = len(table.keys() - old.keys())
            expected[batch, name] = (new, len(table) - new - same, same, len(old.keys() - table.keys()))
        before = after
    found = {(r.batch_no, r.table_name): (r.inserted, r.updated, r.unchanged, r.deleted)
             for r in reports.silver_table_diffs(spark, data_dir).collect()}
    assert found == expected


def test_landing_replay(spark, data_dir, tmp_path):
    listed = {r["set_id"] for r in rows(data_dir, "set_manifest")}
    landed, days = {}, {}
    for r in sorted(rows(data_dir, "set_fetches"), key=lambda r: (r["fetched_at"], r["fetch_id"])):
        day = days.setdefault(r["fetched_at"].date(), Counter())
        if r["set_id"] not in listed:
            day["unlisted"] += 1
        elif r["set_id"] in landed:
            day["already_landed"] += 1
        elif r["status"] != 200:
            day["failed"] += 1
        elif r["body"] is None or BF.parse(r["body"]) is BF._ABSENT:
            day["unreadable"] += 1
        else:
            day["landed"] += 1
            landed[r["set_id"]] = r["body"]
        day["pending"] = len(listed) - len(landed)
    folder = str(tmp_path / "cards")
    found = {r.run_date: r.asDict() for r in reports.landing_replay(spark, data_dir, folder).collect()}
    assert found.keys() == days.keys()
    for date, day in days.items():
        got = found[date]
        assert all(got[k] == day[k] for k in ("unlisted", "already_landed", "failed", "unreadable", "landed", "pending"))
        assert got["fetches"] == sum(day.values()) - day["pending"]
    files = {p.name.removesuffix(".json"): (p.read_text(), p.stat().st_mtime_ns) for p in (tmp_path / "cards").glob("*.json")}
    assert {k: text.rstrip("\n") for k, (text, _) in files.items()} == {k: f'{{"data":{v}}}' for k, v in landed.items()}
    again = reports.landing_replay(spark, data_dir, folder).collect()
    assert sum(r.landed for r in again) == 0 and {r.pending for r in again} <= {len(listed) - len(landed)}
    assert all(p.stat().st_mtime_ns == files[p.name.removesuffix(".json")][1] for p in (tmp_path / "cards").glob("*.json"))


def test_rejected_records(spark, data_dir, catalog):
    expected = {}
    for batch, name, body in BF.listed_files(rows(data_dir, "card_files")):
        doc = BF.parse(body)
        for pos, card in enumerate((None if doc is BF._ABSENT else BF.card_list(doc)[1]) or []):
            broken = BF.reasons(BF.project(card)) if isinstance(card, dict) else {"not_object"}
            if broken:
                expected[batch, name, pos] = (BF.project(card)["card_id"] if isinstance(card, dict) else None, broken)
    names = {"id_null": "id_missing", "name_null": "name_null", "hp_negative": "hp_negative", "hp_overflow": "hp_overflow",
             "not_object": "not_object"}
    found = reports.rejected_records_detail(spark, data_dir).collect()
    assert {(r.batch_no, r.file_name, r.pos): (r.card_id, {names.get(x, "too_long") for x in r.rules}) for r in found} == expected
    assert all((r.outcome, r.file_reasons) == catalog[0][r.batch_no, r.file_name] and r.rules == sorted(r.rules) for r in found)


def test_completeness(spark, data_dir, catalog):
    outcomes, cards, _, sets = catalog
    manifest = defaultdict(list)
    for r in rows(data_dir, "set_manifest"):
        manifest[r["set_id"]].append((-r["updated_at"].timestamp(), r["name"] is None, r["name"] or "", -(r["total"] or -10**9), r["total"]))
    files, loaded = defaultdict(set), Counter(c["set_id"] for c in cards.values())
    for (_, name), (outcome, _) in outcomes.items():
        files[name.replace(".json", "")].add(outcome)
    for r in reports.set_completeness(spark, data_dir).collect():
        total = min(manifest[r.set_id])[-1] if r.set_id in manifest else None
        missing = None if total is None else total - loaded[r.set_id]
        state = ("unlisted" if r.set_id not in manifest else "not_landed" if not files[r.set_id] else
                 "not_loaded" if "loaded" not in files[r.set_id] else "no_total" if total is None else
                 "complete" if missing == 0 else "short" if missing > 0 else "over")
        assert tuple(r) == (r.set_id, total, loaded[r.set_id], missing, state)
        manifest.pop(r.set_id, None)
        sets = {k for k in sets if k != r.set_id}
    assert not manifest and not sets


def test_variants(spark, data_dir, catalog):
    _, cards, artists, _ = catalog
    members = {("artist", a): 0 for a in artists}
    for card in cards.values():
        members["artist", card["artist_name"]] += 1
        if card["rarity"] is not None:
            members["rarity", card["rarity"]] = members.get(("rarity", card["rarity"]), 0) + 1
    groups = defaultdict(list)
    for (dim, member), n in members.items():
        groups[dim, " ".join(unicodedata.normalize("NFC", member.lower()).split())].append((-n, member))
    expected = {(dim, member, -n, min(group)[1]) for (dim, _), group in groups.items() if len(group) > 1 for n, member in group}
    assert expected and {tuple(r) for r in reports.member_variants(spark, data_dir).collect()} == expected


def test_spellings():
    assert same_spelling(" Renée 　 DUBOIS\t") == "renée dubois"
    assert same_spelling("Renee") != same_spelling("Renée")


def test_folders_of_files(spark, tmp_path):
    # Made-up cards and prices; one feed has its columns in another order and a quoted line break.
    cards, prices = tmp_path / "cards", tmp_path / "prices"
    assert reports.folder_catalog(spark, str(cards), str(prices)).isEmpty()
    cards.mkdir()
    assert reports.folder_catalog(spark, str(cards), str(prices)).isEmpty()
    for name in ("a b", "c+d", "é%20f"):
        (cards / f"{name}.json").write_text(json.dumps([{"id": name, "name": "x"}]), encoding="utf-8")
    found = reports.folder_catalog(spark, str(cards), str(prices)).collect()
    assert {(r.card_id, r.set_id, r.market_price) for r in found} == {(n, n, None) for n in ("a b", "c+d", "é%20f")}
    prices.mkdir()
    (prices / "1.csv").write_text("card_id,set_id,market_price_usd\na b,s,1.00\nc+d,,2.5\n")
    (prices / "2.csv").write_text('note,market_price_usd,card_id\n"one\ntwo", 3.25 ,a b\n,9,unknown\n')
    (prices / "3.csv").write_text("card_id,market_price_usd\na b,5\na b,n/a\n")
    found = reports.folder_catalog(spark, str(cards), str(prices)).collect()
    assert {r.card_id: r.market_price for r in found} == {"a b": Decimal("3.25"), "c+d": Decimal("2.50"), "é%20f": None}
