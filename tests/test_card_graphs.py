"""Evolution families, document profiles and knockouts against plain models."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute_force as BF
from cardloom import reports
from cardloom.plans import evolution, knockouts


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def files(data_dir):
    return pq.read_table(f"{data_dir}/card_files.parquet").to_pylist()


@pytest.fixture(scope="module")
def loaded(files):
    """(silver cards, first document of each card, last document of each card)."""
    outcomes, cards, *_ = BF.catalog_load(files)
    first, last = {}, {}
    for batch, name, body in BF.listed_files(files):
        if outcomes[batch, name][0] == "loaded":
            for card in BF.card_list(BF.parse(body))[1]:
                first.setdefault(BF.text(card["id"]), card)
                last[BF.text(card["id"])] = card
    return cards, first, last


def plain_families(pairs):
    """{name: (cards, stage, family)} of (name, predecessor) pairs."""
    pairs = [(n, p if p not in ("", "Unknown Card") else None) for n, p in pairs if n not in ("", "Unknown Card")]
    count, before, near = Counter(n for n, _ in pairs), defaultdict(set), defaultdict(set)
    for name, old in pairs:
        if old is not None:
            before[name].add(old)
            near[name].add(old)
            near[old].add(name)
    names = {*count, *near}
    stage = {n: 0 for n in names if not before[n]}
    while more := {n: 1 + min(stage[p] for p in before[n] if p in stage) for n in names - stage.keys()
                   if before[n] & stage.keys()}:
        stage |= more
    family = {}
    for name in sorted(names):
        todo = [] if name in family else [name]
        while todo:
            if (n := todo.pop()) not in family:
                family[n] = name
                todo += near[n]
    return {n: (count[n], stage.get(n), family[n]) for n in names}


def test_families(spark, data_dir, loaded):
    cards, first, _ = loaded
    found = {r.name: (r.cards, r.stage, r.family) for r in reports.evolution_families(spark, data_dir).collect()}
    assert found == plain_families([(c["name"], BF.text(first[i].get("evolvesFrom"))) for i, c in cards.items()])


def test_circles_chains_and_missing_names(spark, tmp_path):
    pairs = [("a", "b"), ("b", "a"), ("c", "c"), ("d", "c"), ("d", "e"), ("x", ""), ("", "x"), ("y", "Unknown Card"),
             *((f"n{i}", f"n{i + 1}") for i in range(9)), ("n0", "n7"), ("z", None), ("z", "y"), ("z", "y")]
    cards = spark.createDataFrame(pairs, "name string, evolves_from string")
    found = evolution.evolution_families(cards, str(tmp_path / "run")).collect()
    assert {r.name: (r.cards, r.stage, r.family) for r in found} == plain_families(pairs)


def nodes(value, path="$"):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number")
    for key, inner in value.items() if isinstance(value, dict) else ():
        yield from nodes(inner, f"{path}.{key}")
    for inner in value if isinstance(value, list) else ():
        yield from nodes(inner, f"{path}[]")


def test_schema_profile(spark, data_dir, files):
    held, times, since = Counter(), Counter(), {}
    for batch, _, body in BF.listed_files(files):
        doc = BF.parse(body)
        for card in (None if doc is BF._ABSENT else BF.card_list(doc)[1]) or []:
            kinds = Counter(nodes(card))
            held.update((batch, *k) for k in kinds)
            times.update({(batch, *k): n for k, n in kinds.items()})
    for batch, *kind in sorted(held):
        since.setdefault(tuple(kind), batch)
    found = {(r.batch_no, r.path, r.json_type): (r.cards, r.occurrences, r.is_new)
             for r in reports.card_schema_profile(spark, data_dir).collect()}
    assert found == {k: (n, times[k], since[k[1:]] == k[0]) for k, n in held.items()}


def plain_counters(attackers, defenders):
    """attackers: (id, damage, types, price); defenders: (id, hp, {type: value})."""
    found = {}
    for card, hp, weak in defenders:
        winners = []
        for other, damage, types, price in attackers:
            best = damage
            for kind in types & weak.keys():
                if m := re.fullmatch(r"([×+])([0-9]+)", weak[kind] or ""):
                    best = max(best, damage * int(m[2]) if m[1] == "×" else damage + int(m[2]))
            if best >= hp:
                winners.append((damage < hp, price, other))
        cheapest = min(((p, i) for _, p, i in winners if p is not None and p > 0), default=(None, None))
        found[card] = (len(winners), sum(w[0] for w in winners), *cheapest[::-1])
    return found


def test_knockouts(spark, data_dir, files, loaded):
    cards, _, last = loaded
    prices = BF.price_load(pq.read_table(f"{data_dir}/price_feed.parquet").to_pylist(), cards)

    def items(card, key):
        return card[key] if isinstance(card.get(key), list) else []

    attackers, defenders = [], []
    for i, card in last.items():
        hits = [re.search("[0-9]+", BF.text(a.get("damage")) or "") for a in items(card, "attacks")
                if isinstance(a, dict) and a.get("name") is not None]
        hits = [int(m[0]) for m in hits if m and int(m[0]) < 2**31]
        if hits:
            attackers.append((i, max(hits), {t for t in items(card, "types") if isinstance(t, str)}, prices.get(i)))
        weak = {}
        for w in items(card, "weaknesses"):
            if isinstance(w, dict) and isinstance(w.get("type"), str):
                weak.setdefault(w["type"], BF.text(w.get("value")))
        if cards[i]["hp"] is not None:
            defenders.append((i, cards[i]["hp"], weak))
    found = {r[0]: tuple(r)[1:] for r in reports.knockout_counters(spark, data_dir).collect()}
    sample = defenders[:300]
    assert found.keys() == {d[0] for d in defenders}
    assert {d[0]: found[d[0]] for d in sample} == plain_counters(attackers, sample)


def test_odd_weaknesses(spark):
    attackers = [("a", 50, {"Fire", "Water"}, 3), ("b", 100, set(), None), ("c", 0, {"Fire"}, 0), ("d", 30, {"Water"}, 3)]
    values = ["×2", "+50", "×0", "x2", "×2\n", "+99999999999999999999", "-20", "×٢", "×002", None]
    defenders = [(f"{hp} {v}", hp, {"Fire": v, "Water": "+20"}) for v in values for hp in (0, 50, 61, 100, 101)]
    found = knockouts.knockout_counters(
        spark.createDataFrame([(i, d, p) for i, d, _, p in attackers], "card_id string, damage int, market_price int"),
        spark.createDataFrame([(i, t) for i, _, types, _ in attackers for t in types], "card_id string, type_name string"),
        spark.createDataFrame([(i, hp) for i, hp, _ in defenders], "card_id string, hp int"),
        spark.createDataFrame([(i, *w) for i, _, weak in defenders for w in weak.items()],
                              "card_id string, type_name string, value string")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain_counters(attackers, defenders)
