"""Published documents against plain nesting, and loaded again."""

import json

import pyarrow.parquet as pq
import pytest

import brute_force as BF
from cardloom import jobs, reports


def items(value, key):
    return value[key] if isinstance(value, dict) and isinstance(value.get(key), list) else []


def texts(values):
    return sorted(v for v in values if isinstance(v, str))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_published_documents(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    files = pq.read_table(f"{data_dir}/card_files.parquet").to_pylist()
    outcomes, cards, _, sets = BF.catalog_load(files)
    prices = BF.price_load(pq.read_table(f"{data_dir}/price_feed.parquet").to_pylist(), cards)
    last = {BF.text(card["id"]): card for batch, name, body in BF.listed_files(files)
            if outcomes[batch, name][0] == "loaded" for card in BF.card_list(BF.parse(body))[1]}
    names = {r.set_id: r.name for r in jobs.set_enrich(spark, data_dir).collect()}

    published = tmp_path / "published"
    found = {r.card_id: r for r in reports.catalog_publish(spark, data_dir, str(published)).collect()}
    assert found.keys() == cards.keys()
    for i, card in last.items():
        r, weak = found[i], {}
        for w in items(card, "weaknesses"):
            if isinstance(w, dict) and isinstance(w.get("type"), str):
                weak.setdefault(w["type"], BF.text(w.get("value")))
        assert (r.set_id, r.set_name, r.market_price) == (cards[i]["set_id"], names[cards[i]["set_id"]], prices.get(i))
        assert r.types == sorted({*texts(items(card, "types"))})
        assert [tuple(w) for w in r.weaknesses] == sorted(weak.items())
        assert [(a.name, a.cost, a.damage, a.text) for a in r.attacks] == [
            (BF.text(a["name"]), texts(items(a, "cost")), BF.text(a.get("damage")), BF.text(a.get("text")))
            for a in items(card, "attacks") if isinstance(a, dict) and a.get("name") is not None]

    documents = {p.name.removesuffix(".json"): json.loads(p.read_text(encoding="utf-8")) for p in published.glob("*.json")}
    assert documents.keys() == sets.keys()
    assert {s: [c["id"] for c in d["data"]] for s, d in documents.items()} == {
        s: sorted(i for i, c in cards.items() if c["set_id"] == s) for s in sets}
    fields = ("name", "supertype", "hp", "rarity", "artist_name", "set_id", "flavor_text")
    again = reports.folder_catalog(spark, str(published), str(tmp_path / "no prices")).collect()
    assert {r.card_id: [r[f] for f in fields] for r in again} == {i: [c[f] for f in fields] for i, c in cards.items()}
