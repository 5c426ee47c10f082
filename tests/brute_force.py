"""A row-at-a-time model of the card and price loads, written straight from the
load rules, used only to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_ABSENT = object()


def _no_constants(name):
    raise ValueError(name)


def parse(body: str):
    try:
        return json.loads(body, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return _ABSENT


def listed_files(rows):
    """rows: dicts with batch_no, file_name, body."""
    seen = {}
    for r in rows:
        name, body = r["file_name"], r["body"]
        if not name.endswith(".json") or name[:1] in ("_", "."):
            continue
        if body is None or not re.search(r"\S", body):
            continue
        seen.setdefault((r["batch_no"], name), body)
    return [(b, n, seen[(b, n)]) for (b, n) in sorted(seen, key=lambda k: (k[0], k[1]))]


def card_list(doc):
    """(kind, cards)."""
    if isinstance(doc, list):
        return "array", doc
    if isinstance(doc, dict):
        if "data" not in doc:
            return "no_data", []
        if isinstance(doc["data"], list):
            return "envelope", doc["data"]
    return "skipped", None


def text(v):
    if v is _ABSENT or v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


_INT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")


def hp(v):
    """(value, overflow)."""
    if v is _ABSENT or v is None:
        return None, False
    if isinstance(v, bool):
        return (1 if v else None), False
    if isinstance(v, str):
        m = _INT.match(v)
        if not m:
            return None, False
        n = int(m.group(1))
    elif isinstance(v, (int, float)):
        if v == 0:
            return None, False
        n = int(v)
    else:
        return None, False
    if -(2**31) <= n < 2**31:
        return n, False
    return None, True


def project(card):
    def g(k):
        return card.get(k, _ABSENT)

    name = g("name")
    rarity = g("rarity")
    artist = text(g("artist"))
    h, over = hp(g("hp"))
    return {
        "card_id": text(g("id")),
        "name": "Unknown Card" if name is _ABSENT else text(name),
        "supertype": text(g("supertype")),
        "hp": h,
        "hp_overflow": over,
        "rarity": "Unknown" if rarity is _ABSENT else text(rarity),
        "artist_name": artist if artist else "Unknown",
        "flavor_text": text(g("flavorText")),
    }


def reasons(rec):
    out = set()
    if rec["card_id"] is None:
        out.add("id_missing")
    if rec["name"] is None:
        out.add("name_null")
    if rec["hp"] is not None and rec["hp"] < 0:
        out.add("hp_negative")
    if rec["hp_overflow"]:
        out.add("hp_overflow")
    for k, n in (("card_id", 50), ("supertype", 50), ("rarity", 50), ("name", 255), ("artist_name", 255)):
        if rec[k] is not None and len(rec[k]) > n:
            out.add("too_long")
    return out


def catalog_load(rows):
    """Returns (outcomes, cards, artists, sets)."""
    outcomes, accepted = {}, []
    for b, name, body in listed_files(rows):
        set_id = name.replace(".json", "")
        doc = parse(body)
        if doc is _ABSENT:
            outcomes[(b, name)] = ("rejected", ["malformed"])
            continue
        kind, cards = card_list(doc)
        if kind == "skipped":
            outcomes[(b, name)] = ("skipped", [])
            continue
        why, recs = set(), []
        if len(set_id) > 50:
            why.add("too_long")
        for pos, c in enumerate(cards):
            if not isinstance(c, dict):
                why.add("not_object")
                continue
            rec = project(c)
            why |= reasons(rec)
            recs.append(rec)
        if why:
            outcomes[(b, name)] = ("rejected", sorted(why))
            continue
        outcomes[(b, name)] = ("loaded", [])
        accepted.append((b, name, set_id, recs))
    cards, artists, sets = {}, {}, {}
    for b, name, set_id, recs in accepted:
        sets.setdefault(set_id, b)
        for rec in recs:
            artists.setdefault(rec["artist_name"], b)
            cur = cards.get(rec["card_id"])
            if cur is None:
                cards[rec["card_id"]] = dict(rec, set_id=set_id, versions=1)
            else:
                cur.update(name=rec["name"], hp=rec["hp"], rarity=rec["rarity"])
                cur["versions"] += 1
    return outcomes, cards, artists, sets


def price(text_value):
    if text_value is None:
        return None
    m = re.match(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$", text_value)
    if not m:
        return None
    try:
        d = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10**8) else None


def price_load(feed_rows, card_ids):
    """feed_rows: dicts with feed_file, line_no, card_id, market_price_usd, landed_at."""
    lines = {}
    for r in feed_rows:
        lines.setdefault((r["feed_file"], r["line_no"]), r)
    files = {}
    for r in lines.values():
        files.setdefault(r["feed_file"], []).append(r)
    prices = {}
    order = sorted(files, key=lambda f: (files[f][0]["landed_at"], f))
    for f in order:
        rows = sorted(files[f], key=lambda r: r["line_no"])
        if any(price(r["market_price_usd"]) is None for r in rows):
            continue
        for r in rows:
            if r["card_id"] in card_ids:
                prices[r["card_id"]] = price(r["market_price_usd"])
    return prices
