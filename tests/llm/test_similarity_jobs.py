"""Near-duplicate, decontamination and vector jobs against comparisons of all pairs."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardloom.llm import components, decontamination, minhash, vector_links


def reachable(ids, links) -> dict:
    """The lowest id that each id reaches, by repeated passes over all links."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            if (low[a], low[b]) != (least, least):
                low[a] = low[b] = least
                changed = True
    return low


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(k, k + 1) for k in range(1000, 1060)] + [(5, 5)]
    df = spark.createDataFrame([*links, (None, 7)], "a long, b long")
    found = {row.id: row.component for row in components.connected_components(df).collect()}
    nodes = {i for a, b in links if a != b for i in (a, b)}
    assert found == reachable(nodes, [(a, b) for a, b in links if a != b])


def shingle_set(text: str | None, length: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize("length", [4, 5])
def test_near_duplicates_equal_all_pairs(spark, length):
    rng = random.Random(length)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", "  \n", "One word", "one WORD", "word", "É é", "é é"]
    for size, copies, edits in ((150, 120, 12), (60, 40, 3), (12, 20, 1)):
        base = rng.choices(vocabulary, k=size)
        for _ in range(copies):  # a group in which only some pairs are similar enough
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [" ".join(rng.choices(vocabulary, k=40)) for _ in range(50)]
    sets = {i: shingle_set(text, length) for i, text in enumerate(texts)}
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    low = reachable(sets, links)
    df = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, id int")
    rows = minhash.near_duplicates(df.repartition(3), length=length).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), low[i], low[i] == i) for i in sets]


def test_near_duplicates_of_nothing(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 64)  # several pivots and divided cells
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(size=16) * (0.05 + 0.04 * (k % 7))).tolist() for k in range(400)]
    vectors += [[0.0] * 16, None, [None] + [1.0] * 15, [math.nan] * 16, [math.inf] * 16, [1e-200] * 16, [1e200] * 16]
    vectors += vectors[:3] * 5 + [[2 * x for x in vectors[3]]]
    sound = {i: np.array(v) / np.abs(v).max() for i, v in enumerate(vectors)
             if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in sound.items()}
    links = [(a, b) for a in unit for b in unit if b < a and unit[a] @ unit[b] >= 0.9]
    low, degree = reachable(range(len(vectors)), links), dict.fromkeys(range(len(vectors)), 0)
    for link in links:
        for i in link:
            degree[i] += 1
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = vector_links.near_duplicates(df).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in rows) == [
        (i, degree[i], low[i], low[i] == i) for i in range(len(vectors))]


def test_vector_links_of_nothing(spark):
    assert vector_links.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def test_benchmark_items_are_found_in_documents(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(900)]

    def text(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    items = [text(30) for _ in range(20)] + ["Two words", None, "", "..."]
    near = items[1].split()
    near[1] = "changed"
    docs = {
        1: f"{text(50)} {items[0].upper()}! {text(50)}", 2: f"{text(9)} {' '.join(near)}", 3: text(200),
        4: " ".join(items[2].split()[:12]) + " " + text(40), 5: None, 6: "", 7: items[5], 8: "two, words.",
        9: f"{text(2000)} {items[0]} {items[6]}", 10: f"{text(40)} Two words {text(40)}",
    }
    df = spark.createDataFrame([*docs.items(), (None, items[0]), (7, items[5])], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.find_benchmark_items(df, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(1, 0), (2, 1), (7, 5), (8, 20), (9, 0), (9, 6), (10, 20)]
    assert {r.doc_id: r.first_word for r in rows if r.doc_id in (1, 10)} == {1: 50, 10: 40}
    assert all(r.similarity == 1 for r in rows if r.doc_id != 2)
    assert decontamination.find_benchmark_items(df.limit(0), benchmark).isEmpty()
    assert decontamination.find_benchmark_items(df, benchmark.limit(0)).isEmpty()


def weighted_similarity(a: list[str], b: list[str]) -> float:
    a, b = (Counter(tuple(x[i:i + 5]) for i in range(max(1, len(x) - 4))) for x in (a, b))
    return (a & b).total() / (a | b).total()


def test_changed_items_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [rng.choices(vocabulary, k=rng.randint(25, 60)) for _ in range(60)]
    docs = []
    for k in range(600):
        words, changed = list(items[k % 60]), rng.randint(0, 8)
        if k % 2:  # a changed end leaves most shingles whole
            words[:changed] = rng.choices(vocabulary, k=changed)
        else:
            words[9] = rng.choice(vocabulary)
        docs.append(rng.choices(vocabulary, k=20) + words + rng.choices(vocabulary, k=20))
    expected = {
        (d, i) for d, doc in enumerate(docs) for i in [d % 60]
        if max(weighted_similarity(doc[s:s + len(items[i])], items[i]) for s in range(len(doc))) >= 0.8}
    df = spark.createDataFrame([(d, " ".join(doc)) for d, doc in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(df, benchmark).collect()}
    assert found <= expected and len(expected) > 200
    assert len(found) >= 0.998 * len(expected)


def test_blocks_find_all_fingerprints_within_the_radius(spark):
    rng = random.Random(8)
    pairs = []
    for k in range(2000):
        print_ = rng.getrandbits(64)
        near = print_
        for bit in rng.sample(range(64), k % (decontamination.RADIUS + 1)):
            near ^= 1 << bit
        pairs.append(tuple(x - (x >> 63 << 64) for x in (print_, near)))
    met = F.arrays_overlap(F.array(*decontamination._blocks(F.col("a"))), decontamination._variants(F.col("b")))
    assert spark.createDataFrame(pairs, "a long, b long").where(~met).isEmpty()
