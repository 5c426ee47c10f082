"""Phrase counts and scores against a plain count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cardloom.llm import collocations


def plain_phrases(rows, least):
    """Per language: occurrences of all phrases and the number of words."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return {lang: {p: n for p, n in found.items() if n >= least} for lang, found in counts.items()}, totals


def plain_ranking(counts, total, best):
    scored = []
    for phrase, a in counts.items():
        longer = (q for q, n in counts.items() if len(q) > len(phrase) and n >= a and any(
            q[i:i + len(phrase)] == phrase for i in range(len(q))))
        if len(phrase) > 1 and not any(longer):
            cuts = [(1000 * a * total // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
    return [(rank, phrase.decode(), -a, left, right, total, -score)
            for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    common = ["New York City", "é ÉTÉ", "out of the", "a a a a a a a", "x\x85y z\x1cw", "end. of", "tab\tbed, and"]
    rows = [(i, " ".join(rng.choice([*common, f"w{int(rng.paretovariate(0.6)) % 400}"]) for _ in range(60)),
             rng.choice(["en", "en", "fr", None])) for i in range(300)]
    return [*rows, *rows[:20], (900, None, "en"), (901, "", None), (902, " \n.,", "fr"), (903, "lone", "de"),
            (904, "the same passage " * 2000, "en")]


@pytest.mark.parametrize("subtree, batch", [(1_500_000, 1_000_000), (500, 3000)])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, subtree, batch):
    monkeypatch.setattr(collocations, "SUBTREE_PLACES", subtree)
    monkeypatch.setattr(collocations, "BATCH_WORDS", batch)
    monkeypatch.setattr(collocations, "RANKED_ROWS", 50)
    documents = spark.createDataFrame(rows, "phrase long, text string, lang string").repartition(3)
    counts, totals = plain_phrases(rows, 20)
    phrases, words = collocations.count_phrases(documents, least=20)
    assert {(r.lang, tuple(r.phrase.split(" "))): r.n for r in phrases.collect()} == {
        (lang, p): n for lang, found in counts.items() for p, n in found.items()}
    assert {r.lang: r.total for r in words.collect()} == totals
    best = collocations.best_phrases(collocations.score_phrases(phrases, words), 25).collect()
    for lang in ("en", "fr", "und", "de"):
        found = sorted((r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in best if r.lang == lang)
        assert found == plain_ranking(counts[lang], totals[lang], 25)


def test_no_phrases_without_texts(spark):
    documents = spark.createDataFrame([], "text string, lang string")
    phrases, totals = collocations.count_phrases(documents)
    assert collocations.best_phrases(collocations.score_phrases(phrases, totals), 5).isEmpty()


@pytest.mark.parametrize("distinct", [3, 70_000, 2**31 - 1])
def test_windows_are_ordered_by_their_words(distinct):
    rng = np.random.default_rng(1)
    rows = np.where(rng.random((5, 2000)) < 0.7, rng.integers(0, 3, (5, 2000)), rng.integers(0, distinct, (5, 2000)))
    rows = rows.astype(np.int32)
    assert (rows[:, collocations._order(rows, distinct)] == rows[:, np.lexsort(rows[::-1])]).all()
    assert len(collocations._order(rows[:, :0], distinct)) == 0
