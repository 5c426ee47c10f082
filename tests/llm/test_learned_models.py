"""Language identification and language-model scores, and the pipeline over a stored table."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from cardloom.llm import language_id, language_model, queries


def test_languages_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang", "text")
    found = queries.document_languages(spark, tables).join(truth, "doc_id").where("held_out and lang is not null")
    known = found.where("lang_pred <> 'und'")
    right = known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    assert found.where("score < 0 or score > 1").isEmpty()


def test_language_of_texts_without_letters(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "le chat et le chien", "en" if i % 2 else "fr")
            for i in range(60)] + [(60, None, "en"), (61, "", None), (62, "12 34", "fr"), (63, "le chien", None),
            (64, "10 m² x²", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(df)
    found = {r.doc_id: (r.p.language, r.p.accepted) for r in df.select(
        "doc_id", language_id.predict(F.col("text"), model).alias("p")).collect()}
    assert found[60] == found[61] == found[62] == ("und", False)
    assert (found[0][0], found[1][0], found[63][0]) == ("fr", "en", "fr") and found[64][0] != "und"
    assert language_id.fit(df.where("lang is null")) is None
    assert df.select(language_id.predict(F.col("text"), None)["language"]).distinct().first()[0] == "und"


def test_scores_and_exact_base(spark):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7)) % 3000}" for _ in range(20_000)]
    texts = [" ".join(words[k:k + 40]) for k in range(0, len(words), 40)] + [None, "", "NEVER seen before"]
    shuffled = " ".join(rng.sample(texts[0].split(), 40))
    rows = [*enumerate(texts), (len(texts), shuffled), (0, texts[0])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    counts = Counter()
    for i, text in rows:
        if i % 7 != 2:
            counts.update([*(text or "").lower().split(), None])
    total = sum(counts.values())
    found = language_model.score_texts(documents, F.col("doc_id") % 7 != 2).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in rows)
    for row in found:
        tokens = [*(dict(rows)[row.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert row.score < 0


def test_rare_words_and_pairs_count_in_any_number_of_segments(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_BYTES", 20_000)
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 10**7}" for _ in range(40)) for _ in range(500)]
    tokens = [[*text.split(), None] for text in texts]
    single = Counter(token for text in tokens for token in text)
    joint = Counter(pair for text in tokens for pair in zip([None, *text], text))

    def level_count(n: int) -> float:
        return n if n < 2 else 0.75 * 2 ** n.bit_length()

    def expected(text: list) -> float:
        unseen = sum(single.values()) + len(single) + 1
        return sum(math.log10(0.1 * min(1, level_count(joint[a, b]) / level_count(single[a]))
                              + 0.9 * (level_count(single[b]) + 1) / unseen) for a, b in zip([None, *text], text))

    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in language_model.score_texts(documents, F.lit(True)).collect():
        assert math.isclose(row.score, expected(tokens[row.doc_id]), rel_tol=0.03)


def test_pipeline_keeps_clean_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.run(spark, small_dir)
    assert kept.columns == [*documents.columns, "token_ids", "restored"]
    assert 0 < kept.count() < documents.count()
    assert kept.join(documents, "doc_id", "left_anti").isEmpty()


def test_pipeline_with_odd_rows(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert 0 < corpus_pipeline.run(spark, odd_dir).count() <= documents.count()


def test_every_stage_takes_effect(spark, data_root, tmp_path):
    """Made-up rows among real documents: copies, a benchmark item and an address."""
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("lang = 'en'")
    benchmark = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    leak = benchmark.select("text").first().text
    prose = [row.text for row in documents.where("length(text) between 300 and 2000").orderBy("doc_id").limit(3).collect()]
    planted = [
        (None, prose[0] + " first tail", "a"), (None, prose[0] + " first tail", "b"),  # copies without an id
        (7, f"{prose[1]} {leak}", "leak"), (7, f"{prose[2]} Write to jane.roe@example.org soon.", "mail"),
        (8, None, "null"), (9, "", "empty"),
    ]
    spark.createDataFrame(planted, "doc_id long, text string, token_ids string").withColumn(
        "lang", F.lit(None).cast("string")).unionByName(documents.limit(200).select(
            (F.col("doc_id") + 100).alias("doc_id"), "text", "lang").where(~F.col("text").isin(prose)),
            allowMissingColumns=True).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).where("token_ids is not null").collect()
    kept = {row.token_ids: row for row in rows}
    assert len(kept) == 2 and "mail" in kept and kept.keys() & {"a", "b"}
    assert "[email]" in kept["mail"].text and "jane.roe" not in kept["mail"].text
    assert len(kept["mail"].token_ids_) > 10 and kept["mail"].restored is not None


def test_rare_languages_are_learned(spark):
    """Made-up words: one language has a thousandth of the rows."""
    rows = [("xx", f"abba cadda baca {i}") for i in range(9990)] + [("yy", f"zuzy wyzu vuwy {i}") for i in range(10)]
    model = language_id.fit(spark.createDataFrame(rows, "lang string, text string"), sample_rows=500)
    assert model.languages == ["xx", "yy"]
