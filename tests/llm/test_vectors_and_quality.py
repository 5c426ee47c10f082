"""Eigenpairs and whitening against numpy; quality scores of held-out documents."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardloom.llm import quality, queries, whitening
from cardloom.llm.spectrum import above, leading_pairs


@pytest.mark.parametrize("spectrum", [
    [5.0, 4, 3, 2, 1, 0.5], [3.0] * 12 + [1.0] * 8, [1e6, 1e3, 1, 1e-3, 0, 0, 0], [2.0], [0.0, 0, 0],
    list(np.linspace(1, 1.001, 40)), [7.0, 7 - 1e-9, 7 - 2e-9, 1, -4, -9],
])
def test_eigenpairs(spectrum):
    rng = np.random.default_rng(len(spectrum))
    turn, _ = np.linalg.qr(rng.normal(size=(len(spectrum),) * 2))
    matrix = turn * spectrum @ turn.T
    matrix = (matrix + matrix.T) / 2
    size = max(map(abs, spectrum))
    for cut in (-1.5, 0.3, 2.5, 6):
        assert above(matrix, cut) == sum(value > cut for value in spectrum)
    values, vectors = leading_pairs(matrix, 16)
    assert np.allclose(values, sorted(spectrum)[::-1][:16], atol=1e-11 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-6)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * size)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(0.2, 3, 20)).astype(np.float32).tolist()
    rows = [*enumerate(vectors), *((1000 + i, vectors[0]) for i in range(200)), (0, vectors[5]), (None, vectors[6]),
            (7, None), (8, [None] + vectors[0][1:]), (9, [math.nan] + vectors[0][1:]), (10, vectors[0][:19] + [math.inf])]
    table = spark.createDataFrame(rows, "component long, embedding array<float>").repartition(4)
    found = whitening.whiten(table.withColumnRenamed("component", "vec_id").withColumn("n", F.lit("x"))).toPandas()

    whole = np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = np.cov(distinct.T, bias=True)
    values, components = np.linalg.eigh(covariance)
    assert (found.n == n).all() and found.identity_error.max() < 1e-9
    assert len(found) == 16 * 502 and set(found.component) == set(range(1, 17))
    for k in range(1, 17):
        part = found[(found.component == k) & (found.vec_id < 300)].drop_duplicates("vec_id", keep=False).sort_values("vec_id")
        want = (whole[part.vec_id.astype(int)] - sums / n) @ components[:, -k] / values[-k] ** 0.5
        sign = np.sign(want @ part.whitened)
        assert np.allclose(part.whitened, sign * want, atol=1e-8)
        assert np.allclose(part.explained, values[-k] / values.sum())
        assert (part.deviation == ((n * whole[part.vec_id.astype(int)] - sums) ** 2).sum(axis=1)).all()


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None)], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).isEmpty()
    assert whitening.whiten(table.where("vec_id = 3")).isEmpty()


def test_deviation_of_large_sums():
    model = whitening.Whitening(10**7, [3 * 10**7 + 1, 5], np.zeros((2, 0)), np.zeros(0))
    assert model.deviations(np.array([[300, 0], [3, 0], [10**6, 0]])) == [
        (297 * 10**7 - 1) ** 2 + 25 if (297 * 10**7 - 1) ** 2 + 25 < 2**63 else None, 26, None]


def test_quality_of_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    found = queries.document_quality(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = (found.score[found.quality == q].to_numpy() for q in (1, 0))
    assert found.score.between(0, 1).all()
    assert np.mean(good[:, None] > bad) > 0.9  # area under the ROC curve
    assert (found.predicted == found.quality).mean() > 0.9


def test_one_bad_passage_counts(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join(rng.choice(["the", "old", "ship", "sailed", "home", "again"]) for _ in range(n))

    # Made-up junk between passages of ordinary prose.
    rows = [(i, prose(150) + (" BUY!! $$$ NOW!!" * 20 if i % 2 else "") + " " + prose(150), i % 2 == 0) for i in range(400)]
    rows += [(500, None, True), (501, "", None), (502, "x" * 100_000, None), (503, prose(50_000), None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label boolean")
    labels = table.where("doc_id < 300 or doc_id = 500").select("doc_id", F.col("label").cast("int").alias("label"))
    model = quality.fit(table.withColumn("label", F.lit("x")), labels)
    scores = {r[0]: r[1] for r in table.select("doc_id", quality.score(F.col("text"), model)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(300, 400))
    assert scores[503] > 0.5 and scores[500] == scores[501] and all(0 <= s <= 1 for s in scores.values())
    assert quality.fit(table, labels.where("label > 1")) is None
    assert table.select(quality.score(F.col("text"), None)).distinct().first()[0] == 0.5
