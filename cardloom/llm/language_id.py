"""Predict the language of texts from averaged subword embeddings.

Every word adds the embeddings of its hashed character n-grams; a text is the average
over all of its words, and a linear softmax gives each language's probability.  The
model is trained by stochastic gradient descent on a sample of labelled texts, and its
probabilities are calibrated on texts left out of training.  Predictions that are less
certain than nearly all right ones were there are marked as rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Mean number of labelled texts drawn for training, and the least of each language that has as
#: many; together these bound what the training task holds.
SAMPLE_ROWS, LEAST_ROWS = 3000, 50
SUBWORDS, DIMENSIONS = 1 << 14, 16
NGRAMS = (2, 3, 4)
EPOCHS, BATCH, LEARNING_RATE = 6, 32, 0.1
#: One in this many sampled texts is for calibration.
CALIBRATION = 5
#: Share of right predictions that may be rejected, and the certainty never rejected.
REJECTED_SHARE, CERTAIN = 0.001, 0.4
UNKNOWN = "und"

KEPT_WORDS = 200_000
LETTER_RUNS = re.compile(r"[^\W\d_]+")


def words(text: str) -> list[str]:
    """Lower-case runs of letters; none if the text has no letter."""
    found = LETTER_RUNS.findall(text.lower())
    return found if any(char.isalpha() for word in found for char in word) else []


def subwords(word: str) -> list[int]:
    marked = f"<{word}>"
    grams = [marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1)]
    return [crc32(gram.encode("utf-8", "replace")) % SUBWORDS for gram in grams]


class WordSums:
    """Sums of a table's rows over the subwords of words, kept for distinct words."""

    def __init__(self, table: np.ndarray):
        self.table = np.column_stack([table, np.ones(len(table), table.dtype)])
        self.index = {}
        self.rows = np.empty((2 * KEPT_WORDS, self.table.shape[1]), table.dtype)

    def of(self, words: list[str]) -> np.ndarray:
        """The mean of the table's rows over all subwords of the words."""
        total = np.zeros(self.table.shape[1])
        for k in range(0, len(words), KEPT_WORDS):
            part = words[k:k + KEPT_WORDS]
            if len(self.index) > KEPT_WORDS:
                self.index.clear()
            new = list(set(part).difference(self.index))
            if new:
                grams = [subwords(word) for word in new]
                starts = np.cumsum([0, *map(len, grams[:-1])])
                at = len(self.index)
                self.rows[at:at + len(new)] = np.add.reduceat(self.table[list(chain(*grams))], starts)
                self.index.update(zip(new, range(at, at + len(new))))
            places = np.fromiter(map(self.index.__getitem__, part), np.int64, len(part))
            total += self.rows[places].sum(axis=0, dtype=float)
        return total[:-1] / total[-1]


@dataclass
class LanguageModel:
    languages: list[str]
    #: Embeddings times output weights: what each subword adds for each language.
    table: np.ndarray
    least: float


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def _frequencies(text: Column) -> Column:
    """Subwords of a text and their shares; at most SUBWORDS of each."""

    @F.pandas_udf("ids array<int>, shares array<float>")
    def shares(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            grams = chain.from_iterable(map(subwords, words(text)))
            counts = np.bincount(np.fromiter(grams, np.int64), minlength=SUBWORDS)
            ids = counts.nonzero()[0]
            rows.append((ids.astype(np.int32), (counts[ids] / max(counts.sum(), 1)).astype(np.float32)))
        return pd.DataFrame(rows, columns=["ids", "shares"])

    return shares(text)


def _descend(examples: list, n_languages: int) -> np.ndarray:
    """Small-batch gradient descent; every embedding's steps shrink as its gradients add up."""
    random = np.random.default_rng(5)
    embeddings = random.normal(0, 0.1, (SUBWORDS, DIMENSIONS))
    weights = random.normal(0, 0.1, (DIMENSIONS, n_languages))
    seen, seen_weights = np.full((SUBWORDS, 1), 1e-8), 1e-8
    for _ in range(EPOCHS):
        order = random.permutation(len(examples))
        for k in range(0, len(order), BATCH):
            batch = [examples[i] for i in order[k:k + BATCH]]
            shares = np.zeros((len(batch), SUBWORDS), np.float32)
            for row, (ids, values, _) in zip(shares, batch):
                row[ids] = values
            used = shares.any(axis=0).nonzero()[0]
            shares = shares[:, used]
            averages = shares @ embeddings[used]
            errors = _softmax(averages @ weights)
            errors[np.arange(len(batch)), [language for *_, language in batch]] -= 1
            to_weights = averages.T @ errors / len(batch)
            to_embeddings = shares.T @ (errors @ weights.T) / len(batch)
            seen[used] += (to_embeddings ** 2).mean(axis=1, keepdims=True)
            seen_weights += (to_weights ** 2).mean()
            embeddings[used] -= LEARNING_RATE * to_embeddings / np.sqrt(seen[used])
            weights -= LEARNING_RATE * to_weights / np.sqrt(seen_weights)
    return embeddings @ weights


def _train(sample: pd.DataFrame) -> LanguageModel:
    """Fit, then calibrate on texts left out of the fit; ``sample`` is in random order."""
    languages = sorted(sample.language.unique())
    examples = [(ids, shares, languages.index(language))
                for language, ids, shares in zip(sample.language, sample.ids, sample.shares)]
    left_out, training = examples[::CALIBRATION], examples
    if len(examples) > CALIBRATION:
        training = [x for i, x in enumerate(examples) if i % CALIBRATION]
    table = _descend(training, len(languages))

    scores = np.array([shares @ table[ids] for ids, shares, _ in left_out])
    truth = np.array([language for *_, language in left_out])
    loss = {t: -np.log(_softmax(scores * t)[np.arange(len(truth)), truth] + 1e-12).mean()
            for t in 2.0 ** np.arange(-4, 5)}
    sharpness = min(loss, key=loss.get)
    certainty = _softmax(scores * sharpness)
    right = certainty.argmax(axis=1) == truth
    least = np.quantile(certainty.max(axis=1)[right], REJECTED_SHARE) if right.any() else 0
    return LanguageModel(languages, (table * sharpness).astype(np.float32), min(float(least), CERTAIN))


def _train_in_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = list(batches)
    if parts:
        model = _train(pd.concat(parts).sort_values(["row", "language"]))
        yield pd.DataFrame({"languages": [model.languages], "table": [model.table.tobytes()],
                            "least": [model.least]})


def fit(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
        sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Train on about ``sample_rows`` texts drawn from all labelled ones, in one task.

    Languages have the share of the sample that they have of the rows, but about
    ``LEAST_ROWS`` texts at least, or all of theirs, so that rare ones are learned too.
    Rows without a language or without letters teach nothing; None if no others exist."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("language")).where(
        "text is not null and language is not null")
    counts = {row.language: row["count"] for row in rows.groupBy("language").count().collect()}
    share = sample_rows / max(sum(counts.values()), 1)
    shares = {language: min(1.0, max(share, LEAST_ROWS / n)) for language, n in counts.items()}
    if not shares:
        return None
    sample = rows.sampleBy("language", shares, 3).select(
        "language", F.xxhash64("text").alias("row"), _frequencies(F.col("text")).alias("f")
    ).select("language", "row", "f.*").where(F.size("ids") > 0)
    trained = sample.repartition(1).mapInPandas(
        _train_in_task, "languages array<string>, table binary, least double").first()
    if trained is None:
        return None
    table = np.frombuffer(trained.table, np.float32).reshape(SUBWORDS, len(trained.languages))
    return LanguageModel(trained.languages, table, trained.least)


def predict(text: Column, model: LanguageModel | None) -> Column:
    """``language``, its probability as ``score``, and whether it is ``accepted``.

    A null text or one without letters gets ``und``, 0 and false, as does every text
    when there is no model."""

    @F.pandas_udf("language string, score double, accepted boolean")
    def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sums = WordSums(model.table) if model else None

        def of(text: str) -> tuple:
            found = words(text)
            if not found or not model:
                return UNKNOWN, 0.0, False
            certainty = _softmax(sums.of(found))
            best = int(certainty.argmax())
            score = min(float(certainty[best]), 1.0)
            return model.languages[best], score, score >= model.least

        for batch in batches:
            yield pd.DataFrame([of(text) for text in batch], columns=["language", "score", "accepted"])

    return predictions(F.coalesce(text, F.lit("")))
