"""Score texts for quality with attention over their passages.

Only whole texts are labelled, but a text is often bad because of a few passages.  So every
passage is encoded by itself, gated attention gives each one a weight, and the weighted mean
of the passages is what a logistic layer judges.  Encoder, attention and judgement are
trained together from the labels of whole texts, by stochastic gradient descent in numpy.

A passage is described by how often words of each form and each hashed word occur in it.
The form keeps capitals, digits and signs, but not which letters a word has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Mean number of labelled texts drawn for training; this bounds what the training task holds.
SAMPLE_ROWS = 4000
#: Words in a passage, and passages in a text; those of longer texts are longer.
PASSAGE_WORDS, MOST_PASSAGES = 64, 256
FORMS, HASHED_WORDS = 128, 128
FEATURES = FORMS + HASHED_WORDS
ENCODED, ATTENTION = 24, 12
EPOCHS, BATCH, LEARNING_RATE, DECAY = 12, 32, 0.01, 1e-4

KEPT_WORDS = 200_000
FORM = [(re.compile(pattern), sign) for pattern, sign in (
    (r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*", "a"), (r"[^\W\d_a]+", "A"), (r"[0-9]+", "0"), (r"([^\w])\1+", r"\1\1"))]


def features(word: str) -> tuple[int, int]:
    """Numbers of a word's form and of the word itself."""
    form = word[:100]
    for pattern, sign in FORM:
        form = pattern.sub(sign, form)
    return (crc32(form.encode("utf-8", "replace")) % FORMS,
            FORMS + crc32(word.lower().encode("utf-8", "replace")) % HASHED_WORDS)


class Passages:
    """Describes the passages of texts; features of distinct words are kept in a bounded table."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.table = np.empty((0, 2), np.int64)

    def of(self, text: str) -> np.ndarray:
        """Occurrences of each feature in each passage; a text without words is one empty passage."""
        words = text.split()
        length = max(PASSAGE_WORDS, -(-len(words) // MOST_PASSAGES))
        counts = np.zeros((max(1, -(-len(words) // length)), FEATURES), np.int64)
        for k in range(0, len(words), KEPT_WORDS):
            part = words[k:k + KEPT_WORDS]
            if len(self.known) > KEPT_WORDS:
                self.known, self.table = {}, self.table[:0]
            new = [*set(part).difference(self.known)]
            if new:
                self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
                self._add([*map(features, new)])
            ids = self.table[np.fromiter(map(self.known.__getitem__, part), np.int64, len(part))]
            places = (np.arange(k, k + len(part)) // length)[:, None] * FEATURES + ids
            counts += np.bincount(places.ravel(), minlength=counts.size).reshape(counts.shape)
        return counts

    def _add(self, rows: list[tuple[int, int]]) -> None:
        if len(self.table) < len(self.known):
            grown = np.empty((2 * len(self.known), 2), np.int64)
            grown[:len(self.table)] = self.table
            self.table = grown
        self.table[len(self.known) - len(rows):len(self.known)] = rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


#: Shapes of the layers: encoder, the two sides of the gate, attention, judgement.
LAYERS = {
    "encoder": (FEATURES + 1, ENCODED), "signal": (ENCODED, ATTENTION), "gate": (ENCODED, ATTENTION),
    "attention": (ATTENTION, 1), "judge": (ENCODED + 1, 1),
}
Model = dict[str, np.ndarray]


def _inputs(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(counts), np.ones(len(counts))]).astype(np.float32)


def _forward(model: Model, inputs: np.ndarray, starts: np.ndarray) -> tuple:
    """All layers for the passages of several texts, which begin at ``starts``."""
    encoded = np.tanh(inputs @ model["encoder"])
    signal, gate = np.tanh(encoded @ model["signal"]), _sigmoid(encoded @ model["gate"])
    weight = np.exp(np.clip((signal * gate) @ model["attention"], -40, 40))
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(inputs))))
    weight /= np.add.reduceat(weight, starts)[text]
    whole = np.column_stack([np.add.reduceat(weight * encoded, starts), np.ones(len(starts))])
    return encoded, signal, gate, weight, text, whole, _sigmoid(whole @ model["judge"])


def _gradients(model: Model, inputs: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> Model:
    encoded, signal, gate, weight, text, whole, score = _forward(model, inputs, starts)
    error = (score - labels[:, None]) / len(labels)
    to_whole = (error @ model["judge"].T)[text, :-1]
    pull = (to_whole * encoded).sum(axis=1, keepdims=True)
    to_attention = weight * (pull - np.add.reduceat(weight * pull, starts)[text])
    gated = to_attention @ model["attention"].T
    to_signal, to_gate = gated * gate * (1 - signal ** 2), gated * signal * gate * (1 - gate)
    to_encoded = weight * to_whole + to_signal @ model["signal"].T + to_gate @ model["gate"].T
    return {"encoder": inputs.T @ (to_encoded * (1 - encoded ** 2)), "signal": encoded.T @ to_signal,
            "gate": encoded.T @ to_gate, "attention": (signal * gate).T @ to_attention, "judge": whole.T @ error}


def train(passages: list[np.ndarray], labels: np.ndarray) -> Model:
    """Layers fitted to texts, given as feature counts of their passages, and their labels 0 or 1."""
    random = np.random.default_rng(11)
    model = {name: random.normal(0, shape[0] ** -0.5, shape) for name, shape in LAYERS.items()}
    mean, square = ({name: np.zeros(shape) for name, shape in LAYERS.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(passages))
        for k in range(0, len(order), BATCH):
            batch = order[k:k + BATCH]
            held = [passages[i] for i in batch]
            starts = np.cumsum([0, *map(len, held[:-1])])
            step += 1
            for name, slope in _gradients(model, _inputs(np.concatenate(held)), starts, labels[batch]).items():
                slope = slope + DECAY * model[name]
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope ** 2 - square[name])
                model[name] -= LEARNING_RATE * mean[name] / (1 - 0.9 ** step) / (
                    np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)
    return {name: layer.astype(np.float32) for name, layer in model.items()}


def _train_in_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = sorted((row, label, counts) for frame in frames for row, label, counts in
                  zip(frame.row, frame.label, frame.counts))
    if rows:
        held = [np.frombuffer(counts, np.uint16).reshape(-1, FEATURES) for *_, counts in rows]
        model = train(held, np.array([label for _, label, _ in rows], float))
        yield pd.DataFrame({"layer": [*model], "numbers": [layer.tobytes() for layer in model.values()]})


def _described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    passages = Passages()
    for frame in frames:
        frame["counts"] = [np.minimum(passages.of(text), 65535).astype(np.uint16).tobytes() for text in frame.text]
        yield frame[["row", "label", "counts"]]


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Learn from about ``sample_rows`` labelled texts, drawn from all, in one task.

    ``labels`` has ``id_col`` and ``label``, 1 for good texts and 0 for bad ones.  Rows without a
    label and labels without a text teach nothing; None if there are no others."""
    known = labels.where(F.col("label").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "label")
    share = min(1.0, sample_rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = documents.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    layers = texts.join(F.broadcast(drawn), id_col).select(
        F.xxhash64(id_col, "text").alias("row"), F.col("label").cast("int").alias("label"), "text",
    ).mapInPandas(_described, "row long, label int, counts binary").repartition(1).mapInPandas(
        _train_in_task, "layer string, numbers binary").collect()
    return {r.layer: np.frombuffer(r.numbers, np.float32).reshape(LAYERS[r.layer]) for r in layers} or None


def score(text: Column, model: Model | None) -> Column:
    """Probability that a text is good, from 0 to 1.  A null text is empty; without a model
    every text gets 0.5."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages, start = Passages(), np.zeros(1, int)

        def of(text: str) -> float:
            return float(_forward(model, _inputs(passages.of(text)), start)[-1][0, 0])

        for batch in batches:
            yield batch.map(of).astype(float) if model else pd.Series(0.5, batch.index)

    return scores(F.coalesce(text, F.lit("")))
