"""Score texts with n-gram counts held in a log-frequency Bloom filter.

Counts of words and word pairs are reduced to their number of binary digits, the level.
An n-gram of level q is put into the filter q times, as (n-gram, 1) to (n-gram, q), and
a lookup probes these in turn until one is missing.  The filter is built in segments,
each by one task from all counts of its n-grams and as large as these need.  The number
of segments grows with the texts, so every n-gram is held however large the corpus is.

Texts are handled in batches.  A batch sends its distinct n-grams to their segments once, in
packed arrays, with how often its training texts have them.  The segment's task sums these,
builds the filter and answers all batches: levels of the n-grams and exact counts of the
words.  No task and no worker ever holds the whole filter.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.shingles import SHIFT, WordHashes, mix, words
from cardloom.workspace import new_run_dir, write_table

#: Share of a segment's bits that may be set, and the probes for each level.
FULL, PROBES, LEVELS = 0.15, 3, 40
#: Weight of the word pairs; the rest goes to single words.
PAIR_WEIGHT = 0.1
#: Bytes of text for each segment, and tokens that a task handles together.
SEGMENT_BYTES, BATCH_TOKENS = 12 << 20, 1_000_000
#: Every text ends with a token of its own; no word holds a space.
END = b" "


def _places(keys: np.ndarray, level: int, n_bytes: int) -> Iterator[np.ndarray]:
    seeds = mix(keys.astype(np.uint64) ^ (np.uint64(level) << SHIFT))
    return ((mix(seeds + np.uint64(k)) >> SHIFT).astype(np.int64) % (8 * n_bytes) for k in range(PROBES))


def _filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits of a segment that holds every level of all its n-grams."""
    levels = np.floor(np.log2(counts)).astype(np.int64) + 1
    n_bytes = max(64, int(levels.sum() * PROBES / FULL / 8))
    bits = np.zeros(8 * n_bytes, bool)
    for level in range(1, levels.max() + 1):
        for place in _places(keys[levels >= level], level, n_bytes):
            bits[place] = True
    return np.packbits(bits, bitorder="little")


def _levels(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Levels of n-grams, 0 for those that aren't held."""
    found, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, LEVELS + 1):
        for place in _places(keys[left], level, len(bits)):
            held = bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
            found[left[held]] += 1
        left = left[found[left] == PROBES * level]
        if not len(left):
            break
    return found // PROBES


def _approximate(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that have a level."""
    return np.where(levels > 1, 0.75 * 2.0 ** levels, levels)


def pairs(tokens: np.ndarray) -> np.ndarray:
    """Keys of each token with the one before it.  All texts end alike, so the first
    token of a text follows an end, and that of the first text the last one."""
    return mix(np.roll(tokens, 1)) ^ tokens


def _token_batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Other columns of some texts, the texts' lengths in tokens, and all their tokens.

    The text is the last column."""
    hashes, held, n = WordHashes(), [], 0

    def batch() -> tuple[list, np.ndarray, np.ndarray]:
        tokens = [tokens for _, tokens in held]
        return [others for others, _ in held], np.array([*map(len, tokens)]), np.concatenate(tokens)

    for frame in frames:
        for *others, text in frame.itertuples(index=False, name=None):
            held.append((others, hashes.of([*words(text), END])))
            n += len(held[-1][1])
            if n > BATCH_TOKENS:
                yield batch()
                held, n = [], 0
    if held:
        yield batch()


def _by_segment(keys: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of keys by segment, and where in it each but the first segment begins."""
    segment = (keys % np.uint64(segments)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    return order, np.searchsorted(segment[order], np.arange(1, segments))


def _upper(keys: np.ndarray) -> np.ndarray:
    """The half of a key that tells it apart within its segment."""
    return (keys >> SHIFT).astype(np.uint32)


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers, compressed with their high bytes apart."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _summed(keys: pd.Series, counts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate(keys.to_list()), return_inverse=True)
    return keys, np.bincount(place, np.concatenate(counts.to_list()), len(keys)).astype(np.int64)


TEXTS = "batch long, ids array<long>, learned array<boolean>, lengths array<int>, vocabulary array<long>, places binary"


def _encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of texts as places in a vocabulary of their own."""
    for texts, lengths, tokens in _token_batches(frames):
        word, places, n = np.unique(tokens, return_inverse=True, return_counts=True)
        common = np.argsort(-n, kind="stable")  # frequent words get small numbers
        yield pd.DataFrame({
            "batch": [texts[0][0]], "ids": [[None if pd.isna(i) else int(i) for _, i, _ in texts]],
            "learned": [[bool(learned) for *_, learned in texts]], "lengths": [lengths.astype(np.int32)],
            "vocabulary": [word[common].view(np.int64)], "places": [_packed(np.argsort(common)[places])]})


ASKED = "batch long, segment long, words array<long>, n array<int>, pairs array<int>, pair_n array<int>"


def _ask(segments: int) -> Callable:
    """What each batch asks of each segment, and how often its training texts have it."""

    def split(keys: np.ndarray, places: np.ndarray, learned: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n = np.bincount(places, learned, len(keys)).astype(np.int32)
        order, cuts = _by_segment(keys, segments)
        return zip(np.split(keys[order], cuts), np.split(n[order], cuts))

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text in frame.itertuples():
                word, places = text.vocabulary.view(np.uint64), _unpacked(text.places)
                learned = np.repeat(text.learned.astype(bool), text.lengths)
                pair, pair_places = np.unique(pairs(word[places]), return_inverse=True)
                yield pd.DataFrame([
                    (text.batch, segment, words.view(np.int64), n, _upper(found).view(np.int32), pair_n)
                    for segment, ((words, n), (found, pair_n)) in enumerate(
                        zip(split(word, places, learned), split(pair, pair_places, learned)))
                    if len(words) or len(found)], columns=["batch", "segment", "words", "n", "pairs", "pair_n"])

    return ask


ANSWERS = "batch long, segment long, n array<long>, levels binary, pair_levels binary, total long, distinct long"


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """Exact counts of the words that batches ask for, and levels of their n-grams.

    The first row also has the number of training words in the segment and of distinct ones."""
    known, n = _summed(asked.words, asked.n)
    pair, pair_n = _summed(asked.pairs, asked.pair_n)
    keys = np.concatenate([_upper(known.view(np.uint64)), pair.view(np.uint32)])
    counts = np.concatenate([n, pair_n])
    bits = _filter(keys[counts > 0], counts[counts > 0]) if counts.any() else np.zeros(64, np.uint8)
    first = np.arange(len(asked)) == 0
    return pd.DataFrame({
        "batch": asked.batch, "segment": asked.segment,
        "n": [n[np.searchsorted(known, words)] for words in asked.words],
        "levels": [_levels(bits, _upper(words.view(np.uint64))).tobytes() for words in asked.words],
        "pair_levels": [_levels(bits, pairs.view(np.uint32)).tobytes() for pairs in asked.pairs],
        "total": first * n.sum(), "distinct": first * np.count_nonzero(n)})


SCORES = "id long, n_tokens long, n_known long, base_score double, score double"


def _score(segments: int, unseen: int) -> Callable:
    """Scores of a batch of texts from the answers of all segments."""

    def placed(keys: np.ndarray, answers: list[np.ndarray]) -> np.ndarray:
        values = np.concatenate(answers)
        out = np.empty_like(values)
        out[_by_segment(keys, segments)[0]] = values
        return out

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers, texts = answers.sort_values("segment"), texts.iloc[0]
        levels, pair_levels = ([np.frombuffer(part, np.uint8) for part in answers[column]]
                               for column in ("levels", "pair_levels"))
        word, places = texts.vocabulary.view(np.uint64), _unpacked(texts.places)
        pair, pair_places = np.unique(pairs(word[places]), return_inverse=True)
        single = _approximate(placed(word, levels))[places]
        joint = _approximate(placed(pair, pair_levels))[pair_places]
        count = placed(word, answers.n.to_list())[places]
        chance = np.minimum(joint / np.maximum(np.roll(single, 1), 1), 1)
        score = np.log10(PAIR_WEIGHT * chance + (1 - PAIR_WEIGHT) * (single + 1) / unseen)
        starts = np.cumsum(texts.lengths) - texts.lengths
        return pd.DataFrame({
            "id": pd.array(texts.ids, "Int64"), "n_tokens": texts.lengths,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((count + 1) / unseen), starts),
            "score": np.add.reduceat(score, starts)})

    return score


def score_texts(
    documents: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Learn from the rows where ``learned`` is true and score the text of every row.

    Returns ``id_col, n_tokens, n_known, train_tokens, base_score, score``.  Scores are
    log10 probabilities of the whole text and its end: ``base_score`` from exact word
    counts with one added, ``score`` from the filter, words mixed with word pairs.  A null
    text is empty and has its end only.  Repeated rows are scored, and learned from, each.
    ``id_col`` must hold integers."""
    spark = documents.sparkSession
    texts = documents.select(
        F.monotonically_increasing_id().alias("batch"), F.col(id_col).cast("long").alias("id"),
        F.coalesce(learned, F.lit(False)).alias("learned"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    segments = (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // SEGMENT_BYTES + 1

    encoded = write_table(texts.mapInPandas(_encoded, TEXTS), new_run_dir(spark, "language_model"))
    answers = write_table(encoded.mapInPandas(_ask(segments), ASKED).groupBy("segment").applyInPandas(
        _answer, ANSWERS), new_run_dir(spark, "language_model"))
    total, distinct = (n or 0 for n in answers.agg(F.sum("total"), F.sum("distinct")).first())
    scored = encoded.drop("learned").groupBy("batch").cogroup(
        answers.drop("total", "distinct").groupBy("batch")).applyInPandas(_score(segments, total + distinct + 1), SCORES)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score")
