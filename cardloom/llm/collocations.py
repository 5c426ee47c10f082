"""Find phrases whose words keep company more often than chance.

Phrases are counted in suffix subtrees that are built independently of each other.  Every
place of a text starts a window of at most five words.  Windows are dealt out by their
first word; where more places start with a word than one subtree may hold, by their first
two words, and so on (vertical partitioning).  A task sorts the windows of its part, which
gives the subtree cut off at five words: a node is a run of windows with equal first words,
and the sum over its leaves is how often its phrase occurs.

Equal windows of a batch of texts travel as one with their number, so a passage that is
everywhere costs one row for each batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.llm.shingles import mix
from cardloom.workspace import new_run_dir, write_table

LONGEST = 5
UNKNOWN = "und"
#: Places of texts in one subtree, and words that a task handles together.
SUBTREE_PLACES, BATCH_WORDS = 1_500_000, 1_000_000
#: Phrases that one task ranks at a time.
RANKED_ROWS = 200_000

CUTS = b".,;:!?\n\x0b\x0c\r"
CUT = b"\xff"  # in no UTF-8 text
MARK_CUTS = bytes.maketrans(CUTS, CUT * len(CUTS))


def words(text: str) -> list[bytes]:
    """Words in order, with A-Z lower-cased, and a ``CUT`` for each character that divides."""
    return text.encode("utf-8", "replace").lower().translate(MARK_CUTS).replace(CUT, b" \xff ").split()


class Numbers(dict):
    """Numbers of words in order of first sight; a cut is 0."""

    def __init__(self):
        self[CUT] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Texts of one language together: its name, its distinct words and their places.

    Every text ends with a cut.  The first distinct word is the cut."""
    held = {}

    def batch(lang: str) -> tuple[str, list[bytes], np.ndarray]:
        numbers, parts, _ = held.pop(lang)
        return lang, list(numbers), np.concatenate(parts)

    for frame in frames:
        for lang, text in zip(frame.lang, frame.text):
            numbers, parts, n = held.get(lang) or (Numbers(), [], 0)
            found = [*words(text), CUT]
            parts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
            held[lang] = numbers, parts, n + len(found)
            if sum(n for *_, n in held.values()) > BATCH_WORDS:
                yield batch(max(held, key=lambda k: held[k][2]))
    for lang in [*held]:
        yield batch(lang)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed by their bytes from the lowest to the highest in use."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    return bytes([width]) + zlib.compress(planes.T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 4), np.uint8)
    numbers[:, :data[0]] = planes.T
    return numbers.view("<u4").ravel()


NUMBERED = "lang string, words binary, places binary"


def _number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches to store, so that later readings needn't divide the texts again."""
    for lang, distinct, places in _batches(frames):
        yield pd.DataFrame({"lang": [lang], "words": [b" ".join(distinct)], "places": [_packed(places)]})


def _numbered(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Stored batches, as :func:`_batches` gave them."""
    for frame in frames:
        for lang, distinct, places in zip(frame.lang, frame.words, frame.places):
            yield lang, distinct.split(b" "), _unpacked(places).astype(np.int32)


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each word occurs, and under a null word how many there are."""
    for lang, distinct, places in _numbered(frames):
        n = np.bincount(places, minlength=len(distinct))[1:]
        yield pd.DataFrame({"lang": lang, "phrase": [None, *(w.decode() for w in distinct[1:])],
                            "n": np.concatenate([[n.sum()], n])})


def _hashes(lang: str, distinct: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, distinct), np.uint64, len(distinct)) + mix(
        np.array([zlib.crc32(lang.encode("utf-8", "replace"))], np.uint64))


def _windows(places: np.ndarray, among: np.ndarray) -> np.ndarray:
    """A column of word numbers for each place that starts a phrase with a word of ``among``.

    Behind a cut all numbers are 0."""
    starts = np.flatnonzero(among[places[:-1]] & (places[:-1] > 0) & (places[1:] > 0))
    rows = np.empty((LONGEST, len(starts)), np.int32)
    inside = np.ones(len(starts), bool)
    for k in range(LONGEST):
        rows[k] = places[np.minimum(starts + k, len(places) - 1)] * inside
        inside &= rows[k] > 0
    return rows


def _prefixes(rows: np.ndarray, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the first word of each window, of the first two and so on."""
    total = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        total = mix(total ^ hashes[row])
        yield total


def _order(rows: np.ndarray, distinct: int) -> np.ndarray:
    """The order of windows by their words, from the first on.

    Words are joined to one number for as long as it fits; then its rank takes its place."""
    key, top = rows[0].astype(np.int64), distinct
    for row in rows[1:]:
        if top * distinct >= 2**63:
            order = np.argsort(key)
            ranks = np.cumsum(np.append(False, np.diff(key[order]) > 0)[:len(key)])
            key[order] = ranks
            top = len(key) + 1
        key = key * distinct + row
        top *= distinct
    return np.argsort(key)


def _heavy_prefixes(batches: DataFrame, counts: DataFrame) -> list[np.ndarray]:
    """For each length, hashes of the prefixes that more places start with than a subtree holds.

    There is at most one for every ``SUBTREE_PLACES`` words of text and length."""
    words = counts.where(F.col("n") > SUBTREE_PLACES).where("phrase is not null").select("lang", "phrase").toPandas()
    found = [np.array([mix(_hashes(lang, [word.encode()]))[0] for lang, word in zip(words.lang, words.phrase)], np.uint64)]
    while len(found[-1]) and len(found) < LONGEST - 1:
        first, heavy, size = found[0], found[-1], len(found)

        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for lang, distinct, places in _numbered(frames):
                hashes = _hashes(lang, distinct)
                rows = _windows(places, np.isin(mix(hashes), first))
                *_, shorter, longer = islice(_prefixes(rows, hashes), size + 1)
                prefix, n = np.unique(longer[np.isin(shorter, heavy)], return_counts=True)
                yield pd.DataFrame({"prefix": prefix.view(np.int64), "n": n})

        longer = batches.mapInPandas(count, "prefix long, n long").groupBy("prefix").agg(
            F.sum("n").alias("n")).where(F.col("n") > SUBTREE_PLACES).select("prefix").toPandas()
        found.append(longer.prefix.to_numpy(np.int64).view(np.uint64))
    return found


PARTS = "lang string, depth int, part long, words binary, places binary, n binary"


def _deal(heavy: list[np.ndarray], parts: int) -> Callable:
    """Windows of each batch, dealt out by prefixes short enough for a subtree."""

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, distinct, places in _numbered(frames):
            windows = _windows(places, np.ones(len(distinct), bool))
            windows = windows[:, _order(windows, len(distinct))]
            new = np.append(True, (windows[:, 1:] != windows[:, :-1]).any(axis=0))[:windows.shape[1]]
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(new)))
            windows = windows[:, first]
            depth = np.ones(len(n), np.int64)
            prefix = np.empty(len(n), np.uint64)
            for k, hashes in enumerate(_prefixes(windows, _hashes(lang, distinct)), 1):
                here = depth == k
                prefix[here] = hashes[here]
                if k > len(heavy) or not len(heavy[k - 1]):
                    break
                depth[here & np.isin(hashes, heavy[k - 1])] += 1
            part = (prefix % np.uint64(parts)).astype(np.int64) * (LONGEST + 1) + depth
            order, own, rows = np.argsort(part, kind="stable"), np.zeros(len(distinct), np.int32), []
            distinct = np.array(distinct, object)
            for places in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(places):
                    held = windows[:, places].ravel()
                    own[:] = 0
                    own[held] = 1
                    used = np.flatnonzero(own)
                    own[used] = np.arange(len(used))
                    rows.append((lang, int(depth[places[0]]), int(part[places[0]]), b" ".join(distinct[used]),
                                 _packed(own[held]), _packed(n[places])))
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in PARTS.split(", ")])

    return deal


PHRASES = "lang string, phrase string, size int, n long"


def _subtree(least: int) -> Callable:
    def count(group: pd.DataFrame) -> pd.DataFrame:
        """Occurrences of the phrases of one subtree.

        Phrases shorter than the part's prefix also occur in other parts: all of them are given."""
        numbers, rows = Numbers(), []
        for names, places in zip(group.words, group.places):
            own = np.fromiter(map(numbers.__getitem__, names.split(b" ")), np.int32)
            rows.append(own[_unpacked(places)].reshape(LONGEST, -1))
        rows, n = np.concatenate(rows, axis=1), np.concatenate([*map(_unpacked, group.n)]).astype(np.int64)
        order = _order(rows, len(numbers))
        rows, n = rows[:, order], n[order]
        distinct, found = [*numbers], []
        new = np.zeros(len(n), bool)
        new[0] = True
        for k, row in enumerate(rows):
            new[1:] |= row[1:] != row[:-1]
            nodes = np.flatnonzero(new)
            total = np.add.reduceat(n, nodes)
            wanted = (row[nodes] > 0) & ((total >= least) | (k + 1 < group.depth[0])) & (k > 0)
            found += [(b" ".join([distinct[i] for i in rows[:k + 1, at]]).decode(), k + 1, times)
                      for at, times in zip(nodes[wanted], total[wanted].tolist())]
        return pd.DataFrame([(group.lang[0], *row) for row in found], columns=["lang", "phrase", "size", "n"])

    return count


def count_phrases(
    documents: DataFrame, text_col: str = "text", language_col: str = "lang", least: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur at least ``least`` times in a language, as
    ``lang, phrase, size, n``, and the number of words of each language, as ``lang, total``.

    Words are divided by spaces and tabs; phrases don't reach over ``.,;:!?`` or line ends.
    A null text is empty and a null language ``und``."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(language_col), F.lit(UNKNOWN)).alias("lang"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    batches = write_table(texts.mapInPandas(_number, NUMBERED), new_run_dir(spark, "collocations"))
    counts = write_table(
        batches.mapInPandas(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull()),
        new_run_dir(spark, "collocations"))
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    single = counts.where("phrase is not null")

    parts = (totals.agg(F.sum("total")).first()[0] or 0) // SUBTREE_PLACES + 1
    dealt = batches.mapInPandas(_deal(_heavy_prefixes(batches, counts), parts), PARTS)
    phrases = dealt.groupBy("lang", "part").applyInPandas(_subtree(least), PHRASES).groupBy(
        "lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return write_table(single.select("lang", "phrase", F.lit(1).alias("size"), "n").union(phrases),
                       new_run_dir(spark, "collocations")), totals


def _exact(name: str) -> Column:
    return F.col(name).cast("decimal(17,0)")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` for each phrase of several words.

    A phrase is cut in two where this makes it least surprising: ``a`` is how often it occurs,
    ``l`` and ``r`` how often its two parts do, and the score 1000 times the share of ``a`` in
    what chance would give.  Phrases that occur only as part of one longer phrase are left out."""
    words = F.split("phrase", " ", -1)

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, start, length), " ")

    cuts = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "size", "k", F.col("n").alias("a"), part(F.lit(1), F.col("k")).alias("first"),
        part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = write_table(cuts, new_run_dir(phrases.sparkSession, "collocations"))

    # A part of one word less that occurs no more often than the whole is never alone.
    bound = cuts.where("k = size - 1 and l = a").select("lang", F.col("first").alias("phrase")).union(
        cuts.where("k = 1 and r = a").select("lang", F.col("rest").alias("phrase"))).distinct()
    scored = cuts.join(totals.withColumnRenamed("total", "n"), "lang").withColumn(
        "above", _exact("a") * _exact("n") * 1000).withColumn("below", _exact("l") * _exact("r"))
    lowest = scored.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return lowest.join(bound, ["lang", "phrase"], "left_anti").select(
        "lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def best_phrases(scored: DataFrame, count: int) -> DataFrame:
    """The ``count`` highest-scoring phrases of each language with their rank, from 1.

    Ties go to the more frequent phrase, then to the smaller one.  Parts of a language are
    ranked first, so that no task sorts a whole language."""
    scored = write_table(scored, new_run_dir(scored.sparkSession, "collocations"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = scored.count() // RANKED_ROWS + 1
    by_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
    ahead = scored.withColumn("rank", F.row_number().over(by_part)).where(F.col("rank") <= count)
    return ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= count)
