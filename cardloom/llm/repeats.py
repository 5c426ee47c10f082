"""Remove passages that already occur earlier in the corpus.

Suffixes are ordered only as deep as the threshold: a string of ``length`` bytes is a
repeat when it falls into one group with an earlier one.  This takes two passes from
the most significant part on.

1. Every string of ``length`` bytes is led by its smallest k-gram, so equal strings have
   equal leaders.  Neighbouring strings with the same leader form a run, and runs are
   grouped by leader.  Equal runs settle at once: all but the first are repeats.
2. Where different runs share a leader, only some of their strings may be equal.  Strings
   at about the same distance before the leader have a core in common; where a short
   fingerprint of the core is shared too, they are grouped one by one.

Tasks settle what repeats among their own documents before anything is shuffled, so a
passage found in a third of all documents is sent once per batch, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.shingles import FACTOR, SHIFT, mix
from cardloom.workspace import new_run_dir, send_small_batches, write_table

#: Long texts are read in parts of this many strings; a place in a part takes PLACE_BITS.
PART, PLACE_BITS = 1 << 20, np.uint64(21)
#: Text whose entries one group holds, and entries that a task settles together.
GROUP_BYTES = 8 << 20
BATCH_ENTRIES = 1_000_000

#: Cores of a run, each with a fingerprint of seven bits.
CORES = 4

ARRAYS = ["key", "doc", "place", "size", "lead", "cores"]
ENTRIES = ("bucket int, settled boolean, key array<long>, doc array<long>, place array<long>, "
           "size array<int>, lead array<int>, cores array<int>")
SPANS = "doc long, place long, size int, settled boolean"


@cache
def _tables(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the 256 bytes, powers of a base and of its inverse."""
    values = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64)
    base = int(FACTOR)
    powers = [np.full(n, b, np.uint64) for b in (base, pow(base, -1, 2**64))]
    for power in powers:
        power[0] = 1
        np.multiply.accumulate(power, out=power)
    return values, *powers


class Hashes:
    """Hashes of all substrings of a text, from sums over its prefixes."""

    def __init__(self, data: np.ndarray, most: int):
        values, powers, self.inverse = _tables(most)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _core_bounds(length: int) -> list[tuple[int, int]]:
    """The least and greatest distance before the leader of the strings of each core."""
    most = length - length // 2
    width = most // CORES + 1
    return [(k * width, min((k + 1) * width - 1, most)) for k in range(CORES)]


def _runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """A text's runs: key (leader in the high half, content in the low), start, size, the
    leader's distance from the start, and the fingerprints of the cores (0: no strings)."""
    none = np.zeros(0, np.int64)
    found = [(none.astype(np.uint64), none, none, none, none)]
    gram = length // 2
    for offset in range(0, len(data) - length + 1, PART):
        hashes = Hashes(data[offset:offset + PART + length - 1], PART + length)
        grams = hashes.all(gram)
        ranked = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        leader = (_sliding_min(ranked, length - gram + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(leader, prepend=-1))
        strings = np.diff(np.append(starts, len(leader)))
        leader = leader[starts]
        lead, sizes = leader - starts, strings + length - 1
        content = hashes.of(starts, starts + sizes)
        cores = np.zeros(len(starts), np.int64)
        for k, (least, most) in enumerate(_core_bounds(length)):
            has = (lead >= least) & (lead - strings < most)
            at = leader[has]
            core = hashes.of(at - least, at + length - most) >> SHIFT
            cores[has] |= (core % np.uint64(127) + np.uint64(1)).astype(np.int64) << 8 * k
        keys = (grams[leader] >> SHIFT << SHIFT) | (content >> SHIFT)
        found.append((keys, starts + offset, sizes, lead, cores))
    return tuple(map(np.concatenate, zip(*found)))


def _strings(data: np.ndarray, runs: list, length: int) -> tuple[np.ndarray, ...]:
    """The single strings of the given runs ``(start, size)``, in the form of runs."""
    keys, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, size in runs:
        keys.append(Hashes(data[start:start + size], PART + length).all(length))
        starts.append(np.arange(start, start + size - length + 1))
    starts = np.concatenate(starts)
    none = np.zeros(len(starts), np.int64)
    return np.concatenate(keys), starts, none + length, none, none


def _first_of_each(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key and place, and for each entry whether an earlier place has its key."""
    order = np.lexsort((place, doc, key))
    key, doc, place = key[order], doc[order], place[order]
    new = np.append(True, key[1:] != key[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, (doc != doc[first]) | (place != place[first])


def _entries(parts: list, buckets: int) -> pd.DataFrame:
    """Rows for the shuffle: firsts by the bucket of their leader, and repeats settled here."""
    held = dict(zip(ARRAYS, map(np.concatenate, zip(*parts))))
    order, repeats = _first_of_each(held["key"], held["doc"], held["place"])
    held = {name: values[order] for name, values in held.items()}
    bucket = ((held["key"] >> SHIFT) % np.uint64(buckets)).astype(np.int64)
    if repeats.any():
        bucket[repeats] = buckets + int(held["doc"][0]) % buckets
    order = np.lexsort((held["place"], held["doc"], bucket))
    held["key"] = held["key"].view(np.int64)
    rows = []
    for i in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        settled = bool(bucket[i[0]] >= buckets)
        names = ARRAYS[1:4] if settled else ARRAYS
        rows.append({"bucket": int(bucket[i[0]]) % buckets, "settled": settled}
                    | {name: held[name][i] if name in names else [] for name in ARRAYS})
    return pd.DataFrame(rows)


def _scan(cut, buckets: int):
    """Turn documents into packed entries, a bounded number of entries at a time."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                keys, starts, *more = cut(np.frombuffer(row.text, np.uint8), row)
                parts.append((keys, np.full(len(keys), row.doc), row.version + starts, *more))
                held += len(keys)
                if held > BATCH_ENTRIES:
                    yield _entries(parts, buckets)
                    parts, held = [], 0
        if held:
            yield _entries(parts, buckets)

    return scan


def _open_strings(runs: dict, length: int) -> Iterator[pd.DataFrame]:
    """Strings of different runs that share a leader and the fingerprint of a core."""
    leader = runs["key"] >> SHIFT << SHIFT
    for k, (least, most) in enumerate(_core_bounds(length)):
        core = (runs["cores"] >> 8 * k & 255).astype(np.uint64)
        _, group, times = np.unique(leader | core, return_inverse=True, return_counts=True)
        at = np.flatnonzero((core > 0) & (times[group] > 1))
        lead, strings = runs["lead"][at], runs["size"][at] - length + 1
        far, near = np.minimum(lead, most), np.maximum(lead - strings + 1, least)
        yield pd.DataFrame({"doc": runs["doc"][at], "place": runs["place"][at] + lead - far,
                            "size": far - near + length, "settled": False})


def _settle(length: int, open_runs: bool):
    """Find the repeats of one bucket; with ``open_runs`` also the strings of different
    runs that may be equal, to be looked at one by one."""

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        known, none = group[group.settled], np.zeros(0, np.int64)
        out = [pd.DataFrame({c: np.concatenate([none, *known[c]]) for c in ARRAYS[1:4]}).assign(settled=True)]
        rest = group[~group.settled]
        if len(rest):
            runs = {name: np.concatenate(rest[name].to_list()) for name in ARRAYS}
            runs["key"] = runs["key"].view(np.uint64)
            order, repeats = _first_of_each(runs["key"], runs["doc"], runs["place"])
            out.append(pd.DataFrame({c: runs[c][order][repeats] for c in ARRAYS[1:4]}).assign(settled=True))
            if open_runs:
                same = np.append(False, np.diff(runs["key"][order]) == 0)
                out += _open_strings({name: values[order][~same] for name, values in runs.items()}, length)
        return pd.concat(out)

    return settle


def _by_document(spans: DataFrame) -> DataFrame:
    """Spans of each document and version, as ``(start, size)``."""
    low = F.lit((1 << 32) - 1)
    return spans.groupBy("doc", (F.col("place") - F.col("place").bitwiseAND(low)).alias("version")).agg(
        F.collect_set(F.struct(F.col("place").bitwiseAND(low).alias("start"), "size")).alias("spans"))


def _cut(text: bytes, found) -> tuple[list[dict], bytes]:
    """The merged spans of a text and the bytes outside them."""
    merged = []
    for start, end in sorted((s["start"], s["start"] + s["size"]) for s in found):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    begins = [0, *(span["end"] for span in merged)]
    ends = [*(span["start"] for span in merged), len(text)]
    return merged, b"".join(text[a:b] for a, b in zip(begins, ends))


def _without(text: Column, spans: Column) -> Column:
    @F.pandas_udf("spans array<struct<start:long,end:long>>, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [_cut(text, () if found is None else found) for text, found in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["spans", "kept"])

    return cut(text, spans)


def remove_repeats(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means a smaller id, or the same text at an earlier start.  Texts are read as
    UTF-8 and strings are judged on the input, not on what is left of it.  Returns
    ``id_col, text, spans, kept``: the text, the removed byte spans and the remaining bytes.

    A null text is read as empty.  Different texts under one id are separate documents in
    a fixed order; equal rows are one document.  Rows without an id are kept whole."""
    spark = documents.sparkSession
    send_small_batches(spark)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = documents.select(
        F.col(id_col).alias("doc"), text.alias("text"),
        F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 24) - 1)), 32).alias("version"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // GROUP_BYTES + 1

    def settled(entries: DataFrame, open_runs: bool) -> DataFrame:
        return write_table(entries.groupBy("bucket").applyInPandas(_settle(length, open_runs), SPANS),
                           new_run_dir(spark, "repeats"))

    runs = settled(texts.where("doc is not null").mapInPandas(
        _scan(lambda data, row: _runs(data, length), buckets), ENTRIES), True)
    unsettled = texts.join(_by_document(runs.where("not settled")), ["doc", "version"])
    strings = settled(unsettled.mapInPandas(
        _scan(lambda data, row: _strings(data, [(s["start"], s["size"]) for s in row.spans], length),
              buckets), ENTRIES), False)
    repeats = _by_document(runs.where("settled").union(strings).select("doc", "place", "size"))
    return texts.join(repeats, ["doc", "version"], "left").withColumn(
        "found", _without(F.col("text"), F.col("spans"))).select(F.col("doc").alias(id_col), "text", "found.*")
