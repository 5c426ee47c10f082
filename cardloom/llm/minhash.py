"""Near-duplicate texts by b-bit minwise hashing.

Every text is sketched once: minima of its shingle set under many hash functions.
Groups of minima make band keys, and only the two low bits of each minimum are kept,
packed into a signature.  Texts that share a band are candidates; bit counts of their
signatures, corrected for chance agreement, give an estimate that drops the clearly
different ones, and the full shingle sets confirm the rest.

Within a band only links that can still join two components are looked for.  First each
text is paired with the band's lowest one.  Bands that then still hold several components
are compared in tasks on full sets, in parts of bounded size, and give back at most one
link for each component.  So no group of near copies turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm import shingles
from cardloom.llm.components import connected_components
from cardloom.workspace import new_run_dir, write_table

#: At a similarity of 0.8, 24 bands of 4 minima miss 3 pairs in a million.
BANDS, BAND_MINIMA = 24, 4
MINIMA = BANDS * BAND_MINIMA
LOW_BITS = 2
CHANCE = 0.5 ** LOW_BITS
PER_LONG = 64 // LOW_BITS
LOWER_OF_PAIR = int("01" * PER_LONG, 2)
#: Standard errors by which an estimate may lie below the threshold.
MARGIN = 5

#: Texts and shingles in one part of a band.
PART_TEXTS, PART_SHINGLES = 1024, 1_000_000

SKETCH = "n_shingles long, set_key binary, bands array<long>, signature array<long>"
BLOCK = 4096


def sketch(text: Column, length: int) -> Column:
    """Size, identity, band keys and packed low bits of a text's set of shingles."""

    @F.pandas_udf(SKETCH)
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(7)
        factors = random.integers(0, 2**32, MINIMA, np.uint32)[:, None] | np.uint32(1)
        offsets = random.integers(0, 2**32, MINIMA, np.uint32)[:, None]
        places = (np.arange(PER_LONG) * LOW_BITS).astype(np.uint64)
        hashes = shingles.WordHashes()

        def of(text: str) -> tuple:
            found = shingles.shingle_set(hashes.of(shingles.words(text)), length)
            if not len(found):
                return 0, None, None, None
            short = (found >> shingles.SHIFT).astype(np.uint32)
            minima = reduce(np.minimum, (
                (short[k:k + BLOCK] * factors + offsets).min(axis=1)
                for k in range(0, len(short), BLOCK)
            ))
            bands = np.arange(BANDS, dtype=np.uint64)
            for row in minima.reshape(BANDS, BAND_MINIMA).T:
                bands = shingles.mix(bands ^ row.astype(np.uint64))
            low = (minima & np.uint32(2**LOW_BITS - 1)).astype(np.uint64).reshape(-1, PER_LONG)
            signature = np.bitwise_or.reduce(low << places, axis=1)
            key = xxhash.xxh3_128_digest(found.tobytes())
            return len(found), key, bands.view(np.int64), signature.view(np.int64)

        for batch in batches:
            yield pd.DataFrame([of(text) for text in batch],
                               columns=["n_shingles", "set_key", "bands", "signature"])

    return sketches(F.coalesce(text, F.lit("")))


def shingle_hashes(text: Column, length: int) -> Column:
    """The full set of a text's shingles as ``array<long>``."""

    @F.pandas_udf("array<long>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = shingles.WordHashes()
        for batch in batches:
            yield batch.map(lambda text: shingles.shingle_set(
                hashes.of(shingles.words(text)), length).view(np.int64))

    return sets(text)


def estimated_similarity(a: str, b: str) -> Column:
    """Jaccard similarity from two packed signatures: the share of equal low bits,
    less the share that different minima have in common by chance."""
    differ = []
    for k in range(MINIMA // PER_LONG):
        x = F.col(a)[k].bitwiseXOR(F.col(b)[k])
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differ.append(F.bit_count(x.bitwiseAND(F.lit(LOWER_OF_PAIR))))
    equal = 1 - reduce(lambda x, y: x + y, differ) / F.lit(float(MINIMA))
    return (equal - CHANCE) / (1 - CHANCE)


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` that sizes and signatures leave possible."""
    least = percent / 100
    agree = least + (1 - least) * CHANCE
    slack = MARGIN * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - CHANCE)
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(
            F.col("id").alias(end), F.col("signature").alias(f"signature_{end}"),
            F.col("n_shingles").alias(f"n_{end}")), end)
    return pairs.where(
        (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & (estimated_similarity("signature_a", "signature_b") >= least - slack)
    ).select("a", "b").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = texts.join(ends, "id", "left_semi").select(
        "id", shingle_hashes(F.col("text"), length).alias("shingles"))
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(
            F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.where(100 * common >= percent * union).select("a", "b")


def _mixed(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Texts of bands that still hold several components, ``(bucket, first, second, id,
    component)``.  A large band is dealt into parts, and each pair of parts is a group."""
    members = buckets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("n_shingles") / PART_SHINGLES))
    mixed = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        parts.alias("parts")).where("low < high and n > 2")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                      lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    return (
        members.join(mixed.select("bucket", "parts"), "bucket").withColumn("part", part)
        .select("bucket", "id", "component", "part", F.explode(others).alias("other"))
        .select("bucket", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                "id", "component")
    )


def _common(sets: pd.Series) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    row = np.repeat(np.arange(len(sets)), sets.map(len))
    _, column, times = np.unique(np.concatenate(sets.to_list()), return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.diag(sets.map(len).to_numpy(float))
    for start in range(0, int(shared.sum()), BLOCK):
        low, high = np.searchsorted(column, [start, start + BLOCK])
        block = np.zeros((len(sets), min(BLOCK, int(shared.sum()) - start)), np.float32)
        block[row[low:high], column[low:high] - start] = 1
        product = block @ block.T
        np.fill_diagonal(product, 0)
        common += product
    return common


def _joined(percent: int):
    """Links that join components of one group, at most one for each component."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        common, size = _common(group.shingles), group.shingles.map(len).to_numpy()
        linked = 100 * common >= percent * (size[:, None] + size - common)
        labels, component = np.unique(group.component, return_inverse=True)
        low = component
        while True:
            reached = np.where(linked, low, len(labels)).min(axis=1)
            lowest = np.full(len(labels), len(labels))
            np.minimum.at(lowest, component, reached)
            if (lowest[component] == low).all():
                moved = np.flatnonzero(lowest < np.arange(len(labels)))
                return pd.DataFrame({"a": labels[moved], "b": labels[lowest[moved]]})
            low = lowest[component]

    return join


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``id_col, n_shingles, component_id, kept`` for every row; ``component_id`` is
    the lowest id that links reach and ``kept`` marks the document that has it.
    Documents without words link with nothing.  Rows that share an id are one document.
    A row without an id is in no group: its ``component_id`` is null and it is kept."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = write_table(
        texts.withColumn("sketch", sketch(F.col("text"), length)).select("id", "sketch.*"),
        new_run_dir(spark, "minhash"))

    classes = (
        sketched.where("id is not null and set_key is not null").groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands"), F.first("signature").alias("signature"))
    )
    classes = write_table(classes, new_run_dir(spark, "minhash"))
    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    lowest = buckets.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("high")).where("a < high")
    with_lowest = (
        buckets.join(lowest.select("bucket", "a"), "bucket").where("id <> a")
        .select("a", F.col("id").alias("b")).distinct()
    )
    links = _confirmed(
        _promising(with_lowest, classes, percent).checkpoint(), texts, length, percent).checkpoint()
    components = connected_components(links)
    mixed = _mixed(buckets, components).checkpoint()
    if not mixed.isEmpty():
        sets = texts.join(mixed.select("id").distinct(), "id", "left_semi").select(
            "id", shingle_hashes(F.col("text"), length).alias("shingles"))
        more = mixed.join(sets, "id").groupBy("bucket", "first", "second").applyInPandas(
            _joined(percent), "a long, b long")
        joined = components.select(F.col("id").alias("a"), F.col("component").alias("b"))
        components = connected_components(joined.union(more))

    groups = classes.select("set_key", "id").join(components, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    found = sketched.join(groups, "set_key", "left").withColumn(
        "component", F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))
