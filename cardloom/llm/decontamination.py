"""Find benchmark items in documents.

A document is looked at in windows as long as an item, and each is compared with the items
of that length.  Windows and items get 64-bit SimHash fingerprints of their words.  Fingerprints are cut into blocks, and each block has
a number of bits that may differ in it.  Two fingerprints that differ more in every block
are further apart than the radius, so a join of the windows' blocks with all allowed
variants of the items' blocks finds every pair within it.  The weighted similarity of the
word shingles then decides.

Only windows that share a shingle with an item are fingerprinted: without one their
similarity is zero.  Equal windows are compared once, however many documents have them.
Everything is a column expression or a join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.workspace import new_run_dir, write_table

#: Bits of each block and how many of them may differ.  Windows similar enough differ in
#: 5 to 9 of their 64 bits on average and hardly ever in more than the radius.
BLOCKS = ((13, 4), (13, 3), (13, 3), (13, 3), (12, 3))
RADIUS = sum(differing + 1 for _, differing in BLOCKS) - 1
#: Rows of item shingles up to which they are sent to all workers.
BROADCAST_ROWS = 200_000

NOT_WORD = r"[^\p{L}\p{N}]+"
LANES = int("0001" * 4, 16)


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def shingles(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words; fewer words are one shingle, none give none."""

    def of(words: Column) -> Column:
        last = F.greatest(F.size(words) - length, F.lit(0)) + 1
        runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, length)))
        return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<long>"))

    return bound(words, of)


def fingerprint(words: Column) -> Column:
    """SimHash: each bit is the majority of that bit over the hashes of the words.

    Four 16-bit counters share a long, so sixteen sums count all 64 bits."""

    def majorities(hashes: Column) -> Column:
        bits = []
        for k in range(16):
            counts = F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total
                                 + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(LANES)))
            for lane in range(4):
                count = F.shiftrightunsigned(counts, 16 * lane).bitwiseAND(F.lit(0xFFFF))
                bits.append(F.shiftleft((2 * count > F.size(hashes)).cast("long"), 16 * lane + k))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return bound(F.transform(words, lambda word: F.xxhash64(word)), majorities)


def _blocks(print_: Column) -> list[Column]:
    """The value of each block, with the block's number above its bits."""
    values, shift = [], 0
    for k, (bits, _) in enumerate(BLOCKS):
        value = F.shiftrightunsigned(print_, shift).bitwiseAND(F.lit((1 << bits) - 1))
        values.append(value + F.lit(k << 16))
        shift += bits
    return values


def _variants(print_: Column) -> Column:
    """All values of blocks that differ from the fingerprint's in no more bits than allowed."""

    def of(value: Column, bits: int, differing: int) -> Column:
        changes = ",".join(str(change) for change in range(1 << bits) if change.bit_count() <= differing)
        changes = F.split(F.lit(changes), ",").cast("array<long>")  # one literal instead of hundreds
        return F.transform(changes, lambda change: value.bitwiseXOR(change))

    return F.concat(*(of(value, *block) for value, block in zip(_blocks(print_), BLOCKS)))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs its occurrences."""

    def times(shingles: str, x: Column) -> Column:
        return F.size(F.filter(shingles, lambda y: y == x))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0),
                         lambda total, x: total + F.least(times(a, x), times(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    length: int = 5, similarity: float = 0.8,
) -> DataFrame:
    """Documents that contain items of the benchmark, one row for each pair.

    Returns ``id_col, item_col, similarity, first_word``: the best similarity of a window to
    the item and the first such window's place in words.  ``benchmark`` has its text in a
    column ``text``.  Texts and items without words match nothing, nor do rows without an
    id; rows that share an id are one document, items that share one are one item."""
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col("text")).alias("item_words")).where(
        F.size("item_words") > 0)
    items = write_table(items.select(
        "item", F.size("item_words").alias("size"), fingerprint(F.col("item_words")).alias("item_print"),
        shingles(F.col("item_words"), length).alias("item_shingles")), new_run_dir(spark, "decontamination"))
    parts = items.select("size", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    if parts.count() <= BROADCAST_ROWS:
        parts = F.broadcast(parts)

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null")
    # An item of fewer words is one shingle of its own length, so texts need those too.
    lengths = sorted({length, *(r.size for r in items.where(F.col("size") < length).select("size").distinct().collect())})
    places = texts.select("id", words(F.col("text")).alias("words")).select("id", F.explode(F.array(*(
        shingles(F.col("words"), n) for n in lengths))).alias("shingles")).select(
        "id", F.posexplode("shingles").alias("place", "shingle")) if len(lengths) > 1 else texts.select(
        "id", F.posexplode(shingles(words(F.col("text")), length)).alias("place", "shingle"))
    starts = places.join(parts, "shingle").select(
        "id", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "size")
    per_text = starts.groupBy("id").agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    windows = write_table(
        texts.join(per_text, "id").withColumn("words", words(F.col("text")))
        .select("id", F.explode(F.transform("windows", lambda w: F.struct(
            w["start"].alias("start"), w["size"].alias("size"),
            F.slice("words", w["start"] + 1, w["size"]).alias("words")))).alias("w"))
        .select("id", "w.start", "w.size", F.xxhash64("w.size", "w.words").alias("window"), "w.words"),
        new_run_dir(spark, "decontamination"))

    distinct = write_table(windows.groupBy("window", "size").agg(F.first("words").alias("words")).select(
        "window", "size", fingerprint(F.col("words")).alias("print"),
        shingles(F.col("words"), length).alias("shingles")), new_run_dir(spark, "decontamination"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    candidates = distinct.select("window", "size", "print", F.explode(F.array(*_blocks(F.col("print")))).alias("block")).join(
        items.select("item", "size", "item_print", F.explode(_variants(F.col("item_print"))).alias("block"))
        .hint("merge"),  # thousands of variants an item are too many to send to all workers
        ["size", "block"]).where(near).select("window", "item").distinct()
    matches = (
        candidates.join(distinct.drop("size"), "window").join(items.drop("size"), "item")
        .withColumn("similarity", _similarity("shingles", "item_shingles"))
        .where(F.col("similarity") >= similarity).select("window", "item", "similarity")
    )
    return windows.select("id", "start", "window").join(matches, "window").groupBy("id", "item").agg(
        F.max("similarity").alias("similarity"),
        F.min_by("start", F.struct(-F.col("similarity"), "start")).alias("first_word"),
    ).select(F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity", "first_word")
