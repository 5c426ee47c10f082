"""Find personal data by its form and by learned contexts.

Entities with a fixed form (e-mail and IP addresses, card and phone numbers) are the
seeds.  The two words before them are lexical patterns.  Patterns and the values they
introduce form a graph: a pattern is as good as the share of trusted values among all it
introduces, and a value is trusted as far as its best pattern.  After a few rounds,
values without a fixed form that follow a reliable pattern are reported too: whole runs
of number groups, or single words.

Texts are scanned in tasks; the graph lives in tables and grows with the number of
entities: a pattern enters it only if entities make up half of its uses or more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.llm.shingles import WordHashes, mix
from cardloom.workspace import new_run_dir, write_table

ROUNDS = 3
#: Different trusted values that a pattern needs, and the score at which it is reliable.
SUPPORT, RELIABLE = 3, 0.8
#: Share of its uses that must be entities for a pattern to be looked at further.
SEEDED = 0.5
#: Bits that mark the patterns to look for; 4 MB however many there are.
MARKS = 1 << 25

DIGITS = re.compile(r"[0-9]")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words, groups of a number, and the punctuation around a value.
WORD = re.compile(r"\S+")
NUMBER = re.compile(r"[(+]*[0-9](?:[0-9()./-]*[0-9)])?")
AROUND = "\"'.,;:!?()[]{}<>"
#: Characters before a value that mostly hold two words; more are read if they don't.
BEFORE = 60

KINDS = ("email", "ip", "card", "phone")
LEARNED = "learned"
FOUND = "array<struct<kind:string,start:int,end:int,value:string,pattern:string>>"
CANDIDATES = "row long, start int, end int, value string, pattern string"


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        domain = EMAIL_DOMAIN.match(text, at)
        if domain:
            start = at
            while start > done and re.match(r"[A-Za-z0-9._%+-]", text[start - 1]):
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def entities(text: str) -> list[tuple[str, int, int]]:
    """Spans with a fixed form, by kind and place; those of one kind don't overlap."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _context(text: str, start: int) -> str | None:
    """The pattern before a place: two words in lower case."""
    length = BEFORE
    while len(before := text[max(0, start - length):start].split()) < 3 and length < start:
        length *= 4
    return " ".join(before[-2:]).lower() if len(before) > 1 else None


def _run_ends(found: list[re.Match]) -> list[int]:
    """For each word the last one of its value: the end of its run of number groups, or itself."""
    ends = [*range(len(found))]
    inner = [NUMBER.fullmatch(m[0]) is not None for m in found]
    for i in range(len(found) - 2, -1, -1):
        if inner[i] and (inner[i + 1] or NUMBER.fullmatch(found[i + 1][0].rstrip(AROUND))):
            ends[i] = ends[i + 1]
    return ends


def _value(text: str, start: int, end: int) -> tuple[int, int]:
    """The place of a value without the punctuation around it."""
    end = start + len(text[start:end].rstrip(AROUND))
    first = end - len(text[start:end].lstrip(AROUND))
    if text[first - 1:first] == "(" and first > start and ")" in text[first:end]:
        first -= 1  # the bracket is part of the number
    return first, end


class Patterns(WordHashes):
    """A fixed number of bits that mark patterns.  Others may share a bit, so what is found
    must still be joined with the patterns themselves."""

    def __init__(self, bits: np.ndarray):
        super().__init__()
        self.bits = bits

    def places(self, words: list[str]) -> np.ndarray:
        """The bit of each pair of neighbouring words."""
        hashes = self.of(words)
        return (mix(hashes[:-1]) ^ hashes[1:]) % np.uint64(MARKS)

    def among(self, words: list[str]) -> np.ndarray:
        """Where in a text marked patterns begin."""
        if len(words) < 3:
            return np.zeros(0, int)
        places = self.places(words)[:-1]
        return np.flatnonzero(self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1)


def marks(patterns: DataFrame) -> np.ndarray:
    """The bits of a table of patterns."""

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = Patterns(np.zeros(0, np.uint8))
        for frame in frames:
            yield pd.DataFrame({"place": [int(hashes.places(pattern.split(" "))[0]) for pattern in frame.pattern]})

    rows = patterns.select("pattern").mapInPandas(places, "place long").groupBy(
        F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
    rows, bits = rows.toPandas(), np.zeros(MARKS // 64, np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows.bits
    return bits.view(np.uint8)


def introduced(text: str, patterns: Patterns) -> Iterator[tuple[int, int, str]]:
    """Values without a fixed form that follow a marked pattern, and the pattern.

    A run of number groups is one value, reported from the first place that a pattern leads to."""
    words = text.lower().split()
    places = patterns.among(words)
    if not len(places):
        return
    known = sorted((start, end) for _, start, end in entities(text))
    found = list(WORD.finditer(text))
    ends, k, done = _run_ends(found), 0, -1
    for i in (places + 2).tolist():
        if i > done:
            start, end = _value(text, found[i].start(), found[ends[i]].end())
            done = ends[i]
            while k < len(known) and known[k][1] <= start:
                k += 1
            if start < end and all(a >= end or b <= start for a, b in known[k:k + 4]):
                yield start, end, f"{words[i - 2]} {words[i - 1]}"


def scan(text: Column) -> Column:
    """Entities of a text with their patterns."""

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[dict]:
            return [{"kind": kind, "start": start, "end": end, "value": text[start:end].lower(),
                     "pattern": _context(text, start)} for kind, start, end in entities(text)]

        return texts.map(of)

    return found(F.coalesce(text, F.lit("")))


def _count_uses(bits: np.ndarray) -> Callable:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = Patterns(bits)
        for batch in batches:
            uses = Counter(pattern for text in batch.text for *_, pattern in introduced(text, patterns))
            yield pd.DataFrame([*uses.items()], columns=["pattern", "others"])

    return count


def _find_uses(bits: np.ndarray) -> Callable:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = Patterns(bits)
        for batch in batches:
            yield pd.DataFrame(
                [(row, start, end, text[start:end].lower(), pattern) for row, text in zip(batch.row, batch.text)
                 for start, end, pattern in introduced(text, patterns)],
                columns=["row", "start", "end", "value", "pattern"])

    return find


def promising_patterns(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """``pattern`` of contexts with enough seeds that mostly introduce seeds.

    One reading of the texts counts the other uses; only these numbers are kept."""
    seeded = seeds.where("pattern is not null").groupBy("pattern").agg(
        F.count_distinct("value").alias("seeds"), F.count("*").alias("uses")).where(F.col("seeds") >= SUPPORT)
    seeded = seeded.select("pattern", "uses").checkpoint()
    others = texts.mapInPandas(_count_uses(marks(seeded)), "pattern string, others long").groupBy("pattern").agg(
        F.sum("others").alias("others"))
    share = F.col("uses") / (F.col("uses") + F.coalesce("others", F.lit(0)))
    return seeded.join(others, "pattern", "left").where(share >= SEEDED).select("pattern").checkpoint()


def reliable_patterns(mentions: DataFrame) -> DataFrame:
    """``(pattern, score)`` of contexts that nearly always introduce personal data.

    ``mentions`` has ``kind, value, pattern``, the kind being null where the form tells
    nothing.  The share of trusted values counts by values and by uses; the lower one holds."""
    edges = mentions.where("pattern is not null").groupBy("pattern", "value").agg(
        F.max(F.col("kind").isNotNull().cast("double")).alias("seed"), F.count("*").alias("times"))
    seeded = edges.groupBy("pattern").agg(F.sum("seed").alias("seeds")).where(F.col("seeds") >= SUPPORT)
    edges = edges.join(seeded.select("pattern"), "pattern").checkpoint()
    trust = edges.select("pattern", "value", "times", "seed", F.col("seed").alias("trust"))
    for _ in range(ROUNDS):
        scores = trust.groupBy("pattern").agg(F.least(
            F.avg("trust"), F.sum(F.col("trust") * F.col("times")) / F.sum("times")).alias("score"))
        best = edges.join(scores, "pattern").groupBy("value").agg(
            F.max(F.when(F.col("score") >= RELIABLE, F.col("score")).otherwise(0)).alias("best"))
        trust = edges.join(best, "value").withColumn("trust", F.greatest("seed", "best")).checkpoint()
    return scores.where(F.col("score") >= RELIABLE)


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``id_col, row, entities, learned`` for every row: spans ``(kind, start, end)`` in
    code points, end exclusive, found by form and found by context.

    ``row`` identifies the id and text, so that results can be joined to the documents.
    A null text is empty."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scanned = write_table(
        texts.select("id", F.xxhash64("id", "text").alias("row"), scan(F.col("text")).alias("found")),
        new_run_dir(spark, "personal_data"))
    seeds = scanned.select(F.explode("found").alias("m")).select("m.kind", "m.value", "m.pattern")
    texts = texts.select(F.xxhash64("id", "text").alias("row"), "text")
    promising = promising_patterns(seeds, texts)
    others = write_table(texts.mapInPandas(_find_uses(marks(promising)), CANDIDATES).join(promising, "pattern").select(
        "row", "start", "end", "value", "pattern"), new_run_dir(spark, "personal_data"))
    patterns = reliable_patterns(seeds.join(promising, "pattern").select("kind", "value", "pattern").union(
        others.select(F.lit(None).cast("string"), "value", "pattern")))
    learned = (
        others.join(patterns.select("pattern"), "pattern")
        .groupBy("row").agg(F.array_sort(F.collect_set(
            F.struct(F.lit(LEARNED).alias("kind"), "start", "end"))).alias("learned"))
    )
    known = F.transform("found", lambda m: F.struct(m["kind"], m["start"], m["end"]))
    return scanned.join(learned, "row", "left").select(
        F.col("id").alias(id_col), "row", known.alias("entities"),
        F.coalesce("learned", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("learned"))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def of(text: str, found) -> str:
            parts, done = [], 0
            for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if s["end"] > done:
                    parts += [text[done:s["start"]], f"[{s['kind']}]"] if s["start"] >= done else []
                    done = s["end"]
            return "".join([*parts, text[done:]])

        return pd.Series([text if text is None or found is None or not len(found) else of(text, found)
                          for text, found in zip(texts, spans)], dtype=object)

    return mask(text, spans)


def mask_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their personal data masked; all other columns stay."""
    row, spans = "_masked_row", "_masked_spans"
    found = find_personal_data(documents, id_col, text_col).groupBy(F.col("row").alias(row)).agg(
        F.first(F.concat("entities", "learned")).alias(spans)).where(F.size(spans) > 0)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        documents.withColumn(row, F.xxhash64(F.col(id_col), text)).join(found, row, "left")
        .withColumn(text_col, masked(F.col(text_col), F.col(spans))).select(documents.columns)
    )
