"""Find credentials in texts and link their parts.

Assignments to secret names, access key ids and long hexadecimal strings are found by
their form.  Other parts (user names, opaque strings, service addresses) are weak: each
is reported only where an identifier, a secret and an endpoint occur within one scope.

Everything is a column expression or a join.  Places come from the lengths of the text
between matches, and the interval join compares a part with the first and last part of
each role in its own and the neighbouring scopes, so it never pairs parts with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.workspace import new_run_dir, write_table

#: Code points within which parts belong together.
SCOPE = 200

ASSIGNED = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind: role, pattern, and least length of the value in its first group.
STRONG = {
    "assign": ("secret", r"(?i:password|passwd|secret|token|api_?key)" + ASSIGNED, 6),
    "access": ("identifier", r"(AKIA[A-Z0-9]+)", 20),
    "hex": ("secret", r"([0-9a-f]{24,})", 24),
}
WEAK = {
    "user": ("identifier", r"(?i:user_?name|user|login|client_?id|account)" + ASSIGNED, 3),
    "opaque": ("secret", r"([A-Za-z0-9+/_]{32,})", 32),
    "endpoint": ("endpoint", r"((?:https?|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+)", 10),
}
KINDS = [*STRONG, *WEAK]
SPAN = "struct<start:int,end:int,kind:string>"


def located(text: Column, kind: str, pattern: str, least: int) -> Column:
    """Spans of the leftmost matches that don't overlap and whose value is long enough."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        long_enough = F.length(F.regexp_extract(part["match"], pattern, 1)) >= least
        return F.struct(end.alias("at"), F.when(
            long_enough, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    found = F.aggregate(parts, start, step, lambda done: done["found"])
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _weak(text: Column) -> Column:
    """Weak parts of a text; none can count where no endpoint is."""
    found = F.concat(*(located(text, kind, pattern, least) for kind, (_, pattern, least) in WEAK.items()))

    def telling(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
        return (span["kind"] != "opaque") | mixed

    return F.when(F.contains(text, F.lit("://")), F.filter(found, telling)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _linked(parts: DataFrame) -> DataFrame:
    """Reported spans of each row that have all roles within their scope."""
    roles = {kind: role for kind, (role, *_) in (STRONG | WEAK).items()}
    role = F.create_map(*(F.lit(x) for pair in roles.items() for x in pair))[F.col("span.kind")]
    spans = parts.select("row", F.inline("spans")).select(
        "row", "span", "reported", role.alias("role"), F.floor(F.col("span.start") / SCOPE).alias("scope")).distinct()
    extents = spans.groupBy("row", "scope", "role").agg(
        F.min("span.start").alias("first"), F.max("span.start").alias("last")
    ).withColumn("scope", F.explode(F.array(*(F.col("scope") + k for k in (-1, 0, 1)))))
    at = F.col("span.start")
    near = F.least(F.abs(at - F.col("first")), F.abs(at - F.col("last"))) <= SCOPE
    weak = spans.where("reported").drop("role")
    return (
        weak.join(extents, ["row", "scope"]).where(near)
        .groupBy("row", "span").agg(F.count_distinct("role").alias("roles")).where("roles = 3")
        .groupBy("row").agg(F.collect_list("span").alias("linked"))
    )


def ordered(spans: Column) -> Column:
    """Spans by start, then by kind in the order of KINDS."""
    return F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
            s["end"], s["kind"]))),
        lambda s: F.struct(s["start"], s["end"], s["kind"]))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Returns ``id_col, strong, linked`` for every row: spans ``(start, end, kind)`` in code
    points, end exclusive, found by form and found by their company.

    A null text is empty.  Linked spans never overlap strong ones; weak parts that do, like
    an address with a token in it, still count as company."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = documents.select(F.col(id_col).alias("id"), text.alias("text"))
    strong = F.concat(*(located(F.col("text"), kind, pattern, least)
                        for kind, (_, pattern, least) in STRONG.items()))
    found = write_table(texts.select(
        "id", F.xxhash64("id", "text").alias("row"), ordered(strong).alias("strong"),
        _weak(F.col("text")).alias("weak")), new_run_dir(documents.sparkSession, "credentials"))

    def apart(w: Column) -> Column:
        return ~F.exists("strong", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"]))

    parts = found.where(F.size("weak") > 0).select("row", F.concat(
        F.transform("strong", lambda s: F.struct(s.alias("span"), F.lit(False).alias("reported"))),
        F.transform("weak", lambda w: F.struct(w.alias("span"), apart(w).alias("reported")))).alias("spans"))
    return found.join(_linked(parts), "row", "left").select(
        F.col("id").alias(id_col), "strong",
        ordered(F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))).alias("linked"))
