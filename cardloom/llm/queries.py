"""Each operator applied with its production settings to the stored tables.

Every function takes a session and the folder of the tables, reads whole tables and
returns one row per document or vector unless it says otherwise."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm import (
    collocations, credentials, decontamination, language_id, language_model, minhash, personal_data, piece_codec,
    pieces, quality, repeats, token_counts, vector_links, whitening,
)

TOKEN_LIMIT = 4096
#: Phrases reported for each language.
BEST_PHRASES = 2000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the text."""

    def digests(_: str, ids: np.ndarray, decoded: str) -> tuple[int, str, str]:
        return (len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                sha256(decoded.encode("utf-8", "replace")).hexdigest())

    found = piece_codec.round_trip(F.col("text"), pieces.model_bytes(),
                                   "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
    return table(spark, data_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), pieces.model_bytes()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def left_out(parts: int, part: int = 2) -> Column:
    """A fixed share of the documents, by id, that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in four is left out of training."""
    documents = table(spark, data_dir, "documents")
    model = language_id.fit(documents.where(~left_out(4)))
    predicted = documents.select(
        "doc_id", left_out(4).alias("held_out"),
        language_id.predict(F.col("text"), model).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                            "found.score", "found.accepted")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"), length=4)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vector_links.near_duplicates(table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 100 bytes seen earlier."""
    return repeats.remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; one in seven is left out of the counts."""
    documents = table(spark, data_dir, "documents")
    scored = language_model.score_texts(documents, ~left_out(7))
    return scored.withColumn("held_out", left_out(7))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document, with a digest of those found by their form."""
    found = credentials.find_secrets(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(of_kind("strong", kind).alias(f"n_{kind}") for kind in credentials.STRONG),
        F.sha2(span_list(F.col("strong")), 256).alias("base_sha256"),
        span_list(credentials.ordered(F.concat("strong", "linked"))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, with a digest of that found by its form."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", *(of_kind("entities", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(span_list(F.col("entities")), 256).alias("base_sha256"),
        span_list(F.concat("entities", "learned")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item: one row for each pair."""
    return decontamination.find_benchmark_items(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most surprisingly."""
    phrases, totals = collocations.count_phrases(table(spark, data_dir, "documents"))
    return collocations.best_phrases(collocations.score_phrases(phrases, totals), BEST_PHRASES).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the sixteen leading components, one row for each component."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one in three is left out of training."""
    documents = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~left_out(3, 1)).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(documents.select("doc_id", "text"), labels)
    return documents.select("doc_id", left_out(3, 1).alias("held_out"), quality.score(F.col("text"), model).alias(
        "score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
