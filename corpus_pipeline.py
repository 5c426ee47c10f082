"""Turn raw documents into a cleaned and encoded corpus.

Each stage takes the documents that its predecessor kept and returns those it keeps,
with the same columns; the last adds token ids.  ``run`` applies all of them and stores
every stage's result, so that a stopped worker never costs more than one stage.

A null text has no language and is dropped by the first stage.  Where ids are missing or
repeated, rows are told apart by a number of their own, so every row is judged by its text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardloom.llm import decontamination, language_id, minhash, personal_data, piece_codec, pieces
from cardloom.workspace import new_run_dir, send_small_batches, write_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language can't be told with any confidence."""
    send_small_batches(spark)
    model = language_id.fit(docs)
    return docs.where(language_id.predict(F.col("text"), model)["accepted"])


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while the documents have such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_key(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents, and a column that differs in all rows: their id, or a stored number."""
    n = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if n.rows == n.ids:
        return docs, "doc_id"
    key = unused_name(docs, "row_number")
    return write_table(docs.withColumn(key, F.monotonically_increasing_id()),
                       new_run_dir(spark, "corpus/numbered")), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the lowest id."""
    send_small_batches(spark)
    keyed, key = with_key(spark, docs)
    dropped = minhash.near_duplicates(keyed, key).where("not kept").select(key)
    return keyed.join(dropped, key, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    keyed, key = with_key(spark, docs)
    leaks = decontamination.find_benchmark_items(keyed, benchmark, key).select(key).distinct()
    return keyed.join(leaks, key, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in place of the data itself.

    A column ``n_chars`` gets the new length of the text."""
    send_small_batches(spark)
    text = personal_data.mask_documents(docs)
    if "n_chars" not in docs.columns:
        return text
    return text.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, and whether decoding them restores the text.

    They are named ``token_ids`` and ``restored``, with an underscore more where the
    documents have such columns."""
    send_small_batches(spark)
    found = piece_codec.round_trip(
        F.col("text"), pieces.model_bytes(), "token_ids array<int>, restored boolean",
        lambda text, ids, decoded: (ids, decoded == text))
    encoded = unused_name(docs, "encoded")
    return docs.withColumn(encoded, found).select(*docs.columns, *(
        F.col(encoded)[name].alias(unused_name(docs, name)) for name in ("token_ids", "restored")))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_run_dir(spark, f"corpus/{name}"))
    return docs
