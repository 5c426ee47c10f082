"""Encode texts to sentencepiece ids and decode ids to texts.

Encoding segments each distinct marked word once per task and joins the ids back
in the order of the text's words (see ``pieces``), which gives exactly the ids that
the library gives for the whole text.  All are column expressions: no row leaves its
partition, and a lost task repeats only its own rows.

A null text is encoded as the empty text and null ids decode to the empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.llm import pieces


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


class Codec:
    """Encodes and decodes the texts of one task; ids of distinct marked words are kept."""

    def __init__(self, model: bytes, end: bool = True):
        self.processor = pieces.load(model)
        self.split = pieces.splitter(self.processor)
        self.words = pieces.WordTable(lambda word: _packed(pieces.segment(self.processor, word)))
        self.last = _packed([self.processor.eos_id()] if end else [])

    def encode(self, text: str) -> np.ndarray:
        self.words.trim()
        return np.frombuffer(b"".join([*map(self.words.__getitem__, self.split(text)), self.last]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


def encode(text: Column, model: bytes, end: bool = True) -> Column:
    """Ids of ``text`` as ``array<int>``, followed by the model's end id if ``end``."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(model, end)
        for batch in batches:
            yield batch.map(codec.encode)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, model: bytes) -> Column:
    """The text of an ``array<int>`` of ids; end ids add nothing to it."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(model)
        for batch in batches:
            yield batch.map(codec.decode)

    return text(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, model: bytes, columns: str, of: Callable[[str, np.ndarray, str], tuple],
               end: bool = True) -> Column:
    """Encode ``text`` and decode it again, and keep what ``of`` makes of text, ids and decoded text.

    ``columns`` declares the fields that ``of`` returns.  Only these leave the task's Python
    process, so long texts needn't be held there and in the JVM at once."""

    @F.pandas_udf(columns)
    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec, names = Codec(model, end), [column.split()[0] for column in columns.split(", ")]
        for batch in batches:
            yield pd.DataFrame([of(text, ids := codec.encode(text), codec.decode(ids)) for text in batch], columns=names)

    return kept(F.coalesce(text, F.lit("")))
