"""Count a text's sentencepiece tokens without making its ids.

Each distinct pre-token (a marked word, see ``pieces``) is segmented once per task
and only its number of pieces is kept; a text's count is the sum over its pre-token
frequencies.  No row leaves its partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardloom.llm import pieces


def token_count(text: Column, model: bytes) -> Column:
    """Number of tokens of ``text`` without begin or end ids; 0 for a null text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        processor = pieces.load(model)
        split = pieces.splitter(processor)
        table = pieces.WordTable(lambda word: len(pieces.segment(processor, word)))

        def of(text: str) -> int:
            table.trim()
            return sum(n * table[word] for word, n in Counter(split(text)).items())

        for batch in batches:
            yield batch.map(of).astype("int64")

    return count(F.coalesce(text, F.lit("")))
