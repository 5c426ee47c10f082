"""Whiten embeddings: project them on the leading components of their covariance, scaled to
variance one.

Entries are first written as whole 64ths.  Mean and covariance are those of the distinct
vectors, so copies don't pull the components towards themselves.  Sums over all vectors are
made by Spark from one partial sum for each batch of rows; only numbers for each pair of
dimensions reach the planning process, which finds the components (see ``spectrum``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.spectrum import leading_pairs
from cardloom.workspace import new_run_dir, write_table

STEPS, OFFSET = 64, 1_000_000
#: Components whose variance is a smaller share of the total are rounding noise.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    #: Number of distinct vectors, and the sum of their entries by dimension.
    n: int
    sums: list[int]
    #: Components as columns, divided by the square roots of their variances.
    scaled: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean, without losing digits to large entries."""
        middle, rest = zip(*(divmod(total, self.n) for total in self.sums))
        return (vectors - np.array(middle)) - np.array(rest) / self.n

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Exact sums of squares of ``n`` times the centred entries; None beyond 64 bits."""
        middle = np.array([total // self.n for total in self.sums])
        off = [total % self.n for total in self.sums]
        near = vectors - middle
        reach = self.n * (int(np.abs(near).max(initial=0)) + 1)
        if reach * reach * max(len(off), 1) < 1 << 62:
            return ((self.n * near - np.array(off)) ** 2).sum(axis=1).tolist()
        exact = (sum((self.n * x - o) ** 2 for x, o in zip(row, off)) for row in near.tolist())
        return [total if total < 1 << 63 else None for total in exact]


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` whose vector has finite entries only, with its whole 64ths as ``whole``.

    A vector with fewer entries than the longest one is left out too."""
    entry = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    finite = F.forall(F.col(vector_col), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(vector_col).isNotNull() & finite).withColumn(
        "whole", F.transform(entry, lambda c: F.floor(c * STEPS) + OFFSET))
    longest = rows.agg(F.max(F.size("whole"))).first()[0] or 0
    return rows.where(F.size("whole") == longest)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sums over all batches of rows of the numbers that ``part`` makes of a batch."""

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                numbers = part(_matrix(frame.whole))
                total = numbers if total is None else total + numbers
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "number": total.ravel()})

    rows = vectors.select("whole").mapInPandas(parts, f"place long, number {kind}").groupBy("place").agg(
        F.sum("number").alias("number")).orderBy("place").toPandas()
    return rows.number.to_numpy()


def fit(vectors: DataFrame, components: int) -> tuple[Whitening | None, float]:
    """The whitening of the distinct vectors in ``whole``, and how far the covariance of the
    whitened vectors is from the identity at most.  None if no component has any variance."""
    distinct = write_table(vectors.select("whole").distinct(), new_run_dir(vectors.sparkSession, "whitening"))
    n = distinct.count()
    if not n:
        return None, 0.0
    sums = [int(total) for total in _summed(distinct, lambda rows: rows.sum(axis=0), "long")]
    model = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0))

    def products(rows: np.ndarray) -> np.ndarray:
        rows = model.centred(rows)
        return rows.T @ rows

    covariance = _summed(distinct, products, "double").astype(float).reshape(len(sums), -1) / n
    values, found = leading_pairs((covariance + covariance.T) / 2, components)
    total = covariance.trace()
    values, found = values[values > LEAST_SHARE * total], found[:, values > LEAST_SHARE * total]
    if not len(values):
        return None, 0.0
    model = Whitening(n, sums, found / np.sqrt(values), values / total)

    def whitened(rows: np.ndarray) -> np.ndarray:
        rows = model.centred(rows) @ model.scaled
        return np.concatenate([rows.sum(axis=0)[None], rows.T @ rows])

    moments = _summed(distinct, whitened, "double").astype(float).reshape(len(values) + 1, -1) / n
    error = np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(values))).max()
    return model, float(error)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 16) -> DataFrame:
    """Returns ``id_col, component, n, deviation, whitened, explained, identity_error``, one row
    for each vector and component, the first having most variance.

    Rows whose vector is null or has null, NaN or infinite entries give nothing.  Repeated rows
    and ids each keep their rows.  ``deviation`` is the exact squared distance from the mean,
    times ``n`` squared; null if it needs more than 64 bits."""
    rows = usable(vectors, vector_col)
    model, error = fit(rows, components)
    kind = vectors.schema[id_col].dataType.simpleString()
    columns = (f"id {kind}, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame) and model:
                whole, k = _matrix(frame.whole), len(model.explained)
                yield pd.DataFrame({
                    "id": frame.id.repeat(k).to_numpy(), "component": np.tile(np.arange(1, k + 1), len(frame)),
                    "n": model.n, "deviation": pd.array(model.deviations(whole), "Int64").repeat(k),
                    "whitened": (model.centred(whole) @ model.scaled).ravel(),
                    "explained": np.tile(model.explained, len(frame)), "identity_error": error})

    return rows.select(F.col(id_col).alias("id"), "whole").mapInPandas(project, columns).withColumnRenamed("id", id_col)
