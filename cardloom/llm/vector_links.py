"""Near-duplicate vectors by an exact metric range join.

Angles between vectors are a metric.  Every vector belongs to the cell of its nearest
pivot, and the triangle inequality tells which other cells can hold a vector within the
range.  Each pair of cells within reach is joined by itself, on matrix products of at
most ``CELL_ROWS`` by ``CELL_ROWS`` vectors; larger cells are divided.  Pivots affect
only the amount of work, never the result.  Where vectors spread so evenly that no
cell is out of reach of another, all pairs of cells are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.components import connected_components
from cardloom.workspace import new_run_dir, write_table

CELL_ROWS = 4096
MOST_PIVOTS = 256
PRODUCT_ROWS = 512
#: Angles near zero lose digits in the arc cosine; reach is widened by this much.
ROUNDING = 1e-6

RESULT = "node long, n_links long, root long"


def _units(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows of length one; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)  # squares of extreme values stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _linked(rows: np.ndarray, columns: np.ndarray, cosine: float) -> np.ndarray:
    return np.concatenate([
        rows[k:k + PRODUCT_ROWS] @ columns.T >= cosine for k in range(0, len(rows), PRODUCT_ROWS)
    ])


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column with links, the lowest column its links reach."""
    none = linked.shape[1]
    of_columns = np.arange(none)
    while True:
        of_rows = np.where(linked, of_columns, none).min(axis=1)
        lower = np.minimum(of_columns, np.where(linked, of_rows[:, None], none).min(axis=0))
        if (lower == of_columns).all():
            return of_rows, of_columns
        of_columns = lower


def _join_cells(cosine: float, size: int):
    def join(pair: tuple, group: pd.DataFrame) -> pd.DataFrame:
        first, second = pair
        sides = [group[group.cell == cell] for cell in ([first] if first == second else [first, second])]
        if any(side.empty for side in sides):
            return pd.DataFrame({"node": [], "n_links": [], "root": []}).astype("int64")
        a, b = sides[0], sides[-1]
        units = [_units(side.vector, size) for side in sides]
        linked = _linked(units[0], units[-1], cosine)
        if first == second:
            np.fill_diagonal(linked, False)
        rows, columns = linked.any(axis=1).nonzero()[0], linked.any(axis=0).nonzero()[0]
        linked = linked[np.ix_(rows, columns)]
        a, b = a.iloc[rows], b.iloc[columns]
        if a.empty:
            return pd.DataFrame({"node": [], "n_links": [], "root": []}).astype("int64")
        of_rows, of_columns = _roots(linked)
        nodes = b.node.to_numpy()
        out = [pd.DataFrame({"node": a.node, "n_links": linked @ b.copies.to_numpy(),
                             "root": nodes[of_rows]})]
        again = 0 if first == second else 1  # in one cell, rows and columns are the same vectors
        out.append(pd.DataFrame({"node": b.node, "n_links": again * (a.copies.to_numpy() @ linked),
                                 "root": nodes[of_columns]}))
        return pd.concat(out)

    return join


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``cosine`` or more.

    Returns ``id_col, n_links, component_id, kept`` for every row: the number of other
    rows linked to it, the lowest id that links reach, and whether the row has that id.
    Null or zero vectors and those with null or non-finite components link with nothing.
    Vectors of unequal length are compared as if the shorter ended in zeros."""
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("vector")))
    classes = write_table(
        rows.where("node is not null").groupBy("node").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")),
        new_run_dir(spark, "vector_links"))
    count, size = classes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    n_pivots = min(MOST_PIVOTS, math.ceil(count / CELL_ROWS))
    chosen = classes.orderBy("node").select("vector").limit(n_pivots).toPandas()
    if chosen.empty:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = _units(chosen.vector, size)
    reach = math.acos(cosine) + ROUNDING

    @F.pandas_udf("home int, angle double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            angles = np.arccos(np.clip(_units(batch, size) @ pivots.T, -1, 1))
            yield pd.DataFrame({"home": angles.argmin(axis=1), "angle": angles.min(axis=1)})

    homes = classes.select(nearest("vector").alias("place")).select("place.*")
    extents = homes.groupBy("home").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).toPandas()
    parts, radius = np.ones(len(pivots), int), np.full(len(pivots), -np.inf)
    parts[extents.home] = -(-extents.n // CELL_ROWS)
    radius[extents.home] = extents.radius
    start = np.concatenate([[0], parts.cumsum()])

    @F.pandas_udf("cell int, others array<int>")
    def cells(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for node, vector in batches:
            angles = np.arccos(np.clip(_units(vector, size) @ pivots.T, -1, 1))
            home = angles.argmin(axis=1)
            near = (angles <= angles.min(axis=1)[:, None] + 2 * reach) & (angles <= radius + reach)
            near[np.arange(len(home)), home] = True
            yield pd.DataFrame({
                "cell": start[home] + node.to_numpy() % parts[home],
                "others": [np.repeat(row, parts).nonzero()[0] for row in near],
            })

    placed = (
        classes.withColumn("place", cells("node", "vector"))
        .select("node", "copies", "vector", "place.cell", F.explode("place.others").alias("other"))
        .withColumns({"first": F.least("cell", "other"), "second": F.greatest("cell", "other")})
    )
    found = write_table(
        placed.groupBy("first", "second").applyInPandas(_join_cells(cosine, size), RESULT),
        new_run_dir(spark, "vector_links"))

    counts = found.groupBy("node").agg(F.sum("n_links").alias("linked"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = classes.select("node", "id", "copies").join(
        components.withColumnRenamed("id", "node"), "node", "left").join(counts, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    lowest = members.groupBy("component").agg(F.min("id").alias("component_id"))
    members = members.join(lowest, "component").select(
        "node", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = rows.select("id", "node").join(members, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "id"))
    return result.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
