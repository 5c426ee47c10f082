"""Sequence numbers and surrogate keys without a single-partition window.

``Window.orderBy`` with no partitioning pulls every row into one task.  Here the
rows are range-partitioned on the ordering columns, numbered inside each
partition, and shifted by the row counts of the partitions before them; only the
per-partition counts (one row per partition) are combined centrally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardloom.workspace import root_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "row_number",
    offset: Column | int = 0,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order_by``
    (plus ``offset``).  The ordering columns must identify rows uniquely for the
    numbering to be deterministic."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _cols(order_by)
    root_dir(spark)
    # Partition ids and positions are physical: the tagged rows are materialised
    # once (a reliable checkpoint) so that the counts and the numbering below
    # read the same partitioning, whatever adaptive execution does on re-reads.
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over at most `n` rows.
    starts = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"),
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + local + 1 + off).cast("bigint"))
        .drop("_part", "_mono", "_start")
    )


def append_members(
    dim: DataFrame | None,
    candidates: DataFrame,
    natural_key: str,
    key_name: str,
    order_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Return ``dim`` plus the candidate rows whose natural key is not yet in it.

    New members get keys above the current maximum, numbered in ``order_by``
    order (default: the natural key).  Existing members keep keys and values.
    A NULL natural key never becomes a member and never blocks another key
    (an anti-join, not ``NOT IN``).
    """
    fresh = candidates.filter(F.col(natural_key).isNotNull()).dropDuplicates([natural_key])
    if dim is None:
        return global_row_number(fresh, order_by or [natural_key], key_name)
    new = fresh.join(dim.select(natural_key), natural_key, "left_anti")
    # The highest key given so far: a single scalar comes back to the driver.
    top = dim.agg(F.max(key_name)).first()[0] or 0
    keyed = global_row_number(new, order_by or [natural_key], key_name, offset=int(top))
    return dim.unionByName(keyed.select(*dim.columns))
