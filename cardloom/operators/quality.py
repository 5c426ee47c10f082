"""Declared-constraint checks as queries: duplicates, orphans and row rules.

Each check returns the offending keys, so a load can quarantine them, report
them, or refuse to publish (see :func:`require_empty`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str | Sequence[str], table_name: str) -> DataFrame:
    """(table_name, key_value, occurrences) for natural keys seen more than once.
    A count per key aggregates partially before the shuffle, so a hot key costs
    one row per task."""
    cols = [key] if isinstance(key, str) else list(key)
    key_text = (
        F.col(cols[0]).cast("string") if len(cols) == 1
        else F.to_json(F.struct(*[F.col(c) for c in cols]))
    )
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), key_text.alias("key_value"), "occurrences")
    )


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, child_name: str) -> DataFrame:
    """(child, key_value, rows): non-null references with no exactly equal parent.

    Child rows are first counted per reference value, so a hot value reaches the
    anti-join as one row; the parent side is reduced to its distinct keys.
    """
    counted = (
        child.filter(F.col(fk).isNotNull())
        .groupBy(F.col(fk).alias("_k"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(F.col(pk).alias("_k")).distinct()
    return counted.join(keys, "_k", "left_anti").select(
        F.lit(child_name).alias("child"), F.col("_k").cast("string").alias("key_value"), "rows"
    )


def _union(parts: list[DataFrame], like: DataFrame) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintViolation(RuntimeError):
    pass


def require_empty(violations: DataFrame, what: str) -> None:
    """Fail the run when any violation exists."""
    if not violations.isEmpty():
        sample = [r.asDict() for r in violations.limit(5).collect()]
        raise ConstraintViolation(f"{what}: constraint violations, e.g. {sample}")


def table_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared rule of :mod:`cardloom.schemas` checked over the given
    stored tables: (table_name, check_name, key_value).

    Checks: not-null keys and columns, maximum lengths, ``hp >= 0``, primary
    keys and unique names, and references to a parent (a NULL reference
    passes).  Tables absent from ``tables`` are not checked.
    """
    from cardloom import schemas as SC

    parts: list[DataFrame] = []

    def key_of(table: str) -> F.Column:
        cols = SC.PRIMARY_KEYS[table]
        if len(cols) == 1:
            return F.col(cols[0]).cast("string")
        return F.to_json(F.struct(*cols))

    def shaped(df: DataFrame, table: str, check: str) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
            key_of(table).alias("key_value"),
        )

    for table, df in tables.items():
        pk = SC.PRIMARY_KEYS[table]
        for c in pk + SC.NOT_NULL.get(table, []):
            parts.append(shaped(df.filter(F.col(c).isNull()), table, f"not_null:{c}"))
        for c, n in SC.MAX_LENGTH.get(table, {}).items():
            parts.append(shaped(df.filter(F.char_length(c) > n), table, f"max_length:{c}"))
        for cols in [pk] + [[u] for u in SC.UNIQUE.get(table, [])]:
            dup = duplicate_keys(df, cols, table).select(
                "table_name", F.lit("unique:" + ",".join(cols)).alias("check_name"), "key_value"
            )
            parts.append(dup)
    if "silver_cards" in tables:
        parts.append(shaped(tables["silver_cards"].filter(F.col("hp") < 0),
                            "silver_cards", "check:hp_non_negative"))
    for (child, fk), (parent, pkc) in SC.FOREIGN_KEYS.items():
        if child in tables and parent in tables:
            parts.append(
                orphans(tables[child], fk, tables[parent], pkc, child).select(
                    F.col("child").alias("table_name"),
                    F.lit(f"foreign_key:{fk}").alias("check_name"),
                    "key_value",
                )
            )
    return _union(parts, None)
