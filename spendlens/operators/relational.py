"""Relational building blocks whose SQL semantics differ from the plain DataFrame call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import ci


def not_in(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """``column NOT IN (SELECT other_column FROM other)`` with SQL's NULL rules.

    One NULL on the right empties the result, an empty right side keeps every row, and a NULL on
    the left is dropped whenever the right side is non-empty. Planned as an anti join on the key plus
    a one-row guard, so a large right side is shuffled rather than broadcast, each of its keys once.
    """
    keys = other.select(F.col(other_column).alias("_k"))
    guard = keys.agg(F.max(F.col("_k").isNull().cast("int")).alias("_has_null"),
                     F.count(F.lit(1)).alias("_n"))
    kept = df.join(keys.filter(F.col("_k").isNotNull()).distinct(), df[column] == F.col("_k"), "left_anti")
    guarded = kept.crossJoin(F.broadcast(guard))
    keep = (F.col("_n") == 0) | ((F.coalesce(F.col("_has_null"), F.lit(0)) == 0) & F.col(column).isNotNull())
    return guarded.filter(keep).drop("_has_null", "_n")


def without_match(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Rows of ``df`` whose key matches no non-NULL key of ``other`` (NULLs on the right ignored)."""
    keys = other.select(F.col(other_column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return df.join(keys, df[column] == F.col("_k"), "left_anti")


def distinct_ignoring_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per group of values equal but for case and trailing spaces, showing each
    column's smallest spelling."""
    keys = [ci(c).alias(f"_g{i}") for i, c in enumerate(columns)]
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in columns]).select(*columns)
