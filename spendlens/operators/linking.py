"""Groups records that are connected by links, however long the chain.

Links are a DataFrame and stay one. Each round moves every record's larger neighbours to its smallest
one, then its smaller neighbours too, until each group is a star around its smallest record. The rounds
grow with the logarithm of the longest chain. A record with very many links is spread over many tasks, and
no group is ever held in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.skew import salted_join
from spendlens.session import persist_table


def _with_least(links: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` with ``least``, the smallest of ``a`` and everything it is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("least"))
    return salted_join(links, least, "a", "inner", salt_by="b")


def _is_settled(links: DataFrame) -> bool:
    """Whether each ``a`` has a single ``b``, and none is the ``b`` of another."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("to")), F.struct(F.col("b").alias("id"), F.col("b").alias("to"))))
    per = links.select(ends.alias("_e")).groupBy("_e.id").agg(F.min("_e.to").alias("_low"), F.max("_e.to").alias("_high"))
    return per.filter("_low <> _high").isEmpty()


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected to, for every id that is not its own root.

    ``links`` has the integer columns ``a`` and ``b``, in any order and with repeats; NULLs link nothing.
    """
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = persist_table(pairs.distinct(), "links")
    while not _is_settled(pairs):
        both = pairs.union(pairs.select("b", "a"))
        larger = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        moved = F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        pairs = _with_least(larger).select(moved.alias("_e")).select("_e.*").filter("a <> b")
        pairs = persist_table(pairs.distinct(), "links")
    return pairs.toDF("id", "root")
