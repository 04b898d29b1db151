"""Joins that stay balanced when one key holds a large share of the rows.

A key is hot when it holds more than ``fraction`` of the big side's rows, so at most
``1 / fraction`` keys can be hot: the hot-key list has a proven size bound and is broadcast. Rows
of hot keys are spread over ``salts`` sub-keys by a hash of a row column; the small side is
copied once per sub-key for hot keys only. Every other key joins as usual. The whole plan stays
lazy: the hot keys come from a partial aggregate inside the same query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.sources.wallet import MAX_BROADCAST_ROWS, fits_broadcast

DEFAULT_FRACTION = 0.001


def hot_keys(big: DataFrame, key: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Keys holding more than ``fraction`` of ``big``'s rows (at most ``1 / fraction`` of them)."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows").alias("_total"))
    hot = counts.crossJoin(F.broadcast(total)).filter(F.col("_rows") > F.col("_total") * F.lit(fraction))
    return hot.select(key, F.lit(True).alias("_hot"))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str = "left", salt_by: str = "transaction_id",
                fraction: float = DEFAULT_FRACTION, salts: int | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of hot keys spread over ``salts`` tasks, by default one per shuffle partition.

    ``small`` is copied per salt for hot keys. A row of ``big`` meets one of the copies, so the result does
    not change; ``small`` should have few rows per key. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    salts = salts or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = F.broadcast(hot_keys(big, key, fraction))
    salted_big = (big.join(hot, key, "left")
                  .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(salt_by), F.lit(salts)))
                              .otherwise(F.lit(0)).cast("int"))
                  .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_small = (small.join(hot, key, "left")
                    .withColumn("_salt", F.explode(copies.cast("array<int>")))
                    .drop("_hot"))
    return salted_big.join(salted_small, [key, "_salt"], how).drop("_salt")


def balanced_join(big: DataFrame, small: DataFrame, key: str, how: str = "left", salt_by: str = "transaction_id",
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``big.join(small, key, how)``: ``small`` is broadcast while it is checked to be small, else the join is salted."""
    if fits_broadcast(small, max_broadcast_rows):
        return big.join(F.broadcast(small), key, how)
    return salted_join(big, small, key, how, salt_by)
