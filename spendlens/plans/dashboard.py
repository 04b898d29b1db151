"""The dashboard table: monthly measures by every combination of three labels, with all subtotals."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.operators.star import lookup, one_spelling
from spendlens.sources.wallet import distinct_rows

LABELS = ["transaction_type", "payment_platform", "payment_method"]
UNKNOWN, ALL = "unknown", "all"


def wallet_monthly_cube(tx: DataFrame, scenario: DataFrame, platform: DataFrame, channel: DataFrame,
                        unique: bool = False) -> DataFrame:
    """Rows, successes, successful amount and successful customers per month and combination of labels.

    Each label may also be ``all``. Distinct customers cannot be added up, so rows are first reduced to one
    per month, labels and customer. For each of the eight combinations, only the first of a customer's
    successful rows with the same labels then counts the customer. These counts add up like the other
    measures, so that all subtotals come from one small table. A busy customer is small from the first step on.
    """
    rows = distinct_rows(tx.select("transaction_id", "customer_id", "scenario_id", "platform_id", "payment_channel_id",
                                   "status_id", "charged_amount", "transaction_time"), unique)
    rows = lookup(rows, one_spelling(scenario, "transaction_type"), "scenario_id", columns=["transaction_type"])
    rows = lookup(rows, one_spelling(platform, "payment_platform"), "platform_id", columns=["payment_platform"])
    rows = lookup(rows, one_spelling(channel, "payment_method"), "payment_channel_id", columns=["payment_method"], text_key=False)
    success = F.col("status_id") == 1
    month = [F.year("transaction_time").cast("int").alias("year"), F.month("transaction_time").cast("int").alias("month")]
    per = rows.groupBy(*month, *[F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in LABELS], "customer_id").agg(
        F.count(F.lit(1)).alias("total_trans"), F.count(F.when(success, 1)).alias("success_trans"),
        F.sum(F.when(success, F.col("charged_amount"))).alias("success_amount"))
    # A customer has at most one row per combination of labels here. Looking back over these takes one sort;
    # they are brought together first, so that the structs below are not shuffled.
    per = per.repartition("customer_id", "year", "month").withColumn("_success", F.col("success_trans") > 0)
    earlier = W.partitionBy("customer_id", "year", "month", "_success").orderBy(*LABELS).rowsBetween(W.unboundedPreceding, -1)
    per = per.withColumn("_earlier", F.collect_list(F.struct(*LABELS)).over(earlier))

    def is_first(kept: list[str]) -> Column:
        same = lambda row: reduce(and_, [row[c] == F.col(c) for c in kept], F.lit(True))
        return F.col("_success") & ~F.exists("_earlier", same)

    views = [[c for c, out in zip(LABELS, gone) if not out] for gone in product((False, True), repeat=len(LABELS))]
    measures = ["total_trans", "success_trans", "success_amount"]
    cells = per.groupBy("year", "month", *LABELS).agg(
        *[F.sum(c).alias(c) for c in measures], *[F.count_if(is_first(kept)).alias(f"_customers_{i}") for i, kept in enumerate(views)])
    customers = [F.when(F.grouping_id() == i, F.sum(f"_customers_{i}")) for i in range(len(views))]
    cube = cells.groupingSets([["year", "month", *kept] for kept in views], "year", "month", *LABELS).agg(
        *[F.sum(c).alias(c) for c in measures], F.coalesce(*customers).alias("customers"))
    return cube.withColumns({c: F.coalesce(c, F.lit(ALL)) for c in LABELS})


def write_cube(cube: DataFrame, path: str) -> DataFrame:
    """Write the table partitioned by year, replacing what an earlier run left there, and read it back."""
    cube.write.mode("overwrite").partitionBy("year").parquet(path)
    return cube.sparkSession.read.parquet(path).select(*[F.col(c).cast(cube.schema[c].dataType).alias(c) for c in cube.columns])
