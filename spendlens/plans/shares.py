"""Counts and shares by dimension: category counts, top types with their share of the total,
parent shares, monthly reach and one-row volume mixes.

Totals are derived from the grouped rows, never by a second pass over transactions. Windows
here run over at most one row per dimension value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.numbers import percent_text, ratio
from spendlens.functions.text import ci, ci_equals
from spendlens.operators.star import lookup
from spendlens.plans.reliability import success_statuses
from spendlens.sources.wallet import distinct_rows


def _month():
    return F.month("transaction_time").cast("int").alias("month")


def _successful_by_status(tx: DataFrame, status: DataFrame, columns: Sequence[str], unique: bool) -> DataFrame:
    """Rows whose status description reads 'success', counted once."""
    rows = tx.select(*dict.fromkeys(["transaction_id", "status_id", *columns]))
    rows = rows.join(success_statuses(status).drop("is_success"), "status_id", "left_semi")
    return distinct_rows(rows, unique)


def count_by_dimension(tx: DataFrame, scenario: DataFrame, by: str = "category", unique: bool = False) -> DataFrame:
    """Successful rows per scenario attribute; spellings differing in case or trailing spaces merge
    and show their smallest spelling."""
    rows = tx.filter(F.col("status_id") == 1).select("transaction_id", "scenario_id")
    rows = distinct_rows(lookup(rows, scenario, "scenario_id", "inner", columns=[by]), unique)
    per = rows.groupBy(ci(by).alias("_g")).agg(F.min(by).alias(by), F.count(F.lit(1)).alias("number_trans"))
    return per.drop("_g")


def share_of_total(tx: DataFrame, scenario: DataFrame, status: DataFrame, n: int = 5,
                   unique: bool = False) -> DataFrame:
    """The ``n`` types with most successful rows, with the total over all types and the percent."""
    rows = _successful_by_status(tx, status, ["scenario_id"], unique)
    rows = lookup(rows, scenario, "scenario_id", columns=["transaction_type"])
    per = rows.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("number_trans"))
    per = per.withColumn("total_trans", F.sum("number_trans").over(W.partitionBy(F.lit(0))).cast("long"))
    top = per.orderBy(F.col("number_trans").desc(), F.col("transaction_type").asc_nulls_first()).limit(n)
    return top.withColumn("pct", percent_text("number_trans", "total_trans"))


def share_of_parent(tx: DataFrame, scenario: DataFrame, status: DataFrame, unique: bool = False) -> DataFrame:
    """Each category's count and percent within its transaction type; missing labels read 'NULL'."""
    rows = _successful_by_status(tx, status, ["scenario_id"], unique)
    rows = lookup(rows, scenario, "scenario_id", columns=["transaction_type", "category"])
    rows = rows.select(F.coalesce("transaction_type", F.lit("NULL")).alias("transaction_type"),
                       F.coalesce("category", F.lit("NULL")).alias("category"))
    per = (rows.groupBy("transaction_type", ci("category").alias("_g"))
           .agg(F.min("category").alias("category"), F.count(F.lit(1)).alias("transaction_count"))
           .drop("_g"))
    type_total = F.sum("transaction_count").over(W.partitionBy("transaction_type"))
    return per.withColumn("pct", percent_text("transaction_count", type_total))


def share_of_parent_full(tx: DataFrame, scenario: DataFrame, status: DataFrame, unique: bool = False) -> DataFrame:
    """Category counts beside type counts matched by a full outer join on type.

    NULL types never match, so their category rows get no type total and the NULL type's total
    appears on a row of its own.
    """
    rows = _successful_by_status(tx, status, ["scenario_id"], unique)
    rows = lookup(rows, scenario, "scenario_id", columns=["transaction_type", "category"])
    by_category = (rows.groupBy("transaction_type", ci("category").alias("_g"))
                   .agg(F.min("category").alias("category"), F.count(F.lit(1)).alias("number_trans_category"))
                   .drop("_g"))
    by_type = rows.groupBy(F.col("transaction_type").alias("_type")).agg(
        F.count(F.lit(1)).alias("number_trans_type"))
    joined = by_category.join(by_type, by_category["transaction_type"] == by_type["_type"], "full")
    return joined.select("transaction_type", "category", "number_trans_category", "number_trans_type",
                         percent_text("number_trans_category", "number_trans_type").alias("pct"))


def monthly_reach(tx: DataFrame) -> DataFrame:
    """Distinct customers per month over the distinct customers of the whole slice.

    Distinct counts ignore repeated deliveries, so no repeat removal is needed.
    """
    rows = tx.select("customer_id", "transaction_time")
    per = rows.groupBy(_month()).agg(F.count_distinct("customer_id").alias("number_customer"))
    total = rows.agg(F.count_distinct("customer_id").alias("total_customer_year"))
    return (per.crossJoin(F.broadcast(total))
            .withColumn("percentage_month", ratio("number_customer", "total_customer_year")))


def mix(rows: DataFrame, buckets: Mapping[str, Column], denominator: Column,
        by: Sequence[Column] = ()) -> DataFrame:
    """One percent-text column per bucket: its rows over ``denominator``'s non-NULL count.

    ``buckets`` maps output names to row conditions. Without ``by`` the result is exactly one row.
    """
    counts = [F.count(F.when(cond, 1)).alias(name) for name, cond in buckets.items()]
    grouped = rows.groupBy(*by) if by else rows.groupBy()
    per = grouped.agg(*counts, F.count(denominator).alias("_denominator"))
    keys = [c for c in per.columns if c not in buckets and c != "_denominator"]
    return per.select(*keys, *[percent_text(name, "_denominator").alias(name) for name in buckets])


# Transaction types of the type mix: output column and the type it counts.
TYPE_BUCKETS = {
    "payment": "Payment", "inter_bank_transfer": "Inter Bank Transfer", "credit_card_billing": "Credit Card Billing",
    "withdraw": "Withdraw", "top_up_account": "Top-up account",
}
# Platforms of the platform mix: output column and platform id.
PLATFORM_BUCKETS = {"android": "P1", "ios": "P2", "web": "P3"}
# Payment channels of the channel mix: output column and channel id.
CHANNEL_BUCKETS = {"credit": 11, "bank_account": 12, "balance": 13, "local_card": 14, "debit": 15}
# Failure kinds of the monthly failure mix: output column and the status codes it counts.
FAILURE_BUCKETS = {
    "expired": [-2], "insufficient_funds": [-3], "duplicate_order": [-4], "wrong_password": [-5],
    "over_daily_limit": [-6], "password_attempts": [-7], "wrong_otp": [-8], "payment_failed": [-9, -11],
    "bank_timeout": [-12], "bank_unknown_error": [-13], "suspected_fraud": [-10, -14], "account_locked": [-15],
}


def mix_by_type(tx: DataFrame, scenario: DataFrame, unique: bool = False) -> DataFrame:
    """One row of successful-row shares of five transaction types; the denominator skips NULL types."""
    rows = distinct_rows(tx.filter(F.col("status_id") == 1).select("transaction_id", "scenario_id"), unique)
    rows = lookup(rows, scenario, "scenario_id", columns=["transaction_type"])
    buckets = {name: ci_equals("transaction_type", t) for name, t in TYPE_BUCKETS.items()}
    return mix(rows, buckets, F.col("transaction_type"))


def _platform_rows(tx: DataFrame, unique: bool) -> DataFrame:
    return distinct_rows(tx.filter(F.col("status_id") == 1)
                         .select("transaction_id", "platform_id", "transaction_time"), unique)


def mix_by_platform(tx: DataFrame, unique: bool = False) -> DataFrame:
    """One row of successful-row shares per platform; rows without a platform are left out."""
    buckets = {name: ci_equals("platform_id", p) for name, p in PLATFORM_BUCKETS.items()}
    return mix(_platform_rows(tx, unique), buckets, F.col("platform_id"))


def mix_by_platform_monthly(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Platform shares of successful rows for each month."""
    buckets = {name: ci_equals("platform_id", p) for name, p in PLATFORM_BUCKETS.items()}
    return mix(_platform_rows(tx, unique), buckets, F.col("platform_id"), by=[_month()])


def mix_by_channel(tx: DataFrame, successful_only: bool = False, monthly: bool = False,
                   unique: bool = False) -> DataFrame:
    """Payment-channel shares; the denominator counts every non-NULL channel, known or not."""
    rows = tx.select("transaction_id", "payment_channel_id", "status_id", "transaction_time")
    if successful_only:
        rows = rows.filter(F.col("status_id") == 1)
    rows = distinct_rows(rows, unique)
    buckets = {name: F.col("payment_channel_id") == c for name, c in CHANNEL_BUCKETS.items()}
    return mix(rows, buckets, F.col("payment_channel_id"), by=[_month()] if monthly else ())


def failure_mix_monthly(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Each month's share of rows ending in each failure kind, over all of the month's rows."""
    rows = distinct_rows(tx.select("transaction_id", "status_id", "transaction_time"), unique)
    buckets = {name: F.col("status_id").isin(codes) for name, codes in FAILURE_BUCKETS.items()}
    return mix(rows, buckets, F.lit(1), by=[_month()])
