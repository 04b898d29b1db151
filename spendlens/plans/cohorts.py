"""Cohort retention: acquisition month, month offsets, retained users and the wide matrix.

Retention depends only on which months each customer was active, so rows are first reduced to
distinct (customer, month) pairs with a map-side partial aggregate. After that every customer has
at most one row per month, and the per-customer window that finds the first month is small even
for a customer holding a large share of all transactions. Repeated deliveries do not change the
result, so no separate repeat-removal pass is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.dates import months_between
from spendlens.functions.numbers import percent_text
from spendlens.functions.text import ci_equals
from spendlens.operators.star import restrict


def active_months(tx: DataFrame, scenario: DataFrame, sub_category: str = "telco card") -> DataFrame:
    """Distinct (customer, month start) pairs of successful rows of one sub-category."""
    rows = tx.filter(F.col("status_id") == 1).select("customer_id", "scenario_id", "transaction_time")
    rows = restrict(rows, scenario, "scenario_id", ci_equals("sub_category", sub_category))
    return rows.select("customer_id", F.trunc(F.to_date("transaction_time"), "month").alias("active_month")).distinct()


def retention_cohorts(tx: DataFrame, scenario: DataFrame, sub_category: str = "telco card") -> DataFrame:
    """Retained users per (acquisition month, month offset), with the cohort size and percent."""
    months = active_months(tx, scenario, sub_category)
    first = F.min("active_month").over(W.partitionBy("customer_id"))
    marked = months.withColumn("_first", first)
    per = (marked.groupBy(F.month("_first").cast("int").alias("acquisition_month"),
                          months_between("_first", "active_month").alias("subsequent_month"))
           .agg(F.count(F.lit(1)).alias("retained_users")))
    # At most 78 (cohort, offset) rows reach this window.
    original = F.max(F.when(F.col("subsequent_month") == 0, F.col("retained_users"))).over(
        W.partitionBy("acquisition_month"))
    return (per.withColumn("original_users", original)
            .withColumn("pct_retained_users", percent_text("retained_users", "original_users")))


def retention_single_cohort(cohorts: DataFrame, acquisition_month: int = 1) -> DataFrame:
    """The rows of one acquisition month."""
    return cohorts.filter(F.col("acquisition_month") == acquisition_month)


def retention_matrix(cohorts: DataFrame, periods: int = 12) -> DataFrame:
    """One row per cohort with percent text columns ``"0"`` to ``periods - 1``; empty cells NULL."""
    offsets = list(range(periods))
    wide = (cohorts.groupBy("acquisition_month", "original_users")
            .pivot("subsequent_month", offsets)
            .agg(F.min("pct_retained_users")))
    return wide.select("acquisition_month", "original_users", *[F.col(f"`{k}`") for k in offsets])


def retention_cohorts_by_year(tx: DataFrame, scenario: DataFrame, sub_category: str = "telco card") -> DataFrame:
    """Retention keyed by acquisition year and month, so cohorts of different years stay apart."""
    months = active_months(tx, scenario, sub_category)
    marked = months.withColumn("_first", F.min("active_month").over(W.partitionBy("customer_id")))
    per = (marked.groupBy(F.year("_first").cast("int").alias("acquisition_year"),
                          F.month("_first").cast("int").alias("acquisition_month"),
                          months_between("_first", "active_month").alias("subsequent_month"))
           .agg(F.count(F.lit(1)).alias("retained_users")))
    # At most one row per (cohort, offset): a few hundred rows reach this window.
    original = F.max(F.when(F.col("subsequent_month") == 0, F.col("retained_users"))).over(
        W.partitionBy("acquisition_year", "acquisition_month"))
    return (per.withColumn("original_users", original)
            .withColumn("pct_retained_users", percent_text("retained_users", "original_users")))
