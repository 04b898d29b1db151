"""Promotion analyses: weekly promoted volume, overlap with unpromoted use, conversion from a
promoted row to an unpromoted one, and the weekly promoted ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.dates import days_between, week_of_year
from spendlens.functions.numbers import percent_text, ratio
from spendlens.functions.text import ci, ci_equals
from spendlens.operators.following import next_match
from spendlens.operators.ranking import group_previous
from spendlens.operators.star import is_promoted, lookup, one_spelling, restrict
from spendlens.sources.wallet import distinct_rows


def _year():
    return F.year("transaction_time").cast("int").alias("year")


def _week():
    return week_of_year("transaction_time").alias("week_number")


def promo_weekly(tx: DataFrame, scenario: DataFrame, sub_category: str = "electricity",
                 unique: bool = False) -> DataFrame:
    """Weekly successful promoted rows of one sub-category and each week's share of the year."""
    rows = tx.filter((F.col("status_id") == 1) & is_promoted()).select(
        "transaction_id", "scenario_id", "transaction_time")
    rows = distinct_rows(restrict(rows, scenario, "scenario_id", ci_equals("sub_category", sub_category)), unique)
    per = rows.groupBy(_year(), _week()).agg(F.count(F.lit(1)).alias("number_customer"))
    # At most 54 weeks per year reach this window.
    total = F.sum("number_customer").over(W.partitionBy("year")).cast("long")
    return (per.withColumn("total_nb_customer", total)
            .withColumn("pct_customer", percent_text("number_customer", "total_nb_customer")))


def promo_overlap(tx: DataFrame, scenario: DataFrame, sub_category: str = "electricity", year: int = 2020) -> DataFrame:
    """Share of promoted customers of one sub-category who also made any unpromoted row.

    Two flags per customer from one partial aggregate; repeated deliveries cannot change a flag,
    so no repeat removal is needed.
    """
    rows = tx.filter(F.col("status_id") == 1).select("customer_id", "scenario_id", "promotion_id")
    rows = lookup(rows, scenario, "scenario_id", "inner", columns=["sub_category"])
    flags = rows.groupBy("customer_id").agg(
        F.bool_or(is_promoted() & ci_equals("sub_category", sub_category)).alias("_promoted"),
        F.bool_or(F.col("promotion_id") == F.lit("0")).alias("_unpromoted"))
    out = flags.agg(F.count(F.when(F.col("_promoted") & F.col("_unpromoted"), 1)).alias("nb_customer"),
                    F.count(F.when(F.col("_promoted"), 1)).alias("total_customer"))
    return out.select(F.lit(year).cast("int").alias("year"), "nb_customer", "total_customer",
                      percent_text("nb_customer", "total_customer").alias("pct_customer"))


def promo_conversion(tx: DataFrame, scenario: DataFrame, sub_category: str = "electricity",
                     unique: bool = False) -> DataFrame:
    """Customers with an unpromoted row directly after a promoted one (by transaction id), against
    all customers with a promoted row.

    The row before is found by ``group_previous``, which spreads a hot customer over many tasks. One more
    aggregate reduces the rows to two flags per customer.
    """
    rows = tx.filter(F.col("status_id") == 1).select("transaction_id", "customer_id", "scenario_id", "promotion_id")
    rows = distinct_rows(restrict(rows, scenario, "scenario_id", ci_equals("sub_category", sub_category)), unique)
    rows = rows.select("transaction_id", "customer_id", F.coalesce(is_promoted(), F.lit(False)).alias("_promo"))
    paired = group_previous(rows, ["customer_id"], "transaction_id", "_promo", "_prev_promo")
    flags = paired.groupBy("customer_id").agg(F.bool_or(~F.col("_promo") & F.col("_prev_promo")).alias("_converted"),
                                              F.bool_or("_promo").alias("_promoted"))
    return flags.agg(F.count(F.when(F.col("_converted"), 1)).alias("customer_make_non_promotion"),
                     F.count(F.when(F.col("_promoted"), 1)).alias("total_promotion_customer"))


def promo_ratio_weekly(tx: DataFrame, scenario: DataFrame, transaction_type: str = "payment",
                       unique: bool = False) -> DataFrame:
    """Weekly promoted rows over all successful rows of one transaction type."""
    rows = tx.filter(F.col("status_id") == 1).select("transaction_id", "scenario_id", "promotion_id",
                                                     "transaction_time")
    rows = distinct_rows(restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", transaction_type)),
                         unique)
    per = rows.groupBy(_year(), _week()).agg(F.count(F.when(is_promoted(), 1)).alias("promotion_trans"),
                                       F.count(F.lit(1)).alias("total_trans"))
    return per.withColumn("promotion_ratio", ratio("promotion_trans", "total_trans"))


def promo_conversion_lag(tx: DataFrame, scenario: DataFrame, unique: bool = False) -> DataFrame:
    """Days from each promoted payment to the customer's next unpromoted one in the same sub-category.

    Lags are whole days, at most as many different ones as the period has, so the median is read from
    their counts.
    """
    rows = tx.filter(F.col("status_id") == 1).select("transaction_id", "customer_id", "scenario_id", "promotion_id", "transaction_time")
    rows = restrict(rows, one_spelling(scenario, "sub_category"), "scenario_id", ci_equals("transaction_type", "payment"), columns=["sub_category"])
    rows = distinct_rows(rows.drop("scenario_id"), unique).withColumn("_promo", is_promoted()).drop("promotion_id")
    promoted = next_match(rows, ["customer_id", "sub_category"], "transaction_time", ~F.col("_promo"), "transaction_id",
                          "_next", stretch_days=7).filter("_promo")
    lags = promoted.groupBy("sub_category", days_between("transaction_time", "_next").alias("_lag")).agg(F.count(F.lit(1)).alias("_rows"))
    known = F.when(F.col("_lag").isNotNull(), F.col("_rows"))
    order = W.partitionBy("sub_category").orderBy(F.col("_lag").asc_nulls_last())
    lags = lags.withColumns({"_upto": F.sum(known).over(order), "_n": F.sum(known).over(W.partitionBy("sub_category"))})
    # Half the lags, rounded down and up, end at the one or two in the middle.
    reached = lambda position: F.min(F.when(F.col("_lag").isNotNull() & (F.col("_upto") >= position), F.col("_lag")))
    low, high = reached(F.floor((F.col("_n") + 1) / 2)), reached(F.floor(F.col("_n") / 2) + 1)
    return lags.groupBy("sub_category").agg(
        F.sum("_rows").alias("promoted_trans"), F.coalesce(F.sum(known), F.lit(0)).alias("converted_trans"),
        F.try_divide(F.sum(F.col("_lag") * F.col("_rows")).cast("double"), F.sum(known)).alias("avg_days"), ((low + high) / 2).alias("median_days"))


def promo_campaign_results(tx: DataFrame, scenario: DataFrame, unique: bool = False) -> DataFrame:
    """Volume of each promotion code, the customers whose first payment carries it, and how many of them stayed.

    A customer's rows are first reduced to one per code, with unpromoted rows as one more, so that the
    window over a customer holds few rows however many payments it made.
    """
    rows = tx.filter(F.col("status_id") == 1).select("transaction_id", "customer_id", "scenario_id", "promotion_id", "charged_amount", "transaction_time")
    rows = distinct_rows(restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", "payment")).drop("scenario_id"), unique)
    code = F.when(is_promoted(), ci("promotion_id")).alias("_code")
    per = rows.groupBy("customer_id", code).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("charged_amount").alias("_amount"), F.min("promotion_id").alias("_spelling"),
        F.min(F.struct("transaction_time", "transaction_id")).alias("_first"))
    customer = W.partitionBy("customer_id")
    per = per.withColumns({"_new": F.col("_first") == F.min("_first").over(customer), "_stays": F.max(F.col("_code").isNull()).over(customer)})
    return per.filter(F.col("_code").isNotNull()).groupBy("_code").agg(
        F.min("_spelling").alias("promotion_id"), F.sum("_rows").alias("promo_trans"), F.count(F.lit(1)).alias("customers"),
        F.sum("_amount").alias("total_amount"), F.count(F.when(F.col("_new"), 1)).alias("new_customers"),
        F.count(F.when(F.col("_new") & F.col("_stays"), 1)).alias("stayed_customers")).drop("_code")
