"""Row extracts and audiences: enriched transactions, scenario and channel slices, unmapped rows,
follow-up audiences and benchmark columns.

Dimension lookups are broadcast hash joins; audience filters are semi joins on customer, salted
for customers that hold a large share of the rows (``operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.text import ci_equals
from spendlens.operators.skew import salted_join
from spendlens.operators.star import is_promoted, lookup, restrict
from spendlens.plans.reliability import success_statuses
from spendlens.sources.wallet import FACT_COLUMNS, distinct_rows

ENRICHED_COLUMNS = FACT_COLUMNS + ["transaction_type", "category", "sub_category", "status_description",
                                   "payment_platform", "payment_method"]


def tx_enrich(tx: DataFrame, scenario: DataFrame, status: DataFrame, platform: DataFrame,
              channel: DataFrame, only_success: bool = False, unique: bool = False) -> DataFrame:
    """Transactions with scenario, status, platform and channel attributes; unmatched keys keep
    the row with NULL attributes."""
    rows = tx.select(*FACT_COLUMNS)
    if only_success:
        rows = rows.join(success_statuses(status).drop("is_success"), "status_id", "left_semi")
    rows = distinct_rows(rows, unique)
    rows = lookup(rows, scenario, "scenario_id", columns=["transaction_type", "category", "sub_category"])
    rows = lookup(rows, status, "status_id", columns=["status_description"], text_key=False)
    rows = lookup(rows, platform, "platform_id", columns=["payment_platform"])
    rows = lookup(rows, channel, "payment_channel_id", columns=["payment_method"], text_key=False)
    return rows.select(*ENRICHED_COLUMNS)


SCENARIO_OUTPUT = ["customer_id", "transaction_id", "scenario_id", "transaction_type", "sub_category",
                   "category", "payment_method"]


def tx_by_scenario(tx: DataFrame, scenario: DataFrame, channel: DataFrame, slice_name: str = "non_payment",
                   unique: bool = False) -> DataFrame:
    """Transactions of a scenario slice with their attributes, scenario id as the dimension spells it.

    Slices: ``non_payment`` (type other than payment), ``known_type`` (any matched type) and
    ``shopping_bank`` (Shopping paid from a bank account, which fills ``payment_method``).
    """
    rows = tx.select("transaction_id", "customer_id", "scenario_id", "payment_channel_id")
    if slice_name == "non_payment":
        condition = ~ci_equals("transaction_type", "payment")
    elif slice_name == "known_type":
        condition = F.col("transaction_type").isNotNull()
    elif slice_name == "shopping_bank":
        condition = ci_equals("category", "shopping")
    else:
        raise ValueError(f"unknown slice {slice_name}")
    rows = restrict(rows.withColumnRenamed("scenario_id", "_sid"), scenario.withColumnRenamed("scenario_id", "_sid"),
                    "_sid", condition, columns=["transaction_type", "sub_category", "category"],
                    dim_key_as="scenario_id")
    if slice_name == "shopping_bank":
        rows = restrict(rows, channel, "payment_channel_id", ci_equals("payment_method", "bank account"),
                        text_key=False, columns=["payment_method"])
    else:
        rows = rows.withColumn("payment_method", F.lit(None).cast("string"))
    return distinct_rows(rows, unique).select(*SCENARIO_OUTPUT)


def tx_by_channel_platform(tx: DataFrame, channel: DataFrame, status: DataFrame, platform: DataFrame,
                           method: str = "bank account", platform_name: str = "android",
                           unique: bool = False) -> DataFrame:
    """Successful transactions paid by one method on one platform, with the platform's name."""
    rows = tx.select("transaction_id", "customer_id", "charged_amount", "status_id", "payment_channel_id",
                     "platform_id")
    rows = rows.join(success_statuses(status).drop("is_success"), "status_id", "left_semi")
    rows = restrict(rows, channel, "payment_channel_id", ci_equals("payment_method", method), text_key=False)
    rows = restrict(rows, platform, "platform_id", ci_equals("payment_platform", platform_name),
                    columns=["payment_platform"])
    return distinct_rows(rows.select("transaction_id", "customer_id", "charged_amount", "payment_platform"), unique)


def eligible_rows(tx: DataFrame, scenario: DataFrame, channel: DataFrame, platform: DataFrame,
                  platform_name: str = "android", unique: bool = False) -> DataFrame:
    """Rows matching scenario, channel and platform, on one platform; any status."""
    rows = tx.select("transaction_id", "customer_id", "scenario_id", "payment_channel_id", "platform_id",
                     "transaction_time")
    rows = restrict(rows.withColumnRenamed("scenario_id", "_sid"), scenario.withColumnRenamed("scenario_id", "_sid"),
                    "_sid", None, columns=[], dim_key_as="scenario_id")
    rows = restrict(rows, channel, "payment_channel_id", None, text_key=False, columns=["payment_method"])
    rows = restrict(rows, platform, "platform_id", ci_equals("payment_platform", platform_name),
                    columns=["payment_platform"])
    out = rows.select("customer_id", "transaction_id", "scenario_id", "payment_method", "payment_platform",
                      "transaction_time")
    return distinct_rows(out, unique)


ELIGIBLE_OUTPUT = ["customer_id", "transaction_id", "scenario_id", "payment_method", "payment_platform"]


def tx_across_periods(eligible: DataFrame) -> DataFrame:
    """Eligible rows of the chosen months, simply stacked."""
    return eligible.select(*ELIGIBLE_OUTPUT)


def audience_carryover(seed: DataFrame, later: DataFrame) -> DataFrame:
    """Seed rows plus later rows of the seed's customers."""
    customers = seed.select("customer_id").distinct()
    followed = salted_join(later, customers, "customer_id", "left_semi")
    return seed.select(*ELIGIBLE_OUTPUT).unionByName(followed.select(*ELIGIBLE_OUTPUT))


def tx_unmapped(tx: DataFrame, scenario: DataFrame, unique: bool = False) -> DataFrame:
    """Rows whose scenario finds no dimension row (NULL ids included), with NULL attributes."""
    rows = distinct_rows(tx.select("transaction_id", "customer_id", "transaction_time", "scenario_id"), unique)
    orphans = lookup(rows, scenario, "scenario_id", "left_anti")
    none = F.lit(None).cast("string")
    return orphans.select("transaction_id", "customer_id", "transaction_time", "scenario_id",
                          none.alias("transaction_type"), none.alias("category"), none.alias("sub_category"))


def promoted_customers(tx: DataFrame, scenario: DataFrame, sub_category: str = "electricity") -> DataFrame:
    """Distinct customers with a promoted row of one sub-category, any status."""
    rows = tx.filter(is_promoted()).select("customer_id", "scenario_id")
    rows = restrict(rows, scenario, "scenario_id", ci_equals("sub_category", sub_category))
    return rows.select("customer_id").distinct()


def audience_followup(seed_customers: DataFrame, later: DataFrame, unique: bool = False) -> DataFrame:
    """Unpromoted later rows (promotion id '0') of the seed customers, all fact columns."""
    rows = later.filter(F.col("promotion_id") == F.lit("0")).select(*FACT_COLUMNS)
    rows = salted_join(rows, seed_customers, "customer_id", "left_semi").select(*FACT_COLUMNS)
    return distinct_rows(rows, unique)


def tx_with_benchmarks(rows: DataFrame, benchmark: DataFrame, unique: bool = False) -> DataFrame:
    """Rows beside the benchmark slice's largest amount, distinct customers and exact total."""
    base = distinct_rows(rows.select("customer_id", "transaction_id", "charged_amount"), unique)
    other = distinct_rows(benchmark.select("transaction_id", "customer_id", "charged_amount"), unique)
    stats = other.agg(F.max("charged_amount").alias("max_value_jan_2020"),
                      F.count_distinct("customer_id").alias("number_customer_jan_2020"),
                      F.sum(F.col("charged_amount").cast("decimal(38,0)")).cast("decimal(38,0)")
                      .alias("total_money_jan_2020"))
    return base.crossJoin(F.broadcast(stats))


def tx_preview(tx: DataFrame, n: int = 3, unique: bool = False) -> DataFrame:
    """``n`` distinct rows of the slice: those with the smallest transaction ids.

    Each id is the least one above the last, found by an aggregate that reads ids alone; only the few rows
    with these ids, repeats included, are shuffled.
    """
    rows = tx.select(*FACT_COLUMNS)
    if unique:
        return rows.limit(n)
    ids = rows.agg(F.array(F.min("transaction_id")).alias("_ids"))
    for _ in range(n - 1):
        later = F.when(F.col("transaction_id") > F.element_at("_ids", -1), F.col("transaction_id"))
        ids = rows.select("transaction_id").crossJoin(F.broadcast(ids)).agg(
            F.concat(F.any_value("_ids"), F.array(F.min(later))).alias("_ids"))
    chosen = ids.select(F.explode("_ids").alias("transaction_id"))
    return distinct_rows(rows.join(F.broadcast(chosen), "transaction_id", "left_semi"), unique)
