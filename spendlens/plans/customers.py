"""Customer profiles: per-customer counts and amounts, heavy users, top spenders, comparison with
the mean, histograms, spend bins, per-month top lists, ranks and distribution statistics.

Per-customer aggregation runs as a partial aggregate before the shuffle, so a customer holding a
large share of all rows is collapsed map-side. Top-n per group uses ``rank() <= n``, which Spark
pre-limits inside each task before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.numbers import percent_text
from spendlens.functions.text import ci, ci_equals
from spendlens.operators.ranking import exact_quantiles, group_row_number, ntile, value_positions
from spendlens.operators.star import restrict
from spendlens.plans.reliability import success_statuses
from spendlens.sources.wallet import distinct_rows


def _month():
    return F.month("transaction_time").cast("int").alias("month")


def _payments(tx: DataFrame, scenario: DataFrame, status: DataFrame | None, transaction_type: str,
              unique: bool) -> DataFrame:
    """Successful rows of one transaction type, with the dimension's scenario attributes."""
    rows = tx.select("transaction_id", "customer_id", "scenario_id", "status_id", "charged_amount")
    if status is None:
        rows = rows.filter(F.col("status_id") == 1)
    else:
        rows = rows.join(success_statuses(status).drop("is_success"), "status_id", "left_semi")
    rows = restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", transaction_type),
                    columns=["transaction_type", "category"])
    return distinct_rows(rows.drop("status_id"), unique)


def customer_profile(tx: DataFrame, scenario: DataFrame, status: DataFrame, transaction_type: str = "payment",
                     unique: bool = False) -> DataFrame:
    """Count, distinct scenarios, types and categories, and amount per customer."""
    rows = _payments(tx, scenario, status, transaction_type, unique)
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("number_trans"),
        F.count_distinct(ci("scenario_id")).alias("number_scenarios"),
        F.count_distinct(ci("transaction_type")).alias("number_types"),
        F.count_distinct(ci("category")).alias("number_categories"),
        F.sum("charged_amount").alias("total_amount"))


def customer_totals(tx: DataFrame, scenario: DataFrame, transaction_type: str = "payment",
                    unique: bool = False) -> DataFrame:
    """Rows and amount per customer of successful rows (status 1) of one type."""
    rows = _payments(tx, scenario, None, transaction_type, unique)
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("number_trans"),
        F.count_distinct(ci("scenario_id")).alias("number_scenario"),
        F.count_distinct(ci("category")).alias("number_category"),
        F.sum("charged_amount").alias("total_amount"))


def customer_amounts(tx: DataFrame, scenario: DataFrame, transaction_type: str = "payment",
                     unique: bool = False) -> DataFrame:
    """``number_trans`` and ``total_amount`` per customer of successful rows (status 1) of one type.

    The scenario only filters, so that no more than ids and amounts are shuffled to remove repeats.
    """
    rows = restrict(tx.filter(F.col("status_id") == 1), scenario, "scenario_id", ci_equals("transaction_type", transaction_type))
    rows = distinct_rows(rows.select("transaction_id", "customer_id", "charged_amount"), unique)
    return rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("number_trans"), F.sum("charged_amount").alias("total_amount"))


def customer_monthly(tx: DataFrame, status: DataFrame, unique: bool = False) -> DataFrame:
    """Successful count, amount and distinct scenarios per (month, customer)."""
    rows = tx.select("transaction_id", "customer_id", "scenario_id", "status_id", "charged_amount",
                     "transaction_time")
    rows = distinct_rows(rows.join(success_statuses(status).drop("is_success"), "status_id", "left_semi"), unique)
    return rows.groupBy(_month(), "customer_id").agg(
        F.count(F.lit(1)).alias("number_success_transactions"),
        F.sum("charged_amount").alias("total_money"),
        F.count_distinct(ci("scenario_id")).alias("number_of_scena"))


def customer_heavy_users(monthly: DataFrame, threshold: int = 50) -> DataFrame:
    """Customer-months with more than ``threshold`` successful rows."""
    return monthly.filter(F.col("number_success_transactions") > threshold)


def customer_top_spenders(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest total (NULL last, ties by customer id)."""
    ordered = totals.orderBy(F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc())
    return ordered.limit(n).select("customer_id", "number_trans", "number_scenario", "number_category",
                                   "total_amount")


def customer_vs_average(totals: DataFrame) -> DataFrame:
    """Each customer's total against the mean customer total (NULL totals count in the mean's
    denominator and fall in the lower group)."""
    mean = totals.agg((F.sum("total_amount").cast("double") / F.count(F.lit(1))).alias("avg_amount"))
    joined = totals.select("customer_id", "total_amount").crossJoin(F.broadcast(mean))
    label = F.when(F.col("total_amount") > F.col("avg_amount"), F.lit("greater_than_avg")).otherwise(
        F.lit("Lower_than_avg"))
    return joined.withColumn("group_customer", label)


def customer_above_average_share(versus: DataFrame) -> DataFrame:
    """Count and percent of the customers above the mean; exactly one row."""
    out = versus.agg(F.count(F.when(F.col("group_customer") == "greater_than_avg", 1)).alias("number_customer_greater"),
                     F.count(F.lit(1)).alias("total_customer"))
    return out.withColumn("pct", percent_text("number_customer_greater", "total_customer"))


def customer_frequency_histogram(totals: DataFrame) -> DataFrame:
    """Customers per number of rows."""
    return totals.groupBy("number_trans").agg(F.count(F.lit(1)).alias("number_customers"))


def spend_bin(total: str = "total_money", width: int = 1_000_000, n: int = 10):
    """Bin label: ``0-1M`` (negatives included) up to ``9M-10M``, then ``10M+``; NULL goes to ``10M+``.

    Bounds are written in millions, thousands (``K``) or units, whichever state the width exactly.
    """
    idx = F.least(F.greatest(F.floor(F.col(total) / width), F.lit(0)), F.lit(n)).cast("int")
    size, suffix = next((s, x) for s, x in ((1_000_000, "M"), (1_000, "K"), (1, "")) if width % s == 0)
    unit = width // size
    bound = lambda k: F.concat((k * F.lit(unit)).cast("string"), F.lit(suffix))
    label = F.when(idx == 0, F.lit(f"0-{unit}{suffix}")).otherwise(F.concat(bound(idx), F.lit("-"), bound(idx + 1)))
    top = F.lit(f"{n * unit}{suffix}+")
    return F.when(F.col(total).isNull() | (idx == n), top).otherwise(label)


def customer_spend_bins(totals: DataFrame, width: int = 1_000_000, n: int = 10) -> DataFrame:
    """Customers per amount bin; empty bins are omitted."""
    binned = totals.select(spend_bin("total_amount", width, n).alias("total_money_bin"))
    return binned.groupBy("total_money_bin").agg(F.count(F.lit(1)).alias("number_customers"))


def customer_top_per_month(tx: DataFrame, n: int = 3, unique: bool = False) -> DataFrame:
    """Top ``n`` customers by amount per month, ties at the cut kept (NULL totals rank last)."""
    rows = distinct_rows(tx.filter(F.col("status_id") == 1)
                         .select("transaction_id", "customer_id", "charged_amount", "transaction_time"), unique)
    per = rows.groupBy(_month(), "customer_id").agg(F.sum("charged_amount").alias("total_amount"))
    ranked = per.withColumn("rank", F.rank().over(
        W.partitionBy("month").orderBy(F.col("total_amount").desc_nulls_last())).cast("int"))
    return ranked.filter(F.col("rank") <= n)


def customer_multi_grain(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Rows per (customer, month) beside the customer's count over the whole slice."""
    rows = distinct_rows(tx.filter(F.col("status_id") == 1)
                         .select("transaction_id", "customer_id", "transaction_time"), unique)
    per = rows.groupBy("customer_id", _month()).agg(F.count(F.lit(1)).alias("number_trans_month"))
    # One row per customer-month: a customer's partition holds at most one row per month.
    total = F.sum("number_trans_month").over(W.partitionBy("customer_id")).cast("long")
    return per.withColumn("number_trans_3months", total)


def customer_rank_styles(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Each customer's rows numbered in transaction-id order, as row number and dense rank.

    With repeats counted once the ids are distinct within a customer, so the dense rank equals
    the row number. Numbering is distributed (``group_row_number``) so that a customer holding a
    large share of the rows is spread over many tasks.
    """
    rows = distinct_rows(tx.select("transaction_id", "customer_id"), unique)
    numbered = group_row_number(rows, ["customer_id"], "transaction_id", "row_number")
    return numbered.select("customer_id", "transaction_id", F.col("row_number").cast("int").alias("row_number"),
                           F.col("row_number").cast("int").alias("dense_rank"))


def customer_ntile(totals: DataFrame, n: int = 4) -> DataFrame:
    """Customers split into ``n`` near-equal groups by total amount (descending, NULL last,
    ties by customer id)."""
    rows = totals.select("customer_id", "total_amount")
    return ntile(rows, "total_amount", "customer_id", n, "ntile", descending=True)


QUANTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75, "p90": 0.9}


def describe_distribution(values: DataFrame, column: str = "number_trans") -> DataFrame:
    """n, mean, min, max, exact interpolated median and quartiles and 90th percentile, sample
    variance and standard deviation of one numeric column.

    Percentiles are read from the distributed value positions; see ``exact_quantiles``.
    """
    stats = values.agg(F.count(column).alias("n"), F.avg(column).alias("mean"),
                       F.min(column).cast("long").alias("min_value"), F.max(column).cast("long").alias("max_value"),
                       F.var_samp(column).alias("variance"), F.stddev_samp(column).alias("stddev"))
    present = values.filter(F.col(column).isNotNull()).select(column)
    positions = value_positions(present, column).crossJoin(F.broadcast(stats.select(F.col("n").alias("_n"))))

    row = exact_quantiles(positions, column, "_n", QUANTILES)
    out = stats.crossJoin(F.broadcast(row))
    return out.select("n", F.col("mean").cast("double").alias("mean"), "min_value", "max_value", "median",
                      "p25", "p75", "p90", "variance", "stddev")


def box_plot(values: DataFrame, column: str, reach: float = 1.5) -> DataFrame:
    """One row: count, quartiles, fences, whiskers and outliers of one integer column (NULLs left out).

    The fences lie ``reach`` interquartile ranges outside the quartiles; the whiskers are the last values
    within them. Everything is read from the distinct values and their counts, the fences being one row.
    """
    present = values.filter(F.col(column).isNotNull()).select(column)
    n = present.agg(F.count(F.lit(1)).alias("n"))
    counts = value_positions(present, column)
    quartiles = exact_quantiles(counts.crossJoin(F.broadcast(n)), column, "n", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    spread = F.lit(reach) * (F.col("q3") - F.col("q1"))
    fences = quartiles.withColumns({"lower_fence": F.col("q1") - spread, "upper_fence": F.col("q3") + spread})
    value, low, high = F.col(column), F.col("lower_fence"), F.col("upper_fence")
    inside = F.when((value >= low) & (value <= high), value)
    rest = counts.crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence"))).agg(
        F.min(inside).cast("long").alias("lower_whisker"), F.max(inside).cast("long").alias("upper_whisker"),
        F.coalesce(F.sum(F.when(value < low, F.col("_ties"))), F.lit(0)).alias("low_outliers"),
        F.coalesce(F.sum(F.when(value > high, F.col("_ties"))), F.lit(0)).alias("high_outliers"))
    row = n.crossJoin(F.broadcast(fences)).crossJoin(F.broadcast(rest))
    return row.select(F.lit(column).alias("measure"), "n", "q1", "median", "q3", "lower_fence", "upper_fence",
                      "lower_whisker", "upper_whisker", "low_outliers", "high_outliers")


def customer_box_plot(tx: DataFrame, scenario: DataFrame, unique: bool = False) -> DataFrame:
    """Box-plot rows of successful payments per customer (``number_trans``) and their amount (``total_money``)."""
    per = customer_amounts(tx, scenario, "payment", unique).withColumnRenamed("total_amount", "total_money")
    return box_plot(per, "number_trans").union(box_plot(per, "total_money"))


APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def customer_spend_quantiles_approx(totals: DataFrame, column: str = "total_amount",
                                    quantiles: Sequence[float] = APPROX_QUANTILES,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of customer totals in bounded memory (a mergeable sketch); each value
    is one of the inputs, within 1/accuracy of the requested rank."""
    values = totals.filter(F.col(column).isNotNull())
    sketch = values.agg(F.percentile_approx(column, list(quantiles), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = sketch.select(F.explode(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value"))).alias("z"))
    return zipped.select(F.col("z.quantile").cast("double").alias("quantile"),
                         F.col("z.value").cast("long").alias("value"))
