"""Customer activity over time: active customers, customers who stopped paying, and the services they take up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.dates import ts
from spendlens.functions.numbers import percent_text, ratio
from spendlens.functions.text import ci_equals
from spendlens.operators.star import lookup, one_spelling, restrict


def active_customers_daily(tx: DataFrame, first: dt.date, last: dt.date, days: int = 30) -> DataFrame:
    """Distinct successful customers of each date, and of the ``days`` dates ending on it.

    A customer active on a date counts for that date and the ``days - 1`` after it. These stretches are
    merged per customer: each one ends where the customer's next begins, so a customer is counted once
    on any date, and only the first and last dates of stretches are added up. Repeats of a row change nothing.
    """
    active = tx.filter(F.col("status_id") == 1).select("customer_id", F.to_date("transaction_time").alias("_from"))
    # A customer has at most one row per date here.
    following = F.lead("_from").over(W.partitionBy("customer_id").orderBy("_from"))
    ended = active.distinct().withColumn("_to", F.least(following, F.date_add("_from", days)))
    change = F.explode(F.array(F.struct(F.col("_from").alias("activity_date"), F.lit(1).alias("_change"), F.lit(1).alias("_active")),
                               F.struct(F.col("_to").alias("activity_date"), F.lit(-1).alias("_change"), F.lit(0).alias("_active"))))
    changes = ended.select(change.alias("_e")).select("_e.*")
    changes = changes.groupBy("activity_date").agg(F.sum("_change").alias("_change"), F.sum("_active").alias("_active"))
    dates = tx.sparkSession.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("activity_date"))
    # One row per date of the calendar reaches this window.
    so_far = W.orderBy("activity_date").rowsBetween(W.unboundedPreceding, 0)
    filled = dates.join(changes, "activity_date", "left").fillna(0, ["_change", "_active"])
    counted = filled.select("activity_date", F.col("_active").cast("long").alias("daily_customers"),
                            F.sum("_change").over(so_far).cast("long").alias("monthly_customers"))
    return counted.withColumn("stickiness", ratio("daily_customers", "monthly_customers"))


def payments(tx: DataFrame, scenario: DataFrame, *columns: str) -> DataFrame:
    """Successful rows of type payment, repeats still present."""
    rows = tx.filter(F.col("status_id") == 1)
    return restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", "payment")).select(*columns)


def customer_lapse(tx: DataFrame, scenario: DataFrame, acquired: tuple, quiet: tuple) -> DataFrame:
    """Customers by the month of their first payment in ``acquired``, and how many made none in ``quiet``.

    Both are half-open periods. One partial aggregate per customer; repeated rows cannot change it.
    """
    inside = lambda p: (F.col("transaction_time") >= ts(p[0])) & (F.col("transaction_time") < ts(p[1]))
    per = payments(tx, scenario, "customer_id", "transaction_time").groupBy("customer_id").agg(
        F.min(F.when(inside(acquired), F.col("transaction_time"))).alias("_first"),
        F.coalesce(F.bool_or(inside(quiet)), F.lit(False)).alias("_paid"))
    out = per.filter(F.col("_first").isNotNull()).groupBy(F.month("_first").cast("int").alias("acquisition_month")).agg(
        F.count(F.lit(1)).alias("acquired_customers"), F.count(F.when(~F.col("_paid"), 1)).alias("lapsed_customers"))
    return out.withColumn("pct_lapsed", percent_text("lapsed_customers", "acquired_customers"))


def service_adoption_paths(tx: DataFrame, scenario: DataFrame) -> DataFrame:
    """Customers who took up ``next_service`` right after ``service``, and the median days between.

    A service is the scenario's category, or its type if it has none. First uses are minima, which repeated
    rows cannot change; the ordering then sees one row per customer and service.
    """
    services = one_spelling(scenario.select("scenario_id", F.coalesce("category", "transaction_type").alias("service")), "service")
    used = lookup(tx.filter(F.col("status_id") == 1), services, "scenario_id", "inner", ["service"])
    first = used.groupBy("customer_id", "service").agg(F.min(F.struct("transaction_time", "transaction_id")).alias("_first"))
    after = W.partitionBy("customer_id").orderBy("_first")
    steps = first.select("service", F.lead("service").over(after).alias("next_service"),
                         F.datediff(F.lead("_first").over(after)["transaction_time"], F.col("_first.transaction_time")).alias("_days"))
    return steps.groupBy("service", "next_service").agg(F.count(F.lit(1)).alias("customers"), F.median("_days").alias("median_days"))
