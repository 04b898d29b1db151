"""Learns from past behaviour how likely a customer is to stop paying.

The model is fitted on earlier dates: for each, customers active before it are described by what they
had done by then, and labelled by whether they paid in the days after it. Nothing after the scoring date
is read. Features are whole-number steps, so the customers of all dates are counted in a table of a few
thousand different descriptions, however many customers there are; a logistic regression is fitted on
those counts in one task, which makes a rerun give the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import ts
from spendlens.plans.activity import payments
from spendlens.sources.wallet import distinct_rows

FEATURES = ["silence", "payments", "recent", "days", "tenure", "pace"]
#: Days between the dates learned from; the last of them lies one whole outcome window before the scoring date.
STEP_DAYS, STEPS = 30, 5


def _scale(count: Column) -> Column:
    """Half-octave steps of a count: close enough for a forecast, and few."""
    return F.round(2 * F.log2(count + 1.0)).cast("int")


def describe_customers(daily: DataFrame, dates: list[dt.date], window: int) -> DataFrame:
    """One row per date and customer who paid in the ``window`` days ending on it: FEATURES and ``lapsed``, whether
    the customer paid nothing in the ``window`` days after it. ``daily`` has each customer's payments per ``day``."""
    rows = daily.withColumn("as_of", F.explode(F.array(*[F.lit(d) for d in dates])))
    ago = F.datediff("as_of", "day")
    inside = lambda days: (ago >= 0) & (ago < days)
    per = rows.filter(ago >= -window).groupBy("as_of", "customer_id").agg(
        F.min(F.when(ago >= 0, ago)).alias("last"), F.max(ago).alias("first"),
        F.coalesce(F.sum(F.when(inside(window), F.col("n"))), F.lit(0)).alias("n"), F.coalesce(F.sum(F.when(inside(window // 3), F.col("n"))), F.lit(0)).alias("n_recent"),
        F.count(F.when(inside(window), 1)).alias("days_active"), F.count(F.when(ago < 0, 1)).alias("days_after"))
    gap = F.col("last") * F.col("days_active") / F.lit(window)
    return per.filter(F.col("last") < window).select(
        "as_of", "customer_id", _scale(F.col("last")).alias("silence"), _scale(F.col("n")).alias("payments"), _scale(F.col("n_recent")).alias("recent"),
        _scale(F.col("days_active")).alias("days"), _scale(F.col("first")).alias("tenure"), _scale(gap).alias("pace"),
        (F.col("days_after") == 0).cast("int").alias("lapsed"))


def fit_lapse(examples: DataFrame) -> Column:
    """The lapse probability as an expression over FEATURES; constant where only one outcome was seen."""
    cells = examples.groupBy(*FEATURES, "lapsed").agg(F.count(F.lit(1)).cast("double").alias("rows"))
    cells = cells.repartition(1).sortWithinPartitions(*FEATURES, "lapsed").cache()
    try:
        lapsed, total = cells.agg(F.coalesce(F.sum(F.col("rows") * F.col("lapsed")), F.lit(0.0)), F.coalesce(F.sum("rows"), F.lit(0.0))).first()
        if lapsed in (0, total):
            return F.lit((lapsed + 0.5) / (total + 1))
        data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(cells)
        model = LogisticRegression(labelCol="lapsed", weightCol="rows", regParam=1e-4, maxIter=100).fit(data)
    finally:
        cells.unpersist()
    total = sum((F.col(c) * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-total))


def customer_lapse_scores(tx: DataFrame, scenario: DataFrame, as_of: dt.date, window: int = 90, unique: bool = False) -> DataFrame:
    """``lapse_probability`` of every customer with a payment in the ``window`` days ending on ``as_of``.

    It estimates the chance of no payment in the ``window`` days after that date. Later rows are ignored.
    """
    known = tx.filter(F.col("transaction_time") < ts(as_of + dt.timedelta(days=1)))
    rows = distinct_rows(payments(known, scenario, "transaction_id", "customer_id", F.to_date("transaction_time").alias("day")), unique)
    daily = rows.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    past = [as_of - dt.timedelta(days=window + STEP_DAYS * k) for k in range(STEPS)]
    score = fit_lapse(describe_customers(daily, past, window))
    return describe_customers(daily, [as_of], window).select("customer_id", score.alias("lapse_probability"))
