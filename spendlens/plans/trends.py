"""Time series of successful transactions: monthly counts, shares, running totals, growth,
sub-category cross-tabs and purchase gaps.

Rows are grouped by calendar parts with no gap filling. Windows in this module run over the
already aggregated month rows (at most a few dozen), never over transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.numbers import growth_percent, percent_text, truncating_mean
from spendlens.functions.text import ci, ci_equals
from spendlens.operators.star import restrict
from spendlens.sources.wallet import distinct_rows


def _year():
    return F.year("transaction_time").cast("int").alias("year")


def _month():
    return F.month("transaction_time").cast("int").alias("month")


SUBCATEGORIES = ("Electricity", "Internet", "Water")


def successful(tx: DataFrame, columns: Sequence[str], scenario: DataFrame | None = None,
               condition=None, unique: bool = False) -> DataFrame:
    """Successful rows (status 1) with ``columns``, optionally restricted to matching scenarios,
    counted once."""
    cols = list(dict.fromkeys(["transaction_id", *columns]))
    if scenario is None:
        return distinct_rows(tx.filter(F.col("status_id") == 1).select(*cols), unique)
    rows = tx.filter(F.col("status_id") == 1).select(*dict.fromkeys([*cols, "scenario_id"]))
    rows = restrict(rows, scenario, "scenario_id", condition).select(*cols)
    return distinct_rows(rows, unique)


def trend_monthly(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Successful rows per month."""
    rows = successful(tx, ["transaction_time"], unique=unique)
    return rows.groupBy(_month()).agg(F.count(F.lit(1)).alias("number_success_trans"))


def trend_share_of_year(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Successful rows per (year, month) with the year's total and the month's percent."""
    rows = successful(tx, ["transaction_time"], unique=unique)
    per = rows.groupBy(_year(), _month()).agg(F.count(F.lit(1)).alias("number_success_trans"))
    total = F.sum("number_success_trans").over(W.partitionBy("year")).cast("long")
    return (per.withColumn("total_trans_year", total)
            .withColumn("pct", percent_text("number_success_trans", "total_trans_year")))


def _category_months(tx: DataFrame, scenario: DataFrame, category: str, unique: bool) -> DataFrame:
    rows = successful(tx, ["charged_amount", "transaction_time"], scenario,
                      ci_equals("category", category), unique)
    return rows.groupBy(_year(), _month()).agg(F.count(F.lit(1)).alias("number_trans"),
                                         F.sum("charged_amount").alias("total_amount"))


def trend_with_totals(tx: DataFrame, scenario: DataFrame, category: str = "telco", unique: bool = False) -> DataFrame:
    """Monthly count and amount of one category with yearly totals and the overall count."""
    per = _category_months(tx, scenario, category, unique)
    by_year = W.partitionBy("year")
    everything = W.partitionBy(F.lit(0))
    return per.select(
        "year", "month", "number_trans", "total_amount",
        F.sum("number_trans").over(by_year).cast("long").alias("total_trans_year"),
        F.sum("total_amount").over(by_year).cast("long").alias("total_amount_year"),
        F.sum("number_trans").over(everything).cast("long").alias("total_trans_2year"))


def trend_cumulative(tx: DataFrame, scenario: DataFrame, category: str = "telco", unique: bool = False) -> DataFrame:
    """Running amount month by month, continuing across years."""
    per = _category_months(tx, scenario, category, unique)
    running = W.partitionBy(F.lit(0)).orderBy("year", "month").rangeBetween(W.unboundedPreceding, W.currentRow)
    return per.withColumn("accumulating_amount", F.sum("total_amount").over(running).cast("long"))


def _month_index(year_col: str = "year", month_col: str = "month"):
    return F.col(year_col) * 12 + F.col(month_col) - 1


def trend_month_over_month(tx: DataFrame, scenario: DataFrame, category: str = "telco",
                           unique: bool = False) -> DataFrame:
    """Monthly amount against the calendar month before it, as a growth percent."""
    per = _category_months(tx, scenario, category, unique).withColumn("_idx", _month_index())
    prev = per.select((F.col("_idx") + 1).alias("_idx"), F.col("total_amount").alias("previous_amount"))
    joined = per.join(prev, "_idx", "left")
    return joined.select("year", "month", "total_amount", "previous_amount",
                         growth_percent("total_amount", "previous_amount").alias("growth_pct"))


def trend_year_over_year(tx: DataFrame, scenario: DataFrame, category: str = "telco", year: int = 2020) -> DataFrame:
    """Distinct customers per month of ``year`` against the same calendar month a year before.

    Distinct counts do not depend on repeated deliveries, so no repeat removal is needed.
    """
    rows = tx.filter(F.col("status_id") == 1).select("customer_id", "scenario_id", "transaction_time")
    rows = restrict(rows, scenario, "scenario_id", ci_equals("category", category))
    per = rows.groupBy(_year(), _month()).agg(F.count_distinct("customer_id").alias("number_customer_current"))
    last = per.select((F.col("year") + 1).alias("year"), "month",
                      F.col("number_customer_current").alias("number_customer_last_year"))
    joined = per.filter(F.col("year") == year).join(last, ["year", "month"], "left")
    return joined.withColumn("pct", growth_percent("number_customer_current", "number_customer_last_year"))


def trend_purchase_gap(tx: DataFrame, scenario: DataFrame, category: str = "telco", unique: bool = False) -> DataFrame:
    """Mean days between a customer's consecutive rows, truncated; NULL for a single row.

    Consecutive gaps in midnights crossed telescope: their sum is the days from the first row's
    date to the last row's date. So the mean needs only min, max and count per customer, a
    partial aggregate, instead of a per-customer ordered window.
    """
    rows = successful(tx, ["customer_id", "transaction_time"], scenario,
                      ci_equals("category", category), unique)
    per = rows.groupBy("customer_id").agg(
        F.datediff(F.to_date(F.max("transaction_time")), F.to_date(F.min("transaction_time"))).alias("_span"),
        F.count(F.lit(1)).alias("_n"))
    return per.select("customer_id", truncating_mean("_span", F.col("_n") - 1).alias("avg_gap_day"))


def _billing_rows(tx: DataFrame, scenario: DataFrame, category: str, unique: bool) -> DataFrame:
    rows = tx.filter(F.col("status_id") == 1).select("transaction_id", "scenario_id", "transaction_time")
    rows = restrict(rows, scenario, "scenario_id", ci_equals("category", category), columns=["sub_category"])
    return distinct_rows(rows.drop("scenario_id"), unique)


def trend_calendar_key(tx: DataFrame, scenario: DataFrame, category: str = "billing", unique: bool = False) -> DataFrame:
    """Monthly counts of one category with a ``yyyyMM`` key."""
    rows = _billing_rows(tx, scenario, category, unique)
    per = rows.groupBy(_year(), _month()).agg(F.count(F.lit(1)).alias("number_trans"))
    key = F.concat(F.col("year").cast("string"), F.lpad(F.col("month").cast("string"), 2, "0"))
    return per.select("year", "month", key.alias("time_calender"), "number_trans")


def trend_by_subcategory(tx: DataFrame, scenario: DataFrame, category: str = "billing",
                         unique: bool = False) -> DataFrame:
    """Monthly counts per sub-category; spellings differing in case or trailing spaces merge."""
    rows = _billing_rows(tx, scenario, category, unique)
    per = rows.groupBy(_year(), _month(), ci("sub_category").alias("_g")).agg(
        F.min("sub_category").alias("sub_category"), F.count(F.lit(1)).alias("number_trans"))
    return per.select("year", "month", "sub_category", "number_trans")


def trend_crosstab(tx: DataFrame, scenario: DataFrame, category: str = "billing",
                   values: Sequence[str] = SUBCATEGORIES, unique: bool = False) -> DataFrame:
    """Every month of the category, with one count column per listed sub-category (0 if absent)."""
    rows = _billing_rows(tx, scenario, category, unique)
    cells = [F.count(F.when(ci_equals("sub_category", v), 1)).alias(f"{v.lower()}_trans") for v in values]
    return rows.groupBy(_year(), _month()).agg(*cells)


def trend_pivot(tx: DataFrame, scenario: DataFrame, category: str = "billing",
                values: Sequence[str] = SUBCATEGORIES, unique: bool = False) -> DataFrame:
    """Months having one of the listed sub-categories, pivoted; absent cells are NULL."""
    keys = [v.lower() for v in values]
    rows = _billing_rows(tx, scenario, category, unique).withColumn("_sub", ci("sub_category"))
    rows = rows.filter(F.col("_sub").isin(keys))
    wide = rows.groupBy(_year(), _month()).pivot("_sub", keys).count()
    return wide.select("year", "month", *[F.col(k).cast("long").alias(k) for k in keys])


def with_shares(df: DataFrame, columns: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Add the columns' total (NULL if any is NULL) and each column's percent of it."""
    total = None
    for c in columns:
        total = F.col(c) if total is None else total + F.col(c)
    out = df.withColumn("total_trans_month", total.cast("long"))
    for c, name in zip(columns, names):
        out = out.withColumn(name, percent_text(c, "total_trans_month"))
    return out


SHARE_NAMES = ("elec_pct", "internet_pct", "water_pct")


def trend_crosstab_share(crosstab: DataFrame) -> DataFrame:
    """The cross-tab with its three-column total and percent shares."""
    return with_shares(crosstab, ["electricity_trans", "internet_trans", "water_trans"], SHARE_NAMES)


def trend_pivot_share(pivot: DataFrame) -> DataFrame:
    """The pivot with total and shares; one empty cell voids the total and every share."""
    return with_shares(pivot, ["electricity", "internet", "water"], SHARE_NAMES)
