"""Time-series reports, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import BOTH_YEARS, F_2019, F_BOTH, YEAR_2019, pct_sql, scen_join
from spendlens.plans import trends as plan
from spendlens.sources.wallet import WalletTables


def _w(spark, base):
    return WalletTables(spark, base)


def trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Successful rows per month of 2019."""
    w = _w(spark, base)
    return plan.trend_monthly(w.fact([YEAR_2019]), w.unique)


TREND_MONTHLY_SQL = f"""
SELECT CAST(month(transaction_time) AS INTEGER) AS month, count(*) AS number_success_trans
FROM {F_2019} f WHERE status_id = 1 GROUP BY 1
"""


def trend_share_of_year(spark: SparkSession, base: str) -> DataFrame:
    """Each month's successful rows and percent of its year, 2019 and 2020."""
    w = _w(spark, base)
    return plan.trend_share_of_year(w.fact([BOTH_YEARS]), w.unique)


TREND_SHARE_OF_YEAR_SQL = f"""
WITH per AS (
  SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
         count(*) AS number_success_trans
  FROM {F_BOTH} f WHERE status_id = 1 GROUP BY 1, 2
)
SELECT year, month, number_success_trans,
       CAST(sum(number_success_trans) OVER (PARTITION BY year) AS BIGINT) AS total_trans_year,
       {pct_sql('number_success_trans', 'sum(number_success_trans) OVER (PARTITION BY year)')} AS pct
FROM per
"""


def _cat_months_sql(category: str) -> str:
    return f"""
SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
       count(*) AS number_trans, CAST(sum(f.charged_amount) AS BIGINT) AS total_amount
FROM {F_BOTH} f {scen_join()}
WHERE f.status_id = 1 AND lower(rtrim(s.category)) = '{category}'
GROUP BY 1, 2
"""


def trend_with_totals(spark: SparkSession, base: str) -> DataFrame:
    """Monthly successful Telco count and amount with yearly and two-year totals."""
    w = _w(spark, base)
    return plan.trend_with_totals(w.fact([BOTH_YEARS]), w.scenario, "telco", w.unique)


TREND_WITH_TOTALS_SQL = f"""
WITH per AS ({_cat_months_sql('telco')})
SELECT year, month, number_trans, total_amount,
       CAST(sum(number_trans) OVER (PARTITION BY year) AS BIGINT) AS total_trans_year,
       CAST(sum(total_amount) OVER (PARTITION BY year) AS BIGINT) AS total_amount_year,
       CAST(sum(number_trans) OVER () AS BIGINT) AS total_trans_2year
FROM per
"""


def trend_cumulative(spark: SparkSession, base: str) -> DataFrame:
    """Running successful Telco amount across 2019 and 2020."""
    w = _w(spark, base)
    return plan.trend_cumulative(w.fact([BOTH_YEARS]), w.scenario, "telco", w.unique)


TREND_CUMULATIVE_SQL = f"""
WITH per AS ({_cat_months_sql('telco')})
SELECT year, month, number_trans, total_amount,
       CAST(sum(total_amount) OVER (ORDER BY year, month) AS BIGINT) AS accumulating_amount
FROM per
"""


def trend_month_over_month(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month growth of successful Telco amount."""
    w = _w(spark, base)
    return plan.trend_month_over_month(w.fact([BOTH_YEARS]), w.scenario, "telco", w.unique)


TREND_MONTH_OVER_MONTH_SQL = f"""
WITH per AS ({_cat_months_sql('telco')})
SELECT a.year, a.month, a.total_amount, b.total_amount AS previous_amount,
       CASE WHEN b.total_amount <> 0 THEN (a.total_amount - b.total_amount) * 100.0 / b.total_amount END AS growth_pct
FROM per a LEFT JOIN per b ON a.year * 12 + a.month - 1 = b.year * 12 + b.month
"""


def trend_year_over_year(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year growth of distinct successful Telco customers per month of 2020."""
    w = _w(spark, base)
    return plan.trend_year_over_year(w.fact([BOTH_YEARS]), w.scenario, "telco", 2020)


TREND_YEAR_OVER_YEAR_SQL = f"""
WITH per AS (
  SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, CAST(month(f.transaction_time) AS INTEGER) AS month,
         count(DISTINCT f.customer_id) AS number_customer_current
  FROM {F_BOTH} f {scen_join()}
  WHERE f.status_id = 1 AND lower(rtrim(s.category)) = 'telco'
  GROUP BY 1, 2
)
SELECT a.year, a.month, a.number_customer_current, b.number_customer_current AS number_customer_last_year,
       CASE WHEN b.number_customer_current <> 0
            THEN (a.number_customer_current - b.number_customer_current) * 100.0 / b.number_customer_current END AS pct
FROM per a LEFT JOIN per b ON b.year = a.year - 1 AND b.month = a.month
WHERE a.year = 2020
"""


def trend_purchase_gap(spark: SparkSession, base: str) -> DataFrame:
    """Mean days between consecutive successful Telco rows of 2019 per customer."""
    w = _w(spark, base)
    return plan.trend_purchase_gap(w.fact([YEAR_2019]), w.scenario, "telco", w.unique)


TREND_PURCHASE_GAP_SQL = f"""
WITH r AS (
  SELECT f.customer_id, f.transaction_time,
         date_diff('day', CAST(lag(f.transaction_time) OVER (PARTITION BY f.customer_id ORDER BY f.transaction_time) AS DATE),
                   CAST(f.transaction_time AS DATE)) AS gap
  FROM {F_2019} f {scen_join()}
  WHERE f.status_id = 1 AND lower(rtrim(s.category)) = 'telco'
)
SELECT customer_id, CAST(trunc(sum(gap) * 1.0 / count(gap)) AS INTEGER) AS avg_gap_day FROM r GROUP BY customer_id
"""


def _billing_sql() -> str:
    return f"""
SELECT f.*, s.sub_category FROM {F_BOTH} f {scen_join()}
WHERE f.status_id = 1 AND lower(rtrim(s.category)) = 'billing'
"""


def trend_calendar_key(spark: SparkSession, base: str) -> DataFrame:
    """Monthly successful Billing counts with a yyyyMM key."""
    w = _w(spark, base)
    return plan.trend_calendar_key(w.fact([BOTH_YEARS]), w.scenario, "billing", w.unique)


TREND_CALENDAR_KEY_SQL = f"""
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       strftime(transaction_time, '%Y%m') AS time_calender, count(*) AS number_trans
FROM ({_billing_sql()}) b GROUP BY 1, 2, 3
"""


def trend_by_subcategory(spark: SparkSession, base: str) -> DataFrame:
    """Monthly successful Billing counts per sub-category."""
    w = _w(spark, base)
    return plan.trend_by_subcategory(w.fact([BOTH_YEARS]), w.scenario, "billing", unique=w.unique)


TREND_BY_SUBCATEGORY_SQL = f"""
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       min(sub_category) AS sub_category, count(*) AS number_trans
FROM ({_billing_sql()}) b GROUP BY 1, 2, lower(rtrim(sub_category))
"""


def trend_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Monthly Electricity, Internet and Water counts of successful Billing rows, zero when absent."""
    w = _w(spark, base)
    return plan.trend_crosstab(w.fact([BOTH_YEARS]), w.scenario, "billing", unique=w.unique)


TREND_CROSSTAB_SQL = f"""
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       count(CASE WHEN lower(rtrim(sub_category)) = 'electricity' THEN 1 END) AS electricity_trans,
       count(CASE WHEN lower(rtrim(sub_category)) = 'internet' THEN 1 END) AS internet_trans,
       count(CASE WHEN lower(rtrim(sub_category)) = 'water' THEN 1 END) AS water_trans
FROM ({_billing_sql()}) b GROUP BY 1, 2
"""


def trend_pivot(spark: SparkSession, base: str) -> DataFrame:
    """The three sub-category counts pivoted; absent cells NULL."""
    w = _w(spark, base)
    return plan.trend_pivot(w.fact([BOTH_YEARS]), w.scenario, "billing", unique=w.unique)


TREND_PIVOT_SQL = f"""
SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
       nullif(count(CASE WHEN lower(rtrim(sub_category)) = 'electricity' THEN 1 END), 0) AS electricity,
       nullif(count(CASE WHEN lower(rtrim(sub_category)) = 'internet' THEN 1 END), 0) AS internet,
       nullif(count(CASE WHEN lower(rtrim(sub_category)) = 'water' THEN 1 END), 0) AS water
FROM ({_billing_sql()}) b
WHERE lower(rtrim(sub_category)) IN ('electricity', 'internet', 'water')
GROUP BY 1, 2
"""


def trend_crosstab_share(spark: SparkSession, base: str) -> DataFrame:
    """The cross-tab with its monthly total and shares."""
    return plan.trend_crosstab_share(trend_crosstab(spark, base))


def _share_sql(inner: str, e: str, i: str, wt: str) -> str:
    total = f"({e} + {i} + {wt})"
    return f"""
SELECT *, CAST({total} AS BIGINT) AS total_trans_month,
       {pct_sql(e, total)} AS elec_pct, {pct_sql(i, total)} AS internet_pct, {pct_sql(wt, total)} AS water_pct
FROM ({inner}) x
"""


TREND_CROSSTAB_SHARE_SQL = _share_sql(TREND_CROSSTAB_SQL, "electricity_trans", "internet_trans", "water_trans")


def trend_pivot_share(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: the pivot with total and shares, where one empty cell voids the total."""
    return plan.trend_pivot_share(trend_pivot(spark, base))


TREND_PIVOT_SHARE_SQL = _share_sql(TREND_PIVOT_SQL, "electricity", "internet", "water")
