"""Customer-profile reports, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import (F_2019, F_JAN_2019, F_Q1_2019, F_Q1_2020, JAN_2019, Q1_2019, Q1_2020,
                                   SUCCESS_IDS, YEAR_2019, pct_sql, scen_join)
from spendlens.plans import customers as plan
from spendlens.sources.wallet import WalletTables


def _profile(spark, base):
    w = WalletTables(spark, base)
    return plan.customer_profile(w.fact([YEAR_2019]), w.scenario, w.status, "payment", w.unique)


def customer_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-customer profile of successful 2019 payments."""
    return _profile(spark, base)


CUSTOMER_PROFILE_SQL = f"""
SELECT f.customer_id, count(*) AS number_trans, count(DISTINCT lower(rtrim(f.scenario_id))) AS number_scenarios,
       count(DISTINCT lower(rtrim(s.transaction_type))) AS number_types,
       count(DISTINCT lower(rtrim(s.category))) AS number_categories, sum(f.charged_amount) AS total_amount
FROM {F_2019} f {scen_join()}
WHERE f.status_id IN {SUCCESS_IDS} AND lower(rtrim(s.transaction_type)) = 'payment'
GROUP BY f.customer_id
"""


def _monthly(spark, base):
    w = WalletTables(spark, base)
    return plan.customer_monthly(w.fact([Q1_2019]), w.status, w.unique)


def customer_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per customer and month of Q1 2019: successful count, amount and distinct scenarios."""
    return _monthly(spark, base)


CUSTOMER_MONTHLY_SQL = f"""
SELECT CAST(month(transaction_time) AS INTEGER) AS month, customer_id, count(*) AS number_success_transactions,
       sum(charged_amount) AS total_money, count(DISTINCT lower(rtrim(scenario_id))) AS number_of_scena
FROM {F_Q1_2019} f WHERE status_id IN {SUCCESS_IDS}
GROUP BY 1, 2
"""


def customer_heavy_users(spark: SparkSession, base: str) -> DataFrame:
    """Customer-months of Q1 2019 with more than 50 successful rows."""
    return plan.customer_heavy_users(_monthly(spark, base), 50)


CUSTOMER_HEAVY_USERS_SQL = f"SELECT * FROM ({CUSTOMER_MONTHLY_SQL}) m WHERE number_success_transactions > 50"


def _totals(spark, base, period):
    w = WalletTables(spark, base)
    return plan.customer_totals(w.fact([period]), w.scenario, "payment", w.unique)


def _amounts(spark, base, period):
    w = WalletTables(spark, base)
    return plan.customer_amounts(w.fact([period]), w.scenario, "payment", w.unique)


def _totals_sql(source: str) -> str:
    return f"""
SELECT f.customer_id, count(*) AS number_trans, count(DISTINCT lower(rtrim(f.scenario_id))) AS number_scenario,
       count(DISTINCT lower(rtrim(s.category))) AS number_category, sum(f.charged_amount) AS total_amount
FROM {source} f {scen_join()}
WHERE f.status_id = 1 AND lower(rtrim(s.transaction_type)) = 'payment'
GROUP BY f.customer_id
"""


def customer_top_spenders(spark: SparkSession, base: str) -> DataFrame:
    """The ten customers with the largest successful Q1 2020 payment totals."""
    return plan.customer_top_spenders(_totals(spark, base, Q1_2020), 10)


CUSTOMER_TOP_SPENDERS_SQL = f"""
SELECT * FROM ({_totals_sql(F_Q1_2020)}) t ORDER BY total_amount DESC NULLS LAST, customer_id LIMIT 10
"""


def customer_vs_average(spark: SparkSession, base: str) -> DataFrame:
    """Each Q1 2020 payer's total against the mean customer total."""
    return plan.customer_vs_average(_amounts(spark, base, Q1_2020))


CUSTOMER_VS_AVERAGE_SQL = f"""
WITH t AS ({_totals_sql(F_Q1_2020)}),
m AS (SELECT CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_amount FROM t)
SELECT customer_id, total_amount, avg_amount,
       CASE WHEN total_amount > avg_amount THEN 'greater_than_avg' ELSE 'Lower_than_avg' END AS group_customer
FROM t, m
"""


def customer_above_average_share(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent of Q1 2020 payers above the mean customer total."""
    return plan.customer_above_average_share(customer_vs_average(spark, base))


CUSTOMER_ABOVE_AVERAGE_SHARE_SQL = f"""
WITH v AS ({CUSTOMER_VS_AVERAGE_SQL}),
a AS (SELECT count(CASE WHEN group_customer = 'greater_than_avg' THEN 1 END) AS number_customer_greater,
             count(*) AS total_customer FROM v)
SELECT number_customer_greater, total_customer, {pct_sql('number_customer_greater', 'total_customer')} AS pct FROM a
"""


def customer_frequency_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Customers per number of successful 2019 payments."""
    return plan.customer_frequency_histogram(_amounts(spark, base, YEAR_2019))


CUSTOMER_FREQUENCY_HISTOGRAM_SQL = f"""
SELECT number_trans, count(*) AS number_customers FROM ({_totals_sql(F_2019)}) t GROUP BY number_trans
"""


def customer_spend_bins(spark: SparkSession, base: str) -> DataFrame:
    """Customers of successful 2019 payments per one-million amount bin."""
    return plan.customer_spend_bins(_amounts(spark, base, YEAR_2019))


CUSTOMER_SPEND_BINS_SQL = f"""
WITH t AS (SELECT CAST(least(greatest(floor(total_amount / 1000000), 0), 10) AS INTEGER) AS idx, total_amount
           FROM ({_totals_sql(F_2019)}) x)
SELECT CASE WHEN total_amount IS NULL OR idx = 10 THEN '10M+' WHEN idx = 0 THEN '0-1M'
            ELSE CAST(idx AS VARCHAR) || 'M-' || CAST(idx + 1 AS VARCHAR) || 'M' END AS total_money_bin,
       count(*) AS number_customers
FROM t GROUP BY 1
"""


def customer_top_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Top three customers by successful amount in each month of Q1 2019, ties kept."""
    w = WalletTables(spark, base)
    return plan.customer_top_per_month(w.fact([Q1_2019]), 3, w.unique)


CUSTOMER_TOP_PER_MONTH_SQL = f"""
WITH per AS (
  SELECT CAST(month(transaction_time) AS INTEGER) AS month, customer_id, sum(charged_amount) AS total_amount
  FROM {F_Q1_2019} f WHERE status_id = 1 GROUP BY 1, 2
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS rank FROM per)
SELECT * FROM r WHERE rank <= 3
"""


def customer_multi_grain(spark: SparkSession, base: str) -> DataFrame:
    """Successful rows per customer and month of Q1 2019 beside the customer's Q1 total."""
    w = WalletTables(spark, base)
    return plan.customer_multi_grain(w.fact([Q1_2019]), w.unique)


CUSTOMER_MULTI_GRAIN_SQL = f"""
WITH per AS (SELECT customer_id, CAST(month(transaction_time) AS INTEGER) AS month, count(*) AS number_trans_month
             FROM {F_Q1_2019} f WHERE status_id = 1 GROUP BY 1, 2)
SELECT *, CAST(sum(number_trans_month) OVER (PARTITION BY customer_id) AS BIGINT) AS number_trans_3months FROM per
"""


def customer_rank_styles(spark: SparkSession, base: str) -> DataFrame:
    """January 2019 rows numbered per customer in transaction-id order."""
    w = WalletTables(spark, base)
    return plan.customer_rank_styles(w.fact([JAN_2019]), w.unique)


CUSTOMER_RANK_STYLES_SQL = f"""
SELECT customer_id, transaction_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id) AS INTEGER) AS row_number,
       CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY transaction_id) AS INTEGER) AS dense_rank
FROM {F_JAN_2019} f
"""


def customer_ntile(spark: SparkSession, base: str) -> DataFrame:
    """Customers of successful 2019 payments in four near-equal groups by total amount."""
    return plan.customer_ntile(_profile(spark, base), 4)


CUSTOMER_NTILE_SQL = f"""
SELECT customer_id, total_amount,
       CAST(ntile(4) OVER (ORDER BY total_amount DESC NULLS LAST, customer_id) AS INTEGER) AS ntile
FROM ({CUSTOMER_PROFILE_SQL}) p
"""


def describe_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Descriptive statistics of successful 2019 payments per customer."""
    return plan.describe_distribution(_amounts(spark, base, YEAR_2019), "number_trans")


DESCRIBE_DISTRIBUTION_SQL = f"""
SELECT count(number_trans) AS n, avg(number_trans) AS mean, min(number_trans) AS min_value,
       max(number_trans) AS max_value,
       quantile_cont(number_trans, 0.5) AS median, quantile_cont(number_trans, 0.25) AS p25,
       quantile_cont(number_trans, 0.75) AS p75, quantile_cont(number_trans, 0.9) AS p90,
       var_samp(number_trans) AS variance, stddev_samp(number_trans) AS stddev
FROM ({_totals_sql(F_2019)}) t
"""


def customer_spend_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of customer totals over successful 2019 payments."""
    return plan.customer_spend_quantiles_approx(_amounts(spark, base, YEAR_2019))


def customer_box_plot(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, fences, whiskers and outliers of payments and amount per customer in 2019."""
    w = WalletTables(spark, base)
    return plan.customer_box_plot(w.fact([YEAR_2019]), w.scenario, w.unique)


CUSTOMER_BOX_PLOT_SQL = f"""
WITH c AS (SELECT customer_id, count(*) AS n, sum(charged_amount) AS amount FROM {F_2019} f {scen_join()}
           WHERE f.status_id = 1 AND lower(rtrim(s.transaction_type)) = 'payment' GROUP BY customer_id),
v AS (SELECT 'number_trans' AS measure, n AS v FROM c UNION ALL SELECT 'total_money', CAST(amount AS BIGINT) FROM c WHERE amount IS NOT NULL),
q AS (SELECT measure, count(*) AS n, quantile_cont(CAST(v AS DOUBLE), 0.25) AS q1, median(CAST(v AS DOUBLE)) AS median, quantile_cont(CAST(v AS DOUBLE), 0.75) AS q3 FROM v GROUP BY measure),
w AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT measure, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3, any_value(lo) AS lower_fence,
       any_value(hi) AS upper_fence, min(CASE WHEN v >= lo AND v <= hi THEN v END) AS lower_whisker, max(CASE WHEN v >= lo AND v <= hi THEN v END) AS upper_whisker,
       count(CASE WHEN v < lo THEN 1 END) AS low_outliers, count(CASE WHEN v > hi THEN 1 END) AS high_outliers
FROM v JOIN w USING (measure) GROUP BY measure
"""
