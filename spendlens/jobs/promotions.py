"""Promotion reports, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import BOTH_YEARS, F_2020, F_BOTH, YEAR_2020, pct_sql, scen_join, week_sql
from spendlens.plans import promotions as plan
from spendlens.sources.wallet import WalletTables

_PROMOTED = "(f.promotion_id IS NOT NULL AND f.promotion_id <> '0')"


def promo_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly successful promoted Electricity rows of 2020 and their share of the year."""
    w = WalletTables(spark, base)
    return plan.promo_weekly(w.fact([YEAR_2020]), w.scenario, "electricity", w.unique)


PROMO_WEEKLY_SQL = f"""
WITH per AS (
  SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, {week_sql('f.transaction_time')} AS week_number,
         count(*) AS number_customer
  FROM {F_2020} f {scen_join()}
  WHERE f.status_id = 1 AND {_PROMOTED} AND lower(rtrim(s.sub_category)) = 'electricity'
  GROUP BY 1, 2
)
SELECT year, week_number, number_customer,
       CAST(sum(number_customer) OVER (PARTITION BY year) AS BIGINT) AS total_nb_customer,
       {pct_sql('number_customer', 'sum(number_customer) OVER (PARTITION BY year)')} AS pct_customer
FROM per
"""


def promo_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Share of 2020 promoted Electricity payers who also made an unpromoted successful row."""
    w = WalletTables(spark, base)
    return plan.promo_overlap(w.fact([YEAR_2020]), w.scenario, "electricity", 2020)


PROMO_OVERLAP_SQL = f"""
WITH r AS (
  SELECT f.customer_id,
         bool_or({_PROMOTED} AND lower(rtrim(s.sub_category)) = 'electricity') AS p,
         bool_or(f.promotion_id = '0') AS u
  FROM {F_2020} f {scen_join()} WHERE f.status_id = 1 GROUP BY f.customer_id
),
a AS (SELECT count(CASE WHEN p AND u THEN 1 END) AS nb_customer, count(CASE WHEN p THEN 1 END) AS total_customer FROM r)
SELECT 2020 AS year, nb_customer, total_customer, {pct_sql('nb_customer', 'total_customer')} AS pct_customer FROM a
"""


def promo_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Customers whose unpromoted 2020 Electricity payment directly follows a promoted one."""
    w = WalletTables(spark, base)
    return plan.promo_conversion(w.fact([YEAR_2020]), w.scenario, "electricity", w.unique)


PROMO_CONVERSION_SQL = f"""
WITH r AS (
  SELECT f.customer_id, coalesce({_PROMOTED}, false) AS promo,
         lag(coalesce({_PROMOTED}, false)) OVER (PARTITION BY f.customer_id ORDER BY f.transaction_id) AS prev_promo
  FROM {F_2020} f {scen_join()}
  WHERE f.status_id = 1 AND lower(rtrim(s.sub_category)) = 'electricity'
)
SELECT count(DISTINCT CASE WHEN NOT promo AND prev_promo THEN customer_id END) AS customer_make_non_promotion,
       count(DISTINCT CASE WHEN promo THEN customer_id END) AS total_promotion_customer
FROM r
"""


def promo_ratio_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly promoted successful payments of 2020 over all successful payments."""
    w = WalletTables(spark, base)
    return plan.promo_ratio_weekly(w.fact([YEAR_2020]), w.scenario, "payment", w.unique)


PROMO_RATIO_WEEKLY_SQL = f"""
SELECT CAST(year(f.transaction_time) AS INTEGER) AS year, {week_sql('f.transaction_time')} AS week_number,
       count(CASE WHEN {_PROMOTED} THEN 1 END) AS promotion_trans, count(*) AS total_trans,
       count(CASE WHEN {_PROMOTED} THEN 1 END) * 1.0 / count(*) AS promotion_ratio
FROM {F_2020} f {scen_join()}
WHERE f.status_id = 1 AND lower(rtrim(s.transaction_type)) = 'payment'
GROUP BY 1, 2
"""


def promo_conversion_lag_days(spark: SparkSession, base: str) -> DataFrame:
    """Days from promoted payments of 2020 to the customer's next unpromoted one, per sub-category."""
    w = WalletTables(spark, base)
    return plan.promo_conversion_lag(w.fact([YEAR_2020]), w.scenario, w.unique)


_SUB_CATEGORIES = "(SELECT *, min(sub_category) OVER (PARTITION BY lower(rtrim(sub_category))) AS label FROM dim_scenario)"

PROMO_CONVERSION_LAG_DAYS_SQL = f"""
WITH r AS (
  SELECT f.customer_id, s.label AS sub_category, f.transaction_id, f.transaction_time AS t, coalesce({_PROMOTED}, false) AS promo
  FROM {F_2020} f JOIN {_SUB_CATEGORIES} s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
  WHERE f.status_id = 1 AND lower(rtrim(s.transaction_type)) = 'payment'
),
n AS (SELECT sub_category, promo, t, min(CASE WHEN NOT promo THEN t END) OVER (
        PARTITION BY customer_id, sub_category ORDER BY t, transaction_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next FROM r),
l AS (SELECT sub_category, date_diff('day', CAST(t AS DATE), CAST(next AS DATE)) AS lag FROM n WHERE promo)
SELECT sub_category, count(*) AS promoted_trans, count(lag) AS converted_trans, avg(lag) AS avg_days, median(lag) AS median_days
FROM l GROUP BY sub_category
"""


def promo_campaign_results(spark: SparkSession, base: str) -> DataFrame:
    """Volume of each promotion code in 2019-2020, the customers it brought in, and how many stayed without one."""
    w = WalletTables(spark, base)
    return plan.promo_campaign_results(w.fact([BOTH_YEARS]), w.scenario, w.unique)


PROMO_CAMPAIGN_RESULTS_SQL = f"""
WITH r AS (
  SELECT f.*, CASE WHEN {_PROMOTED} THEN lower(rtrim(f.promotion_id)) END AS code,
         row_number() OVER (PARTITION BY f.customer_id ORDER BY f.transaction_time, f.transaction_id) AS rn
  FROM {F_BOTH} f {scen_join()} WHERE f.status_id = 1 AND lower(rtrim(s.transaction_type)) = 'payment'
),
c AS (SELECT customer_id, bool_or(code IS NULL) AS stays, max(CASE WHEN rn = 1 THEN code END) AS first_code FROM r GROUP BY customer_id)
SELECT min(promotion_id) AS promotion_id, count(*) AS promo_trans, count(DISTINCT customer_id) AS customers, sum(charged_amount) AS total_amount,
       count(DISTINCT CASE WHEN first_code = code THEN customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN first_code = code AND stays THEN customer_id END) AS stayed_customers
FROM r JOIN c USING (customer_id) WHERE code IS NOT NULL GROUP BY code
"""
