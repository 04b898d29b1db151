"""Reports on success, failure and fraud, as ``(spark, base)`` functions.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw tables, as an
independent check of the Spark plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import (BOTH_YEARS, F_2019, F_2020, F_BOTH, F_FEB_2019, F_JAN_2020, FEB_2019, JAN_2020, YEAR_2019,
                                   YEAR_2020, pct_sql, scen_join, week_sql)
from spendlens.plans import reliability as plan
from spendlens.sources.wallet import WalletTables


def success_rate(spark: SparkSession, base: str) -> DataFrame:
    """Total, successful and ratio per transaction type in January 2020, keeping every row."""
    w = WalletTables(spark, base)
    return plan.success_rate(w.fact([JAN_2020]), w.scenario, w.status, w.unique)


SUCCESS_RATE_SQL = f"""
SELECT s.transaction_type, count(*) AS total_trans,
       count(CASE WHEN lower(rtrim(st.status_description)) = 'success' THEN 1 END) AS number_success_trans,
       count(CASE WHEN lower(rtrim(st.status_description)) = 'success' THEN 1 END) * 1.0 / count(*) AS success_rate
FROM {F_JAN_2020} f
LEFT JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
LEFT JOIN dim_status st ON f.status_id = st.status_id
GROUP BY s.transaction_type
"""


def success_rate_matched(spark: SparkSession, base: str) -> DataFrame:
    """Success ratio per type in January 2020 over rows matching scenario and status."""
    w = WalletTables(spark, base)
    return plan.success_rate_matched(w.fact([JAN_2020]), w.scenario, w.status, w.unique)


SUCCESS_RATE_MATCHED_SQL = f"""
SELECT s.transaction_type, count(*) AS nb_trans,
       count(CASE WHEN f.status_id = 1 THEN 1 END) AS nb_success_trans,
       count(CASE WHEN f.status_id = 1 THEN 1 END) * 1.0 / count(*) AS success_rate
FROM {F_JAN_2020} f
JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
JOIN dim_status st ON f.status_id = st.status_id
WHERE s.transaction_type IS NOT NULL
GROUP BY s.transaction_type
HAVING count(CASE WHEN f.status_id = 1 THEN 1 END) > 0
"""


def success_rate_over_time(spark: SparkSession, base: str) -> DataFrame:
    """Success ratio per month and transaction type of 2020."""
    w = WalletTables(spark, base)
    return plan.success_rate_over_time(w.fact([YEAR_2020]), w.scenario, unique=w.unique)


SUCCESS_RATE_OVER_TIME_SQL = f"""
SELECT CAST(month(f.transaction_time) AS INTEGER) AS month, s.transaction_type, count(*) AS total_trans,
       count(CASE WHEN f.status_id = 1 THEN 1 END) AS success_trans,
       count(CASE WHEN f.status_id = 1 THEN 1 END) * 1.0 / count(*) AS success_rate
FROM {F_2020} f
LEFT JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
GROUP BY 1, 2
"""


def success_rate_by_platform_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Success ratio per Sunday-based week and platform of 2020 (platform ids compared ignoring case)."""
    w = WalletTables(spark, base)
    return plan.success_rate_over_time(w.fact([YEAR_2020]), w.scenario, "platform_id", "week", w.unique)


SUCCESS_RATE_BY_PLATFORM_WEEKLY_SQL = f"""
SELECT {week_sql('f.transaction_time')} AS week_number, upper(rtrim(f.platform_id)) AS platform_id,
       count(*) AS total_trans, count(CASE WHEN f.status_id = 1 THEN 1 END) AS success_trans,
       count(CASE WHEN f.status_id = 1 THEN 1 END) * 1.0 / count(*) AS success_rate
FROM {F_2020} f
GROUP BY 1, 2
"""


def success_rate_by_promotion(spark: SparkSession, base: str) -> DataFrame:
    """Success ratio of 2020 payments with and without a promotion."""
    w = WalletTables(spark, base)
    return plan.success_rate_by_promotion(w.fact([YEAR_2020]), w.scenario, unique=w.unique)


SUCCESS_RATE_BY_PROMOTION_SQL = f"""
SELECT CASE WHEN f.promotion_id IS NOT NULL AND f.promotion_id <> '0' THEN 'is_promo' ELSE 'non_promo' END AS promotion_flag,
       count(*) AS total_trans, count(CASE WHEN f.status_id = 1 THEN 1 END) AS success_trans,
       count(CASE WHEN f.status_id = 1 THEN 1 END) * 1.0 / count(*) AS success_rate
FROM {F_2020} f
WHERE lower(rtrim(f.scenario_id)) IN (SELECT lower(rtrim(scenario_id)) FROM dim_scenario
                                      WHERE lower(rtrim(transaction_type)) = 'payment')
GROUP BY 1
"""


def failure_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Failed 2020 rows per status description over all 2020 rows."""
    w = WalletTables(spark, base)
    return plan.failure_reasons(w.fact([YEAR_2020]), w.status, w.unique)


FAILURE_REASONS_SQL = f"""
WITH f AS {F_2020},
per AS (
  SELECT min(st.status_description) AS status_description, count(*) AS num_trans
  FROM f LEFT JOIN dim_status st ON f.status_id = st.status_id
  WHERE f.status_id <> 1
  GROUP BY lower(rtrim(st.status_description))
)
SELECT status_description, num_trans, (SELECT count(*) FROM f) AS total,
       {pct_sql('num_trans', '(SELECT count(*) FROM f)')} AS pct
FROM per
"""


def failure_worst_months(spark: SparkSession, base: str) -> DataFrame:
    """The three months with most failures in each of 2019 and 2020."""
    w = WalletTables(spark, base)
    return plan.failure_worst_months(w.fact([(YEAR_2019[0], YEAR_2020[1])]), 3, w.unique)


FAILURE_WORST_MONTHS_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_transaction
           WHERE transaction_time >= TIMESTAMP '2019-01-01' AND transaction_time < TIMESTAMP '2021-01-01'),
per AS (
  SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month,
         count(*) AS number_failed_trans
  FROM f WHERE status_id <> 1 GROUP BY 1, 2
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY number_failed_trans DESC, month) AS rn FROM per
)
SELECT year, month, number_failed_trans,
       CAST(rank() OVER (PARTITION BY year ORDER BY number_failed_trans DESC) AS INTEGER) AS rank
FROM kept WHERE rn <= 3
"""


def failure_largest(spark: SparkSession, base: str) -> DataFrame:
    """The largest tenth by amount of failed February 2019 payments."""
    w = WalletTables(spark, base)
    return plan.failure_largest(w.fact([FEB_2019]), w.scenario, w.status, 10, unique=w.unique)


FAILURE_LARGEST_SQL = f"""
WITH r AS (
  SELECT f.transaction_id, s.transaction_type, st.status_description, f.charged_amount
  FROM {F_FEB_2019} f
  JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
  JOIN dim_status st ON f.status_id = st.status_id
  WHERE lower(rtrim(s.transaction_type)) = 'payment' AND st.status_id <> 1
),
o AS (
  SELECT *, row_number() OVER (ORDER BY charged_amount DESC NULLS LAST, transaction_id) AS rn,
         count(*) OVER () AS n
  FROM r
)
SELECT transaction_id, transaction_type, status_description, charged_amount
FROM o WHERE (rn - 1) * 100 < n * 10
"""


def failure_customer_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customer and amount pairs of failed February 2019 payments."""
    w = WalletTables(spark, base)
    return plan.failure_customer_amounts(w.fact([FEB_2019]), w.scenario, w.status, unique=w.unique)


FAILURE_CUSTOMER_AMOUNTS_SQL = f"""
SELECT f.customer_id, f.charged_amount AS total_charged_amount
FROM {F_FEB_2019} f
JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
JOIN dim_status st ON f.status_id = st.status_id
WHERE lower(rtrim(s.transaction_type)) = 'payment' AND lower(rtrim(st.status_description)) LIKE '%failed'
GROUP BY f.customer_id, f.charged_amount
"""


def fraud_transactions(spark: SparkSession, base: str) -> DataFrame:
    """2019 payments with the suspected-fraud status -14 and their week number."""
    w = WalletTables(spark, base)
    return plan.fraud_transactions(w.fact([YEAR_2019]), w.scenario, w.status, unique=w.unique)


FRAUD_TRANSACTIONS_SQL = f"""
SELECT f.transaction_id, f.customer_id, f.charged_amount,
       {week_sql('f.transaction_time')} AS weeks, st.status_description
FROM {F_2019} f
JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
LEFT JOIN dim_status st ON f.status_id = st.status_id
WHERE lower(rtrim(s.transaction_type)) = 'payment' AND f.status_id = -14
"""


def fraud_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers and amount per week among 2019 suspected-fraud payments."""
    return plan.fraud_weekly(fraud_transactions(spark, base))


FRAUD_WEEKLY_SQL = f"""
SELECT weeks, count(DISTINCT customer_id) AS customers, sum(charged_amount) AS total_amount
FROM ({FRAUD_TRANSACTIONS_SQL}) t GROUP BY weeks
"""


def failure_before_first_topup(spark: SparkSession, base: str) -> DataFrame:
    """Share of 2020 failures earlier than the customer's first successful top-up."""
    w = WalletTables(spark, base)
    return plan.failure_before_first_topup(w.fact([YEAR_2020]), w.scenario, unique=w.unique)


FAILURE_BEFORE_FIRST_TOPUP_SQL = f"""
WITH f AS {F_2020},
first_topup AS (
  SELECT f.customer_id, min(f.transaction_time) AS t0
  FROM f JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
  WHERE f.status_id = 1 AND lower(rtrim(s.transaction_type)) = 'top-up account'
  GROUP BY f.customer_id
),
agg AS (
  SELECT count(CASE WHEN f.transaction_time < t.t0 THEN 1 END) AS failed_before_topup, count(*) AS total_failed
  FROM f LEFT JOIN first_topup t ON f.customer_id = t.customer_id
  WHERE f.status_id <> 1
)
SELECT failed_before_topup, total_failed, {pct_sql('failed_before_topup', 'total_failed')} AS pct FROM agg
"""


def failure_customer_caused(spark: SparkSession, base: str) -> DataFrame:
    """Share of 2020 failures with a customer-caused error code."""
    w = WalletTables(spark, base)
    return plan.failure_customer_caused(w.fact([YEAR_2020]), unique=w.unique)


FAILURE_CUSTOMER_CAUSED_SQL = f"""
WITH agg AS (
  SELECT count(CASE WHEN status_id IN (-3, -5, -6, -7, -8) THEN 1 END) AS customer_caused, count(*) AS total_failed
  FROM {F_2020} f WHERE status_id <> 1
)
SELECT customer_caused, total_failed, {pct_sql('customer_caused', 'total_failed')} AS pct FROM agg
"""


def success_rate_by_channel_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Success rate and volume share of each payment channel in each month of 2020."""
    w = WalletTables(spark, base)
    return plan.success_rate_by_channel(w.fact([YEAR_2020]), w.channel, w.unique)


SUCCESS_RATE_BY_CHANNEL_MONTHLY_SQL = f"""
SELECT CAST(month(transaction_time) AS INTEGER) AS month, f.payment_channel_id, min(c.payment_method) AS payment_method, count(*) AS total_trans,
       count(CASE WHEN status_id = 1 THEN 1 END) AS success_trans, count(CASE WHEN status_id = 1 THEN 1 END) * 1.0 / count(*) AS success_rate,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY month(transaction_time)) AS volume_share
FROM {F_2020} f LEFT JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
GROUP BY month(transaction_time), f.payment_channel_id
"""


def failure_recovery(spark: SparkSession, base: str) -> DataFrame:
    """Failed 2020 payments per reason, and how many the customer got through within 24 hours."""
    w = WalletTables(spark, base)
    reach = (YEAR_2020[0], YEAR_2020[1] + dt.timedelta(hours=24, seconds=1))
    return plan.failure_recovery(w.fact([reach]), w.scenario, w.status, YEAR_2020, 24, w.unique)


FAILURE_RECOVERY_SQL = f"""
WITH p AS (SELECT f.transaction_id, f.customer_id, lower(rtrim(f.scenario_id)) AS scenario, f.status_id, f.transaction_time AS t
           FROM (SELECT DISTINCT * FROM fact_transaction) f {scen_join()} WHERE lower(rtrim(s.transaction_type)) = 'payment'),
r AS (SELECT a.transaction_id, a.status_id, a.t, min(b.t) AS next
      FROM p a LEFT JOIN p b ON a.customer_id = b.customer_id AND a.scenario = b.scenario AND b.status_id = 1 AND b.t > a.t AND b.t <= a.t + INTERVAL 24 HOUR
      WHERE a.status_id <> 1 AND year(a.t) = 2020 GROUP BY 1, 2, 3),
d AS (SELECT status_id, min(status_description) OVER (PARTITION BY lower(rtrim(status_description))) AS status_description FROM dim_status)
SELECT d.status_description, count(*) AS failed_trans, count(next) AS recovered_trans, count(next) * 1.0 / count(*) AS recovery_rate,
       avg(date_diff('microsecond', t, next)) / 60000000 AS avg_minutes
FROM r LEFT JOIN d USING (status_id) GROUP BY d.status_description
"""


def success_rate_drivers(spark: SparkSession, base: str) -> DataFrame:
    """What moved the success rate from 2019 to 2020, by transaction type, platform, payment method and promotion."""
    w = WalletTables(spark, base)
    return plan.success_rate_drivers(w.fact([BOTH_YEARS]), w.scenario, w.platform, w.channel, (2019, 2020), w.unique)


SUCCESS_RATE_DRIVERS_SQL = f"""
WITH s AS (SELECT lower(rtrim(scenario_id)) AS k, min(transaction_type) OVER (PARTITION BY lower(rtrim(transaction_type))) AS v FROM dim_scenario),
p AS (SELECT lower(rtrim(platform_id)) AS k, min(payment_platform) OVER (PARTITION BY lower(rtrim(payment_platform))) AS v FROM dim_platform),
c AS (SELECT payment_channel_id AS k, min(payment_method) OVER (PARTITION BY lower(rtrim(payment_method))) AS v FROM dim_payment_channel),
f AS (SELECT s.v AS a, p.v AS b, c.v AS c, CASE WHEN coalesce(promotion_id, '0') = '0' THEN 'no' ELSE 'yes' END AS d,
             year(transaction_time) AS y, CASE WHEN status_id = 1 THEN 1 ELSE 0 END AS ok
      FROM {F_BOTH} t LEFT JOIN s ON lower(rtrim(t.scenario_id)) = s.k LEFT JOIN p ON lower(rtrim(t.platform_id)) = p.k
      LEFT JOIN c ON t.payment_channel_id = c.k),
u AS (SELECT 'transaction_type' AS factor, a AS value, y, ok FROM f UNION ALL SELECT 'payment_platform', b, y, ok FROM f
      UNION ALL SELECT 'payment_method', c, y, ok FROM f UNION ALL SELECT 'promotion', d, y, ok FROM f),
g AS (SELECT factor, value, count(CASE WHEN y = 2019 THEN 1 END) AS n1, count(CASE WHEN y = 2019 AND ok = 1 THEN 1 END) AS s1,
             count(CASE WHEN y = 2020 THEN 1 END) AS n2, count(CASE WHEN y = 2020 AND ok = 1 THEN 1 END) AS s2 FROM u GROUP BY 1, 2),
o AS (SELECT count(CASE WHEN y = 2019 THEN 1 END) AS t1, count(CASE WHEN y = 2020 THEN 1 END) AS t2,
             avg(CASE WHEN y = 2019 THEN ok END) AS r1 FROM f)
SELECT factor, value, n1 AS trans_2019, s1 AS success_2019, n2 AS trans_2020, s2 AS success_2020,
       CASE WHEN n2 = 0 THEN 0.0 ELSE n2 / t2 * (s2 / n2 - CASE WHEN n1 = 0 THEN r1 ELSE s1 / n1 END) END AS rate_effect,
       (n2 / t2 - n1 / t1) * (CASE WHEN n1 = 0 THEN r1 ELSE s1 / n1 END - r1) AS mix_effect
FROM g, o
"""
