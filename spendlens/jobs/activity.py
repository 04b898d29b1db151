"""Reports on customer activity over time, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import BOTH_YEARS, F_BOTH, YEAR_2019, pct_sql, scen_join
from spendlens.jobs.loading import fresh_folder
from spendlens.plans import activity as plan
from spendlens.plans import dashboard, lapse
from spendlens.session import shuffles_for
from spendlens.sources.wallet import WalletTables, table_path
from spendlens.streaming import customer_state, fact_stream


def active_customers_daily(spark: SparkSession, base: str) -> DataFrame:
    """Active customers of each day of 2019 and 2020 and of the 30 days ending on it, and their ratio."""
    tx = WalletTables(spark, base).fact([BOTH_YEARS])
    return plan.active_customers_daily(tx, dt.date(2019, 1, 1), dt.date(2020, 12, 31), 30)


ACTIVE_CUSTOMERS_DAILY_SQL = f"""
WITH d AS (SELECT CAST(unnest(range(TIMESTAMP '2019-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
a AS (SELECT DISTINCT customer_id, CAST(transaction_time AS DATE) AS day FROM {F_BOTH} WHERE status_id = 1)
SELECT d.day AS activity_date, count(DISTINCT CASE WHEN a.day = d.day THEN customer_id END) AS daily_customers,
       count(DISTINCT customer_id) AS monthly_customers,
       count(DISTINCT CASE WHEN a.day = d.day THEN customer_id END) * 1.0 / nullif(count(DISTINCT customer_id), 0) AS stickiness
FROM d LEFT JOIN a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""


def customer_lapse_90_days(spark: SparkSession, base: str) -> DataFrame:
    """Customers acquired in each month of 2019 and how many of them paid nothing in the last 90 days of 2020."""
    w = WalletTables(spark, base)
    return plan.customer_lapse(w.fact([BOTH_YEARS]), w.scenario, YEAR_2019, (dt.datetime(2020, 10, 3), BOTH_YEARS[1]))


CUSTOMER_LAPSE_90_DAYS_SQL = f"""
WITH p AS (SELECT f.customer_id, f.transaction_time AS t FROM {F_BOTH} f {scen_join()}
           WHERE f.status_id = 1 AND lower(rtrim(s.transaction_type)) = 'payment'),
c AS (SELECT customer_id, min(t) AS first FROM p WHERE t < TIMESTAMP '2020-01-01' GROUP BY customer_id),
l AS (SELECT *, customer_id NOT IN (SELECT customer_id FROM p WHERE t >= TIMESTAMP '2020-10-03') AS lapsed FROM c)
SELECT CAST(month(first) AS INTEGER) AS acquisition_month, count(*) AS acquired_customers, count(CASE WHEN lapsed THEN 1 END) AS lapsed_customers,
       {pct_sql('count(CASE WHEN lapsed THEN 1 END)', 'count(*)')} AS pct_lapsed
FROM l GROUP BY 1
"""


def customer_lapse_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each customer active by 2 October 2020 is to pay nothing in the 90 days after it."""
    w = WalletTables(spark, base)
    return lapse.customer_lapse_scores(w.fact(), w.scenario, dt.date(2020, 10, 2), 90, w.unique)


def customer_live_state(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's current state, kept up to date while the fact files are read as a stream."""
    root = fresh_folder(spark, "customer-state")
    source = fact_stream.stream_glob(table_path(base, "fact_transaction"))
    customer_state.start_state_stream(spark, source, root).awaitTermination()
    return customer_state.read_state(spark, root)


CUSTOMER_LIVE_STATE_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_transaction),
s AS (SELECT customer_id, max(ROW(transaction_time, transaction_id)) AS last_success FROM f WHERE status_id = 1 GROUP BY 1)
SELECT customer_id, arg_max(transaction_id, ROW(transaction_time, transaction_id)) AS last_transaction_id,
       max(transaction_time) AS last_transaction_time, arg_max(status_id, ROW(transaction_time, transaction_id)) AS last_status_id,
       count(CASE WHEN status_id = 1 THEN 1 END) AS success_trans, sum(CASE WHEN status_id = 1 THEN charged_amount END) AS success_amount,
       count(CASE WHEN status_id <> 1 AND (last_success IS NULL OR ROW(transaction_time, transaction_id) > last_success) THEN 1 END) AS failed_since_success
FROM f LEFT JOIN s USING (customer_id) GROUP BY customer_id
"""


def wallet_monthly_cube(spark: SparkSession, base: str) -> DataFrame:
    """Write and return the dashboard table: monthly measures by type, platform and method, with every subtotal."""
    w = WalletTables(spark, base)
    tx = w.fact([BOTH_YEARS])
    cube = dashboard.wallet_monthly_cube(tx, w.scenario, w.platform, w.channel, w.unique)
    with shuffles_for(spark, tx.count()):
        return dashboard.write_cube(cube, fresh_folder(spark, "monthly-cube"))


WALLET_MONTHLY_CUBE_SQL = f"""
WITH s AS (SELECT *, min(transaction_type) OVER (PARTITION BY lower(rtrim(transaction_type))) AS label FROM dim_scenario),
r AS (
  SELECT CAST(year(transaction_time) AS INTEGER) AS year, CAST(month(transaction_time) AS INTEGER) AS month, coalesce(s.label, 'unknown') AS t,
         coalesce(p.payment_platform, 'unknown') AS p, coalesce(c.payment_method, 'unknown') AS m, status_id, customer_id, charged_amount
  FROM {F_BOTH} f LEFT JOIN s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
  LEFT JOIN dim_platform p ON lower(rtrim(f.platform_id)) = lower(rtrim(p.platform_id))
  LEFT JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
)
SELECT year, month, coalesce(t, 'all') AS transaction_type, coalesce(p, 'all') AS payment_platform, coalesce(m, 'all') AS payment_method,
       count(*) AS total_trans, count(CASE WHEN status_id = 1 THEN 1 END) AS success_trans,
       sum(CASE WHEN status_id = 1 THEN charged_amount END) AS success_amount, count(DISTINCT CASE WHEN status_id = 1 THEN customer_id END) AS customers
FROM r GROUP BY year, month, CUBE (t, p, m)
"""


def service_adoption_paths(spark: SparkSession, base: str) -> DataFrame:
    """Which service customers take up after each one, how many do, and after how many days."""
    w = WalletTables(spark, base)
    return plan.service_adoption_paths(w.fact(), w.scenario)


SERVICE_ADOPTION_PATHS_SQL = """
WITH s AS (SELECT lower(rtrim(scenario_id)) AS k, coalesce(category, transaction_type) AS service FROM dim_scenario),
n AS (SELECT k, min(service) OVER (PARTITION BY lower(rtrim(service))) AS service FROM s),
u AS (SELECT customer_id, service, transaction_time AS t, transaction_id AS id,
             row_number() OVER (PARTITION BY customer_id, service ORDER BY transaction_time, transaction_id) AS r
      FROM (SELECT DISTINCT * FROM fact_transaction) f JOIN n ON lower(rtrim(f.scenario_id)) = n.k WHERE status_id = 1),
p AS (SELECT service, lead(service) OVER w AS next_service, date_diff('day', CAST(t AS DATE), CAST(lead(t) OVER w AS DATE)) AS days
      FROM u WHERE r = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY t, id))
SELECT service, next_service, count(*) AS customers, median(days) AS median_days FROM p GROUP BY service, next_service
"""
