"""Row extracts and audiences, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import (F_2019, F_2020, F_FEB_2019, F_JAN_2019, F_JAN_2020, F_MAR_2020, FEB_2019,
                                   H1_2019, JAN_2019, JAN_2020, MAR_2020, SUCCESS_IDS, YEAR_2019, YEAR_2020,
                                   fact_sql, scen_join)
from spendlens.plans import extracts as plan
from spendlens.sources.wallet import WalletTables


def tx_enrich(spark: SparkSession, base: str) -> DataFrame:
    """February 2019 transactions with scenario, status, platform and channel attributes."""
    w = WalletTables(spark, base)
    return plan.tx_enrich(w.fact([FEB_2019]), w.scenario, w.status, w.platform, w.channel, False, w.unique)


TX_ENRICH_SQL = f"""
SELECT f.*, s.transaction_type, s.category, s.sub_category, st.status_description, p.payment_platform, c.payment_method
FROM {F_FEB_2019} f {scen_join(how='LEFT JOIN')}
LEFT JOIN dim_status st ON f.status_id = st.status_id
LEFT JOIN dim_platform p ON lower(rtrim(f.platform_id)) = lower(rtrim(p.platform_id))
LEFT JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
"""


def tx_by_scenario(spark: SparkSession, base: str) -> DataFrame:
    """January 2019 non-payment transactions with their scenario attributes."""
    w = WalletTables(spark, base)
    return plan.tx_by_scenario(w.fact([JAN_2019]), w.scenario, w.channel, "non_payment", w.unique)


TX_BY_SCENARIO_SQL = f"""
SELECT f.customer_id, f.transaction_id, s.scenario_id, s.transaction_type, s.sub_category, s.category,
       CAST(NULL AS VARCHAR) AS payment_method
FROM {F_JAN_2019} f {scen_join()}
WHERE lower(rtrim(s.transaction_type)) <> 'payment'
"""


def tx_by_scenario_known_type(spark: SparkSession, base: str) -> DataFrame:
    """February 2019 transactions of a known type."""
    w = WalletTables(spark, base)
    return plan.tx_by_scenario(w.fact([FEB_2019]), w.scenario, w.channel, "known_type", w.unique)


TX_BY_SCENARIO_KNOWN_TYPE_SQL = f"""
SELECT f.customer_id, f.transaction_id, s.scenario_id, s.transaction_type, s.sub_category, s.category,
       CAST(NULL AS VARCHAR) AS payment_method
FROM {F_FEB_2019} f {scen_join()}
WHERE s.transaction_type IS NOT NULL
"""


def tx_by_scenario_shopping_bank(spark: SparkSession, base: str) -> DataFrame:
    """January-June 2019 Shopping transactions paid from a bank account."""
    w = WalletTables(spark, base)
    return plan.tx_by_scenario(w.fact([H1_2019]), w.scenario, w.channel, "shopping_bank", w.unique)


TX_BY_SCENARIO_SHOPPING_BANK_SQL = f"""
SELECT f.customer_id, f.transaction_id, s.scenario_id, s.transaction_type, s.sub_category, s.category, c.payment_method
FROM {fact_sql('2019-01-01', '2019-07-01')} f {scen_join()}
JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
WHERE lower(rtrim(s.category)) = 'shopping' AND lower(rtrim(c.payment_method)) = 'bank account'
"""


def tx_by_channel_platform(spark: SparkSession, base: str) -> DataFrame:
    """Successful 2019 bank-account transactions on Android."""
    w = WalletTables(spark, base)
    return plan.tx_by_channel_platform(w.fact([YEAR_2019]), w.channel, w.status, w.platform,
                                       "bank account", "android", w.unique)


TX_BY_CHANNEL_PLATFORM_SQL = f"""
SELECT f.transaction_id, f.customer_id, f.charged_amount, p.payment_platform
FROM {F_2019} f
JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
JOIN dim_platform p ON lower(rtrim(f.platform_id)) = lower(rtrim(p.platform_id))
WHERE f.status_id IN {SUCCESS_IDS} AND lower(rtrim(c.payment_method)) = 'bank account'
  AND lower(rtrim(p.payment_platform)) = 'android'
"""


def _eligible(spark, base, periods):
    w = WalletTables(spark, base)
    return plan.eligible_rows(w.fact(periods), w.scenario, w.channel, w.platform, "android", w.unique)


def tx_across_periods(spark: SparkSession, base: str) -> DataFrame:
    """January Android transactions of 2019 and 2020 together."""
    return plan.tx_across_periods(_eligible(spark, base, [JAN_2019, JAN_2020]))


def _eligible_sql(source: str) -> str:
    return f"""
SELECT f.customer_id, f.transaction_id, s.scenario_id, c.payment_method, p.payment_platform
FROM {source} f {scen_join()}
JOIN dim_payment_channel c ON f.payment_channel_id = c.payment_channel_id
JOIN dim_platform p ON lower(rtrim(f.platform_id)) = lower(rtrim(p.platform_id))
WHERE lower(rtrim(p.payment_platform)) = 'android'
"""


TX_ACROSS_PERIODS_SQL = f"{_eligible_sql(F_JAN_2019)} UNION ALL {_eligible_sql(F_JAN_2020)}"


def audience_carryover(spark: SparkSession, base: str) -> DataFrame:
    """January 2019 Android rows plus the same customers' January 2020 Android rows."""
    seed = _eligible(spark, base, [JAN_2019])
    later = _eligible(spark, base, [JAN_2020])
    return plan.audience_carryover(seed, later)


AUDIENCE_CARRYOVER_SQL = f"""
WITH a AS ({_eligible_sql(F_JAN_2019)}), b AS ({_eligible_sql(F_JAN_2020)})
SELECT * FROM a UNION ALL SELECT * FROM b WHERE customer_id IN (SELECT customer_id FROM a)
"""


def tx_unmapped(spark: SparkSession, base: str) -> DataFrame:
    """January 2019 and March 2020 transactions whose scenario has no transaction type."""
    w = WalletTables(spark, base)
    return plan.tx_unmapped(w.fact([JAN_2019, MAR_2020]), w.scenario, w.unique)


TX_UNMAPPED_SQL = f"""
SELECT f.transaction_id, f.customer_id, f.transaction_time, f.scenario_id,
       CAST(NULL AS VARCHAR) AS transaction_type, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS sub_category
FROM (SELECT * FROM {F_JAN_2019} UNION ALL SELECT * FROM {F_MAR_2020}) f {scen_join(how='LEFT JOIN')}
WHERE s.scenario_id IS NULL
"""


def audience_followup(spark: SparkSession, base: str) -> DataFrame:
    """2020 unpromoted rows of customers with a promoted electricity row in January 2019."""
    w = WalletTables(spark, base)
    seed = plan.promoted_customers(w.fact([JAN_2019]), w.scenario, "electricity")
    return plan.audience_followup(seed, w.fact([YEAR_2020]), w.unique)


AUDIENCE_FOLLOWUP_SQL = f"""
SELECT * FROM {F_2020} f
WHERE f.promotion_id = '0' AND f.customer_id IN (
  SELECT g.customer_id FROM {F_JAN_2019} g {scen_join(fact='g')}
  WHERE g.promotion_id IS NOT NULL AND g.promotion_id <> '0' AND lower(rtrim(s.sub_category)) = 'electricity')
"""


def tx_with_benchmarks(spark: SparkSession, base: str) -> DataFrame:
    """January 2019 rows beside January 2020's largest amount, distinct customers and total."""
    w = WalletTables(spark, base)
    return plan.tx_with_benchmarks(w.fact([JAN_2019]), w.fact([JAN_2020]), w.unique)


TX_WITH_BENCHMARKS_SQL = f"""
SELECT f.customer_id, f.transaction_id, f.charged_amount,
       (SELECT max(charged_amount) FROM {F_JAN_2020}) AS max_value_jan_2020,
       (SELECT count(DISTINCT customer_id) FROM {F_JAN_2020}) AS number_customer_jan_2020,
       (SELECT CAST(sum(charged_amount) AS DECIMAL(38, 0)) FROM {F_JAN_2020}) AS total_money_jan_2020
FROM {F_JAN_2019} f
"""


def tx_preview(spark: SparkSession, base: str) -> DataFrame:
    """A quick preview of any three 2019 transactions."""
    w = WalletTables(spark, base)
    return plan.tx_preview(w.fact([YEAR_2019]), 3, w.unique)
