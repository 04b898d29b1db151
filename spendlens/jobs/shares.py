"""Share and mix reports, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import F_2019, F_2020, SUCCESS_IDS, YEAR_2019, YEAR_2020, pct_sql, scen_join
from spendlens.plans import shares as plan
from spendlens.sources.wallet import WalletTables


def count_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Successful 2019 rows per scenario category."""
    w = WalletTables(spark, base)
    return plan.count_by_dimension(w.fact([YEAR_2019]), w.scenario, "category", w.unique)


COUNT_BY_DIMENSION_SQL = f"""
SELECT min(s.category) AS category, count(*) AS number_trans
FROM {F_2019} f {scen_join()}
WHERE f.status_id = 1 GROUP BY lower(rtrim(s.category))
"""


def share_of_total(spark: SparkSession, base: str) -> DataFrame:
    """Top five transaction types of successful 2019 rows with the total and percent."""
    w = WalletTables(spark, base)
    return plan.share_of_total(w.fact([YEAR_2019]), w.scenario, w.status, 5, w.unique)


SHARE_OF_TOTAL_SQL = f"""
WITH per AS (
  SELECT s.transaction_type, count(*) AS number_trans
  FROM {F_2019} f {scen_join(how='LEFT JOIN')}
  WHERE f.status_id IN {SUCCESS_IDS} GROUP BY s.transaction_type
),
t AS (SELECT *, CAST(sum(number_trans) OVER () AS BIGINT) AS total_trans FROM per)
SELECT transaction_type, number_trans, total_trans, {pct_sql('number_trans', 'total_trans')} AS pct
FROM t ORDER BY number_trans DESC, transaction_type ASC NULLS FIRST LIMIT 5
"""


def share_of_parent(spark: SparkSession, base: str) -> DataFrame:
    """Each category's share of its transaction type among successful 2019 rows."""
    w = WalletTables(spark, base)
    return plan.share_of_parent(w.fact([YEAR_2019]), w.scenario, w.status, w.unique)


SHARE_OF_PARENT_SQL = f"""
WITH r AS (
  SELECT coalesce(s.transaction_type, 'NULL') AS transaction_type, coalesce(s.category, 'NULL') AS category
  FROM {F_2019} f {scen_join(how='LEFT JOIN')}
  WHERE f.status_id IN {SUCCESS_IDS}
),
per AS (SELECT transaction_type, min(category) AS category, count(*) AS transaction_count
        FROM r GROUP BY transaction_type, lower(rtrim(category)))
SELECT transaction_type, category, transaction_count,
       {pct_sql('transaction_count', 'sum(transaction_count) OVER (PARTITION BY transaction_type)')} AS pct
FROM per
"""


def share_of_parent_full(spark: SparkSession, base: str) -> DataFrame:
    """Category share within type matched by a full outer join on type."""
    w = WalletTables(spark, base)
    return plan.share_of_parent_full(w.fact([YEAR_2019]), w.scenario, w.status, w.unique)


SHARE_OF_PARENT_FULL_SQL = f"""
WITH r AS (
  SELECT s.transaction_type, s.category
  FROM {F_2019} f {scen_join(how='LEFT JOIN')}
  WHERE f.status_id IN {SUCCESS_IDS}
),
a AS (SELECT transaction_type, min(category) AS category, count(*) AS number_trans_category
      FROM r GROUP BY transaction_type, lower(rtrim(category))),
b AS (SELECT transaction_type, count(*) AS number_trans_type FROM r GROUP BY transaction_type)
SELECT a.transaction_type, a.category, a.number_trans_category, b.number_trans_type,
       {pct_sql('a.number_trans_category', 'b.number_trans_type')} AS pct
FROM a FULL JOIN b ON a.transaction_type = b.transaction_type
"""


def monthly_reach(spark: SparkSession, base: str) -> DataFrame:
    """Distinct customers per month of 2019 over the year's distinct customers."""
    w = WalletTables(spark, base)
    return plan.monthly_reach(w.fact([YEAR_2019]))


MONTHLY_REACH_SQL = f"""
WITH f AS {F_2019}
SELECT CAST(month(transaction_time) AS INTEGER) AS month, count(DISTINCT customer_id) AS number_customer,
       (SELECT count(DISTINCT customer_id) FROM f) AS total_customer_year,
       count(DISTINCT customer_id) * 1.0 / (SELECT count(DISTINCT customer_id) FROM f) AS percentage_month
FROM f GROUP BY 1
"""


def mix_by_type(spark: SparkSession, base: str) -> DataFrame:
    """One row of type shares among successful 2020 rows."""
    w = WalletTables(spark, base)
    return plan.mix_by_type(w.fact([YEAR_2020]), w.scenario, w.unique)


def _mix_sql(source: str, buckets: dict, denominator: str, by: str | None = None) -> str:
    cols = ", ".join(f"{pct_sql(f'count(CASE WHEN {cond} THEN 1 END)', f'count({denominator})')} AS {name}"
                     for name, cond in buckets.items())
    if by:
        return f"SELECT {by} AS month, {cols} FROM {source} GROUP BY 1"
    return f"SELECT {cols} FROM {source}"


MIX_BY_TYPE_SQL = _mix_sql(
    f"(SELECT s.transaction_type FROM {F_2020} f {scen_join(how='LEFT JOIN')} WHERE f.status_id = 1) r",
    {name: f"lower(rtrim(transaction_type)) = '{t.lower()}'" for name, t in plan.TYPE_BUCKETS.items()},
    "transaction_type")


def mix_by_platform(spark: SparkSession, base: str) -> DataFrame:
    """One row of platform shares among successful 2020 rows."""
    w = WalletTables(spark, base)
    return plan.mix_by_platform(w.fact([YEAR_2020]), w.unique)


_PLATFORM = {name: f"lower(rtrim(platform_id)) = '{p.lower()}'" for name, p in plan.PLATFORM_BUCKETS.items()}
MIX_BY_PLATFORM_SQL = _mix_sql(f"(SELECT * FROM {F_2020} f WHERE status_id = 1) r", _PLATFORM, "platform_id")


def mix_by_platform_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Platform shares of successful 2020 rows per month."""
    w = WalletTables(spark, base)
    return plan.mix_by_platform_monthly(w.fact([YEAR_2020]), w.unique)


MIX_BY_PLATFORM_MONTHLY_SQL = _mix_sql(f"(SELECT * FROM {F_2020} f WHERE status_id = 1) r", _PLATFORM,
                                       "platform_id", by="CAST(month(transaction_time) AS INTEGER)")


def mix_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """One row of payment-channel shares over all 2020 rows."""
    w = WalletTables(spark, base)
    return plan.mix_by_channel(w.fact([YEAR_2020]), unique=w.unique)


_CHANNEL = {name: f"payment_channel_id = {c}" for name, c in plan.CHANNEL_BUCKETS.items()}
MIX_BY_CHANNEL_SQL = _mix_sql(f"{F_2020} r", _CHANNEL, "payment_channel_id")


def mix_by_channel_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Payment-channel shares of successful 2020 rows per month."""
    w = WalletTables(spark, base)
    return plan.mix_by_channel(w.fact([YEAR_2020]), successful_only=True, monthly=True, unique=w.unique)


MIX_BY_CHANNEL_MONTHLY_SQL = _mix_sql(f"(SELECT * FROM {F_2020} f WHERE status_id = 1) r", _CHANNEL,
                                      "payment_channel_id", by="CAST(month(transaction_time) AS INTEGER)")


def failure_mix_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Each month's share of 2020 rows per failure kind."""
    w = WalletTables(spark, base)
    return plan.failure_mix_monthly(w.fact([YEAR_2020]), w.unique)


FAILURE_MIX_MONTHLY_SQL = _mix_sql(
    f"{F_2020} r",
    {name: f"status_id IN ({', '.join(map(str, codes))})" for name, codes in plan.FAILURE_BUCKETS.items()},
    "*", by="CAST(month(transaction_time) AS INTEGER)")
