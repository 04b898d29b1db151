"""Input for fraud rules and models, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans import fraud as plan
from spendlens.sources.wallet import WalletTables


def fraud_features(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction with what its customer did before it."""
    w = WalletTables(spark, base)
    return plan.fraud_features(w.fact(), w.unique)


FRAUD_FEATURES_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_transaction),
p AS (SELECT customer_id, lower(rtrim(platform_id)) AS platform, min(transaction_time) AS first FROM f GROUP BY 1, 2)
SELECT transaction_id, f.customer_id, count(*) OVER d AS trans_24h, count(CASE WHEN status_id <> 1 THEN 1 END) OVER d AS failed_24h,
       coalesce(sum(CASE WHEN status_id = 1 THEN charged_amount END) OVER d, 0) AS amount_24h,
       date_diff('microsecond', max(transaction_time) OVER e, transaction_time) / 1000000 AS seconds_since_last,
       CASE WHEN platform_id IS NOT NULL THEN transaction_time = p.first END AS new_platform, status_id IN (-10, -14) AS suspected_fraud
FROM f LEFT JOIN p ON f.customer_id = p.customer_id AND lower(rtrim(f.platform_id)) = p.platform
WINDOW d AS (PARTITION BY f.customer_id ORDER BY transaction_time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       e AS (PARTITION BY f.customer_id ORDER BY transaction_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
