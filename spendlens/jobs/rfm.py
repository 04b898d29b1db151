"""RFM and cohort-retention reports, as ``(spark, base)`` functions, with DuckDB SQL checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs.common import BOTH_YEARS, F_2019, YEAR_2019, fact_sql, pct_sql, period
from spendlens.plans import cohorts, rfm
from spendlens.session import persist_table
from spendlens.sources.wallet import WalletTables

AS_OF = "2020-12-31"

_F_BOTH = ("(SELECT DISTINCT * FROM fact_transaction WHERE transaction_time >= TIMESTAMP '2019-01-01' "
           "AND transaction_time < TIMESTAMP '2021-01-01')")


def _metrics(spark: SparkSession, base: str) -> DataFrame:
    w = WalletTables(spark, base)
    return rfm.rfm_metrics(w.fact([BOTH_YEARS]), w.scenario, AS_OF, "billing", w.unique)


def rfm_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, successful Billing rows of 2019-2020."""
    return _metrics(spark, base)


RFM_METRICS_SQL = f"""
SELECT f.customer_id, CAST(date_diff('day', CAST(max(f.transaction_time) AS DATE), DATE '{AS_OF}') AS INTEGER) AS recency,
       count(*) AS frequency, sum(f.charged_amount) AS monetary
FROM {_F_BOTH} f
JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
WHERE f.status_id = 1 AND lower(rtrim(s.category)) = 'billing'
GROUP BY f.customer_id
"""


def rfm_metrics_distinct_time(spark: SparkSession, base: str) -> DataFrame:
    """RFM metrics over successful Telco Card rows, frequency as distinct formatted times."""
    w = WalletTables(spark, base)
    return rfm.rfm_metrics_distinct_time(w.fact([BOTH_YEARS]), w.scenario, AS_OF, "telco card",
                                         unique=w.unique)


RFM_METRICS_DISTINCT_TIME_SQL = f"""
SELECT f.customer_id, CAST(date_diff('day', CAST(max(f.transaction_time) AS DATE), DATE '{AS_OF}') AS INTEGER) AS recency,
       count(DISTINCT strftime(f.transaction_time, '%y.%M.%d')) AS frequency_as_written,
       count(DISTINCT CAST(f.transaction_time AS DATE)) AS frequency_days,
       sum(f.charged_amount) AS monetary
FROM {_F_BOTH} f
JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
WHERE f.status_id = 1 AND lower(rtrim(s.sub_category)) = 'telco card'
GROUP BY f.customer_id
"""


def rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    """Percent ranks, quartile tiers and the three-digit score of every Billing customer."""
    return rfm.rfm_scores(_metrics(spark, base))


_TIER = "CAST(CASE WHEN {r} > 0.75 THEN 4 WHEN {r} > 0.5 THEN 3 WHEN {r} > 0.25 THEN 2 ELSE 1 END AS INTEGER)"

RFM_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
r AS (
  SELECT *, CAST(percent_rank() OVER (ORDER BY recency) AS DOUBLE) AS r_rank,
         CAST(percent_rank() OVER (ORDER BY frequency DESC) AS DOUBLE) AS f_rank,
         CAST(percent_rank() OVER (ORDER BY monetary DESC NULLS LAST) AS DOUBLE) AS m_rank
  FROM m
),
t AS (
  SELECT *, {_TIER.format(r='r_rank')} AS r_tier, {_TIER.format(r='f_rank')} AS f_tier,
         {_TIER.format(r='m_rank')} AS m_tier FROM r
)
SELECT customer_id, recency, frequency, monetary, r_rank, f_rank, m_rank, r_tier, f_tier, m_tier,
       CAST(r_tier AS VARCHAR) || CAST(f_tier AS VARCHAR) || CAST(m_tier AS VARCHAR) AS rfm_score
FROM t
"""


def _segment_case(labels) -> str:
    parts = []
    for pattern, label in zip(rfm.SEGMENT_PATTERNS, labels):
        sets = rfm._digit_sets(pattern)
        conds = " AND ".join(f"{c} IN ({', '.join(map(str, s))})" for c, s in zip(("r_tier", "f_tier", "m_tier"), sets))
        parts.append(f"WHEN {conds} THEN '{label}'")
    return "CASE " + " ".join(parts) + " ELSE 'unknown' END"


def rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """Every scored customer labelled with the first matching segment rule."""
    return rfm.rfm_segments(rfm.rfm_tiers(persist_table(_metrics(spark, base), "rfm_metrics")))


RFM_SEGMENTS_SQL = f"""
SELECT customer_id, r_tier, f_tier, m_tier, rfm_score, {_segment_case(rfm.SEGMENT_LABELS)} AS segment_label
FROM ({RFM_SCORES_SQL}) s
"""


def rfm_segment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: customers per RFM segment, the total and each segment's percent.

    The per-customer segment table is written to durable storage, and the summary is checked to
    account for every scored customer before it is returned.
    """
    metrics = persist_table(_metrics(spark, base), "rfm_metrics")
    customers = metrics.count()
    segments = rfm.write_segments(rfm.rfm_segments(rfm.rfm_tiers(metrics), rfm.SUMMARY_LABELS))
    summary = rfm.segment_summary(segments)
    rfm.check_summary(summary, customers)
    return summary


RFM_SEGMENT_SUMMARY_SQL = f"""
WITH s AS (SELECT {_segment_case(rfm.SUMMARY_LABELS)} AS segment FROM ({RFM_SCORES_SQL}) x),
g AS (SELECT segment, count(*) AS nb_customer FROM s GROUP BY segment)
SELECT segment, nb_customer, CAST(sum(nb_customer) OVER () AS BIGINT) AS total_customer,
       {pct_sql('nb_customer', 'sum(nb_customer) OVER ()')} AS pct_segment
FROM g
"""


def _cohorts(spark: SparkSession, base: str) -> DataFrame:
    w = WalletTables(spark, base)
    return cohorts.retention_cohorts(w.fact([YEAR_2019]), w.scenario, "telco card")


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Retention of successful 2019 Telco Card payers per acquisition month and offset."""
    return _cohorts(spark, base)


RETENTION_COHORTS_SQL = f"""
WITH m AS (
  SELECT DISTINCT f.customer_id, date_trunc('month', f.transaction_time) AS active_month
  FROM {F_2019} f JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
  WHERE f.status_id = 1 AND lower(rtrim(s.sub_category)) = 'telco card'
),
firsts AS (SELECT customer_id, min(active_month) AS first_month FROM m GROUP BY customer_id),
per AS (
  SELECT CAST(month(first_month) AS INTEGER) AS acquisition_month,
         CAST((year(active_month) - year(first_month)) * 12 + month(active_month) - month(first_month) AS INTEGER) AS subsequent_month,
         count(*) AS retained_users
  FROM m JOIN firsts USING (customer_id) GROUP BY 1, 2
),
o AS (SELECT *, max(CASE WHEN subsequent_month = 0 THEN retained_users END) OVER (PARTITION BY acquisition_month) AS original_users FROM per)
SELECT acquisition_month, subsequent_month, retained_users, original_users,
       {pct_sql('retained_users', 'original_users')} AS pct_retained_users
FROM o
"""


def retention_single_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Retention by month offset of the January 2019 cohort."""
    return cohorts.retention_single_cohort(_cohorts(spark, base), 1)


RETENTION_SINGLE_COHORT_SQL = f"SELECT * FROM ({RETENTION_COHORTS_SQL}) c WHERE acquisition_month = 1"


def retention_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Cohort retention matrix: one row per acquisition month, percent columns 0 to 11."""
    return cohorts.retention_matrix(_cohorts(spark, base), 12)


RETENTION_MATRIX_SQL = f"""
WITH c AS ({RETENTION_COHORTS_SQL})
SELECT acquisition_month, original_users,
       {', '.join(f"min(CASE WHEN subsequent_month = {k} THEN pct_retained_users END) AS \"{k}\"" for k in range(12))}
FROM c GROUP BY acquisition_month, original_users
"""


def _year_segments(spark: SparkSession, base: str, year: int) -> DataFrame:
    w = WalletTables(spark, base)
    metrics = rfm.rfm_metrics(w.fact([period(year)]), w.scenario, f"{year}-12-31", "billing", w.unique)
    return rfm.rfm_segments(rfm.rfm_tiers(persist_table(metrics, "rfm_metrics")), rfm.SUMMARY_LABELS)


def rfm_segment_migration(spark: SparkSession, base: str) -> DataFrame:
    """Billing customers per (2019 segment, 2020 segment), each year scored on its own rows."""
    return rfm.segment_migration(_year_segments(spark, base, 2019), _year_segments(spark, base, 2020))


def _year_scores_sql(year: int) -> str:
    metrics = RFM_METRICS_SQL.replace(_F_BOTH, fact_sql(f"{year}-01-01", f"{year + 1}-01-01")).replace(
        f"DATE '{AS_OF}'", f"DATE '{year}-12-31'")
    scores = RFM_SCORES_SQL.replace(RFM_METRICS_SQL, metrics)
    return f"SELECT customer_id, {_segment_case(rfm.SUMMARY_LABELS)} AS segment FROM ({scores}) x"


RFM_SEGMENT_MIGRATION_SQL = f"""
SELECT a.segment AS segment_before, b.segment AS segment_after, count(*) AS nb_customer
FROM ({_year_scores_sql(2019)}) a FULL JOIN ({_year_scores_sql(2020)}) b ON a.customer_id = b.customer_id
GROUP BY 1, 2
"""


def retention_cohorts_two_years(spark: SparkSession, base: str) -> DataFrame:
    """Retention of successful Telco Card payers of 2019-2020 per acquisition year and month."""
    w = WalletTables(spark, base)
    return cohorts.retention_cohorts_by_year(w.fact([BOTH_YEARS]), w.scenario, "telco card")


RETENTION_COHORTS_TWO_YEARS_SQL = f"""
WITH m AS (
  SELECT DISTINCT f.customer_id, date_trunc('month', f.transaction_time) AS active_month
  FROM {_F_BOTH} f JOIN dim_scenario s ON lower(rtrim(f.scenario_id)) = lower(rtrim(s.scenario_id))
  WHERE f.status_id = 1 AND lower(rtrim(s.sub_category)) = 'telco card'
),
firsts AS (SELECT customer_id, min(active_month) AS first_month FROM m GROUP BY customer_id),
per AS (
  SELECT CAST(year(first_month) AS INTEGER) AS acquisition_year, CAST(month(first_month) AS INTEGER) AS acquisition_month,
         CAST((year(active_month) - year(first_month)) * 12 + month(active_month) - month(first_month) AS INTEGER) AS subsequent_month,
         count(*) AS retained_users
  FROM m JOIN firsts USING (customer_id) GROUP BY 1, 2, 3
),
o AS (SELECT *, max(CASE WHEN subsequent_month = 0 THEN retained_users END)
                  OVER (PARTITION BY acquisition_year, acquisition_month) AS original_users FROM per)
SELECT acquisition_year, acquisition_month, subsequent_month, retained_users, original_users,
       {pct_sql('retained_users', 'original_users')} AS pct_retained_users
FROM o
"""
