"""Reports whose exact rows are left open: a preview and approximate quantiles."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spendlens.jobs import customers as customer_jobs
from spendlens.jobs import extracts as extract_jobs
from spendlens.sources.wallet import FACT_COLUMNS, table_path


def test_preview_rows_are_distinct_rows_of_2019(spark, odd):
    got = extract_jobs.tx_preview(spark, odd).collect()
    assert len(got) == 3
    assert len({r["transaction_id"] for r in got}) == 3
    raw = spark.read.parquet(table_path(odd, "fact_transaction"))
    keys = {tuple(r) for r in raw.select(*FACT_COLUMNS).collect()}
    assert all(tuple(r) in keys and r["transaction_time"].year == 2019 for r in got)


def test_approximate_quantiles_within_error(spark, sf001):
    got = customer_jobs.customer_spend_quantiles_approx(spark, sf001).orderBy("quantile").collect()
    totals = sorted(r[0] for r in customer_jobs._totals(spark, sf001, customer_jobs.YEAR_2019)
                    .filter(F.col("total_amount").isNotNull()).select("total_amount").collect())
    m = len(totals)
    assert [r["quantile"] for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    values = [r["value"] for r in got]
    assert values == sorted(values)
    for r in got:
        target = math.ceil(r["quantile"] * m)
        ranks = [i + 1 for i, v in enumerate(totals) if v == r["value"]]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * m, r
