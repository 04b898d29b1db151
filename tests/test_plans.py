"""Physical-plan properties: JVM-only evaluation, pushed-down periods, broadcast dimensions and no
global window over unaggregated rows."""

from __future__ import annotations

import re

import pytest

from spendlens.jobs import customers, extracts, reliability, rfm, shares, trends

REPORTS = [
    reliability.success_rate, reliability.failure_largest, rfm.rfm_scores, rfm.retention_matrix,
    trends.trend_pivot_share, trends.trend_purchase_gap, shares.share_of_total, customers.customer_ntile,
    customers.customer_rank_styles, customers.describe_distribution, extracts.tx_enrich,
    extracts.audience_carryover, customers.customer_top_per_month, reliability.failure_worst_months,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf001):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.maxMetadataStringLength": "10000"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield {fn.__name__: plan_text(fn(spark, sf001)) for fn in REPORTS}
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_no_python_evaluation(plans):
    for name, text in plans.items():
        assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF)", text), name


def test_periods_and_columns_reach_the_scan(plans):
    for name, text in plans.items():
        for scan in re.findall(r"FileScan parquet [^\n]*fact_transaction[^\n]*", text):
            assert "GreaterThanOrEqual(transaction_time" in scan and "LessThan(transaction_time" in scan, name
            schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
            if name != "tx_enrich":  # it returns every fact column
                assert len(schema.split(",")) < 9, (name, schema)


def test_dimensions_are_broadcast(plans):
    for name in ("success_rate", "tx_enrich", "trend_pivot_share", "failure_largest"):
        text = plans[name]
        for scan in re.findall(r"FileScan parquet [^\n]*dim_[a-z_]+\.parquet", text):
            assert "BroadcastHashJoin" in text or "BroadcastExchange" in text, name
        assert "SortMergeJoin" not in text or name == "failure_largest", name


def test_no_global_window_over_rows(plans):
    # A window without a partition spec is allowed only over the per-bucket size table or over a
    # handful of aggregated rows (months, types, segments).
    for name, text in plans.items():
        for line in text.split("\n"):
            m = re.search(r"Window \[(.*)\], \[\], \[", line)
            if m:
                assert "_size" in m.group(1) or name in ("trend_pivot_share", "share_of_total"), (name, line.strip())


def test_top_n_per_group_is_limited_before_the_shuffle(plans):
    for name in ("customer_top_per_month", "failure_worst_months"):
        assert plans[name].count("WindowGroupLimit") >= 2, name


def test_dimension_over_the_bound_is_not_broadcast(spark, sf001):
    from spendlens.jobs.common import JAN_2020
    from spendlens.plans import reliability as plan
    from spendlens.sources.wallet import WalletTables

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        w = WalletTables(spark, sf001, max_broadcast_rows=5)  # every dimension here has more rows
        text = plan_text(plan.success_rate_matched(w.fact([JAN_2020]), w.scenario, w.status, w.unique))
        assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
        small = WalletTables(spark, sf001)
        text = plan_text(plan.success_rate_matched(small.fact([JAN_2020]), small.scenario, small.status))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


def test_distribution_compares_positions_in_one_pass(spark, sf001):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        assert "CartesianProduct" not in plan_text(customers.describe_distribution(spark, sf001))
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("report", [customers.customer_vs_average, customers.customer_spend_bins, customers.customer_frequency_histogram])
def test_repeats_are_removed_from_ids_and_amounts_alone(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    removed = re.findall(r"Aggregate \[([^\]]*transaction_id[^\]]*)\]", plan)
    assert removed and all(set(re.findall(r"(\w+)#", x)) == {"transaction_id", "customer_id", "charged_amount"} for x in removed)


def test_a_grown_table_is_no_longer_broadcast(spark, tmp_path):
    from spendlens.sources.wallet import fits_broadcast

    rows, path = spark.range(8).selectExpr("id", "repeat('x', 10) as name"), str(tmp_path / "dim")
    rows.write.parquet(path)
    assert fits_broadcast(spark.read.parquet(path), 10) and not fits_broadcast(spark.read.parquet(path), 10, max_bytes=50)
    rows.write.mode("append").parquet(path)
    assert not fits_broadcast(spark.read.parquet(path), 10)


def test_preview_shuffles_only_the_chosen_ids(spark):
    from pyspark.sql import functions as F
    from spendlens.plans.extracts import tx_preview
    from spendlens.sources.wallet import FACT_SCHEMA

    raw = spark.range(50).select(*[(F.col("id") % 7 if f.name == "transaction_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA])
    assert sorted(r.transaction_id for r in tx_preview(raw).collect()) == [0, 1, 2]
    assert tx_preview(raw, 9).count() == 7 and tx_preview(raw.limit(0)).count() == 0


def test_bins_are_labelled_by_their_width(spark):
    from spendlens.plans.customers import spend_bin

    rows = spark.createDataFrame([(0,), (1500,), (99_000,), (None,)], "total_money long")
    label = lambda width: [r[0] for r in rows.select(spend_bin(width=width)).collect()]
    assert label(1000) == ["0-1K", "1K-2K", "10K+", "10K+"]
    assert label(250) == ["0-250", "1500-1750", "2500+", "2500+"]
    assert label(1_000_000) == ["0-1M", "0-1M", "0-1M", "10M+"]
