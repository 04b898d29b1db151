"""Loaders: validation, idempotent reruns, and a restartable stream equal to the batch load."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from spendlens.plans import loading
from spendlens.sources.wallet import FACT_COLUMNS, FACT_SCHEMA, table_path
from spendlens.streaming import fact_stream


def _rows(df):
    return sorted(tuple(r) for r in df.select(*FACT_COLUMNS, "year").collect())


def test_fact_load_is_idempotent_and_unique(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = loading.load_fact(spark, table_path(odd, "fact_transaction"), f"{out}/fact")
    a = _rows(first)
    second = loading.load_fact(spark, table_path(odd, "fact_transaction"), f"{out}/fact")
    assert _rows(second) == a
    assert len(a) == second.select("transaction_id").distinct().count()
    raw = spark.read.parquet(table_path(odd, "fact_transaction"))
    assert len(a) == raw.filter(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().count()
    assert {r["year"] for r in second.select("year").distinct().collect()} >= {2019, 2020}


def test_fact_load_quarantines_bad_rows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up fact rows for the test: one valid, one missing its customer, one repeated.
    t = dt.datetime(2019, 5, 1, 10, 0)
    rows = [(1, 10, "SC01", 11, "P1", "0", 1, 100, t), (2, None, "SC01", 11, "P1", "0", 1, 100, t),
            (3, 11, "SC02", 12, "P2", "0", -2, None, t), (3, 11, "SC02", 12, "P2", "0", -2, None, t)]
    spark.createDataFrame(rows, FACT_SCHEMA).write.parquet(f"{out}/src")
    loaded = loading.load_fact(spark, f"{out}/src", f"{out}/fact", f"{out}/bad")
    assert sorted(r["transaction_id"] for r in loaded.collect()) == [1, 3]
    bad = spark.read.parquet(f"{out}/bad").collect()
    assert [(r["transaction_id"], r["reason"]) for r in bad] == [(2, "missing required value")]


def test_fact_load_flags_values_that_do_not_fit(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows whose status code is text, one of which is not a number.
    src = spark.createDataFrame([(1, 10, "1", "2019-05-01 10:00:00"), (2, 11, "x", "2019-05-01 10:00:00")],
                                "transaction_id long, customer_id long, status_id string, transaction_time string")
    src = src.withColumn("transaction_time", F.col("transaction_time").cast("timestamp_ntz"))
    for c in FACT_SCHEMA.fields:
        if c.name not in src.columns:
            src = src.withColumn(c.name, F.lit(None).cast(c.dataType))
    src.write.parquet(f"{out}/src")
    loaded = loading.load_fact(spark, f"{out}/src", f"{out}/fact", f"{out}/bad")
    assert [r["transaction_id"] for r in loaded.collect()] == [1]
    assert [r["reason"] for r in spark.read.parquet(f"{out}/bad").collect()] == ["type"]


def test_stream_restart_equals_batch_load(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(table_path(odd, "fact_transaction"))
    # Split the table into arriving files: the later files repeat some earlier transactions and
    # carry rows older than those already loaded.
    parts = raw.withColumn("_part", (F.abs(F.hash("transaction_id")) % 4).cast("int"))
    early = parts.filter(F.col("_part") < 2).drop("_part")
    late = parts.filter(F.col("_part") >= 2).drop("_part")
    early.repartition(3).write.parquet(f"{out}/in/a")
    target, checkpoint = f"{out}/table", f"{out}/checkpoint"
    q = fact_stream.start_fact_stream(spark, f"{out}/in/*", target, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    late.unionByName(early.limit(50)).repartition(2).write.parquet(f"{out}/in/b")
    q = fact_stream.start_fact_stream(spark, f"{out}/in/*", target, checkpoint, max_files_per_trigger=2)
    q.awaitTermination()
    streamed = _rows(fact_stream.read_loaded(spark, target))
    batch = _rows(loading.load_fact(spark, table_path(odd, "fact_transaction"), f"{out}/batch"))
    assert streamed == batch
    assert os.path.isdir(f"{out}/table_quarantine")


def test_retail_report_on_clean_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {r["table_name"]: r for r in loading.load_retail(spark, sf001, out).collect()}
    assert set(report) == {"product", "product_category", "product_model", "shop_customer", "customer_address",
                           "sales_order_header", "sales_order_detail"}
    assert all(r["null_required"] == 0 and r["duplicate_keys"] == 0 for r in report.values())
    assert report["sales_order_header"]["dangling_refs"] > 0


def test_reports_on_the_loaded_table_equal_the_raw_files(spark, sf001):
    from spendlens.jobs.common import YEAR_2019, YEAR_2020
    from spendlens.plans import reliability, rfm
    from spendlens.sources.wallet import WalletTables

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loading.load_fact(spark, table_path(sf001, "fact_transaction"), f"{out}/fact")
    raw = WalletTables(spark, sf001)
    clean = WalletTables(spark, sf001, fact_path=f"{out}/fact", unique=True)
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))

    results = []
    for w in (raw, clean):
        results.append((rows(reliability.success_rate(w.fact([YEAR_2020]), w.scenario, w.status, w.unique)),
                        rows(rfm.rfm_metrics(w.fact([(YEAR_2019[0], YEAR_2020[1])]), w.scenario, unique=w.unique))))
    assert results[0] == results[1]
    assert clean.fact([YEAR_2020]).columns[:9] == raw.fact([YEAR_2020]).columns


def test_loaded_table_prunes_year_partitions(spark, odd):
    from spendlens.jobs.common import JAN_2020
    from spendlens.sources.wallet import WalletTables

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    loading.load_fact(spark, table_path(odd, "fact_transaction"), f"{out}/fact")
    w = WalletTables(spark, odd, fact_path=f"{out}/fact", unique=True)
    df = w.fact([JAN_2020])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert df.count() == spark.read.parquet(table_path(odd, "fact_transaction")).filter(
        (F.col("transaction_time") >= F.lit("2020-01-01").cast("timestamp_ntz"))
        & (F.col("transaction_time") < F.lit("2020-02-01").cast("timestamp_ntz"))).distinct().count()


def test_fractions_in_whole_number_columns_are_quarantined(spark):
    from pyspark.sql import types as T

    from spendlens.plans.loading import split_valid

    schema = T.StructType([T.StructField("id", T.LongType())])
    valid, bad = split_valid(spark.createDataFrame([(1.0,), (1.5,)], "id double"), schema, ["id"])
    assert [r["id"] for r in valid.collect()] == [1]
    assert [r["reason"] for r in bad.collect()] == ["type"]
