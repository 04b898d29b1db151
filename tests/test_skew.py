"""Salted joins give the same rows as plain joins, with or without hot keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendlens.operators.skew import balanced_join, hot_keys, salted_join


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_salted_join_equals_plain_join(spark):
    # One key holds a third of the rows; some keys are NULL or missing from the small side.
    big = spark.range(0, 3000).select(
        F.col("id").alias("transaction_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 50)
        .cast("long").alias("customer_id"),
        (F.col("id") * 13 % 97).alias("v"))
    small = spark.range(0, 40).select(F.col("id").alias("customer_id"), (F.col("id") * 100).alias("t0"))
    assert {r["customer_id"] for r in hot_keys(big, "customer_id", 0.1).collect()} == {7}
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(big, small, "customer_id", how, fraction=0.1, salts=8)
        want = big.join(small, "customer_id", how)
        assert got.columns == want.columns, how
        assert _sorted(got) == _sorted(want), how


def test_balanced_join_broadcasts_only_small_tables(spark):
    big = spark.range(0, 300).select(F.col("id").alias("transaction_id"), F.least("id", F.lit(20)).alias("k"))
    small = spark.range(0, 30).select(F.col("id").alias("k"), F.lit("x").alias("name"))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    few, many = balanced_join(big, small, "k", "inner"), balanced_join(big, small, "k", "inner", max_broadcast_rows=10)
    assert "_salt" not in plan(few) and "_salt" in plan(many)
    assert _sorted(few) == _sorted(many) == _sorted(big.join(small, "k"))
