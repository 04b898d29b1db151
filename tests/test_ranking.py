"""Distributed ranks must equal Spark's single-partition window functions on the same rows."""

from __future__ import annotations

import random

from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.operators import ranking as R


def _values(spark, n=400, seed=7, nulls=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = None if nulls and rng.random() < 0.05 else rng.choice([0, 1, 1, 1, 2, 3, 5, 8, rng.randint(0, 10_000)])
        # One hot group holds a third of the rows.
        g = 0 if i % 3 == 0 else rng.randint(1, 20)
        rows.append((i + 1, g, v))
    return spark.createDataFrame(rows, "id long, g long, v long")


def test_percent_rank_matches_native(spark):
    df = _values(spark)
    got = R.percent_ranks(df, [("v", "asc_rank", False), ("v", "desc_rank", True)], n_buckets=5)
    native = df.select(
        "id",
        F.percent_rank().over(W.orderBy(F.col("v").asc_nulls_last())).alias("a"),
        F.percent_rank().over(W.orderBy(F.col("v").desc_nulls_last())).alias("d"))
    joined = got.join(native, "id").collect()
    assert len(joined) == df.count()
    for r in joined:
        assert abs(r["asc_rank"] - r["a"]) < 1e-12 and abs(r["desc_rank"] - r["d"]) < 1e-12


def test_percent_rank_single_row(spark):
    df = spark.createDataFrame([(1, 5)], "id long, v long")
    assert R.percent_rank(df, "v", "p").first()["p"] == 0.0


def test_group_row_number_matches_native(spark):
    df = _values(spark)
    got = R.group_row_number(df, ["g"], "id", "rn", n_buckets=6)
    native = df.select("id", F.row_number().over(W.partitionBy("g").orderBy("id")).alias("n"))
    rows = got.join(native, "id").collect()
    assert len(rows) == df.count()
    assert all(r["rn"] == r["n"] for r in rows)


def test_ntile_matches_native(spark):
    df = _values(spark, n=203)
    for n in (1, 4, 7):
        got = R.ntile(df, "v", "id", n, "t", descending=True, n_buckets=5)
        native = df.select("id", F.ntile(n).over(W.orderBy(F.col("v").desc_nulls_last(), "id")).alias("nt"))
        rows = got.join(native, "id").collect()
        assert all(r["t"] == r["nt"] for r in rows), n


def test_top_fraction_counts(spark):
    for n, expected in [(0, 0), (1, 1), (10, 1), (11, 2), (203, 21)]:
        df = spark.createDataFrame([(i, i % 4) for i in range(n)], "id long, v long")
        assert R.top_fraction(df, "v", "id", 10, n_buckets=3).count() == expected, n


def test_top_fraction_picks_the_first_rows(spark):
    df = _values(spark)
    got = {r["id"] for r in R.top_fraction(df, "v", "id", 10, n_buckets=4).collect()}
    ordered = [r["id"] for r in df.orderBy(F.col("v").desc_nulls_last(), "id").collect()]
    k = -(-len(ordered) * 10 // 100)
    assert got == set(ordered[:k])


def test_repartitioning_changes_nothing(spark):
    df = _values(spark)
    a = {tuple(r) for r in R.percent_rank(df, "v", "p", n_buckets=5).collect()}
    b = {tuple(r) for r in R.percent_rank(df.repartition(7), "v", "p", n_buckets=9).collect()}
    assert a == b


def test_group_row_number_null_and_date_groups(spark):
    rows = [(i, None if i % 5 == 0 else f"g{i % 3}", None if i % 7 == 0 else (i % 4)) for i in range(1, 120)]
    df = spark.createDataFrame(rows, "id long, s string, n int").withColumn(
        "d", F.when(F.col("n").isNotNull(), F.expr("date_add(date'2020-01-01', n)")))
    for groups in (["s"], ["d"], ["s", "n"]):
        got = R.group_row_number(df, groups, "id", "rn", n_buckets=4)
        native = df.select("id", F.row_number().over(W.partitionBy(*groups).orderBy("id")).alias("x"))
        joined = got.join(native, "id").collect()
        assert len(joined) == df.count(), groups
        assert all(r["rn"] == r["x"] for r in joined), groups
        assert got.columns == df.columns + ["rn"]


def test_percent_ranks_equal_the_window_with_half_the_rows_tied(spark):
    df = spark.range(400).withColumn("v", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")))
    got = R.percent_ranks(df, [("v", "a", False), ("v", "d", True)], n_buckets=5)
    native = df.select("id", F.percent_rank().over(W.orderBy("v")).alias("x"), F.percent_rank().over(W.orderBy(F.desc("v"))).alias("y"))
    rows = got.join(native, "id").collect()
    assert len(rows) == 400 and all(abs(r["a"] - r["x"]) < 1e-12 and abs(r["d"] - r["y"]) < 1e-12 for r in rows)
