"""Hand-worked cases on made-up rows: next matches, live state, activity, promotions, lapses and the cube."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.jobs.activity import CUSTOMER_LIVE_STATE_SQL
from spendlens.operators.following import next_match
from spendlens.operators.ranking import group_previous, rank_tiers
from spendlens.plans import activity, customers, dashboard, lapse, promotions, reliability, retail
from spendlens.session import shuffles_for
from spendlens.sources.wallet import DIM_SCHEMAS, FACT_SCHEMA
from spendlens.streaming import customer_state
from tests.oracle import assert_same
from tests.test_report_cases import dims_of, tx


def test_next_match_spans_stretches_and_null_groups(spark):
    rows = [(1, None, 0, "2020-01-01 23:00:00"), (2, None, 1, "2020-01-04 01:00:00"), (3, 7, 0, "2020-01-01 10:00:00"),
            (4, 7, 1, "2020-01-01 10:00:00"), (5, 7, 1, "2020-01-01 12:00:00"), (6, 7, 0, "2020-01-02 00:00:00")]
    df = spark.createDataFrame([(i, g, w, dt.datetime.fromisoformat(t)) for i, g, w, t in rows], "id long, g long, w int, t timestamp_ntz")
    strict = {r["id"]: str(r["next_time"])[5:13] for r in next_match(df, ["g"], "t", F.col("w") == 1).collect()}
    assert strict == {1: "01-04 01", 2: "", 3: "01-01 12", 4: "01-01 12", 5: "", 6: ""}
    by_id = {r["id"]: str(r["next_time"])[5:13] for r in next_match(df, ["g"], "t", F.col("w") == 1, "id").collect()}
    assert by_id[3] == "01-01 10"


def test_group_previous_equals_lag(spark):
    df = spark.range(1, 300).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 11).alias("g"), F.when(F.col("id") % 5 > 0, F.col("id") * 2).alias("v"))
    got = group_previous(df, ["g"], "id", "v", "before", n_buckets=7)
    native = df.select("id", F.lag("v").over(W.partitionBy("g").orderBy("id")).alias("x"))
    rows = got.join(native, "id").collect()
    assert len(rows) == 299 and all(r["before"] == r["x"] for r in rows)


def test_rank_tiers_equal_ranks(spark):
    df = spark.range(201).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 13).alias("v"))
    for descending in (False, True):
        order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
        rank = F.percent_rank().over(W.orderBy(order))
        native = df.select("id", (1 + sum((rank > x).cast("int") for x in (0.25, 0.5, 0.75))).alias("x"))
        rows = rank_tiers(df, [("v", "tier", descending)], n_buckets=5).join(native, "id").collect()
        assert len(rows) == 201 and all(r["tier"] == r["x"] for r in rows)


def test_active_customers_merge_their_days(spark):
    days = {1: ["2019-01-01", "2019-01-02", "2019-02-20"], 2: ["2019-01-31"]}
    df = tx(spark, [(c, "SC01", 1, 5, f"{d} 10:00:00") for c, ds in days.items() for d in ds for _ in range(2)])
    rows = {str(r[0]): r[1:] for r in activity.active_customers_daily(df, dt.date(2019, 1, 1), dt.date(2019, 3, 1)).collect()}
    assert len(rows) == 60
    assert rows["2019-01-01"] == (1, 1, 1.0) and rows["2019-01-31"] == (1, 2, 0.5)
    assert rows["2019-02-01"] == (0, 1, 0.0) and rows["2019-03-01"] == (0, 2, 0.0)


def test_failure_recovery_counts_later_successes_in_time(spark):
    df = tx(spark, [
        (1, "SC01", -9, 5, "2020-03-01 23:00:00"), (1, "sc01 ", 1, 5, "2020-03-02 00:30:00"),
        (2, "SC01", -9, 5, "2020-03-01 10:00:00"), (2, "SC01", 1, 5, "2020-03-02 10:00:01"), (2, "SC07", 1, 5, "2020-03-01 11:00:00"),
        (3, "SC01", -2, 5, "2020-03-01 10:00:00"), (3, "SC01", 1, 5, "2020-03-01 10:00:00"), (4, "SC01", -77, 5, "2020-12-31 23:59:00"),
        (4, "SC01", 1, 5, "2021-01-01 00:00:00")])
    got = reliability.failure_recovery(df, *dims_of(spark), (dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)))
    assert {tuple(r) for r in got.collect()} == {("Payment failed", 2, 1, 0.5, 90.0), ("Payment session expired", 1, 0, 0.0, None), (None, 1, 1, 1.0, 1.0)}


def test_promotion_lags_and_campaigns(spark):
    scenario = dims_of(spark)[0]
    df = tx(spark, [(1, "SC07", 1, 5, "2020-01-01 10:00:00", "A"), (1, "SC07", 1, None, "2020-01-02 10:00:00", "a"),
                    (1, "SC07", 1, 5, "2020-01-04 09:00:00", "0"), (2, "SC10", 1, 7, "2020-01-01 10:00:00", None),
                    (2, "SC10", 1, 7, "2020-01-05 10:00:00", "B"), (3, "SC10", 1, 7, "2020-01-05 10:00:00", "B")])
    assert {tuple(r) for r in promotions.promo_conversion_lag(df, scenario).collect()} == {("Electricity", 2, 2, 2.5, 2.5), ("Water", 2, 0, None, None)}
    assert {tuple(r) for r in promotions.promo_campaign_results(df, scenario).collect()} == {("A", 2, 1, 5, 1, 1), ("B", 2, 2, 14, 1, 0)}


def test_box_plot_example(spark):
    values = spark.createDataFrame([(v,) for v in (1, 2, 3, 4, 100, None)], "v long")
    assert tuple(customers.box_plot(values, "v").first()) == ("v", 5, 2.0, 3.0, 4.0, -1.0, 7.0, 1, 4, 0, 1)
    assert tuple(customers.box_plot(values.limit(0), "v").first()) == ("v", 0, *[None] * 7, 0, 0)


def test_lapse_scores_ignore_later_rows_and_repeat(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(c, "SC01", 1, 5, (start + dt.timedelta(days=(c % 9) * 3 + k * (1 + c % 30))).isoformat(" ")) for c in range(60) for k in range(12)]
    df = tx(spark, rows)
    score = lambda d: sorted(map(tuple, lapse.customer_lapse_scores(d, dims_of(spark)[0], dt.date(2020, 8, 1)).collect()))
    first = score(df)
    assert first and all(0 < p < 1 for _, p in first)
    assert first == score(df.filter("transaction_time < timestamp_ntz'2020-08-02'").repartition(5))
    assert score(df.limit(0)) == []


def test_cube_is_replaced_on_rerun(spark, tmp_path):
    platform = spark.createDataFrame([("P1", "android")], DIM_SCHEMAS["dim_platform"])
    channel = spark.createDataFrame([(11, "Credit")], DIM_SCHEMAS["dim_payment_channel"])
    df = tx(spark, [(1, "SC01", 1, 5, "2019-01-01 10:00:00"), (1, "SC17", 1, None, "2019-01-02 10:00:00"), (2, "SC01", -9, 5, "2019-01-02 10:00:00")])
    for _ in range(2):
        cube = dashboard.write_cube(dashboard.wallet_monthly_cube(df, dims_of(spark)[0], platform, channel), str(tmp_path / "cube"))
    rows = {tuple(r)[2:5]: tuple(r)[5:] for r in cube.collect()}
    assert cube.count() == len(rows) == 12
    assert rows["all", "all", "all"] == (3, 2, 5, 1) and rows["Withdraw", "android", "unknown"] == (1, 1, None, 1)


def test_cube_shuffles_customers_once_for_all_subtotals(spark):
    platform, channel = (spark.createDataFrame([], DIM_SCHEMAS[name]) for name in ("dim_platform", "dim_payment_channel"))
    cube = dashboard.wallet_monthly_cube(tx(spark, [(1, "SC01", 1, 5, "2019-01-01 10:00:00")]), dims_of(spark)[0], platform, channel, unique=True)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(.*customer_id", plan)) == 2


def test_cube_counts_a_customer_once_in_each_subtotal(spark):
    platform, channel = (spark.createDataFrame([], DIM_SCHEMAS[name]) for name in ("dim_platform", "dim_payment_channel"))
    df = tx(spark, [(c, scenario, status, 5, f"2019-01-0{day} 10:00:00") for day, (c, scenario, status) in enumerate(
        [(1, "SC01", 1), (1, "SC17", 1), (1, "SC01", 1), (2, "SC17", -9), (2, "SC01", 1), (None, "SC01", 1), (None, "SC17", 1), (3, "SC17", -9)], 1)])
    rows = dashboard.wallet_monthly_cube(df.union(df), dims_of(spark)[0], platform, channel).filter("payment_platform = 'all' AND payment_method = 'all'").collect()
    assert {r["transaction_type"]: (r["total_trans"], r["customers"]) for r in rows} == {"all": (8, 3), "Payment": (4, 3), "Withdraw": (4, 2)}


def test_shuffles_grow_with_the_table(spark):
    name = "spark.sql.shuffle.partitions"
    own = spark.conf.get(name)
    with shuffles_for(spark, 10):
        assert spark.conf.get(name) == own
    with pytest.raises(ZeroDivisionError), shuffles_for(spark, 240_000_001):
        assert spark.conf.get(name) == "241"
        1 / 0
    assert spark.conf.get(name) == own


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_live_state_with_late_and_repeated_rows_and_a_restart(spark, tmp_path, files_per_batch):
    start, rows = dt.datetime(2020, 1, 1), []
    for i in range(400):
        rows.append((i, i % 7 if i % 3 else 0, "SC01", 13, "P1", "0", 1 if i % 5 == 0 else -9, i, start + dt.timedelta(hours=37 * i % 1000)))
    source, root = str(tmp_path / "fact_transaction.parquet"), str(tmp_path / "state")
    parts = [rows[k::6] + rows[k + 1:60:9] for k in range(6)]
    for k, part in enumerate(parts):
        if k == 4:  # stop after four files, then lose the last batch's commit so that it runs again
            customer_state.start_state_stream(spark, source, root, files_per_batch).awaitTermination()
            last = max(int(x) for x in os.listdir(f"{root}/checkpoint/commits") if x.isdigit())
            for name in (f"{last}", f".{last}.crc"):
                if os.path.exists(f"{root}/checkpoint/commits/{name}"):
                    os.remove(f"{root}/checkpoint/commits/{name}")
        spark.createDataFrame(part, FACT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    customer_state.start_state_stream(spark, source, root, files_per_batch).awaitTermination()
    sql = CUSTOMER_LIVE_STATE_SQL.replace("FROM fact_transaction", f"FROM read_parquet('{source}/*.parquet')")
    assert_same(customer_state.read_state(spark, root), str(tmp_path), sql)


def test_live_state_reads_the_customers_before_once(spark, tmp_path, monkeypatch):
    read, before = spark.sparkContext.accumulator(0), customer_state._before

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(customer_state, "_before", lambda spark, root, table, schema, batch_id: (
        before(spark, root, table, schema, batch_id).mapInArrow(counted, schema) if table == "customers" else before(spark, root, table, schema, batch_id)))
    for batch_id, day in enumerate((1, 2)):
        batch = tx(spark, [(c, "SC01", status, 5, f"2020-01-0{day} 10:00:00") for c in range(9) for status in (1, -9)])
        customer_state.update_state(batch.union(batch), batch_id, str(tmp_path))
    assert read.value == 9
    assert {tuple(r)[4:] for r in customer_state.read_state(spark, str(tmp_path)).collect()} == {(2, 10, 1)}


def test_products_of_an_order_cut_into_blocks(spark):
    orders = {1: range(1, 41), 2: [1, 2, 2], 3: [3]}
    lines = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "SalesOrderID long, ProductID long")
    whole = sorted(map(tuple, retail.retail_product_pairs(lines).collect()))
    assert len(whole) == 40 * 39 // 2 and whole[0] == (1, 2, 2, 2, 2, 1.5)
    assert whole == sorted(map(tuple, retail.retail_product_pairs(lines, block=3).collect()))


def test_product_ranks_share_ties(spark):
    product = spark.createDataFrame([(i, f"p{i}", None) for i in range(1, 5)], "ProductID long, Name string, ProductCategoryID int")
    lines = spark.createDataFrame([(1, 9), (2, 3), (2, 4), (3, 7), (99, 50)], "ProductID long, OrderQty int").withColumn("LineTotal", F.lit(1.5).cast("decimal(38,6)"))
    rows = sorted(retail.retail_product_ranking(product, lines).collect())
    assert [(r["units_sold"], r["rank"], r["dense_rank"]) for r in rows] == [(9, 1, 1), (7, 2, 2), (7, 2, 2), (0, 4, 3)]
