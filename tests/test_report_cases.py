"""Hand-worked report cases on small made-up wallet rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.plans import activity, cohorts, customers, fraud, promotions, reliability, rfm, trends
from spendlens.sources.wallet import DIM_SCHEMAS, FACT_SCHEMA

# Made-up dimension rows for the tests, in the shape of the wallet star.
SCENARIOS = [
    ("SC01", "Payment", "Telco", "Telco Card"),
    ("SC07", "Payment", "Billing", "Electricity"),
    ("SC09", "Payment", "Billing", "Internet"),
    ("SC10", "Payment", "Billing", "Water"),
    ("SC15", "Top-up account", None, None),
    ("SC17", "Withdraw", None, None),
]
STATUSES = [(1, "Success"), (-2, "Payment session expired"), (-9, "Payment failed")]


def dims_of(spark):
    return (spark.createDataFrame(SCENARIOS, DIM_SCHEMAS["dim_scenario"]),
            spark.createDataFrame(STATUSES, DIM_SCHEMAS["dim_status"]))


@pytest.fixture()
def dims(spark):
    return dims_of(spark)


_ids = iter(range(1, 10_000_000))


def tx(spark, rows):
    """Made-up fact rows: (customer, scenario, status, amount, time[, promotion])."""
    out = []
    for r in rows:
        customer, scenario, status, amount, when = r[:5]
        promo = r[5] if len(r) > 5 else "0"
        out.append((next(_ids), customer, scenario, 13, "P1", promo, status, amount,
                    dt.datetime.fromisoformat(when)))
    return spark.createDataFrame(out, FACT_SCHEMA)


def test_top_per_month_keeps_ties(spark):
    amounts = [9, 8, 7, 7, 6]
    df = tx(spark, [(c, "SC01", 1, a, "2019-01-10 10:00:00") for c, a in enumerate(amounts)])
    got = customers.customer_top_per_month(df, 3).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 3]


def test_tier_edges_and_lone_customer(spark):
    metrics = spark.createDataFrame([(i, i * 10, 10 - i, 1000 * i) for i in range(1, 6)],
                                    "customer_id long, recency int, frequency long, monetary long")
    scores = {r["customer_id"]: r for r in rfm.rfm_scores(metrics, checkpoint=False).collect()}
    assert [scores[i]["r_tier"] for i in range(1, 6)] == [1, 1, 2, 3, 4]
    assert [scores[i]["f_tier"] for i in range(1, 6)] == [1, 1, 2, 3, 4]
    assert [scores[i]["m_tier"] for i in range(1, 6)] == [4, 3, 2, 1, 1]
    lone = spark.createDataFrame([(1, 3, 2, None)], "customer_id long, recency int, frequency long, monetary long")
    assert rfm.rfm_scores(lone, checkpoint=False).first()["rfm_score"] == "111"


def test_segment_rules_cover_every_score(spark):
    scores = spark.createDataFrame([(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)],
                                   "r_tier int, f_tier int, m_tier int")
    labels = scores.select(rfm.segment_label().alias("s"), "r_tier", "f_tier", "m_tier")
    got = {(r["r_tier"], r["f_tier"], r["m_tier"]): r["s"] for r in labels.collect()}
    assert rfm.UNKNOWN_SEGMENT not in got.values()
    assert got[(1, 1, 1)] == "Best Customers"
    assert got[(1, 2, 1)] == "Big Spenders"
    assert got[(3, 4, 2)] == "Lost Bad Customer"


def test_mean_purchase_gap(spark, dims):
    scenario, _ = dims
    df = tx(spark, [(1, "SC01", 1, 5, "2019-03-01 23:00:00"), (1, "SC01", 1, 5, "2019-03-02 01:00:00"),
                    (1, "SC01", 1, 5, "2019-03-04 12:00:00"), (2, "SC01", 1, 5, "2019-05-05 10:00:00"),
                    (3, "SC01", 1, 5, "2019-06-01 10:00:00"), (3, "SC01", 1, 5, "2019-06-01 10:00:00")])
    got = {r["customer_id"]: r["avg_gap_day"] for r in trends.trend_purchase_gap(df, scenario).collect()}
    assert got == {1: 1, 2: None, 3: 0}


def test_spend_bin_edges(spark):
    totals = spark.createDataFrame([(1, 999_999), (2, 1_000_000), (3, 10_000_000), (4, -5), (5, None), (6, 9_999_999)],
                                   "customer_id long, total_amount long")
    got = {r[0] for r in totals.select(customers.spend_bin("total_amount")).collect()}
    rows = dict(totals.select("customer_id", customers.spend_bin("total_amount")).collect())
    assert rows == {1: "0-1M", 2: "1M-2M", 3: "10M+", 4: "0-1M", 5: "10M+", 6: "9M-10M"}
    assert got == {"0-1M", "1M-2M", "10M+", "9M-10M"}


def test_empty_cell_shares(spark, dims):
    scenario, _ = dims
    df = tx(spark, [(1, "SC07", 1, 5, "2019-04-01 10:00:00"), (2, "SC09", 1, 5, "2019-04-02 10:00:00"),
                    (3, "SC07", 1, 5, "2019-05-01 10:00:00"), (3, "SC09", 1, 5, "2019-05-01 11:00:00"),
                    (3, "SC10", 1, 5, "2019-05-01 12:00:00")])
    cross = {r["month"]: r for r in trends.trend_crosstab_share(trends.trend_crosstab(df, scenario)).collect()}
    assert (cross[4]["elec_pct"], cross[4]["internet_pct"], cross[4]["water_pct"]) == ("50.00%", "50.00%", "0.00%")
    pivot = {r["month"]: r for r in trends.trend_pivot_share(trends.trend_pivot(df, scenario)).collect()}
    assert pivot[4]["water"] is None and pivot[4]["total_trans_month"] is None and pivot[4]["elec_pct"] is None
    assert pivot[5]["elec_pct"] == "33.33%"


def test_returning_customer_retention(spark, dims):
    scenario, _ = dims
    df = tx(spark, [(1, "SC01", 1, 5, "2019-01-31 10:00:00"), (1, "SC01", 1, 5, "2019-03-01 10:00:00"),
                    (2, "SC01", 1, 5, "2019-01-05 10:00:00")])
    c = cohorts.retention_cohorts(df, scenario)
    got = {r["subsequent_month"]: r["pct_retained_users"] for r in c.collect()}
    assert got == {0: "100.00%", 2: "50.00%"}
    row = cohorts.retention_matrix(c).first()
    assert (row["0"], row["1"], row["2"], row["original_users"]) == ("100.00%", None, "50.00%", 2)


def test_promotion_order(spark, dims):
    scenario, _ = dims
    df = tx(spark, [(1, "SC07", 1, 5, "2020-02-01 10:00:00", "PM1"), (1, "SC07", 1, 5, "2020-02-02 10:00:00", "0"),
                    (2, "SC07", 1, 5, "2020-02-01 10:00:00", "0"), (2, "SC07", 1, 5, "2020-02-02 10:00:00", "PM2")])
    overlap = promotions.promo_overlap(df, scenario).first()
    assert (overlap["nb_customer"], overlap["total_customer"], overlap["pct_customer"]) == (2, 2, "100.00%")
    conversion = promotions.promo_conversion(df, scenario).first()
    assert (conversion["customer_make_non_promotion"], conversion["total_promotion_customer"]) == (1, 2)


def test_no_success_type(spark, dims):
    scenario, status = dims
    df = tx(spark, [(1, "SC17", -2, 5, "2020-01-03 10:00:00"), (2, "SC01", 1, 5, "2020-01-03 10:00:00"),
                    (3, "SC99", 1, 5, "2020-01-03 10:00:00"), (4, None, -9, 5, "2020-01-03 10:00:00")])
    rate = {r["transaction_type"]: r for r in reliability.success_rate(df, scenario, status).collect()}
    assert rate["Withdraw"]["success_rate"] == 0.0
    assert rate[None]["total_trans"] == 2 and rate[None]["number_success_trans"] == 1
    matched = {r["transaction_type"] for r in reliability.success_rate_matched(df, scenario, status).collect()}
    assert matched == {"Payment"}


def test_repeats_are_counted_once(spark, dims):
    scenario, status = dims
    base = tx(spark, [(1, "SC01", 1, 5, "2020-01-03 10:00:00"), (2, "sc01 ", 1, 7, "2020-01-04 10:00:00")])
    repeated = base.unionByName(base.limit(1))
    rate = reliability.success_rate(repeated, scenario, status).first()
    assert (rate["transaction_type"], rate["total_trans"]) == ("Payment", 2)


def test_failure_before_first_topup(spark, dims):
    scenario, _ = dims
    df = tx(spark, [(1, "SC01", -2, 5, "2020-01-01 10:00:00"), (1, "SC15", 1, 5, "2020-01-02 10:00:00"),
                    (1, "SC01", -2, 5, "2020-01-03 10:00:00"), (2, "SC01", -9, 5, "2020-01-01 10:00:00")])
    row = reliability.failure_before_first_topup(df, scenario).first()
    assert (row["failed_before_topup"], row["total_failed"], row["pct"]) == (1, 3, "33.33%")


def test_describe_distribution_small(spark):
    values = spark.createDataFrame([(1, v) for v in [1, 2, 2, 3, 10]], "customer_id long, number_trans long")
    row = customers.describe_distribution(values).first()
    assert (row["n"], row["min_value"], row["max_value"], row["median"], row["p25"], row["p75"]) == (5, 1, 10, 2.0, 2.0, 3.0)
    assert abs(row["p90"] - 7.2) < 1e-9
    one = customers.describe_distribution(values.limit(1)).first()
    assert one["variance"] is None and one["stddev"] is None and one["median"] == one["p90"]


def test_multi_grain_sums(spark):
    df = tx(spark, [(1, "SC01", 1, 5, "2019-01-03 10:00:00"), (1, "SC01", 1, 5, "2019-02-03 10:00:00"),
                    (1, "SC01", 1, 5, "2019-02-04 10:00:00"), (2, "SC01", 1, 5, "2019-03-04 10:00:00")])
    rows = customers.customer_multi_grain(df).collect()
    for r in rows:
        total = sum(x["number_trans_month"] for x in rows if x["customer_id"] == r["customer_id"])
        assert r["number_trans_3months"] == total
    assert len(rows) == 3


def test_fraud_features_count_exactly_one_day_back(spark):
    rows = tx(spark, [(1, "SC01", 1, 10, "2019-01-01 12:00:00"), (1, "SC01", -2, 20, "2019-01-02 11:00:00.5"),
                      (1, "SC01", 1, None, "2019-01-02 11:00:00.5"), (1, "SC01", -14, 40, "2019-01-02 12:00:00"),
                      (1, "SC01", 1, 50, "2019-01-02 12:00:00.000001"), (1, "SC01", -10, 60, "2019-01-09 00:00:00"),
                      (2, "SC01", 1, 70, "2019-01-02 12:00:00")])
    got = [tuple(r)[2:] for r in fraud.fraud_features(rows.union(rows)).orderBy("transaction_id").collect()]
    assert got == [
        (0, 0, 0, None, True, False), (1, 0, 10, 82800.5, False, False), (1, 0, 10, 82800.5, False, False), (3, 1, 10, 3599.5, False, True),
        (3, 2, 0, 1e-06, False, False), (0, 0, 0, 561599.999999, False, True), (0, 0, 0, None, True, False)]


def test_fraud_features_of_new_and_unknown_platforms(spark):
    rows = tx(spark, [(1, "SC01", 1, 10, f"2019-01-0{d} 12:00:00") for d in (1, 2, 3, 4)]).coalesce(1)
    place = F.row_number().over(Window.orderBy("transaction_id"))
    rows = rows.withColumn("platform_id", F.element_at(F.array(F.lit("P1"), F.lit(None), F.lit("p2"), F.lit("P1 ")), place))
    got = [r["new_platform"] for r in fraud.fraud_features(rows).orderBy("transaction_id").collect()]
    assert got == [True, None, True, False]


def test_service_adoption(spark, dims):
    rows = tx(spark, [(1, "SC01", 1, 1, "2019-01-01 23:00:00"), (1, "SC07", 1, 1, "2019-01-02 01:00:00"), (1, "SC01", 1, 1, "2019-01-03 01:00:00"),
                      (2, "sc01 ", 1, 1, "2019-01-01 10:00:00"), (2, "SC09", 1, 1, "2019-01-05 09:00:00"), (2, "SC15", -2, 1, "2019-01-02 09:00:00")])
    got = {tuple(r) for r in activity.service_adoption_paths(rows.union(rows), dims[0]).collect()}
    assert got == {("Telco", "Billing", 2, 2.5), ("Billing", None, 2, None)}


def test_effects_add_up_to_the_change_in_success_rate(spark, dims):
    platform = spark.createDataFrame([("P1", "Android")], DIM_SCHEMAS["dim_platform"])
    channel = spark.createDataFrame([(13, "Bank")], DIM_SCHEMAS["dim_payment_channel"])
    rows = tx(spark, [(1, "SC01", 1, 1, "2019-01-01"), (1, "SC01", -2, 1, "2019-01-01"), (1, "SC17", 1, 1, "2019-01-01"), (1, "SC17", 1, 1, "2019-02-01"),
                      (1, "SC01", 1, 1, "2020-01-01", "77"), (1, "SC15", -2, 1, "2020-01-01")])
    got = reliability.success_rate_drivers(rows, dims[0], platform, channel, (2019, 2020)).collect()
    by_type = {r["value"]: tuple(r)[2:] for r in got if r["factor"] == "transaction_type"}
    assert by_type == {"Payment": (2, 1, 1, 1, 0.25, 0.0), "Withdraw": (2, 2, 0, 0, 0.0, -0.125), "Top-up account": (0, 0, 1, 0, -0.375, 0.0)}
    for factor in {r["factor"] for r in got}:
        assert sum(r["rate_effect"] + r["mix_effect"] for r in got if r["factor"] == factor) == pytest.approx(0.5 - 0.75)
