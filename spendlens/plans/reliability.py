"""Success, failure and fraud analyses over wallet transactions.

Every function takes a fact slice ``tx`` (which may still hold re-delivered rows unless
``unique=True``) plus the dimensions it needs, and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.dates import in_periods, micros_between, week_of_year
from spendlens.functions.numbers import percent_text, ratio
from spendlens.functions.text import ci, ci_equals, like
from spendlens.operators.following import next_match
from spendlens.operators.ranking import top_fraction
from spendlens.operators.skew import salted_join
from spendlens.operators.star import is_promoted, lookup, one_spelling, restrict
from spendlens.sources.wallet import distinct_rows

SUCCESS = "success"


def success_statuses(status: DataFrame) -> DataFrame:
    """Status codes whose description reads 'success', ignoring case and trailing spaces."""
    return status.filter(ci_equals("status_description", SUCCESS)).select(
        "status_id", F.lit(True).alias("is_success"))


def success_rate(tx: DataFrame, scenario: DataFrame, status: DataFrame, unique: bool = False) -> DataFrame:
    """Total, successful and success ratio per transaction type, keeping every row.

    Unmatched and NULL scenarios form one NULL type; an unknown status code is not a success.
    """
    rows = distinct_rows(tx.select("transaction_id", "scenario_id", "status_id"), unique)
    rows = lookup(rows, scenario, "scenario_id", columns=["transaction_type"])
    rows = rows.join(success_statuses(status), "status_id", "left")
    return (rows.groupBy("transaction_type")
            .agg(F.count(F.lit(1)).alias("total_trans"),
                 F.count(F.when(F.col("is_success"), 1)).alias("number_success_trans"))
            .withColumn("success_rate", F.coalesce(ratio("number_success_trans", "total_trans"), F.lit(0.0))))


def success_rate_matched(tx: DataFrame, scenario: DataFrame, status: DataFrame, unique: bool = False) -> DataFrame:
    """Success ratio per type over rows matching both scenario and status; types with a success only."""
    rows = distinct_rows(tx.select("transaction_id", "scenario_id", "status_id"), unique)
    rows = lookup(rows, scenario, "scenario_id", "inner", columns=["transaction_type"])
    rows = lookup(rows, status, "status_id", "left_semi", text_key=False)
    out = (rows.groupBy("transaction_type")
           .agg(F.count(F.lit(1)).alias("nb_trans"),
                F.count(F.when(F.col("status_id") == 1, 1)).alias("nb_success_trans")))
    return (out.filter((F.col("nb_success_trans") > 0) & F.col("transaction_type").isNotNull())
            .withColumn("success_rate", ratio("nb_success_trans", "nb_trans")))


def success_rate_over_time(tx: DataFrame, scenario: DataFrame, dimension: str = "transaction_type",
                           grain: str = "month", unique: bool = False) -> DataFrame:
    """Success ratio per period and dimension value.

    ``dimension`` is ``transaction_type`` (looked up without dropping rows), ``platform_id``
    (compared ignoring case, reported in upper case) or ``payment_channel_id``; ``grain`` is
    ``month`` or ``week`` (Sunday weeks, 1 January in week 1).
    """
    source = "scenario_id" if dimension == "transaction_type" else dimension
    if source not in ("scenario_id", "platform_id", "payment_channel_id"):
        raise ValueError(f"unknown dimension {dimension}")
    rows = distinct_rows(tx.select("transaction_id", source, "status_id", "transaction_time"), unique)
    if dimension == "transaction_type":
        rows = lookup(rows, scenario, "scenario_id", columns=["transaction_type"])
        key = F.col("transaction_type")
    elif dimension == "platform_id":
        key = F.upper(F.rtrim("platform_id"))
    else:
        key = F.col(source)
    if grain == "month":
        when = F.month("transaction_time").alias("month")
    elif grain == "week":
        when = week_of_year("transaction_time").alias("week_number")
    else:
        raise ValueError(f"unknown grain {grain}")
    return (rows.groupBy(when, key.alias(dimension))
            .agg(F.count(F.lit(1)).alias("total_trans"),
                 F.count(F.when(F.col("status_id") == 1, 1)).alias("success_trans"))
            .withColumn("success_rate", ratio("success_trans", "total_trans")))


def success_rate_by_promotion(tx: DataFrame, scenario: DataFrame, transaction_type: str = "payment",
                              unique: bool = False) -> DataFrame:
    """Success ratio of one transaction type's rows with and without a promotion."""
    rows = distinct_rows(tx.select("transaction_id", "scenario_id", "promotion_id", "status_id"), unique)
    rows = restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", transaction_type))
    flag = F.when(is_promoted(), F.lit("is_promo")).otherwise(F.lit("non_promo"))
    return (rows.groupBy(flag.alias("promotion_flag"))
            .agg(F.count(F.lit(1)).alias("total_trans"),
                 F.count(F.when(F.col("status_id") == 1, 1)).alias("success_trans"))
            .withColumn("success_rate", ratio("success_trans", "total_trans")))


def failure_reasons(tx: DataFrame, status: DataFrame, unique: bool = False) -> DataFrame:
    """Failed rows per status description, as a share of all rows of the slice.

    Codes sharing a description form one row; descriptions equal but for case or trailing spaces
    group together and show the dimension's smallest spelling; unknown codes form a NULL row.
    """
    rows = distinct_rows(tx.select("transaction_id", "status_id"), unique)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    failed = lookup(rows.filter(F.col("status_id") != 1), status, "status_id",
                    columns=["status_description"], text_key=False)
    per = (failed.groupBy(ci("status_description").alias("_g"))
           .agg(F.min("status_description").alias("status_description"),
                F.count(F.lit(1)).alias("num_trans"))
           .drop("_g"))
    return (per.crossJoin(F.broadcast(total))
            .withColumn("pct", percent_text("num_trans", "total")))


def failure_worst_months(tx: DataFrame, n: int = 3, unique: bool = False) -> DataFrame:
    """The ``n`` months with most failures per year (ties at the cut go to the earlier month),
    then ranked within the kept months with shared ranks for ties."""
    rows = distinct_rows(tx.select("transaction_id", "status_id", "transaction_time"), unique)
    per = (rows.filter(F.col("status_id") != 1)
           .groupBy(F.year("transaction_time").alias("year"), F.month("transaction_time").alias("month"))
           .agg(F.count(F.lit(1)).alias("number_failed_trans")))
    # At most 12 rows per year reach these windows.
    cut = W.partitionBy("year").orderBy(F.col("number_failed_trans").desc(), F.col("month").asc())
    kept = per.withColumn("_rn", F.row_number().over(cut)).filter(F.col("_rn") <= n).drop("_rn")
    ranked = W.partitionBy("year").orderBy(F.col("number_failed_trans").desc())
    return kept.withColumn("rank", F.rank().over(ranked).cast("int"))


def failure_largest(tx: DataFrame, scenario: DataFrame, status: DataFrame, pct: float = 10,
                    transaction_type: str = "payment", unique: bool = False) -> DataFrame:
    """The first ceil(n * pct / 100) failed rows of one type by amount (largest first, NULL last,
    ties by transaction id)."""
    rows = distinct_rows(tx.select("transaction_id", "scenario_id", "status_id", "charged_amount"), unique)
    rows = restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", transaction_type),
                    columns=["transaction_type"])
    rows = lookup(rows, status.filter(F.col("status_id") != 1), "status_id", "inner",
                  columns=["status_description"], text_key=False)
    rows = rows.select("transaction_id", "transaction_type", "status_description", "charged_amount")
    return top_fraction(rows, "charged_amount", "transaction_id", pct, descending=True)


def failure_customer_amounts(tx: DataFrame, scenario: DataFrame, status: DataFrame,
                             pattern: str = "%failed", transaction_type: str = "payment",
                             unique: bool = False) -> DataFrame:
    """Distinct (customer, amount) pairs of failed rows whose status matches ``pattern``, ordered by
    the amount times the pair's row count, largest first."""
    rows = distinct_rows(tx.select("transaction_id", "customer_id", "scenario_id", "status_id",
                                   "charged_amount"), unique)
    rows = restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", transaction_type))
    failed = status.filter(like(F.rtrim("status_description"), pattern))
    rows = lookup(rows, failed, "status_id", "left_semi", text_key=False)
    return (rows.groupBy("customer_id", "charged_amount")
            .agg(F.sum("charged_amount").alias("_pair_total"))
            .orderBy(F.col("_pair_total").desc_nulls_last(), "customer_id", "charged_amount")
            .select("customer_id", F.col("charged_amount").alias("total_charged_amount")))


def fraud_transactions(tx: DataFrame, scenario: DataFrame, status: DataFrame, status_id: int = -14,
                       transaction_type: str = "payment", unique: bool = False) -> DataFrame:
    """Rows of one type with one fraud status code, with the Sunday-based week number."""
    rows = distinct_rows(tx.filter(F.col("status_id") == status_id)
                         .select("transaction_id", "customer_id", "scenario_id", "status_id",
                                 "charged_amount", "transaction_time"), unique)
    rows = restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", transaction_type))
    rows = lookup(rows, status, "status_id", columns=["status_description"], text_key=False)
    return rows.select("transaction_id", "customer_id", "charged_amount",
                       week_of_year("transaction_time").alias("weeks"), "status_description")


def fraud_weekly(fraud: DataFrame) -> DataFrame:
    """Distinct customers and amount per week of :func:`fraud_transactions` rows."""
    return fraud.groupBy("weeks").agg(F.count_distinct("customer_id").alias("customers"),
                                      F.sum("charged_amount").alias("total_amount"))


def failure_before_first_topup(tx: DataFrame, scenario: DataFrame, topup_type: str = "top-up account",
                               unique: bool = False) -> DataFrame:
    """Share of failed rows strictly earlier than their customer's first successful top-up."""
    rows = distinct_rows(tx.select("transaction_id", "customer_id", "scenario_id", "status_id",
                                   "transaction_time"), unique)
    topups = restrict(rows.filter(F.col("status_id") == 1), scenario, "scenario_id",
                      ci_equals("transaction_type", topup_type))
    first = topups.groupBy("customer_id").agg(F.min("transaction_time").alias("_first_topup"))
    failed = rows.filter(F.col("status_id") != 1).select("transaction_id", "customer_id", "transaction_time")
    # A customer holding a large share of the failures is spread over several tasks.
    joined = salted_join(failed, first, "customer_id", "left")
    out = joined.agg(
        F.count(F.when(F.col("transaction_time") < F.col("_first_topup"), 1)).alias("failed_before_topup"),
        F.count(F.lit(1)).alias("total_failed"))
    return out.withColumn("pct", percent_text("failed_before_topup", "total_failed"))


def failure_customer_caused(tx: DataFrame, codes: Sequence[int] = (-3, -5, -6, -7, -8),
                            unique: bool = False) -> DataFrame:
    """Share of failed rows whose status code is one the customer causes."""
    rows = distinct_rows(tx.select("transaction_id", "status_id"), unique).filter(F.col("status_id") != 1)
    out = rows.agg(F.count(F.when(F.col("status_id").isin(list(codes)), 1)).alias("customer_caused"),
                   F.count(F.lit(1)).alias("total_failed"))
    return out.withColumn("pct", percent_text("customer_caused", "total_failed"))


def success_rate_by_channel(tx: DataFrame, channel: DataFrame, unique: bool = False) -> DataFrame:
    """Success rate and share of the month's rows for every month and payment channel, unknown ones included."""
    rows = distinct_rows(tx.select("transaction_id", "payment_channel_id", "status_id", "transaction_time"), unique)
    per = rows.groupBy(F.month("transaction_time").cast("int").alias("month"), "payment_channel_id").agg(
        F.count(F.lit(1)).alias("total_trans"), F.count(F.when(F.col("status_id") == 1, 1)).alias("success_trans"))
    per = lookup(per, channel, "payment_channel_id", columns=["payment_method"], text_key=False)
    # A month has one row per channel here.
    volume = F.sum("total_trans").over(W.partitionBy("month"))
    return per.select("month", "payment_channel_id", "payment_method", "total_trans", "success_trans",
                      ratio("success_trans", "total_trans").alias("success_rate"), ratio("total_trans", volume).alias("volume_share"))


def failure_recovery(tx: DataFrame, scenario: DataFrame, status: DataFrame, failed_in: tuple, hours: int = 24,
                     unique: bool = False) -> DataFrame:
    """Failed payments per reason, and those followed by a success of the same customer and scenario in time.

    ``tx`` must reach ``hours`` past the end of the half-open period ``failed_in``. The next success is
    found by ``next_match``, which spreads a busy customer over many tasks.
    """
    rows = tx.select("transaction_id", "customer_id", "scenario_id", "status_id", "transaction_time")
    rows = distinct_rows(restrict(rows, scenario, "scenario_id", ci_equals("transaction_type", "payment")), unique)
    rows = rows.withColumn("scenario_id", ci("scenario_id"))
    success = F.col("status_id") == 1
    failed = next_match(rows, ["customer_id", "scenario_id"], "transaction_time", success, out="_next").filter(
        ~success & in_periods("transaction_time", [failed_in]))
    taken = micros_between("transaction_time", "_next")
    failed = failed.withColumn("_taken", F.when(taken <= hours * 3_600_000_000, taken))
    per = lookup(failed, one_spelling(status, "status_description"), "status_id", text_key=False).groupBy("status_description")
    out = per.agg(F.count(F.lit(1)).alias("failed_trans"), F.count("_taken").alias("recovered_trans"), F.sum("_taken").alias("_total"))
    return out.select("status_description", "failed_trans", "recovered_trans", ratio("recovered_trans", "failed_trans").alias("recovery_rate"),
                      (ratio("_total", "recovered_trans") / 60_000_000).alias("avg_minutes"))


def success_rate_drivers(tx: DataFrame, scenario: DataFrame, platform: DataFrame, channel: DataFrame, years: tuple[int, int],
                         unique: bool = False) -> DataFrame:
    """How much each value of four factors moved the success rate between two ``years``, by its own rate and by its volume.

    The fact is counted once per combination of its keys; the factors are looked up and split on those counts.
    A value without rows in the earlier year starts from that year's overall rate, so all effects of a
    factor add up to the change of the overall rate.
    """
    before, after = years
    rows = distinct_rows(tx.select("transaction_id", "scenario_id", "platform_id", "payment_channel_id", "promotion_id", "status_id",
                                   "transaction_time"), unique)
    counts = rows.groupBy(ci("scenario_id").alias("scenario_id"), ci("platform_id").alias("platform_id"), "payment_channel_id",
                          F.when(is_promoted(), "yes").otherwise("no").alias("promotion"), F.year("transaction_time").alias("_year")).agg(
        F.count(F.lit(1)).alias("_trans"), F.count(F.when(F.col("status_id") == 1, 1)).alias("_success"))
    for dim, key, label in ((scenario, "scenario_id", "transaction_type"), (platform, "platform_id", "payment_platform"),
                            (channel, "payment_channel_id", "payment_method")):
        counts = lookup(counts, one_spelling(dim, label), key, columns=[label], text_key=dim is not channel)
    factors = ("transaction_type", "payment_platform", "payment_method", "promotion")
    split = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors]))
    split = counts.select(split.alias("_f"), "_year", "_trans", "_success").select("_f.*", "_year", "_trans", "_success")
    per_year = {f"{name}_{year}": F.coalesce(F.sum(F.when(F.col("_year") == year, F.col(f"_{name}"))), F.lit(0).cast("long"))
                for year in years for name in ("trans", "success")}
    per = split.groupBy("factor", "value").agg(*[c.alias(name) for name, c in per_year.items()])
    # A factor has one row per value here.
    total = lambda c: F.sum(c).over(W.partitionBy("factor"))
    share = {y: ratio(f"trans_{y}", total(f"trans_{y}")) for y in years}
    overall = ratio(total(f"success_{before}"), total(f"trans_{before}"))
    old = F.coalesce(ratio(f"success_{before}", f"trans_{before}"), overall)
    rate_effect = F.when(F.col(f"trans_{after}") == 0, 0.0).otherwise(share[after] * (ratio(f"success_{after}", f"trans_{after}") - old))
    return per.select("factor", "value", *per_year, rate_effect.alias("rate_effect"),
                      ((share[after] - share[before]) * (old - overall)).alias("mix_effect"))
