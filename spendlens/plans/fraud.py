"""What a customer did before each transaction, as input for fraud rules and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.dates import micros_between
from spendlens.functions.text import ci
from spendlens.sources.wallet import distinct_rows

_DAY = 86_400_000_000
#: Status codes of suspected fraud.
FRAUD_CODES = (-10, -14)


def _timed(tx: DataFrame) -> DataFrame:
    """``tx`` with ``_at``, its time in microseconds, and ``_day``, the date that it lies in."""
    at = micros_between(F.lit("1970-01-01").cast("timestamp_ntz"), "transaction_time")
    return tx.withColumn("_at", at).withColumn("_day", F.floor(F.col("_at") / _DAY))


def _history(tx: DataFrame) -> DataFrame:
    """Per customer and active day: the last time before that day, and the platforms first used on it with their first times.

    Made of minima and maxima, which repeated rows cannot change.
    """
    timed = _timed(tx.select("customer_id", "platform_id", "transaction_time"))
    days = timed.groupBy("customer_id", "_day").agg(F.max("_at").alias("_latest"))
    # A customer has one row per active day here.
    days = days.withColumn("_before", F.lag("_latest").over(W.partitionBy("customer_id").orderBy("_day"))).drop("_latest")
    firsts = timed.filter(F.col("platform_id").isNotNull()).groupBy("customer_id", ci("platform_id").alias("_platform")).agg(
        F.min("_at").alias("_first"))
    firsts = firsts.groupBy("customer_id", F.floor(F.col("_first") / _DAY).alias("_day")).agg(
        F.map_from_entries(F.collect_list(F.struct("_platform", "_first"))).alias("_platforms"))
    return days.join(firsts, ["customer_id", "_day"], "left")


def fraud_features(tx: DataFrame, unique: bool = False) -> DataFrame:
    """Each transaction with the customer's earlier ones: those of the last 24 hours, the latest, and whether the platform is new.

    Earlier means a strictly smaller time. Customers are cut into days, so a busy one is spread over many
    tasks. A row also enters the next day, as the moment when it becomes older than 24 hours; running sums
    over arrivals and departures then count the last 24 hours in a single pass, however many rows they hold.
    """
    rows = _timed(distinct_rows(tx.select("transaction_id", "customer_id", "platform_id", "status_id", "charged_amount", "transaction_time"), unique))
    moves = rows.withColumn("_left", F.explode(F.array(F.lit(0), F.lit(1))))
    moves = moves.withColumns({"_at": F.col("_at") + F.col("_left") * _DAY, "_day": F.col("_day") + F.col("_left")})
    day = W.partitionBy("customer_id", "_day").orderBy("_at")
    earlier, whole = day.rangeBetween(W.unboundedPreceding, -1), day.rangeBetween(W.unboundedPreceding, W.unboundedFollowing)

    def last_24h(value: Column) -> Column:
        """The day before, less what left it so far, plus what arrived so far."""
        arrived = F.when(F.col("_left") == 0, value).otherwise(-value)
        return (F.sum(F.when(F.col("_left") == 1, value).otherwise(0)).over(whole) + F.coalesce(F.sum(arrived).over(earlier), F.lit(0))).cast("long")

    failed = F.col("status_id") != 1
    counted = moves.withColumns({
        "trans_24h": last_24h(F.lit(1)),
        "failed_24h": last_24h(F.when(failed, 1).otherwise(0)),
        "amount_24h": last_24h(F.when(failed, 0).otherwise(F.coalesce("charged_amount", F.lit(0)))),
        "_last": F.max(F.when(F.col("_left") == 0, F.col("_at"))).over(earlier)}).filter("_left = 0")
    first_use = F.coalesce(F.try_element_at("_platforms", ci("platform_id")) == F.col("_at"), F.lit(False))
    return counted.join(_history(tx), ["customer_id", "_day"]).select(
        "transaction_id", "customer_id", "trans_24h", "failed_24h", "amount_24h",
        ((F.col("_at") - F.coalesce("_last", "_before")) / 1_000_000).alias("seconds_since_last"),
        F.when(F.col("platform_id").isNotNull(), first_use).alias("new_platform"),
        F.col("status_id").isin(*FRAUD_CODES).alias("suspected_fraud"))
