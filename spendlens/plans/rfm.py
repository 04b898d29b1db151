"""RFM: recency, frequency and monetary metrics, percent-rank tiers, segments and their summary.

Ranking every customer three times is the expensive step. Segments need tiers only, and a tier is a
threshold on the metric: ``rank_tiers`` finds nine of them and compares. The scores also show the ranks
themselves, which ``percent_ranks`` joins to the customers. Both read the metrics several times, so these
are first written to the shared checkpoint folder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.dates import format_pattern, ts
from spendlens.functions.numbers import percent_text
from spendlens.functions.text import ci_equals
from spendlens.operators.ranking import percent_ranks, rank_tiers
from spendlens.operators.star import restrict
from spendlens.session import persist_table
from spendlens.sources.wallet import distinct_rows

# Segment rules in the order they are tried; each position is a digit or a digit range, for the
# recency, frequency and monetary tiers (tier 1 is best).
SEGMENT_PATTERNS = [
    "111", "[3-4][3-4][1-4]", "[3-4]2[1-4]", "21[1-4]", "11[2-4]",
    "[1-2][1-3]1", "[1-2]4[1-4]", "[3-4]1[1-4]", "[1-2][2-3][2-4]",
]
# Labels of the rules above, as the two label sets spell them.
SEGMENT_LABELS = [
    "Best Customers", "Lost Bad Customer", "Lost Customers", "Almost Lost", "Loyal Customers",
    "Big Spenders", "New Customers", "Hibernating", "Potential Loyalists",
]
SUMMARY_LABELS = [
    "Best customers", "Lost Best customers", "Lost customers", "Almost lost", "Loyal customers",
    "Big Spender", "New customers", "Hibernating", "Potential Loyalist",
]
UNKNOWN_SEGMENT = "unknown"


def _successful(tx: DataFrame, scenario: DataFrame, condition, columns: Sequence[str], unique: bool) -> DataFrame:
    rows = tx.filter(F.col("status_id") == 1).select(*columns, "scenario_id")
    rows = restrict(rows, scenario, "scenario_id", condition).select(*columns)
    return distinct_rows(rows, unique)


def rfm_metrics(tx: DataFrame, scenario: DataFrame, as_of: str = "2020-12-31", category: str = "billing",
                unique: bool = False) -> DataFrame:
    """Recency (days from the last row's date to ``as_of``), frequency and monetary per customer."""
    rows = _successful(tx, scenario, ci_equals("category", category),
                       ["transaction_id", "customer_id", "charged_amount", "transaction_time"], unique)
    return rows.groupBy("customer_id").agg(
        F.datediff(F.to_date(ts(as_of)), F.to_date(F.max("transaction_time"))).cast("int").alias("recency"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("charged_amount").alias("monetary"))


def rfm_metrics_distinct_time(tx: DataFrame, scenario: DataFrame, as_of: str = "2020-12-31",
                              sub_category: str = "telco card", pattern: str = "yy.mm.dd",
                              unique: bool = False) -> DataFrame:
    """RFM metrics with frequency as distinct formatted times: by ``pattern`` as written (where
    ``mm`` is the minute) and by calendar day."""
    rows = _successful(tx, scenario, ci_equals("sub_category", sub_category),
                       ["transaction_id", "customer_id", "charged_amount", "transaction_time"], unique)
    return rows.groupBy("customer_id").agg(
        F.datediff(F.to_date(ts(as_of)), F.to_date(F.max("transaction_time"))).cast("int").alias("recency"),
        F.count_distinct(format_pattern("transaction_time", pattern)).alias("frequency_as_written"),
        F.count_distinct(F.to_date("transaction_time")).alias("frequency_days"),
        F.sum("charged_amount").alias("monetary"))


def tier(rank_col: str):
    """4 above 0.75, 3 above 0.5, 2 above 0.25, otherwise 1."""
    r = F.col(rank_col)
    return (F.when(r > 0.75, 4).when(r > 0.5, 3).when(r > 0.25, 2).otherwise(1)).cast("int")


def rfm_scores(metrics: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Percent ranks (recency ascending, frequency and monetary descending), tiers and the score.

    With ``checkpoint``, the metrics are written once and read back for each rank.
    """
    if checkpoint:
        metrics = persist_table(metrics, "rfm_metrics")
    ranked = percent_ranks(metrics, [("recency", "r_rank", False), ("frequency", "f_rank", True),
                                     ("monetary", "m_rank", True)])
    ranked = ranked.select("customer_id", "recency", "frequency", "monetary", "r_rank", "f_rank", "m_rank")
    tiers = ranked.withColumns({"r_tier": tier("r_rank"), "f_tier": tier("f_rank"), "m_tier": tier("m_rank")})
    return tiers.withColumn("rfm_score", F.concat_ws("", "r_tier", "f_tier", "m_tier"))


def rfm_tiers(metrics: DataFrame) -> DataFrame:
    """The tiers and score of :func:`rfm_scores` without the ranks."""
    tiers = rank_tiers(metrics, [("recency", "r_tier", False), ("frequency", "f_tier", True), ("monetary", "m_tier", True)])
    return tiers.withColumn("rfm_score", F.concat_ws("", "r_tier", "f_tier", "m_tier"))


def _digit_sets(pattern: str) -> list[list[int]]:
    sets = []
    for token in re.findall(r"\[\d-\d\]|\d", pattern):
        if token.startswith("["):
            sets.append(list(range(int(token[1]), int(token[3]) + 1)))
        else:
            sets.append([int(token)])
    if len(sets) != 3:
        raise ValueError(f"a segment pattern needs three positions: {pattern}")
    return sets


def segment_label(labels: Sequence[str] = SEGMENT_LABELS, patterns: Sequence[str] = SEGMENT_PATTERNS):
    """The label of the first rule whose digit sets hold the three tiers; ``unknown`` otherwise."""
    expr = None
    for pattern, label in zip(patterns, labels):
        r, f, m = _digit_sets(pattern)
        cond = F.col("r_tier").isin(r) & F.col("f_tier").isin(f) & F.col("m_tier").isin(m)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_SEGMENT))


def rfm_segments(scores: DataFrame, labels: Sequence[str] = SEGMENT_LABELS) -> DataFrame:
    """Every scored customer with its tiers, score and segment label."""
    return scores.select("customer_id", "r_tier", "f_tier", "m_tier", "rfm_score",
                         segment_label(labels).alias("segment_label"))


def write_segments(segments: DataFrame, path: str | None = None) -> DataFrame:
    """Write the per-customer segment table and return it read back from storage.

    The default location is a fresh folder under the cluster's checkpoint folder, so the summary
    reads a durable table instead of the ranking lineage.
    """
    if path is None:
        return persist_table(segments, "rfm_segments")
    segments.write.mode("overwrite").parquet(path)
    return segments.sparkSession.read.parquet(path)


def segment_summary(segments: DataFrame, segment_col: str = "segment_label") -> DataFrame:
    """Customers per segment, the overall customer count and each segment's percent text."""
    per = segments.groupBy(F.col(segment_col).alias("segment")).agg(F.count(F.lit(1)).alias("nb_customer"))
    # At most nine segments reach this window.
    total = F.sum("nb_customer").over(W.partitionBy(F.lit(0)))
    return (per.withColumn("total_customer", total.cast("long"))
            .withColumn("pct_segment", percent_text("nb_customer", "total_customer")))


def check_summary(summary: DataFrame, customers: int) -> None:
    """Fail when the segment counts do not sum to the number of scored customers."""
    got = summary.agg(F.coalesce(F.sum("nb_customer"), F.lit(0)).alias("n")).first()["n"]
    if int(got) != int(customers):
        raise AssertionError(f"segment counts sum to {got}, expected {customers}")


def segment_migration(before: DataFrame, after: DataFrame, segment_col: str = "segment_label") -> DataFrame:
    """Customers per (earlier segment, later segment) pair.

    A full outer match on customer, so customers scored in only one period appear with a NULL
    segment on the other side.
    """
    a = before.select("customer_id", F.col(segment_col).alias("segment_before"))
    b = after.select("customer_id", F.col(segment_col).alias("segment_after"))
    joined = a.join(b, "customer_id", "full")
    return joined.groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("nb_customer"))
