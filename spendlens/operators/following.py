"""Finds, for each row, the next later row of its group that meets a condition.

A plain window would hold a whole group in one task. Here every group is cut into stretches of days:
a window looks for the match inside a stretch, and one aggregate row per stretch carries the first
match of the stretches behind it. A group holding a third of all rows is spread over as many tasks as it
has stretches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.operators.ranking import non_null_keys


def next_match(rows: DataFrame, groups: Sequence[str], time: str, wanted: Column, tiebreak: str | None = None,
               out: str = "next_time", stretch_days: int = 1) -> DataFrame:
    """Add ``out``, the ``time`` of the first later row of the same group where ``wanted`` holds, else NULL.

    Rows are ordered by ``time`` and then by ``tiebreak``; without one, only a strictly later time counts
    as later. NULL group values are equal to each other. ``time`` must not be NULL.
    """
    keyed, keys = non_null_keys(rows, groups)
    day = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date"))
    keyed = keyed.withColumns({"_wanted": F.coalesce(wanted, F.lit(False)), "_stretch": F.floor(day / stretch_days)})
    match = F.when(F.col("_wanted"), F.col(time))
    # Latest first: the rows already seen are the later ones. Of equal times, matches are seen last.
    order = [F.col(time).desc(), F.col(tiebreak).desc() if tiebreak else F.col("_wanted").asc()]
    seen = W.partitionBy(*keys, "_stretch").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    local = keyed.withColumn("_local", F.last(match, ignorenulls=True).over(seen))
    firsts = keyed.groupBy(*keys, "_stretch").agg(F.min(match).alias("_first"))
    behind = W.partitionBy(*keys).orderBy(F.col("_stretch").desc()).rowsBetween(W.unboundedPreceding, -1)
    carried = firsts.withColumn("_carried", F.min("_first").over(behind)).drop("_first")
    joined = local.join(carried, [*keys, "_stretch"])
    return joined.select(*rows.columns, F.coalesce("_local", "_carried").alias(out))
