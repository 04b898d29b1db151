"""Global ranking without a single-partition window.

``Window.orderBy(x)`` with no partition moves every row to one task. The operators here rank a
whole table with bounded per-task work instead:

1. Collapse the table to one row per distinct sort value with its row count (a partial
   aggregate, so heavy ties such as a frequency of 1 shrink before the shuffle).
2. Cut the value range into ordered buckets at approximate quantiles of the rows. The cut points
   are a one-row ``percentile_approx`` aggregate inside the same plan, broadcast to every task, so
   the report stays one job and the input is computed once (its exchange is reused). A value's
   bucket is the number of cut points at or below it, found by a binary search. There are as many
   buckets as shuffle partitions; they affect balance only, never the answer.
3. Sum the counts per bucket (a table of at most ``n_buckets + 1`` rows) and prefix-sum it.
4. Inside each bucket, a window partitioned by bucket adds the counts of the smaller values.

Tiers, top shares and equal groups need no rank per row. They are thresholds: the values at a few
places of the order are found as above (``values_at``), and every row is compared with them. The rows are
read several times, so they are first written to the shared checkpoint folder. ``percent_ranks`` alone
joins the positions back on the sort value.

Row numbers inside groups (``group_row_number``) use the same idea on the order column: each
group is split into order-preserving sub-buckets, numbered locally, and offset by the sizes of the
earlier sub-buckets of the same group. A group holding a third of all rows is therefore spread
over many tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.session import persist_table


def _bucket_count(df: DataFrame, n_buckets: int | None) -> int:
    return n_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def cut_points(df: DataFrame, columns: Sequence[str], n_buckets: int | None = None) -> DataFrame:
    """One row with an ``array<double>`` of ``n_buckets - 1`` approximate quantile cut points per
    column, named ``_cuts_<column>`` (NULLs ignored; NULL for an empty input).

    One mergeable sketch per column, built map-side (about half a microsecond per row per core).
    Cutting by rows also bounds the distinct values per bucket by the rows per bucket, so the same
    cuts balance both the row-level and the distinct-value work.
    """
    n_buckets = _bucket_count(df, n_buckets)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(1000, 16 * n_buckets)
    aggs = []
    for c in columns:
        cuts = F.percentile_approx(F.col(c).cast("double"), probs, accuracy) if probs else F.array()
        aggs.append(cuts.cast("array<double>").alias(f"_cuts_{c}"))
    return df.agg(*aggs)


def bucket_of(c: Column, cuts: Column, n_buckets: int) -> Column:
    """Number of the (sorted) cut points at or below the value, by a binary search in halving steps."""
    value = c.cast("double")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(max(n_buckets - 1, 1).bit_length()))])

    def further(at: Column, step: Column) -> Column:
        return F.when(F.try_element_at(cuts, at + step) <= value, at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), further)


def _ordered_bucket(c: Column, cuts: Column, n_buckets: int, descending: bool) -> Column:
    """Bucket index in sort order, NULL values last in either direction."""
    asc = bucket_of(c, cuts, n_buckets)
    ordered = (F.lit(n_buckets) - asc) if descending else asc
    return F.when(c.isNull(), F.lit(n_buckets + 1)).otherwise(ordered)


def value_positions(df: DataFrame, column: str, descending: bool = False,
                    n_buckets: int | None = None, cuts: DataFrame | None = None) -> DataFrame:
    """One row per distinct value of ``column`` with ``_before``, the number of rows of ``df``
    ordered strictly before it (NULLs sort last), and ``_ties``, the rows holding it."""
    n_buckets = _bucket_count(df, n_buckets)
    if cuts is None:
        cuts = cut_points(df, [column], n_buckets)
    cut_col = f"_cuts_{column}"
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_ties"))
    counts = (counts.crossJoin(F.broadcast(cuts.select(cut_col)))
              .withColumn("_bucket", _ordered_bucket(F.col(column), F.col(cut_col), n_buckets, descending))
              .drop(cut_col))
    order = F.col(column).desc() if descending else F.col(column).asc()
    earlier_in_bucket = F.sum("_ties").over(
        W.partitionBy("_bucket").orderBy(order).rowsBetween(W.unboundedPreceding, -1))
    # At most n_buckets + 1 rows: a global window here is bounded and cheap.
    sizes = counts.groupBy("_bucket").agg(F.sum("_ties").alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        W.orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))).drop("_size")
    positioned = counts.withColumn("_local", F.coalesce(earlier_in_bucket, F.lit(0)))
    return (positioned.join(F.broadcast(offsets), "_bucket")
            .select(column, (F.col("_offset") + F.col("_local")).cast("long").alias("_before"), "_ties"))


def exact_quantiles(positions: DataFrame, column: str, n: str, quantiles: dict[str, float]) -> DataFrame:
    """One row with the exact quantiles of ``column``, from its ``value_positions`` beside their total ``n``.

    The quantile ``q`` lies at 0-based position ``q (n - 1)`` and interpolates the values at its floor and
    ceiling. One pass over the positions finds them all.
    """
    def value_at(position):
        inside = (position >= F.col("_before")) & (position < F.col("_before") + F.col("_ties"))
        return F.max(F.when(inside, F.col(column).cast("double")))

    def quantile(q: float):
        at = F.lit(q) * (F.col(n) - 1)
        low, high = value_at(F.floor(at)), value_at(F.ceil(at))
        return low + (high - low) * F.max(at - F.floor(at))

    return positions.agg(*[quantile(q).alias(name) for name, q in quantiles.items()])


def _join_on_value(df: DataFrame, positions: DataFrame, column: str) -> DataFrame:
    renamed = positions.withColumnRenamed(column, "_value")
    return df.join(renamed, df[column].eqNullSafe(renamed["_value"]), "inner").drop("_value")


def percent_ranks(df: DataFrame, specs: Sequence[tuple[str, str, bool]],
                  n_buckets: int | None = None) -> DataFrame:
    """``PERCENT_RANK()`` over the whole table for several columns: (rank - 1) / (n - 1), 0 when n = 1.

    ``specs`` holds ``(column, output, descending)``. Ties share a rank; NULLs sort after every
    value in either direction. Every position table is derived from ``df`` itself and joined
    back once, so the ranks do not nest; one aggregate yields the cut points of all columns.
    """
    cuts = cut_points(df, list(dict.fromkeys(c for c, _, _ in specs)), n_buckets)
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    out = df.crossJoin(F.broadcast(total))
    for column, name, descending in specs:
        positions = value_positions(df, column, descending, n_buckets, cuts).drop("_ties")
        value = F.when(F.col("_n") > 1, F.col("_before") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
        out = _join_on_value(out, positions, column).withColumn(name, value.cast("double")).drop("_before")
    return out.drop("_n")


def percent_rank(df: DataFrame, column: str, out: str, descending: bool = False,
                 n_buckets: int | None = None) -> DataFrame:
    """``PERCENT_RANK()`` of one column over the whole table; see :func:`percent_ranks`."""
    return percent_ranks(df, [(column, out, descending)], n_buckets)


def non_null_keys(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each group column by a NULL flag and a never-NULL value, so equality on them means
    NULL-safe equality on the originals while joins and windows can share one partitioning."""
    keys = []
    for i, g in enumerate(groups):
        kind = df.schema[g].dataType
        col = F.col(g)
        if isinstance(kind, T.NumericType):
            filled = F.coalesce(col, F.lit(0).cast(kind))
        elif isinstance(kind, T.StringType):
            filled = F.coalesce(col, F.lit(""))
        else:
            filled = F.coalesce(col.cast("string"), F.lit(""))
        df = df.withColumns({f"_gn{i}": col.isNull(), f"_gv{i}": filled})
        keys += [f"_gn{i}", f"_gv{i}"]
    return df, keys


def _sub_buckets(df: DataFrame, groups: Sequence[str], order: str, n_buckets: int | None) -> tuple[DataFrame, list[str]]:
    """``df`` with never-NULL group keys and ``_sub``, the stretch of ``order`` that a row lies in; and the keys."""
    n_buckets = _bucket_count(df, n_buckets)
    keyed, keys = non_null_keys(df, groups)
    cuts = cut_points(df, [order], n_buckets)
    sub = bucket_of(F.col(order), F.col(f"_cuts_{order}"), n_buckets)
    return keyed.crossJoin(F.broadcast(cuts)).withColumn("_sub", sub).drop(f"_cuts_{order}"), keys


def group_row_number(df: DataFrame, groups: Sequence[str], order: str, out: str = "row_number",
                     n_buckets: int | None = None) -> DataFrame:
    """1-based row number within each group by ascending ``order`` (unique within a group).

    Equivalent to ``row_number() OVER (PARTITION BY groups ORDER BY order)``, but a hot group is
    split into order-preserving sub-buckets so that no task holds a whole group. The rows are
    shuffled once, for the local numbering; the join with the per-sub-bucket offsets reuses that
    partitioning and moves only the offsets.
    """
    bucketed, gkeys = _sub_buckets(df, groups, order, n_buckets)
    keys = gkeys + ["_sub"]
    sizes = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_subsize"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_subsize").over(
        W.partitionBy(*gkeys).orderBy("_sub").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    ).drop("_subsize")
    local = bucketed.withColumn("_local", F.row_number().over(W.partitionBy(*keys).orderBy(order)))
    joined = local.join(offsets, keys, "inner")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .select(*df.columns, out))


def group_previous(df: DataFrame, groups: Sequence[str], order: str, value: str, out: str,
                   n_buckets: int | None = None) -> DataFrame:
    """Add ``out``, the ``value`` of the group's row before this one by ``order`` (unique within a group).

    Equivalent to ``lag(value)``, but a hot group is split into stretches of ``order``. A stretch's first row
    takes the last value of the stretch before it, from a table of one row per group and stretch.
    """
    bucketed, gkeys = _sub_buckets(df, groups, order, n_buckets)
    keys = gkeys + ["_sub"]
    lasts = bucketed.groupBy(*keys).agg(F.max(F.struct(order, value))[value].alias("_last"))
    lasts = lasts.select(*keys, F.lag("_last").over(W.partitionBy(*gkeys).orderBy("_sub")).alias("_carried"))
    stretch = W.partitionBy(*keys).orderBy(order)
    local = bucketed.withColumns({"_first": F.row_number().over(stretch) == 1, "_local": F.lag(value).over(stretch)})
    before = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_local"))
    return local.join(lasts, keys).select(*df.columns, before.alias(out))


class Place(NamedTuple):
    """The value at some place of an order, with the rows before its first one and the rows that hold it."""

    value: object
    before: int
    ties: int


def values_at(df: DataFrame, wanted: dict[str, Sequence[int]], n_buckets: int | None = None) -> dict[str, list[Place]]:
    """The non-NULL values at some 1-based places of each column's ascending order.

    ``df`` is read three times: for the cut points, for the size of every bucket of every column, and for the
    values in the buckets that hold a place. Only bucket sizes and the values asked for reach the driver.
    """
    wanted = {c: places for c, places in wanted.items() if places}
    if not wanted:
        return {}
    n_buckets = _bucket_count(df, n_buckets)
    cuts = cut_points(df, list(wanted), n_buckets).first()
    bucket = {c: bucket_of(F.col(c), F.lit(cuts[f"_cuts_{c}"]), n_buckets) for c in wanted}
    sizes = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.when(F.col(c).isNotNull(), bucket[c]).alias("b")) for c in wanted])).alias("_b"))
    sizes = {(r["_b"]["c"], r["_b"]["b"]): r["count"] for r in sizes.groupBy("_b").count().collect()}
    found, skipped = [], {}
    for column, places in wanted.items():
        skipped[column] = [0, *accumulate(sizes.get((column, b), 0) for b in range(n_buckets))]
        inside = {x: bisect_left(skipped[column], x) - 1 for x in places}
        counts = df.withColumn("_bucket", bucket[column]).filter(F.col(column).isNotNull() & F.col("_bucket").isin(list(set(inside.values()))))
        counts = counts.groupBy("_bucket", column).agg(F.count(F.lit(1)).alias("_ties"))
        counts = counts.withColumn("_upto", F.sum("_ties").over(W.partitionBy("_bucket").orderBy(column)))
        hit = reduce(Column.__or__, [(F.col("_bucket") == b) & F.lit(x - skipped[column][b]).between(F.col("_upto") - F.col("_ties") + 1, F.col("_upto"))
                                     for x, b in inside.items()])
        found.append(counts.filter(hit).withColumn("_column", F.lit(column)))
    values = {c: [] for c in wanted}
    for r in reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found).collect():
        c = r["_column"]
        values[c].append(Place(r[c], skipped[c][r["_bucket"]] + r["_upto"] - r["_ties"], r["_ties"]))
    return {c: [next(v for v in values[c] if v.before < x <= v.before + v.ties) for x in places] for c, places in wanted.items()}


def rank_tiers(df: DataFrame, specs: Sequence[tuple[str, str, bool]], limits: Sequence[float] = (0.25, 0.5, 0.75),
               n_buckets: int | None = None) -> DataFrame:
    """1 plus the number of ``limits`` that a row's ``PERCENT_RANK()`` exceeds, for several columns.

    ``specs`` is that of :func:`percent_ranks`. A row exceeds a limit exactly if it lies behind the value at
    the last place within the limit, so a few values take the place of all ranks.
    """
    n, *present = df.agg(F.count(F.lit(1)), *[F.count(c) for c, _, _ in specs]).first()
    within = [int(limit * (n - 1)) + 1 for limit in limits]
    wanted = {c: [m + 1 - x if desc else x for x in within if x <= m] for (c, _, desc), m in zip(specs, present)}
    found = values_at(df, wanted, n_buckets)
    tiers = {}
    for column, name, descending in specs:
        last = [F.lit(v.value) for v in found.get(column, [])]
        behind = [(F.col(column) < v if descending else F.col(column) > v).cast("int") for v in last]
        tiers[name] = F.coalesce(sum(behind, F.lit(1)), F.lit(1 + len(last))) if last else F.lit(1)
    return df.withColumns(tiers)


def _ends(df: DataFrame, value: str, tiebreak: str, places: Sequence[int], descending: bool, n_buckets: int | None) -> list[tuple]:
    """For each 1-based place in (value, NULLs last; ascending ``tiebreak``) order: the value there, and the
    tiebreak, or None where the place is the last of its value."""
    n, m = df.agg(F.count(F.lit(1)), F.count(value)).first()
    values = iter(values_at(df, {value: [m + 1 - x if descending else x for x in places if x <= m]}, n_buckets).get(value, []))
    ends = []
    for place in places:
        at = next(values) if place <= m else Place(None, m, n - m)
        before = m - at.before - at.ties if descending and place <= m else at.before
        tie = None
        if place < before + at.ties:
            tied = df.filter(F.col(value).eqNullSafe(F.lit(at.value)))
            tie = values_at(tied, {tiebreak: [place - before]}, n_buckets)[tiebreak][0].value
        ends.append((at.value, tie))
    return ends


def _is_behind(value: str, tiebreak: str, end: tuple, descending: bool) -> Column:
    """Whether a row comes after the one described by ``end``."""
    v, (at, tie) = F.col(value), end
    tied = v.eqNullSafe(F.lit(at)) & (F.lit(False) if tie is None else F.col(tiebreak) > F.lit(tie))
    if at is None:
        return tied
    return v.isNull() | (v < F.lit(at) if descending else v > F.lit(at)) | tied


def top_fraction(df: DataFrame, value: str, tiebreak: str, pct: float, descending: bool = True,
                 n_buckets: int | None = None) -> DataFrame:
    """``TOP pct PERCENT``: the first ceil(n * pct / 100) rows in (value, tiebreak) order."""
    df = persist_table(df, "ranked")
    last = math.ceil(df.count() * pct / 100)
    if not last:
        return df.limit(0)
    return df.filter(~_is_behind(value, tiebreak, _ends(df, value, tiebreak, [last], descending, n_buckets)[0], descending))


def ntile(df: DataFrame, value: str, tiebreak: str, n: int, out: str = "ntile", descending: bool = True,
          n_buckets: int | None = None) -> DataFrame:
    """``NTILE(n)`` over the whole table in (value, tiebreak) order: the first ``m mod n`` groups
    hold ceil(m / n) rows and the rest floor(m / n). Meant for a moderate ``n``, as each row is compared
    with the last row of every group."""
    df = persist_table(df, "ranked")
    m = df.count()
    lasts = [m // n * k + min(m % n, k) for k in range(1, min(n, m))]
    ends = _ends(df, value, tiebreak, lasts, descending, n_buckets)
    return df.withColumn(out, sum((_is_behind(value, tiebreak, e, descending).cast("int") for e in ends), F.lit(1)))
