"""Finds what goes best with everything that an owner has, without pairing all owners with all items."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.session import persist_table

#: Rows of both inputs that a task holds, about.
OWNED_ROWS, PARTNER_ROWS = 1 << 18, 1 << 21


def _best(owned: pa.Table, partners: pa.Table, places: int) -> pa.Table:
    """The best items for the owners in `owned` among the `other` items in `partners`.

    An item that comes in among the best has, in one of an owner's lists at least, a weight of the last
    place's score divided by the number of lists. Lists are sorted by weight, and only their heads down to
    that weight are looked at; the candidates found there get their whole score.
    """
    names = owned["owner"].combine_chunks().dictionary_encode("encode")
    owner, mine = names.indices.to_numpy(), owned["item"].to_numpy()
    item, other, weight = (partners[c].to_numpy() for c in ("item", "other", "weight"))
    items, item = np.unique(item, return_inverse=True)
    others, other = np.unique(other, return_inverse=True)
    if not len(items) or not len(owner):
        return pa.table({"owner": names.dictionary.slice(0, 0), "item": np.empty(0, np.int64), "score": np.empty(0, np.int64)})
    pair = item * len(others) + other
    order = np.argsort(pair)
    pair, pair_weight = pair[order], weight[order]
    most = int(weight.max())
    order = np.argsort(item * (most + 1) + most - weight)
    other, weight, depth = other[order], weight[order], (item * (most + 1) + most - weight)[order]

    order = np.argsort(owner, kind="stable")
    owner, mine = owner[order], mine[order]
    size = np.bincount(owner)
    at = np.minimum(np.searchsorted(items, mine), len(items) - 1)
    rows = np.flatnonzero(items[at] == mine)
    at, of = at[rows], owner[rows]
    cut = np.flatnonzero(np.diff(of, prepend=-1, append=-1)) if len(of) else np.zeros(1, np.int64)
    start, end = np.searchsorted(depth, at * (most + 1)), np.searchsorted(depth, (at + 1) * (most + 1))
    # An owner may have all but one of the items before this place, and never finds an item in its own list.
    last = start + places + size[of] - 2
    sure = np.where(last < end, weight[np.minimum(last, len(weight) - 1)], 0)
    lists = np.diff(cut)
    least = np.maximum(-(-np.maximum.reduceat(sure, cut[:-1]) // lists), 1) if len(lists) else lists
    end = np.searchsorted(depth, at * (most + 1) + most - np.repeat(least, lists), "right")

    bounds, found = np.concatenate([[0], np.cumsum(size)]), []
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True):
        who = of[a]
        near = np.unique(np.concatenate([other[x:y] for x, y in zip(start[a:b].tolist(), end[a:b].tolist(), strict=True)]))
        near = near[~np.isin(others[near], mine[bounds[who] : bounds[who + 1]])]
        score = np.zeros(len(near), np.int64)
        for k in at[a:b].tolist():
            code = k * len(others) + near
            place = np.minimum(np.searchsorted(pair, code), len(pair) - 1)
            score += np.where(pair[place] == code, pair_weight[place], 0)
        best = np.lexsort((near, -score))[:places]
        found.append((np.full(len(best), who), others[near[best]], score[best]))
    who, item, score = map(np.concatenate, zip(*found, strict=True)) if found else np.empty((3, 0), np.int64)
    return pa.table({"owner": names.dictionary.take(pa.array(who)), "item": item, "score": score})


def best_partners(owned: DataFrame, partners: DataFrame, places: int) -> DataFrame:
    """For each `owner`, the `places` items with the highest `score` that it does not have, numbered by `place`.

    `owned` has distinct rows of `owner` and `item`; `partners` has one row for each `item` and `other`, two
    different items, with a positive `weight`. The score of an item is the sum of its weights with all
    that the owner has; ties go to the smaller item. Owners and other items are dealt into blocks, and every
    two blocks meet in a group of their own, so a task's size depends neither on popular items nor on the tables.
    """
    spark = owned.sparkSession
    kind = owned.schema["owner"].dataType.simpleString()
    long = lambda c: F.col(c).cast("long").alias(c)
    owned = persist_table(owned.where("item IS NOT NULL").select("owner", long("item")), "owned")
    partners = persist_table(partners.select(long("item"), long("other"), long("weight")), "partners")
    rows = owned.count()
    blocks = max(1, -(-rows // OWNED_ROWS), min(spark.sparkContext.defaultParallelism, rows >> 12))
    tiles = max(1, -(-partners.count() // PARTNER_ROWS))
    dealt = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = owned.select("*", dealt("owner", blocks).alias("block"), every(tiles).alias("tile"))
    right = partners.select("*", every(blocks).alias("block"), dealt("other", tiles).alias("tile"))
    group = lambda df: df.repartition(blocks * tiles, "block", "tile").groupBy("block", "tile")

    def best(a: pa.Table, b: pa.Table) -> pa.Table:
        return _best(a, b, places)

    found = group(left).cogroup(group(right)).applyInArrow(best, f"owner {kind}, item long, score long")
    order = W.partitionBy("owner").orderBy(F.col("score").desc(), "item")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)
