"""Star-schema lookups: attach dimension attributes to fact rows.

Keys match ignoring case and trailing spaces (``sc02`` finds ``SC02``). The fact side computes the
folded key inside the join expression, so the lookup stays one broadcast hash join without an extra
projection stage; the dimension side is folded once, on its few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spendlens.functions.text import ci

_KEY = "__dim_key"


def lookup(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
           columns: Sequence[str] | None = None, text_key: bool = True,
           dim_key_as: str | None = None, dim_key: str | None = None) -> DataFrame:
    """Join ``dim``'s attribute ``columns`` onto ``fact`` by ``key``.

    ``how`` is any Spark join type; ``left`` keeps unmatched and NULL keys with NULL attributes,
    ``inner`` drops them and ``left_semi`` only filters. ``dim_key_as`` also returns the key as the
    dimension spells it. ``dim_key`` names the dimension's key column when it differs from ``key``.
    """
    dim_key = dim_key or key
    if columns is None:
        columns = [c for c in dim.columns if c != dim_key]
    keyed = ci(dim[dim_key]) if text_key else dim[dim_key]
    selected = [keyed.alias(_KEY)]
    if how not in ("left_semi", "semi", "left_anti", "anti"):
        selected += [dim[c] for c in columns]
        if dim_key_as:
            selected.append(dim[dim_key].alias(dim_key_as))
    small = dim.select(*selected)
    fact_key = ci(fact[key]) if text_key else fact[key]
    joined = fact.join(small, fact_key == small[_KEY], how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.drop(small[_KEY])


def restrict(fact: DataFrame, dim: DataFrame, key: str, condition, text_key: bool = True,
             columns: Sequence[str] = (), dim_key_as: str | None = None) -> DataFrame:
    """Keep fact rows whose key matches a dimension row satisfying ``condition``.

    With ``columns`` (or ``dim_key_as``) the attributes are attached too (an inner join);
    otherwise the dimension only filters (a semi join).
    """
    chosen = dim.filter(condition) if condition is not None else dim
    if columns or dim_key_as:
        return lookup(fact, chosen, key, "inner", columns, text_key, dim_key_as)
    return lookup(fact, chosen, key, "left_semi", (), text_key)


def one_spelling(dim: DataFrame, *columns: str) -> DataFrame:
    """Replace each label by the smallest spelling (in binary order) of the labels equal to it but for
    case and trailing spaces, so that grouping by the label groups them together."""
    return dim.withColumns({c: F.min(c).over(W.partitionBy(ci(c))) for c in columns})


def is_promoted(promotion_id: str = "promotion_id"):
    """A row used a promotion: ``promotion_id`` is neither NULL nor ``'0'``."""
    c = F.col(promotion_id)
    return c.isNotNull() & (c != F.lit("0"))
