"""Numeric expressions: exact percent text, truncating means, NULL-safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero, exact on whole operands; NULL when ``b`` is zero."""
    return F.call_function("div", a, F.nullif(b, F.lit(0)))


def percent_text(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 * n / d rounded half up to two decimals, followed by ``%``, such as ``'18.44%'``.

    Computed in exact integer arithmetic: hundredths of a percent are ``(20000 n + d) div 2d``.
    NULL when the denominator is zero or NULL. Meant for counts, so ``n >= 0``.
    """
    n = _col(numerator).cast("decimal(20,0)")
    d = _col(denominator).cast("decimal(20,0)")
    hundredths = int_div(n * 20000 + d, d * 2)
    text = F.concat(
        int_div(hundredths, F.lit(100).cast("long")).cast("string"), F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"), F.lit("%"),
    )
    return F.when(d > 0, text)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """n / d as a double; NULL when d is zero or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """(current - previous) * 100 / previous as a double; NULL when previous is NULL or 0."""
    cur = _col(current).cast("double")
    prev = _col(previous).cast("double")
    return F.when(prev != 0, (cur - prev) * 100.0 / prev)


def truncating_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Integer mean truncated toward zero; NULL for an empty count."""
    t = _col(total).cast("long")
    n = _col(count).cast("long")
    return F.when(n > 0, int_div(t, n)).cast("int")
