"""Date and time expressions with the source dialect's boundary-counting semantics.

Times are zone-free (``timestamp_ntz``). Periods are expressed as half-open ranges so that the
predicate reaches the Parquet scan; ``month(t) = k`` would not be pushed down.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(value: str | _dt.date | _dt.datetime) -> Column:
    """A zone-free timestamp literal, folded to a constant by the optimizer."""
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value if " " in value else value + " 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def month_start(year: int, month: int) -> _dt.datetime:
    """Midnight of the first day of a month; month 13 rolls into the next year."""
    year += (month - 1) // 12
    month = (month - 1) % 12 + 1
    return _dt.datetime(year, month, 1)


def period(year: int, first_month: int = 1, last_month: int = 12) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open ``[start, end)`` range covering whole months of one year."""
    return month_start(year, first_month), month_start(year, last_month + 1)


def in_periods(c: ColumnOrName, periods) -> Column:
    """``c`` lies in any of the half-open ``(start, end)`` ranges."""
    col = _col(c)
    cond = None
    for start, end in periods:
        part = (col >= ts(start)) & (col < ts(end))
        cond = part if cond is None else (cond | part)
    return cond


def week_of_year(c: ColumnOrName) -> Column:
    """Week number with weeks running Sunday to Saturday and the week holding 1 January as week 1.

    2019-01-05 is week 1, 2019-01-06 week 2, 2019-12-31 week 53 and 2000-12-31 week 54.
    """
    col = _col(c)
    first_dow = F.dayofweek(F.trunc(F.to_date(col), "year"))
    return (F.floor((F.dayofyear(col) + first_dow - 2) / 7) + 1).cast("int")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed number of midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def _time_of_day(c: Column) -> Column:
    """Microseconds since midnight."""
    seconds = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * 1_000_000 + seconds


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed number of microseconds from ``start`` to ``end``, whatever the session's time zone."""
    a, b = _col(start), _col(end)
    return days_between(a, b).cast("long") * 86_400_000_000 + _time_of_day(b) - _time_of_day(a)


def months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed number of month boundaries crossed, so 31 January to 1 February is 1."""
    a, b = _col(start), _col(end)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed number of year boundaries crossed, so 2019-12-31 to 2020-01-01 is 1."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def add_hours(c: ColumnOrName, hours: int) -> Column:
    """The time shifted by a whole number of hours."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(c))


# Output patterns of the numbered conversion styles: 102 is ANSI, 103 British/French,
# and 34 is read as day-month-year with hyphens.
CONVERT_STYLES = {102: "yyyy.MM.dd", 103: "dd/MM/yyyy", 34: "dd-MM-yyyy"}


def format_style(c: ColumnOrName, style: int) -> Column:
    """Date text in one of the numbered conversion styles (102, 103 or 34)."""
    if style not in CONVERT_STYLES:
        raise ValueError(f"unsupported date style {style}; known styles are {sorted(CONVERT_STYLES)}")
    return F.date_format(_col(c), CONVERT_STYLES[style])


def default_text(c: ColumnOrName) -> Column:
    """The default text form of a date-time, such as ``'Aug  1 2005 12:00AM'``.

    Three-letter month, day and 12-hour clock hour space-padded to two characters, seconds dropped.
    """
    col = _col(c)
    return F.concat(
        F.date_format(col, "MMM"), F.lit(" "),
        F.lpad(F.date_format(col, "d"), 2, " "), F.lit(" "),
        F.date_format(col, "yyyy"), F.lit(" "),
        F.lpad(F.date_format(col, "h"), 2, " "), F.lit(":"),
        F.date_format(col, "mm"), F.date_format(col, "a"),
    )


def format_pattern(c: ColumnOrName, pattern: str) -> Column:
    """Free-form pattern; as in the source dialect, ``mm`` means minutes and ``MM`` months."""
    return F.date_format(_col(c), pattern)
