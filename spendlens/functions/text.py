"""String expressions with the semantics of the source dialect.

Text values in both datasets compare equal when they differ only in case or trailing spaces, so
matching goes through :func:`ci`. Every function returns a JVM-side ``Column``; none evaluates rows
in Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: ColumnOrName) -> Column:
    """Case- and trailing-space-insensitive form of a text column, for comparing and grouping."""
    return F.lower(F.rtrim(_col(c)))


def ci_equals(c: ColumnOrName, value: str) -> Column:
    """``c = value`` ignoring case and trailing spaces."""
    return ci(c) == F.lit(value.rstrip(" ").lower())


def ci_isin(c: ColumnOrName, values) -> Column:
    """``c IN (values)`` ignoring case and trailing spaces; a NULL never matches."""
    return ci(c).isin([v.rstrip(" ").lower() for v in values])


def plus(*cols: ColumnOrName) -> Column:
    """String ``a + b``: NULL when any part is NULL."""
    return F.concat(*[_col(c) for c in cols])


def concat_text(*cols: ColumnOrName) -> Column:
    """``CONCAT(a, ...)``: NULL parts read as empty text, numbers become their text."""
    return F.concat_ws("", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def concat_skip(sep: str, *cols: ColumnOrName) -> Column:
    """``CONCAT_WS(sep, ...)``: NULL parts and their separators are skipped."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def text_length(c: ColumnOrName) -> Column:
    """``LEN(s)``: characters without the trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def left(c: ColumnOrName, n: int) -> Column:
    """First ``n`` characters, or the whole text when it is shorter."""
    return F.left(_col(c), F.lit(n))


def right(c: ColumnOrName, n: int) -> Column:
    """Last ``n`` characters, or the whole text when it is shorter."""
    return F.right(_col(c), F.lit(n))


def char_index(needle: str, c: ColumnOrName) -> Column:
    """``CHARINDEX(needle, s)``: 1-based position ignoring case, 0 when absent."""
    return F.instr(F.collate(_col(c), "UTF8_LCASE"), needle)


def substring(c: ColumnOrName, start: int, length: int) -> Column:
    """``SUBSTRING(s, start, len)``: shorter or empty near the end of the text."""
    return F.substring(_col(c), start, length)


def replace_ci(c: ColumnOrName, old: str, new: str) -> Column:
    """``REPLACE(s, old, new)``: every literal occurrence of ``old``, matched ignoring case."""
    pattern = "(?iu)" + r"\Q" + old.replace(r"\E", r"\E\\E\Q") + r"\E"
    replacement = new.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), pattern, replacement)


def text_after(c: ColumnOrName, sep: str) -> Column:
    """Text after the first ``sep``; the whole value when ``sep`` is absent, NULL for NULL."""
    col = _col(c)
    pos = F.instr(col, sep)
    return F.when(pos > 0, col.substr(pos + F.lit(len(sep)), F.lit(1 << 30))).otherwise(col)


def text_before(c: ColumnOrName, sep: str) -> Column:
    """Text before the first ``sep``; the whole value when ``sep`` is absent."""
    return F.substring_index(_col(c), sep, 1)


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern with ``%``, ``_`` and ``[...]`` classes into an anchored Java regex.

    The regex ignores case, as text comparison does in the source dialect. It is built once, on the
    driver, and evaluated by the JVM.
    """
    out = ["(?is)^"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:end]
                negate = body.startswith("^")
                if negate:
                    body = body[1:]
                members = "".join("\\" + b if b in "\\[]^" else b for b in body)
                out.append("[" + ("^" if negate else "") + members + "]")
                i = end
        else:
            out.append(ch if ch.isalnum() or ch == " " else "\\" + ch)
        i += 1
    out.append("$")
    return "".join(out)


def like(c: ColumnOrName, pattern: str) -> Column:
    """``c LIKE pattern`` ignoring case, with ``[...]`` character classes supported."""
    if "[" in pattern:
        return _col(c).rlike(like_to_regex(pattern))
    return _col(c).ilike(pattern)


def like_number(c: ColumnOrName, pattern: str) -> Column:
    """``LIKE`` applied to the text of a number, such as a price starting with 2443."""
    return _col(c).cast("string").like(pattern)
