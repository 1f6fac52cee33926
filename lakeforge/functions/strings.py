"""Scalar column expressions used by the pipelines.

Every function returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space; null if either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def digits_to_long(text: ColumnOrName) -> Column:
    """The text read as a whole number, null unless it is ASCII digits only."""
    t = _col(text)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def decimal_text(value: ColumnOrName) -> Column:
    """Plain decimal text of an integer or fixed-scale decimal column."""
    return _col(value).cast("string")


def payment_record(
    customer: ColumnOrName,
    check: ColumnOrName,
    credit_limit: ColumnOrName,
    amount: ColumnOrName,
    paid_on: ColumnOrName,
) -> Column:
    """``customer~check~limit$amount~date``; null when any part is null."""
    return F.concat(
        decimal_text(customer),
        F.lit("~"),
        _col(check),
        F.lit("~"),
        decimal_text(credit_limit),
        F.lit("$"),
        decimal_text(amount),
        F.lit("~"),
        F.date_format(_col(paid_on), "yyyy-MM-dd"),
    )


def strip_phone(cell: ColumnOrName) -> Column:
    """Remove every '(', ')' and '-'; spaces stay."""
    return F.regexp_replace(_col(cell), r"[()\-]", "")


def key_prefix(text: ColumnOrName, n: int = 5) -> Column:
    """The first ``n`` characters (code points)."""
    return F.substring(_col(text), 1, n)


def mask_leading(text: ColumnOrName, n: int) -> Column:
    """Replace the first ``n`` code points with '*', keeping length and nulls.

    A string shorter than ``n`` is masked wholly.
    """
    t = _col(text)
    masked = F.concat(
        F.repeat(F.lit("*"), F.least(F.length(t), F.lit(n))),
        F.substring(t, n + 1, 2147483647),
    )
    return F.when(t.isNotNull(), masked)


def mask_positions(text: ColumnOrName, start: int, end: int) -> Column:
    """Replace zero-based code points ``[start, end)`` with '*'.

    Length and nulls are kept; the range is clamped to the string.
    """
    t = _col(text)
    length = F.length(t)
    lo = F.least(F.lit(start), length)
    hi = F.least(F.lit(end), length)
    masked = F.concat(
        F.substring(t, 1, lo),
        F.repeat(F.lit("*"), F.greatest(hi - lo, F.lit(0))),
        F.substring(t, hi + 1, 2147483647),
    )
    return F.when(t.isNotNull(), masked)


def visit_id(username, day, month, yr, hr, mt, sec) -> Column:
    """Visit identifier: the parts in this order with no separator."""
    return F.concat(*[_col(c) for c in (username, day, month, yr, hr, mt, sec)])


def coordinates(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Latitude then longitude with no separator."""
    return F.concat(_col(lat), _col(lon))


def full_date(yr: ColumnOrName, time1: ColumnOrName, day: ColumnOrName) -> Column:
    """``yr-time1-day`` as text."""
    return F.concat(_col(yr), F.lit("-"), _col(time1), F.lit("-"), _col(day))


def space_tokens(text: ColumnOrName) -> Column:
    """Split on single spaces the way a JVM ``split(" ")`` does.

    Trailing spaces are removed first; leading and inner empty tokens stay.
    An empty string gives one empty token, an all-space string none, and a
    null gives null.
    """
    t = _col(text)
    stripped = F.regexp_replace(t, r" +\z", "")
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


# Characters that separate terms in free text: space, comma, '!' and '.'.
TERM_DELIMITERS = r"[ ,!.]+"


def terms(text: ColumnOrName, fold_case: bool = True) -> Column:
    """Maximal runs of characters other than space, ',', '!' and '.'.

    Empty tokens are dropped; with ``fold_case`` every term is lower-cased
    (full Unicode mapping, applied per term).
    """
    parts = F.filter(F.split(_col(text), TERM_DELIMITERS, -1), lambda x: x != "")
    if fold_case:
        parts = F.transform(parts, lambda x: F.lower(x))
    return parts


def base_name(path: ColumnOrName) -> Column:
    """Text after the last '/', or the whole value when it has none."""
    return F.substring_index(_col(path), "/", -1)


def url_host(url: ColumnOrName) -> Column:
    """Lower-cased host: text after the first '://' up to '/', '?' or the end."""
    return F.lower(F.regexp_extract(_col(url), r"://([^/?]*)", 1))
